"""annocurate: Spark jobs that build and check compound, assay, cell-line and
tumour-type annotation tables from landed lookup tables and raw service
responses.

Layout:

* ``sources``   - readers for the landed tables, list uploads and CSV, and
                  sinks (CSV, versioned Parquet, JDBC).
* ``functions`` - column expressions shared by every job (trimming, ID
                  parsing, JSON paths, target-table specifications).
* ``operators`` - DataFrame -> DataFrame building blocks (keep-first
                  deduplication, structure merge, audits, lookups, response
                  extraction, ordering).
* ``plans``     - the jobs themselves, each a function of the landed tables.
* ``streaming`` - restart-safe incremental appends.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
