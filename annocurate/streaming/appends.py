"""The CID job as an incremental append.

Each run adds the compounds, synonyms and assay links of the current cohort to
outputs that earlier runs created. Rows are aligned to the stored columns by
name, and rows whose key is already stored are skipped, so rerunning the same
input, or restarting after a stop part-way through, adds no duplicate.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from annocurate.plans.build import Build
from annocurate.sources import sinks

# Output name, the build table it comes from, its key, and the part of the key
# whose case does not matter.
CID_OUTPUTS = (
    ("compounds", "cid_compounds", ["cid"], ()),
    ("synonyms", "cid_synonyms", ["pubchem_cid", "synonym"], ("synonym",)),
    ("assay_links", "cid_links", ["pubchem_cid", "bioassay_aid"], ()),
)


def run_cid_job(spark: SparkSession, root: str, out_dir: str, fmt: str = "parquet") -> dict[str, int]:
    """Append the CID job's three tables under ``out_dir``; returns rows appended per table."""
    b = Build(spark, root)
    return {name: sinks.append_new_rows(getattr(b, table)(), f"{out_dir}/{name}", keys, fmt, folded)
            for name, table, keys, folded in CID_OUTPUTS}
