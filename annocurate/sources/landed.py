"""Access to the landed input tables of one build.

Each table is one Parquet dataset ``<root>/<name>.parquet``. The same
DataFrame object is handed out for repeated uses within a job, so a plan that
reads a table twice shows the same scan and Spark can reuse its exchanges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "list_lines", "dataset_drugs", "id_lookup", "compound_props", "chembl_xref", "drug_mechanisms",
    "cell_records", "cell_name_index", "api_responses", "tumor_nodes", "tumor_releases", "resource_fields",
)


class Landed:
    """Lazy handle on the landed tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = {}
        self._memo: dict[str, object] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return self._frames[name]

    def memo(self, key: str, build):
        """Build a derived DataFrame once per handle, so jobs that share a step share its plan."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)
