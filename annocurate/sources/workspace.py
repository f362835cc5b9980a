"""Where jobs write intermediate and run-scoped outputs.

The shared folder is the one the cluster names in ``spark.checkpoint.dir``
(or the context's checkpoint directory). Jobs never invent a folder of their
own: without the setting, work that needs one either runs without
intermediate tables or refuses to start.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str | None:
    """The shared folder named by the session, or None when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") if root else None


def require_shared_root(spark: SparkSession) -> str:
    root = shared_root(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; this job needs a shared folder for its outputs")
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{require_shared_root(spark)}/annocurate/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def run_timestamp() -> _dt.datetime:
    """One load timestamp per run: UTC, truncated to the second."""
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0, tzinfo=None)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back, which ends
    its plan there; without that folder it is returned as it is."""
    spark = df.sparkSession
    if shared_root(spark) is None:
        return df
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
