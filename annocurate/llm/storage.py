"""Intermediate tables of the corpus jobs, kept where every machine can read them."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from annocurate.sources import workspace


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder of the session.

    A session on one machine may leave ``spark.checkpoint.dir`` unset; it then
    gets a temporary folder. A cluster without the setting is refused, since
    its machines could not read each other's files.
    """
    if workspace.shared_root(spark) is None and spark.sparkContext.master.startswith(("local[", "local")) \
            and "cluster" not in spark.sparkContext.master:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="annocurate-"))
    return workspace.run_folder(spark, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table.

    Later steps read it instead of computing it again, also after a lost
    executor, and its plan no longer holds the steps that made it.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def send_texts_in_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let at most ``rows`` rows go to a Python worker at once.

    Spark's usual 10,000 whole texts fill hundreds of megabytes in the executor
    and again in the worker. The setting holds for the session from then on; a
    lower one stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)
