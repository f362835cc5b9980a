"""Health of the web services by hour, kept up to date while responses land.

The landed responses are read as a stream. Its state remembers the IDs counted, so a
response that lands again counts once however late it comes, and the counts of every
hour, so one that lands months late is still added to the hour it was fetched in. The
checkpoint holds the position in the stream and that state together: after a stop, a
run goes on where the last finished batch ended.

The remembered IDs grow with the responses. For large ones, keep the state on disk:
``spark.sql.streaming.stateStore.providerClass`` names the RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annocurate.operators.responses import UNAVAILABLE_STATUSES
from annocurate.sources import workspace
from annocurate.sources.sinks import VersionedTable


def health_by_hour(responses: DataFrame) -> DataFrame:
    """``(endpoint, hour, responses, ok, throttled, unavailable, refused)`` of a stream
    or a table of responses; every response counts in one of the last four."""
    status = F.col("status")
    kinds: dict[str, Column] = {"ok": status == 200, "throttled": status == 429,
                                "unavailable": status.isNull() | status.isin(*UNAVAILABLE_STATUSES)}
    known = [F.coalesce(kind, F.lit(False)) for kind in kinds.values()]
    return (responses.select("response_id", "endpoint", "status", F.date_trunc("hour", "fetched_at").alias("hour"))
            .dropDuplicates(["response_id"]).groupBy("endpoint", "hour")
            .agg(F.count(F.lit(1)).alias("responses"), *(F.count_if(kind).alias(name) for name, kind in zip(kinds, known)),
                 F.count_if(~(known[0] | known[1] | known[2])).alias("refused")))


def run_service_health(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Take in what has landed at ``source`` since the last run; returns the newest counts.

    ``source`` is a folder of Parquet files, to which files are added, or a pattern of paths.
    ``out_dir`` keeps the counts as versions, each whole, and the stream's checkpoint.
    """
    table = VersionedTable(spark, f"{out_dir}/health")
    files = spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)
    (health_by_hour(files).writeStream.outputMode("complete").trigger(availableNow=True)
     .option("checkpointLocation", f"{out_dir}/checkpoint")
     .foreachBatch(lambda counts, _: table.write(counts)).start().awaitTermination())
    return table.read()


def service_health_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """How many responses of each service were throttled or failed, hour by hour."""
    return run_service_health(spark, f"{root}/api_responses.parquet*", workspace.run_folder(spark, "service_health"))
