"""Global ordering without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. Here
the order key is cut into ranges at fixed points, rows are numbered inside
their range, and each range starts at the row count of the earlier ones. The
cut points are part of the plan, so every pass over the input deals rows into
the same ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Keys looked at for each cut point.
SAMPLED_PER_RANGE = 50


def _cut_points(df: DataFrame, order_col: str, ranges: int) -> list:
    """Keys that cut ``df`` into ranges of similar size: every so many of the
    keys with the smallest hashes, an even sample that is the same each time."""
    key = F.col(order_col)
    sample = (df.where(key.isNotNull()).select(key.alias("k")).orderBy(F.xxhash64("k"), "k")
              .limit(ranges * SAMPLED_PER_RANGE).orderBy("k").collect())
    return [r["k"] for r in sample[SAMPLED_PER_RANGE::SAMPLED_PER_RANGE]]


def global_rank(df: DataFrame, order_col: str, partitions: int | None = None) -> DataFrame:
    """Adds ``rank`` (0-based, gap-free) in ascending ``order_col``; the order must be unique."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = dict(df.dtypes)[order_col]
    cuts = F.array(*map(F.lit, _cut_points(df, order_col, n))).cast(f"array<{kind}>")
    ranged = df.withColumn("_range", F.size(F.filter(cuts, lambda c: c <= F.col(order_col))))
    # One row per range.
    starts = (ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
              .select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_start")))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(order_col)) - 1
    return (ranged.withColumn("_place", place).join(F.broadcast(starts), "_range")
            .withColumn("rank", F.col("_start") + F.col("_place")).drop("_range", "_start", "_place"))


def batches(keys: DataFrame, key: str, size: int = 10) -> DataFrame:
    """Consecutive batches of ``size`` keys in ascending order:
    ``(batch, n, keys)``, keys joined by ``,``; only the last batch may be short."""
    ranked = global_rank(keys.select(key), key).withColumn("batch", F.floor(F.col("rank") / size).cast("bigint"))
    return (ranked.groupBy("batch")
            .agg(F.count(F.lit(1)).cast("int").alias("n"),
                 F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", F.col(key).cast("string")
                                                                                 .alias("k")))),
                                          lambda x: x["k"]), ",").alias("keys")))
