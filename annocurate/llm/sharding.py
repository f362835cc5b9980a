"""Sharding of records by weighted rendezvous hashing.

Every record draws a score for every shard from a hash of its key and the
shard's number, and goes where the score is highest. A shard's chance grows
with its weight, and adding a shard moves only the records that it wins. All of
it is DataFrame work inside Spark's generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHARDS = 16
# Parts of a shard that are numbered by themselves and then strung together.
PARTS = 256


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) that wins ``key`` among shards with these weights.

    Only the key, the shard's number and the weights matter. A null key is a key
    like any other. Weights are positive; multiplying all of them by the same
    number changes nothing.
    """
    def score(shard: int, weight: float) -> Column:
        # A number in (0, 1) from the top 52 bits of the hash.
        chance = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12).cast("double") + 0.5) / float(1 << 52)
        return F.struct((F.lit(float(weight)) / -F.ln(chance)).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*(score(i, w) for i, w in enumerate(weights)))).getField("shard")


def with_shards(rows: DataFrame, key_col: str, weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    Equal keys go to the same shard. Slots follow a hash of the key; rows that
    repeat a key get slots of their own in no fixed order. Each shard is numbered
    in parts, so no task sorts a whole shard. An empty table stays empty, and a
    column of ``rows`` called ``shard`` or ``slot`` is replaced.
    """
    # Rows that share a key are spread by their other columns; maps have no hash.
    hashed = [F.col(c) for c, kind in rows.dtypes if "map<" not in kind and "variant" not in kind]
    part = F.pmod(F.xxhash64(F.lit("part"), *hashed), F.lit(PARTS))
    names = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    placed = rows.select(F.struct(*names).alias("row"), shard_of(F.col(key_col), weights).alias("shard"),
                         part.alias("part"), F.col(key_col).alias("key"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows")
    starts = (placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
              .select("shard", "part", before.alias("start")))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key")) - 1
    return (placed.withColumn("place", place).join(starts, ["shard", "part"])
            .select("row.*", "shard", (F.col("start") + F.col("place")).alias("slot")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """In which of 16 shards does each document lie, and where if there were one more?"""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return with_shards(sized, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), (1.0,) * (SHARDS + 1)).alias("grown_shard"))
