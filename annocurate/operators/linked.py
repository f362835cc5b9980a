"""Rows that belong together because they share a key, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annocurate.sources.workspace import saved


def groups_by_shared_keys(keys: DataFrame) -> DataFrame:
    """``(id, first)``: the smallest ID that each ID reaches over shared keys.

    ``keys`` has a row per ``id`` (a whole number) and ``key`` it holds; rows with a null
    count for nothing, repeats do no harm. IDs that share no key are left out. Every
    turn passes the smallest ID known to all that share a key and then follows it to
    what that ID knows itself, so long chains shorten quickly.
    """
    held = keys.where(F.col("id").isNotNull() & F.col("key").isNotNull()).select("id", "key")
    shared = held.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where(F.col("low") < F.col("high"))
    held = saved(held.join(shared.select("key"), "key", "left_semi").distinct(), "shared_keys")
    known, before = held.select("id", F.col("id").alias("first")).distinct(), None
    while True:
        least = held.join(known, "id").groupBy("key").agg(F.min("first").alias("first"))
        told = saved(held.join(least, "key").groupBy("id").agg(F.min("first").alias("first")), "told")
        known = saved(told.join(told.select(F.col("id").alias("first"), F.col("first").alias("next")), "first")
                      .select("id", F.col("next").alias("first")), "groups")
        # What an ID knows only ever falls, so an equal sum means that nothing changed.
        total = known.agg(F.sum(F.col("first").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return known
        before = total
