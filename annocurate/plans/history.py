"""History of the compound properties: every version with the time it was valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annocurate.sources.landed import Landed
from annocurate.sources.sinks import VersionedTable


def property_versions(props: DataFrame) -> DataFrame:
    """The versions of each compound, with all their properties.

    Rows are taken in order of ``fetched_at``; one that differs from the one before in
    any property begins a version, others confirm it. Of rows that were fetched at the
    same time only one counts, the least by its properties. Adds ``version``,
    ``valid_from``, ``valid_to`` (null while valid), ``confirmed_at`` and ``changed`` to the
    columns of ``props``, without ``fetched_at``.
    """
    names = [c for c in props.columns if c not in ("CID", "fetched_at")]
    rows = props.groupBy("CID", "fetched_at").agg(F.min(F.struct(*names)).alias("now"))
    order = Window.partitionBy("CID").orderBy("fetched_at")
    seen = rows.withColumn("before", F.lag("now").over(order))
    differs = F.array_compact(F.array(*(F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in names)))
    first = F.col("before").isNull()
    marked = seen.withColumn("changed", F.when(first, F.array().cast("array<string>")).otherwise(differs)).drop("before")
    begins = (F.size("changed") > 0) | (F.row_number().over(order) == 1)
    versions = (marked.withColumn("version", F.sum(begins.cast("int")).over(order).cast("int")).groupBy("CID", "version")
                .agg(F.min("fetched_at").alias("valid_from"), F.max("fetched_at").alias("confirmed_at"),
                     F.min_by(F.struct("now", "changed"), "fetched_at").alias("v")))
    return versions.select("CID", "v.now.*", "version", "valid_from",
                           F.lead("valid_from").over(Window.partitionBy("CID").orderBy("version")).alias("valid_to"), "confirmed_at", "v.changed")


def as_of(versions: DataFrame, when: Column) -> DataFrame:
    """The compound table as it was at a time: one row per compound known by then."""
    valid = (F.col("valid_from") <= when) & (F.col("valid_to").isNull() | (F.col("valid_to") > when))
    return versions.where(valid).drop("version", "valid_from", "valid_to", "changed")


def compound_property_history(spark: SparkSession, root: str) -> DataFrame:
    """When each version of a compound's properties was valid, and what changed."""
    return property_versions(Landed(spark, root).table("compound_props")).select(
        F.col("CID").alias("cid"), "version", "valid_from", "valid_to", "confirmed_at", "changed")


def run_property_history(spark: SparkSession, root: str, path: str) -> int:
    """Write the whole history as a new version of the table at ``path``; returns its rows.

    It is worked out from all landed rows, so rows that land late take their place in it.
    """
    return VersionedTable(spark, path).write(property_versions(Landed(spark, root).table("compound_props")))[1]
