"""What any set of datasets shares, exactly and from one small summary per dataset.

A summary is a theta sketch: the smallest hashes of a dataset's compounds, a fixed
number at most. Summaries can be united and intersected, so a new dataset needs only
its own, and no dataset is read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annocurate.operators.cohort import cid_rows

# A summary keeps 2 ** 14 hashes (130 KB), which gives a standard error of 0.8% of all
# compounds of the set; smaller datasets are counted exactly.
SUMMARY_BITS = 14


def summaries(drugs: DataFrame) -> DataFrame:
    """``(dataset, summary)`` of each dataset that has a compound."""
    return (cid_rows(drugs).where(F.col("dataset").isNotNull()).groupBy("dataset")
            .agg(F.theta_sketch_agg("cid", SUMMARY_BITS).alias("summary")))


def dataset_sets(drugs: DataFrame, sets: Sequence[Sequence[str]] | None = None) -> DataFrame:
    """``(names)``: each set of two datasets or more once, its names sorted; by default
    every pair of datasets and the set of all."""
    if sets is not None:
        found = drugs.sparkSession.createDataFrame([(sorted(set(s)),) for s in sets], "names array<string>")
    else:
        every = drugs.agg(F.array_sort(F.collect_set("dataset")).alias("all"))
        pairs = F.flatten(F.transform("all", lambda a: F.transform(F.filter("all", lambda b: a < b), lambda b: F.array(a, b))))
        found = every.select(F.explode(F.concat(pairs, F.array("all"))).alias("names"))
    return found.select(F.array_sort("names").alias("names")).where(F.size("names") > 1).distinct()


def exact_overlaps(drugs: DataFrame, sets: DataFrame) -> DataFrame:
    """``(names, shared, combined)``: compounds that all datasets of a set have, and that
    any has; sets without any compound are left out.

    Compounds are first counted by the datasets that have them, so that the sets meet
    these few combinations and not the compounds."""
    found = cid_rows(drugs).where(F.col("dataset").isNotNull())
    combinations = (found.groupBy("cid").agg(F.array_sort(F.collect_set("dataset")).alias("having"))
                    .groupBy("having").agg(F.count("*").alias("compounds")))
    members = sets.select("names", F.explode("names").alias("dataset"))
    met = (combinations.select("having", "compounds", F.explode("having").alias("dataset")).join(members, "dataset")
           .groupBy("names", "having", "compounds").agg(F.count("*").alias("present")))
    return met.groupBy("names").agg(F.sum(F.when(F.col("present") == F.size("names"), F.col("compounds")).otherwise(0)).alias("shared"),
                                    F.sum("compounds").alias("combined"))


def estimated_overlaps(summaries: DataFrame, sets: DataFrame) -> DataFrame:
    """``(names, shared_estimate, combined_estimate)`` from the summaries alone."""
    held = sets.select("names", F.explode("names").alias("dataset")).join(summaries, "dataset")
    return held.groupBy("names").agg(
        F.when(F.count("*") == F.size("names"), F.theta_sketch_estimate(F.theta_intersection_agg("summary"))).otherwise(0).cast("double").alias("shared_estimate"),
        F.theta_sketch_estimate(F.theta_union_agg("summary", SUMMARY_BITS)).cast("double").alias("combined_estimate"))
