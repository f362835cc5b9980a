"""Outages of web services: failures with no long quiet gap between them.

Failures are first summed up in slots as long as the gap, since any two within a slot
belong together. Only slots are then put in order, and their number grows with the
time covered, not with the responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from annocurate.operators.responses import UNAVAILABLE_STATUSES


def outages(responses: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """One row per outage: ``(endpoint, started, ended, failures, requests, successes,
    recovered)``.

    A failure belongs to the outage of the one before it if it came at most
    ``gap_minutes`` later. ``successes`` are those between ``started`` and ``ended``, and
    ``recovered`` is the first one after ``ended``. Rows equal in ``response_id`` count once.
    """
    gap = gap_minutes * 60_000_000
    once = (responses.groupBy("response_id").agg(F.any_value(F.struct("endpoint", "request_key", "status", "fetched_at")).alias("r"))
            .select("r.endpoint", "r.request_key", F.unix_micros("r.fetched_at").alias("at"),
                    F.coalesce(F.col("r.status").isin(*UNAVAILABLE_STATUSES), F.lit(True)).alias("failed"), (F.col("r.status") == 200).alias("succeeded"))
            .withColumn("slot", F.floor(F.col("at") / gap)))
    failed, succeeded = F.when(F.col("failed"), F.col("at")), F.when(F.col("succeeded"), F.col("at"))
    slots = once.groupBy("endpoint", "slot").agg(F.min(failed).alias("first"), F.max(failed).alias("last"), F.min(succeeded).alias("success"))
    order = Window.partitionBy("endpoint").orderBy("slot")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    # The first success of a later slot is the least of all that follow.
    placed = slots.withColumn("next_success", F.min("success").over(after)).withColumn("previous", F.max("last").over(before)).where("first is not null")
    begins = F.col("previous").isNull() | (F.col("first") - F.col("previous") > gap)
    numbered = placed.withColumn("outage", F.sum(begins.cast("int")).over(order))
    found = numbered.groupBy("endpoint", "outage").agg(
        F.min("first").alias("started"), F.max("last").alias("ended"), F.max("slot").alias("last_slot"), F.max_by("next_success", "slot").alias("next_success"))
    spans = numbered.groupBy("endpoint", "outage").agg(F.min("slot").alias("a"), F.max("slot").alias("b"))
    covered = spans.select("endpoint", "outage", F.explode(F.sequence("a", "b")).alias("slot")).join(found, ["endpoint", "outage"])
    inside = F.col("at").between(F.col("started"), F.col("ended"))
    counted = (once.where(F.col("failed") | F.col("succeeded")).join(covered, ["endpoint", "slot"]).groupBy("endpoint", "outage").agg(
        F.count_if(F.col("failed") & inside).alias("failures"), F.countDistinct(F.when(F.col("failed") & inside, F.col("request_key"))).alias("requests"),
        F.count_if(F.col("succeeded") & inside).alias("successes"),
        F.min(F.when(F.col("succeeded") & (F.col("at") > F.col("ended")), F.col("at"))).alias("success")))
    return found.join(counted, ["endpoint", "outage"]).select(
        "endpoint", F.timestamp_micros("started").alias("started"), F.timestamp_micros("ended").alias("ended"), "failures", "requests", "successes",
        F.timestamp_micros(F.coalesce("success", "next_success")).alias("recovered"))
