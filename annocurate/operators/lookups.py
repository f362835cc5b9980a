"""Identifier lookups against the landed lookup index, and the five-step resolver.

The index holds one row per ``(namespace, lookup_key, pos)`` with an ID in
``value`` (null when the service answered "none"). Every lookup is a join on
the key, so resolving a million identifiers costs a few shuffles instead of a
million requests. Lookups are first restricted (semi-join) to the keys that
are asked for, so the index side of each join only ships rows that can match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annocurate.functions.ids import is_ascii_digits
from annocurate.functions.text import strip

SID_TO_CIDS = "sid->cids"
COMPOUND_NAME_TO_CIDS = "compound name->cids"
SUBSTANCE_NAME_TO_CIDS = "substance name->cids"
SUBSTANCE_NAME_TO_SIDS = "substance name->sids"
REGISTRY_TO_SIDS = "xref/RegistryID->sids"
NAMESPACES = (SID_TO_CIDS, COMPOUND_NAME_TO_CIDS, SUBSTANCE_NAME_TO_CIDS, SUBSTANCE_NAME_TO_SIDS, REGISTRY_TO_SIDS)

# The resolver's steps in priority order: (step, first namespace, method, two-hop?).
STEPS = (
    (1, SID_TO_CIDS, "substance/sid", False),
    (2, COMPOUND_NAME_TO_CIDS, "compound/name", False),
    (3, SUBSTANCE_NAME_TO_CIDS, "substance/name->cids", False),
    (4, SUBSTANCE_NAME_TO_SIDS, "substance/name->sids->cids", True),
    (5, REGISTRY_TO_SIDS, "substance/xref/RegistryID->sids->cids", True),
)
SID_CAP = 25
NOT_FOUND = "404 (not found)"
SIDS_WITHOUT_CIDS = "Found SID(s) but no CID mapping"


def _what(namespace: str) -> str:
    return "SIDs" if namespace.endswith("sids") else "CIDs"


def ordered_distinct(values: Column, order: Column) -> Column:
    """Aggregate: non-null ``values`` ordered by ``order``, first occurrences kept."""
    pairs = F.array_sort(F.collect_list(F.when(values.isNotNull(), F.struct(order.alias("o"), values.alias("v")))))
    return F.array_distinct(F.transform(pairs, lambda p: p["v"]))


def lookup_ids(index: DataFrame, namespace: str, keys: DataFrame | None = None) -> DataFrame:
    """``(lookup_key, ids, message)`` for each key of ``namespace``.

    ``ids`` are the non-null values in ``pos`` order with repeats dropped;
    ``message`` is ``ok`` or ``<namespace> returned no CIDs`` (``SIDs``).
    ``keys`` (one column ``lookup_key``) restricts the keys looked at.
    """
    rows = index.where(F.col("namespace") == namespace).select("lookup_key", "pos", "value")
    if keys is not None:
        rows = rows.join(keys.select("lookup_key").distinct(), "lookup_key", "left_semi")
    return (rows.groupBy("lookup_key").agg(ordered_distinct(F.col("value"), F.col("pos")).alias("ids"))
            .select("lookup_key", "ids",
                    F.when(F.size("ids") > 0, F.lit("ok"))
                    .otherwise(F.lit(f"{namespace} returned no {_what(namespace)}")).alias("message")))


def two_hop(index: DataFrame, namespace: str, keys: DataFrame | None = None, cap: int = SID_CAP) -> DataFrame:
    """``(lookup_key, sid_count, cids, message)``: each key's first ``cap``
    distinct SIDs in ``namespace``, then those SIDs' CIDs, distinct, ordered by
    SID position and then CID position. The cap applies before the second hop.
    """
    first = lookup_ids(index, namespace, keys).withColumn("sids", F.slice("ids", 1, cap))
    hops = first.select("lookup_key", F.posexplode("sids").alias("sid_pos", "sid"))
    sid_keys = hops.select(F.col("sid").cast("string").alias("lookup_key")).distinct()
    second = (index.where(F.col("namespace") == SID_TO_CIDS)
              .join(sid_keys, "lookup_key", "left_semi")
              .select(F.col("lookup_key").alias("sid_key"), "pos", "value"))
    reached = (hops.join(second, hops["sid"].cast("string") == second["sid_key"], "inner")
               .groupBy("lookup_key")
               .agg(ordered_distinct(F.col("value"), F.struct("sid_pos", "pos")).alias("cids")))
    return (first.join(reached, "lookup_key", "left")
            .select("lookup_key", F.size("sids").alias("sid_count"),
                    F.coalesce("cids", F.array().cast("array<bigint>")).alias("cids"), "message"))


def resolve(inputs: DataFrame, index: DataFrame) -> DataFrame:
    """Resolve each distinct ``input_id`` through the five steps.

    Returns ``(input_id, status, method, cids, reason)``. The first step
    giving any CID wins. A miss is ``unmapped`` with ``Found SID(s) but no CID
    mapping`` when step 5 found SIDs (method of step 5), else method ``none``
    and the first-hop messages joined by ``"; "`` (step 1 only for all-digit
    inputs). A key absent from the index reads as ``failed: 404 (not found)``.
    """
    ids = inputs.select("input_id").distinct().select(
        "input_id", F.lower("input_id").alias("lookup_key"), is_ascii_digits("input_id").alias("digits"))
    keys = ids.select("lookup_key")
    per_step = []
    for step, ns, method, hop in STEPS:
        if hop:
            found = two_hop(index, ns, keys).select(
                "lookup_key", F.col("cids").alias("c"), (F.col("sid_count") > 0).alias("s"), F.col("message").alias("m"))
        else:
            found = lookup_ids(index, ns, keys).select(
                "lookup_key", F.col("ids").alias("c"), F.lit(False).alias("s"), F.col("message").alias("m"))
        per_step.append(found.select("lookup_key", F.lit(step).alias("step"), "c", "s", "m"))
    found = per_step[0]
    for other in per_step[1:]:
        found = found.unionByName(other)
    # One row per key with a struct per step; a step without a row stays null.
    by_key = found.groupBy("lookup_key").agg(*[
        F.max(F.when(F.col("step") == step, F.struct("c", "s", "m"))).alias(f"s{step}")
        for step, _, _, _ in STEPS])
    joined = ids.join(by_key, "lookup_key", "left")

    def step_cids(step: int) -> Column:
        c = F.col(f"s{step}.c")
        ok = F.coalesce(F.size(c) > 0, F.lit(False))
        return ok if step != 1 else ok & F.col("digits")

    def message(step: int, ns: str) -> Column:
        return F.coalesce(F.col(f"s{step}.m"), F.lit(f"{ns} failed: {NOT_FOUND}"))

    winner = None
    for step, _, _, _ in reversed(STEPS):
        winner = F.when(step_cids(step), F.lit(step)) if winner is None \
            else F.when(step_cids(step), F.lit(step)).otherwise(winner)
    methods = F.create_map(*[x for step, _, method, _ in STEPS for x in (F.lit(step), F.lit(method))])
    cids = F.coalesce(*[F.when(F.col("_win") == step, F.col(f"s{step}.c")) for step, _, _, _ in STEPS])
    step5_sids = F.coalesce(F.col("s5.s"), F.lit(False))
    messages = F.concat_ws("; ", F.when(F.col("digits"), message(1, SID_TO_CIDS)),
                           *[message(step, ns) for step, ns, _, _ in STEPS[1:]])
    return (joined.withColumn("_win", winner)
            .select("input_id",
                    F.when(F.col("_win").isNotNull(), "mapped").otherwise("unmapped").alias("status"),
                    F.when(F.col("_win").isNotNull(), methods[F.col("_win")])
                    .when(step5_sids, F.lit(STEPS[4][2])).otherwise(F.lit("none")).alias("method"),
                    F.coalesce(cids, F.array().cast("array<bigint>")).alias("cids"),
                    F.when(F.col("_win").isNotNull(), F.lit(None).cast("string"))
                    .when(step5_sids, F.lit(SIDS_WITHOUT_CIDS)).otherwise(messages).alias("reason")))


def first_id_by_name(names: DataFrame, index: DataFrame, namespace: str = COMPOUND_NAME_TO_CIDS,
                     name_col: str = "name") -> DataFrame:
    """``(name, cid)``: the non-null value with the smallest ``pos`` where
    ``lookup_key = lower(name)``; names without one are dropped."""
    keyed = names.select(name_col, F.lower(name_col).alias("lookup_key"))
    rows = (index.where((F.col("namespace") == namespace) & F.col("value").isNotNull())
            .join(keyed.select("lookup_key").distinct(), "lookup_key", "left_semi")
            .groupBy("lookup_key").agg(F.min_by("value", "pos").alias("cid")))
    return keyed.join(rows, "lookup_key", "inner").select(name_col, "cid")


def cell_accessions(names: DataFrame, cell_index: DataFrame, name_col: str = "modified_name") -> DataFrame:
    """``(name, accession)``: the non-null accession with the smallest ``pos``
    (ties: smaller accession) among index rows whose trimmed, lower-cased
    ``query_name`` equals the trimmed, lower-cased name; null when none."""
    keyed = names.select(name_col, F.lower(strip(name_col)).alias("_k"))
    best = (cell_index.where(F.col("accession").isNotNull())
            .select(F.lower(strip("query_name")).alias("_k"), "pos", "accession")
            .join(keyed.select("_k").distinct(), "_k", "left_semi")
            .groupBy("_k").agg(F.min(F.struct("pos", "accession")).alias("_best")))
    return keyed.join(best, "_k", "left").select(name_col, F.col("_best.accession").alias("accession"))
