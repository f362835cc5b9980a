"""The identifier resolver: tokenise uploaded inquiry lists and map every
input to compound IDs through five lookups in priority order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annocurate.operators import lookups
from annocurate.operators.closest import closest_texts
from annocurate.sources import lists, sinks, workspace
from annocurate.sources.landed import Landed


def identifier_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Ordered, distinct input identifiers per inquiry file."""
    return lists.inquiry_tokens(Landed(spark, root).table("list_lines"))


def resolved_inputs(landed: Landed) -> DataFrame:
    """Every token of every inquiry file with its resolution."""
    tokens = lists.inquiry_tokens(landed.table("list_lines"))
    resolved = lookups.resolve(tokens, landed.table("id_lookup"))
    return tokens.join(resolved, "input_id", "left")


def report(resolved: DataFrame) -> DataFrame:
    """The per-input report: status, method, joined CIDs, primary CID and reason."""
    return resolved.select(
        "file_name", "input_id", "status", "method",
        F.array_join(F.transform("cids", lambda c: c.cast("string")), ";").alias("mapped_cids"),
        F.get("cids", 0).alias("primary_cid"), "reason")


def resolve_identifier_lists(spark: SparkSession, root: str) -> DataFrame:
    """Every inquiry input with its resolution, unmapped inputs included."""
    return report(resolved_inputs(Landed(spark, root)))


def unmapped_identifier_report(spark: SparkSession, root: str) -> DataFrame:
    """Inquiry inputs that resolved to no compound, with the reason."""
    r = resolved_inputs(Landed(spark, root))
    return (r.where(F.col("status") == "unmapped")
            .select("file_name", "input_id", F.col("first_line").alias("line_no"), "reason"))


def suggest_unmapped_names(spark: SparkSession, root: str, edits: int = 2) -> DataFrame:
    """For inquiry names that resolve to no compound, the closest known names that do.

    Known names are the lookup keys (other than substance numbers) that would be
    mapped as inputs; ``cid`` is the compound a suggestion would get."""
    landed = Landed(spark, root)
    index = landed.table("id_lookup")
    names = (resolved_inputs(landed).where(F.col("status") == "unmapped").select(F.lower("input_id").alias("name")).distinct())
    keys = index.where(F.col("namespace") != lookups.SID_TO_CIDS).select(F.col("lookup_key").alias("input_id")).distinct()
    known = workspace.saved(lookups.resolve(keys, index).where(F.col("status") == "mapped")
                            .select(F.col("input_id").alias("suggestion"), F.get("cids", 0).alias("cid")), "known_names")
    return (closest_texts(workspace.saved(names, "unmapped_names"), known.select("suggestion"), edits)
            .join(known, "suggestion").select("name", "suggestion", "distance", "cid"))


def identifier_resolution_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Inputs processed and mapped per inquiry file and winning method."""
    r = resolved_inputs(Landed(spark, root))
    return (r.groupBy("file_name", "method")
            .agg(F.count(F.lit(1)).alias("inputs"), F.count_if(F.col("status") == "mapped").alias("mapped")))


def lookup_namespace_ids(spark: SparkSession, root: str, namespace: str = lookups.SID_TO_CIDS) -> DataFrame:
    """Per key of one namespace: the ordered distinct IDs and the lookup message."""
    return lookups.lookup_ids(Landed(spark, root).table("id_lookup"), namespace)


def two_hop_sid_cids(spark: SparkSession, root: str,
                     namespace: str = lookups.SUBSTANCE_NAME_TO_SIDS, cap: int = lookups.SID_CAP) -> DataFrame:
    """Per key: its first ``cap`` SIDs, then the CIDs those SIDs reach."""
    return (lookups.two_hop(Landed(spark, root).table("id_lookup"), namespace, cap=cap)
            .select("lookup_key", F.col("sid_count").cast("int").alias("sid_count"), "cids"))


def run_resolver(spark: SparkSession, root: str, out_dir: str) -> dict:
    """Resolve every inquiry file and write the full and unmapped reports.

    Fails when an inquiry file yields no identifier. Returns the inputs
    processed and mapped, counted while the full report is written.
    """
    landed = Landed(spark, root)
    files = lists.lines_under(landed.table("list_lines"), lists.INQUIRY_PREFIX).select("file_name").distinct()
    tokens = lists.inquiry_tokens(landed.table("list_lines"))
    empty = files.join(tokens.select("file_name").distinct(), "file_name", "left_anti").orderBy("file_name").collect()
    if empty:
        raise ValueError(f"inquiry file(s) without any identifier: {[r.file_name for r in empty]}")
    resolved = resolved_inputs(landed).persist()
    try:
        from pyspark.sql import Observation
        obs = Observation("coverage")
        # Observed after the sort, so the sort's sampling pass is not counted.
        full = report(resolved).orderBy("file_name", "input_id").observe(
            obs, F.count(F.lit(1)).alias("processed"), F.count_if(F.col("status") == "mapped").alias("mapped"))
        sinks.write_csv(full, f"{out_dir}/mapped")
        unmapped = (resolved.where(F.col("status") == "unmapped")
                    .select("file_name", "input_id", "reason").orderBy("file_name", "first_line", "token_pos"))
        sinks.write_csv(unmapped, f"{out_dir}/unmapped")
        return {"processed": int(obs.get["processed"]), "mapped": int(obs.get["mapped"])}
    finally:
        resolved.unpersist()


# Reference SQL (DuckDB, over a view named like the landed table) stating the
# same result for the default namespace, used to test the lookup.
LOOKUP_NAMESPACE_IDS_SQL = """
with firsts as (select lookup_key, value, min(pos) as p from id_lookup
                where namespace = 'sid->cids' and value is not null group by lookup_key, value),
keys as (select distinct lookup_key from id_lookup where namespace = 'sid->cids')
select k.lookup_key,
       coalesce(list(f.value order by f.p) filter (where f.value is not null), []::bigint[]) as ids,
       case when count(f.value) > 0 then 'ok' else 'sid->cids returned no CIDs' end as message
from keys k left join firsts f using (lookup_key)
group by k.lookup_key
"""
