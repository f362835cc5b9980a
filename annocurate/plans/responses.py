"""Jobs over the raw landed responses: outcomes, retries, lateness and the lookup index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annocurate.functions.text import strip
from annocurate.operators import extract
from annocurate.operators import responses as R
from annocurate.operators.outages import outages
from annocurate.plans.build import Build
from annocurate.sources.landed import Landed
from annocurate.sources.sinks import write_csv

DAY_MICROS = 24 * 3600 * 1_000_000


def response_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every landed request classified into a usable body or a definite error."""
    found = R.outcomes(Landed(spark, root).table("api_responses"), F.col("body"))
    return found.select("endpoint", "request_key", F.col("content").alias("body"), "error")


def response_retry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint and outcome: requests, landed rows and the largest attempt."""
    out = R.outcomes(Landed(spark, root).table("api_responses"))
    return (out.groupBy("endpoint", F.coalesce("error", F.lit("ok")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("landed_rows").cast("bigint").alias("rows"),
                 F.max("max_attempt").cast("int").alias("max_attempt")))


def service_outages(spark: SparkSession, root: str, gap_minutes: int = 60) -> DataFrame:
    """When each service was down, for how long and how badly."""
    return outages(Landed(spark, root).table("api_responses"), gap_minutes)


def late_landed_responses(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint: rows, rows landed over a day after fetching, and the worst delay in hours."""
    rows = Landed(spark, root).table("api_responses")
    delay = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    return (rows.groupBy("endpoint")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(delay > DAY_MICROS).alias("late"),
                 (F.max(delay) / 3.6e9).cast("double").alias("max_delay_hours")))


def extract_lookup_ids(spark: SparkSession, root: str) -> DataFrame:
    """The ordered ID index read from identifier-lookup responses."""
    return extract.lookup_index(Landed(spark, root).table("api_responses"))


def needed_requests(b: Build) -> DataFrame:
    """``(endpoint, request_key)`` of every request that annotating the cohort takes."""
    per_compound = F.array(*map(F.lit, (extract.SYNONYMS_JSON, extract.ASSAY_SUMMARY, extract.TOXICITY_VIEW)))
    compounds = b.cohort().select(F.explode(per_compound).alias("endpoint"), F.col("cid").cast("string").alias("request_key"))
    molecules = (b.cid_compounds().where(F.col("molecule_chembl_id") != "")
                 .select(F.lit(extract.CHEMBL_MOLECULE).alias("endpoint"), F.col("molecule_chembl_id").alias("request_key")))
    assays = b.cid_links().select(F.lit(extract.ASSAY_DESCRIPTION).alias("endpoint"),
                                  F.col("bioassay_aid").cast("string").alias("request_key"))
    return compounds.unionByName(molecules).unionByName(assays).distinct()


def pending_requests(spark: SparkSession, root: str) -> DataFrame:
    """The requests that the cohort's annotation still lacks, and why: never sent,
    or without a usable answer so far. A definite refusal such as 404 settles one."""
    b = Build(spark, root)
    endpoints = [extract.SYNONYMS_JSON, extract.ASSAY_SUMMARY, extract.TOXICITY_VIEW, extract.CHEMBL_MOLECULE, extract.ASSAY_DESCRIPTION]
    # One request for synonyms names several compounds.
    keys = F.when(F.col("endpoint") == extract.SYNONYMS_JSON, F.transform(F.split("request_key", ","), strip)).otherwise(F.array("request_key"))
    open_errors = F.col("error").isin(R.RETRIES_EXHAUSTED, R.INVALID_JSON)
    answers = (R.outcomes(b.responses(), endpoints=endpoints).select("endpoint", F.explode(keys).alias("request_key"), "error")
               .groupBy("endpoint", "request_key")
               .agg(F.min(F.coalesce(open_errors, F.lit(False))).alias("pending"), F.min("error").alias("reason")))
    # "Invalid JSON" sorts before "Retries exhausted", so it is named if any answer has it.
    return (needed_requests(b).join(answers, ["endpoint", "request_key"], "left")
            .where(F.coalesce("pending", F.lit(True)))
            .select("endpoint", "request_key", F.coalesce("reason", F.lit("never requested")).alias("reason")))


def run_work_list(spark: SparkSession, root: str, out_path: str) -> int:
    """Write the pending requests, sorted, as CSV; returns their number."""
    return write_csv(pending_requests(spark, root).orderBy("endpoint", "request_key"), out_path)


# Reference SQL (DuckDB, over views named like the landed tables) stating the
# same results, used to test the jobs above.
RESPONSE_OUTCOMES_SQL = """
with rows as (select distinct * from api_responses),
keys as (select distinct endpoint, request_key from rows),
deciding as (
  select endpoint, request_key, status, body,
         row_number() over (partition by endpoint, request_key order by fetched_at desc, response_id desc) as r
  from rows
  where attempt <= 6 and status is not null and status not in (429, 500, 502, 503, 504))
select k.endpoint, k.request_key,
       case when d.status = 200 and (k.endpoint = 'pubchem/compound/cid/synonyms/txt'
                                     or coalesce(json_valid(d.body), false)) then d.body end as body,
       case when d.status is null then 'Retries exhausted'
            when d.status = 200 then case when k.endpoint = 'pubchem/compound/cid/synonyms/txt'
                                           or coalesce(json_valid(d.body), false) then null else 'Invalid JSON' end
            when d.status = 404 then '404 (not found)'
            when d.status = 400 then '400 (bad request)'
            else 'HTTP ' || d.status end as error
from keys k left join (select * from deciding where r = 1) d using (endpoint, request_key)
"""

LATE_LANDED_RESPONSES_SQL = """
select endpoint, count(*) as rows,
       count(*) filter (where epoch_us(landed_at) - epoch_us(fetched_at) > 86400000000) as late,
       max(epoch_us(landed_at) - epoch_us(fetched_at)) / 3600000000.0 as max_delay_hours
from api_responses group by endpoint
"""
