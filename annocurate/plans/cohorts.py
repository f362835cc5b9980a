"""Compound cohorts, drug vocabularies and request batches from dataset exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annocurate.operators import cohort, ordering, overlaps
from annocurate.sources import filesystem
from annocurate.sources.landed import Landed
from annocurate.sources.sinks import VersionedTable, append_new_rows


def cohort_cid_union(spark: SparkSession, root: str, datasets: Sequence[str] | None = None) -> DataFrame:
    """Distinct compound IDs cited by any chosen dataset (default all)."""
    return cohort.cohort_union(Landed(spark, root).table("dataset_drugs"), datasets)


def cohort_cid_overlap(spark: SparkSession, root: str, datasets: Sequence[str] | None = None) -> DataFrame:
    """Distinct compound IDs cited by every chosen dataset (default the three largest)."""
    return cohort.cohort_overlap(Landed(spark, root).table("dataset_drugs"), datasets)


def harvest_drug_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct drug names across datasets, legacy names where a dataset has no treatment names."""
    return cohort.vocabulary(Landed(spark, root).table("dataset_drugs"))


def batch_request_keys(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """The ascending cohort CIDs in consecutive batches of ``size``."""
    return ordering.batches(cohort.cohort_union(Landed(spark, root).table("dataset_drugs")), "cid", size)


def run_cohort_lists(spark: SparkSession, root: str, out_dir: str) -> dict[str, int]:
    """Write the cohort's CIDs, the shared CIDs and the drug names as sorted CSV
    lists, each a new version under ``out_dir/<list>``; returns their lengths."""
    lists = {"cid_union": cohort_cid_union, "cid_overlap": cohort_cid_overlap, "drug_names": harvest_drug_vocabulary}
    written = {}
    for name, job in lists.items():
        rows = job(spark, root)
        written[name] = VersionedTable(spark, f"{out_dir}/{name}", "csv").write(rows.orderBy(*rows.columns))[1]
    return written


def compound_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Names that different datasets give to different compounds, for curation:
    each with all its compounds, the datasets that say so and their rows."""
    named = cohort.names_and_cids(Landed(spark, root).table("dataset_drugs"))
    # With two compounds and two datasets, some two datasets disagree.
    disputed = (named.groupBy("name").agg(F.min("cid").alias("a"), F.max("cid").alias("b"),
                                          F.min("dataset").alias("c"), F.max("dataset").alias("d"))
                .where("a <> b and c <> d").select("name"))
    pairs = named.groupBy("name", "cid").agg(F.array_sort(F.collect_set("dataset")).alias("datasets"),
                                             F.count(F.lit(1)).alias("rows"))
    return pairs.join(disputed, "name", "left_semi")


def dataset_overlap_estimates(spark: SparkSession, root: str, sets: Sequence[Sequence[str]] | None = None) -> DataFrame:
    """How many compounds sets of datasets share and have in all, exactly and estimated
    from one small summary per dataset (default: every pair, and all datasets)."""
    drugs = Landed(spark, root).table("dataset_drugs")
    chosen = overlaps.dataset_sets(drugs, sets)
    counts = (chosen.join(overlaps.exact_overlaps(drugs, chosen), "names", "left")
              .join(overlaps.estimated_overlaps(overlaps.summaries(drugs), chosen), "names", "left"))
    return counts.select(F.array_join("names", " | ").alias("datasets"),
                         *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("shared", "combined")),
                         *(F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in ("shared_estimate", "combined_estimate")))


def run_dataset_summaries(spark: SparkSession, root: str, path: str) -> int:
    """Add the summaries of datasets that have none yet to the table at ``path``;
    returns how many. Only the rows of those datasets are summarised."""
    drugs = Landed(spark, root).table("dataset_drugs")
    if filesystem.exists(spark, path):
        drugs = drugs.join(spark.read.parquet(path).select("dataset"), "dataset", "left_anti")
    return append_new_rows(overlaps.summaries(drugs), path, ["dataset"])


# Reference SQL (DuckDB, over views named like the landed tables) stating the
# same results, used to test the jobs above.
DECIMAL_CID_SQL = (r"case when regexp_full_match(trim(pubchem_cid, ' '||chr(9)||chr(13)||chr(10)), "
                   r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
                   r"then cast(trunc(cast(trim(pubchem_cid, ' '||chr(9)||chr(13)||chr(10)) as double)) as bigint) end")

COHORT_CID_UNION_SQL = f"""
select distinct {DECIMAL_CID_SQL} as cid
from dataset_drugs
where {DECIMAL_CID_SQL} is not null
"""

COHORT_CID_OVERLAP_SQL = f"""
with sizes as (select dataset, count(*) n from dataset_drugs group by dataset),
picked as (select dataset from sizes order by n desc, dataset limit 3),
cids as (select distinct dataset, {DECIMAL_CID_SQL} as cid from dataset_drugs
         where dataset in (select dataset from picked) and {DECIMAL_CID_SQL} is not null)
select cid from cids group by cid having count(distinct dataset) = (select count(*) from picked)
"""

HARVEST_DRUG_VOCABULARY_SQL = """
with flags as (select dataset, bool_or(treatment_id is not null) as use_treatment
               from dataset_drugs group by dataset)
select distinct case when f.use_treatment then d.treatment_id else d.drug_name end as drug
from dataset_drugs d join flags f using (dataset)
where (case when f.use_treatment then d.treatment_id else d.drug_name end) is not null
"""
