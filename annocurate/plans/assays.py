"""Assay jobs: links from summary tables, assay records and details, the
allow-list, orphan purging and assay reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annocurate.functions import schemas as S
from annocurate.operators import extract
from annocurate.plans.build import Build
from annocurate.sources import workspace
from annocurate.sources.sinks import VersionedTable, rewrite_table, write_parquet

TOP_ASSAYS = 100


def extract_assay_links(spark: SparkSession, root: str) -> DataFrame:
    """Distinct compound-to-assay links read from each summary table's own header."""
    return Build(spark, root).assay_links()


def extract_assay_records(spark: SparkSession, root: str) -> DataFrame:
    """The eleven-column assay record of each successful description response."""
    return Build(spark, root).assay_records().select(*S.BIOASSAYS.names)


def extract_assay_details(spark: SparkSession, root: str) -> DataFrame:
    """First target and depositor source per requested assay; nulls for failures."""
    return Build(spark, root).assay_details()


def build_assay_table(spark: SparkSession, root: str) -> DataFrame:
    """One assay record per distinct assay the compound-assay links mention."""
    return Build(spark, root).assay_table()


def mentioned_assays(links: DataFrame) -> DataFrame:
    """The distinct AIDs of a link table; fails when it has no AID column."""
    if "bioassay_aid" not in links.columns:
        raise ValueError(f"the links have no column bioassay_aid; found {links.columns}")
    return links.select("bioassay_aid").where(F.col("bioassay_aid").isNotNull()).distinct()


def run_assay_table(spark: SparkSession, root: str, links: DataFrame, out_path: str) -> int:
    """Write the records of the assays that ``links`` mention; returns their number."""
    aids = mentioned_assays(links).withColumnRenamed("bioassay_aid", "_key_aid")
    return write_parquet(Build(spark, root).assay_records().join(aids, "_key_aid", "left_semi").select(*S.BIOASSAYS.names), out_path)


def run_orphan_purge(spark: SparkSession, root: str, table_dir: str) -> dict:
    """Replace the compound-assay links under ``table_dir`` by those whose
    compound and assay are both loaded, as a new version beside the old one.

    The first run writes the links first. Returns the versions and the rows in,
    out and removed.
    """
    b = Build(spark, root)
    links = VersionedTable(spark, table_dir)
    return rewrite_table(links, lambda stored: stored.join(b.purged_links(), ["pubchem_cid", "bioassay_aid"], "left_semi"),
                         initial=b.cid_links())


def assay_target_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort compound: its allowed assays, how many of them name a protein
    target, and its rank by that number; equal numbers share a rank."""
    b = Build(spark, root)
    per_cid = (b.cid_links().select("pubchem_cid", "bioassay_aid").distinct()
               .join(b.target_assays().withColumn("named", F.lit(1)), "bioassay_aid", "left")
               .groupBy("pubchem_cid").agg(F.count(F.lit(1)).alias("allowed_assays"), F.count("named").alias("with_target")))
    counted = (b.cohort().select(F.col("cid").alias("pubchem_cid")).join(per_cid, "pubchem_cid", "left")
               .na.fill(0, ["allowed_assays", "with_target"]))
    # One row per number of assays, so the ranks need no sort of all compounds.
    larger = Window.orderBy(F.desc("with_target")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (counted.groupBy("with_target").agg(F.count(F.lit(1)).alias("n"))
             .select("with_target", (1 + F.coalesce(F.sum("n").over(larger), F.lit(0))).alias("rank")))
    return counted.join(ranks, "with_target").select("pubchem_cid", "allowed_assays", "with_target", "rank")


def annotate_cids_assay_links(spark: SparkSession, root: str) -> DataFrame:
    """CID job links for cohort compounds, restricted to the assay allow-list."""
    return Build(spark, root).cid_links()


def annotate_names_assay_links(spark: SparkSession, root: str) -> DataFrame:
    """Name job links with a target label and the assay's first target and source."""
    return Build(spark, root).name_links()


def purge_orphan_links(spark: SparkSession, root: str) -> DataFrame:
    """CID job links whose compound and assay both exist in the cleaned parents."""
    return Build(spark, root).purged_links()


def chembl_max_phase(spark: SparkSession, root: str) -> DataFrame:
    """Highest clinical phase per ChEMBL molecule, truncated to an integer."""
    return Build(spark, root).max_phases()


def assay_sources(spark: SparkSession, root: str) -> DataFrame:
    """Assays per depositing source, with how many name a protein target."""
    t = Build(spark, root).assay_table()
    named = F.coalesce(F.exists(F.split("target_protein_accession", r" \| "), lambda p: p != "NA"), F.lit(False))
    return (t.groupBy("source_name")
            .agg(F.count(F.lit(1)).alias("assays"), F.count_if(named).alias("with_target"),
                 F.count("activity_outcome_method").alias("outcome_known")))


def top_linked_assays(spark: SparkSession, root: str, k: int = TOP_ASSAYS) -> DataFrame:
    """The ``k`` assays linked to the most distinct compounds, with their names."""
    b = Build(spark, root)
    counts = (b.assay_links().groupBy("bioassay_aid")
              .agg(F.countDistinct("pubchem_cid").alias("compounds"))
              .orderBy(F.desc("compounds"), F.asc("bioassay_aid")).limit(k))
    # The window ranks at most k rows.
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("compounds"), F.asc("bioassay_aid"))))
    names = b.assay_table().select(F.col("aid").alias("bioassay_aid"), "assay_name")
    return ranked.join(names, "bioassay_aid", "left").select("rank", "bioassay_aid", "compounds", "assay_name")


def compound_target_potency(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each cohort compound acts on each protein target: the smallest
    and the median concentration per kind of measurement, over its allowed assays."""
    b = Build(spark, root)
    rows = extract.measured_target_rows(b.responses()).join(b.cid_links(), ["pubchem_cid", "bioassay_aid"], "left_semi")
    return (rows.groupBy("pubchem_cid", "target_accession", "activity_name")
            .agg(F.count(F.lit(1)).alias("measurements"), F.countDistinct("bioassay_aid").alias("assays"),
                 F.min("value_um").alias("min_um"), F.median("value_um").alias("median_um")))


def targets_hit_together(spark: SparkSession, root: str, least: int = 2) -> DataFrame:
    """Pairs of protein targets that at least ``least`` compounds act on both.

    ``overlap`` is their share of the compounds that act on either. Targets with fewer
    compounds than that are left out before any pair is made."""
    rows = extract.active_target_rows(Build(spark, root).responses())
    hits = workspace.saved(rows.where(F.col("pubchem_cid").isNotNull()).select("target_accession", "pubchem_cid").distinct(), "target_hits")
    sizes = hits.groupBy("target_accession").agg(F.count(F.lit(1)).alias("compounds")).where(F.col("compounds") >= least)
    hits = hits.join(sizes, "target_accession")
    a, b = (hits.select("pubchem_cid", F.col("target_accession").alias(f"target_{x}"), F.col("compounds").alias(f"compounds_{x}")) for x in "ab")
    pairs = (a.join(b, "pubchem_cid").where(F.col("target_a") < F.col("target_b"))
             .groupBy("target_a", "target_b", "compounds_a", "compounds_b").agg(F.count(F.lit(1)).alias("both")).where(F.col("both") >= least))
    return pairs.select("target_a", "target_b", "both", "compounds_a", "compounds_b",
                        (F.col("both") / (F.col("compounds_a") + F.col("compounds_b") - F.col("both"))).alias("overlap"))


def active_compounds_per_target(spark: SparkSession, root: str) -> DataFrame:
    """Per protein target accession, distinct compounds and assays reported active."""
    rows = extract.active_target_rows(Build(spark, root).responses())
    return (rows.groupBy("target_accession")
            .agg(F.countDistinct("pubchem_cid").alias("compounds"),
                 F.countDistinct("bioassay_aid").alias("assays")))
