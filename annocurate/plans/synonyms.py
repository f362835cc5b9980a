"""Synonym tables: extraction from both services, fallback, case-insensitive
deduplication and the reverse index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annocurate.operators import dedup
from annocurate.plans.build import Build
from annocurate.sources.sinks import VersionedTable, rewrite_table

JSON_SOURCE = "PubChem JSON"
TEXT_SOURCE = "PubChem text"


def extract_json_synonyms(spark: SparkSession, root: str) -> DataFrame:
    """One row per compound and distinct synonym of the batched JSON service."""
    return Build(spark, root).json_synonyms()


def extract_text_synonyms(spark: SparkSession, root: str) -> DataFrame:
    """One row per compound and distinct non-empty line of the text service."""
    return Build(spark, root).text_synonyms()


def synonyms_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """JSON synonyms, text synonyms for compounds without any, one per case-folded spelling."""
    return Build(spark, root).synonyms().select("pubchem_cid", "synonym", "syn_pos", "origin")


def annotate_cids_synonyms(spark: SparkSession, root: str) -> DataFrame:
    """CID job synonym table, stamped with source and load time."""
    return Build(spark, root).cid_synonyms()


def annotate_names_synonyms(spark: SparkSession, root: str) -> DataFrame:
    """Name job synonym table for compounds reached from dataset drug names."""
    return Build(spark, root).name_synonyms()


def labelled_synonyms(b: Build) -> DataFrame:
    """Synonyms of both services, each labelled with its source, in source order."""
    js = b.json_synonyms().select("synonym", "pubchem_cid", "syn_pos", F.lit(JSON_SOURCE).alias("source"),
                                  F.lit(0).alias("_src"))
    tx = b.text_synonyms().select("synonym", "pubchem_cid", "syn_pos", F.lit(TEXT_SOURCE).alias("source"),
                                  F.lit(1).alias("_src"))
    return js.unionByName(tx)


def without_repeats(rows: DataFrame) -> DataFrame:
    """The first of the labelled synonyms with the same compound, source and
    case-folded spelling, with all columns."""
    first = dedup.keep_first_ignore_case(rows, ["synonym", "pubchem_cid", "source"],
                                         ["_src", "pubchem_cid", "syn_pos", "synonym"])
    return first.select(*rows.columns)


def dedup_synonyms_ignore_case(spark: SparkSession, root: str) -> DataFrame:
    """The first synonym row per compound, source and case-folded synonym."""
    return without_repeats(labelled_synonyms(Build(spark, root))).select("synonym", "pubchem_cid", "source")


def synonym_to_cids(spark: SparkSession, root: str) -> DataFrame:
    """Case-folded synonym to the ascending distinct compounds carrying it."""
    syn = Build(spark, root).synonyms()
    return (syn.groupBy(F.lower("synonym").alias("key"))
            .agg(F.array_sort(F.collect_set("pubchem_cid")).alias("cids"))
            .select("key", F.size("cids").alias("n"), "cids"))


def run_synonym_dedup(spark: SparkSession, root: str, table_dir: str) -> dict:
    """Replace the labelled synonyms under ``table_dir`` by their form without
    repeated spellings, as a new version beside the old one.

    The first run writes the labelled synonyms first. Returns the versions and
    the rows in, out and removed.
    """
    rows = labelled_synonyms(Build(spark, root))
    return rewrite_table(VersionedTable(spark, table_dir), without_repeats, initial=rows)
