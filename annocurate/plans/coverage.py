"""How well dataset drugs and inquiry lists are covered by the annotation tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annocurate.functions import schemas as S
from annocurate.functions.ids import decimal_to_bigint
from annocurate.operators import cohort
from annocurate.plans import resolver
from annocurate.plans.build import Build
from annocurate.sources.sinks import write_parquet

PARTS = ("with_properties", "with_chembl_id", "with_synonyms", "with_assays", "with_mechanism", "with_toxicity")


def _spread(key: Column, by: Column) -> Column:
    """A second join key that keeps rows without a ``key`` from crowding one task."""
    return F.when(key.isNull(), F.xxhash64(by)).otherwise(0)


def map_dataset_drugs(spark: SparkSession, root: str) -> DataFrame:
    """One compound per dataset drug row: the exporter's own, else that of the name
    lookup, else the only one that carries the name as a synonym. ``conflict``
    tells where the exporter and the name lookup disagree."""
    b = Build(spark, root)
    rows = cohort.with_names(b.drugs()).withColumn("given", decimal_to_bigint("pubchem_cid"))
    names = rows.select("name").where(F.col("name").isNotNull()).distinct().withColumn("key", F.lower("name"))
    carriers = (b.synonyms().select(F.lower("synonym").alias("key"), "pubchem_cid")
                .join(names.select("key").distinct(), "key", "left_semi").groupBy("key")
                .agg(F.min("pubchem_cid").alias("carrier"), F.max("pubchem_cid").alias("last"))
                .where(F.col("carrier") == F.col("last")).select("key", "carrier"))
    found = (names.join(b.name_cids().withColumnRenamed("cid", "lookup_cid"), "name", "left").join(carriers, "key", "left")
             .select(F.col("name").alias("_name"), F.lit(0).alias("_spread"), "lookup_cid", "carrier"))
    same = (rows["name"] == found["_name"]) & (_spread(rows["name"], rows["row_no"]) == found["_spread"])
    source = (F.when(F.col("given").isNotNull(), "dataset").when(F.col("lookup_cid").isNotNull(), "name")
              .when(F.col("carrier").isNotNull(), "synonym").otherwise("none"))
    return rows.join(found, same, "left").select(
        "dataset", "row_no", "name", F.coalesce("given", "lookup_cid", "carrier").alias("cid"), source.alias("source"), "lookup_cid",
        F.coalesce(F.col("given") != F.col("lookup_cid"), F.lit(False)).alias("conflict"))


def run_drug_mapping(spark: SparkSession, root: str, out_path: str) -> dict[str, int]:
    """Write the mapping, rows without a compound included; returns the rows per source."""
    write_parquet(map_dataset_drugs(spark, root), out_path)
    return dict(spark.read.parquet(out_path).groupBy("source").count().collect())


def dataset_annotation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: its compounds, and how many of them each annotation table serves."""
    b = Build(spark, root, materialize=True)
    compounds = b.cid_compounds().select("cid", "molecule_chembl_id")
    with_id = compounds.where(F.col("molecule_chembl_id").isNotNull())
    annotated = reduce(Column.__or__, (F.col(c).isNotNull() for c in S.TOXICITY.names if c != "pubchem_cid"))
    served = (compounds, with_id, b.cid_synonyms().select("pubchem_cid"), b.cid_links().select("pubchem_cid"),
              with_id.join(b.mechanism_table(), "molecule_chembl_id", "left_semi").select("cid"),
              b.toxicity_table().where(annotated).select("pubchem_cid"))
    marks = reduce(DataFrame.unionAll, (df.select(F.col(df.columns[0]).alias("cid"), F.lit(part).alias("part"))
                                        for part, df in zip(PARTS, served)))
    per_cid = marks.groupBy("cid").agg(*(F.max(F.col("part") == part).alias(part) for part in PARTS))
    cited = cohort.cid_rows(b.drugs()).select("dataset", "cid").distinct().join(per_cid, "cid", "left")
    counts = cited.groupBy(F.col("dataset").alias("_dataset")).agg(
        F.count(F.lit(1)).alias("compounds"), *(F.count_if(part).alias(part) for part in PARTS),
        F.count_if(reduce(Column.__and__, map(F.col, PARTS))).alias("complete"))
    datasets = b.drugs().groupBy("dataset").agg(F.count_if(decimal_to_bigint("pubchem_cid").isNull()).alias("rows_without_cid"))
    return (datasets.join(counts, F.col("dataset").eqNullSafe(F.col("_dataset")), "left")
            .na.fill(0, ["compounds", *PARTS, "complete"])
            .select("dataset", "compounds", "rows_without_cid", *PARTS, "complete"))


def annotate_inquiry_lists(spark: SparkSession, root: str) -> DataFrame:
    """Every inquiry input with its compound's structure, clinical phase, mechanisms
    and liver-injury annotation; unmapped inputs keep their row."""
    b = Build(spark, root)
    inputs = resolver.report(resolver.resolved_inputs(b.landed)).select("file_name", "input_id", "status", F.col("primary_cid").alias("cid"))
    cids = inputs.select("cid").where(F.col("cid").isNotNull()).distinct()
    compounds = b.enriched(cids.withColumn("mapped_name", F.lit(None).cast("string"))).select(
        "cid", "title", "inchikey", "molecule_chembl_id", "chembl_max_phase", "drug_like")
    counts = b.t("drug_mechanisms").groupBy("molecule_chembl_id").agg(F.countDistinct("mec_id").alias("mechanisms"))
    mechanisms = (compounds.where(F.col("molecule_chembl_id").isNotNull()).select("cid", "molecule_chembl_id")
                  .join(counts, "molecule_chembl_id").select("cid", "mechanisms"))
    injuries = b.toxicity_records().select(F.col("pubchem_cid").alias("cid"), "dili_annotation")
    found = (cids.join(compounds, "cid", "left").join(mechanisms, "cid", "left").join(injuries, "cid", "left")
             .withColumnRenamed("cid", "_cid").withColumn("_spread", F.lit(0)))
    same = (inputs["cid"] == found["_cid"]) & (_spread(inputs["cid"], inputs["input_id"]) == found["_spread"])
    return inputs.join(found, same, "left").select(
        "file_name", "input_id", "status", "cid", "title", "inchikey", "molecule_chembl_id", "chembl_max_phase", "drug_like",
        F.coalesce("mechanisms", F.lit(0)).cast("bigint").alias("mechanisms"), "dili_annotation")


def run_inquiry_annotation(spark: SparkSession, root: str, out_path: str) -> int:
    """Write the annotated inquiry lists; returns the rows written."""
    return write_parquet(annotate_inquiry_lists(spark, root), out_path)
