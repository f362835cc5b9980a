"""Tumour-type jobs: the approved classification release and the flat tree table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annocurate.operators import trees
from annocurate.plans.build import Build
from annocurate.sources import sinks, workspace


def latest_approved_release(spark: SparkSession, root: str) -> DataFrame:
    """The first release, in listed order, described as the latest approved one."""
    return Build(spark, root).latest_release()


def build_tumor_table(spark: SparkSession, root: str) -> DataFrame:
    """The flat, renamed, version-stamped 14-column tumour-type table."""
    return Build(spark, root).tumor_table()


def tumor_types_by_tissue(spark: SparkSession, root: str) -> DataFrame:
    """Tumour types per tissue and tree level."""
    return (Build(spark, root).tumor_table().groupBy("tissue", "level")
            .agg(F.count(F.lit(1)).alias("types"), F.count("external_references").alias("with_references")))


def tumor_cell_lines(b: Build) -> DataFrame:
    """``(code, accession)``: the cell lines whose NCIt disease a tumour type refers to."""
    terms = b.t("tumor_nodes").select("code", F.explode(F.col("externalReferences")["NCI"]).alias("id"))
    lines = b.cell_diseases().where(F.col("source") == "NCIt").select("id", F.col("cellosaurus_accession").alias("accession"))
    return terms.join(lines, "id").select("code", "accession").distinct()


def tumor_type_cell_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every tumour type with its path in the tree, its subtypes at any depth, and the
    cell lines registered for it alone and together with its subtypes."""
    b = Build(spark, root)
    types = b.t("tumor_nodes").select(F.col("code").alias("node"), "name", "parent")
    above = trees.ancestors(types)
    below = above.where(F.col("node") != F.col("ancestor"))
    subtypes = below.groupBy(F.col("ancestor").alias("node")).agg(F.count("*").alias("subtypes"))
    lines = workspace.saved(tumor_cell_lines(b), "tumor_cell_lines").withColumnRenamed("code", "node")
    own = lines.groupBy("node").agg(F.count("*").alias("cell_lines"))
    whole = (lines.unionByName(lines.join(below, "node").select(F.col("ancestor").alias("node"), "accession"))
             .groupBy("node").agg(F.countDistinct("accession").alias("cell_lines_below")))
    out = types.join(trees.paths(types, above), "node")
    for counts in (subtypes, own, whole):
        out = out.join(counts, "node", "left")
    return out.select(F.col("node").alias("code"), "name", "path",
                      *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("subtypes", "cell_lines", "cell_lines_below")))


def write_tumor_table(spark: SparkSession, root: str, path: str) -> int:
    """Write the tumour-type table as headed CSV; returns rows written."""
    return sinks.write_csv(Build(spark, root).tumor_table(), path)
