"""Cell-line jobs: name resolution, accession registration and the flat
cell-line, synonym and disease tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annocurate.plans.build import Build
from annocurate.plans.tumors import tumor_cell_lines
from annocurate.sources import sinks


def cell_name_to_accession(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct requested cell-line name with its registry accession, or null."""
    return Build(spark, root).cell_names()


def new_cell_accessions(spark: SparkSession, root: str) -> DataFrame:
    """Accessions found for requested names that are not registered yet."""
    return Build(spark, root).new_accessions()


def register_cell_accessions(spark: SparkSession, root: str) -> DataFrame:
    """The registered accession list after a run, new ones flagged."""
    b = Build(spark, root)
    known = b.t("cell_records").select(F.col("accession").alias("cellosaurus_id")).distinct()
    return (known.select("cellosaurus_id", F.lit(False).alias("is_new"))
            .unionByName(b.new_accessions().select("cellosaurus_id", F.lit(True).alias("is_new"))))


def run_cell_registration(spark: SparkSession, root: str, list_path: str) -> DataFrame:
    """Append newly found accessions to the list at ``list_path``.

    The list is created on first use; nothing is written when there is
    nothing new, and accessions already on the list are skipped, so a rerun or
    a restart after a stop appends no duplicate. Returns the registered list
    with ``is_new`` set for the accessions this run appended.
    """
    from annocurate.sources import filesystem, workspace
    b = Build(spark, root)
    fresh = b.new_accessions()
    if filesystem.exists(spark, list_path):
        fresh = fresh.join(spark.read.parquet(list_path).select("cellosaurus_id"), "cellosaurus_id", "left_anti")
    # Fix this run's additions in the shared folder before appending, so they
    # can still be reported once the list holds them.
    staged = f"{workspace.run_folder(spark, 'cell_registration')}/fresh"
    fresh.write.parquet(staged)
    fresh = spark.read.parquet(staged)
    sinks.append_new_rows(fresh, list_path, ["cellosaurus_id"])
    registered = b.t("cell_records").select(F.col("accession").alias("cellosaurus_id"))
    if filesystem.exists(spark, list_path):
        registered = registered.unionByName(spark.read.parquet(list_path).select("cellosaurus_id"))
    return (registered.distinct()
            .join(fresh.withColumn("is_new", F.lit(True)), "cellosaurus_id", "left")
            .select("cellosaurus_id", F.coalesce("is_new", F.lit(False)).alias("is_new")))


def build_cell_line_table(spark: SparkSession, root: str) -> DataFrame:
    """The 35-column cell-line table, one row per accession."""
    return Build(spark, root).cell_table()


def build_cell_line_synonyms(spark: SparkSession, root: str) -> DataFrame:
    """One synonym row per cell line and distinct synonym."""
    return Build(spark, root).cell_synonyms()


def build_cell_line_diseases(spark: SparkSession, root: str) -> DataFrame:
    """One disease row per cell line, disease identifier and terminology."""
    return Build(spark, root).cell_diseases().select("cellosaurus_accession", "id", "source", "description")


def cell_line_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per cell line with its sorted synonyms and diseases nested."""
    b = Build(spark, root)
    syn = (b.cell_synonyms().groupBy(F.col("cellosaurus_accession").alias("accession"))
           .agg(F.array_sort(F.collect_list("synonym")).alias("synonyms")))
    dis = (b.cell_diseases().groupBy(F.col("cellosaurus_accession").alias("accession"))
           .agg(F.transform(F.array_sort(F.collect_list(F.struct("source", "id", "description"))),
                            lambda d: F.struct(d["id"].alias("id"), d["source"].alias("source"),
                                               d["description"].alias("description"))).alias("diseases")))
    empty_dis = F.array().cast("array<struct<id:string,source:string,description:string>>")
    return (b.cell_table().select("accession", "cell_line_name")
            .join(syn, "accession", "left").join(dis, "accession", "left")
            .select("accession", "cell_line_name",
                    F.coalesce("synonyms", F.array().cast("array<string>")).alias("synonyms"),
                    F.coalesce("diseases", empty_dis).alias("diseases")))


def annotate_cell_line_lists(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded cell-line name with its registry record, diseases and tumour types.

    ``status`` is ``not found``, ``not registered`` or ``annotated``; ``names`` counts the
    uploaded names that mean the same line, 0 for one that was not found."""
    b = Build(spark, root)
    named = b.cell_names()
    # Names without an accession get keys of their own, so they do not crowd one task.
    found = named.withColumn("key", F.coalesce("accession", F.concat(F.lit("none "), "modified_name")))
    wanted = named.where(F.col("accession").isNotNull()).groupBy(F.col("accession").alias("key")).agg(F.count(F.lit(1)).alias("names"))
    record = (b.cell_table().select(F.col("accession").alias("key"), "cell_line_name", "category", "hierarchy", "caution", "discontinued")
              .withColumn("registered", F.lit(True)))
    diseases = b.cell_diseases().groupBy(F.col("cellosaurus_accession").alias("key")).agg(F.array_sort(F.collect_set("description")).alias("diseases"))
    types = tumor_cell_lines(b).groupBy(F.col("accession").alias("key")).agg(F.array_sort(F.collect_set("code")).alias("tumor_codes"))
    out = found
    for part in (wanted, record, diseases, types):
        out = out.join(part, "key", "left")
    status = F.when(F.col("accession").isNull(), "not found").when(F.col("registered"), "annotated").otherwise("not registered")
    none = F.array().cast("array<string>")
    return out.select("modified_name", status.alias("status"), "accession", "cell_line_name", "category", "hierarchy", "caution", "discontinued",
                      F.coalesce("diseases", none).alias("diseases"), F.coalesce("tumor_codes", none).alias("tumor_codes"),
                      F.coalesce("names", F.lit(0).cast("bigint")).alias("names"))


def run_cell_line_annotation(spark: SparkSession, root: str, path: str) -> dict[str, int]:
    """Write the annotated names as a new version of the table at ``path``; returns the names per status."""
    table = sinks.VersionedTable(spark, path)
    version, _ = table.write(annotate_cell_line_lists(spark, root))
    return {r["status"]: r["count"] for r in table.read(version).groupBy("status").count().collect()}


def cell_lines_by_disease(spark: SparkSession, root: str) -> DataFrame:
    """Registered cell lines per disease term."""
    return (Build(spark, root).cell_diseases().groupBy("source", "id")
            .agg(F.countDistinct("cellosaurus_accession").alias("cell_lines"),
                 F.min("description").alias("description")))


def cascade_delete_cell_lines(spark: SparkSession, root: str, accessions: Iterable[str] | None = None) -> DataFrame:
    """Rows removed and left per table after deleting cell lines with their
    synonyms and diseases (default: discontinued cell lines)."""
    b = Build(spark, root)
    lines = b.cell_table()
    if accessions is None:
        gone = lines.where(F.col("discontinued").isNotNull()).select(F.col("accession").alias("gone"))
    else:
        gone = spark.createDataFrame([(a,) for a in sorted(set(accessions))], "gone string")
    tables = (("cellosaurus_cell_lines", lines, "accession"), ("cell_line_synonyms", b.cell_synonyms(), "cellosaurus_accession"),
              ("cell_line_disease", b.cell_diseases(), "cellosaurus_accession"))
    counts = [table.join(gone, table[key] == gone["gone"], "left")
              .agg(F.count("gone").alias("rows_removed"), (F.count(F.lit(1)) - F.count("gone")).alias("rows_left"))
              .select(F.lit(name).alias("table_name"), "rows_removed", "rows_left") for name, table, key in tables]
    return reduce(DataFrame.unionByName, counts)
