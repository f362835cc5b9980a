"""Compound cohorts and drug vocabularies from screening-dataset exports.

``dataset_drugs`` holds one row per exported drug annotation:
``(dataset, row_no, treatment_id, drug_name, pubchem_cid)``. Datasets that
carry no treatment names fall back to their legacy ``drug_name``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annocurate.functions.ids import decimal_to_bigint
from annocurate.functions.text import strip


def chosen(drugs: DataFrame, datasets: Sequence[str] | None) -> DataFrame:
    return drugs if datasets is None else drugs.where(F.col("dataset").isin(list(datasets)))


def cid_rows(drugs: DataFrame) -> DataFrame:
    """``(dataset, row_no, cid)`` for rows whose CID text reads as a number."""
    return (drugs.select("dataset", "row_no", decimal_to_bigint("pubchem_cid").alias("cid"))
            .where(F.col("cid").isNotNull()))


def cohort_union(drugs: DataFrame, datasets: Sequence[str] | None = None) -> DataFrame:
    """Distinct CIDs found in any chosen dataset."""
    return cid_rows(chosen(drugs, datasets)).select("cid").distinct()


def largest_datasets(drugs: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` datasets with the most rows, ties by name (one row each).

    The window runs over one row per dataset, never over data rows."""
    from pyspark.sql import Window
    sizes = drugs.groupBy("dataset").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("n"), F.asc("dataset"))
    return sizes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).select("dataset")


def cohort_overlap(drugs: DataFrame, datasets: Sequence[str] | None = None, k: int = 3) -> DataFrame:
    """Distinct CIDs present in every chosen dataset (default: the ``k`` largest).

    A chosen dataset without a valid CID empties the result."""
    if datasets is None:
        picked = largest_datasets(drugs, k)
    else:
        picked = drugs.sparkSession.createDataFrame([(d,) for d in sorted(set(datasets))], "dataset string")
    needed = picked.agg(F.count(F.lit(1)).alias("needed"))
    per_cid = (cid_rows(drugs.join(picked, "dataset", "left_semi"))
               .groupBy("cid").agg(F.countDistinct("dataset").alias("present")))
    return (per_cid.crossJoin(needed)
            .where(F.col("present") == F.col("needed")).select("cid"))


def _with_name_source(drugs: DataFrame) -> DataFrame:
    """Adds ``use_treatment``: whether the row's dataset has any treatment name."""
    flags = drugs.groupBy(F.col("dataset").alias("_dataset")).agg(F.max(F.col("treatment_id").isNotNull()).alias("use_treatment"))
    # One row per dataset, so the drug rows need no shuffle.
    return drugs.join(F.broadcast(flags), F.col("dataset").eqNullSafe(F.col("_dataset")), "left").drop("_dataset")


def with_names(drugs: DataFrame) -> DataFrame:
    """Adds ``name``: the trimmed drug name from the column that the row's dataset
    uses, null if blank."""
    named = _with_name_source(drugs)
    name = strip(F.when(F.col("use_treatment"), F.col("treatment_id")).otherwise(F.col("drug_name")))
    return named.withColumn("name", F.nullif(name, F.lit(""))).drop("use_treatment")


def vocabulary(drugs: DataFrame) -> DataFrame:
    """Distinct drug names as written (padding and case kept): treatment names,
    or legacy names for datasets without any treatment name."""
    named = _with_name_source(drugs)
    drug = F.when(F.col("use_treatment"), F.col("treatment_id")).otherwise(F.col("drug_name"))
    return named.select(drug.alias("drug")).where(F.col("drug").isNotNull()).distinct()


def drug_names(drugs: DataFrame) -> DataFrame:
    """Distinct trimmed, non-blank drug names for name resolution (``name``)."""
    return with_names(drugs).select("name").where(F.col("name").isNotNull()).distinct()


def first_names(drugs: DataFrame) -> DataFrame:
    """``(cid, mapped_name)``: per CID the trimmed, non-blank name (treatment
    name, else legacy name) of the row with the smallest ``row_no``."""
    name = strip(F.coalesce(F.col("treatment_id"), F.col("drug_name")))
    return (drugs.select(decimal_to_bigint("pubchem_cid").alias("cid"), "row_no", name.alias("name"))
            .where(F.col("cid").isNotNull() & (F.col("name") != ""))
            .groupBy("cid").agg(F.min_by("name", "row_no").alias("mapped_name")))


def citing_datasets(drugs: DataFrame) -> DataFrame:
    """``(cid, datasets, rows)``: sorted distinct datasets citing a CID and the row count."""
    return (cid_rows(drugs).groupBy("cid")
            .agg(F.array_sort(F.collect_set("dataset")).alias("datasets"), F.count(F.lit(1)).alias("rows")))


def names_and_cids(drugs: DataFrame) -> DataFrame:
    """``(dataset, name, cid)`` of every row with both: the name trimmed and in
    lower case, from the column that its dataset uses."""
    named = _with_name_source(drugs)
    name = F.lower(strip(F.when(F.col("use_treatment"), F.col("treatment_id")).otherwise(F.col("drug_name"))))
    return (named.select("dataset", name.alias("name"), decimal_to_bigint("pubchem_cid").alias("cid"))
            .where((F.col("name") != "") & F.col("cid").isNotNull()))
