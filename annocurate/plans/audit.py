"""Audit jobs over landed tables and the compound-side outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annocurate.functions import schemas as S
from annocurate.functions.ids import decimal_to_bigint, text_to_bigint
from annocurate.operators import audits, extract
from annocurate.plans.build import Build
from annocurate.sources.landed import Landed

# Landed tables and the key columns whose duplicates are audited.
LANDED_KEYS = (
    ("compound_props", ("CID",)),
    ("chembl_xref", ("cid",)),
    ("drug_mechanisms", ("molecule_chembl_id", "mec_id")),
    ("cell_records", ("accession",)),
    ("id_lookup", ("namespace", "lookup_key", "pos")),
    ("api_responses", ("endpoint", "request_key", "attempt")),
)

# Landed child-parent key pairs: (child table, column, parent table, column).
LANDED_FOREIGN_KEYS = (
    ("dataset_drugs", "pubchem_cid", "compound_props", "CID"),
    ("chembl_xref", "cid", "compound_props", "CID"),
    ("drug_mechanisms", "parent_molecule_chembl_id", "drug_mechanisms", "molecule_chembl_id"),
    ("cell_name_index", "accession", "cell_records", "accession"),
)

# Compound-side outputs: key columns, and foreign keys (child column, parent, parent column).
OUTPUT_KEYS = {
    "compounds": ("cid",),
    "synonyms": ("synonym", "pubchem_cid", "source"),
    "links": ("pubchem_cid", "bioassay_aid"),
    "assays": ("aid",),
    "toxicity": ("pubchem_cid",),
}
OUTPUT_FOREIGN_KEYS = (
    ("synonyms", "pubchem_cid", "compounds", "cid"),
    ("links", "pubchem_cid", "compounds", "cid"),
    ("links", "bioassay_aid", "assays", "aid"),
    ("toxicity", "pubchem_cid", "compounds", "cid"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def audit_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Surplus identical rows, duplicated keys and surplus key rows per landed table."""
    landed = Landed(spark, root)
    rows = []
    for name, keys in LANDED_KEYS:
        df = landed.table(name)
        rows.append(audits.duplicate_rows(df).crossJoin(audits.duplicate_keys(df, keys))
                    .select(F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                            "surplus_rows", "duplicated_keys", "surplus_key_rows"))
    return _union(rows)


def audit_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """References, broken references and missing keys for landed child-parent pairs."""
    landed = Landed(spark, root)
    rows = []
    for child, col, parent, parent_col in LANDED_FOREIGN_KEYS:
        rows.append(audits.foreign_key(landed.table(child), col, landed.table(parent), parent_col)
                    .select(F.lit(f"{child}.{col}").alias("child"), F.lit(f"{parent}.{parent_col}").alias("parent"),
                            "references", "broken", "distinct_missing", "examples", "more_missing"))
    return _union(rows)


def audit_constraints(spark: SparkSession, root: str) -> DataFrame:
    """What the target schema forbids in the compound and mechanism tables."""
    b = Build(spark, root, materialize=True)
    return audits.constraint_violations(b.compound_table(), S.PUBCHEM_COMPOUNDS).unionByName(
        audits.constraint_violations(b.mechanism_table(), S.CHEMBL_MECHANISM))


def audit_value_types(spark: SparkSession, root: str) -> DataFrame:
    """How many landed texts are lost or altered when they become integer columns."""
    landed = Landed(spark, root)
    responses = landed.table("api_responses")
    aids = extract.summary_rows(responses, {"aid": extract.AID_ALIASES})
    texts = {
        "cid": landed.table("dataset_drugs").select(F.col("pubchem_cid").alias("text"), decimal_to_bigint("pubchem_cid").alias("value")),
        "bioassay_aid": aids.select(F.col("aid").alias("text"), text_to_bigint("aid").alias("value")),
        "dili_severity_grade": extract.severity_texts(responses),
        "chembl_max_phase": extract.phase_texts(responses),
    }
    named = [df.select(F.lit(name).alias("column_name"), "text", F.col("value").cast("bigint").alias("value")) for name, df in texts.items()]
    return audits.value_types(_union(named), list(texts))


def output_tables(b: Build) -> dict[str, DataFrame]:
    return {"compounds": b.cid_compounds(), "synonyms": b.cid_synonyms(), "links": b.cid_links(),
            "assays": b.assay_table(), "toxicity": b.toxicity_table()}


def audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Row counts, duplicate checks and foreign-key checks over the five compound-side outputs.

    Returns ``(table_name, check_name, status, metric, value)``. An empty table
    has 0 rows, which is ``ok``; its other checks, and those against an empty
    parent, are ``skipped`` with value 0."""
    return report_on(output_tables(Build(spark, root, materialize=True)))


def report_on(tables: dict[str, DataFrame]) -> DataFrame:
    """The audit report of the given outputs. Each table costs two grouped
    aggregations (identical rows, keys) and each foreign key one join."""
    per_table = _union([
        audits.duplicate_rows(df, with_rows=True).crossJoin(audits.duplicate_keys(df, OUTPUT_KEYS[name]))
        .select(F.lit(name).alias("table_name"), "rows", "surplus_rows", "duplicated_keys", "surplus_key_rows")
        for name, df in tables.items()])
    sizes = per_table.select(F.col("table_name").alias("_t"), F.col("rows").alias("_rows"))

    def metric(name: str, check: str, col: str) -> Column:
        return F.struct(F.lit(check).alias("check_name"), F.lit(name).alias("metric"), F.col(col).alias("value"))

    table_rows = per_table.select(
        "table_name", (F.col("rows") == 0).alias("_empty"),
        F.explode(F.array(metric("rows", "rows", "rows"), metric("surplus_rows", "duplicate_rows", "surplus_rows"),
                          metric("duplicated_keys", "duplicate_keys", "duplicated_keys"),
                          metric("surplus_rows", "duplicate_keys", "surplus_key_rows"))).alias("m"))
    fk_parts = []
    for child, col, parent, parent_col in OUTPUT_FOREIGN_KEYS:
        fk = audits.foreign_key_counts(tables[child], col, tables[parent], parent_col)
        fk_parts.append(fk.select(F.lit(child).alias("table_name"), F.lit(parent).alias("_parent"),
                                  F.lit(f"foreign_key:{col}->{parent}.{parent_col}").alias("_check"),
                                  "references", "broken", "distinct_missing"))
    fks = (_union(fk_parts)
           .join(sizes.withColumnRenamed("_rows", "_child_rows"), F.col("table_name") == F.col("_t")).drop("_t")
           .join(sizes.withColumnRenamed("_rows", "_parent_rows"), F.col("_parent") == F.col("_t")).drop("_t"))
    fk_rows = fks.select(
        "table_name", ((F.col("_child_rows") == 0) | (F.col("_parent_rows") == 0)).alias("_empty"),
        F.explode(F.array(*[F.struct(F.col("_check").alias("check_name"), F.lit(m).alias("metric"),
                                     F.col(m).alias("value")) for m in ("references", "broken", "distinct_missing")]))
        .alias("m"))
    rows = table_rows.unionByName(fk_rows)
    always_ok = F.col("m.metric").isin("rows", "references")
    skipped = F.col("_empty") & (F.col("m.check_name") != "rows")
    status = (F.when(skipped, "skipped").when(always_ok | (F.col("m.value") == 0), "ok")
              .otherwise("issue"))
    return rows.select("table_name", F.col("m.check_name").alias("check_name"), status.alias("status"),
                       F.col("m.metric").alias("metric"),
                       F.when(skipped, F.lit(0)).otherwise(F.col("m.value")).cast("bigint").alias("value"))
