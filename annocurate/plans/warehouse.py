"""Loading the ten annotation tables, and jobs over the loaded tables:
mechanisms, profiles, cascading deletes and CSV export."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annocurate.functions import schemas as S
from annocurate.operators import audits
from annocurate.plans.build import Build
from annocurate.sources import sinks, workspace

LOG = logging.getLogger(__name__)
SPECS = {spec.name: spec for spec in S.LOAD_ORDER}


def _counts(tables: list[tuple[str, DataFrame]], column: str, with_order: bool) -> DataFrame:
    out = None
    for order, (name, df) in enumerate(tables, start=1):
        cols = [F.lit(name).alias("table_name")]
        if with_order:
            cols.append(F.lit(order).alias("load_order"))
        row = df.agg(F.count(F.lit(1)).alias(column)).select(*cols, column)
        out = row if out is None else out.unionByName(row)
    return out


def seed_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Rows per table of the ten annotation tables, in load order."""
    return _counts(Build(spark, root, materialize=True).loaded_tables(), "rows_loaded", True)


def run_seed_warehouse(spark: SparkSession, root: str, target: str, jdbc_url: str | None = None,
                       jdbc_properties: dict[str, str] | None = None) -> dict:
    """Build and load the ten tables, parents before children.

    Constraint violations of the compound and mechanism tables are counted
    and logged before anything is written, and returned with the load; so is the
    number of mechanisms dropped because no loaded compound has their molecule. Without ``jdbc_url`` each table is
    written as Parquet under ``target/<table>``; with it, each is appended over
    JDBC and created with its declared column types when absent. Returns
    ``{"violations": [...], "orphan_mechanisms": n, "rows": {table: rows}}``.
    """
    b = Build(spark, root, materialize=True)
    violations = [r.asDict() for r in audits.constraint_violations(b.compound_table(), S.PUBCHEM_COMPOUNDS)
                  .unionByName(audits.constraint_violations(b.mechanism_table(), S.CHEMBL_MECHANISM)).collect()]
    for violation in violations:
        LOG.warning("constraint violation before load: %s", violation)
    orphans = b.t("drug_mechanisms").distinct().count() - b.mechanism_table().count()
    LOG.warning("mechanisms without a loaded compound: %d", orphans)
    rows = {}
    for name, df in b.loaded_tables():
        spec = SPECS[name]
        df = df.select(*spec.names)
        if jdbc_url:
            from pyspark.sql import Observation
            obs = Observation(name)
            sinks.write_jdbc(df.observe(obs, F.count(F.lit(1)).alias("rows")), spec, jdbc_url, jdbc_properties)
            rows[name] = int(obs.get["rows"])
        else:
            rows[name] = sinks.write_parquet(df, f"{target}/{name}")
    return {"violations": violations, "orphan_mechanisms": orphans, "rows": rows}


def load_mechanism_table(spark: SparkSession, root: str) -> DataFrame:
    """Mechanisms of loaded compounds, flattened to the 22-column table."""
    return Build(spark, root).mechanism_table()


def mechanism_action_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per action type: loaded mechanisms, molecules, targets and direct interactions."""
    return (Build(spark, root).mechanism_table().groupBy("action_type")
            .agg(F.count(F.lit(1)).alias("mechanisms"), F.countDistinct("molecule_chembl_id").alias("molecules"),
                 F.countDistinct("target_chembl_id").alias("targets"),
                 F.count_if(F.col("direct_interaction") == 1).alias("direct")))


def compound_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per loaded compound with synonyms, mechanisms, assays and toxicity nested.

    Each child table is aggregated per compound before the joins, so a
    compound with many children never multiplies rows. Synonyms and toxicity
    records are read once, so they are not written out in between."""
    b = Build(spark, root, materialize=True, reread=("cohort", "cid_compounds", "assay_links", "assay_table"))
    compounds = b.compound_table().select("cid", "molecule_chembl_id")
    syn = (b.cid_synonyms().groupBy(F.col("pubchem_cid").alias("cid"))
           .agg(F.array_sort(F.collect_list("synonym")).alias("synonyms")))
    mech = (b.mechanism_table().groupBy(F.col("molecule_chembl_id").alias("_molecule"))
            .agg(F.array_sort(F.collect_list(F.struct(F.col("mec_id"), F.col("action_type"),
                                                      F.col("target_chembl_id")))).alias("mechanisms")))
    assays = (b.purged_links().groupBy(F.col("pubchem_cid").alias("cid"))
              .agg(F.array_sort(F.collect_set("bioassay_aid")).alias("assay_aids")))
    tox = b.toxicity_table().select(F.col("pubchem_cid").alias("cid"), F.struct(
        "dili_severity_grade", "dili_annotation", "hepatotoxicity_likelihood_score").alias("toxicity"))
    tox = tox.groupBy("cid").agg(F.first("toxicity").alias("toxicity"))
    mech_type = "array<struct<mec_id:bigint,action_type:string,target_chembl_id:string>>"
    # Compounds without a ChEMBL ID get keys of their own, so they do not crowd one task.
    molecule = F.coalesce("molecule_chembl_id", F.concat(F.lit("none "), F.col("cid").cast("string")))
    return (compounds.join(syn, "cid", "left").join(mech, molecule == F.col("_molecule"), "left")
            .join(assays, "cid", "left").join(tox, "cid", "left")
            .select("cid", "molecule_chembl_id",
                    F.coalesce("synonyms", F.array().cast("array<string>")).alias("synonyms"),
                    F.coalesce("mechanisms", F.array().cast(mech_type)).alias("mechanisms"),
                    F.coalesce("assay_aids", F.array().cast("array<bigint>")).alias("assay_aids"),
                    "toxicity"))


def cascade_delete(tables: dict[str, DataFrame], cids: DataFrame) -> dict[str, DataFrame]:
    """The loaded tables after deleting the compounds in ``cids`` (column ``cid``)
    and every row that depends on them. Assays are never removed this way."""
    gone = cids.select("cid").distinct()
    by_cid = gone.select(F.col("cid").alias("pubchem_cid"))
    chembl = (tables["pubchem_compounds"].join(gone, "cid", "left_semi")
              .where(F.col("molecule_chembl_id").isNotNull()).select("molecule_chembl_id").distinct())
    out = dict(tables)
    out["pubchem_compounds"] = tables["pubchem_compounds"].join(gone, "cid", "left_anti")
    for name in ("compound_synonyms", "compound_bioassays", "toxicity"):
        out[name] = tables[name].join(by_cid, "pubchem_cid", "left_anti")
    out["chembl_mechanism"] = tables["chembl_mechanism"].join(chembl, "molecule_chembl_id", "left_anti")
    return out


def assay_delete(tables: dict[str, DataFrame], aids: Iterable[int]) -> dict[str, DataFrame]:
    """The loaded tables without the given assays; refused while any link still
    points at one of them. The error gives the number of blocking links and the
    Parquet table, under the session's shared folder, that holds them all."""
    spark = tables["bioassays"].sparkSession
    gone = spark.createDataFrame([(int(a),) for a in aids], "aid bigint")
    blocking = (tables["compound_bioassays"].join(gone.select(F.col("aid").alias("bioassay_aid")),
                                                  "bioassay_aid", "left_semi"))
    if not blocking.isEmpty():
        path = workspace.run_folder(spark, "blocking_links")
        count = sinks.write_parquet(blocking, path)
        raise ValueError(f"assay still linked from compound_bioassays: {count} blocking links, listed in {path}")
    out = dict(tables)
    out["bioassays"] = tables["bioassays"].join(gone, "aid", "left_anti")
    return out


CASCADE_TABLES = ("pubchem_compounds", "compound_synonyms", "compound_bioassays", "toxicity", "chembl_mechanism")


def cascade_delete_compounds(spark: SparkSession, root: str, cids: DataFrame | None = None) -> DataFrame:
    """Rows removed and left per affected table after deleting compounds
    (default: loaded compounds without a ChEMBL ID)."""
    b = Build(spark, root, materialize=True)
    tables = dict(b.loaded_tables())
    if cids is None:
        cids = tables["pubchem_compounds"].where(F.col("molecule_chembl_id").isNull()).select("cid")
    after = cascade_delete(tables, cids)
    out = None
    for name in CASCADE_TABLES:
        row = (tables[name].agg(F.count(F.lit(1)).alias("_before"))
               .crossJoin(after[name].agg(F.count(F.lit(1)).alias("rows_left")))
               .select(F.lit(name).alias("table_name"), (F.col("_before") - F.col("rows_left")).alias("rows_removed"),
                       "rows_left"))
        out = row if out is None else out.unionByName(row)
    return out


def export_loaded_tables_csv(spark: SparkSession, root: str) -> DataFrame:
    """Rows per loaded table, as the CSV export writes them."""
    return _counts(Build(spark, root, materialize=True).loaded_tables(), "rows_written", False)


def run_export_csv(spark: SparkSession, root: str, out_dir: str) -> dict[str, int]:
    """Write one headed UTF-8 CSV output per loaded table as a new version under
    ``out_dir/<table>``; the newest complete version is the current one. Returns
    the rows written per table, counted during the write."""
    return {name: sinks.VersionedTable(spark, f"{out_dir}/{name}", "csv").write(df)[1]
            for name, df in Build(spark, root, materialize=True).loaded_tables()}
