"""The tables of one annotation build, derived lazily from the landed inputs.

``Build`` hands out each derived table as a DataFrame, built once per handle,
so jobs that need the same step (the cohort, the decided responses of an
endpoint, the compound table) share one plan and Spark reuses its exchanges.
Nothing here runs a Spark action unless the build is asked to materialize
shared tables (multi-table jobs do, to compute each shared table once).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annocurate.functions import schemas as S
from annocurate.functions.text import first_before, has_token, strip, strip_quotes
from annocurate.operators import cohort, dedup, extract, lookups
from annocurate.operators.flatten import nested_as_text, nested_as_values
from annocurate.sources import lists, workspace
from annocurate.sources.landed import Landed

DRUG_INFO_TOKEN = "Drug and Medication Information"
SYNONYM_SOURCE = "PubChem"
CELL_SOURCE = "Cellosaurus"
LATEST_APPROVED = "This is the latest approved version for public use."


def run_stamp(as_of: str | None = None) -> Column:
    """One load timestamp for a run: ``as_of`` (UTC text) or the query start,
    truncated to the second. Within one query every row sees the same value."""
    if as_of is not None:
        return F.to_timestamp(F.lit(as_of))
    return F.date_trunc("second", F.current_timestamp())


class Build:
    """Derived tables of one build over the landed tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, as_of: str | None = None, materialize: bool = False,
                 reread: Collection[str] | None = None):
        """``materialize``: write the tables that several outputs share and
        that parse response bodies (the cohort compounds with their phases, the
        synonyms, links, assays and toxicity records) once, as Parquet
        in a fresh run folder under the shared folder (``spark.checkpoint.dir``;
        without it they are recomputed), and read them back, instead of recomputing their JSON parsing and
        joins for every output of a multi-table job. The written tables also
        cut the lineage, so a lost executor recomputes from them.
        ``reread``: the tables to write instead, by the names of their methods, for a
        job that reads others of them only once."""
        self.spark = spark
        self.landed = Landed(spark, root)
        # One load time for every table of the build, however long it runs.
        self.as_of = as_of or workspace.run_timestamp().isoformat(sep=" ")
        # Without a shared folder the shared tables are simply recomputed.
        self.materialize = materialize and workspace.shared_root(spark) is not None
        self._reread = reread
        self._memo: dict[str, DataFrame] = {}
        self._folder = workspace.run_folder(spark, "build") if self.materialize else None

    def _once(self, key: str, build, shared: bool = False) -> DataFrame:
        if key not in self._memo:
            df = build()
            if self.materialize and (shared if self._reread is None else key in self._reread):
                path = f"{self._folder}/{key}"
                df.write.mode("errorifexists").parquet(path)
                df = self.spark.read.parquet(path)
            self._memo[key] = df
        return self._memo[key]

    def t(self, name: str) -> DataFrame:
        return self.landed.table(name)

    def stamp(self) -> Column:
        return run_stamp(self.as_of)

    def responses(self) -> DataFrame:
        return self.t("api_responses")

    # ------------------------------------------------------------ cohort and names

    def drugs(self) -> DataFrame:
        return self.t("dataset_drugs")

    def cohort(self) -> DataFrame:
        """Distinct CIDs cited by any dataset export."""
        return self._once("cohort", lambda: cohort.cohort_union(self.drugs()))

    def name_cids(self) -> DataFrame:
        """``(name, cid)``: dataset drug names resolved to their first CID."""
        return self._once("name_cids", lambda: lookups.first_id_by_name(
            cohort.drug_names(self.drugs()), self.t("id_lookup")))

    # ------------------------------------------------------------ compounds

    def properties(self) -> DataFrame:
        """Latest property row per CID under snake-case names (``cid`` first)."""
        def build():
            latest = dedup.keep_first(self.t("compound_props"), ["CID"], ["fetched_at"], latest=True)
            return latest.select(F.col("CID").alias("cid"),
                                 *[F.col(src).alias(dst) for src, dst, _ in S.PROPERTY_COLUMNS])
        return self._once("properties", build)

    def chembl_ids(self) -> DataFrame:
        """``(cid, molecule_chembl_id)``: the first cross-referenced ID, smallest over rows."""
        return self._once("chembl_ids", lambda: (
            self.t("chembl_xref").select("cid", first_before("chembl_ids").alias("molecule_chembl_id"))
            .groupBy("cid").agg(F.min("molecule_chembl_id").alias("molecule_chembl_id"))))

    def max_phases(self) -> DataFrame:
        return self._once("max_phases", lambda: extract.max_phase(self.responses()))

    def enriched(self, base: DataFrame) -> DataFrame:
        """Properties, ChEMBL ID, phase and drug-likeness for ``(cid, mapped_name)`` rows."""
        phases = self.max_phases().withColumnRenamed("molecule_chembl_id", "_molecule")
        # Compounds without a ChEMBL ID get keys of their own, so they do not crowd one task.
        molecule = F.coalesce("molecule_chembl_id", F.concat(F.lit("none "), F.col("cid").cast("string")))
        out = (base.join(self.properties(), "cid", "inner")
               .join(self.chembl_ids(), "cid", "left")
               .join(phases, molecule == F.col("_molecule"), "left").drop("_molecule")
               .withColumn("drug_like", has_token("annotation_types", DRUG_INFO_TOKEN)))
        return out.select(*S.COMPOUND_OUTPUT_COLUMNS)

    def cid_compounds(self) -> DataFrame:
        """CID job compound table: one row per cohort CID with properties."""
        return self._once("cid_compounds", lambda: self.enriched(
            self.cohort().join(cohort.first_names(self.drugs()), "cid", "left")), shared=True)

    def name_compounds(self) -> DataFrame:
        """Name job compound table: one row per resolved ``(cid, name)``."""
        return self._once("name_compounds", lambda: self.enriched(
            self.name_cids().select("cid", F.col("name").alias("mapped_name"))))

    def clean_steps(self) -> list[tuple[str, DataFrame]]:
        """The cleaning steps of the name job's compounds, each with its output."""
        def build():
            src = self.name_compounds().withColumn("_ord", F.struct("cid", "mapped_name"))
            text = [f.name for f in src.schema.fields if f.dataType.simpleString() == "string"]
            stripped = src.select(*[strip_quotes(c).alias(c) if c in text else F.col(c) for c in src.columns])
            complete = stripped.where((strip("inchikey") != "") & (strip("smiles") != ""))
            merged = dedup.merge_by_key(complete, "inchikey", ["_ord"], "mapped_name")
            merged = merged.select(*S.COMPOUND_OUTPUT_COLUMNS)
            return [("strip_quotes", stripped.drop("_ord")), ("drop_incomplete", complete.drop("_ord")),
                    ("merge_by_structure", merged)]
        if "clean_steps" not in self._memo:
            self._memo["clean_steps"] = build()
        return self._memo["clean_steps"]

    def clean_compounds(self) -> DataFrame:
        return self.clean_steps()[-1][1]

    def compound_table(self) -> DataFrame:
        """The 51-column compound table with load-time defaults."""
        def build():
            src = (self.cid_compounds()
                   .withColumn("fda_approval", F.lit(None).cast("boolean"))
                   .withColumn("date_added", self.stamp()))
            # cid_compounds is one row per CID by construction, so no deduplication shuffle.
            return src.select(*S.PUBCHEM_COMPOUNDS.names)
        return self._once("compound_table", build)

    # ------------------------------------------------------------ synonyms

    def json_synonyms(self) -> DataFrame:
        return self._once("json_synonyms", lambda: extract.json_synonyms(self.responses()))

    def text_synonyms(self) -> DataFrame:
        return self._once("text_synonyms", lambda: extract.text_synonyms(self.responses()))

    def synonyms(self) -> DataFrame:
        """JSON synonyms, text synonyms only for compounds without JSON ones, one
        row per compound and case-folded synonym (first by position)."""
        def build():
            js = self.json_synonyms().withColumn("origin", F.lit("json"))
            tx = (self.text_synonyms().join(js.select("pubchem_cid").distinct(), "pubchem_cid", "left_anti")
                  .withColumn("origin", F.lit("text")))
            both = js.unionByName(tx)
            return (both.groupBy("pubchem_cid", F.lower("synonym").alias("_k"))
                    .agg(F.min(F.struct("syn_pos", "synonym", "origin")).alias("_s"))
                    .select("pubchem_cid", F.col("_s.synonym").alias("synonym"),
                            F.col("_s.syn_pos").alias("syn_pos"), F.col("_s.origin").alias("origin"))
                    .select("synonym", "pubchem_cid", "syn_pos", "origin"))
        return self._once("synonyms", build, shared=True)

    def synonym_rows(self, cids: DataFrame) -> DataFrame:
        """Loadable synonym rows for the compounds in ``cids`` (column ``cid``)."""
        return (self.synonyms().join(cids.select(F.col("cid").alias("pubchem_cid")), "pubchem_cid", "left_semi")
                .select("synonym", "pubchem_cid", F.lit(SYNONYM_SOURCE).alias("source"),
                        self.stamp().alias("version")))

    def cid_synonyms(self) -> DataFrame:
        return self._once("cid_synonyms", lambda: self.synonym_rows(self.cohort()))

    def name_synonyms(self) -> DataFrame:
        return self._once("name_synonyms", lambda: self.synonym_rows(self.name_cids().select("cid")))

    # ------------------------------------------------------------ assays

    def assay_links(self) -> DataFrame:
        return self._once("assay_links", lambda: extract.assay_links(self.responses()), shared=True)

    def allow_list(self) -> DataFrame:
        return self._once("allow_list", lambda: lists.allowlist_aids(self.t("list_lines")))

    def _allow_flags(self) -> DataFrame:
        """One row: whether any allow-list file landed, and whether it holds a valid AID."""
        files = lists.lines_under(self.t("list_lines"), lists.ALLOWLIST_PREFIX).agg(
            (F.count(F.lit(1)) > 0).alias("_has_files"))
        valid = self.allow_list().agg((F.count(F.lit(1)) > 0).alias("_has_valid"))
        return files.crossJoin(valid)

    def allowed(self, links: DataFrame, empty_keeps_all: bool) -> DataFrame:
        """Links whose ``bioassay_aid`` is allowed. Without allow-list files every
        link is kept; with files but no valid AID, all are kept only when
        ``empty_keeps_all``. The flags are one row, joined without a shuffle."""
        marked = (links.join(self.allow_list().select(F.col("aid").alias("bioassay_aid"),
                                                      F.lit(True).alias("_listed")), "bioassay_aid", "left")
                  .crossJoin(F.broadcast(self._allow_flags())))
        keep_all = ~F.col("_has_files")
        if empty_keeps_all:
            keep_all = keep_all | ~F.col("_has_valid")
        return marked.where(keep_all | F.coalesce(F.col("_listed"), F.lit(False))).select(*links.columns)

    def cid_links(self) -> DataFrame:
        return self._once("cid_links", lambda: self.allowed(
            self.assay_links().join(self.cohort().select(F.col("cid").alias("pubchem_cid")),
                                    "pubchem_cid", "left_semi"),
            empty_keeps_all=False).select("pubchem_cid", "bioassay_aid"))

    def assay_details(self) -> DataFrame:
        return self._once("assay_details", lambda: extract.assay_details(self.responses()))

    def name_links(self) -> DataFrame:
        def build():
            links = extract.labelled_assay_links(self.responses()).join(
                self.name_cids().select(F.col("cid").alias("pubchem_cid")).distinct(), "pubchem_cid", "left_semi")
            links = self.allowed(links, empty_keeps_all=True)
            details = self.assay_details().withColumnRenamed("aid", "bioassay_aid")
            return links.join(details, "bioassay_aid", "left").select(
                "pubchem_cid", "bioassay_aid", "bioassay_target_name", "protein_target_name",
                "protein_accession", "source_name", "source_id")
        return self._once("name_links", build)

    def assay_records(self) -> DataFrame:
        return self._once("assay_records", lambda: extract.assay_records(self.responses()))

    def assay_table(self) -> DataFrame:
        """One assay record per distinct AID the links mention."""
        def build():
            aids = self.assay_links().select(F.col("bioassay_aid").alias("_key_aid")).distinct()
            return (self.assay_records().join(aids, "_key_aid", "left_semi").select(*S.BIOASSAYS.names))
        return self._once("assay_table", build, shared=True)

    def target_assays(self) -> DataFrame:
        """The AIDs of loaded assays that name a protein target."""
        named = F.exists(F.split("target_protein_accession", r" \| "), lambda part: part != "NA")
        return self.assay_table().where(named).select(F.col("aid").alias("bioassay_aid")).distinct()

    def purged_links(self) -> DataFrame:
        """CID-job links whose compound and assay both exist."""
        return self._once("purged_links", lambda: (
            self.cid_links().where(F.col("pubchem_cid").isNotNull() & F.col("bioassay_aid").isNotNull())
            .join(self.cid_compounds().select(F.col("cid").alias("pubchem_cid")), "pubchem_cid", "left_semi")
            .join(self.assay_table().select(F.col("aid").alias("bioassay_aid")), "bioassay_aid", "left_semi")
            .select("pubchem_cid", "bioassay_aid")))

    # ------------------------------------------------------------ toxicity

    def toxicity_records(self) -> DataFrame:
        return self._once("toxicity_records", lambda: extract.toxicity(self.responses()))

    def toxicity_table(self) -> DataFrame:
        """A row for every cohort CID, nulls where no record could be read."""
        return self._once("toxicity_table", lambda: (
            self.cohort().select(F.col("cid").alias("pubchem_cid"))
            .join(self.toxicity_records(), "pubchem_cid", "left").select(*S.TOXICITY.names)), shared=True)

    # ------------------------------------------------------------ mechanisms

    def mechanism_table(self) -> DataFrame:
        """Mechanisms of loaded compounds, the variant struct flattened."""
        def build():
            loaded = (self.compound_table().where(F.col("molecule_chembl_id").isNotNull())
                      .select("molecule_chembl_id").distinct())
            rows = self.t("drug_mechanisms").join(loaded, "molecule_chembl_id", "left_semi").distinct()
            flat = [F.col(f"variant_sequence.{f}").alias(f"variant_sequence_{f}") for f in S.VARIANT_SEQUENCE_FIELDS]
            return rows.select(*[c for c in S.CHEMBL_MECHANISM.names if not c.startswith("variant_sequence_")],
                               *flat).select(*S.CHEMBL_MECHANISM.names)
        return self._once("mechanism_table", build)

    # ------------------------------------------------------------ cell lines

    def cell_record(self) -> DataFrame:
        """The latest record per accession."""
        return self._once("cell_record", lambda: dedup.keep_first(
            self.t("cell_records"), ["accession"], ["fetched_at"], latest=True))

    def cell_table(self) -> DataFrame:
        def build():
            rec = self.cell_record().drop("synonyms", "diseases", "fetched_at")
            flat = nested_as_text(rec)
            return flat.select(*[F.col(c) if c in flat.columns else F.lit(None).cast("string").alias(c)
                                 for c in S.CELL_LINE_COLUMNS])
        return self._once("cell_table", build)

    def cell_synonyms(self) -> DataFrame:
        return self._once("cell_synonyms", lambda: (
            self.cell_record().select(F.col("accession").alias("cellosaurus_accession"),
                                      F.explode("synonyms").alias("synonym"))
            .where(strip("synonym") != "").distinct()
            .select("cellosaurus_accession", "synonym", F.lit(CELL_SOURCE).alias("source"),
                    self.stamp().alias("version"))))

    def cell_diseases(self) -> DataFrame:
        def build():
            items = (self.cell_record().select(F.col("accession").alias("cellosaurus_accession"),
                                               F.posexplode("diseases").alias("pos", "d"))
                     .select("cellosaurus_accession", "pos", F.col("d.accession").alias("id"),
                             F.col("d.terminology").alias("source"), F.col("d.label").alias("description"))
                     .where(F.col("id").isNotNull() & F.col("source").isNotNull()))
            return (items.groupBy("cellosaurus_accession", "id", "source")
                    .agg(F.min_by("description", "pos").alias("description")))
        return self._once("cell_diseases", build)

    def cell_names(self) -> DataFrame:
        return self._once("cell_names", lambda: lookups.cell_accessions(
            lists.cell_line_names(self.t("list_lines")), self.t("cell_name_index")))

    def new_accessions(self) -> DataFrame:
        return self._once("new_accessions", lambda: (
            self.cell_names().where(F.col("accession").isNotNull())
            .select(F.col("accession").alias("cellosaurus_id")).distinct()
            .join(self.t("cell_records").select(F.col("accession").alias("cellosaurus_id")),
                  "cellosaurus_id", "left_anti")))

    # ------------------------------------------------------------ tumour types

    def latest_release(self) -> DataFrame:
        """Exactly one row: the first release (by list position) described as the
        latest approved one, or nulls."""
        def build():
            from annocurate.functions.text import strip_markup
            rel = self.t("tumor_releases")
            hit = F.when(strip_markup("description") == LATEST_APPROVED,
                         F.struct("api_identifier", "release_date"))
            return (rel.agg(F.min_by(hit, F.when(hit.isNotNull(), F.col("list_pos"))).alias("_r"))
                    .select(F.col("_r.api_identifier").alias("api_identifier"),
                            F.date_format(F.try_to_timestamp(F.col("_r.release_date"), F.lit("yyyy-MM-dd")),
                                          "yyyy-MM-dd").alias("release_date")))
        return self._once("latest_release", build)

    def tumor_table(self) -> DataFrame:
        def build():
            nodes = nested_as_values(self.t("tumor_nodes")).withColumnsRenamed(
                {"mainType": "main_type", "parent": "parent_code", "externalReferences": "external_references"})
            version = self.latest_release().select(F.col("api_identifier").alias("version_api_identifier"),
                                                   F.col("release_date").alias("version_release_date"))
            return (nodes.crossJoin(F.broadcast(version)).withColumn("created_at", self.stamp())
                    .select(*S.ONCOTREE.names))
        return self._once("tumor_table", build)

    # ------------------------------------------------------------ loaded tables

    def loaded_tables(self) -> list[tuple[str, DataFrame]]:
        """The ten tables as loaded, parents before children."""
        compounds = self.compound_table()
        cids = compounds.select("cid")
        return [
            ("pubchem_compounds", compounds),
            ("compound_synonyms", self.synonym_rows(cids).join(
                cids.select(F.col("cid").alias("pubchem_cid")), "pubchem_cid", "left_semi")),
            ("bioassays", self.assay_table()),
            ("compound_bioassays", self.purged_links().select(*S.COMPOUND_BIOASSAYS.names)),
            ("toxicity", self.toxicity_table().join(cids.select(F.col("cid").alias("pubchem_cid")),
                                                    "pubchem_cid", "left_semi")),
            ("chembl_mechanism", self.mechanism_table()),
            ("cellosaurus_cell_lines", self.cell_table()),
            ("cell_line_synonyms", self.cell_synonyms()),
            ("cell_line_disease", self.cell_diseases().select(*S.CELL_LINE_DISEASE.names)),
            ("oncotree", self.tumor_table()),
        ]
