"""Compound tables: the CID and name annotation jobs, the cleaning job and
their reports.

Each public function takes ``(spark, root)``, where ``root`` is the folder of
landed tables, and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annocurate.functions import schemas as S
from annocurate.functions.text import first_before, has_token, strip, strip_quotes as strip_quotes_expr
from annocurate.operators import audits, cohort, dedup
from annocurate.plans.build import DRUG_INFO_TOKEN, Build
from annocurate.plans.cohorts import DECIMAL_CID_SQL
from annocurate.sources.landed import Landed

# Properties fetched from here on are merged into the loaded ones.
REFRESHED_SINCE = "2026-01-01T00:00:00Z"
# Text columns of the property table shown by the quote-stripping job.
QUOTED_COLUMNS = ("Title", "IUPACName", "InChIKey", "SMILES", "AnnotationTypes")


def name_to_first_cid(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trimmed dataset drug names resolved to their first compound ID."""
    return Build(spark, root).name_cids()


def annotate_cids_compounds(spark: SparkSession, root: str) -> DataFrame:
    """CID job compound table: every cohort compound with a property record."""
    return Build(spark, root).cid_compounds()


def annotate_names_compounds(spark: SparkSession, root: str) -> DataFrame:
    """Name job compound table: one row per resolved (cid, name)."""
    return Build(spark, root).name_compounds()


def clean_compound_table(spark: SparkSession, root: str) -> DataFrame:
    """The name job's compounds with quotes stripped, incomplete rows dropped
    and rows sharing an InChIKey merged."""
    return Build(spark, root).clean_compounds()


def row_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Rows in, out and removed for each step of the compound cleaning job."""
    b = Build(spark, root)
    steps = b.clean_steps()
    counts = None
    inputs = [b.name_compounds()] + [df for _, df in steps[:-1]]
    for no, ((name, out), src) in enumerate(zip(steps, inputs), start=1):
        row = (src.agg(F.count(F.lit(1)).alias("rows_in"))
               .crossJoin(out.agg(F.count(F.lit(1)).alias("rows_out")))
               .select(F.lit(name).alias("step"), F.lit(no).alias("step_no"), "rows_in", "rows_out",
                       (F.col("rows_in") - F.col("rows_out")).alias("rows_removed")))
        counts = row if counts is None else counts.unionByName(row)
    return counts


def merge_by_structure(spark: SparkSession, root: str) -> DataFrame:
    """Property rows grouped by exact InChIKey with their titles merged."""
    props = Landed(spark, root).table("compound_props")
    merged = dedup.merge_by_key(props.select("InChIKey", "CID", "fetched_at", "Title"), "InChIKey",
                                ["CID", "fetched_at", "Title"], "Title")
    return merged.select(F.col("InChIKey").alias("inchikey"), F.col("CID").alias("cid"),
                         F.col("_group_size").alias("group_size"), F.col("Title").alias("names"))


def drop_incomplete_compounds(spark: SparkSession, root: str) -> DataFrame:
    """Property rows carrying both a structure key and a structure string."""
    props = Landed(spark, root).table("compound_props")
    return (props.where((strip("InChIKey") != "") & (strip("SMILES") != ""))
            .select(F.col("CID").alias("cid"), "fetched_at", F.col("InChIKey").alias("inchikey"),
                    F.col("SMILES").alias("smiles")))


def strip_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Property text columns with every double quote removed and trimmed."""
    props = Landed(spark, root).table("compound_props")
    return props.select(F.col("CID").alias("cid"), "fetched_at",
                        *[strip_quotes_expr(c).alias(S.PROPERTY_RENAMES[c]) for c in QUOTED_COLUMNS])


def character_volume(spark: SparkSession, root: str) -> DataFrame:
    """Characters per text column of the property table before and after quote stripping."""
    return audits.character_volume(Landed(spark, root).table("compound_props"))


def duplicate_key_examples(spark: SparkSession, root: str) -> DataFrame:
    """The first ten repeated CIDs of the property table by first appearance."""
    props = Landed(spark, root).table("compound_props")
    return (audits.first_duplicates(props, "CID", "fetched_at")
            .select(F.col("CID").alias("cid"), "rows", "first_seen"))


def drug_like_flag(spark: SparkSession, root: str) -> DataFrame:
    """Property rows flagged when their annotation types include drug information."""
    props = Landed(spark, root).table("compound_props")
    return props.select(F.col("CID").alias("cid"), "fetched_at", F.col("AnnotationTypes").alias("annotation_types"),
                        has_token("AnnotationTypes", DRUG_INFO_TOKEN).alias("drug_like"))


def first_chembl_id(spark: SparkSession, root: str) -> DataFrame:
    """Each cross-reference row with its first ChEMBL ID."""
    xref = Landed(spark, root).table("chembl_xref")
    return xref.select("cid", "chembl_ids", first_before("chembl_ids").alias("molecule_chembl_id"))


def load_compound_table(spark: SparkSession, root: str) -> DataFrame:
    """The CID job's compounds aligned to the 51-column compound table."""
    return Build(spark, root).compound_table()


def compounds_without_properties(spark: SparkSession, root: str) -> DataFrame:
    """Cohort compounds the property service never returned, with citing datasets."""
    b = Build(spark, root)
    missing = b.cohort().join(b.t("compound_props").select(F.col("CID").alias("cid")), "cid", "left_anti")
    return missing.join(cohort.citing_datasets(b.drugs()), "cid", "inner").select("cid", "datasets", "rows")


def compounds_by_phase(spark: SparkSession, root: str) -> DataFrame:
    """Cohort compounds counted by clinical phase and drug-likeness."""
    return (Build(spark, root).cid_compounds().groupBy("chembl_max_phase", "drug_like")
            .agg(F.count(F.lit(1)).alias("compounds"),
                 F.count("molecule_chembl_id").alias("with_chembl_id")))


def structures_in_allowed_assays(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct structure of the cleaned compounds, its names, and the
    number of allowed assays its kept compound is linked to."""
    b = Build(spark, root)
    links = b.allowed(b.assay_links(), empty_keeps_all=False)
    counts = links.groupBy(F.col("pubchem_cid").alias("cid")).agg(
        F.countDistinct("bioassay_aid").alias("allowed_assays"))
    return (b.clean_compounds().select("inchikey", "cid", "mapped_name")
            .join(counts, "cid", "left")
            .select("inchikey", "cid", "mapped_name",
                    F.coalesce("allowed_assays", F.lit(0)).cast("bigint").alias("allowed_assays")))


def compare_compounds(loaded: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of property rows into the loaded ones.

    Per CID the latest row of the batch wins over the latest loaded one. Returns
    the merged row with ``status`` (``inserted``, ``updated``, ``unchanged``, or
    ``kept`` if the batch lacks the CID) and ``changed``, the properties that an
    update changes. Two nulls are equal.
    """
    columns = [c for c in loaded.columns if c != "CID"]
    both = (loaded.select("CID", F.struct(*columns).alias("row"), F.lit(False).alias("fresh"))
            .unionByName(batch.select("CID", F.struct(*columns).alias("row"), F.lit(True).alias("fresh"))))
    at = F.col("row.fetched_at")
    found = both.groupBy("CID").agg(F.max_by("row", F.when(~F.col("fresh"), at)).alias("old"),
                                    F.max_by("row", F.when(F.col("fresh"), at)).alias("new"))
    differing = F.array_compact(F.array(*(F.when(~F.col("new")[c].eqNullSafe(F.col("old")[c]), F.lit(c))
                                          for c in columns if c != "fetched_at")))
    known = F.col("old").isNotNull() & F.col("new").isNotNull()
    changed = F.when(known, differing).otherwise(F.array().cast("array<string>"))
    status = (F.when(F.col("new").isNull(), "kept").when(F.col("old").isNull(), "inserted")
              .when(F.size("changed") > 0, "updated").otherwise("unchanged"))
    return (found.where(F.col("old").isNotNull() | F.col("new").isNotNull()).withColumn("changed", changed)
            .select("CID", F.coalesce("new", "old").alias("row"), status.alias("status"), "changed")
            .select("CID", "row.*", "status", "changed"))


def _split_by_fetch(spark: SparkSession, root: str, since: str) -> tuple[DataFrame, DataFrame]:
    props, start = Landed(spark, root).table("compound_props"), F.lit(since).cast("timestamp")
    return props.where(F.col("fetched_at") < start), props.where(F.col("fetched_at") >= start)


def refresh_compound_table(spark: SparkSession, root: str, since: str = REFRESHED_SINCE) -> DataFrame:
    """Which compounds do the properties fetched from ``since`` on add or change,
    and in what?"""
    return compare_compounds(*_split_by_fetch(spark, root, since)).select(
        F.col("CID").alias("cid"), "fetched_at", "status", "changed")


def run_compound_refresh(spark: SparkSession, root: str, table_dir: str, since: str = REFRESHED_SINCE) -> dict:
    """Merge the properties fetched from ``since`` on into the table under
    ``table_dir``, as a new version beside the old one.

    The first run writes the earlier properties first. Merging a batch again
    changes nothing. Returns the versions and the rows in, out and removed.
    """
    from annocurate.sources import sinks
    earlier, batch = _split_by_fetch(spark, root, since)
    return sinks.rewrite_table(sinks.VersionedTable(spark, table_dir),
                               lambda loaded: compare_compounds(loaded, batch).select(*loaded.columns),
                               initial=dedup.keep_first(earlier, ["CID"], ["fetched_at"], latest=True))


def run_name_job(spark: SparkSession, root: str, out_dir: str) -> dict[str, int]:
    """Write the name job's compound, synonym and assay-link tables as CSV.

    Fails when no dataset drug name resolves to a compound. Returns rows written.
    """
    b = Build(spark, root, materialize=True)
    if b.name_cids().isEmpty():
        raise ValueError("no drug name resolved to a compound ID")
    from annocurate.sources import sinks
    return {"compounds": sinks.write_csv(b.name_compounds(), f"{out_dir}/compounds"),
            "synonyms": sinks.write_csv(b.name_synonyms(), f"{out_dir}/synonyms"),
            "assay_links": sinks.write_csv(b.name_links(), f"{out_dir}/assay_links")}


def run_cleaning_job(spark: SparkSession, root: str, table_dir: str) -> list[dict]:
    """Clean the name job's compounds into a new version of the table kept under
    ``table_dir`` (the previous version stays readable) and report rows in and
    out of each step."""
    from annocurate.sources import sinks
    b = Build(spark, root, materialize=True)
    table = sinks.VersionedTable(spark, table_dir)
    if table.current() is None:
        table.write(b.name_compounds())
    table.write(b.clean_compounds())
    return [r.asDict() for r in row_accounting(spark, root).orderBy("step_no").collect()]


# Reference SQL (DuckDB, over views named like the landed tables) stating the
# same results, used to test the jobs above.
_WS = "' '||chr(9)||chr(13)||chr(10)"

DROP_INCOMPLETE_COMPOUNDS_SQL = f"""
select CID as cid, fetched_at, InChIKey as inchikey, SMILES as smiles
from compound_props
where trim(InChIKey, {_WS}) <> '' and trim(SMILES, {_WS}) <> ''
"""

STRIP_QUOTES_SQL = f"""
select CID as cid, fetched_at,
       trim(replace(Title, '"', ''), {_WS}) as title,
       trim(replace(IUPACName, '"', ''), {_WS}) as iupac_name,
       trim(replace(InChIKey, '"', ''), {_WS}) as inchikey,
       trim(replace(SMILES, '"', ''), {_WS}) as smiles,
       trim(replace(AnnotationTypes, '"', ''), {_WS}) as annotation_types
from compound_props
"""

DRUG_LIKE_FLAG_SQL = f"""
select CID as cid, fetched_at, AnnotationTypes as annotation_types,
       coalesce(list_bool_or(list_transform(string_split(AnnotationTypes, '|'),
                                            lambda t: lower(trim(t, {_WS})) = 'drug and medication information')),
                false) as drug_like
from compound_props
"""

FIRST_CHEMBL_ID_SQL = """
select cid, chembl_ids,
       case when chembl_ids is null or chembl_ids = '' then null else split_part(chembl_ids, ';', 1) end
         as molecule_chembl_id
from chembl_xref
"""

DUPLICATE_KEY_EXAMPLES_SQL = """
select CID as cid, count(*) as rows, min(fetched_at) as first_seen
from compound_props group by CID having count(*) > 1
order by first_seen, cid limit 10
"""

NAME_TO_FIRST_CID_SQL = f"""
with flags as (select dataset, bool_or(treatment_id is not null) as use_treatment
               from dataset_drugs group by dataset),
names as (select distinct trim(case when f.use_treatment then d.treatment_id else d.drug_name end, {_WS}) as name
          from dataset_drugs d join flags f using (dataset)),
firsts as (select lookup_key, arg_min(value, pos) as cid from id_lookup
           where namespace = 'compound name->cids' and value is not null group by lookup_key)
select n.name, f.cid from names n join firsts f on f.lookup_key = lower(n.name)
where n.name is not null and n.name <> ''
"""

COMPOUNDS_WITHOUT_PROPERTIES_SQL = f"""
with c as (select dataset, {DECIMAL_CID_SQL} as cid
           from dataset_drugs)
select cid, list_sort(list(distinct dataset)) as datasets, count(*) as rows
from c where cid is not null and cid not in (select CID from compound_props)
group by cid
"""
