"""Extraction jobs over landed service responses.

Every function takes the landed responses, reads those of its own endpoint and
returns a flat table. Bodies are parsed once, as variants, where they are
scanned; the fields wanted are taken there, and only they are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annocurate.functions import json as J
from annocurate.functions.ids import DECIMAL_PATTERN, decimal_to_bigint, text_to_bigint
from annocurate.functions.json import integer_text
from annocurate.functions.text import strip
from annocurate.operators.responses import outcomes

# Endpoints of the identifier-lookup services and the other services.
LOOKUP_ENDPOINT_PREFIXES = ("pubchem/substance/", "pubchem/compound/name/")
SYNONYMS_JSON = "pubchem/compound/cid/synonyms/json"
SYNONYMS_TEXT = "pubchem/compound/cid/synonyms/txt"
ASSAY_SUMMARY = "pubchem/compound/cid/assaysummary"
ASSAY_DESCRIPTION = "pubchem/assay/aid/description"
TOXICITY_VIEW = "pubchem/view/compound/toxicity"
CHEMBL_MOLECULE = "chembl/molecule"

# Header aliases of the assay summary table, matched ignoring case, in priority order.
AID_ALIASES = ("AID", "Bioassay AID")
TARGET_NAME_ALIASES = ("Target Name", "Bioassay Target Name")
GENE_ALIASES = ("Target GeneID", "GeneID")
ACCESSION_ALIASES = ("Target Accession",)
ASSAY_NAME_ALIASES = ("Assay Name",)
OUTCOME_ALIASES = ("Activity Outcome",)
ACTIVITY_ALIASES = ("Activity Name",)
VALUE_ALIASES = ("Activity Value [uM]",)

# Where the toxicity record holds its sections, their headings and entry names.
TOXICITY_SECTIONS = "$.Record.Section[0].Section[0].Section"
LIVER_INJURY_HEADING = "Drug Induced Liver Injury"
HEPATOTOXICITY_HEADING = "Hepatotoxicity"
SEVERITY_ENTRY = "Severity Grade"
ANNOTATION_ENTRY = "DILI Annotation"
LIKELIHOOD_MARK = "Likelihood score:"


def _usable(responses: DataFrame, content: Column, endpoints) -> DataFrame:
    return outcomes(responses, content, endpoints).where(F.col("error").isNull())


# ---------------------------------------------------------------- lookups

def lookup_index(responses: DataFrame) -> DataFrame:
    """Ordered ID index from identifier-lookup bodies.

    ``InformationList.Information[]`` is read in order; each item's ``SID``
    (endpoints ending in ``sids``) or ``CID`` field is an integer or a list
    whose integer items count. First occurrences are kept. A body with no ID
    gives one row with ``pos`` 0 and a null value; failed keys give nothing.
    Returns ``(endpoint, request_key, pos, value)``.
    """
    info = J.items("doc", "$.InformationList.Information")
    cids = F.flatten(F.transform(info, lambda it: J.integer_items(J.at(it, "$.CID"))))
    sids = F.flatten(F.transform(info, lambda it: J.integer_items(J.at(it, "$.SID"))))
    ids = F.when(F.col("endpoint").endswith("sids"), sids).otherwise(cids)
    ids = F.array_distinct(F.coalesce(ids, F.array().cast("array<bigint>")))
    is_lookup = reduce(lambda a, b: a | b, (F.col("endpoint").startswith(p) for p in LOOKUP_ENDPOINT_PREFIXES))
    return (_usable(responses, ids, is_lookup)
            .select("endpoint", "request_key", F.posexplode_outer("content").alias("pos", "value"))
            .select("endpoint", "request_key", F.coalesce("pos", F.lit(0)).alias("pos"), "value"))


# ---------------------------------------------------------------- synonyms

def json_synonyms(responses: DataFrame) -> DataFrame:
    """One row per ``(pubchem_cid, synonym)`` from batched JSON synonym bodies.

    Synonyms are trimmed and blanks dropped. ``syn_pos`` is the position of
    the first occurrence in its entry's list, taken from the body whose
    request key sorts first.
    """
    listed = F.transform(J.items("doc", "$.InformationList.Information"), lambda entry: F.struct(
        J.at(entry, "$.CID", "bigint").alias("pubchem_cid"), J.at(entry, "$.Synonym", "array<string>").alias("synonyms")))
    entries = (_usable(responses, listed, [SYNONYMS_JSON])
               .select("request_key", F.posexplode("content").alias("entry_pos", "entry"))
               .select("request_key", "entry_pos", "entry.*")
               .where(F.col("pubchem_cid").isNotNull()))
    syns = (entries.select("pubchem_cid", "request_key", "entry_pos",
                           F.posexplode("synonyms").alias("syn_pos", "raw"))
            .select("pubchem_cid", strip("raw").alias("synonym"),
                    F.struct("request_key", "entry_pos", "syn_pos").alias("_at"))
            .where(F.col("synonym") != ""))
    return (syns.groupBy("pubchem_cid", "synonym").agg(F.min("_at").alias("_at"))
            .select("pubchem_cid", "synonym", F.col("_at.syn_pos").alias("syn_pos")))


def text_synonyms(responses: DataFrame) -> DataFrame:
    """One row per compound and distinct non-empty line of plain-text bodies.

    Lines are split on LF, trimmed and empties dropped; ``syn_pos`` is the
    first position among the kept lines.
    """
    lines = F.filter(F.transform(F.split(F.col("body"), "\n"), lambda ln: strip(ln)), lambda ln: ln != "")
    rows = (_usable(responses, lines, [SYNONYMS_TEXT])
            .select(text_to_bigint("request_key").alias("pubchem_cid"),
                    F.posexplode("content").alias("syn_pos", "synonym"))
            .where(F.col("pubchem_cid").isNotNull()))
    return (rows.groupBy("pubchem_cid", "synonym").agg(F.min("syn_pos").alias("syn_pos"))
            .select("pubchem_cid", "synonym", "syn_pos"))


# ---------------------------------------------------------------- assay summaries

def summary_rows(responses: DataFrame, fields: dict[str, tuple[str, ...]], distinct: bool = False) -> DataFrame:
    """Rows of self-describing assay summary tables: ``(pubchem_cid, row_pos)`` and
    the wanted ``fields`` as text.

    A field names the headers it may stand under, matched ignoring case in order
    of priority; it is null when no header matches or the row is short.
    ``distinct`` drops rows of a body that repeat an earlier one in all cells.
    """
    header = F.transform(J.at("doc", "$.Table.Columns.Column", "array<string>"), lambda h: F.lower(h))
    cells = F.transform(J.items("doc", "$.Table.Row"), lambda row: J.at(row, "$.Cell", "array<string>"))

    def places(names: Column) -> Column:
        return F.struct(*(F.coalesce(*(F.nullif(F.array_position(names, h.lower()), F.lit(0)) for h in headers)).alias(field)
                          for field, headers in fields.items()))

    def rows(place: Column) -> Column:
        return F.transform(F.array_distinct(cells) if distinct else cells, lambda row: F.struct(
            *(F.get(row, (place[field] - 1).cast("int")).alias(field) for field in fields)))

    return (_usable(responses, J.let(J.let(header, places), rows), [ASSAY_SUMMARY])
            .select(text_to_bigint("request_key").alias("pubchem_cid"), F.posexplode("content").alias("row_pos", "row"))
            .where(F.col("pubchem_cid").isNotNull()).select("pubchem_cid", "row_pos", "row.*"))


def assay_links(responses: DataFrame) -> DataFrame:
    """Distinct ``(pubchem_cid, bioassay_aid)`` from assay summary bodies."""
    return (summary_rows(responses, {"aid": AID_ALIASES})
            .select("pubchem_cid", text_to_bigint("aid").alias("bioassay_aid"))
            .where(F.col("bioassay_aid").isNotNull()).distinct())


def target_label() -> Column:
    """First non-empty of target name, target accession, ``GeneID:`` plus gene, assay name."""
    def non_empty(name: str) -> Column:
        return F.when(strip(name) != "", F.col(name))
    return F.coalesce(non_empty("target_name"), non_empty("target_accession"),
                      F.concat(F.lit("GeneID:"), non_empty("gene")), non_empty("assay_name"))


def labelled_assay_links(responses: DataFrame) -> DataFrame:
    """Links with ``bioassay_target_name``, taken from the first summary row in
    body order for each ``(pubchem_cid, bioassay_aid)``."""
    rows = (summary_rows(responses, {"aid": AID_ALIASES, "target_name": TARGET_NAME_ALIASES, "gene": GENE_ALIASES,
                                     "target_accession": ACCESSION_ALIASES, "assay_name": ASSAY_NAME_ALIASES})
            .select("pubchem_cid", "row_pos", text_to_bigint("aid").alias("bioassay_aid"),
                    target_label().alias("bioassay_target_name"))
            .where(F.col("bioassay_aid").isNotNull()))
    return (rows.groupBy("pubchem_cid", "bioassay_aid")
            .agg(F.min_by("bioassay_target_name", "row_pos").alias("bioassay_target_name")))


def active_target_rows(responses: DataFrame) -> DataFrame:
    """Summary rows reported active against a named protein target:
    ``(pubchem_cid, bioassay_aid, target_accession)``."""
    return (summary_rows(responses, {"aid": AID_ALIASES, "outcome": OUTCOME_ALIASES, "accession": ACCESSION_ALIASES})
            .where(F.lower("outcome") == "active")
            .select("pubchem_cid", text_to_bigint("aid").alias("bioassay_aid"), strip("accession").alias("target_accession"))
            .where(F.col("bioassay_aid").isNotNull() & (F.col("target_accession") != "")))


def measured_target_rows(responses: DataFrame) -> DataFrame:
    """Measured values against a named protein target: ``(pubchem_cid,
    bioassay_aid, target_accession, activity_name, value_um)``.

    Rows without a target, a kind of measurement or a value above 0 are left out;
    rows of one body that are equal in all cells count once.
    """
    value = strip("value")
    rows = summary_rows(responses, {"aid": AID_ALIASES, "accession": ACCESSION_ALIASES, "activity": ACTIVITY_ALIASES,
                                    "value": VALUE_ALIASES}, distinct=True)
    return (rows.select("pubchem_cid", text_to_bigint("aid").alias("bioassay_aid"), strip("accession").alias("target_accession"),
                        strip("activity").alias("activity_name"),
                        F.when(value.rlike(DECIMAL_PATTERN), value.try_cast("double")).alias("value_um"))
            .where(F.col("bioassay_aid").isNotNull() & (F.col("target_accession") != "") & (F.col("activity_name") != "")
                   & (F.col("value_um") > 0)))


# ---------------------------------------------------------------- assay descriptions

def _descr() -> Column:
    return J.at("doc", "$.PC_AssayContainer[0].assay.descr")


def _joined(arr: Column, sep: str = " | ") -> Column:
    """Target details in step with each other: a missing one is written ``NA``."""
    return F.when(F.size(arr) > 0, F.array_join(arr, sep, "NA"))


def _joined_text(arr: Column, sep: str = " | ") -> Column:
    """The lines of a text; missing ones are left out."""
    lines = F.filter(arr, lambda line: line.isNotNull())
    return F.when(F.size(lines) > 0, F.array_join(lines, sep))


def assay_records(responses: DataFrame) -> DataFrame:
    """The eleven-column assay record per successful description body, plus
    ``_key_aid``: the request key read as an integer."""
    def record(d: Column) -> Column:
        targets = J.items(d, "$.target")
        outcome = J.at(d, "$.activity_outcome_method", "int")
        names = F.transform(targets, lambda t: J.at(t, "$.name", "string"))
        accessions = F.transform(targets, lambda t: J.at(t, "$.mol_id.protein_accession", "string"))
        return F.struct(
            J.at(d, "$.aid.id", "bigint").alias("body_aid"),
            J.at(d, "$.aid.version", "int").alias("version"),
            J.at(d, "$.name", "string").alias("assay_name"),
            J.at(d, "$.aid_source.db.name", "string").alias("source_name"),
            J.at(d, "$.aid_source.db.source_id.str", "string").alias("source_id"),
            _joined_text(J.at(d, "$.description", "array<string>")).alias("description_combined"),
            _joined_text(J.at(d, "$.protocol", "array<string>")).alias("protocol_combined"),
            _joined_text(J.at(d, "$.comment", "array<string>")).alias("comment_combined"),
            F.when(outcome.isin(1, 2), outcome).alias("activity_outcome_method"),
            _joined(names).alias("target_name"),
            _joined(accessions).alias("target_protein_accession"))

    key_aid = text_to_bigint("request_key")
    return (_usable(responses, J.let(_descr(), record), [ASSAY_DESCRIPTION])
            .select(F.coalesce("content.body_aid", key_aid).alias("aid"), "content.*", key_aid.alias("_key_aid")).drop("body_aid"))


def _source_id(d: Column, base: str) -> Column:
    return F.coalesce(J.at(d, f"{base}.source_id.str", "string"),
                      J.scalar_text(J.at(d, f"{base}.source_id.id"), "$"),
                      J.scalar_text(d, f"{base}.source_id"))


def assay_details(responses: DataFrame) -> DataFrame:
    """First target and depositor source per requested assay.

    Every requested AID gets one row; a failed request gives nulls. When two
    request keys read as the same AID, a successful one is preferred.
    """
    def details(d: Column) -> Column:
        return F.struct(
            J.at(d, "$.target[0].name", "string").alias("protein_target_name"),
            F.coalesce(J.at(d, "$.target[0].protein_accession", "string"),
                       J.at(d, "$.target[0].mol_id.protein_accession", "string")).alias("protein_accession"),
            F.coalesce(J.at(d, "$.aid_source.name", "string"),
                       J.at(d, "$.aid_source.db.name", "string")).alias("source_name"),
            F.coalesce(_source_id(d, "$.aid_source"), _source_id(d, "$.aid_source.db")).alias("source_id"))

    found = _one_per_number(outcomes(responses, J.let(_descr(), details), [ASSAY_DESCRIPTION]), "aid")
    return found.select("aid", "f.protein_target_name", "f.protein_accession", "f.source_name", "f.source_id")


def _one_per_number(decided: DataFrame, name: str) -> DataFrame:
    """``(name, f)``: the content per request key read as an integer, of a
    successful request if there is one."""
    rank = F.struct(F.col("error").isNull(), F.col("request_key"))
    return (decided.withColumn(name, text_to_bigint("request_key")).where(F.col(name).isNotNull())
            .groupBy(name).agg(F.max_by("content", rank).alias("f")))


# ---------------------------------------------------------------- toxicity

def _strings(entry: Column) -> Column:
    """Non-null ``String`` values of an entry's ``StringWithMarkup`` list."""
    return F.filter(F.transform(J.items(entry, "$.Value.StringWithMarkup"),
                                lambda s: J.at(s, "$.String", "string")),
                    lambda s: s.isNotNull())


def _last(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, F.element_at(arr, -1))


def _last_section(sections: Column, heading: str) -> Column:
    return _last(F.filter(sections, lambda s: J.at(s, "$.TOCHeading", "string") == heading))


def _last_entry_string(section: Column, name: str) -> Column:
    entries = F.filter(J.items(section, "$.Information"),
                       lambda e: (J.at(e, "$.Name", "string") == name) & (F.size(_strings(e)) > 0))
    return F.get(_strings(_last(entries)), 0)


def _severity_text(sections: Column) -> Column:
    return _last_entry_string(_last_section(sections, LIVER_INJURY_HEADING), SEVERITY_ENTRY)


def severity_texts(responses: DataFrame) -> DataFrame:
    """``(text, value)``: the liver-injury grade of each compound as landed and as read."""
    found = _one_per_number(outcomes(responses, _severity_text(J.items("doc", TOXICITY_SECTIONS)), [TOXICITY_VIEW]), "pubchem_cid")
    return found.select(F.col("f").alias("text"), integer_text(F.col("f"), "int").alias("value"))


def toxicity(responses: DataFrame) -> DataFrame:
    """Liver-injury grade, annotation and likelihood sentence per requested compound.

    Only ``Record.Section[0].Section[0].Section[]`` is searched; the last
    section of each heading is used. Failed requests give a row of nulls.
    """
    sections = J.items("doc", TOXICITY_SECTIONS)
    dili = _last_section(sections, LIVER_INJURY_HEADING)
    hepato = _last_section(sections, HEPATOTOXICITY_HEADING)
    likely = F.get(F.filter(_strings(J.at(hepato, "$.Information[0]")),
                            lambda s: s.contains(LIKELIHOOD_MARK)), 0)
    fields = F.struct(
        integer_text(_severity_text(sections), "int").alias("dili_severity_grade"),
        _last_entry_string(dili, ANNOTATION_ENTRY).alias("dili_annotation"),
        likely.alias("hepatotoxicity_likelihood_score"),
    )
    found = _one_per_number(outcomes(responses, fields, [TOXICITY_VIEW]), "pubchem_cid")
    return found.select("pubchem_cid", "f.dili_severity_grade", "f.dili_annotation", "f.hepatotoxicity_likelihood_score")


# ---------------------------------------------------------------- molecules

def max_phase(responses: DataFrame) -> DataFrame:
    """``(molecule_chembl_id, chembl_max_phase)`` per non-empty request key:
    the molecule's ``max_phase``, string or number, truncated toward zero."""
    phase = decimal_to_bigint(J.scalar_text("doc", "$.max_phase")).try_cast("int")
    return (outcomes(responses, phase, [CHEMBL_MOLECULE]).where(F.col("request_key") != "")
            .select(F.col("request_key").alias("molecule_chembl_id"), F.col("content").alias("chembl_max_phase")))


def phase_texts(responses: DataFrame) -> DataFrame:
    """``(text, value)``: the ``max_phase`` of each molecule as landed and as read."""
    found = outcomes(responses, J.scalar_text("doc", "$.max_phase"), [CHEMBL_MOLECULE]).where(F.col("request_key") != "")
    return found.select(F.col("content").alias("text"), decimal_to_bigint("content").try_cast("int").alias("value"))
