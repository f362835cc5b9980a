"""Mapping, coverage, potency and refresh jobs against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import re
import statistics
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from annocurate.functions import schemas as S
from annocurate.operators.extract import summary_rows
from annocurate.plans import assays, compounds, coverage, responses, synonyms
from annocurate.sources import sinks
from tests import brute
from tests.helpers import assert_same, rows


def test_drugs_map_to_the_first_source_that_knows_them(spark, sf_small, scratch):
    drugs = rows(sf_small, "dataset_drugs")
    treated = {r["dataset"] for r in drugs if r["treatment_id"] is not None}
    known = dict(brute.name_to_first_cid(sf_small))
    carriers = defaultdict(set)
    for cid, synonym, _, _ in brute.synonyms_with_fallback(sf_small):
        carriers[synonym.lower()].add(cid)
    want = []
    for r in drugs:
        name = brute.strip(r["treatment_id"] if r["dataset"] in treated else r["drug_name"]) or None
        given, found = brute.decimal_trunc(r["pubchem_cid"]), known.get(name)
        only = carriers[name.lower()] if name else set()
        options = [("dataset", given), ("name", found), ("synonym", min(only) if len(only) == 1 else None)]
        source, cid = next(((s, c) for s, c in options if c is not None), ("none", None))
        want.append((r["dataset"], r["row_no"], name, cid, source, found, source == "dataset" and found is not None and found != given))
    assert_same(coverage.map_dataset_drugs(spark, sf_small), want)
    assert coverage.run_drug_mapping(spark, sf_small, f"{scratch}/mapping") == Counter(w[4] for w in want)


def test_pending_requests_are_those_without_a_settled_answer(spark, sf_small):
    needs = {(e, str(c)) for c in brute.cohort_union(sf_small) for e in
             ("pubchem/compound/cid/synonyms/json", "pubchem/compound/cid/assaysummary", "pubchem/view/compound/toxicity")}
    needs |= {("chembl/molecule", r.molecule_chembl_id) for r in compounds.annotate_cids_compounds(spark, sf_small).collect() if r.molecule_chembl_id}
    needs |= {("pubchem/assay/aid/description", str(r.bioassay_aid)) for r in assays.annotate_cids_assay_links(spark, sf_small).collect()}
    answers = defaultdict(list)
    for (endpoint, key), (_, error) in brute.outcomes(sf_small).items():
        for part in key.split(",") if endpoint.endswith("synonyms/json") else [key]:
            answers[endpoint, part.strip()].append(error)
    want = [(*need, min(answers[need], default="never requested")) for need in needs
            if all(e in ("Retries exhausted", "Invalid JSON") for e in answers[need])]
    assert_same(responses.pending_requests(spark, sf_small), want)


def test_potency_matches_plain_python(spark, sf_small):
    allowed = {tuple(r) for r in assays.annotate_cids_assay_links(spark, sf_small).collect()}
    found, seen = defaultdict(list), set()
    for key, body in brute.ok_bodies(sf_small, "pubchem/compound/cid/assaysummary"):
        table = json.loads(body).get("Table") or {}
        header = [h.lower() for h in (table.get("Columns") or {}).get("Column") or []]
        for row in table.get("Row") or []:
            cells = row.get("Cell")
            if (key, json.dumps(cells)) in seen:
                continue
            seen.add((key, json.dumps(cells)))
            aid = brute.as_int(brute.cell(header, cells, ("AID", "Bioassay AID")))
            target, activity, value = (brute.strip(brute.cell(header, cells, (n,)))
                                       for n in ("Target Accession", "Activity Name", "Activity Value [uM]"))
            if target and activity and re.fullmatch(r"[0-9.]+(e-?[0-9]+)?", value or "") and float(value) > 0 and (brute.as_int(key), aid) in allowed:
                found[brute.as_int(key), target, activity].append((aid, float(value)))
    want = [(*k, len(v), len({a for a, _ in v}), min(x for _, x in v), statistics.median(x for _, x in v)) for k, v in found.items()]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in assays.compound_target_potency(spark, sf_small).collect()}
    assert len(want) > 100 and got.keys() == {w[:3] for w in want}
    assert all(got[w[:3]][:3] == w[3:6] and abs(got[w[:3]][3] - w[6]) < 1e-9 for w in want)


def test_refresh_reports_what_changed(spark, sf_small, scratch):
    since = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    names = [source for source, _, _ in S.PROPERTY_COLUMNS]
    sides = ({}, {})
    for r in sorted(rows(sf_small, "compound_props"), key=lambda r: r["fetched_at"]):
        at = r["fetched_at"] if r["fetched_at"].tzinfo else r["fetched_at"].replace(tzinfo=dt.timezone.utc)
        sides[at >= since][r["CID"]] = r
    old, new = sides
    want = {}
    for cid in old.keys() | new.keys():
        changed = [n for n in names if cid in old and cid in new and old[cid][n] != new[cid][n]]
        want[cid] = ("kept" if cid not in new else "inserted" if cid not in old else "updated" if changed else "unchanged", changed)
    got = compounds.refresh_compound_table(spark, sf_small).collect()
    assert {r.cid: (r.status, r.changed) for r in got} == want and len(got) == len(want)
    done = [compounds.run_compound_refresh(spark, sf_small, f"{scratch}/compounds") for _ in range(2)]
    assert done[0]["rows_out"] == done[1]["rows_in"] == done[1]["rows_out"] == len(want)
    table = sinks.VersionedTable(spark, f"{scratch}/compounds")
    assert table.read(2).exceptAll(table.read(3)).isEmpty() and table.read(1).count() == len(old)


def test_compounds_of_a_batch_are_compared_null_safe(spark):
    kind = "CID long, Title string, Charge int, fetched_at timestamp"
    loaded = spark.createDataFrame([(1, "a", None, dt.datetime(2025, 1, 1)), (2, None, 0, dt.datetime(2025, 1, 1))], kind)
    batch = spark.createDataFrame([(1, "a", None, dt.datetime(2026, 1, 2)), (2, "b", None, dt.datetime(2026, 1, 2)),
                                   (3, None, None, dt.datetime(2026, 1, 2))], kind)
    got = compounds.compare_compounds(loaded, batch).select("CID", "status", "changed")
    assert_same(got, [(1, "unchanged", []), (2, "updated", ["Title", "Charge"]), (3, "inserted", [])])
    assert compounds.compare_compounds(loaded, batch.limit(0)).where("status = 'kept'").count() == 2


def test_inquiries_carry_their_compounds_annotation(spark, sf_small):
    props = {}
    for r in sorted(rows(sf_small, "compound_props"), key=lambda r: r["fetched_at"]):
        props[r["CID"]] = r
    chembl = {}
    for r in rows(sf_small, "chembl_xref"):
        first = (r["chembl_ids"] or "").split(";")[0] or None
        if first and (r["cid"] not in chembl or first < chembl[r["cid"]]):
            chembl[r["cid"]] = first
    acting = defaultdict(set)
    for r in rows(sf_small, "drug_mechanisms"):
        acting[r["molecule_chembl_id"]].add(r["mec_id"])
    phases, injuries = dict(brute.max_phase(sf_small)), {t[0]: t[2] for t in brute.toxicity(sf_small)}
    want = []
    for file, token, status, _, _, cid, _ in brute.resolve(sf_small):
        molecule = chembl.get(cid) if cid in props else None
        want.append((file, token, status, cid, props.get(cid, {}).get("InChIKey"), molecule, phases.get(molecule),
                     len(acting[molecule]) if molecule else 0, injuries.get(cid)))
    assert_same(coverage.annotate_inquiry_lists(spark, sf_small), want,
                ["file_name", "input_id", "status", "cid", "inchikey", "molecule_chembl_id", "chembl_max_phase", "mechanisms", "dili_annotation"])


def test_dataset_coverage_counts_each_part(spark, sf_small):
    cited, without = defaultdict(set), Counter()
    for r in rows(sf_small, "dataset_drugs"):
        cid = brute.decimal_trunc(r["pubchem_cid"])
        without[r["dataset"]] += cid is None
        cited[r["dataset"]] |= {cid} - {None}
    known = {r["CID"] for r in rows(sf_small, "compound_props")}
    named = {s[0] for s in brute.synonyms_with_fallback(sf_small)}
    toxic = {t[0] for t in brute.toxicity(sf_small) if t[1:] != (None, None, None)}
    linked = {r.pubchem_cid for r in assays.annotate_cids_assay_links(spark, sf_small).collect()}
    got = coverage.dataset_annotation_coverage(spark, sf_small)
    assert_same(got, [(d, len(c), without[d], len(c & known), len(c & named), len(c & linked), len(c & toxic)) for d, c in cited.items()],
                ["dataset", "compounds", "rows_without_cid", "with_properties", "with_synonyms", "with_assays", "with_toxicity"])
    assert got.where("complete > least(with_properties, with_chembl_id, with_synonyms, with_assays, with_mechanism, with_toxicity)").isEmpty()


def test_synonyms_lead_back_to_their_compounds(spark, sf_small):
    want = defaultdict(set)
    for cid, synonym, _, _ in brute.synonyms_with_fallback(sf_small):
        want[synonym.lower()].add(cid)
    assert_same(synonyms.synonym_to_cids(spark, sf_small), [(k, len(c), sorted(c)) for k, c in want.items()])


def test_active_targets_match_plain_python(spark, sf_small):
    want = defaultdict(set)
    for cid, _, header, cells in brute.summary_rows(sf_small):
        aid = brute.as_int(brute.cell(header, cells, ("AID", "Bioassay AID")))
        target = brute.strip(brute.cell(header, cells, ("Target Accession",)))
        if cid is not None and aid is not None and target and (brute.cell(header, cells, ("Activity Outcome",)) or "").lower() == "active":
            want[target].add((cid, aid))
    assert_same(assays.active_compounds_per_target(spark, sf_small),
                [(t, len({c for c, _ in v}), len({a for _, a in v})) for t, v in want.items()])


def test_summary_fields_follow_the_header_of_each_body(spark):
    def body(*header, cells):
        return json.dumps({"Table": {"Columns": {"Column": header}, "Row": [{"Cell": c} for c in cells]}})

    at = dt.datetime(2026, 1, 1)
    bodies = [body("Bioassay AID", "aid", "X", cells=[["1", "2", "a"], ["1", "2", "a"], ["3"], []]), body("X", cells=[["b"]]), "{}", "3"]
    landed = spark.createDataFrame([(i, "pubchem/compound/cid/assaysummary", str(i), 1, 200, at, b) for i, b in enumerate(bodies)],
                                   "response_id long, endpoint string, request_key string, attempt int, status int, fetched_at timestamp, body string")
    fields = {"aid": ("AID", "Bioassay AID"), "x": ("x",)}
    assert_same(summary_rows(landed, fields), [(0, 0, "2", "a"), (0, 1, "2", "a"), (0, 2, None, None), (0, 3, None, None), (1, 0, None, "b")])
    assert summary_rows(landed, fields, distinct=True).where(F.col("pubchem_cid") == 0).count() == 3
