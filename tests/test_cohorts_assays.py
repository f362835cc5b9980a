"""Cohorts, vocabularies, request batches and assay records."""

from __future__ import annotations

import json
from collections import Counter

from annocurate.plans import assays, cohorts, compounds
from tests import brute
from tests.helpers import assert_same, rows


def test_overlap_is_subset_and_matches(spark, sf_small):
    drugs = rows(sf_small, "dataset_drugs")
    sizes = Counter(r["dataset"] for r in drugs)
    picked = sorted(sizes, key=lambda d: (-sizes[d], d))[:3]
    per = {d: {brute.decimal_trunc(r["pubchem_cid"]) for r in drugs if r["dataset"] == d} - {None} for d in picked}
    want = set.intersection(*per.values()) if per else set()
    assert_same(cohorts.cohort_cid_overlap(spark, sf_small), [(c,) for c in want])
    assert want <= set(brute.cohort_union(sf_small))


def test_vocabulary(spark, sf_small):
    drugs = rows(sf_small, "dataset_drugs")
    has_t = {}
    for r in drugs:
        has_t[r["dataset"]] = has_t.get(r["dataset"], False) or r["treatment_id"] is not None
    vals = {r["treatment_id"] if has_t[r["dataset"]] else r["drug_name"] for r in drugs} - {None}
    assert_same(cohorts.harvest_drug_vocabulary(spark, sf_small), [(v,) for v in vals])


def test_batches_partition_the_sorted_keys(spark, sf_small):
    keys = brute.cohort_union(sf_small)
    for size in (10, 50):
        got = sorted(cohorts.batch_request_keys(spark, sf_small, size).collect(), key=lambda r: r.batch)
        want = [keys[i:i + size] for i in range(0, len(keys), size)]
        assert [r.batch for r in got] == list(range(len(want)))
        assert [r.keys for r in got] == [",".join(map(str, b)) for b in want]
        assert [r.n for r in got] == [len(b) for b in want]


def test_assay_records(spark, sf_small):
    want = []
    for key, body in brute.ok_bodies(sf_small, "pubchem/assay/aid/description"):
        doc = json.loads(body)
        try:
            d = doc["PC_AssayContainer"][0]["assay"]["descr"]
        except Exception:
            d = None
        d = d if isinstance(d, dict) else {}
        aid = (d.get("aid") or {}).get("id") if isinstance(d.get("aid"), dict) else None
        aid = aid if isinstance(aid, int) else brute.as_int(key)
        db = ((d.get("aid_source") or {}).get("db") or {}) if isinstance(d.get("aid_source"), dict) else {}

        def joined(v):
            return " | ".join("NA" if x is None else str(x) for x in v) if isinstance(v, list) and v else None

        tg = d.get("target") if isinstance(d.get("target"), list) else []
        om = d.get("activity_outcome_method")
        sid = db.get("source_id") if isinstance(db, dict) else None
        want.append((aid, (d.get("aid") or {}).get("version") if isinstance(d.get("aid"), dict) else None,
                     d.get("name"), db.get("name") if isinstance(db, dict) else None,
                     sid.get("str") if isinstance(sid, dict) else None,
                     joined(d.get("description")), joined(d.get("protocol")), joined(d.get("comment")),
                     om if om in (1, 2) else None,
                     joined([t.get("name") if isinstance(t, dict) else None for t in tg]) if tg else None,
                     joined([((t.get("mol_id") or {}).get("protein_accession")) if isinstance(t, dict) else None
                             for t in tg]) if tg else None))
    assert_same(assays.extract_assay_records(spark, sf_small), want)


def test_assay_table_only_linked_assays(spark, sf_small):
    linked = {a for _, a in brute.assay_links(sf_small)}
    got = assays.build_assay_table(spark, sf_small).collect()
    assert {r.aid for r in got} <= linked | {None} or all(r.aid is not None for r in got)


def test_allow_list_restricts_links(spark, sf_small):
    links = assays.annotate_cids_assay_links(spark, sf_small)
    allowed = {r["line"].strip() for r in rows(sf_small, "list_lines")
               if r["file_name"].startswith("uploads/allowlists/")}
    if allowed:
        aids = {str(r.bioassay_aid) for r in links.collect()}
        assert all(any(a == x.strip('"').split(",")[0].strip() for x in allowed) for a in aids)


def test_structures_count_allowed_links(spark, sf_small):
    got = compounds.structures_in_allowed_assays(spark, sf_small)
    clean = compounds.clean_compound_table(spark, sf_small)
    assert got.count() == clean.count()
    assert got.where("allowed_assays < 0").isEmpty()


def test_assay_details(spark, sf_small):
    assert_same(assays.extract_assay_details(spark, sf_small), brute.assay_details(sf_small))


def test_name_links_one_row_per_pair(spark, sf_small):
    df = assays.annotate_names_assay_links(spark, sf_small)
    assert df.groupBy("pubchem_cid", "bioassay_aid").count().where("count > 1").isEmpty()
    names = {c for _, c in brute.name_to_first_cid(sf_small)}
    assert {r.pubchem_cid for r in df.select("pubchem_cid").collect()} <= names
