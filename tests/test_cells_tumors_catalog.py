"""Cell-line, tumour-type and field-catalogue jobs."""

from __future__ import annotations

import json
import re

from annocurate.plans import catalog, cells, tumors
from tests import brute
from tests.helpers import assert_same, rows

WS = " \t\r\n"


def latest_records(root):
    best = {}
    for r in rows(root, "cell_records"):
        if r["accession"] not in best or r["fetched_at"] > best[r["accession"]]["fetched_at"]:
            best[r["accession"]] = r
    return best


def test_cell_synonyms_and_diseases(spark, sf_small):
    recs = latest_records(sf_small)
    syn = {(a, s) for a, r in recs.items() for s in (r["synonyms"] or []) if s is not None and s.strip(WS)}
    assert_same(cells.build_cell_line_synonyms(spark, sf_small), sorted(syn),
                ["cellosaurus_accession", "synonym"])
    dis = {}
    for a, r in recs.items():
        for d in r["diseases"] or []:
            if d["accession"] is not None and d["terminology"] is not None:
                dis.setdefault((a, d["accession"], d["terminology"]), d["label"])
    assert_same(cells.build_cell_line_diseases(spark, sf_small), [k + (v,) for k, v in dis.items()])


def test_cell_table_list_and_struct_rules(spark, sf_small):
    recs = latest_records(sf_small)
    got = {r.accession: r for r in cells.build_cell_line_table(spark, sf_small).collect()}
    assert set(got) == set(recs)
    for a, r in recs.items():
        g = got[a]
        items = [x for x in dict.fromkeys(x for x in (r["doubling_time"] or []) if x is not None)]
        assert g.doubling_time == (" | ".join(items) if items else None)
        site = r["derived_from_site"]
        assert (json.loads(g.derived_from_site) if g.derived_from_site else None) == site
        vals = []
        for h in r["hierarchy"] or []:
            vals.extend(v for v in (h["accession"], h["name"]) if v is not None)
        vals = list(dict.fromkeys(vals))
        assert g.hierarchy == (" | ".join(vals) if vals else None)
        assert g.hla_typing is None


def test_cell_name_to_accession(spark, sf_small):
    names = []
    lines = sorted((r for r in rows(sf_small, "list_lines") if r["file_name"].startswith("uploads/cell_lines/")),
                   key=lambda r: (r["file_name"], r["line_no"]))
    for r in lines:
        f = brute.first_field(r["line"])
        if r["line_no"] == 1 and f.strip(WS) == "modified_name":
            continue
        if f.strip(WS):
            names.append(f)
    best = {}
    for r in rows(sf_small, "cell_name_index"):
        if r["accession"] is None:
            continue
        k = r["query_name"].strip(WS).lower()
        if k not in best or (r["pos"], r["accession"]) < best[k]:
            best[k] = (r["pos"], r["accession"])
    want = [(n, best.get(n.strip(WS).lower(), (None, None))[1]) for n in set(names)]
    assert_same(cells.cell_name_to_accession(spark, sf_small), want)
    known = {r["accession"] for r in rows(sf_small, "cell_records")}
    new = {a for _, a in want if a is not None and a not in known}
    assert_same(cells.new_cell_accessions(spark, sf_small), [(a,) for a in new])


def test_register_cell_accessions_is_rerunnable(spark, sf_small, scratch):
    path = f"{scratch}/registered"
    first = {r.cellosaurus_id: r.is_new for r in cells.run_cell_registration(spark, sf_small, path).collect()}
    second = {r.cellosaurus_id: r.is_new for r in cells.run_cell_registration(spark, sf_small, path).collect()}
    assert set(first) == set(second)
    assert not any(second.values())
    new = {r.cellosaurus_id for r in cells.new_cell_accessions(spark, sf_small).collect()}
    assert {a for a, n in first.items() if n} == new
    import os
    if not new:
        assert not os.path.exists(path)
    else:
        assert spark.read.parquet(path).count() == len(new)


def test_latest_release_and_tumor_table(spark, sf_small):
    rel = sorted(rows(sf_small, "tumor_releases"), key=lambda r: r["list_pos"])
    hit = next((r for r in rel if re.sub(r"<[^>]+>", "", r["description"]).strip(WS)
                == "This is the latest approved version for public use."), None)
    got = tumors.latest_approved_release(spark, sf_small).collect()
    assert len(got) == 1
    assert (got[0].api_identifier, got[0].release_date) == ((hit["api_identifier"], hit["release_date"]) if hit
                                                           else (None, None))
    table = {r.code: r for r in tumors.build_tumor_table(spark, sf_small).collect()}
    nodes = rows(sf_small, "tumor_nodes")
    assert len(table) == len(nodes)
    for n in nodes:
        t = table[n["code"]]
        refs = n["externalReferences"]
        leaves = [v for _, vs in (refs or []) for v in (vs or [])] if isinstance(refs, list) else \
            [v for vs in (refs or {}).values() for v in (vs or [])]
        assert t.external_references == (",".join(x for x in leaves if x is not None) or None)
        assert t.parent_code == n["parent"] and t.main_type == n["mainType"]
        assert t.version_api_identifier == got[0].api_identifier


def test_field_catalog(spark, sf_small):
    fields = {}
    for r in rows(sf_small, "resource_fields"):
        fields.setdefault(r["resource"], {})[r["pos"]] = r["field"]
    want = [(res, [f[p] for p in sorted(f)]) for res, f in fields.items() if res != "document_term"]
    assert_same(catalog.field_catalog_export(spark, sf_small), want)
    wide = catalog.field_catalog_pivot(spark, sf_small)
    assert set(wide.columns) == {"pos"} | set(fields)
    assert wide.count() == max(max(f) for f in fields.values())


def test_field_catalog_json_lines(spark, sf_small, scratch):
    catalog.write_field_catalog(spark, sf_small, f"{scratch}/catalog")
    back = spark.read.json(f"{scratch}/catalog")
    assert back.count() == catalog.field_catalog_export(spark, sf_small).count()
    assert dict(back.dtypes)["fields"] == "array<string>"
