"""Property history, outages and targets hit together, against plain loops over the rows."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from annocurate.operators import extract
from annocurate.operators.outages import outages
from annocurate.plans import assays, cells, history, responses
from tests import helpers


def test_versions_follow_changes(spark):
    day = lambda d: dt.datetime(2026, 1, d)
    rows = [(1, "A", 1.0, day(1)), (1, "B", 1.0, day(3)), (1, "A", None, day(9)), (1, "A", 1.0, day(2)), (1, "A", None, day(12)),
            (1, "A", None, day(12)), (2, None, None, day(5)), (2, None, None, day(6)), (3, None, None, day(5)), (3, "x", None, day(6))]
    versions = history.property_versions(spark.createDataFrame(rows, "CID long, Title string, XLogP double, fetched_at timestamp"))
    got = {(r["CID"], r["version"]): (r["Title"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["confirmed_at"].day, r["changed"])
           for r in versions.collect()}
    assert got == {(1, 1): ("A", 1, 3, 2, []), (1, 2): ("B", 3, 9, 3, ["Title"]), (1, 3): ("A", 9, None, 12, ["Title", "XLogP"]),
                   (2, 1): (None, 5, None, 6, []), (3, 1): (None, 5, 6, 5, []), (3, 2): ("x", 6, None, 6, ["Title"])}
    then = history.as_of(versions, F.lit("2026-01-05 12:00:00").cast("timestamp")).collect()
    assert {r["CID"]: r["Title"] for r in then} == {1: "B", 2: None, 3: None}


def test_history_of_all_compounds(spark, sf_small, scratch):
    by_cid = {}
    for r in helpers.rows(sf_small, "compound_props"):
        by_cid.setdefault(r.pop("CID"), {}).setdefault(helpers.norm(r.pop("fetched_at")), []).append({k: helpers.norm(v) for k, v in r.items()})
    got = {(r["cid"], r["version"]): r for r in history.compound_property_history(spark, sf_small).collect()}
    for cid, times in by_cid.items():
        if any(x != found[0] for found in times.values() for x in found):
            continue  # rows that differ at one time may be taken either way
        number, before = 0, None
        for at in sorted(times):
            now = times[at][0]
            if now != before:
                number += 1
                row = got[cid, number]
                assert row["valid_from"] == at and row["changed"] == ([k for k in now if now[k] != before[k]] if before else [])
            before = now
        assert (cid, number + 1) not in got and got[cid, number]["valid_to"] is None
    assert history.run_property_history(spark, sf_small, f"{scratch}/history") == len(got)


def plain_outages(rows: list[dict], gap: dt.timedelta) -> list[tuple]:
    out, ends = [], {}
    for r in sorted({r["response_id"]: r for r in rows}.values(), key=lambda r: (r["endpoint"], r["fetched_at"])):
        ends.setdefault(r["endpoint"], []).append(r)
    for endpoint, found in ends.items():
        good = [r["fetched_at"] for r in found if r["status"] == 200]
        runs = []
        for r in (r for r in found if r["status"] in (None, 500, 502, 503, 504)):
            if not runs or r["fetched_at"] - runs[-1][-1]["fetched_at"] > gap:
                runs.append([])
            runs[-1].append(r)
        for run in runs:
            a, b = run[0]["fetched_at"], run[-1]["fetched_at"]
            out.append((endpoint, a, b, len(run), len({r["request_key"] for r in run}), sum(a <= g <= b for g in good), min((g for g in good if g > b), default=None)))
    return out


@pytest.mark.parametrize("minutes", [60, 60 * 24 * 3])
def test_outages(spark, sf_small, minutes):
    rows = [{k: helpers.norm(v) for k, v in r.items()} for r in helpers.rows(sf_small, "api_responses")]
    want = plain_outages(rows, dt.timedelta(minutes=minutes))
    helpers.assert_same(responses.service_outages(spark, sf_small, minutes), want)


def test_outage_at_the_edge_of_the_gap(spark):
    at = lambda minute, second=0: dt.datetime(2026, 1, 1, minute // 60, minute % 60, second)
    rows = [(1, "a", "k", 503, at(50)), (2, "a", "k", 200, at(55)), (3, "a", "l", None, at(110)), (4, "a", "k", 500, at(170, 1)),
            (4, "a", "k", 500, at(170, 1)), (5, "a", "k", 429, at(171)), (6, "a", "k", 200, at(400)), (7, "b", "k", 200, at(1))]
    df = spark.createDataFrame(rows, "response_id long, endpoint string, request_key string, status int, fetched_at timestamp")
    helpers.assert_same(outages(df), [("a", at(50), at(110), 2, 2, 1, at(400)), ("a", at(170, 1), at(170, 1), 1, 1, 0, at(400))])


def test_targets_hit_together(spark, sf_small):
    hits = {}
    for r in extract.active_target_rows(spark.read.parquet(f"{sf_small}/api_responses.parquet")).collect():
        if r["pubchem_cid"] is not None:
            hits.setdefault(r["target_accession"], set()).add(r["pubchem_cid"])
    want = [(a, b, len(hits[a] & hits[b]), len(hits[a]), len(hits[b]), len(hits[a] & hits[b]) / len(hits[a] | hits[b]))
            for a, b in combinations(sorted(hits, key=str.encode), 2) if len(hits[a] & hits[b]) >= 2]
    helpers.assert_same(assays.targets_hit_together(spark, sf_small), want)


def test_cell_line_lists(spark, sf_small, scratch):
    names = {r["modified_name"]: r["accession"] for r in cells.cell_name_to_accession(spark, sf_small).collect()}
    table = {r["accession"]: r for r in cells.build_cell_line_table(spark, sf_small).collect()}
    diseases, codes = {}, {}
    types = {}
    for n in helpers.rows(sf_small, "tumor_nodes"):
        for i in dict(n["externalReferences"] or []).get("NCI") or []:
            types.setdefault(i, set()).add(n["code"])
    for r in cells.build_cell_line_diseases(spark, sf_small).collect():
        diseases.setdefault(r["cellosaurus_accession"], set()).update({r["description"]} - {None})
        codes.setdefault(r["cellosaurus_accession"], set()).update(types.get(r["id"], ()) if r["source"] == "NCIt" else ())
    same = list(names.values())
    want = []
    for name, accession in names.items():
        record = table.get(accession)
        status = "not found" if accession is None else "annotated" if record else "not registered"
        want.append((name, status, accession, *(record and record[c] for c in ("cell_line_name", "category", "hierarchy", "caution", "discontinued")),
                     sorted(diseases.get(accession, ()), key=str.encode), sorted(codes.get(accession, ())), same.count(accession) if accession else 0))
    helpers.assert_same(cells.annotate_cell_line_lists(spark, sf_small), want)
    assert sum(cells.run_cell_line_annotation(spark, sf_small, f"{scratch}/lines").values()) == len(names)
