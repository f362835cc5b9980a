"""Inquiry tokenising and the five-step resolver, against plain-Python versions."""

from __future__ import annotations

from annocurate.plans import resolver
from tests import brute
from tests.helpers import assert_same


def test_identifier_tokens(spark, sf_small):
    assert_same(resolver.identifier_tokens(spark, sf_small), brute.identifier_tokens(sf_small))


def test_resolution(spark, sf_small):
    assert_same(resolver.resolve_identifier_lists(spark, sf_small), brute.resolve(sf_small))


def test_coverage_laws(spark, sf_small):
    cov = resolver.identifier_resolution_coverage(spark, sf_small).collect()
    tokens = resolver.identifier_tokens(spark, sf_small).groupBy("file_name").count().collect()
    per_file = {r.file_name: 0 for r in tokens}
    for r in cov:
        per_file[r.file_name] += r.inputs
        assert r.mapped <= r.inputs
        if r.method == "none":
            assert r.mapped == 0
    assert per_file == {r.file_name: r["count"] for r in tokens}


def test_every_method_and_miss_appears(spark):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    methods = {r.method for r in resolver.resolve_identifier_lists(spark, root).select("method").distinct().collect()}
    assert {"compound/name", "none"} <= methods


def test_two_hop(spark, sf_small):
    idx = brute.lookup_table(sf_small)
    want = []
    for (ns, key), ids in idx.items():
        if ns != "substance name->sids":
            continue
        sids = ids[:25]
        cids = []
        for s in sids:
            cids.extend(idx.get(("sid->cids", str(s))) or [])
        want.append((key, len(sids), list(dict.fromkeys(cids))))
    assert_same(resolver.two_hop_sid_cids(spark, sf_small), want)


def test_lookup_namespace_ids(spark, sf_small):
    idx = brute.lookup_table(sf_small)
    for ns in ("compound name->cids", "xref/RegistryID->sids"):
        what = "SIDs" if ns.endswith("sids") else "CIDs"
        want = [(k, ids, "ok" if ids else f"{ns} returned no {what}") for (n, k), ids in idx.items() if n == ns]
        assert_same(resolver.lookup_namespace_ids(spark, sf_small, ns), want)


def test_run_resolver_writes_both_reports(spark, sf_small, scratch):
    out = resolver.run_resolver(spark, sf_small, f"{scratch}/resolved")
    full = resolver.resolve_identifier_lists(spark, sf_small)
    assert out["processed"] == full.count()
    assert out["mapped"] == full.where("status = 'mapped'").count()
    from annocurate.sources import sinks
    unmapped = sinks.read_csv(spark, f"{scratch}/resolved/unmapped")
    assert unmapped.count() == out["processed"] - out["mapped"]
