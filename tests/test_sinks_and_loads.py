"""Sinks, versioned rewrites, the load job and the jobs over loaded tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from annocurate.functions import schemas as S
from annocurate.plans import audit, warehouse
from annocurate.plans.build import Build
from annocurate.sources import sinks


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up values chosen to stress quoting: quotes, commas, line breaks, padding, Unicode.
    data = [(1, 'a "quoted", value', "  padded  "), (2, "line\nbreak\r\nhere", "ünïcödé ✓"), (3, None, "")]
    df = spark.createDataFrame(data, "id bigint, a string, b string")
    n = sinks.write_csv(df, f"{scratch}/t")
    assert n == 3
    back = sinks.read_csv(spark, f"{scratch}/t", schema="id bigint, a string, b string")
    got = {r.id: (r.a, r.b) for r in back.collect()}
    assert got[1] == ('a "quoted", value', "  padded  ")
    assert got[2] == ("line\nbreak\r\nhere", "ünïcödé ✓")
    assert got[3][0] is None and got[3][1] in ("", None)


def test_append_is_idempotent(spark, scratch):
    path = f"{scratch}/list"
    df = spark.createDataFrame([("A",), ("B",)], "k string")
    assert sinks.append_new_rows(df, path, ["k"]) == 2
    assert sinks.append_new_rows(df, path, ["k"]) == 0
    assert sinks.append_new_rows(spark.createDataFrame([], "k string"), f"{scratch}/empty", ["k"]) == 0
    assert not os.path.exists(f"{scratch}/empty")
    assert spark.read.parquet(path).count() == 2


def test_seed_loads_parents_before_children(spark, sf_small, scratch):
    res = warehouse.run_seed_warehouse(spark, sf_small, f"{scratch}/db")
    assert list(res["rows"]) == [s.name for s in S.LOAD_ORDER]
    t = {n: spark.read.parquet(f"{scratch}/db/{n}") for n in res["rows"]}
    for n, df in t.items():
        assert df.columns == SPECS[n].names
        assert df.count() == res["rows"][n]
    for spec in S.LOAD_ORDER:
        for col, parent, parent_col in spec.foreign_keys:
            child = t[spec.name].where(F.col(col).isNotNull())
            assert child.join(t[parent].select(F.col(parent_col).alias(col)), col, "left_anti").isEmpty(), \
                (spec.name, col)


SPECS = {s.name: s for s in S.LOAD_ORDER}


def test_jdbc_load_into_embedded_derby(spark, sf_small, scratch):
    url = f"jdbc:derby:{scratch}/derby;create=true"
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.derby.jdbc.EmbeddedDriver")
    except Exception:
        import pytest
        pytest.skip("embedded Derby driver not on the class path")
    b = Build(spark, sf_small)
    df = b.purged_links()
    spec = SPECS["compound_bioassays"]
    sinks.write_jdbc(df, spec, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    back = spark.read.jdbc(url, spec.name, properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert back.count() == df.count()


def test_cascade_delete_counts(spark, sf_small):
    rows = {r.table_name: r for r in warehouse.cascade_delete_compounds(spark, sf_small).collect()}
    seed = {r.table_name: r.rows_loaded for r in warehouse.seed_warehouse(spark, sf_small).collect()}
    for name, r in rows.items():
        assert r.rows_removed + r.rows_left == seed[name]
    assert rows["chembl_mechanism"].rows_removed == 0


def test_assay_delete_refused_while_linked(spark, sf_small):
    import pytest
    tables = dict(Build(spark, sf_small).loaded_tables())
    linked = tables["compound_bioassays"].select("bioassay_aid").limit(1).collect()
    if not linked:
        pytest.skip("no links")
    with pytest.raises(ValueError, match="still linked"):
        warehouse.assay_delete(tables, [linked[0].bioassay_aid])


def test_profile_row_per_compound(spark, sf_small):
    prof = warehouse.compound_profile(spark, sf_small)
    assert prof.count() == Build(spark, sf_small).compound_table().count()
    assert prof.where(F.col("synonyms").isNull() | F.col("assay_aids").isNull()).isEmpty()


def test_profile_writes_only_tables_that_it_reads_again(spark, sf_small, monkeypatch):
    builds = []

    def seen(*args, **settings):
        builds.append(Build(*args, **settings))
        return builds[-1]

    monkeypatch.setattr(warehouse, "Build", seen)
    profile = warehouse.compound_profile(spark, sf_small)
    assert set(os.listdir(builds[0]._folder)) == {"cohort", "cid_compounds", "assay_links", "assay_table"}
    monkeypatch.setattr(warehouse, "Build", lambda spark, root, **settings: Build(spark, root))
    recomputed = warehouse.compound_profile(spark, sf_small)
    assert profile.count() == recomputed.count() > 0 and profile.exceptAll(recomputed).isEmpty()


def test_purged_links_have_no_broken_keys(spark, sf_small):
    b = Build(spark, sf_small)
    from annocurate.operators import audits
    fk1 = audits.foreign_key_counts(b.purged_links(), "pubchem_cid", b.cid_compounds(), "cid").first()
    fk2 = audits.foreign_key_counts(b.purged_links(), "bioassay_aid", b.assay_table(), "aid").first()
    assert fk1.broken == 0 and fk2.broken == 0


def test_audit_report_statuses(spark, sf_small):
    rep = audit.audit_report(spark, sf_small).collect()
    assert {r.status for r in rep} <= {"ok", "issue", "skipped"}
    assert all(r.status == "ok" for r in rep if r.metric in ("rows", "references") and r.value > 0)


def test_audit_report_of_empty_tables(spark, odd):
    tables = audit.output_tables(Build(spark, odd))
    rep = audit.report_on({**tables, "links": tables["links"].limit(0), "assays": tables["assays"].limit(0)}).collect()
    rows = {r.table_name: (r.status, r.value) for r in rep if r.check_name == "rows"}
    assert rows["links"] == rows["assays"] == ("ok", 0) and rows["compounds"][1] > 0
    others = [r for r in rep if r.table_name in ("links", "assays") and r.check_name != "rows"]
    assert len(others) == 12 and {(r.status, r.value) for r in others} == {("skipped", 0)}
    assert not any(r.status == "skipped" for r in rep if r.table_name not in ("links", "assays"))


def test_cid_job_append_is_idempotent(spark, sf_small, scratch):
    from annocurate.streaming.appends import run_cid_job
    first = run_cid_job(spark, sf_small, f"{scratch}/cid")
    again = run_cid_job(spark, sf_small, f"{scratch}/cid")
    assert all(v == 0 for v in again.values())
    assert spark.read.parquet(f"{scratch}/cid/compounds").count() == first["compounds"]
