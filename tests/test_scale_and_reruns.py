"""Large inputs, awkward bodies, reruns of jobs, and the curation reports."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from annocurate.functions.ids import decimal_to_bigint
from annocurate.operators import ordering
from annocurate.operators.responses import parsed_body
from annocurate.plans import assays, cells, cohorts, synonyms, warehouse
from annocurate.plans.build import Build
from annocurate.sources import lists, sinks


def test_long_quoted_fields(spark):
    rows = [('"' + 'a""b,' * 200_000 + '"x,rest',), ('"open ' + "y" * 1_000_000,), ('"a,b""c",d',)]
    got = [r[0] for r in spark.createDataFrame(rows, "line string").select(lists.first_csv_field(F.col("line"))).collect()]
    assert got == ['a"b,' * 200_000 + "x", "open " + "y" * 1_000_000, 'a,b"c']


def test_ids_are_read_exactly(spark):
    texts = ["9007199254740993", "9007199254740993.0", "-7.9", ".5", "1e3", "1.", "99999999999999999999", "N/A", None, " 12 "]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(decimal_to_bigint("t")).collect()]
    assert got == [9007199254740993, 9007199254740993, -7, 0, 1000, 1, None, None, None, 12]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_have_no_gaps_with_a_payload(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        keys = spark.range(300_000).select((F.col("id") * 7919 % 300_007).alias("k"), F.rand(1).alias("payload"))
        ranked = ordering.global_rank(keys, "k")
        row = ranked.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank"), F.count("payload")).first()
        assert tuple(row) == (300_000, 0, 299_999, 300_000)
        assert ranked.where("k < 50").orderBy("k").select("rank").first()[0] == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_bodies_are_whole_json_values(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    bodies = {'{"a":1}': True, ' [1, 2] ': True, "null": True, "3": True, '"x"': True, '{"a":1,"a":2}': True, '{"a":1} x': False,
              '{"a":1': False, "1,2": False, "1],[2": False, "": False, "{} {}": False, '1,"<end of body>"': False}
    df = spark.createDataFrame([(b,) for b in bodies], "b string").coalesce(1)
    assert [r[0] for r in df.select(parsed_body(F.col("b")).isNotNull()).collect()] == list(bodies.values())


def test_csv_append_aligns_columns_and_folds_case(spark, scratch):
    path = f"{scratch}/synonyms"
    assert sinks.append_new_rows(spark.createDataFrame([("Abc", 1)], "synonym string, cid long"), path, ["cid", "synonym"], "csv", ("synonym",)) == 1
    more = spark.createDataFrame([(1, "ABC"), (2, "abc")], "cid long, synonym string")
    assert sinks.append_new_rows(more, path, ["cid", "synonym"], "csv", ("synonym",)) == 1
    assert sorted(map(tuple, sinks.read_csv(spark, path).collect())) == [("Abc", "1"), ("abc", "2")]


def test_exports_and_lists_run_again(spark, sf_small, scratch):
    first = warehouse.run_export_csv(spark, sf_small, f"{scratch}/csv")
    assert warehouse.run_export_csv(spark, sf_small, f"{scratch}/csv") == first
    table = sinks.VersionedTable(spark, f"{scratch}/csv/bioassays", "csv")
    assert table.versions() == [1, 2] and table.read().count() == first["bioassays"]
    written = cohorts.run_cohort_lists(spark, sf_small, f"{scratch}/lists")
    listed = [int(r[0]) for r in sinks.VersionedTable(spark, f"{scratch}/lists/cid_union", "csv").read().collect()]
    assert listed == sorted(r.cid for r in cohorts.cohort_cid_union(spark, sf_small).collect()) and len(listed) == written["cid_union"]


def test_replaced_tables_report_their_rows(spark, sf_small, scratch):
    done = synonyms.run_synonym_dedup(spark, sf_small, f"{scratch}/synonyms")
    assert done["rows_out"] == synonyms.dedup_synonyms_ignore_case(spark, sf_small).count() > 0
    assert synonyms.run_synonym_dedup(spark, sf_small, f"{scratch}/synonyms")["rows_removed"] == 0
    done = assays.run_orphan_purge(spark, sf_small, f"{scratch}/links")
    assert done["rows_out"] == assays.purge_orphan_links(spark, sf_small).count()
    assert done["rows_in"] == assays.annotate_cids_assay_links(spark, sf_small).count()


def test_links_without_assay_ids_are_refused(spark):
    with pytest.raises(ValueError, match="bioassay_aid"):
        assays.mentioned_assays(spark.createDataFrame([(1,)], "pubchem_cid long"))


def test_every_blocking_link_is_listed_in_a_table(spark):
    links = spark.createDataFrame([(i, 5 + i % 2) for i in range(6000)], "pubchem_cid long, bioassay_aid long")
    tables = {"compound_bioassays": links, "bioassays": spark.createDataFrame([(5,), (6,), (7,)], "aid long")}
    with pytest.raises(ValueError, match="3000 blocking links, listed in ") as refused:
        warehouse.assay_delete(tables, [5, 7])
    listed = spark.read.parquet(str(refused.value).split("listed in ")[1]).collect()
    assert sorted((r.pubchem_cid, r.bioassay_aid) for r in listed) == [(i, 5) for i in range(0, 6000, 2)]
    assert [r.aid for r in warehouse.assay_delete(tables, [7])["bioassays"].orderBy("aid").collect()] == [5, 6]


def test_name_conflicts_match_plain_python(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/dataset_drugs.parquet").withColumn("cid", decimal_to_bigint("pubchem_cid")).collect()
    treated = {r.dataset for r in rows if r.treatment_id is not None}
    pairs: dict[tuple, list] = {}
    for r in rows:
        name = ((r.treatment_id if r.dataset in treated else r.drug_name) or "").strip(" \t\r\n").lower()
        if name and r.cid is not None:
            pairs.setdefault((name, r.cid), []).append(r.dataset)
    named: dict[str, list] = {}
    for (name, cid), datasets in pairs.items():
        named.setdefault(name, []).extend((d, cid) for d in set(datasets))
    disputed = {n for n, found in named.items() if any(a[0] != b[0] and a[1] != b[1] for a, b in itertools.combinations(found, 2))}
    want = {(n, c, tuple(sorted(set(d))), len(d)) for (n, c), d in pairs.items() if n in disputed}
    got = cohorts.compound_name_conflicts(spark, sf_small).collect()
    assert {(r["name"], r["cid"], tuple(r["datasets"]), r["rows"]) for r in got} == want and len(got) == len(want)


def test_target_coverage_matches_plain_python(spark, sf_small):
    b = Build(spark, sf_small)
    links = {(r.pubchem_cid, r.bioassay_aid) for r in b.cid_links().collect()}
    named = {r.aid for r in b.assay_table().collect()
             if r.target_protein_accession and set(r.target_protein_accession.split(" | ")) - {"NA"}}
    want = {r.cid: (sum(c == r.cid for c, _ in links), sum(c == r.cid and a in named for c, a in links)) for r in b.cohort().collect()}
    got = assays.assay_target_coverage(spark, sf_small).collect()
    assert {r.pubchem_cid: (r.allowed_assays, r.with_target) for r in got} == want
    assert all(r["rank"] == 1 + sum(w > r.with_target for _, w in want.values()) for r in got)


def test_cell_line_cascade(spark, sf_small):
    b = Build(spark, sf_small)
    lines, syn = b.cell_table().collect(), b.cell_synonyms().collect()
    gone = {r.accession for r in lines if r.discontinued is not None}
    got = {r.table_name: (r.rows_removed, r.rows_left) for r in cells.cascade_delete_cell_lines(spark, sf_small).collect()}
    assert got["cellosaurus_cell_lines"] == (len(gone), len(lines) - len(gone))
    lost = sum(r.cellosaurus_accession in gone for r in syn)
    assert got["cell_line_synonyms"] == (lost, len(syn) - lost) and len(got) == 3
    one = cells.cascade_delete_cell_lines(spark, sf_small, [lines[0].accession, lines[0].accession, "unknown"])
    assert one.where("table_name = 'cellosaurus_cell_lines'").first().rows_removed == 1
