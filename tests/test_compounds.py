"""Compound jobs: name resolution, structure merge, cleaning and laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from annocurate.plans import compounds
from tests import brute
from tests.helpers import assert_same, rows


def test_name_to_first_cid(spark, sf_small):
    assert_same(compounds.name_to_first_cid(spark, sf_small), brute.name_to_first_cid(sf_small))


def test_merge_by_structure(spark, sf_small):
    assert_same(compounds.merge_by_structure(spark, sf_small), brute.merge_by_structure(sf_small))


def test_cid_compounds_one_row_per_cohort_cid_with_properties(spark, sf_small):
    df = compounds.annotate_cids_compounds(spark, sf_small)
    got = {r.cid: r.mapped_name for r in df.select("cid", "mapped_name").collect()}
    assert len(got) == df.count()
    props = {r["CID"] for r in rows(sf_small, "compound_props")}
    assert set(got) == set(brute.cohort_union(sf_small)) & props
    names = brute.first_names(sf_small)
    assert got == {c: names.get(c) for c in got}


def test_drop_incomplete_is_idempotent_and_keeps_values(spark, sf_small):
    df = compounds.drop_incomplete_compounds(spark, sf_small)
    raw = rows(sf_small, "compound_props")
    want = [(r["CID"], r["fetched_at"], r["InChIKey"], r["SMILES"]) for r in raw
            if (r["InChIKey"] or "").strip(" \t\r\n") and (r["SMILES"] or "").strip(" \t\r\n")]
    assert_same(df, want)


def test_strip_quotes_idempotent(spark, sf_small):
    df = compounds.strip_quotes(spark, sf_small)
    from annocurate.functions.text import strip_quotes as sq
    again = df.select("cid", "fetched_at", *[sq(c).alias(c) for c in df.columns[2:]])
    assert df.exceptAll(again).isEmpty() and again.exceptAll(df).isEmpty()


def test_character_volume_never_grows(spark, sf_small):
    for r in compounds.character_volume(spark, sf_small).collect():
        assert r.chars_after <= r.chars_before


def test_clean_table_has_unique_nonblank_structures(spark, sf_small):
    df = compounds.clean_compound_table(spark, sf_small)
    assert df.groupBy("inchikey").count().where("count > 1").isEmpty()
    assert df.where(F.col("inchikey").isNull() | (F.trim("inchikey") == "")).isEmpty()
    acc = {r.step: r for r in compounds.row_accounting(spark, sf_small).collect()}
    assert acc["strip_quotes"].rows_removed == 0
    assert acc["merge_by_structure"].rows_out == df.count()
    assert acc["drop_incomplete"].rows_in == acc["strip_quotes"].rows_out


def test_merge_example(spark):
    from annocurate.operators.dedup import merge_by_key
    df = spark.createDataFrame([(9, "b;a", "K"), (3, "a; B;", "K"), (5, "x;x", "L")],
                               "cid bigint, mapped_name string, inchikey string")
    got = {r.inchikey: (r.cid, r.mapped_name) for r in merge_by_key(df, "inchikey", ["cid"], "mapped_name").collect()}
    assert got == {"K": (3, "a; B; b"), "L": (5, "x;x")}
