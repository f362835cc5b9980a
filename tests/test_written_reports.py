"""Jobs that write one report or table."""

from __future__ import annotations

from annocurate.plans import assays, coverage, responses


def test_assay_table_holds_the_linked_assays(spark, odd, scratch):
    table = assays.build_assay_table(spark, odd)
    aids = sorted(r["aid"] for r in table.select("aid").collect())[:3]
    links = spark.createDataFrame([(1, a) for a in aids * 2], "pubchem_cid long, bioassay_aid long")
    assert assays.run_assay_table(spark, odd, links, f"{scratch}/assays") == len(aids) > 0
    written = spark.read.parquet(f"{scratch}/assays")
    assert written.columns == table.columns and sorted(r["aid"] for r in written.collect()) == aids


def test_reports_are_written_whole(spark, odd, scratch):
    asked = responses.run_work_list(spark, odd, f"{scratch}/requests")
    assert asked == responses.pending_requests(spark, odd).count() > 0
    lists = coverage.run_inquiry_annotation(spark, odd, f"{scratch}/inquiries")
    assert lists == spark.read.parquet(f"{scratch}/inquiries").count() > 0
