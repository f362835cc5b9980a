"""The stream of service health against counts of the whole table, over stops and restarts."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from annocurate.sources.sinks import VersionedTable
from annocurate.streaming import health
from tests import helpers


def plain_health(rows: list[dict]) -> list[tuple]:
    hours = {}
    for r in {r["response_id"]: r for r in rows}.values():
        kind = {200: "ok", 429: "throttled"}.get(r["status"], "unavailable" if r["status"] in (None, 500, 502, 503, 504) else "refused")
        hours.setdefault((r["endpoint"], helpers.norm(r["fetched_at"]).replace(minute=0, second=0, microsecond=0)), Counter())[kind] += 1
    return [(*key, sum(c.values()), *(c[k] for k in ("ok", "throttled", "unavailable", "refused"))) for key, c in hours.items()]


def test_whole_table(spark, sf_small):
    helpers.assert_same(health.service_health_by_hour(spark, sf_small), plain_health(helpers.rows(sf_small, "api_responses")))


def test_stop_and_restart_count_nothing_twice(spark, odd, scratch, monkeypatch):
    responses = spark.read.parquet(f"{odd}/api_responses.parquet")
    landed, out = f"{scratch}/landed", f"{scratch}/out"
    late = responses.where("response_id % 3 = 0").orderBy("landed_at")
    responses.where("response_id % 3 <> 0").write.mode("append").parquet(landed)
    health.run_service_health(spark, landed, out)
    late.unionByName(responses.limit(50)).write.mode("append").parquet(landed)  # with copies of rows already counted

    write = VersionedTable.write

    def stopped(table: VersionedTable, df) -> None:
        write(table, df)
        raise RuntimeError("stopped before the batch was recorded")

    monkeypatch.setattr(VersionedTable, "write", stopped)
    with pytest.raises(Exception, match="stopped before"):
        health.run_service_health(spark, landed, out)
    monkeypatch.setattr(VersionedTable, "write", write)
    want = plain_health(helpers.rows(odd, "api_responses"))
    helpers.assert_same(health.run_service_health(spark, landed, out), want)
    versions = len(os.listdir(f"{out}/health"))
    helpers.assert_same(health.run_service_health(spark, landed, out), want)
    assert len(os.listdir(f"{out}/health")) == versions
