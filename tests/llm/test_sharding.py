"""Shards by weighted rendezvous hashing: shares, moves and slots."""

from __future__ import annotations

from pyspark.sql import functions as F

from annocurate.llm.sharding import shard_of, with_shards


def test_shares_follow_weights_and_few_rows_move(spark):
    key = F.col("id")
    rows = spark.range(20000).select(shard_of(key, [1, 2, 1]).alias("now"), shard_of(key, [1, 2, 1, 1]).alias("grown"),
                                     shard_of(key, [3, 6, 3]).alias("scaled")).collect()
    share = [sum(r["now"] == s for r in rows) / len(rows) for s in range(3)]
    assert abs(share[0] - 0.25) < 0.02 and abs(share[1] - 0.5) < 0.02
    assert {r["grown"] for r in rows if r["grown"] != r["now"]} == {3}
    assert abs(sum(r["grown"] == 3 for r in rows) / len(rows) - 0.2) < 0.02
    assert all(r["now"] == r["scaled"] for r in rows)


def test_slots_have_no_gaps(spark):
    rows = [(i, "x", i) for i in range(500)] + [(None, None, 1)] * 5 + [(7, "x", 7)] * 300 + [(8, str(i), 7) for i in range(300)]
    got = with_shards(spark.createDataFrame(rows, "doc_id long, part string, slot long").repartition(4), "doc_id", (1.0,) * 4)
    assert got.columns == ["doc_id", "part", "shard", "slot"]
    got = got.collect()
    assert len(got) == len(rows)
    for shard in range(4):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(len({r["shard"] for r in got if r["doc_id"] == key}) == 1 for key in (None, 7, 8))
    assert with_shards(spark.range(0), "id").count() == 0
