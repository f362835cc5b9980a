"""Neighbours against a search through all vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from annocurate.llm import neighbours

VECTORS = "vec_id long, embedding array<float>, score string"


def exact(rows: list[tuple], query: int, count: int) -> list[tuple[int, float]]:
    asked = np.array(rows[query][1], np.float64)
    found = [(-float((np.array(v, np.float64) * asked).sum()), i) for i, v, _ in rows if i != query]
    return [(i, -s) for s, i in sorted(found)[:count]]


def test_recall_and_order(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "INDEX_ROWS", 1500)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 60)
    draw = np.random.default_rng(4)
    points = draw.normal(size=(4000, 64)).astype(np.float32) * draw.uniform(0.5, 2, (4000, 1)).astype(np.float32)
    points[100:160] = points[100]  # a group of copies, whose ties go to smaller IDs
    rows = [(i, v.tolist(), "x") for i, v in enumerate(points)]
    got = neighbours.nearest(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 40 == 0).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 4000, 40)) and {len(f) for f in found.values()} == {20}
    hits = 0
    for query, near in found.items():
        want = dict(exact(rows, query, 20))
        hits += len(want.keys() & {i for i, _ in near})
        assert near == sorted(near, key=lambda n: (-n[1], n[0]))
        assert all(abs(s - want[i]) < 1e-9 for i, s in near if i in want)
    assert hits >= 0.9 * 20 * len(found)
    assert [i for i, _ in found[120]] == [i for i in range(100, 121) if i != 120]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], ""), (1, [0.5, 0.0], ""), (2, [0.5, 0.0], ""), (3, None, ""), (4, [0.0, 0.0], ""), (5, [1.0, None], ""),
            (6, [nan, 1.0], ""), (7, [inf, 1.0], ""), (8, [], ""), (9, [1.0, 1.0, 1.0], ""), (None, [1.0, 1.0], ""), (10, [-1.0, 0.0], "")]
    got = neighbours.nearest(spark.createDataFrame(rows, VECTORS), F.col("vec_id").isin(0, 3, 4, 5, 9)).collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in sorted(got)] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5), (0, 3, 10, -1.0)]
    assert neighbours.nearest(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


def test_repeated_rows_count_once(spark):
    draw = np.random.default_rng(8)
    points = draw.normal(size=(60, 8))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(points)]
    rows += rows[20:23] * 2 + rows[:9] + [(5, [9.0] * 8, "another vector of the same ID")]
    got = sorted(neighbours.nearest(spark.createDataFrame(rows, VECTORS.replace("float", "double")), F.col("vec_id") == 20).collect())
    score = {i: max(float(np.array(v) @ points[20]) for j, v, _ in rows if j == i) for i in range(60) if i != 20}
    assert [r["vec_id"] for r in got] == sorted(score, key=lambda i: -score[i])[:20]
    assert [r["rank"] for r in got] == list(range(1, 21))


def test_a_shelf_returns_the_best_of_all_its_buckets():
    draw = np.random.default_rng(9)
    points = draw.normal(size=(300, 6))

    def shelf(ids: list[int], buckets: list[list[int]]) -> pa.Table:
        return pa.table({"vec_id": ids, "vector": points[ids].tolist(), "buckets": buckets})

    index = shelf(list(range(300)), [[i % 10, 10 + i % 3] for i in range(300)])
    got = neighbours._search_shelf(5)(index, shelf([7, 8], [[0, 1, 2, 3, 10], [4, 99]])).to_pylist()
    for query, reached in ((7, lambda i: i % 10 < 4 or i % 3 == 0), (8, lambda i: i % 10 == 4)):
        want = sorted((i for i in range(300) if i != query and reached(i)), key=lambda i: -points[i] @ points[query])[:5]
        assert [r["vec_id"] for r in got if r["query_id"] == query] == want
    assert neighbours._search_shelf(5)(index, shelf([7], [[99]])).num_rows == 0


def test_probes_come_in_order_of_expected_score():
    order = neighbours.probe_order(4, 60)
    assert order[0] == [] and order[1] == [0] and len({tuple(s) for s in order}) == 60
    assert not any(7 - j in steps for steps in order for j in steps)
    assert len(neighbours.probe_order(2, 100)) == 9


def test_vectors_are_shuffled_once(spark):
    draw = np.random.default_rng(12)
    rows = [(i, draw.normal(size=16).tolist(), "") for i in range(1000)]
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "10k")
    try:
        found = neighbours.nearest(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    # Once for the index and once for the queries.
    assert len([line for line in plan.splitlines() if "Exchange hashpartitioning(size" in line]) == 2, plan


def test_best_rows_match_one_query_at_a_time():
    draw = np.random.default_rng(13)
    vectors, queries = draw.integers(-2, 3, (300, 4)).astype(float), draw.integers(-2, 3, (150, 4)).astype(float)
    ids, names = draw.integers(0, 200, 300), draw.integers(0, 200, 150)
    for size in (0, 1, 5, 6, 300):
        found = list(neighbours.best_rows(ids[:size], vectors[:size], names, queries, 5))
        assert len(found) == len(names)
        for name, query, (rows, score) in zip(names, queries, found):
            exact = sorted((-float(v @ query), int(i)) for i, v in zip(ids[:size], vectors[:size]) if i != name)[:5]
            assert [(-float(s), int(ids[r])) for r, s in zip(rows, score)] == exact


def test_vectors_with_odd_components_take_no_part(spark):
    good = [(i, [1.0, float(i)]) for i in range(1, 5)]
    # Made-up rows that no search can use.
    odd = [(10, [1.0, None]), (11, [float("nan"), 1.0]), (12, [float("inf"), 1.0]), (13, [1.0, float("-inf")]), (14, [0.0, -0.0]), (15, []), (16, None),
           (17, [None, float("nan")]), (None, [1.0, 1.0])]
    got = neighbours.nearest(spark.createDataFrame([(*row, "") for row in good + odd], VECTORS), F.lit(True)).collect()
    assert {(r["query_id"], r["vec_id"]) for r in got} == {(a, b) for a in range(1, 5) for b in range(1, 5) if a != b}
