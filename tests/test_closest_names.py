"""Suggestions for unmapped names against edit distances of every pair."""

from __future__ import annotations

import random
import re

from annocurate.operators.closest import closest_texts
from annocurate.plans import resolver
from tests import helpers


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_closest(asked: list[str], known: list[str], edits: int) -> set[tuple]:
    out = set()
    for a in asked:
        near = [(distance(a, k), k) for k in known if abs(len(a) - len(k)) <= edits and re.sub("[^0-9]", "", a) == re.sub("[^0-9]", "", k)]
        near = [(d, k) for d, k in near if d <= edits]
        out |= {(a, k, d) for d, k in near if d == min(near)[0]}
    return out


def test_closest_texts_match_every_pair(spark):
    pick = random.Random(4)
    known = {"", "a", "é", "ab", "vrm-74", "vrm-75", "😀 one", "x" * 300} | {
        "".join(pick.choice("abé-1") for _ in range(pick.randrange(1, 12))) for _ in range(150)}
    asked = {"", "b", "vrm74", "vrm-7", "one", "x" * 298, "x" * 297, "x" * 150 + "y" + "x" * 150}
    for text in sorted(known):
        for _ in range(pick.randrange(0, 4)):
            i = pick.randrange(len(text) + 1)
            text = pick.choice([text[:i] + text[i + 1:], text[:i] + pick.choice("abé1") + text[i:], text[:i] + "b" + text[i + 1:]])
        asked.add(text)
    left = spark.createDataFrame([(a,) for a in asked], "name string")
    right = spark.createDataFrame([(k,) for k in known], "suggestion string")
    for edits in (1, 2):
        got = {tuple(r) for r in closest_texts(left, right, edits).collect()}
        assert got == plain_closest(sorted(asked), sorted(known), edits) and got


def test_suggestions_for_inquiry_lists(spark, sf_small):
    got = {tuple(r) for r in resolver.suggest_unmapped_names(spark, sf_small).collect()}
    asked = sorted({r["input_id"].lower() for r in resolver.unmapped_identifier_report(spark, sf_small).collect()})
    keys = {r["lookup_key"] for r in helpers.rows(sf_small, "id_lookup") if r["namespace"] != "sid->cids"}
    mapped = {r["input_id"]: r["cids"][0] for r in resolver.lookups.resolve(
        spark.createDataFrame([(k,) for k in keys], "input_id string"), spark.read.parquet(f"{sf_small}/id_lookup.parquet")).collect() if r["cids"]}
    assert got == {(a, k, d, mapped[k]) for a, k, d in plain_closest(asked, sorted(mapped), 2)}
