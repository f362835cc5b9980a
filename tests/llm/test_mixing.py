"""Mixtures: targets, quotas of the splitting tree, and the rows drawn."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from annocurate.llm import mixing

DOCS = "doc_id long, text string, source string, shard string, place int"


def test_targets_are_capped_and_shared_again():
    targets = mixing.capped_targets({"a": 100, "b": 10, "c": 1, None: 89}, {"a": 1, "b": 2, "c": 3, None: 1})
    assert targets["b"] == 30 and targets["c"] == 3
    assert targets["a"] == pytest.approx(83.5) and sum(targets.values()) == pytest.approx(200)
    assert mixing.capped_targets({}, {}) == {}
    assert mixing.rotating_weights(["b", None, "a", "é", "z"]) == {"a": 1, "b": 2, "z": 3, "é": 1, None: 2}


def test_splitting_tree_keeps_quotas():
    quotas = np.array([500, 0, 37, 1])
    dealt = mixing.split_quotas(quotas, 7, np.random.default_rng(1))
    assert dealt.shape == (4, 7) and (dealt.sum(axis=1) == quotas).all() and (dealt >= 0).all()
    assert dealt.sum(axis=0).max() - dealt.sum(axis=0).min() <= 3


def mixed_docs(spark):
    rows = [(i, "w " * (1 + i * 7 % 50), f"s{i % 3}", "x", i) for i in range(900)]
    rows += [(1000 + i, "long " * 3000 if i == 0 else "t " * 5, None, "x", i) for i in range(60)]
    return [*rows, (2000, None, "s1", "x", 0), (2001, "", "empty", "x", 0), (None, "no id", "s0", "x", 0)]


def test_sources_come_near_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 5000)
    rows = mixed_docs(spark)
    docs = spark.createDataFrame(rows, DOCS)
    mix = mixing.Mix(docs)
    assert mix.shards > 3
    got = mix.documents(docs)
    assert got.columns == docs.columns
    got = got.collect()
    words, drawn = Counter(), Counter(r["doc_id"] for r in got)
    for r in got:
        words[r["source"]] += len((r["text"] or "").split())
    for s in mix.sources.collect():
        assert abs(words[s["source_name"]] - s["target"]) <= 0.01 * s["target"] + 5
    assert max(drawn.values()) <= 3
    again = mixing.mix_documents(docs.repartition(7)).collect()
    assert Counter(r["doc_id"] for r in again) == drawn


def test_large_shards_are_split_over_files(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "w " * 10, f"s{i % 2}", "x", i) for i in range(2000)], DOCS)
    whole = Counter(r["doc_id"] for r in mixing.mix_documents(docs).collect())
    monkeypatch.setattr(mixing, "SHARD_WORDS", 1000)
    monkeypatch.setattr(mixing, "MOST_SHARDS", 4)
    mixed = mixing.mix_documents(docs)
    assert mixed.rdd.getNumPartitions() == 20
    sizes = [len(part) for part in mixed.rdd.glom().collect()]
    assert min(sizes) > 50 and max(sizes) < 170
    assert Counter(r["doc_id"] for r in mixed.collect()) == whole


def test_empty_table(spark):
    assert mixing.mix_documents(spark.createDataFrame([], DOCS)).count() == 0
