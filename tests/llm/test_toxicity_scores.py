"""Toxicity scores: features by hand, and accuracy on held-out documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from annocurate.llm import toxicity_scores as tox

# The insults are made-up words, so the test needs no real ones.
INSULTS = ["grobnik", "snarvel", "plumptoad"]


def written(spark, n: int = 900):
    pick, rows = random.Random(5), []
    neutral = [f"{a}{b}" for a in ("lor", "mip", "sut", "ver", "dax") for b in ("an", "en", "il", "os", "um", "ra")]
    for i in range(n):
        words = [pick.choice(neutral) for _ in range(pick.randrange(5, 80))]
        toxic = i % 6 == 0
        if toxic:
            words[pick.randrange(len(words))] = pick.choice(INSULTS) + pick.choice(["", "s", "!"])
            words[0] = pick.choice(["You", "your"])
        rows.append((i, " ".join(words), int(toxic), "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")


def test_held_out_accuracy_and_odd_texts(spark):
    docs = written(spark)
    model = tox.fit_toxicity(docs, docs.select("doc_id", "toxic").where("doc_id % 5 > 0"))
    assert set(INSULTS) <= model.lexicon
    scored = model.scores(docs)
    assert scored.columns == ["doc_id", "text", "toxic", "score"]
    rows = scored.where("doc_id % 5 = 0").collect()
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in rows) >= 0.95 * len(rows)
    odd = spark.createDataFrame([(None, 1), ("", 2), ("12 !! 3", 3), ("a " * 200_000 + "gr0bnik", 4), ("x" * 300_000, 5)], "text string, row int")
    got = {r["row"]: r["score"] for r in model.scores(odd).collect()}
    assert len(got) == 5 and got[1] == got[2] < 0.5
    kept = tox.without_toxic(docs, model)
    assert kept.columns == docs.columns and 0 < kept.where("toxic = 1").count() + 700 < kept.count() + 50


def test_one_kind_of_label_gives_the_prior(spark):
    docs = written(spark, 30)
    model = tox.fit_toxicity(docs, docs.select("doc_id", F.lit(0).alias("toxic")))
    assert model.trees is None and all(r["score"] < 0.1 for r in model.scores(docs).collect())
    none = tox.fit_toxicity(docs.limit(0), docs.select("doc_id", "toxic"))
    assert none.trees is None and none.scores(docs.limit(0)).count() == 0


def test_disguised_words_read_as_plain_ones():
    assert [tox.plain_word(w) for w in ("Gr0bn1k!", "sn@rvel", "2024", "p.l.u.m", "don't")] == ["grobnik", "snarvel", "", "plum", "dont"]
    named = dict(zip(tox.FEATURES, tox.features("You gr0bnik GROBNIKS a b c d e f grobnik", frozenset({"grobnik", "grobn*"}))))
    assert named["hits"] == 2 and named["stems"] == 3 and named["near_address"] == 2 and named["disguised_hits"] == 1
