"""The corpus pipeline on a small table set."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_do_their_work(spark, sf_small):
    docs = first = spark.read.parquet(f"{sf_small}/documents.parquet")
    counts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf_small), f"test_{name}")
        assert docs.columns == first.columns and dict(docs.dtypes) == dict(first.dtypes)
        counts[name] = docs.count()
    assert 0.8 * first.count() < counts["toxicity"] < first.count()
    assert 0.5 * first.count() < counts["near_copies"] < counts["toxicity"]
    assert counts["personal_data"] == counts["near_copies"]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
