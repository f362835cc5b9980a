"""Packed sequences against a direct encoding of every text."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from annocurate.llm import packing

DOCS = "doc_id long, text string, offset string"


def test_pieces_put_every_document_together_again(spark):
    texts = [None, "", " ", "a  b \n\n c", "It's 12 <|endoftext|> é 漢字\t!", "word " * 5000, "x" * 20000,
             *(f"text number {i} " * (i % 90) for i in range(300))]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], DOCS).repartition(3)
    rows = packing.pack(docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        pieces[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.SEPARATOR_ID]
        got = sorted(pieces[i])
        assert [t for _, ids, _ in got for t in ids] == want
        assert all(start == sum(len(g[1]) for g in got[:k]) and total == len(want) for k, (start, _, total) in enumerate(got))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= packing.SEQUENCE_TOKENS


def test_windows_are_nearly_equal():
    lengths = np.random.default_rng(2).integers(1, 257, 1000).tolist()
    windows = packing.fitting_windows(lengths, 1024)
    totals = [sum(lengths[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(1000))
    assert max(totals) <= 1024 and sum(totals) > 0.98 * 1024 * len(totals) and max(totals) - min(totals) < 30


def test_window_count_rises_when_items_do_not_fit():
    assert len(packing.fitting_windows([700, 700, 600], 1024)) == 3
    assert packing.fitting_windows([], 1024) == []


def test_empty_table_and_repeated_rows(spark):
    assert packing.pack(spark.createDataFrame([], DOCS)).count() == 0
    twice = packing.pack(spark.createDataFrame([(1, "same", ""), (1, "same", ""), (None, "same", "")], DOCS).coalesce(1))
    assert twice.count() == 3
