"""Near copies against pairwise comparison of every fingerprint."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from annocurate.llm import near_copies
from annocurate.llm.components import smallest_reachable
from annocurate.llm.trie import Groups, close_pairs

DOCS = "doc_id long, text string, source string"


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    least = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def near_texts() -> list[tuple]:
    pick = random.Random(3)
    words = [f"word{i}" for i in range(300)]
    rows = [(None, "no id", None), (1, None, None), (2, "", "a"), (3, " \n\t ", "a"), (4, "one", "a"), (5, "ONE", "b")]
    for start in range(10, 90, 10):
        text = [pick.choice(words) for _ in range(200)]
        for k in range(6):
            rows.append((start + k, " ".join(text), "c"))
            text[pick.randrange(200)] = "changed"
    return rows


@pytest.mark.parametrize("subtree_rows", [near_copies.SUBTREE_ROWS, 3])
def test_groups_match_pairwise_comparison(spark, monkeypatch, subtree_rows):
    monkeypatch.setattr(near_copies, "SUBTREE_ROWS", subtree_rows)
    rows = near_texts()
    got = near_copies.near_copy_groups(spark.createDataFrame(rows, DOCS).repartition(5)).collect()
    assert len(got) == len(rows)
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows if r[0] is not None}
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in got if r["doc_id"] is not None} == prints
    groups = plain_groups(prints)
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == groups
    assert len(set(groups.values())) < len(groups)


def test_links_run_through_rows_without_an_id(spark):
    pick = random.Random(5)
    text = [f"word{pick.randrange(300)}" for _ in range(400)]
    chain = [" ".join(text)]
    while (plain_fingerprint(chain[0]) ^ plain_fingerprint(chain[-1])).bit_count() <= 3:
        text[pick.randrange(400)] = "changed"
        chain.append(" ".join(text))
    middle = next(t for t in reversed(chain) if all((plain_fingerprint(t) ^ plain_fingerprint(e)).bit_count() <= 3 for e in (chain[0], chain[-1])))
    rows = [(7, chain[-1], "x"), (None, middle, "x"), (9, chain[0], "x"), (7, "another text under the same id", "x"), (None, "alone", "x")]
    got = near_copies.near_copy_groups(spark.createDataFrame(rows, DOCS)).collect()
    print_of = {f"{plain_fingerprint(t):016x}": (i, t) for i, t, _ in rows}
    assert {print_of[r["fingerprint"]][1]: r["component_id"] for r in got} == {
        chain[-1]: 7, middle: 7, chain[0]: 7, "another text under the same id": 7, "alone": None}


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d", "x", 1), (1, "A b c d", "y", 2), (2, "quite another text here", "x", 3)],
                                 "doc_id long, text string, fp string, component_id int")
    kept = near_copies.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_repeated_and_missing_ids_lose_no_text_and_keep_no_copy(spark):
    rows = [(1, "a b c d", "x"), (2, "A b c d", "x"), (2, "unlike all others", "x"),  # one ID, two texts
            (3, "landed two times", "x"), (3, "landed two times", "x"), (4, "Landed two times", "x"),
            (5, "shared id one", "x"), (5, "another text of five", "x"), (6, "", "x"), (6, None, "x"),
            (None, "no id at all", "x"), (None, "No id at all", "x"), (None, "no id at all", "x"), (None, "A B c d", "x")]
    kept = near_copies.keep_one_per_group(spark.createDataFrame(rows, DOCS).repartition(3))
    assert kept.columns == ["doc_id", "text", "source"]
    assert sorted(((r["doc_id"] or 99), (r["text"] or "").lower()) for r in kept.collect()) == [
        (1, "a b c d"), (2, "unlike all others"), (3, "landed two times"), (5, "another text of five"), (5, "shared id one"),
        (6, ""), (99, "no id at all")]


def test_empty_table(spark):
    assert near_copies.keep_one_per_group(spark.createDataFrame([], DOCS)).count() == 0
    assert near_copies.near_copy_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_long_text_equals_one_block(monkeypatch):
    text = " ".join(f"w{i % 977}" for i in range(5000)).encode()
    whole = near_copies.fingerprint(text)
    monkeypatch.setattr(near_copies, "SHINGLES_AT_ONCE", 64)
    assert near_copies.fingerprint(text) == whole == plain_fingerprint(text.decode())


@pytest.mark.parametrize("shared_bits", [0, 16])
def test_trie_finds_every_close_pair_once(shared_bits):
    draw = np.random.default_rng(1)
    seeds = draw.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 48, (40, 12, 2)).astype(np.uint64)
    values = np.unique(np.r_[seeds, (seeds[:, None] ^ flips[..., 0] ^ flips[..., 1]).ravel()])
    got = [(int(a), int(b)) for i, j in close_pairs(values, shared_bits, 3) for a, b in zip(np.minimum(i, j), np.maximum(i, j))]
    want = {(a, b) for a in range(len(values)) for b in range(a + 1, len(values))
            if (int(values[a]) ^ int(values[b])).bit_count() <= 3
            and int(values[a]) >> (64 - shared_bits) == int(values[b]) >> (64 - shared_bits)}
    assert len(got) == len(set(got)) and set(got) == want and want


def test_groups_merge_chains():
    groups = Groups(6)
    groups.merge(np.array([4, 3, 1]), np.array([3, 5, 0]))
    assert groups.root.tolist() == [0, 0, 2, 3, 3, 3]


def test_components_of_chain_star_and_loop(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    links = spark.createDataFrame([*chain, *((7, i) for i in range(8, 30)), (50, 50), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in smallest_reachable(links).collect()}
    assert got == {**{i: 100 for i in range(101, 141)}, **{i: 7 for i in range(8, 30)}}
