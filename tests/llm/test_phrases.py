"""Collocations against counts of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from annocurate.llm import phrases


def plain_collocations(rows: list[tuple], most: int, least: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        found = []
        for phrase, a in count.items():
            if len(phrase) < 2 or a < least:
                continue
            if any(100 * b >= 80 * a and len(p) > len(phrase) and phrase in [p[i:i + len(phrase)] for i in range(len(p))]
                   for p, b in count.items() if b >= least):
                continue
            score, _, l, r = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                                 for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:most], 1)]
    return out


def texts() -> list[tuple]:
    pick = random.Random(2)
    common, rows = ["the", "of", "New", "York", "été", "a b", "x" * 40], [(0, "en", None), (1, None, ""), (2, "en", " \t\r\n.,")]
    for i in range(300):
        words = []
        while len(words) < 40:
            words += pick.choice([["in", "the", "CITY", "of"], ["New", "York"], [pick.choice(common)], [f"rare{pick.randrange(3000)}"]])
        text = "".join(w + pick.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "\x0b", "!"]) for w in words)
        rows.append((i + 3, pick.choice(["en", "en", "und", None, "de"]), text))
    return rows + rows[-5:]


@pytest.mark.parametrize("room,burst", [(phrases.ROOM, phrases.BURST), (200, 5)])
def test_matches_counts_of_every_phrase(spark, room, burst):
    rows = texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, lang string, text string, count int").repartition(4)
    got = phrases.collocations(docs, most=25, least_count=20, room=room, burst=burst).collect()
    assert sorted(map(tuple, got)) == sorted(plain_collocations(rows, 25, 20)) and len(got) > 25


def test_nothing_frequent(spark):
    docs = spark.createDataFrame([(1, "en", "two words")], "doc_id long, lang string, text string")
    assert phrases.collocations(docs).count() == 0 == phrases.collocations(docs.limit(0)).count()


def test_trie_counts_before_and_after_bursting():
    pick = random.Random(1)
    grams = [tuple(pick.randrange(1, 7) for _ in range(pick.randrange(2, 5))) for _ in range(3000)]
    trie = phrases.BurstTrie(burst=4)
    assert sum(trie.add(g[0], sum(w << 32 * i for i, w in enumerate(g[1:]))) for g in grams) == len(set(grams))
    assert {tuple(p): n for w in trie.below for p, n in trie.items(w)} == Counter(grams)
    largest = trie.largest(100)
    assert sum(map(trie.drop, largest)) >= 100 and not set(largest) & set(trie.below)
