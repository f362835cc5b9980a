"""Phrases whose words occur together far more often than apart.

Phrases are counted in burst tries: below the first word lies a hash table of what
follows it, and one that has grown too large gives way to a further level of the trie.
When a task holds too many phrases, whole subtrees leave it, the largest first, as
sorted runs; Spark's shuffle merges the runs of all tasks by phrase.

A phrase is no more frequent than any part of it. So words are counted first, then
the hashes of pairs of frequent words, and the tries only take phrases all of whose
pairs are frequent. What is frequent is told to the tasks by bit tables of fixed size:
if ever they fill up, rare phrases are counted in vain, but none is missed.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annocurate.llm.bits import BITS, TURN, bit_table, holds, mixed
from annocurate.llm.storage import send_texts_in_small_batches, stored

# Characters that end a piece of text, within which phrases lie.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
# A byte that no UTF-8 text holds takes their place.
END = b"\xff"
ENDS = bytes.maketrans(PIECE_ENDS, END * len(PIECE_ENDS))
SPACED = bytes.maketrans(PIECE_ENDS, b" " * len(PIECE_ENDS))
LOW = (1 << 32) - 1
LONGEST = 4
LEAST_COUNT = 30
# A phrase goes if a longer one around it has this percentage of its occurrences.
COVERED = 80
# Phrases that a task holds, and those below a word that make it a level of its own.
ROOM = 1_000_000
BURST = 16_384
RUN_ROWS = 50_000
COUNTS = "lang string, phrase string, count long"


class BurstTrie:
    """Counts of phrases, given as the number of the first word and those of the
    rest, 32 bits each and the next one lowest. No word has number 0."""

    def __init__(self, burst: int = BURST) -> None:
        self.burst, self.below, self.sizes = burst, {}, Counter()

    def add(self, first: int, rest: int, count: int = 1) -> int:
        """Count a phrase; returns how many phrases are new, 0 or 1."""
        held = self.below.get(first)
        if held is None:
            held = self.below[first] = {}
        if type(held) is BurstTrie:
            new = held.add(rest & LOW, rest >> 32, count)
        elif rest in held:
            held[rest] += count
            return 0
        else:
            held[rest], new = count, 1
            if len(held) > self.burst and rest >> 32:
                self.below[first] = level = BurstTrie(self.burst)
                for words, n in held.items():
                    level.add(words & LOW, words >> 32, n)
        self.sizes[first] += new
        return new

    def items(self, first: int) -> Iterator[tuple[list[int], int]]:
        """The phrases that begin with a word, with their counts."""
        held = self.below[first]
        if type(held) is BurstTrie:
            for word in held.below:
                for words, count in held.items(word):
                    yield ([first, *words] if word else [first]), count
        else:
            for rest, count in held.items():
                words = [first]
                while rest:
                    words.append(rest & LOW)
                    rest >>= 32
                yield words, count

    def largest(self, most: int) -> list[int]:
        """First words of the largest subtrees, which hold ``most`` phrases or just more."""
        words, held = zip(*self.sizes.most_common())
        return list(words[:int(np.searchsorted(np.cumsum(held), most)) + 1])

    def drop(self, first: int) -> int:
        del self.below[first]
        return self.sizes.pop(first)


class Numbers(dict):
    """Word numbers of one language within a task; 0 for rare words and piece ends."""

    def __init__(self, lang: str, words: Words) -> None:
        super().__init__({END: 0})
        self.lang, self.words = lang, words

    def __missing__(self, word: bytes) -> int:
        self[word] = number = self.words.number(self.lang, word)
        return number


class Words:
    """The frequent words that a task has met, numbered from 1."""

    def __init__(self, frequent: np.ndarray) -> None:
        self.frequent, self.names, self.hashes, self.numbers = frequent, [("", b"")], array("Q", [0]), {}

    def number(self, lang: str, word: bytes) -> int:
        found = _hash(lang, word)
        place = found & (BITS - 1)
        if not self.frequent[place >> 3] & 128 >> (place & 7):
            return 0
        self.names.append((lang, word))
        self.hashes.append(found)
        return len(self.names) - 1

    def known(self) -> int:
        return sum(map(len, self.numbers.values()))

    def read(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The texts as word numbers, and the hash of each word and the next one, 0
        where one of them is rare or a piece ends."""
        ids: list[int] = []
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            number_of = self.numbers.get(lang) or self.numbers.setdefault(lang, Numbers(lang, self))
            ids += map(number_of.__getitem__, (text or b"").lower().translate(ENDS).replace(END, b" " + END + b" ").split())
            ids.append(0)
        ids = np.array([*ids, 0], np.int64)
        hashes = np.array(self.hashes, np.uint64)[ids]
        return ids, np.where((ids[:-1] > 0) & (ids[1:] > 0), mixed(hashes[:-1] * TURN + hashes[1:]) | np.uint64(1), np.uint64(0))


def _hash(lang: str, phrase: bytes) -> int:
    return xxhash.xxh64_intdigest(lang.encode() + b"\0" + phrase, 7)


def _table_of(phrases: DataFrame) -> np.ndarray:
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((_hash(a, p.encode()) for a, p in zip(*(c.to_pylist() for c in batch.columns))), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["hash"])

    return bit_table(phrases.select("lang", "phrase").mapInArrow(hashes, "hash long"))


def _merged(runs: DataFrame) -> DataFrame:
    return runs.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _rows(lang: str, counts: list[tuple[bytes, int]]) -> Iterator[pa.RecordBatch]:
    """A sorted run of phrases of one language."""
    for at in range(0, len(counts), RUN_ROWS):
        phrases, numbers = zip(*counts[at:at + RUN_ROWS])
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases)), pa.array(phrases, pa.binary()).cast(pa.string()),
                                          pa.array(numbers, pa.int64())], ["lang", "phrase", "count"])


def count_words(texts: DataFrame, room: int = ROOM) -> DataFrame:
    """``(lang, phrase, count)`` of every word of ``texts`` (``lang``, ``text`` in UTF-8)."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                counts.setdefault(lang, Counter()).update((text or b"").lower().translate(SPACED).split())
            if sum(map(len, counts.values())) > room:
                for lang, words in counts.items():
                    yield from _rows(lang, sorted(words.items()))
                counts = {}
        for lang, words in counts.items():
            yield from _rows(lang, sorted(words.items()))

    return _merged(texts.mapInArrow(runs, COUNTS))


def count_pairs(texts: DataFrame, frequent, room: int = ROOM) -> DataFrame:
    """``(hash, count)`` of the pairs of frequent words; ``frequent`` is their bit table, broadcast."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, size = Words(frequent.value), [], 0

        def run() -> pa.RecordBatch:
            pairs, number = np.unique(np.concatenate([np.empty(0, np.uint64), *held]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(number)], ["hash", "count"])

        for batch in batches:
            pairs = words.read(batch)[1]
            held.append(pairs[pairs > 0])
            size += len(held[-1])
            if size > 4 * room:
                yield run()
                held, size = [], 0
            if words.known() > room:
                words = Words(frequent.value)
        yield run()

    return texts.mapInArrow(counts, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count"))


def count_phrases(texts: DataFrame, frequent, pairs, room: int = ROOM, burst: int = BURST) -> DataFrame:
    """``(lang, phrase, count)`` of the phrases of two words or more whose words and
    pairs of words are frequent by the bit tables, both broadcast."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, trie, held = Words(frequent.value), BurstTrie(burst), 0

        def run(first_words: list[int]) -> Iterator[pa.RecordBatch]:
            names = words.names
            for first in first_words:
                yield from _rows(names[first][0], sorted((b" ".join([names[w][1] for w in found]), n) for found, n in trie.items(first)))

        def count(texts: list[tuple[np.ndarray, np.ndarray]]) -> int:
            """Take the phrases of some texts into the trie, equal ones at once."""
            numbers, hashes = (np.concatenate(part) for part in zip(*texts))
            at, shorter, new = np.flatnonzero(holds(pairs.value, hashes) & (hashes > 0)), numbers, 0
            for length in range(2, LONGEST + 1):
                # A phrase is known by those that begin with its first and its second word.
                _, one, same, times = np.unique(shorter[at] << 32 | shorter[at + 1], return_index=True, return_inverse=True, return_counts=True)
                rest = numbers[at[one] + 1].tolist()
                for k in range(2, length):
                    rest = [r | w << 32 * (k - 1) for r, w in zip(rest, numbers[at[one] + k].tolist())]
                new += sum(map(trie.add, numbers[at[one]].tolist(), rest, times.tolist()))
                shorter = np.zeros(len(numbers) + 1, np.int64)
                shorter[at] = same + 1
                at = at[shorter[at + 1] > 0]
            return new

        texts, size = [], 0
        for batch in batches:
            numbers, hashes = words.read(batch)
            texts.append((numbers, np.append(hashes, np.uint64(0))))
            size += len(numbers)
            if size > 2 * room:
                held += count(texts)
                texts, size = [], 0
            if held > room:
                spilled = trie.largest(held // 2)
                yield from run(spilled)
                held -= sum(map(trie.drop, spilled))
            if words.known() > room:  # so many words fill a task as well
                if texts:
                    count(texts)
                yield from run(list(trie.below))
                words, trie, held, texts, size = Words(frequent.value), BurstTrie(burst), 0, [], 0
        if texts:
            count(texts)
        yield from run(list(trie.below))

    return _merged(texts.mapInArrow(runs, COUNTS))


def _scored(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more with their weakest cut: ``(lang, phrase, a, l, r, score)``."""
    words = F.split("phrase", " ")
    cuts = (counts.where(F.size(words) > 1).select("lang", "phrase", F.col("count").alias("a"), words.alias("words"))
            .select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", F.concat_ws(" ", F.slice("words", 1, F.col("k"))).alias("first"),
                    F.concat_ws(" ", F.slice("words", F.col("k") + 1, F.size("words"))).alias("rest")))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    # Decimals, since the product may pass 64 bits.
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    return (cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def _uncovered(scored: DataFrame) -> DataFrame:
    """``scored`` without the phrases that mostly occur inside one longer phrase."""
    words = F.split("phrase", " ")

    def parts(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.size("words") - size + 1)
        return F.when(F.size("words") > size, F.transform(starts, lambda i: F.concat_ws(" ", F.slice("words", i, F.lit(size)))))

    around = (scored.select("lang", "a", words.alias("words")).where(F.size("words") > 2)
              .select("lang", "a", F.explode(F.concat(*(F.coalesce(parts(n), F.array().cast("array<string>")) for n in range(2, LONGEST)))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    covered = F.expr(f"100 * cast(around as decimal(20, 0)) >= {COVERED} * cast(a as decimal(20, 0))")
    return scored.join(around, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False))).drop("around")


def collocations(docs: DataFrame, most: int = 2000, least_count: int = LEAST_COUNT, lang_col: str = "lang", text_col: str = "text",
                 room: int = ROOM, burst: int = BURST) -> DataFrame:
    """The ``most`` strongest phrases of two to four words in each language.

    Returns ``(lang, rank, phrase, a, l, r, n, score)``. A phrase that occurs ``a`` times,
    ``least_count`` at least, is cut where that costs least: its parts occur ``l`` and ``r``
    times, and the score is ``2,000,000 * a / (l + r)``, rounded down. ``n`` counts the
    words of the language. Phrases do not reach over punctuation or line ends; A-Z
    counts as a-z. Ties go to the more frequent phrase, then by UTF-8 bytes. A null
    language is ``und``, a null text is empty; repeated rows count each time. Without a
    phrase so frequent, as in an empty table, there are no rows.
    """
    send_texts_in_small_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    often: Callable[[DataFrame], DataFrame] = lambda counts: counts.where(F.col("count") >= least_count)
    all_words = stored(count_words(texts, room), "words")
    words, send = often(all_words), docs.sparkSession.sparkContext.broadcast
    frequent = send(_table_of(words))
    pairs = send(bit_table(stored(often(count_pairs(texts, frequent, room)).select("hash"), "pairs")))
    longer = stored(often(count_phrases(texts, frequent, pairs, room, burst)), "phrases")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = all_words.groupBy("lang").agg(F.sum("count").alias("n"))
    return (_uncovered(_scored(words.unionByName(longer)))
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Which words form set phrases in each language of the documents?"""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
