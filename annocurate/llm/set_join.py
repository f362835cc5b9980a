"""Documents that share most of their word shingles, found by their rarest shingles.

If all sets are put in the same order, similar ones share one of their first shingles:
one more than may be missing from the other set. The order puts shingles that many
documents have last, so that a common passage makes no candidates. Documents that agree
on such a lookup word are candidates. A sketch of single bits, whose Hamming distance
cannot exceed the difference of the sets, rejects most wrong ones, and the shingles
themselves decide.

Two documents need to meet only at the first lookup word that both have. What follows it
in the smaller rest bounds what they have in common, so most pairs are dropped by two
numbers before their sketches are looked at.

Words that few documents share are paired off. Of the others, turn by turn, every document
is compared with a few leaders of each word that it holds. Only where that leaves several
groups around a word are their members compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annocurate.llm.bits import TURN, bit_table, holds, mixed
from annocurate.llm.components import smallest_reachable
from annocurate.llm.storage import send_texts_in_small_batches, stored

SHINGLE_WORDS = 5
# Least percentage of the shingles of two documents that both must have.
SIMILARITY = 80
# One text of so many is looked at to see which shingles are common.
TEXTS_PER_COUNTED = 8
# A word of at most so many documents is paired off at once, so that a document meets
# no more than so many others there.
FEW = 64
# Leaders of a word in each turn.
LEADERS = 8
# Leaders are tried anew while more pairs than so many for each document are left, and
# as long as no more than this share of them outlasts a turn.
PAIRS_PER_NODE, LEAST_PROGRESS = 4, 0.8


def shingles(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a UTF-8 text, with A-Z as a-z."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(width, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * TURN + hashes[k:len(words) - size + 1 + k]
    return np.unique(mixed(total))


def lookup_words(found: np.ndarray, similarity: int = SIMILARITY, common: np.ndarray | None = None) -> np.ndarray:
    """Two sets of at least this similarity have one of these words in common, whatever
    shingles the bit table ``common`` puts last."""
    first = len(found) * (100 - similarity) // 100 + 1
    return found[:first] if common is None else found[np.argsort(holds(common, found), kind="stable")[:first]]


def bit_sketch(found: np.ndarray) -> np.ndarray:
    """A bit for each place, set if an odd number of the hashes falls there."""
    places = max(64, 1 << (len(found) - 1).bit_length())
    odd = np.bincount((found & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def _distance(a: Column, b: Column) -> Column:
    """Bits in which two sketches differ, the longer one folded to the length of the other."""
    def folded(sketch: Column, other: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(other) - 1)
        turns = F.sequence(F.lit(0), F.size(sketch) - 1, F.size(other))
        return F.when(F.size(sketch) <= F.size(other), sketch).otherwise(F.transform(places, lambda i: F.aggregate(
            turns, F.lit(0).cast("long"), lambda bits, turn: bits.bitwiseXOR(F.get(sketch, turn + i)))))

    return F.aggregate(F.zip_with(folded(a, b), folded(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)


def _common(docs: DataFrame, width: int) -> np.ndarray:
    """A bit table of common shingles.

    Every order of the shingles finds all similar sets, so a part of the texts is enough
    to choose one: it decides how many candidates there are, not what is found.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for text_hash, text in zip(batch["text_hash"].to_pylist(), batch["text"]):
                if text_hash not in seen:
                    seen.add(text_hash)
                    yield pa.RecordBatch.from_arrays([pa.array(shingles(text.as_py(), width).view(np.int64))], ["shingle"])

    counted = docs.where(F.pmod("text_hash", F.lit(TEXTS_PER_COUNTED)) == 0).select("text_hash", "text")
    return bit_table(stored(counted.mapInArrow(each, "shingle long").groupBy("shingle").agg(F.count("*").alias("texts"))
                            .where(F.col("texts") > 1).select("shingle"), "common_shingles"))


def _sketched(docs: DataFrame, width: int, similarity: int) -> DataFrame:
    """``(doc_id, text_hash, node, size, words, bits)`` of each document; equal sets share
    a node, and a task gives the lookup words and bits of each node once."""
    common = docs.sparkSession.sparkContext.broadcast(_common(docs, width))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            nodes, sizes, words, bits = [], [], [], []
            for text in batch["text"].to_pylist():
                found = shingles(text, width)
                node = int(mixed(np.bitwise_xor.reduce(mixed(found), keepdims=True) + np.uint64(len(found))).view(np.int64)[0])
                nodes.append(node)
                sizes.append(len(found))
                words.append(None if node in seen else lookup_words(found, similarity, common.value).view(np.int64))
                bits.append(None if node in seen else bit_sketch(found))
                seen.add(node)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                                              pa.array(words, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                                             ["doc_id", "text_hash", "node", "size", "words", "bits"])

    return docs.mapInArrow(sketch, "doc_id long, text_hash long, node long, size long, words array<long>, bits array<long>")


def _members(sketches: DataFrame) -> DataFrame:
    """``(word, node, size, rest)`` of the words that several nodes have; ``rest`` counts
    the shingles of the node from this word on, in the common order."""
    held = sketches.where(F.col("words").isNotNull())
    shared = stored(held.select("node", F.explode("words").alias("word")).groupBy("word")
                    .agg(F.min("node").alias("first"), F.max("node").alias("last")).where(F.col("first") < F.col("last")).select("word"),
                    "shared_words")
    table = sketches.sparkSession.sparkContext.broadcast(bit_table(shared))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["words"].flatten().to_numpy(zero_copy_only=False)
            counts = batch["words"].value_lengths().to_numpy(zero_copy_only=False)
            kept = np.flatnonzero(holds(table.value, words))
            row = np.repeat(np.arange(len(counts)), counts)[kept]
            size = batch["size"].to_numpy()[row]
            place = kept - (np.cumsum(counts) - counts)[row]
            yield pa.RecordBatch.from_arrays([pa.array(words[kept]), pa.array(batch["node"].to_numpy()[row]), pa.array(size), pa.array(size - place)],
                                             ["word", "node", "size", "rest"])

    found = (held.select("node", "size", "words").mapInArrow(likely, "word long, node long, size long, rest long")
             .join(shared, "word", "left_semi"))
    return stored(found.distinct(), "members")


def _sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``(node, size, shingles)`` of the ``wanted`` nodes, each from its text of that ``text_hash``."""
    table = docs.sparkSession.sparkContext.broadcast(bit_table(wanted.select("text_hash")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            hashes = batch["text_hash"].to_numpy()
            rows = []
            for i in np.flatnonzero(holds(table.value, hashes)):
                if hashes[i] not in seen:
                    seen.add(hashes[i])
                    found = shingles(batch["text"][i].as_py(), width)
                    rows.append((hashes[i], len(found), found.view(np.int64)))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["text_hash", "size", "shingles"])

    found = docs.select("text_hash", "text").mapInArrow(sets, "text_hash long, size long, shingles array<long>")
    return stored(found.join(wanted, "text_hash").dropDuplicates(["text_hash"]).select("node", "size", "shingles"), "sets")


def _of(table: DataFrame, node: str, *columns: str) -> DataFrame:
    return table.select(F.col("node").alias(node), *(F.col(c).alias(f"{c}_{node}") for c in columns))


def _meeting(similarity: int) -> Column:
    """Whether the sets ``a`` and ``b`` can be similar if this word is the first that both have."""
    return (100 + similarity) * F.least("rest_a", "rest_b") >= similarity * (F.col("size_a") + F.col("size_b"))


def _close(similarity: int) -> Column:
    """Whether the bits of the sets ``a`` and ``b`` do not rule them out."""
    return (100 + similarity) * _distance(F.col("bits_a"), F.col("bits_b")) <= (100 - similarity) * (F.col("size_a") + F.col("size_b"))


def _near(pairs: DataFrame) -> DataFrame:
    """The distinct pairs of nodes ``(a, b)``, whichever comes first."""
    return stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "near")


def _verified(near: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs of nodes ``(a, b)`` whose sets are similar enough."""
    # Most sets are in no near pair; without them little is left to shuffle.
    sets = sets.join(near.select(F.explode(F.array("a", "b")).alias("node")), "node", "left_semi")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return stored(near.join(_of(sets, "a", "size", "shingles"), "a").join(_of(sets, "b", "size", "shingles"), "b")
                  .where(100 * both >= similarity * (F.col("size_a") + F.col("size_b") - both)).select("a", "b"), "links")


def _linked(docs: DataFrame, sketches: DataFrame, width: int, similarity: int) -> DataFrame:
    """``(node, component)`` of the nodes that links lead to a smaller one."""
    members = _members(sketches)
    crowded = stored(members.groupBy("word").count().where(F.col("count") > FEW).select("word"), "crowded_words")
    few, words = members.join(crowded, "word", "left_anti"), members.join(crowded, "word", "left_semi")
    one, other = (few.select("word", F.col("node").alias(n), *(F.col(c).alias(f"{c}_{n}") for c in ("size", "rest"))) for n in "ab")
    pairs = stored(one.join(other, "word").where((F.col("a") < F.col("b")) & _meeting(similarity)).select("a", "b").distinct(), "pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).unionByName(words.select("node"))
    marks = stored(sketches.where(F.col("words").isNotNull()).join(needed, "node", "left_semi")
                   .select("node", "text_hash", "size", "bits").dropDuplicates(["node"]), "marks")
    near = _near(pairs.join(_of(marks, "a", "size", "bits"), "a").join(_of(marks, "b", "size", "bits"), "b").where(_close(similarity)))
    words = stored(words.join(marks.select("node", "bits"), "node"), "members_of_crowded")
    needed = near.select(F.explode(F.array("a", "b")).alias("node")).unionByName(words.select("node"))
    sets = _sets(docs, stored(marks.join(needed, "node", "left_semi").select("node", "text_hash"), "candidates"), width)
    links, turn, before = _verified(near, sets, similarity), 0, float("inf")
    most = PAIRS_PER_NODE * words.select("node").distinct().count()
    while True:
        reached = smallest_reachable(links)
        at = stored(words.join(reached, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component"), "grouped")
        # Words whose members are all linked already need no further look.
        held = at.groupBy("word", "group").agg(F.count("*").alias("held"))
        counts = held.groupBy("word").agg(F.sum("held").alias("all"), F.sum(F.col("held") * F.col("held")).alias("within"), F.count("*").alias("groups"))
        open_words = stored(counts.where(F.col("groups") > 1), "open_words")
        left = open_words.agg(F.sum((F.col("all") * F.col("all") - F.col("within")) / 2)).first()[0] or 0
        if not left:
            return reached
        last = left <= most or left > LEAST_PROGRESS * before
        before, turn = left, turn + 1
        words = at.join(open_words, "word", "left_semi").drop("group")
        one, other = (at.join(open_words, "word", "left_semi")
                      .select(F.col("word").alias(f"word_{n}"), F.col("node").alias(n), *(F.col(c).alias(f"{c}_{n}") for c in ("group", "size", "rest", "bits"))) for n in "ab")
        if not last:
            chance = F.xxhash64("b", F.lit(turn))
            other = (other.groupBy("word_b", F.pmod(chance, F.lit(LEADERS)).alias("seat"))
                     .agg(F.min_by(F.struct(*other.drop("word_b").columns), chance).alias("leader")).select("word_b", "leader.*"))
        # Leaders are compared from both sides, all others once.
        apart = F.col("group_a") < F.col("group_b") if last else F.col("group_a") != F.col("group_b")
        # Bits are part of the condition, so that only near pairs leave the join.
        pairs = one.join(other, (F.col("word_a") == F.col("word_b")) & apart & _meeting(similarity) & _close(similarity))
        known = reached.select(F.col("node").alias("a"), F.col("component").alias("b"))
        links = known.unionByName(_verified(_near(pairs), sets, similarity))
        if last:
            return smallest_reachable(links)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      width: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents that share at least ``similarity`` percent of their shingles.

    Returns ``(doc_id, n_shingles, component_id)`` with one row per input row: the
    distinct shingles of ``width`` words and the smallest ``doc_id`` reachable over
    links. A text with fewer words is one shingle. Texts without words, and null
    ones, are linked with nothing. Rows with a null ID link others like any row and get
    the ``component_id`` of their group, null if no row of it has an ID. An empty table
    gives an empty one. Shingles are compared by 64-bit hashes.
    """
    send_texts_in_small_batches(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    sketches = stored(_sketched(texts, width, similarity), "sketches")
    reached = _linked(texts, sketches, width, similarity)
    nodes = (sketches.where(F.col("size") > 0).groupBy("node").agg(F.min("doc_id").alias("least"))
             .join(reached, "node", "left").withColumn("group", F.coalesce("component", "node")))
    least = nodes.groupBy("group").agg(F.min("least").alias("component_id"))
    named = nodes.join(least, "group").select("node", "component_id")
    rows = sketches.select("doc_id", "node", F.col("size").alias("n_shingles"))
    return (rows.where(F.col("n_shingles") > 0).join(named, "node").select("doc_id", "n_shingles", "component_id")
            .unionByName(rows.where(F.col("n_shingles") == 0).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def document_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Which documents share most of their five-word shingles?"""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
