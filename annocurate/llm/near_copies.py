"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint sums up the word shingles of a whole text in 64 bits; texts that
differ little get fingerprints that differ in few bits. Distinct fingerprints
are joined through tries whose nodes are walked in pairs (``trie.py``). Two
fingerprints within ``budget`` bits agree on at least one of ``budget + 1``
pieces, so the fingerprints are dealt out by piece, each piece in turn leading
the bit order, and every subtree below a shared piece is joined by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annocurate.llm.components import smallest_reachable
from annocurate.llm.storage import send_texts_in_small_batches, stored
from annocurate.llm.trie import Groups, close_pairs

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Shingles hashed at once, so a very long text needs little memory.
SHINGLES_AT_ONCE = 1 << 14
# A subtree with more fingerprints than this is dealt out by further pieces, until
# so many bits name it. What is larger then is joined all the same: the join's
# memory grows with the fingerprints, not with the pairs.
SUBTREE_ROWS = 200_000
MOST_SHARED_BITS = 37


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: a bit is set if more than half the shingle
    hashes set it. Letters A-Z count as a-z. A text with fewer than ``width``
    words is one shingle; one without words has fingerprint 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        stop = min(n, start + SHINGLES_AT_ONCE)
        shingles = map(b" ".join, zip(*(words[start + k:stop + k] for k in range(min(width, len(words))))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8", stop - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 width: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)`` of every document; ``fp`` holds the 64 bits as a long."""

    return _fingerprinted(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")),
                          "doc_id long", width)


def _fingerprinted(source: DataFrame, keys: str, width: int) -> DataFrame:
    """The columns ``keys`` of ``source`` with ``fp`` in place of the text, its last column."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            *kept, texts = batch.columns
            bits = np.fromiter((fingerprint(t, width) for t in texts.to_pylist()), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*kept, pa.array(bits.view(np.int64))], [*batch.schema.names[:-1], "fp"])

    send_texts_in_small_batches(source.sparkSession)
    return source.mapInArrow(batches, f"{keys}, fp long")


def _subtrees(prints: DataFrame, budget: int) -> DataFrame:
    """Each fingerprint once per piece, with that piece leading the bit order.

    Columns: ``bit_order`` (which order), ``shared`` (leading bits that name the
    subtree), ``bits`` and ``doc_id``. Subtrees above ``SUBTREE_ROWS`` are dealt
    out again by pieces of their remaining bits: the pairs in them still agree
    on one of those.
    """
    def deal(df: DataFrame, shared: int) -> DataFrame:
        rest = 64 - shared
        piece = rest // (budget + 1)
        low = F.lit(-1 if rest == 64 else (1 << rest) - 1)
        orders = []
        for k in range(budget + 1):
            tail = F.col("bits").bitwiseAND(low)
            turned = tail if k == 0 else F.shiftleft(tail, k * piece).bitwiseOR(
                F.shiftrightunsigned(tail, rest - k * piece)).bitwiseAND(low)
            orders.append(F.struct((F.col("bit_order") * (budget + 1) + k + 1).alias("bit_order"),
                                   F.col("bits").bitwiseAND(F.bitwise_not(low)).bitwiseOR(turned).alias("bits")))
        return (df.select("doc_id", F.explode(F.array(*orders)).alias("o"))
                .select("doc_id", "o.bit_order", F.lit(shared + piece).alias("shared"), "o.bits"))

    shared, done = 64 // (budget + 1), None
    dealt = deal(prints.select("doc_id", F.col("fp").alias("bits"), F.lit(0).cast("long").alias("bit_order")), 0)
    while True:
        head = F.shiftrightunsigned("bits", 64 - shared)
        crowded = (dealt.groupBy("bit_order", head.alias("head")).count()
                   .where(F.col("count") > SUBTREE_ROWS).select("bit_order", "head"))
        if shared >= MOST_SHARED_BITS or crowded.isEmpty():
            return dealt if done is None else done.unionByName(dealt)
        keyed, crowded = dealt.withColumn("head", head), stored(crowded, "crowded_subtrees")
        calm = keyed.join(crowded, ["bit_order", "head"], "left_anti").drop("head")
        done = calm if done is None else done.unionByName(calm)
        dealt = stored(deal(keyed.join(crowded, ["bit_order", "head"], "left_semi"), shared), "subtrees")
        shared += (64 - shared) // (budget + 1)


def _join_subtrees(budget: int):
    """The trie join of one partition of subtrees. It returns a link from each
    document to the smallest one of its group: as many rows as come in at most,
    however many pairs there are."""

    def links(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [b for b in rows if b.num_rows]
        if not got:
            return
        order, shared, bits, doc = (np.concatenate([b.column(c).to_numpy(zero_copy_only=False) for b in got])
                                    for c in ("bit_order", "shared", "bits", "doc_id"))
        for one in np.unique(order):
            at = np.flatnonzero(order == one)
            at = at[np.argsort(bits[at].view(np.uint64), kind="stable")]
            values, ids = bits[at].view(np.uint64), doc[at]
            groups = Groups(len(at))
            for i, j in close_pairs(values, int(shared[at[0]]), budget):
                groups.merge(i, j)
            least = np.full(len(at), np.iinfo(np.int64).max)
            np.minimum.at(least, groups.root, ids)
            to = least[groups.root]
            linked = ids != to
            if linked.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(to[linked])], ["a", "b"])

    return links


def _groups(prints: DataFrame, budget: int) -> DataFrame:
    """``(fp, group)`` of each distinct fingerprint: those linked by ``budget`` or
    fewer bits, directly or through others, share a group."""
    distinct = prints.select("fp").distinct()
    # A fingerprint is its own node, so rows without an ID link others like any row.
    trees = _subtrees(distinct.withColumn("doc_id", F.col("fp")), budget)
    by_subtree = trees.repartition("bit_order", F.expr("shiftrightunsigned(bits, 64 - shared)"))
    reached = smallest_reachable(by_subtree.mapInArrow(_join_subtrees(budget), "a long, b long"))
    return distinct.join(reached, distinct["fp"] == reached["node"], "left").select("fp", F.coalesce("component", "fp").alias("group"))


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     width: int = SHINGLE_WORDS, budget: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by ``budget`` or fewer bits.

    Returns ``(doc_id, fingerprint, component_id)`` with one row per input row:
    the fingerprint as 16 hex digits and the smallest ``doc_id`` reachable over
    links. Null and empty texts have fingerprint 0 and are linked like others.
    So are rows with a null ID, which get the ``component_id`` of their group
    (null if no row of it has an ID). Different texts that share an ID are judged
    apart. An empty table gives an empty one.
    """
    prints = stored(fingerprints(docs, id_col, text_col, width), "fingerprints")
    groups = stored(_groups(prints, budget), "fingerprint_groups")
    least = prints.groupBy("fp").agg(F.min("doc_id").alias("doc_id")).join(groups, "fp").groupBy("group").agg(
        F.min("doc_id").alias("component_id"))
    return prints.join(groups.join(least, "group"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, width: int = SHINGLE_WORDS, budget: int = MAX_BITS) -> DataFrame:
    """The documents without near copies: exactly one row of each group stays.

    It is one with the smallest ``doc_id``; null IDs come last. Texts are grouped
    by fingerprint alone, so different texts that share an ID are judged apart.
    Columns are those of ``docs``.
    """
    # Rows are known by a digest of ID and text, so the choice is made without the texts.
    text, number = F.coalesce(F.col("text").cast("binary"), F.lit(b"")), F.col("doc_id").cast("long")
    digest = F.unhex(F.md5(F.concat(F.coalesce(number.cast("string"), F.lit("none")).cast("binary"), F.lit(b" "), text)))
    prints = stored(_fingerprinted(docs.select(number.alias("doc_id"), digest.alias("digest"), F.col("text").cast("binary")),
                                   "doc_id long, digest binary", width), "fingerprints")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest"))
    stays = (prints.groupBy("fp").agg(least.alias("least")).join(_groups(prints, budget), "fp")
             .groupBy("group").agg(F.min("least").alias("least"))
             .select(F.col("least.digest").alias("digest")))
    # Equal rows meet before the choice is looked up by the same key: a text moves once, at every size.
    rows = docs.select(digest.alias("digest"), F.struct(*docs.columns).alias("row"))
    return rows.groupBy("digest").agg(F.first("row").alias("row")).join(stays, "digest", "left_semi").select("row.*")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of each other?"""
    return near_copy_groups(spark.read.parquet(f"{root}/documents.parquet"))
