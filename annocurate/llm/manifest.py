"""Merkle manifest of a dataset: one digest that vouches for every row.

Rows are the leaves of a tree per group (a language, say), the trees' roots are
the leaves of one more. A parent is the digest of up to eight children, and keeps a
copy of its hash state from before each child. To check a row against the root, its
own digest is folded upwards: the parent's state resumes where the child begins,
takes the digest in its place and then the siblings to its right alone.

Trees are built and folded in blocks of consecutive nodes, four levels at a time, so
no task holds more than a block and no text leaves the machine that reads it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annocurate.llm.storage import send_texts_in_small_batches, stored

FANOUT = 8
# Levels folded in one task, so a block has 4,096 nodes.
LEVELS = 4
NODES = "tree string, place long, nodes long, digest string"
# The digests left and right of a node among its parent's children, from its parent up.
PATH = "array<struct<left:string,right:string>>"
TOP = "all"


def row_digest(*values: bytes | None) -> str:
    """SHA-256 over the values in turn, each with its length in bytes before it; a
    null is ``-``. So no two different rows read alike."""
    state = sha256()
    for value in values:
        state.update(b"-" if value is None else b"%d:" % len(value))
        state.update(value or b"")
    return state.hexdigest()


class Subtree:
    """Consecutive nodes and what lies above them, with the hash states kept."""

    def __init__(self, digests: list[bytes], levels: int) -> None:
        self.levels, self.states = [digests], []
        for _ in range(levels):
            nodes, above, before = self.levels[-1], [], []
            for first in range(0, len(nodes), FANOUT):
                state = sha256()
                for child in nodes[first:first + FANOUT]:
                    before.append(state.copy())
                    state.update(child)
                above.append(state.hexdigest().encode())
            self.levels.append(above)
            self.states.append(before)

    def fold(self, at: int, digest: bytes) -> bytes:
        """The top of the subtree if the node at ``at`` had the given digest."""
        for nodes, states in zip(self.levels, self.states):
            state = states[at].copy()
            state.update(digest + b"".join(nodes[at + 1:(at // FANOUT + 1) * FANOUT]))
            digest, at = state.hexdigest().encode(), at // FANOUT
        return digest

    def siblings(self, at: int) -> Iterator[tuple[bytes, bytes]]:
        """The digests left and right of the node, and of each node above it."""
        for nodes in self.levels[:-1]:
            first = at // FANOUT * FANOUT
            yield b"".join(nodes[first:at]), b"".join(nodes[at + 1:first + FANOUT])
            at //= FANOUT


def _subtree(rows: pa.Table, most: int) -> tuple[pa.Table, Subtree]:
    """The nodes of a block in order, folded by ``most`` levels or up to the tree's root."""
    rows, levels = rows.sort_by("place"), 0
    nodes = rows["nodes"][0].as_py()
    while nodes > 1 and levels < most:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return rows, Subtree([d.encode() for d in rows["digest"].to_pylist()], levels)


def _top(levels: int):
    """The node that a block of nodes ends in."""
    block = FANOUT ** levels

    def top(rows: pa.Table) -> pa.Table:
        rows, tree = _subtree(rows, levels)
        return pa.table({"tree": rows["tree"][:1], "place": [rows["place"][0].as_py() // block],
                         "nodes": [-(-rows["nodes"][0].as_py() // block)], "digest": [tree.levels[-1][0].decode()]})

    return top


def _paths(levels: int):
    """The whole path of each node of a block, given that of the block's top."""

    def paths(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, tree = _subtree(rows, levels)
        rest = above["path"][0].as_py()
        whole = [[*({"left": a.decode(), "right": b.decode()} for a, b in tree.siblings(i)), *rest] for i in range(rows.num_rows)]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"tree": rows["tree"], "place": rows["place"], "path": pa.array(whole, kind)})

    return paths


def _folded(levels: int):
    """Proof and folded root of each leaf of a block, given the path of the block's top."""

    def folded(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, tree = _subtree(rows, levels)
        rest = [(p["left"].encode(), p["right"].encode()) for p in above["path"][0].as_py()]
        upper, tail = [(sha256(left), right) for left, right in rest], b"".join(left + right for left, right in rest)
        proofs, roots = [], []
        for at, current in enumerate(rows["current"].to_pylist()):
            proofs.append(sha256(b"".join(a + b for a, b in tree.siblings(at)) + tail).hexdigest())
            digest = tree.fold(at, current.encode())
            for before, right in upper:
                state = before.copy()
                state.update(digest + right)
                digest = state.hexdigest().encode()
            roots.append(digest.decode())
        return pa.table({"doc_id": rows["doc_id"], "tree": rows["tree"], "leaf": rows["digest"],
                         "proof_sha256": proofs, "folded_root": roots})

    return folded


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` in their tree, from 0, and its number of ``nodes``.

    The rows are sorted over all machines and stored with running numbers; each
    part of a tree then starts where the parts before it end.
    """
    dealt = rows.repartitionByRange(*(F.col(c).asc_nulls_first() for c in ("tree", *order))).sortWithinPartitions(
        *(F.col(c).asc_nulls_first() for c in ("tree", *order)))
    numbered = stored(dealt.withColumn("running", F.monotonically_increasing_id()), "sorted_leaves").withColumn(
        "part", F.shiftright("running", 33))
    parts = numbered.groupBy("tree", "part").agg(F.min("running").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    starts = parts.select("tree", "part", (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"),
                          F.sum("rows").over(tree).alias("nodes"))
    return numbered.join(starts, ["tree", "part"]).withColumn("place", F.col("running") + F.col("shift")).drop("running", "part", "shift")


def _blocks(nodes: DataFrame, levels: int):
    return nodes.groupBy("tree", F.floor(F.col("place") / FANOUT ** levels).alias("block"))


def _rounds(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The leaves and the tops of their blocks, again and again, up to one node a tree."""
    rounds = [leaves]
    while (rounds[-1].agg(F.max("nodes")).first()[0] or 0) > 1:
        nodes = rounds[-1].select("tree", "place", "nodes", "digest")
        rounds.append(stored(_blocks(nodes, levels).applyInArrow(_top(levels), NODES), "nodes"))
    return rounds


def _down(rounds: list[DataFrame], paths: DataFrame, levels: int) -> DataFrame:
    """Paths of the nodes that ``rounds`` begins with, from those of its last."""
    for nodes in reversed(rounds[:-1]):
        paths = stored(_blocks(nodes.select("tree", "place", "nodes", "digest"), levels)
                       .cogroup(paths.groupBy("tree", F.col("place").alias("block")))
                       .applyInArrow(_paths(levels), f"tree string, place long, path {PATH}"), "paths")
    return paths


def proofs(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The manifest of a table of leaves, and each leaf checked against it.

    ``leaves`` has ``tree`` (the group, null being one of its own), ``doc_id``,
    ``digest`` (as recorded) and ``current`` (as found now). Leaves stand in order
    of ``doc_id``, nulls first, then of ``digest``; repeated rows are leaves of their
    own. Trees stand in order of their names' bytes, null first. Returns ``(doc_id,
    tree, leaf, subroot, root, proof_sha256, folded_root, verified)``: the proof is the
    digest of all siblings on the way up, and a leaf is verified if its current
    digest folds to the root. ``levels`` are folded in one task. An empty table gives
    an empty one.
    """
    # A letter before each name keeps null apart from every name, and first.
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")))
    # Stored before the sort, which looks at its rows twice.
    rounds = _rounds(_placed(stored(named, "leaves"), ["doc_id", "digest"]), levels)
    subroots = rounds[-1].select("tree", F.col("digest").alias("subroot"))
    tops = _rounds(_placed(subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("digest")), ["name"]), levels)
    root = tops[-1].select(F.col("digest").alias("root"))
    start = tops[-1].select("tree", "place", F.array().cast(PATH).alias("path"))
    above = (_down(tops, start, levels).withColumnRenamed("tree", "all").join(tops[0].select("place", "name"), "place")
             .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "path"))
    paths = _down(rounds[1:], above, levels) if len(rounds) > 1 else above
    folded = (_blocks(rounds[0], levels).cogroup(paths.groupBy("tree", F.col("place").alias("block")))
              .applyInArrow(_folded(levels), "doc_id long, tree string, leaf string, proof_sha256 string, folded_root string"))
    return (folded.join(subroots, "tree").crossJoin(F.broadcast(root))
            .select("doc_id", F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30)).alias("tree"), "leaf", "subroot", "root",
                    "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Does the manifest of the documents notice texts whose capitals were lost?

    A third of the documents, by checksum of their ID, is checked with its text in
    small letters; the others as they are.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    fields = [F.col(c).cast("string").cast("binary").alias(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(column.to_pylist() for column in batch.columns[3:])))
            recorded = [row_digest(*row) for row in rows]
            current = [row_digest(*row[:-1], row[-1] and row[-1].lower()) if low else leaf for row, low, leaf in zip(rows, batch["small"].to_pylist(), recorded)]
            yield pa.RecordBatch.from_arrays([batch["tree"], batch["number"], pa.array(recorded), pa.array(current)],
                                             ["tree", "doc_id", "digest", "current"])

    send_texts_in_small_batches(spark)
    found = docs.select(F.col("doc_id").cast("long").alias("number"), F.col("lang").alias("tree"), changed.alias("small"), *fields)
    return proofs(found.mapInArrow(leaves, "tree string, doc_id long, digest string, current string")).withColumnRenamed("tree", "lang")
