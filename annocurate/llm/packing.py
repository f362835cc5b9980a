"""Packing of documents into token sequences of equal length.

A document fills whole sequences as long as it can. What is left of each
document is cut into short parts, which are packed by multiway differencing
(Karmarkar and Karp): partial partitions into windows are merged two at a time,
the most uneven first, so that the fullest windows of one meet the emptiest of
the other. That leaves windows of nearly equal length, and their number rises
while any is over the capacity.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annocurate.llm.storage import send_texts_in_small_batches
from annocurate.llm.tokens import default_vocabulary, load_encoding

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 0
# Longest part of a document end. Shorter parts pack with less padding (0.2% of
# all tokens at 256, 2% for uncut ends), but tear documents into more pieces.
PART_TOKENS = 256
# Parts that are packed together.
PACKED_TOGETHER = 1024

PIECES = ("doc_id long, start long, length long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


def even_windows(lengths: list[int], windows: int) -> list[list[int]]:
    """Deal items into ``windows`` windows of nearly equal total length.

    Returns the item numbers of each window that got any.
    """
    # A partition lists its non-empty windows as (total, members), ascending;
    # members are item numbers, nested in pairs as windows were joined.
    heap = [(-n, i, [(n, i, i)]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    order = len(lengths)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        if len(a) < len(b):
            a, b = b, a
        joined = max(0, len(a) + len(b) - windows)
        merged = a[joined:] + b[joined:]
        for (x, left, _), (y, right, _) in zip(a[:joined], reversed(b[:joined])):
            merged.append((x + y, (left, right), 0))
        merged.sort(key=lambda w: w[0])
        least = merged[0][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[-1][0], order, merged))
        order += 1
    return [_members(w[1]) for w in heap[0][2]] if heap else []


def _members(nested) -> list[int]:
    found, stack = [], [nested]
    while stack:
        if isinstance(top := stack.pop(), tuple):
            stack.extend(top)
        else:
            found.append(top)
    return found


def fitting_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Nearly equal windows of at most ``capacity``, as few as the method finds."""
    count = max(1, math.ceil(sum(lengths) / capacity))
    while True:
        found = even_windows(lengths, count)
        over = sum(max(0, sum(lengths[i] for i in w) - capacity) for w in found)
        if not over:
            return found
        count += math.ceil(over / capacity)


def pack(docs: DataFrame, vocabulary: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document, closed by a separator, into sequences.

    Returns a row for each piece of a document: its place in the document
    (``start``, ``length`` of ``doc_tokens``), its place in a sequence
    (``sequence_id``, ``offset``) and its token IDs (``ids``, little-endian
    unsigned 32-bit). Each partition is packed by itself in one pass, so no
    text or token is shuffled and memory holds one block of document ends. A
    null or empty text is a lone separator; repeated and null IDs are packed
    like others; an empty table gives no pieces. The same partitions give the
    same sequences again.
    """
    path = vocabulary or default_vocabulary()

    def pieces(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, packer = load_encoding(path), _Packer(sequence_tokens, TaskContext.get().partitionId())
        for batch in rows:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(name, encoding.encode_to_numpy(text.as_py() or "").astype("<u4").tobytes())
                if len(packer.pieces) >= PACKED_TOGETHER:
                    yield packer.packed()
        packer.close_windows()
        if packer.pieces:
            yield packer.packed()

    send_texts_in_small_batches(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(pieces, PIECES)


class _Packer:
    """The pieces of one partition and the document ends that wait for a window."""

    def __init__(self, capacity: int, partition: int) -> None:
        self.capacity, self.sequence = capacity, partition << 36
        self.pieces: list[tuple] = []
        self.ends: list[tuple] = []

    def add(self, name: int | None, ids: bytes) -> None:
        ids += np.array([SEPARATOR_ID], "<u4").tobytes()
        total = len(ids) // 4
        full = total - total % self.capacity
        for start in range(0, full, self.capacity):
            self._place([self._piece(name, ids, start, self.capacity)])
        for start in range(full, total, PART_TOKENS):
            self.ends.append(self._piece(name, ids, start, min(PART_TOKENS, total - start)))
        if len(self.ends) >= PACKED_TOGETHER:
            self.close_windows()

    @staticmethod
    def _piece(name: int | None, ids: bytes, start: int, length: int) -> tuple:
        return name, start, length, len(ids) // 4, ids[4 * start:4 * (start + length)]

    def close_windows(self) -> None:
        for window in fitting_windows([e[2] for e in self.ends], self.capacity):
            self._place([self.ends[i] for i in window])
        self.ends = []

    def _place(self, window: list[tuple]) -> None:
        offset = 0
        for name, start, length, total, ids in window:
            self.pieces.append((name, start, length, total, self.sequence, offset, ids))
            offset += length
        self.sequence += 1

    def packed(self) -> pa.RecordBatch:
        columns = list(zip(*self.pieces))
        self.pieces = []
        kinds = [pa.int64()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          [c.split()[0] for c in PIECES.split(", ")])


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their token IDs."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """In which training sequence, and where in it, does each part of each document lie?"""
    return piece_digests(pack(spark.read.parquet(f"{root}/documents.parquet")))
