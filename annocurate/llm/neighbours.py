"""Nearest neighbours of vectors by multiprobe p-stable hashing.

A hash function projects a vector on a random Gaussian direction and takes the
cell of fixed width it falls in; a table joins several functions into a bucket.
A query visits its own bucket and then the buckets beside it, those first that
its neighbours are likeliest to have fallen into. Buckets stand on shelves. A query
goes once to each shelf that it visits, and only its nearest there are handed on,
however many buckets that took. What the shelves return is merged and ranked by exact
distance.

How many buckets that takes depends on the vectors: a few for clustered ones, most
of them for random directions, where nothing is really near. A bounded sample of
the queries is therefore compared with all vectors first, and as many buckets are
visited as would have found its neighbours.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from annocurate.llm.bits import TURN, mixed
from annocurate.llm.storage import stored

# Indexed vectors and queries that meet in one task.
INDEX_ROWS = 16_384
QUERY_ROWS = 8_192
# Fewest shelves, so that small tables keep several cores busy, and rows placed at once.
LEAST_SHELVES = 8
PLACED_ROWS = 8_192
# Queries whose products with the vectors of a bucket are held at once.
QUERIES_AT_ONCE = 64
# Queries compared with all vectors to choose the number of probes, the share of their
# neighbours that must be found, and the most probes looked at.
SAMPLED_QUERIES = 64
FOUND_SHARE = 0.95
MOST_PROBES = 4_096


@dataclass(frozen=True)
class Hashing:
    """Settings of the hash tables.

    ``width`` is relative to the longest vector. Without ``functions`` their number
    grows with the logarithm of the rows, so that buckets keep their size; without
    ``probes`` a sample of the queries tells how many the data take.
    """

    tables: int = 2
    functions: int | None = None
    width: float = 2.5
    probes: int | None = None
    seed: int = 7

    def fitting(self, rows: int) -> Hashing:
        return replace(self, functions=self.functions or max(1, math.ceil(math.log(max(rows, 1) / 2048, 2.5))))


def probe_order(functions: int, probes: int) -> list[list[int]]:
    """Sets of steps to neighbouring cells, likeliest to succeed first.

    Step ``j`` crosses the ``j``-th nearest of a query's ``2 * functions`` cell
    borders. A set's score is the expected sum of squared distances to the
    borders it crosses; no set crosses both borders of one function.
    """
    k = functions
    near = [j * (j + 1) / (4 * (k + 1) * (k + 2)) for j in range(1, k + 1)]
    far = [1 - j / (k + 1) + j * (j + 1) / (4 * (k + 1) * (k + 2)) for j in range(k, 0, -1)]
    cost = near + far
    found: list[list[int]] = [[]]
    heap = [(cost[0], (0,))]
    while heap and len(found) < probes:
        score, steps = heapq.heappop(heap)
        if not any(2 * k - 1 - j in steps for j in steps):
            found.append(list(steps))
        last = steps[-1] + 1
        if last < 2 * k:
            heapq.heappush(heap, (score - cost[last - 1] + cost[last], (*steps[:-1], last)))
            heapq.heappush(heap, (score + cost[last], (*steps, last)))
    return found


def _lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with a further component that makes them all equally long, so
    that the largest inner product is the smallest distance."""
    scaled = vectors / longest
    return np.c_[scaled, np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))]


def _functions(size: int, hashing: Hashing) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Directions, shifts and the mixer that joins cells into a bucket, table by table."""
    random = np.random.default_rng([hashing.seed, size])
    for _ in range(hashing.tables):
        yield (random.normal(size=(size + 1, hashing.functions)), random.uniform(0, 1, hashing.functions),
               random.integers(1, 1 << 62, hashing.functions))


def own_buckets(vectors: np.ndarray, longest: float, hashing: Hashing) -> np.ndarray:
    """The bucket of each vector, a column for each table."""
    points = _lengthened(vectors, longest)
    return np.stack([np.floor(points @ lines / hashing.width + shift).astype(np.int64) @ mixer
                     for lines, shift, mixer in _functions(vectors.shape[1], hashing)], axis=1)


def probed_buckets(queries: np.ndarray, hashing: Hashing) -> np.ndarray:
    """The buckets that each query visits, as queries by tables by probes."""
    asked = np.c_[queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros(len(queries))]
    k, order = hashing.functions, probe_order(hashing.functions, hashing.probes)
    tables = []
    for lines, shift, mixer in _functions(queries.shape[1], hashing):
        place = asked @ lines / hashing.width + shift
        cell = np.floor(place).astype(np.int64)
        borders = np.argsort(np.c_[place - cell, cell + 1 - place], axis=1)
        steps = np.where(borders < k, -1, 1) * mixer[borders % k]
        tables.append(np.stack([cell @ mixer + steps[:, s].sum(axis=1) for s in order], axis=1))
    return np.stack(tables, axis=1)


def _smallest_of_equal(ids: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """Rows without repeats of an ID and vector, and at most ``count`` of each
    vector, those with the smallest IDs: ties leave no room for more."""
    _, same = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, same))
    i, v = ids[order], same[order]
    order = order[np.r_[True, (i[1:] != i[:-1]) | (v[1:] != v[:-1])]]
    v = same[order]
    place = np.arange(len(v)) - np.searchsorted(v, v)
    return order[place < count]


def best_rows(ids: np.ndarray, vectors: np.ndarray, names: np.ndarray, queries: np.ndarray,
              count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ``count`` best rows, without its own ID, and their scores."""
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0)
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        # Fast products for many queries first; only what may be among the best is scored exactly.
        for at, rough in enumerate(queries[first:first + QUERIES_AT_ONCE] @ vectors.T, first):
            found = np.flatnonzero(ids != names[at])
            if len(found) > count:
                rough = rough[found]
                found = found[rough >= np.partition(rough, -count)[-count] - slack[at]]
            score = (vectors[found] * queries[at]).sum(axis=1)
            best = np.lexsort((ids[found], -score))[:count]
            yield found[best], score[best]


def _matrix(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """IDs and vectors, all of one length, in double precision."""
    vectors = rows["vector"]
    flat = (vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors).flatten()
    return rows["vec_id"].to_numpy(), flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows.num_rows, -1)


def _one_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = batch["size"].to_numpy()
    for size in np.unique(sizes):
        yield batch.filter(pa.array(sizes == size))


def _by_bucket(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all rows in ascending order, and the row of each."""
    lists = rows["buckets"].combine_chunks()
    buckets = lists.flatten().to_numpy()
    order = np.argsort(buckets, kind="stable")
    return buckets[order], np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())[order]


def _merged(query: np.ndarray, ids: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` best rows of each query, each ID once with its best score."""
    order = np.lexsort((-score, ids, query))
    q, i = query[order], ids[order]
    order = order[np.r_[True, (q[1:] != q[:-1]) | (i[1:] != i[:-1])][:len(order)]]
    order = order[np.lexsort((ids[order], -score[order], query[order]))]
    q = query[order]
    return order[np.arange(len(q)) - np.searchsorted(q, q) < count]


def _search_shelf(count: int):
    """The ``count`` nearest that one block of a shelf has for each query of a block."""

    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if index.num_rows and queries.num_rows:
            (ids, vectors), (names, asked) = _matrix(index), _matrix(queries)
            (held, row), (probed, asking) = _by_bucket(index), _by_bucket(queries)
            for bucket in np.intersect1d(held, probed):
                at = row[slice(*np.searchsorted(held, [bucket, bucket + 1]))]
                at = at[_smallest_of_equal(ids[at], vectors[at], count + 1)]
                near_ids, q = ids[at], asking[slice(*np.searchsorted(probed, [bucket, bucket + 1]))]
                for name, (rows, score) in zip(names[q], best_rows(near_ids, vectors[at], names[q], asked[q], count)):
                    out.append((np.full(len(rows), name), near_ids[rows], score))
        found = [np.concatenate(column) for column in zip(*out)]
        best = _merged(*found, count)
        return pa.table({name: column[best] for name, column in zip(("query_id", "vec_id", "score"), found)})

    return search


def _placed(rows: DataFrame, buckets: Callable[[np.ndarray], np.ndarray], shelves: int, most_equal: int | None = None) -> DataFrame:
    """Each vector once for every shelf with buckets that ``buckets`` gives it (vectors
    by tables by buckets), and these buckets; of equal vectors at hand, ``most_equal`` at most."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in _one_size(b)):
            if most_equal:
                batch = batch.take(pa.array(_smallest_of_equal(*_matrix(batch), most_equal)))
            found = buckets(_matrix(batch)[1])
            # The table is part of a bucket's number, which is halved to leave room for the next one.
            found = mixed(found.view(np.uint64) + np.arange(found.shape[1], dtype=np.uint64)[:, None] * TURN) >> np.uint64(1)
            row, bucket = np.repeat(np.arange(len(found)), found[0].size), found.ravel().astype(np.int64)
            order = np.lexsort((bucket % shelves, row))
            bucket = bucket[order]
            shelf = bucket % shelves
            starts = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (shelf[1:] != shelf[:-1])])
            ends = np.r_[starts[1:], len(row)]
            for first in range(0, len(starts), PLACED_ROWS):
                start, end = starts[first:first + PLACED_ROWS], ends[first:first + PLACED_ROWS]
                vectors = batch.take(pa.array(row[start]))
                lists = pa.ListArray.from_arrays(pa.array(np.r_[start, end[-1]] - start[0], pa.int32()), pa.array(bucket[start[0]:end[-1]]))
                yield pa.RecordBatch.from_arrays([vectors["size"], pa.array(shelf[start]), lists, vectors["vec_id"], vectors["vector"]],
                                                 ["size", "shelf", "buckets", "vec_id", "vector"])

    kind = dict(rows.dtypes)["vector"]
    return rows.select("size", "vec_id", "vector").mapInArrow(
        place, f"size int, shelf long, buckets array<long>, vec_id long, vector {kind}")


def _probes_needed(usable: DataFrame, longest: float, count: int, hashing: Hashing) -> int:
    """Buckets a table to visit so that a sample of the queries finds its neighbours."""
    sample = usable.where("asks").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_QUERIES).select("vec_id", "vector").collect()
    asked = [(r["vec_id"], np.array(r["vector"], np.float64)) for r in sample]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in _one_size(b)):
            ids, vectors = _matrix(batch)
            fitting = [at for at, (_, query) in enumerate(asked) if len(query) == vectors.shape[1]]
            if fitting:
                names, queries = np.array([asked[at][0] for at in fitting]), np.stack([asked[at][1] for at in fitting])
                for at, (rows, score) in zip(fitting, best_rows(ids, vectors, names, queries, count)):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), at)), pa.array(score), batch["vector"].take(pa.array(rows))],
                                                     ["at", "score", "vector"])

    kind = dict(usable.dtypes)["vector"]
    near = usable.select("size", "vec_id", "vector").mapInArrow(compare, f"at long, score double, vector {kind}")
    place = F.row_number().over(Window.partitionBy("at").orderBy(F.desc("score")))
    needed = []
    for row in near.withColumn("place", place).where(F.col("place") <= count).collect():
        query, found = asked[row["at"]][1][None], np.array(row["vector"], np.float64)[None]
        hits = probed_buckets(query, hashing)[0] == own_buckets(found, longest, hashing)[0][:, None]
        needed.append(min((int(h.argmax()) for h in hits if h.any()), default=MOST_PROBES))
    return int(np.quantile(needed, FOUND_SHARE, method="higher")) + 1 if needed else 1


def nearest(vectors: DataFrame, is_query: Column, count: int = 20, hashing: Hashing = Hashing(),
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``count`` rows with the largest inner product for each query row.

    Returns ``(query_id, rank, vec_id, score)``; ties go to the smaller ID, and
    a query never finds its own ID. Vectors are compared with those of the same
    length. Rows whose ID is null, and vectors that are null, empty, zero or
    hold null or non-finite components, take no part. Rows equal in ID and vector
    count once; an ID with several vectors is as near as the nearest of them.

    Index and queries meet by shelf and bucket. A crowded shelf is split into
    blocks, and equal vectors are thinned to those that ties can return.
    """
    vector = F.col("vector")
    # Null for a null component, and false for NaN, which counts as larger than any number.
    finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    kind = "array<float>" if dict(vectors.dtypes)[vector_col] == "array<float>" else "array<double>"
    usable = stored(vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast(kind).alias("vector"),
                                   F.coalesce(is_query, F.lit(False)).alias("asks"))
                    .where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0))
                    .withColumn("size", F.size("vector")), "vectors")
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    rows, longest = usable.agg(F.count("*"), F.max(norm)).first()
    hashing, longest = hashing.fitting(rows), longest or 1.0
    if hashing.probes is None:
        most = min(MOST_PROBES, 3 ** hashing.functions)
        hashing = replace(hashing, probes=_probes_needed(usable, longest, count, replace(hashing, probes=most)))

    shelf, shelves = ["size", "shelf"], max(LEAST_SHELVES, math.ceil(rows * hashing.tables / INDEX_ROWS))
    index = _placed(usable, lambda v: own_buckets(v, longest, hashing)[:, :, None], shelves, count + 1)
    queries = _placed(usable.where("asks"), lambda v: probed_buckets(v, hashing), shelves)
    crowds = index.groupBy(*shelf).agg(F.greatest(F.round(F.count("*") / INDEX_ROWS), F.lit(1)).cast("int").alias("blocks"))
    asked = queries.groupBy(*shelf).agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("query_blocks"))
    # Written joined, so that its small size is known and no vector is shuffled to meet it.
    split = stored(crowds.join(asked, shelf), "shelves")

    def one(blocks: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(blocks)).cast("int")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    cell = [*shelf, "block", "query_block"]
    held = index.join(split, shelf).withColumn("block", one("blocks")).withColumn("query_block", every("query_blocks"))
    asking = queries.join(split, shelf).withColumn("query_block", one("query_blocks")).withColumn("block", every("blocks"))
    found = (held.select(*cell, "buckets", "vec_id", "vector").groupBy(*cell).cogroup(asking.select(*cell, "buckets", "vec_id", "vector").groupBy(*cell))
             .applyInArrow(_search_shelf(count), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Which 20 vectors lie nearest to each twentieth one?"""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
