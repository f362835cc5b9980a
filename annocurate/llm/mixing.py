"""Mixing of sources to target weights.

Each source is cut into blocks of documents, and the blocks that the mix takes
from each source are dealt out among output shards by a splitting tree: the
shards are halved again and again, and the share of each half is drawn from a
multivariate hypergeometric distribution. So every shard gets a random sample
of the whole mix, while each block taken goes to exactly one shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annocurate.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# A source's words are taken at most this often.
MOST_REPEATS = 3
# Blocks a source is cut into; a block of a small source is a single document.
BLOCKS = 4096
# Words in an output file, about 50 MB of text.
SHARD_WORDS = 8_000_000
# Most shards that the splitting tree deals blocks to, so that each gets several
# blocks of every source. Beyond that, shards are split further by document.
MOST_SHARDS = BLOCKS // 16
# Blocks up to this number are sent to every executor (some 50 bytes each).
BROADCAST_BLOCKS = 400_000


def rotating_weights(sources: Sequence[str | None], weights: Sequence[float] = (1, 2, 3)) -> dict[str | None, float]:
    """Weights dealt in turn to the sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, (s or "").encode()))
    return {s: weights[i % len(weights)] for i, s in enumerate(ordered)}


def capped_targets(sizes: dict[str | None, int], weights: dict[str | None, float],
                   most: float = MOST_REPEATS) -> dict[str | None, float]:
    """Share the total size by weight; what a source can't give goes to the rest.

    A source gives at most ``most`` times its size. Sources with weight 0 give
    nothing unless all have.
    """
    targets, total = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    free = {s for s in sizes if weights.get(s, 0) > 0}
    while free:
        share = sum(weights[s] for s in free)
        left = total - sum(targets[s] for s in sizes if s not in free)
        full = {s for s in free if left * weights[s] / share > most * sizes[s]}
        for s in full or free:
            targets[s] = float(most * sizes[s]) if full else left * weights[s] / share
        free = free - full if full else set()
    return targets


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Deal ``quotas`` blocks of each source to shards of equal block count.

    Returns an array of sources by shards whose rows add up to ``quotas``.
    """
    if shards == 1:
        return quotas[:, None]
    left = shards // 2
    taken = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards)
    return np.concatenate([split_quotas(taken, left, random),
                           split_quotas(quotas - taken, shards - left, random)], axis=1)


def _exchanged(size: np.ndarray, drawn: list[int], left: int) -> list[int]:
    """Bring the drawn blocks nearer to a total that they miss by ``left``: add a
    block, or put one in another's place, as long as that helps."""
    while left:
        spare, given = np.setdiff1d(np.flatnonzero(size), drawn), np.array([-1, *drawn], int)
        given = given[np.argsort(np.where(given < 0, 0, size[given]), kind="stable")]
        sizes = np.where(given < 0, 0, size[given])
        place = np.searchsorted(sizes, size[spare] - left)
        at = np.stack([np.clip(place - k, 0, len(given) - 1) for k in (0, 1)])
        missed = left - size[spare] + sizes[at]
        if not len(spare) or np.abs(missed).min() >= abs(left):
            break
        side, best = np.unravel_index(np.abs(missed).argmin(), missed.shape)
        drawn = [b for b in drawn if b != given[at[side, best]]] + [int(spare[best])]
        left = int(missed[side, best])
    return drawn


def _draw_blocks(seed: int):
    """The blocks that one source gives, in the order they are handed out."""

    def draw(blocks: pd.DataFrame) -> pd.DataFrame:
        random = np.random.default_rng([seed, int(blocks["source_no"].iloc[0])])
        blocks = blocks.sort_values("block", ignore_index=True)
        size, target = blocks["block_size"].to_numpy(), blocks["target"].iloc[0]
        whole = int(target // size.sum()) if size.sum() else 0
        passes = [random.permutation(len(size)) for _ in range(whole)]
        left, last = target - whole * size.sum(), []
        for b in random.permutation(len(size)):
            if 0 < size[b] <= left:
                last.append(b)
                left -= size[b]
        last = _exchanged(size, last, int(round(left)))
        order = np.concatenate([*passes, np.array(last, int)]).astype(int)
        return pd.DataFrame({"source_no": blocks["source_no"].iloc[0], "block": blocks["block"].to_numpy()[order],
                             "place": np.arange(len(order))})

    return draw


class Mix:
    """The blocks that a mix takes from a table of documents.

    ``sources`` lists each source with its number, size in words and target;
    ``blocks`` has ``(source_no, block, shards)`` with one shard for each time
    that a block is taken. Equal input and seed give equal draws.
    """

    def __init__(self, docs: DataFrame, weights: dict[str | None, float] | None = None, seed: int = 11) -> None:
        spark, self.seed = docs.sparkSession, seed
        size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
        self.sizes = stored(docs.select("doc_id", "source", size.alias("size"), self._block().alias("block")), "sizes")
        totals = {r["source"]: r["size"] for r in self.sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()}
        targets = capped_targets(totals, weights or rotating_weights(list(totals)))
        names = sorted(totals, key=lambda s: (s is None, (s or "").encode()))
        files = max(1, math.ceil(sum(totals.values()) / SHARD_WORDS))
        self.shards = min(files, MOST_SHARDS)
        self.files_per_shard = math.ceil(files / self.shards)
        self.sources = spark.createDataFrame([(i, s, totals[s], targets[s]) for i, s in enumerate(names)],
                                             "source_no int, source_name string, source_size long, target double")
        # Targets are set source by source; a list as long as one of web domains is joined like any table.
        few = len(names) * BLOCKS <= BROADCAST_BLOCKS
        if few:
            self.sources = F.broadcast(self.sources)
        drawn = stored(
            self.sizes.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
            .join(self.sources, F.col("source").eqNullSafe(F.col("source_name")))
            .select("source_no", "block", "block_size", "target")
            .groupBy("source_no").applyInPandas(_draw_blocks(seed), "source_no int, block int, place int"), "draws")
        taken = np.zeros(len(names), np.int64)
        for row in drawn.groupBy("source_no").count().collect():
            taken[row["source_no"]] = row["count"]
        dealt = split_quotas(taken, self.shards, np.random.default_rng(seed))
        ends = spark.createDataFrame([(i, np.cumsum(q).tolist()) for i, q in enumerate(dealt)],
                                     "source_no int, ends array<long>")
        shard = F.size(F.filter("ends", lambda e: e <= F.col("place")))
        self.blocks = (drawn.join(F.broadcast(ends) if few else ends, "source_no").groupBy("source_no", "block")
                       .agg(F.collect_list(shard).alias("shards")))
        if few:
            self.blocks = F.broadcast(self.blocks)

    def _block(self):
        return F.pmod(F.xxhash64("doc_id", F.lit(self.seed)), F.lit(BLOCKS)).cast("int")

    def matched(self, docs: DataFrame) -> DataFrame:
        """``docs`` (with ``source`` and ``block``) beside their source's figures and shards."""
        return (docs.join(self.sources, F.col("source").eqNullSafe(F.col("source_name"))).drop("source_name")
                .join(self.blocks, ["source_no", "block"], "left"))

    def documents(self, docs: DataFrame) -> DataFrame:
        """The mixed documents: each row as often as the mix takes it, with the
        columns of ``docs``, in files by shard and in random order within each.
        A shard that is too large for one file is split at random over several."""
        rows = self.matched(docs.select(F.struct(*docs.columns).alias("row"), "source", self._block().alias("block")))
        shuffled = F.xxhash64("row.doc_id", "shard", F.lit(self.seed))
        file = F.col("shard") * self.files_per_shard + F.pmod("turn", F.lit(self.files_per_shard)).cast("int")
        return (rows.select("row", F.explode("shards").alias("shard")).withColumn("turn", shuffled)
                .repartitionById(self.shards * self.files_per_shard, file).sortWithinPartitions("turn").select("row.*"))


def mix_documents(docs: DataFrame, weights: dict[str | None, float] | None = None, seed: int = 11) -> DataFrame:
    """Mix the sources of ``docs`` to target weights.

    Together the sources give as many words as there are; each one's words come
    near its share by weight, capped at three times what it has. ``weights``
    maps sources to weights (default: 1, 2, 3 in turn). A null source is a
    source of its own. Texts without words belong to whole passes over their
    source only. Repeated and null IDs fall into one block together. An empty
    table gives an empty one.
    """
    return Mix(docs, weights, seed).documents(docs)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words does the mix take from each document, and how near does its
    source come to the target?"""
    mix = Mix(spark.read.parquet(f"{root}/documents.parquet"))
    times = F.greatest(F.size(F.coalesce("shards", F.array().cast("array<int>"))), F.lit(0))
    return mix.matched(mix.sizes).select("doc_id", "size", "source_size", "target",
                                         (F.col("size") * times).alias("taken"))
