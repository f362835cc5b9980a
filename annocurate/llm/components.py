"""Connected components of a link table, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annocurate.llm.storage import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and loops do
    not matter, and rows with a null are no links. Returns ``(node, component)``
    for every node that reaches a smaller one. Each step points nodes at the
    smallest neighbour (first from the larger side, then from the smaller), so
    chains shorten geometrically; a step is two shuffles of the links and is
    written out before the next one. A node with very many links is joined as
    an ordinary skewed key, never gathered in a group.
    """
    now = stored(_downward(links), "links")
    state = _state(now)
    while state[0]:
        now = stored(_small_step(_large_step(now)), "links")
        if (after := _state(now)) == state:
            break
        state = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    return (links.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_step(links: DataFrame) -> DataFrame:
    """Point the larger neighbours of each node at its smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return (both.where(F.col("b") > F.col("a")).join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_step(links: DataFrame) -> DataFrame:
    """Point the smaller neighbours of each node, and itself, at the smallest."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _downward(others.unionByName(least.select("a", F.col("least").alias("b"))))


def _state(links: DataFrame) -> tuple[int, int | None]:
    """Count and order-free hash of the links, to see when they settle."""
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]
