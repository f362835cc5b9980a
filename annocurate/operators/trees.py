"""Trees given as parent links: everything above a node, at any depth.

The links are joined with themselves, which doubles their reach each time, so a tree
of depth 1,000 takes ten joins. Circles end like trees, when no pair is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annocurate.sources.workspace import saved


def ancestors(links: DataFrame) -> DataFrame:
    """``(node, ancestor)``, distinct, from ``links`` of ``node`` to ``parent``.

    A null parent, or one that is no node itself, ends a tree. A node on a circle is
    among its own ancestors.
    """
    nodes = links.select(F.col("node").alias("parent")).distinct()
    pairs = saved(links.join(nodes, "parent", "left_semi").select("node", F.col("parent").alias("ancestor")).distinct(), "ancestors")
    count = pairs.count()
    while count:
        above = pairs.select(F.col("node").alias("ancestor"), F.col("ancestor").alias("above"))
        pairs = saved(pairs.unionByName(pairs.join(above, "ancestor").select("node", F.col("above").alias("ancestor"))).distinct(), "ancestors")
        if (now := pairs.count()) == count:
            break
        count = now
    return pairs


def paths(nodes: DataFrame, above: DataFrame, separator: str = "/") -> DataFrame:
    """``(node, path)``: the names from the highest ancestor down to the node itself,
    null if the way up runs in a circle. ``above`` is what ``ancestors`` gives."""
    depth = above.groupBy("node").agg(F.count("*").alias("depth"), F.max(F.col("node") == F.col("ancestor")).alias("circles"))
    ancestor = depth.select(F.col("node").alias("ancestor"), F.col("depth").alias("place"), "circles")
    line = (above.join(ancestor, "ancestor", "left").groupBy("node")
            .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("place", F.lit(0)).alias("place"), "ancestor"))).alias("line"),
                 F.max(F.coalesce("circles", F.lit(False))).alias("circles")))
    path = F.concat_ws(separator, F.transform("line", lambda a: a["ancestor"]), F.col("node"))
    return nodes.select("node").join(line, "node", "left").select("node", F.when(~F.coalesce("circles", F.lit(False)), path).alias("path"))
