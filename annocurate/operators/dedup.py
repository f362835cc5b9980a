"""Keep-first deduplication and the structure-key merge.

"First" is always defined by explicit order columns: a DataFrame has no row
order. Every operator here is a grouped aggregation (``min_by`` over a struct),
which Spark pre-aggregates on the map side, so one hot key costs a single row
per map task in the shuffle instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annocurate.functions.text import strip


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
               latest: bool = False) -> DataFrame:
    """Keep the first whole row per exact key, first by ``order`` (the last
    one when ``latest``).

    Keys absent from ``df`` make the operator a no-op, as the loader skips
    deduplication then. The order should be unique within a key.
    """
    if not keys or any(k not in df.columns for k in keys):
        return df
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    pick = F.max_by if latest else F.min_by
    first = pick(F.struct(*[F.col(f"`{c}`") for c in rest]), F.struct(*_cols(order)))
    return (df.groupBy(*keys).agg(first.alias("_first")).select(*keys, "_first.*")
            .select(*[F.col(f"`{c}`") for c in df.columns]))


def keep_first_ignore_case(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """As ``keep_first`` on lower-cased, untrimmed keys; an absent key column
    counts as empty. The survivor keeps its own spelling."""
    folded = [F.lower(F.coalesce(F.col(k).cast("string"), F.lit(""))) if k in df.columns else F.lit("")
              for k in keys]
    fold_names = [f"_k{i}" for i in range(len(keys))]
    first = F.min_by(F.struct(*[F.col(c) for c in df.columns]), F.struct(*_cols(order)))
    return (df.groupBy(*[f.alias(n) for f, n in zip(folded, fold_names)])
            .agg(first.alias("_first")).select("_first.*"))


def merge_by_key(df: DataFrame, key: str, order: Sequence[str], name_col: str,
                 sep_in: str = ";", sep_out: str = "; ") -> DataFrame:
    """Collapse rows sharing an exact ``key`` (null is its own group).

    Returns the first row of each group (by ``order``) with ``_group_size``
    and its ``name_col`` replaced, for groups of two or more rows, by all the
    group's names in row order split on ``sep_in``, stripped, blanks and nulls
    dropped, first occurrences kept (case-sensitive) and joined by
    ``sep_out``. A single-row group keeps its name unchanged.

    Names are reduced to distinct tokens per key before they are collected,
    so a key shared by a large share of the rows still ships only its distinct
    names through the shuffle.
    """
    rest = [c for c in df.columns if c != key]
    order_struct = F.struct(*[F.col(c) for c in order])
    firsts = df.groupBy(key).agg(
        F.min_by(F.struct(*rest), order_struct).alias("_first"),
        F.count(F.lit(1)).alias("_group_size"),
    )
    tokens = (
        df.select(key, order_struct.alias("_ord"),
                  F.posexplode(F.split(F.col(name_col), sep_in)).alias("_tok_pos", "_tok"))
        .select(key, F.struct("_ord", "_tok_pos").alias("_at"), strip("_tok").alias("_tok"))
        .where(F.col("_tok") != "")
        .groupBy(key, "_tok").agg(F.min("_at").alias("_at"))
    )
    merged = tokens.groupBy(key).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_at", "_tok"))), lambda x: x["_tok"]),
                     sep_out).alias("_merged"))
    merged = merged.withColumnRenamed(key, "_merged_key")
    joined = (firsts.join(merged, F.col(key).eqNullSafe(F.col("_merged_key")), "left")
              .drop("_merged_key"))
    name = F.when(F.col("_group_size") > 1, F.coalesce(F.col("_merged"), F.lit(""))) \
        .otherwise(F.col(f"_first.{name_col}"))
    out = [F.col(key)] + [name.alias(c) if c == name_col else F.col(f"_first.{c}").alias(c) for c in rest]
    return joined.select(*out, "_group_size")
