"""Data-quality audits: duplicates, broken foreign keys, text volume and
declared-schema constraints.

Every audit is an aggregation that Spark pre-aggregates per map task, and
returns a small table of counts; nothing is collected while it is computed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from annocurate.functions.schemas import TableSpec
from annocurate.functions.text import strip, strip_quotes


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def duplicate_rows(df: DataFrame, with_rows: bool = False) -> DataFrame:
    """One row ``(surplus_rows)``: the sum of ``n - 1`` over groups of identical
    rows; with ``with_rows`` also the row count, from the same aggregation."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    cols = [F.coalesce(F.sum(F.col("_n") - 1), _zero()).cast("bigint").alias("surplus_rows")]
    if with_rows:
        cols.insert(0, F.coalesce(F.sum("_n"), _zero()).cast("bigint").alias("rows"))
    return groups.agg(*cols)


def folded_key(c: str) -> Column:
    """A key compared as lower-cased text, untrimmed, null as empty."""
    return F.lower(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row ``(duplicated_keys, surplus_key_rows)`` over the key columns that
    exist, compared as lower-cased text; zeros when none exists."""
    present = [k for k in keys if k in df.columns]
    if not present:
        return df.sparkSession.range(1).select(_zero().alias("duplicated_keys"), _zero().alias("surplus_key_rows"))
    groups = (df.groupBy(*[folded_key(k).alias(f"_k{i}") for i, k in enumerate(present)])
              .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    return groups.agg(F.count(F.lit(1)).cast("bigint").alias("duplicated_keys"),
                      F.coalesce(F.sum(F.col("_n") - 1), _zero()).cast("bigint").alias("surplus_key_rows"))


def key_text(c: Column) -> Column:
    """A key compared as text: integers in decimal, trimmed."""
    return strip(c.cast("string"))


def _checked_keys(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Per distinct trimmed child key: its row count and whether it is broken."""
    parents = parent.select(key_text(F.col(parent_col)).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    # Counted before the join, so a popular or null key is a single row there.
    refs = child.groupBy(key_text(F.col(col)).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    broken = F.col("_key").isNotNull() & (F.col("_key") != "") & F.col("_found").isNull()
    return (refs.join(parents.withColumn("_found", F.lit(True)), "_key", "left")
            .select("_key", "_n", broken.cast("int").alias("_broken")))


def foreign_key_counts(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One row ``(references, broken, distinct_missing)``, keys compared as
    trimmed text; null and blank child keys count as valid."""
    per_key = _checked_keys(child, col, parent, parent_col)
    return per_key.agg(
        F.coalesce(F.sum("_n"), _zero()).cast("bigint").alias("references"),
        F.coalesce(F.sum(F.when(F.col("_broken") == 1, F.col("_n"))), _zero()).cast("bigint").alias("broken"),
        F.count_if(F.col("_broken") == 1).cast("bigint").alias("distinct_missing"))


def foreign_key(child: DataFrame, col: str, parent: DataFrame, parent_col: str, k: int = 10) -> DataFrame:
    """One row ``(references, broken, distinct_missing, examples, more_missing)``.

    Keys are trimmed text, case-sensitive; a null or blank child key counts as
    valid. ``examples`` are the ``k`` smallest missing keys in binary text order.
    """
    per_key = _checked_keys(child, col, parent, parent_col)
    summary = foreign_key_counts(child, col, parent, parent_col)
    # Only the k smallest missing keys are gathered, through a bounded top-k.
    smallest = (per_key.where(F.col("_broken") == 1).select("_key").orderBy("_key").limit(k)
                .agg(F.coalesce(F.array_sort(F.collect_list("_key")), F.array().cast("array<string>"))
                     .alias("examples")))
    return (summary.crossJoin(smallest)
            .select("references", "broken", "distinct_missing", "examples",
                    (F.col("distinct_missing") - F.size("examples")).cast("bigint").alias("more_missing")))


def character_volume(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, chars_before, chars_after)`` per text column plus ``ALL``:
    summed lengths in code points before and after quote stripping."""
    cols = list(columns) if columns is not None else [f.name for f in df.schema.fields
                                                      if isinstance(f.dataType, StringType)]
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.coalesce(F.sum(F.length(F.col(f"`{c}`"))), _zero()).cast("bigint").alias(f"b{i}"))
        aggs.append(F.coalesce(F.sum(F.length(strip_quotes(F.col(f"`{c}`")))), _zero()).cast("bigint")
                    .alias(f"a{i}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"b{i}").alias("chars_before"),
                     F.col(f"a{i}").alias("chars_after")) for i, c in enumerate(cols)]
    rows.append(F.struct(F.lit("ALL").alias("column_name"),
                         sum((F.col(f"b{i}") for i in range(len(cols))), _zero()).alias("chars_before"),
                         sum((F.col(f"a{i}") for i in range(len(cols))), _zero()).alias("chars_after")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def first_duplicates(df: DataFrame, key: str, order: str, k: int = 10) -> DataFrame:
    """The first ``k`` keys with two or more rows, by earliest ``order`` then key:
    ``(key, rows, first_seen)``."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.min(order).alias("first_seen"))
            .where(F.col("rows") > 1).orderBy("first_seen", key).limit(k))


def constraint_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``(table_name, column_name, violation, rows)`` for rows above zero:
    ``null`` in a required column, ``too_long`` text, ``duplicate_key``
    surplus rows per primary key and ``duplicate_unique`` surplus rows per
    non-null unique key. Columns missing from ``df`` are skipped."""
    checks = []
    for c in spec.columns:
        if c.name not in df.columns:
            continue
        if not c.nullable:
            checks.append((c.name, "null", F.count_if(F.col(c.name).isNull())))
        if c.max_len:
            checks.append((c.name, "too_long", F.count_if(F.length(F.col(c.name).cast("string")) > c.max_len)))
    singles = df.agg(*[expr.cast("bigint").alias(f"v{i}") for i, (_, _, expr) in enumerate(checks)]) if checks \
        else None
    parts = []
    if singles is not None:
        rows = [F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("violation"),
                         F.col(f"v{i}").alias("rows")) for i, (name, kind, _) in enumerate(checks)]
        parts.append(singles.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))

    def surplus(keys: Sequence[str], kind: str, non_null: bool) -> DataFrame:
        src = df.where(F.col(keys[0]).isNotNull()) if non_null else df
        g = src.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        return g.agg(F.coalesce(F.sum(F.col("_n") - 1), _zero()).cast("bigint").alias("rows")).select(
            F.lit(",".join(keys)).alias("column_name"), F.lit(kind).alias("violation"), "rows")

    if all(k in df.columns for k in spec.primary_key):
        parts.append(surplus(spec.primary_key, "duplicate_key", False))
    if spec.unique and all(k in df.columns for k in spec.unique):
        parts.append(surplus(spec.unique, "duplicate_unique", True))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("rows") > 0).select(F.lit(spec.name).alias("table_name"), "column_name", "violation",
                                                "rows")


def value_types(texts: DataFrame, names: Sequence[str], examples: int = 10) -> DataFrame:
    """What becomes of texts that are read as whole numbers, per column.

    ``texts`` has ``(column_name, text, value)``, with null for a text that gives no
    number. Returns ``(column_name, filled, lost, altered, examples)`` for each of ``names``:
    the texts that are not blank, those that give no number, those that give another
    one than they say, and the first distinct texts of both kinds.
    """
    counted = (texts.select("column_name", strip("text").alias("text"), F.col("value").cast("bigint").alias("value"))
               .where(F.col("text") != "").groupBy("column_name", "text", "value").agg(F.count(F.lit(1)).alias("rows")))
    # Decimals tell long numbers apart, doubles the very small and the very large.
    other = F.coalesce(F.col("text").try_cast("decimal(38,10)") != F.col("value"), F.lit(False)) \
        | F.coalesce(F.col("text").try_cast("double") != F.col("value").cast("double"), F.lit(False))
    marked = counted.withColumn("lost", F.col("value").isNull()).withColumn("altered", other)
    sums = marked.groupBy("column_name").agg(F.sum("rows").alias("filled"), *(
        F.sum(F.when(F.col(c), F.col("rows")).otherwise(0)).alias(c) for c in ("lost", "altered")))
    order = Window.partitionBy("column_name").orderBy("text")
    first = (marked.where(F.col("lost") | F.col("altered")).withColumn("place", F.row_number().over(order)).where(F.col("place") <= examples)
             .groupBy("column_name").agg(F.array_sort(F.collect_list("text")).alias("examples")))
    listed = texts.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("column_name"))
    return (listed.join(sums, "column_name", "left").join(first, "column_name", "left")
            .select("column_name", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("filled", "lost", "altered")),
                    F.coalesce("examples", F.array().cast("array<string>")).alias("examples")))
