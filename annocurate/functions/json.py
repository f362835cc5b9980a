"""Expressions over parsed JSON bodies held as Spark ``variant`` values.

A variant keeps the JSON type of every leaf, so an integer ``7`` is told
apart from ``"7"`` and from ``7.0``; objects and arrays can be walked with
paths and higher-order functions without a fixed schema.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from annocurate.functions.text import col_of, strip

INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def at(v: Column | str, path: str, type_: str = "variant") -> Column:
    """The value at ``path`` cast to ``type_``; null when absent or not castable."""
    return F.try_variant_get(col_of(v), path, type_)


def kind(v: Column) -> Column:
    """The JSON kind of a variant: ``BIGINT``, ``STRING``, ``OBJECT``, ``ARRAY<...>``..."""
    return F.schema_of_variant(v)


def is_integer(v: Column) -> Column:
    return kind(v).isin(*INTEGER_KINDS)


def is_scalar(v: Column) -> Column:
    k = kind(v)
    return v.isNotNull() & ~F.is_variant_null(v) & ~k.startswith("OBJECT") & ~k.startswith("ARRAY")


def items(v: Column | str, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; null when absent or not an array."""
    return at(v, path, "array<variant>")


def scalar_text(v: Column | str, path: str) -> Column:
    """A scalar leaf at ``path`` as text; objects, arrays and JSON null give null."""
    leaf = at(v, path)
    return F.when(is_scalar(leaf), F.try_variant_get(leaf, "$", "string"))


def integer_items(v: Column) -> Column:
    """An integer leaf as a one-item array, or the integer items of an array
    leaf in order; anything else gives an empty array."""
    arr = F.try_variant_get(v, "$", "array<variant>")
    from_array = F.transform(F.filter(arr, lambda x: is_integer(x)),
                             lambda x: F.try_variant_get(x, "$", "bigint"))
    return (F.when(is_integer(v), F.array(F.try_variant_get(v, "$", "bigint")))
            .when(arr.isNotNull(), from_array)
            .otherwise(F.array().cast("array<bigint>")))


_INTEGER = r"^[+-]?[0-9]+$"


def integer_text(text: Column, type_: str = "int") -> Column:
    """Trimmed text that is an integer literal, cast; anything else gives null."""
    s = strip(text)
    return F.when(s.rlike(_INTEGER), s.try_cast(type_))
