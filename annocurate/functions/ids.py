"""Identifier parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from annocurate.functions.text import col_of, strip

# Decimal number text as Python's ``float()`` reads it, minus NaN and infinities.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def decimal_to_bigint(c: Column | str) -> Column:
    """Read trimmed text as a decimal number and truncate toward zero.

    ``'2244.0'`` gives 2244, ``'7.9'`` gives 7; null, blank and non-numbers
    (``'N/A'``, ``'NaN'``) give null. Text without an exponent is read exactly,
    also beyond the 53 bits that a double holds.
    """
    s = strip(col_of(c))
    exact = F.when(s.rlike("^[+-]?[0-9]"), F.when(~s.rlike("[eE]"), F.substring_index(s, ".", 1).try_cast("bigint")))
    return F.when(s.rlike(DECIMAL_PATTERN), F.coalesce(exact, s.try_cast("double").try_cast("bigint")))


def text_to_bigint(c: Column | str) -> Column:
    """Trimmed text read as an integer; anything else gives null."""
    return strip(col_of(c)).try_cast("bigint")


def is_ascii_digits(c: Column | str) -> Column:
    return col_of(c).rlike("^[0-9]+$")
