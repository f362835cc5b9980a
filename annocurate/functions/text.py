"""Text expressions: trimming, blanks, quotes, markup and token tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace the cleaning rules trim: space, tab, carriage return, line feed.
TRIM_CHARS = " \t\r\n"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Trim space, tab, CR and LF from both ends (Spark's ``trim`` only removes spaces)."""
    return F.btrim(col_of(c), F.lit(TRIM_CHARS))


def is_blank(c: Column | str) -> Column:
    """True for null or for text that is empty after ``strip``."""
    c = col_of(c)
    return c.isNull() | (strip(c) == "")


def strip_quotes(c: Column | str) -> Column:
    """Delete every double quote, then strip. Null stays null."""
    return strip(F.replace(col_of(c), F.lit('"'), F.lit("")))


def strip_markup(c: Column | str) -> Column:
    """Delete every ``<...>`` tag, then strip. Entities are kept."""
    return strip(F.regexp_replace(col_of(c), r"<[^>]+>", ""))


def first_before(c: Column | str, sep: str = ";") -> Column:
    """Text before the first ``sep``, untrimmed; null or empty input gives null."""
    c = col_of(c)
    return F.when(c.isNotNull() & (c != ""), F.substring_index(c, sep, 1))


def has_token(c: Column | str, token: str, sep_regex: str = r"\|") -> Column:
    """True when some ``sep``-separated, stripped token equals ``token`` ignoring case.

    Null input gives false, never null.
    """
    wanted = token.lower()
    parts = F.split(col_of(c), sep_regex)
    return F.coalesce(F.exists(parts, lambda t: F.lower(strip(t)) == F.lit(wanted)), F.lit(False))


def join_distinct(arr: Column, sep: str) -> Column:
    """Distinct non-null items in first-seen order joined by ``sep``; empty gives null."""
    items = F.array_distinct(F.filter(arr, lambda x: x.isNotNull()))
    return F.when(F.size(items) > 0, F.array_join(items, sep))


def join_all(arr: Column, sep: str) -> Column:
    """Non-null items in order, duplicates kept, joined by ``sep``; empty or null gives null."""
    items = F.filter(arr, lambda x: x.isNotNull())
    return F.when(F.size(items) > 0, F.array_join(items, sep))
