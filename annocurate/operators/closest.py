"""Texts joined by edit distance, without comparing every pair.

A known text is cut into one segment more than the edits allowed, so at least one
segment is left whole in any text within that distance, shifted by no more places than
there are edits. Both sides meet on such segments, and only what meets is measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _segments(known: Column, edits: int) -> Column:
    """Each segment of a text with its number and the text's length."""
    size = F.length(known)

    def segment(k: int) -> Column:
        start = F.floor(size * k / (edits + 1))
        return F.struct(size.alias("size"), F.lit(k).alias("k"),
                        F.substring(known, start + 1, F.floor(size * (k + 1) / (edits + 1)) - start).alias("segment"))

    return F.array(*(segment(k) for k in range(edits + 1)))


def _places(asked: Column, edits: int) -> Column:
    """What each segment of a known text could be, for all lengths and shifts in reach."""
    found = []
    for change in range(-edits, edits + 1):
        size = F.length(asked) + change
        for k in range(edits + 1):
            start = F.floor(size * k / (edits + 1))
            length = F.floor(size * (k + 1) / (edits + 1)) - start
            for shift in range(-edits, edits + 1):
                fits = (size >= 0) & (start + shift >= 0) & (start + shift + length <= F.length(asked))
                found.append(F.when(fits, F.struct(size.alias("size"), F.lit(k).alias("k"),
                                                   F.substring(asked, start + shift + 1, length).alias("segment"))))
    return F.array_distinct(F.filter(F.array(*found), lambda s: s.isNotNull()))


def closest_texts(asked: DataFrame, known: DataFrame, edits: int = 2) -> DataFrame:
    """``(name, suggestion, distance)``: for each ``name`` the nearest ``suggestion``.

    ``asked`` has ``name``, ``known`` has ``suggestion``, both distinct. Distance counts
    code points inserted, deleted or replaced, ``edits`` at most. Both texts must have
    the same ASCII digits in the same order, since another number names another
    thing. All suggestions at the smallest distance are returned.
    """
    left = asked.select("name", ascii_digits(F.col("name")).alias("digits"), F.explode(_places(F.col("name"), edits)).alias("at"))
    right = known.select("suggestion", ascii_digits(F.col("suggestion")).alias("digits"), F.explode(_segments(F.col("suggestion"), edits)).alias("at"))
    near = (left.join(right, ["digits", "at"]).select("name", "suggestion").distinct()
            .withColumn("distance", F.levenshtein("name", "suggestion", edits)).where(F.col("distance") >= 0))
    return near.join(near.groupBy("name").agg(F.min("distance").alias("distance")), ["name", "distance"]).select("name", "suggestion", "distance")
