"""A set of hashes as a bit table of fixed size, small enough for every task.

It may claim to hold a hash that it does not, more often the fuller it is, but never
misses one. So it only saves work: what passes it is still joined exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 16 MB, put together from parts that one task each packs.
BITS, PART_BITS = 1 << 27, 1 << 18
# Odd factor that joins a row of hashes into one.
TURN = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes of 64-bit values."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def bit_table(hashes: DataFrame) -> np.ndarray:
    """The table of the only column of ``hashes``, of type long."""

    def packed(rows: pa.Table) -> pa.Table:
        part = np.zeros(PART_BITS, bool)
        part[rows["bit"].to_numpy()] = True
        return pa.table({"part": rows["part"][:1], "bits": [np.packbits(part).tobytes()]})

    place = F.col(hashes.columns[0]).bitwiseAND(BITS - 1)
    places = hashes.select(F.shiftright(place, 18).alias("part"), place.bitwiseAND(PART_BITS - 1).alias("bit")).distinct()
    table = np.zeros((BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for row in places.groupBy("part").applyInArrow(packed, "part long, bits binary").collect():
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def holds(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the table claims to hold each of the 64-bit hashes."""
    place = hashes.view(np.int64) & (BITS - 1)
    return table[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1 > 0
