"""Reading test tables in plain Python and comparing results as multisets."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import pyarrow.parquet as pq


def rows(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def bag(records, cols=None) -> Counter:
    out = Counter()
    for r in records:
        if isinstance(r, dict):
            out[tuple(norm(r[c]) for c in cols)] += 1
        else:
            out[tuple(norm(x) for x in r)] += 1
    return out


def spark_bag(df, cols=None) -> Counter:
    cols = cols or df.columns
    return bag([r.asDict(recursive=True) for r in df.collect()], cols)


def assert_same(df, expected: list[tuple], cols=None):
    got = spark_bag(df, cols)
    want = bag(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"missing {len(missing)} e.g. {list(missing)[:3]}; extra {len(extra)} e.g. {list(extra)[:3]}")
