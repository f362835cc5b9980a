"""Flattening nested record columns into text, column by column, by type.

Both rules are pure column expressions chosen from the schema, so they run
inside generated code with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from annocurate.functions.text import join_all, join_distinct


def _leaf_strings(c: Column, t: DataType) -> Column:
    """All leaf values of ``c`` in order as ``array<string>`` (nulls kept)."""
    if isinstance(t, ArrayType):
        inner = t.elementType
        if isinstance(inner, (ArrayType, MapType, StructType)):
            return F.flatten(F.transform(c, lambda x: _leaf_strings(x, inner)))
        return F.transform(c, lambda x: x.cast("string"))
    if isinstance(t, MapType):
        return _leaf_strings(F.map_values(c), ArrayType(t.valueType))
    if isinstance(t, StructType):
        return F.array(*[c[f.name].cast("string") if not isinstance(f.dataType, (ArrayType, MapType, StructType))
                         else F.array_join(_leaf_strings(c[f.name], f.dataType), ",") for f in t.fields])
    return F.array(c.cast("string"))


def nested_as_text(df: DataFrame, sep: str = " | ") -> DataFrame:
    """Record-style flattening: scalars pass; a struct becomes JSON text of its
    fields in declared order with nulls kept; a list becomes its distinct
    non-null leaf values (struct items give their field values) in first-seen
    order joined by ``sep``. Empty lists and nulls give null."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StructType):
            out.append(F.when(c.isNotNull(), F.to_json(c, {"ignoreNullFields": "false"})).alias(f.name))
        elif isinstance(f.dataType, (ArrayType, MapType)):
            out.append(join_distinct(_leaf_strings(c, f.dataType), sep).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def nested_as_values(df: DataFrame, sep: str = ",") -> DataFrame:
    """Tree-style flattening: each list or map column becomes its leaf values in
    stored order joined by ``sep``; map keys are dropped and repeats kept.
    Empty values give null; scalars pass unchanged."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (ArrayType, MapType)):
            out.append(join_all(_leaf_strings(c, f.dataType), sep).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)
