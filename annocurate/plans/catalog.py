"""The field catalogue of a molecule database's resources, long and wide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annocurate.sources.landed import Landed

EXCLUDED_RESOURCES = ("document_term",)


def field_lists(fields: DataFrame, excluded: Sequence[str] = EXCLUDED_RESOURCES) -> DataFrame:
    """``(resource, fields)``: each kept resource's fields in position order."""
    return (fields.where(~F.col("resource").isin(list(excluded)) if excluded else F.lit(True))
            .groupBy("resource")
            .agg(F.transform(F.array_sort(F.collect_set(F.struct("pos", "field"))), lambda x: x["field"])
                 .alias("fields")))


def field_catalog_export(spark: SparkSession, root: str,
                         excluded: Sequence[str] = EXCLUDED_RESOURCES) -> DataFrame:
    """Each resource's ordered field list, minus excluded resources."""
    return field_lists(Landed(spark, root).table("resource_fields"), excluded)


def write_field_catalog(spark: SparkSession, root: str, path: str,
                        excluded: Sequence[str] = EXCLUDED_RESOURCES) -> None:
    """Write one JSON line per resource: ``{"resource": ..., "fields": [...]}``."""
    field_catalog_export(spark, root, excluded).orderBy("resource").write.mode("errorifexists").json(path)


def field_catalog_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per field position, one column per resource, null-padded.

    The resource names become columns, so they are listed first (one small
    distinct query over a table of field names)."""
    fields = Landed(spark, root).table("resource_fields").select("resource", "pos", "field").distinct()
    return fields.groupBy("pos").pivot("resource").agg(F.first("field")).orderBy("pos")


# Reference SQL (DuckDB, over a view named like the landed table) stating the
# same result, used to test the export.
FIELD_CATALOG_EXPORT_SQL = """
select resource, list(field order by pos) as fields
from (select distinct resource, pos, field from resource_fields)
where resource <> 'document_term'
group by resource
"""
