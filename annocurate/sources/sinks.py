"""Sinks: headed CSV, restart-safe appends, versioned Parquet tables and JDBC.

CSV is written so that it reads back unchanged: quotes are doubled, fields
holding commas or line breaks are quoted, padding is kept and timestamps keep
their microseconds. Stages exchange Parquet; CSV is only for the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from annocurate.functions.schemas import TableSpec
from annocurate.sources import filesystem, workspace

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
}


def read_csv(spark: SparkSession, path: str, schema: str | None = None,
             required: tuple[str, ...] = ()) -> DataFrame:
    """Read a headed CSV with an explicit schema (or every column as text).

    Fails when a required column is absent, naming the columns found.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    df = reader.schema(schema).csv(path) if schema else reader.option("inferSchema", "false").csv(path)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{path}: missing column(s) {missing}; found {df.columns}")
    return df


def write_csv(df: DataFrame, path: str, null_value: str = "", single_file: bool = False) -> int:
    """Write headed UTF-8 CSV to the new folder ``path``; returns the rows written.

    Existing data is never removed: the write fails if ``path`` exists, so
    each run (or version) writes to its own folder. The count is observed
    while writing, so the data is computed once.
    """
    obs = Observation("rows_written")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).option("nullValue", null_value).csv(path)
    return int(obs.get["rows"])


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> int:
    obs = Observation("rows_written")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(obs.get["rows"])


def append_new_rows(df: DataFrame, path: str, keys: list[str], fmt: str = "parquet",
                    ignore_case: tuple[str, ...] = ()) -> int:
    """Append the rows of ``df`` whose ``keys`` are not yet stored at ``path``;
    those in ``ignore_case`` are compared in lower case.

    The output is created on first use; an empty result writes nothing. Columns
    are aligned to the stored order by name. Because rows already present are
    skipped, rerunning after a stop, or rerunning the same input, adds no
    duplicate. Returns the rows appended.
    """
    spark = df.sparkSession
    if filesystem.exists(spark, path):
        if fmt == "csv":
            header = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
            stored = spark.read.options(**CSV_READ_OPTIONS).schema(df.select(*header).schema).csv(path)
        else:
            stored = spark.read.format(fmt).load(path)
        df = df.select(*stored.columns)

        def compared(table: DataFrame) -> list:
            return [F.lower(table[k]) if k in ignore_case else table[k] for k in keys]

        known = stored.select(*(c.alias(f"_k{i}") for i, c in enumerate(compared(stored)))).distinct()
        same = [c == known[f"_k{i}"] for i, c in enumerate(compared(df))]
        df = df.join(known, same, "left_anti")
    if workspace.shared_root(spark):
        # Computed once: the new rows are fixed here, counted, and then appended.
        staged = f"{workspace.run_folder(spark, 'append')}/rows"
        write_parquet(df, staged)
        df = spark.read.schema(df.schema).parquet(staged)
    rows = df.count()
    if rows:
        writer = df.write.mode("append").format(fmt)
        (writer.options(**CSV_WRITE_OPTIONS) if fmt == "csv" else writer).save(path)
    return rows


class VersionedTable:
    """A table kept as numbered versions, Parquet or headed CSV, under one folder.

    Writing never touches earlier versions. A version becomes current only
    when its write has committed (Spark's ``_SUCCESS`` marker), so a stop
    mid-write leaves the previous version current and readable.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def _path(self, version: int) -> str:
        return f"{self.root}/v{version:05d}"

    def _all_versions(self) -> list[int]:
        names = filesystem.list_dirs(self.spark, self.root)
        return sorted(int(n[1:]) for n in names if n.startswith("v") and n[1:].isdigit())

    def versions(self) -> list[int]:
        return [v for v in self._all_versions()
                if filesystem.exists(self.spark, f"{self._path(v)}/_SUCCESS")]

    def current(self) -> int | None:
        done = self.versions()
        return done[-1] if done else None

    def read(self, version: int | None = None) -> DataFrame:
        version = self.current() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return read_csv(self.spark, self._path(version)) if self.fmt == "csv" else self.spark.read.parquet(self._path(version))

    def write(self, df: DataFrame) -> tuple[int, int]:
        """Write ``df`` as the next version; returns ``(version, rows)``."""
        existing = self._all_versions()
        version = (existing[-1] + 1) if existing else 1
        rows = (write_csv if self.fmt == "csv" else write_parquet)(df, self._path(version))
        return version, rows


def rewrite_table(table: VersionedTable, transform, initial: DataFrame | None = None) -> dict:
    """Replace a versioned table by ``transform(current)`` as a new version.

    When the table has no version yet, ``initial`` is written first. Returns
    rows in, out and removed, with the old and new version numbers.
    """
    if table.current() is None:
        if initial is None:
            raise FileNotFoundError(f"no committed version under {table.root}")
        table.write(initial)
    old = table.current()
    before = table.read(old)
    rows_in = before.count()
    new_version, rows_out = table.write(transform(before))
    return {"old_version": old, "new_version": new_version, "rows_in": rows_in,
            "rows_out": rows_out, "rows_removed": rows_in - rows_out}


def write_jdbc(df: DataFrame, spec: TableSpec, url: str, properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to ``spec.name`` over JDBC, creating it with the declared
    column types when absent. The caller supplies the URL and credentials."""
    props = dict(properties or {})
    # Declared text lengths become VARCHAR(n); other columns take the
    # database dialect's type for their Spark type.
    sized = [f"{c.name} VARCHAR({c.max_len})" for c in spec.columns if c.type == "string" and c.max_len]
    if sized:
        props.setdefault("createTableColumnTypes", ", ".join(sized))
    df.select(*spec.names).write.jdbc(url, spec.name, mode="append", properties=props)
