"""Reading the input tables with their declared schemas.

Inputs may be Parquet (the default) or headered CSV.  Either way the column
names are trimmed, legacy header names are mapped to ours, every declared
column is cast to its declared type (a value that does not fit becomes null
rather than failing the job) and a column a delivery lacks is filled with
null.  Nothing is type-inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import schemas
from blotter.sources.store import fingerprint, path_exists


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip outer whitespace from every column name in one projection."""
    return df.toDF(*[c.strip() for c in df.columns])


def conform(df: DataFrame, schema: T.StructType, legacy_names: dict | None = None) -> DataFrame:
    """Project ``df`` onto ``schema``: trim names, map legacy names, cast to
    the declared types, fill absent columns with null.  Columns outside the
    schema are dropped.  Casts that already match are free (Catalyst removes
    them), so filters still reach the scan."""
    df = trim_column_names(df)
    legacy = legacy_names or {}
    by_name = {}
    for c in df.columns:
        name = legacy.get(c, c)
        by_name.setdefault(name, c)
    cols = []
    for field in schema.fields:
        src = by_name.get(field.name)
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            current = df.schema[src].dataType
            c = F.col(f"`{src}`")
            if current != field.dataType:
                c = c.try_cast(field.dataType)
            cols.append(c.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               legacy_names: dict | None = None, **options) -> DataFrame:
    """Read one table at ``path`` (file or folder, any Hadoop URI) and conform
    it to ``schema``.  CSV is read with a header and every column as text, so
    drifted headers are resolved by name and bad values become null."""
    if fmt == "csv":
        opts = {"header": "true", "inferSchema": "false", "mode": "PERMISSIVE", "escape": '"'}
        opts.update(options)
        raw = spark.read.options(**opts).csv(path)
    else:
        raw = spark.read.options(**options).format(fmt).load(path)
    return conform(raw, schema, legacy_names)


@dataclass(frozen=True)
class InputTables:
    """The five input tables of one delivery."""

    older: DataFrame
    newer: DataFrame
    geocodes: DataFrame
    incomes: DataFrame
    stations: DataFrame
    paths: tuple
    fmt: str = "parquet"

    def extract(self, name: str) -> DataFrame:
        return {schemas.OLDER_EXTRACT: self.older, schemas.NEWER_EXTRACT: self.newer}[name]

    def by_name(self) -> dict:
        return {
            schemas.OLDER_EXTRACT: self.older,
            schemas.NEWER_EXTRACT: self.newer,
            schemas.GEOCODES: self.geocodes,
            schemas.INCOMES: self.incomes,
            schemas.STATIONS: self.stations,
        }


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


_READ_CACHE: dict = {}


def delivery_format(spark: SparkSession, folder: str) -> str:
    """``csv`` when the older extract lies in ``folder`` as CSV only."""
    first = schemas.INPUT_TABLES[0]
    only_csv = (not path_exists(spark, table_path(folder, first))
                and path_exists(spark, table_path(folder, first, "csv")))
    return "csv" if only_csv else "parquet"


def read_inputs(spark: SparkSession, folder: str, fmt: str | None = None) -> InputTables:
    """Read the five tables stored as ``<folder>/<name>.<fmt>``; without
    ``fmt``, Parquet or else CSV, whichever the folder holds.

    The lazy DataFrames are reused within a session while the files' sizes
    and modification times stay the same, so repeated jobs on one folder do
    not resolve the same files again."""
    fmt = fmt or delivery_format(spark, folder)
    paths = [table_path(folder, name, fmt) for name in schemas.INPUT_TABLES]
    key = (spark.sparkContext.applicationId, id(spark), folder, fmt, fingerprint(spark, paths))
    cached = _READ_CACHE.get(key)
    if cached is not None:
        return cached
    tables = _read_inputs(spark, folder, fmt)
    _READ_CACHE.clear()
    _READ_CACHE[key] = tables
    return tables


def _read_inputs(spark: SparkSession, folder: str, fmt: str) -> InputTables:
    dfs = {}
    paths = []
    for name in schemas.INPUT_TABLES:
        path = table_path(folder, name, fmt)
        paths.append(path)
        dfs[name] = read_table(spark, path, schemas.SCHEMAS[name], fmt,
                               schemas.LEGACY_HEADERS_BY_TABLE[name])
    return InputTables(
        older=dfs[schemas.OLDER_EXTRACT],
        newer=dfs[schemas.NEWER_EXTRACT],
        geocodes=dfs[schemas.GEOCODES],
        incomes=dfs[schemas.INCOMES],
        stations=dfs[schemas.STATIONS],
        paths=tuple(paths),
        fmt=fmt,
    )
