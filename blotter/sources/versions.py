"""Saved tables that can be replaced or extended while others read them.

A table is a folder of immutable parts and a list of versions.  Each version is
one small file that names its parts, so a reader finds a complete table at every
moment, a stopped save changes nothing, and a new version can keep the parts
that did not change.  Parts lie under ``_parts`` and version files under
``_versions``, which Spark ignores: read such a table with ``read_parts``.
"""

from __future__ import annotations

import uuid
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from blotter.sources.store import _fs, list_files

_END = "end"
#: Parts written in this run, which alone may remove them.
_made: set[str] = set()


def _versions(spark: SparkSession, path: str) -> list[str]:
    return list_files(spark, f"{path.rstrip('/')}/_versions")


def _read_version(spark: SparkSession, path: str, version: str) -> dict[str, str] | None:
    """The parts of a version; None if its file was not written to the end."""
    fs, file = _fs(spark, f"{path.rstrip('/')}/_versions/{version}")
    stream = fs.open(file)
    try:
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    *lines, end = text.split("\n")
    return dict(line.split("\t") for line in lines) if end == _END else None


def table_parts(spark: SparkSession, path: str, back: int = 0) -> dict[str, str] | None:
    """Name and folder of every part of the table's newest complete version, or
    of the one ``back`` versions before; None if there is none."""
    for version in reversed(_versions(spark, path)):
        parts = _read_version(spark, path, version)
        if parts is not None:
            if not back:
                return {name: f"{path.rstrip('/')}/_parts/part={part}" for name, part in parts.items()}
            back -= 1
    return None


def _publish(spark: SparkSession, path: str, parts: dict[str, str], after: list[str]) -> bool:
    """Add a version behind ``after``; False if another writer was first."""
    number = int(after[-1]) + 1 if after else 1
    fs, file = _fs(spark, f"{path.rstrip('/')}/_versions/{number:09d}")
    try:
        stream = fs.create(file, False)
    except Exception:
        if fs.exists(file):
            return False
        raise
    try:
        lines = [f"{name}\t{folder.rpartition('=')[2]}" for name, folder in parts.items()]
        stream.write("\n".join([*lines, _END]).encode())
    finally:
        stream.close()
    return True


def save_parts(spark: SparkSession, path: str, new: dict[str, DataFrame], mode: str = "error",
               keep: tuple[str, ...] = (), fmt: str = "parquet", partition_by=(), **options) -> None:
    """Write ``new`` frames as parts and make them the table.

    ``mode="error"`` fails if there is a table, ``"overwrite"`` replaces it but
    for the parts named in ``keep``, and ``"append"`` adds the parts that it lacks.
    The version before stays readable; older parts go if this run wrote them."""
    if mode not in ("error", "overwrite", "append"):
        raise ValueError(f"unknown save mode {mode!r}; use 'error', 'overwrite' or 'append'")
    current = table_parts(spark, path)
    if mode == "error" and current is not None:
        raise FileExistsError(f"table already exists: {path}")
    if mode == "append":
        new = {name: df for name, df in new.items() if name not in (current or {})}
        if not new:
            return
    written = {}
    for name, df in new.items():
        written[name] = f"{path.rstrip('/')}/_parts/part={uuid.uuid4().hex}"
        df.write.format(fmt).options(**options).partitionBy(*partition_by).save(written[name])
        _made.add(written[name])
    while True:
        after = _versions(spark, path)
        current = table_parts(spark, path) or {}
        if mode == "error" and current:
            raise FileExistsError(f"table already exists: {path}")
        kept = {name: part for name, part in current.items() if mode == "append" or name in keep}
        if _publish(spark, path, {**written, **kept} if mode == "append" else {**kept, **written}, after):
            break
    _remove_old_parts(spark, path)


def _remove_old_parts(spark: SparkSession, path: str) -> None:
    used = {part for back in (0, 1) for part in (table_parts(spark, path, back) or {}).values()}
    for part in [p for p in _made if p.startswith(f"{path.rstrip('/')}/_parts/") and p not in used]:
        fs, folder = _fs(spark, part)
        fs.delete(folder, True)
        _made.discard(part)


def read_parts(spark: SparkSession, path: str, schema: T.StructType, names: str = "*",
               fmt: str = "parquet", **options) -> DataFrame:
    """The newest version of the table, or its parts whose names match."""
    parts = table_parts(spark, path)
    if parts is None:
        raise FileNotFoundError(f"no saved table at {path}")
    folders = [folder for name, folder in parts.items() if fnmatch(name, names)]
    if not folders:
        return spark.createDataFrame([], schema)
    return (spark.read.format(fmt).options(**options, basePath=f"{path.rstrip('/')}/_parts")
            .schema(T.StructType([*schema.fields, T.StructField("part", T.StringType())]))
            .load(folders).drop("part"))
