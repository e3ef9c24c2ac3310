"""Saved tables in the cluster's shared folder.

Saved tables live under the folder the session names in
``spark.checkpoint.dir`` (a shared, fault-tolerant location such as HDFS or
an object store), never on a machine-local disk.  A save first writes a
fresh staging folder and then renames it into place, so a job stopped half
way never leaves a partial table behind, and a rerun writes one complete copy.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

APP_FOLDER = "blotter"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for saved tables, from the session's
    ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs")
    return d.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _split(path: str):
    path = path.rstrip("/")
    parent, _, name = path.rpartition("/")
    return parent, name


def fingerprint(spark: SparkSession, paths, *extra) -> str:
    """A short digest of the inputs' sizes and modification times (one
    metadata call per path), used to key derived tables to their inputs."""
    h = hashlib.sha1()
    for path in paths:
        fs, p = _fs(spark, path)
        st = fs.getFileStatus(p)
        if st.isDirectory():
            cs = fs.getContentSummary(p)
            parts = (path, cs.getLength(), cs.getFileCount(), st.getModificationTime())
        else:
            parts = (path, st.getLen(), st.getModificationTime())
        h.update(repr(parts).encode())
    for e in extra:
        h.update(repr(e).encode())
    return h.hexdigest()[:16]


def table_ready(spark: SparkSession, path: str) -> bool:
    """Whether a completely written table lies at ``path``."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def save_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None, **options) -> str:
    """Save ``df`` as a folder of part files; fails when ``path`` exists.

    The data is first written to a staging folder beside ``path``, so a job
    stopped while writing changes nothing there.  Tables that are replaced or
    extended later are saved with ``versions.save_parts``.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"table already exists: {path}")
    parent, name = _split(path)
    run = uuid.uuid4().hex
    staging = f"{parent}/.{name}.staging-{run}"
    w = df.write.format(fmt).mode("errorifexists").options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(staging)
    fs, target = _fs(spark, path)
    _, new = _fs(spark, staging)
    # a folder renamed onto an existing one lands inside it: another writer was first
    moved = not fs.exists(target) and fs.rename(new, target)
    _, inside = _fs(spark, f"{path.rstrip('/')}/.{name}.staging-{run}")
    if not moved or fs.exists(inside):
        fs.delete(inside if moved else new, True)
        raise FileExistsError(f"table already exists: {path}")
    return path


def derived_table_path(spark: SparkSession, kind: str, key: str) -> str:
    return f"{shared_dir(spark)}/{APP_FOLDER}/{kind}/{key}"


def save_once(df: DataFrame, path: str, partition_by=None) -> str:
    """Save ``df`` at ``path`` unless a complete copy is already there.  Of two
    concurrent writers the first to finish wins."""
    spark = df.sparkSession
    if not table_ready(spark, path):
        try:
            save_table(df, path, partition_by=partition_by)
        except FileExistsError:
            if not table_ready(spark, path):
                raise
    return path


def list_subfolders(spark: SparkSession, path: str) -> list:
    """Names of the folders directly under ``path`` (empty when absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list:
    """Names of the files directly under ``path`` (empty when absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isFile())


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())
