"""Intermediate tables of one run, kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.store import APP_FOLDER, shared_dir


class WorkTables:
    """Writes intermediate results as Parquet below ``spark.checkpoint.dir``,
    so that they survive lost executors and are computed once.

    ``save`` returns the table as read back.  ``drop`` removes a table that
    this object wrote; tables behind a returned DataFrame must stay.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = f"{shared_dir(spark)}/{APP_FOLDER}/work/{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self._root}/{name}"
        df.write.parquet(path)
        self._made.add(name)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            self._made.remove(name)
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._root}/{name}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
