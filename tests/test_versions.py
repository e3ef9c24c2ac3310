"""Tables that are replaced while others read them, and what follows when an
input table is replaced."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter import schemas
from blotter.sources import versions
from tests.conftest import data_dir


def ids(spark, path, names="*"):
    df = versions.read_parts(spark, path, spark.range(0).schema, names)
    return sorted(r.id for r in df.collect())


class Stop(Exception):
    pass


def test_every_step_of_an_overwrite_leaves_a_complete_table(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "t")
    versions.save_parts(spark, path, {"a": spark.range(3)})
    with pytest.raises(FileExistsError):
        versions.save_parts(spark, path, {"a": spark.range(5)})

    # stopped while the data are written
    fails = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stop"))).otherwise(F.col("id"))
                                  .cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        versions.save_parts(spark, path, {"a": fails}, "overwrite")
    assert ids(spark, path) == [0, 1, 2]

    def stop(*_):
        assert ids(spark, path) in ([0, 1, 2], [0, 1, 2, 3])
        raise Stop

    # between the data and the new version
    with monkeypatch.context() as m, pytest.raises(Stop):
        m.setattr(versions, "_publish", stop)
        versions.save_parts(spark, path, {"a": spark.range(4)}, "overwrite")
    assert ids(spark, path) == [0, 1, 2]
    # while the version's file is written: it lacks its end
    for number, text in ((2, ""), (3, "a\tsomething")):
        with open(os.path.join(path, "_versions", f"{number:09d}"), "w") as f:
            f.write(text)
        assert ids(spark, path) == [0, 1, 2]
    # before what was replaced is removed
    with monkeypatch.context() as m, pytest.raises(Stop):
        m.setattr(versions, "_remove_old_parts", stop)
        versions.save_parts(spark, path, {"a": spark.range(4)}, "overwrite")
    assert ids(spark, path) == [0, 1, 2, 3]

    reading = versions.read_parts(spark, path, spark.range(0).schema)
    versions.save_parts(spark, path, {"a": spark.range(2)}, "overwrite")
    assert reading.count() == 4 and ids(spark, path) == [0, 1]
    versions.save_parts(spark, path, {"a": spark.range(1)}, "overwrite")
    assert len(os.listdir(os.path.join(path, "_parts"))) <= 4


def test_appended_and_kept_parts(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    for n in (2, 5):                       # the second does nothing
        versions.save_parts(spark, path, {"a": spark.range(n)}, "append")
    versions.save_parts(spark, path, {"b": spark.range(10, 12)}, "append")
    assert ids(spark, path) == [0, 1, 10, 11] and ids(spark, path, "b*") == [10, 11] and ids(spark, path, "c") == []
    before = versions.table_parts(spark, path)
    versions.save_parts(spark, path, {"b": spark.range(20, 21)}, "overwrite", keep=("a",))
    assert ids(spark, path) == [0, 1, 20] and versions.table_parts(spark, path)["a"] == before["a"]
    with pytest.raises(FileNotFoundError):
        ids(spark, os.path.join(scratch_dir, "none"))


@pytest.fixture
def folder(scratch_dir):
    for name in schemas.INPUT_TABLES:
        replace(scratch_dir, name, lambda t: t)
    return scratch_dir


def replace(folder, name, change):
    table = pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet"))
    pq.write_table(change(table), os.path.join(folder, f"{name}.parquet"))


def same(got, want):
    return got.count() == want.count() and got.exceptAll(want).count() == 0
