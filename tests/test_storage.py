"""Saving, exporting and reloading tables; reading drifted CSV deliveries."""

import os

import pytest

from blotter import schemas
from blotter.sources import read_table, save_table
from blotter.sources.store import path_exists


def test_save_modes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    a = spark.range(3)
    save_table(a, path)
    with pytest.raises(FileExistsError):
        save_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3
    # no staging folder is left beside the table
    assert [n for n in os.listdir(scratch_dir) if "staging" in n] == []


def test_drifted_csv_header_is_resolved_by_name(spark, scratch_dir):
    # a made-up older-style delivery: legacy names, a trailing space, a missing column
    path = os.path.join(scratch_dir, "old.csv")
    with open(path, "w") as f:
        f.write("DR_NO,AREA ,DATE OCC,LAT,LON,Vict Age\n")
        f.write("11,7,01/02/2010 12:00:00 AM,34.1,-118.2,abc\n")
    df = read_table(spark, path, schemas.REPORT_SCHEMA, "csv", schemas.LEGACY_HEADERS["reports"])
    assert df.columns == list(schemas.REPORT_COLUMNS)
    r = df.first()
    assert (r["incident_id"], r["area"], r["lat"], r["victim_age"], r["status"]) == \
        (11, 7, 34.1, None, None)
    assert r["date_occurred"] == "01/02/2010 12:00:00 AM"


def test_path_exists(spark, scratch_dir):
    assert not path_exists(spark, os.path.join(scratch_dir, "nope"))
