"""Edge cases of the column expressions, on small rows built here."""

import datetime

import pytest
from pyspark.sql import functions as F

from blotter.functions import (
    day_part,
    haversine_km,
    hour_of,
    is_firearm,
    is_located,
    parse_money,
    parse_report_date,
    zip_as_int,
)
from blotter.operators import distinct_count_with_null


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_report_dates(spark):
    vals = ["2/3/2010 12:00:00 AM", "02/30/2010 12:00:00 AM", "2010-02-20", "13/01/2015 12:00:00 AM",
            "00/00/0000 12:00:00 AM", "", None, "07/04/2016 12:00:00 AM", "7/4/2016 12:00:00 AM"]
    got = [r[0] for r in one_col(spark, vals, "string").select(parse_report_date("v")).collect()]
    d = datetime.date
    assert got == [d(2010, 2, 3), None, None, None, None, None, None, d(2016, 7, 4), d(2016, 7, 4)]


def test_money_text(spark):
    vals = ["$1,234,567", "n/a", "$12.5", None, "$250,000+", " $48,210 ", "$61,250"]
    got = [r[0] for r in one_col(spark, vals, "string").select(parse_money("v")).collect()]
    assert got == [1234567, None, None, None, None, None, 61250]


def test_zip_read_as_whole_number(spark):
    got = [r[0] for r in one_col(spark, ["90001", "90001-1234", None, "9000a"], "string")
           .select(zip_as_int("v")).collect()]
    assert got == [90001, None, None, None]


def test_day_parts_at_boundaries(spark):
    times = [459, 500, 1159, 1200, 1659, 1700, 2059, 2100, 2400, None, 45, 1]
    df = one_col(spark, times, "int")
    got = [tuple(r) for r in df.select(hour_of("v"), day_part(hour_of("v"))).collect()]
    assert got == [(4, "Night"), (5, "Morning"), (11, "Morning"), (12, "Afternoon"),
                   (16, "Afternoon"), (17, "Evening"), (20, "Evening"), (21, "Night"),
                   (24, "Night"), (None, None), (0, "Night"), (0, "Night")]


def test_firearm_is_a_text_prefix(spark):
    got = [r[0] for r in one_col(spark, [1, 102, 1000, 210, None, 199, 400], "int")
           .select(is_firearm("v")).collect()]
    assert got == [True, True, True, False, False, True, False]


def test_located(spark):
    df = spark.createDataFrame([(0.0, 0.0), (34.0, 0.0), (None, -118.0), (34.0, -118.0)],
                               "lat double, lon double")
    assert [r[0] for r in df.select(is_located("lat", "lon")).collect()] == [False, False, False, True]


def test_haversine(spark):
    df = spark.createDataFrame([(34.0, -118.0, 34.0, -118.0), (0.0, 0.0, 0.0, 1.0),
                                (0.0, 0.0, 0.0, 180.0), (None, 0.0, 0.0, 1.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(0.0)
    assert round(got[1], 3) == 111.195
    assert round(got[2], 3) == 20015.087
    assert got[3] is None


def test_distinct_count_keeps_null_as_a_value(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, None), (None, None)], "a int, b int")
    assert df.agg(distinct_count_with_null("a", "b")).first()[0] == 3
    assert df.agg(F.count_distinct("a", "b")).first()[0] == 1


def test_row_fingerprint_separates_nulls_and_moved_values(spark):
    from blotter.functions import row_fingerprint
    rows = [("a", None, 1.0), (None, "a", 1.0), ("", None, 1.0), (None, None, 1.0),
            ("a", None, 1.0), ("a", "", 1.0)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    fps = [r[0] for r in df.select(row_fingerprint("x", "y", "z")).collect()]
    assert fps[0] == fps[4]
    assert len({fps[i] for i in (0, 1, 2, 3, 5)}) == 5
