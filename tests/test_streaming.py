"""Streams over a feed folder that receives files between runs: results
equal the batch answer, survive restarts and never count a row twice."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter import jobs, schemas, streaming
from blotter.plans import calendar
from blotter.sources import read_inputs
from tests.conftest import data_dir


def deliver(feed, table, parts, upto):
    """Write slices [0, upto) of ``table`` split in ``parts`` as files."""
    os.makedirs(feed, exist_ok=True)
    n = table.num_rows
    for i in range(upto):
        name = os.path.join(feed, f"part-{i:03d}.parquet")
        if not os.path.exists(name):
            lo, hi = n * i // parts, n * (i + 1) // parts
            pq.write_table(table.slice(lo, hi - lo), name)


@pytest.fixture(scope="module")
def newer():
    return pq.read_table(os.path.join(data_dir("odd"), f"{schemas.NEWER_EXTRACT}.parquet"))


def test_monthly_counts_resume_without_double_counting(spark, scratch_dir, newer):
    feed, out, ckpt = (os.path.join(scratch_dir, p) for p in ("feed", "out", "ckpt"))
    deliver(feed, newer, 3, 1)
    streaming.monthly_counts(streaming.report_stream(spark, feed), out, ckpt)
    first = streaming.latest_result(spark, out).agg(F.sum("report_count")).first()[0]
    assert first == newer.num_rows // 3
    deliver(feed, newer, 3, 3)
    streaming.monthly_counts(streaming.report_stream(spark, feed), out, ckpt)
    streaming.monthly_counts(streaming.report_stream(spark, feed), out, ckpt)
    got = sorted((r["year"] or 0, r["month"] or 0, r["report_count"])
                 for r in streaming.latest_result(spark, out).collect())
    reports = read_inputs(spark, data_dir("odd")).newer
    want = sorted((r["year"] or 0, r["month"] or 0, r["incident_count"])
                  for r in calendar._monthly_counts(
                      reports.withColumn("date_occurred", F.try_to_date(
                          "date_occurred", "M/d/yyyy hh:mm:ss a"))).collect())
    assert got == want


def test_distinct_reports_across_restarts(spark, scratch_dir, newer):
    feed, out, ckpt = (os.path.join(scratch_dir, p) for p in ("feed", "out", "ckpt"))
    for upto in (1, 2, 4):
        deliver(feed, newer, 4, upto)
        beside = streaming.session_with_disk_state(spark)
        streaming.distinct_reports(streaming.report_stream(beside, feed), out, ckpt)
    with pytest.raises(RuntimeError, match="RocksDB"):
        streaming.distinct_reports(streaming.report_stream(spark, feed), out, ckpt)
    got = spark.read.parquet(out)
    reports = read_inputs(spark, data_dir("odd")).newer
    assert got.count() == reports.distinct().count()
    assert got.exceptAll(reports.distinct()).count() == 0


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_lateness_limit_drops_rows_after_their_day_closed(spark, scratch_dir, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    feed, out, ckpt = (os.path.join(scratch_dir, p) for p in ("feed", "out", "ckpt"))
    os.makedirs(feed)
    # made-up deliveries for the test: one real report row with invented dates
    base = read_inputs(spark, data_dir("odd")).newer.limit(1).collect()[0].asDict()

    def write(name, dates):
        rows = [dict(base, date_occurred=d) for d in dates]
        spark.createDataFrame(rows, schemas.REPORT_SCHEMA).coalesce(1) \
            .write.parquet(os.path.join(scratch_dir, "tmp-" + name))
        src = [f for f in os.listdir(os.path.join(scratch_dir, "tmp-" + name)) if f.endswith(".parquet")][0]
        os.rename(os.path.join(scratch_dir, "tmp-" + name, src), os.path.join(feed, name + ".parquet"))

    write("a", ["01/01/2021 12:00:00 AM", "01/01/2021 12:00:00 AM", "03/01/2021 12:00:00 AM"])
    streaming.daily_counts_with_lateness_limit(streaming.report_stream(spark, feed), out, ckpt,
                                               lateness="7 days")
    # a second delivery: a row for the closed first of January, one for the open last days
    write("b", ["01/01/2021 12:00:00 AM", "02/27/2021 12:00:00 AM", "06/01/2021 12:00:00 AM"])
    streaming.daily_counts_with_lateness_limit(streaming.report_stream(spark, feed), out, ckpt,
                                               lateness="7 days")
    got = {str(r["day"]): r["report_count"] for r in spark.read.parquet(out).collect()}
    assert got["2021-01-01"] == 2
    assert got["2021-02-27"] == 1
    assert got["2021-03-01"] == 1
    assert "2021-06-01" not in got
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_replaced_feed_file_is_read_anew(spark, scratch_dir, newer):
    for name in schemas.INPUT_TABLES:
        pq.write_table(pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet")),
                       os.path.join(scratch_dir, f"{name}.parquet"))
    path = os.path.join(scratch_dir, f"{schemas.NEWER_EXTRACT}.parquet")
    for rows in (100, newer.num_rows):
        pq.write_table(newer.slice(0, rows), path)
        counted = jobs.streaming_monthly_counts(spark, scratch_dir).agg(F.sum("report_count"))
        assert counted.first()[0] == rows
