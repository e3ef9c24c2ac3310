"""New station sites against trying every point, and near-repeat alerts
against all pairs of burglaries, whatever the order of arrival."""

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter import jobs, schemas, streaming
from blotter.plans import sites
from tests.conftest import data_dir
from tests.test_places import km
from tests.test_streaming import deliver


def plain_sites(points, stations, count):
    """Greedy choice by the distances of all points to all points."""
    at, n = points[["lat", "lon"]].to_numpy(), points.n.to_numpy()
    way = km(at, at)
    now = km(at, stations).min(axis=1)
    out = []
    for rank in range(1, count + 1):
        means = (n[:, None] * np.minimum(now[:, None], way)).sum(axis=0) / n.sum()
        best = np.flatnonzero(means <= means.min() + 1e-12)[0]       # points lie in order of lat, lon
        if means[best] >= (n * now).sum() / n.sum() - 1e-12:
            break
        nearer = n[way[:, best] < now - 1e-6].sum()
        now = np.minimum(now, way[:, best])
        out.append((rank, *at[best], means[best], nearer))
    return out


def same_sites(got, want):
    assert [(r[0], r[1], r[2], r[4]) for r in got] == [(w[0], w[1], w[2], w[4]) for w in want]
    assert [r[3] for r in got] == pytest.approx([w[3] for w in want], rel=1e-9)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_sites_equal_trying_every_point(spark, name):
    folder = data_dir(name)
    both = pd.concat([pd.read_parquet(f"{folder}/{t}.parquet", columns=["lat", "lon"]) for t in
                      (schemas.OLDER_EXTRACT, schemas.NEWER_EXTRACT)]).dropna()
    both = both[(both.lat != 0) & (both.lon != 0)]
    points = both.groupby(["lat", "lon"]).size().reset_index(name="n")
    stations = pd.read_parquet(f"{folder}/stations.parquet")[["station_lat", "station_lon"]].to_numpy()
    same_sites(jobs.new_station_sites(spark, folder).collect(), plain_sites(points, stations, 5))


def test_sites_end_when_no_point_is_nearer(spark):
    stations = spark.createDataFrame([(1, 10.0, 10.0)], "precinct int, station_lat double, station_lon double")
    # made up: two far points that serve each other equally well, and points far outside
    rows = [(10.0, 10.0), (10.0, 10.5), (10.0, 10.6), (-60.0, 170.0), (0.0, 5.0), (None, 1.0)]
    reports = spark.createDataFrame(rows, "lat double, lon double")
    points = pd.DataFrame(sorted(rows[:4]), columns=["lat", "lon"]).assign(n=1)
    got = sites.new_station_sites(reports, stations, 9).orderBy("site_rank").collect()
    same_sites(got, plain_sites(points, np.array([[10.0, 10.0]]), 9))
    assert len(got) == 3
    alone = sites.new_station_sites(reports, stations.limit(0), 1).collect()
    assert (alone[0].site_lat, alone[0].site_lon, alone[0].report_count) == (10.0, 10.5, 4)
    assert sites.new_station_sites(reports.limit(0), stations).count() == 0


def plain_alerts(reports):
    """Burglaries with earlier ones nearby, from all pairs."""
    day = pd.to_datetime(reports.date_occurred, format="%m/%d/%Y %I:%M:%S %p", errors="coerce")
    rows = reports.assign(day=day)[reports.offense_code == 310].dropna(subset=["day", "lat", "lon"])
    rows = rows[(rows.lat != 0) & (rows.lon != 0)][["incident_id", "day", "lat", "lon"]].drop_duplicates()
    at, ids = rows[["lat", "lon"]].to_numpy(), rows.incident_id.to_numpy()
    days = rows.day.to_numpy().astype("datetime64[D]").astype(int)
    gap = days[:, None] - days[None]
    hit = (km(at, at) <= 0.4) & (gap >= 1) & (gap <= 14) & (ids[:, None] != ids[None])
    return {(int(ids[i]), int(days[i]), *at[i]): (int(hit[i].sum()), int(days[hit[i]].max()))
            for i in np.flatnonzero(hit.any(axis=1))}


def alerts(spark, path):
    rows = streaming.current_alerts(spark, path).select(
        "incident_id", F.unix_date("date_occurred"), "lat", "lon", "earlier_count", F.unix_date("last_date"))
    found = [tuple(r) for r in rows.collect()]
    assert len({r[:4] for r in found}) == len(found)
    return {r[:4]: r[4:] for r in found}


@pytest.mark.parametrize("backwards", [False, True])
def test_alerts_do_not_depend_on_the_order_of_arrival(spark, scratch_dir, backwards):
    table = pq.read_table(os.path.join(data_dir("sf0.01"), f"{schemas.NEWER_EXTRACT}.parquet"))
    # one incident's number on many burglaries, made up for the test
    frame = table.to_pandas()
    frame.loc[(frame.offense_code == 310) & (frame.index % 5 == 0), "incident_id"] = 77
    table = table.set_column(0, table.schema[0], [frame.incident_id.to_numpy()])
    assert table.schema[0].name == "incident_id"
    want = plain_alerts(frame)
    feed, out, ckpt = (os.path.join(scratch_dir, p) for p in ("feed", "out", "ckpt"))
    assert alerts(spark, out) == {}
    if backwards:
        table = table.take(np.arange(table.num_rows)[::-1].copy())
    for upto in (1, 2, 3):                         # a restart before each delivery
        deliver(feed, table, 3, upto)
        streaming.near_repeat_alerts(streaming.report_stream(spark, feed), out, ckpt)
    assert len(want) > 10 and alerts(spark, out) == want
