"""Hotspots, near repeats and ZIP repair against brute force over all pairs."""

import datetime
import re

import numpy as np
import pandas as pd
import pytest

from blotter import jobs, schemas
from tests.conftest import data_dir


def km(a, b):
    """Distances of every row of ``a`` to every row of ``b`` (degrees)."""
    p, q = np.radians(a)[:, None], np.radians(b)[None]
    h = (np.sin((q[..., 0] - p[..., 0]) / 2) ** 2
         + np.cos(p[..., 0]) * np.cos(q[..., 0]) * np.sin((q[..., 1] - p[..., 1]) / 2) ** 2)
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(h, 1)))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def located(folder):
    both = pd.concat([pd.read_parquet(f"{folder}/{name}.parquet") for name in
                      (schemas.OLDER_EXTRACT, schemas.NEWER_EXTRACT)], ignore_index=True)
    return both[both.lat.notna() & both.lon.notna() & (both.lat != 0) & (both.lon != 0)]


def test_hotspots(spark, folder, located):
    points = located.groupby(["lat", "lon"]).size().reset_index(name="n")
    near = km(points[["lat", "lon"]].to_numpy(), points[["lat", "lon"]].to_numpy()) <= 0.5
    np.fill_diagonal(near, True)
    n = points.n.to_numpy()
    dense = np.flatnonzero((near @ n) * 1000 >= n.sum())
    left, want = set(dense.tolist()), []
    while left:
        group, edge = set(), [left.pop()]
        while edge:
            i = edge.pop()
            group.add(i)
            more = [j for j in np.flatnonzero(near[i]).tolist() if j in left]
            left -= set(more)
            edge += more
        peak = min(group, key=lambda i: (-n[i], points.lat[i], points.lon[i]))
        want.append((points.lat[peak], points.lon[peak], len(group), sum(n[i] for i in group)))
    assert sorted(map(tuple, jobs.crime_hotspots(spark, folder).collect())) == sorted(want)


def test_near_repeats(spark, folder, located):
    def day(text):
        try:
            return datetime.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p").toordinal()
        except (TypeError, ValueError):
            return None

    e = located[located.offense_code == 310]
    e = e.assign(day=e.date_occurred.map(day)).dropna(subset=["day"]).drop_duplicates(
        ["incident_id", "day", "lat", "lon"])
    xy, days = e[["lat", "lon"]].to_numpy(), e.day.to_numpy()
    i, j = np.triu_indices(len(e), 1)
    same = (xy[i] == xy[j]).all(axis=1)
    space = np.where(same, 0, np.ceil(km(xy, xy)[i, j] * 5))
    week = np.abs(days[i] - days[j]) // 7
    for r in jobs.near_repeat_burglaries(spark, folder).collect():
        here, now = space == r["distance_band"], week == r["week_band"]
        assert r["pair_count"] == (here & now).sum()
        assert r["expected_pairs"] == pytest.approx(here.sum() * now.sum() / len(i))
        assert (r["ratio"] is None) == (here.sum() * now.sum() == 0)


def test_zip_repair(spark, folder, located):
    geo = pd.read_parquet(f"{folder}/geocodes.parquet")
    text = geo.zip_code.fillna("")
    plain = set(map(tuple, geo[text.map(lambda z: bool(re.fullmatch("[0-9]{5}", z)))][["lat", "lon"]].to_numpy()))
    known = geo[text.map(lambda z: bool(re.fullmatch("[0-9]{5}(-[0-9]{4})?", z)))]
    blocks = located.groupby(["lat", "lon"]).size()
    blocks = blocks[[p not in plain for p in blocks.index]]
    away = km(np.array(blocks.index.tolist()), known[["lat", "lon"]].to_numpy())
    got = {(r["lat"], r["lon"]): r for r in jobs.zip_repair(spark, folder).collect()}
    assert len(got) == len(blocks)
    for (place, n), d in zip(blocks.items(), away):
        r = got[place]
        assert (r["report_count"], r["zip_code"]) == (n, min(z[:5] for z in known.zip_code[d < d.min() + 1e-6]))
        assert r["distance_km"] == pytest.approx(d.min(), abs=1e-9)
