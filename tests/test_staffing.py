"""Forecasts and level shifts of monthly report counts on made-up months."""

import datetime
import itertools
import math
import random

import pytest

from blotter.plans import staffing


def reports(spark, rows):
    """``rows``: (area, first day of a month, day, count)."""
    made = [(area, f"{month.month}/{day}/{month.year} 12:00:00 AM")
            for area, month, day, n in rows for _ in range(n)]
    return spark.createDataFrame(made, "area int, date_reported string")


def month(i):
    return datetime.date(2018 + i // 12, i % 12 + 1, 1)


@pytest.mark.parametrize("months, last_day, whole", [(1, 9, 0), (6, 30, 1), (30, 28, 0), (14, 3, 0)])
def test_short_histories_give_24_forecasts(spark, months, last_day, whole):
    rows = [(area, month(i), 1, 4 + i % 3) for i in range(months) for area in (1, 2) if area == 1 or i == months - 1]
    rows.append((1, month(months - 1), last_day, 1))
    got = staffing.area_report_forecast(reports(spark, rows)).collect()
    end = months - 2 + whole               # the last month counts if it has ended
    for area in (1, 2):
        mine = [r for r in got if r.area == area]
        assert [r.month for r in mine] == [
            (datetime.date(2018 + (end - 11 + i) // 12, (end - 11 + i) % 12 + 1, 1)) for i in range(24)]
        assert [r.actual_count is None for r in mine] == [False] * 12 + [True] * 12
        assert all(r.forecast_count >= 0 for r in mine)
    assert staffing.area_report_forecast(reports(spark, rows).limit(0)).count() == 0


def best_periods(counts, least=12):
    """Ends of the best periods by trying all cuts."""
    n = len(counts)
    noise = sum((b - a) ** 2 for a, b in zip(counts, counts[1:])) / (n - 1) / 2 if n > 1 else 0

    def cost(cuts):
        total = 0.0
        for a, b in zip((0, *cuts), (*cuts, n)):
            mean = sum(counts[a:b]) / (b - a)
            total += sum((x - mean) ** 2 for x in counts[a:b])
        return total + 3 * noise * (len(cuts) + 1) * math.log(n)

    ways = [cuts for k in range(n // least) for cuts in itertools.combinations(range(least, n), k)
            if all(b - a >= least for a, b in zip((0, *cuts), (*cuts, n)))] or [()]
    return min(ways, key=lambda cuts: (round(cost(cuts), 6), len(cuts), cuts))


def test_level_shifts_equal_the_best_of_all_cuts(spark):
    rng = random.Random(8)
    series = {
        1: [5 + rng.randrange(3) for _ in range(20)] + [12 + rng.randrange(4) for _ in range(31)],
        2: [rng.randrange(9) for _ in range(51)],
        3: [4] * 51,
        4: [0] * 30 + [7] * 21,
        5: [3 + 4 * (i // 17) + rng.randrange(2) for i in range(51)],
    }
    rows = [(area, month(i), 1, n) for area, counts in series.items() for i, n in enumerate(counts)]
    rows.append((6, month(51), 2, 3))      # only in the month that has not ended
    got = {}
    for r in staffing.area_level_shifts(reports(spark, rows)).collect():
        got.setdefault(r.area, []).append(r)
    assert sorted(got) == [1, 2, 3, 4, 5]
    for area, counts in series.items():
        cuts = best_periods(counts)
        edges = list(zip((0, *cuts), (*cuts, 51)))
        means = [sum(counts[a:b]) / (b - a) for a, b in edges]
        assert [(r.start_month, r.end_month) for r in got[area]] == [(month(a), month(b - 1)) for a, b in edges]
        assert [r.avg_count for r in got[area]] == pytest.approx(means)
        changes = [None, *[100 * (b - a) / a if a else None for a, b in zip(means, means[1:])]]
        assert [r.change_pct for r in got[area]] == [c if c is None else pytest.approx(c) for c in changes]
    assert staffing.area_level_shifts(reports(spark, rows[:1])).count() == 0
    assert staffing.area_level_shifts(reports(spark, []).limit(0)).count() == 0
