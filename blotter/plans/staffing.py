"""Figures for running a police department: period comparisons and forecasts."""

from __future__ import annotations

import datetime
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import parse_report_date


def area_period_report(reports: DataFrame) -> DataFrame:
    """Distinct incidents of the last 28 days and of the year to date beside
    the periods before, per area and offense, with totals (null) of both.

    Periods count back from the latest readable report date, so only two
    years of rows are grouped."""
    dated = reports.select("area", "offense_code", "incident_id",
                           parse_report_date("date_reported").alias("day"))
    last = dated.agg(F.max("day")).first()[0] or datetime.date(1970, 1, 1)
    day, end = F.col("day"), F.lit(last)
    back, year = F.date_diff(end, day), F.year(day)
    within_year = F.month(day) * 100 + F.day(day) <= last.month * 100 + last.day
    periods = {
        "last_28_days": back < 28,
        "prior_28_days": (back >= 28) & (back < 56),
        "year_to_date": year == last.year,
        "last_year_to_date": (year == last.year - 1) & within_year,
    }
    # an incident counts once however many rows it has: first one row per incident and group
    group, incident = ["area", "offense_code"], "incident_id"
    seen = dated.where((year >= last.year - 1) & F.col(incident).isNotNull()).groupingSets(
        [[*group, incident], ["area", incident], ["offense_code", incident], [incident]],
        *group, incident).agg(*[F.bool_or(hit).alias(name) for name, hit in periods.items()])
    counts = seen.groupBy(*group).agg(*[F.count_if(name).alias(name) for name in periods])
    now, before = F.col("year_to_date"), F.col("last_year_to_date")
    return (counts.where(F.greatest(*periods) > 0)
            .withColumn("ytd_change_pct", F.when(before > 0, 100.0 * (now - before) / before))
            .orderBy("area", "offense_code"))


def monthly_area_counts(reports: DataFrame, at_least: int = 12) -> DataFrame:
    """Reports per area and month of report, months without any included, up
    to the last complete month; ``at_least`` so many months however short the
    reports' span is."""
    dated = reports.select("area", parse_report_date("date_reported").alias("day")).dropna()
    counts = dated.groupBy("area", F.trunc("day", "MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.max("day").alias("last"))
    first, last = counts.agg(F.min("month"), F.max("last")).first()
    if last is None:
        return counts.select("area", "month", "n")
    # the month of the day after the latest report has not ended yet
    end = F.add_months(F.trunc(F.date_add(F.lit(last), 1), "MM"), -1)
    start = F.least(F.lit(first), F.add_months(end, 1 - at_least)) if at_least else F.lit(first)
    months = F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month")))
    grid = counts.select("area").distinct().select("area", F.explode(months).alias("month"))
    return grid.join(counts, ["area", "month"], "left").select(
        "area", "month", F.coalesce("n", F.lit(0)).alias("n"))


def area_report_forecast(reports: DataFrame, level_months: int = 24,
                         season_months: int = 120) -> DataFrame:
    """Forecast reports per area for the 12 months after the last complete
    one, and for the 12 months up to it as if they were unknown.

    A forecast is the area's mean month over the last ``level_months`` times
    the calendar month's weight in the whole city over ``season_months``.
    Months before the first report are no history; without any, the forecast
    is 0."""
    counts = monthly_area_counts(reports)
    first, last = counts.agg(F.min(F.when(F.col("n") > 0, F.col("month"))), F.max("month")).first()
    end = F.lit(last).cast("date")
    both = F.explode(F.array(F.add_months(end, -12), end))
    # each month is history for the forecasts made after it
    history = counts.where(F.col("month") >= F.lit(first).cast("date")).withColumn("made", both).where(
        "month <= made").withColumn("ago", F.months_between("made", "month"))
    level = history.where(F.col("ago") < level_months).groupBy("area", "made").agg(
        F.avg("n").alias("level"))
    city = history.where(F.col("ago") < season_months).groupBy(
        "made", F.month("month").alias("calendar")).agg(F.avg("n").alias("usual"))
    weights = city.join(city.groupBy("made").agg(F.avg("usual").alias("mean")), "made").select(
        "made", "calendar", F.try_divide("usual", "mean").alias("weight"))
    ahead = (counts.select("area").distinct().withColumn("made", both)
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(12))))
             .withColumn("month", F.add_months("made", F.col("step"))).withColumn("calendar", F.month("month")))
    return (ahead.join(level, ["area", "made"], "left").join(weights, ["made", "calendar"], "left")
            .join(counts, ["area", "month"], "left")
            .select("area", "month", F.col("n").alias("actual_count"),
                    (F.coalesce("level", F.lit(0.0)) * F.coalesce("weight", F.lit(1.0))).alias("forecast_count"))
            .orderBy("area", "month"))


def _periods(counts: list[int], shortest: int) -> list[tuple[int, int, float]]:
    """First and last index and mean of the periods that explain a series best,
    found by solving it for every shorter series first."""
    n = len(counts)
    sums, squares = [0], [0]
    for c in counts:
        sums.append(sums[-1] + c)
        squares.append(squares[-1] + c * c)

    # squared differences from the mean of months a to b - 1; whole numbers up to the division
    spread = {(a, b): ((squares[b] - squares[a]) * (b - a) - (sums[b] - sums[a]) ** 2) / (b - a)
              for a in range(n) for b in range(a + min(shortest, n), n + 1)}
    # best[k][b]: least spread of the first b months in k periods and their starts;
    # rounding lets equal costs tie
    best = [{0: (0.0, ())}]
    for _ in range(max(1, n // shortest)):
        level = {}
        for b in range(min(shortest, n), n + 1):
            ways = [(round(cost + spread[a, b], 6), (*starts, a))
                    for a, (cost, starts) in best[-1].items() if (a, b) in spread]
            if ways:
                level[b] = min(ways)
        best.append(level)
    noise = sum((b - a) ** 2 for a, b in zip(counts, counts[1:])) / max(1, n - 1) / 2
    price = 3 * noise * math.log(n)
    costs = [(level[n][0] + price * k, k) for k, level in enumerate(best) if k and n in level]
    least = min(cost for cost, _ in costs)
    periods = next(k for cost, k in costs if cost <= least + 1e-9 * max(1.0, least))
    starts = best[periods][n][1]
    return [(a, b - 1, (sums[b] - sums[a]) / (b - a)) for a, b in zip(starts, (*starts[1:], n))]


def area_level_shifts(reports: DataFrame, shortest: int = 12) -> DataFrame:
    """Periods in which each area's monthly reports kept a level, their mean
    and its change in percent.  A further period must explain more of the
    series than its month-to-month noise does."""
    counts = monthly_area_counts(reports, at_least=0)

    def cut(area: pd.DataFrame) -> pd.DataFrame:
        area = area.sort_values("month")
        rows, before = [], None
        for a, b, mean in _periods([int(n) for n in area["n"]], shortest) if area["n"].any() else []:
            change = 100 * (mean - before) / before if before else None
            rows.append((area["area"].iloc[0], area["month"].iloc[a], area["month"].iloc[b], mean, change))
            before = mean
        return pd.DataFrame(rows, columns=["area", "start_month", "end_month", "avg_count", "change_pct"])

    # one row for each month: a series is small however many reports it counts
    return counts.groupBy("area").applyInPandas(
        cut, "area int, start_month date, end_month date, avg_count double, change_pct double").orderBy(
        "area", "start_month")
