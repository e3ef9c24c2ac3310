"""Burglaries that follow others nearby soon after."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import is_located, parse_report_date
from blotter.operators.nearby import other_distance_km, pairs_within

BURGLARY = 310
EVENT = ["incident_id", "date_occurred", "lat", "lon"]
EVENT_SCHEMA = "incident_id long, date_occurred date, lat double, lon double"


def dated_events(reports: DataFrame, offense_code: int = BURGLARY) -> DataFrame:
    """The distinct located and dated events of an offense (``EVENT``), however
    often and under whatever status each was delivered."""
    return (reports.where((F.col("offense_code") == offense_code) & is_located("lat", "lon"))
            .select("incident_id", parse_report_date("date_occurred").alias("date_occurred"), "lat", "lon")
            .dropna().distinct())


def followers(events: DataFrame, known: DataFrame, km: float, days: int) -> DataFrame:
    """Those of the ``events`` that follow ``known`` ones of other incidents, 1 to
    ``days`` days before and at most ``km`` away, with their number
    ``earlier_count`` and the latest date ``last_date``.

    Known events are counted per point and day, and points are paired before
    days, so a point with many events costs its days, not its pairs of events."""
    def period(date: str) -> Column:
        return F.floor(F.unix_date(date) / days)

    def spread(df: DataFrame) -> DataFrame:
        """Rows under their own period and the one before."""
        now = period("date_occurred")
        return df.withColumn("_p", F.explode(F.array(now, now - 1)))

    def other(df: DataFrame, *more: str) -> DataFrame:
        return df.select(F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"),
                         F.col("date_occurred").alias("other_date"), period("date_occurred").alias("_p"), *more)

    before = F.date_diff("date_occurred", "other_date").between(1, days)
    daily = known.groupBy("lat", "lon", "date_occurred").agg(F.count(F.lit(1)).alias("n"))
    spots = events.select("lat", "lon", "date_occurred").distinct()
    near = pairs_within(spots.select("lat", "lon").distinct(),
                        known.select(F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon")).distinct(),
                        km).drop("distance_km")
    # at most one entry for each of the days before
    around = (spread(spots.join(near, ["lat", "lon"])).join(other(daily, "n"), ["other_lat", "other_lon", "_p"])
              .where(before).groupBy("lat", "lon", "date_occurred", "other_date").agg(F.sum("n").alias("n"))
              .groupBy("lat", "lon", "date_occurred")
              .agg(F.collect_list(F.struct("other_date", "n")).alias("around")))
    # an incident with several dates or places doesn't follow itself
    own = (spread(events).join(other(known, "incident_id"), ["incident_id", "_p"])
           .where(before & (other_distance_km() <= km))
           .groupBy(*EVENT).agg(F.collect_list("other_date").alias("own")))

    def of_others(day: Column) -> Column:
        mine = F.filter(F.coalesce("own", F.array().cast("array<date>")), lambda d: d == day["other_date"])
        return F.struct(day["other_date"].alias("date"), (day["n"] - F.size(mine)).alias("n"))

    left = F.filter(F.transform("around", of_others), lambda day: day["n"] > 0)
    return (events.join(around, ["lat", "lon", "date_occurred"]).join(own, EVENT, "left")
            .withColumn("left", left).where(F.size("left") > 0)
            .select(*EVENT, F.aggregate("left", F.lit(0).cast("long"), lambda n, day: n + day["n"])
                    .alias("earlier_count"),
                    F.array_max(F.transform("left", lambda day: day["date"])).alias("last_date")))


def changed_alerts(new: DataFrame, known: DataFrame, km: float, days: int) -> DataFrame:
    """The ``followers`` among all ``known`` events whose numbers the ``new`` ones,
    a part of them, can have changed: the new ones and those that follow them."""
    span = new.agg(F.min("date_occurred").alias("lo"), F.max("date_occurred").alias("hi")).first()
    around = known.where(F.col("date_occurred").between(F.date_sub(F.lit(span["lo"]).cast("date"), days),
                                                        F.date_add(F.lit(span["hi"]).cast("date"), days)))
    touched = followers(around, new, km, days).select(*EVENT).union(new.select(*EVENT)).distinct()
    return followers(touched, around, km, days)
