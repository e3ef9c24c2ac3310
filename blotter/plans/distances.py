"""Distance from reports to police stations.

The responsible station of a report is the one whose precinct equals the
report's area.  The stations table has one row per area (21 in total); it
is broadcast only after a row-count check.  The nearest-station search sends it
to a vectorized kernel that compares whole batches of reports, without a join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import EARTH_RADIUS_KM, haversine_km, is_firearm, is_located
from blotter.operators import bounded_broadcast
from blotter.plans.enrich import year_column

MAX_STATIONS = 10_000


def firearm_rows(df: DataFrame) -> DataFrame:
    """Dated, located firearm reports."""
    return df.where(F.col("date_occurred").isNotNull() & is_located("lat", "lon")
                    & is_firearm("weapon_code"))


def with_own_station(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Inner join to the station of the report's area; rows without one drop."""
    st = stations.select("precinct", "division", "station_lat", "station_lon")
    st = bounded_broadcast(st, MAX_STATIONS)
    return (reports.join(st, reports["area"] == st["precinct"], "inner")
            .withColumn("distance_km",
                        haversine_km("lat", "lon", "station_lat", "station_lon")))


def firearm_station_distances(enriched: DataFrame, stations: DataFrame) -> DataFrame:
    """Each dated, located firearm row with the great-circle distance to its
    own area's station."""
    rows = firearm_rows(enriched).withColumn("year", year_column(enriched))
    return with_own_station(rows, stations).select(
        "incident_id", "date_occurred", "year", "weapon_code", "division", "lat", "lon",
        "station_lat", "station_lon", "distance_km")


def distance_summary(distances: DataFrame, *keys) -> DataFrame:
    """Per key: reports with an id and mean distance (3 decimals, half up)."""
    return distances.groupBy(*keys).agg(
        F.round(F.avg("distance_km"), 3).alias("avg_distance_km"),
        F.count("incident_id").alias("incident_count"))


def firearm_distance_by_year(distances: DataFrame) -> DataFrame:
    """Per year: rows and mean distance, ordered by year."""
    return distance_summary(distances, "year").orderBy("year")


def firearm_distance_by_division(distances: DataFrame) -> DataFrame:
    """Per division: rows and mean distance, most rows first."""
    return distance_summary(distances, "division") \
        .orderBy(F.desc("incident_count"), "division")


def firearm_distance_by_year_division(distances: DataFrame) -> DataFrame:
    """Per (year, division): rows and mean distance; summed over divisions
    the counts equal ``firearm_distance_by_year``."""
    return distance_summary(distances, "year", "division") \
        .select("year", "division", "avg_distance_km", "incident_count") \
        .orderBy("year", "division")


def firearm_distance_histogram(distances: DataFrame) -> DataFrame:
    """Rows per (division, whole-kilometre bin), the bin rounded down."""
    return (distances.groupBy("division", F.floor("distance_km").cast("int").alias("km_bin"))
            .agg(F.count(F.lit(1)).alias("incident_count"))
            .orderBy("division", "km_bin"))


def approx_distance_quantiles(distances: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per division: exact count and approximate median and 90th percentile
    of distance (Greenwald-Khanna sketch, rank error about 1/accuracy)."""
    q = F.percentile_approx("distance_km", [0.5, 0.9], accuracy)
    return (distances.groupBy("division")
            .agg(F.count(F.lit(1)).alias("incident_count"), q.alias("q"))
            .select("division", "incident_count", F.col("q")[0].alias("p50_km"),
                    F.col("q")[1].alias("p90_km"))
            .orderBy("division"))


def station_distance_by_area_offense_part(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean and largest distance from located reports to their own station,
    per (area, offense_part)."""
    rows = with_own_station(reports.where(is_located("lat", "lon")), stations)
    return (rows.groupBy("area", "offense_part")
            .agg(F.count(F.lit(1)).alias("report_count"),
                 F.round(F.avg("distance_km"), 3).alias("avg_distance_km"),
                 F.max("distance_km").alias("max_distance_km"))
            .orderBy("area", F.col("offense_part").asc_nulls_first()))


def nearest_station_udf(stations: pd.DataFrame, chunk: int = 256,
                        radius_km: float = EARTH_RADIUS_KM):
    """A vectorized UDF (lat, lon, area) -> struct(nearest_precinct, nearest_km,
    own_km) over ``precinct``, ``station_lat`` and ``station_lon``.

    A batch of reports meets the stations in chunks and keeps the least
    distance so far, so memory does not grow with the stations.  Stations are
    taken by precinct: an exact tie goes to the smaller one.  The own
    station's distance is read from the same numbers."""
    ordered = stations.sort_values("precinct")
    precincts = ordered["precinct"].to_numpy(dtype="int64")
    s_lat = np.radians(ordered["station_lat"].to_numpy(dtype="float64"))
    s_lon = np.radians(ordered["station_lon"].to_numpy(dtype="float64"))

    @F.pandas_udf("nearest_precinct int, nearest_km double, own_km double")
    def nearest(lat: pd.Series, lon: pd.Series, area: pd.Series) -> pd.DataFrame:
        p1 = np.radians(lat.to_numpy(dtype="float64"))[:, None]
        l1 = np.radians(lon.to_numpy(dtype="float64"))[:, None]
        own_area = area.fillna(-1).to_numpy(dtype="int64")[:, None]
        best, own = np.full(len(lat), np.inf), np.full(len(lat), np.inf)
        which = np.zeros(len(lat), dtype="int64")
        for at in range(0, len(precincts), chunk):
            part = slice(at, at + chunk)
            a = (np.sin((s_lat[part] - p1) / 2) ** 2
                 + np.cos(p1) * np.cos(s_lat[part]) * np.sin((s_lon[part] - l1) / 2) ** 2)
            km = 2.0 * radius_km * np.arcsin(np.sqrt(np.minimum(a, 1.0)))
            least = km.min(axis=1)
            which = np.where(least < best, precincts[part][km.argmin(axis=1)], which)
            best = np.minimum(best, least)
            own = np.minimum(own, np.where(precincts[part] == own_area, km, np.inf).min(axis=1))
        known = pd.Series(which, dtype="Int32").where(np.isfinite(best))
        return pd.DataFrame({"nearest_precinct": known,
                             "nearest_km": np.where(np.isfinite(best), best, np.nan),
                             "own_km": np.where(np.isfinite(own), own, np.nan)})

    return nearest


def nearest_station_distance(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """For each located report: the nearest station (ties to the smaller
    precinct) and its distance, the distance to the own area's station
    (null without one) and whether the own station is the nearest.

    The stations, one row per area, go to every worker; no report is paired
    with stations through a join."""
    known = stations.select("precinct", "station_lat", "station_lon").toPandas()
    found = reports.where(is_located("lat", "lon")).select(
        "incident_id", "area", nearest_station_udf(known)("lat", "lon", "area").alias("n"))
    return found.select(
        "incident_id", "area", "n.nearest_precinct", "n.nearest_km", "n.own_km",
        F.coalesce(F.col("n.nearest_precinct") == F.col("area"), F.lit(False))
        .alias("own_is_nearest"))
