"""Pairs of points within a distance, by a grid instead of a cross join."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import EARTH_RADIUS_KM, haversine_km

KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180


def other_distance_km() -> Column:
    """From (``lat``, ``lon``) to (``other_lat``, ``other_lon``); a point is at
    distance 0 of itself whatever the rounding."""
    same = (F.col("lat") == F.col("other_lat")) & (F.col("lon") == F.col("other_lon"))
    return F.when(same, 0.0).otherwise(haversine_km("lat", "lon", "other_lat", "other_lon"))


def pairs_within(points: DataFrame, others: DataFrame, km: float, max_latitude: float = 80.0) -> DataFrame:
    """Every point with every other point at most ``km`` away and their
    ``distance_km``.

    ``points`` has ``lat`` and ``lon``, ``others`` has ``other_lat`` and
    ``other_lon``; all columns are kept.  Grid cells are ``km`` wide or wider
    up to ``max_latitude``, so a point meets its own and the adjacent cells
    only.  The grid does not wrap around at longitude 180."""
    high = km / KM_PER_DEGREE * 1.0001
    wide = high / math.cos(math.radians(min(max_latitude + high, 89.9)))
    near = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    mine = (points.withColumn("_r", near).withColumn("_c", near)
            .withColumn("_r", F.floor(F.col("lat") / high) + F.col("_r"))
            .withColumn("_c", F.floor(F.col("lon") / wide) + F.col("_c")))
    theirs = (others.withColumn("_r", F.floor(F.col("other_lat") / high))
              .withColumn("_c", F.floor(F.col("other_lon") / wide)))
    return (mine.join(theirs, ["_r", "_c"]).drop("_r", "_c")
            .withColumn("distance_km", other_distance_km())
            .where(F.col("distance_km") <= km))
