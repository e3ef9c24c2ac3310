"""Row-level Python forms of two analyses: the street day-part counts on
the RDD interface, and Python UDF versions of the day-part and distance
expressions.  They exist to show the native forms agree with them; the
native forms stay in the JVM and are what the analyses use.

The helpers are defined inside the functions so they are shipped to the
workers by value and need no import of this package there.
"""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.geo import EARTH_RADIUS_KM
from blotter.functions.time_of_day import DAY_PARTS, NIGHT

DAY_PART_SCHEMA = T.StructType([T.StructField("day_part", T.StringType(), True),
                                T.StructField("incident_count", T.LongType(), False)])


def _day_part_of_time(parts=DAY_PARTS, night=NIGHT):
    def day_part_of(hhmm):
        if hhmm is None:
            return None
        hour = int(hhmm / 100)
        for label, lo, hi in parts:
            if lo <= hour < hi:
                return label
        return night
    return day_part_of


def street_day_parts_rdd(enriched: DataFrame, premise: str = "STREET") -> DataFrame:
    """Street rows per day part on the RDD interface: (day part, 1) pairs
    summed per key (combined on each partition before the shuffle), sorted
    by count, largest first.  The premise filter runs in the JVM, where it
    reaches the Parquet scan, so only street rows' times cross to Python."""
    day_part_of = _day_part_of_time()
    pairs = (enriched.where(F.col("premise_desc") == premise).select("time_occurred").rdd
             .map(lambda r: (day_part_of(r[0]), 1)))
    counts = pairs.reduceByKey(operator.add).sortBy(lambda kv: kv[1], ascending=False)
    return enriched.sparkSession.createDataFrame(counts, DAY_PART_SCHEMA)


def day_part_udf():
    """The day part of an HHMM time as an Arrow-batched Python UDF."""
    f = _day_part_of_time()
    return F.udf(f, T.StringType(), useArrow=True)


def haversine_udf(radius_km: float = EARTH_RADIUS_KM):
    """Haversine distance in km as a vectorized pandas UDF."""
    @F.pandas_udf(T.DoubleType())
    def haversine(lat1, lon1, lat2, lon2):
        import numpy as np
        p1, p2 = np.radians(lat1), np.radians(lat2)
        dl = np.radians(lon2) - np.radians(lon1)
        a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2
        return 2 * radius_km * np.arcsin(np.sqrt(np.minimum(a, 1.0)))
    return haversine
