"""Time-of-day patterns, mostly for incidents on the street."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import day_part, hour_of

STREET = "STREET"


def with_day_part(df: DataFrame, time_col: str = "time_occurred") -> DataFrame:
    return df.withColumns({"hour": hour_of(time_col), "day_part": day_part(hour_of(time_col))})


def street_rows(df: DataFrame, premise: str = STREET) -> DataFrame:
    """Rows whose premise_desc equals ``premise`` exactly (case and spaces
    matter; null never matches)."""
    return df.where(F.col("premise_desc") == premise)


def non_street_rows(df: DataFrame, premise: str = STREET) -> DataFrame:
    """Rows with a known premise other than ``premise``; null is neither."""
    return df.where(F.col("premise_desc") != premise)


def _count(df: DataFrame, *keys, name: str = "incident_count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def street_day_parts(enriched: DataFrame, premise: str = STREET) -> DataFrame:
    """Street rows per day part, largest first."""
    rows = with_day_part(street_rows(enriched.select("premise_desc", "time_occurred"), premise))
    return _count(rows, "day_part").orderBy(F.desc("incident_count"), "day_part")


def day_parts_by_premise(enriched: DataFrame) -> DataFrame:
    """Rows per (premise_desc, day_part) for every premise, nulls as groups."""
    rows = with_day_part(enriched.select("premise_desc", "time_occurred"))
    return _count(rows, "premise_desc", "day_part").orderBy("premise_desc", "day_part")


def street_day_parts_by_year(enriched: DataFrame, premise: str = STREET) -> DataFrame:
    """Street rows per (year of occurrence, day part); null year and null
    day part are groups of their own.  Summed over years: street_day_parts."""
    rows = with_day_part(street_rows(enriched, premise)) \
        .withColumn("year", F.year("date_occurred"))
    return _count(rows, "year", "day_part").orderBy(F.col("year").asc_nulls_first(), "day_part")


def street_day_parts_by_area(enriched: DataFrame, premise: str = STREET) -> DataFrame:
    """Street rows per (area, day part).  Summed over areas: street_day_parts."""
    rows = with_day_part(street_rows(enriched, premise))
    return _count(rows, "area", "day_part").orderBy("area", "day_part")


def street_hourly_counts(enriched: DataFrame, premise: str = STREET) -> DataFrame:
    """Street rows per hour (time_occurred div 100, out-of-range kept)."""
    rows = street_rows(enriched, premise).select(hour_of("time_occurred").alias("hour"))
    return _count(rows, "hour").orderBy(F.col("hour").asc_nulls_first())


def street_filter_funnel(enriched: DataFrame, premise: str = STREET) -> DataFrame:
    """Row counts through the street day-part analysis, as (stage,
    row_count): all, non_street, street, bucketed, grouped.  One pass."""
    is_street = F.col("premise_desc") == premise
    part = day_part(hour_of("time_occurred"))
    agg = enriched.agg(
        F.count(F.lit(1)).alias("all"),
        F.count_if(F.col("premise_desc") != premise).alias("non_street"),
        F.count_if(is_street).alias("street"),
        # every street row gets an hour and a day part, so none is lost here
        F.count_if(is_street).alias("bucketed"),
        # struct() keeps a null day part as a value of its own
        F.count_distinct(F.when(is_street, F.struct(part.alias("p")))).alias("grouped"),
    )
    stages = ["all", "non_street", "street", "bucketed", "grouped"]
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("row_count"))
        for s in stages])))
