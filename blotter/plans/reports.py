"""Analyses over the report rows as delivered (no lookups)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators import top_n_overall, top_n_per_group
from blotter.operators.profile import approx_distinct

OFFENSE_SLOTS = ("offense_code_1", "offense_code_2", "offense_code_3", "offense_code_4")


def top_offenses_per_area(reports: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most frequent main offense codes per area, ties included."""
    counts = reports.groupBy("area", "offense_code").agg(F.count(F.lit(1)).alias("report_count"))
    return (top_n_per_group(counts, ["area"], "report_count", n, "offense_rank")
            .select("area", "offense_code", "report_count", "offense_rank")
            .orderBy("area", "offense_rank", "offense_code"))


def status_counts_by_area(reports: DataFrame) -> DataFrame:
    """Reports per (area, status as delivered) and the share of the area."""
    counts = reports.groupBy("area", "status").agg(F.count(F.lit(1)).alias("report_count"))
    # one row per (area, status) group: a handful per area
    per_area = Window.partitionBy("area")
    return (counts.withColumn("area_share",
                              F.col("report_count") / F.sum("report_count").over(per_area))
            .orderBy("area", F.col("status").asc_nulls_first()))


def offense_codes_all_slots(reports: DataFrame) -> DataFrame:
    """Entries per (offense_code, slot) over the four offense slots; a code
    in two slots of one report counts once in each."""
    entries = reports.select(F.inline(F.array(*[
        F.struct(F.col(c).alias("offense_code"), F.lit(i + 1).alias("slot"))
        for i, c in enumerate(OFFENSE_SLOTS)])))
    return (entries.where(F.col("offense_code").isNotNull())
            .groupBy("offense_code", "slot").agg(F.count(F.lit(1)).alias("entry_count"))
            .orderBy("offense_code", "slot"))


def victim_age_by_descent(reports: DataFrame) -> DataFrame:
    """Per descent code as written: reports, reports with a known age (above
    0) and the mean known age."""
    known = F.when(F.col("victim_age") > 0, F.col("victim_age"))
    return (reports.groupBy("victim_descent")
            .agg(F.count(F.lit(1)).alias("report_count"),
                 F.count(known).alias("known_age_count"),
                 F.avg(known).alias("avg_age"))
            .orderBy(F.col("victim_descent").asc_nulls_first()))


def top_locations(reports: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` block addresses with the most reports, ties included, with
    the number of distinct areas among them.  Ranked without a global
    window (see ``top_n_overall``)."""
    counts = (reports.groupBy("location")
              .agg(F.count(F.lit(1)).alias("report_count"),
                   F.count_distinct("area").alias("areas")))
    return (top_n_overall(counts, "report_count", n, "location_rank")
            .select("location", "report_count", "areas", "location_rank")
            .orderBy("location_rank", "location"))


def approx_distinct_locations_per_area(reports: DataFrame, lg_k: int = 17) -> DataFrame:
    """Per area: exact reports and HyperLogLog estimates of distinct block
    addresses and distinct (lat, lon) pairs, in one pass; the sketches merge
    across tasks, so a hot block costs nothing extra."""
    return (reports.groupBy("area")
            .agg(F.count(F.lit(1)).alias("report_count"),
                 approx_distinct("location", lg_k=lg_k).alias("approx_locations"),
                 approx_distinct("lat", "lon", lg_k=lg_k).alias("approx_points"))
            .orderBy("area"))
