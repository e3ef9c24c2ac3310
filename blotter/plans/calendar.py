"""When reports happen: busiest months, yearly counts, reporting delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import is_firearm, is_located, parse_report_date
from blotter.operators import top_n_per_group


def _monthly_counts(enriched: DataFrame, *keys) -> DataFrame:
    return (enriched
            .groupBy(*keys, F.year("date_occurred").alias("year"),
                     F.month("date_occurred").alias("month"))
            .agg(F.count(F.lit(1)).alias("incident_count")))


def top_months_per_year(enriched: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` busiest months of each year, ties included; a null date is
    its own (null year, null month) group.  Ordered by year (nulls first),
    then rank.  Columns: year, month, incident_count, month_rank."""
    counts = _monthly_counts(enriched)
    ranked = top_n_per_group(counts, ["year"], "incident_count", n, "month_rank")
    return (ranked.select("year", "month", "incident_count", "month_rank")
            .orderBy(F.col("year").asc_nulls_first(), "month_rank", "month"))


TOP_MONTHS_SQL = """
WITH months AS (
  SELECT trunc(date_occurred, 'MM') AS first_day, count(*) AS incident_count
  FROM {view}
  GROUP BY ALL
), busier AS (
  SELECT year(first_day) AS year, month(first_day) AS month, incident_count,
         rank() OVER within_year AS month_rank
  FROM months
  WINDOW within_year AS (PARTITION BY year(first_day) ORDER BY incident_count DESC)
)
SELECT * FROM busier WHERE month_rank <= :n ORDER BY year NULLS FIRST, month_rank, month
"""


def top_months_per_year_sql(spark: SparkSession, enriched: DataFrame, n: int = 3,
                            view: str = "enriched") -> DataFrame:
    """``top_months_per_year`` stated in SQL over a named view of the
    enriched table; ``n`` is a bound parameter.  Same plan, same rows."""
    enriched.createOrReplaceTempView(view)
    return spark.sql(TOP_MONTHS_SQL.format(view=view), args={"n": n})


def top_months_per_area(enriched: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` busiest months of each (area, year), ties included."""
    counts = _monthly_counts(enriched, "area")
    ranked = top_n_per_group(counts, ["area", "year"], "incident_count", n, "month_rank")
    return (ranked.select("area", "year", "month", "incident_count", "month_rank")
            .orderBy("area", F.col("year").asc_nulls_first(), "month_rank", "month"))


def area_year_counts(reports: DataFrame) -> DataFrame:
    """Reports per (area, year of occurrence) and their share of the year's
    reports (the null year is a group of its own)."""
    counts = (reports.groupBy("area", F.year(parse_report_date("date_occurred")).alias("year"))
              .agg(F.count(F.lit(1)).alias("report_count")))
    # Rows here are (area, year) groups: at most areas x years, tiny.
    per_year = Window.partitionBy("year")
    return (counts.withColumn("year_share",
                              F.col("report_count") / F.sum("report_count").over(per_year))
            .select("area", "year", "report_count", "year_share")
            .orderBy("area", F.col("year").asc_nulls_first()))


def firearm_reports_by_month(reports: DataFrame) -> DataFrame:
    """Firearm reports (replica and starter guns included) with a readable
    occurrence date, per (year, month), and how many are located."""
    d = parse_report_date("date_occurred")
    return (reports.where(is_firearm("weapon_code") & d.isNotNull())
            .groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
            .agg(F.count(F.lit(1)).alias("report_count"),
                 F.count_if(is_located("lat", "lon")).alias("located_count"))
            .orderBy("year", "month"))


def reporting_delay_by_year(reports: DataFrame, late_days: int = 365) -> DataFrame:
    """Per year of report: count, mean and longest delay in days between
    occurrence and report, reports later than ``late_days`` and reports dated
    before their occurrence.  Rows with an unreadable date are left out."""
    rep, occ = parse_report_date("date_reported"), parse_report_date("date_occurred")
    delay = F.datediff(rep, occ)
    return (reports.select(rep.alias("rep"), delay.alias("delay"))
            .where(F.col("rep").isNotNull() & F.col("delay").isNotNull())
            .groupBy(F.year("rep").alias("year"))
            .agg(F.count(F.lit(1)).alias("report_count"),
                 F.avg("delay").alias("avg_delay_days"),
                 F.max("delay").alias("max_delay_days"),
                 F.count_if(F.col("delay") > late_days).alias("late_count"),
                 F.count_if(F.col("delay") < 0).alias("negative_count"))
            .orderBy("year"))


def weapon_counts_by_area_year(reports: DataFrame) -> DataFrame:
    """Per (area, year of occurrence): all reports, reports with any weapon,
    firearm reports."""
    return (reports
            .groupBy("area", F.year(parse_report_date("date_occurred")).alias("year"))
            .agg(F.count(F.lit(1)).alias("report_count"),
                 F.count("weapon_code").alias("weapon_count"),
                 F.count_if(is_firearm("weapon_code")).alias("firearm_count"))
            .orderBy("area", F.col("year").asc_nulls_first()))


def reporting_delay_by_offense(reports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per main offense code: reports whose two dates both read, and the
    approximate median and 90th percentile of the delay in days from
    occurrence to report (rank error about 1/accuracy of the group).  The
    sketch merges across tasks, so a code holding a large share of all
    reports never gathers its delays in one task."""
    rep, occ = parse_report_date("date_reported"), parse_report_date("date_occurred")
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    return (reports.select("offense_code", F.datediff(rep, occ).alias("delay"))
            .where(F.col("delay").isNotNull())
            .groupBy("offense_code")
            .agg(F.count(F.lit(1)).alias("report_count"), q.alias("q"))
            .select("offense_code", "report_count", F.col("q")[0].alias("p50_delay_days"),
                    F.col("q")[1].alias("p90_delay_days"))
            .orderBy(F.desc("p90_delay_days"), "offense_code"))
