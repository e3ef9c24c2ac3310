"""The four lookup joins under each join strategy, reduced to a result
signature so the strategies can be shown to agree.

Each run hints only the join under test; the inputs before it are planned
normally.  The nested-loop strategy is part of the study only: Spark ignores
it for left outer joins and honours it for inner joins, where it compares
every fact row with every lookup row, so the production joins never use it.
"""

from __future__ import annotations

import contextlib
import io
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import zip_as_int
from blotter.operators import JOIN_STRATEGIES, lookup_join
from blotter.plans.distances import firearm_rows
from blotter.plans.enrich import in_year, type_dates, union_extracts
from blotter.plans.income import income_extreme_set

JOIN_NAMES = ("geocode", "income", "zip_set", "station")


def _wrapped_sum(column: str) -> Column:
    """The sum as a long; one beyond a long's range wraps around (modulo 2^64),
    so that it still tells different rows apart."""
    half = F.lit(Decimal(2 ** 63))
    total = F.sum(F.col(column).cast("decimal(20,0)"))
    return (F.pmod(total + half, F.lit(Decimal(2 ** 64))) - half).cast("long")


def _signature(df: DataFrame, join_name: str, strategy: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.count_if(F.col("__matched").isNotNull()).alias("matched_count"),
                  _wrapped_sum("incident_id").alias("id_sum")) \
        .select(F.lit(join_name).alias("join_name"), F.lit(strategy).alias("strategy"),
                "row_count", "matched_count", "id_sum")


def study_joins(older, newer, geocodes, incomes, stations, enriched, year: int = 2015,
                k: int = 3, strategies=JOIN_STRATEGIES) -> dict:
    """(join_name, strategy) -> joined DataFrame; each lookup carries a
    ``__matched`` marker so matched rows can be counted after the join."""
    reports = type_dates(union_extracts(older, newer))
    geo = geocodes.select("lat", "lon", "zip_code").withColumn("__matched", F.lit(True))
    geocoded = lookup_join(reports, geocodes.select("lat", "lon", "zip_code"),
                           ["lat", "lon"], how="left")
    inc = incomes.select("income_zip", "community", "median_income_text") \
        .withColumn("__matched", F.lit(True))
    zips = income_extreme_set(enriched, year, k).select("zip_code").distinct() \
        .withColumn("__matched", F.lit(True))
    year_rows = in_year(enriched, year).select("incident_id", "zip_code")
    st = stations.select("precinct", "division").withColumn("__matched", F.lit(True))
    armed = firearm_rows(enriched).select("incident_id", "area")
    runs = {}
    for s in strategies:
        runs[("geocode", s)] = lookup_join(reports.select("incident_id", "lat", "lon"), geo,
                                           ["lat", "lon"], how="left", strategy=s)
        runs[("income", s)] = lookup_join(geocoded.select("incident_id", "zip_code"), inc,
                                          [zip_as_int("zip_code")], ["income_zip"], "left",
                                          strategy=s)
        runs[("zip_set", s)] = lookup_join(year_rows, zips, ["zip_code"], how="inner",
                                           strategy=s)
        runs[("station", s)] = lookup_join(armed, st, ["area"], ["precinct"], "inner",
                                           strategy=s)
    return runs


def join_strategy_comparison(runs: dict) -> DataFrame:
    """One signature row per (join, strategy): row_count, matched_count,
    id_sum (modulo 2^64).  Within a join every strategy must give equal values."""
    parts = [_signature(df, j, s) for (j, s), df in runs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def physical_plans(runs: dict, mode: str = "formatted") -> dict:
    """(join_name, strategy) -> physical plan text of that run."""
    plans = {}
    for key, df in runs.items():
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            _signature(df, *key).explain(mode)
        plans[key] = buf.getvalue()
    return plans
