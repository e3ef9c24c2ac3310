"""Laws between analyses, approximate results against exact ones, and the
plans the join strategies produce."""

import os

import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter.plans import distances, join_study, python_forms, staffing
from blotter.plans.day_parts import with_day_part
from blotter.sources import read_inputs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_top_months_dataframe_equals_sql(spark, folder):
    a = jobs.top_months_per_year(spark, folder)
    b = jobs.top_months_per_year_sql(spark, folder)
    assert a.collect() == b.collect()
    years = [r["year"] for r in a.collect()]
    assert years == sorted(years, key=lambda y: (y is not None, y))


def test_rdd_form_equals_native(spark, folder):
    assert rows(jobs.street_day_parts_rdd(spark, folder)) == rows(jobs.street_day_parts(spark, folder))
    counts = [r["incident_count"] for r in jobs.street_day_parts(spark, folder).collect()]
    assert counts == sorted(counts, reverse=True)


def test_udf_forms_equal_native(spark, folder):
    e = jobs.enriched_table(spark, folder).select("time_occurred", "lat", "lon").limit(3000)
    native = with_day_part(e).select("day_part")
    udf = e.select(python_forms.day_part_udf()("time_occurred").alias("day_part"))
    assert rows(native) == rows(udf)
    from blotter.functions import haversine_km
    pts = e.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    a = pts.select(haversine_km("lat", "lon", F.lit(34.05), F.lit(-118.25)).alias("k"),
                   python_forms.haversine_udf()("lat", "lon", F.lit(34.05), F.lit(-118.25)).alias("u"))
    for r in a.collect():
        assert r["k"] == pytest.approx(r["u"], rel=1e-9, abs=1e-9)


def test_distance_totals_agree(spark, folder):
    by_year = jobs.firearm_distance_by_year(spark, folder).agg(F.sum("incident_count")).first()[0]
    by_div = jobs.firearm_distance_by_division(spark, folder).agg(F.sum("incident_count")).first()[0]
    hist = jobs.firearm_distance_histogram(spark, folder).agg(F.sum("incident_count")).first()[0]
    assert by_year == by_div == hist
    counts = [r["incident_count"] for r in jobs.firearm_distance_by_division(spark, folder).collect()]
    assert counts == sorted(counts, reverse=True)


def test_audit_laws(spark, folder):
    a = {r["stage"]: r["row_count"] for r in jobs.enrichment_audit(spark, folder).collect()}
    assert a["zip_present"] + a["zip_missing"] == a["with_income"]
    assert a["community_present"] + a["community_missing"] == a["with_income"]
    assert a["with_income"] >= a["with_geocode"] >= a["union"]
    assert a["union"] == a["extract_2010_2019"] + a["extract_2020_on"]
    assert a["with_income"] == jobs.enrich_incidents(spark, folder).count()


def test_nearest_is_never_farther_than_own(spark, folder):
    df = jobs.nearest_station_distance(spark, folder)
    bad = df.where(F.col("own_km").isNotNull() & (F.col("nearest_km") > F.col("own_km")))
    assert bad.count() == 0
    assert df.count() == jobs._reports(spark, folder).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("lat") != 0)
        & (F.col("lon") != 0)).count()


def test_approx_profile_within_two_percent(spark, folder):
    approx = {(r["table_name"], r["column_name"]): r
              for r in jobs.approx_table_profile(spark, folder).collect()}
    t = read_inputs(spark, folder)
    for name, df in [("crime_reports_2010_2019", t.older), ("crime_reports_2020_on", t.newer)]:
        exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first()
        for c in df.columns:
            a = approx[(name, c)]["approx_distinct"]
            assert abs(a - exact[c]) <= 0.02 * exact[c], (name, c, a, exact[c])
            assert approx[(name, c)]["null_count"] == df.where(F.col(c).isNull()).count()


def test_approx_locations_within_two_percent(spark, folder):
    got = {r["area"]: r for r in jobs.approx_distinct_locations_per_area(spark, folder).collect()}
    rep = jobs._reports(spark, folder)
    exact = rep.groupBy("area").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("location").alias("loc"),
        F.count_distinct("lat", "lon").alias("pts")).collect()
    for r in exact:
        g = got[r["area"]]
        assert g["report_count"] == r["n"]
        assert abs(g["approx_locations"] - r["loc"]) <= 0.02 * r["loc"]
        assert abs(g["approx_points"] - r["pts"]) <= 0.02 * r["pts"]


def test_approx_quantiles_rank_error(spark, folder):
    q = {r["division"]: r for r in jobs.approx_distance_quantiles(spark, folder).collect()}
    d = jobs.firearm_station_distances(spark, folder)
    for div, dist in d.groupBy("division").agg(F.sort_array(F.collect_list("distance_km"))
                                                .alias("v")).collect():
        v, n = dist, len(dist)
        assert q[div]["incident_count"] == n
        for p, col in [(0.5, "p50_km"), (0.9, "p90_km")]:
            x = q[div][col]
            lo = sum(1 for y in v if y < x)
            hi = sum(1 for y in v if y <= x)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n + 1


def test_join_strategies_agree_and_plans_match(spark, folder):
    t = read_inputs(spark, folder)
    runs = join_study.study_joins(t.older, t.newer, t.geocodes, t.incomes, t.stations,
                                  jobs.enriched_table(spark, folder))
    result = join_study.join_strategy_comparison(runs).collect()
    assert len(result) == 16
    for j in join_study.JOIN_NAMES:
        sigs = {(r["row_count"], r["matched_count"], r["id_sum"]) for r in result if r["join_name"] == j}
        assert len(sigs) == 1, j
    plans = join_study.physical_plans(runs, "simple")
    expect = {"broadcast": "BroadcastHashJoin", "merge": "SortMergeJoin",
              "shuffle_hash": "ShuffledHashJoin"}
    for (j, s), text in plans.items():
        if s in expect:
            assert expect[s] in text, (j, s)
    assert "BroadcastHashJoin" in plans[("geocode", "shuffle_replicate_nl")]
    assert "CartesianProduct" in plans[("station", "shuffle_replicate_nl")]


def test_join_study_sums_ids_beyond_a_long(spark):
    ids = [2 ** 62, 2 ** 62, 2 ** 62, 5, None]
    joined = spark.createDataFrame([(i, True) for i in ids], "incident_id long, __matched boolean")
    row = join_study.join_strategy_comparison({("geocode", "merge"): joined}).first()
    assert (row["row_count"], row["id_sum"]) == (5, 3 * 2 ** 62 + 5 - 2 ** 64)
    few = join_study.join_strategy_comparison({("geocode", "merge"): joined.where("incident_id = 5")}).first()
    assert few["id_sum"] == 5


def test_native_plans_have_no_python(spark, folder):
    for name in ["top_months_per_year", "street_day_parts", "firearm_distance_by_division",
                 "descent_in_income_extremes", "top_locations", "table_profile"]:
        plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, name
    # the nearest-station kernel is batched through Arrow, never row at a time
    plan = jobs.nearest_station_distance(spark, folder)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_current_reports_upsert_is_idempotent(spark, folder):
    a = jobs.latest_report_per_incident(spark, folder)
    n = a.count()
    assert n == a.select("incident_id").distinct().count()
    assert n == jobs._reports(spark, folder).select("incident_id").distinct().count()
    b = jobs.latest_report_per_incident(spark, folder)
    assert rows(a) == rows(b)


def test_join_study_keeps_its_plans(spark, folder):
    from blotter.sources.store import derived_table_path
    jobs.join_strategy_comparison(spark, folder)
    t = read_inputs(spark, folder)
    path = derived_table_path(spark, "join_plans", jobs._key(
        spark, t.paths, jobs.ENRICHED_LAYOUT + "-join-plans"))
    plans = spark.read.parquet(path).collect()
    assert len(plans) == 16
    assert all("Join" in r["plan"] or "CartesianProduct" in r["plan"] for r in plans)


def test_delay_quantiles_by_offense_rank_error(spark, folder):
    got = {r["offense_code"]: r for r in jobs.reporting_delay_by_offense(spark, folder).collect()}
    rep = jobs._reports(spark, folder).select(
        "offense_code", F.datediff(F.try_to_date("date_reported", "M/d/yyyy hh:mm:ss a"),
                                   F.try_to_date("date_occurred", "M/d/yyyy hh:mm:ss a")).alias("d")) \
        .where(F.col("d").isNotNull()).toPandas()
    for code, g in rep.groupby("offense_code", dropna=False):
        v = sorted(g["d"].tolist())
        n = len(v)
        r = got[None if code != code else code]
        assert r["report_count"] == n
        for p, col in [(0.5, "p50_delay_days"), (0.9, "p90_delay_days")]:
            x = r[col]
            lo = sum(1 for y in v if y < x)
            hi = sum(1 for y in v if y <= x)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n + 1


def test_nearest_among_many_made_up_stations(spark):
    """More stations than fit one chunk, on a fine made-up grid."""
    stations = spark.range(12_000).select(
        F.col("id").cast("int").alias("precinct"),
        (33 + F.col("id") % 120 / 50).alias("station_lat"),
        (-119 + F.floor(F.col("id") / 120) / 50).alias("station_lon"))
    reports = stations.where("precinct % 97 = 0").select(
        F.col("precinct").cast("long").alias("incident_id"), (F.col("precinct") + 1).alias("area"),
        (F.col("station_lat") + 0.001).alias("lat"), F.col("station_lon").alias("lon"))
    got = distances.nearest_station_distance(reports, stations).collect()
    assert len(got) == 124
    assert all(r["nearest_precinct"] == r["incident_id"] and r["nearest_km"] < r["own_km"] for r in got)
    none = distances.nearest_station_distance(reports, stations.limit(0)).first()
    assert (none["nearest_precinct"], none["nearest_km"], none["own_km"]) == (None, None, None)


def test_forecast_beats_last_year(spark):
    """Held-out months are closer to the forecast than to the year before."""
    for name in ("sf0.001", "odd", "sf0.01"):
        rows = jobs.area_report_forecast(spark, data_dir(name)).collect()
        per_area = {}
        for r in rows:
            per_area.setdefault(r["area"], []).append(r)
        assert all(len(v) == 24 and sum(r["actual_count"] is None for r in v) == 12
                   for v in per_area.values())
        t = read_inputs(spark, data_dir(name))
        counts = {(r["area"], r["month"]): r["n"] for r in staffing.monthly_area_counts(
            t.older.unionByName(t.newer)).collect()}
        held = [r for r in rows if r["actual_count"] is not None]
        ours = sum((r["forecast_count"] - r["actual_count"]) ** 2 for r in held)
        naive = sum((counts[r["area"], r["month"].replace(year=r["month"].year - 1)]
                     - r["actual_count"]) ** 2 for r in held)
        print(name, ours, naive)
        assert ours < naive
