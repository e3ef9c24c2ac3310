"""Entry points: each runs one analysis over the tables stored in a folder.

Every function takes a session and a folder holding the five input tables
as ``<name>.parquet`` and returns a lazy DataFrame.  Analyses of enriched
rows read the saved enriched table, which the first of them builds once per
set of inputs (keyed by the inputs' sizes and modification times) in the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import schemas
from blotter.plans import (
    calendar,
    current,
    day_parts,
    distances,
    enrich,
    export,
    income,
    join_study,
    methods,
    places,
    python_forms,
    quality,
    reports,
    sites,
    staffing,
)
from blotter import streaming
from blotter.sources import read_inputs, read_table
from blotter.sources.store import (
    derived_table_path,
    fingerprint,
    is_file,
    path_exists,
    save_once,
    table_ready,
)
from blotter.sources.tables import delivery_format, table_path
from blotter.sources.versions import table_parts

# Bump when the enriched table's layout or rules change, so old copies are
# not reused.
ENRICHED_LAYOUT = "enriched-v3"
# Bump when a stream's state or output layout changes.
STREAM_LAYOUT = "stream-v8"


def _place(folder: str, tag: str) -> str:
    """A key of the folder's location, whatever it holds."""
    return hashlib.sha1(f"{folder.rstrip('/')}|{tag}".encode()).hexdigest()[:16]


def _key(spark: SparkSession, paths, tag: str) -> str:
    return fingerprint(spark, paths, tag)


def _parts_once(spark: SparkSession, path: str, mode: str, save) -> None:
    """Run ``save(mode)`` unless ``mode`` is "reuse" and there is a table, which
    another job may also have finished meanwhile."""
    if mode != "reuse":
        save(mode)
    elif table_parts(spark, path) is None:
        try:
            save("error")
        except FileExistsError:
            pass


def enriched_table(spark: SparkSession, folder: str, mode: str = "reuse") -> DataFrame:
    """The saved enriched table for the inputs in ``folder``, built and saved
    first where it is missing.

    Each extract is a part of its own, known by the state of the extract and the
    lookups, so a replaced extract costs the enrichment of its own rows only."""
    t = read_inputs(spark, folder)
    path = derived_table_path(spark, "enriched", _place(folder, ENRICHED_LAYOUT))
    extracts = {f"{name}-{_key(spark, [t.paths[i], *t.paths[2:4]], ENRICHED_LAYOUT)}": t.extract(name)
                for i, name in enumerate(schemas.EXTRACTS)}
    saved = table_parts(spark, path)
    if mode == "error" and saved is not None:
        raise FileExistsError(f"table already exists: {path}")
    keep = tuple(name for name in extracts if mode == "reuse" and name in (saved or {}))
    if len(keep) < len(extracts):
        enrich.save_enriched(
            {name: enrich.enrich_incidents(extract, extract.limit(0), t.geocodes, t.incomes)
             for name, extract in extracts.items() if name not in keep}, path, "overwrite", keep)
    return enrich.read_enriched(spark, path)


def _reports(spark: SparkSession, folder: str, t=None) -> DataFrame:
    t = t or read_inputs(spark, folder)
    return enrich.union_extracts(t.older, t.newer)


def _extracts(spark: SparkSession, folder: str) -> dict:
    t = read_inputs(spark, folder)
    return {schemas.OLDER_EXTRACT: t.older, schemas.NEWER_EXTRACT: t.newer}


# --- ingest -----------------------------------------------------------------

def enrich_incidents(spark: SparkSession, folder: str, mode: str = "reuse") -> DataFrame:
    """Both extracts appended, dates typed, ZIP, community and income text
    attached; the saved enriched table's 31 columns.  ``mode`` says what to do
    when it is saved already: "reuse" it, fail with an "error" or "overwrite"."""
    return enriched_table(spark, folder, mode).select(*schemas.ENRICHED_COLUMNS)


def enriched_csv_export(spark: SparkSession, folder: str, mode: str = "reuse") -> DataFrame:
    """The enriched table exported as headered CSV and read back; ``mode`` as
    in ``enrich_incidents``."""
    t = read_inputs(spark, folder)
    key = _key(spark, t.paths[:4], ENRICHED_LAYOUT + "-csv")
    path = derived_table_path(spark, "exports", f"enriched-csv-{key}")
    _parts_once(spark, path, mode, lambda how: export.export_enriched_csv(
        enriched_table(spark, folder), path, how))
    return export.reload_enriched_csv(spark, path)


def refresh_enriched_table(spark: SparkSession, delivery: str, path: str, mode: str = "error") -> DataFrame:
    """Ingest a delivery (a folder of tables, Parquet or CSV) and save its
    enriched rows at ``path``: "error" fails if a table is there, "overwrite"
    replaces it.  An extract that the delivery lacks adds no rows."""
    fmt = delivery_format(spark, delivery)

    def table(name: str) -> DataFrame:
        at = table_path(delivery, name, fmt)
        if name == schemas.NEWER_EXTRACT and not path_exists(spark, at):
            return spark.createDataFrame([], schemas.SCHEMAS[name])
        return read_table(spark, at, schemas.SCHEMAS[name], fmt, schemas.LEGACY_HEADERS_BY_TABLE[name])

    enriched = enrich.enrich_incidents(*map(table, schemas.INPUT_TABLES[:4]))
    enrich.save_enriched(enriched, path, mode)
    return enrich.read_enriched(spark, path).select(*schemas.ENRICHED_COLUMNS)


# --- when -------------------------------------------------------------------

def top_months_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest months of each year, ties included; a null date is its own (null year,
    null month) group.  Ordered by year (nulls first), then rank.  Columns: year, month,
    incident_count, month_rank.
    """
    return calendar.top_months_per_year(enriched_table(spark, folder))


def top_months_per_year_sql(spark: SparkSession, folder: str) -> DataFrame:
    """``top_months_per_year`` stated in SQL over a named view of the enriched table; the rank cut-off is a
    bound parameter.  Same plan, same rows.
    """
    return calendar.top_months_per_year_sql(spark, enriched_table(spark, folder))


def top_months_per_area(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest months of each (area, year), ties included."""
    return calendar.top_months_per_area(enriched_table(spark, folder))


def area_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reports per (area, year of occurrence) and their share of the year's reports (the null year
    is a group of its own).
    """
    return calendar.area_year_counts(_reports(spark, folder))


def firearm_reports_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Firearm reports (replica and starter guns included) with a readable occurrence date, per
    (year, month), and how many are located.
    """
    return calendar.firearm_reports_by_month(_reports(spark, folder))


def reporting_delay_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year of report: count, mean and longest delay in days between occurrence and report,
    reports later than 365 days and reports dated before their occurrence.  Rows with an
    unreadable date are left out.
    """
    return calendar.reporting_delay_by_year(_reports(spark, folder))


def reporting_delay_by_offense(spark: SparkSession, folder: str) -> DataFrame:
    """Per main offense code: reports with readable dates and the approximate
    median and 90th-percentile reporting delay in days, latest first."""
    return calendar.reporting_delay_by_offense(_reports(spark, folder))


def weapon_counts_by_area_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per (area, year of occurrence): all reports, reports with any weapon, firearm reports."""
    return calendar.weapon_counts_by_area_year(_reports(spark, folder))


# --- time of day ------------------------------------------------------------

def street_day_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Street rows per day part, largest first."""
    return day_parts.street_day_parts(enriched_table(spark, folder))


def street_day_parts_rdd(spark: SparkSession, folder: str) -> DataFrame:
    """Street rows per day part on the RDD interface: (day part, 1) pairs summed per key (combined
    on each partition before the shuffle), sorted by count, largest first.  The premise filter
    runs in the JVM, where it reaches the Parquet scan, so only street rows' times cross to
    Python.
    """
    return python_forms.street_day_parts_rdd(enriched_table(spark, folder))


def day_parts_by_premise(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (premise_desc, day_part) for every premise, nulls as groups."""
    return day_parts.day_parts_by_premise(enriched_table(spark, folder))


def street_day_parts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Street rows per (year of occurrence, day part), nulls as groups."""
    return day_parts.street_day_parts_by_year(enriched_table(spark, folder))


def street_day_parts_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Street rows per (area, day part)."""
    return day_parts.street_day_parts_by_area(enriched_table(spark, folder))


def street_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Street rows per hour (time_occurred div 100, out-of-range kept)."""
    return day_parts.street_hourly_counts(enriched_table(spark, folder))


def street_filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts through the street day-part analysis, as (stage, row_count): all, non_street,
    street, bucketed, grouped.  One pass.
    """
    return day_parts.street_filter_funnel(enriched_table(spark, folder))


# --- income -----------------------------------------------------------------

def income_extreme_zips(spark: SparkSession, folder: str, year: int = 2015,
                        k: int = 3) -> DataFrame:
    """The ``k`` (default three) richest and poorest ZIPs of ``year`` (default 2015), distinct, richest first.  Columns:
    zip_code, median_income.
    """
    return income.income_extreme_zips(enriched_table(spark, folder), year, k)


def descent_in_income_extremes(spark: SparkSession, folder: str, year: int = 2015,
                               k: int = 3) -> DataFrame:
    """Victims of ``year`` by descent label within that year's extreme ZIPs; each row counts once
    even when its ZIP is both richest and poorest.
    """
    return income.descent_in_income_extremes(enriched_table(spark, folder), year, k)


def descent_in_income_extremes_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """``descent_in_income_extremes`` for every year with a readable date."""
    return income.descent_in_income_extremes_by_year(enriched_table(spark, folder))


def descent_counts_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Victims per (ZIP, descent label) over all years, with the ZIP's largest parsed income over
    all its rows.
    """
    return income.descent_counts_by_zip(enriched_table(spark, folder))


def incidents_by_zip_income(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per ZIP (null ZIP as a group) with distinct communities and the largest parsed income,
    richest first, unknown income last.
    """
    return income.incidents_by_zip_income(enriched_table(spark, folder))


def income_zip_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every ZIP with a readable income, ranked richest first (ties to the smaller ZIP text), ranks
    unique.  A ZIP has an income only through an income row, so the ranked list is never longer
    than the income table.
    """
    return income.income_zip_ranking(enriched_table(spark, folder))


def firearm_share_in_income_extremes(spark: SparkSession, folder: str, year: int = 2015,
                                     k: int = 3) -> DataFrame:
    """For each extreme ZIP of ``year``: its rows of that year and how many involve a firearm."""
    return income.firearm_share_in_income_extremes(enriched_table(spark, folder), year, k)


# --- distance to stations ---------------------------------------------------

def _firearm_distances(spark: SparkSession, folder: str) -> DataFrame:
    t = read_inputs(spark, folder)
    return distances.firearm_station_distances(enriched_table(spark, folder), t.stations)


def firearm_station_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Each dated, located firearm row of the enriched table with the great-circle distance
    to its own area's station."""
    return _firearm_distances(spark, folder)


def firearm_distance_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: firearm rows and their mean distance to the responsible station."""
    return distances.firearm_distance_by_year(_firearm_distances(spark, folder))


def firearm_distance_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Per station division: firearm rows and their mean distance, most rows first."""
    return distances.firearm_distance_by_division(_firearm_distances(spark, folder))


def firearm_distance_by_year_division(spark: SparkSession, folder: str) -> DataFrame:
    """Per (year, division): firearm rows and their mean distance to the station."""
    return distances.firearm_distance_by_year_division(_firearm_distances(spark, folder))


def firearm_distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (division, whole-kilometre bin), the bin rounded down."""
    return distances.firearm_distance_histogram(_firearm_distances(spark, folder))


def approx_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per division: exact count and approximate median and 90th percentile of distance (Greenwald-
    Khanna sketch, rank error about 1/accuracy).
    """
    return distances.approx_distance_quantiles(_firearm_distances(spark, folder))


def nearest_station_distance(spark: SparkSession, folder: str) -> DataFrame:
    """For each located report: the nearest station (ties to the smaller precinct) and its
    distance, the distance to the own area's station (null without one) and whether the own
    station is the nearest.
    """
    t = read_inputs(spark, folder)
    return distances.nearest_station_distance(_reports(spark, folder, t), t.stations)


def station_distance_by_area_offense_part(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and largest distance from located reports to their own station, per (area,
    offense_part).
    """
    t = read_inputs(spark, folder)
    return distances.station_distance_by_area_offense_part(_reports(spark, folder, t), t.stations)


# --- reports as delivered ---------------------------------------------------

def top_offenses_per_area(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent main offense codes per area, ties included."""
    return reports.top_offenses_per_area(_reports(spark, folder))


def status_counts_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Reports per (area, status as delivered) and the share of the area."""
    return reports.status_counts_by_area(_reports(spark, folder))


def offense_codes_all_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Entries per (offense_code, slot) over the four offense slots; a code in two slots of one
    report counts once in each.
    """
    return reports.offense_codes_all_slots(_reports(spark, folder))


def method_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Method codes that reports often hold together, and how far beyond chance."""
    return methods.method_combinations(_reports(spark, folder))


def victim_age_by_descent(spark: SparkSession, folder: str) -> DataFrame:
    """Per descent code as written: reports, reports with a known age (above 0) and the mean known
    age.
    """
    return reports.victim_age_by_descent(_reports(spark, folder))


def top_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten block addresses with the most reports, ties included, with the number of distinct
    areas among them.  Ranked without a global window (see ``top_n_overall``).
    """
    return reports.top_locations(_reports(spark, folder))


def approx_distinct_locations_per_area(spark: SparkSession, folder: str) -> DataFrame:
    """Per area: exact reports and HyperLogLog estimates of distinct block addresses and distinct
    (lat, lon) pairs, in one pass; the sketches merge across tasks, so a hot block costs nothing
    extra.
    """
    return reports.approx_distinct_locations_per_area(_reports(spark, folder))


def firearm_share_by_income_band(spark: SparkSession, folder: str) -> DataFrame:
    """Firearm share of the enriched rows per year and income decile of their ZIP codes."""
    return income.firearm_share_by_income_band(enriched_table(spark, folder))


def area_period_report(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents of the last four weeks and the year to date against the periods before, per area
    and offense, with totals."""
    return staffing.area_period_report(_reports(spark, folder))


def area_report_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly reports per area, forecast for the last complete year, to compare, and the next."""
    return staffing.area_report_forecast(_reports(spark, folder))


def area_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which each area's monthly reports kept a level, and the changes between them."""
    return staffing.area_level_shifts(_reports(spark, folder))


# --- places -----------------------------------------------------------------

def crime_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of block locations around which reports are dense."""
    return places.crime_hotspots(_reports(spark, folder))


def coordinate_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates for unlocated reports from their address or its nearest neighbour."""
    return places.coordinate_repair(_reports(spark, folder))


def near_repeat_burglaries(spark: SparkSession, folder: str) -> DataFrame:
    """Burglary pairs close in space and time against the number expected by chance."""
    return places.near_repeat_burglaries(_reports(spark, folder))


def new_station_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Where five further stations would most shorten the way between reports and their nearest
    station, in the order in which to build them.
    """
    t = read_inputs(spark, folder)
    return sites.new_station_sites(_reports(spark, folder, t), t.stations).orderBy("site_rank")


def zip_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The ZIP of the nearest geocoded block for each reported block without a plain one."""
    t = read_inputs(spark, folder)
    return places.zip_repair(_reports(spark, folder, t), t.geocodes)


# --- data quality -----------------------------------------------------------

def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, rows, nulls and distinct values of every column of the input tables
    and the enriched table."""
    t = read_inputs(spark, folder)
    tables = dict(t.by_name())
    tables["enriched"] = enrich_incidents(spark, folder)
    return quality.table_profile(tables)


def approx_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls and estimated distinct values of every column of both extracts."""
    return quality.table_profile(_extracts(spark, folder), approx=True).select(
        "table_name", "column_name", "row_count", "null_count", "approx_distinct")


def enrichment_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts through the ingest stages: each extract, their union, after the geocode lookup,
    after the income lookup (the enriched rows), rows with and without ZIP and community, and
    distinct coordinate pairs.
    """
    t = read_inputs(spark, folder)
    return quality.enrichment_audit(t.older, t.newer, t.geocodes, enriched_table(spark, folder))


def report_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract (name -> df): rows, distinct rows, ids on several rows, unreadable and missing
    dates, inverted dates, zero and null coordinates.
    """
    return quality.report_quality_audit(_extracts(spark, folder))


def bad_date_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable date values set aside in their own saved table; the clean
    rows are ``quality.clean_reports`` of each extract."""
    t = read_inputs(spark, folder)
    path = derived_table_path(spark, "quarantine", _key(spark, t.paths[:2], "bad-dates-v1"))
    save_once(quality.bad_date_entries(_extracts(spark, folder)), path)
    return spark.read.parquet(path)


def duplicate_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Rows delivered two or more times within one extract, identical in every column (nulls
    equal): table_name, incident_id, copies.
    """
    return quality.duplicate_reports(_extracts(spark, folder))


def latest_report_per_incident(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per incident id, upserted into the folder's saved table."""
    t = read_inputs(spark, folder)
    table = derived_table_path(spark, "current_reports", _place(folder, "current-v2"))
    return current.upsert_current(spark, table, quality.report_versions(t.older, t.newer),
                                  _key(spark, t.paths[:2], "current-v2"))


def geocode_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinate pairs listed two or more times in the geocode lookup, with their distinct ZIPs,
    matching reports and the extra rows they add.
    """
    t = read_inputs(spark, folder)
    return quality.geocode_fanout(_reports(spark, folder, t), t.geocodes)


def income_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """ZIPs listed two or more times in the income lookup, the geocoded report rows carrying that
    ZIP and the extra rows the repeats add.
    """
    t = read_inputs(spark, folder)
    return quality.income_fanout(_reports(spark, folder, t), t.geocodes, t.incomes)


def income_text_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Income rows unfit for a clean ZIP -> income mapping, one row per issue: null_income,
    unreadable_income, repeated_zip.
    """
    return quality.income_text_issues(read_inputs(spark, folder).incomes)


def unmatched_coordinates_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Per area: located reports, those whose exact coordinates have no geocode row, and the
    distinct unmatched pairs.
    """
    t = read_inputs(spark, folder)
    return quality.unmatched_coordinates_by_area(_reports(spark, folder, t), t.geocodes)


def enriched_rows_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract: its report rows, the enriched rows it yields, and how many of those carry a
    ZIP, a community and a readable income.  Each extract goes through the same lookups as the
    ingest; with broadcast lookups that is a map-side pass with no shuffle.
    """
    t = read_inputs(spark, folder)
    return quality.enriched_rows_by_delivery(_extracts(spark, folder), t.geocodes, t.incomes)


def area_station_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Per area of the reports: rows, distinct area names written, the division of the area's
    station (null without one) and how many rows name the area exactly as that division.
    Mismatches point at a renamed area or a station table out of step with the extracts.
    """
    t = read_inputs(spark, folder)
    return quality.area_station_consistency(_reports(spark, folder, t), t.stations)


def join_strategy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The four lookup joins under each join strategy, one signature row per
    run.  The physical plan of every run is saved beside it, as a table of
    (join_name, strategy, plan) under the shared folder."""
    t = read_inputs(spark, folder)
    runs = join_study.study_joins(t.older, t.newer, t.geocodes, t.incomes, t.stations,
                                  enriched_table(spark, folder))
    plans_path = derived_table_path(spark, "join_plans",
                                    _key(spark, t.paths, ENRICHED_LAYOUT + "-join-plans"))
    # sixteen plan texts, one per run
    if not table_ready(spark, plans_path):
        save_once(spark.createDataFrame(
            [(j, s, text) for (j, s), text in join_study.physical_plans(runs).items()],
            "join_name string, strategy string, plan string"), plans_path)
    return join_study.join_strategy_comparison(runs)


# --- streaming --------------------------------------------------------------

def _stream_paths(spark: SparkSession, folder: str, name: str, lookups: slice = slice(0)):
    """Result and checkpoint folders of one stream over ``folder``.  A feed
    that is a folder is known by its location, so files arriving later resume
    the stream from its last committed batch; a feed that is one file also by
    that file's state, so a replaced file is read anew, as is the whole feed once
    one of the stream's ``lookups`` is replaced."""
    t = read_inputs(spark, folder)
    feed = t.paths[1]
    state = fingerprint(spark, [*([feed] if is_file(spark, feed) else []), *t.paths[lookups]])
    base = derived_table_path(spark, "streams", f"{name}-{_place(folder, STREAM_LAYOUT + state)}")
    return t, f"{base}/result", f"{base}/checkpoint"


def _newer_stream(spark: SparkSession, t) -> DataFrame:
    return streaming.report_stream(spark, t.paths[1], t.fmt)


def streaming_enrich_new_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The newer extract's enriched rows, appended as a stream to an enriched
    table that holds the older extract."""
    t, out, ckpt = _stream_paths(spark, folder, "enrich_new_reports", slice(2, 4))
    _parts_once(spark, out, "reuse", lambda how: enrich.save_enriched(
        enrich.enrich_incidents(t.older, t.newer.limit(0), t.geocodes, t.incomes), out, how))
    streaming.enrich_new_reports(_newer_stream(spark, t), t.geocodes, t.incomes, out, ckpt)
    return enrich.read_enriched(spark, out, "feed-*").select(*schemas.ENRICHED_COLUMNS)


def streaming_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reports per (year, month) of occurrence; late rows still count in their own month (no
    watermark, nothing is dropped).
    """
    t, out, ckpt = _stream_paths(spark, folder, "monthly_counts")
    streaming.monthly_counts(_newer_stream(spark, t), out, ckpt)
    return streaming.latest_result(spark, out).orderBy(F.col("year").asc_nulls_first(), "month")


def streaming_street_day_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Street reports per day part."""
    t, out, ckpt = _stream_paths(spark, folder, "street_day_parts")
    streaming.street_day_parts(_newer_stream(spark, t), out, ckpt)
    return streaming.latest_result(spark, out).orderBy(F.desc("report_count"))


def streaming_firearm_distance_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Per division: dated, located firearm reports and their mean distance to the own area's
    station (3 decimals).
    """
    t, out, ckpt = _stream_paths(spark, folder, "firearm_distance_by_division", slice(4, 5))
    streaming.firearm_distance_by_division(_newer_stream(spark, t), t.stations, out, ckpt)
    return streaming.latest_result(spark, out).select("division", "report_count", "avg_distance_km") \
        .orderBy(F.desc("report_count"), "division")


def streaming_distinct_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct report row of the newer extract once, across restarts."""
    t, out, ckpt = _stream_paths(spark, folder, "distinct_reports")
    beside = streaming.session_with_disk_state(spark)
    streaming.distinct_reports(_newer_stream(beside, t), out, ckpt)
    return spark.read.parquet(out).select(*schemas.REPORT_COLUMNS)


def streaming_daily_counts_with_lateness_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Reports per day of occurrence.  A day closes once the feed's latest occurrence time passes
    it by 30 days; its count is then appended and rows for it that arrive later are
    dropped.  Rows without a readable date have no day and are left out.
    """
    t, out, ckpt = _stream_paths(spark, folder, "daily_counts")
    streaming.daily_counts_with_lateness_limit(_newer_stream(spark, t), out, ckpt)
    return spark.read.parquet(out).orderBy("day")


def streaming_near_repeat_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Burglaries that follow others within 400 m and 14 days, with the number of those before
    and the latest of their dates, kept current as reports arrive in any order.
    """
    t, out, ckpt = _stream_paths(spark, folder, "near_repeat_alerts")
    streaming.near_repeat_alerts(_newer_stream(spark, t), out, ckpt)
    return streaming.current_alerts(spark, out).orderBy("date_occurred", "incident_id", "lat", "lon")
