"""Structured Streaming over a folder (or file) of arriving report files.

Every stream keeps its progress and state in a checkpoint folder, so a query
stopped at any point resumes from its last committed batch with no row lost
or counted twice.  Aggregates run in complete mode and each batch's result
is saved once under its batch id (``latest_result`` reads the newest; a
replayed batch is skipped); row outputs append
through the file sink, whose commit log makes appends exactly-once, except
the enrichment, which saves each micro-batch under its batch id so that its
lookups can use the batch ingest's join strategies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import schemas
from blotter.functions import (
    day_part,
    haversine_km,
    hour_of,
    is_firearm,
    is_located,
    parse_report_date,
    row_fingerprint,
)
from blotter.operators.joins import bounded_broadcast
from blotter.plans.distances import MAX_STATIONS
from blotter.plans.enrich import attach_income, attach_zip, save_enriched, type_dates
from blotter.plans.repeats import EVENT, EVENT_SCHEMA, changed_alerts, dated_events
from blotter.sources.store import is_file, list_subfolders, save_once

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def report_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Reports arriving as files under the folder ``path``, read with the
    declared schema.  When ``path`` names a single file, its folder is
    watched for files of that name only."""
    r = spark.readStream.schema(schemas.REPORT_SCHEMA).format(fmt)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        r = r.option("header", "true")
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return r.option("pathGlobFilter", name).load(folder)
    return r.load(path)


def run_until_caught_up(writer, checkpoint: str):
    """Start the stream, process everything available now, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def _save_result(path: str):
    """Save each batch's complete result once, as ``batch_id=<n>``; a batch
    replayed after a stop finds its folder complete and is skipped."""
    def write(batch: DataFrame, batch_id: int):
        save_once(batch, f"{path.rstrip('/')}/batch_id={batch_id}")
    return write


def _complete(df: DataFrame, result_path: str, checkpoint: str):
    writer = df.writeStream.outputMode("complete").foreachBatch(_save_result(result_path))
    return run_until_caught_up(writer, checkpoint)


def latest_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The newest complete result saved by an aggregating stream."""
    batches = [int(n.split("=", 1)[1]) for n in list_subfolders(spark, result_path)
               if n.startswith("batch_id=") and n.split("=", 1)[1].isdigit()]
    if not batches:
        raise FileNotFoundError(f"no saved result under {result_path}")
    return spark.read.parquet(f"{result_path.rstrip('/')}/batch_id={max(batches)}")


def enrich_new_reports(reports: DataFrame, geocodes: DataFrame, incomes: DataFrame,
                       table_path: str, checkpoint: str, feed: str = "feed"):
    """Enrich arriving reports exactly as the batch ingest does and append
    them to the saved enriched table at ``table_path``.

    Each micro-batch is enriched as a static DataFrame, so the lookups get
    the same size-checked broadcast, hot-key salting and adaptive execution
    as the batch ingest.  It becomes the table's delivery ``<feed>-<n>``,
    saved once and whole, so a batch replayed after a stop is skipped and no
    row is lost or written twice."""
    def write_batch(batch: DataFrame, batch_id: int):
        enriched = attach_income(attach_zip(type_dates(batch), geocodes), incomes)
        save_enriched({f"{feed}-{batch_id}": enriched.select(*schemas.ENRICHED_COLUMNS)}, table_path, "append")

    return run_until_caught_up(reports.writeStream.foreachBatch(write_batch), checkpoint)


def monthly_counts(reports: DataFrame, result_path: str, checkpoint: str):
    """Reports per (year, month) of occurrence; late rows still count in
    their own month (no watermark, nothing is dropped)."""
    d = parse_report_date("date_occurred")
    counts = (reports.groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
              .agg(F.count(F.lit(1)).alias("report_count")))
    return _complete(counts, result_path, checkpoint)


def street_day_parts(reports: DataFrame, result_path: str, checkpoint: str,
                     premise: str = "STREET"):
    """Street reports per day part."""
    counts = (reports.where(F.col("premise_desc") == premise)
              .groupBy(day_part(hour_of("time_occurred")).alias("day_part"))
              .agg(F.count(F.lit(1)).alias("report_count")))
    return _complete(counts, result_path, checkpoint)


def firearm_distance_by_division(reports: DataFrame, stations: DataFrame, result_path: str,
                                 checkpoint: str):
    """Per division: dated, located firearm reports and their mean distance
    to the own area's station (3 decimals)."""
    rows = reports.where(parse_report_date("date_occurred").isNotNull()
                         & is_located("lat", "lon") & is_firearm("weapon_code"))
    st = bounded_broadcast(stations.select("precinct", "division", "station_lat", "station_lon"),
                           MAX_STATIONS)
    joined = rows.join(st, rows["area"] == st["precinct"], "inner")
    out = (joined.groupBy("division")
           .agg(F.count(F.lit(1)).alias("report_count"),
                F.round(F.avg(haversine_km("lat", "lon", "station_lat", "station_lon")), 3)
                .alias("avg_distance_km")))
    return _complete(out, result_path, checkpoint)


def session_with_disk_state(spark: SparkSession) -> SparkSession:
    """A session beside ``spark`` whose streams keep their state in RocksDB."""
    beside = spark.newSession()
    beside.conf.set(STATE_STORE, ROCKSDB)
    return beside


def distinct_reports(reports: DataFrame, table_path: str, checkpoint: str):
    """Pass each distinct report row on once, across restarts, appending it
    to the table at ``table_path``.

    The state holds 16 bytes per distinct row for good, so the session must
    keep streaming state on disk (see ``session_with_disk_state``)."""
    if reports.sparkSession.conf.get(STATE_STORE) != ROCKSDB:
        raise RuntimeError(f"set {STATE_STORE} to {ROCKSDB}: this stream's state outgrows memory")
    cols = reports.columns
    out = (reports.withColumn("__fp", row_fingerprint(*cols))
           .dropDuplicates(["__fp"]).select(*cols))
    writer = out.writeStream.format("parquet").outputMode("append").option("path", table_path)
    return run_until_caught_up(writer, checkpoint)


def daily_counts_with_lateness_limit(reports: DataFrame, table_path: str, checkpoint: str,
                                     lateness: str = "30 days"):
    """Reports per day of occurrence.  A day closes once the feed's latest
    occurrence time passes it by ``lateness``; its count is then appended
    and rows for it that arrive later are dropped.  Rows without a readable
    date have no day and are left out."""
    day = parse_report_date("date_occurred")
    rows = (reports.select(day.alias("day"), day.cast("timestamp").alias("occurred_at"))
            .where(F.col("day").isNotNull()))
    # A day's midnight falls in exactly one one-day window, so the day is
    # kept as a key beside the window; reading the day back from the window
    # start would depend on the session time zone.
    counts = (rows.withWatermark("occurred_at", lateness)
              .groupBy(F.window("occurred_at", "1 day"), "day")
              .agg(F.count(F.lit(1)).alias("report_count"))
              .select("day", "report_count"))
    writer = counts.writeStream.format("parquet").outputMode("append").option("path", table_path)
    return run_until_caught_up(writer, checkpoint)


def _batch_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """The complete batches saved under ``path`` by number."""
    names = {int(n.split("=", 1)[1]): f"{path}/{n}" for n in list_subfolders(spark, path)
             if n.startswith("batch_id=")}
    return dict(sorted(names.items()))


def near_repeat_alerts(reports: DataFrame, path: str, checkpoint: str, km: float = 0.4, days: int = 14):
    """Raise an alert for each burglary that follows others nearby, and update it
    when one that it follows is reported late.

    Each batch saves the burglaries it brings first and then the alerts that these
    change, both once, below ``path``; ``current_alerts`` reads the latest.  A
    batch compares itself with the saved burglaries of the same weeks only, and a
    batch replayed after a stop sees those of the batches before it, so neither
    restarts nor the order of arrival change the alerts."""
    def write_batch(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        before = [at for n, at in _batch_folders(spark, f"{path}/events").items() if n < batch_id]
        events = dated_events(batch)
        if before:
            known = spark.read.schema(EVENT_SCHEMA).parquet(*before)
            events = events.join(known, EVENT, "left_anti")
        now = save_once(events.select(*EVENT), f"{path}/events/batch_id={batch_id}")
        new, known = (spark.read.schema(EVENT_SCHEMA).parquet(*at) for at in ([now], [*before, now]))
        save_once(changed_alerts(new, known, km, days), f"{path}/alerts/batch_id={batch_id}")

    return run_until_caught_up(reports.writeStream.foreachBatch(write_batch), checkpoint)


def current_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The latest state of each alert; none before the first batch."""
    schema = f"{EVENT_SCHEMA}, earlier_count long, last_date date"
    if not _batch_folders(spark, f"{path}/alerts"):
        return spark.createDataFrame([], schema)
    saved = spark.read.schema(f"{schema}, batch_id long").parquet(f"{path}/alerts")
    latest = F.max(F.struct("batch_id", "earlier_count", "last_date")).alias("latest")
    return saved.groupBy(*EVENT).agg(latest).select(*EVENT, "latest.earlier_count", "latest.last_date")
