"""A saved current-report table keyed by incident_id, kept by upsert.

Each upsert replaces the saved rows of the delivered ids and writes the result
as a new numbered version; readers take the newest complete version.  A version folder records the digest of
the inputs it absorbed, so upserting the same inputs again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.quality import CURRENT_COLUMNS, latest_per_incident
from blotter.sources.store import list_subfolders, save_once

VERSION_PREFIX = "v="
#: The inputs that last delivered a row.
DELIVERY = "delivered_by"


def _versions(spark: SparkSession, table_path: str) -> list:
    out = []
    for name in list_subfolders(spark, table_path):
        if name.startswith(VERSION_PREFIX):
            number, _, key = name[len(VERSION_PREFIX):].partition("-")
            if number.isdigit():
                out.append((int(number), key, name))
    return sorted(out)


def read_current(spark: SparkSession, table_path: str) -> DataFrame | None:
    v = _versions(spark, table_path)
    return spark.read.parquet(f"{table_path}/{v[-1][2]}") if v else None


def upsert_current(spark: SparkSession, table_path: str, candidates: DataFrame,
                   input_key: str) -> DataFrame:
    """Put the newest rows of ``candidates`` (see ``quality.report_versions``)
    into the current table at ``table_path`` and return them.

    A delivered id replaces its saved row whatever that says; saved ids that
    are not delivered again stay in the table but are not returned."""
    versions = _versions(spark, table_path)
    if not versions or versions[-1][1] != input_key:
        merged = latest_per_incident(candidates).withColumn(DELIVERY, F.lit(input_key))
        if versions:
            saved = spark.read.parquet(f"{table_path}/{versions[-1][2]}")
            merged = merged.unionByName(saved.join(merged, "incident_id", "left_anti"))
        number = versions[-1][0] + 1 if versions else 1
        save_once(merged, f"{table_path}/{VERSION_PREFIX}{number:06d}-{input_key}")
    return read_current(spark, table_path).where(F.col(DELIVERY) == input_key).select(*CURRENT_COLUMNS)
