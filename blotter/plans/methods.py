"""Methods of operation that offenders combine."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def method_combinations(reports: DataFrame, share: str = "0.01") -> DataFrame:
    """Sets of two or more method codes that at least ``share`` (a decimal
    number) of the reports with any code hold together, with the factor by which
    they do so beyond chance.

    Frequent-pattern trees are grown per code on separate tasks, so no task
    holds all reports."""
    codes = F.array_distinct(F.filter(F.split("mo_codes", " "), lambda code: code != ""))
    rows = reports.select(codes.alias("items")).where(F.size("items") > 0)
    n = rows.count()
    least = max(1, math.ceil(Fraction(share) * n))
    # half a report less, as the share is compared in floating point
    found = FPGrowth(minSupport=(least - 0.5) / max(n, 1)).fit(rows).freqItemsets
    sets = found.select(F.array_sort("items").alias("items"), F.col("freq").alias("report_count"))
    single = sets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("code"), (F.col("report_count") / n).alias("own_share"))
    chance = (sets.where(F.size("items") > 1).select("items", F.explode("items").alias("code"))
              .join(single, "code").groupBy("items").agg(F.array_sort(F.collect_list("own_share")).alias("shares")))
    return (sets.join(chance, "items").withColumn("report_share", F.col("report_count") / n)
            .select(F.array_join("items", " ").alias("method_codes"), "report_count", "report_share",
                    (F.col("report_share") / F.aggregate("shares", F.lit(1.0), lambda a, b: a * b)).alias("lift"))
            .orderBy(F.desc("report_count"), "method_codes"))
