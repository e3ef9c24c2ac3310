"""Ranking, top-k and bottom-k without funnelling data through one task.

* ``top_n_per_group``: ``rank()`` within each group, ranks up to ``n`` kept,
  ties included.  Catalyst turns the ``rank <= n`` filter into a per-group
  limit before the shuffle (WindowGroupLimit), so each task forwards at most
  ``n`` rows (plus ties) per group.
* ``top_n_overall``: the same over the whole table.  A window without
  partitioning would move every row to one task; instead the n-th largest
  measure is found with a distributed top-k (each task keeps its n largest),
  rows below it are filtered away, and ranks are computed from the few
  distinct measures that remain.
* ``extremes``: the k largest and k smallest rows by a measure, with
  deterministic tie-breaks, as two distributed top-k reductions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols, measure: str, n: int = 3,
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose ``rank()`` within ``group_cols`` by ``measure`` descending
    is at most ``n``.  Equal measures share a rank and the next rank skips
    (9, 7, 5, 5, 1 -> 1, 2, 3, 3, 5)."""
    w = Window.partitionBy(*group_cols).orderBy(F.col(measure).desc())
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= n)


def top_n_overall(df: DataFrame, measure: str, n: int = 10, rank_col: str = "rank") -> DataFrame:
    """Rows whose overall ``rank()`` by ``measure`` descending is at most
    ``n``, ties included, computed without a global window."""
    nth = df.select(measure).orderBy(F.col(measure).desc()).limit(n).agg(F.min(measure)).scalar()
    survivors = df.where(F.col(measure) >= nth)
    # At most n distinct measures survive; each rank is 1 + rows above it.
    levels = survivors.groupBy(measure).agg(F.count(F.lit(1)).alias("__rows"))
    w = Window.orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select(
        measure, (F.coalesce(F.sum("__rows").over(w), F.lit(0)) + 1).cast("int").alias(rank_col))
    return survivors.join(F.broadcast(ranks), measure, "inner")


def extremes(df: DataFrame, key: str, measure: str, k: int = 3) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (ties to the smaller
    ``key``) and the ``k`` with the smallest (ties to the larger ``key``),
    with an ``extreme`` column: ``top`` or ``bottom``, ``top`` when a row is
    both.  One row per key; rows with a null measure are never chosen.
    Each side is a distributed top-k, so no task sees more than k rows per
    partition and nothing is collected."""
    valid = df.where(F.col(measure).isNotNull())
    top = valid.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(k) \
        .withColumn("extreme", F.lit("top"))
    bottom = valid.orderBy(F.col(measure).asc(), F.col(key).desc()).limit(k) \
        .withColumn("extreme", F.lit("bottom"))
    both = top.unionByName(bottom)
    cols = [c for c in df.columns if c != key]
    return (both.groupBy(key)
            .agg(*[F.first(c).alias(c) for c in cols],
                 F.max(F.when(F.col("extreme") == "top", 1).otherwise(0)).alias("__top"))
            .select(key, *cols,
                    F.when(F.col("__top") == 1, "top").otherwise("bottom").alias("extreme")))


def preview(df: DataFrame, order_by, n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, as a table (a distributed
    top-k: each task keeps its first ``n`` rows before they are merged)."""
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*keys).limit(n)
