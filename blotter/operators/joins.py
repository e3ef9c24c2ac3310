"""Lookup joins: a large fact table joined to a dimension on equal keys.

Strategy ``"auto"`` broadcasts the dimension only after checking that it
holds at most ``max_broadcast_rows`` rows (each task sends one count).  Beyond that bound the join shuffles both
sides; with ``salt_buckets`` set, keys that are hot on the fact side (one
block can hold a tenth of all reports or more) are spread over that many
buckets and their dimension rows are copied to each bucket, so no single
task receives a hot key's rows.  Named strategies apply Spark's join hints
to the dimension side only.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JOIN_STRATEGIES = ("broadcast", "merge", "shuffle_hash", "shuffle_replicate_nl")

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return df.count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its size is within bound, otherwise
    unchanged so the planner shuffles it instead."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hot_keys(facts: DataFrame, keys: list[str], fraction: float = 0.01,
             min_share: float = 0.001, seed: int = 17) -> DataFrame:
    """Keys without nulls holding at least ``min_share`` of a sample of the fact rows: at
    most ``1 / min_share`` keys, so safe to broadcast."""
    sample = facts.select(*keys).sample(fraction=fraction, seed=seed)
    per_key = sample.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = sample.agg(F.count(F.lit(1))).scalar()
    return (per_key
            .where(F.col("_n") >= F.greatest(F.lit(2), total * F.lit(min_share)))
            .dropna(subset=keys).select(*keys))


def lookup_join(facts: DataFrame, lookup: DataFrame, left_on, right_on=None, how: str = "left",
                strategy: str = "auto", max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                salt_buckets: int = 0, keep_right_keys: bool = False) -> DataFrame:
    """Join ``facts`` to ``lookup`` where ``left_on[i] == right_on[i]``.

    ``left_on`` holds column names or expressions over ``facts``; ``right_on``
    holds column names of ``lookup`` (defaults to ``left_on``'s names).  The
    output has every fact column, then the lookup's non-key columns (its keys
    too with ``keep_right_keys``).  Null keys never match.
    """
    left_on = list(left_on)
    right_on = list(right_on) if right_on is not None else list(left_on)
    if len(left_on) != len(right_on):
        raise ValueError("left_on and right_on differ in length")
    kl = [f"__lk{i}" for i in range(len(left_on))]
    kr = [f"__rk{i}" for i in range(len(right_on))]
    f = facts.select("*", *[_as_col(c).alias(k) for c, k in zip(left_on, kl)])
    right_keys = [c for c in right_on if isinstance(c, str)]
    payload = [c for c in lookup.columns if keep_right_keys or c not in right_keys]
    d = lookup.select(*[_as_col(c).alias(k) for c, k in zip(right_on, kr)],
                      *[F.col(f"`{c}`") for c in payload])

    if strategy == "auto":
        if fits_broadcast(d, max_broadcast_rows):
            d = F.broadcast(d)
        elif salt_buckets and salt_buckets > 1:
            return _salted_join(f, d, kl, kr, how, salt_buckets).drop(*kl, *kr)
    elif strategy in JOIN_STRATEGIES:
        d = d.hint(strategy)
    elif strategy != "none":
        raise ValueError(f"unknown join strategy {strategy!r}")
    cond = [F.col(a) == F.col(b) for a, b in zip(kl, kr)]
    return f.join(d, cond, how).drop(*kl, *kr)


def _salted_join(f: DataFrame, d: DataFrame, kl, kr, how, buckets: int) -> DataFrame:
    hot = hot_keys(f, kl)
    hot_l = F.broadcast(hot.withColumn("__hot", F.lit(True)))
    hot_r = F.broadcast(hot.toDF(*kr).withColumn("__hot", F.lit(True)))
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in f.columns])
    # null keys match nothing, so their rows can go anywhere
    no_key = reduce(or_, [F.col(k).isNull() for k in kl])
    fs = (f.join(hot_l, kl, "left")
          .withColumn("__salt", F.when(no_key, F.pmod(row_hash, F.lit(1 << 20)))
                      .when(F.col("__hot"), F.pmod(row_hash, F.lit(buckets)))
                      .otherwise(F.lit(0)).cast("int"))
          .drop("__hot"))
    ds = (d.join(hot_r, kr, "left")
          .withColumn("__salt", F.explode(
              F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(buckets - 1)))
              .otherwise(F.array(F.lit(0)))))
          .drop("__hot"))
    cond = [F.col(a) == F.col(b) for a, b in zip(kl, kr)] + [fs["__salt"] == ds["__salt"]]
    return fs.join(ds, cond, how).drop(fs["__salt"]).drop(ds["__salt"])
