"""Shards that follow a Hilbert curve over document metadata.

Each dimension is quantised to cells that hold about equally many rows, a
cell's place on the Hilbert curve through all dimensions gives the order, and
equal runs of that order are the shards.  Neighbours on the curve are close
in every dimension, so a shard covers a small range of each and readers can
skip files by any of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.sources.work_tables import WorkTables


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with ``bits`` bits in each of
    their columns (Skilling's transposed form, for all rows at once)."""
    x = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        low = q - 1
        for i in range(len(x)):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = top
    while q > 1:
        flip ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= flip
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            index = (index << 1) | ((row >> bit) & 1)
    return index


def _as_numbers(df: DataFrame, dimensions: list[str]) -> list[Column]:
    """Each dimension as a number in the same order.  For text: the six bytes
    after the prefix that all its values share."""
    text = [c for c in dimensions if dict(df.dtypes)[c] == "string"]
    ends = df.agg(*[f(F.encode(F.col(f"`{c}`"), "UTF-8")).alias(f"{k}{i}")
                    for i, c in enumerate(text) for k, f in (("a", F.min), ("b", F.max))]
                  or [F.lit(0)]).first()
    numbers = []
    for c in dimensions:
        if c in text:
            a, b = (bytes(ends[f"{k}{text.index(c)}"] or b"") for k in "ab")
            shared = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            part = F.hex(F.encode(F.col(f"`{c}`"), "UTF-8")).substr(2 * shared + 1, 12)
            numbers.append(F.conv(F.rpad(part, 12, "0"), 16, 10).cast("double"))
        else:
            numbers.append(F.col(f"`{c}`").cast("double"))
    return numbers


def hilbert_shards(docs: DataFrame, dimensions: list[str], shards: int, tie: list[str],
                   bits: int = 5) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (its order there, from 0).

    Row counts of shards differ by one at most.  ``dimensions`` name numeric
    or text columns; null comes first.  Rows at the same place on the curve
    are ordered by ``tie``, so a hot value or group spreads over shards.  All
    other columns are kept, except earlier ones named ``shard`` or ``slot``; an
    empty table stays empty.
    """
    numbers = _as_numbers(docs, dimensions)
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = docs.agg(*[F.percentile_approx(x, steps, 10_000).alias(f"c{i}")
                      for i, x in enumerate(numbers)]).first()

    @F.pandas_udf("long")
    def place(*columns: pd.Series) -> pd.Series:
        cells = [np.where(x.isna(), 0, np.searchsorted(np.unique(cuts[i] or []), x, side="right"))
                 for i, x in enumerate(columns)]
        return pd.Series(hilbert_index(np.stack(cells, axis=1), bits))

    # the row travels as one column, so its names cannot clash with those used here;
    # a saved table fixes which rows each sorted part holds before they are counted
    tables = WorkTables(docs.sparkSession)
    order = ["place", *[F.col(f"doc.`{c}`") for c in tie]]
    ranged = (docs.select(F.struct("*").alias("doc"), place(*numbers).alias("place"))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .select("doc", F.spark_partition_id().alias("part"),
                      F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("row")))
    ranged = tables.save(ranged, "along_the_curve")
    sizes = ranged.groupBy("part").count().orderBy("part").collect()
    total = sum(n for _, n in sizes)
    before = np.concatenate(([0], np.cumsum([n for _, n in sizes]))).astype(int).tolist()
    starts = docs.sparkSession.createDataFrame(
        [(part, start) for (part, _), start in zip(sizes, before)], "part int, before long")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (ranged.join(F.broadcast(starts), "part")
            .select(F.col("doc").dropFields("shard", "slot").alias("doc"),
                    (F.col("before") + F.col("row")).alias("rank"))
            .withColumn("shard", F.expr(f"rank * {shards} div {max(1, total)}").cast("int"))
            .select("doc.*", "shard", (F.col("rank") - first).alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write shards as Parquet folders ``shard=<n>`` below ``path``, which must
    not exist.

    Every file holds one run of the curve, so its column statistics span a
    small range of each dimension and readers skip it by any of them.  A large
    shard is spread over several tasks and files.  An empty table has no folders.
    """
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
