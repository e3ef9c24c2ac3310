"""Column profiles: type, rows, nulls and distinct values per column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_count_with_null(*cols) -> Column:
    """Exact count of distinct values (tuples for several columns), a null
    counting as one more value.  ``count_distinct`` alone skips rows with a
    null; wrapping the values in a struct keeps them."""
    return F.count_distinct(F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols]))


def approx_distinct(*cols, lg_k: int = 17) -> Column:
    """Estimated number of distinct non-null values (tuples: all parts
    non-null) with a DataSketches HyperLogLog sketch of 2^lg_k buckets
    (relative standard error about 1.04 / 2^(lg_k/2): 0.29% at 17, so the 2%
    bounds the analyses promise sit beyond six standard errors).

    Values are fed as 64-bit hashes, so every type is accepted and empty
    text counts as a value.  The sketch is an object buffer merged across
    tasks, so its cost does not depend on the size of the generated code."""
    cs = [F.col(c) if isinstance(c, str) else c for c in cols]
    present = reduce(lambda a, b: a & b, [c.isNotNull() for c in cs])
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(present, F.xxhash64(*cs)), lg_k))


def column_profile(df: DataFrame, table_name: str, approx: bool = False,
                   lg_k: int = 17) -> DataFrame:
    """One row per column: table_name, column_name, data_type, row_count,
    null_count and a distinct count.

    Exact (default): every cell becomes a (column index, value) pair; one
    grouped count per pair, combined on each task before a single shuffle,
    gives each column's distinct values (a null counting as one value), its
    null count and the row count, in one pass however many columns there
    are.  ``approx=True`` instead estimates distinct non-null values with
    HyperLogLog sketches (column ``approx_distinct``; see
    ``approx_distinct``), also in one pass and without shuffling values.
    """
    names = df.columns
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(i, c, f.dataType.simpleString()) for i, (c, f) in enumerate(zip(names, df.schema.fields))],
        "col_index int, column_name string, data_type string")
    if approx:
        agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                     *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(names)],
                     *[approx_distinct(F.col(f"`{c}`"), lg_k=lg_k).alias(f"d{i}")
                       for i, c in enumerate(names)])
        stats = agg.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("col_index"), F.col("__rows").alias("row_count"),
                     F.col(f"n{i}").alias("null_count"), F.col(f"d{i}").alias("measure"))
            for i in range(len(names))])))
        measure = "approx_distinct"
    else:
        cells = df.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("col_index"), F.col(f"`{c}`").cast("string").alias("v"))
            for i, c in enumerate(names)])))
        per_value = cells.groupBy("col_index", "v").agg(F.count(F.lit(1)).alias("n"))
        stats = per_value.groupBy("col_index").agg(
            F.sum("n").alias("row_count"),
            F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
            F.count(F.lit(1)).alias("measure"))
        measure = "distinct_count"
    # the column list is as long as the schema: a tiny side, joined on its index
    return (meta.join(F.broadcast(stats) if approx else stats, "col_index", "left")
            .select(F.lit(table_name).alias("table_name"), "column_name", "data_type",
                    F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
                    F.coalesce(F.col("null_count"), F.lit(0)).cast("long").alias("null_count"),
                    F.coalesce(F.col("measure"), F.lit(0)).cast("long").alias(measure)))
