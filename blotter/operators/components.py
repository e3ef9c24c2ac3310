"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources.work_tables import WorkTables


def _nearest(links: DataFrame) -> DataFrame:
    """Each ``a`` with its smallest ``b``, or itself if that is smaller."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def connected_components(links: DataFrame, tables: WorkTables, name: str = "links") -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of all ids in the
    links ``a``, ``b``; links with a null count for nothing.

    Links are moved in turns: those to larger neighbours, then those to smaller
    ones, go to the smallest neighbour of all.  Chains shorten to stars in a few
    turns whatever the order of their ids, and no turn adds links."""
    backwards = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    both_ways = F.inline(F.array(F.struct("a", "b"), backwards))
    first = tables.save(links.select("a", "b").dropna().distinct(), f"{name}_first")
    edges = tables.save(first.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}_0")
    turn, before = 0, None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                          F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == before or not state[0]:
            break
        turn, before = turn + 1, state
        around = edges.select(both_ways)
        large = tables.save(around.where("b > a").join(_nearest(around), "a").select(
            F.col("b").alias("a"), F.col("least").alias("b")).distinct(), f"{name}_large_{turn}")
        least = _nearest(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        after = tables.save(small.where("a <> b").union(least).distinct(), f"{name}_{turn}")
        tables.drop(f"{name}_large_{turn}", f"{name}_{turn - 1}")
        edges = after
    alone = first.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    found = tables.save(edges.toDF("id", "component").union(alone.select("id", F.col("id").alias("component")))
                        .groupBy("id").agg(F.min("component").alias("component")), f"{name}_components")
    tables.drop(f"{name}_first", f"{name}_{turn}")
    return found
