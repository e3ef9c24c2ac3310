"""Damaged records among the replicas of a web archive.

Each replica's records are hashed, hashes of records that start in the same
range of offsets are hashed together, and so on up to one root per archive
file.  Equal roots prove a file sound; below unequal roots only the branches
that differ are followed, down to the records at fault.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.sources.work_tables import WorkTables


def page_records(pages: DataFrame, file: Column) -> DataFrame:
    """Pages as WARC resource records: ``file``, ``record_id`` and ``record``
    (the record's bytes).  A null url or html is empty."""
    body = F.coalesce("html", F.lit(""))
    text = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))
    return pages.select(file.alias("file"), F.col("page_id").alias("record_id"),
                        F.encode(text, "UTF-8").alias("record"))


def record_hash(record: Column | str = "record") -> Column:
    """The hash by which the audit knows a record; a null record is empty."""
    return F.sha2(F.coalesce(record, F.lit(b"")), 256)


def with_offsets(records: DataFrame) -> DataFrame:
    """``offset``, where each record starts in its ``file``, from the records'
    ``size``.  Records of a file lie in the order of ``record_id``, then
    ``hash``.  Hash the records before, so that no record's bytes are sorted."""
    before = (Window.partitionBy("file").orderBy("record_id", "hash")
              .rowsBetween(Window.unboundedPreceding, -1))
    return records.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))


def _levels(records: DataFrame, replica: str, tables: WorkTables, range_bits: int,
            fan_bits: int, height: int) -> list[DataFrame]:
    """The tree's levels from the records up: ``file``, ``node``, ``hash``."""
    leaves = records.select(
        F.coalesce("file", F.lit("")).alias("file"), F.col("offset").alias("node"),
        "hash")
    levels = [tables.save(leaves, f"{replica}_0")]
    for level in range(1, height + 1):
        step = range_bits if level == 1 else fan_bits
        joined = F.array_sort(F.collect_list(F.struct("node", "hash")))
        levels.append(tables.save(
            levels[-1].groupBy("file", F.shiftright("node", step).alias("up"))
            .agg(F.sha2(F.to_json(joined), 256).alias("hash"))
            .select("file", F.col("up").alias("node"), "hash"), f"{replica}_{level}"))
    return levels


def audit_replicas(first: DataFrame, second: DataFrame, range_bits: int = 16,
                   fan_bits: int = 5) -> DataFrame:
    """Records on which two replicas disagree: ``file``, ``offset`` and
    ``finding`` ('altered', or 'only in first' / 'only in second').

    Both have ``file``, ``offset`` and ``hash`` (see ``record_hash``), with the
    offsets of the archive's index: a replica rebuilt without a record, so that
    all later ones moved, differs from there on.  A leaf joins the records
    that start within 2 ** ``range_bits`` bytes, a node 2 ** ``fan_bits``
    nodes, so no group grows with a file.  A null file counts as unnamed, a
    null record as empty; rows without an offset are left out.  A record that
    one replica repeats is reported as altered.  Empty replicas agree.
    """
    tables = WorkTables(first.sparkSession)
    first, second = (r.where("offset is not null") for r in (first, second))
    largest = first.select("offset").union(second.select("offset")).agg(F.max("offset")).first()[0]
    above = max(0, (largest or 0).bit_length() - range_bits)
    height = 1 + -(-above // fan_bits)
    a, b = (_levels(r, name, tables, range_bits, fan_bits, height)
            for r, name in ((first, "first"), (second, "second")))

    suspects = None
    for level in range(height, 0, -1):
        x, y = (_below(t[level], suspects, fan_bits) for t in (a, b))
        suspects = tables.save(
            x.join(y.withColumnRenamed("hash", "other"), ["file", "node"], "full")
            .where(~F.col("hash").eqNullSafe(F.col("other"))).select("file", "node"),
            f"suspects_{level}")
    x, y = (_below(t[0], suspects, range_bits).groupBy("file", "node").agg(
        F.sort_array(F.collect_list("hash")).alias(name)) for t, name in ((a, "x"), (b, "y")))
    return (x.join(y, ["file", "node"], "full").where(~F.col("x").eqNullSafe(F.col("y")))
            .select("file", F.col("node").alias("offset"),
                    F.when(F.col("y").isNull(), "only in first")
                    .when(F.col("x").isNull(), "only in second")
                    .otherwise("altered").alias("finding")))


def _below(level: DataFrame, suspects: DataFrame | None, bits: int) -> DataFrame:
    """A level's nodes under the suspect nodes of the level above."""
    if suspects is None:
        return level
    above = suspects.select("file", F.col("node").alias("_up"))
    return (level.withColumn("_up", F.shiftright("node", bits))
            .join(above, ["file", "_up"], "left_semi").drop("_up"))
