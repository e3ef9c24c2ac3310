"""Lines that many documents repeat.

Boilerplate such as licence lines and navigation recurs across documents.
Every long line is hashed under a normalised key; keys found in many documents
are dropped everywhere but in the last document that holds them, so no text is
lost from the corpus altogether.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators import lookup_join
from blotter.sources.work_tables import WorkTables

_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line without outer white space and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(_SPACE))
    # lower() is faster than translate(), but changes letters beyond A-Z too
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def without_repeated_lines(docs: DataFrame, min_documents: int = 5, min_chars: int = 40) -> DataFrame:
    """Drop lines whose key has at least ``min_chars`` characters and occurs in
    at least ``min_documents`` documents; the largest doc_id that holds a key
    keeps its lines.

    Returns ``doc_id``, ``n_lines`` (before dropping), ``n_dropped`` and
    ``kept``, the other lines in their order, for every row of ``docs``.  Null
    and empty texts are one empty line.  Rows that repeat an id are one
    document; a row without an id keeps all its lines and counts for none."""
    texts = docs.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # an id may come with several texts, so positions belong to both
    version = F.xxhash64("text").alias("version")
    lines = (texts.where("doc_id is not null").select("doc_id", version, F.posexplode(F.split("text", "\n")))
             .where(F.length(F.btrim("col", F.lit(_SPACE))) >= min_chars)
             .withColumn("key", line_key(F.col("col")))
             .select("doc_id", "version", "pos", F.xxhash64("key").alias("h1"),
                     F.xxhash64(F.lit(-1), "key").alias("h2")))

    tables = WorkTables(docs.sparkSession)
    frequent = tables.save(
        lines.groupBy("h1", "h2").agg(F.count_distinct("doc_id").alias("documents"),
                                      F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents).select("h1", "h2", "keeper"), "frequent")
    dropped = tables.save(
        lookup_join(lines, frequent, ["h1", "h2"], how="inner", salt_buckets=64)
        .where("doc_id <> keeper").groupBy("doc_id", "version")
        .agg(F.collect_set("pos").alias("dropped")), "dropped")

    def others(lines: Column) -> Column:
        every = F.sequence(F.lit(0), F.size(lines) - 1)
        return F.array_join(F.transform(F.array_except(every, F.col("dropped")), lambda i: lines[i]), "\n")

    # the one-element array splits the text once instead of once a line
    kept = F.transform(F.array(F.split("text", "\n")), others)[0]
    return (texts.withColumn("version", version).join(dropped, ["doc_id", "version"], "left")
            .select("doc_id",
                    (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1)
                    .cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("kept")))
