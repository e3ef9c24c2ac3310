"""From raw documents to training sequences.

Each stage takes the session, the documents that the stage before it kept
and the folder of the other tables, and returns the documents it keeps; the
last returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import decontaminate, near_dups, packing, privacy, quality
from blotter.sources.work_tables import WorkTables


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the accept threshold."""
    model = quality.train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality_score(model, F.col("text")) >= quality.ACCEPT_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word runs.
    Rows that repeat an id and text are one document too; documents without
    text or id stay."""
    tables = WorkTables(spark)
    found = tables.save(near_dups.near_duplicates(docs, words=5), "decisions")
    extra = tables.save(found.where("not kept").select("doc_id"), "extra")
    repeated = tables.save(found.where("doc_id is not null").groupBy("doc_id").count()
                           .where("count > 1").select("doc_id"), "repeated")
    kept = docs.join(extra, "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of any benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.where(decontaminate.benchmark_hits(items, F.col("text"))["n_hit"] == 0)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced in their texts."""
    clean = privacy.with_sanitised_text(docs, privacy.disclosing_words(docs))
    return clean.withColumn(
        "n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast("long")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048."""
    return packing.pack(packing.tokenize(docs), about=packing.about_pieces(docs))


STAGES = [
    ("quality", accept_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next."""
    tables = WorkTables(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = tables.save(stage(spark, docs, sf_dir), f"stage_{i}")
        if i:
            tables.drop(f"stage_{i - 1}")
    return docs
