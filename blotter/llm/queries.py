"""Entry points over a folder of tables: ``(spark, folder)`` in, a DataFrame
out.  Each runs one operator over a whole table and reports per document,
page or vector what it decided, with digests instead of long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import chat, decontaminate, fill_middle, lines, near_dups, neighbours, packing
from blotter.llm import page_text, phrases, privacy, quality, sharding


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision of every document.  A fifth of the
    documents, by a checksum of their id, is held out of training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.train_quality_model(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       quality.quality_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= quality.ACCEPT_SCORE).cast("int"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    docs = _table(spark, folder, "documents")
    pieces = packing.tokenize(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    placed = packing.pack(pieces, about=packing.about_pieces(docs))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                         "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return near_dups.near_duplicates(_table(spark, folder, "documents"), words=2)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of all turns and of the text under the loss mask, read back
    from the formatted conversations."""
    texts = turns.select("conv_id", "turn", "role", chat.text_parts("text").alias("parts"))
    whole, read = F.col("formatted"), F.col("read")
    said = F.array_join(F.transform(
        read, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chat.format_conversations(texts)
            .withColumn("read", chat.read_turns(whole))
            .withColumn("learned", chat.loss_text(whole, F.col("loss")))
            .select("conv_id", F.size(read).cast("long").alias("n_turns"),
                    F.sha2(said, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length(whole).cast("long").alias("formatted_chars")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark items."""
    hits = decontaminate.benchmark_hits(_table(spark, folder, "benchmark"), F.col("text"))
    items = F.array_sort(F.transform("hits.item_ids", lambda i: i.cast("string")))
    return (_table(spark, folder, "documents").select("doc_id", hits.alias("hits"))
            .select("doc_id", "hits.n_words", "hits.n_hit",
                    F.size("hits.item_ids").cast("long").alias("n_items"),
                    F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                    (F.col("hits.n_hit") > 0).alias("contaminated")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of equal row counts along a curve over language, source
    and length."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", "lang", "source", "n_chars",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    return sharding.hilbert_shards(
        docs, ["lang", "source", "n_chars"], shards=40, tie=["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document, by kind and position."""
    docs = _table(spark, folder, "documents")
    words = privacy.disclosing_words(docs)
    found = privacy.with_personal_spans(docs.select("doc_id", "text"), words, "s")
    listed = found.select("doc_id", F.arrays_zip("s.kinds", "s.starts", "s.ends").alias("s"))

    def joined(spans):
        return F.array_join(F.transform(
            spans, lambda x: F.concat_ws(":", x["kinds"], x["starts"], x["ends"])), ",")

    def count(kind: str):
        return F.size(F.filter("s", lambda x: x["kinds"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("s", lambda x: x["kinds"] != "term")
    return listed.select(
        "doc_id", *map(count, ("email", "ip", "card", "phone")),
        F.sha2(joined(base), 256).alias("base_sha256"), joined("s").alias("spans"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages")
    text = page_text.article_text(page_text.learn_weights(pages), F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged around a middle of whole lines, with digests
    of the example and of the text restored from it."""
    made = fill_middle.fill_in_middle(_table(spark, folder, "documents"))
    restored = fill_middle.restored_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored, 256).alias("restored_sha256"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many others repeat."""
    kept = lines.without_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that stand together most above chance."""
    return phrases.collocations(_table(spark, folder, "documents"))
