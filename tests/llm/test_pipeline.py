"""The corpus pipeline, stage by stage and as a whole, on small made-up tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_text_operators import prose

#: Names that operators could use for columns of their own.
CLASHING = ["score", "hits", "kept", "component_id", "count", "id", "length", "_group", "place"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = "which river runs under the old stone bridge of the town named first"


@pytest.fixture(scope="module")
def stages():
    return dict(corpus_pipeline.STAGES)


def docs_of(spark, texts):
    """Documents from (id, text) pairs, with columns whose names may clash."""
    rows = [(i, t, "en", "site", None if t is None else len(t)) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).select("*", *[F.lit("mine").alias(c) for c in CLASHING])


@pytest.fixture
def folder(spark, scratch_dir):
    """Benchmark items and labels: the first 40 documents are good, the next 20 are not."""
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 40)) for i in range(60)], "doc_id long, quality int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    return scratch_dir


def corpus():
    rng = random.Random(8)
    good = [(i, prose(rng, 200, 5000)) for i in range(45)]
    junk = [(i, " ".join("$$$ %%% ###".split() * 30)) for i in range(45, 60)]
    labelled_junk = [(i, " ".join(w.upper() + "$$$" for w in t.split())) for i, t in good[40:]]
    return good[:40] + labelled_junk + junk


def kept_ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_quality_stage_drops_rejected_documents(spark, folder, stages):
    docs = docs_of(spark, corpus() + [(70, None), (71, "")])
    out = stages["quality"](spark, docs, folder)
    ids = kept_ids(out)
    assert out.columns == docs.columns
    assert [i for i in ids if i < 60] == list(range(40))
    assert (70 in ids) == (71 in ids)


def test_one_document_of_each_group_stays(spark, folder, stages):
    rng = random.Random(9)
    one, two = prose(rng, 200, 5000), prose(rng, 200, 5000)
    texts = [(5, one), (3, one + " more"), (9, one), (4, two), (4, two), (6, None), (7, ""),
             (8, ""), (None, one), (None, None)]
    docs = docs_of(spark, texts)
    out = stages["near duplicates"](spark, docs, folder)
    assert out.columns == docs.columns
    assert kept_ids(out) == [3, 4, 6, 7, 8, None, None]


def test_documents_with_benchmark_passages_go(spark, folder, stages):
    texts = [(1, f"he asked: {QUESTION.upper()}?"), (2, "which river runs under the bridge"),
             (3, None), (4, ""), (None, "no question")]
    out = stages["benchmark leaks"](spark, docs_of(spark, texts), folder)
    assert kept_ids(out) == [2, 3, 4, None]


def test_personal_data_is_replaced_and_every_document_stays(spark, folder, stages):
    texts = [(1, "write to kim@mail.example today"),     # made up
             (2, "nothing here"), (2, "nothing here"), (3, None), (4, "")]
    out = stages["personal data"](spark, docs_of(spark, texts), folder)
    rows = {(r.doc_id, r.text, r.n_chars, r.score) for r in out.collect()}
    assert out.count() == 5
    assert rows == {(1, "write to <email> today", 22, "mine"), (2, "nothing here", 12, "mine"),
                    (3, None, None, "mine"), (4, "", 0, "mine")}


def test_long_documents_are_packed_in_several_groups(spark, folder, stages):
    rng = random.Random(14)
    text = " ".join(rng.choices(QUESTION.split(), k=250_000))
    docs = spark.range(80, numPartitions=4).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    rows = stages["packing"](spark, docs, folder)
    groups = rows.groupBy(F.shiftright("sequence_id", 32)).count().collect()
    assert len(groups) > 1 and max(r["count"] for r in groups) < 2 * 4096


def test_whole_pipeline(spark, folder):
    rng = random.Random(10)
    first = corpus()[0][1]
    added = [(80, first), (81, f"{prose(rng, 50)} {QUESTION} {prose(rng, 50)}"), (82, prose(rng, 9000, 5000))]
    docs_of(spark, corpus() + added).write.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(range(40)) | {82}
    for i in (0, 82):
        pieces = sorted((r.start, r.length, r.doc_tokens) for r in rows if r.doc_id == i)
        assert sum(n for _, n, _ in pieces) == pieces[0][2]


def test_empty_tables_pass_through(spark, folder):
    empty = docs_of(spark, [(1, "x")]).where("false")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, empty, folder)
        assert out.count() == 0
        assert name == "packing" or out.columns == empty.columns
