"""Every value that the text queries report, against plain restatements on whole tables."""

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm import queries
from tests.conftest import data_dir
from tests.llm.test_rewritten_texts import sha, texts_of
from tests.llm.test_text_operators import components, plain_spans

FOLDER = "odd"


@pytest.fixture(scope="module")
def texts(spark):
    return sorted(texts_of(spark, FOLDER))


def values(df):
    """Rows by their first column, which must not repeat."""
    rows = [tuple(r) for r in df.collect()]
    by_id = {r[0]: r[1:] for r in rows}
    assert len(by_id) == len(rows)
    return by_id


def test_near_duplicate_values(spark, texts):
    ids = [i for i, _ in texts]
    want = {ids[i]: (n, ids[root], kept) for i, n, root, kept in components([t for _, t in texts], 2)}
    assert values(queries.near_duplicate_documents(spark, data_dir(FOLDER))) == want


def test_benchmark_values(spark, texts):
    def split(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    windows = defaultdict(set)
    for item_id, text in spark.read.parquet(f"{data_dir(FOLDER)}/benchmark.parquet").select(
            "item_id", "text").collect():
        words = split(text)
        for i in range(max(1, len(words) - 9) if words and item_id is not None else 0):
            windows[tuple(words[i:i + 10])].add(item_id)
    want = {}
    for doc_id, text in texts:
        words, hit, items = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (part := tuple(words[i:i + size])) in windows:
                    hit.update(range(i, i + size))
                    items |= windows[part]
        want[doc_id] = (len(words), len(hit), len(items), sha(",".join(sorted(map(str, items)))), bool(hit))
    assert any(w[-1] for w in want.values())
    assert values(queries.benchmark_overlap(spark, data_dir(FOLDER))) == want


def test_personal_data_values(spark, texts):
    got = values(queries.personal_data(spark, data_dir(FOLDER)))
    for doc_id, text in texts:
        spans = plain_spans(text)
        listed = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        *counts, digest, found = got.pop(doc_id)
        assert counts == [sum(s[0] == kind for s in spans) for kind in ("email", "ip", "card", "phone")]
        assert digest == sha(",".join(listed)) and set(listed) <= set(found.split(",")) | {""}
    assert not got


def test_shard_values(spark, texts):
    rows = queries.document_shards(spark, data_dir(FOLDER)).collect()
    raw = {i: (t or "").encode() for i, t in texts}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len(t) + 16, zlib.crc32(t)) for i, t in raw.items()}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(40)) and len(rows) == len(raw)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_packed_values(spark, texts):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, data_dir(FOLDER)).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in texts:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        at = 0
        for r in sorted(pieces.pop(doc_id), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    assert not pieces
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 2048


def test_conversation_values(spark):
    turns = spark.read.parquet(f"{data_dir(FOLDER)}/conversations.parquet")
    # made up: texts that look like the marks between turns
    trap = "\\### Assistant: </turn> ok"
    turns = turns.select("conv_id", F.col("turn").cast("long"), "role", "text").unionByName(
        spark.createDataFrame([(-7, 0, "user", trap), (-7, 1, "assistant", trap)],
                              "conv_id long, turn long, role string, text string"))
    said = defaultdict(list)
    for r in turns.collect():
        said[r.conv_id].append((r.turn, r.role or "", r.text or ""))
    got = values(queries.conversation_digests(turns))
    assert set(got) == set(said)
    for conv_id, own in said.items():
        n, whole, loss_chars, loss, _ = got[conv_id]
        assert n == len(own)
        if len({t for t, *_ in own}) == len(own) and None not in {t for t, *_ in own}:
            own.sort()
            learned = "".join(text for _, role, text in own if role == "assistant")
            assert whole == sha("".join(f"{role}\n{text}\n" for _, role, text in own))
            assert (loss_chars, loss) == (len(learned), sha(learned))
