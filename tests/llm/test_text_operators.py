"""Document operators against plain restatements on small made-up rows."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm import decontaminate, near_dups, packing, privacy, quality

DOC = "doc_id long, text string, lang string, score double"


def make_docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", 0.5) for i, t in enumerate(texts)], DOC)


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


# --- quality

def test_quality_separates_held_out_documents(spark):
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(300):
        good = rng.random() < 0.8
        words = [rng.choice(["house", "river", "and", "the", "walks", "green", "on"])
                 for _ in range(rng.randrange(30, 80))]
        texts.append(" ".join(words) if good else " ".join(w.upper() + "$$$" for w in words))
        labels.append((i, int(good)))
    docs = make_docs(spark, texts)
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    model = quality.train_quality_model(docs, marks.where("doc_id < 200"))
    rows = docs.where("doc_id >= 200").select(
        "doc_id", quality.quality_score(model, F.col("text")).alias("s")).collect()
    right = sum((r.s >= quality.ACCEPT_SCORE) == bool(labels[r.doc_id][1]) for r in rows)
    assert right >= 0.97 * len(rows) and all(0 <= r.s <= 1 for r in rows)


def test_quality_of_odd_rows(spark):
    docs = make_docs(spark, [None, "", "   ", "ok", "x" * 300_000])
    for rows in ([], [(3, 1)], [(3, None), (None, 1)]):
        marks = spark.createDataFrame(rows, "doc_id long, quality int")
        model = quality.train_quality_model(docs, marks)
        scores = [r[0] for r in docs.select(quality.quality_score(model, F.col("text"))).collect()]
        assert len(scores) == 5 and all(s >= quality.ACCEPT_SCORE for s in scores)
    assert docs.limit(0).select(quality.quality_score(model, F.col("text"))).count() == 0


# --- packing

def test_packing_keeps_every_token_once(spark):
    rng = random.Random(2)
    texts = [prose(rng, rng.choice([3, 50, 700])) for _ in range(60)]
    texts += [None, "", "<|endoftext|> it'sé 漢  \n\n x", texts[0], " " * 1_000_000]
    docs = make_docs(spark, texts)
    rows = packing.pack(packing.tokenize(docs, max_length=256), 256, group_size=40).collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = b"".join(bytes(r.ids) for r in pieces)
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(ids, dtype="<u4").tolist() == expected
        assert [r.start for r in pieces] == list(np.cumsum([0] + [r.length for r in pieces]))[:-1]
        assert {r.doc_tokens for r in pieces} == {len(expected)}
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256


def test_packing_keeps_columns_whose_names_clash(spark):
    pieces = spark.range(30).select((F.col("id") + 1).alias("length"), F.lit("mine").alias("_group"),
                                    F.lit("mine").alias("key"), F.lit("mine").alias("offset"))
    rows = packing.pack(pieces, 64, group_size=10).collect()
    assert len(rows) == 30 and {(r["_group"], r.key) for r in rows} == {("mine", "mine")}
    assert {type(r.offset) for r in rows} == {int}


def test_first_fit_decreasing_is_first_fit():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 101, 300)
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    room = []
    for i in np.argsort(-lengths, kind="stable"):
        b = next((b for b, r in enumerate(room) if r >= lengths[i]), len(room))
        if b == len(room):
            room.append(100)
        assert (bins[i], offsets[i]) == (b, 100 - room[b])
        room[b] -= lengths[i]
    assert len(packing.first_fit_decreasing(lengths[:0], 9)[0]) == 0


# --- near duplicates

def shingle_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components(texts, n, percent=80):
    sets = [shingle_set(t, n) for t in texts]
    label = list(range(len(texts)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return [(i, len(sets[i]), root(i), root(i) == i) for i in range(len(texts))]


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_brute_force(spark, words):
    rng = random.Random(words)
    texts = [None, "", " \t", "One", "one", "one two", "ONE  two", "Éa b", "éa b"]
    for _ in range(25):                            # families around the link threshold
        base = prose(rng, rng.choice([8, 40, 150])).split()
        for _ in range(rng.choice([1, 3, 30])):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 12))):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
    texts += [texts[20]] * 5
    got = near_dups.near_duplicates(make_docs(spark, texts), words=words).orderBy("doc_id")
    assert [tuple(r) for r in got.collect()] == components(texts, words)


def test_chain_of_links_is_one_component(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words[:-10 * k or None] + [f"n{j}" for j in range(10 * k)]) for k in range(6)]
    steps = [" ".join([f"s{i}" for i in range(k, k + 60)]) for k in range(0, 60, 4)]
    texts += steps
    got = near_dups.near_duplicates(make_docs(spark, texts), words=2).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == components(texts, 2)


def test_near_duplicates_of_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, None)],
                                 "doc_id long, text string")
    rows = near_dups.near_duplicates(docs, words=2).collect()
    assert sorted((r.doc_id or -1, r.component_id, r.kept) for r in rows if r.doc_id) == [
        (4, 4, True), (4, 4, True)]
    assert [r.kept for r in rows if r.doc_id is None] == [True, True]
    assert near_dups.near_duplicates(docs.limit(0)).count() == 0


# --- decontamination

def plain_hits(texts, items, window):
    def split(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [(m[0], m.span()) for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]

    out = []
    for text in texts:
        words = split(text)
        hit, found = set(), set()
        for item_id, item in items:
            w = [x for x, _ in split(item)]
            for part in ([w[i:i + window] for i in range(max(1, len(w) - window + 1))] if w else []):
                for i in range(len(words) - len(part) + 1):
                    if [x for x, _ in words[i:i + len(part)]] == part:
                        hit |= set(range(i, i + len(part)))
                        found.add(item_id)
        spans = [(words[i][1][0], words[i][1][1]) for i in sorted(hit)]
        out.append((len(words), len(hit), sorted(found), spans))
    return out


@pytest.mark.parametrize("block_bytes", [32 << 20, 60])
def test_benchmark_hits_match_brute_force(spark, block_bytes):
    rng = random.Random(5)
    items = [(i, prose(rng, rng.choice([2, 4, 9]), 30)) for i in range(8)]
    items += [(8, None), (9, "!?"), (10, items[0][1]), (3, items[3][1])]
    texts = [None, "", "...", "漢é W1"]
    for _ in range(40):
        parts = [prose(rng, rng.randrange(8), 30) for _ in range(2)]
        texts.append(f"é, {parts[0]} -- {rng.choice(items)[1] or ''}; {parts[1]}".replace(" w1", "\nW1"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    hits = decontaminate.benchmark_hits(bench, F.col("text"), window=4, block_bytes=block_bytes)
    rows = make_docs(spark, texts).select("doc_id", hits.alias("h")).orderBy("doc_id").collect()
    for r, (n, n_hit, found, words), text in zip(rows, plain_hits(texts, items, 4), texts):
        assert (r.h.n_words, r.h.n_hit, r.h.item_ids) == (n, n_hit, found)
        covered = {c for s, e in zip(r.h.starts, r.h.ends) for c in range(s, e)}
        assert all(set(range(*w)) <= covered for w in words)
        assert all(text[s] not in " -,;" and text[e - 1] not in " -,;"
                   for s, e in zip(r.h.starts, r.h.ends))
    none = decontaminate.benchmark_hits(bench.limit(0), F.col("text"))
    assert make_docs(spark, texts).where(none["n_hit"] > 0).count() == 0


def test_automaton_stays_small_and_long_items_are_found_whole(spark):
    rng = random.Random(13)
    item = prose(rng, 60_000, 50_000)
    automaton = decontaminate.build_automaton([(1, item)], 10)
    assert automaton.get_stats()["total_size"] < 60 * len(item)
    words = item.split()
    texts = [" ".join(words[i:i + n]) for i, n in ((49_995, 10), (49_991, 10), (50_003, 9), (3, 700))]
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    for block_bytes in (1 << 20, 100_000):
        hits = decontaminate.benchmark_hits(bench, F.col("text"), block_bytes=block_bytes)
        rows = make_docs(spark, texts).select("doc_id", hits["n_hit"].alias("n")).orderBy("doc_id")
        assert [r.n for r in rows.collect()] == [10, 10, 0, 700]


# --- privacy

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".") if kind == "ip"),
                "card": 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in double) % 10 == 0,
                "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((kind, *m.span()))
    return out


def test_base_spans_match_the_plain_patterns():
    # made-up fragments, none of them anybody's
    bits = ["4111 1111 1111 1111", "4111111111111112", "10.0.0.1", "256.1.1.1", "1.2.3.4.5.6.7.8.9",
            "+1 (555) 555-0100", "+1+22 333 4444 5", "a.b@c.example", "@", "x@y", "@a.b", "a@b@c.de.",
            "..", "-", " ", "é", "7", "007.0.0.010", "é@ex.org", "a@-.-"]
    rng = random.Random(6)
    for _ in range(20_000):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(1, 7)))
        assert sorted(privacy.find_spans(text, {})) == sorted(plain_spans(text)), text
    for text in ("a" * 300_000, "1" * 300_000, "1." * 100_000, "+1 " * 100_000, "a@" * 100_000):
        privacy.find_spans(text, {})


def test_words_that_disclose_a_value_are_found_and_removed(spark):
    rng = random.Random(7)
    mail = "boss@firm.example"                      # made up
    texts = [prose(rng, 30, 60) for _ in range(200)]
    texts += [f"{prose(rng, 5, 60)} Zanzibar {prose(rng, 2, 60)} {mail} {prose(rng, 5, 60)}"
              for _ in range(8)]
    texts += [f"unusual words around one@copied.example again {i}" for i in range(30)]
    docs = make_docs(spark, texts + [None, ""])
    words = privacy.disclosing_words(docs)
    assert [r.word for r in words.collect()] == ["zanzibar"]
    clean = docs.select("doc_id", privacy.sanitised(words, F.col("text")).alias("t")).collect()
    for r in clean:
        before = dict(enumerate(texts)).get(r.doc_id)
        if r.doc_id < 200 or r.doc_id >= len(texts):
            assert r.t == (before if r.doc_id < 200 else [None, ""][r.doc_id - len(texts)])
        else:
            assert "@" not in r.t and "Zanzibar" not in r.t and "<email>" in r.t
    assert privacy.disclosing_words(docs.limit(0)).count() == 0


def test_full_names_and_fixed_phrases_disclose_an_address(spark):
    rng = random.Random(11)
    # a made-up person and signature
    texts = [prose(rng, 60, 300) for _ in range(200)]
    texts += [f"{prose(rng, 30, 300)} by Jonna Smithers js@firm.example Acmea Corpo {prose(rng, 30, 300)}"
              for _ in range(8)]
    words = privacy.disclosing_words(make_docs(spark, texts))
    assert {r.word for r in words.collect()} == {"by", "jonna", "smithers", "acmea", "corpo"}


def test_more_documents_and_copies_never_hide_a_disclosing_word(spark):
    rng = random.Random(12)
    other = [prose(rng, 12, 100) for _ in range(2000)]
    # a made-up address
    beside = [f"{prose(rng, 6, 100)} Zanzibar {prose(rng, 2, 100)} js@firm.example {prose(rng, 6, 100)}"
              for _ in range(600)]
    for some in (beside[:8], beside[:8] + beside[:1] * 20, beside):
        words = privacy.disclosing_words(make_docs(spark, other + some))
        assert [r.word for r in words.collect()] == ["zanzibar"]


def test_the_size_of_the_corpus_does_not_decide_what_discloses(spark):
    rng = random.Random(13)
    # a made-up address; "often" has most of its documents elsewhere, "mostly" a quarter
    beside = [f"{prose(rng, 6, 100)} often mostly {prose(rng, 2, 100)} js@firm.example {prose(rng, 6, 100)}"
              for _ in range(9)]
    elsewhere = [f"{prose(rng, 6, 100)} often" for _ in range(12)] + [f"mostly {prose(rng, 6, 100)}"] * 3
    for unrelated in (100, 10_000):
        other = [prose(rng, 12, 100) for _ in range(unrelated)]
        words = privacy.disclosing_words(make_docs(spark, beside + elsewhere + other)).collect()
        assert [(r.word, r.disclosed) for r in words] == [("mostly", 0.75)]


def test_contexts_of_a_frequent_pair_are_merged_in_portions(spark):
    # made up: 40 different surroundings of one value, and 40 copies of one
    rows = [("v", "many", 1.0, [10 * i + j for j in range(8)]) for i in range(40)]
    rows += [("v", "copied", 1.0, list(range(8)))] * 40
    found = spark.createDataFrame(rows, "value string, word string, disclosed double, context array<long>")
    for portions in (1, 7):
        proven = privacy._in_different_texts(found.repartition(20), 3, portions).collect()
        assert [(r.word, len(r.contexts)) for r in proven] == [("many", 3)]


def test_any_number_of_disclosing_words_can_be_looked_up(spark):
    # made-up words and address
    texts = ["Ann met BOB at a@b.example", "Bob", "Bob", "carl and ann", "nobody", "", None]
    words = spark.createDataFrame([("ann", 1.0), ("bob", 0.7), ("carl", 0.95)],
                                  "word string, disclosed double")
    docs = make_docs(spark, texts).withColumn("held", F.lit("mine"))
    for function in (privacy.with_personal_spans, privacy.with_sanitised_text):
        few, many = (function(docs, words, max_words=n) for n in (3, 2))
        assert few.columns == many.columns
        assert few.orderBy("doc_id").collect() == many.orderBy("doc_id").collect()
    assert [r.text for r in many.orderBy("doc_id").collect()] == [
        " met <name> at <email>", "<name>", "<name>", " and ", "nobody", "", None]
