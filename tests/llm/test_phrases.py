"""Mined phrases against a count of every run of words."""

import random
import re
from collections import Counter, defaultdict

import pytest

from blotter.llm import phrases, queries
from tests.conftest import data_dir
from tests.llm.test_rewritten_texts import DOC

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_phrases(rows, least=100, top=2000, percent=100):
    """lang, rank, phrase, a, l, r, n, score by counting everything."""
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(1, 6):
                f[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        gone = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if p[i:j] != p and 100 * a >= percent * often[p[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in gone:
                score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k)
                               for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_phrases_equal_a_full_count(spark):
    rng = random.Random(3)
    vocabulary = ["en", "de", "fr", "the", "Of", "new", "york", "é", "漢字", "#x", "\U0001f600", "a\x00b", *"abcdefgh"]
    rows = []
    for i in range(400):
        words = [rng.choice(["new york city hall", "of the", *vocabulary]) for _ in range(60)]
        rows.append((i, rng.choice([" ", "\t ", "  "]).join(
            w + rng.choice(["", "", "", "", ".", "\n", "\r\n", "; "]) for w in words), 1, "k",
            rng.choice(["en", "en", "de", None, ""])))
    # made-up odd rows
    rows += [(None, None, 1, "k", None), (1, "", 1, "k", "en"), (2, " . ", 1, "k", "fr"), rows[0], rows[0],
             (3, "very long text " * 60_000, 1, "k", "en"), (4, "w" * 400_000, 1, "k", "en")]
    docs = spark.createDataFrame(rows, DOC.replace("form", "lang")).repartition(6)
    want = plain_phrases([(r[4], r[1]) for r in rows], least=20, top=50, percent=90)
    assert {r[0] for r in want} == {"en", "de", "und", ""}
    for size in (phrases.TRIE_PHRASES, 600):
        got = phrases.collocations(docs, 20, 50, 90, trie_phrases=size)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == want
    assert phrases.collocations(docs.limit(0)).count() == 0
    assert phrases.collocations(docs.where("doc_id = 2")).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_common_phrases(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("lang", "text").collect()
    got = queries.common_phrases(spark, data_dir(folder)).collect()
    assert sorted(map(tuple, got)) == plain_phrases(map(tuple, rows))
