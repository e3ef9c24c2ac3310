"""Texts rearranged or shortened line by line, against plain restatements."""

import hashlib
import os
import re
from collections import defaultdict

import pytest

from blotter.llm import fill_middle, lines, queries
from tests.conftest import data_dir

DOC = "doc_id long, text string, n long, key string, form string"
#: Made-up texts with every kind of line end, white space and mark.
TEXTS = [None, "", "\n", "\n\n", "one", "one\n", "\none", "a\nb\nc", "a\r\n\nb\n\n", "x <P> y\nz", "<S", "<",
         "é\n漢\U0001f600\n\tq", "<M>", " \n \n", "P>\nS>\nM>", "line\n" * 20_000, "w" * 300_000]


def texts_of(spark, folder):
    return [(r.doc_id, r.text) for r in spark.read.parquet(
        os.path.join(data_dir(folder), "documents.parquet")).select("doc_id", "text").collect()]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_example(doc_id, text, rate=100, spm_rate=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    low, high = sorted([h[0] % (len(units) + 1), h[1] % (len(units) + 1)])
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < spm_rate:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("rate", [100, 40])
def test_fill_in_middle_rearranges_whole_lines(spark, rate):
    ids = [None, *range(1, 8 * len(TEXTS))]
    rows = [(i, TEXTS[n % len(TEXTS)], 1, "k", "f") for n, i in enumerate(ids)]
    made = fill_middle.fill_in_middle(spark.createDataFrame(rows + rows[:3], DOC), rate=rate)
    got = made.withColumn("restored", fill_middle.restored_text(made["output"], made["form"])).collect()
    assert sorted(map(str, [(r.doc_id, *r[1:6]) for r in got])) == sorted(
        str((i, *plain_example(i, t, rate))) for i, t, *_ in rows + rows[:3])
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    texts = {i: t or "" for i, t, *_ in rows}
    assert all(r.restored == texts[r.doc_id] for r in got)
    assert fill_middle.fill_in_middle(spark.createDataFrame([], DOC)).count() == 0


def test_fill_in_middle_refuses_marks_that_overlap(spark):
    with pytest.raises(ValueError):
        fill_middle.fill_in_middle(spark.createDataFrame([], DOC), marks=("aba", "b", "c"))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_fill_in_middle_digests(spark, folder):
    got = {r.doc_id: tuple(r)[1:] for r in queries.fill_in_middle_examples(spark, data_dir(folder)).collect()}
    for i, text in texts_of(spark, folder):
        *about, output = plain_example(i, text)
        assert got.pop(i) == (*about, sha(output), sha(text or ""))
    assert not got


def plain_lines(rows, documents=5, chars=40):
    white = " \t\n\x0b\x0c\r"
    lower = {c: c + 32 for c in range(65, 91)}
    where = defaultdict(set)
    for i, text in rows:
        if i is not None:
            for line in (text or "").split("\n"):
                where[line.strip(white).translate(lower)].add(i)
    out = []
    for i, text in rows:
        found = (text or "").split("\n")
        kept = [x for x in found if i is None or len(k := x.strip(white).translate(lower)) < chars
                or len(where[k]) < documents or i == max(where[k])]
        out.append((i, len(found), len(found) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def test_repeated_lines_go_but_for_the_last_document(spark):
    long, other = "A line that is long enough to be judged at all ", "É" * 20 + "z" * 20
    rows = [(i, f"start\n{long}\n  {long.lower()}\r\nend {i}\n{other if i % 2 else ''}") for i in range(11)]
    rows += [(3, f"{other}\n{other}"), (3, rows[3][1]), (None, long), (20, None), (21, ""), (22, "\n\n"),
             (23, (other + "\n") * 30_000), (24, other[:-1]), (25, long * 10_000)]
    docs = spark.createDataFrame([(i, t, 1, "k", "f") for i, t in rows], DOC)
    got = lines.without_repeated_lines(docs)
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_lines(rows)
    assert lines.without_repeated_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_kept_line_digests(spark, folder):
    want = [(i, n, dropped, sha(kept)) for i, n, dropped, kept in plain_lines(texts_of(spark, folder))]
    got = sorted(map(tuple, queries.unrepeated_lines(spark, data_dir(folder)).collect()), key=str)
    assert got == want and sum(r[2] for r in got) > 0
