"""Chat, page text, neighbour, shard and fixity operators on made-up rows."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from blotter.llm import chat, fixity, neighbours, page_text, queries, sharding


# --- chat

def test_every_turn_and_loss_text_is_read_back(spark):
    rng = random.Random(1)
    # made-up texts full of turn marks, escapes and placeholders
    bits = ["<turn assistant>", "</turn>", "\\", "\\b", "\\l", "<", ">", "<image>", "é漢😀", "\n", "ok ", ""]
    turns = [(c, t, rng.choice(["user", "assistant", "sys<te>m"]),
              "".join(rng.choice(bits) for _ in range(rng.randrange(8))))
             for c in range(40) for t in range(rng.randrange(1, 6))]
    turns += [(99, None, None, None), (99, 1, "assistant", None), (99, 1, "assistant", None)]
    rng.shuffle(turns)
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(df.withColumn("parts", chat.text_parts("text")))
    rows = out.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                      chat.loss_text(F.col("formatted"), F.col("loss")).alias("said")).collect()
    assert len(rows) == 41
    for r in rows:
        own = sorted((t for t in turns if t[0] == r.conv_id), key=lambda t: (t[1] is not None, t[1] or 0))
        assert [(t.role, t.text) for t in r.turns] == [(t[2] or "", t[3] or "") for t in own]
        assert r.said == "".join(t[3] or "" for t in own if t[2] == "assistant")
    assert queries.conversation_digests(df.limit(0)).count() == 0


def test_attachments_leave_placeholders_references_and_token_counts(spark):
    parts = [("text", "see <this>", None, None), ("image", None, "a.png", 4), (None, "and", None, None),
             ("document", None, "b.pdf", None), ("video", "x", "c.mp4", 3)]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)],
                               f"conv_id long, turn long, role string, parts {chat.PARTS}")
    row = chat.format_conversations(df).first()
    assert row.formatted == ("<turn user>see \\lthis\\g<image>and<document><file></turn>"
                             "<turn assistant></turn>")
    assert [tuple(a) for a in row.attachments] == [
        ("image", "a.png", 1024), ("document", "b.pdf", 700), ("video", "c.mp4", 0)]
    assert [tuple(s) for s in row.loss] == [(len(row.formatted) - 6, 0)]


# --- main text of pages

# a made-up page with everything around its article that pages tend to have
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></nav>
<div class="cookie-notice">We use cookies on this site to count visits.</div>
<{open}><h1>Head &amp; tail</h1><p><b>First  para <i>graph</i>.<br><p>Second&nbsp;one
is here, with a<!-- no --> longer text.</p><aside>Not this</aside><script>var t="</p>";</script>
<form><input>Send us mail</form><p>End.</p><div class='comments'><p>I liked all of this text very much
indeed.</p></div></{close}><div id="sidebar">More stories to read today</div>
<footer>&copy; all rights reserved by us</footer></body></html>"""
TEXT = "Head & tail\nFirst para graph.\nSecond one is here, with a longer text.\nEnd."


def test_main_text_with_learned_and_default_weights(spark):
    article = PAGE.format(open="article", close="article")
    plain = PAGE.format(open='div class="text"', close="div")
    rows = [(1, article), (2, plain), (3, None), (4, ""), (5, "<nav>Only a menu</nav>"),
            (6, "just text"), (7, article[:article.index("<footer>")]), (8, "<a \"" * 20_000),
            (9, "<p>" * 3000 + "deep"), (10, "<div>" * 2000 + "deep")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    for weights in (page_text.learn_weights(pages), page_text.learn_weights(pages.limit(0))):
        got = dict(pages.select("page_id", page_text.article_text(weights, F.col("html"))).collect())
        assert [got[i] for i in (1, 2, 7)] == [TEXT] * 3
        assert [got[i] for i in (3, 4, 5, 6, 9, 10)] == ["", "", "", "just text", "deep", "deep"]


def test_wrappers_around_the_whole_page_are_not_dropped():
    plain = PAGE.format(open='div class="text"', close="div")
    for page in (plain, PAGE.format(open="article", close="article")):
        for wrapper in ('div class="content no-sidebar"', 'div class="has-sidebar"', "form id=aspnetForm",
                        'div class="layout-with-banner"', 'div class="sidebar-left"'):
            wrapped = page.replace("<body>", f"<body><{wrapper}>").replace(
                "</body>", f"</{wrapper.split()[0]}></body>").replace(
                "<form><input>Send us mail</form>", "")
            assert page_text.main_text(wrapped, {}) == TEXT, wrapper
    # notices and sidebars do not become the article by their length
    short = "<p>A short text about a river that runs past the old town.</p>"
    for name in ("sidebar", "cookie-notice", "newsletter-signup"):
        notice = f"<div class={name}><p>{'Many more words than the text has. ' * 20}</p></div>"
        for page in (f"<div>{short}</div>{notice}", f"{notice}<div>{short}</div>",
                     f"<article>{short}</article>{notice}", f"<div>{notice}{short}</div>"):
            assert page_text.main_text(page, {}) == short[3:-4], page
    menu = "<div><a href=a>Home page</a><a href=b>All our news</a></div>"
    unmarked = f"<body>{menu}{short}<p>&copy; 2020 The river paper</p>{menu}</body>"
    assert page_text.main_text(unmarked, {}) == short[3:-4]
    talk = f"<p>Short text of the page.</p><div class=comments><p>{'I liked it. ' * 50}</p></div>"
    assert page_text.main_text(talk, {}) == "Short text of the page."


def test_best_run_has_the_largest_sum_of_all():
    rng = random.Random(4)
    for n in [1, 2, *[rng.randrange(3, 12) for _ in range(300)]]:
        scores = [rng.choice([-3.0, -1.0, -0.5, 0.0, 0.5, 2.0]) for _ in range(n)]
        first, last = page_text._best_run(scores)
        runs = [sum(scores[i:j]) for i in range(n) for j in range(i + 1, n + 1)]
        assert sum(scores[first:last + 1]) == max(0.0, *runs)
    assert page_text._best_run([]) == (0, -1)


# --- nearest neighbours

def test_neighbours_reach_the_brute_force_result(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((3000, 24)).astype(np.float32)
    x[100:160] = x[100] + 0.05 * rng.standard_normal((60, 24))
    x[7] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(3000, None), (3050, [0.0] * 24), (3100, [None] + [1.0] * 23), (3150, [math.inf] * 24),
           (3200, [float("nan")] * 24), (None, [1.0] * 24), (3250, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest_neighbours(df, block_rows=1000).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(got) == list(range(0, 3000, 50))
    x = x.astype(float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q, found in got.items():
        cosine = unit @ unit[q]
        cosine[q] = -2
        assert sorted(found) == [1, 2, 3, 4, 5]
        assert all(abs(cosine[v] - s) < 1e-12 for v, s in found.values())
        assert [found[r] for r in (1, 2, 3, 4, 5)] == sorted(found.values(), key=lambda h: (-h[1], h[0]))
        hits += len({v for v, _ in found.values()} & set(np.argsort(-cosine, kind="stable")[:5]))
    assert got[50][1][0] == 7 and hits >= 0.9 * 5 * len(got)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (50, [1.0, 1.0]), (3, [0.0, 1.0])],
                               "vec_id long, embedding array<double>")
    rows = neighbours.nearest_neighbours(df).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in rows] == [(0, 1, 50), (0, 2, 3), (50, 1, 0), (50, 2, 3)]
    assert neighbours.nearest_neighbours(df.limit(0)).count() == 0


# --- shards

def test_hilbert_index_visits_every_cell_by_single_steps():
    for dims, bits in ((2, 3), (3, 2)):
        grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), axis=-1).reshape(-1, dims)
        index = sharding.hilbert_index(grid, bits)
        assert sorted(index) == list(range(len(grid)))
        steps = np.abs(np.diff(grid[np.argsort(index)], axis=0)).sum(axis=1)
        assert set(steps) == {1}


def test_shards_have_equal_counts_and_narrow_ranges(spark):
    rng = random.Random(3)
    rows = [(i, f"site{rng.randrange(30):02}" if rng.random() < 0.6 else "site00",
             rng.randrange(10_000), "x") for i in range(4000)]
    rows += [(None, None, None, None)] * 7 + [rows[0]] * 500
    df = spark.createDataFrame(rows, "doc_id long, source string, size long, shard string")
    out = sharding.hilbert_shards(df.drop("shard"), ["source", "size"], 16, ["doc_id"]).collect()
    slots = {}
    for r in out:
        slots.setdefault(r.shard, []).append(r)
    assert len(out) == len(rows) and sorted(slots) == list(range(16))
    assert {len(s) for s in slots.values()} <= {len(rows) // 16, len(rows) // 16 + 1}
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in slots.values())
    widths = [max(r.size or 0 for r in s) - min(r.size or 0 for r in s) for s in slots.values()]
    assert np.median(widths) < 6000
    assert sharding.hilbert_shards(df.limit(0), ["source", "size"], 16, ["doc_id"]).count() == 0
    few = sharding.hilbert_shards(df.limit(3), ["source", "size"], 16, ["doc_id"]).collect()
    assert len({r.shard for r in few}) == 3 and {r.slot for r in few} == {0}


def test_shards_keep_columns_whose_names_clash(spark):
    names = ["doc", "place", "part", "row", "before", "rank", "shard", "slot"]
    df = spark.range(50).select("id", *[F.lit("mine").alias(n) for n in names])
    out = sharding.hilbert_shards(df, ["id"], 5, ["id"])
    assert out.columns == ["id", *names]
    assert {tuple(r) for r in out.select(*names[:-2]).collect()} == {("mine",) * 6}
    assert sorted(map(tuple, out.select("shard", "slot").collect())) == [
        (shard, slot) for shard in range(5) for slot in range(10)]


def test_written_files_hold_runs_of_the_curve(spark, scratch_dir):
    df = spark.range(4000).select("id", (F.xxhash64("id") % 1000).alias("x"),
                                  (F.crc32(F.col("id").cast("string")) % 1000).alias("y"))
    sharded = sharding.hilbert_shards(df, ["x", "y"], 16, ["id"])
    sharding.write_shards(sharded, f"{scratch_dir}/shards")
    back = spark.read.parquet(f"{scratch_dir}/shards")
    assert sorted(map(tuple, back.select(*sharded.columns).collect())) == sorted(map(tuple, sharded.collect()))
    files = back.groupBy(F.input_file_name()).agg(
        F.count_distinct("shard").alias("shards"), (F.max("x") - F.min("x")).alias("x"),
        (F.max("y") - F.min("y")).alias("y")).collect()
    assert {f.shards for f in files} == {1}
    # x spans 2,000 values and y 1,000; a file covers about a quarter of each
    assert np.median([f.x for f in files]) < 1000 and np.median([f.y for f in files]) < 500


# --- fixity

def test_audit_finds_exactly_the_damage(spark):
    rng = random.Random(4)
    pages = spark.createDataFrame(
        [(i, f"http://x.example/{i}", "y" * rng.randrange(3000)) for i in range(400)] + [(None, None, None)],
        "page_id long, url string, html string")
    records = fixity.with_offsets(
        fixity.page_records(pages, F.concat(F.lit("f"), F.pmod(F.col("page_id"), F.lit(3))))
        .withColumn("size", F.octet_length("record").cast("long"))
        .withColumn("hash", fixity.record_hash()))
    rows = records.collect()
    for file in {r.file for r in rows}:            # each record starts where the one before ends
        at = 0
        for r in sorted((r for r in rows if r.file == file), key=lambda r: r.offset):
            assert r.offset == at
            at += len(r.record)
    assert all(bytes(r.record).startswith(b"WARC/1.1\r\n") for r in rows)
    damaged = rng.sample([r for r in rows if r.file], 12)
    keys = [(r.file, r.offset) for r in damaged]
    copy = []
    for r in rows:
        at = keys.index((r.file, r.offset)) if (r.file, r.offset) in keys else -1
        if at >= 6:                                # corrupted on purpose
            copy.append((r.file, r.offset, bytes(r.record)[:-1] + b"!"))
        elif at < 0:
            copy.append((r.file, r.offset, bytes(r.record)))
    copy.append(("f9", 0, b"new"))
    second = spark.createDataFrame(copy, "file string, offset long, record binary").withColumn(
        "hash", fixity.record_hash())
    found = {(r.file, r.offset): r.finding for r in
             fixity.audit_replicas(records, second, range_bits=12, fan_bits=2).collect()}
    expected = {k: "only in first" if i < 6 else "altered" for i, k in enumerate(keys)}
    assert found == expected | {("f9", 0): "only in second"}
    assert fixity.audit_replicas(records, records).count() == 0
    assert fixity.audit_replicas(second.limit(0), second.limit(0)).count() == 0
