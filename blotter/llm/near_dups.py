"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its word shingles.  One hash of every shingle fills
all bins of a signature, empty bins borrow from full ones picked by a fixed
random order (optimal densification), and bands of the signature are bucket
keys.  In a bucket every document is compared with one hub only, so pairs
grow with the bucket, not with its square.  Links that a star can miss are
found exactly: documents that the stars leave unconnected with their hub are
compared with the hub's others too, but only where the leading parts of both
sets, in a common order, have a shingle in common and leave room for a link.

Documents with equal sets are one class throughout; classes are joined into
components over confirmed links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.components import connected_components
from blotter.sources.work_tables import WorkTables

BANDS, ROWS = 32, 4
_BINS = BANDS * ROWS
#: Parts into which the documents around one hub are dealt.
_SHARES = 32
_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
#: The order in which an empty bin asks the others.
_BORROW = np.argsort(np.random.default_rng(5).random((_BINS, _BINS)), axis=1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * _M1
    x = (x ^ (x >> np.uint64(33))) * _M2
    return x ^ (x >> np.uint64(33))


class WordHashes(dict):
    """64-bit hashes of words; forgets all when it has grown large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def run_hashes(parts: list[bytes], size: int, known: dict) -> np.ndarray:
    """A hash of the ``size`` words from each position on; there must be so many."""
    h = np.fromiter(map(known.__getitem__, parts), dtype=np.uint64, count=len(parts))
    run = np.full(len(parts) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        run = _mix(run ^ h[i:len(parts) - size + 1 + i]) + np.uint64(i)
    return run


def shingles(text: str | None, words: int, known: dict) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; fewer words are
    one run, a text without words has none.  A-Z counts as lower case and
    ASCII white space separates words."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return np.empty(0, dtype=np.uint64)
    return np.unique(run_hashes(parts, min(words, len(parts)), known))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least hash in each of the signature's bins; a set must not be empty."""
    x = np.sort(_mix(hashes ^ _M2))
    width = np.uint64((1 << 64) // _BINS)
    at = np.searchsorted(x, np.arange(_BINS, dtype=np.uint64) * width)
    full = np.diff(np.append(at, len(x))) > 0
    values = x[np.minimum(at, len(x) - 1)]
    empty = np.flatnonzero(~full)
    values[empty] = values[_BORROW[empty, np.argmax(full[_BORROW[empty]], axis=1)]]
    return values


def band_keys(hashes: np.ndarray) -> np.ndarray:
    rows = signature(hashes).reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = _mix(key ^ rows[:, i])
    return key.view(np.int64)


def _fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, set size, the set's digest (null when empty) and band keys."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in batch["text"]:             # one text at a time keeps workers small
                s = shingles(text.as_py(), words, known)
                sizes.append(len(s))
                digests.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                bands.append(band_keys(s) if len(s) else None)
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()),
                                   pa.array(digests, pa.binary()),
                                   pa.array(bands, pa.list_(pa.int64()))],
                                  names=["doc_id", "n_shingles", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """The sets themselves, by document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            sets = [shingles(t.as_py(), words, known).view(np.int64) for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))],
                                  names=["id", "hashes"])

    return docs.select("doc_id", "text").mapInArrow(read, "id long, hashes array<long>")


def _likely(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose ids are in ``wanted`` and few others, found without
    moving any text: hashes of the wanted ids are marked in 2 ** 26 bits (8 MB
    at any data size), which every task gets."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 26))
    part, place = F.shiftright(bit, 15), bit.bitwiseAND(F.lit((1 << 15) - 1))
    marks = wanted.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(place).alias("_marks"))
    byte = F.conv(F.hex(F.substr("_marks", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))),
                  16, 10).cast("long")
    marked = F.call_function("shiftright", byte, place.bitwiseAND(F.lit(7)).cast("int"))
    return (docs.select("doc_id", "text", part.alias("_part")).join(F.broadcast(marks), "_part")
            .where(marked.bitwiseAND(F.lit(1)) == 1).select("doc_id", "text"))


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Join the sets to pairs ``a``, ``b`` as ``of_a`` and ``of_b`` and add
    the sizes of their intersection and union."""
    return (pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
            .withColumn("shared", F.size(F.array_intersect("of_a", "of_b")).cast("long"))
            .withColumn("joint", F.size("of_a") + F.size("of_b") - F.col("shared")))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document under links of similar word sets.

    Two documents are linked when the intersection of their shingle sets is
    at least ``percent`` (50 or more) of the union.  Returns one row per row
    of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable) and ``kept`` (whether that is the document itself).
    Null and empty texts are linked with nothing.  A row without an id is
    kept, with a null component.  An id names one text; rows that repeat it share
    a result.
    """
    tables = WorkTables(docs.sparkSession)
    prints = tables.save(_fingerprints(docs, words), "fingerprints")
    alike = prints.where("digest is not null and doc_id is not null").groupBy("digest")

    # buckets that hold at least two classes
    entries = alike.agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")).select(
        "id", F.explode("bands").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    buckets = tables.save(entries.join(sizes, "bucket"), "buckets")

    # the hub is the class that shares most buckets: in a family of copies, the original
    typical = buckets.groupBy("id").agg(F.sum("_size").alias("_typical"))
    hubs = buckets.join(typical, "id").groupBy("bucket").agg(
        F.max(F.struct("_typical", -F.col("id"))).alias("_best")).select(
        "bucket", (-F.col("_best")["col2"]).alias("hub"))
    placed = tables.save(buckets.select("bucket", "id").join(hubs, "bucket").drop("bucket").distinct(),
                         "placed")

    wanted = placed.select(F.col("id").alias("doc_id")).distinct()
    sets = tables.save(_sets(_likely(docs, wanted), words).join(
        wanted.toDF("id"), "id", "left_semi").dropDuplicates(["id"]), "sets")
    star = placed.where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    linked = F.col("shared") * 100 >= F.col("joint") * percent
    # sets in an order of their own for each hub: what it lacks first, as that is rare.  Similar
    # sets have their first common shingle among these leading ones of both
    leading = F.slice(
        F.concat(F.sort_array(F.array_except("of_a", "of_b")),
                 F.sort_array(F.array_intersect("of_a", "of_b"))),
        1, F.floor(F.size("of_a") * (100 - percent) / 100).cast("int") + 1)
    stars = tables.save(_compare(star, sets).select(
        "a", "b", F.size("of_a").alias("n"), linked.alias("linked"), leading.alias("leading")), "stars")
    first = connected_components(stars.where("linked"), tables, "star")

    # links beside the hub: whoever is not connected with the hub yet meets the others.  What
    # is known of a hub is repeated for each of its shares, as one hub may have most rows
    share = F.pmod(F.xxhash64("a"), F.lit(_SHARES)).cast("int").alias("share")
    every_share = F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1))).alias("share")
    of_hub = stars.select("b").distinct().join(first.toDF("b", "_hub"), "b").select("*", every_share)
    spokes = (stars.select("*", share).join(first.toDF("a", "_own"), "a", "left")
              .join(of_hub, ["b", "share"], "left")
              .select(F.col("b").alias("hub"), "share", "a", "n", F.coalesce("_own", "a").alias("own"),
                      (F.coalesce("_own", "a") == F.coalesce("_hub", "b")).alias("joined"), "leading"))
    apart = spokes.where("not joined")
    others = spokes.join(apart.select("hub").distinct().select("hub", every_share),
                         ["hub", "share"], "left_semi")
    x, y = (t.select("hub", *[F.col(c).alias(f"{c}_{side}") for c in ("a", "n", "own", "joined")],
                     F.posexplode("leading").alias(f"at_{side}", "shingle"))
            for t, side in ((apart, "x"), (others, "y")))
    # no more can be shared than what follows the first common shingle in either set
    most = F.least(F.col("n_x") - F.col("at_x"), F.col("n_y") - F.col("at_y"))
    rest = (x.join(y, ["hub", "shingle"])
            .where((F.col("own_x") != F.col("own_y"))
                   & (F.col("joined_y") | (F.col("a_x") < F.col("a_y")))
                   & (most * (100 + percent) >= (F.col("n_x") + F.col("n_y")) * percent))
            .select(F.col("a_x").alias("a"), F.col("a_y").alias("b"), "own_x", "own_y").distinct())
    bridges = _compare(rest, sets).where(linked).select(
        F.col("own_x").alias("a"), F.col("own_y").alias("b"))
    second = connected_components(bridges, tables, "bridges").toDF("component", "_wider")
    components = first.join(second, "component", "full").select(
        F.coalesce("id", "component").alias("id"), F.coalesce("_wider", "component").alias("component"))

    of_class = alike.agg(F.min("doc_id").alias("id")).join(components, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("_component"))
    result = prints.drop("bands").join(of_class, "digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id")).alias("component_id"))
    tables.drop("buckets", "placed", "sets", "stars")
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
