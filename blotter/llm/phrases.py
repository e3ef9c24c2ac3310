"""Phrases whose words stand together far more often than chance would have it.

One pass over the texts counts words and keeps the texts as numbers.  A phrase
can only be frequent if the phrases in it are, so candidates grow word by word:
each pass over the numbers reports, per batch, the phrases that lie within
candidates of the pass before, and leaves out what is too rare in every batch
to matter.  One more pass counts the candidates exactly: they form a
double-array trie, numpy moves the states of all text positions a word on at a
time, and the tasks' counts of accepting states are summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.batches import portions
from blotter.sources.work_tables import WorkTables

LONGEST = 5
#: Texts are read in portions of this many bytes.
TEXT_BYTES = 3 << 20
#: They are kept in rows of about this many words, so that a batch of rows is small.
ROW_WORDS = 300
#: States of a trie whose counts travel together.
_STATES = 512
#: Words hashed at once.
_STRIDE = 200_000
#: Candidates are remembered in a map of 2 ** 26 bits: 8 MB at any data size.
_BITS = 26
#: Phrases in one trie, which every worker holds.
TRIE_PHRASES = 500_000

#: A-Z in lower case, and a full stop for all that ends a piece of text.
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r",
                           b"abcdefghijklmnopqrstuvwxyz.........")
_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * _M1
    x = (x ^ (x >> np.uint64(33))) * _M2
    return x ^ (x >> np.uint64(33))


def _hashes(words: pa.Array, seed: int = 0) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(word, seed) for word in words.to_pylist()], dtype=np.uint64)


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in lower case, with full stops where pieces end, and their rows."""
    offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy())).astype(np.int32)
    plain = b"".join(texts.cast(pa.binary()).to_pylist()).translate(_LETTERS)
    lower = pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(plain))
    ended = pc.binary_join_element_wise(pc.replace_substring(lower, ".", " . "), " . ", "")
    split = pc.ascii_split_whitespace(ended)
    tokens, row = split.flatten(), pc.list_parent_indices(split).to_numpy()
    real = pc.binary_length(tokens).to_numpy() > 0
    return tokens.filter(pa.array(real)), row[real]


def _numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts as rows of 64-bit numbers, one for each word of a language and
    0 between pieces; also the words of every portion with their counts."""
    for batch in batches:
        for portion in portions(batch, TEXT_BYTES):
            tokens, row = _tokens(portion["text"].cast(pa.string()).fill_null(""))
            words, langs = tokens.dictionary_encode(), portion["lang"].dictionary_encode()
            word, lang = words.indices.to_numpy(), langs.indices.to_numpy()[row]
            of_word, of_lang = _hashes(words.dictionary), _hashes(langs.dictionary, seed=1)
            ends = word == words.dictionary.index(".").as_py()
            number = np.where(ends, np.uint64(0), _mix(of_word[word] ^ of_lang[lang]))

            pairs, n = np.unique(lang[~ends] * np.int64(len(of_word)) + word[~ends], return_counts=True)
            lang, word = np.divmod(pairs, len(of_word))
            yield pa.record_batch(
                [pa.nulls(len(n), pa.binary()), pa.array(_mix(of_word[word] ^ of_lang[lang]).view(np.int64)),
                 langs.dictionary.take(pa.array(lang)).cast(pa.string()), words.dictionary.take(pa.array(word)),
                 pa.array(n)], names=_TEXTS)
            # rows end where pieces do
            ends = np.flatnonzero(ends) + 1
            cuts = np.unique(np.concatenate(
                ([0], ends[np.searchsorted(ends, np.arange(ROW_WORDS, len(number), ROW_WORDS))], ends[-1:])))
            rows = len(cuts) - 1
            block = pa.BinaryArray.from_buffers(pa.binary(), rows, [
                None, pa.py_buffer((8 * cuts).astype(np.int32)), pa.py_buffer(number)])
            yield pa.record_batch([block, *[pa.nulls(rows, t) for t in (
                pa.int64(), pa.string(), pa.string(), pa.int64())]], names=_TEXTS)
        pa.default_memory_pool().release_unused()


_TEXTS = ["block", "word", "lang", "spelling", "n"]


def _block(batch: pa.RecordBatch) -> np.ndarray:
    """The numbers of all rows of a batch, not copied."""
    rows = batch["block"]
    _, ends, data = rows.buffers()
    ends = np.frombuffer(ends, dtype=np.int32)[rows.offset:rows.offset + len(rows) + 1]
    return np.frombuffer(data, dtype=np.uint64, count=(ends[-1] - ends[0]) // 8, offset=ends[0])


def _runs(block: np.ndarray, k: int) -> np.ndarray:
    """A hash of the ``k`` numbers from each on."""
    h = block
    for i in range(1, k):
        h = _mix(h[:-1] * _M1 + block[i:])
    return h


def _phrase_report(block: np.ndarray, k: int, least: int, known: np.ndarray) -> pa.RecordBatch:
    """Phrases of ``k`` words that the block holds ``least`` times or more and
    whose two shorter phrases are ``known``; also a row without a phrase."""
    hashes, places = [], []
    for start in range(0, max(1, len(block) - k + 1), _STRIDE):
        part = block[start:start + _STRIDE + k - 1]
        bit = _runs(part, k - 1) >> np.uint64(64 - _BITS)
        safe = (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        safe = safe[:-1] & safe[1:]
        for i in range(k):
            safe &= part[i:i + len(safe)] != 0
        at = np.flatnonzero(safe)
        hashes.append(_runs(part, k)[at])
        places.append((at + start).astype(np.int32))
    h = np.concatenate(hashes)
    often, counts = np.unique(h, return_counts=True)
    often, counts = often[counts >= least], counts[counts >= least]
    del h
    example = np.zeros(len(often), dtype=np.int64)
    if len(often):
        for part, place in zip(hashes, places):
            at = np.minimum(np.searchsorted(often, part), len(often) - 1)
            same = often[at] == part
            example[at[same]] = place[same]
    words = block[example[:, None] + np.arange(k)].view(np.int64).reshape(-1)
    ends = np.append(np.arange(len(often) + 1), len(often)) * k
    return pa.record_batch([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words)),
                            pa.array(np.append(often.view(np.int64), 0)), pa.array(np.append(counts, 0))],
                           names=["phrase", "hash", "n"])


def _reported(texts: DataFrame, k: int, least: int, known: np.ndarray) -> DataFrame:
    """What all batches report, summed (see ``_phrase_report``)."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _phrase_report(_block(batch), k, least, shared.value)

    return texts.mapInArrow(read, "phrase array<long>, hash long, n long").groupBy("phrase", "hash").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("batches"))


def _bit_map(phrases: DataFrame) -> np.ndarray:
    """A map of fixed size that marks the phrases' hashes."""
    top = F.shiftrightunsigned("hash", 64 - _BITS)
    parts = phrases.groupBy(F.shiftright(top, 15).cast("int").alias("part")).agg(
        F.bitmap_construct_agg(top.bitwiseAND(F.lit((1 << 15) - 1))).alias("marks")).collect()
    known = np.zeros((1 << _BITS) // 8, dtype=np.uint8).reshape(-1, 1 << 12)
    for part, marks in parts:
        known[part] = np.frombuffer(marks, dtype=np.uint8)
    return known.reshape(-1)


def _candidates(texts: DataFrame, words: DataFrame, tables: WorkTables, min_count: int) -> DataFrame:
    """``phrase`` (word numbers) of all phrases that may occur ``min_count`` times."""
    level = words.select(F.array("word").alias("phrase"), F.col("word").alias("hash"))
    found, all_reported = level, F.size("phrase") == 0
    # at first only the least number of batches is known
    batches = max(texts.rdd.getNumPartitions(), -(-min_count // 2))
    for k in range(2, LONGEST + 1):
        known = _bit_map(level)
        # who is rarer than that in every batch is too rare in all of them
        least = -(-min_count // batches)
        while True:
            seen = _reported(texts, k, least, known)
            if least == 1:
                seen = seen.where((F.col("n") >= min_count) | all_reported)
            seen = tables.save(seen, f"seen_{k}_{least}")
            batches = seen.where(all_reported).agg(F.sum("batches")).first()[0] or 1
            if (least - 1) * batches < min_count:
                break
            least = 1
        most = F.col("n") + (batches - F.col("batches")) * (least - 1)
        level = tables.save(seen.where(~all_reported & (most >= min_count)).select("phrase", "hash"), f"level_{k}")
        tables.drop(f"seen_{k}_{least}")
        found = found.unionByName(level)
    return found.select("phrase")


class PhraseTrie:
    """Phrases as a double array: the child of state ``s`` by word ``w`` is
    ``base[s] + w`` if ``parent`` names ``s`` there.  State 0 is none, 1 the root.
    ``phrases`` are lists of numbers, ``ends`` holds the state of each."""

    def __init__(self, phrases: pa.ListArray):
        length = pc.list_value_length(phrases).to_numpy()
        self.words, word = np.unique(phrases.flatten().to_numpy(), return_inverse=True)
        word += 1
        first = np.cumsum(length) - length
        self.base, self.parent = np.zeros((2, 2 * len(self.words) + 8), dtype=np.int64)
        self.parent[:2] = -1
        self.ends = np.ones(len(phrases), dtype=np.int64)
        for k in range(int(length.max())):
            longer = np.flatnonzero(length > k)
            state, child = self.ends[longer], word[first[longer] + k]
            # the distinct children of every state, states with many first
            pairs = np.unique(state * (len(self.words) + 1) + child)
            of, children = np.divmod(pairs, len(self.words) + 1)
            groups = np.split(children, np.flatnonzero(np.diff(of)) + 1)
            states, self._from = np.unique(of), 2
            for i in np.argsort([-len(group) for group in groups], kind="stable"):
                base = self._place(groups[i])
                self.base[states[i]] = base
                self.parent[base + groups[i]] = states[i]
            self.ends[longer] = self.base[state] + child

    def _place(self, words: np.ndarray) -> int:
        """A base that puts all ``words`` on free states, looked for from ``_from`` on."""
        low = int(words.min())
        gaps = words - low
        tries = max(1, (1 << 16) // len(words))
        while True:
            missing = self._from + 4096 + int(gaps.max()) + 1 - len(self.parent)
            if missing > 0:
                more = np.zeros((2, missing + len(self.parent)), dtype=np.int64)
                self.base, self.parent = (np.concatenate(x) for x in zip((self.base, self.parent), more))
            free = self._from + np.flatnonzero(self.parent[self._from:self._from + 4096] == 0)[:tries]
            fits = np.flatnonzero((self.parent[free[:, None] + gaps] == 0).all(axis=1))
            if len(fits):
                return int(free[fits[0]]) - low
            self._from = int(free[-1]) + 1 if len(free) else self._from + 4096

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        to = np.clip(self.base[states] + words, 0, len(self.parent) - 1)
        return np.where((states > 0) & (self.parent[to] == states), to, 0)

    def count(self, block: np.ndarray, totals: np.ndarray) -> None:
        """Add to ``totals`` how often each state is met in the block."""
        block = block.view(np.int64)
        for start in range(0, len(block), _STRIDE):
            part = block[start:start + _STRIDE + LONGEST - 1]
            at = np.minimum(np.searchsorted(self.words, part), len(self.words) - 1)
            word = np.where(self.words[at] == part, at + 1, 0)
            states = self._step(np.ones(min(_STRIDE, len(part)), dtype=np.int64), word[:_STRIDE])
            for k in range(1, LONGEST + 1):
                totals += np.bincount(states, minlength=len(totals))
                states = self._step(states[:max(0, len(word) - k)], word[k:k + len(states)])


def _added(part: pa.Table) -> pa.Table:
    """The sum of all tasks' counts for the states of one part."""
    sums = np.zeros(_STATES, dtype=np.int64)
    for vector in part["sums"]:
        sums += np.frombuffer(vector.as_buffer(), dtype=np.int64)
    met = np.flatnonzero(sums)
    return pa.table({"state": met + part["part"][0].as_py() * _STATES, "f": sums[met]})


def _counts(texts: DataFrame, phrases: DataFrame, tables: WorkTables, block: int) -> DataFrame:
    """``phrase`` and how often it occurs, as ``f``.  Every ``block`` phrases
    are a trie of their own and a pass over the texts."""
    spark = texts.sparkSession
    blocks, parts = -(-phrases.count() // block), []
    # phrases that begin alike share a trie
    of = F.pmod(F.xxhash64(F.col("phrase")[0]), F.lit(blocks))
    for i in range(blocks):
        chosen = phrases.where(of == i).toArrow()["phrase"].combine_chunks()
        if not len(chosen):
            continue
        trie = PhraseTrie(chosen)
        shared = spark.sparkContext.broadcast(trie)

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            trie = shared.value
            totals = np.zeros(len(trie.parent), dtype=np.int64)
            for batch in batches:
                trie.count(_block(batch), totals)
            # sums travel as vectors of _STATES, not state by state
            vectors = np.append(totals, np.zeros(-len(totals) % _STATES, dtype=np.int64)).reshape(-1, _STATES)
            met = np.flatnonzero(vectors.any(axis=1))
            yield pa.record_batch([pa.array(met), pa.array([vectors[i].tobytes() for i in met], pa.binary())],
                                  names=["part", "sums"])

        names = spark.createDataFrame(pa.table({"phrase": chosen, "state": trie.ends}))
        sums = texts.mapInArrow(count, "part long, sums binary").groupBy("part").applyInArrow(
            _added, "state long, f long")
        parts.append(tables.save(names.join(sums, "state").drop("state"), f"counts_{i}"))
    if not parts:
        return phrases.withColumn("f", F.lit(0).cast("long"))
    return reduce(DataFrame.unionByName, parts)


def _parts(phrase, shortest: int):
    """All shorter phrases of at least ``shortest`` words in a phrase."""
    return F.flatten(F.transform(
        F.sequence(F.lit(shortest), F.size(phrase) - 1), lambda size: F.transform(
            F.sequence(F.lit(1), F.size(phrase) - size + 1), lambda first: F.slice(phrase, first, size))))


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000, covered_percent: int = 100,
                 trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words of each language whose words stand
    together most above chance, among those that occur ``min_count`` times.

    Words are separated by spaces and tabs and A-Z counts as lower case; phrases
    do not cross ``. , ; : ! ?`` or line ends.  A phrase is cut where its parts
    explain it best: with ``a`` occurrences of the phrase, ``l`` and ``r`` of the
    parts and ``n`` words in all, ``score`` is the least 1000 * a * n / (l * r),
    rounded down.  A phrase goes if a longer one holds ``covered_percent`` of its
    occurrences.  Ties rank by ``a``, then by phrase.  Null languages count as
    "und", null texts as empty; every row counts, repeated ones too.

    Words are told apart by 64-bit hashes."""
    tables = WorkTables(docs.sparkSession)
    read = tables.save(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        _numbers, "block binary, word long, lang string, spelling string, n long"), "texts")
    texts = read.where("block is not null").select("block")
    words = read.where("block is null")
    sizes = tables.save(words.groupBy("lang").agg(F.sum("n").alias("n")), "sizes")
    often = tables.save(words.groupBy("word", "lang", "spelling").agg(F.sum("n").alias("n")).where(
        F.col("n") >= min_count).drop("n"), "words")

    candidates = _candidates(texts, often, tables, min_count)
    counts = tables.save(_counts(texts, candidates, tables, trie_phrases).where(F.col("f") >= min_count),
                         "counts")
    phrases = counts.withColumnRenamed("f", "a").where(F.size("phrase") > 1)
    covered = (phrases.where(F.size("phrase") > 2).select("a", F.explode(_parts(F.col("phrase"), 2)).alias("phrase"))
               .groupBy("phrase").agg(F.max("a").alias("longer")))
    free = phrases.join(covered, "phrase", "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * covered_percent, F.lit(True)))
    spelled = (free.select("phrase", F.posexplode("phrase").alias("at", "word")).join(often, "word")
               .groupBy("phrase").agg(F.first("lang").alias("lang"), F.array_join(F.transform(
                   F.array_sort(F.collect_list(F.struct("at", "spelling"))), lambda x: x["spelling"]), " ")
                   .alias("spelling")))

    cuts = (free.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)))
            .withColumn("left", F.slice("phrase", F.lit(1), F.col("k")))
            .withColumn("right", F.slice("phrase", F.col("k") + 1, F.size("phrase")))
            .join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")
            .join(spelled, "phrase").join(sizes, "lang"))
    whole = {c: F.col(c).cast("decimal(20,0)") for c in "alrn"}
    score = F.call_function("div", F.lit(1000) * whole["a"] * whole["n"], whole["l"] * whole["r"])
    best = cuts.groupBy("lang", "spelling", "a", "n").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "spelling")
    return (best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", F.col("spelling").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"))
