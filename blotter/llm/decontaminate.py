"""Finding benchmark items inside documents.

A document shares a passage with an item when a window of consecutive words
is the same.  Runs of half a window form an Aho-Corasick automaton, which
reports every occurrence in a document; the words around it tell whether a
whole window matches.  Word positions lead back to offsets in the original text.

An automaton takes many times the memory of its items.  With a large benchmark
hashes of the runs tell first which items a batch of texts can hold at all, and
the automaton is made of those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import portions
from blotter.llm.near_dups import WordHashes, run_hashes

#: Bytes with A-Z in lower case and everything that is no letter, digit or
#: part of a non-ASCII character as a space.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128
                else 32 for b in range(256))

HITS = ("n_words long, n_hit long, item_ids array<long>, "
        "starts array<long>, ends array<long>")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


def _run_size(n_words: int, window: int) -> int:
    """Words in a run of an item: half a window, or all of a shorter item."""
    return (window + 1) // 2 if n_words >= window else n_words


def build_automaton(items: Iterable[tuple[int, str | None]], window: int) -> ahocorasick.Automaton:
    """An automaton over runs of half a window, laid end to end in each item,
    so that every window holds a whole one.  Each run knows its number of
    words and where it stands: the words before it (nearest first) and after
    it that a window can reach, how many must match in all, and the items.  A
    shorter item is one run."""
    places: dict[bytes, dict[tuple, set[int]]] = {}
    for item_id, text in items:
        words = words_of(text)
        if not words:
            continue
        need = min(window, len(words))
        size = _run_size(len(words), window)
        for i in range(0, len(words) - size + 1, size):
            before = tuple(words[max(0, i - need + size):i][::-1])
            after = tuple(words[i + size:i + need])
            key = b" " + b" ".join(words[i:i + size]) + b" "
            places.setdefault(key, {}).setdefault((before, after, need), set()).add(item_id)
    automaton = ahocorasick.Automaton()
    for key, where in places.items():
        automaton.add_word(key.decode("latin-1"), (
            key.count(b" ") - 1, [(*place, tuple(ids)) for place, ids in where.items()]))
    automaton.make_automaton()
    return automaton


def _char_spans(text: str, hit: np.ndarray) -> tuple[list[int], list[int]]:
    """Start and end, in characters of the original, of each run of hit words."""
    raw = text.encode("utf-8", "replace")
    kept = np.frombuffer(raw.translate(_NORMAL), dtype=np.uint8) != 32
    edge = np.flatnonzero(np.diff(np.concatenate(([0], kept.astype(np.int8), [0]))))
    starts, ends = edge[::2], edge[1::2]
    run = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    chars = np.concatenate(([0], np.cumsum((np.frombuffer(raw, dtype=np.uint8) & 0xC0) != 0x80)))
    return chars[starts[run[::2]]].tolist(), chars[ends[run[1::2] - 1]].tolist()


def _alike(words: list[bytes], at: int, step: int, others: tuple) -> int:
    """How many words from ``at`` on, in steps of 1 or -1, equal the others."""
    n = 0
    while n < len(others) and 0 <= at < len(words) and words[at] == others[n]:
        n += 1
        at += step
    return n


def scan(automaton: ahocorasick.Automaton, text: str | None) -> tuple[set, set]:
    """The items in a text and the runs of hit words (first, end)."""
    words = words_of(text)
    items: set[int] = set()
    runs: set[tuple[int, int]] = set()
    if not words or not len(automaton):
        return items, runs
    joined, ends = (b" " + b" ".join(words) + b" ").decode("latin-1"), None
    for at, (size, places) in automaton.iter(joined):
        if ends is None:
            ends = np.cumsum([len(w) + 1 for w in words])   # where the space after a word lies
        end = int(np.searchsorted(ends, at)) + 1
        for before, after, need, ids in places:
            first = end - size - _alike(words, end - size - 1, -1, before)
            last = end + _alike(words, end, 1, after)
            if last - first >= need:
                runs.add((first, last))
                items.update(ids)
    return items, runs


def _result(text: str | None, items: set, runs: set) -> tuple:
    """A row of ``HITS``."""
    n = len(words_of(text))
    if not runs:
        return n, 0, [], [], []
    hit = np.zeros(n, dtype=bool)
    for first, end in runs:
        hit[first:end] = True
    return n, int(hit.sum()), sorted(items), *_char_spans(text, hit)


def _passages(items: DataFrame, window: int, most: int = 50_000) -> DataFrame:
    """The items with long ones cut into passages that share all but one word
    of a window, so that no window is lost; with each the ``size`` of its runs
    and their hashes."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            rows = []
            for item_id, text in zip(batch["item_id"], batch["text"]):
                words = words_of(text)
                for i in range(0, max(1, len(words) - window + 1) if words else 0, most):
                    part = words[i:i + most + window - 1]
                    size = _run_size(len(part), window)
                    rows.append((item_id, b" ".join(part).decode("utf-8"), size,
                                 run_hashes(part, size, known)[::size].tobytes()))
            yield pd.DataFrame(rows, columns=["item_id", "text", "size", "runs"])

    return items.mapInPandas(cut, "item_id long, text string, size int, runs binary").distinct()


def _automaton_of(items: pa.RecordBatch, window: int) -> ahocorasick.Automaton:
    return build_automaton(zip(items["item_id"].to_pylist(), items["text"].to_pylist()), window)


def _by_likely_items(items: pa.RecordBatch, window: int, block_bytes: int) -> Callable:
    """A function that scans a batch of texts for the items of which the batch
    holds a run, all in one automaton unless they exceed ``block_bytes``."""
    runs = np.frombuffer(b"".join(items["runs"].to_pylist()), dtype=np.uint64)
    owner = np.repeat(np.arange(len(items)), pc.binary_length(items["runs"]).to_numpy() // 8)
    order = np.argsort(runs)
    runs, owner = runs[order], owner[order]
    sizes = pc.unique(items["size"]).to_pylist()
    known = WordHashes()

    def search(texts: pd.Series) -> list[tuple[set, set]]:
        found, held = [(set(), set()) for _ in texts], []
        likely = []
        for i, text in enumerate(texts):
            words = words_of(text)
            for size in sizes:
                if size <= len(words):
                    here = run_hashes(words, size, known)
                    here = here[runs[np.minimum(np.searchsorted(runs, here), len(runs) - 1)] == here]
                    if len(here):
                        held.append(here)
                        likely.append(i)
        if likely:
            wanted = items.take(pa.array(np.unique(owner[np.isin(runs, np.concatenate(held))])))
            for part in portions(wanted, block_bytes):
                automaton = _automaton_of(part, window)
                for i in set(likely):
                    for known_so_far, more in zip(found[i], scan(automaton, texts.iat[i])):
                        known_so_far.update(more)
                del automaton                      # before the next one is built
        return found

    return search


def benchmark_hits(items: DataFrame, text, window: int = 10, block_bytes: int = 4 << 20):
    """Column: what a text column shares with the benchmark ``items``
    (``item_id``, ``text``), as a struct of ``n_words``, ``n_hit`` (words in
    any window), ``item_ids``, and the hit spans' character ``starts`` and
    ``ends``.

    A null or empty text has no words; items without words or id match
    nothing; repeated items count once.  The items are sent to the workers with
    a hash for each half window, about 1.3 times their text.  Up to
    ``block_bytes`` of text become one automaton, which takes some 75 times
    that, for all texts of a task.  Of a larger benchmark each batch of texts
    gets an automaton of the items that it may hold.
    """
    known = _passages(items.select(F.col("item_id").cast("long"), F.col("text")).where(
        "item_id is not null and text is not null"), window).toArrow().combine_chunks()
    shared = items.sparkSession.sparkContext.broadcast(known)

    @F.pandas_udf(HITS)
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        columns = ["n_words", "n_hit", "item_ids", "starts", "ends"]
        batch = pa.RecordBatch.from_arrays([c.combine_chunks() for c in shared.value.columns],
                                           names=shared.value.column_names)
        if (pc.sum(pc.binary_length(batch["text"])).as_py() or 0) <= block_bytes:
            automaton = _automaton_of(batch, window)

            def search(texts):
                return (scan(automaton, t) for t in texts)
        else:
            search = _by_likely_items(batch, window, block_bytes)
        for texts in batches:
            yield pd.DataFrame([_result(t, *found) for t, found in zip(texts, search(texts))],
                               columns=columns)

    return hits(text)
