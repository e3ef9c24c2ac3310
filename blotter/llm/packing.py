"""Packing tokenised documents into sequences of a fixed length.

Every document becomes token ids with an end mark and is cut into pieces no
longer than a sequence.  Pieces are dealt to random groups, and each group is
packed first-fit decreasing: longest piece first, into the first sequence
with room.  A tournament tree over the room left in the sequences finds that
sequence in logarithmic time.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("doc_tokens", T.LongType()),
    T.StructField("ids", T.BinaryType()),
])


@lru_cache(maxsize=1)
def _fast_encoder(definition: bytes) -> tiktoken.Encoding:
    spec = json.loads(definition)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in word): i
             for word, i in spec["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


@lru_cache(maxsize=1)
def _own_encoder(definition: bytes) -> Tokenizer:
    return Tokenizer.from_str(definition.decode())


def encode(definition: bytes, text: str | None) -> np.ndarray:
    """Token ids of a text (null: none), as 32-bit unsigned integers.

    Two libraries give the same ids.  The faster one is used, except for texts
    on which its pattern matcher gives up, such as a million spaces."""
    try:
        ids = _fast_encoder(definition).encode_to_numpy(text or "", allowed_special="all")
    except ValueError:
        ids = _own_encoder(definition).encode(text, add_special_tokens=False).ids
    return np.asarray(ids, dtype="<u4")


def tokenize(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 1,
             max_length: int = 2048) -> DataFrame:
    """Cut every document into pieces of at most ``max_length`` token ids.

    ``tokenizer_path`` names a byte-level BPE definition (default:
    ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR).  Each document
    ends with ``end_id``; a null or empty text is that id alone.  ``ids`` holds
    little-endian 32-bit ids, ``start`` counts the document's ids before the
    piece.  Repeated rows and null ids are documents of their own.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):   # one text at a time
                ids = np.append(encode(definition.value, text.as_py()), np.uint32(end_id)).astype("<u4")
                for at in range(0, len(ids), max_length):
                    piece = ids[at:at + max_length]
                    rows.append((doc_id.as_py(), at, len(piece), len(ids), piece.tobytes()))
                if len(rows) >= 2048:
                    yield _pieces(rows)
                    rows = []
            yield _pieces(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 4 + [pa.binary()]
    return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                           names=PIECES.names)


def about_pieces(docs: DataFrame, max_length: int = 2048) -> int:
    """About how many pieces ``tokenize`` makes of the documents, without
    reading their tokens: one each, and one for every ``max_length`` tokens of
    four bytes."""
    n, size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    return n + (size or 0) // (4 * max_length)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of every length, longest first into the
    first bin with room."""
    n = len(lengths)
    size = 1 << max(0, n - 1).bit_length()
    room = [capacity] * (2 * size)                 # of a subtree's roomiest bin; leaves from size
    bins, offsets = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    for item in np.argsort(-lengths, kind="stable"):
        need, node = int(lengths[item]), 1
        while node < size:
            node *= 2
            if room[node] < need:
                node += 1
        bins[item], offsets[item] = node - size, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 2048, group_size: int = 4096,
         about: int | None = None, seed: int = 11) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``.

    Pieces go to random groups of about ``group_size``; each is packed on its
    own, so memory is bounded whatever the table's size and a hot document or
    source spreads over all groups.  Other columns are kept.  ``about`` says
    how many pieces there are, to save counting them.
    """
    groups = max(1, round((about or pieces.count()) / group_size))
    schema = T.StructType([f for f in pieces.schema if f.name not in ("sequence_id", "offset")]
                          + [T.StructField("sequence_id", T.LongType()),
                             T.StructField("offset", T.LongType())])

    def fit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)[schema.names]

    return pieces.groupBy((F.rand(seed) * groups).cast("long")).applyInPandas(fit, schema)
