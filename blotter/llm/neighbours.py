"""Approximate nearest neighbours by a forest of hash prefixes.

Every tree hashes a vector to a long bit string, one bit for the side of a
random hyperplane, and keeps the strings in a sorted array.  A query descends
each tree to its longest matching prefix, then all trees ascend together, one
bit at a time, until their ranges hold enough candidates; the candidates are
ranked by their exact cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT = "query_id long, vec_id long, score double"


class PrefixForest:
    """Sorted hash strings of ``trees`` trees over the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, trees: int, bits: int = 24, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.bits = bits
        self.planes = rng.standard_normal((trees, vectors.shape[1], bits))
        self.n = len(vectors)
        codes = self._hash(vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=1)

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64)
        return np.stack([(vectors @ p > 0) @ weights for p in self.planes])

    def candidates(self, queries: np.ndarray, enough: int):
        """For each query the rows below the deepest common prefix length at
        which the trees' ranges hold ``enough`` entries together."""
        codes = self._hash(queries)
        low = np.zeros((self.bits + 1, *codes.shape), dtype=np.int32)
        high = np.zeros_like(low)
        for up in range(self.bits + 1):            # ascending: the last bits are left out
            first = (codes >> up) << up
            for t in range(len(codes)):
                low[up, t] = np.searchsorted(self.codes[t], first[t])
                high[up, t] = np.searchsorted(self.codes[t], first[t] + (1 << up))
        held = (high - low).sum(axis=1)
        level = np.argmax(held >= min(enough, len(codes) * self.n), axis=0)
        for q, up in enumerate(level):
            found = np.zeros(self.n, dtype=bool)
            for t in range(len(codes)):
                found[self.order[t, low[up, t, q]:high[up, t, q]]] = True
            yield np.flatnonzero(found)


def nearest_neighbours(vectors: DataFrame, every: int = 50, k: int = 5, trees: int = 48,
                       expansion: float = 0.5, block_rows: int = 8192) -> DataFrame:
    """The ``k`` nearest rows found for each row whose ``vec_id`` is divisible
    by ``every``: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` (the
    cosine in double precision; ties go to the smaller id).

    All rows are indexed, in forests of about ``block_rows`` random rows, and
    each block of queries searches every forest; the trees ascend until they
    hold ``expansion`` entries per row of the forest.  Vectors that are null,
    zero or have null or non-finite components, and rows without an id, take
    no part.  Only vectors of one length are compared.  With fewer than ``k``
    others a query returns all.
    """
    v = F.col("embedding").cast("array<double>")
    fit = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & fit & F.exists(v, lambda x: x != 0)).select(
        F.col("vec_id").cast("long"), v.alias("embedding"), F.size(v).alias("width"))
    blocks = max(1, round(usable.count() / block_rows))
    query = F.col("vec_id") % every == 0
    query_blocks = max(1, round(usable.where(query).count() / block_rows))

    def spread(n: int, seed: int):
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")

    rows = usable.withColumn("block", spread(blocks, 1)).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    queries = usable.where(query).withColumn("query_block", spread(query_blocks, 2)).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            x, q = np.stack(held["embedding"].array), np.stack(asked["embedding"].array)
            ids = held["vec_id"].to_numpy()
            # scaling by powers of two is exact and keeps squares of any component finite
            x, q = (np.ldexp(a, -np.frexp(np.abs(a).max(axis=1, keepdims=True))[1]) for a in (x, q))
            x_norm, q_norm = np.linalg.norm(x, axis=1), np.linalg.norm(q, axis=1)
            forest = PrefixForest(x, trees)
            # a row is in a tree once, so this many entries are k others at least
            enough = int(expansion * len(x)) + (k + 1) * trees
            for i, near in enumerate(forest.candidates(q, enough)):
                own = asked["vec_id"].iat[i]
                near = near[ids[near] != own]
                score = x[near] @ q[i] / (x_norm[near] * q_norm[i])
                best = np.lexsort((ids[near], -score))[:k]
                out += [(own, ids[near[b]], score[b]) for b in best]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    keys = ["block", "query_block", "width"]
    found = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(search, RESULT)
    best = F.slice(F.array_sort(F.collect_list(F.struct(
        (-F.col("score")).alias("far"), "vec_id", "score"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score"))
