"""Whole-row identity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK_BITS = 62


def _null_masks(cols):
    """One long per 62 columns, bit i set when column i is null."""
    masks = []
    for start in range(0, len(cols), _MASK_BITS):
        chunk = cols[start:start + _MASK_BITS]
        bits = [F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(chunk)]
        mask = bits[0]
        for b in bits[1:]:
            mask = mask + b
        masks.append(mask.cast("long"))
    return masks


def row_fingerprint(*cols: str) -> Column:
    """A 128-bit fingerprint of a row's full contents: two xxHash64 chains
    started differently, over the values and a null bitmask.

    Equal rows always share it.  Spark's hash skips nulls, so the bitmask
    tells a null from a value moved to another column; two different rows
    share a fingerprint only on a 128-bit hash collision (for n distinct
    rows, a chance of about n^2 / 2^129).  Grouping or de-duplicating on it
    moves 16 bytes per row through a shuffle instead of the whole row, and
    hashing is far cheaper than serialising rows."""
    cs = [F.col(f"`{c}`") for c in cols]
    parts = _null_masks(cs) + cs
    return F.struct(F.xxhash64(*parts).alias("h1"),
                    F.xxhash64(F.lit(-1), *parts).alias("h2"))
