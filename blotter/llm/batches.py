"""Arrow batches in portions of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def portions(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The rows in slices whose column ``text`` has at most ``size`` bytes, or one row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64))
    start = 0
    while start < len(sizes):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + size, "right")))
        yield batch.slice(start, end - start)
        start = end
