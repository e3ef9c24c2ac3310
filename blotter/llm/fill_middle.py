"""Fill-in-the-middle examples: a text cut twice at line ends and reordered, so
that a model learns to write what stands between two given parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import portions

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Texts are rearranged in portions of about this many bytes.
PORTION = 8 << 20


def _units(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines with their line feeds, the row each belongs to and its number there."""
    parts = pc.split_pattern(texts, "\n")
    lines, row = parts.flatten(), pc.list_parent_indices(parts).to_numpy()
    ends = np.cumsum(pc.list_value_length(parts).to_numpy())
    number = np.arange(len(lines)) - np.concatenate(([0], ends))[row]
    last = np.zeros(len(lines), dtype=bool)
    last[ends - 1] = True
    feeds = pc.if_else(pa.array(last), "", "\n")
    units = pc.binary_join_element_wise(lines, feeds, "")
    # a text that ends with a line feed has no further line
    real = ~last | (pc.binary_length(units).to_numpy() > 0)
    return units.filter(pa.array(real)), row[real], number[real]


def _rearranged(batch: pa.RecordBatch, marks: tuple, rate: int, spm_rate: int) -> pa.RecordBatch:
    texts = batch["text"].cast(pa.string()).fill_null("")
    h1, h2, h3, h4 = (batch[name].to_numpy() for name in ("h1", "h2", "h3", "h4"))
    units, row, number = _units(texts)
    n = np.bincount(row, minlength=len(texts))
    cuts = np.sort([h1 % (n + 1), h2 % (n + 1)], axis=0)

    role = (number >= cuts[0][row]).astype(int) + (number >= cuts[1][row])
    pieces = []
    for which in range(3):
        mine = role == which
        offsets = np.concatenate(([0], np.cumsum(np.bincount(row[mine], minlength=len(texts)))))
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), units.filter(pa.array(mine)))
        pieces.append(pc.binary_join(lists, ""))
    prefix, middle, suffix = pieces

    plain = (n == 0) | (h3 % 100 >= rate)
    for mark in marks:
        plain |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
    spm = h4 % 100 < spm_rate
    p, s, m = marks
    output = pc.case_when(
        pc.make_struct(pa.array(plain), pa.array(spm)), texts,
        pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, ""),
        pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, ""))
    form = np.where(plain, "plain", np.where(spm, "spm", "psm"))
    return pa.record_batch(
        [batch["doc_id"], pa.array(n, pa.int64()), pa.array(form, pa.string()),
         pa.array(pc.utf8_length(prefix).to_numpy(), pa.int64(), mask=plain),
         pa.array(pc.utf8_length(middle).to_numpy(), pa.int64(), mask=plain),
         output],
        names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm_rate: int = 50,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Rearrange ``rate`` percent of the texts around a middle of whole lines.

    Both cuts and the form depend on ``seed`` and the doc_id only.  Returns for
    every row ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  The form is "psm" (prefix, suffix, middle,
    each after its mark), "spm" (suffix first, for ``spm_rate`` percent) or
    "plain": the text itself, where it is empty, not chosen or holds a mark.  A
    null text counts as empty, a null doc_id as no digits."""
    if any(mark[0] in other[1:] for mark in marks for other in marks) or len(set(marks)) < 3:
        raise ValueError("marks must differ and their first characters occur only at their starts")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}")
             for i in range(4)]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for portion in portions(batch, PORTION):
                yield _rearranged(portion, marks, rate, spm_rate)

    return docs.select(F.col("doc_id").cast("long"), "text", *draws).mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` made an output from."""
    parts = F.array(F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks)))
    # the text before the first mark is empty
    psm, spm = ([1, 3, 2], [2, 3, 1])
    return (F.when(form == "plain", output)
            .when(form == "psm", F.transform(parts, lambda x: F.concat(*[x[i] for i in psm]))[0])
            .otherwise(F.transform(parts, lambda x: F.concat(*[x[i] for i in spm]))[0]))
