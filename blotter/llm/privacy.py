"""Personal data in documents, and the words that give it away.

Patterns find addresses and numbers that identify people.  Removing them is
not enough when another word stands so often beside one of them that it
reveals it.  A word reveals a protected value to the degree that little
information about the value is left open once the word is known: minus log2
of the share of the word's documents in which it stands beside the value.
Words that leave less open than a threshold are treated as personal data too:
those that leave nearly nothing are removed, the others replaced with a
general term.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources.work_tables import WorkTables

KINDS = ("email", "ip", "card", "phone", "term")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# possessive digits and the look-behind keep long digit runs linear; matches are the same
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"\w+")

#: So many hashes stand for the text around a value.
CONTEXT_SIZE = 64

SPANS = "kinds array<string>, starts array<long>, ends array<long>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Addresses and numbers in a text, by kind and position."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(("phone", *m.span()))
    return found


def _evidence(text: str, spans: list, reach: int) -> list[tuple[str, list[str], list[int]]]:
    """(value, words near it, context) for each protected value of a text.  The
    context stands for all word pairs within some lines of the value's first
    place: their least hashes, which are all of them in a short text."""
    near: dict[str, set[str]] = {}
    contexts: dict[str, list[int]] = {}
    for kind, start, end in spans:
        value = f"{kind}:{text[start:end].lower()}"
        left = _WORD.findall(text[max(0, start - 40 * reach):start].lower())
        right = _WORD.findall(text[end:end + 40 * reach].lower())
        near.setdefault(value, set()).update(left[-reach:], right[:reach])
        if value not in contexts:
            around = left + right
            runs = set(map(" ".join, zip(around, around[1:]))) or around
            hashes = {crc32(run.encode("utf-8", "replace")) for run in runs}
            contexts[value] = sorted(hashes)[:CONTEXT_SIZE]
    return [(value, list(words), contexts[value]) for value, words in near.items()]


def independent(contexts: Iterable[Iterable[int]], enough: int) -> list[list[int]]:
    """Up to ``enough`` contexts of which no two share half of their word pairs.
    Copies of one text, even with changed details, count as one context."""
    found: list[set[int]] = []
    for context in contexts:
        new = set(context)
        for old in found:
            joint = sorted(new | old)[:CONTEXT_SIZE]
            if 2 * sum(h in new and h in old for h in joint) >= len(joint):
                break
        else:
            found.append(new)
            if len(found) == enough:
                break
    return [sorted(c) for c in found]


def disclosing_words(docs: DataFrame, max_open_bits: float = 1.0, min_contexts: int = 3,
                     reach: int = 10) -> DataFrame:
    """Words that disclose a protected value: ``word``, ``disclosed`` (the
    largest share of the word's documents in which it stands beside one value).

    A word discloses a value if it leaves at most ``max_open_bits`` of
    information about it open.  That compares the word's own documents only, so
    documents without the word change nothing, however many there are.  Counts
    are over all documents.  A word must stand beside the value in at
    least ``min_contexts`` texts that differ around it, so copies of one text
    are no evidence, while a full name or another fixed phrase is.  More such
    texts or copies never take evidence away.  Texts without protected values,
    null or empty, add to the counts only.
    """
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [r for t in batch["text"] if t for s in [base_spans(t)] if s
                    for r in _evidence(t, s, reach)]
            yield pd.DataFrame(rows, columns=["value", "words", "context"])

    tables = WorkTables(docs.sparkSession)
    texts = docs.select("text")
    seen = tables.save(texts.mapInPandas(
        gather, "value string, words array<string>, context array<long>"), "seen")
    beside = seen.select("value", F.explode("words").alias("word"), "context")
    pairs = tables.save(beside.groupBy("value", "word").agg(F.count(F.lit(1)).alias("n_both"))
                        .where(F.col("n_both") >= min_contexts), "pairs")
    likely = tables.save(_disclosure(texts, pairs, max_open_bits), "likely")
    proven = _in_different_texts(beside.join(likely, ["value", "word"]), min_contexts)
    words = tables.save(proven.groupBy("word").agg(F.max("disclosed").alias("disclosed")), "words")
    tables.drop("seen", "pairs", "likely")
    return words


def _disclosure(texts: DataFrame, pairs: DataFrame, max_open_bits: float) -> DataFrame:
    """The pairs whose word discloses its value, with the share."""
    in_docs = (texts.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"(?U)\W+")))
                            .alias("word"))
               .groupBy("word").agg(F.count(F.lit(1)).alias("n_word")))
    share = F.least(F.lit(1.0), F.col("n_both") / F.col("n_word"))
    return (pairs.join(in_docs, "word").withColumn("disclosed", share)
            .where(-F.log2("disclosed") <= max_open_bits).select("value", "word", "disclosed"))


def _in_different_texts(found: DataFrame, min_contexts: int, portions: int = 1024) -> DataFrame:
    """The pairs with enough independent contexts.  Each batch, then each of the
    ``portions`` of a pair, passes on no more contexts than are needed, so a
    frequent value stays small."""
    pair = ["value", "word", "disclosed"]

    def thin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(*key, independent(contexts, min_contexts))
                    for key, contexts in batch.groupby(pair)["context"]]
            yield pd.DataFrame(rows, columns=[*pair, "contexts"])

    @F.pandas_udf("array<array<long>>")
    def needed(contexts: pd.Series) -> pd.Series:
        return contexts.map(lambda some: independent(some, min_contexts))

    def merged(rows: DataFrame, *keys) -> DataFrame:
        together = rows.groupBy(*pair, *keys).agg(F.flatten(F.collect_list("contexts")).alias("all"))
        return together.select(*pair, needed("all").alias("contexts"))

    thinned = found.select(*pair, "context").mapInPandas(
        thin, "value string, word string, disclosed double, contexts array<array<long>>")
    portion = F.pmod(F.xxhash64("contexts"), F.lit(portions)).alias("portion")
    return merged(merged(thinned, portion)).where(F.size("contexts") >= min_contexts)


def find_spans(text: str | None, words: dict[str, float]) -> list[tuple[str, int, int]]:
    """All personal spans of a text in the order of ``KINDS``, then position.
    Disclosing words inside an address or number are not listed again."""
    if not text:
        return []
    spans = base_spans(text)
    if words:
        taken = sorted((start, end) for _, start, end in spans)
        i = 0
        for m in _WORD.finditer(text):
            if m[0].lower() in words:
                while i < len(taken) and taken[i][1] <= m.start():
                    i += 1
                if i == len(taken) or m.end() <= taken[i][0]:
                    spans.append(("term", *m.span()))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def general_form(word: str) -> str:
    """What stands for a word that discloses much but not nearly all."""
    return "<number>" if word.isdigit() else "<name>" if word[:1].isupper() else "<word>"


def sanitise_text(text: str | None, words: dict[str, float], remove_from: float) -> str | None:
    """The text with its personal spans replaced by their kind, words that
    disclose at least ``remove_from`` removed, and other disclosing words
    generalised.  Text without personal data stays as it is."""
    spans = find_spans(text, words)
    if not spans:
        return text
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            word = text[start:end]
            new = (f"<{kind}>" if kind != "term" else
                   "" if words[word.lower()] >= remove_from else general_form(word))
            parts += [text[at:start], new]
        at = max(at, end)                          # overlapping spans leave nothing behind
    return "".join(parts) + text[at:]


def _as_dict(words: DataFrame, max_words: int) -> dict[str, float]:
    if words.count() > max_words:
        raise ValueError(f"over {max_words} disclosing words do not fit a column expression; "
                         "with_personal_spans and with_sanitised_text take any number")
    return {word: share for word, share in words.select("word", "disclosed").toLocalIterator()}


def _spans_frame(texts: pd.Series, known: Iterable[dict[str, float]]) -> pd.DataFrame:
    found = [find_spans(t, words) for t, words in zip(texts, known)]
    return pd.DataFrame({name: [[s[i] for s in one] for one in found]
                         for i, name in enumerate(("kinds", "starts", "ends"))})


def _clean_series(texts: pd.Series, known: Iterable[dict[str, float]],
                  remove_from: float) -> pd.Series:
    return pd.Series([sanitise_text(t, words, remove_from) for t, words in zip(texts, known)],
                     dtype=object)


def personal_spans(words: DataFrame, text, max_words: int = 1_000_000):
    """Column: a text column's personal spans as a struct of ``kinds`` and
    character ``starts`` and ``ends`` (exclusive).  ``words`` comes from
    ``disclosing_words``.  Null and empty texts have none."""
    known = words.sparkSession.sparkContext.broadcast(_as_dict(words, max_words))

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.DataFrame:
        return _spans_frame(texts, repeat(known.value))

    return spans(text)


def sanitised(words: DataFrame, text, remove_from: float = 0.9, max_words: int = 1_000_000):
    """Column: a text column without personal data; null stays null."""
    known = words.sparkSession.sparkContext.broadcast(_as_dict(words, max_words))

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return _clean_series(texts, repeat(known.value), remove_from)

    return clean(text)


def with_personal_spans(docs: DataFrame, words: DataFrame, name: str = "spans",
                        max_words: int = 1_000_000) -> DataFrame:
    """``docs`` with the ``personal_spans`` of their ``text`` as column
    ``name``.  Up to ``max_words`` disclosing words are sent to all workers;
    of more, each text gets those that it holds, by a join."""
    if words.count() <= max_words:
        return docs.withColumn(name, personal_spans(words, F.col("text"), max_words))

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series, held: pd.Series, shares: pd.Series) -> pd.DataFrame:
        return _spans_frame(texts, _dicts(held, shares))

    return _with_held_words(docs, words, name, spans)


def with_sanitised_text(docs: DataFrame, words: DataFrame, remove_from: float = 0.9,
                        max_words: int = 1_000_000) -> DataFrame:
    """``docs`` with their ``text`` ``sanitised``; ``max_words`` as in
    ``with_personal_spans``."""
    if words.count() <= max_words:
        return docs.withColumn("text", sanitised(words, F.col("text"), remove_from, max_words))

    @F.pandas_udf("string")
    def clean(texts: pd.Series, held: pd.Series, shares: pd.Series) -> pd.Series:
        return _clean_series(texts, _dicts(held, shares), remove_from)

    return _with_held_words(docs, words, "text", clean)


def _dicts(held: pd.Series, shares: pd.Series) -> Iterator[dict[str, float]]:
    return ({} if h is None else dict(zip(h, s)) for h, s in zip(held, shares))


def _with_held_words(docs: DataFrame, words: DataFrame, name: str, function) -> DataFrame:
    """Column ``name`` from a function of each text, the disclosing words in it
    and their shares.  Equal texts are looked up once, by their digest."""
    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list({w.lower() for w in _WORD.findall(t or "")}))

    digest = F.sha2("text", 256).alias("digest")
    held = (docs.select(digest, F.explode(distinct_words("text")).alias("word"))
            .join(words.select("word", "disclosed"), "word")
            .groupBy("digest").agg(F.collect_set(F.struct("word", "disclosed")).alias("held")))
    rows = docs.select(F.struct("*").alias("row"), digest).join(held, "digest", "left").select(
        "row", function("row.text", "held.word", "held.disclosed").alias("new"))
    return rows.select(*[F.col("new").alias(c) if c == name else F.col("row")[c].alias(c)
                         for c in dict.fromkeys([*docs.columns, name])])
