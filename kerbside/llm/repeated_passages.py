"""Passages that occur more than once in a collection, found by recompression.

Recompression shortens every text in rounds.  A round names runs of one symbol, then pairs of
neighbours: half of all symbols, chosen by a bit of their name, may open a pair and the other
half may close one.  A name is a fingerprint of what it stands for, so every task gives equal
passages the same names without asking others.  What a symbol looks like depends on a few
words around it, its context.  A passage that holds the whole context of a symbol therefore
shows that symbol wherever it occurs.

So a symbol whose name occurs once in the collection proves that every window around its
context is unique.  Only windows that no such symbol rules out are compared word by word (as
96-bit fingerprints), and those that occur once are ruled out too.  Both times Spark counts
names map-side and sends back only the places of unique ones: a passage in every document
costs one row per task, and never meets in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from kerbside.llm.tables import written
from kerbside.llm.words import mix, slices, text_bytes, windows, words

ROUNDS = 6
# Rounds hold many arrays of a slice's words at once, so slices are small.
_SLICE_BYTES = 1 << 20
_PAIR, _RUN = np.uint64(0x8CB92BA72F3D8DD7), np.uint64(0xD1342543DE82EF95)


def _runs(names: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Name each run of one word; the words next to a run are its context too."""
    at = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]) | (text[1:] != text[:-1])]))
    length = np.diff(np.append(at, len(names)))
    name = np.where(length > 1, mix(names[at] * _RUN + length.astype(np.uint64)), names[at])
    return name, text[at], at - 1, at + length


def _pairs(name: np.ndarray, text: np.ndarray, low: np.ndarray, high: np.ndarray, turn: int) -> tuple[np.ndarray, ...]:
    """Name each opener that a closer follows together with it."""
    opens = (mix(name + np.uint64(turn)) & np.uint64(1)).astype(bool)
    follows = np.append(text[1:] == text[:-1], False)  # a symbol of the same text comes next
    pair = follows & opens & ~np.append(opens[1:], True)
    second = np.append(False, pair[:-1])
    # An opener looked at what comes next, a closer at what came before.  An end of the text
    # counts as one word beyond it.
    next_low, next_high = np.append(low[1:], 0), np.append(high[1:], 0)
    last_low = np.append(0, low[:-1])
    grown_high = np.where(opens, np.where(follows, np.maximum(high, next_high), high + 1), high)
    grown_low = np.where(opens, np.where(pair, np.minimum(low, next_low), low),
                         np.where(np.append(False, follows[:-1]), np.minimum(low, last_low), low - 1))
    name = np.where(pair, mix(name * _PAIR + np.append(name[1:], np.uint64(0))), name)
    return name[~second], text[~second], grown_low[~second], grown_high[~second]


def recompress(names: np.ndarray, first: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """Shorten texts of named words; per symbol its name, text, and first and last word of its context.

    ``first`` holds where each text starts, and the end.  Words count over all texts.  Where
    the end of a text decided something, the context reaches past that end.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if not len(names):
        return names, text, text, text
    found = _runs(names, text)
    for turn in range(rounds):
        found = _pairs(*found, turn + 1)
    return found


def _batch(columns: dict[str, tuple[np.ndarray, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in columns.values()], list(columns))


def _places(found: DataFrame, name: list[str]) -> DataFrame:
    """``row``, ``spans``: per row the spans of names that occur once in ``found``."""
    once = found.groupBy(*name).agg(F.count("*").alias("n"), F.max("row").alias("row"), F.max("span").alias("span")).where("n = 1")
    return once.groupBy("row").agg(F.collect_list("span").alias("spans"))


def _cut(texts: pa.Array, first: np.ndarray, gone: np.ndarray, layout: bool) -> Iterator[str]:
    """The texts without the words marked in ``gone``, the others joined by one space."""
    data, at = text_bytes(texts)
    data, total = data.tobytes(), np.concatenate([[0], np.cumsum(gone)])
    for i in range(len(texts)):
        text = data[at[i] : at[i + 1]]
        if total[first[i + 1]] > total[first[i]]:
            drop = gone[first[i] : first[i + 1]].tolist()
            text = b" ".join([w for w, x in zip(text.split(), drop) if not x])
        elif not layout:
            text = b" ".join(text.split())
        yield text.decode()


def remove_repeated(
    documents: DataFrame, id: str = "doc_id", text: str = "text", window: int = 35, keep_layout: bool = False,
    carry: list[str] | None = None,
) -> DataFrame:
    """One row per document: ``id``, the columns in ``carry``, ``n_words``, ``n_removed`` and ``kept``.

    ``kept`` is the text without repeated words.

    A word goes if a run of ``window`` words (at most 64) that covers it starts anywhere else as
    well, in the same document or another; all copies go.  Runs are judged on the texts as
    given.  Words are parted by ASCII white space and compared exactly.  Kept words are joined
    by one space; with ``keep_layout`` a document that loses nothing keeps its text unchanged.
    Null texts count as empty.  A repeated row repeats all its passages.  Null and repeated ids
    stay as they are; other columns are ignored.
    """
    if not 2 <= window <= 64:
        raise ValueError("window must be from 2 to 64 words")
    columns = [id, *(carry or [])]
    rows = documents.select(
        F.xxhash64(F.col(id), F.col(text)).alias("row"), F.struct(*columns).alias("carried"), F.col(text).alias("text"))

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", _SLICE_BYTES):
            found = words(part.column(1))
            name, of, low, high = recompress(found.hash, found.first)
            inside = (high - low < window) & (low >= found.first[of]) & (high < found.first[of + 1])
            name, of, low, high = name[inside], of[inside], low[inside], high[inside]
            start = np.maximum(high - window + 1, found.first[of])  # the first window that holds the context
            span = (start - found.first[of]) << 6 | (low - start)
            row = part.column(0).to_numpy(zero_copy_only=False)[of]
            yield _batch({"name": (name.view(np.int64), pa.int64()), "row": (row, pa.int64()), "span": (span, pa.int64())})

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for spans in batch.column(1).to_pylist():
                spans = np.sort(np.array(spans, np.int64))
                begin, reach = spans >> 6, np.maximum.accumulate((spans >> 6) + (spans & 63))
                new = np.append(True, begin[1:] > reach[:-1] + 1)
                last = reach[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]
                out.append(np.stack([begin[new], last], 1).reshape(-1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(pa.int64()))], ["row", "unique"])

    def ranges(unique: pa.Array, first: np.ndarray) -> np.ndarray:
        """Window starts inside the rows' merged ranges."""
        flat = unique.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, 2)
        sizes = pc.fill_null(pc.list_value_length(unique), 0).to_numpy(zero_copy_only=False) // 2
        offset = np.repeat(first[:-1], sizes)
        change = np.bincount(flat[:, 0] + offset, minlength=first[-1] + 2) - np.bincount(flat[:, 1] + offset + 1, minlength=first[-1] + 2)
        return np.cumsum(change)[: first[-1]] > 0

    def open_windows(part: pa.RecordBatch, first: np.ndarray) -> np.ndarray:
        """Starts of whole windows that no unique symbol rules out."""
        of = np.repeat(np.arange(len(first) - 1), np.diff(first))
        whole = np.arange(first[-1]) + window <= first[of + 1]
        return np.flatnonzero(whole & ~ranges(part.column(part.schema.get_field_index("unique")), first))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", _SLICE_BYTES):
            found = words(part.column(part.schema.get_field_index("text")))
            start = open_windows(part, found.first)
            if not len(start):
                continue
            of = np.searchsorted(found.first, start, "right") - 1
            row = part.column(part.schema.get_field_index("row")).to_numpy(zero_copy_only=False)[of]
            yield _batch({
                "name": (windows(found.hash, window)[start].view(np.int64), pa.int64()),
                "check": ((windows(found.hash, window, 0xA0761D6478BD642F)[start] >> np.uint64(33)).astype(np.int32), pa.int32()),
                "row": (row, pa.int64()), "span": (start - found.first[of], pa.int64()),
            })

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", _SLICE_BYTES):
            texts = part.column(part.schema.get_field_index("text"))
            first = words(texts).first
            repeated = np.zeros(first[-1] + 1, np.int64)
            start = open_windows(part, first)
            single = part.column(part.schema.get_field_index("spans"))
            sizes = pc.fill_null(pc.list_value_length(single), 0).to_numpy(zero_copy_only=False)
            start = np.setdiff1d(start, single.flatten().to_numpy(zero_copy_only=False) + np.repeat(first[:-1], sizes), True)
            repeated[start] += 1
            np.subtract.at(repeated, start + window, 1)
            gone = np.cumsum(repeated)[:-1] > 0
            n_gone = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
            yield pa.RecordBatch.from_arrays(
                [part.column(part.schema.get_field_index("carried")), pa.array(np.diff(first)), pa.array(n_gone, pa.int64()),
                 pa.array(_cut(texts, first, gone, keep_layout), pa.string())], ["carried", "n_words", "n_removed", "kept"])

    found = rows.select("row", "text").mapInArrow(symbols, "name long, row long, span long")
    unique = written(_places(found, ["name"]).mapInArrow(merged, "row long, unique array<long>"), "unique-windows")
    marked = rows.join(unique, "row", "left")
    windows_left = marked.mapInArrow(candidates, "name long, check int, row long, span long")
    kind = rows.schema["carried"].dataType.simpleString()
    return marked.join(_places(windows_left, ["name", "check"]), "row", "left").mapInArrow(
        cut, f"carried {kind}, n_words long, n_removed long, kept string").select("carried.*", "n_words", "n_removed", "kept")
