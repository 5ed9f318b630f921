"""Words and shingles of many texts at once, as numpy arrays over Arrow's text buffers.

A word is a maximal run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return.  Words become 64-bit fingerprints without a Python string per word:
a polynomial over random byte values, read off one running sum and mixed.  Two different
words share a fingerprint with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
# Texts are worked through in slices of about this many bytes, which bounds the arrays.
SLICE_BYTES = 4 << 20
_BLOCK = 1 << 19

_BASE = 0x9E3779B97F4A7C13
_MASK = (1 << 64) - 1
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any of them can serve as a hash."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def powers(n: int, base: int = _BASE) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64, for i below at least ``n``."""
    known = _powers.get(base)
    if known is None or len(known[0]) < n:
        size = max(n, _BLOCK + 1)
        up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        known = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
        if size <= 4 * _BLOCK:
            _powers[base] = known
    return known


class Words(NamedTuple):
    """Words of a run of texts: fingerprints, byte spans, and the first word of each text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # one more entry than texts


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs whose texts hold about ``most`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        run = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, one after another, and where each text starts (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Words of each text; ``fold_case`` makes A-Z count as a-z."""
    data, at = text_bytes(texts)
    inside = ~_IS_SPACE[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[at] = True  # a text's end parts words as white space does
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | begins[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:-1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    found = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):  # whole words, about a block of bytes at a time
        j = max(i + 1, int(np.searchsorted(end, start[i] + _BLOCK, "right")))
        low, high = int(start[i]), int(end[j - 1])
        up, down = powers(high - low + 1)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * up[: high - low], out=total[1:])
        found[i:j] = (total[end[i:j] - low] - total[start[i:j] - low]) * down[start[i:j] - low]
        i = j
    return Words(data, start, end, mix(found), np.searchsorted(start, at))


def windows(hashes: np.ndarray, size: int, base: int = 0xC2B2AE3D27D4EB4F) -> np.ndarray:
    """Fingerprint of each run of ``size`` consecutive words; none if there are fewer."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    up, _ = powers(size, base)
    out = hashes[: len(hashes) - size + 1].copy()
    for k in range(1, size):
        out += hashes[k : len(hashes) - size + 1 + k] * up[k]
    return mix(out)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``size`` folded words, sorted.

    A text of fewer words has its whole sequence as one shingle; one without words has none.
    """
    found = words(texts, fold_case=True)
    every = windows(found.hash, size)
    for a, b in zip(found.first[:-1], found.first[1:]):
        if b - a >= size:
            yield np.unique(every[a : b - size + 1])
        else:
            yield windows(found.hash[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def array_slices(texts: pa.Array, most: int = SLICE_BYTES, rows: int = 1024) -> Iterator[pa.Array]:
    """``texts`` in runs of at most ``rows`` texts that hold about ``most`` bytes."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    for part in slices(iter([batch]), "text", most):
        for a in range(0, part.num_rows, rows):
            yield part.column(0).slice(a, rows)
