"""Byte-level BPE: texts to token ids and back, by the ranks of a ``tiktoken`` vocabulary file.

A text is parted by the vocabulary's pattern, and each part is merged on its own: again and
again, the neighbouring pair whose joined bytes have the lowest rank becomes one token, the
leftmost of equal ones first.  Many parts merge at once here.  Those of similar length lie as
rows in one padded matrix; each round merges one pair in every row, so every row loses one
column and the matrix shrinks.  Which pair joins to which token is a lookup in a hash table of
numpy arrays.
"""

from __future__ import annotations

import base64
import heapq
import re
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F

from kerbside.llm.tokens import BYTE_LEVEL_PATTERN, loaded
from kerbside.llm.words import slices

# A part of n bytes takes up to n rounds over its whole row, so longer parts go through a heap.
LONGEST_ROW = 256
# Rows of one matrix, which bounds its size.
ROWS = 1 << 14
# Parts of texts that a worker remembers before it starts anew.
REMEMBERED = 400_000
_NO_PAIR = np.iinfo(np.int32).max
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """Which two tokens join to which: an open-addressing hash table probed for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for joined, rank in ranks.items():
            for cut in range(1, len(joined)):
                left, right = ranks.get(joined[:cut]), ranks.get(joined[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        bits = max(4, (4 * len(pairs)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.joined = np.full(1 << bits, _NO_PAIR, np.int32)
        keys, joined = np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = self._slots(keys)
        while len(keys):  # of several keys for one free slot the last stays; the others go on to the next
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            settled = self.keys[slots] == keys
            self.joined[slots[settled]] = joined[settled]
            keys, joined, slots = keys[~settled], joined[~settled], (slots[~settled] + 1) & self.last

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _MULTIPLIER >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token of each pair, or a number above all tokens where there is none."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        found, held = self.joined[slots], self.keys[slots]
        found[held != keys] = _NO_PAIR
        flat, wanted, at = found.reshape(-1), keys.reshape(-1), slots.reshape(-1)
        missed = np.flatnonzero((held != keys) & (held != -1))
        while len(missed):
            at[missed] = (at[missed] + 1) & self.last
            held = self.keys[at[missed]]
            hit = held == wanted[missed]
            flat[missed[hit]] = self.joined[at[missed[hit]]]
            missed = missed[~hit & (held != -1)]
        return found


class Vocabulary:
    """Encodes parts of texts by their bytes' ranks; ``ranks`` must hold every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pairs = PairTable(ranks)
        self.bytes = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.padding = max(ranks.values()) + 1  # joins with nothing

    def encode(self, parts: Iterable[bytes]) -> dict[bytes, bytes]:
        """Token ids of each part, as little-endian numbers of four bytes."""
        found, buckets = {}, {}
        for part in parts:
            if part in self.ranks:
                found[part] = self.ranks[part].to_bytes(4, "little")
            elif len(part) > LONGEST_ROW:
                found[part] = self._merge_long(part)
            else:  # lengths within a quarter of each other share a matrix
                step = 1 << max(0, len(part).bit_length() - 3)
                buckets.setdefault(-(-len(part) // step) * step, []).append(part)
        for width, rows in buckets.items():
            for a in range(0, len(rows), ROWS):
                found.update(self._merge_rows(rows[a : a + ROWS], width))
        return found

    def _merge_rows(self, parts: list[bytes], width: int):
        data = np.frombuffer(b"".join(part.ljust(width, b"\0") for part in parts), np.uint8).reshape(-1, width)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        tokens = np.where(np.arange(width) < sizes[:, None], self.single[data], self.padding)
        # joined[:, k] is what tokens k and k + 1 join to; the last token has no next one
        joined = np.full(tokens.shape, _NO_PAIR, np.int32)
        joined[:, :-1] = self.pairs.find(tokens[:, :-1], tokens[:, 1:])
        names = np.arange(len(parts))
        while len(names):
            at = joined.argmin(1)
            lowest = joined[np.arange(len(names)), at]
            done = lowest == _NO_PAIR
            if done.any():
                final = tokens[done]
                real = final != self.padding
                ends = np.cumsum(real.sum(1)) * 4
                ids, start = final[real].astype("<u4").tobytes(), 0
                for name, end in zip(names[done].tolist(), ends.tolist()):
                    yield parts[name], ids[start:end]
                    start = end
                tokens, joined, names, at, lowest = (x[~done] for x in (tokens, joined, names, at, lowest))
                if not len(names):
                    return
            rows = np.arange(len(names))
            tokens[rows, at] = lowest
            tokens, joined = _without(tokens, rows, at + 1), _without(joined, rows, at)
            before = rows[at > 0]
            joined[before, at[before] - 1] = self.pairs.find(tokens[before, at[before] - 1], lowest[before])
            after = rows[at < tokens.shape[1] - 1]
            joined[after, at[after]] = self.pairs.find(lowest[after], tokens[after, at[after] + 1])

    def _merge_long(self, part: bytes) -> bytes:
        """The same merges for one long part, with its pairs in a heap and its tokens in a linked list."""
        size = len(part)
        token = self.single[np.frombuffer(part, np.uint8)].tolist()
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        first = self.pairs.find(np.array(token[:-1]), np.array(token[1:])).tolist()
        waiting = [(rank, i) for i, rank in enumerate(first) if rank != _NO_PAIR]
        heapq.heapify(waiting)
        best = first + [_NO_PAIR]  # what each token joins to with its next one, now
        spelled, ranks = self.bytes, self.ranks

        def pair_up(i: int) -> None:
            best[i] = _NO_PAIR if after[i] == size else ranks.get(spelled[token[i]] + spelled[token[after[i]]], _NO_PAIR)
            if best[i] != _NO_PAIR:
                heapq.heappush(waiting, (best[i], i))

        while waiting:
            rank, i = heapq.heappop(waiting)
            if best[i] != rank:  # changed since it was pushed
                continue
            gone = after[i]
            token[i], after[i], best[gone] = rank, after[gone], _NO_PAIR
            if after[i] < size:
                before[after[i]] = i
            pair_up(i)
            if before[i] >= 0:
                pair_up(before[i])
        ids, i = [], 0
        while i < size:
            ids.append(token[i])
            i = after[i]
        return np.array(ids, "<u4").tobytes()


def _without(matrix: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """``matrix`` less one entry of every row."""
    keep = np.ones(matrix.shape, bool)
    keep[rows, columns] = False
    return matrix[keep].reshape(len(rows), -1)


def read_ranks(file: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a ``tiktoken`` vocabulary file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines()) if token}


def _class_of(pattern: str, last: int) -> str:
    """The characters up to ``last`` that ``tiktoken`` finds by ``pattern``, as the inside of a character class."""
    finder = tiktoken.Encoding("characters", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    every = "".join(chr(c) for c in range(last + 1) if not 0xD800 <= c < 0xE000)
    codes = np.frombuffer(finder.decode(finder.encode_ordinary(every)).encode("utf-32-le"), "<u4").astype(np.int64)
    cuts = np.flatnonzero(np.diff(codes) > 1)
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(codes[np.append(0, cuts + 1)], codes[np.append(cuts, -1)]))


def split_pattern(pattern: str, last: int) -> str:
    """``pattern`` for Python's ``re`` and characters up to ``last``, by the letters, numbers and spaces that ``tiktoken`` knows.

    Libraries differ in the version of Unicode they follow, and so in which characters are letters.
    """
    spaces = _class_of(r"\s", last)
    for name, inside in ((r"\p{L}", _class_of(r"\p{L}", last)), (r"\p{N}", _class_of(r"\p{N}", last)), (r"\s", spaces)):
        pattern = re.sub(rf"(\[[^]]*){re.escape(name)}", lambda m: m[1] + inside, pattern).replace(name, f"[{inside}]")
    return pattern.replace(r"\S", f"[^{spaces}]")


class Splitter:
    """Parts texts by a pattern.  Small character classes match much faster, so each text takes the smallest that does."""

    LASTS = (0x7F, 0xFFFF, 0x10FFFF)

    def __init__(self, patterns: list[str]):
        self.ascii, self.plain, self.all = (re.compile(pattern).findall for pattern in patterns)

    def __call__(self, text: str) -> list[str]:
        if text.isascii():
            return self.ascii(text)
        return self.plain(text) if len(text.encode("utf-16-le")) == 2 * len(text) else self.all(text)


class Encoder:
    """Texts to token ids and back; remembers the parts it has merged, up to a bounded number."""

    def __init__(self, ranks: dict[bytes, int], patterns: list[str]):
        self.vocabulary, self.known, self.parts = Vocabulary(ranks), {}, Splitter(patterns)

    def encode(self, texts: pa.Array) -> pa.Array:
        parted = [self.parts(text or "") for text in texts.to_pylist()]
        fresh = {part for parts in parted for part in parts if part not in self.known}
        if len(self.known) + len(fresh) > REMEMBERED:
            self.known, fresh = {}, set().union(*parted)
        spelled = {part.encode(): part for part in fresh}
        self.known.update((spelled[part], ids) for part, ids in self.vocabulary.encode(spelled).items())
        return pa.array([b"".join(map(self.known.__getitem__, parts)) for parts in parted], pa.binary())

    def decode(self, ids: pa.Array) -> pa.Array:
        token = self.vocabulary.bytes.__getitem__
        return pa.array([b"".join(map(token, np.frombuffer(x or b"", "<u4").tolist())) for x in ids.to_pylist()], pa.binary())


def encode_texts(
    documents: DataFrame, ranks_file: str, id: str = "doc_id", text: str = "text", pattern: str = BYTE_LEVEL_PATTERN, decoded: bool = False
) -> DataFrame:
    """``id`` and ``ids`` of every whole text: its tokens, as little-endian numbers of four bytes.

    The ids are those of the ``tiktoken`` library without special tokens.  With ``decoded`` there
    is also the column ``decoded``: the bytes that the ids stand for, looked up again.  Null and
    empty texts have no tokens.  Rows, null and repeated ids stay as they are; other columns are
    ignored.
    """
    with open(ranks_file, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast((file.read(), [split_pattern(pattern, last) for last in Splitter.LASTS]))
    names = [id, "ids", "decoded"] if decoded else [id, "ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, patterns = shared.value
        encoder = loaded(("byte pairs", hash(ranks), *map(hash, patterns)), lambda: Encoder(read_ranks(ranks), patterns))
        for part in slices(batches, "text"):
            ids = encoder.encode(part.column(1))
            yield pa.RecordBatch.from_arrays([part.column(0), ids, *([encoder.decode(ids)] if decoded else [])], names)

    schema = ", ".join([f"`{id}` {documents.schema[id].dataType.simpleString()}", *(f"{name} binary" for name in names[1:])])
    return documents.select(F.col(id), F.col(text).alias("text")).mapInArrow(encode, schema)
