"""Which tokens of two vocabularies cover the same bytes of a text.

Both tokenizers cut the same bytes, so a token is known by where it ends.  Going through both
lists of ends in order, as in merging two sorted lists, visits every overlap once, and where
both end at the same byte a group closes.  That walk is divided evenly: the state after any
number of steps is found by binary search on the diagonal of the two lists, so it can start
at many places at once.  Each piece walks on its own and notes its overlaps; the groups that
reach from one piece into the next are joined by counting the closed ones before each piece.
"""

from __future__ import annotations

import json
import re
import uuid
from array import array
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from kerbside.llm.tokens import _AS_BYTE, loaded, pieces, spelled
from kerbside.llm.words import array_slices

# Steps that each piece of a merge takes.
STEPS = 256
# Parts of texts that a worker remembers per vocabulary before it starts anew.
REMEMBERED = 300_000
_SPACE = "▁"
_WORDS = re.compile(" +[^ ]*")


class Walk(NamedTuple):
    """Two lists of tokens matched: overlapping pairs, and the group of each token."""

    link_a: np.ndarray
    link_b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray


def on_diagonals(a: np.ndarray, b: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many of the first ``steps`` entries of the merged lists come from ``a``, which goes first in ties."""
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open = low < high
        from_a = np.zeros(len(steps), bool)
        from_a[open] = a[middle[open]] <= b[steps[open] - 1 - middle[open]]
        low, high = np.where(open & from_a, middle + 1, low), np.where(open & ~from_a, middle, high)
    return low


def walk(ends_a: np.ndarray, ends_b: np.ndarray, steps: int = STEPS) -> Walk:
    """Match tokens by their ends; both lists rise strictly and close at the same byte."""
    total = len(ends_a) + len(ends_b)
    starts = np.arange(0, total, steps)
    i = on_diagonals(ends_a, ends_b, starts)
    j = starts - i
    # one entry before each list stands for the start, one behind it for what is never reached
    far = np.iinfo(np.int64).max
    a, b = np.concatenate([[0], ends_a, [far]]), np.concatenate([[0], ends_b, [far]])
    shape = (steps, len(starts))
    at_a, at_b = np.empty(shape, np.int32), np.empty(shape, np.int32)
    takes_a, overlaps, closes = np.empty(shape, bool), np.empty(shape, bool), np.empty(shape, bool)
    for step in range(steps):  # all pieces at once
        end_a, end_b = a[i + 1], b[j + 1]
        take = end_a <= end_b
        start_a = a[i]
        at_a[step], at_b[step], takes_a[step] = i, j, take
        overlaps[step] = (start_a < end_b) & (b[j] < end_a)
        closes[step] = ~take & (start_a == end_b)
        # past the end, pieces stand still
        i, j = np.minimum(i + take, len(ends_a)), np.minimum(j + ~take, len(ends_b))
    at_a, at_b, takes_a, overlaps, closes = (x.T.reshape(-1)[:total] for x in (at_a, at_b, takes_a, overlaps, closes))
    closed = np.cumsum(closes) - closes
    return Walk(at_a[overlaps], at_b[overlaps], closed[takes_a], closed[~takes_a])


class Numbers:
    """Decimal numbers below ``size`` as rows of digits, with room for a separator behind them."""

    def __init__(self, size: int):
        width = len(str(size))
        numbers = np.arange(size)[:, None] // 10 ** np.arange(width - 1, -1, -1)
        self.digits = np.hstack([numbers % 10 + ord("0"), np.zeros((size, 1))]).astype(np.uint8)
        self.used = np.hstack([numbers > 0, np.ones((size, 1), bool)])
        self.used[0, width - 1] = True


def group_texts(numbers: Numbers, found: Walk, ids_a: np.ndarray, ids_b: np.ndarray, first_groups: np.ndarray) -> pa.Array:
    """The groups as text, ``a1,a2|b1;...`` with ``;`` between groups, cut before each of ``first_groups``."""
    n = int(first_groups[-1])
    a_until, b_until = (np.append(0, np.cumsum(np.bincount(group, minlength=n))) for group in (found.group_a, found.group_b))
    size = len(ids_a) + len(ids_b)
    ids, marks = np.empty(size, np.int64), np.full(size, ord(","), np.uint8)
    ids[np.arange(len(ids_a)) + b_until[found.group_a]] = ids_a
    ids[np.arange(len(ids_b)) + a_until[found.group_b + 1]] = ids_b
    marks[a_until[1:] + b_until[:-1] - 1] = ord("|")
    marks[a_until[1:] + b_until[1:] - 1] = ord(";")
    written, used = numbers.digits[ids], numbers.used[ids]
    written[:, -1] = marks
    ends = (a_until + b_until)[first_groups]
    used[ends[1:][np.diff(ends) > 0] - 1, -1] = False
    offsets = np.append(0, np.cumsum(used.sum(1)))[ends]
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(written[used])).cast(pa.string())


class Parts(dict):
    """Token ids of the parts of texts met so far, as bytes.

    ``encode`` gives the ids of many parts.  Where they spell something other than the part,
    they give way to one more id, of no bytes.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], spellings: list[bytes]):
        super().__init__()
        self.encode, self.spelling = encode, spellings.__getitem__
        self.sizes = np.array([*map(len, spellings), 0])

    def ids(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts given in parts, one after another, and how many each text has."""
        fresh = list({part for text in texts for part in text if part not in self})
        if len(self) + len(fresh) > REMEMBERED:
            self.clear()
            fresh = list(set().union(*texts))
        for part, ids in zip(fresh, self.encode(fresh)):
            right = b"".join(map(self.spelling, ids)) == part.encode()
            self[part] = array("I", ids if right else [len(self.sizes) - 1]).tobytes()
        found = [b"".join(map(self.__getitem__, text)) for text in texts]
        return np.frombuffer(b"".join(found), np.uint32).astype(np.int64), np.array([len(x) // 4 for x in found])


class Aligner:
    """Encodes texts by a byte-level vocabulary (A) and a ``sentencepiece`` model (B), and matches the tokens."""

    def __init__(self, vocabulary: str, model: bytes):
        setup = json.loads(vocabulary)
        setup["added_tokens"] = []  # their strings in a text are ordinary text
        tokenizer = Tokenizer.from_str(json.dumps(setup))
        self.parts_a = pieces(tokenizer)
        names = {number: name for name, number in tokenizer.get_vocab().items()}
        bytes_a = [names.get(i, "").translate(_AS_BYTE).encode("latin-1", "ignore") for i in range(max(names) + 1)]
        merge = tokenizer.model.tokenize
        self.known_a = Parts(lambda parts: ([x.id for x in merge(spelled(part))] for part in parts), bytes_a)

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [processor.id_to_piece(i) for i in range(len(processor))]
        bytes_b = [bytes([int(name[3:5], 16)]) if processor.is_byte(i) else name.replace(_SPACE, " ").encode() for i, name in enumerate(names)]
        alone = [processor.piece_to_id(_SPACE)]
        # the model puts a space before each text, so a word goes in without its own
        self.known_b = Parts(lambda parts: (ids or alone for ids in processor.encode([part[1:] for part in parts], num_threads=1)), bytes_b)
        # words can be encoded one by one if no token reaches over a space from the word before
        joins = any(re.search(f"[^{_SPACE}]{_SPACE}", name) for name in names)
        self.parts_b = (lambda text: [text]) if joins else _WORDS.findall
        self.numbers = Numbers(max(len(bytes_a), len(bytes_b)) + 1)

    def align(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Columns for one slice of texts."""
        read = [" " + text if text else "" for text in texts.to_pylist()]
        bytes_of = np.array([len(text.encode()) for text in read])
        sides = []
        for known, parts in ((self.known_a, self.parts_a), (self.known_b, self.parts_b)):
            sides.append((*known.ids([parts(text) if text else [] for text in read]), known.sizes))
        alike = np.ones(len(read), bool)
        for ids, counts, sizes in sides:
            spelt = np.append(0, np.cumsum(sizes[ids]))
            until = np.append(0, np.cumsum(counts))
            alike &= spelt[until[1:]] - spelt[until[:-1]] == bytes_of
        (ids_a, n_a, ends_a), (ids_b, n_b, ends_b) = (
            (kept := ids[np.repeat(alike, counts)], counts * alike, np.cumsum(sizes[kept])) for ids, counts, sizes in sides)
        found = walk(ends_a, ends_b)
        until_a = np.append(0, np.cumsum(n_a))
        # groups before each text: that of its first token, or of the next text that has any
        first_groups = np.append(found.group_a, found.group_a[-1] + 1 if len(ids_a) else 0)[until_a]
        text_of = np.repeat(np.arange(len(read)), n_a)[found.link_a]
        n_links = np.bincount(text_of, minlength=len(read))
        size_a, size_b = len(self.known_a.sizes), len(self.known_b.sizes)
        codes, times = np.unique((text_of * size_a + ids_a[found.link_a]) * size_b + ids_b[found.link_b], return_counts=True)
        texts_of_pairs, a = np.divmod(codes // size_b, size_a)
        offsets = np.searchsorted(texts_of_pairs, np.arange(len(read) + 1)).astype(np.int32)
        return {
            "n_a": n_a, "n_b": n_b, "n_groups": np.diff(first_groups), "n_links": n_links,
            "groups": group_texts(self.numbers, found, ids_a, ids_b, first_groups),
            "pairs": pa.ListArray.from_arrays(offsets, a << 32 | codes % size_b), "times": pa.ListArray.from_arrays(offsets, times.astype(np.int32)),
        }


_ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


def aligned(documents: DataFrame, vocabulary_file: str, model_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The tokens of both vocabularies in every whole text, matched by the bytes they cover.

    A space goes before each text, as the ``sentencepiece`` model (B) puts one there itself.
    Special strings inside texts are ordinary text.  Returns, per row of ``documents``:

    * ``id``, and ``block``, the same number for texts that were read together;
    * ``n_a``, ``n_b``: tokens; ``n_groups``: shortest runs of bytes that tokens of both cover exactly;
    * ``groups``: ids by group, ``a1,a2|b1;a3|b2,b3``;
    * ``n_links``: pairs of tokens that share bytes; ``pairs``: their distinct ids, A's times
      2**32 plus B's; ``times``: how often each pair occurs.

    Null and empty texts, and texts that the tokens of either side do not spell byte for byte,
    have no tokens: zeros, an empty string and empty arrays.  Null and repeated ids stay as they
    are; other columns are ignored.
    """
    with open(vocabulary_file, encoding="utf-8") as vocabulary, open(model_file, "rb") as model:
        shared = documents.sparkSession.sparkContext.broadcast((vocabulary.read(), model.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = shared.value
        aligner = loaded(("aligner", *map(hash, files)), lambda: Aligner(*files))
        for batch in batches:
            at = 0
            for texts in array_slices(batch.column(1)):
                found = aligner.align(texts)
                block = pa.array(np.full(len(texts), uuid.uuid4().int >> 65), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), block, *(x if isinstance(x, pa.Array) else pa.array(x, pa.int64()) for x in found.values())],
                    [id, "block", *found])
                at += len(texts)

    return documents.select(F.col(id), F.col(text)).mapInArrow(align, f"`{id}` {documents.schema[id].dataType.simpleString()}, block long, {_ALIGNED}")


def pairs_of_blocks(matched: DataFrame) -> DataFrame:
    """Each pair of ids that texts of a ``block`` hold linked, and how many of them (``texts``)."""
    return matched.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("texts"))


def pair_counts(blocks: DataFrame) -> DataFrame:
    """How many texts of all blocks hold each pair linked (``texts``), and whether A's id has no commoner one (``best``)."""
    # an A id has at most as many pairs as B has ids
    most = F.max("texts").over(Window.partitionBy(F.shiftright("pair", 32)))
    return blocks.groupBy("pair").agg(F.sum("texts").alias("texts")).withColumn("best", F.col("texts") == most)


def with_counts(matched: DataFrame, id: str = "doc_id") -> DataFrame:
    """``matched``, a stored result of ``aligned``, with how common its links are over all texts.

    Adds ``count_sum``, the sum of the pair counts over a text's links, and ``n_best``, its links
    whose pair is the commonest of its A id, ties included.  Drops ``block``, ``pairs`` and ``times``.

    Every block asks once for each pair it holds, however many of its texts do, so what is
    shuffled grows with the blocks' vocabularies and not with the tokens.
    """
    blocks = pairs_of_blocks(matched)
    answers = blocks.drop("texts").join(pair_counts(blocks), "pair").select(F.col("block").alias("asked_by"), "pair", "texts", "best")
    kept = [c for c in matched.columns if c not in ("block", "pairs", "times")]
    schema = ", ".join(f"`{c}` {matched.schema[c].dataType.simpleString()}" for c in kept)

    def look_up(texts: pa.Table, counts: pa.Table) -> pa.Table:
        pairs = counts["pair"].to_numpy()
        order = np.argsort(pairs)
        held, times = (texts[name].combine_chunks() for name in ("pairs", "times"))
        at = order[np.searchsorted(pairs, held.flatten().to_numpy(), sorter=order)]
        times = times.flatten().to_numpy().astype(np.int64)
        sizes = pc.fill_null(pc.list_value_length(held), 0).to_numpy()
        sums = []
        for of_pair in (counts["texts"].to_numpy(), counts["best"].to_numpy()):
            until = np.append(0, np.cumsum(of_pair[at] * times))
            ends = np.append(0, np.cumsum(sizes))
            sums.append(pa.array(until[ends[1:]] - until[ends[:-1]], pa.int64()))
        return texts.select(kept).append_column("count_sum", sums[0]).append_column("n_best", sums[1])

    return matched.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(look_up, f"{schema}, count_sum long, n_best long")
