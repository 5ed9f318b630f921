"""Token counts and token ids of whole texts, as a ``tokenizers`` vocabulary gives them.

A tokenizer first parts a text into pieces, words and the like, and merges only inside them.
Text is full of repeated pieces, so each worker remembers what it has worked out, up to a
bounded number of pieces.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from kerbside.llm.words import slices

# Latest pieces a worker remembers, and as many from before; longer pieces are rare and large.
REMEMBERED = 100_000
REMEMBERED_LENGTH = 256
_SPACE = r" \t\n\r\x0b\x0c"
_CHUNKS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# White space beyond ASCII's usual six: its neighbours may belong together, so such texts stay whole.
_OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200d\u2028\u2029\u202f\u205f\u2060\u3000\ufeff]")
# Characters whose class (letter, digit or other) is the same for every regular expression library.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
_PLAIN = re.compile(f"[\t\n\r\x0b\x0c -~{_LETTERS}]*")
# The split pattern of byte-level vocabularies that name none of their own.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Byte-level vocabularies write visible bytes as themselves and the others from U+0100 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_AS_TEXT = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}
_AS_BYTE = {written: byte for byte, written in _AS_TEXT.items()}


class Remembered(dict):
    """What a function gave for the latest pieces.  Those that keep coming stay, however many others pass by."""

    def __init__(self, work: Callable, most: int = REMEMBERED):
        super().__init__()
        self.work, self.most, self.before = work, most, {}

    def __missing__(self, piece):
        if len(self) >= self.most:
            self.before = dict(self)
            self.clear()
        found = self.before.get(piece)
        if found is None:
            found = self.work(piece)
        if len(piece) <= REMEMBERED_LENGTH:
            self[piece] = found
        return found


def chunks(text: str) -> list[str]:
    """White space and the characters up to the next: no piece reaches from one chunk into another."""
    return [text] if _OTHER_SPACE.search(text) else _CHUNKS.findall(text)


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary strings that the merges turn into exactly one token when alone.

    A string can be in the vocabulary and still come out in pieces, when its own merges lead
    elsewhere; only proven ones are returned.
    """
    return frozenset(piece for piece in tokenizer.get_vocab(with_added_tokens=False) if len(tokenizer.model.tokenize(piece)) == 1)


def pieces(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """How the tokenizer parts a text before merging; see ``spelled`` for the vocabulary's spelling.

    Texts of plain characters are parted by the tokenizer's own pattern in Python's ``re``.
    Others go through the library, one chunk at a time where that is safe.
    """
    setup = json.loads(tokenizer.to_str())
    steps = setup["pre_tokenizer"].get("pretokenizers", [setup["pre_tokenizer"]])
    own = [step["pattern"]["Regex"] for step in steps if step["type"] == "Split" and step["invert"]]
    pattern = own[0] if own else BYTE_LEVEL_PATTERN
    for name, characters in (("L", _LETTERS), ("N", "0-9")):  # inside a character class, then alone
        pattern = re.sub(rf"(\[[^]]*)\\p\{{{name}\}}", lambda m: m[1] + characters, pattern).replace(rf"\p{{{name}}}", f"[{characters}]")
    plain = re.compile(pattern)
    normal = setup["normalizer"] or {"normalizers": []}
    kinds = {step["type"] for step in normal.get("normalizers", [normal])}
    known = kinds <= {"NFC", "Replace", "Lowercase"}  # on plain characters, only the case matters
    fold = str.lower if "Lowercase" in kinds else str
    normalize = tokenizer.normalizer.normalize_str if kinds else str
    library = tokenizer.pre_tokenizer.pre_tokenize_str

    def parted(text: str) -> list[str]:
        if known and _PLAIN.fullmatch(text):
            return plain.findall(fold(text))
        found = []
        for chunk in chunks(text):
            if known and _PLAIN.fullmatch(chunk):
                found += plain.findall(fold(chunk))
            else:
                found += [_read(x) for x, _ in library(normalize(chunk))]
        return found

    return parted


def spelled(piece: str) -> str:
    """A piece of text as byte-level vocabularies spell it."""
    return piece.encode().decode("latin-1").translate(_AS_TEXT)


def _read(piece: str) -> str:
    return piece.translate(_AS_BYTE).encode("latin-1").decode()


def by_piece(tokenizer: Tokenizer, work: Callable, special: Callable, join: Callable) -> Callable:
    """What ``join`` makes of a text's pieces: ``work`` for each piece, ``special`` for special strings."""
    ids = {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}
    parts = re.compile("(" + "|".join(map(re.escape, ids)) + ")") if ids else None
    parted, known = pieces(tokenizer), Remembered(lambda piece: work(spelled(piece)))

    def whole(text: str):
        if parts is None or not parts.search(text):
            return join(map(known.__getitem__, parted(text)))
        found = []
        for part in parts.split(text):
            found += [special(ids[part])] if part in ids else map(known.__getitem__, parted(part))
        return join(found)

    return whole


def token_counter(tokenizer: Tokenizer, whole: frozenset[str]) -> Callable[[str], int]:
    """Count a text's tokens: one for each whole token and special string, merges for the rest."""
    merge = tokenizer.model.tokenize
    return by_piece(tokenizer, lambda piece: 1 if piece in whole else len(merge(piece)), lambda _: 1, sum)


def token_ids(tokenizer: Tokenizer, size: int) -> Callable[[str], bytes]:
    """A text's token ids as little-endian numbers of ``size`` bytes, one after another."""
    merge = tokenizer.model.tokenize
    return by_piece(tokenizer, lambda piece: b"".join(x.id.to_bytes(size, "little") for x in merge(piece)),
                    lambda number: number.to_bytes(size, "little"), b"".join)


_loaded: dict = {}


def loaded(key: tuple, make: Callable[[], Callable]) -> Callable:
    """What ``make`` gave for ``key`` in this worker before, or gives now; one at a time is kept."""
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = make()
    return _loaded[key]


def token_counts(documents: DataFrame, tokenizer_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    ``tokenizer_file`` is a byte-level BPE vocabulary of the ``tokenizers`` library.  Counts are
    those of its ``encode`` without begin, end or other added tokens; a special string inside a
    text counts as its one token.  A null text counts as empty: no tokens.  Rows, null and
    repeated ids are kept as they are; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((vocabulary, whole_tokens(Tokenizer.from_str(vocabulary))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, whole = shared.value
        of = loaded(("count", text), lambda: token_counter(Tokenizer.from_str(text), whole))
        for part in slices(batches, "text"):
            numbers = [of(x.as_py() or "") for x in part.column(2)]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(numbers, pa.int64())], [id, "n_bytes", "n_tokens"])

    text_column = F.coalesce(F.col(text), F.lit(""))
    return documents.select(F.col(id).alias("id"), F.octet_length(text_column).cast("long").alias("n_bytes"), text_column.alias("text")).mapInArrow(
        count, f"`{id}` {documents.schema[id].dataType.simpleString()}, n_bytes long, n_tokens long")
