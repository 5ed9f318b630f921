"""Near-duplicate documents: a Jaccard join of shingle sets by T-occurrence search.

Two documents link when their sets of word shingles are similar enough.  Every link is
found, exactly, without listing the pairs of a group of copies:

1. Equal sets merge into one, named by its fingerprint, so exact copies cost one set.
2. Hashes are cut into ranges, about as many as similar sets of that size may differ in
   shingles.  So similar sets hold exactly the same shingles in one range at least, while texts
   that only share common phrases hardly ever do, however many documents there are.  Ranges are
   ordered by their rarest shingle, from a table of document frequencies over all documents
   that has a fixed number of slots, and only the first few are compared.  Chains over equal
   ranges of sets of like size form clusters.
3. Each cluster's texts meet in one search unit.  A unit keeps an inverted list of sets per
   shingle.  For each set it merges the short lists, counts how often each candidate occurs,
   and probes the long lists only for candidates that can still reach the required overlap
   (the DivideSkip way).  Candidates already connected are skipped, so a large group of copies
   costs about one probe per member.
4. A cluster too large for one unit is cut into blocks, and each two blocks meet in a unit.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from kerbside.llm.components import components
from kerbside.llm.tables import written
from kerbside.llm.words import mix, shingle_sets, slices

SLOT_BITS = 24
BITMAP_BITS = 26
_PARTS = 64


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def set_id(shingles: np.ndarray) -> int:
    """Fingerprint of a set of shingles."""
    total = mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def shingle_ranks(documents: DataFrame, text: str, size: int) -> np.ndarray:
    """How common shingles are over all documents: a logarithmic rank from 0 to 255 per slot of hashes.

    There are always ``2**SLOT_BITS`` slots, so the table keeps its size as documents grow.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.uint32)
        for part in slices(batches, text):
            for shingles in shingle_sets(part.column(0), size):
                np.add.at(total, _slot(shingles), 1)
        if total.any():
            rows = [zlib.compress(x.tobytes(), 1) for x in np.split(total, _PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array(rows, pa.binary())], ["part", "counts"])

    def add(key: tuple, found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << SLOT_BITS) // _PARTS, np.int64)
        for batch in found:
            for counts in batch.column(1):
                total += np.frombuffer(zlib.decompress(counts.as_py()), np.uint32)
        ranks = np.minimum(np.log2(total + 1) * 10, 255).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([ranks.tobytes()], pa.binary())], ["part", "ranks"])

    counts = documents.select(text).mapInArrow(count, "part int, counts binary")
    rows = counts.groupBy("part").applyInArrow(add, "part int, ranks binary").collect()
    ranks = np.zeros((_PARTS, (1 << SLOT_BITS) // _PARTS), np.uint8)
    for row in rows:
        ranks[row.part] = np.frombuffer(row.ranks, np.uint8)
    return ranks.reshape(-1)


def of_rows(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Most of ``rows`` whose ``row`` isn't in ``wanted`` dropped before they are shuffled.

    Rows are looked up in a bitmap of ``2**BITMAP_BITS`` hashed places, so a few others pass.
    """
    place = F.pmod(F.xxhash64("row"), F.lit(1 << BITMAP_BITS))
    marks = wanted.select(place.alias("place")).groupBy(F.expr("place div 32768").alias("part")).agg(
        F.bitmap_construct_agg(F.col("place") % 32768).alias("bits"))
    bits = np.zeros((1 << BITMAP_BITS >> 15, 4096), np.uint8)
    for mark in marks.collect():  # parts of one bitmap of fixed size
        bits[mark.part] = np.frombuffer(mark.bits, np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(batch.schema.get_field_index("place")).to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array((shared.value[at >> 3] >> (at & 7) & 1).astype(bool))).drop_columns(["place"])

    return rows.withColumn("place", place).mapInArrow(held, rows.schema)


def telling_parts(shingles: np.ndarray, ranks: np.ndarray, keep: Fraction) -> np.ndarray:
    """Fingerprints of parts of a sorted set; every set that is similar enough has one of them too.

    Similar sets differ in at most ``apart`` shingles, so in at most as many parts.  If each
    lists one part more, in an order that all sets agree on, they list a common one.
    """
    n, num, den = len(shingles), keep.numerator, keep.denominator
    # rarity first, then the shingle's own bits: one number that sorts the same everywhere
    rarity = ranks[_slot(shingles)].astype(np.uint64) << np.uint64(56) | (shingles >> np.uint64(8))
    if 4 * num < 3 * den:  # too many differences for parts of several shingles
        first = n - -(-num * n // den) + 1
        return np.partition(rarity, first - 1)[:first]
    apart = n * (den - num) // num
    mixed, found = mix(shingles), []
    # Sets are parted alike from one power of two to the next; a set near the next is parted both ways.
    for level in range(n.bit_length(), (n * den // num).bit_length() + 1):
        n_parts = 5 * (((1 << level) - 1) * (den - num) // num + 1) // 4
        part = (shingles >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)
        begin = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        names = np.add.reduceat(mixed, begin)
        if len(begin) > apart + 1:
            names = names[np.argpartition(np.minimum.reduceat(rarity, begin), apart)[: apart + 1]]
        elif len(begin) <= apart:  # empty parts come last
            empty = np.setdiff1d(np.arange(n_parts, dtype=np.uint64), part)
            names = np.append(names, empty[: apart + 1 - len(begin)])
        found.append(mix(names + np.uint64(level)))
    return np.concatenate(found)


def _describe(size: int, keep: Fraction, ranks) -> Callable:
    """Per row: the set's size and fingerprint, and the parts of which a similar set must have one."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            n, ids, parts = [], [], []
            for s in shingle_sets(part.column(1), size):
                n.append(len(s))
                ids.append(set_id(s) if len(s) else None)
                parts.append((telling_parts(s, ranks.value, keep) if len(s) else s).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), pa.array(n, pa.int64()), pa.array(ids, pa.int64()), pa.array(parts, pa.list_(pa.int64()))],
                ["id", "row", "n_shingles", "set_id", "parts"],
            )

    return describe


def linked_sets(ids: np.ndarray, sets: list[np.ndarray], keep: Fraction) -> list[tuple[int, int]]:
    """``(set, root)`` for every set that links with others, by T-occurrence search.

    ``keep`` is the least intersection over union; the root is a component's smallest id.
    """
    order = np.lexsort((ids, [len(s) for s in sets]))
    ids, sets = ids[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets], np.int64)
    # Inverted lists: who holds each shingle, smaller sets first; shingles of one holder drop out.
    holder = np.repeat(np.arange(len(sets)), sizes)
    shingles = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    by = np.argsort(shingles, kind="stable")
    _, begin, length = np.unique(shingles[by], return_index=True, return_counts=True)
    lists = holder[by]
    number = np.empty(len(by), np.int64)
    number[by] = np.repeat(np.arange(len(begin)), length)
    at = np.concatenate([[0], np.cumsum(sizes)])

    up = np.arange(len(sets))

    def top(x: int) -> int:
        while up[x] != x:
            up[x] = up[up[x]]
            x = up[x]
        return x

    num, den = keep.numerator, keep.denominator
    for x in range(len(sets)):
        size = sizes[x]
        low = int(np.searchsorted(sizes, -(-num * size // den)))  # smaller sets can't link
        if low >= x:
            continue
        needed = -(-num * size // den)  # overlap with any set from low on, at least
        mine = number[at[x] : at[x + 1]]
        mine = mine[np.argsort(length[mine], kind="stable")]
        n_long = needed - 1 if needed < 64 else needed - max(1, needed // 16)
        short = mine[: size - n_long]
        short = short[length[short] > 1]
        if not len(short):
            continue
        # Merge the short lists and count how often each earlier, large enough set occurs.
        spans = length[short]
        places = np.repeat(begin[short] - np.concatenate([[0], np.cumsum(spans)[:-1]]), spans) + np.arange(spans.sum())
        met = lists[places]
        times = np.bincount(met[(met >= low) & (met < x)] - low, minlength=1)
        candidates = np.flatnonzero(times >= max(1, needed - n_long))
        root = top(x)
        for y in candidates[np.argsort(-times[candidates], kind="stable")] + low:
            other = top(int(y))
            if other == root:
                continue
            # Probe the rest: how many of the smaller set's shingles the larger one holds.
            small = sets[y]
            where = np.searchsorted(sets[x], small)
            where[where == size] = 0
            shared = int((sets[x][where] == small).sum())
            if den * shared >= num * (int(size) + len(small) - shared):
                up[max(root, other)] = min(root, other)
                root = min(root, other)
    tops = np.array([top(x) for x in range(len(sets))], np.int64)
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, tops, ids)
    return [(int(a), int(b)) for a, b in zip(ids, least[tops]) if a != b]


def row_key(id: str, text: str) -> Column:
    """Fingerprint of a document's id and text; only repeated rows share one."""
    return F.xxhash64(F.col(id), F.col(text))


def near_duplicates(
    documents: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
    unit_shingles: int = 4_000_000,
    keys: bool = False,
) -> DataFrame:
    """One row per document: ``id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id among the documents reachable over links, itself
    included; a link is a Jaccard similarity of at least ``similarity`` between sets of
    distinct shingles of ``shingle_words`` words, with A-Z folded.  A document of fewer words
    has one shingle, all its words.  Null or empty texts, and texts of white space, have none
    and link with nothing: their component is their own id.  Repeated rows and ids are kept; a
    null id stays a row and names a component only if no other id is there.  Other columns are
    ignored.  ``unit_shingles`` bounds what one search unit holds, not what is found.

    With ``keys`` there are two more columns: ``row_key`` (see there), and ``group_key``, which
    names the component even where ids are null or repeated, and is null for a document
    without shingles.
    """
    spark = documents.sparkSession
    keep = Fraction(str(similarity))
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"), row_key(id, text).alias("row"))
    ranks = spark.sparkContext.broadcast(shingle_ranks(rows, "text", shingle_words))
    schema = f"id {documents.schema[id].dataType.simpleString()}, row long, n_shingles long, set_id long, parts array<long>"
    sets = written(rows.mapInArrow(_describe(shingle_words, keep, ranks), schema), "shingle-sets")

    # One row stands for each distinct set.
    kinds = sets.where("set_id is not null").groupBy("set_id").agg(
        F.min("row").alias("row"), F.first("n_shingles").alias("n"), F.first("parts").alias("parts")
    )
    # Sets that have a part in common, by size: neighbours of like size may be similar.
    shared = kinds.select("set_id", "row", "n", F.explode("parts").alias("part")).selectExpr(
        "set_id", "n", "lag(struct(set_id, n)) over (partition by part order by n, set_id) as smaller"
    ).where(F.col("smaller.n") * keep.denominator >= F.col("n") * keep.numerator)
    clusters = components(shared.select("set_id", "smaller.set_id"))
    member = written(
        clusters.union(clusters.select("root", "root").distinct()).toDF("set_id", "cluster")
        .join(kinds.select("set_id", "row", "n"), "set_id"), "clusters")

    # Small clusters share units; a large one is cut into blocks that meet two by two.
    weight = member.groupBy("cluster").agg(F.ceil(F.sum("n") / F.lit(unit_shingles)).alias("blocks"))
    total = member.agg(F.sum("n")).first()[0] or 0
    units = max(1, -(-total // max(1, unit_shingles // 8)))
    placed = (
        member.join(weight, "cluster")
        .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select("row", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(units))).otherwise(
            F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other"))).alias("unit"))
    )

    def search(found: pa.Table) -> pa.Table:
        ids, members = [], []
        for part in slices(iter(found.combine_chunks().to_batches()), "text"):
            for s in shingle_sets(part.column(part.schema.get_field_index("text")), shingle_words):
                ids.append(set_id(s))
                members.append(s)
        ids, first = np.unique(np.array(ids, np.int64), return_index=True)  # repeated rows
        links = linked_sets(ids, [members[i] for i in first], keep)
        return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["node", "root"])

    texts = of_rows(rows.select("row", "text"), member)
    links = texts.join(placed, "row").select("unit", "text").groupBy("unit").applyInArrow(search, "node long, root long")
    roots = components(links)

    named = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = named.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    return named.join(least, "root", "left").select(
        F.col("id").alias(id), "n_shingles", F.coalesce("least", "id").alias("component_id"),
        *([F.col("row").alias("row_key"), F.col("root").alias("group_key")] if keys else []),
    )

