"""Approximate nearest neighbours by inner product, over one small-world graph per shard.

Vectors are dealt into shards of bounded size.  A shard's index is a hierarchy of graphs: the
ground layer holds all its vectors, each layer above about a sixteenth of the one below.  A
vector is linked with near ones that are not also near each other, so links lead in all
directions; links are kept as flat arrays of row numbers.  A search walks down the layers and
then keeps the best ``beam`` vectors it has seen.  All queries of a block take their steps
together, as array operations.  Every query searches every shard, and the results are merged.

Inner products have no triangle inequality.  For linking, each vector gets one more component
that makes all lengths of a shard equal; then near means a large inner product.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from kerbside.llm.tables import written

SHARD_VECTORS = 4096
QUERY_BLOCK = 2048
LINKS = 16
_SCALE = 16


class Layer(NamedTuple):
    members: np.ndarray  # rows of the shard
    links: np.ndarray  # per member, members of the layer; -1 fills up


def _link(vectors: np.ndarray, links: int) -> np.ndarray:
    """Up to twice ``links`` neighbours of every vector: diverse near ones, and who chose it."""
    n = len(vectors)
    near = min(3 * links, n - 1)
    if near < 1:
        return np.full((n, 1), -1, np.int32)
    pairs, closeness = [], []
    for a in range(0, n, 256):
        block = vectors[a : a + 256]
        like = block @ vectors.T
        like[np.arange(len(block)), np.arange(a, a + len(block))] = -np.inf
        best = np.argpartition(-like, near - 1, axis=1)[:, :near]
        value = np.take_along_axis(like, best, 1)
        order = np.argsort(-value, axis=1, kind="stable")
        best, value = np.take_along_axis(best, order, 1), np.take_along_axis(value, order, 1)
        among = vectors[best] @ vectors[best].transpose(0, 2, 1)
        keep = np.zeros(best.shape, bool)
        for j in range(near):  # drop a candidate that is nearer to a kept one than to the vector
            keep[:, j] = ~(keep[:, :j] & (among[:, j, :j] > value[:, j, None])).any(1) & (keep[:, :j].sum(1) < links)
        keep[:, : min(4, near)] = True
        row, column = np.nonzero(keep)
        pairs.append(np.stack([row + a, best[row, column]], 1))
        closeness.append(value[row, column])
    pairs, closeness = np.concatenate(pairs), np.concatenate(closeness)
    pairs, closeness = np.concatenate([pairs, pairs[:, ::-1]]), np.tile(closeness, 2)
    _, first = np.unique(pairs[:, 0] * n + pairs[:, 1], return_index=True)
    pairs, closeness = pairs[first], closeness[first]
    order = np.lexsort((-closeness, pairs[:, 0]))
    pairs = pairs[order]
    place = np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
    taken = place < 2 * links
    out = np.full((n, 2 * links), -1, np.int32)
    out[pairs[taken, 0], place[taken]] = pairs[taken, 1]
    return out


def build(vectors: np.ndarray, links: int = LINKS) -> list[Layer]:
    """Layers of a shard, the ground layer first."""
    square = (vectors.astype(np.float64) ** 2).sum(1)
    even = np.hstack([vectors, np.sqrt(np.maximum(square.max() - square, 0))[:, None]]).astype(np.float32)
    rows = np.random.default_rng(len(vectors)).permutation(len(vectors))
    layers, size = [], len(vectors)
    while True:
        members = np.sort(rows[:size])
        layers.append(Layer(members.astype(np.int32), _link(even[members], links)))
        if size <= 4 * _SCALE:
            return layers
        size //= _SCALE


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> np.ndarray:
    """Rows of ``vectors`` that each query found best, best first; ``start`` holds rows to begin at."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(vectors) + 1), bool)  # the last column stands for no vector
    seen[:, -1] = True
    found = np.full((n, beam), len(vectors))
    value = np.full((n, beam), -np.inf, np.float32)
    done = np.ones((n, beam), bool)
    fresh = start
    while True:
        fresh = np.where(fresh < 0, len(vectors), fresh)
        new = ~seen[rows, fresh]
        seen[rows, fresh] = True
        like = np.einsum("qmd,qd->qm", vectors[np.minimum(fresh, len(vectors) - 1)], queries)
        like[~new] = -np.inf
        found, value, done = np.hstack([found, fresh]), np.hstack([value, like]), np.hstack([done, ~new])
        order = np.argsort(-value, axis=1, kind="stable")[:, :beam]
        found, value, done = (np.take_along_axis(x, order, 1) for x in (found, value, done))
        following = np.argmin(done, axis=1)[:, None]  # the best vector whose links weren't followed yet
        open_ = ~np.take_along_axis(done, following, 1)
        if not open_.any():
            return found
        np.put_along_axis(done, following, True, 1)
        at = np.take_along_axis(found, following, 1)[:, 0]
        fresh = np.where(open_, links[np.minimum(at, len(vectors) - 1)], -1)


def search(vectors: np.ndarray, layers: list[Layer], queries: np.ndarray, beam: int) -> np.ndarray:
    """Rows of the shard that each query found, best first; the number of rows fills up."""
    at = np.tile(np.arange(min(len(layers[-1].members), 4)), (len(queries), 1))
    for upper, below in zip(layers[:0:-1], layers[-2::-1]):
        at = _walk(vectors[upper.members], upper.links, queries, at, 4)
        rows = np.append(upper.members, -1)[np.minimum(at, len(upper.members))]
        at = np.where(rows >= 0, np.searchsorted(below.members, rows), -1)
    return _walk(vectors, layers[0].links, queries, at, beam)


def _flat(array: np.ndarray) -> bytes:
    return np.ascontiguousarray(array).tobytes()


def usable(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """``id``, ``vector`` as doubles: without null, zero and non-finite vectors, or other lengths than most have."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", good) & F.exists("vector", lambda x: x != 0))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (size["size"] if size else 0))


def nearest(
    vectors: DataFrame, queries: DataFrame, id: str = "vec_id", vector: str = "embedding", count: int = 20,
    beam: int = 96, shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """The ``count`` nearest vectors found for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has the same columns as ``vectors``.  ``score`` is the inner product in double
    precision; equal scores go to the smaller id.  A query never finds its own id.  Null, zero
    and non-finite vectors, null ids, and vectors of another length than most take no part.
    Equal vectors are indexed once, with as many of their smallest ids as can rank.  Fewer rows
    come back where there are fewer candidates.
    """
    rows = usable(vectors, id, vector)
    # Of equal vectors, only the smallest ids can be among the nearest.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    kinds = written(rows.distinct().withColumn("place", place).where(F.col("place") <= count + 1).groupBy("vector").agg(
        F.sort_array(F.collect_list("id")).alias("ids")), "distinct-vectors")
    shards = max(1, -(-kinds.count() // shard_vectors))

    def index(shard: pa.Table) -> pa.Table:
        shard = shard.combine_chunks()
        data = np.stack(shard["vector"].to_numpy(zero_copy_only=False))
        order = np.lexsort(data.T)
        layers = build(data[order])
        return pa.table({
            "shard": shard["shard"][:1], "ids": pa.array([shard["ids"].take(pa.array(order)).to_pylist()], pa.list_(pa.list_(pa.int64()))),
            "vectors": [_flat(data[order])], "members": pa.array([[_flat(x.members) for x in layers]]), "links": pa.array([[_flat(x.links) for x in layers]]),
        })

    graphs = written(kinds.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards))).groupBy("shard").applyInArrow(
        index, "shard long, ids array<array<long>>, vectors binary, members array<binary>, links array<binary>"), "vector-index")

    asked = written(usable(queries, id, vector).distinct(), "queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    block = asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    # the stated queries, block by block, against every shard
    work = block.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"))).join(graphs, "shard")

    def look(pair: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        for row in pair.to_batches():
            ids = row.column(row.schema.get_field_index("ids"))[0].as_py()
            members = [np.frombuffer(x, np.int32) for x in row.column(row.schema.get_field_index("members"))[0].as_py()]
            links = [np.frombuffer(x, np.int32).reshape(len(m), -1) for x, m in zip(row.column(row.schema.get_field_index("links"))[0].as_py(), members)]
            data = np.frombuffer(row.column(row.schema.get_field_index("vectors"))[0].as_buffer(), np.float64).reshape(len(ids), -1)
            asking = row.column(row.schema.get_field_index("queries")).flatten()
            names = asking.field("id").to_numpy(zero_copy_only=False)
            given = asking.field("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(names), -1)
            layers, small = [Layer(*x) for x in zip(members, links)], data.astype(np.float32)
            for a in range(0, len(names), 256):
                found = search(small, layers, given[a : a + 256].astype(np.float32), max(beam, count + 1))
                for name, query, places in zip(names[a : a + 256], given[a : a + 256], found):
                    places = places[places < len(ids)]
                    scores = (data[places] * query).sum(1)
                    best = sorted(((-s, i) for s, p in zip(scores, places) for i in ids[p] if i != name))[:count]
                    out["query_id"] += [name] * len(best)
                    out["vec_id"] += [i for _, i in best]
                    out["score"] += [-s for s, _ in best]
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()), "score": pa.array(out["score"], pa.float64())})

    found = work.groupBy("shard", "block").applyInArrow(look, "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
