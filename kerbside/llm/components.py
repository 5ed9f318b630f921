"""Connected components of a graph whose edges never leave the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from kerbside.llm.tables import written


def forest(pairs: Iterator[tuple[int, int]]) -> dict[int, int]:
    """Smallest node of its component for every node of the pairs."""
    up: dict[int, int] = {}

    def top(x: int) -> int:
        root = x
        while (above := up.setdefault(root, root)) != root:
            root = above
        while up[x] != root:
            up[x], x = root, up[x]
        return root

    for a, b in pairs:
        a, b = top(a), top(b)
        if a != b:
            up[max(a, b)] = min(a, b)
    return {x: top(x) for x in up}


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stars = forest(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        pairs = [(x, root) for x, root in stars.items() if x != root]
        yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["node", "root"])


def components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for edges in two long columns; the root is the smallest node.

    The root itself has no row.  Edges are first replaced by stars batch by batch.  Then each
    round points every node at the smallest node among its neighbours and theirs, until all
    edges are stars around their roots.  A node with very many neighbours is only aggregated
    and joined, never gathered.  Edges with a null end are ignored.
    """
    edges = edges.toDF("node", "root").where("node <> root")
    edges = written(edges.mapInArrow(_contract, "node long, root long").distinct(), "components")
    while True:
        # A root that points further, or a node with two roots, means that stars still meet.
        nodes = edges.groupBy("node").agg(F.min("root").alias("least"), F.count("*").alias("n"))
        meets = edges.join(nodes.select(F.col("node").alias("root")), "root", "left_semi")
        if nodes.where("n > 1").select("node").union(meets.select("node")).isEmpty():
            return edges
        # every root of a node joins the node's least root ...
        roots = edges.join(nodes, "node").select("node", "root", "least")
        linked = roots.select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root"))
        )).alias("e")).select("e.*").where("node <> root").distinct()
        # ... and what points at a node that has a smaller one points there at once.
        onward = linked.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("next"))
        shorter = linked.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        edges = written(shorter.where("node <> root").mapInArrow(_contract, "node long, root long").distinct(), "components")
