"""Whitening: vectors turned and scaled so that their components are unrelated and equally wide.

The directions are eigenvectors of the vectors' covariance.  Each task follows the spectrum of
its own vectors as they come: a new vector changes the scatter matrix by one column times
itself, and the new eigenvalues are the roots of a secular equation.  Spectra of tasks are then
added, direction by direction, in the same way.  Rounding adds up over so many changes, so a
last pass measures the covariance along the directions found, over all vectors, and solves that
small problem exactly (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from kerbside.llm.tables import written

# Components become whole numbers: this many steps to 1, moved up so that they are positive.
STEPS, OFFSET = 64, 1_000_000
# Spectra added by one task, which bounds how many lie in memory together.
TOGETHER = 16
_EPSILON = np.finfo(float).eps


class Spectrum(NamedTuple):
    """``count`` vectors with their ``mean``, and the eigenvalues and eigenvectors (columns) of their scatter."""

    count: int
    mean: np.ndarray
    values: np.ndarray  # rising
    axes: np.ndarray


def secular_roots(values: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``diag(values) + z z'`` for rising values and the squares of ``z``, none of them zero.

    Each root lies between a value and the next.  It is returned as the nearer value's number
    and the distance from there, which keeps its digits when the two nearly meet.
    """
    size = len(values)
    above = np.append(values[1:], values[-1] + squares.sum())
    half = (above - values) / 2
    # the secular function rises through each gap, so its sign in the middle tells the half of the root
    upper = 1 + (squares / (values - values[:, None] - half[:, None])).sum(1) < 0
    upper[-1] = False  # no value lies above the last root
    origin = np.arange(size) + upper
    poles = values - values[origin][:, None]
    below, next_pole = values - values[origin], above - values[origin]
    low, high = np.where(upper, -half, 0), np.where(upper, 0, half)
    high[-1] *= 2
    at = (low + high) / 2
    left = np.tri(size)  # poles up to the gap, which count below zero; the others count above
    for _ in range(60):
        parts = 1 / (poles - at[:, None])
        left_parts = parts * left
        value, value_left = 1 + parts @ squares, left_parts @ squares
        slope, slope_left = (parts * parts) @ squares, (left_parts * left_parts) @ squares
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        # a function with poles at both ends of the gap, equal in value and slope, is zero nearby
        to_low, to_next = below - at, next_pole - at
        a = (to_low + to_next) * value - to_low * to_next * slope
        b = to_low * to_next * value
        c = value - to_low * slope_left - to_next * (slope - slope_left)
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        step = at + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        new = np.where((step > low) & (step < high), step, (low + high) / 2)
        settled = (np.abs(value) <= size * _EPSILON * (value - 2 * value_left)) | (np.abs(new - at) <= 4 * _EPSILON * np.abs(new))
        if settled.all():
            break
        at = np.where(settled, at, new)
    return origin, at


def add_direction(values: np.ndarray, axes: np.ndarray, direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spectrum of ``axes diag(values) axes' + direction direction'``, values rising."""
    z = direction @ axes
    scale = max(values[-1], z @ z)
    if not scale:
        return values, axes
    # deflation: a direction that an axis has no part in leaves it alone
    small = 8 * _EPSILON * scale
    moved = np.abs(z) * np.linalg.norm(z) > small
    # and of two axes with one value, one can be turned away from it
    live = np.flatnonzero(moved)
    close = np.flatnonzero(np.diff(values[live]) <= small)
    if len(close):
        axes = axes.copy()
        for k in close:
            i, j = live[k], live[k + 1]
            length = np.hypot(z[i], z[j])
            c, s = z[j] / length, z[i] / length
            axes[:, [i, j]] = np.stack([c * axes[:, i] - s * axes[:, j], s * axes[:, i] + c * axes[:, j]], 1)
            z[i], z[j], moved[i] = 0, length, False
        live = np.flatnonzero(moved)
    if not len(live):
        return values, axes
    d, zs = values[live], z[live]
    origin, distance = secular_roots(d, zs * zs)
    apart = (d[None, :] - d[origin][:, None]) - distance[:, None]  # values less roots
    # entries of z for which these roots are exact, so that the eigenvectors come out at right angles
    spread = d[None, :] - d[:, None]
    np.fill_diagonal(spread, 1)
    ratios = -apart / np.where(spread == 0, 1, spread.T)
    np.fill_diagonal(ratios, -np.diagonal(apart))
    exact = np.copysign(np.sqrt(np.abs(np.prod(ratios, 0))), zs)
    turned = exact / apart
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    values, axes = values.copy(), axes.copy()
    axes[:, live] = axes[:, live] @ turned.T
    values[live] = d[origin] + distance
    order = np.argsort(values, kind="stable")
    return values[order], axes[:, order]


def add_vectors(vectors: np.ndarray) -> Spectrum:
    """Spectrum of the rows of ``vectors``, taken in one after another."""
    size = vectors.shape[1]
    mean, values, axes = vectors[0].copy(), np.zeros(size), np.eye(size)
    for seen, vector in enumerate(vectors[1:], 1):
        change = vector - mean
        values, axes = add_direction(values, axes, change * np.sqrt(seen / (seen + 1)))
        mean += change / (seen + 1)
    return Spectrum(len(vectors), mean, values, axes)


def add_spectra(a: Spectrum, b: Spectrum) -> Spectrum:
    """Spectrum of the vectors of both: the directions of ``b`` and the way between the means are added to ``a``."""
    count, change = a.count + b.count, b.mean - a.mean
    values, axes = a.values, a.axes
    for direction in [*(b.axes * np.sqrt(np.maximum(b.values, 0))).T, change * np.sqrt(a.count * b.count / count)]:
        values, axes = add_direction(values, axes, direction)
    return Spectrum(count, a.mean + change * (b.count / count), values, axes)


class Whitening(NamedTuple):
    """How to whiten: ``(x - sums / count) @ axes`` for vectors x of whole numbers."""

    count: int  # distinct vectors
    sums: np.ndarray  # per dimension, exact
    axes: np.ndarray  # one column per component, divided by its spread
    explained: list[float]  # each component's share of all variance
    error: float  # largest departure of the whitened vectors' covariance from the identity


def whole_numbers(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """``id`` and ``x``: each component as a whole number of steps.

    Rows drop out whose vector is null or empty, holds a component that is null, not finite or
    over 10**12 in size, or has another length than most vectors (of equally common ones, the
    shortest).
    """
    right = F.forall("x", lambda c: F.coalesce(F.abs(c) <= 1e12, F.lit(False)))
    rows = vectors.select(F.col(id).alias(id), F.col(vector).cast("array<double>").alias("x")).where(right & (F.size("x") > 0))
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("x") == (common["size"] if common else 0)).withColumn("x", F.transform("x", lambda c: F.floor(c * STEPS) + OFFSET))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


_SPECTRUM = "part int, count long, sums binary, mean binary, values binary, axes binary"


def _row(part: int, sums: np.ndarray, found: Spectrum) -> pa.RecordBatch:
    cells = [part, found.count, *(x.tobytes() for x in (sums, found.mean, found.values, found.axes))]
    types = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array([cell], kind) for cell, kind in zip(cells, types)], [name.split()[0] for name in _SPECTRUM.split(", ")])


def _read(row: dict) -> tuple[np.ndarray, Spectrum]:
    mean = np.frombuffer(row["mean"])
    values, axes = np.frombuffer(row["values"]), np.frombuffer(row["axes"]).reshape(len(mean), -1)
    return np.frombuffer(row["sums"], np.int64), Spectrum(row["count"], mean, values, axes)


def _added(rows: Iterator[tuple[np.ndarray, Spectrum]]) -> tuple[np.ndarray, Spectrum]:
    sums, total = next(rows)
    for more, found in rows:
        sums, total = sums + more, add_spectra(total, found)
    return sums, total


def spectrum(fit: DataFrame) -> tuple[np.ndarray, Spectrum] | None:
    """Exact sums and approximate spectrum of the column ``x``; none without rows.

    Tasks' spectra are added in a tree.  Only the last comes here: dimensions squared, in size.
    """

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = (_matrix(batch.column(0)) for batch in batches if batch.num_rows)
        with np.errstate(all="ignore"):
            found = list(accumulate(((x.sum(0), add_vectors(x.astype(float))) for x in tables), lambda a, b: _added(iter((a, b)))))[-1:]
        for sums, total in found:
            yield _row(TaskContext.get().partitionId(), sums, total)

    def of_group(_: tuple, rows: pa.Table) -> pa.Table:
        with np.errstate(all="ignore"):
            found = _added(map(_read, rows.sort_by("part").to_pylist()))
        return pa.Table.from_batches([_row(rows["part"][0].as_py() // TOGETHER, *found)])

    found = written(fit.select("x").mapInArrow(of_task, _SPECTRUM), "spectra")
    last = found.agg(F.max("part")).first()[0]
    while last:
        found = found.groupBy(F.floor(F.col("part") / TOGETHER)).applyInArrow(of_group, _SPECTRUM)
        last //= TOGETHER
    rows = found.collect()
    return _read(rows[0].asDict()) if rows else None


def second_moments(fit: DataFrame, centre: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Mean of ``y y'`` over the vectors ``y = (x - centre) @ axes``."""
    size = axes.shape[1]
    shared = fit.sparkSession.sparkContext.broadcast((centre, axes))

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, axes = shared.value
        total, count = np.zeros((size, size)), 0
        for batch in batches:
            y = (_matrix(batch.column(0)) - centre) @ axes if batch.num_rows else np.zeros((0, size))
            total, count = total + y.T @ y, count + len(y)
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size + 1), pa.int32()), pa.array(np.append(total, count))], ["cell", "value"])

    sums = fit.select("x").mapInArrow(of_task, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    cells = np.array([row["value"] for row in sorted(sums)])
    return cells[:-1].reshape(size, size) / cells[-1]


def learn_whitening(vectors: DataFrame, components: int = 16, id: str = "vec_id", vector: str = "embedding") -> Whitening | None:
    """Fit on all distinct vectors; none without any.

    See ``whole_numbers`` for the rows that take part.  Components come by falling variance, at
    most ``components`` and only directions in which the vectors differ.
    """
    spark = vectors.sparkSession
    # copies meet before the shuffle; then the work is spread over all cores
    distinct = whole_numbers(vectors, id, vector).select("x").distinct().repartition(2 * spark.sparkContext.defaultParallelism)
    fit = written(distinct, "distinct-vectors")
    found = spectrum(fit)
    if found is None:
        return None
    sums, rough = found
    centre = sums / rough.count
    basis, _ = np.linalg.qr(rough.axes)
    values, turned = np.linalg.eigh(second_moments(fit, centre, basis))
    order = np.argsort(-values)[:components]
    order = order[values[order] > 1e-12 * values.max()]
    axes = (basis @ turned)[:, order] / np.sqrt(values[order])
    error = np.abs(second_moments(fit, centre, axes) - np.eye(len(order))).max(initial=0)
    return Whitening(rough.count, sums, axes, (values[order] / values.sum()).tolist(), float(error))


def whiten(vectors: DataFrame, model: Whitening | None, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id``, ``whitened`` (one number per component) and ``deviation`` of every vector.

    ``deviation`` is the exact squared distance from the mean, times the squared count of distinct
    vectors; null where a long cannot hold it.  Rows without a usable vector are left out, as in
    ``whole_numbers``; repeated rows, null and repeated ids stay.  Other columns are ignored.
    """
    rows = whole_numbers(vectors, id, vector)
    schema = f"`{id}` {vectors.schema[id].dataType.simpleString()}, whitened array<double>, deviation long"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, axes, *_ = shared.value
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                y = (x - sums / count) @ axes
                far = count * x - sums
                exact = (far * far).sum(1)
                deviation = pa.array(exact, pa.int64(), mask=(far.astype(float) ** 2).sum(1) > 2.0**63 * (1 - 1e-9))
                ends = np.arange(len(y) + 1, dtype=np.int32) * y.shape[1]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, y.ravel()), deviation], [id, "whitened", "deviation"])

    return rows.mapInArrow(place, schema)
