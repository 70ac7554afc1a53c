"""Whiten embeddings: turn them so that the strongest directions are uncorrelated and equally strong.

The directions are the leading eigenvectors of the covariance, found without forming it. A
few trial directions are multiplied by the covariance in passes over the centred vectors. A
Chebyshev polynomial of such products damps all directions outside the wanted ones. QR makes
the rest orthogonal again and a Rayleigh-Ritz step turns them into eigenvectors. That repeats
until what the covariance adds to each direction is certified to be rounding error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.storage import written

#: Products with the covariance between two Rayleigh-Ritz steps.
_DEGREE = 10
_MOST_ROUNDS = 60
#: Directions weaker than this share of the strongest one are rounding error.
_LEAST_SHARE = 1e-12
_LARGEST = float(2**63 - 2**40)


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass
class PrincipalAxes:
    """The leading eigenvectors of the covariance of some whole-number vectors.

    ``axes`` holds them as columns, by falling ``strengths``, their eigenvalues. ``trace`` is the
    sum of all eigenvalues, and ``residual`` the largest error of any pair, relative to the first eigenvalue.
    """

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    strengths: np.ndarray
    trace: float
    residual: float

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return _centred(vectors, self.rows, self.sums) @ (self.axes / np.sqrt(self.strengths))


def _centred(vectors: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Distances from the mean, exact but for one rounding."""
    return (rows * vectors - sums) / rows


def _summed(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up ``part`` of all blocks of vectors. Tasks send one array each, and a few of them add those up."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_matrix(batch.column("vector"), width))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.frombuffer(value.as_py(), kind) for batch in batches for value in batch.column("total")]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(found, axis=0).tobytes()], pa.binary())], ["total"])

    sample = part(np.zeros((1, width), np.int64))
    kind = sample.dtype
    rows = vectors.select("vector").mapInArrow(parts, "total binary").repartition(8).mapInArrow(add, "total binary").collect()
    return np.sum([np.frombuffer(row.total, kind) for row in rows], axis=0, dtype=kind).reshape(sample.shape)


def principal_axes(vectors: DataFrame, rows: int, width: int, components: int) -> PrincipalAxes:
    """Find the leading eigenvectors of the covariance of ``vectors(vector)``, read once per product.

    ``rows`` counts them, and each holds ``width`` whole numbers. Only directions with any spread count.
    """
    sums = _summed(vectors, width, lambda block: block.sum(axis=0))
    trace = float(_summed(vectors, width, lambda block: np.square(_centred(block, rows, sums)).sum(axis=0)).sum()) / rows

    def product(directions: np.ndarray) -> np.ndarray:
        def part(block: np.ndarray) -> np.ndarray:
            centred = _centred(block, rows, sums)
            return centred.T @ (centred @ directions)

        return _summed(vectors, width, part) / rows

    count = min(components, width)
    random = np.random.default_rng(5)
    # Half as many directions again: the further the damped ones lie from the wanted, the faster it goes.
    block = np.linalg.qr(random.standard_normal((width, min(width, count + count // 2 + 2))))[0]
    probe = random.standard_normal(width)
    probe, before, link = probe / np.linalg.norm(probe), np.zeros(width), 0.0
    seen, diagonal, links = [], [], []
    lower, last = 0.0, np.inf
    for _ in range(_MOST_ROUNDS):
        image = product(block)
        values, turn = np.linalg.eigh(block.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        strong = values[:count] > _LEAST_SHARE * max(values[0], 0.0)
        errors = np.linalg.norm(image - block * values, axis=0)[:count][strong]
        residual = float(errors.max(initial=0.0) / values[0]) if strong.any() else 0.0
        if residual < 1e-15 or last < 1e-12 and residual > last / 4:  # as exact as rounding allows
            return PrincipalAxes(rows, sums, block[:, :count][:, strong], values[:count][strong], trace, residual)
        last = residual
        centre, half = (values[-1] + lower) / 2, max((values[-1] - lower) / 2, _LEAST_SHARE * values[0])
        older, newer = block, (image - centre * block) / half
        for _ in range(_DEGREE - 1):
            # Until the spectrum's lower end is known, one more column looks for it by a Lanczos recurrence.
            joined = product(np.column_stack([newer, probe]) if not lower else newer)
            older, newer = newer, 2 * (joined[:, : newer.shape[1]] - centre * newer) / half - older
            scale = np.linalg.norm(newer, axis=0)
            older, newer = older / scale, newer / scale
            if not lower:
                seen.append(probe)
                diagonal.append(probe @ joined[:, -1])
                following = joined[:, -1] - diagonal[-1] * probe - link * before
                following -= np.array(seen).T @ (np.array(seen) @ following)
                before, link = probe, float(np.linalg.norm(following))
                links.append(link)
                if link > _LEAST_SHARE * values[0]:
                    probe = following / link
        if not lower:
            ritz, vectors_ = np.linalg.eigh(np.diag(diagonal) + np.diag(links[:-1], 1) + np.diag(links[:-1], -1))
            lower = float(np.clip(ritz[0] - links[-1] * abs(vectors_[-1, 0]), 1e-9 * values[0], 0.99 * values[-1]))
        block = np.linalg.qr(newer)[0]
    raise ArithmeticError(f"directions still off by {last:.1e} after {_MOST_ROUNDS} rounds")


def whitened_vectors(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whiten every row of ``vectors(vec_id, vector)``, vectors being arrays of longs.

    Whole numbers make sums exact at any offset; scale real embeddings before, e.g. by 2 ** 20.
    Returns for each row and component ``vec_id, component, n, deviation, whitened, explained,
    identity_error``: the number of vectors, the sum of squares of ``n * vector - sum of all`` (null
    beyond a long), the coordinate, the component's share of all variance, and how far the covariance
    of all coordinates is from the identity. Components count from 1, the strongest.

    Null vectors, vectors with null entries and those of another than the commonest length take no
    part. Directions without spread give no component, so equal vectors alone give no rows. Repeated
    rows count each time.
    """
    entries = F.col("vector")
    whole = vectors.select("vec_id", "vector").where(entries.isNotNull() & ~F.exists(entries, F.isnull) & (F.size(entries) > 0))
    whole = written(whole, "vectors")
    common = whole.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, rows = common["width"], common["count"]
    whole = whole.where(F.size("vector") == width)
    found = principal_axes(whole, rows, width, components)
    count = len(found.strengths)

    def moments(block: np.ndarray) -> np.ndarray:
        white = np.column_stack([found.whiten(block), np.ones(len(block))])
        return white.T @ white

    second = _summed(whole, width, moments) / rows
    covariance = second[:-1, :-1] - np.outer(second[-1, :-1], second[-1, :-1])
    identity_error = float(np.abs(covariance - np.eye(count)).max(initial=0.0))

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            block = _matrix(batch.column("vector"), width)
            apart = rows * block - found.sums
            fits = np.square(apart.astype(float)).sum(axis=1) < _LARGEST
            deviation = pa.array(np.square(apart).sum(axis=1), mask=~fits)
            owner = pa.array(np.repeat(np.arange(len(block)), count))
            each = lambda values: pa.array(np.tile(values, len(block)))
            columns = [
                batch.column("vec_id").take(owner),
                each(np.arange(1, count + 1, dtype=np.int32)),
                each(np.array([rows], np.int64).repeat(count)),
                deviation.take(owner),
                pa.array(found.whiten(block).ravel()),
                each(found.strengths / found.trace),
                each(np.full(count, identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [column.split()[0] for column in schema.split(", ")]
    return whole.mapInArrow(whiten, schema)
