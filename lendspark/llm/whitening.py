"""Whitening of embedding vectors along their leading principal components.

Entries are rounded to whole numbers first, so sums over any number of vectors
are exact and a vector that occurs often counts once.  One aggregation gives the
covariance, which is as small as the dimension squared whatever the number of
vectors; its leading eigenvalues are found one by one on the driver:

1. The pivots of an LDL' factorisation of the shifted covariance have as many
   positive signs as there are eigenvalues above the shift.  Bisection with such
   counts isolates each eigenvalue.
2. Rayleigh quotient iteration converges from there, cubically.
3. Counts just above and below the result prove that it has the right number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.sources import storage

SCALE, OFFSET = 64, 1_000_000
LARGEST = 1 << 40  # rounded entries beyond this size count as this, so that sums fit
_PIVOT = (1 + 17**0.5) / 8  # keeps entries from growing during the factorisation


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, by the signs of its pivots."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        diagonal = np.abs(np.diagonal(a))
        i = int(diagonal.argmax())
        p, q = divmod(int(np.abs(a).argmax()), len(a))
        largest = abs(a[p, q])
        if largest == 0:
            break
        if diagonal[i] >= _PIVOT * largest:
            pivot = [i]
            above += int(a[i, i] > 0)
        else:  # a pair of pivots, one of them positive
            pivot = [p, q]
            above += 1
        rest = np.setdiff1d(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
    return above


def _isolate(matrix: np.ndarray, number: int, low: float, high: float, tiny: float) -> tuple[float, float]:
    """An interval with eigenvalue ``number`` (from the top) and no other, or one narrower than ``tiny``."""
    at_low, at_high = len(matrix), 0
    while high - low > tiny and (at_low > number or at_high < number - 1):
        middle = (low + high) / 2
        above = eigenvalues_above(matrix, middle)
        if above >= number:
            low, at_low = middle, above
        else:
            high, at_high = middle, above
    return low, high


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest positive eigenvalues of a covariance, falling, and their unit vectors as columns.

    Fewer come back when fewer are above rounding error.  Vectors of equal
    eigenvalues are orthogonal to each other.
    """
    size = float(np.abs(matrix).sum(axis=1).max(initial=0))
    tiny = max(size * len(matrix) * 1e-15, 1e-300)
    values: list[float] = []
    vectors = np.zeros((len(matrix), 0))
    start = np.random.RandomState(7)
    for number in range(1, min(count, len(matrix)) + 1):
        if eigenvalues_above(matrix, tiny) < number:
            break
        low, high = _isolate(matrix, number, 0.0, values[-1] + tiny if values else size + tiny, tiny)
        while True:
            value, vector = (low + high) / 2, start.normal(size=len(matrix))
            for _ in range(50):
                vector -= vectors @ (vectors.T @ vector)
                vector /= np.linalg.norm(vector)
                error = matrix @ vector - value * vector
                if np.abs(error).max() <= tiny / 4:
                    break
                try:
                    vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
                except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                    value += tiny / 8
                    continue
                vector -= vectors @ (vectors.T @ vector)
                vector /= np.linalg.norm(vector)
                value = float(vector @ matrix @ vector)
            if low - tiny <= value <= high + tiny or high - low <= tiny:
                break
            # It ran to a neighbour: start closer.
            middle = (low + high) / 2
            low, high = (middle, high) if eigenvalues_above(matrix, middle) >= number else (low, middle)
        if eigenvalues_above(matrix, value + 2 * tiny) >= number or eigenvalues_above(matrix, value - 2 * tiny) < number:
            raise ArithmeticError(f"eigenvalue {number} is not certain")
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``vec_id`` and the rounded entries of vectors whose entries are all finite."""
    for batch in batches:
        vectors = batch.column("embedding")
        entries = vectors.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
        lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        finite = np.isfinite(entries)
        bad = np.bincount(np.repeat(np.arange(len(lengths)), lengths), ~finite, minlength=len(lengths)) > 0
        keep = np.flatnonzero(~bad & (lengths > 0))
        entries = entries[np.repeat(~bad, lengths)]
        rounded = np.clip(np.floor(SCALE * entries), -LARGEST, LARGEST).astype(np.int64) + OFFSET
        offsets = np.concatenate(([0], np.cumsum(lengths[keep]))).astype(np.int32)
        yield pa.record_batch([batch.column("vec_id").take(pa.array(keep)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(rounded))], ["vec_id", "x"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch.column("x").flatten().to_numpy()
    return flat.reshape(batch.num_rows, -1) if batch.num_rows else flat.reshape(0, 1)


class _Centre:
    """Distances from the mean ``sums / n``, without loss for vectors of any offset."""

    def __init__(self, n: int, sums: list[int]) -> None:
        self.n = n
        self.whole = np.array([round(s / n) if s < 1 << 53 else s // n for s in sums], np.int64)
        self.rest = np.array([s - n * int(m) for s, m in zip(sums, self.whole, strict=True)], np.int64)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Per vector the sum of (n*x - sums)**2; null where it does not fit a long."""
        about = self.n**2 * (self(x) ** 2).sum(axis=1)
        with np.errstate(over="ignore"):
            exact = ((self.n * (x - self.whole) - self.rest) ** 2).sum(axis=1)
        return pa.array(exact, mask=about > 9.2e18)


def _covariance(fit: DataFrame, centre: _Centre, weights: np.ndarray) -> np.ndarray:
    """Covariance of ``centre(x) @ weights`` over all rows of ``fit``."""
    width = weights.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                values = centre(_matrix(batch)) @ weights
                total += values.T @ values
        yield pa.record_batch([pa.array(np.arange(width**2)), pa.array(total.reshape(-1))], ["cell", "value"])

    # The result has one row per cell, however many partitions add to it.
    cells = fit.select("x").mapInArrow(products, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(width**2)
    out[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return out.reshape(width, width) / centre.n


WHITENED = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Every vector along the leading principal components, each scaled to variance one.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are not looked at.
    Vectors that are null, empty or hold an entry that is null or not finite are
    left out, as are those of another length than most.  The mean and covariance
    are those of the different vectors, after rounding entries to 1/64.

    Returns one row per row left and component: ``n`` (different vectors),
    ``deviation`` (exact squared distance from the mean, times n squared; null
    if beyond a long), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (how far the covariance of the whitened
    different vectors is from the identity, at most).  Directions without
    variance are no components, so a table of one different vector gives no rows.
    """
    spark = vectors.sparkSession
    rounded = storage.stage(vectors.select("vec_id", "embedding").mapInArrow(_round, "vec_id bigint, x array<bigint>"), "rounded")
    lengths = rounded.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return spark.createDataFrame([], WHITENED)
    rounded = rounded.where(F.size("x") == lengths.length)
    fit = storage.stage(rounded.select("x").distinct(), "different_vectors")
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n")).orderBy("pos").collect()
    centre = _Centre(sums[0].n, [int(r.s) for r in sums])
    covariance = _covariance(fit, centre, np.eye(len(sums)))
    values, directions = leading_components(covariance, components)
    if not len(values):
        return spark.createDataFrame([], WHITENED)
    weights, explained = directions / np.sqrt(values), values / np.trace(covariance)
    identity_error = float(np.abs(_covariance(fit, centre, weights) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch)
            again = pa.array(np.repeat(np.arange(len(x)), k))
            rows = len(x) * k
            yield pa.record_batch([
                batch.column("vec_id").take(again), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(rows, centre.n)),
                centre.deviations(x).take(again), pa.array((centre(x) @ weights).reshape(-1)), pa.array(np.tile(explained, len(x))), pa.array(np.full(rows, identity_error)),
            ], [c.split()[0] for c in WHITENED.split(", ")])

    return rounded.mapInArrow(project, WHITENED)


def whitened_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along the sixteen leading components of the different ones."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"), 16)
