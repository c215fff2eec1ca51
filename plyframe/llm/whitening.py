"""Whitening of embeddings, with covariances recovered from exact variances.

Two dimensions' covariance follows from three variances: that of their sum less those of
each, halved (polarisation). So only squares are ever added up: one total for every
dimension and one for the sum of every two. The entries are put on an integer grid first
and centred before they are squared, which keeps all totals exact however many rows there
are and in whatever order they arrive. The driver holds the totals (one for every two
dimensions) and finds the components.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SCALE, OFFSET = 64, 1_000_000  # the grid: x = floor(SCALE * entry) + OFFSET
FARTHEST = 2.0 ** 60  # grid values beyond it are moved to it
LIMB = 60  # bits of a total that travel in one row


@dataclass
class Whitener:
    n: int
    sums: list[int]  # of the grid values, by dimension
    variances: np.ndarray  # of the components, falling
    components: np.ndarray  # unit vectors, one a column
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """Share of the total variance that each component has."""
        return (self.variances / self.total_variance).tolist() if self.total_variance else [0.0] * len(self.variances)


def complete(vector: Column) -> Column:
    """Whether a vector has an entry, and none that is null, infinite or not a number."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~bad


def usable(df: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector is complete and of the most frequent length (of equals, the longest)."""
    whole = df.where(complete(F.col(vector_col)))
    length = (whole.groupBy(F.size(vector_col).alias("length")).count()
              .orderBy(F.desc("count"), F.desc("length")).first())
    return whole.where(F.size(vector_col) == (length["length"] if length else 0))


def grid(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return np.clip(np.floor(SCALE * entries), -FARTHEST, FARTHEST).astype(np.int64) + OFFSET


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - sums``, exact: as 64-bit integers, or as Python's own if a square of two of them may not fit."""
    near = np.array([s // n for s in sums])
    rest = np.array([s % n for s in sums])
    away = x - near
    if int(np.abs(away).max(initial=0) + 1) * n >= 1 << 30:
        away, rest = away.astype(object), rest.astype(object)
    return n * away - rest


def squares(z: np.ndarray) -> list[int]:
    """Exact sums of squares of every column, then of the sum of every two columns."""
    most = 4 * int(np.abs(z).max(initial=0)) ** 2 + 1
    step = len(z) if z.dtype == object else max(1, ((1 << 63) - 1) // most)
    totals = [0] * (z.shape[1] * (z.shape[1] + 1) // 2)
    for at in range(0, len(z), step):
        rows = z[at:at + step]
        sums = [np.square(rows).sum(0)]
        sums += [np.square(rows[:, i:i + 1] + rows[:, i + 1:]).sum(0) for i in range(z.shape[1] - 1)]
        totals = [t + int(s) for t, s in zip(totals, np.concatenate(sums))]
    return totals


def exact_totals(vectors: DataFrame, tally: Callable[[np.ndarray], list[int]]) -> list[int]:
    """Sum the whole numbers that ``tally`` gives for each batch of grid values, over all rows.

    A task adds up its batches; a total leaves it in pieces of 60 bits, so none overflows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: list[int] = []
        for batch in batches:
            if len(batch):
                part = tally(grid(batch.column(0)))
                totals = [a + b for a, b in zip(totals, part)] if totals else part
        rows = []
        for slot, total in enumerate(totals):
            sign, rest, limb = (-1 if total < 0 else 1), abs(total), 0
            while rest or not limb:
                rows.append((slot, limb, sign * (rest & ((1 << LIMB) - 1))))
                rest, limb = rest >> LIMB, limb + 1
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else
                                         [pa.array([], pa.int64())] * 3, names=["slot", "limb", "part"])

    summed = (vectors.mapInArrow(run, "slot long, limb long, part long").groupBy("slot", "limb")
              .agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("part")).collect())
    totals = [0] * (1 + max((r.slot for r in summed), default=-1))
    for r in summed:
        totals[r.slot] += int(r.part) << (LIMB * r.limb)
    return totals


def fit(df: DataFrame, vector_col: str = "embedding") -> Whitener:
    """Components of all vectors of ``df`` (as left by ``usable``); without rows there are none."""
    vectors = df.select(vector_col)
    n, *sums = exact_totals(vectors, lambda x: [len(x), *(int(s) for s in x.astype(object).sum(0))]) or [0]
    if not n:
        return Whitener(0, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    size = len(sums)
    totals = exact_totals(vectors, lambda x: squares(centred(x, n, sums)))
    own, pairs = totals[:size], iter(totals[size:])
    covariance = np.diag([q / n ** 3 for q in own])
    for i in range(size):
        for j in range(i + 1, size):
            covariance[i, j] = covariance[j, i] = (next(pairs) - own[i] - own[j]) / (2 * n ** 3)
    variances, components = np.linalg.eigh(covariance)
    return Whitener(n, sums, variances[::-1], components[:, ::-1], sum(own) / n ** 3)


def _weights(model: Whitener, count: int) -> np.ndarray:
    """Projections on the first components over their deviation; not a number where nothing varies."""
    variances = model.variances[:count]
    some = variances > 1e-13 * model.total_variance
    return model.components[:, :count] / np.sqrt(np.where(some, variances, np.nan))


def whitened(vector: Column, model: Whitener, count: int = 32) -> Column:
    """``struct(deviation, whitened)`` of each usable vector.

    ``deviation`` is the sum over dimensions of ``(n * x - sum)^2``, null if it doesn't
    fit a long. ``whitened`` has the first ``count`` components of the centred vector, each
    with variance one over the fitted rows; those without variance are null.
    """
    weights = _weights(model, count)

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def run(vectors: pa.Array) -> pa.Array:
        z = centred(grid(vectors), model.n, model.sums) if len(vectors) else np.zeros((0, len(model.sums)))
        far = [int(d) for d in np.square(z.astype(object) if np.abs(z).max(initial=0) >= 1 << 27 else z).sum(1)]
        flat = ((z.astype(np.float64) / max(model.n, 1)) @ weights).ravel()
        ends = np.arange(len(vectors) + 1, dtype=np.int32) * weights.shape[1]
        return pa.StructArray.from_arrays(
            [pa.array([d if d < 1 << 63 else None for d in far], pa.int64()),
             pa.ListArray.from_arrays(ends, pa.array(flat, pa.float64(), from_pandas=True))],
            names=["deviation", "whitened"])

    return run(vector)


def identity_error(df: DataFrame, model: Whitener, count: int = 32, vector_col: str = "embedding") -> float:
    """Largest difference between the whitened rows' covariance, measured over ``df``, and the identity."""
    weights = _weights(model, count)
    weights = weights[:, ~np.isnan(weights).any(0)]
    if not weights.size:
        return 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((weights.shape[1],) * 2)
        for batch in batches:
            if len(batch):
                w = (centred(grid(batch.column(0)), model.n, model.sums).astype(np.float64) / model.n) @ weights
                total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int64()), pa.array(total.ravel())],
                                         names=["slot", "part"])

    found = (df.select(vector_col).mapInArrow(run, "slot long, part double")
             .groupBy("slot").agg(F.sum("part").alias("part")).collect())
    covariance = np.zeros(weights.shape[1] ** 2)
    for r in found:
        covariance[r.slot] = r.part / model.n
    return float(np.abs(covariance.reshape(weights.shape[1], -1) - np.eye(weights.shape[1])).max())
