"""Whitened principal components by Chebyshev-filtered subspace iteration.

The covariance matrix is never built. Each pass over the vectors multiplies it
with a narrow block of directions: every task adds up ``c (c . Q)`` over its
centred vectors c, and Spark sums the parts. A polynomial of such passes damps
the directions of small variance. Orthogonalisation (QR) and a small eigenvalue
problem inside the block (Rayleigh-Ritz) then give the components, and the
iteration goes on until their residuals show that they are exact to rounding.
The session only ever holds blocks of one row per dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.sources.scratch import Scratch

# Directions carried beside the wanted ones; more of them widen the damped part of the spectrum.
GUARD = 24
# Passes that estimate the smallest variance, the lower end of the damped interval.
LANCZOS_STEPS = 12
MAX_DEGREE = 12
MAX_CYCLES = 200
# Largest residual of a finished component, as a share of the largest variance.
RESIDUAL = 2e-13
# Components with a smaller share of the largest variance count as having none.
LEAST_VARIANCE = 1e-10

OUTPUT = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


class _Centred:
    """Whole-number vectors less their mean. Exact up to one division while ``n * x`` fits into a long."""

    def __init__(self, n: int, sums: list[int], low: list[int], high: list[int]):
        self.n, self.sums = n, sums
        self.mean = np.array([s / n for s in sums])
        peak = max(max(abs(n * b - s), abs(n * a - s)) for s, a, b in zip(sums, low, high, strict=True))
        largest = n * max(max(map(abs, low)), max(map(abs, high)))
        self.fits = max(peak, largest) < 2**62
        self.squares_fit = self.fits and len(sums) * peak * peak < 2**63

    def rows(self, x: pa.Array) -> np.ndarray:
        return x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), len(self.sums))

    def centred(self, x: np.ndarray) -> np.ndarray:
        if self.fits:
            return (self.n * x - np.array(self.sums, dtype=np.int64)) / self.n
        return x - self.mean

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Squared length of ``n * x - sums`` for each row; None where it exceeds a long."""
        if self.squares_fit:
            return ((self.n * x - np.array(self.sums, dtype=np.int64)) ** 2).sum(1).tolist()
        whole = ((x.astype(object) * self.n - np.array(self.sums, dtype=object)) ** 2).sum(1)
        return [v if v < 2**63 else None for v in whole]


def _add_up(vectors: DataFrame, to_matrix: Callable[[pa.Array], np.ndarray], height: int, width: int) -> np.ndarray:
    """Sum over all batches of the ``height`` x ``width`` matrices that ``to_matrix`` makes of them."""
    names = [f"c{j}" for j in range(width)]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((height, width))
        for batch in batches:
            if batch.num_rows:
                total += to_matrix(batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(height, dtype=np.int32)), *map(pa.array, total.T.copy())], names=["i", *names])

    found = vectors.select("x").mapInArrow(parts, "i int, " + ", ".join(f"{c} double" for c in names))
    out = np.zeros((height, width))
    for row in found.groupBy("i").agg(*[F.sum(c) for c in names]).collect():
        out[row[0]] = row[1:]
    return out


def _least_variance(times: Callable[[np.ndarray], np.ndarray], dims: int, rng: np.random.Generator) -> float:
    """A value just below the smallest eigenvalue of a covariance matrix, from a few Lanczos steps."""
    basis = [v := rng.standard_normal(dims) / np.sqrt(dims)]
    basis[0] = v / np.linalg.norm(v)
    steps = min(LANCZOS_STEPS, dims)
    diagonal, beside = [], []
    for _ in range(steps):
        w = times(basis[-1][:, None])[:, 0]
        diagonal.append(basis[-1] @ w)
        for _ in range(2):
            w = w - np.array(basis).T @ (np.array(basis) @ w)
        beside.append(np.linalg.norm(w))
        if beside[-1] <= 1e-12 * max(diagonal):
            break
        basis.append(w / beside[-1])
    inner = np.diag(diagonal) + np.diag(beside[: len(diagonal) - 1], 1) + np.diag(beside[: len(diagonal) - 1], -1)
    values, turned = np.linalg.eigh(inner)
    return max(0.0, values[0] - beside[-1] * abs(turned[-1, 0]))


def leading_components(times: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix and their unit vectors as columns.

    ``times`` multiplies the matrix with a block of columns. Raises an error if the residuals don't get small.
    """
    rng = np.random.default_rng(0)
    block = min(dims, wanted + GUARD)
    wanted = min(wanted, dims)
    q = np.linalg.qr(rng.standard_normal((dims, block)))[0]
    image = times(q)
    least = _least_variance(times, dims, rng) if block < dims else 0.0
    for _ in range(MAX_CYCLES):
        values, turn = np.linalg.eigh((q.T @ image + image.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        residual = np.linalg.norm(image[:, :wanted] - q[:, :wanted] * values[:wanted], axis=0).max()
        if residual <= RESIDUAL * values[0] or block == dims:
            return values[:wanted], q[:, :wanted]
        # Chebyshev polynomials stay small on the unwanted interval and grow fast above it.
        high = max(values[-1], least + 1e-9 * values[0])
        middle, half = (high + least) / 2, (high - least) / 2
        growth = [t + np.sqrt(max(t * t - 1, 0)) for t in ((values[0] - middle) / half, (values[wanted - 1] - middle) / half)]
        # The first component must not outgrow the last one by more than the digits at hand.
        degree = int(np.clip(np.log(1e7) / np.log(max(growth[0] / max(growth[1], 1.0), 1 + 1e-9)), 1, MAX_DEGREE))
        scale = first = half / (values[0] - middle)
        before, now = q, (image - middle * q) * (scale / half)
        for _ in range(degree - 1):
            following = 1 / (2 / first - scale)
            before, now = now, 2 * (following / half) * (times(now) - middle * now) - scale * following * before
            scale = following
        q = np.linalg.qr(now)[0]
        image = times(q)
    raise RuntimeError(f"components are only exact to {residual / values[0]:.1e} of the largest variance")


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Each vector's coordinates along the ``components`` directions of largest variance, scaled to variance 1.

    ``vectors`` has ``vec_id`` and whole-number vectors ``x``; other columns are ignored. Vectors that are
    null, empty or hold nulls are left out, and so are those whose length is not the most common one. Returns
    a row per vector and component: ``n`` vectors in all, ``deviation`` as the squared length of
    ``n * x - sum of all x`` (null beyond a long), ``whitened``, the component's share ``explained`` of all
    variance, and ``identity_error``, the largest measured deviation of the whitened covariance from the
    identity. Directions without variance have no rows, so equal vectors, a single one or an empty table give
    none. Repeated rows count as often as they occur.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "whitening")
    whole = vectors.select(F.col("vec_id").cast("bigint"), F.col("x").cast("array<bigint>"))
    kept = scratch.keep(whole.where("size(x) > 0 and not exists(x, e -> e is null)"), "vectors")
    usual = kept.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if usual is None:
        return spark.createDataFrame([], OUTPUT)
    dims, n = usual
    kept = kept.where(F.size("x") == dims)
    entry = F.col("col").cast("decimal(19,0)")
    spread = sorted(kept.select(F.posexplode("x")).groupBy("pos").agg(F.sum(entry), F.min("col"), F.max("col")).collect())
    data = _Centred(n, [int(r[1]) for r in spread], [r[2] for r in spread], [r[3] for r in spread])

    def times(block: np.ndarray) -> np.ndarray:
        def part(x: pa.Array) -> np.ndarray:
            c = data.centred(data.rows(x))
            return c.T @ (c @ block)

        return _add_up(kept, part, *block.shape) / n

    total = _add_up(kept, lambda x: (data.centred(data.rows(x)) ** 2).sum(0)[:, None], dims, 1).sum() / n
    if not total > 0:
        return spark.createDataFrame([], OUTPUT)
    values, directions = leading_components(times, dims, components)
    varied = values > LEAST_VARIANCE * values[0]
    values, directions = values[varied], directions[:, varied]
    m = len(values)
    scaled = directions * np.sign(directions[np.abs(directions).argmax(0), range(m)]) / np.sqrt(values)

    def moments(x: pa.Array) -> np.ndarray:
        w = data.centred(data.rows(x)) @ scaled
        return np.column_stack((w.T @ w, w.sum(0)))

    measured = _add_up(kept, moments, m, m + 1) / n
    error = float(np.abs(measured[:, :m] - np.outer(measured[:, m], measured[:, m]) - np.eye(m)).max())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = data.rows(batch.column(1))
            k = len(x)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(k), m))),
                    pa.array(np.tile(np.arange(1, m + 1, dtype=np.int32), k)),
                    pa.array(np.full(k * m, n)),
                    pa.array(data.deviations(x), pa.int64()).take(pa.array(np.repeat(np.arange(k), m))),
                    pa.array((data.centred(x) @ scaled).ravel()),
                    pa.array(np.tile(values / total, k)),
                    pa.array(np.full(k * m, error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return kept.select("vec_id", "x").mapInArrow(rows, OUTPUT)


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """The eight whitened main components of every vector of ``embeddings``, on a grid of 1/1024.

    Vectors that are null or hold nulls, NaN or infinities are left out; entries beyond 2**30 count as 2**30.
    """
    found = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("c"))
    finite = found.where("not exists(c, e -> e is null or isnan(e) or abs(e) = double('infinity'))")
    on_grid = F.transform("c", lambda e: F.floor(1024 * F.greatest(F.least(e, F.lit(2.0**30)), F.lit(-(2.0**30)))) + 100000)
    return whiten(finite.select("vec_id", on_grid.alias("x")))
