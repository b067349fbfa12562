"""Exact top-k search by inner product: a Voronoi join of queries and data.

Pivots split the queries into cells. For a cell with pivot p whose queries lie
within radius r, every score of a vector x lies between ``p.x - r|x|`` and
``p.x + r|x|``. One pass over the data keeps, per cell, the k best lower bounds;
the last of them is a floor that each query's k-th best score reaches. A vector
is copied to a cell only if its upper bound reaches the floor. Cells and the
data copied to them are cut into blocks of bounded size that are solved on their
own, and the best k of all blocks remain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lantern.sources.scratch import Scratch

# Queries per cell aimed at, and the most pivots there may be.
CELL_QUERIES = 256
MAX_PIVOTS = 256
# Rows on either side of a block.
BLOCK_QUERIES = 1024
BLOCK_VECTORS = 8192


def _matrix(packed) -> np.ndarray:
    """Packed vectors as rows; shorter ones are padded with zeros."""
    rows = [np.frombuffer(x, dtype=np.float64) for x in packed]
    width = max(map(len, rows), default=0)
    if all(len(r) == width for r in rows):
        return np.array(rows).reshape(len(rows), width)
    return np.array([np.pad(r, (0, width - len(r))) for r in rows]).reshape(len(rows), width)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors, exact while they fit into a long."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _bounds(x: np.ndarray, pivots: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the scores of each vector with the queries of each cell."""
    width = max(x.shape[1], pivots.shape[1])
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    pivots = np.pad(pivots, ((0, 0), (0, width - pivots.shape[1])))
    middle, reach = x @ pivots.T, np.linalg.norm(x, axis=1)[:, None] * radii[None, :]
    slack = 1e-9 * (np.abs(middle) + reach) + 1e-6
    return middle - reach - slack, middle + reach + slack


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole-number vectors as bytes, without those that hold nulls, NaN or infinities."""
    for batch in batches:
        ids, out = [], []
        for key, v in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            values = v.values
            if values is None or values.null_count:
                continue
            x = np.floor(256 * values.to_numpy(zero_copy_only=False).astype(np.float64))
            if np.isfinite(x).all():
                ids.append(key)
                out.append(x.tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out, pa.binary())], names=["vec_id", "vector"])


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best other vectors for each row that ``is_query`` selects.

    ``vectors`` has a unique, non-null ``vec_id`` and an array ``embedding``; other columns are ignored,
    but ``is_query`` may only use ``vec_id``. Each component x counts as floor(256 * x). A vector that is
    null or holds nulls, NaN or infinities takes no part; one of another length counts as padded with
    zeros. Equal scores are ranked by the smaller id. Fewer than ``k`` others give as many rows as there
    are; an empty table or no query gives none.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "nearest")
    data = scratch.keep(
        vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).mapInArrow(
            _pack, "vec_id bigint, vector binary"
        ),
        "vectors",
    )
    asked = data.where(is_query)
    total, n_queries = data.count(), asked.count()
    if not n_queries:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    n_pivots = min(MAX_PIVOTS, math.ceil(n_queries / CELL_QUERIES))
    pivots = _matrix([bytes(r[0]) for r in asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).select("vector").collect()])

    def to_cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                x = _matrix(f["vector"])
                width = max(x.shape[1], pivots.shape[1])
                x, p = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (x, pivots))
                apart = np.sqrt(np.maximum((x**2).sum(1)[:, None] + (p**2).sum(1)[None, :] - 2 * x @ p.T, 0))
                yield f.assign(cell=apart.argmin(1).astype(np.int32), distance=apart.min(1))

    queries = scratch.keep(asked.mapInPandas(to_cells, "vec_id bigint, vector binary, cell int, distance double"), "queries")
    cells = {r.cell: r for r in queries.groupBy("cell").agg(F.max("distance").alias("radius"), F.count(F.lit(1)).alias("n")).collect()}
    radii = np.array([cells[c].radius if c in cells else -np.inf for c in range(len(pivots))])
    used = np.isfinite(radii)
    radii = np.where(used, radii * (1 + 1e-9) + 1e-3, 0)

    def floors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.full((0, len(pivots)), -np.inf)
        for f in frames:
            if len(f):
                best = np.sort(np.vstack((best, _bounds(_matrix(f["vector"]), pivots, radii)[0])), axis=0)[-(k + 1) :]
        for c in np.flatnonzero(used):
            yield pd.DataFrame({"cell": np.int32(c), "bound": best[:, c]})

    # A query is no answer to itself, so one more bound than k is needed.
    ranked = Window.partitionBy("cell").orderBy(F.desc("bound"))
    floor = np.full(len(pivots), -np.inf)
    found = data.mapInPandas(floors, "cell int, bound double").withColumn("n", F.row_number().over(ranked)).where(F.col("n") == k + 1)
    for r in found.collect():
        floor[r.cell] = r.bound

    slices = math.ceil(total / BLOCK_VECTORS)
    parts = {c: math.ceil(r.n / BLOCK_QUERIES) for c, r in cells.items()}

    def copies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                upper = _bounds(_matrix(f["vector"]), pivots, radii)[1]
                for c in np.flatnonzero(used):
                    near = f[upper[:, c] >= floor[c]]
                    for part in range(parts[c] if len(near) else 0):
                        yield near.assign(cell=np.int32(c), part=np.int32(part), slice=(near["vec_id"] % slices).astype(np.int32))

    def solve(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(q) and len(x):
            x = x.sort_values("vec_id")
            ids, own = x["vec_id"].to_numpy(), q["vec_id"].to_numpy()
            scores = _scores(_matrix(q["vector"]), _matrix(x["vector"]))
            for i in range(len(own)):
                other = np.flatnonzero(ids != own[i])
                s = scores[i, other]
                if len(s) > k:
                    keep = s >= np.partition(s, -k)[-k]
                    other, s = other[keep], s[keep]
                top = np.argsort(-s, kind="stable")[:k]
                out.append(pd.DataFrame({"query_id": own[i], "vec_id": ids[other[top]], "score": s[top]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    part_of = F.create_map(*[F.lit(int(v)) for kv in parts.items() for v in kv])
    block = ["cell", "part", "slice"]
    left = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), part_of[F.col("cell")]).cast("int")).select(
        "vec_id", "vector", "cell", "part", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice")
    )
    right = data.mapInPandas(copies, "vec_id bigint, vector binary, cell int, part int, slice int")
    best = left.groupBy(*block).cogroup(right.groupBy(*block)).applyInPandas(solve, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector of ``embeddings`` among all others."""
    return nearest_by_product(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
