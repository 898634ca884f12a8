"""Exact top-k search by inner product, with a pivot-distance index.

Inner products become distances by one more dimension: with M the largest norm, a vector x
gets the coordinate sqrt(M^2 - |x|^2) and a query q gets 0, so that the squared distance is
|q|^2 + M^2 - 2 q.x and the nearest vector has the highest score.

Every vector is keyed by its nearest pivot and its distance from it, and the index is sorted
by that key. A run of neighbouring rows is then an annulus around a pivot, and by the triangle
inequality no vector in it is nearer to a query than the query is to the annulus. Annuli are
visited nearest first, and only by queries whose k-th best score so far they could still beat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.shared import saved

# A sample of the vectors; more pivots make thinner clusters and more to compare a vector with.
PIVOTS = 64
ANNULUS_ROWS = 1024
# Queries that one broadcast holds; each block of them is one pass over the index.
QUERIES_A_BLOCK = 8192


def quantised(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) with every component x as floor(256 x). Rows without an id, and vectors
    that are null or hold null, NaN or infinite components, are left out; repeated rows count once."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    return rows.select(F.col("vec_id").cast("long"), whole.alias("vector")).distinct()


def _matrix(vectors: list, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating point is exact as long as sums stay below 2^53."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class Pivots:
    def __init__(self, rows: list, width: int, norm: float) -> None:
        self.ids = np.array([row["vec_id"] for row in rows], np.int64)
        self.vectors = _matrix([row["vector"] for row in rows], width)
        self.width, self.norm = width, norm
        self.lifted = self.lift(self.vectors)

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.norm - (vectors**2).sum(1), 0))

    def distances(self, vectors: np.ndarray, last: np.ndarray) -> np.ndarray:
        squares = (vectors**2).sum(1)[:, None] + (self.vectors**2).sum(1) - 2 * vectors @ self.vectors.T
        return np.sqrt(np.maximum(squares + (last[:, None] - self.lifted) ** 2, 0))


def build_index(vectors: DataFrame, pivots: Pivots) -> DataFrame:
    """vectors with their nearest pivot and distance, sorted by these, in the shared folder."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector").to_pylist(), pivots.width)
            away = pivots.distances(rows, pivots.lift(rows))
            nearest = away.argmin(1) if len(rows) else np.zeros(0, np.int64)
            keys = [pa.array(nearest, pa.int32()), pa.array(away[np.arange(len(rows)), nearest])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *keys], names=["vec_id", "vector", "pivot", "distance"])

    keyed = vectors.mapInArrow(key, "vec_id long, vector array<long>, pivot int, distance double")
    order = ["pivot", "distance", "vec_id"]
    return saved(keyed.repartitionByRange(*order).sortWithinPartitions(*order), "vector-index")


class Best:
    """The k highest scores of each query so far; equal scores go to the smaller id."""

    def __init__(self, queries: int, k: int) -> None:
        self.k, self.queries = k, queries
        self.found = tuple(np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(queries, np.iinfo(np.int64).min)

    def add(self, query: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        query, vec_id, score = (np.r_[a, b] for a, b in zip(self.found, (query, vec_id, score)))
        order = np.lexsort((vec_id, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.k]
        self.found = query[rank < self.k], vec_id[kept], score[kept]
        full = rank == self.k - 1
        self.least[query[full]] = score[order][full]


def _search(index: DataFrame, pivots: Pivots, queries: list, k: int) -> DataFrame:
    """The best k of each partition for every query of a block, written out, so that only one block
    of queries is in memory at a time."""
    block = index.sparkSession.sparkContext.broadcast(
        (np.array([q["vec_id"] for q in queries], np.int64), _matrix([q["vector"] for q in queries], pivots.width))
    )

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, wanted = block.value
        best = Best(len(ids), k)
        to_pivots = pivots.distances(wanted, np.zeros(len(ids)))
        reach = (wanted**2).sum(1) + pivots.norm
        # Any k scores bound the k-th best from below: those of the pivots are a first bound.
        first = np.where(pivots.ids == ids[:, None], np.iinfo(np.int64).min, _products(wanted, pivots.vectors))
        if len(pivots.ids) > k:
            best.least = np.sort(first, 1)[:, -k]
        for batch in batches:
            # A batch can span several files, which are read in any order.
            batch = batch.sort_by([("pivot", "ascending"), ("distance", "ascending")])
            pivot, distance = batch.column("pivot").to_numpy(), batch.column("distance").to_numpy()
            vec_id, rows = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector").to_pylist(), pivots.width)
            starts = np.flatnonzero(np.r_[True, pivot[1:] != pivot[:-1]]) if len(pivot) else []
            annuli = [
                (a, min(a + ANNULUS_ROWS, end)) for start, end in zip(starts, [*starts[1:], len(pivot)])
                for a in range(start, end, ANNULUS_ROWS)
            ]
            gaps = [
                np.maximum(np.maximum(distance[a] - to_pivots[:, pivot[a]], to_pivots[:, pivot[a]] - distance[b - 1]), 0)
                for a, b in annuli
            ]
            for (a, b), gap in sorted(zip(annuli, gaps), key=lambda x: x[1].sum()):
                # The highest score that the annulus can hold, with room for rounding.
                highest = (reach - gap**2) / 2 + 1e-9 * reach + 1
                asking = np.flatnonzero(highest >= best.least)
                scores = _products(wanted[asking], rows[a:b])
                query, row = np.nonzero((scores >= best.least[asking][:, None]) & (vec_id[a:b] != ids[asking][:, None]))
                if len(query):
                    best.add(asking[query], vec_id[a:b][row], scores[query, row])
        query, vec_id, score = best.found
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[query], vec_id, score)], names=["query_id", "vec_id", "score"])

    found = saved(index.mapInArrow(visit, "query_id long, vec_id long, score long"), "neighbours")
    block.destroy()
    return found


def top_scores(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each vector whose id is divisible by `every`, the k
    others with the highest inner product, ties to the smaller vec_id; all, if there are fewer.

    Components are quantised as in `quantised`, which also says which rows take no part.
    Vectors of different lengths are compared over the components that both have.
    """
    vectors = saved(quantised(embeddings), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda n, x: n + x * x)
    width, norm, queries = vectors.agg(
        F.max(F.size("vector")), F.max(square), F.count_if(F.col("vec_id") % every == 0)
    ).first()
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    if not sample:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.col("vec_id").alias("score"))
    pivots = Pivots(sample, width, norm)
    index = build_index(vectors, pivots)
    blocks = max(1, -(-queries // QUERIES_A_BLOCK))
    found = None
    for block in range(blocks):
        asked = index.where(F.col("vec_id") % every == 0).where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        part = _search(index, pivots, asked.select("vec_id", "vector").collect(), k)
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
