"""Clustering around centroids with Orchard's search.

Every centroid keeps a list of the others, nearest first.  A vector looks for its nearest
centroid along such lists: it starts at one centroid and walks that one's list; whenever
it meets a closer centroid, it jumps to that one's list.  Centroids already compared are
marked and passed over.  The walk ends at a centroid strictly beyond twice the current
distance, since by the triangle inequality neither that one nor any later one can be as
near.  Vectors that stand at the same centroid walk its list together, so a step is one
matrix product.

Each round assigns all vectors and moves every centroid to the mean of its vectors.  Tasks
hand in one total for each centroid, so a cluster with a third of all vectors costs no
more than others.

Components are compared as whole numbers, floor(scale * x), so results are exact and do
not depend on how rows are spread.  Defined results: only vectors of `dims` components take
part, none of them null or non-finite; ties go to the lower centroid; centroids without
vectors stay where they are; with fewer vectors than `clusters`, each is a centroid;
repeated rows count each.  Input columns named like the output columns are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.llm.vectors import blocks, integer_vectors, squared_distances, summed_over_tasks, usable, whole_numbers

DIMS = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256
BLOCK_BYTES = 16 << 20


class NeighbourLists:
    """Centroids, and for each of them all others by distance."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        gaps = squared_distances(centroids, centroids)
        np.fill_diagonal(gaps, -1)
        self.order = np.argsort(gaps, axis=1, kind="stable")[:, 1:]
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, and its squared distance."""
        n, k = len(vectors), len(self.centroids)
        lengths, sizes = (vectors**2).sum(axis=1), (self.centroids**2).sum(axis=1)
        current, distance = np.zeros(n, dtype=np.int64), np.zeros(n)
        seen = np.zeros((n, k), dtype=bool)
        if not n:
            return current, distance.astype(np.int64)
        distance = lengths - 2 * (vectors @ self.centroids[0]) + sizes[0]
        seen[:, 0] = True
        arrived = {0: [np.arange(n)]}
        while arrived:
            # The centroid where most vectors wait goes first, so that others can join it later.
            here = max(arrived, key=lambda c: sum(map(len, arrived[c])))
            rows = np.concatenate(arrived.pop(here))
            points, best = vectors[rows], distance[rows]
            for other, gap in zip(self.order[here], self.gaps[here]):
                going_on = gap <= 4 * best
                if not going_on.all():
                    rows, points, best = rows[going_on], points[going_on], best[going_on]
                if not len(rows):
                    break
                new = ~seen[rows, other]
                if not new.any():
                    continue
                seen[rows, other] = True
                away = lengths[rows] - 2 * (points @ self.centroids[other]) + sizes[other]
                closer = new & ((away < best) | ((away == best) & (other < here)))
                if closer.any():
                    jump = rows[closer]
                    current[jump], distance[jump] = other, away[closer]
                    arrived.setdefault(int(other), []).append(jump)
                    rows, points, best = rows[~closer], points[~closer], best[~closer]
        return current, distance.astype(np.int64)


def cluster(
    vectors: DataFrame,
    order: Column,
    vector_col: str = "embedding",
    dims: int = DIMS,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """`vectors` with `cluster` and `distance` in place of the vector, and the centroids.

    `distance` is squared, and like the centroids in units of 1 / `scale`.  The first
    `clusters` vectors by `order` are the centroids to start from.
    """
    vectors = vectors.drop(*[c for c in ("cluster", "distance") if c != vector_col])
    vector = F.col(vector_col)
    kept = vectors.where(usable(vector) & (F.size(vector) == dims))
    first = kept.select(order.alias("order"), vector.alias("vector")).orderBy(F.asc_nulls_last("order"), "vector").limit(clusters)
    centroids = whole_numbers(np.array([r["vector"] for r in first.collect()]).reshape(-1, dims), scale)
    fields = [f for f in vectors.schema if f.name != vector_col]
    schema = T.StructType(fields + [T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema), centroids.astype(np.int64)
    most = max(1, BLOCK_BYTES // (8 * dims))
    for _ in range(rounds):

        def totals(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> np.ndarray:
            lists, found = NeighbourLists(centroids), np.zeros((len(centroids), dims + 1))
            for block in blocks(batches, most):
                numbers = integer_vectors(block.column(vector_col), dims, scale)[1]
                member = lists.nearest(numbers)[0] == np.arange(len(centroids))[:, None]
                found += np.column_stack([member @ numbers, member.sum(axis=1)])
            return found

        found = summed_over_tasks(vectors.select(vector_col), (len(centroids), dims + 1), totals)
        sums, counts = found[:, :-1], found[:, -1:]
        centroids = np.where(counts > 0, sums // np.maximum(counts, 1), centroids.astype(np.int64)).astype(np.float64)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = NeighbourLists(centroids)
        for block in blocks(batches, most):
            kept, numbers = integer_vectors(block.column(vector_col), dims, scale)
            nearest, distance = lists.nearest(numbers)
            rows = block.filter(pa.array(kept))
            columns = {f.name: rows.column(f.name) for f in fields}
            columns["cluster"] = pa.array(nearest.astype(np.int32))
            columns["distance"] = pa.array(distance)
            yield pa.RecordBatch.from_pydict(columns)

    return vectors.mapInArrow(assigned, schema), centroids.astype(np.int64)
