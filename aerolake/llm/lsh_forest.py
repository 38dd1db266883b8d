"""Approximate nearest neighbours with a hash-prefix forest.

Every vector gets one long bit string per tree (on which side of random hyperplanes it
lies).  A tree is an array sorted by that string, so the vectors that share a prefix with
a query are one contiguous run.  A query descends in all trees to its longest match, then
the trees ascend together, one bit at a time, until their runs hold `share` of the
vectors; the nearest of those by exact Euclidean distance are the answer.

Vectors are dealt into blocks by a hash of their id, each block holding its own sorted
arrays; queries are dealt into blocks too and every query block meets every data block.
A task thus holds one block of each, and a vector that occurs in a third of the rows
spreads over all blocks.  The best `k` of each block are merged per query.

`share` sets the trade between work and recall.  It is a share and not a number because
in data without strong clusters the true neighbours stay a fixed part of the table's
candidates as the table grows.

Defined results: vectors that are null, zero, or hold a null or non-finite component take
no part, nor do rows without an id; repeated (id, vector) rows count once; a query never
finds rows with its own id; vectors of different lengths are never compared; ties go to
the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = "query_id bigint, vec_id bigint, score double"


class PrefixForest:
    """Sorted arrays of bit strings for one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int, bits: int, seed: int = 5):
        self.bits, self.size = bits, len(vectors)
        rng = np.random.default_rng(seed)
        self.planes = rng.normal(size=(trees, vectors.shape[1], bits))
        self.weights = 1 << np.arange(bits - 1, -1, -1, dtype=np.int64)
        codes = self.codes(vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes_sorted = np.take_along_axis(codes, self.order, axis=1)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """The bit strings of vectors as integers, by tree and vector."""
        return np.stack([(vectors @ p > 0) @ self.weights for p in self.planes])

    def candidates(self, queries: np.ndarray, least: float) -> Iterator[np.ndarray]:
        """For each query, which vectors the trees reach when they stop ascending."""
        codes = self.codes(queries)
        dropped = np.arange(self.bits + 1)
        low = codes[:, :, None] >> dropped << dropped
        high = low + (1 << dropped)
        first = np.stack([np.searchsorted(s, x) for s, x in zip(self.codes_sorted, low)])
        last = np.stack([np.searchsorted(s, x) for s, x in zip(self.codes_sorted, high)])
        reached = (last - first).sum(axis=0)
        for q in range(len(queries)):
            hit = np.zeros(self.size, dtype=bool)
            # The runs overlap, so their total only says from which level it can be enough.
            for level in range(int(np.searchsorted(reached[q], least)), self.bits + 1):
                for order, a, b in zip(self.order, first[:, q, level], last[:, q, level]):
                    hit[order[a:b]] = True
                if np.count_nonzero(hit) >= least:
                    break
            yield hit


def _nearest(ids, vectors, query_ids, queries, k: int, share: float, trees: int, bits: int) -> Iterator[tuple]:
    """(query id, id, distance) of the `k` nearest reached vectors of one block."""
    forest = PrefixForest(vectors, trees, bits)
    norms = (vectors**2).sum(axis=1)
    for q, query, hit in zip(query_ids, queries, forest.candidates(queries, min(len(ids), max(share * len(ids), k + 1)))):
        rows = np.flatnonzero(hit & (ids != q))
        rough = norms[rows] - 2 * (vectors[rows] @ query)
        if len(rows) > k:
            # Rounding may swap near ties: keep what is as near as the k-th, and compare exactly.
            rows = rows[rough <= np.partition(rough, k - 1)[k - 1] + 1e-9 * (1 + norms[rows].max())]
        exact = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
        for i in np.lexsort((ids[rows], exact))[:k]:
            yield q, ids[rows[i]], exact[i]


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 10,
    share: float = 0.5,
    trees: int = 16,
    bits: int = 24,
    block_rows: int = 16_384,
) -> DataFrame:
    """The `k` nearest rows of each row where `is_query` holds: query_id, rank, vec_id, score."""
    parts = F.col("vector")
    rows = (
        vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
        .where(~F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
        .where(F.exists(parts, lambda x: x != 0))
    )
    size = rows.agg(F.count("*").alias("rows"), F.count(F.when(F.col("asks"), 1)).alias("queries")).first()
    data_blocks = size["rows"] // block_rows + 1
    query_blocks = size["queries"] // block_rows + 1
    block = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    data = rows.select("id", "vector", F.lit(False).alias("asks"), block(data_blocks, "data").alias("data_block"), every(query_blocks).alias("query_block"))
    queries = rows.where("asks").select("id", "vector", "asks", every(data_blocks).alias("data_block"), block(query_blocks, "query").alias("query_block"))

    def search(table: pa.Table) -> pa.Table:
        found: list[tuple] = []
        asks = table.column("asks").to_numpy()
        ids = table.column("id").to_numpy()
        lists = table.column("vector").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        for dims in np.unique(sizes[asks]):
            same = sizes == dims
            flat = lists.filter(pa.array(same)).flatten().to_numpy().astype(np.float64).reshape(-1, dims)
            both = []
            for part in (~asks[same], asks[same]):
                distinct = np.unique(np.column_stack([ids[same][part].view(np.float64), flat[part]]).view(np.int64), axis=0)
                both += [distinct[:, 0].copy(), distinct[:, 1:].copy().view(np.float64)]
            if len(both[0]) and len(both[2]):
                found += _nearest(*both, k, share, trees, bits)
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})

    best = data.unionByName(queries).groupBy("data_block", "query_block").applyInArrow(search, NEIGHBOURS)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        best.dropDuplicates(["query_id", "vec_id", "score"])
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )

