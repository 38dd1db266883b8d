"""Compression of vectors to short codes, with a codebook for each part of the vector.

Vectors are cut into equal parts, and each part is replaced by the number of the nearest
entry in its codebook.  Codebooks are learned by Lloyd rounds over all vectors: assign
every part, then move every entry to the mean of its parts.

Each task plants cover trees over its own vectors, one tree for each part position and
block of rows, once for all rounds.  A node covers its members within a radius; members
stand next to each other, so cumulative sums give the total of any node.  In a round, a
node is compared with the entries first: those further than the nearest by more than the
node's diameter can't be nearest to any member.  A node with one entry left goes to it
whole; only ambiguous ones hand their remaining entries down, and only members of
ambiguous leaves are compared themselves.  Where vectors don't gather, leaves are large
and the comparison is one matrix product.

A round sends one total for each entry and task through the shuffle, and only the
codebooks reach the driver.

Components are compared as whole numbers, floor(scale * x), so results are exact and do
not depend on how rows are spread.  Defined results: rows whose vector is null or holds a
null or non-finite component, or has another length than the vector of the smallest id,
are left out; with fewer rows than entries, codebooks are smaller; ties go to the lower
entry; entries without a part stay as they are; repeated rows count each.  Input columns
named like the output columns are replaced.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.llm.vectors import blocks, integer_vectors, squared_distances, summed_over_tasks, usable, whole_numbers
from aerolake.session import work_dir

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
BLOCK_BYTES = 4 << 20
# A node with so few members is a leaf; one whose members need more centres keeps the rest in a leaf.
LEAF_MEMBERS = 48
CENTRES = 24


class CoverTree:
    """A cover tree over one part of a block of vectors.

    Nodes lie in arrays, children next to each other; a node's members are the run from
    `start` to `stop` of `points`, and the first of them is its centre.
    """

    def __init__(self, points: np.ndarray):
        order = np.arange(len(points))
        runs, may_split, self.radius, first, size = [(0, len(points))], [True], [], [], []
        for start, stop in runs:
            node = len(self.radius)
            members = order[start:stop]
            away = np.sqrt(((points[members] - points[members[0]]) ** 2).sum(axis=1))
            self.radius.append(away.max())
            groups = []
            if may_split[node] and len(members) > LEAF_MEMBERS and away.max():
                groups = self._covers(points, members, away.max() / 2)
                order[start:stop] = np.concatenate(groups)
            first.append(len(runs))
            size.append(len(groups))
            ends = start + np.cumsum([len(g) for g in groups], dtype=np.int64)
            runs += [(int(end) - len(g), int(end)) for g, end in zip(groups, ends)]
            may_split += [i < CENTRES for i in range(len(groups))]
        self.start, self.stop = np.array(runs).T
        self.radius, self.first, self.size = np.array(self.radius), np.array(first), np.array(size)
        self.order = order.astype(np.int32)
        self.points = points[order].astype(np.int32)

    @staticmethod
    def _covers(points: np.ndarray, members: np.ndarray, radius: float) -> list[np.ndarray]:
        """Members by centre: centres are further apart than `radius`, all others within it."""
        groups = []
        while len(members) and len(groups) < CENTRES:
            near = ((points[members] - points[members[0]]) ** 2).sum(axis=1) <= radius**2
            groups.append(members[near])
            members = members[~near]
        return groups + [members] if len(members) else groups

    @cached_property
    def totals(self) -> np.ndarray:
        """Cumulative sums of the points: the difference of two rows is the total of a run."""
        return np.concatenate([np.zeros((1, self.points.shape[1]), dtype=np.int64), np.cumsum(self.points, axis=0, dtype=np.int64)])

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Nodes that go to one entry as a whole, their entries, and all other points with theirs."""
        points = self.points.astype(np.float64)
        whole, whole_entry, single, single_entry = [], [], [], []
        nodes, left = np.array([0]), np.ones((1, len(entries)), dtype=bool)
        while len(nodes):
            away = np.where(left, np.sqrt(squared_distances(points[self.start[nodes]], entries)), np.inf)
            # The margin keeps entries that are as near as the nearest, whatever the rounding.
            left = away <= (away.min(axis=1) + 2 * self.radius[nodes])[:, None] * (1 + 1e-9) + 1e-6
            alone, leaf = left.sum(axis=1) == 1, self.size[nodes] == 0
            whole.append(nodes[alone])
            whole_entry.append(left[alone].argmax(axis=1))
            ends = ~alone & leaf
            sizes = (self.stop - self.start)[nodes[ends]]
            rows = np.repeat(self.start[nodes[ends]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            exact = np.where(np.repeat(left[ends], sizes, axis=0), squared_distances(points[rows], entries), np.inf)
            single.append(rows)
            single_entry.append(exact.argmin(axis=1))
            inner = ~alone & ~leaf
            sizes = self.size[nodes[inner]]
            nodes = np.repeat(self.first[nodes[inner]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            left = np.repeat(left[inner], sizes, axis=0)
        return np.concatenate(whole), np.concatenate(whole_entry), np.concatenate(single), np.concatenate(single_entry)

    def entry_totals(self, entries: np.ndarray) -> np.ndarray:
        """By entry: the sum of the points nearest to it, and in the last column their number."""
        nodes, node_entry, rows, row_entry = self.assign(entries)
        found = np.zeros((len(entries), entries.shape[1] + 1), dtype=np.int64)
        start, stop = self.start[nodes], self.stop[nodes]
        np.add.at(found, node_entry, np.column_stack([self.totals[stop] - self.totals[start], stop - start]))
        for i, column in enumerate(self.points[rows].T):
            found[:, i] += np.bincount(row_entry, column, len(entries)).astype(np.int64)
        found[:, -1] += np.bincount(row_entry, minlength=len(entries))
        return found

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance of each point, in the block's own order."""
        nodes, node_entry, rows, row_entry = self.assign(entries)
        entry = np.empty(len(self.points), dtype=np.int64)
        entry[rows] = row_entry
        for start, stop, e in zip(self.start[nodes], self.stop[nodes], node_entry):
            entry[start:stop] = e
        away = ((self.points - entries[entry]) ** 2).sum(axis=1)
        back = np.argsort(self.order)
        return entry[back], away[back].astype(np.int64)


def _plant(vectors: DataFrame, vector_col: str, dims: int, parts: int, scale: int) -> DataFrame:
    """One row for each block of usable vectors: their other columns, and a tree for each part."""
    others = T.StructType([f for f in vectors.schema if f.name != vector_col])
    schema = T.StructType([T.StructField("rows", T.ArrayType(others)), T.StructField("trees", T.BinaryType())])
    most = max(1, BLOCK_BYTES // (8 * dims))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, most):
            kept, numbers = integer_vectors(block.column(vector_col), dims, scale)
            if not len(numbers):
                continue
            trees = [CoverTree(part) for part in np.split(numbers, parts, axis=1)]
            structs = block.select(others.names).filter(pa.array(kept)).to_struct_array()
            rows = pa.ListArray.from_arrays(pa.array([0, len(structs)], pa.int32()), structs)
            yield pa.RecordBatch.from_arrays([rows, pa.array([pickle.dumps(trees)], pa.binary())], ["rows", "trees"])

    return vectors.mapInArrow(run, schema)


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[CoverTree]]]:
    """The rows of each stored block, and its trees."""
    for batch in batches:
        for rows, trees in zip(batch.column("rows"), batch.column("trees")):
            yield pa.RecordBatch.from_struct_array(rows.values), pickle.loads(trees.as_py())


def compress(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """`vectors` with `code` (BINARY, a byte for each part) and `error` in place of the vector,
    and the codebooks by part, entry and component.

    `error` is the squared distance between a vector and what its code stands for, in
    units of 1 / `scale`.  Codebooks start from the vectors of the smallest ids.
    """
    if entries > 256:
        raise ValueError("a code has one byte for each part: at most 256 entries")
    work_dir(vectors.sparkSession)
    vectors = vectors.drop(*[c for c in ("code", "error") if c not in (id_col, vector_col)])
    schema = T.StructType([f for f in vectors.schema if f.name != vector_col] + [T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    first = vectors.where(usable(F.col(vector_col))).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    first = [r["vector"] for r in first.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()]
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), dtype=np.int64)
    dims = len(first[0])
    if not dims or dims % parts:
        raise ValueError(f"vectors of {dims} components can't be cut into {parts} equal parts")
    start = whole_numbers(np.array([v for v in first if len(v) == dims]), scale)
    codebooks = np.stack(np.split(start, parts, axis=1))
    forest = _plant(vectors, vector_col, dims, parts, scale).checkpoint()
    for _ in range(rounds):

        def totals(batches: Iterator[pa.RecordBatch], books: np.ndarray = codebooks) -> np.ndarray:
            found = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)
            for _, trees in _trees(batches):
                found += np.stack([tree.entry_totals(book) for tree, book in zip(trees, books)])
            return found

        found = summed_over_tasks(forest, (*codebooks.shape[:2], codebooks.shape[2] + 1), totals)
        sums, counts = found[..., :-1], found[..., -1:]
        codebooks = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.astype(np.int64)).astype(np.float64)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, trees in _trees(batches):
            entry, error = zip(*[tree.nearest(book) for tree, book in zip(trees, codebooks)])
            codes = np.stack(entry, axis=1).astype(np.uint8)
            columns = {name: rows.column(name) for name in rows.schema.names}
            columns["code"] = pa.array([c.tobytes() for c in codes], pa.binary())
            columns["error"] = pa.array(np.sum(error, axis=0), pa.int64())
            yield pa.RecordBatch.from_pydict(columns)

    return forest.mapInArrow(coded, schema), codebooks.astype(np.int64)


def decompress(code: bytes, codebooks: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[entry] for book, entry in zip(codebooks, code)]) / scale
