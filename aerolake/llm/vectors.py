"""Vectors as integers: exact sums and distances, whatever the order that tasks finish in."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Integers up to here keep squared distances of some thousand components exact in a DOUBLE.
LARGEST = 1 << 20


def usable(vector: Column) -> Column:
    """True for vectors that are not null and hold no null or non-finite component."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def whole_numbers(values: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * value) of each component, as DOUBLEs that hold whole numbers."""
    scaled = np.floor(np.asarray(values, dtype=np.float64) * scale)
    if scaled.size and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"a component times {scale} exceeds {LARGEST}: its distances would not be exact")
    return scaled


def integer_vectors(lists: pa.ListArray, dims: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a usable vector of `dims` components, and these vectors as whole numbers."""
    kept = pc.equal(pc.fill_null(pc.list_value_length(lists), -1), dims).to_numpy(zero_copy_only=False)
    flat = lists.filter(pa.array(kept)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    finite = np.isfinite(flat).all(axis=1)
    kept[kept] = finite
    return kept, whole_numbers(flat[finite], scale)


def blocks(batches: Iterable[pa.RecordBatch], most_rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in blocks of `most_rows`; only the last one may be smaller."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            room = most_rows - sum(b.num_rows for b in waiting)
            waiting.append(batch.slice(0, room))
            batch = batch.slice(room)
            if waiting[-1].num_rows == room:
                yield pa.concat_batches(waiting)
                waiting = []
    if waiting:
        yield pa.concat_batches(waiting)


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of each point to each entry; exact for whole numbers."""
    return (points**2).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(axis=1)


def summed_over_tasks(rows: DataFrame, shape: tuple[int, ...], partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum of an array of `shape` that each task makes from its rows.

    Tasks hand in one such array each, whatever their number of rows; Spark adds them up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = partial(batches).astype(np.int64).ravel()
        cells = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(flat[cells])], ["cell", "value"])

    total = np.zeros(int(np.prod(shape)), dtype=np.int64)
    for cell, value in rows.mapInArrow(run, "cell bigint, value bigint").groupBy("cell").agg(F.sum("value")).collect():
        total[cell] = value
    return total.reshape(shape)
