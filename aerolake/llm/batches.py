"""Bounded memory in Python workers: slices of Arrow batches, and state kept across tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut each batch so that a slice holds at most `max_bytes` of `column`.

    Every row is kept; a single row longer than the bound is a slice of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


_kept: tuple[Any, Any] = (None, None)


def worker_state(source: Any, make: Callable[[], Any]) -> Any:
    """State made from `source`, kept across the tasks of a Python worker.

    Spark gives a worker to one operator after another, so only the latest one's state
    stays in memory.
    """
    global _kept
    if _kept[0] is not source and _kept[0] != source:
        _kept = (None, None)
        _kept = (source, make())
    return _kept[1]
