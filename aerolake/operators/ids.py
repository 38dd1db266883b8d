"""Dense surrogate ids in a global row order.

`number_rows` gives 1, 2, 3, ... over a whole table without funnelling it through
one task: a range-partitioned sort (balanced by sampling), then each row's place
inside its partition plus the row count of all earlier partitions.  The sorted
table is checkpointed to the session's shared checkpoint folder first, so the
partition layout the offsets were computed from is the one the ids are read from,
even if executors are lost and tasks re-run.  Only one row per partition travels
to the offset table, so the broadcast it needs is bounded by the partition count.

`number_members` is for dimension members — distinct keys, not fact rows — where a
single ordered window over the member table is cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.session import work_dir

T = TypeVar("T")


def number_rows(df: DataFrame, order: Sequence[Column | str], id_col: str) -> DataFrame:
    """Add `id_col` (BIGINT): the 1-based place of each row in `order`.

    `order` must be a total order (end it with a unique key) for the ids to be
    reproducible.
    """
    work_dir(df.sparkSession)
    placed = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = placed.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        id_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("bigint")
    ).drop("_part", "_pos", "_first", "_offset")


def number_members(members: DataFrame, order: Sequence[Column | str], id_col: str) -> DataFrame:
    """Add `id_col` (BIGINT) numbering dimension members 1, 2, ... in `order`.

    Members are distinct natural keys (dates, airlines, airports, aircraft), bounded by
    their domain rather than by the number of flights, so one ordered window is cheap.
    """
    return members.withColumn(id_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def run_concurrently(actions: dict[str, Callable[[], T]], max_workers: int = 4) -> dict[str, T]:
    """Run independent Spark actions (checkpoints, writes) at the same time.

    Spark schedules jobs submitted from several threads side by side, so small
    independent jobs share the cluster instead of queueing behind each other.
    """
    if len(actions) <= 1:
        return {k: f() for k, f in actions.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = {k: pool.submit(f) for k, f in actions.items()}
        return {k: fut.result() for k, fut in futures.items()}


def checkpoint_all(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Checkpoint several independent tables concurrently and remember their row counts."""
    if tables:
        work_dir(next(iter(tables.values())).sparkSession)

    def stored(df: DataFrame) -> Callable[[], DataFrame]:
        def run() -> DataFrame:
            out = df.checkpoint(eager=True)
            out._aerolake_rows = out.count()
            return out

        return run

    return run_concurrently({k: stored(v) for k, v in tables.items()})


def row_count(df: DataFrame) -> int:
    """Row count of a stored or checkpointed table, counted once per DataFrame object."""
    n = getattr(df, "_aerolake_rows", None)
    if n is None:
        n = df.count()
        df._aerolake_rows = n
    return n


def bounded_broadcast(dim: DataFrame, max_rows: int = 2_000_000, sized_by: DataFrame | None = None) -> DataFrame:
    """Broadcast a lookup table only when its measured size allows it.

    The table (or `sized_by`, the stored table it was projected from, which has at
    least as many rows) is counted — callers pass stored tables or checkpointed
    dimensions, so this is cheap.  A table above `max_rows` is returned unhinted so
    the join falls back to a shuffled sort-merge join instead of overloading executors.
    """
    return F.broadcast(dim) if row_count(sized_by if sized_by is not None else dim) <= max_rows else dim
