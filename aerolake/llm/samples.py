"""Bounded samples of large tables, for fitting models on one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STEPS = 1 << 30


def _row_hash(rows: DataFrame) -> Column:
    """A hash of all columns that have one; maps have none."""
    return F.xxhash64(*[F.col(f"`{name}`") for name, kind in rows.dtypes if "map<" not in kind])


def bounded_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """At most `max_rows` rows, chosen by a hash of their columns.

    The rows are thinned where they lie, so that about `max_rows` in all, and not in each
    partition, reach the driver.  The same table gives the same sample.
    """
    total = rows.count()
    chance = F.pmod(_row_hash(rows), F.lit(_STEPS))
    kept = rows if total <= max_rows else rows.where(chance < int(_STEPS * max_rows / total))
    return kept.orderBy(_row_hash(rows)).limit(max_rows)


def fair_shares(sizes: dict[str, int], most: int) -> dict[str, int]:
    """Rows to take of each group: equally many, but what small groups lack goes to larger ones.

    Each group gets a row at least, also where there are more than `most` groups.
    """
    shares, left = {}, most
    for i, (group, size) in enumerate(sorted(sizes.items(), key=lambda x: (x[1], x[0]))):
        shares[group] = min(size, max(1, left // (len(sizes) - i)))
        left -= shares[group]
    return shares


def bounded_sample_of_each(rows: DataFrame, group_col: str, max_rows: int) -> DataFrame:
    """At most `max_rows` rows with some of every group, chosen by a hash of their columns.

    Groups are thinned where they lie to about twice their share, and a little more so that
    none can vanish; only what is left is ranked.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(group_col).count().collect()}
    if not sizes:
        return rows
    shares = fair_shares(sizes, max_rows)
    limits = [(g, n, min(_STEPS, _STEPS * (2 * n + 20) // sizes[g])) for g, n in shares.items()]
    quota = rows.sparkSession.createDataFrame(limits, "_group string, _share int, _chance long")
    chance = F.pmod(_row_hash(rows), F.lit(_STEPS))
    near = rows.join(F.broadcast(quota), (F.col(group_col) == F.col("_group")) & (chance < F.col("_chance")))
    place = F.row_number().over(Window.partitionBy("_group").orderBy(_row_hash(rows)))
    return near.withColumn("_place", place).where("_place <= _share").select(*rows.columns)
