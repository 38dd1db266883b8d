"""Shards of bounded size by extendible hashing.

Every row has a 64-bit hash of its key; a shard is a prefix of hash bits.  The directory
starts from byte totals of short prefixes, and only a bucket above the byte limit splits on another
bit, so shards adapt to long rows while all others stay as they are.  A row's shard
depends on its own key and the totals alone: a lost task gives the same answer again.

Only byte totals are gathered while splitting.  The directory has a few entries for each
shard; rows find theirs by an ordinary join, which Spark broadcasts when it is small.

Defined results: a null text has no bytes; a table without rows has no shards; a single
row above the limit, and rows equal in all key columns that do not fit together, make a
shard that exceeds the limit (`shard_bytes` tells), since no hash bit can part them.
Input columns named like the output columns are replaced.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.session import work_dir

SHARD_BYTES = 32 << 20
# Bits looked at together: a pass over the hashes can split a bucket this many times.
BITS_PER_PASS = 5
HASH_BITS = 64


def _prefix(depth: int | Column, code: str = "_code") -> Column:
    """The first `depth` bits of the hash, as text of zeros and ones."""
    return F.substring(F.lpad(F.bin(code), HASH_BITS, "0"), F.lit(1), F.lit(depth) if isinstance(depth, int) else depth)


def build_directory(hashes: DataFrame, limit: int) -> tuple[DataFrame | None, list[int]]:
    """The directory (cell, shard, shard_bytes) over `_code` and `_bytes`, and its cell lengths.

    A cell is a prefix of one of the returned lengths; each row lies in exactly one.
    """
    total = hashes.agg(F.sum("_bytes")).first()[0] or 0
    depth = min(HASH_BITS, max(0, math.ceil(math.log2(max(1, total / limit)))) + BITS_PER_PASS)
    entries, depths, above, base = [], [], None, 0
    while True:
        rows = hashes.withColumn("cell", _prefix(depth))
        if above is not None:
            rows = rows.withColumn("parent", F.substring("cell", 1, base)).join(above, "parent", "left_semi")
        cells = rows.groupBy("cell").agg(
            F.sum("_bytes").alias("bytes"), F.min("_code").alias("low"), F.max("_code").alias("high")
        ).checkpoint()
        # Byte totals of all prefixes between the last pass and this one, shortest first.
        lengths = F.sequence(F.lit(base + 1 if base else 0), F.lit(depth))
        prefixes = cells.select("*", F.explode(lengths).alias("bits")).withColumn("shard", F.substring(F.col("cell"), F.lit(1), F.col("bits")))
        totals = prefixes.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), (F.min("low") == F.max("high")).alias("whole"))
        fitting = prefixes.select("cell", "shard", "bits").join(totals.where((F.col("shard_bytes") <= limit) | F.col("whole")), "shard")
        found = fitting.groupBy("cell").agg(F.min_by(F.struct("shard", "shard_bytes"), "bits").alias("s")).select("cell", "s.*")
        entries.append(found)
        depths.append(depth)
        above = cells.join(found, "cell", "left_anti").select(F.col("cell").alias("parent"))
        if depth == HASH_BITS or above.isEmpty():
            return reduce(DataFrame.unionByName, entries), depths
        base, depth = depth, min(HASH_BITS, depth + BITS_PER_PASS)


def assign_shards(rows: DataFrame, key_cols: list[str], text_col: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """`rows` with `shard` (its hash prefix) and `shard_bytes` (text bytes in that shard)."""
    work_dir(rows.sparkSession)
    own = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "shard_bytes")]
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")
    coded = rows.select(F.struct(*own).alias("row"), F.xxhash64(*key_cols).alias("_code"), size.alias("_bytes"))
    directory, depths = build_directory(coded.select("_code", "_bytes"), limit)
    cells = F.array(*[_prefix(d) for d in depths])
    placed = coded.withColumn("cell", F.explode(cells) if len(depths) > 1 else _prefix(depths[0]))
    return placed.join(directory, "cell").select("row.*", "shard", "shard_bytes")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write each shard as a folder `shard=<prefix>` of one Parquet file."""
    assigned.repartition("shard").write.partitionBy("shard").parquet(path)
