"""Incremental refresh of the curated star without renumbering.

A flight's identity across refreshes is its raw event key.  Existing facts and
dimension members keep their ids; a flight whose surviving record changed keeps its
flight_id and takes the new values; new members and new flights get ids above the
current maximum, in Silver order.  All matching is null-safe joins on keys; only the
new rows are numbered (a distributed dense numbering), never the whole fact.

The fact is stored in the partitions of the Silver it is made from, so a refresh reads and
replaces those whose flights changed, and dimensions only when they got new members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.operators import stars
from aerolake.operators.ids import checkpoint_all, number_rows, row_count
from aerolake.schemas import BUSINESS_KEY
from aerolake.streaming.partitions import PARTITION_COLS, PartitionedTables

KEY_COLS = [f"_k_{k}" for k in BUSINESS_KEY]

# The published table of flight events by flight_id, and that of the highest id given.
KEYS_TABLE = "flight_keys"
TOP_TABLE = "flight_numbering"

# Natural key columns of each curated dimension.
DIM_KEYS = {
    "dim_date": ["full_date"],
    "dim_airline": ["iata", "icao"],
    "dim_aircraft": ["registration", "iata_type"],
    "dim_airport": ["iata", "icao"],
}
DIM_IDS = {"dim_date": "date_id", "dim_airline": "airline_id", "dim_aircraft": "aircraft_id", "dim_airport": "airport_id"}
DIM_BUILDERS = {
    "dim_date": stars.curated_dim_date,
    "dim_airline": stars.curated_dim_airline,
    "dim_aircraft": stars.curated_dim_aircraft,
    "dim_airport": stars.curated_dim_airport,
}


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str) -> DataFrame:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return left.join(right, cond, how)


def extend_dimension(name: str, old: DataFrame, new_silver: DataFrame) -> DataFrame:
    """Old members unchanged plus members first seen in `new_silver`, numbered above the old maximum."""
    id_col, keys = DIM_IDS[name], DIM_KEYS[name]
    candidates = DIM_BUILDERS[name](new_silver)
    fresh = _null_safe(candidates, old.select(*keys), keys, "left_anti")
    top = old.select(F.coalesce(F.max(id_col), F.lit(0)).alias("_top")).scalar()
    renumbered = stars.number_members(fresh, [F.col(id_col)], "_rank").withColumn(
        id_col, (top + F.col("_rank")).cast("bigint")
    ).drop("_rank")
    return old.unionByName(renumbered.select(*old.columns))


def flight_ids(old_keys: DataFrame, top: int, new_silver: DataFrame) -> DataFrame:
    """`new_silver` with `flight_position` = the kept flight_id, or a new id above `top`."""
    renamed = old_keys.select(F.col("flight_id").alias("_old_id"), *[F.col(k).alias(f"_o{k}") for k in KEY_COLS])
    cond = None
    for k in KEY_COLS:
        term = F.col(k).eqNullSafe(F.col(f"_o{k}"))
        cond = term if cond is None else cond & term
    joined = new_silver.join(renamed, cond, "left").drop(*[f"_o{k}" for k in KEY_COLS])
    kept = joined.where(F.col("_old_id").isNotNull()).withColumn(stars.POSITION, F.col("_old_id")).drop("_old_id")
    fresh = number_rows(joined.where(F.col("_old_id").isNull()).drop("_old_id"), stars.silver_order(new_silver.columns), "_n")
    fresh = fresh.withColumn(stars.POSITION, (F.lit(top) + F.col("_n")).cast("bigint")).drop("_n")
    return kept.unionByName(fresh)


def empty_star(no_flights: DataFrame) -> dict[str, DataFrame]:
    """The curated tables without rows: what columns each of them has."""
    dims = {name: build(no_flights) for name, build in DIM_BUILDERS.items()}
    return {**dims, "fact_flights": stars.curated_fact(no_flights.withColumn(stars.POSITION, F.lit(0).cast("bigint")), dims)}


def is_published(tables: PartitionedTables) -> bool:
    """Whether a star was ever stored in `tables`."""
    dates = tables.current("dim_date")
    return dates is not None and not dates.isEmpty()


def star_changes(tables: PartitionedTables, new_silver: DataFrame, partitions: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """What to replace in the star stored in `tables`, so that it holds `new_silver`.

    `new_silver` has all rows of the `partitions` that changed, with their raw event keys.
    Every id given before is kept.
    """
    spark, top = tables.spark, 0
    if is_published(tables):
        old = checkpoint_all(
            {name: tables.read(name, build(new_silver).schema).drop(*PARTITION_COLS) for name, build in DIM_BUILDERS.items()}
        )
        dims = checkpoint_all({name: extend_dimension(name, old[name], new_silver) for name in old})
        grown = [name for name in dims if row_count(dims[name]) > row_count(old[name])]
        top = tables.read(TOP_TABLE, T.StructType([T.StructField("top", T.LongType())])).first()["top"]
        keys = T.StructType([T.StructField("flight_id", T.LongType()), *[T.StructField(k, T.StringType()) for k in KEY_COLS]])
        placed = flight_ids(tables.read(KEYS_TABLE, keys, partitions), top, new_silver).checkpoint(eager=True)
    else:
        placed = stars.place_silver(new_silver)
        dims = stars.curated_dims(placed)
        grown = list(dims)
    highest = max(top, placed.agg(F.max(stars.POSITION)).first()[0] or 0)
    changes = {name: (dims[name], tables.whole()) for name in grown}
    changes[TOP_TABLE] = (spark.createDataFrame([(highest,)], "top bigint"), tables.whole())
    changes[KEYS_TABLE] = (placed.select(F.col(stars.POSITION).alias("flight_id"), *KEY_COLS, *PARTITION_COLS), partitions)
    changes["fact_flights"] = (stars.curated_fact(placed, dims, PARTITION_COLS), partitions)
    return changes


def fact_values(star: dict[str, DataFrame]) -> DataFrame:
    """Each fact row with the values it stands for, read back through the dimensions."""
    f = star["fact_flights"]
    d = star["dim_date"].select("date_id", F.col("full_date").alias("flight_date"))
    al = star["dim_airline"].select("airline_id", F.col("iata").alias("airline_iata"))
    dep = star["dim_airport"].select(F.col("airport_id").alias("departure_airport_id"), F.col("iata").alias("departure_iata"))
    arr = star["dim_airport"].select(F.col("airport_id").alias("arrival_airport_id"), F.col("iata").alias("arrival_iata"))
    out = f.join(d, "date_id", "left").join(al, "airline_id", "left").join(dep, "departure_airport_id", "left").join(
        arr, "arrival_airport_id", "left"
    )
    return out.select(
        "flight_id",
        "flight_date",
        "airline_iata",
        "flight_number",
        "scheduled_departure",
        "departure_iata",
        "arrival_iata",
        "flight_status",
        "departure_delay_min",
        "arrival_delay_min",
    )


# Reference SQL (DuckDB dialect) of the refreshed fact rows and the ids they keep or get.

def _incremental_sql() -> str:
    from aerolake.streaming.survivors import survivor_sql

    keys = " AND ".join(f"n.{k} IS NOT DISTINCT FROM o.{k}" for k in KEY_COLS)
    return f"""
WITH old_s AS ({survivor_sql(with_files=True, with_polls=False, keep_key=True)}),
old_p AS (SELECT *, row_number() OVER (ORDER BY dep_actual ASC NULLS LAST, src_file, src_pos) AS fid FROM old_s),
new_s AS ({survivor_sql(with_files=True, with_polls=True, keep_key=True)}),
matched AS (SELECT n.*, o.fid FROM new_s n LEFT JOIN old_p o ON {keys}),
ids AS (
    SELECT *, coalesce(fid, (SELECT max(fid) FROM old_p) + row_number() OVER (
        PARTITION BY fid IS NULL
        ORDER BY dep_actual ASC NULLS LAST, src_file ASC NULLS LAST, src_pos ASC NULLS LAST, poll_id ASC NULLS LAST)) AS flight_id
    FROM matched
)
SELECT CAST(flight_id AS BIGINT) AS flight_id, flight_date, airline_iata, flight_number, dep_scheduled AS scheduled_departure,
       dep_iata AS departure_iata, arr_iata AS arrival_iata, flight_status, dep_delay AS departure_delay_min,
       arr_delay AS arrival_delay_min
FROM ids
"""


INCREMENTAL_WAREHOUSE_REFRESH_SQL = _incremental_sql()
