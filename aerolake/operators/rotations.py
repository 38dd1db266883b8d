"""Each aircraft followed from flight to flight: missing legs, ground times and late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.outcomes import last_known
from aerolake.operators.silver import clean_fields, require_fields

FLIGHT = ["flight_iata", "dep_scheduled"]
MERGED = ["aircraft_registration", "flight_status", "dep_iata", "arr_iata", "dep_actual", "arr_scheduled", "arr_actual"]


def minutes_between(start: str, end: str) -> Column:
    """Whole minutes from one time to another, fractions dropped, negative when it is earlier."""
    return F.timestamp_diff("MINUTE", F.col(start), F.col(end)).cast("bigint")


def aircraft_rotations(records: DataFrame, source_order: list[Column]) -> DataFrame:
    """One row per flight with a known aircraft that was not cancelled, and the aircraft's flight before.

    A flight is its cleaned number and scheduled departure; its other values are each the
    last known one in `source_order`.  What needs an unknown value is null.
    """
    clean = clean_fields(require_fields(records).select(*FLIGHT, *MERGED, F.struct(*source_order).alias("_order")))
    flights = clean.dropna(subset=FLIGHT).groupBy(*FLIGHT).agg(*[last_known(c, F.col("_order")).alias(c) for c in MERGED])
    flown = flights.where(F.col("aircraft_registration").isNotNull() & (F.lower(F.coalesce("flight_status", F.lit(""))) != "cancelled"))
    in_turn = Window.partitionBy("aircraft_registration").orderBy("dep_scheduled", "flight_iata")
    before = F.lag(F.struct("flight_iata", "arr_iata", "arr_scheduled", "arr_actual")).over(in_turn)
    return flown.withColumn("previous", before).select(
        "aircraft_registration",
        "dep_scheduled",
        "flight_iata",
        "dep_iata",
        F.col("previous.flight_iata").alias("previous_flight_iata"),
        F.col("previous.arr_iata").alias("previous_arr_iata"),
        (F.lower("dep_iata") == F.lower("previous.arr_iata")).alias("connects"),
        minutes_between("previous.arr_scheduled", "dep_scheduled").alias("ground_min"),
        minutes_between("previous.arr_scheduled", "previous.arr_actual").alias("previous_late_min"),
        minutes_between("dep_scheduled", "dep_actual").alias("late_min"),
    )


# Reference SQL (DuckDB dialect) over the stored files and polls, for testing the rotations.

def _rotations_sql() -> str:
    from aerolake.operators.outcomes import placed_records_sql
    from aerolake.operators.silver import cleaned_fields_sql

    last = ",\n           ".join(f"last({c} ORDER BY place) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in MERGED)
    minutes = lambda start, end: f"CAST(trunc(epoch({end} - {start}) / 60) AS BIGINT)"
    return f"""
WITH {placed_records_sql()},
clean AS (SELECT place, {cleaned_fields_sql()} FROM placed),
flown AS (
    SELECT flight_iata, dep_scheduled,
           {last}
    FROM clean WHERE flight_iata IS NOT NULL AND dep_scheduled IS NOT NULL GROUP BY flight_iata, dep_scheduled
),
turns AS (
    SELECT *, lag(flight_iata) OVER w AS p_flight, lag(arr_iata) OVER w AS p_iata, lag(arr_scheduled) OVER w AS p_planned, lag(arr_actual) OVER w AS p_actual
    FROM flown WHERE aircraft_registration IS NOT NULL AND lower(coalesce(flight_status, '')) <> 'cancelled'
    WINDOW w AS (PARTITION BY aircraft_registration ORDER BY dep_scheduled, flight_iata)
)
SELECT aircraft_registration, dep_scheduled, flight_iata, dep_iata, p_flight AS previous_flight_iata, p_iata AS previous_arr_iata,
       lower(dep_iata) = lower(p_iata) AS connects, {minutes("p_planned", "dep_scheduled")} AS ground_min,
       {minutes("p_planned", "p_actual")} AS previous_late_min, {minutes("dep_scheduled", "dep_actual")} AS late_min
FROM turns
"""


AIRCRAFT_ROTATIONS_SQL = _rotations_sql()
