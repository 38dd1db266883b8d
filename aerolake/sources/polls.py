"""The live poll feed: one row per delivered poll of one flight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.calendar import year_month
from aerolake.functions.text import UNICODE_WHITESPACE, strip_ws
from aerolake.schemas import RAW_FIELD_PATHS


def poll_records(polls: DataFrame) -> DataFrame:
    """poll_id, polled_at and the 27 raw fields of each delivered poll, exactly as delivered.

    Works on a batch or a streaming DataFrame; extra fields (live position, codeshare,
    estimated and runway times) are not read.
    """
    return polls.select(
        "poll_id", "polled_at", *[F.col(path).cast("string").alias(name) for name, path in RAW_FIELD_PATHS]
    )


def late_poll_profile(polls: DataFrame) -> DataFrame:
    """Per month of delivery (UTC): polls, polls 2+ days after the service date, undated polls,
    and the largest lateness in days.  Each poll_id counts once."""
    distinct = polls.select("poll_id", "polled_at", "flight_date").dropDuplicates(["poll_id"])
    service = F.try_to_date(strip_ws(F.col("flight_date")), "yyyy-MM-dd")
    rows = distinct.select(
        year_month(F.col("polled_at")).alias("polled_month"),
        service.alias("_service"),
        F.datediff(F.to_date("polled_at"), service).alias("_late"),
    )
    return rows.groupBy("polled_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("polls"),
        F.count_if(F.col("_late") >= 2).cast("bigint").alias("late_polls"),
        F.count_if(F.col("_service").isNull()).cast("bigint").alias("undated_polls"),
        F.max("_late").cast("int").alias("max_lateness_days"),
    )


# Reference SQL (DuckDB dialect) over the stored poll feed, for testing the jobs above.

POLL_FEED_RECORDS_SQL = """
SELECT DISTINCT ON (poll_id)
       poll_id, timezone('UTC', polled_at) AS polled_at, flight_date, flight_status,
       airline.name AS airline_name, airline.iata AS airline_iata, airline.icao AS airline_icao,
       flight.number AS flight_number, flight.iata AS flight_iata, flight.icao AS flight_icao,
       aircraft.registration AS aircraft_registration, aircraft.iata AS aircraft_iata,
       departure.airport AS dep_airport, departure.iata AS dep_iata, departure.icao AS dep_icao,
       departure.terminal AS dep_terminal, departure.gate AS dep_gate, departure.delay AS dep_delay,
       departure.scheduled AS dep_scheduled, departure.actual AS dep_actual,
       arrival.airport AS arr_airport, arrival.iata AS arr_iata, arrival.icao AS arr_icao,
       arrival.terminal AS arr_terminal, arrival.gate AS arr_gate, arrival.baggage AS arr_baggage,
       arrival.delay AS arr_delay, arrival.scheduled AS arr_scheduled, arrival.actual AS arr_actual
FROM flight_polls
"""

_WHITESPACE_CHARS = " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)

LATE_POLL_PROFILE_SQL = f"""
WITH p AS (SELECT DISTINCT ON (poll_id) poll_id, polled_at, flight_date FROM flight_polls),
     s AS (
        SELECT strftime(timezone('UTC', polled_at), '%Y-%m') AS polled_month,
               CAST(try_strptime(trim(flight_date, {_WHITESPACE_CHARS}), '%Y-%m-%d') AS DATE) AS service_date,
               CAST(timezone('UTC', polled_at) AS DATE) AS polled_date
        FROM p
     )
SELECT polled_month,
       CAST(count(*) AS BIGINT) AS polls,
       CAST(count(*) FILTER (WHERE polled_date - service_date >= 2) AS BIGINT) AS late_polls,
       CAST(count(*) FILTER (WHERE service_date IS NULL) AS BIGINT) AS undated_polls,
       CAST(max(polled_date - service_date) AS INTEGER) AS max_lateness_days
FROM s
GROUP BY polled_month
"""
