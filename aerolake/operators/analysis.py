"""The analysis frame: standardised rows behind every report.

It accepts Silver or a re-joined star, finding each input column among a list of
aliases in the schema (first alias present wins), then derives the analysed
airport, airline, cancellation flag, calendar fields and delay.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.calendar import day_name, season, year_month
from aerolake.functions.text import strip_ws, to_utc_date, upper_code
from aerolake.schemas import ANALYSED_AIRPORTS

# Alias lists, first match wins, for each input the frame needs.
AIRPORT_ALIASES = ["dep_iata", "departure_iata", "departure_airport_iata", "dep_airport_iata", "dep_iata_code", "iata"]
AIRLINE_ALIASES = ["airline_name", "name", "airline"]
STATUS_ALIASES = ["flight_status", "status"]
DATE_ALIASES = ["full_date", "flight_date", "scheduled_departure", "dep_scheduled"]
DELAY_ALIASES = ["departure_delay_min", "dep_delay", "departure_delay"]
REGISTRATION_ALIASES = ["aircraft_registration", "registration"]


def column_key(name: str) -> str:
    """The spelling under which a stored column is looked up: `' Dep.IATA'` is `dep_iata`."""
    return re.sub(r"[ .]", "_", name.strip()).lower()


def normalize_columns(df: DataFrame) -> DataFrame:
    """`df` with every column named by its `column_key`."""
    return df.toDF(*map(column_key, df.columns))


def resolve_column(df: DataFrame, candidates: Sequence[str], required: bool = True) -> str | None:
    """The first candidate present in the schema (case-insensitive), else an error or None."""
    present = {c.lower(): c for c in df.columns}
    for cand in candidates:
        if cand.lower() in present:
            return present[cand.lower()]
    if required:
        raise ValueError(f"none of the columns {list(candidates)} is present")
    return None


def analysis_frame(df: DataFrame, airports: Sequence[str] = ANALYSED_AIRPORTS, keep: Sequence[str] = ()) -> DataFrame:
    """Analysed rows: airport, airline, cancellation flag, calendar fields and delay.

    departure_airport is the upper-cased, stripped code, kept when it is one of
    `airports`; airline is the stripped name or 'Unknown'; is_cancelled compares the
    lower-cased, stripped status with 'cancelled'; rows without a valid date are
    dropped; the delay is DOUBLE and stays null when unknown.  Columns named in `keep` are
    carried over.
    """
    airport_col = resolve_column(df, AIRPORT_ALIASES)
    airline_col = resolve_column(df, AIRLINE_ALIASES, required=False)
    status_col = resolve_column(df, STATUS_ALIASES)
    date_col = resolve_column(df, DATE_ALIASES)
    delay_col = resolve_column(df, DELAY_ALIASES, required=False)
    reg_col = resolve_column(df, REGISTRATION_ALIASES, required=False)

    airport = upper_code(F.col(airport_col))
    airline = F.coalesce(strip_ws(F.col(airline_col)), F.lit("Unknown")) if airline_col else F.lit("Unknown")
    status = F.lower(strip_ws(F.coalesce(F.col(status_col), F.lit(""))))
    date_value = F.col(date_col)
    dtype = dict(df.dtypes)[date_col]
    flight_date = date_value if dtype == "date" else (
        F.to_date(date_value) if dtype.startswith("timestamp") else to_utc_date(date_value.cast("string"))
    )
    delay = F.col(delay_col).try_cast("double") if delay_col else F.lit(None).cast("double")
    delay = F.when(~F.isnan(delay), delay) if delay_col else delay

    keys = [c for c in ("src_file", "src_pos", *keep) if c in df.columns]
    registration = [F.col(reg_col).alias("aircraft_registration")] if reg_col else [
        F.lit(None).cast("string").alias("aircraft_registration")
    ]
    base = df.select(
        *keys,
        airport.alias("departure_airport"),
        airline.alias("airline"),
        status.alias("flight_status_clean"),
        flight_date.alias("flight_date_clean"),
        delay.alias("departure_delay_min_clean"),
        *registration,
    ).where(F.col("departure_airport").isin(list(airports)) & F.col("flight_date_clean").isNotNull())
    return base.select(
        *keys,
        "departure_airport",
        "airline",
        "flight_status_clean",
        (F.col("flight_status_clean") == F.lit("cancelled")).alias("is_cancelled"),
        "flight_date_clean",
        year_month(F.col("flight_date_clean")).alias("month"),
        day_name(F.col("flight_date_clean")).alias("day_of_week"),
        season(F.col("flight_date_clean")).alias("season"),
        "departure_delay_min_clean",
        "aircraft_registration",
    )


ANALYSIS_COLUMNS = [
    "src_file",
    "src_pos",
    "departure_airport",
    "airline",
    "flight_status_clean",
    "is_cancelled",
    "flight_date_clean",
    "month",
    "day_of_week",
    "season",
    "departure_delay_min_clean",
]


# Reference SQL (DuckDB dialect) over the stored `flight_files`, for testing the frame.

def frame_sql(input_sql: str | None = None, keys: bool = True) -> str:
    """Reference SQL of the analysis frame over `input_sql` (Silver by default).

    The input needs dep_iata, airline_name, flight_status, flight_date, dep_delay and
    aircraft_registration; with `keys` also src_file and src_pos.
    """
    from aerolake.operators.marts import SEASON_OF_DATE_SQL
    from aerolake.operators.silver import BRONZE_TO_SILVER_SQL, strip_sql

    input_sql = input_sql or BRONZE_TO_SILVER_SQL
    key_cols = "src_file, src_pos, " if keys else ""
    return f"""
WITH silver AS ({input_sql}),
f AS (
    SELECT {key_cols}
           upper({strip_sql('dep_iata')}) AS departure_airport,
           coalesce({strip_sql('airline_name')}, 'Unknown') AS airline,
           lower({strip_sql("coalesce(flight_status, '')")}) AS flight_status_clean,
           flight_date AS flight_date_clean,
           CAST(dep_delay AS DOUBLE) AS departure_delay_min_clean,
           aircraft_registration
    FROM silver
)
SELECT {key_cols}departure_airport, airline, flight_status_clean,
       flight_status_clean = 'cancelled' AS is_cancelled, flight_date_clean,
       strftime(flight_date_clean, '%Y-%m') AS month, dayname(flight_date_clean) AS day_of_week,
       {SEASON_OF_DATE_SQL.format(d="flight_date_clean")} AS season,
       departure_delay_min_clean, aircraft_registration
FROM f
WHERE departure_airport IN ('JFK', 'LGA', 'ISP') AND flight_date_clean IS NOT NULL
"""


# The frame with the row's aircraft registration, used by the analyses' reference SQL.
ANALYSIS_ROWS_SQL = frame_sql()

ANALYSIS_FRAME_SQL = f"""
SELECT src_file, src_pos, departure_airport, airline, flight_status_clean, is_cancelled, flight_date_clean,
       month, day_of_week, season, departure_delay_min_clean
FROM ({ANALYSIS_ROWS_SQL})
"""
