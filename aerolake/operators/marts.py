"""The four gold marts, aggregated from Silver at the analysed airports.

Marts match codes exactly as Silver holds them (after trimming, before any upper
casing) and keep unknown delays as the 0 Silver gave them.  Each mart is one
partial + final hash aggregation; the hot airport (most departures) is absorbed by
the map-side partial aggregate, so no key is ever shuffled row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.calendar import day_name, season, year_month
from aerolake.functions.numbers import percent
from aerolake.schemas import ANALYSED_AIRPORTS


def at_airports(silver: DataFrame, airports: Sequence[str] = ANALYSED_AIRPORTS) -> DataFrame:
    """Silver rows departing from one of `airports` (exact, case-sensitive match)."""
    return silver.where(F.col("dep_iata").isin(list(airports)))


def is_cancelled_status(status: Column) -> Column:
    """Lower-cased status equals 'cancelled'; a null status is not cancelled."""
    return F.coalesce(F.lower(status) == F.lit("cancelled"), F.lit(False))


def mart_base(silver: DataFrame, airports: Sequence[str] = ANALYSED_AIRPORTS, keep: Sequence[str] = ()) -> DataFrame:
    """Silver at `airports`, aggregated to every attribute a mart groups by (and to those in `keep`).

    Each mart takes such a base in place of Silver; bases of parts of Silver add up.
    """
    return at_airports(silver, airports).groupBy(*keep, "dep_iata", "airline_name", "flight_date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("dep_delay").cast("bigint").alias("_delay_sum"),
        F.count("dep_delay").alias("_delay_n"),
        F.count_if(is_cancelled_status(F.col("flight_status"))).alias("_cancelled"),
    )


def _departures(df: DataFrame) -> Column:
    return F.sum("_rows") if "_rows" in df.columns else F.count(F.lit(1))


def _kpis(df: DataFrame, by: str) -> DataFrame:
    if "_rows" in df.columns:
        delay, cancelled = F.try_divide(F.sum("_delay_sum").cast("double"), F.sum("_delay_n").cast("double")), F.sum("_cancelled")
    else:
        delay, cancelled = F.avg("dep_delay"), F.count_if(is_cancelled_status(F.col("flight_status")))
    agg = df.groupBy(by).agg(
        _departures(df).alias("total_departures"), delay.alias("average_departure_delay"), cancelled.alias("cancelled_flights")
    )
    return agg.select(
        by,
        F.col("total_departures").cast("bigint").alias("total_departures"),
        F.col("average_departure_delay").cast("double").alias("average_departure_delay"),
        F.col("cancelled_flights").cast("bigint").alias("cancelled_flights"),
        percent(F.col("cancelled_flights"), F.col("total_departures")).alias("cancellation_rate"),
    )


def kpi_by_airport(silver: DataFrame, airports: Sequence[str] = ANALYSED_AIRPORTS) -> DataFrame:
    """Departures, mean delay, cancellations and cancellation rate per departure airport."""
    return _kpis(at_airports(silver, airports), "dep_iata")


def kpi_by_airline(silver: DataFrame, airports: Sequence[str] = ANALYSED_AIRPORTS) -> DataFrame:
    """The same four measures per airline name; rows without a name are left out."""
    return _kpis(at_airports(silver, airports).where(F.col("airline_name").isNotNull()), "airline_name")


def flights_by_month(silver: DataFrame, airports: Sequence[str] = ANALYSED_AIRPORTS) -> DataFrame:
    """Departures per 'yyyy-MM'; rows with an unknown date form the 'NaT' group."""
    month = F.coalesce(year_month(F.col("flight_date")), F.lit("NaT")).alias("year_month")
    agg = at_airports(silver, airports).groupBy(month).agg(_departures(silver).alias("total_departures"))
    return agg.select("year_month", F.col("total_departures").cast("bigint"))


def flights_by_season_day(silver: DataFrame, airports: Sequence[str] = ANALYSED_AIRPORTS) -> DataFrame:
    """Departures per (season, weekday name) pair that occurs; unknown dates left out."""
    dated = at_airports(silver, airports).where(F.col("flight_date").isNotNull())
    agg = dated.groupBy(
        season(F.col("flight_date")).alias("season"), day_name(F.col("flight_date")).alias("day_of_week")
    ).agg(_departures(silver).alias("total_departures"))
    return agg.select("season", "day_of_week", F.col("total_departures").cast("bigint"))


MARTS = {
    "kpi_by_airport": kpi_by_airport,
    "kpi_by_airline": kpi_by_airline,
    "flights_by_month": flights_by_month,
    "flights_by_season_day": flights_by_season_day,
}


# Reference SQL (DuckDB dialect) over the stored `flight_files`, for testing the marts.

def _silver_cte() -> str:
    from aerolake.operators.silver import BRONZE_TO_SILVER_SQL

    return f"WITH silver AS ({BRONZE_TO_SILVER_SQL})"


_CANCELLED_SQL = "count(*) FILTER (WHERE lower(flight_status) = 'cancelled')"
_MART_MEASURES_SQL = f"""CAST(count(*) AS BIGINT) AS total_departures,
       avg(dep_delay) AS average_departure_delay,
       CAST({_CANCELLED_SQL} AS BIGINT) AS cancelled_flights,
       CAST({_CANCELLED_SQL} AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100.0 AS cancellation_rate"""

KPI_BY_AIRPORT_SQL = f"""
{_silver_cte()}
SELECT dep_iata, {_MART_MEASURES_SQL}
FROM silver WHERE dep_iata IN ('JFK', 'LGA', 'ISP') GROUP BY dep_iata
"""

KPI_BY_AIRLINE_SQL = f"""
{_silver_cte()}
SELECT airline_name, {_MART_MEASURES_SQL}
FROM silver WHERE dep_iata IN ('JFK', 'LGA', 'ISP') AND airline_name IS NOT NULL GROUP BY airline_name
"""

FLIGHTS_BY_MONTH_SQL = f"""
{_silver_cte()}
SELECT coalesce(strftime(flight_date, '%Y-%m'), 'NaT') AS year_month, CAST(count(*) AS BIGINT) AS total_departures
FROM silver WHERE dep_iata IN ('JFK', 'LGA', 'ISP') GROUP BY 1
"""

SEASON_OF_DATE_SQL = """CASE WHEN month({d}) IN (12, 1, 2) THEN 'Winter' WHEN month({d}) IN (3, 4, 5) THEN 'Spring'
            WHEN month({d}) IN (6, 7, 8) THEN 'Summer' WHEN month({d}) IS NOT NULL THEN 'Fall' END"""

FLIGHTS_BY_SEASON_DAY_SQL = f"""
{_silver_cte()}
SELECT {SEASON_OF_DATE_SQL.format(d="flight_date")} AS season, dayname(flight_date) AS day_of_week,
       CAST(count(*) AS BIGINT) AS total_departures
FROM silver WHERE dep_iata IN ('JFK', 'LGA', 'ISP') AND flight_date IS NOT NULL GROUP BY 1, 2
"""
