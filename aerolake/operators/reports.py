"""Chart series and the KPI row, computed from the analysis frame.

Series over a fixed label domain (airports, seasons, weekdays) are one global
aggregate of conditional sums, unpivoted with `inline`: a single pass, no join, and
zero-filled by construction.  Ranked series aggregate first and order only the small
aggregate.

Every series also accepts a *report base* (`report_base`): the frame pre-aggregated
to (airport, airline, month, weekday, season, cancelled) with a row count and delay
sum and count.  The base is tiny whatever the data size, so producing all series
from it costs one pass over the frame instead of one pass per series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.calendar import SEASONS, WEEKDAY_LABELS, WEEKDAYS
from aerolake.functions.numbers import exact_round_half_even, percent
from aerolake.schemas import ANALYSED_AIRPORTS

BASE_KEYS = ["departure_airport", "airline", "month", "day_of_week", "season", "is_cancelled"]


def report_base(af: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The frame pre-aggregated to every attribute a series groups or filters by (and to those in `keep`)."""
    return af.groupBy(*keep, *BASE_KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("_rows"),
        F.sum(F.col("departure_delay_min_clean").cast("bigint")).alias("_delay_sum"),
        F.count("departure_delay_min_clean").cast("bigint").alias("_delay_n"),
    )


def _rows(df: DataFrame) -> Column:
    """Rows each input row stands for: 1 for frame rows, the group size for a base."""
    return F.col("_rows") if "_rows" in df.columns else F.lit(1).cast("bigint")


def _delay_sum(df: DataFrame) -> Column:
    return F.col("_delay_sum") if "_delay_sum" in df.columns else F.col("departure_delay_min_clean")


def _delay_n(df: DataFrame) -> Column:
    if "_delay_n" in df.columns:
        return F.col("_delay_n")
    return F.when(F.col("departure_delay_min_clean").isNotNull(), F.lit(1).cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def _total(df: DataFrame, cond: Column | None = None) -> Column:
    """Rows (weighted) where `cond` holds; 0 when none."""
    w = _rows(df) if cond is None else F.when(cond, _rows(df))
    return F.coalesce(F.sum(w), F.lit(0)).cast("bigint")


def _mean_delay(df: DataFrame, cond: Column | None = None) -> Column:
    """Mean departure delay where `cond` holds, nulls ignored; null without values."""
    total = _delay_sum(df) if cond is None else F.when(cond, _delay_sum(df))
    n = _delay_n(df) if cond is None else F.when(cond, _delay_n(df))
    return F.try_divide(F.sum(total).cast("double"), F.sum(n).cast("double"))


def _fixed_domain(af: DataFrame, label_col: str, labels: Sequence[str], measures: dict[str, callable]) -> DataFrame:
    """One row per label in order: position, label and each measure over the label's rows."""
    aggs = []
    for i, label in enumerate(labels):
        hit = F.col(label_col) == F.lit(label)
        for name, fn in measures.items():
            aggs.append(fn(hit).alias(f"_{i}_{name}"))
    wide = af.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(label).alias("label"),
                *[F.col(f"_{i}_{name}").alias(name) for name in measures],
            )
            for i, label in enumerate(labels)
        ]
    )
    return wide.select(F.inline(rows))


def departures_by_airport(af: DataFrame, airports: Sequence[str] = ANALYSED_AIRPORTS) -> DataFrame:
    """Departures per analysed airport, fixed order, zero-filled."""
    out = _fixed_domain(af, "departure_airport", airports, {"departures": lambda hit: _total(af, hit)})
    return out.select(F.col("position").cast("int"), F.col("label").alias("departure_airport"), "departures")


def cancellation_rate_by_airport(af: DataFrame, airports: Sequence[str] = ANALYSED_AIRPORTS) -> DataFrame:
    """Cancellation rate in percent per analysed airport; null for an airport without rows."""
    out = _fixed_domain(
        af,
        "departure_airport",
        airports,
        {"_n": lambda hit: _total(af, hit), "_c": lambda hit: _total(af, hit & F.col("is_cancelled"))},
    )
    return out.select(
        F.col("position").cast("int"),
        F.col("label").alias("departure_airport"),
        percent(F.col("_c"), F.col("_n")).alias("cancellation_rate_pct"),
    )


def average_delay_by_airport(af: DataFrame, airports: Sequence[str] = ANALYSED_AIRPORTS) -> DataFrame:
    """Mean departure delay per analysed airport, nulls ignored; null without values."""
    out = _fixed_domain(af, "departure_airport", airports, {"avg_departure_delay_min": lambda hit: _mean_delay(af, hit)})
    return out.select(
        F.col("position").cast("int"),
        F.col("label").alias("departure_airport"),
        F.col("avg_departure_delay_min").cast("double"),
    )


def departures_by_season(af: DataFrame) -> DataFrame:
    """Departures per season, Winter first, all years pooled, zero-filled."""
    out = _fixed_domain(af, "season", SEASONS, {"departures": lambda hit: _total(af, hit)})
    return out.select(F.col("position").cast("int"), F.col("label").alias("season"), "departures")


def departures_by_day_of_week(af: DataFrame) -> DataFrame:
    """Departures per weekday, Monday first, with three-letter labels, zero-filled."""
    out = _fixed_domain(af, "day_of_week", WEEKDAYS, {"departures": lambda hit: _total(af, hit)})
    short = F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), F.col("position").cast("int"))
    return out.select(F.col("position").cast("int"), short.alias("day_label"), "departures")


def _ranked(agg: DataFrame, order: Sequence[Column], n: int | None) -> DataFrame:
    """Number an aggregate's rows 1.. in `order`, keeping the first `n` (all when None)."""
    top = agg.orderBy(*order)
    if n is not None:
        top = top.limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_airlines(af: DataFrame, n: int = 10) -> DataFrame:
    """The `n` airlines with most departures, ties by name; position 1 is the busiest."""
    agg = af.groupBy("airline").agg(_total(af).alias("departures"))
    ranked = _ranked(agg, [F.col("departures").desc(), F.col("airline").asc()], n)
    return ranked.select("position", "airline", "departures")


def departures_by_month(af: DataFrame) -> DataFrame:
    """Departures per observed month, in calendar order."""
    agg = af.groupBy("month").agg(_total(af).alias("departures"))
    return _ranked(agg, [F.col("month").asc()], None).select("position", "month", "departures")


def airline_rates(af: DataFrame) -> DataFrame:
    """Per airline: flights, cancellations and cancellation rate in percent."""
    agg = af.groupBy("airline").agg(
        _total(af).alias("flights"),
        _total(af, F.col("is_cancelled")).alias("cancellations"),
    )
    return agg.withColumn("cancellation_rate_pct", percent(F.col("cancellations"), F.col("flights")))


def highest_cancellation_airlines(af: DataFrame, min_flights: int = 2000, n: int = 10) -> DataFrame:
    """The `n` airlines with the highest cancellation rate among those with enough flights."""
    rates = airline_rates(af).where(F.col("flights") >= F.lit(min_flights))
    ranked = _ranked(rates, [F.col("cancellation_rate_pct").desc(), F.col("airline").asc()], n)
    return ranked.select("position", "airline", "flights", "cancellation_rate_pct")


def kpi_summary(af: DataFrame) -> DataFrame:
    """One KPI row: departures, cancellations, rate and mean delay (both rounded half-even)."""
    delay_sum = F.sum(_delay_sum(af).cast("bigint")) if "_delay_sum" in af.columns else F.sum(
        F.col("departure_delay_min_clean").cast("bigint")
    )
    totals = af.agg(
        _total(af).alias("total_departures"),
        _total(af, F.col("is_cancelled")).alias("total_cancellations"),
        delay_sum.alias("_delay_sum"),
        F.sum(_delay_n(af)).alias("_delay_n"),
    )
    return totals.select(
        "total_departures",
        "total_cancellations",
        exact_round_half_even(F.col("total_cancellations"), F.col("total_departures"), multiplier=100).alias(
            "overall_cancellation_rate_pct"
        ),
        exact_round_half_even(F.col("_delay_sum"), F.col("_delay_n")).alias("avg_departure_delay_min"),
    )


def _series(report: str, df: DataFrame, label: str, value: str) -> DataFrame:
    return df.select(
        F.lit(report).alias("report"),
        F.col(label).cast("string").alias("label"),
        F.col("position").cast("int").alias("position"),
        F.col(value).cast("double").alias("value"),
    )


def report_series(af: DataFrame, min_flights: int = 2000) -> dict[str, DataFrame]:
    """Every chart series and the KPI row as (report, label, position, value) tables."""
    kpi = kpi_summary(af)
    kpi_rows = kpi.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("label"),
                        F.lit(i + 1).alias("position"),
                        F.col(name).cast("double").alias("value"),
                    )
                    for i, name in enumerate(
                        ["total_departures", "total_cancellations", "overall_cancellation_rate_pct", "avg_departure_delay_min"]
                    )
                ]
            )
        )
    )
    return {
        "departures_by_airport": _series("departures_by_airport", departures_by_airport(af), "departure_airport", "departures"),
        "cancellation_rate_by_airport": _series(
            "cancellation_rate_by_airport", cancellation_rate_by_airport(af), "departure_airport", "cancellation_rate_pct"
        ),
        "average_delay_by_airport": _series(
            "average_delay_by_airport", average_delay_by_airport(af), "departure_airport", "avg_departure_delay_min"
        ),
        "top_airlines": _series("top_airlines", top_airlines(af), "airline", "departures"),
        "departures_by_month": _series("departures_by_month", departures_by_month(af), "month", "departures"),
        "highest_cancellation_airlines": _series(
            "highest_cancellation_airlines",
            highest_cancellation_airlines(af, min_flights),
            "airline",
            "cancellation_rate_pct",
        ),
        "departures_by_season": _series("departures_by_season", departures_by_season(af), "season", "departures"),
        "departures_by_day_of_week": _series(
            "departures_by_day_of_week", departures_by_day_of_week(af), "day_label", "departures"
        ),
        "kpi_summary": kpi_rows.select(F.lit("kpi_summary").alias("report"), "label", F.col("position").cast("int"), "value"),
    }


def produce_reports(af: DataFrame, min_flights: int = 2000) -> DataFrame:
    """All series stacked into one (report, label, position, value) table.

    The series are computed from the report base, checkpointed once, so the frame is
    read in a single aggregation pass.
    """
    from aerolake.session import work_dir

    work_dir(af.sparkSession)
    base = af if "_rows" in af.columns else report_base(af).checkpoint(eager=True)
    parts = list(report_series(base, min_flights).values())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect) over the stored `flight_files`, for testing the series.

def _af(frame: str) -> str:
    return f"WITH af AS ({frame})"


_AIRPORT_LABELS = "labels(position, label) AS (VALUES (1, 'JFK'), (2, 'LGA'), (3, 'ISP'))"


def _half_even_sql(num: str, den: str, multiplier: int) -> str:
    """round(multiplier * num / den, 2), exact halves to even, on integers (as the Spark job does)."""
    n = f"(CAST({num} AS HUGEINT) * {multiplier * 100})"
    d = f"CAST({den} AS HUGEINT)"
    q = f"(({n} - ((({n}) % {d}) + {d}) % {d}) // {d})"
    r = f"({n} - {q} * {d})"
    return (
        f"CASE WHEN {d} > 0 THEN CAST({q} + CASE WHEN 2 * {r} > {d} THEN 1 "
        f"WHEN 2 * {r} = {d} AND {q} % 2 <> 0 THEN 1 ELSE 0 END AS DOUBLE) / 100.0 END"
    )


def departures_by_airport_sql(frame: str) -> str:
    return f"""
{_af(frame)}, {_AIRPORT_LABELS}
SELECT CAST(l.position AS INTEGER) AS position, l.label AS departure_airport, CAST(count(af.departure_airport) AS BIGINT) AS departures
FROM labels l LEFT JOIN af ON af.departure_airport = l.label GROUP BY l.position, l.label
"""


def cancellation_rate_by_airport_sql(frame: str) -> str:
    return f"""
{_af(frame)}, {_AIRPORT_LABELS}
SELECT CAST(l.position AS INTEGER) AS position, l.label AS departure_airport,
       CASE WHEN count(af.departure_airport) > 0 THEN
           CAST(count(af.departure_airport) FILTER (WHERE af.is_cancelled) AS DOUBLE) / CAST(count(af.departure_airport) AS DOUBLE) * 100.0 END
           AS cancellation_rate_pct
FROM labels l LEFT JOIN af ON af.departure_airport = l.label GROUP BY l.position, l.label
"""


def average_delay_by_airport_sql(frame: str) -> str:
    return f"""
{_af(frame)}, {_AIRPORT_LABELS}
SELECT CAST(l.position AS INTEGER) AS position, l.label AS departure_airport,
       avg(af.departure_delay_min_clean) AS avg_departure_delay_min
FROM labels l LEFT JOIN af ON af.departure_airport = l.label GROUP BY l.position, l.label
"""


def top_airlines_sql(frame: str) -> str:
    return f"""
{_af(frame)},
c AS (SELECT airline, CAST(count(*) AS BIGINT) AS departures FROM af GROUP BY airline),
r AS (SELECT CAST(row_number() OVER (ORDER BY departures DESC, airline ASC) AS INTEGER) AS position, airline, departures FROM c)
SELECT position, airline, departures FROM r WHERE position <= 10
"""


def departures_by_month_sql(frame: str) -> str:
    return f"""
{_af(frame)},
c AS (SELECT month, CAST(count(*) AS BIGINT) AS departures FROM af GROUP BY month)
SELECT CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS position, month, departures FROM c
"""


def highest_cancellation_airlines_sql(frame: str) -> str:
    return f"""
{_af(frame)},
c AS (
    SELECT airline, CAST(count(*) AS BIGINT) AS flights,
           CAST(count(*) FILTER (WHERE is_cancelled) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100.0 AS cancellation_rate_pct
    FROM af GROUP BY airline HAVING count(*) >= 2000
),
r AS (SELECT CAST(row_number() OVER (ORDER BY cancellation_rate_pct DESC, airline ASC) AS INTEGER) AS position, * FROM c)
SELECT position, airline, flights, cancellation_rate_pct FROM r WHERE position <= 10
"""


def departures_by_season_sql(frame: str) -> str:
    return f"""
{_af(frame)}, labels(position, label) AS (VALUES (1, 'Winter'), (2, 'Spring'), (3, 'Summer'), (4, 'Fall'))
SELECT CAST(l.position AS INTEGER) AS position, l.label AS season, CAST(count(af.departure_airport) AS BIGINT) AS departures
FROM labels l LEFT JOIN af ON af.season = l.label GROUP BY l.position, l.label
"""


def departures_by_day_of_week_sql(frame: str) -> str:
    return f"""
{_af(frame)}, labels(position, label, day) AS (VALUES (1, 'Mon', 'Monday'), (2, 'Tue', 'Tuesday'), (3, 'Wed', 'Wednesday'),
    (4, 'Thu', 'Thursday'), (5, 'Fri', 'Friday'), (6, 'Sat', 'Saturday'), (7, 'Sun', 'Sunday'))
SELECT CAST(l.position AS INTEGER) AS position, l.label AS day_label, CAST(count(af.departure_airport) AS BIGINT) AS departures
FROM labels l LEFT JOIN af ON af.day_of_week = l.day GROUP BY l.position, l.label
"""


def kpi_summary_sql(frame: str) -> str:
    return f"""
{_af(frame)},
t AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE is_cancelled) AS c,
           sum(CAST(departure_delay_min_clean AS BIGINT)) AS delay_sum, count(departure_delay_min_clean) AS delay_n
    FROM af
)
SELECT CAST(n AS BIGINT) AS total_departures, CAST(c AS BIGINT) AS total_cancellations,
       {_half_even_sql("c", "n", 100)} AS overall_cancellation_rate_pct,
       {_half_even_sql("delay_sum", "delay_n", 1)} AS avg_departure_delay_min
FROM t
"""


def _as_series(report: str, sql: str, label: str, value: str) -> str:
    return (
        f"SELECT '{report}' AS report, CAST({label} AS VARCHAR) AS label, CAST(position AS INTEGER) AS position, "
        f"CAST({value} AS DOUBLE) AS value FROM ({sql})"
    )


def produce_reports_sql(frame: str) -> str:
    """Reference SQL of the stacked report table over an analysis-frame SQL."""
    parts = [
        _as_series("departures_by_airport", departures_by_airport_sql(frame), "departure_airport", "departures"),
        _as_series("cancellation_rate_by_airport", cancellation_rate_by_airport_sql(frame), "departure_airport", "cancellation_rate_pct"),
        _as_series("average_delay_by_airport", average_delay_by_airport_sql(frame), "departure_airport", "avg_departure_delay_min"),
        _as_series("top_airlines", top_airlines_sql(frame), "airline", "departures"),
        _as_series("departures_by_month", departures_by_month_sql(frame), "month", "departures"),
        _as_series("highest_cancellation_airlines", highest_cancellation_airlines_sql(frame), "airline", "cancellation_rate_pct"),
        _as_series("departures_by_season", departures_by_season_sql(frame), "season", "departures"),
        _as_series("departures_by_day_of_week", departures_by_day_of_week_sql(frame), "day_label", "departures"),
        f"""SELECT 'kpi_summary' AS report, label, CAST(position AS INTEGER) AS position, value FROM (
    SELECT UNNEST(['total_departures', 'total_cancellations', 'overall_cancellation_rate_pct', 'avg_departure_delay_min']) AS label,
           UNNEST([1, 2, 3, 4]) AS position,
           UNNEST([CAST(total_departures AS DOUBLE), CAST(total_cancellations AS DOUBLE),
                   overall_cancellation_rate_pct, avg_departure_delay_min]) AS value
    FROM ({kpi_summary_sql(frame)}))""",
    ]
    return "\nUNION ALL\n".join(parts)


def _silver_frame() -> str:
    from aerolake.operators.analysis import ANALYSIS_ROWS_SQL

    return ANALYSIS_ROWS_SQL


DEPARTURES_BY_AIRPORT_SQL = departures_by_airport_sql(_silver_frame())
CANCELLATION_RATE_BY_AIRPORT_SQL = cancellation_rate_by_airport_sql(_silver_frame())
AVERAGE_DELAY_BY_AIRPORT_SQL = average_delay_by_airport_sql(_silver_frame())
TOP_AIRLINES_SQL = top_airlines_sql(_silver_frame())
DEPARTURES_BY_MONTH_SQL = departures_by_month_sql(_silver_frame())
HIGHEST_CANCELLATION_AIRLINES_SQL = highest_cancellation_airlines_sql(_silver_frame())
DEPARTURES_BY_SEASON_SQL = departures_by_season_sql(_silver_frame())
DEPARTURES_BY_DAY_OF_WEEK_SQL = departures_by_day_of_week_sql(_silver_frame())
KPI_SUMMARY_SQL = kpi_summary_sql(_silver_frame())
PRODUCE_REPORTS_SQL = produce_reports_sql(_silver_frame())
