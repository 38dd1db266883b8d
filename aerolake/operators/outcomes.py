"""What finally became of each flight, merged from all records of it.

Later polls of a flight often lack what earlier ones told, so no single record has it all.
Each column takes its own last known value in source order.  These are ordinary maxima,
so a flight's records collapse before the one shuffle, however many they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.text import null_tokens, strip_ws, to_utc_timestamp_strict
from aerolake.operators.silver import clean_fields, require_fields
from aerolake.schemas import BUSINESS_KEY

LAST_KNOWN = ["airline_iata", "dep_iata", "arr_iata", "flight_status", "dep_actual", "arr_scheduled", "arr_actual"]


def last_known(value: str, order: Column) -> Column:
    """The value of the last row by `order` in which it is not null."""
    return F.max_by(value, F.when(F.col(value).isNotNull(), order))


def minutes_late(planned: str, actual: str) -> Column:
    """Whole minutes from the planned to the actual time, 0 when early, null when either is unknown."""
    late = F.timestamp_diff("MINUTE", F.col(planned), F.col(actual))
    return F.when(late.isNotNull(), F.greatest(late, F.lit(0)))


def flight_outcomes(records: DataFrame, source_order: list[Column]) -> DataFrame:
    """One row per flight from raw records of files (without `poll_id`) and polls.

    A poll delivered more than once counts once; copied files count each.
    """
    keyed = require_fields(records).select(
        *[F.col(k).alias(f"_k_{k}") for k in BUSINESS_KEY], F.struct(*source_order).alias("_order"), "poll_id", *LAST_KNOWN
    )
    clean = clean_fields(keyed).withColumn("flight_status", F.lower("flight_status"))
    merged = clean.groupBy(*[f"_k_{k}" for k in BUSINESS_KEY]).agg(
        (F.count_if(F.col("poll_id").isNull()) + F.size(F.collect_set("poll_id"))).cast("bigint").alias("records"),
        *[last_known(c, F.col("_order")).alias(c) for c in LAST_KNOWN],
    )
    planned = to_utc_timestamp_strict(null_tokens(strip_ws(F.col("_k_dep_scheduled"))))
    return merged.withColumn("_planned", planned).select(
        *[F.col(f"_k_{k}").alias(k) for k in BUSINESS_KEY],
        "records",
        *LAST_KNOWN,
        minutes_late("_planned", "dep_actual").alias("dep_delay_min"),
        minutes_late("arr_scheduled", "arr_actual").alias("arr_delay_min"),
    )


# Reference SQL (DuckDB dialect) over the stored files and polls, for testing the outcomes.

def placed_records_sql() -> str:
    """CTEs of all complete raw records of files and polls, `placed` in source order."""
    from aerolake.operators.silver import RAW_FLIGHT_RECORDS_SQL
    from aerolake.schemas import RAW_FIELDS
    from aerolake.sources.polls import POLL_FEED_RECORDS_SQL

    fields = ", ".join(RAW_FIELDS)
    return f"""records AS (
    SELECT 0 AS rank, src_file, src_pos, CAST(NULL AS BIGINT) AS poll_id, CAST(NULL AS TIMESTAMP) AS polled_at, {fields}
    FROM ({RAW_FLIGHT_RECORDS_SQL})
    UNION ALL
    SELECT 1, NULL, NULL, poll_id, polled_at, {fields} FROM ({POLL_FEED_RECORDS_SQL})
),
placed AS (
    SELECT *, row_number() OVER (ORDER BY rank, src_file, src_pos, polled_at, poll_id) AS place FROM records
    WHERE flight_date IS NOT NULL AND flight_iata IS NOT NULL AND dep_iata IS NOT NULL AND arr_iata IS NOT NULL
)"""


def _outcomes_sql() -> str:
    from aerolake.operators.silver import cleaned_fields_sql

    last = ",\n           ".join(f"last(c.{c} ORDER BY place) FILTER (WHERE c.{c} IS NOT NULL) AS {c}" for c in LAST_KNOWN)
    return f"""
WITH {placed_records_sql()},
clean AS (SELECT place, {cleaned_fields_sql()} FROM placed),
merged AS (
    SELECT p.flight_date, p.flight_iata, p.dep_scheduled, count(*) AS records, any_value(c.dep_scheduled) AS planned,
           {last}
    FROM placed p JOIN clean c USING (place) GROUP BY p.flight_date, p.flight_iata, p.dep_scheduled
)
SELECT flight_date, flight_iata, dep_scheduled, CAST(records AS BIGINT) AS records, airline_iata, dep_iata, arr_iata,
       lower(flight_status) AS flight_status, dep_actual, arr_scheduled, arr_actual,
       CASE WHEN dep_actual - planned IS NOT NULL THEN greatest(0, CAST(floor(epoch(dep_actual - planned) / 60) AS BIGINT)) END AS dep_delay_min,
       CASE WHEN arr_actual - arr_scheduled IS NOT NULL
            THEN greatest(0, CAST(floor(epoch(arr_actual - arr_scheduled) / 60) AS BIGINT)) END AS arr_delay_min
FROM merged
"""


FLIGHT_OUTCOMES_SQL = _outcomes_sql()
