"""The history of each flight's state, with the time span of every state.

A flight's polls, in order of `polled_at` and poll id, form runs of equal state (status,
gate and delay).  One row stands for one run: from when it held, until when, and which
polls showed it.  Since a run remembers its polls, a late poll can split a run, join two
or add to one, and a poll delivered again is recognised: the runs of the flights in a batch
are taken apart, the new polls are added, and the runs are formed anew.  All other
flights of the touched partitions are copied as they are.

The result depends only on which polls arrived, not on their order, batches or restarts.
A flight has some dozens of polls, so a run's list of polls is short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.operators.silver import clean_fields, require_fields
from aerolake.schemas import BUSINESS_KEY
from aerolake.sources.polls import poll_records
from aerolake.streaming.partitions import PARTITION_COLS
from aerolake.streaming.survivors import SurvivorStore, bucket_of, period_of

KEYS = [f"_k_{k}" for k in BUSINESS_KEY]
STATE = ["flight_status", "dep_gate", "dep_delay"]
RUNS = "runs"
RUN_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in KEYS]
    + [
        T.StructField("version", T.IntegerType()),
        T.StructField("flight_status", T.StringType()),
        T.StructField("dep_gate", T.StringType()),
        T.StructField("dep_delay", T.IntegerType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("seen", T.ArrayType(T.StructType([T.StructField("polled_at", T.TimestampType()), T.StructField("poll_id", T.LongType())]))),
        T.StructField("_period", T.StringType()),
        T.StructField("_bucket", T.IntegerType()),
    ]
)


def observed_states(polls: DataFrame, grain: str, buckets: int) -> DataFrame:
    """One row per delivered poll with all required fields: flight, partition, time and cleaned state."""
    records = require_fields(poll_records(polls)).withColumns({"_period": period_of(grain), "_bucket": bucket_of(buckets)})
    keyed = records.select(*[F.col(k).alias(f"_k_{k}") for k in BUSINESS_KEY], *PARTITION_COLS, "polled_at", "poll_id", *STATE)
    return clean_fields(keyed).withColumn("flight_status", F.lower("flight_status"))


def runs_of(states: DataFrame) -> DataFrame:
    """Runs of equal state of each flight; a poll given more than once counts once."""
    flight = Window.partitionBy(*PARTITION_COLS, *KEYS)
    in_time = flight.orderBy("polled_at", "poll_id")
    state = F.struct(*STATE)
    starts = ~F.coalesce(F.lag(state).over(in_time).eqNullSafe(state), F.lit(False)) | (F.row_number().over(in_time) == 1)
    once = states.dropDuplicates([*PARTITION_COLS, *KEYS, "poll_id"])
    numbered = once.withColumn("_starts", starts.cast("int")).withColumn("version", F.sum("_starts").over(in_time).cast("int"))
    runs = numbered.groupBy(*PARTITION_COLS, *KEYS, "version", *STATE).agg(
        F.min("polled_at").alias("valid_from"), F.array_sort(F.collect_list(F.struct("polled_at", "poll_id"))).alias("seen")
    )
    valid_to = F.lead("valid_from").over(flight.orderBy("version"))
    return runs.withColumn("valid_to", valid_to).select(RUN_SCHEMA.names)


def add_polls(store: SurvivorStore, polls: DataFrame) -> None:
    """Merge a batch of delivered polls into the runs kept beside a store, in its layout."""
    tables = store.tables
    new = observed_states(polls, store.grain, store.buckets).checkpoint()
    touched = new.select(*PARTITION_COLS).distinct().checkpoint()
    if touched.isEmpty():
        return
    stored = tables.read(RUNS, RUN_SCHEMA, touched)
    if stored is None:
        tables.replace({RUNS: (runs_of(new), touched)})
        return
    flights = new.select(*[F.col(k).alias(f"_new{k}") for k in KEYS]).distinct()
    same = F.lit(True)
    for k in KEYS:
        same = same & F.col(k).eqNullSafe(F.col(f"_new{k}"))
    apart = stored.join(flights, same, "left_semi").select(*PARTITION_COLS, *KEYS, *STATE, F.inline("seen"))
    others = stored.join(flights, same, "left_anti").select(RUN_SCHEMA.names)
    tables.replace({RUNS: (runs_of(apart.unionByName(new)).unionByName(others), touched)})


def status_history(store: SurvivorStore) -> DataFrame:
    """The stored history: one row for each flight and version of its state."""
    runs = store.tables.read(RUNS, RUN_SCHEMA)
    runs = store.spark.createDataFrame([], RUN_SCHEMA) if runs is None else runs
    return runs.select(
        *[F.col(f"_k_{k}").alias(k) for k in BUSINESS_KEY],
        "version", *STATE, "valid_from", "valid_to", F.size("seen").cast("bigint").alias("polls"),
    )


# Reference SQL (DuckDB dialect) over the stored poll feed, for testing the history.

def _history_sql() -> str:
    from aerolake.operators.silver import cleaned_fields_sql
    from aerolake.sources.polls import POLL_FEED_RECORDS_SQL

    return f"""
WITH polls AS (
    SELECT * FROM ({POLL_FEED_RECORDS_SQL})
    WHERE flight_date IS NOT NULL AND flight_iata IS NOT NULL AND dep_iata IS NOT NULL AND arr_iata IS NOT NULL
),
clean AS (SELECT poll_id, {cleaned_fields_sql()} FROM polls),
states AS (
    SELECT p.flight_date, p.flight_iata, p.dep_scheduled, p.polled_at, p.poll_id,
           lower(c.flight_status) AS flight_status, c.dep_gate, c.dep_delay
    FROM polls p JOIN clean c USING (poll_id)
),
marked AS (
    SELECT *, row_number() OVER w = 1 OR (flight_status, dep_gate, dep_delay) IS DISTINCT FROM
           (lag(flight_status) OVER w, lag(dep_gate) OVER w, lag(dep_delay) OVER w) AS starts
    FROM states WINDOW w AS (PARTITION BY flight_date, flight_iata, dep_scheduled ORDER BY polled_at, poll_id)
),
numbered AS (
    SELECT *, CAST(count(*) FILTER (WHERE starts) OVER (
        PARTITION BY flight_date, flight_iata, dep_scheduled ORDER BY polled_at, poll_id) AS INTEGER) AS version
    FROM marked
),
runs AS (
    SELECT flight_date, flight_iata, dep_scheduled, version, flight_status, dep_gate, dep_delay,
           min(polled_at) AS valid_from, count(*) AS polls
    FROM numbered GROUP BY ALL
)
SELECT flight_date, flight_iata, dep_scheduled, version, flight_status, dep_gate, dep_delay, valid_from,
       lead(valid_from) OVER (PARTITION BY flight_date, flight_iata, dep_scheduled ORDER BY version) AS valid_to,
       CAST(polls AS BIGINT) AS polls
FROM runs
"""


FLIGHT_STATUS_HISTORY_SQL = _history_sql()
