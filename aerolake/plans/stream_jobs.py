"""Registered streaming jobs: each runs its stream to the end of the available input
(`availableNow`) against a work folder and returns the resulting table.

A job called again with the same work folder goes on from where it stopped: it takes only
input files it has not read, and keeps everything applied earlier."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import delay_summaries, incremental, insights, marts, outcomes, reports, rotations, stars
from aerolake.operators.analysis import analysis_frame, frame_sql
from aerolake.operators.silver import silver_from_records
from aerolake.schemas import RAW_FIELDS, SILVER_COLUMNS, SILVER_SCHEMA
from aerolake.session import scratch_path
from aerolake.sources.flight_files import raw_flight_records
from aerolake.sources.polls import poll_records
from aerolake.sources.tables import read_table
from aerolake.streaming import poll_jobs as pj
from aerolake.streaming import status_history
from aerolake.streaming.partitions import PARTITION_COLS, PartitionedTables
from aerolake.streaming.sources import stream_table
from aerolake.streaming.survivors import (
    FILE_RANK,
    POLL_RANK,
    REFRESH_FROM_POLL_STREAM_SQL,
    SurvivorStore,
    as_store_rows,
    choose_layout,
    source_order,
)

# The stored table of all report series.
REPORTS_TABLE = "reports"
# The stored table of delay summaries per airport and day.
DELAYS_TABLE = "delay_summaries"


def new_store(spark: SparkSession, tables_dir: str, path: str, buckets: int | None = None) -> SurvivorStore:
    """A survivor store laid out for the size of the inputs.

    The expected row count comes from Parquet metadata (row counts of the landed
    objects, about two flight events each, and of the poll feed), so sizing reads no data.
    """
    expected = 2 * read_table(spark, tables_dir, "flight_files").count() + read_table(spark, tables_dir, "flight_polls").count()
    grain, chosen = choose_layout(expected)
    return SurvivorStore(spark, path, buckets or chosen, grain)


def poll_feed_records(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The raw poll table: one row per distinct poll, appended by the poll stream."""
    work = work or scratch_path(spark, "poll-feed")
    pj.poll_feed_to_table(stream_table(spark, tables_dir, "flight_polls"), f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table").select("poll_id", "polled_at", *RAW_FIELDS)


def poll_stream_latest_state(spark: SparkSession, tables_dir: str, work: str | None = None, buckets: int | None = None) -> DataFrame:
    """Current cleaned state of every polled flight, from the poll feed alone."""
    work = work or scratch_path(spark, "poll-state")
    store = new_store(spark, tables_dir, f"{work}/state", buckets)
    store.initialize()
    pj.upsert_polls(stream_table(spark, tables_dir, "flight_polls"), store, f"{work}/checkpoint")
    return store.silver().select("poll_id", *SILVER_COLUMNS[2:])


def refresh_from_poll_stream(spark: SparkSession, tables_dir: str, work: str | None = None, buckets: int | None = None) -> DataFrame:
    """Silver built from the landed files, kept current by upserting the poll stream."""
    work = work or scratch_path(spark, "silver-refresh")
    store = new_store(spark, tables_dir, f"{work}/state", buckets)
    store.initialize()
    pj.upsert_objects(stream_table(spark, tables_dir, "flight_files"), store, f"{work}/files-checkpoint")
    pj.upsert_polls(stream_table(spark, tables_dir, "flight_polls"), store, f"{work}/checkpoint")
    return store.silver().drop("_period", "_bucket")


def live_kpi_by_airport(spark: SparkSession, tables_dir: str, work: str | None = None, buckets: int | None = None) -> DataFrame:
    """The airport mart kept current while polls stream in on top of the file-built Silver."""
    work = work or scratch_path(spark, "live-kpi")
    store = new_store(spark, tables_dir, f"{work}/state", buckets)
    store.initialize()
    mart = pj.BucketedMart(spark, f"{work}/mart", ["dep_iata"], pj.airport_mart_partials)
    refresh = lambda touched: mart.refresh(store, touched)
    pj.upsert_objects(stream_table(spark, tables_dir, "flight_files"), store, f"{work}/files-checkpoint", refresh)
    pj.upsert_polls(stream_table(spark, tables_dir, "flight_polls"), store, f"{work}/checkpoint", refresh)
    return pj.airport_mart_from_partials(mart.read(store))


def live_airport_board(spark: SparkSession, tables_dir: str, work: str | None = None, buckets: int | None = None) -> DataFrame:
    """Per analysed airport and service day, counts from the poll feed's current state."""
    work = work or scratch_path(spark, "live-board")
    store = new_store(spark, tables_dir, f"{work}/state", buckets)
    store.initialize()
    board = pj.BucketedMart(spark, f"{work}/board", ["departure_airport", "flight_date"], pj.board_partials)
    pj.upsert_polls(
        stream_table(spark, tables_dir, "flight_polls"), store, f"{work}/checkpoint", on_batch=lambda t: board.refresh(store, t)
    )
    return pj.board_from_partials(board.read(store))


def file_stream_ingest(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Raw records of every accepted object, picked up from the stream of landed objects."""
    work = work or scratch_path(spark, "file-stream")
    pj.file_stream_to_records(
        stream_table(spark, tables_dir, "flight_files"), f"{work}/records", f"{work}/quarantine", f"{work}/checkpoint"
    )
    return spark.read.parquet(f"{work}/records").drop("batch")


def late_poll_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late the feed delivers polls relative to the service date, per month of delivery."""
    from aerolake.sources.polls import late_poll_profile as profile

    return profile(read_table(spark, tables_dir, "flight_polls"))


def refresh_star(store: SurvivorStore, warehouse: PartitionedTables) -> None:
    """Bring the stored star up to date with the partitions of Silver that changed."""
    changed = warehouse.behind("fact_flights", store.versions()).checkpoint()
    if incremental.is_published(warehouse) and changed.isEmpty():
        return
    silver = store.silver(changed, with_key=True).checkpoint()
    warehouse.replace(incremental.star_changes(warehouse, silver, changed))


def incremental_warehouse_refresh(
    spark: SparkSession, tables_dir: str, work: str | None = None, database: str = "warehouse", buckets: int | None = None
) -> DataFrame:
    """Keep the published curated star current: existing ids stay, new ones are appended.

    The first run publishes the star of the landed files, then applies the polls; later
    runs with the same work folder start from the star published last.
    """
    work = work or scratch_path(spark, "warehouse-refresh")
    store = new_store(spark, tables_dir, f"{work}/state", buckets)
    store.initialize()
    warehouse = PartitionedTables(spark, f"{work}/warehouse")
    pj.upsert_objects(stream_table(spark, tables_dir, "flight_files"), store, f"{work}/files-checkpoint")
    if not incremental.is_published(warehouse):
        refresh_star(store, warehouse)
    pj.upsert_polls(stream_table(spark, tables_dir, "flight_polls"), store, f"{work}/checkpoint")
    refresh_star(store, warehouse)
    show_star(warehouse, database)
    return incremental.fact_values({name: spark.table(f"{database}.{name}") for name in stars.CURATED_TABLES})


def show_star(warehouse: PartitionedTables, database: str) -> None:
    """Make the stored star readable under its table names in a database."""
    warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    no_flights = warehouse.spark.createDataFrame([], SILVER_SCHEMA)
    warehouse.show_in(database, incremental.empty_star(no_flights))


def flight_status_history(spark: SparkSession, tables_dir: str, work: str | None = None, buckets: int | None = None) -> DataFrame:
    """Every state of each polled flight and its time span, kept while polls stream in."""
    work = work or scratch_path(spark, "status-history")
    store = new_store(spark, tables_dir, f"{work}/state", buckets)
    store.initialize()
    polls = stream_table(spark, tables_dir, "flight_polls")
    pj.for_each_batch(polls, lambda batch: status_history.add_polls(store, batch), f"{work}/checkpoint")
    return status_history.status_history(store)


def all_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record of the landed files and the poll feed, with what places it in source order."""
    files = as_store_rows(raw_flight_records(read_table(spark, tables_dir, "flight_files")), FILE_RANK, 1)
    polls = as_store_rows(poll_records(read_table(spark, tables_dir, "flight_polls")), POLL_RANK, 1)
    return files.unionByName(polls)


def flight_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last known values of each flight over all its file records and polls."""
    return outcomes.flight_outcomes(all_records(spark, tables_dir), source_order())


def aircraft_rotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each aircraft's flights in turn, from all file records and polls."""
    return rotations.aircraft_rotations(all_records(spark, tables_dir), source_order())


def busiest_weeks(spark: SparkSession, tables_dir: str, days: int = 7, n: int = 5) -> DataFrame:
    """The busiest weeks of each analysed airport, from landed files and polls."""
    silver = silver_from_records(all_records(spark, tables_dir), source_order())
    return insights.busiest_weeks(analysis_frame(silver), days, n)


def delay_percentile_history(spark: SparkSession, tables_dir: str, work: str | None = None, buckets: int | None = None) -> DataFrame:
    """Delay percentiles of every month, quarter, season and year, from stored daily summaries.

    New files and polls go into Silver; then the summaries of days whose delays changed are
    made anew from the partitions of Silver that changed.
    """
    work = work or scratch_path(spark, "delay-history")
    store = new_store(spark, tables_dir, f"{work}/state", buckets)
    store.initialize()
    pj.upsert_objects(stream_table(spark, tables_dir, "flight_files"), store, f"{work}/files-checkpoint")
    pj.upsert_polls(stream_table(spark, tables_dir, "flight_polls"), store, f"{work}/checkpoint")
    return delay_summaries.delay_percentile_history(refresh_delay_summaries(store, PartitionedTables(spark, f"{work}/summaries")))


def refresh_delay_summaries(store: SurvivorStore, tables: PartitionedTables) -> DataFrame:
    """Bring the stored daily delay summaries up to date with Silver, and return them."""
    changed = tables.behind(DELAYS_TABLE, store.versions()).checkpoint()
    fresh = delay_summaries.daily_summaries(analysis_frame(store.silver(changed), keep=PARTITION_COLS))
    if not changed.isEmpty():
        stored = tables.read(DELAYS_TABLE, fresh.schema, changed)
        tables.replace({DELAYS_TABLE: (delay_summaries.renew_changed_days(fresh, stored), changed)})
    summaries = tables.read(DELAYS_TABLE, fresh.schema)
    return fresh if summaries is None else summaries


def dashboard_changes(warehouse: PartitionedTables, silver: DataFrame, partitions: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """What to replace in the stored marts and report series, given the `partitions` of Silver that changed.

    Marts and series are made from small aggregates kept for each partition, so
    partitions that did not change are not read again.
    """
    changes, bases = {}, {
        "mart_base": marts.mart_base(silver, keep=PARTITION_COLS),
        "report_base": reports.report_base(analysis_frame(silver, keep=PARTITION_COLS), PARTITION_COLS),
    }
    whole = {}
    for name, new in bases.items():
        new = new.checkpoint()
        changes[name] = (new, partitions)
        stored = warehouse.read(name, new.schema)
        kept = new if stored is None else new.unionByName(stored.join(partitions, PARTITION_COLS, "left_anti"))
        whole[name] = kept.drop(*PARTITION_COLS).checkpoint()
    made = {name: mart(whole["mart_base"]) for name, mart in marts.MARTS.items()}
    series = reports.report_series(whole["report_base"])
    made |= {f"report_{name}": table for name, table in series.items()} | {REPORTS_TABLE: reduce(DataFrame.unionByName, series.values())}
    return changes | {name: (table.coalesce(1), warehouse.whole()) for name, table in made.items()}


def scheduled_refresh(
    spark: SparkSession, tables_dir: str, work: str | None = None, database: str = "dashboards", buckets: int | None = None
) -> DataFrame:
    """The whole scheduled run: new files and polls into Silver, then star, marts and reports.

    All tables of `database` change in one step, from the partitions of Silver that
    changed; a run without new input changes none.  Rejected files are listed under
    `<work>/quarantine`.  Returns the report table.
    """
    work = work or scratch_path(spark, "scheduled-refresh")
    store = new_store(spark, tables_dir, f"{work}/state", buckets)
    store.initialize()
    warehouse = PartitionedTables(spark, f"{work}/warehouse")
    files, polls = (stream_table(spark, tables_dir, name) for name in ("flight_files", "flight_polls"))
    pj.upsert_objects(files, store, f"{work}/files-checkpoint", quarantine=f"{work}/quarantine")
    pj.upsert_polls(polls, store, f"{work}/checkpoint")
    changed = warehouse.behind("fact_flights", store.versions()).checkpoint()
    if not incremental.is_published(warehouse) or not changed.isEmpty():
        silver = store.silver(changed, with_key=True).checkpoint()
        warehouse.replace(incremental.star_changes(warehouse, silver, changed) | dashboard_changes(warehouse, silver, changed))
    no_flights = spark.createDataFrame([], SILVER_SCHEMA)
    series = reports.report_series(analysis_frame(no_flights))
    report = series["kpi_summary"]
    show_star(warehouse, database)
    warehouse.show_in(database, {name: mart(no_flights) for name, mart in marts.MARTS.items()} | {f"report_{n}": report for n in series})
    return warehouse.read(REPORTS_TABLE, report.schema).select(report.columns)


# Reference SQL (DuckDB dialect) of the report table after a scheduled run.

SCHEDULED_REFRESH_SQL = reports.produce_reports_sql(frame_sql(REFRESH_FROM_POLL_STREAM_SQL))
