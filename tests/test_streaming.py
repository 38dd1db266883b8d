"""Streaming jobs: several batches, a stop and a restart, compared with the batch rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from aerolake.operators import marts
from aerolake.operators.silver import silver_from_records
from aerolake.plans import stream_jobs
from aerolake.schemas import SILVER_COLUMNS
from aerolake.sources.flight_files import raw_flight_records
from aerolake.sources.polls import poll_records
from aerolake.sources.tables import read_table
from aerolake.streaming import poll_jobs as pj
from aerolake.streaming.sources import stream_parquet
from aerolake.streaming.survivors import FILE_RANK, SurvivorStore, source_order
from tests.helpers import as_json, files_frame, record


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    return read_table(spark, d, "flight_files"), read_table(spark, d, "flight_polls")


def _land_parts(polls, folder, parts, which):
    """Write some parts of the poll table as separate files, as if they arrived later."""
    for p in which:
        part = polls.where(F.pmod(F.xxhash64("poll_id"), F.lit(parts)) == p)
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part={p}"))


def _stream(spark, polls, folder):
    return stream_parquet(spark, folder, polls.schema, max_files_per_trigger=1)


def _batch_truth(files, polls):
    """Silver over file records then poll records, by the batch rules."""
    from aerolake.streaming.survivors import POLL_RANK, as_store_rows

    rows = as_store_rows(raw_flight_records(files), FILE_RANK, 1).unionByName(
        as_store_rows(poll_records(polls.dropDuplicates(["poll_id"])), POLL_RANK, 1)
    )
    return silver_from_records(rows, source_order())


def _key(df):
    return sorted((repr(tuple(r)) for r in df.select("src_file", "src_pos", "poll_id", *SILVER_COLUMNS[2:]).collect()))


def test_refresh_with_restart_equals_batch(spark, inputs, tmp_dir):
    files, polls = inputs
    # Re-deliver some polls: the same rows arrive again in a later file.
    redelivered = polls.where(F.col("poll_id") % 17 == 0)
    incoming = os.path.join(tmp_dir, "incoming")
    store = SurvivorStore(spark, os.path.join(tmp_dir, "state"), buckets=2, grain="month")
    store.initialize(raw_flight_records(files), FILE_RANK)
    mart = pj.BucketedMart(spark, os.path.join(tmp_dir, "mart"), ["dep_iata"], pj.airport_mart_partials)
    mart.refresh(store, store.read().select("_period", "_bucket").distinct())
    ckpt = os.path.join(tmp_dir, "ckpt")
    _land_parts(polls, incoming, 4, [0, 1])
    pj.upsert_polls(_stream(spark, polls, incoming), store, ckpt, on_batch=lambda t: mart.refresh(store, t))
    # Stopped; more polls land, including re-deliveries; the job restarts from its checkpoint.
    _land_parts(polls, incoming, 4, [2, 3])
    redelivered.coalesce(1).write.mode("overwrite").parquet(os.path.join(incoming, "part=again"))
    pj.upsert_polls(_stream(spark, polls, incoming), store, ckpt, on_batch=lambda t: mart.refresh(store, t))

    truth = _batch_truth(files, polls)
    assert _key(store.silver()) == _key(truth)
    live = {r.dep_iata: tuple(r)[1:] for r in pj.airport_mart_from_partials(mart.read(store)).collect()}
    batch = {r.dep_iata: tuple(r)[1:] for r in marts.kpi_by_airport(truth).collect()}
    assert live.keys() == batch.keys()
    for k in live:
        assert live[k][0] == batch[k][0] and live[k][2] == batch[k][2]
        assert live[k][1] == pytest.approx(batch[k][1]) and live[k][3] == pytest.approx(batch[k][3])


def test_replayed_batch_changes_nothing(spark, inputs, tmp_dir):
    files, polls = inputs
    store = SurvivorStore(spark, os.path.join(tmp_dir, "state"), buckets=3, grain="month")
    store.initialize(raw_flight_records(files), FILE_RANK)
    batch = poll_records(polls.where(F.col("poll_id") % 3 == 0))
    store.upsert(batch)
    once = _key(store.silver())
    store.upsert(batch)
    assert _key(store.silver()) == once


def test_poll_feed_once_per_poll(spark, inputs, tmp_dir):
    _, polls = inputs
    incoming = os.path.join(tmp_dir, "incoming")
    sink, ckpt = os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "ckpt")
    _land_parts(polls, incoming, 3, [0])
    pj.poll_feed_to_table(_stream(spark, polls, incoming), sink, ckpt)
    _land_parts(polls, incoming, 3, [1, 2])
    polls.where(F.col("poll_id") % 5 == 0).coalesce(1).write.parquet(os.path.join(incoming, "part=again"))
    pj.poll_feed_to_table(_stream(spark, polls, incoming), sink, ckpt)
    out = spark.read.parquet(sink)
    assert out.count() == polls.select("poll_id").distinct().count()
    assert out.select("poll_id").distinct().count() == out.count()


def test_file_stream_exactly_once(spark, inputs, tmp_dir):
    files, _ = inputs
    incoming = os.path.join(tmp_dir, "objects")
    records, quarantine, ckpt = (os.path.join(tmp_dir, x) for x in ("records", "quarantine", "ckpt"))
    for p in range(3):
        files.where(F.pmod(F.xxhash64("name"), F.lit(3)) == p).coalesce(1).write.parquet(os.path.join(incoming, f"part={p}"))
        pj.file_stream_to_records(stream_parquet(spark, incoming, files.schema, 1), records, quarantine, ckpt)
    got = spark.read.parquet(records).drop("batch")
    expected = raw_flight_records(files)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    from aerolake.sources.flight_files import malformed_objects

    assert sorted(r.name for r in spark.read.parquet(quarantine).collect()) == sorted(r.name for r in malformed_objects(files).collect())


def test_file_stream_keeps_little_between_its_writes(spark, tmp_dir, monkeypatch):
    """What a batch persists for its second write is far smaller than the files it read."""
    # Made-up flights and one deliberately cut text.
    flights = [as_json([record(flight=f"AL{n}", sched=f"{i % 24:02d}:{n % 60:02d}") for n in range(200)]) for i in range(40)]
    files = files_frame(spark, [(f"f{i:02d}.json", text) for i, text in enumerate(flights)] + [("cut.json", flights[0][:-9])])
    files.coalesce(4).write.parquet(os.path.join(tmp_dir, "objects"))
    kept_now = lambda: sum(i.memSize() + i.diskSize() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo())
    before, kept, unpersist = kept_now(), [], type(files).unpersist

    def measured(df, *args):
        kept.append(kept_now() - before)
        return unpersist(df, *args)

    monkeypatch.setattr(type(files), "unpersist", measured)
    records, quarantine, ckpt = (os.path.join(tmp_dir, x) for x in ("records", "quarantine", "ckpt"))
    pj.file_stream_to_records(stream_parquet(spark, os.path.join(tmp_dir, "objects"), files.schema), records, quarantine, ckpt)
    assert max(kept, default=0) < sum(map(len, flights)) / 2
    assert spark.read.parquet(records).count() == 40 * 200
    assert [(r["name"], r["size"]) for r in spark.read.parquet(quarantine).collect()] == [("cut.json", len(flights[0]) - 9)]


def test_layout_follows_size():
    from aerolake.streaming.survivors import choose_layout

    assert choose_layout(10_000) == ("month", 1)
    assert choose_layout(50_000_000)[0] == "month"
    grain, buckets = choose_layout(10**12)
    assert grain == "day" and 10**12 / 365 / buckets < 2_000_000


def test_day_partitions_rewrite_only_touched_days(spark, inputs, tmp_dir):
    files, polls = inputs
    store = SurvivorStore(spark, os.path.join(tmp_dir, "state"), buckets=1, grain="day")
    store.initialize(raw_flight_records(files), FILE_RANK)
    one_day = poll_records(polls).where(F.col("flight_date") == "2024-06-01")
    touched = store.upsert(one_day)
    assert {r["_period"] for r in touched.collect()} == {"2024-06-01"}


@pytest.fixture()
def growing_tables(spark, inputs, tmp_dir):
    """A folder of tables whose poll feed gets more files while the jobs are stopped."""
    files, polls = inputs
    files.coalesce(1).write.parquet(os.path.join(tmp_dir, "flight_files.parquet"))

    def deliver(parts):
        _land_parts(polls, os.path.join(tmp_dir, "flight_polls.parquet"), 3, parts)

    deliver([0, 1])
    return tmp_dir, deliver


JOBS = ["poll_stream_latest_state", "refresh_from_poll_stream", "live_kpi_by_airport", "live_airport_board", "incremental_warehouse_refresh", "flight_status_history", "scheduled_refresh"]


@pytest.mark.parametrize("name", JOBS)
def test_a_second_run_goes_on_from_the_first(spark, growing_tables, name):
    tables_dir, deliver = growing_tables
    job = getattr(stream_jobs, name)
    options = {"database": f"again_{os.path.basename(tables_dir).replace('-', '_').lower()}"} if name.startswith("incr") else {}
    work = os.path.join(tables_dir, "work")
    ids = {r["flight_id"] for r in job(spark, tables_dir, work, **options).collect()} if options else job(spark, tables_dir, work).count()
    deliver([2])
    twice = job(spark, tables_dir, work, **options)
    if options:
        assert ids < {r["flight_id"] for r in twice.collect()}
    drop = [c for c in ("flight_id",) if c in twice.columns]
    values = lambda df: sorted(repr(r) for r in df.drop(*drop).collect())
    again = values(twice)
    fresh = {"database": options["database"] + "_fresh"} if options else {}
    assert again == values(job(spark, tables_dir, **fresh))


def stopping_at(monkeypatch, table):
    """Let a change that writes `table` fail after some of its tables are written."""
    from aerolake.streaming import partitions

    written = partitions.run_concurrently

    def half(actions):
        if table in actions:
            written({name: act for name, act in actions.items() if name != table})
            raise InterruptedError(table)
        return written(actions)

    monkeypatch.setattr(partitions, "run_concurrently", half)


def test_a_first_refresh_that_stops_keeps_its_layout(spark, growing_tables, monkeypatch):
    tables_dir, _ = growing_tables
    work, database = os.path.join(tables_dir, "work"), f"stopped_{os.path.basename(tables_dir).replace('-', '_').lower()}"
    with monkeypatch.context() as stopped:
        stopping_at(stopped, "fact_flights")
        with pytest.raises(InterruptedError):
            stream_jobs.incremental_warehouse_refresh(spark, tables_dir, work, database, buckets=2)
    values = lambda df: sorted(repr(r) for r in df.drop("flight_id").collect())
    # The restarted run would choose another layout, as for tables that have grown.
    again = values(stream_jobs.incremental_warehouse_refresh(spark, tables_dir, work, database, buckets=5))
    assert SurvivorStore(spark, f"{work}/state").buckets == 2
    assert again == values(stream_jobs.incremental_warehouse_refresh(spark, tables_dir, database=database + "_fresh"))


def test_a_later_refresh_that_stops_loses_no_id(spark, growing_tables, monkeypatch):
    tables_dir, deliver = growing_tables
    work, database = os.path.join(tables_dir, "work"), f"later_{os.path.basename(tables_dir).replace('-', '_').lower()}"
    refresh = lambda: stream_jobs.incremental_warehouse_refresh(spark, tables_dir, work, database)
    ids_of = lambda: {tuple(r) for r in spark.table(f"{database}.fact_flights").select("flight_id", "flight_number", "scheduled_departure").collect()}
    refresh()
    before, files = ids_of(), spark.read.parquet(f"{work}/warehouse/versions").count()
    deliver([2])
    with monkeypatch.context() as stopped:
        stopping_at(stopped, "fact_flights")
        with pytest.raises(InterruptedError):
            refresh()
    assert ids_of() == before and spark.read.parquet(f"{work}/warehouse/versions").count() == files
    refresh()
    assert {i for i, *_ in before} < {i for i, *_ in ids_of()}
    # Without new input, nothing is written.
    files = spark.read.parquet(f"{work}/warehouse/versions").count()
    refresh()
    assert spark.read.parquet(f"{work}/warehouse/versions").count() == files


def test_one_late_poll_rewrites_one_period(spark, growing_tables):
    tables_dir, _ = growing_tables
    work, database = os.path.join(tables_dir, "work"), f"late_{os.path.basename(tables_dir).replace('-', '_').lower()}"
    stream_jobs.incremental_warehouse_refresh(spark, tables_dir, work, database)
    polls = spark.read.parquet(os.path.join(tables_dir, "flight_polls.parquet")).drop("part")
    late = polls.where("flight_date = '2024-05-02' and departure.iata is not null and flight.iata is not null and arrival.iata is not null").limit(1)
    late = late.withColumns({"poll_id": F.lit(10**12), "polled_at": F.current_timestamp(), "flight_status": F.lit("late")})
    late.coalesce(1).write.parquet(os.path.join(tables_dir, "flight_polls.parquet", "part=late"))
    newest = lambda: spark.read.parquet(f"{work}/warehouse/versions").where("name = 'fact_flights'").orderBy(F.desc("number"))
    number = newest().first()["number"]
    stream_jobs.incremental_warehouse_refresh(spark, tables_dir, work, database)
    assert [r["_period"] for r in newest().where(F.col("number") > number).collect()] == ["2024-05"]


def test_publishing_again_replaces_and_a_failed_copy_changes_nothing(spark, tmp_dir, monkeypatch):
    from aerolake.plans.star_jobs import publish_tables

    database = f"copies_{os.path.basename(tmp_dir).replace('-', '_').lower()}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_dir}/db'")
    spark.range(7).write.saveAsTable(f"{database}.a")
    spark.range(7).write.saveAsTable(f"{database}.other")
    assert [tuple(r) for r in publish_tables(spark, {"a": spark.range(3), "b": spark.range(0)}, database).collect()] == [("a", 3), ("b", 0)]
    with monkeypatch.context() as stopped:
        stopping_at(stopped, "b")
        with pytest.raises(InterruptedError):
            publish_tables(spark, {"a": spark.range(9), "b": spark.range(9)}, database)
    assert spark.table(f"{database}.a").count() == 3 and spark.table(f"{database}.other").count() == 7
    publish_tables(spark, {"a": spark.range(9), "b": spark.range(5)}, database)
    assert spark.table(f"{database}.a").count() == 9 and spark.table(f"{database}.b").count() == 5


def test_a_write_that_stops_half_way_loses_nothing(spark, inputs, tmp_dir, monkeypatch):
    files, polls = inputs
    store = SurvivorStore(spark, os.path.join(tmp_dir, "state"), grain="month")
    store.initialize(raw_flight_records(files), FILE_RANK)
    before = _key(store.silver())
    batch = poll_records(polls.where(F.col("poll_id") % 3 == 0))
    with monkeypatch.context() as stopped:
        stopped.setattr("pyspark.sql.classic.dataframe.DataFrame.coalesce", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.upsert(batch)
    store = SurvivorStore(spark, os.path.join(tmp_dir, "state"), buckets=7, grain="day")
    assert (store.grain, store.buckets) == ("month", 1) and _key(store.silver()) == before
    store.upsert(batch)
    truth = _batch_truth(files, polls.where(F.col("poll_id") % 3 == 0))
    assert _key(store.silver()) == _key(truth)
