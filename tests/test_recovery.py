"""Records recovered from damaged files, repair of landed copies, and late-corrected histories."""

from __future__ import annotations

import json
import math
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from aerolake.operators import delay_summaries
from aerolake.operators.analysis import analysis_frame
from aerolake.operators.silver import silver_from_records
from aerolake.plans import ingest_jobs, stream_jobs
from aerolake.sources import objects as obj
from aerolake.sources.compaction import PACKED_SCHEMA, packed_records
from aerolake.sources.flight_files import raw_flight_records
from aerolake.sources.salvage import complete_records, salvaged_records
from aerolake.sources.tables import read_table
from aerolake.streaming import status_history
from aerolake.streaming.partitions import PartitionedTables
from aerolake.streaming.survivors import SurvivorStore, source_order
from tests.helpers import files_frame, record, write_tables

# Made-up records with brackets, quotes and escapes inside their texts.
RECORDS = [{"n": 1, "s": "a]}{["}, {}, {"data": "[1]", "x": {"data": [{"y": 1}]}}, {"n": [1, {"m": None}], "q": 'say "}"\\'}]


@pytest.mark.parametrize("before, after, between", [("[", "]", ","), ("", "", "\n"), ('{"page": {"n": [1]}, "data" : [', "]}", " , ")])
def test_every_record_closed_before_the_cut_is_recovered(before, after, between):
    text, ends = before, []
    for i, rec in enumerate(RECORDS):
        text += (between if i else "") + json.dumps(rec)
        ends.append(len(text))
    text += after
    for cut in range(len(text) + 1):
        whole = [rec for rec, end in zip(RECORDS, ends) if end <= cut]
        for damage in ("", "\x00", "'") if cut in (*ends, len(text)) else ("",):
            assert [json.loads(r) for r in complete_records(text[:cut] + damage)] == whole


def test_reading_stops_at_the_first_fault():
    cases = {
        '[{"a": 1} {"b": 2}]': 1, '[{"a": 1}, 2, "x", {"b": 2}] [{"c": 3}]]': 3, "{'a': 1}": 0, '[{"a": NaN}, {"b": 1}]': 0, '[,{"a": 1}]': 0,
        '{"a": 1}{"b": 2} junk {"c": 3}': 2, '{"data": {"a": 1}, "b": 01}': 0, '{"data": [{"a": 1}], "data": [{"b": 2}, {"c"': 2, "": 0, "  7 ": 0,
        '{"\\u0064ata": [{"a": 1}]}': 1, '[[{"a": 1}]]': 0, '{"a": "line\nbreak"}': 0, "[" * 100_000: 0,
    }
    assert {text: len(complete_records(text)) for text in cases} == cases
    assert complete_records('{"a": 1}', accepted=True) == [] and complete_records('{"data": [{"a": 1}]}', accepted=True) == ['{"a": 1}']


def test_salvaged_fields_are_those_of_sound_files(spark):
    rows = [record(flight=f"AL{i}", delay="12.0") for i in range(4)]
    text = json.dumps(rows)
    files = [("cut.json", text[:-9]), ("lines.json", "\n".join(map(json.dumps, rows))), ("page.json", json.dumps({"pagination": {}, "data": rows}))]
    others = [("good.json", text), ("one.json", json.dumps(rows[0])), ("cut.txt", text[:-9]), ("bytes.json", text.encode() + b"\xff"), ("empty.json", "")]
    found = salvaged_records(files_frame(spark, files + others))
    expected = {r["src_pos"]: r[2:] for r in raw_flight_records(files_frame(spark, [("good.json", text)])).collect()}
    got = {(r["src_file"], r["src_pos"]): r[2:] for r in found.collect()}
    assert got == {("cut.json", i): expected[i] for i in range(3)} | {(n, i): expected[i] for n in ("lines.json", "page.json") for i in range(4)}
    assert found.columns == raw_flight_records(files_frame(spark, others)).columns


def test_repair_replaces_partial_copies_once(spark, tmp_dir):
    source = files_frame(spark, [("incoming/a.json", "{}"), ("incoming/b.json", "[1]"), ("incoming//b.json", "[12]"), ("incoming/c.json", "[]"), ("incoming/d/", "")])
    landed = [("raw/a.json", 2), ("raw/b.json", 1), ("raw/gone.json", 5), ("other/x", 9)]
    landed = spark.createDataFrame([(*r, datetime(2024, 1, 1)) for r in landed], "name string, size bigint, landed_at timestamp")
    write_tables(spark, tmp_dir, flight_files=source, landed_objects=landed)
    bronze = os.path.join(tmp_dir, "bronze")
    run = lambda: {r["dest_name"]: tuple(r)[1:] for r in ingest_jobs.repair_bronze(spark, tmp_dir, bronze).collect()}
    kept = {"raw/a.json": ("skip-exists", 2, 2), "raw/gone.json": ("missing", 5, 5)}
    assert run() == kept | {"raw/b.json": ("ok", 1, 3), "raw/c.json": ("ok", None, 2)}
    stored = lambda: sorted((r["name"], bytes(r["content"])) for r in spark.read.parquet(bronze).collect())
    assert stored() == [("raw/b.json", b"[1]"), ("raw/c.json", b"[]")]
    assert run() == kept | {"raw/b.json": ("skip-exists", 3, 3), "raw/c.json": ("skip-exists", 2, 2)}
    assert len(stored()) == 2 and obj.outcome_summary(obj.repair_plan(source, landed)).count() == 4


def made_up_polls(spark, tables_dir, states):
    """Polls of one flight from (minute, gate) pairs; the minute is also the poll id."""
    polls = read_table(spark, tables_dir, "flight_polls")
    one = polls.where("flight_date is not null and flight.iata is not null and departure.iata is not null and arrival.iata is not null").limit(1)
    rows = spark.createDataFrame([(m, datetime(2024, 5, 1, 10, m), g) for m, g in states], "id long, at timestamp, gate string")
    flight = one.drop("poll_id", "polled_at").crossJoin(rows).withColumn("departure", F.col("departure").withField("gate", F.col("gate")))
    return flight.withColumnsRenamed({"id": "poll_id", "at": "polled_at"})


def test_late_polls_split_and_join_states(spark, sf001, tmp_dir):
    store = SurvivorStore(spark, os.path.join(tmp_dir, "state"), 2, "month")
    store.initialize()

    def after(*states):
        status_history.add_polls(store, made_up_polls(spark, sf001, states))
        rows = status_history.status_history(store).orderBy("version").collect()
        assert [r["valid_to"] for r in rows] == [r["valid_from"] for r in rows[1:]] + [None]
        return [(r["version"], r["dep_gate"], r["valid_from"].minute, r["polls"]) for r in rows]

    assert after((10, "A"), (30, "A"), (50, "B")) == [(1, "A", 10, 2), (2, "B", 50, 1)]
    assert after((20, None)) == [(1, "A", 10, 1), (2, None, 20, 1), (3, "A", 30, 1), (4, "B", 50, 1)]
    assert after((5, "A"), (20, None), (50, "B")) == [(1, "A", 5, 2), (2, None, 20, 1), (3, "A", 30, 1), (4, "B", 50, 1)]
    assert after((40, "B"), (25, " None "), (26, None)) == [(1, "A", 5, 2), (2, None, 20, 3), (3, "A", 30, 1), (4, "B", 40, 2)]


def test_a_scheduled_run_without_new_input_changes_nothing(spark, sf001, tmp_dir):
    work = os.path.join(tmp_dir, "work")
    written = lambda: sorted(str(f) for folder in ("state", "warehouse", "quarantine") for _, _, fs in os.walk(f"{work}/{folder}") for f in fs)
    first = sorted(map(repr, stream_jobs.scheduled_refresh(spark, sf001, work, "quiet_run").collect()))
    files = written()
    assert sorted(map(repr, stream_jobs.scheduled_refresh(spark, sf001, work, "quiet_run").collect())) == first and written() == files
    series = {t.name for t in spark.catalog.listTables("quiet_run")}
    assert {"fact_flights", "kpi_by_airport", "report_kpi_summary", "report_top_airlines"} <= series
    assert spark.table("quiet_run.report_top_airlines").count() == 10 and spark.read.parquet(f"{work}/quarantine").count() > 0


def test_analysis_reads_text_date_times_and_the_iata_column(spark):
    days = ["2024-03-15", "2024-03-15T23:30:00-02:00", " 2024-03-15 10:00:00", "2024-03-15T10:00:00.000Z", "soon", "2024-02-30", "2024", None]
    rows = spark.createDataFrame([(" jfk ", d, "landed") for d in days], "IATA string, scheduled_departure string, status string")
    found = sorted(str(r["flight_date_clean"]) for r in analysis_frame(rows).collect())
    assert found == ["2024-03-15"] * 3 + ["2024-03-16"]


def test_packed_files_give_the_same_silver(spark, odd_dir, tmp_dir):
    # Made-up objects: copies in other folders, one record without an array, numbers to keep as written, unread fields.
    one = json.dumps(record(flight="AL1") | {"extra": {"a": [1]}}).replace('"delay": null', '"delay": 12.70')
    several = json.dumps([record(flight="AL2"), record(flight="AL3", delay=5)])
    made_up = [("a/one.json", " \n" + one), ("a/two.json", several), ("b/c/two.json", several), ("two.json", several), ("x.json", "[]"), ("a/bad.json", "[{]"), ("a/n.txt", "")]
    write_tables(spark, tmp_dir, flight_files=files_frame(spark, made_up))
    for folder in (tmp_dir, odd_dir):
        packed = os.path.join(tmp_dir, "packed-" + os.path.basename(folder))
        plan = ingest_jobs.compact_bronze(spark, folder, packed).collect()
        silver = lambda records: sorted(map(repr, silver_from_records(records).collect()))
        assert silver(packed_records(spark, packed)) == silver(raw_flight_records(read_table(spark, folder, "flight_files")))
        written = [d for d, _, names in os.walk(packed) for n in names if n.endswith(".parquet")]
        assert len(written) == len(set(written)) == len({r["folder"] for r in plan if r["records"]})
    first = spark.read.schema(PACKED_SCHEMA).parquet(os.path.join(tmp_dir, "packed-" + os.path.basename(tmp_dir)))
    assert json.loads(first.where("src_file = 'a/one.json'").first()["record"]) == json.loads(one)
    assert {r["src_file"] for r in first.collect()} == {"a/one.json", "two.json"}


def rank_errors(values, row):
    """How far each percentile of a row is from its place among the sorted values, as a share of them."""
    for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        target = math.ceil(q * len(values))
        assert v in values
        yield max(sum(x < v for x in values) - target, target - sum(x <= v for x in values)) / len(values)


def test_percentiles_come_from_summaries_of_days_that_changed(spark, tmp_dir):
    def flights(day, delays, airport="JFK", first=0):
        return [record(date=day, flight=f"AL{first + i}", dep=(airport, "x"), delay=str(d)) for i, d in enumerate(delays)]

    files = lambda rows: raw_flight_records(files_frame(spark, [("a.json", json.dumps(rows))]))
    store = SurvivorStore(spark, os.path.join(tmp_dir, "state"), 2, "month")
    tables = PartitionedTables(spark, os.path.join(tmp_dir, "summaries"))
    store.initialize(files(flights("2024-01-30", range(9000)) + flights("2024-01-31", [5, 5]) + flights("2024-02-01", [7])))
    revisions = lambda found: {str(r[0]): r[1] for r in found.groupBy("flight_date_clean").agg(F.max("revision")).collect()}
    assert revisions(stream_jobs.refresh_delay_summaries(store, tables)) == {"2024-01-30": 1, "2024-01-31": 1, "2024-02-01": 1}
    store.upsert(files(flights("2024-01-31", [40], first=2)))
    found = stream_jobs.refresh_delay_summaries(store, tables)
    assert revisions(found) == {"2024-01-30": 1, "2024-01-31": 2, "2024-02-01": 1}
    values = {"2024-01": [*range(9000), 5, 5, 40], "2024-02": [7], "2024": [*range(9000), 5, 5, 40, 7], "2024-Q1": [*range(9000), 5, 5, 40, 7]}
    history = delay_summaries.delay_percentile_history(found).where("grain <> 'season'").collect()
    assert {r["period"]: r["flights"] for r in history} == {p: len(v) for p, v in values.items()}
    assert all(error <= 0.01 for r in history for error in rank_errors(values[r["period"]], r))
    span = delay_summaries.delay_percentiles(found.where("flight_date_clean > '2024-01-30'")).first()
    assert tuple(span)[1:] == (4, 5.0, 40.0, 40.0)
    assert delay_summaries.delay_percentiles(found.where("false")).count() == 0


def test_delay_history_matches_exact_ranks(spark, odd_dir):
    history = stream_jobs.delay_percentile_history(spark, odd_dir).collect()
    frame = analysis_frame(silver_from_records(stream_jobs.all_records(spark, odd_dir), source_order()))
    delays = {}
    for r in frame.collect():
        delays.setdefault((r["departure_airport"], r["month"]), []).append(r["departure_delay_min_clean"])
    months = {(r["departure_airport"], r["period"]): r for r in history if r["grain"] == "month"}
    assert {k: r["flights"] for k, r in months.items()} == {k: len(v) for k, v in delays.items()}
    assert all(error <= 0.01 for k, r in months.items() for error in rank_errors(delays[k], r))
    total = lambda grain: sum(r["flights"] for r in history if r["grain"] == grain)
    assert {total(g) for g in delay_summaries.GRAINS} == {sum(map(len, delays.values()))}
