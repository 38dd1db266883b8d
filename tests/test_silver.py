"""Landed files → raw records → Silver, checked against the plain-Python rules."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from aerolake.operators.silver import cleaning_audit, duplicate_resolution, incomplete_records, silver_from_records
from aerolake.schemas import SILVER_COLUMNS
from aerolake.plans import silver_jobs, star_jobs
from aerolake.sources.flight_files import malformed_objects, raw_flight_records
from aerolake.sources.tables import read_table
from tests import brute
from tests.helpers import as_json, files_frame, objects_of, record


def key(r):
    return (r["src_file"], r["src_pos"])


def _dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):

    return os.path.join(data_root, request.param)


def test_raw_records_match_plain_python(spark, tables):
    files = read_table(spark, tables, "flight_files")
    expected, rejected = brute.raw_records(objects_of(tables))
    got = _dicts(raw_flight_records(files))
    assert len(got) == len(expected)
    assert sorted(got, key=key) == sorted(expected, key=key)
    assert sorted(r["name"] for r in malformed_objects(files).collect()) == sorted(rejected)


def test_silver_matches_plain_python(spark, tables):
    files = read_table(spark, tables, "flight_files")
    got = _dicts(silver_from_records(raw_flight_records(files)).select(*SILVER_COLUMNS))
    expected = brute.silver(objects_of(tables))
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_cleaning_audit_adds_up(spark, tables):
    files = read_table(spark, tables, "flight_files")
    raw = raw_flight_records(files)
    a = cleaning_audit(files, raw).first()
    records, _ = brute.raw_records(objects_of(tables))
    kept = len(brute.silver(objects_of(tables)))
    incomplete = sum(1 for r in records if any(r[c] is None for c in brute.REQUIRED))
    assert (a.files, a.records, a.incomplete, a.kept) == (files.count(), len(records), incomplete, kept)
    assert a.records == a.incomplete + a.duplicates + a.kept


# Made-up flight records for the edge cases below; names and codes are invented.
EDGE = [
    record(flight="AL1", status="active", actual="10:05", delay="5"),
    record(flight="AL1", status="landed", actual="10:20", delay="20"),
    record(flight="AL2", status="landed", sched="12:00", actual="12:30", delay="30"),
    record(flight="AL2", status="scheduled", sched="12:00", actual=None, delay=None),
    record(date="2024-04-01", flight="BE1", status="Cancelled", airline=("Beta", "BE", "BET"), dep=("LGA", "LaGuardia"), sched="08:00"),
    record(date="2024-04-01", flight="BE2", status=" cancelled ", airline=(" Beta ", "BE", "BET"), dep=("LGA", "LaGuardia"),
           arr=("ORD", "Chicago"), sched="09:00", delay="n/a"),
    record(date="2024-07-04", flight="ZZ1", airline=None, reg="N2", arr=("ORD", "Chicago"), sched="07:00", actual="07:12", delay="12.7"),
    record(date="2024-07-04", flight="AL3", reg="N1", dep=("jfk", "Kennedy"), arr=("ORD", "Chicago"), sched="15:00", actual="15:08", delay="8"),
    record(date="2024-07-05", flight="AL4", reg="None", dep=("BOS", "Logan"), arr=("JFK", "Kennedy"), sched="06:00", actual="06:03", delay="3"),
    record(date=None, flight="AL5", arr=("ORD", "Chicago"), sched="11:00", actual="11:01", delay="1"),
    record(date="2024-07-05", flight=None, dep=("ISP", "Islip"), arr=("ORD", "Chicago"), sched="11:00", actual="11:01", delay="1"),
]


@pytest.fixture()
def edge_files(spark):
    return files_frame(spark, [(f"in/{i + 1:02d}.json", as_json(r)) for i, r in enumerate(EDGE)])


def test_edge_survivors_and_cleaning(spark, edge_files):
    silver = silver_from_records(raw_flight_records(edge_files)).select(*SILVER_COLUMNS)
    rows = {r.src_file: r for r in silver.collect()}
    # A record without dep_actual beats one with it; the later of two actual times wins.
    assert sorted(rows) == [f"in/{i:02d}.json" for i in (2, 4, 5, 6, 7, 8, 9)]
    assert rows["in/04.json"].dep_delay == 0 and rows["in/06.json"].dep_delay == 0
    assert rows["in/07.json"].dep_delay == 12
    assert rows["in/06.json"].airline_name == "Beta" and rows["in/06.json"].flight_status == "cancelled"
    assert rows["in/09.json"].aircraft_registration is None
    audit = cleaning_audit(edge_files, raw_flight_records(edge_files)).first()
    assert (audit.records, audit.incomplete, audit.duplicates, audit.kept) == (11, 2, 2, 7)
    missing = {r.src_file: r.missing for r in incomplete_records(raw_flight_records(edge_files)).collect()}
    assert missing == {"in/10.json": "flight_date", "in/11.json": "flight_iata"}
    dup = duplicate_resolution(raw_flight_records(edge_files)).collect()
    assert sorted((r.flight_iata, r.records, r.winner_file) for r in dup) == [("AL1", 2, "in/02.json"), ("AL2", 2, "in/04.json")]


def test_equal_actual_times_go_to_the_later_position(spark):
    a = record(flight="AL1", actual="10:05", delay="1")
    b = record(flight="AL1", actual="10:05", delay="2")
    files = files_frame(spark, [("x/a.json", json.dumps([a, b]))])
    (row,) = silver_from_records(raw_flight_records(files)).collect()
    assert (row.src_pos, row.dep_delay) == (1, 2)


def test_raw_keys_differ_by_white_space(spark):
    a = record(flight="AL1", actual="10:05")
    b = record(flight=" AL1", actual="10:05")
    files = files_frame(spark, [("x/a.json", json.dumps(a)), ("x/b.json", json.dumps(b))])
    rows = silver_from_records(raw_flight_records(files)).collect()
    assert [r.flight_iata for r in rows] == ["AL1", "AL1"]


def test_text_and_time_cleaning(spark):
    r = record(flight="AL1", status="\tlanded\n", delay="-12.7", arr_delay="1e3")
    r["departure"]["scheduled"] = "2024-03-10T10:00:00-05:00"
    r["departure"]["actual"] = "junk"
    r["arrival"]["scheduled"] = "2024-03-10T10:00:00.000Z"
    r["flight_date"] = "2024-02-30"
    files = files_frame(spark, [("x/a.json", json.dumps(r))])
    (row,) = silver_from_records(raw_flight_records(files)).collect()
    assert row.flight_status == "landed" and row.flight_date is None
    assert str(row.dep_scheduled) == "2024-03-10 15:00:00" and row.dep_actual is None
    assert str(row.arr_scheduled) == "2024-03-10 10:00:00"
    assert (row.dep_delay, row.arr_delay) == (-12, 1000)


RAW_CASES = [
    ("a/array.json", json.dumps([record(flight="AA1"), record(flight="AA2")]), 2),
    ("a/object.json", json.dumps(record(flight="AA3")), 1),
    ("a/empty.json", "[]", 0),
    ("a/truncated.json", json.dumps([record(flight="AA4")])[:-20], None),
    ("a/lines.json", json.dumps(record(flight="AA5")) + "\n" + json.dumps(record(flight="AA6")), None),
    ("a/junk.json", json.dumps(record(flight="AA7")) + " trailing", None),
    ("a/stray.json", json.dumps([record(flight="AA8")]) + "]", None),
    ("a/quotes.json", "{'flight_date': '2024-01-01'}", None),
    ("a/nan.json", '{"flight_date": NaN}', None),
    ("a/scalar.json", '"text"', None),
    ("a/mixed.json", json.dumps([record(flight="AA9"), 1]), None),
    ("a/badutf8.json", b'{"flight_date": "\xff"}', None),
    ("a/other.txt", json.dumps(record(flight="AB1")), 0),
    ("a/upper.JSON", json.dumps(record(flight="AB2")), 0),
    ("a/folder/", "", 0),
    ("a/envelope.json", json.dumps({"pagination": {"limit": 1}, "data": [record(flight="AB3")]}), 1),
]


def test_raw_file_cases(spark):
    files = files_frame(spark, [(n, c) for n, c, _ in RAW_CASES])
    raw = raw_flight_records(files)
    counts = {r["src_file"]: r["count"] for r in raw.groupBy("src_file").count().collect()}
    rejected = {r.name for r in malformed_objects(files).collect()}
    for name, _, expected in RAW_CASES:
        if expected is None:
            assert name in rejected, name
            assert name not in counts, name
        else:
            assert counts.get(name, 0) == expected, name
            assert name not in rejected, name
    envelope = raw.where("src_file = 'a/envelope.json'").first()
    assert all(envelope[c] is None for c in brute.NAMES)
    # The envelope record has no required fields, so Silver drops it.
    assert silver_from_records(raw).where("src_file = 'a/envelope.json'").count() == 0


def test_null_and_absent_aircraft(spark):
    a = record(flight="AC1")
    a["aircraft"] = None
    b = record(flight="AC2", sched="11:00")
    del b["aircraft"]
    files = files_frame(spark, [("x/a.json", json.dumps([a, b]))])
    rows = raw_flight_records(files).collect()
    assert len(rows) == 2 and all(r.aircraft_registration is None and r.aircraft_iata is None for r in rows)


def test_prefer_complete_and_unknown_delays(spark, edge_files):
    raw = raw_flight_records(edge_files)
    complete = {r.src_file for r in silver_from_records(raw, prefer="complete").collect()}
    # With prefer="complete" the AL2 record with an actual time (file 03) wins instead of 04.
    assert "in/03.json" in complete and "in/04.json" not in complete
    kept_null = {r.src_file: r.dep_delay for r in silver_from_records(raw, delay_fill=None).collect()}
    assert kept_null["in/04.json"] is None and kept_null["in/07.json"] == 12


def test_silver_round_trips_through_csv_and_parquet(spark, edge_files, tmp_dir):

    from aerolake.plans.silver_jobs import read_silver, write_silver

    silver = silver_from_records(raw_flight_records(edge_files)).select(*SILVER_COLUMNS)
    for fmt, name in (("csv", "silver.csv"), ("parquet", "silver.parquet")):
        path = os.path.join(tmp_dir, name)
        write_silver(silver, path, fmt)
        back = read_silver(spark, path).select(*SILVER_COLUMNS)
        assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in silver.schema]
        assert back.exceptAll(silver).count() == 0 and silver.exceptAll(back).count() == 0


def test_csv_keeps_awkward_text(spark, tmp_dir):

    from aerolake.plans.silver_jobs import read_silver_csv, write_silver_csv

    # Made-up record whose text carries commas, quotes, a line break and a leading-zero code.
    r = record(flight="AL9", airline=('Alpha, "Air"\nWings', "0012", "A12"), reg="N0012")
    r["departure"]["gate"] = "0012"
    files = files_frame(spark, [("x/a.json", json.dumps(r))])
    silver = silver_from_records(raw_flight_records(files)).select(*SILVER_COLUMNS)
    path = os.path.join(tmp_dir, "silver.csv")
    write_silver_csv(silver, path)
    back = read_silver_csv(spark, path)
    assert back.collect() == silver.collect()
    assert back.first().airline_name == 'Alpha, "Air"\nWings' and back.first().dep_gate == "0012"


def test_only_decimal_text_is_a_delay(spark):
    from aerolake.functions.numbers import to_delay_minutes

    rows = [("12", 12), ("12.70", 12), ("-3", -3), (" 7 ", 7), ("1e2", 100), ("12d", 0), ("12f", 0), ("0x1p3", 0), ("n/a", 0), (None, 0)]
    df = spark.createDataFrame(rows, "delay string, minutes int")
    assert df.where(to_delay_minutes(F.col("delay")) != F.col("minutes")).count() == 0


def test_analysis_loads_from_a_stored_folder(spark, sf001, tmp_dir):
    from aerolake.plans import silver_jobs

    silver = silver_jobs.build_silver(spark, sf001, os.path.join(tmp_dir, "silver"))
    silver_jobs.write_silver(silver, os.path.join(tmp_dir, "silver.csv"), "csv")
    counts = {silver_jobs.load_analysis(spark, os.path.join(tmp_dir, name)).count() for name in ("silver", "silver.csv")}
    assert counts == {silver_jobs.analysis_frame_job(spark, sf001).count()}


def test_analysis_accepts_odd_column_spellings(spark, sf001, tmp_dir):
    from aerolake.operators import stars
    from aerolake.plans import silver_jobs
    from aerolake.plans.star_jobs import publish_tables

    odd = lambda df: df.toDF(*[f" {c.upper().replace('_', ' .'[i % 2])}" for i, c in enumerate(df.columns)])
    silver = silver_jobs.silver(spark, sf001)
    columns = ["departure_airport", "flight_status_clean", "flight_date_clean", "departure_delay_min_clean"]
    want = sorted(map(repr, silver_jobs.frame(spark, sf001).select(*columns).collect()))
    flat, text = os.path.join(tmp_dir, "odd-flat"), os.path.join(tmp_dir, "odd-text")
    odd(silver).write.parquet(flat)
    silver_jobs.write_silver_csv(odd(silver), text)
    publish_tables(spark, {k: odd(t) for k, t in stars.curated_star(silver).items()}, "odd_star", os.path.join(tmp_dir, "odd-star"))
    for source in (flat, text, "odd_star"):
        assert sorted(map(repr, silver_jobs.load_analysis(spark, source).select(*columns).collect())) == want


def test_unreadable_analysis_sources_are_errors(spark, tmp_dir):
    from aerolake.plans.silver_jobs import load_analysis

    paths = [os.path.join(tmp_dir, name) for name in ("nowhere", "other-text", "no-status")]
    spark.range(1).selectExpr("'x'").write.text(paths[1])
    spark.range(1).selectExpr("'JFK' dep_iata", "current_date() flight_date").write.parquet(paths[2])
    for source in ("no_such_database", *paths):
        with pytest.raises(ValueError):
            load_analysis(spark, source)


def test_bare_numbers_keep_their_text(spark):
    # Made-up documents: bare numbers and booleans in text fields, digits inside strings.
    doc = (
        '[{"flight_status": true, "flight": {"number": 12.70, "iata": "A\\"1: 2"}, "live": [1, -2.50, {"x": 3}], '
        '"departure": {"gate": -0, "terminal" : 1e2, "delay": -1.50E+1, "scheduled": "2024-01-01T10:00:00"}}]'
    )
    bad = ['{"flight": {"number": 007}}', '{"flight": {"number": 1.}}', '{"flight": {"number": 12d}}', '{"flight": {"number": -}}', '{1: 2}', "12"]
    files = files_frame(spark, [("a.json", doc), *[(f"bad{i}.json", text) for i, text in enumerate(bad)]])
    (row,) = raw_flight_records(files).collect()
    assert (row.flight_status, row.flight_number, row.flight_iata) == ("true", "12.70", 'A"1: 2')
    assert (row.dep_gate, row.dep_terminal, row.dep_delay, row.dep_scheduled) == ("-0", "1e2", "-1.50E+1", "2024-01-01T10:00:00")
    assert malformed_objects(files).count() == len(bad)


def test_rejected_objects_are_kept_beside_silver(spark, sf001, tmp_dir):
    kept = os.path.join(tmp_dir, "quarantine")
    silver_jobs.build_silver(spark, sf001, quarantine_path=kept)
    expected = malformed_objects(read_table(spark, sf001, "flight_files")).collect()
    assert sorted(spark.read.parquet(kept).collect()) == sorted(expected)


@pytest.mark.parametrize(
    "job", ["monthly_airport_scorecard", "cancellation_extremes", "traffic_growth", "traffic_share", "code_consistency_check"]
)
def test_analyses_parse_the_files_once(spark, sf001, job):
    made = getattr(silver_jobs, job, None) or getattr(star_jobs, job)
    plan = made(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
