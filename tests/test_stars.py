"""The curated and gold stars against plain Python over the plain-Python Silver."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerolake.operators import conformed, quality, stars
from aerolake.operators.ids import number_rows
from aerolake.operators.silver import silver_from_records
from aerolake.schemas import SILVER_COLUMNS
from aerolake.sources.flight_files import raw_flight_records
from aerolake.sources.tables import read_table
from tests import brute
from tests.helpers import files_frame, objects_of, record


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    silver = silver_from_records(raw_flight_records(read_table(spark, d, "flight_files"))).select(*SILVER_COLUMNS)
    silver = silver.checkpoint(eager=True)
    return silver, brute.silver_order(brute.silver(objects_of(d)))


def first_seen(items):
    order = {}
    for key, value in items:
        if key not in order:
            order[key] = (len(order) + 1, value)
    return order


def test_curated_dimensions(case):
    silver, ordered = case
    star = stars.curated_star(silver)
    dates = first_seen((r["flight_date"], None) for r in ordered)
    assert {r.full_date: r.date_id for r in star["dim_date"].collect()} == {k: v[0] for k, v in dates.items()}
    airlines = first_seen(((r["airline_iata"], r["airline_icao"]), r["airline_name"]) for r in ordered)
    got = {(r.iata, r.icao): (r.airline_id, r.airline_name) for r in star["dim_airline"].collect()}
    assert got == airlines
    aircraft = first_seen(((r["aircraft_registration"], r["aircraft_iata"]), None) for r in ordered)
    assert {(r.registration, r.iata_type): r.aircraft_id for r in star["dim_aircraft"].collect()} == {k: v[0] for k, v in aircraft.items()}
    stacked = [((r["dep_iata"], r["dep_icao"]), r["dep_airport"]) for r in ordered] + [
        ((r["arr_iata"], r["arr_icao"]), r["arr_airport"]) for r in ordered
    ]
    got_ap = {(r.iata, r.icao): (r.airport_id, r.airport_name) for r in star["dim_airport"].collect()}
    assert got_ap == first_seen(stacked)


def test_curated_fact(case):
    silver, ordered = case
    star = stars.curated_star(silver)
    fact = star["fact_flights"]
    assert fact.count() == len(ordered)
    ids = [r.flight_id for r in fact.select("flight_id").collect()]
    assert sorted(ids) == list(range(1, len(ordered) + 1))
    # flight_id is the place in Silver order; every foreign key resolves.
    by_id = {r.flight_id: r for r in fact.collect()}
    airports = {r.airport_id: (r.iata, r.icao) for r in star["dim_airport"].collect()}
    for i, r in enumerate(ordered, start=1):
        f = by_id[i]
        assert (f.scheduled_departure, f.flight_number, f.departure_delay_min) == (r["dep_scheduled"], r["flight_number"], r["dep_delay"])
        assert airports[f.departure_airport_id] == (r["dep_iata"], r["dep_icao"])
        assert airports[f.arrival_airport_id] == (r["arr_iata"], r["arr_icao"])
    assert quality.star_constraints("curated", star).count() == 0


def test_gold_star_and_fanout(case):
    silver, ordered = case
    g = stars.gold_star(silver)
    assert [r.flight_date for r in g["gold_dim_date"].orderBy("date_id").collect()] == sorted(
        {r["flight_date"] for r in ordered if r["flight_date"]}
    )
    triples = first_seen(((r["airline_name"], r["airline_iata"], r["airline_icao"]), None) for r in ordered if r["airline_name"] is not None)
    got = {(r.airline_name, r.airline_iata, r.airline_icao): r.airline_id for r in g["gold_dim_airline"].collect()}
    assert got == {k: v[0] for k, v in triples.items()}
    names = Counter(k[0] for k in triples)
    regs = Counter(r for r, _ in {(r["aircraft_registration"], r["aircraft_iata"]) for r in ordered if r["aircraft_registration"] is not None})
    codes = Counter(
        t[1]
        for t in {(r["dep_airport"], r["dep_iata"], r["dep_icao"]) for r in ordered}
        | {(r["arr_airport"], r["arr_iata"], r["arr_icao"]) for r in ordered}
        if t[1] is not None
    )

    def members(counter, v):
        return counter.get(v, 1) if v is not None else 1

    products = [
        members(names, r["airline_name"]) * members(regs, r["aircraft_registration"]) * members(codes, r["dep_iata"]) * members(codes, r["arr_iata"])
        for r in ordered
    ]
    fact = g["gold_fact_flights"]
    assert fact.count() == sum(products)
    assert sorted(r.flight_id for r in fact.select("flight_id").collect()) == list(range(1, sum(products) + 1))
    fan = stars.gold_fanout(silver, stars.gold_dims(silver))
    assert fan.count() == sum(1 for p in products if p > 1)
    assert fan.agg(F.sum("fact_rows")).first()[0] == (sum(p for p in products if p > 1) or None)


def test_number_rows_is_dense_and_partition_independent(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    a = number_rows(df.repartition(1), [F.col("g"), F.col("k")], "rid")
    b = number_rows(df.repartition(7), [F.col("g"), F.col("k")], "rid")
    ra = {(r.g, r.k): r.rid for r in a.collect()}
    rb = {(r.g, r.k): r.rid for r in b.collect()}
    assert ra == rb and sorted(ra.values()) == list(range(1, 5001))
    expected = {key: i + 1 for i, key in enumerate(sorted(ra))}
    assert ra == expected


def test_code_consistency(case):
    silver, ordered = case
    got = {(r.kind, r.code): (r.names, r.icao_codes, r.rows) for r in quality.code_consistency(silver).collect()}
    exp = {}
    for kind, rows in (
        ("airline", [(r["airline_iata"], r["airline_name"], r["airline_icao"]) for r in ordered]),
        ("airport", [(r["dep_iata"], r["dep_airport"], r["dep_icao"]) for r in ordered] + [(r["arr_iata"], r["arr_airport"], r["arr_icao"]) for r in ordered]),
    ):
        codes = {c for c, _, _ in rows if c is not None}
        for c in codes:
            mine = [x for x in rows if x[0] == c]
            n = len({x[1] for x in mine if x[1] is not None})
            i = len({x[2] for x in mine if x[2] is not None})
            if n > 1 or i > 1:
                exp[(kind, c)] = (n, i, len(mine))
    assert got == exp


def test_gold_fact_with_unique_keys_has_one_row_per_silver_row(case):
    silver, ordered = case
    g = stars.gold_star(silver, unique_keys=True)
    fact = g["gold_fact_flights"]
    assert fact.count() == len(ordered)
    assert sorted(r.flight_id for r in fact.select("flight_id").collect()) == list(range(1, len(ordered) + 1))
    # Each lookup lands on the first member of its key.
    first_airline = {}
    for r in g["gold_dim_airline"].orderBy("airline_id").collect():
        first_airline.setdefault(r.airline_name, r.airline_id)
    used = {r.airline_id for r in fact.select("airline_id").distinct().collect() if r.airline_id is not None}
    assert used <= set(first_airline.values())


def test_planted_key_violations_are_counted(spark):
    dims = {
        "dim_date": ("date_id", [1, 2]),
        "dim_airline": ("airline_id", [1, 1, None]),
        "dim_aircraft": ("aircraft_id", [1]),
        "dim_airport": ("airport_id", [1, 2]),
    }
    star = {table: spark.createDataFrame([(i,) for i in ids], f"{key} bigint") for table, (key, ids) in dims.items()}
    star["fact_flights"] = spark.createDataFrame(
        [(1, 1, 1, 1, 1, 2), (1, 2, 1, 1, 2, 9), (1, 7, 1, None, 1, 9), (None, 1, 1, 1, 1, 1), (2, 1, None, 1, 1, 1)],
        "flight_id bigint, date_id bigint, airline_id bigint, aircraft_id bigint, departure_airport_id bigint, arrival_airport_id bigint",
    )
    found = {(r.table_name, r.column_name, r.kind): r.violations for r in quality.star_constraints("curated", star).collect()}
    assert found == {
        ("dim_airline", "airline_id", "duplicate_pk"): 2,
        ("dim_airline", "airline_id", "null_pk"): 1,
        ("fact_flights", "flight_id", "duplicate_pk"): 3,
        ("fact_flights", "flight_id", "null_pk"): 1,
        ("fact_flights", "date_id", "orphan_fk"): 1,
        ("fact_flights", "airline_id", "null_fk"): 1,
        ("fact_flights", "aircraft_id", "null_fk"): 1,
        ("fact_flights", "arrival_airport_id", "orphan_fk"): 2,
    }


def test_spellings_linked_by_codes_are_one_member(spark):
    # Made-up airlines: A-B-C-D are a chain of shared codes; two share only a name; one has no codes.
    airlines = [("A", "xx", "AAA"), ("B", "XX", "BBB"), ("C", "YY", "bbb"), ("D", "YY", None), ("Same", "S1", None), ("Same", "S2", None), ("Same", None, None)]
    flights = [record(flight=f"AL{i}", airline=a) for i, a in enumerate([*airlines, airlines[2], (None, None, None)])]
    silver = silver_from_records(raw_flight_records(files_frame(spark, [("a.json", json.dumps(flights))])))
    tables, merges = conformed.conformed_gold_star(stars.place_silver(silver))
    found = {tuple(r)[1:4]: tuple(r)[4:] for r in merges.where("entity = 'airline'").collect()}
    assert found == {a: (2 if a[0] == "C" else 1, *(airlines[2] if a[0] in "ABCD" else a)) for a in airlines} | {(None,) * 3: (1, None, None, None)}
    fact, names = tables["gold_fact_flights"], tables["gold_dim_airline"]
    assert names.count() == 5 and fact.count() == fact.select("flight_id").distinct().count() == len(flights)
    by_name = {r["airline_name"]: r["n"] for r in fact.join(names, "airline_id").groupBy("airline_name").agg(F.count("*").alias("n")).collect()}
    assert by_name == {"C": 5, "Same": 3, None: 1}
    assert fact.where("departure_airport_id is null or arrival_airport_id is null").isEmpty()
    assert fact.columns == stars.GOLD_FACT_COLUMNS
