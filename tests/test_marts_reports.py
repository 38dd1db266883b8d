"""Marts, the analysis frame, chart series and analyses, checked against plain Python over
the plain-Python Silver."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction

import pytest

from aerolake.operators import insights, marts, reports
from aerolake.operators.analysis import analysis_frame
from aerolake.operators.silver import silver_from_records
from aerolake.schemas import SILVER_COLUMNS
from aerolake.sources.flight_files import raw_flight_records
from aerolake.sources.tables import read_table
from tests import brute
from tests.helpers import objects_of

AIRPORTS = ["JFK", "LGA", "ISP"]
SEASON = {12: "Winter", 1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring", 5: "Spring",
          6: "Summer", 7: "Summer", 8: "Summer", 9: "Fall", 10: "Fall", 11: "Fall"}
DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    silver = silver_from_records(raw_flight_records(read_table(spark, d, "flight_files"))).select(*SILVER_COLUMNS)
    silver = silver.checkpoint(eager=True)
    return silver, brute.silver(objects_of(d))


def frame_rows(rows):
    out = []
    for r in rows:
        ap = (r["dep_iata"] or "").strip(brute.WHITE).upper() if r["dep_iata"] is not None else None
        if ap not in AIRPORTS or r["flight_date"] is None:
            continue
        status = (r["flight_status"] or "").strip(brute.WHITE).lower()
        d: date = r["flight_date"]
        out.append({
            "airport": ap,
            "airline": r["airline_name"].strip(brute.WHITE) if r["airline_name"] is not None else "Unknown",
            "cancelled": status == "cancelled",
            "date": d,
            "month": d.strftime("%Y-%m"),
            "day": DAYS[d.weekday()],
            "season": SEASON[d.month],
            "delay": float(r["dep_delay"]) if r["dep_delay"] is not None else None,
            "reg": r["aircraft_registration"],
        })
    return out


def test_kpi_by_airport(case):
    silver, rows = case
    got = {r.dep_iata: r for r in marts.kpi_by_airport(silver).collect()}
    sel = [r for r in rows if r["dep_iata"] in AIRPORTS]
    for ap in AIRPORTS:
        mine = [r for r in sel if r["dep_iata"] == ap]
        if not mine:
            assert ap not in got
            continue
        c = sum(1 for r in mine if (r["flight_status"] or "").lower() == "cancelled")
        g = got[ap]
        assert g.total_departures == len(mine)
        assert g.cancelled_flights == c
        assert g.average_departure_delay == pytest.approx(sum(r["dep_delay"] for r in mine) / len(mine))
        assert g.cancellation_rate == pytest.approx(100 * c / len(mine))


def test_kpi_by_airline_and_months(case):
    silver, rows = case
    sel = [r for r in rows if r["dep_iata"] in AIRPORTS]
    by_airline = Counter(r["airline_name"] for r in sel if r["airline_name"] is not None)
    assert {r.airline_name: r.total_departures for r in marts.kpi_by_airline(silver).collect()} == dict(by_airline)
    months = Counter(r["flight_date"].strftime("%Y-%m") if r["flight_date"] else "NaT" for r in sel)
    assert {r.year_month: r.total_departures for r in marts.flights_by_month(silver).collect()} == dict(months)
    pairs = Counter((SEASON[r["flight_date"].month], DAYS[r["flight_date"].weekday()]) for r in sel if r["flight_date"])
    assert {(r.season, r.day_of_week): r.total_departures for r in marts.flights_by_season_day(silver).collect()} == dict(pairs)


def test_fixed_order_series(case):
    silver, rows = case
    af = analysis_frame(silver)
    fr = frame_rows(rows)
    assert af.count() == len(fr)
    dep = [(r.position, r.departure_airport, r.departures) for r in reports.departures_by_airport(af).orderBy("position").collect()]
    assert dep == [(i + 1, a, sum(1 for r in fr if r["airport"] == a)) for i, a in enumerate(AIRPORTS)]
    rates = {r.departure_airport: r.cancellation_rate_pct for r in reports.cancellation_rate_by_airport(af).collect()}
    for a in AIRPORTS:
        n = [r for r in fr if r["airport"] == a]
        assert rates[a] == (pytest.approx(100 * sum(r["cancelled"] for r in n) / len(n)) if n else None)
    seasons = [r.departures for r in reports.departures_by_season(af).orderBy("position").collect()]
    assert seasons == [sum(1 for r in fr if r["season"] == s) for s in ["Winter", "Spring", "Summer", "Fall"]]
    days = [(r.day_label, r.departures) for r in reports.departures_by_day_of_week(af).orderBy("position").collect()]
    assert days == [(d[:3], sum(1 for r in fr if r["day"] == d)) for d in DAYS]
    total = sum(x for _, x in days)
    assert total == len(fr) == sum(r.departures for r in reports.departures_by_month(af).collect())


def _half_even(q: Fraction) -> float:
    """The multiple of 0.01 nearest to q, exact halves to the even digit."""
    scaled = q * 100
    lo = scaled.numerator // scaled.denominator
    rest = scaled - lo
    up = rest > Fraction(1, 2) or (rest == Fraction(1, 2) and lo % 2 == 1)
    return (lo + (1 if up else 0)) / 100


def test_kpi_summary_and_top_airlines(case):
    silver, rows = case
    af = analysis_frame(silver)
    fr = frame_rows(rows)
    k = reports.kpi_summary(af).first()
    c = sum(r["cancelled"] for r in fr)
    assert (k.total_departures, k.total_cancellations) == (len(fr), c)
    assert k.overall_cancellation_rate_pct == _half_even(Fraction(100 * c, len(fr)))
    delays = [int(r["delay"]) for r in fr if r["delay"] is not None]
    assert k.avg_departure_delay_min == _half_even(Fraction(sum(delays), len(delays)))
    counts = Counter(r["airline"] for r in fr)
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.airline, r.departures) for r in reports.top_airlines(af).orderBy("position").collect()]
    assert got == expected


def test_exact_half_even_rounding(spark):
    from pyspark.sql import functions as F

    from aerolake.functions.numbers import exact_round_half_even

    df = spark.createDataFrame([(1, 8), (3, 8), (5, 8), (-5, 8), (1, 3), (2, 3), (0, 0)], "n long, d long")
    got = [r[0] for r in df.select(exact_round_half_even(F.col("n"), F.col("d"))).collect()]
    assert got == [0.12, 0.38, 0.62, -0.62, 0.33, 0.67, None]


def test_analyses_against_plain_python(case):
    silver, rows = case
    af = analysis_frame(silver)
    fr = frame_rows(rows)
    # Scorecard and pivot.
    pairs = Counter((r["airport"], r["airline"]) for r in fr)
    got = {(r.departure_airport, r.airline): r.departures for r in insights.airline_airport_scorecard(af).collect()}
    assert got == dict(pairs)
    pivot = {r.airline: (r.jfk, r.lga, r.isp, r.total) for r in insights.airline_airport_pivot(af).collect()}
    for airline in {a for _, a in pairs}:
        v = tuple(pairs.get((ap, airline), 0) for ap in AIRPORTS)
        assert pivot[airline] == (*v, sum(v))
    # Cube: every subtotal level.
    cube = {(r.departure_airport, r.month): r.departures for r in insights.traffic_rollup(af).collect()}
    assert cube[(None, None)] == len(fr)
    for ap in {r["airport"] for r in fr}:
        assert cube[(ap, None)] == sum(1 for r in fr if r["airport"] == ap)
    for m in {r["month"] for r in fr}:
        assert cube[(None, m)] == sum(1 for r in fr if r["month"] == m)
    # Weekday versus weekend.
    wk = {r.day_type: (r.departures, r.days) for r in insights.weekday_vs_weekend(af).collect()}
    we = [r for r in fr if r["date"].weekday() >= 5]
    wd = [r for r in fr if r["date"].weekday() < 5]
    assert wk == {"weekend": (len(we), len({r["date"] for r in we})), "weekday": (len(wd), len({r["date"] for r in wd}))}
    # Peak days with shared ranks.
    per_day = Counter((r["airport"], r["date"]) for r in fr)
    got_peaks = {(r.departure_airport, r.period): r.rank for r in insights.peak_periods(af, 3).collect()}
    for (ap, d), n in per_day.items():
        rank = 1 + sum(1 for (a2, _), m in per_day.items() if a2 == ap and m > n)
        assert ((ap, d.isoformat()) in got_peaks) == (rank <= 3)
        if rank <= 3:
            assert got_peaks[(ap, d.isoformat())] == rank
    # Aircraft activity.
    act = defaultdict(set)
    cnt = Counter()
    for r in fr:
        k = (r["airline"], r["airport"], r["reg"])
        act[k].add(r["date"])
        cnt[k] += 1
    got_act = {(r.airline, r.departure_airport, r.aircraft_registration): (r.departures, r.days) for r in insights.aircraft_activity(af).collect()}
    assert got_act == {k: (cnt[k], len(v)) for k, v in act.items()}


def test_growth_fills_gaps_and_rollups(case):
    silver, rows = case
    af = analysis_frame(silver)
    fr = frame_rows(rows)
    growth = insights.traffic_growth(af).collect()
    for ap in {r["airport"] for r in fr}:
        months = sorted(r.month for r in growth if r.departure_airport == ap)
        seen = sorted({r["month"] for r in fr if r["airport"] == ap})
        assert months[0] == seen[0] and months[-1] == seen[-1]
        y0, m0 = map(int, seen[0].split("-"))
        y1, m1 = map(int, seen[-1].split("-"))
        assert len(months) == (y1 - y0) * 12 + (m1 - m0) + 1
    arr = {(r.airport, r.month): (r.departures, r.arrivals) for r in insights.arrivals_vs_departures(silver).collect()}
    exp = Counter()
    for r in rows:
        if r["flight_date"] is None:
            continue
        m = r["flight_date"].strftime("%Y-%m")
        for role, code in (("d", r["dep_iata"]), ("a", r["arr_iata"])):
            c = code.strip(brute.WHITE).upper() if code is not None else None
            if c in AIRPORTS:
                exp[(c, m, role)] += 1
    keys = {(a, m) for a, m, _ in exp}
    assert arr == {k: (exp[(*k, "d")], exp[(*k, "a")]) for k in keys}


def test_percentiles_within_rank_tolerance(case):
    silver, rows = case
    got = insights.arrival_delay_percentiles(silver).collect()
    for g in got:
        vals = sorted(r["arr_delay"] for r in rows if r["dep_iata"] is not None and r["dep_iata"].strip(brute.WHITE).upper() == g.departure_airport)
        assert g.rows == len(vals)
        import math

        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            target = math.ceil(q * len(vals))
            assert sum(1 for x in vals if x < v) <= target + 0.01 * len(vals)
            assert sum(1 for x in vals if x <= v) >= target - 0.01 * len(vals)


def test_added_analyses(case):
    silver, rows = case
    got = {(r.departure_airport, r.airline): (r.flights, r.departed, r.on_time) for r in insights.on_time_performance(silver).collect()}
    exp = Counter()
    for r in rows:
        ap = r["dep_iata"].strip(brute.WHITE).upper() if r["dep_iata"] is not None else None
        if ap not in AIRPORTS or r["flight_date"] is None:
            continue
        airline = r["airline_name"].strip(brute.WHITE) if r["airline_name"] is not None else "Unknown"
        exp[(ap, airline, "n")] += 1
        if r["dep_actual"] is not None:
            exp[(ap, airline, "d")] += 1
            exp[(ap, airline, "o")] += r["dep_delay"] <= 15
    keys = {(a, b) for a, b, _ in exp}
    assert got == {k: (exp[(*k, "n")], exp[(*k, "d")], exp[(*k, "o")]) for k in keys}
    af = analysis_frame(silver)
    fr = frame_rows(rows)
    util = {r.aircraft_registration: (r.flights, r.active_days, r.airports_served) for r in insights.aircraft_utilization(af).collect()}
    regs = {r["reg"] for r in fr if r["reg"] is not None}
    assert util == {
        g: (
            sum(1 for r in fr if r["reg"] == g),
            len({r["date"] for r in fr if r["reg"] == g}),
            len({r["airport"] for r in fr if r["reg"] == g}),
        )
        for g in regs
    }
