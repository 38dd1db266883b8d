"""Properties that hold whatever the data or the cluster layout."""

from __future__ import annotations

import os
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerolake.functions.numbers import exact_round_half_even
from aerolake.plans import silver_jobs, star_jobs


def _half_even(num: int, den: int) -> float:
    q = Fraction(num, den) * 100
    lo = q.numerator // q.denominator
    rest = q - lo
    up = rest > Fraction(1, 2) or (rest == Fraction(1, 2) and lo % 2 == 1)
    return (lo + (1 if up else 0)) / 100


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=300))
def test_half_even_rounding_matches_exact_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(exact_round_half_even(F.col("n"), F.col("d"))).collect()]
    assert got == [_half_even(n, d) for n, d in pairs]


def test_results_do_not_depend_on_partition_count(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            kpis = sorted(tuple(r) for r in silver_jobs.kpi_by_airport(spark, d).collect())
            fact = sorted(tuple(r) for r in star_jobs.curated_fact_flights(spark, d).select("flight_id", "date_id", "airline_id", "departure_airport_id").collect())
            results.append((kpis, fact))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_series_add_up_to_the_kpi_row(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    rep = {(r.report, r.label): r.value for r in silver_jobs.produce_reports(spark, d).collect()}
    total = rep[("kpi_summary", "total_departures")]
    for report in ("departures_by_airport", "departures_by_month", "departures_by_season", "departures_by_day_of_week"):
        assert sum(v for (name, _), v in rep.items() if name == report) == total
