"""Jobs whose result SQL can state, compared with DuckDB running that SQL over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from aerolake.operators import analysis, conformed, incremental, insights, marts, outcomes, quality, reports, rotations, stars
from aerolake.operators import silver as silver_ops
from aerolake.plans import ingest_jobs, silver_jobs, star_jobs, stream_jobs
from aerolake.streaming import status_history, survivors
from aerolake.sources import objects as obj
from aerolake.sources import compaction, polls

TABLES = ["flight_files", "flight_polls", "landed_objects", "airports", "aircraft_registry"]

# Job → the reference SQL that states its result.
CASES = {
    "object_manifest": (ingest_jobs.object_manifest, obj.OBJECT_MANIFEST_SQL),
    "ingest_plan": (ingest_jobs.ingest_plan, obj.INGEST_PLAN_SQL),
    "ingest_outcome_summary": (ingest_jobs.ingest_outcome_summary, obj.INGEST_OUTCOME_SUMMARY_SQL),
    "storage_inventory": (ingest_jobs.storage_inventory, obj.STORAGE_INVENTORY_SQL),
    "verify_landing": (ingest_jobs.verify_landing, obj.VERIFY_LANDING_SQL),
    "poll_feed_records": (lambda s, d: polls.poll_records(s.read.parquet(os.path.join(d, "flight_polls.parquet"))).dropDuplicates(["poll_id"]), polls.POLL_FEED_RECORDS_SQL),
    "late_poll_profile": (lambda s, d: polls.late_poll_profile(s.read.parquet(os.path.join(d, "flight_polls.parquet"))), polls.LATE_POLL_PROFILE_SQL),
    "raw_flight_records": (silver_jobs.raw_records, silver_ops.RAW_FLIGHT_RECORDS_SQL),
    "malformed_file_quarantine": (silver_jobs.malformed_file_quarantine, silver_ops.MALFORMED_FILE_QUARANTINE_SQL),
    "incomplete_record_quarantine": (silver_jobs.incomplete_record_quarantine, silver_ops.INCOMPLETE_RECORD_QUARANTINE_SQL),
    "duplicate_poll_resolution": (silver_jobs.duplicate_poll_resolution, silver_ops.DUPLICATE_POLL_RESOLUTION_SQL),
    "bronze_to_silver": (silver_jobs.silver, silver_ops.BRONZE_TO_SILVER_SQL),
    "cleaning_audit": (silver_jobs.cleaning_audit_job, silver_ops.CLEANING_AUDIT_SQL),
    "kpi_by_airport": (silver_jobs.kpi_by_airport, marts.KPI_BY_AIRPORT_SQL),
    "kpi_by_airline": (silver_jobs.kpi_by_airline, marts.KPI_BY_AIRLINE_SQL),
    "flights_by_month": (silver_jobs.flights_by_month, marts.FLIGHTS_BY_MONTH_SQL),
    "flights_by_season_day": (silver_jobs.flights_by_season_day, marts.FLIGHTS_BY_SEASON_DAY_SQL),
    "analysis_frame": (silver_jobs.analysis_frame_job, analysis.ANALYSIS_FRAME_SQL),
    "departures_by_airport": (silver_jobs.departures_by_airport, reports.DEPARTURES_BY_AIRPORT_SQL),
    "cancellation_rate_by_airport": (silver_jobs.cancellation_rate_by_airport, reports.CANCELLATION_RATE_BY_AIRPORT_SQL),
    "average_delay_by_airport": (silver_jobs.average_delay_by_airport, reports.AVERAGE_DELAY_BY_AIRPORT_SQL),
    "top_airlines": (silver_jobs.top_airlines, reports.TOP_AIRLINES_SQL),
    "departures_by_month": (silver_jobs.departures_by_month, reports.DEPARTURES_BY_MONTH_SQL),
    "highest_cancellation_airlines": (silver_jobs.highest_cancellation_airlines, reports.HIGHEST_CANCELLATION_AIRLINES_SQL),
    "departures_by_season": (silver_jobs.departures_by_season, reports.DEPARTURES_BY_SEASON_SQL),
    "departures_by_day_of_week": (silver_jobs.departures_by_day_of_week, reports.DEPARTURES_BY_DAY_OF_WEEK_SQL),
    "kpi_summary": (silver_jobs.kpi_summary, reports.KPI_SUMMARY_SQL),
    "produce_reports": (lambda s, d: reports.produce_reports(silver_jobs.frame(s, d)), reports.PRODUCE_REPORTS_SQL),
    "traffic_growth": (silver_jobs.traffic_growth, insights.TRAFFIC_GROWTH_SQL),
    "cancellations_over_time": (silver_jobs.cancellations_over_time, insights.CANCELLATIONS_OVER_TIME_SQL),
    "weekday_vs_weekend": (silver_jobs.weekday_vs_weekend, insights.WEEKDAY_VS_WEEKEND_SQL),
    "cancellation_extremes": (silver_jobs.cancellation_extremes, insights.CANCELLATION_EXTREMES_SQL),
    "aircraft_activity": (silver_jobs.aircraft_activity, insights.AIRCRAFT_ACTIVITY_SQL),
    "traffic_concentration": (silver_jobs.traffic_concentration, insights.TRAFFIC_CONCENTRATION_SQL),
    "traffic_concentration_slices": (silver_jobs.traffic_concentration_slices, insights.TRAFFIC_CONCENTRATION_SLICES_SQL),
    "busiest_weeks": (stream_jobs.busiest_weeks, insights.BUSIEST_WEEKS_SQL),
    "aircraft_rotations": (stream_jobs.aircraft_rotations, rotations.AIRCRAFT_ROTATIONS_SQL),
    "conformed_gold_star": (star_jobs.conformed_gold_star, conformed.CONFORMED_GOLD_STAR_SQL),
    "traffic_share": (silver_jobs.traffic_share, insights.TRAFFIC_SHARE_SQL),
    "arrivals_vs_departures": (silver_jobs.arrivals_vs_departures, insights.ARRIVALS_VS_DEPARTURES_SQL),
    "monthly_airport_scorecard": (silver_jobs.monthly_airport_scorecard, insights.MONTHLY_AIRPORT_SCORECARD_SQL),
    "airline_monthly_trend": (silver_jobs.airline_monthly_trend, insights.AIRLINE_MONTHLY_TREND_SQL),
    "route_delay_profile": (silver_jobs.route_delay_profile, insights.ROUTE_DELAY_PROFILE_SQL),
    "airline_airport_pivot": (silver_jobs.airline_airport_pivot, insights.AIRLINE_AIRPORT_PIVOT_SQL),
    "traffic_rollup": (silver_jobs.traffic_rollup, insights.TRAFFIC_ROLLUP_SQL),
    "aircraft_coverage_by_airline": (silver_jobs.aircraft_coverage_by_airline, insights.AIRCRAFT_COVERAGE_BY_AIRLINE_SQL),
    "quality_profile": (silver_jobs.quality_profile, insights.QUALITY_PROFILE_SQL),
    "traffic_by_period": (silver_jobs.traffic_by_period, insights.TRAFFIC_BY_PERIOD_SQL),
    "peak_periods": (silver_jobs.peak_periods, insights.PEAK_PERIODS_SQL),
    "airline_airport_scorecard": (silver_jobs.airline_airport_scorecard, insights.AIRLINE_AIRPORT_SCORECARD_SQL),
    "busiest_airlines_per_airport": (silver_jobs.busiest_airlines_per_airport, insights.BUSIEST_AIRLINES_PER_AIRPORT_SQL),
    "on_time_performance": (silver_jobs.on_time_performance, insights.ON_TIME_PERFORMANCE_SQL),
    "aircraft_utilization": (silver_jobs.aircraft_utilization, insights.AIRCRAFT_UTILIZATION_SQL),
    "quarterly_airline_traffic": (silver_jobs.quarterly_airline_traffic, insights.QUARTERLY_AIRLINE_TRAFFIC_SQL),
    "curated_dim_date": (star_jobs.curated_dim_date, stars.CURATED_DIM_DATE_SQL),
    "curated_dim_airline": (star_jobs.curated_dim_airline, stars.CURATED_DIM_AIRLINE_SQL),
    "curated_dim_aircraft": (star_jobs.curated_dim_aircraft, stars.CURATED_DIM_AIRCRAFT_SQL),
    "curated_dim_airport": (star_jobs.curated_dim_airport, stars.CURATED_DIM_AIRPORT_SQL),
    "curated_fact_flights": (star_jobs.curated_fact_flights, stars.CURATED_FACT_FLIGHTS_SQL),
    "gold_dim_date": (star_jobs.gold_dim_date, stars.GOLD_DIM_DATE_SQL),
    "gold_dim_airport": (star_jobs.gold_dim_airport, stars.GOLD_DIM_AIRPORT_SQL),
    "gold_dim_airline": (star_jobs.gold_dim_airline, stars.GOLD_DIM_AIRLINE_SQL),
    "gold_dim_aircraft": (star_jobs.gold_dim_aircraft, stars.GOLD_DIM_AIRCRAFT_SQL),
    "gold_fact_flights": (star_jobs.gold_fact_flights, stars.GOLD_FACT_FLIGHTS_SQL),
    "gold_fanout_report": (star_jobs.gold_fanout_report, stars.GOLD_FANOUT_REPORT_SQL),
    "build_curated_star": (star_jobs.build_curated_star, stars.BUILD_CURATED_STAR_SQL),
    "reports_from_gold_star": (star_jobs.reports_from_gold_star, stars.REPORTS_FROM_GOLD_STAR_SQL),
    "build_gold_layer": (star_jobs.build_gold_layer, stars.BUILD_GOLD_LAYER_SQL),
    "publish_warehouse": (lambda s, d: star_jobs.publish_warehouse(s, d, database="wh_publish_test"), stars.PUBLISH_WAREHOUSE_SQL),
    "reports_from_curated_star": (
        lambda s, d: star_jobs.reports_from_curated_star(s, d, database="wh_reports_test"),
        stars.REPORTS_FROM_CURATED_STAR_SQL,
    ),
    "load_analysis": (
        lambda s, d: silver_jobs.analysis_from_storage(s, d, database="wh_analysis_test"),
        stars.ANALYSIS_FROM_STORAGE_SQL,
    ),
    "code_consistency_check": (star_jobs.code_consistency_check, quality.CODE_CONSISTENCY_CHECK_SQL),
    "enrich_airport_dimension": (star_jobs.enrich_airport_dimension, quality.ENRICH_AIRPORT_DIMENSION_SQL),
    "enrich_aircraft_dimension": (star_jobs.enrich_aircraft_dimension, quality.ENRICH_AIRCRAFT_DIMENSION_SQL),
    "star_constraint_check": (star_jobs.star_constraint_check, quality.STAR_CONSTRAINT_CHECK_SQL),
    "refresh_from_poll_stream": (stream_jobs.refresh_from_poll_stream, survivors.REFRESH_FROM_POLL_STREAM_SQL),
    "poll_stream_latest_state": (stream_jobs.poll_stream_latest_state, survivors.POLL_STREAM_LATEST_STATE_SQL),
    "live_kpi_by_airport": (stream_jobs.live_kpi_by_airport, survivors.LIVE_KPI_BY_AIRPORT_SQL),
    "live_airport_board": (stream_jobs.live_airport_board, survivors.LIVE_AIRPORT_BOARD_SQL),
    "file_stream_ingest": (stream_jobs.file_stream_ingest, silver_ops.RAW_FLIGHT_RECORDS_SQL),
    "flight_status_history": (stream_jobs.flight_status_history, status_history.FLIGHT_STATUS_HISTORY_SQL),
    "flight_outcomes": (stream_jobs.flight_outcomes, outcomes.FLIGHT_OUTCOMES_SQL),
    "scheduled_refresh": (stream_jobs.scheduled_refresh, stream_jobs.SCHEDULED_REFRESH_SQL),
    "reconcile_layers": (star_jobs.reconcile_layers, quality.RECONCILE_LAYERS_SQL),
    "compact_bronze": (ingest_jobs.compact_bronze, compaction.COMPACT_BRONZE_SQL),
    "repair_bronze": (ingest_jobs.repair_bronze, obj.REPAIR_BRONZE_SQL),
    "incremental_warehouse_refresh": (
        lambda s, d: stream_jobs.incremental_warehouse_refresh(s, d, database="wh_incremental_test"),
        incremental.INCREMENTAL_WAREHOUSE_REFRESH_SQL,
    ),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dirs(request, data_root):
    d = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(d, t + '.parquet')}')")
    return d, con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, dirs, name):
    d, con = dirs
    job, sql = CASES[name]
    df = job(spark, d)
    cur = con.execute(sql)
    assert [c[0] for c in cur.description] == df.columns
    exp = sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=repr)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    assert len(got) == len(exp)
    assert got == exp
