"""Jobs from landed flight files to Silver, its audits and everything computed from it."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.operators import insights, marts, reports
from aerolake.operators.analysis import ANALYSIS_COLUMNS, analysis_frame, column_key, normalize_columns
from aerolake.operators.silver import (
    cleaning_audit,
    duplicate_resolution,
    incomplete_records,
    is_complete,
    silver_from_records,
)
from aerolake.schemas import SILVER_COLUMNS, SILVER_SCHEMA, SILVER_TYPES
from aerolake.session import scratch_path
from aerolake.sources.flight_files import parse_objects, raw_flight_records, records_of
from aerolake.sources.tables import read_table

log = logging.getLogger(__name__)


def flight_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_files")


def raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw flight records of the accepted landed objects."""
    return raw_flight_records(flight_files(spark, tables_dir))


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver, computed lazily from the landed flight files."""
    return silver_from_records(raw_records(spark, tables_dir)).select(*SILVER_COLUMNS)


def malformed_file_quarantine(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Objects rejected whole (name, size), as the Silver build leaves them in quarantine."""
    quarantine_path = quarantine_path or scratch_path(spark, "quarantine")
    build_silver(spark, tables_dir, quarantine_path=quarantine_path)
    return spark.read.parquet(quarantine_path)


def incomplete_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incomplete_records(raw_records(spark, tables_dir))


def duplicate_poll_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_resolution(raw_records(spark, tables_dir))


def cleaning_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning_audit(flight_files(spark, tables_dir), raw_records(spark, tables_dir))


def build_silver(
    spark: SparkSession,
    tables_dir: str,
    silver_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Build Silver from the landed files: quarantine rejects, overwrite Silver, log the audit.

    The files are parsed once, into a work table that both the quarantine and Silver
    are written from; the audit counts are observed during those writes.
    """
    silver_path = silver_path or scratch_path(spark, "silver")
    quarantine_path = quarantine_path or scratch_path(spark, "quarantine")
    parsed_path = scratch_path(spark, "parsed")
    listed, loaded, kept = Observation("listed"), Observation("loaded"), Observation("kept")
    files = flight_files(spark, tables_dir).observe(listed, F.count(F.lit(1)).alias("files"))
    parse_objects(files).drop("content").write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    parsed.where(~F.col("accepted")).select("name", "size").write.mode("overwrite").parquet(quarantine_path)
    raw = records_of(parsed).observe(
        loaded, F.count(F.lit(1)).alias("records"), F.count_if(~is_complete()).alias("incomplete")
    )
    out = silver_from_records(raw).select(*SILVER_COLUMNS).observe(kept, F.count(F.lit(1)).alias("kept"))
    write_silver(out, silver_path)
    counts = {**listed.get, **loaded.get, **kept.get}
    counts["duplicates"] = counts["records"] - counts["incomplete"] - counts["kept"]
    log.info("cleaning audit: %s", counts)
    return read_silver(spark, silver_path).select(*SILVER_COLUMNS)


def silver_csv_round_trip(spark: SparkSession, tables_dir: str, csv_path: str | None = None) -> DataFrame:
    """Write Silver as one header CSV folder and read it back with Silver's schema."""
    csv_path = csv_path or scratch_path(spark, "silver-csv")
    write_silver_csv(silver(spark, tables_dir), csv_path)
    return read_silver_csv(spark, csv_path)


_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "nullValue": "\u0000null",
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_silver_csv(df: DataFrame, path: str) -> None:
    """Silver as header CSV for interchange: nulls and empty text stay distinct, instants keep their offset."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_silver_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read interchange CSV back with Silver's explicit schema (no type inference)."""
    return spark.read.schema(SILVER_SCHEMA).options(**_CSV_OPTIONS, mode="FAILFAST").csv(path)


def write_silver(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite Silver at `path` as Parquet (storage) or header CSV (interchange).

    Parquet is partitioned by `flight_month` ('yyyy-MM', 'unknown' without a date), so
    readers that slice by month prune whole folders and a month can be rewritten alone.
    """
    if fmt == "csv":
        write_silver_csv(df, path)
    elif fmt == "parquet":
        month = F.coalesce(F.date_format("flight_date", "yyyy-MM"), F.lit("unknown"))
        # One writer for each month, or several where a month is large.
        df.withColumn("flight_month", month).hint("rebalance", "flight_month").write.mode("overwrite").partitionBy("flight_month").parquet(path)
    else:
        raise ValueError("fmt must be 'parquet' or 'csv'")


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read stored Silver with its schema: a CSV folder (by name) or month-partitioned Parquet.

    Parquet Silver keeps its `flight_month` partition column; filter on it to prune.
    """
    if path.rstrip("/").endswith(".csv"):
        return read_silver_csv(spark, path)
    return spark.read.schema(SILVER_SCHEMA).parquet(path)


def read_stored_flights(spark: SparkSession, path: str) -> DataFrame:
    """A stored flat table, Parquet or header CSV by its files' names, with normalised column names.

    CSV columns named like Silver's get Silver's types.
    """
    name = F.lower(F.element_at(F.split("path", "/"), -1))
    # Some writers give Parquet files names without an extension.
    form = F.when(name.rlike(r"\.csv(\.\w+)?$"), "csv").when(name.rlike(r"\.parquet$|^[^.]+$"), "parquet").otherwise("unknown")
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    except AnalysisException as e:
        raise ValueError(f"{path} is neither a database nor a readable folder") from e
    forms = sorted(r[0] for r in files.select(form).distinct().collect())
    if forms == ["parquet"]:
        return normalize_columns(spark.read.parquet(path))
    if forms != ["csv"]:
        raise ValueError(f"{path} must hold either Parquet or CSV files, not {forms or 'nothing'}")
    names = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    schema = T.StructType([T.StructField(n, SILVER_TYPES.get(column_key(n), T.StringType())) for n in names])
    return normalize_columns(spark.read.schema(schema).options(**_CSV_OPTIONS, mode="FAILFAST").csv(path))


def load_analysis(spark: SparkSession, source: str) -> DataFrame:
    """The analysis frame from a source: a catalog database holding a star (its fact and
    dimensions are found by alias names and re-joined), or a stored Silver table.

    Column names may differ in case, outer white space, and spaces or dots for underscores.
    A source that cannot be read, or lacks a fact table or a needed column, is an error.
    """
    from aerolake.plans.star_jobs import denormalize_star, resolve_star

    if "/" not in source and spark.catalog.databaseExists(source):
        found = resolve_star(spark, source)

        def table(role: str) -> DataFrame | None:
            return normalize_columns(spark.table(f"{source}.{found[role]}")) if found[role] else None

        return analysis_frame(denormalize_star(table("fact"), table("airport"), table("airline"), table("date")))
    return analysis_frame(read_stored_flights(spark, source))


def analysis_from_storage(spark: SparkSession, tables_dir: str, database: str = "warehouse") -> DataFrame:
    """Store Silver as Parquet, as CSV and as a published star, and stack the frames loaded from each."""
    from aerolake.operators.stars import curated_star
    from aerolake.plans.star_jobs import publish_tables

    sources = {"parquet": scratch_path(spark, "silver"), "csv": scratch_path(spark, "silver-csv"), "star": database}
    write_silver(silver(spark, tables_dir), sources["parquet"])
    stored = read_silver(spark, sources["parquet"]).select(*SILVER_COLUMNS)
    write_silver_csv(stored, sources["csv"])
    publish_tables(spark, curated_star(stored), database, scratch_path(spark, "warehouse"))
    columns = [c for c in ANALYSIS_COLUMNS if c not in ("src_file", "src_pos")]
    frames = [load_analysis(spark, at).select(F.lit(form).alias("source"), *columns) for form, at in sources.items()]
    return reduce(DataFrame.unionAll, frames)


# Marts -----------------------------------------------------------------------------


def kpi_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.kpi_by_airport(silver(spark, tables_dir))


def kpi_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.kpi_by_airline(silver(spark, tables_dir))


def flights_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.flights_by_month(silver(spark, tables_dir))


def flights_by_season_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.flights_by_season_day(silver(spark, tables_dir))


# Analysis frame and reports ---------------------------------------------------------


def frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis frame over Silver (with the row's aircraft registration)."""
    return analysis_frame(silver(spark, tables_dir))


def analysis_frame_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frame(spark, tables_dir).select(*ANALYSIS_COLUMNS)


def departures_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.departures_by_airport(frame(spark, tables_dir))


def cancellation_rate_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cancellation_rate_by_airport(frame(spark, tables_dir))


def average_delay_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.average_delay_by_airport(frame(spark, tables_dir))


def top_airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_airlines(frame(spark, tables_dir))


def departures_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.departures_by_month(frame(spark, tables_dir))


def highest_cancellation_airlines(spark: SparkSession, tables_dir: str, min_flights: int = 2000) -> DataFrame:
    return reports.highest_cancellation_airlines(frame(spark, tables_dir), min_flights)


def departures_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.departures_by_season(frame(spark, tables_dir))


def departures_by_day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.departures_by_day_of_week(frame(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_summary(frame(spark, tables_dir))


def produce_reports(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, min_flights: int = 2000
) -> DataFrame:
    """Every chart series and the KPI row; each series is also written as its own table.

    The frame is reduced once to the (small) report base, so the nine series do not
    re-read the flight rows.
    """
    base = reports.report_base(frame(spark, tables_dir)).checkpoint(eager=True)
    return write_reports(base, output_dir or scratch_path(spark, "reports"), min_flights)


def write_reports(af: DataFrame, output_dir: str, min_flights: int = 2000) -> DataFrame:
    """Write every series (one folder per chart, `report=<name>`) and the KPI row as CSV.

    The series are stacked and written in one job, partitioned by report, so each
    chart still gets its own output; the stacked table is returned from what was written.
    """
    spark = af.sparkSession
    root = output_dir.rstrip("/")
    stacked = reports.produce_reports(af, min_flights)
    stacked.coalesce(1).write.mode("overwrite").partitionBy("report").parquet(f"{root}/series")
    reports.kpi_summary(af).coalesce(1).write.mode("overwrite").option("header", "true").csv(f"{root}/kpi_summary_csv")
    return spark.read.parquet(f"{root}/series").select("report", "label", "position", "value")


# Analyses ----------------------------------------------------------------------------


def traffic_growth(spark, tables_dir):
    return insights.traffic_growth(frame(spark, tables_dir))


def cancellations_over_time(spark, tables_dir, grain: str = "month"):
    return insights.cancellations_over_time(frame(spark, tables_dir), grain)


def weekday_vs_weekend(spark, tables_dir):
    return insights.weekday_vs_weekend(frame(spark, tables_dir))


def cancellation_extremes(spark, tables_dir, min_flights: int = 2000, n: int = 5):
    return insights.cancellation_extremes(frame(spark, tables_dir), min_flights, n)


def aircraft_activity(spark, tables_dir):
    return insights.aircraft_activity(frame(spark, tables_dir))


def traffic_concentration(spark, tables_dir, **slices):
    return insights.traffic_concentration(silver(spark, tables_dir), read_table(spark, tables_dir, "airports"), **slices)


def traffic_concentration_slices(spark, tables_dir, **filters):
    return insights.traffic_concentration_slices(silver(spark, tables_dir), read_table(spark, tables_dir, "airports"), **filters)


def traffic_share(spark, tables_dir):
    return insights.traffic_share(frame(spark, tables_dir))


def monthly_airport_scorecard(spark, tables_dir):
    return insights.monthly_airport_scorecard(silver(spark, tables_dir))


def airline_monthly_trend(spark, tables_dir):
    return insights.airline_monthly_trend(frame(spark, tables_dir))


def route_delay_profile(spark, tables_dir):
    return insights.route_delay_profile(silver(spark, tables_dir))


def airline_airport_pivot(spark, tables_dir):
    return insights.airline_airport_pivot(frame(spark, tables_dir))


def traffic_rollup(spark, tables_dir):
    return insights.traffic_rollup(frame(spark, tables_dir))


def aircraft_coverage_by_airline(spark, tables_dir):
    return insights.aircraft_coverage_by_airline(
        silver(spark, tables_dir), read_table(spark, tables_dir, "aircraft_registry")
    )


def quality_profile(spark, tables_dir, outlier_minutes: int = 1440):
    return insights.quality_profile(silver(spark, tables_dir), outlier_minutes)


def arrival_delay_percentiles(spark, tables_dir):
    return insights.arrival_delay_percentiles(silver(spark, tables_dir))


def sliced_kpis(spark, tables_dir, **filters):
    return insights.sliced_kpis(frame(spark, tables_dir), **filters)


def traffic_by_period(spark, tables_dir, grain: str = "month", by: str = "airport"):
    return insights.traffic_by_period(frame(spark, tables_dir), grain, by)


def peak_periods(spark, tables_dir, n: int = 5, grain: str = "day"):
    return insights.peak_periods(frame(spark, tables_dir), n, grain)


def quarterly_airline_traffic(spark, tables_dir):
    """Departures and cancellations per airline and calendar quarter ('yyyy-Qn')."""
    return insights.traffic_by_period(frame(spark, tables_dir), grain="quarter", by="airline")


def airline_airport_scorecard(spark, tables_dir):
    return insights.airline_airport_scorecard(frame(spark, tables_dir))


def busiest_airlines_per_airport(spark, tables_dir, n: int = 5):
    return insights.busiest_airlines_per_airport(frame(spark, tables_dir), n)


def arrivals_vs_departures(spark, tables_dir):
    return insights.arrivals_vs_departures(silver(spark, tables_dir))


def on_time_performance(spark, tables_dir, threshold_minutes: int = 15):
    return insights.on_time_performance(silver(spark, tables_dir), threshold_minutes=threshold_minutes)


def aircraft_utilization(spark, tables_dir):
    return insights.aircraft_utilization(frame(spark, tables_dir))
