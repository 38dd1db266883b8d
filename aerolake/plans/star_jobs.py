"""Jobs that build, write, publish, check and report from the two stars."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import conformed, quality, stars
from aerolake.operators.analysis import analysis_frame
from aerolake.operators.reports import produce_reports
from aerolake.plans.silver_jobs import silver
from aerolake.session import scratch_path
from aerolake.sources.tables import read_table
from aerolake.streaming.partitions import PartitionedTables

log = logging.getLogger(__name__)


# Single tables ---------------------------------------------------------------------------


def curated_dim_date(spark, tables_dir):
    return stars.curated_dim_date(silver(spark, tables_dir))


def curated_dim_airline(spark, tables_dir):
    return stars.curated_dim_airline(silver(spark, tables_dir))


def curated_dim_aircraft(spark, tables_dir):
    return stars.curated_dim_aircraft(silver(spark, tables_dir))


def curated_dim_airport(spark, tables_dir):
    return stars.curated_dim_airport(silver(spark, tables_dir))


def curated_fact_flights(spark, tables_dir):
    return stars.curated_star(silver(spark, tables_dir))["fact_flights"]


def gold_dim_date(spark, tables_dir):
    return stars.gold_dim_date(silver(spark, tables_dir))


def gold_dim_airport(spark, tables_dir):
    return stars.gold_dim_airport(silver(spark, tables_dir))


def gold_dim_airline(spark, tables_dir):
    return stars.gold_dim_airline(silver(spark, tables_dir))


def gold_dim_aircraft(spark, tables_dir):
    return stars.gold_dim_aircraft(silver(spark, tables_dir))


def gold_fact_flights(spark, tables_dir):
    return stars.gold_star(silver(spark, tables_dir))["gold_fact_flights"]


def gold_fanout_report(spark, tables_dir):
    s = silver(spark, tables_dir).checkpoint(eager=True)
    return stars.gold_fanout(s, stars.gold_dims(s))


def code_consistency_check(spark, tables_dir):
    return quality.code_consistency(silver(spark, tables_dir))


def enrich_airport_dimension(spark, tables_dir):
    return quality.enrich_airport_dimension(
        stars.curated_dim_airport(silver(spark, tables_dir)), read_table(spark, tables_dir, "airports")
    )


def enrich_aircraft_dimension(spark, tables_dir):
    return quality.enrich_aircraft_dimension(
        stars.curated_dim_aircraft(silver(spark, tables_dir)), read_table(spark, tables_dir, "aircraft_registry")
    )


def star_constraint_check(spark, tables_dir):
    """Declared-key violations of both stars, built once from one Silver checkpoint."""
    placed = stars.place_silver(silver(spark, tables_dir))
    curated = stars.curated_star_from_placed(placed)
    gold = stars.gold_star_from_placed(placed)
    return quality.star_constraints("curated", curated).unionByName(quality.star_constraints("gold", gold))


# Writing jobs ----------------------------------------------------------------------------


def write_tables(tables: dict[str, DataFrame], output_dir: str) -> DataFrame:
    """Overwrite each named table under `output_dir` (independent writes run side by side);
    return (table_name, row_count) of what was written."""
    from aerolake.operators.ids import run_concurrently

    spark = next(iter(tables.values())).sparkSession

    def writer(name: str, df: DataFrame):
        def run() -> int:
            path = f"{output_dir.rstrip('/')}/{name}"
            df.write.mode("overwrite").parquet(path)
            return spark.read.parquet(path).count()

        return run

    counts = run_concurrently({name: writer(name, df) for name, df in tables.items()})
    return spark.createDataFrame([(name, counts[name]) for name in tables], "table_name string, row_count bigint")


def build_curated_star(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and write the curated star from Silver and reconcile row counts.

    A fact whose row count differs from Silver's is logged as a warning, not an error.
    """
    output_dir = output_dir or scratch_path(spark, "curated")
    placed = stars.place_silver(silver(spark, tables_dir))
    counts = write_tables(stars.curated_star_from_placed(placed), output_dir)
    silver_rows = placed.count()
    fact_rows = counts.where(F.col("table_name") == "fact_flights").first()["row_count"]
    if fact_rows != silver_rows:
        log.warning("curated fact has %d rows but Silver has %d", fact_rows, silver_rows)
    silver_row = spark.createDataFrame([("silver", silver_rows)], "table_name string, row_count bigint")
    return silver_row.unionByName(counts)


def build_gold_layer(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and write the gold star and the four gold marts from Silver."""
    from aerolake.operators import marts

    output_dir = output_dir or scratch_path(spark, "gold")
    s = stars.place_silver(silver(spark, tables_dir))
    tables = stars.gold_star_from_placed(s)
    tables.update(
        {
            "kpi_by_airport": marts.kpi_by_airport(s),
            "kpi_by_airline": marts.kpi_by_airline(s),
            "flights_by_month": marts.flights_by_month(s),
            "flights_by_season_day": marts.flights_by_season_day(s),
        }
    )
    return write_tables(tables, output_dir)


def conformed_gold_star(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and write the gold star with one member per airport and airline; list what was merged into each."""
    placed = stars.place_silver(silver(spark, tables_dir))
    tables, merges = conformed.conformed_gold_star(placed)
    write_tables(tables, output_dir or scratch_path(spark, "conformed-gold"))
    return merges


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str, location: str | None = None) -> DataFrame:
    """Copy each table into `database` under the same name, replacing same-named tables only.

    All copies are complete before one step makes them current, so a publication that
    stops leaves the tables published before.
    """
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc}")
    published = PartitionedTables(spark, f"{spark.catalog.getDatabase(database).locationUri}/published")
    published.replace({name: (df, published.whole()) for name, df in tables.items()})
    published.show_in(database, tables)
    counts = [(name, spark.table(f"{database}.{name}").count()) for name in tables]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def publish_warehouse(spark: SparkSession, tables_dir: str, database: str = "warehouse", location: str | None = None) -> DataFrame:
    """Build the curated star and publish every table of it to the warehouse database."""
    location = location or scratch_path(spark, "warehouse")
    return publish_tables(spark, stars.curated_star(silver(spark, tables_dir)), database, location)


# Star resolution and reports from a star ---------------------------------------------------

# Alias names of each star role, first match wins, compared case-insensitively.
STAR_ALIASES = {
    "fact": ["fact_flights", "fact flights", "flights", "fact"],
    "airport": ["dim_airport", "dim airport", "airports", "airport"],
    "airline": ["dim_airline", "dim airline", "airlines", "airline"],
    "date": ["dim_date", "dim date", "dates", "date"],
}


def resolve_star(spark: SparkSession, database: str) -> dict[str, str | None]:
    """Find the fact (required) and the airport, airline and date tables of a star in a database."""
    present = {t.name.lower(): t.name for t in spark.catalog.listTables(database)}
    found: dict[str, str | None] = {}
    for role, aliases in STAR_ALIASES.items():
        found[role] = next((present[a.lower()] for a in aliases if a.lower() in present), None)
    if found["fact"] is None:
        raise ValueError(f"no fact table among {sorted(present)} in {database}")
    return found


def resolve_star_tables(spark: SparkSession, tables_dir: str, database: str = "warehouse") -> DataFrame:
    """Publish the curated star, then resolve its roles by alias: (role, table_name, found)."""
    publish_warehouse(spark, tables_dir, database)
    found = resolve_star(spark, database)
    rows = [(role, name, name is not None) for role, name in found.items()]
    return spark.createDataFrame(rows, "role string, table_name string, found boolean")


def denormalize_star(
    fact: DataFrame,
    airport: DataFrame | None,
    airline: DataFrame | None,
    date: DataFrame | None,
    airport_roles: tuple[str, ...] = ("dep", "arr"),
) -> DataFrame:
    """Re-join a fact to its airport (both roles, prefixed dep_/arr_), airline and date tables by id.

    Joins whose table or key column is absent are skipped.  Dimension tables are
    small and broadcast after a size check.
    """
    from aerolake.operators.ids import bounded_broadcast

    out = fact
    if airport is not None and "airport_id" in airport.columns:
        for role, key in (("dep", "departure_airport_id"), ("arr", "arrival_airport_id")):
            if role in airport_roles and key in fact.columns:
                side = bounded_broadcast(airport.select(*[F.col(c).alias(f"{role}_{c}") for c in airport.columns]), sized_by=airport)
                out = out.join(side, F.col(key) == F.col(f"{role}_airport_id"), "left").drop(f"{role}_airport_id")
    if airline is not None and "airline_id" in airline.columns and "airline_id" in fact.columns:
        side = bounded_broadcast(airline.withColumnRenamed("airline_id", "_airline_id"), sized_by=airline)
        out = out.join(side, F.col("airline_id") == F.col("_airline_id"), "left").drop("_airline_id")
    if date is not None and "date_id" in date.columns and "date_id" in fact.columns:
        side = bounded_broadcast(date.withColumnRenamed("date_id", "_date_id"), sized_by=date)
        out = out.join(side, F.col("date_id") == F.col("_date_id"), "left").drop("_date_id")
    return out


def reports_from_star(spark: SparkSession, database: str, min_flights: int = 2000) -> DataFrame:
    """The report table from a star found by alias names in a database."""
    found = resolve_star(spark, database)
    def table(role: str) -> DataFrame | None:
        return spark.table(f"{database}.{found[role]}") if found[role] else None

    wide = denormalize_star(table("fact"), table("airport"), table("airline"), table("date"))
    return produce_reports(analysis_frame(wide), min_flights)


def reports_from_curated_star(spark: SparkSession, tables_dir: str, database: str = "warehouse") -> DataFrame:
    """Publish the curated star and produce the report table from the published copy."""
    publish_warehouse(spark, tables_dir, database)
    return reports_from_star(spark, database)


def gold_frame(g: dict[str, DataFrame]) -> DataFrame:
    """The analysis frame of a gold star; every fact row counts, fan-out copies included."""
    wide = denormalize_star(
        g["gold_fact_flights"],
        g["gold_dim_airport"].withColumnRenamed("iata_code", "iata"),
        g["gold_dim_airline"].select("airline_id", "airline_name"),
        g["gold_dim_date"].select("date_id", "flight_date"),
        airport_roles=("dep",),
    )
    frame_input = wide.select(
        F.col("dep_iata"),
        F.col("airline_name"),
        F.col("flight_status"),
        F.col("flight_date"),
        F.col("dep_delay"),
    )
    return analysis_frame(frame_input)


def reports_from_gold_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report table from the gold star."""
    return produce_reports(gold_frame(stars.gold_star(silver(spark, tables_dir))))


def reconcile_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures per airport and airline in Silver and both stars, side by side.

    Silver is placed once, and both stars are built from that stored copy.
    """
    placed = stars.place_silver(silver(spark, tables_dir))
    curated = stars.curated_star_from_placed(placed)
    wide = denormalize_star(curated["fact_flights"], curated["dim_airport"], curated["dim_airline"], curated["dim_date"], ("dep",))
    frames = {"silver": analysis_frame(placed), "curated": analysis_frame(wide), "gold": gold_frame(stars.gold_star_from_placed(placed))}
    return quality.reconcile(frames)
