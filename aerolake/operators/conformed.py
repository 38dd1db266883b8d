"""One member per airport and airline, however its names and codes are spelled.

Source records name the same airline or airport in several ways.  Spellings that share an
IATA or ICAO code, directly or through other spellings, are one member; names alone
never link, since different airports can share one.  A gold star built on members has
exactly one fact row per flight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators import stars
from aerolake.operators.ids import checkpoint_all, number_members
from aerolake.session import work_dir

SPELLING = ["name", "iata", "icao"]


def code_variants(silver: DataFrame) -> DataFrame:
    """Every distinct (name, iata, icao) of airlines and of airports, with its number of Silver rows."""
    roles = [("airline", "airline_name", "airline_iata", "airline_icao")]
    roles += [("airport", f"{end}_airport", f"{end}_iata", f"{end}_icao") for end in ("dep", "arr")]
    spelled = [F.struct(F.lit(entity).alias("entity"), *[F.col(c).alias(s) for c, s in zip(cols, SPELLING)]) for entity, *cols in roles]
    return silver.select(F.inline(F.array(*spelled))).groupBy("entity", *SPELLING).agg(F.count(F.lit(1)).alias("rows"))


def _sharing(code: str) -> Column:
    """What variants have in common that share a code; without one, a variant has only itself."""
    return F.coalesce(F.concat(F.lit("code "), F.lower(code)), F.concat(F.lit("variant "), F.col("variant")))


def link_by_codes(variants: DataFrame) -> DataFrame:
    """Variants with `member`, the same number for all that are linked by codes (case ignored).

    Each pass hands the smallest number on to every variant with the same code, so there
    are as many passes as the longest chain of codes has links.  Variants are distinct
    spellings, far fewer than flights.
    """
    work_dir(variants.sparkSession)
    linked = number_members(variants, ["entity", *SPELLING], "variant").withColumn("member", F.col("variant")).checkpoint()
    moved = True
    while moved:
        nearest = [F.min("member").over(Window.partitionBy("entity", _sharing(code))) for code in ("iata", "icao")]
        passed = linked.withColumn("_next", F.least(*nearest)).checkpoint()
        moved = not passed.where(F.col("_next") < F.col("member")).isEmpty()
        linked = passed.withColumn("member", F.col("_next")).drop("_next")
    return linked.drop("variant")


def name_members(linked: DataFrame) -> DataFrame:
    """Add the spelling each member goes by: that of its variant with the most rows.

    Ties go to the smallest name, then iata, then icao, nulls last.
    """
    order = [(-F.col("rows")).alias("order")]
    for c in SPELLING:
        order += [F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c)]
    first = F.min(F.struct(*order)).over(Window.partitionBy("entity", "member"))
    return linked.withColumn("_first", first).select("*", *[F.col(f"_first.{c}").alias(f"member_{c}") for c in SPELLING]).drop("_first")


def conformed_gold_star(placed: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The gold star with one member per airport and airline, and the variants merged into each.

    `placed` is Silver with its place in Silver order, which becomes the flight's id.
    """
    variants = name_members(link_by_codes(code_variants(placed)))
    ids = {e: number_members(variants.where(F.col("entity") == e).select("member").distinct(), ["member"], f"{e}_id") for e in ("airline", "airport")}
    tables = checkpoint_all(
        {e: variants.where(F.col("entity") == e).join(ids[e], "member") for e in ids}
        | {"gold_dim_date": stars.gold_dim_date(placed), "gold_dim_aircraft": stars.gold_dim_aircraft(placed)}
    )
    airlines, airports = tables.pop("airline"), tables.pop("airport")
    named = [F.col(f"member_{c}") for c in SPELLING]
    tables["gold_dim_airline"] = airlines.select("airline_id", *named).distinct().toDF("airline_id", "airline_name", "airline_iata", "airline_icao")
    tables["gold_dim_airport"] = airports.select("airport_id", *named).distinct().toDF("airport_id", "airport_name", "iata_code", "icao_code")

    def spelled(*columns: str) -> list[tuple[str, str]]:
        return list(zip(columns, SPELLING))

    aircraft = [("aircraft_registration", "aircraft_registration"), ("aircraft_iata", "aircraft_iata")]
    f = stars.lookup(placed, tables["gold_dim_date"], [("flight_date", "flight_date")], "date_id", "date_id", False)
    f = stars.lookup(f, airlines, spelled("airline_name", "airline_iata", "airline_icao"), "airline_id", "airline_id", True)
    f = stars.lookup(f, tables["gold_dim_aircraft"], aircraft, "aircraft_id", "aircraft_id", True)
    f = stars.lookup(f, airports, spelled("dep_airport", "dep_iata", "dep_icao"), "airport_id", "departure_airport_id", True)
    f = stars.lookup(f, airports, spelled("arr_airport", "arr_iata", "arr_icao"), "airport_id", "arrival_airport_id", True)
    tables["gold_fact_flights"] = f.withColumn("flight_id", F.col(stars.POSITION)).select(*stars.GOLD_FACT_COLUMNS)
    return tables, airlines.drop("airline_id").unionByName(airports.drop("airport_id")).drop("member")


# Reference SQL (DuckDB dialect) over the stored `flight_files`, for testing the merges.

def _merges_sql() -> str:
    from aerolake.operators.silver import BRONZE_TO_SILVER_SQL

    return f"""
WITH RECURSIVE silver AS ({BRONZE_TO_SILVER_SQL}),
spelled AS (
    SELECT 'airline' AS entity, airline_name AS name, airline_iata AS iata, airline_icao AS icao FROM silver
    UNION ALL SELECT 'airport', dep_airport, dep_iata, dep_icao FROM silver
    UNION ALL SELECT 'airport', arr_airport, arr_iata, arr_icao FROM silver
),
v AS (SELECT *, row_number() OVER () AS id FROM (SELECT entity, name, iata, icao, count(*) AS rows FROM spelled GROUP BY ALL)),
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b FROM v a JOIN v b ON a.entity = b.entity AND lower(a.iata) = lower(b.iata)
    UNION SELECT a.id, b.id FROM v a JOIN v b ON a.entity = b.entity AND lower(a.icao) = lower(b.icao)
),
reached(a, b) AS (SELECT id, id FROM v UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b)
SELECT o.entity, o.name, o.iata, o.icao, CAST(o.rows AS BIGINT) AS rows, m.name AS member_name, m.iata AS member_iata, m.icao AS member_icao
FROM reached r JOIN v o ON o.id = r.a JOIN v m ON m.id = r.b
QUALIFY row_number() OVER (PARTITION BY r.a ORDER BY m.rows DESC, m.name NULLS LAST, m.iata NULLS LAST, m.icao NULLS LAST) = 1
"""


CONFORMED_GOLD_STAR_SQL = _merges_sql()
