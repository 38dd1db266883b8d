"""The two star schemas built from Silver.

Both number their rows by *Silver order*: `dep_actual` ascending with nulls last,
then source position (src_file, src_pos).  A dimension member's "first row" is the
smallest Silver-order key among its rows — an ordinary partial/final aggregate — and
members are then numbered by it.  Only fact ids need a global dense numbering of
fact rows (`number_rows`).

The curated star follows the logical model: null natural keys are members of their
own, so every foreign key resolves (null-safe lookups).  The gold star's dimensions are
distinct on all their columns but looked up by one attribute, so a code with two
names multiplies fact rows; `gold_fanout` reports where that happens.

Lookups go through `bounded_broadcast`: dimensions are broadcast only after their
row count is checked, otherwise the join is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.calendar import day_name, is_weekend, month_name, weekday_number
from aerolake.operators.ids import bounded_broadcast, checkpoint_all, number_members, number_rows

POSITION = "flight_position"


def _source_cols(columns: list[str] | None) -> list[str]:
    """Source-position columns of Silver: landed files, then the poll id when polls are merged in."""
    cols = ["src_file", "src_pos"]
    return cols + ["poll_id"] if columns is not None and "poll_id" in columns else cols


def silver_order(columns: list[str] | None = None) -> list[Column]:
    """Silver order: dep_actual ascending, nulls last, then source position.

    When the table also holds poll records (a `poll_id` column), the poll id ends the
    order, so rows without a file position still have a total order.
    """
    return [F.col("dep_actual").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in _source_cols(columns)]


def place_silver(silver: DataFrame) -> DataFrame:
    """Silver with `flight_position`, its 1-based place in Silver order (checkpointed)."""
    return number_rows(silver, silver_order(silver.columns), POSITION)


def order_key(columns: list[str] | None = None) -> Column:
    """A struct that sorts like Silver order; the smallest one marks a member's first row.

    Nulls sort first inside a struct, so each source column is preceded by a null flag
    to keep rows without a file position after those with one.
    """
    parts = [F.col("dep_actual").isNull().alias("k0"), F.col("dep_actual").alias("k1")]
    for i, c in enumerate(_source_cols(columns)):
        parts += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"s{i}")]
    return F.struct(*parts)


def _airport_roles(silver: DataFrame) -> DataFrame:
    """Departure then arrival airport of each flight: (role, order key, name, iata, icao)."""
    return silver.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit(0).alias("role"), order_key(silver.columns).alias("pos"), F.col("dep_airport").alias("airport_name"),
                    F.col("dep_iata").alias("iata"), F.col("dep_icao").alias("icao"),
                ),
                F.struct(
                    F.lit(1).alias("role"), order_key(silver.columns).alias("pos"), F.col("arr_airport").alias("airport_name"),
                    F.col("arr_iata").alias("iata"), F.col("arr_icao").alias("icao"),
                ),
            )
        )
    )


# Curated star ---------------------------------------------------------------------------


def curated_dim_date(silver: DataFrame) -> DataFrame:
    members = silver.groupBy("flight_date").agg(F.min(order_key(silver.columns)).alias("_first"))
    d = F.col("flight_date")
    return number_members(members, ["_first"], "date_id").select(
        "date_id",
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        weekday_number(d).alias("day_of_week"),
        F.dayofmonth(d).alias("day"),
        is_weekend(d).cast("int").alias("is_weekend"),
    )


def curated_dim_airline(silver: DataFrame) -> DataFrame:
    members = silver.groupBy("airline_iata", "airline_icao").agg(
        F.min(F.struct(order_key(silver.columns).alias("pos"), F.col("airline_name").alias("name"))).alias("_first")
    )
    return number_members(members, [F.col("_first.pos")], "airline_id").select(
        "airline_id",
        F.col("_first.name").alias("airline_name"),
        F.col("airline_iata").alias("iata"),
        F.col("airline_icao").alias("icao"),
    )


def curated_dim_aircraft(silver: DataFrame) -> DataFrame:
    members = silver.groupBy("aircraft_registration", "aircraft_iata").agg(F.min(order_key(silver.columns)).alias("_first"))
    return number_members(members, ["_first"], "aircraft_id").select(
        "aircraft_id",
        F.col("aircraft_registration").alias("registration"),
        F.col("aircraft_iata").alias("iata_type"),
        F.lit(None).cast("string").alias("icao_type"),
        F.lit(None).cast("string").alias("icao24"),
    )


def curated_dim_airport(silver: DataFrame) -> DataFrame:
    members = _airport_roles(silver).groupBy("iata", "icao").agg(
        F.min(F.struct("role", "pos", "airport_name")).alias("_first")
    )
    return number_members(members, [F.col("_first.role"), F.col("_first.pos")], "airport_id").select(
        "airport_id",
        "iata",
        "icao",
        F.col("_first.airport_name").alias("airport_name"),
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("timezone_airport"),
        F.lit(None).cast("string").alias("country"),
    )


def lookup(fact: DataFrame, dim: DataFrame, pairs: list[tuple[str, str]], id_col: str, alias: str, null_safe: bool) -> DataFrame:
    """Left join `fact` to `dim` on column pairs, adding `alias` = the member id."""
    cols = [F.col(d).alias(f"_{alias}_{d}") for _, d in pairs] + [F.col(id_col).alias(alias)]
    side = bounded_broadcast(dim.select(*cols), sized_by=dim)
    cond = None
    for f_col, d_col in pairs:
        left, right = F.col(f_col), F.col(f"_{alias}_{d_col}")
        term = left.eqNullSafe(right) if null_safe else left == right
        cond = term if cond is None else cond & term
    joined = fact.join(side, cond, "left")
    return joined.drop(*[f"_{alias}_{d}" for _, d in pairs])


def curated_fact(placed: DataFrame, dims: dict[str, DataFrame], keep: Sequence[str] = ()) -> DataFrame:
    """One fact row per Silver row; every foreign key resolves (null-safe lookups).

    Columns named in `keep` are carried over from Silver.
    """
    f = lookup(placed, dims["dim_date"], [("flight_date", "full_date")], "date_id", "date_id", True)
    f = lookup(f, dims["dim_airline"], [("airline_iata", "iata"), ("airline_icao", "icao")], "airline_id", "airline_id", True)
    f = lookup(
        f, dims["dim_aircraft"], [("aircraft_registration", "registration"), ("aircraft_iata", "iata_type")],
        "aircraft_id", "aircraft_id", True,
    )
    f = lookup(f, dims["dim_airport"], [("dep_iata", "iata"), ("dep_icao", "icao")], "airport_id", "departure_airport_id", True)
    f = lookup(f, dims["dim_airport"], [("arr_iata", "iata"), ("arr_icao", "icao")], "airport_id", "arrival_airport_id", True)
    return f.select(
        F.col(POSITION).alias("flight_id"),
        "date_id",
        "airline_id",
        "aircraft_id",
        "departure_airport_id",
        "arrival_airport_id",
        "flight_number",
        "flight_status",
        F.col("dep_delay").alias("departure_delay_min"),
        F.col("arr_delay").alias("arrival_delay_min"),
        F.col("dep_scheduled").alias("scheduled_departure"),
        F.col("dep_actual").alias("actual_departure"),
        F.col("arr_scheduled").alias("scheduled_arrival"),
        F.col("arr_actual").alias("actual_arrival"),
        F.col("dep_terminal").alias("departure_terminal"),
        F.col("dep_gate").alias("departure_gate"),
        F.col("arr_terminal").alias("arrival_terminal"),
        F.col("arr_gate").alias("arrival_gate"),
        F.col("arr_baggage").alias("baggage_claim"),
        *keep,
    )


CURATED_TABLES = ["dim_date", "dim_airline", "dim_aircraft", "dim_airport", "fact_flights"]


def curated_star(silver: DataFrame) -> dict[str, DataFrame]:
    """The curated star: four dimensions and the flight fact (dimensions checkpointed)."""
    return curated_star_from_placed(place_silver(silver))


def curated_star_from_placed(placed: DataFrame) -> dict[str, DataFrame]:
    """The curated star from Silver already placed in Silver order (and checkpointed):
    dimensions and fact all read that one stored copy."""
    dims = curated_dims(placed)
    return {**dims, "fact_flights": curated_fact(placed, dims)}


def curated_dims(silver: DataFrame) -> dict[str, DataFrame]:
    """The four curated dimensions, checkpointed (each is small and read by several joins)."""
    dims = {
        "dim_date": curated_dim_date(silver),
        "dim_airline": curated_dim_airline(silver),
        "dim_aircraft": curated_dim_aircraft(silver),
        "dim_airport": curated_dim_airport(silver),
    }
    return checkpoint_all(dims)


# Gold star ------------------------------------------------------------------------------


def gold_dim_date(silver: DataFrame) -> DataFrame:
    dates = silver.where(F.col("flight_date").isNotNull()).select("flight_date").distinct()
    d = F.col("flight_date")
    return number_members(dates, ["flight_date"], "date_id").select(
        "date_id",
        "flight_date",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day"),
        day_name(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
    )


def gold_dim_airport(silver: DataFrame) -> DataFrame:
    members = (
        _airport_roles(silver)
        .groupBy("airport_name", "iata", "icao")
        .agg(F.min(F.struct("role", "pos")).alias("_first"))
        .where(F.col("iata").isNotNull())
    )
    return number_members(members, [F.col("_first.role"), F.col("_first.pos")], "airport_id").select(
        "airport_id", "airport_name", F.col("iata").alias("iata_code"), F.col("icao").alias("icao_code")
    )


def gold_dim_airline(silver: DataFrame) -> DataFrame:
    members = (
        silver.groupBy("airline_name", "airline_iata", "airline_icao")
        .agg(F.min(order_key(silver.columns)).alias("_first"))
        .where(F.col("airline_name").isNotNull())
    )
    return number_members(members, ["_first"], "airline_id").select(
        "airline_id", "airline_name", "airline_iata", "airline_icao"
    )


def gold_dim_aircraft(silver: DataFrame) -> DataFrame:
    members = (
        silver.groupBy("aircraft_registration", "aircraft_iata")
        .agg(F.min(order_key(silver.columns)).alias("_first"))
        .where(F.col("aircraft_registration").isNotNull())
    )
    return number_members(members, ["_first"], "aircraft_id").select(
        "aircraft_id", "aircraft_registration", "aircraft_iata"
    )


def _first_member(dim: DataFrame, key: str, id_col: str, unique: bool) -> DataFrame:
    """The dimension, or with `unique` only its first member (lowest id) per lookup key."""
    if not unique:
        return dim
    first = dim.groupBy(key).agg(F.min(id_col).alias(id_col))
    out = first.checkpoint(eager=True)
    out._aerolake_rows = out.count()
    return out


GOLD_FACT_COLUMNS = [
    "flight_id",
    "date_id",
    "airline_id",
    "aircraft_id",
    "departure_airport_id",
    "arrival_airport_id",
    "flight_number",
    "flight_status",
    "dep_delay",
    "arr_delay",
    "dep_scheduled",
    "dep_actual",
    "arr_scheduled",
    "arr_actual",
]


def gold_fact(placed: DataFrame, dims: dict[str, DataFrame], unique_keys: bool = False) -> DataFrame:
    """Silver rows looked up by single attributes; a multi-member value multiplies the row.

    `placed` is Silver with its place in Silver order, which leads the fact's order.
    With `unique_keys`, each lookup takes the first member of its key instead, so the
    fact has exactly one row per Silver row.
    """
    airline = _first_member(dims["gold_dim_airline"], "airline_name", "airline_id", unique_keys)
    aircraft = _first_member(dims["gold_dim_aircraft"], "aircraft_registration", "aircraft_id", unique_keys)
    airport = _first_member(dims["gold_dim_airport"], "iata_code", "airport_id", unique_keys)
    f = lookup(placed, dims["gold_dim_date"], [("flight_date", "flight_date")], "date_id", "date_id", False)
    f = lookup(f, airline, [("airline_name", "airline_name")], "airline_id", "airline_id", False)
    f = lookup(f, aircraft, [("aircraft_registration", "aircraft_registration")], "aircraft_id", "aircraft_id", False)
    f = lookup(f, airport, [("dep_iata", "iata_code")], "airport_id", "departure_airport_id", False)
    f = lookup(f, airport, [("arr_iata", "iata_code")], "airport_id", "arrival_airport_id", False)
    numbered = number_rows(
        f,
        [F.col(POSITION).asc()] + [F.col(c).asc() for c in ("airline_id", "aircraft_id", "departure_airport_id", "arrival_airport_id")],
        "flight_id",
    )
    return numbered.select(*GOLD_FACT_COLUMNS)


GOLD_TABLES = ["gold_dim_date", "gold_dim_airport", "gold_dim_airline", "gold_dim_aircraft", "gold_fact_flights"]


def gold_dims(silver: DataFrame) -> dict[str, DataFrame]:
    """The four gold dimensions, checkpointed."""
    dims = {
        "gold_dim_date": gold_dim_date(silver),
        "gold_dim_airport": gold_dim_airport(silver),
        "gold_dim_airline": gold_dim_airline(silver),
        "gold_dim_aircraft": gold_dim_aircraft(silver),
    }
    return checkpoint_all(dims)


def gold_star(silver: DataFrame, unique_keys: bool = False) -> dict[str, DataFrame]:
    """The gold star: four dimensions and the (possibly fanned-out) flight fact."""
    return gold_star_from_placed(place_silver(silver), unique_keys)


def gold_star_from_placed(placed: DataFrame, unique_keys: bool = False) -> dict[str, DataFrame]:
    """The gold star from Silver already placed in Silver order (and checkpointed)."""
    dims = gold_dims(placed)
    return {**dims, "gold_fact_flights": gold_fact(placed, dims, unique_keys)}


def gold_fanout(silver: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Silver rows the gold fact multiplies, with the member count of each lookup."""

    def members(dim: DataFrame, key: str, alias: str) -> DataFrame:
        counts = dim.groupBy(F.col(key).alias(f"_{alias}_key")).agg(F.count(F.lit(1)).alias(alias))
        return bounded_broadcast(counts, sized_by=dim)

    f = silver
    for dim, key, col, alias in (
        (dims["gold_dim_airline"], "airline_name", "airline_name", "airline_members"),
        (dims["gold_dim_aircraft"], "aircraft_registration", "aircraft_registration", "aircraft_members"),
        (dims["gold_dim_airport"], "iata_code", "dep_iata", "dep_members"),
        (dims["gold_dim_airport"], "iata_code", "arr_iata", "arr_members"),
    ):
        f = f.join(members(dim, key, alias), F.col(col) == F.col(f"_{alias}_key"), "left").drop(f"_{alias}_key")
    counts = [F.coalesce(F.col(c), F.lit(1)).cast("bigint").alias(c) for c in ("airline_members", "aircraft_members", "dep_members", "arr_members")]
    out = f.select("src_file", "src_pos", *counts)
    product = F.col("airline_members") * F.col("aircraft_members") * F.col("dep_members") * F.col("arr_members")
    return out.select("src_file", "src_pos", product.alias("fact_rows"), "airline_members", "aircraft_members", "dep_members", "arr_members").where(
        F.col("fact_rows") > 1
    )


# Reference SQL (DuckDB dialect) over the stored `flight_files`, for testing the stars.

def _star_ctes() -> str:
    """CTEs of Silver in Silver order and of both stars' dimensions."""
    from aerolake.operators.silver import BRONZE_TO_SILVER_SQL

    return f"""WITH silver AS ({BRONZE_TO_SILVER_SQL}),
p AS (SELECT *, row_number() OVER (ORDER BY dep_actual ASC NULLS LAST, src_file, src_pos) AS pos FROM silver),
roles AS (
    SELECT 0 AS role, pos, dep_airport AS airport_name, dep_iata AS iata, dep_icao AS icao FROM p
    UNION ALL
    SELECT 1, pos, arr_airport, arr_iata, arr_icao FROM p
),
date_first AS (SELECT flight_date, min(pos) AS first FROM p GROUP BY flight_date),
dim_date AS (
    SELECT CAST(row_number() OVER (ORDER BY first) AS BIGINT) AS date_id, flight_date AS full_date,
           CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
           monthname(flight_date) AS month_name, CAST(isodow(flight_date) - 1 AS INTEGER) AS day_of_week,
           CAST(day(flight_date) AS INTEGER) AS day,
           CAST(CASE WHEN isodow(flight_date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
    FROM date_first
),
airline_first AS (
    SELECT *, row_number() OVER (PARTITION BY airline_iata, airline_icao ORDER BY pos) AS rk FROM p
),
dim_airline AS (
    SELECT CAST(row_number() OVER (ORDER BY pos) AS BIGINT) AS airline_id, airline_name, airline_iata AS iata, airline_icao AS icao
    FROM airline_first WHERE rk = 1
),
aircraft_first AS (
    SELECT *, row_number() OVER (PARTITION BY aircraft_registration, aircraft_iata ORDER BY pos) AS rk FROM p
),
dim_aircraft AS (
    SELECT CAST(row_number() OVER (ORDER BY pos) AS BIGINT) AS aircraft_id, aircraft_registration AS registration,
           aircraft_iata AS iata_type, CAST(NULL AS VARCHAR) AS icao_type, CAST(NULL AS VARCHAR) AS icao24
    FROM aircraft_first WHERE rk = 1
),
airport_first AS (SELECT *, row_number() OVER (PARTITION BY iata, icao ORDER BY role, pos) AS rk FROM roles),
dim_airport AS (
    SELECT CAST(row_number() OVER (ORDER BY role, pos) AS BIGINT) AS airport_id, iata, icao, airport_name,
           CAST(NULL AS VARCHAR) AS city, CAST(NULL AS VARCHAR) AS timezone_airport, CAST(NULL AS VARCHAR) AS country
    FROM airport_first WHERE rk = 1
),
fact_flights AS (
    SELECT CAST(p.pos AS BIGINT) AS flight_id, d.date_id, a.airline_id, c.aircraft_id,
           dep.airport_id AS departure_airport_id, arr.airport_id AS arrival_airport_id,
           p.flight_number, p.flight_status, p.dep_delay AS departure_delay_min, p.arr_delay AS arrival_delay_min,
           p.dep_scheduled AS scheduled_departure, p.dep_actual AS actual_departure,
           p.arr_scheduled AS scheduled_arrival, p.arr_actual AS actual_arrival,
           p.dep_terminal AS departure_terminal, p.dep_gate AS departure_gate,
           p.arr_terminal AS arrival_terminal, p.arr_gate AS arrival_gate, p.arr_baggage AS baggage_claim
    FROM p
    LEFT JOIN dim_date d ON p.flight_date IS NOT DISTINCT FROM d.full_date
    LEFT JOIN dim_airline a ON p.airline_iata IS NOT DISTINCT FROM a.iata AND p.airline_icao IS NOT DISTINCT FROM a.icao
    LEFT JOIN dim_aircraft c ON p.aircraft_registration IS NOT DISTINCT FROM c.registration
                             AND p.aircraft_iata IS NOT DISTINCT FROM c.iata_type
    LEFT JOIN dim_airport dep ON p.dep_iata IS NOT DISTINCT FROM dep.iata AND p.dep_icao IS NOT DISTINCT FROM dep.icao
    LEFT JOIN dim_airport arr ON p.arr_iata IS NOT DISTINCT FROM arr.iata AND p.arr_icao IS NOT DISTINCT FROM arr.icao
),
gold_dim_date AS (
    SELECT CAST(row_number() OVER (ORDER BY flight_date) AS BIGINT) AS date_id, flight_date,
           CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
           monthname(flight_date) AS month_name, CAST(day(flight_date) AS INTEGER) AS day,
           dayname(flight_date) AS day_of_week, isodow(flight_date) >= 6 AS is_weekend
    FROM (SELECT DISTINCT flight_date FROM p WHERE flight_date IS NOT NULL)
),
gairport_first AS (SELECT *, row_number() OVER (PARTITION BY airport_name, iata, icao ORDER BY role, pos) AS rk FROM roles),
gold_dim_airport AS (
    SELECT CAST(row_number() OVER (ORDER BY role, pos) AS BIGINT) AS airport_id, airport_name, iata AS iata_code, icao AS icao_code
    FROM gairport_first WHERE rk = 1 AND iata IS NOT NULL
),
gairline_first AS (SELECT *, row_number() OVER (PARTITION BY airline_name, airline_iata, airline_icao ORDER BY pos) AS rk FROM p),
gold_dim_airline AS (
    SELECT CAST(row_number() OVER (ORDER BY pos) AS BIGINT) AS airline_id, airline_name, airline_iata, airline_icao
    FROM gairline_first WHERE rk = 1 AND airline_name IS NOT NULL
),
gaircraft_first AS (SELECT *, row_number() OVER (PARTITION BY aircraft_registration, aircraft_iata ORDER BY pos) AS rk FROM p),
gold_dim_aircraft AS (
    SELECT CAST(row_number() OVER (ORDER BY pos) AS BIGINT) AS aircraft_id, aircraft_registration, aircraft_iata
    FROM gaircraft_first WHERE rk = 1 AND aircraft_registration IS NOT NULL
),
gold_joined AS (
    SELECT p.*, d.date_id, a.airline_id, c.aircraft_id, dep.airport_id AS departure_airport_id, arr.airport_id AS arrival_airport_id
    FROM p
    LEFT JOIN gold_dim_date d ON p.flight_date = d.flight_date
    LEFT JOIN gold_dim_airline a ON p.airline_name = a.airline_name
    LEFT JOIN gold_dim_aircraft c ON p.aircraft_registration = c.aircraft_registration
    LEFT JOIN gold_dim_airport dep ON p.dep_iata = dep.iata_code
    LEFT JOIN gold_dim_airport arr ON p.arr_iata = arr.iata_code
),
gold_fact_flights AS (
    SELECT CAST(row_number() OVER (ORDER BY pos, airline_id NULLS FIRST, aircraft_id NULLS FIRST,
                                   departure_airport_id NULLS FIRST, arrival_airport_id NULLS FIRST) AS BIGINT) AS flight_id,
           date_id, airline_id, aircraft_id, departure_airport_id, arrival_airport_id, flight_number, flight_status,
           dep_delay, arr_delay, dep_scheduled, dep_actual, arr_scheduled, arr_actual
    FROM gold_joined
)"""


def _from(cte: str) -> str:
    return f"{_star_ctes()}\nSELECT * FROM {cte}\n"


CURATED_DIM_DATE_SQL = _from("dim_date")
CURATED_DIM_AIRLINE_SQL = _from("dim_airline")
CURATED_DIM_AIRCRAFT_SQL = _from("dim_aircraft")
CURATED_DIM_AIRPORT_SQL = _from("dim_airport")
CURATED_FACT_FLIGHTS_SQL = _from("fact_flights")
GOLD_DIM_DATE_SQL = _from("gold_dim_date")
GOLD_DIM_AIRPORT_SQL = _from("gold_dim_airport")
GOLD_DIM_AIRLINE_SQL = _from("gold_dim_airline")
GOLD_DIM_AIRCRAFT_SQL = _from("gold_dim_aircraft")
GOLD_FACT_FLIGHTS_SQL = _from("gold_fact_flights")

GOLD_FANOUT_REPORT_SQL = f"""{_star_ctes()},
m AS (
    SELECT p.src_file, p.src_pos,
           CASE WHEN p.airline_name IS NULL THEN 1 ELSE (SELECT count(*) FROM gold_dim_airline g WHERE g.airline_name = p.airline_name) END AS airline_members,
           CASE WHEN p.aircraft_registration IS NULL THEN 1 ELSE (SELECT count(*) FROM gold_dim_aircraft g WHERE g.aircraft_registration = p.aircraft_registration) END AS aircraft_members,
           CASE WHEN p.dep_iata IS NULL THEN 1 ELSE (SELECT count(*) FROM gold_dim_airport g WHERE g.iata_code = p.dep_iata) END AS dep_members,
           CASE WHEN p.arr_iata IS NULL THEN 1 ELSE (SELECT count(*) FROM gold_dim_airport g WHERE g.iata_code = p.arr_iata) END AS arr_members
    FROM p
)
SELECT src_file, src_pos, CAST(airline_members * aircraft_members * dep_members * arr_members AS BIGINT) AS fact_rows,
       CAST(airline_members AS BIGINT) AS airline_members, CAST(aircraft_members AS BIGINT) AS aircraft_members,
       CAST(dep_members AS BIGINT) AS dep_members, CAST(arr_members AS BIGINT) AS arr_members
FROM m WHERE airline_members * aircraft_members * dep_members * arr_members > 1
"""

BUILD_CURATED_STAR_SQL = f"""{_star_ctes()}
SELECT 'silver' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM p
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_airline', count(*) FROM dim_airline
UNION ALL SELECT 'dim_aircraft', count(*) FROM dim_aircraft
UNION ALL SELECT 'dim_airport', count(*) FROM dim_airport
UNION ALL SELECT 'fact_flights', count(*) FROM fact_flights
"""

PUBLISH_WAREHOUSE_SQL = f"""{_star_ctes()}
SELECT 'dim_date' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_date
UNION ALL SELECT 'dim_airline', count(*) FROM dim_airline
UNION ALL SELECT 'dim_aircraft', count(*) FROM dim_aircraft
UNION ALL SELECT 'dim_airport', count(*) FROM dim_airport
UNION ALL SELECT 'fact_flights', count(*) FROM fact_flights
"""


def curated_frame_input() -> str:
    return f"""{_star_ctes()}
SELECT ap.iata AS dep_iata, al.airline_name, f.flight_status, d.full_date AS flight_date,
       f.departure_delay_min AS dep_delay, CAST(NULL AS VARCHAR) AS aircraft_registration
FROM fact_flights f
LEFT JOIN dim_airport ap ON ap.airport_id = f.departure_airport_id
LEFT JOIN dim_airline al ON al.airline_id = f.airline_id
LEFT JOIN dim_date d ON d.date_id = f.date_id"""


def gold_frame_input() -> str:
    return f"""{_star_ctes()}
SELECT ap.iata_code AS dep_iata, al.airline_name, f.flight_status, d.flight_date,
       f.dep_delay, CAST(NULL AS VARCHAR) AS aircraft_registration
FROM gold_fact_flights f
LEFT JOIN gold_dim_airport ap ON ap.airport_id = f.departure_airport_id
LEFT JOIN gold_dim_airline al ON al.airline_id = f.airline_id
LEFT JOIN gold_dim_date d ON d.date_id = f.date_id"""


def _star_reports_sql(frame_input: str) -> str:
    from aerolake.operators.analysis import frame_sql
    from aerolake.operators.reports import produce_reports_sql

    return produce_reports_sql(frame_sql(frame_input, keys=False))


REPORTS_FROM_CURATED_STAR_SQL = _star_reports_sql(curated_frame_input())
REPORTS_FROM_GOLD_STAR_SQL = _star_reports_sql(gold_frame_input())


def _stored_analysis_sql() -> str:
    from aerolake.operators.analysis import frame_sql

    flat, star = frame_sql(), frame_sql(curated_frame_input(), keys=False)
    columns = """departure_airport, airline, flight_status_clean, is_cancelled, flight_date_clean,
       month, day_of_week, season, departure_delay_min_clean"""
    return "\nUNION ALL ".join(
        f"SELECT '{form}' AS source, {columns} FROM ({sql})" for form, sql in (("parquet", flat), ("csv", flat), ("star", star))
    )


ANALYSIS_FROM_STORAGE_SQL = _stored_analysis_sql()


def _build_gold_layer_sql() -> str:
    from aerolake.operators.marts import (
        FLIGHTS_BY_MONTH_SQL,
        FLIGHTS_BY_SEASON_DAY_SQL,
        KPI_BY_AIRLINE_SQL,
        KPI_BY_AIRPORT_SQL,
    )

    counts = "\n".join(
        f"UNION ALL SELECT '{name}', count(*) FROM ({sql})"
        for name, sql in (
            ("kpi_by_airport", KPI_BY_AIRPORT_SQL),
            ("kpi_by_airline", KPI_BY_AIRLINE_SQL),
            ("flights_by_month", FLIGHTS_BY_MONTH_SQL),
            ("flights_by_season_day", FLIGHTS_BY_SEASON_DAY_SQL),
        )
    )
    return f"""{_star_ctes()}
SELECT 'gold_dim_date' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM gold_dim_date
UNION ALL SELECT 'gold_dim_airport', count(*) FROM gold_dim_airport
UNION ALL SELECT 'gold_dim_airline', count(*) FROM gold_dim_airline
UNION ALL SELECT 'gold_dim_aircraft', count(*) FROM gold_dim_aircraft
UNION ALL SELECT 'gold_fact_flights', count(*) FROM gold_fact_flights
{counts}
"""


BUILD_GOLD_LAYER_SQL = _build_gold_layer_sql()
