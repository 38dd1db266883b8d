"""Data-quality checks and dimension enrichment.

Checks produce small tables of violations rather than raising, so they can be
stored next to the data they describe.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators.ids import bounded_broadcast

# Declared keys of each star: (dimension table, primary key) and the fact's foreign keys.
STAR_KEYS = {
    "curated": {
        "dims": {"dim_date": "date_id", "dim_airline": "airline_id", "dim_aircraft": "aircraft_id", "dim_airport": "airport_id"},
        "fact": "fact_flights",
    },
    "gold": {
        "dims": {
            "gold_dim_date": "date_id",
            "gold_dim_airline": "airline_id",
            "gold_dim_aircraft": "aircraft_id",
            "gold_dim_airport": "airport_id",
        },
        "fact": "gold_fact_flights",
    },
}
# Fact foreign key → dimension primary key it references (by the dimension's key name).
FOREIGN_KEYS = {
    "date_id": "date_id",
    "airline_id": "airline_id",
    "aircraft_id": "aircraft_id",
    "departure_airport_id": "airport_id",
    "arrival_airport_id": "airport_id",
}


def _violation(star: str, table: str, column: str, kind: str, count_col) -> list:
    return [F.lit(star).alias("star"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(kind).alias("kind"), count_col.cast("bigint").alias("violations")]


def _pk_checks(star: str, table: str, df: DataFrame, key: str) -> DataFrame:
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.col("_n"))), F.lit(0)).alias("_dup"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("_null"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(*_violation(star, table, key, "duplicate_pk", F.col("_dup"))),
                F.struct(*_violation(star, table, key, "null_pk", F.col("_null"))),
            )
        )
    )


def star_constraints(star: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of one star's declared keys: duplicate/null primary keys, null/orphan foreign keys.

    The fact is read once: its keys meet the dimensions' keys, and one aggregate by
    flight id counts every kind of violation.
    """
    spec = STAR_KEYS[star]
    fact_name = spec["fact"]
    key_to_dim = {k: t for t, k in spec["dims"].items()}
    keys = tables[fact_name].select("flight_id", *FOREIGN_KEYS)
    found = {}
    for fk, pk in FOREIGN_KEYS.items():
        dim = tables[key_to_dim[pk]]
        known = bounded_broadcast(dim.select(F.col(pk).alias(f"_{fk}")).distinct(), sized_by=dim)
        keys = keys.join(known, F.col(fk) == F.col(f"_{fk}"), "left")
        found[fk, "null_fk"] = F.col(fk).isNull()
        found[fk, "orphan_fk"] = F.col(fk).isNotNull() & F.col(f"_{fk}").isNull()
    per_id = keys.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(cond).alias(f"_{fk}_{kind}") for (fk, kind), cond in found.items()]
    )
    faults = {
        ("flight_id", "duplicate_pk"): F.when(F.col("flight_id").isNotNull() & (F.col("_n") > 1), F.col("_n")),
        ("flight_id", "null_pk"): F.when(F.col("flight_id").isNull(), F.col("_n")),
        **{(fk, kind): F.col(f"_{fk}_{kind}") for fk, kind in found},
    }
    totals = per_id.agg(*[F.coalesce(F.sum(rows), F.lit(0)).alias(f"{col}_{kind}") for (col, kind), rows in faults.items()])
    out = totals.select(
        F.inline(F.array(*[F.struct(*_violation(star, fact_name, col, kind, F.col(f"{col}_{kind}"))) for col, kind in faults]))
    )
    for table, key in spec["dims"].items():
        out = out.unionByName(_pk_checks(star, table, tables[table], key))
    return out.where(F.col("violations") > 0)


def code_consistency(silver: DataFrame) -> DataFrame:
    """Airline and airport codes that carry several names or ICAO codes (the cause of gold fan-out)."""
    named = lambda kind, code, name, icao: F.struct(
        F.lit(kind).alias("kind"), F.col(code).alias("code"), F.col(name).alias("name"), F.col(icao).alias("icao")
    )
    rows = silver.select(
        F.inline(
            F.array(
                named("airline", "airline_iata", "airline_name", "airline_icao"),
                named("airport", "dep_iata", "dep_airport", "dep_icao"),
                named("airport", "arr_iata", "arr_airport", "arr_icao"),
            )
        )
    ).where(F.col("code").isNotNull())
    # Pre-aggregate to distinct (code, name, icao) triples so the distinct counts run on few rows.
    triples = rows.groupBy("kind", "code", "name", "icao").agg(F.count(F.lit(1)).alias("_n"))
    agg = triples.groupBy("kind", "code").agg(
        F.count_distinct("name").cast("bigint").alias("names"),
        F.count_distinct("icao").cast("bigint").alias("icao_codes"),
        F.sum("_n").cast("bigint").alias("rows"),
    )
    return agg.where((F.col("names") > 1) | (F.col("icao_codes") > 1))


def enrich_airport_dimension(dim: DataFrame, airports: DataFrame) -> DataFrame:
    """Fill a dimension's empty city, time zone and country from airport reference data (exact iata match)."""
    ref = bounded_broadcast(
        airports.select(
            F.col("iata").alias("_iata"), F.col("city").alias("_city"), F.col("timezone").alias("_tz"), F.col("country").alias("_country")
        )
    )
    j = dim.join(ref, F.col("iata") == F.col("_iata"), "left")
    return j.select(
        "airport_id",
        "iata",
        "icao",
        "airport_name",
        F.coalesce("city", "_city").alias("city"),
        F.coalesce("timezone_airport", "_tz").alias("timezone_airport"),
        F.coalesce("country", "_country").alias("country"),
    )


def enrich_aircraft_dimension(dim: DataFrame, registry: DataFrame) -> DataFrame:
    """Fill a dimension's empty ICAO type and transponder code from the aircraft registry."""
    ref = bounded_broadcast(
        registry.select(F.col("registration").alias("_reg"), F.col("icao_type").alias("_icao_type"), F.col("icao24").alias("_icao24"))
    )
    j = dim.join(ref, F.col("registration") == F.col("_reg"), "left")
    return j.select(
        "aircraft_id",
        "registration",
        "iata_type",
        F.coalesce("icao_type", "_icao_type").alias("icao_type"),
        F.coalesce("icao24", "_icao24").alias("icao24"),
    )


MEASURES = ["departures", "cancellations", "delay_minutes"]


def reconcile(frames: dict[str, DataFrame]) -> DataFrame:
    """The `MEASURES` of several analysis frames per airport and airline, and whether they agree.

    Every frame's rows go into one aggregate with the name of the frame they come from, so
    a pair that one frame lacks shows there as 0, and nothing is joined.
    """
    pair = ["departure_airport", "airline"]
    rows = reduce(
        DataFrame.unionByName,
        [
            frame.select(
                F.lit(name).alias("frame"), *pair, F.lit(1).alias("departures"), F.col("is_cancelled").cast("int").alias("cancellations"),
                F.col("departure_delay_min_clean").cast("bigint").alias("delay_minutes"),
            )
            for name, frame in frames.items()
        ],
    )
    total = lambda frame, measure: F.coalesce(F.sum(F.when(F.col("frame") == frame, F.col(measure))), F.lit(0)).cast("bigint")
    sums = rows.groupBy(*pair).agg(*[F.struct(*[total(f, m).alias(f) for f in frames]).alias(m) for m in MEASURES])
    stacked = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("sums")) for m in MEASURES]))
    first, *others = [F.col(f) for f in frames]
    agrees = reduce(lambda a, b: a & b, [first == o for o in others], F.lit(True))
    return sums.select(*pair, stacked).select("measure", *pair, "sums.*").withColumn("agrees", agrees)


# Reference SQL (DuckDB dialect) over the stored tables, for testing the checks.

def _checks_sql() -> dict[str, str]:
    from aerolake.operators.silver import BRONZE_TO_SILVER_SQL
    from aerolake.operators.stars import CURATED_DIM_AIRCRAFT_SQL, CURATED_DIM_AIRPORT_SQL, _star_ctes

    code_consistency = f"""
WITH silver AS ({BRONZE_TO_SILVER_SQL}),
r AS (
    SELECT 'airline' AS kind, airline_iata AS code, airline_name AS name, airline_icao AS icao FROM silver
    UNION ALL SELECT 'airport', dep_iata, dep_airport, dep_icao FROM silver
    UNION ALL SELECT 'airport', arr_iata, arr_airport, arr_icao FROM silver
)
SELECT kind, code, CAST(count(DISTINCT name) AS BIGINT) AS names, CAST(count(DISTINCT icao) AS BIGINT) AS icao_codes,
       CAST(count(*) AS BIGINT) AS rows
FROM r WHERE code IS NOT NULL GROUP BY kind, code
HAVING count(DISTINCT name) > 1 OR count(DISTINCT icao) > 1
"""
    enrich_airport = f"""
SELECT d.airport_id, d.iata, d.icao, d.airport_name, coalesce(d.city, a.city) AS city,
       coalesce(d.timezone_airport, a.timezone) AS timezone_airport, coalesce(d.country, a.country) AS country
FROM ({CURATED_DIM_AIRPORT_SQL}) d LEFT JOIN airports a ON a.iata = d.iata
"""
    enrich_aircraft = f"""
SELECT d.aircraft_id, d.registration, d.iata_type, coalesce(d.icao_type, r.icao_type) AS icao_type,
       coalesce(d.icao24, r.icao24) AS icao24
FROM ({CURATED_DIM_AIRCRAFT_SQL}) d LEFT JOIN aircraft_registry r ON r.registration = d.registration
"""
    parts = []
    for star, spec in STAR_KEYS.items():
        dims = {k: t for t, k in spec["dims"].items()}
        fact = spec["fact"]
        for table, key in list(spec["dims"].items()) + [(fact, "flight_id")]:
            parts.append(
                f"SELECT '{star}' AS star, '{table}' AS table_name, '{key}' AS column_name, 'duplicate_pk' AS kind, "
                f"CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM (SELECT {key}, count(*) AS n FROM {table} "
                f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)"
            )
            parts.append(
                f"SELECT '{star}', '{table}', '{key}', 'null_pk', CAST(count(*) AS BIGINT) FROM {table} WHERE {key} IS NULL"
            )
        for fk, pk in FOREIGN_KEYS.items():
            dim = dims[pk]
            parts.append(f"SELECT '{star}', '{fact}', '{fk}', 'null_fk', CAST(count(*) AS BIGINT) FROM {fact} WHERE {fk} IS NULL")
            parts.append(
                f"SELECT '{star}', '{fact}', '{fk}', 'orphan_fk', CAST(count(*) AS BIGINT) FROM {fact} f "
                f"WHERE f.{fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{pk} = f.{fk})"
            )
    union = "\nUNION ALL ".join(parts)
    constraints = f"{_star_ctes()},\nv AS ({union})\nSELECT * FROM v WHERE violations > 0\n"
    return {
        "code_consistency_check": code_consistency,
        "enrich_airport_dimension": enrich_airport,
        "enrich_aircraft_dimension": enrich_aircraft,
        "star_constraint_check": constraints,
    }


_CHECKS = _checks_sql()
CODE_CONSISTENCY_CHECK_SQL = _CHECKS["code_consistency_check"]
ENRICH_AIRPORT_DIMENSION_SQL = _CHECKS["enrich_airport_dimension"]
ENRICH_AIRCRAFT_DIMENSION_SQL = _CHECKS["enrich_aircraft_dimension"]
STAR_CONSTRAINT_CHECK_SQL = _CHECKS["star_constraint_check"]


def _reconcile_layers_sql() -> str:
    from aerolake.operators.analysis import ANALYSIS_ROWS_SQL, frame_sql
    from aerolake.operators.stars import curated_frame_input, gold_frame_input

    frames = {"silver": ANALYSIS_ROWS_SQL, "curated": frame_sql(curated_frame_input(), keys=False), "gold": frame_sql(gold_frame_input(), keys=False)}
    rows = "\nUNION ALL ".join(
        f"SELECT '{name}' AS frame, departure_airport, airline, is_cancelled, departure_delay_min_clean FROM ({sql})" for name, sql in frames.items()
    )
    values = {"departures": "1", "cancellations": "CAST(is_cancelled AS INTEGER)", "delay_minutes": "departure_delay_min_clean"}
    sums = lambda value: ", ".join(f"CAST(coalesce(sum({value}) FILTER (WHERE frame = '{f}'), 0) AS BIGINT) AS {f}" for f in frames)
    stacked = "\nUNION ALL ".join(
        f"SELECT '{m}' AS measure, departure_airport, airline, {sums(v)} FROM f GROUP BY departure_airport, airline" for m, v in values.items()
    )
    return f"WITH f AS ({rows}) SELECT *, silver = curated AND silver = gold AS agrees FROM ({stacked})"


RECONCILE_LAYERS_SQL = _reconcile_layers_sql()
