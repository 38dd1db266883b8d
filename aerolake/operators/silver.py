"""Raw flight records → Silver.

The cleaning order is part of the meaning: required fields and deduplication run on
the raw text, and only the surviving record of each flight event is stripped,
de-sentinelled and typed.  So `" AA1"` and `"AA1"` are different events, and a
record whose required field reads `"None"` passes the required check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.numbers import to_delay_minutes
from aerolake.functions.text import null_tokens, strip_ws, to_utc_timestamp_strict
from aerolake.schemas import BUSINESS_KEY, DELAY_FIELDS, RAW_FIELD_PATHS, RAW_FIELDS, REQUIRED_FIELDS, TIME_FIELDS


def is_complete(required: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """True when none of the required raw fields is null (empty text counts as present)."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond


def require_fields(raw: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Drop records with a null required field."""
    return raw.where(is_complete(required))


def missing_fields(required: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """Comma-joined names of the null required fields, in the given order."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])


def incomplete_records(raw: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Quarantine of records dropped for a missing required field."""
    return raw.where(~is_complete(required)).select("src_file", "src_pos", missing_fields(required).alias("missing"))


def file_source_order() -> list[Column]:
    """Source order of landed records: object name in byte order, then position."""
    return [F.col("src_file"), F.col("src_pos")]


def survivor_order(source_order: Sequence[Column], prefer: str = "pending") -> list[Column]:
    """Preference among records of one flight event, best first.

    prefer="pending": a record without `dep_actual` beats any record with one
    (Silver's rule); otherwise the greatest raw `dep_actual` text wins; ties go to
    the later source position.
    prefer="complete": a record with `dep_actual` beats one without, then as above.
    """
    actual = F.col("dep_actual")
    if prefer not in ("pending", "complete"):
        raise ValueError("prefer must be 'pending' or 'complete'")
    first = actual.isNull().desc() if prefer == "pending" else actual.isNotNull().desc()
    return [first, actual.desc()] + [c.desc() for c in source_order]


def event_window(source_order: Sequence[Column], key: Sequence[str] = BUSINESS_KEY, prefer: str = "pending"):
    """Window over the records of one flight event (raw key, nulls equal), best first."""
    return Window.partitionBy(*key).orderBy(*survivor_order(source_order, prefer))


def keep_survivors(
    complete: DataFrame,
    source_order: Sequence[Column] | None = None,
    key: Sequence[str] = BUSINESS_KEY,
    prefer: str = "pending",
) -> DataFrame:
    """One record per flight event: the preferred record of `survivor_order`.

    One shuffle on the event key; Spark adds a map-side group limit before it, so
    re-polls collapse before they cross the network.
    """
    source_order = file_source_order() if source_order is None else source_order
    w = event_window(source_order, key, prefer)
    return complete.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def clean_fields(df: DataFrame, delay_fill: int | None = 0) -> DataFrame:
    """Strip, de-sentinel and type the 27 raw fields; other columns pass through.

    Text: Unicode white space stripped; '', 'None' and 'nan' become null.
    flight_date: 'yyyy-MM-dd' to DATE (impossible dates become null).
    Times: ISO-8601 with offset or Z to UTC instants; anything else null.
    Delays: whole minutes truncated toward zero; unknown becomes `delay_fill`
    (0, as Silver has always done; None keeps unknown delays null).
    """
    out = []
    for c in df.columns:
        if c not in RAW_FIELDS:
            out.append(F.col(c))
            continue
        v = null_tokens(strip_ws(F.col(c)))
        if c == "flight_date":
            v = F.try_to_date(v, "yyyy-MM-dd")
        elif c in TIME_FIELDS:
            v = to_utc_timestamp_strict(v)
        elif c in DELAY_FIELDS:
            v = to_delay_minutes(v, delay_fill)
        out.append(v.alias(c))
    return df.select(*out)


def silver_from_records(
    raw: DataFrame,
    source_order: Sequence[Column] | None = None,
    prefer: str = "pending",
    delay_fill: int | None = 0,
) -> DataFrame:
    """Required fields → one survivor per flight event → cleaned, typed fields."""
    return clean_fields(keep_survivors(require_fields(raw), source_order, prefer=prefer), delay_fill)


def preference_key(source_order: Sequence[Column]) -> Column:
    """A struct whose maximum is the preferred record of a flight event (see `survivor_order`)."""
    actual = F.col("dep_actual")
    parts = [actual.isNull().alias("_no_actual"), actual.alias("_actual")]
    parts += [c.alias(f"_s{i}") for i, c in enumerate(source_order)]
    return F.struct(*parts)


def duplicate_resolution(raw: DataFrame) -> DataFrame:
    """Flight events polled more than once: complete record count and the survivor.

    A grouped aggregate (count, max_by) rather than a window, so partial aggregation
    collapses even a very hot event key before the shuffle.
    """
    agg = require_fields(raw).groupBy(*BUSINESS_KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.max_by(F.struct("src_file", "src_pos"), preference_key(file_source_order())).alias("_winner"),
    )
    return agg.where(F.col("records") >= 2).select(
        *BUSINESS_KEY,
        F.col("records").cast("bigint").alias("records"),
        F.col("_winner.src_file").alias("winner_file"),
        F.col("_winner.src_pos").alias("winner_pos"),
    )


def cleaning_audit(files: DataFrame, raw: DataFrame) -> DataFrame:
    """One row of counts: files listed, records loaded, incomplete, duplicates, kept.

    One aggregation over the records: per flight event (complete records) or per
    incomplete record group, then a global sum; the file count is a scalar subquery.
    """
    complete = is_complete()
    per_event = raw.groupBy(complete.alias("_complete"), *BUSINESS_KEY).agg(F.count(F.lit(1)).alias("_n"))
    totals = per_event.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("records"),
        F.coalesce(F.sum(F.when(~F.col("_complete"), F.col("_n"))), F.lit(0)).alias("incomplete"),
        F.count_if(F.col("_complete")).alias("kept"),
    )
    files_listed = files.select(F.count(F.lit(1))).scalar()
    return totals.select(
        files_listed.cast("bigint").alias("files"),
        F.col("records").cast("bigint").alias("records"),
        F.col("incomplete").cast("bigint").alias("incomplete"),
        (F.col("records") - F.col("incomplete") - F.col("kept")).cast("bigint").alias("duplicates"),
        F.col("kept").cast("bigint").alias("kept"),
    )


# Reference SQL (DuckDB dialect) over the stored `flight_files`, for testing the jobs
# above.  DuckDB's JSON validator also accepts NaN, Infinity and trailing commas, which
# the Spark jobs reject; on data without those the two agree.

def _sql_fields() -> str:
    paths = {name: "$." + path for name, path in RAW_FIELD_PATHS}
    return ",\n       ".join(f"json_extract_string(rec, '{p}') AS {n}" for n, p in paths.items())


# RE2 class of the Unicode White_Space characters (the same set as UNICODE_WHITESPACE).
WHITESPACE_CLASS_SQL = r"[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip_sql(expr: str) -> str:
    """DuckDB expression stripping Unicode white space from both ends of `expr`."""
    return f"regexp_replace({expr}, '^{WHITESPACE_CLASS_SQL}+|{WHITESPACE_CLASS_SQL}+$', '', 'g')"


def _sql_clean(name: str) -> str:
    v = f"nullif(nullif(nullif({strip_sql(name)}, ''), 'None'), 'nan')"
    if name == "flight_date":
        return f"CASE WHEN regexp_full_match({v}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({v} AS DATE) END AS {name}"
    if name in TIME_FIELDS:
        iso = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)"
        return f"CASE WHEN regexp_full_match({v}, '{iso}') THEN timezone('UTC', TRY_CAST({v} AS TIMESTAMPTZ)) END AS {name}"
    if name in DELAY_FIELDS:
        return f"coalesce(TRY_CAST(trunc(TRY_CAST({v} AS DOUBLE)) AS INTEGER), 0) AS {name}"
    return f"{v} AS {name}"


RAW_FLIGHT_RECORDS_SQL = f"""
WITH objects AS (
    SELECT name, try(decode(content)) AS txt FROM flight_files WHERE ends_with(name, '.json')
),
accepted AS (
    SELECT name, txt FROM objects
    WHERE coalesce(CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN
        json_type(txt) = 'OBJECT'
        OR (json_type(txt) = 'ARRAY'
            AND coalesce(list_bool_and(list_transform(json_extract(txt, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true))
        END, false)
),
docs AS (
    SELECT name, CASE WHEN json_type(txt) = 'OBJECT' THEN [CAST(txt AS JSON)] ELSE json_extract(txt, '$[*]') END AS recs
    FROM accepted
),
records AS (
    SELECT name AS src_file, unnest(recs) AS rec, unnest(range(len(recs))) AS pos FROM docs
)
SELECT src_file, CAST(pos AS INTEGER) AS src_pos,
       {_sql_fields()}
FROM records
"""

MALFORMED_FILE_QUARANTINE_SQL = """
WITH objects AS (
    SELECT name, size, try(decode(content)) AS txt FROM flight_files WHERE ends_with(name, '.json')
)
SELECT name, size FROM objects
WHERE NOT coalesce(CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN
    json_type(txt) = 'OBJECT'
    OR (json_type(txt) = 'ARRAY'
        AND coalesce(list_bool_and(list_transform(json_extract(txt, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true))
    END, false)
"""

INCOMPLETE_RECORD_QUARANTINE_SQL = f"""
WITH raw AS ({RAW_FLIGHT_RECORDS_SQL})
SELECT src_file, src_pos,
       concat_ws(',', CASE WHEN flight_date IS NULL THEN 'flight_date' END, CASE WHEN flight_iata IS NULL THEN 'flight_iata' END,
                 CASE WHEN dep_iata IS NULL THEN 'dep_iata' END, CASE WHEN arr_iata IS NULL THEN 'arr_iata' END) AS missing
FROM raw
WHERE flight_date IS NULL OR flight_iata IS NULL OR dep_iata IS NULL OR arr_iata IS NULL
"""

_RANKED_SQL = f"""
WITH raw AS ({RAW_FLIGHT_RECORDS_SQL}),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY flight_date, flight_iata, dep_scheduled
                              ORDER BY (dep_actual IS NULL) DESC, dep_actual DESC NULLS LAST, src_file DESC, src_pos DESC) AS rk,
           count(*) OVER (PARTITION BY flight_date, flight_iata, dep_scheduled) AS records
    FROM raw
    WHERE flight_date IS NOT NULL AND flight_iata IS NOT NULL AND dep_iata IS NOT NULL AND arr_iata IS NOT NULL
)"""

DUPLICATE_POLL_RESOLUTION_SQL = f"""
{_RANKED_SQL}
SELECT flight_date, flight_iata, dep_scheduled, CAST(records AS BIGINT) AS records,
       src_file AS winner_file, src_pos AS winner_pos
FROM ranked WHERE rk = 1 AND records >= 2
"""

def cleaned_fields_sql() -> str:
    """The 27 cleaned, typed Silver fields as a DuckDB select list over raw text fields."""
    return (",\n       ").join(_sql_clean(n) for n in RAW_FIELDS)


BRONZE_TO_SILVER_SQL = f"""
{_RANKED_SQL}
SELECT src_file, src_pos,
       {cleaned_fields_sql()}
FROM ranked WHERE rk = 1
"""

CLEANING_AUDIT_SQL = f"""
WITH raw AS ({RAW_FLIGHT_RECORDS_SQL}),
counts AS (
    SELECT count(*) AS records,
           count(*) FILTER (WHERE flight_date IS NULL OR flight_iata IS NULL OR dep_iata IS NULL OR arr_iata IS NULL) AS incomplete,
           count(DISTINCT (flight_date, flight_iata, dep_scheduled)) FILTER (
               WHERE flight_date IS NOT NULL AND flight_iata IS NOT NULL AND dep_iata IS NOT NULL AND arr_iata IS NOT NULL) AS kept
    FROM raw
)
SELECT CAST((SELECT count(*) FROM flight_files) AS BIGINT) AS files,
       CAST(records AS BIGINT) AS records, CAST(incomplete AS BIGINT) AS incomplete,
       CAST(records - incomplete - kept AS BIGINT) AS duplicates, CAST(kept AS BIGINT) AS kept
FROM counts
"""
