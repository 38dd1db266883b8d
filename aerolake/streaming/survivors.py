"""A keyed store of flight-event survivors, kept current by micro-batch upserts.

The store holds, per flight event (raw flight_date, flight_iata, dep_scheduled), the
raw record that Silver's rules keep.  It is a Parquet table partitioned by the
event's service period — its day or its month, taken from its raw flight_date so every
record of an event lands in the same place — and by a hash bucket of the event key
within the period.  The layout is chosen when the store is created, kept with it, and
read back by every later run.

Polls concern recent flights, so a micro-batch touches a few periods: an upsert reads
only the partitions its batch hits, re-picks the survivor of every event in them
together with the batch, and replaces those partitions in one step (see `partitions`).
Picking a survivor is idempotent, so replaying a batch after a failure changes nothing —
the basis of exactly-once results with an at-least-once `foreachBatch`.

Source order across inputs: landed files first (by object name, then position),
then polls by polled_at and poll_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.operators.silver import clean_fields, keep_survivors, require_fields
from aerolake.schemas import BUSINESS_KEY, RAW_FIELDS, SILVER_COLUMNS
from aerolake.session import work_dir
from aerolake.sources.tables import stored_table
from aerolake.streaming.partitions import PARTITION_COLS, PARTITION_SCHEMA, PartitionedTables

FILE_RANK, POLL_RANK = 0, 1

STORE_SCHEMA = T.StructType(
    [
        T.StructField("_src_rank", T.IntegerType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("src_pos", T.IntegerType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("polled_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in RAW_FIELDS]
    + [T.StructField("_period", T.StringType()), T.StructField("_bucket", T.IntegerType())]
)

LAYOUT_SCHEMA = "grain string, buckets int"

# Service-period text of the raw flight_date: the day ('yyyy-MM-dd') or month ('yyyy-MM').
_PERIOD_PATTERNS = {"day": r"^\d{4}-\d{2}-\d{2}", "month": r"^\d{4}-\d{2}"}
# Rows per store partition the layout aims for (about a task's worth of work).
TARGET_PARTITION_ROWS = 1_000_000


def choose_layout(expected_rows: int, target: int = TARGET_PARTITION_ROWS) -> tuple[str, int]:
    """Period grain and buckets per period for a store of about `expected_rows` rows.

    Day periods once a day holds a partition's worth of rows, month periods below that;
    buckets split a period further, so partitions stay near `target` rows at any scale.
    """
    per_day = expected_rows / 365
    if per_day >= target:
        return "day", max(1, round(per_day / target))
    return "month", max(1, round(expected_rows / 12 / target))


def source_order() -> list[Column]:
    """Files before polls; files by (src_file, src_pos), polls by (polled_at, poll_id)."""
    return [F.col(c) for c in ("_src_rank", "src_file", "src_pos", "polled_at", "poll_id")]


def bucket_of(buckets: int) -> Column:
    """Hash bucket of the raw event key (null parts included)."""
    return F.pmod(F.xxhash64(*BUSINESS_KEY), F.lit(buckets)).cast("int")


def period_of(grain: str = "day") -> Column:
    """Partition period of a record from its raw flight_date ('other' when it has none)."""
    found = F.regexp_extract(F.col("flight_date"), _PERIOD_PATTERNS[grain], 0)
    return F.when(F.coalesce(found, F.lit("")) != "", found).otherwise(F.lit("other"))


def as_store_rows(records: DataFrame, rank: int, buckets: int, grain: str = "day") -> DataFrame:
    """Raw records (from files or polls) in the store's layout."""
    cols = []
    for field in STORE_SCHEMA.fields:
        if field.name == "_src_rank":
            cols.append(F.lit(rank).cast("int").alias("_src_rank"))
        elif field.name == "_bucket":
            cols.append(bucket_of(buckets).alias("_bucket"))
        elif field.name == "_period":
            cols.append(period_of(grain).alias("_period"))
        elif field.name in records.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return records.select(*cols)


class SurvivorStore:
    """The survivors table at `path`, partitioned by service period and hash bucket.

    `grain` is the period ('day' or 'month') and `buckets` the number of hash buckets per
    period (see `choose_layout`); both only matter when the store is created.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 1, grain: str = "day"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.tables = PartitionedTables(spark, self.path)
        layout = stored_table(spark, f"{self.path}/layout", LAYOUT_SCHEMA)
        self.exists = layout is not None
        self.grain, self.buckets = layout.first() if self.exists else (grain, buckets)

    def initialize(self, records: DataFrame | None = None, rank: int = FILE_RANK) -> None:
        """Create the store from raw records (or empty); an existing store is left as it is."""
        if self.exists:
            return
        if records is not None:
            self.upsert(records, rank)
        layout = self.spark.createDataFrame([(self.grain, self.buckets)], LAYOUT_SCHEMA)
        layout.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/layout")
        self.exists = True

    def versions(self) -> DataFrame:
        """The partitions of the table with the version in force of each."""
        current = self.tables.current("data")
        return self.spark.createDataFrame([], f"{PARTITION_SCHEMA}, _version string, source string") if current is None else current

    def read(self, touched: DataFrame | None = None) -> DataFrame:
        """The stored survivors, optionally only those of the `touched` partitions."""
        rows = self.tables.read("data", STORE_SCHEMA, touched)
        return self.spark.createDataFrame([], STORE_SCHEMA) if rows is None else rows.select(STORE_SCHEMA.names)

    def upsert(self, records: DataFrame, rank: int = POLL_RANK) -> DataFrame:
        """Merge a batch of raw records; return the (period, bucket) partitions it touched."""
        work_dir(self.spark)
        stored = as_store_rows(records, rank, self.buckets, self.grain)
        rows = keep_survivors(require_fields(stored), source_order()).checkpoint(eager=True)
        touched = rows.select(*PARTITION_COLS).distinct().checkpoint(eager=True)
        if not touched.isEmpty():
            merged = keep_survivors(self.read(touched).unionByName(rows), source_order())
            self.tables.replace({"data": (merged, touched)})
        return touched

    def silver(self, touched: DataFrame | None = None, with_key: bool = False) -> DataFrame:
        """The stored survivors cleaned and typed like Silver, with their source ids.

        `with_key` keeps the raw event key as `_k_<field>` columns, the identity of a
        flight across refreshes.
        """
        rows = self.read(touched)
        keys = [F.col(k).alias(f"_k_{k}") for k in BUSINESS_KEY] if with_key else []
        rows = rows.select("*", *keys)
        cols = ["src_file", "src_pos", "poll_id", *SILVER_COLUMNS[2:], *PARTITION_COLS]
        cols += [f"_k_{k}" for k in BUSINESS_KEY if with_key]
        return clean_fields(rows).select(*cols)


# Reference SQL (DuckDB dialect): the end state of the streamed upserts, stated as the
# Silver rules over file records followed by distinct polls in (polled_at, poll_id) order.

def survivor_sql(with_files: bool, with_polls: bool = True, keep_key: bool = False) -> str:
    """Reference SQL of the survivors of file records and/or distinct polls, cleaned like Silver."""
    from aerolake.operators.silver import RAW_FLIGHT_RECORDS_SQL, cleaned_fields_sql
    from aerolake.sources.polls import POLL_FEED_RECORDS_SQL

    fields = ", ".join(RAW_FIELDS)
    files = (
        f"""SELECT 0 AS rank, src_file, src_pos, CAST(NULL AS BIGINT) AS poll_id, CAST(NULL AS TIMESTAMP) AS polled_at, {fields}
        FROM ({RAW_FLIGHT_RECORDS_SQL})
        UNION ALL
        """
        if with_files
        else ""
    )
    polls = (
        f"""SELECT 1 AS rank, CAST(NULL AS VARCHAR) AS src_file, CAST(NULL AS INTEGER) AS src_pos, poll_id, polled_at, {fields}
    FROM ({POLL_FEED_RECORDS_SQL})"""
        if with_polls
        else ""
    )
    if not with_polls:
        files = files.rsplit("UNION ALL", 1)[0]
    keys = (
        "ranked.flight_date AS _k_flight_date, ranked.flight_iata AS _k_flight_iata, ranked.dep_scheduled AS _k_dep_scheduled,\n       "
        if keep_key
        else ""
    )
    return f"""
WITH recs AS (
    {files}{polls}
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY flight_date, flight_iata, dep_scheduled
        ORDER BY (dep_actual IS NULL) DESC, dep_actual DESC NULLS LAST, rank DESC, src_file DESC NULLS LAST,
                 src_pos DESC NULLS LAST, polled_at DESC NULLS LAST, poll_id DESC NULLS LAST) AS rk
    FROM recs
    WHERE flight_date IS NOT NULL AND flight_iata IS NOT NULL AND dep_iata IS NOT NULL AND arr_iata IS NOT NULL
)
SELECT src_file, src_pos, poll_id, {keys}{cleaned_fields_sql()}
FROM ranked WHERE rk = 1
"""


REFRESH_FROM_POLL_STREAM_SQL = survivor_sql(with_files=True)

POLL_STREAM_LATEST_STATE_SQL = f"""
SELECT * EXCLUDE (src_file, src_pos) FROM ({survivor_sql(with_files=False)})
"""


def _live_kpi_sql() -> str:
    from aerolake.operators.marts import KPI_BY_AIRPORT_SQL
    from aerolake.operators.silver import BRONZE_TO_SILVER_SQL

    return KPI_BY_AIRPORT_SQL.replace(f"WITH silver AS ({BRONZE_TO_SILVER_SQL})", f"WITH silver AS ({REFRESH_FROM_POLL_STREAM_SQL})")


LIVE_KPI_BY_AIRPORT_SQL = _live_kpi_sql()


def _live_board_sql() -> str:
    from aerolake.operators.silver import strip_sql

    return f"""
WITH s AS ({POLL_STREAM_LATEST_STATE_SQL}),
r AS (SELECT upper({strip_sql("dep_iata")}) AS departure_airport, flight_date, dep_actual, flight_status, dep_delay FROM s)
SELECT departure_airport, flight_date, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(dep_actual) AS BIGINT) AS departed,
       CAST(count(*) FILTER (WHERE lower(flight_status) = 'cancelled') AS BIGINT) AS cancelled,
       avg(dep_delay) AS avg_dep_delay
FROM r WHERE departure_airport IN ('JFK', 'LGA', 'ISP') AND flight_date IS NOT NULL
GROUP BY departure_airport, flight_date
"""


LIVE_AIRPORT_BOARD_SQL = _live_board_sql()
