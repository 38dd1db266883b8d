"""Landed flight files packed into one per folder, without exact copies.

Landing leaves very many small objects, often the same response several times.  A packed
file holds each record of its folder's objects as its own JSON text, with all fields of
the source and the object and position it came from.  Silver built from packed files
equals Silver built from the objects: of identical objects the last one by name is packed,
and that is the one whose records Silver prefers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.schemas import RAW_FIELD_PATHS, RAW_RECORD_SCHEMA
from aerolake.session import work_dir
from aerolake.sources.flight_files import STRICT_JSON, numbers_as_text, parse_objects
from aerolake.sources.objects import objects

PACKED_SCHEMA = "src_file string, src_pos int, record string, folder string"


def folder_of(name: Column) -> Column:
    """A name up to and including its last '/', '' if it has none."""
    return F.regexp_extract(name, "(?s)^(?:.*/)?", 0)


def packing_plan(files: DataFrame) -> DataFrame:
    """What becomes of each object: name, outcome, folder and number of records (checkpointed).

    'ignored' are not flight files, 'rejected' cannot be read, 'copy' has the same bytes as a
    packed object with a greater name, and the rest is 'packed'.  Copies are found by digests,
    so file contents stay where they are.
    """
    work_dir(files.sparkSession)
    parsed = parse_objects(files.select("name", "content")).select(
        "name", "accepted", F.when(F.col("accepted"), F.struct(F.sha2("content", 256).alias("digest"), F.size("_records").alias("records"))).alias("read")
    ).checkpoint()
    last = parsed.where("accepted").groupBy("read.digest").agg(F.max(F.struct("name", "read.records")).alias("last")).select("last.*")
    outcomes = parsed.select("name", "accepted").join(last, "name", "left").select(
        "name",
        F.when(~F.col("accepted"), "rejected").when(F.col("records").isNull(), "copy").otherwise("packed").alias("outcome"),
        "records",
    )
    others = objects(files).where(~F.col("name").endswith(".json")).select("name", F.lit("ignored"), F.lit(None).cast("int"))
    return outcomes.union(others).select(
        "name",
        "outcome",
        F.when(F.col("outcome") == "packed", folder_of(F.col("name"))).alias("folder"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
    ).checkpoint()


def pack_objects(files: DataFrame, plan: DataFrame, path: str) -> None:
    """Write the records of packed objects, one file per folder, or several where a folder is large."""
    chosen = files.select("name", F.col("content").cast("string").alias("text")).join(
        plan.where(F.col("outcome") == "packed").select("name", "folder"), "name"
    )
    # A single record stands for an array of one.
    listed = F.when(F.col("text").rlike(r"^[ \t\n\r]*\{"), F.concat(F.lit("["), "text", F.lit("]"))).otherwise(F.col("text"))
    records = chosen.select("name", "folder", F.posexplode(F.from_json(listed, "array<string>", STRICT_JSON)).alias("src_pos", "record"))
    rows = records.select(F.col("name").alias("src_file"), "src_pos", "record", "folder")
    rows.hint("rebalance", "folder").write.mode("append").partitionBy("folder").parquet(path)


def packed_records(spark: SparkSession, path: str) -> DataFrame:
    """Raw flight records of packed files, the same as those of the objects packed in them."""
    parsed = spark.read.schema(PACKED_SCHEMA).parquet(path).select(
        "src_file", "src_pos", F.from_json(numbers_as_text(F.col("record")), RAW_RECORD_SCHEMA, STRICT_JSON).alias("_rec")
    )
    return parsed.select("src_file", "src_pos", *[F.col(f"_rec.{path}").alias(name) for name, path in RAW_FIELD_PATHS])


# Reference SQL (DuckDB dialect) over the stored `flight_files`, for testing the plan.

def _compaction_sql() -> str:
    from aerolake.operators.silver import MALFORMED_FILE_QUARANTINE_SQL, RAW_FLIGHT_RECORDS_SQL

    return f"""
WITH rejected AS ({MALFORMED_FILE_QUARANTINE_SQL}),
read AS (
    SELECT name, max(name) OVER (PARTITION BY content) AS last FROM flight_files
    WHERE ends_with(name, '.json') AND name NOT IN (SELECT name FROM rejected)
),
counts AS (SELECT src_file, count(*) AS records FROM ({RAW_FLIGHT_RECORDS_SQL}) GROUP BY src_file),
o AS (
    SELECT f.name, CASE WHEN NOT ends_with(f.name, '.json') THEN 'ignored' WHEN r.name IS NULL THEN 'rejected'
                        WHEN r.last > f.name THEN 'copy' ELSE 'packed' END AS outcome
    FROM flight_files f LEFT JOIN read r USING (name) WHERE NOT ends_with(f.name, '/')
)
SELECT o.name, outcome, CASE WHEN outcome = 'packed' THEN regexp_extract(o.name, '^(?:.*/)?', 0, 's') END AS folder,
       CAST(CASE WHEN outcome = 'packed' THEN coalesce(records, 0) ELSE 0 END AS BIGINT) AS records
FROM o LEFT JOIN counts ON src_file = o.name
"""


COMPACT_BRONZE_SQL = _compaction_sql()
