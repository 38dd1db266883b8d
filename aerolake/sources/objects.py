"""Object listings: source manifest, dry-run landing plan, Bronze landing and verification.

A listing is a table of `(name, size[, content])` — either a stored table of objects
or a `binaryFile` scan of a folder (`list_folder`).  Destination names are derived
with string expressions, and "already landed" is a left-anti / left-outer join on
the exact name, so nothing is iterated on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.session import work_dir
from aerolake.sources.tables import stored_table

MIB = 1048576.0
BRONZE_SCHEMA = "name string, size bigint, landed_at timestamp, content binary, landed_on date"
# Object names broadcast together while landing: names have at most 1,024 bytes in object stores.
NAMES_AT_ONCE = 250_000
OUTCOMES = ["ok", "skip-exists", "missing", "error"]


def list_folder(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Listing of the files under a folder (recursively): name, size, modified, content."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    return df.select(
        F.col("path").alias("name"), F.col("length").alias("size"), F.col("modificationTime").alias("modified"), "content"
    )


def objects(listing: DataFrame) -> DataFrame:
    """The listing without folder placeholders (names ending in '/')."""
    return listing.where(~F.col("name").endswith("/"))


def object_manifest(listing: DataFrame, limit: int = 0) -> DataFrame:
    """Name and size of every object; with `limit` > 0 only the first names in byte order."""
    out = objects(listing).select("name", "size")
    return out.orderBy("name").limit(limit) if limit > 0 else out


def dest_name(name: Column, src_prefix: str, dest_prefix: str) -> Column:
    """Destination name: strip the source prefix and leading '/', then add `dest_prefix` + '/'.

    A name without the source prefix keeps its whole text; an empty destination
    prefix leaves the relative name alone.
    """
    rel = F.when(
        name.startswith(src_prefix),
        F.regexp_replace(F.substring(name, len(src_prefix) + 1, 1 << 30), r"^/+", ""),
    ).otherwise(name)
    base = dest_prefix.rstrip("/")
    if dest_prefix == "":
        return rel
    return F.concat(F.lit(base + "/"), rel)


def ingest_plan(listing: DataFrame, src_prefix: str = "incoming", dest_prefix: str = "raw/") -> DataFrame:
    """Dry-run plan: each object's destination name and size in mebibytes."""
    return objects(listing).select(
        "name", dest_name(F.col("name"), src_prefix, dest_prefix).alias("dest_name"), (F.col("size") / F.lit(MIB)).alias("size_mib")
    )


def landing_outcomes(
    listing: DataFrame,
    landed: DataFrame,
    src_prefix: str = "incoming",
    dest_prefix: str = "raw/",
    overwrite: bool = False,
    limit: int = 0,
) -> DataFrame:
    """Per source object: name, dest_name, size and status ('ok' or 'skip-exists')."""
    src = objects(listing).select("name", "size")
    if limit > 0:
        src = src.orderBy("name").limit(limit)
    plan = src.select("name", dest_name(F.col("name"), src_prefix, dest_prefix).alias("dest_name"), "size")
    if overwrite:
        return plan.withColumn("status", F.lit("ok"))
    present = landed.select(F.col("name").alias("_landed")).distinct()
    joined = plan.join(present, F.col("dest_name") == F.col("_landed"), "left")
    status = F.when(F.col("_landed").isNotNull(), "skip-exists").otherwise("ok")
    return joined.select("name", "dest_name", "size", status.alias("status"))


def repair_plan(listing: DataFrame, landed: DataFrame, src_prefix: str = "incoming", dest_prefix: str = "raw/") -> DataFrame:
    """What to do about each name that the source has or that is landed under `dest_prefix`.

    status is 'skip-exists' for a complete copy, 'ok' for one to be stored (absent or
    partial) and 'missing' for one without a source object, which stays.  `name` is the
    source object: of several with one destination, the last by name.
    """
    plan = objects(listing).select("name", "size", dest_name(F.col("name"), src_prefix, dest_prefix).alias("dest_name"))
    source = plan.groupBy("dest_name").agg(F.max(F.struct("name", "size")).alias("source"))
    before = landed.where(F.col("name").startswith(dest_prefix)).groupBy(F.col("name").alias("dest_name")).agg(
        F.max("size").alias("size_before")
    )
    size = F.col("source.size")
    status = F.when(size.isNull(), "missing").when(size.eqNullSafe(F.col("size_before")), "skip-exists").otherwise("ok")
    return source.join(before, "dest_name", "full").select(
        "dest_name", status.alias("status"), "size_before", F.coalesce(size, "size_before").alias("size_after"), F.col("source.name").alias("name")
    )


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Exactly one row per outcome (ok, skip-exists, missing, error) with its count, zeros included."""
    counts = outcomes.agg(*[F.count_if(F.col("status") == F.lit(s)).alias(f"_{i}") for i, s in enumerate(OUTCOMES)])
    return counts.select(
        F.inline(
            F.array(*[F.struct(F.lit(s).alias("status"), F.col(f"_{i}").cast("bigint").alias("n")) for i, s in enumerate(OUTCOMES)])
        )
    )


def _name_runs(names: DataFrame, most: int) -> list[Column]:
    """Conditions on `name` that part `names` into runs of about `most` neighbours in byte order."""
    total = names.count()
    if total <= most:
        return [F.lit(True)]
    parts = names.repartitionByRange(total // most + 1, "name").select("name", F.spark_partition_id().alias("part"))
    bounds = parts.groupBy("part").agg(F.min("name").alias("low"), F.max("name").alias("high")).collect()
    return [F.col("name").between(b["low"], b["high"]) for b in bounds]


def landing_rows(source: DataFrame, chosen: DataFrame) -> DataFrame:
    """Bronze rows of the chosen objects (name, dest_name, landed_on): `source` is only filtered, never shuffled."""
    return source.select("name", "content").join(F.broadcast(chosen), "name").select(
        F.col("dest_name").alias("name"),
        F.length("content").cast("bigint").alias("size"),
        F.current_timestamp().alias("landed_at"),
        "content",
        "landed_on",
    )


def land_objects(source: DataFrame, outcomes: DataFrame, bronze_path: str, names_at_once: int = NAMES_AT_ONCE) -> None:
    """Store the bytes of every 'ok' object, unchanged, in the Bronze table under its destination name.

    Bronze holds one row per name and is partitioned by the day a name first landed
    (`landed_on`).  New names are appended.  A name that is there already (landed again on
    request) is replaced: only the days that hold such names are rewritten.  If two objects
    share a destination, the last by name is stored.

    Objects are landed in runs of neighbouring names, each broadcast to filter the source;
    the name range reaches the scan, so a large backlog is still read about once and file
    bytes are never shuffled.
    """
    spark = source.sparkSession
    work_dir(spark)
    ok = outcomes.where(F.col("status") == "ok").groupBy("dest_name").agg(F.max("name").alias("name"))
    today = F.current_date().alias("landed_on")
    stored = stored_table(spark, bronze_path, BRONZE_SCHEMA)
    if stored is None:
        fresh, again = ok.select("name", "dest_name", today), None
    else:
        days = stored.select(F.col("name").alias("dest_name"), "landed_on")
        fresh = ok.join(days, "dest_name", "left_anti").select("name", "dest_name", today)
        again = ok.join(days, "dest_name").select("name", "dest_name", "landed_on").checkpoint()
    fresh = fresh.checkpoint()
    for run in _name_runs(fresh, names_at_once):
        landing_rows(source.where(run), fresh.where(run)).write.mode("append").partitionBy("landed_on").parquet(bronze_path)
    if again is None or again.isEmpty():
        return
    for run in _name_runs(again, names_at_once):
        chosen = again.where(run)
        touched = [r["landed_on"] for r in chosen.select("landed_on").distinct().collect()]
        kept = stored_table(spark, bronze_path, BRONZE_SCHEMA).where(F.col("landed_on").isin(touched)).join(
            F.broadcast(chosen.select(F.col("dest_name").alias("name"))), "name", "left_anti"
        )
        landing_rows(source.where(run), chosen).unionByName(kept).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("landed_on").parquet(bronze_path)


# Reference SQL (DuckDB dialect) over the stored listings, for testing the repair plan.

REPAIR_BRONZE_SQL = """
WITH source AS (
    SELECT CASE WHEN starts_with(name, 'incoming') THEN 'raw/' || ltrim(substr(name, 9), '/') ELSE 'raw/' || name END AS dest_name,
           last(size ORDER BY name) AS size
    FROM flight_files WHERE NOT ends_with(name, '/') GROUP BY 1
),
landed AS (SELECT name AS dest_name, max(size) AS size_before FROM landed_objects WHERE starts_with(name, 'raw/') GROUP BY 1)
SELECT dest_name,
       CASE WHEN size IS NULL THEN 'missing' WHEN size IS NOT DISTINCT FROM size_before THEN 'skip-exists' ELSE 'ok' END AS status,
       size_before, coalesce(size, size_before) AS size_after
FROM source FULL JOIN landed USING (dest_name)
"""


def storage_inventory(listing: DataFrame, landed: DataFrame, dest_prefix: str = "raw/") -> DataFrame:
    """Object count and total MiB of the source listing and of the destination listing."""
    src = objects(listing).agg(F.count(F.lit(1)).alias("objects"), F.sum("size").alias("_bytes"))
    dst = landed.where(F.col("name").startswith(dest_prefix)).agg(F.count(F.lit(1)).alias("objects"), F.sum("size").alias("_bytes"))
    both = src.select(F.lit("source").alias("side"), "*").unionByName(dst.select(F.lit("destination").alias("side"), "*"))
    return both.select(
        "side", F.col("objects").cast("bigint"), (F.coalesce(F.col("_bytes"), F.lit(0)) / F.lit(MIB)).cast("double").alias("total_mib")
    )


def verify_landing(listing: DataFrame, landed: DataFrame, src_prefix: str = "incoming", dest_prefix: str = "raw/") -> DataFrame:
    """Compare every source object with the destination listing: landed, partial, absent or orphan.

    One full outer join on the destination name classifies both sides at once.
    """
    plan = objects(listing).select("name", dest_name(F.col("name"), src_prefix, dest_prefix).alias("dest_name"), F.col("size").alias("_src_size"))
    dst = landed.where(F.col("name").startswith(dest_prefix.rstrip("/") + "/" if dest_prefix else "")).select(
        F.col("name").alias("_dest"), F.col("size").alias("_dst_size")
    )
    j = plan.join(dst, F.col("dest_name") == F.col("_dest"), "full_outer")
    state = (
        F.when(F.col("name").isNull(), "orphan")
        .when(F.col("_dest").isNull(), "absent")
        .when(F.col("_src_size") == F.col("_dst_size"), "landed")
        .otherwise("partial")
    )
    return j.select("name", F.coalesce("dest_name", "_dest").alias("dest_name"), state.alias("state"))


# Reference SQL (DuckDB dialect) over the stored listings, for testing the jobs above
# with the default prefixes 'incoming' and 'raw/'.

_PLAN_CTE = """plan AS (
    SELECT name,
           'raw/' || CASE WHEN starts_with(name, 'incoming') THEN ltrim(substr(name, 9), '/') ELSE name END AS dest_name,
           size
    FROM flight_files
    WHERE NOT ends_with(name, '/')
)"""

OBJECT_MANIFEST_SQL = """
SELECT name, size FROM flight_files WHERE NOT ends_with(name, '/')
"""

INGEST_PLAN_SQL = f"""
WITH {_PLAN_CTE}
SELECT name, dest_name, CAST(size AS DOUBLE) / 1048576.0 AS size_mib FROM plan
"""

LANDING_OUTCOMES_SQL = f"""
WITH {_PLAN_CTE}
SELECT p.name, p.dest_name, p.size,
       CASE WHEN EXISTS (SELECT 1 FROM landed_objects l WHERE l.name = p.dest_name) THEN 'skip-exists' ELSE 'ok' END AS status
FROM plan p
"""

INGEST_OUTCOME_SUMMARY_SQL = f"""
WITH outcomes AS ({LANDING_OUTCOMES_SQL}),
     statuses(status) AS (VALUES ('ok'), ('skip-exists'), ('missing'), ('error'))
SELECT s.status, CAST(count(o.status) AS BIGINT) AS n
FROM statuses s LEFT JOIN outcomes o ON o.status = s.status
GROUP BY s.status
"""

STORAGE_INVENTORY_SQL = """
SELECT 'source' AS side, CAST(count(*) AS BIGINT) AS objects,
       CAST(coalesce(sum(size), 0) AS DOUBLE) / 1048576.0 AS total_mib
FROM flight_files WHERE NOT ends_with(name, '/')
UNION ALL
SELECT 'destination', CAST(count(*) AS BIGINT), CAST(coalesce(sum(size), 0) AS DOUBLE) / 1048576.0
FROM landed_objects WHERE starts_with(name, 'raw/')
"""

VERIFY_LANDING_SQL = f"""
WITH {_PLAN_CTE},
     dst AS (SELECT name, size FROM landed_objects WHERE starts_with(name, 'raw/'))
SELECT p.name, coalesce(p.dest_name, d.name) AS dest_name,
       CASE WHEN p.name IS NULL THEN 'orphan'
            WHEN d.name IS NULL THEN 'absent'
            WHEN p.size = d.size THEN 'landed'
            ELSE 'partial' END AS state
FROM plan p FULL OUTER JOIN dst d ON p.dest_name = d.name
"""
