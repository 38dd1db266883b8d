"""Landing jobs over the source listing (`flight_files`) and the Bronze listing (`landed_objects`)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from aerolake.session import scratch_path, work_dir
from aerolake.sources import compaction
from aerolake.sources import objects as obj
from aerolake.sources.salvage import salvaged_records
from aerolake.sources.tables import read_table, stored_table

log = logging.getLogger(__name__)


def _source(spark, tables_dir):
    return read_table(spark, tables_dir, "flight_files")


def _landed(spark, tables_dir):
    return read_table(spark, tables_dir, "landed_objects")


def object_manifest(spark: SparkSession, tables_dir: str, limit: int = 0) -> DataFrame:
    return obj.object_manifest(_source(spark, tables_dir), limit)


def ingest_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return obj.ingest_plan(_source(spark, tables_dir))


def storage_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return obj.storage_inventory(_source(spark, tables_dir), _landed(spark, tables_dir))


def verify_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return obj.verify_landing(_source(spark, tables_dir), _landed(spark, tables_dir))


def land_bronze(
    spark: SparkSession,
    tables_dir: str,
    bronze_path: str | None = None,
    overwrite: bool = False,
    limit: int = 0,
) -> DataFrame:
    """Land every new source object into Bronze once and report each object's outcome.

    The Bronze listing starts as `landed_objects`; objects stored by this run go to a
    Bronze table at `bronze_path`, which later runs also consult.  With `overwrite`,
    objects stored there before are replaced.
    """
    bronze_path = bronze_path or scratch_path(spark, "bronze")
    source = _source(spark, tables_dir)
    landed = _landed(spark, tables_dir).select("name")
    earlier = stored_table(spark, bronze_path, obj.BRONZE_SCHEMA)
    if earlier is not None:
        landed = landed.unionByName(earlier.select("name"))
    outcomes = obj.landing_outcomes(source, landed, overwrite=overwrite, limit=limit).checkpoint(eager=True)
    obj.land_objects(source, outcomes, bronze_path)
    summary = {r["status"]: r["n"] for r in obj.outcome_summary(outcomes).collect()}
    log.info("landing outcomes: %s", summary)
    return outcomes


def ingest_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts of a landing run with default parameters (a dry run: nothing is stored)."""
    outcomes = obj.landing_outcomes(_source(spark, tables_dir), _landed(spark, tables_dir).select("name"))
    return obj.outcome_summary(outcomes)


def repair_bronze(spark: SparkSession, tables_dir: str, bronze_path: str | None = None) -> DataFrame:
    """Store absent objects and replace partial copies; report every name's outcome and sizes.

    Bronze before the repair is what `landed_objects` lists, with what earlier runs stored
    in the Bronze table at `bronze_path`; a second run there stores nothing.
    """
    bronze_path = bronze_path or scratch_path(spark, "bronze")
    source, landed = _source(spark, tables_dir), _landed(spark, tables_dir).select("name", "size")
    earlier = stored_table(spark, bronze_path, obj.BRONZE_SCHEMA)
    if earlier is not None:
        landed = landed.join(earlier.select("name"), "name", "left_anti").unionByName(earlier.select("name", "size"))
    work_dir(spark)
    plan = obj.repair_plan(source, landed).checkpoint(eager=True)
    obj.land_objects(source, plan, bronze_path)
    log.info("repair outcomes: %s", {r["status"]: r["n"] for r in obj.outcome_summary(plan).collect()})
    return plan.drop("name")


def compact_bronze(spark: SparkSession, tables_dir: str, packed_path: str | None = None) -> DataFrame:
    """Pack the landed flight files into one per folder and tell what became of each object."""
    files = _source(spark, tables_dir)
    plan = compaction.packing_plan(files)
    compaction.pack_objects(files, plan, packed_path or scratch_path(spark, "packed"))
    return plan


def salvage_rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight records recovered from damaged files and API envelopes."""
    return salvaged_records(_source(spark, tables_dir))
