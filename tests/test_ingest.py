"""Landing: destination names, outcomes, a second run, inventory and verification."""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import functions as F

from aerolake.sources import objects as obj
from tests.helpers import files_frame


def _listing(spark, names_sizes):
    return spark.createDataFrame([(n, s, datetime(2024, 1, 1)) for n, s in names_sizes], "name string, size bigint, landed_at timestamp")


def test_destination_names(spark):
    df = spark.createDataFrame([("in/a/b.json",), ("in//x.json",), ("other/y.json",), ("inside.json",)], "name string")
    got = [r[0] for r in df.select(obj.dest_name(F.col("name"), "in", "raw/")).collect()]
    assert got == ["raw/a/b.json", "raw/x.json", "raw/other/y.json", "raw/side.json"]
    got = [r[0] for r in df.select(obj.dest_name(F.col("name"), "in", "")).collect()]
    assert got == ["a/b.json", "x.json", "other/y.json", "side.json"]


def test_land_twice_then_only_skips(spark, tmp_dir):
    source = files_frame(spark, [("incoming/a.json", "{}"), ("incoming/b.json", "[]"), ("incoming/dir/", "")])
    landed = _listing(spark, [("raw/a.json", 1)])
    bronze = os.path.join(tmp_dir, "bronze")
    first = obj.landing_outcomes(source, landed.select("name"))
    assert {r.name: r.status for r in first.collect()} == {"incoming/a.json": "skip-exists", "incoming/b.json": "ok"}
    obj.land_objects(source, first, bronze)
    stored = spark.read.parquet(bronze).collect()
    assert [(r.name, bytes(r.content)) for r in stored] == [("raw/b.json", b"[]")]
    second = obj.landing_outcomes(source, landed.select("name").unionByName(spark.read.parquet(bronze).select("name")))
    assert {r.status for r in second.collect()} == {"skip-exists"}
    summary = {r.status: r.n for r in obj.outcome_summary(second).collect()}
    assert summary == {"ok": 0, "skip-exists": 2, "missing": 0, "error": 0}
    assert {r.status for r in obj.landing_outcomes(source, landed.select("name"), overwrite=True).collect()} == {"ok"}


def test_landing_again_replaces_objects(spark, tmp_dir):
    listing = [("incoming/a.json", "{}"), ("incoming/b.json", "[]"), ("incoming/c.json", "[1]")]
    bronze = os.path.join(tmp_dir, "bronze")
    none = spark.createDataFrame([], "name string")

    def land(objects, **options):
        source = files_frame(spark, objects)
        obj.land_objects(source, obj.landing_outcomes(source, none, overwrite=True), bronze, **options)
        return sorted((r.name, bytes(r.content), r.size) for r in spark.read.parquet(bronze).collect())

    assert land(listing) == [("raw/a.json", b"{}", 2), ("raw/b.json", b"[]", 2), ("raw/c.json", b"[1]", 3)]
    changed = [("incoming/b.json", "[2, 3]"), ("incoming/d.json", "[]"), ("incoming//d.json", "{}")]
    expected = [("raw/a.json", b"{}", 2), ("raw/b.json", b"[2, 3]", 6), ("raw/c.json", b"[1]", 3), ("raw/d.json", b"[]", 2)]
    assert land(changed) == expected
    assert land(changed, names_at_once=1) == expected


def test_landing_never_shuffles_file_bytes(spark):
    source = files_frame(spark, [("incoming/a.json", "{}")])
    chosen = spark.createDataFrame([("incoming/a.json", "raw/a.json", date(2024, 1, 1))], "name string, dest_name string, landed_on date")
    plan = obj.landing_rows(source, chosen)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "hashpartitioning" not in plan


def test_limit_takes_first_names(spark):
    source = files_frame(spark, [("incoming/c.json", "{}"), ("incoming/a.json", "{}"), ("incoming/b.json", "{}")])
    assert [r.name for r in obj.object_manifest(source, 2).collect()] == ["incoming/a.json", "incoming/b.json"]


def test_verify_and_inventory(spark):
    source = files_frame(spark, [("incoming/a.json", "{}"), ("incoming/b.json", "[1]"), ("incoming/c.json", "[]")])
    landed = _listing(spark, [("raw/a.json", 2), ("raw/b.json", 1), ("raw/zzz.json", 5), ("other/x", 9)])
    states = {r.dest_name: (r.name, r.state) for r in obj.verify_landing(source, landed).collect()}
    assert states == {
        "raw/a.json": ("incoming/a.json", "landed"),
        "raw/b.json": ("incoming/b.json", "partial"),
        "raw/c.json": ("incoming/c.json", "absent"),
        "raw/zzz.json": (None, "orphan"),
    }
    inv = {r.side: (r.objects, r.total_mib) for r in obj.storage_inventory(source, landed).collect()}
    assert inv == {"source": (3, 7 / 1048576), "destination": (3, 8 / 1048576)}
