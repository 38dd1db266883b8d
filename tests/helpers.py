"""Helpers for building small input tables and comparing results."""

from __future__ import annotations

import json
import math
import os
from datetime import datetime

import pyarrow.parquet as pq

FILES_SCHEMA = "name string, size bigint, modified timestamp, content binary"


def objects_of(tables_dir: str) -> list[tuple[str, bytes]]:
    """(name, content) of every stored object of a flight_files table."""
    t = pq.read_table(os.path.join(tables_dir, "flight_files.parquet"), columns=["name", "content"])
    return [(r["name"], r["content"]) for r in t.to_pylist()]


def files_frame(spark, objects: list[tuple[str, bytes | str]]):
    """A flight_files DataFrame from (name, content) pairs."""
    rows = []
    for name, content in objects:
        data = content.encode("utf-8") if isinstance(content, str) else content
        rows.append((name, len(data), datetime(2024, 1, 1), bytearray(data)))
    return spark.createDataFrame(rows, FILES_SCHEMA)


def write_tables(spark, folder: str, **tables) -> str:
    """Store DataFrames as `<folder>/<name>.parquet` tables."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def record(date="2024-01-06", flight="AL1", status="landed", airline=("Alpha", "AL", "ALP"), reg=None,
           dep=("JFK", "Kennedy"), arr=("BOS", "Logan"), sched="10:00", actual=None, delay=None, arr_delay=None):
    """One made-up raw flight record in the API's nested shape; `None` values stay JSON nulls."""
    def t(hhmm):
        return None if hhmm is None or date is None else f"{date}T{hhmm}:00+00:00"

    return {
        "flight_date": date,
        "flight_status": status,
        "airline": None if airline is None else {"name": airline[0], "iata": airline[1], "icao": airline[2]},
        "flight": {"number": None if flight is None else flight.strip()[2:], "iata": flight, "icao": None},
        "aircraft": {"registration": reg, "iata": "B738"},
        "departure": {"airport": dep[1], "iata": dep[0], "icao": None if dep[0] is None else "K" + dep[0].strip().upper(),
                      "terminal": "1", "gate": "A1", "delay": delay, "scheduled": t(sched), "actual": t(actual)},
        "arrival": {"airport": arr[1], "iata": arr[0], "icao": None if arr[0] is None else "K" + arr[0].upper(),
                    "terminal": "2", "gate": "B2", "baggage": None, "delay": arr_delay, "scheduled": t(sched),
                    "actual": None},
    }


def as_json(obj) -> str:
    return json.dumps(obj)


def rows_equal(a, b) -> bool:
    """Compare two lists of dicts as multisets, treating floats with a tolerance."""
    def norm(v):
        if isinstance(v, float):
            return round(v, 9) if not math.isnan(v) else "nan"
        return v

    def key(r):
        return tuple(sorted((k, repr(norm(v))) for k, v in r.items()))

    return sorted(map(key, a)) == sorted(map(key, b))
