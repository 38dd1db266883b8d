"""A plain-Python version of the landing → Silver rules, used to check the Spark jobs.

It follows the written rules directly, record by record, with Python's own strict
JSON parser, so it shares no code with the library.
"""

from __future__ import annotations

import json
import re
from datetime import date, datetime, timezone

FIELDS = [
    ("flight_date", None, "flight_date"),
    ("flight_status", None, "flight_status"),
    ("airline_name", "airline", "name"),
    ("airline_iata", "airline", "iata"),
    ("airline_icao", "airline", "icao"),
    ("flight_number", "flight", "number"),
    ("flight_iata", "flight", "iata"),
    ("flight_icao", "flight", "icao"),
    ("aircraft_registration", "aircraft", "registration"),
    ("aircraft_iata", "aircraft", "iata"),
    ("dep_airport", "departure", "airport"),
    ("dep_iata", "departure", "iata"),
    ("dep_icao", "departure", "icao"),
    ("dep_terminal", "departure", "terminal"),
    ("dep_gate", "departure", "gate"),
    ("dep_delay", "departure", "delay"),
    ("dep_scheduled", "departure", "scheduled"),
    ("dep_actual", "departure", "actual"),
    ("arr_airport", "arrival", "airport"),
    ("arr_iata", "arrival", "iata"),
    ("arr_icao", "arrival", "icao"),
    ("arr_terminal", "arrival", "terminal"),
    ("arr_gate", "arrival", "gate"),
    ("arr_baggage", "arrival", "baggage"),
    ("arr_delay", "arrival", "delay"),
    ("arr_scheduled", "arrival", "scheduled"),
    ("arr_actual", "arrival", "actual"),
]
NAMES = [f for f, _, _ in FIELDS]
REQUIRED = ["flight_date", "flight_iata", "dep_iata", "arr_iata"]
WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"


def _reject_constant(name):
    raise ValueError(name)


def parse_document(content: bytes):
    """The records of one object, or None when the object is rejected whole."""
    try:
        text = content.decode("utf-8")
        doc = json.loads(text, parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return None
    if isinstance(doc, dict):
        return [doc]
    if isinstance(doc, list) and all(isinstance(x, dict) for x in doc):
        return doc
    return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def flatten(rec: dict) -> dict:
    out = {}
    for name, parent, key in FIELDS:
        if parent is None:
            out[name] = _text(rec.get(key))
        else:
            p = rec.get(parent)
            out[name] = _text(p.get(key)) if isinstance(p, dict) else None
    return out


def raw_records(objects):
    """objects: iterable of (name, content bytes). Returns (records, rejected names)."""
    records, rejected = [], []
    for name, content in sorted(objects):
        if not name.endswith(".json"):
            continue
        recs = parse_document(content)
        if recs is None:
            rejected.append(name)
            continue
        for pos, rec in enumerate(recs):
            records.append({"src_file": name, "src_pos": pos, **flatten(rec)})
    return records, rejected


def survivors(records, order_key):
    """One record per raw (flight_date, flight_iata, dep_scheduled): null dep_actual first,
    then the greatest dep_actual, then the latest source position (`order_key`)."""
    best = {}
    for r in records:
        if any(r[c] is None for c in REQUIRED):
            continue
        k = (r["flight_date"], r["flight_iata"], r["dep_scheduled"])
        rank = (r["dep_actual"] is None, r["dep_actual"] or "", order_key(r))
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return [r for _, r in best.values()]


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$")


def _strip(v):
    if v is None:
        return None
    v = v.strip(WHITE)
    return None if v in ("", "None", "nan") else v


def _date(v):
    if v is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        return None
    try:
        return date.fromisoformat(v)
    except ValueError:
        return None


def _instant(v):
    if v is None or not ISO.match(v):
        return None
    s = v.replace(" ", "T")
    frac = re.search(r"\.(\d+)", s)
    if frac and len(frac.group(1)) > 6:
        s = s.replace(frac.group(0), "." + frac.group(1)[:6])
    try:
        dt = datetime.fromisoformat(s)
    except ValueError:
        return None
    return dt.astimezone(timezone.utc).replace(tzinfo=None)


def _delay(v):
    if v is None:
        return 0
    try:
        x = float(v)
        i = int(x)
    except (ValueError, OverflowError):
        return 0
    return i if -(2**31) <= i < 2**31 else 0


def clean(r: dict) -> dict:
    out = {k: v for k, v in r.items() if k not in NAMES}
    for name in NAMES:
        v = _strip(r[name])
        if name == "flight_date":
            v = _date(v)
        elif name in ("dep_scheduled", "dep_actual", "arr_scheduled", "arr_actual"):
            v = _instant(v)
        elif name in ("dep_delay", "arr_delay"):
            v = _delay(v)
        out[name] = v
    return out


def silver(objects):
    records, _ = raw_records(objects)
    return [clean(r) for r in survivors(records, lambda r: (r["src_file"], r["src_pos"]))]


def silver_order(rows):
    """Rows sorted by dep_actual ascending (nulls last), then source position."""
    return sorted(rows, key=lambda r: (r["dep_actual"] is None, r["dep_actual"] or datetime.min, r["src_file"], r["src_pos"]))
