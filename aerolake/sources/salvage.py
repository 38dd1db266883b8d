"""Flight records recovered from damaged files and from API envelopes.

A damaged file is rejected whole, although most of it is often sound: JSON Lines, an array
cut off in an upload, a page with something after its end.  Its text is read from the start
for as long as it is strict JSON, and every record closed by then is recovered: at top
level, in a top-level array, or in the `data` array of an envelope, cut off or not.

Only rejected files and envelopes pass through Python, where a scanner finds the text of
each record.  The fields are then read by the parse that all other records go through.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.schemas import RAW_FIELD_PATHS, RAW_RECORD_SCHEMA
from aerolake.sources.flight_files import STRICT_JSON, numbers_as_text, _text, parse_objects

_SPACE = re.compile(r"[ \t\n\r]*")


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_constant=_no_constant)


class _Scanner:
    """Finds complete records in a text that may break off or go wrong anywhere."""

    def __init__(self, text: str):
        self.text, self.records = text, []
        self.at = 0

    def next(self) -> str:
        """The next character that is no white space; '' at the end."""
        self.at = _SPACE.match(self.text, self.at).end()
        return self.text[self.at : self.at + 1]

    def value(self) -> object:
        """Read a whole value."""
        self.next()
        value, self.at = _DECODER.raw_decode(self.text, self.at)
        return value

    def expect(self, wanted: str) -> str:
        found = self.next()
        if not found or found not in wanted:
            raise ValueError(f"{wanted} expected at {self.at}")
        self.at += 1
        return found

    def array(self) -> None:
        """Read an array, keeping the elements that are objects."""
        self.expect("[")
        if self.next() == "]":
            self.at += 1
            return
        while True:
            is_object, start = self.next() == "{", self.at
            self.value()
            if is_object:
                self.records.append(self.text[start : self.at])
            if self.expect(",]") == "]":
                return

    def object(self) -> bool:
        """Read an object: a record, or an envelope around an array of them (then True)."""
        self.next()
        start, envelope = self.at, False
        self.expect("{")
        if self.next() == "}":
            self.at += 1
        else:
            while True:
                if self.next() != '"':
                    raise ValueError(f"name expected at {self.at}")
                name = self.value()
                self.expect(":")
                if name == "data" and self.next() == "[":
                    envelope = True
                    self.array()
                else:
                    self.value()
                if self.expect(",}") == "}":
                    break
        if not envelope:
            self.records.append(self.text[start : self.at])
        return envelope


def complete_records(text: str, accepted: bool = False) -> list[str]:
    """The text of every record that is complete before the first fault.

    Of an `accepted` document, only what an envelope holds: other records are read elsewhere.
    """
    scanner = _Scanner(text)
    try:
        while start := scanner.next():
            if start == "[":
                scanner.array()
            elif start != "{":
                scanner.value()
            elif not scanner.object() and accepted:
                return []
    except (ValueError, RecursionError):
        pass
    return scanner.records


def salvaged_records(files: DataFrame) -> DataFrame:
    """Records of rejected '.json' objects and of envelopes: src_file, src_pos and the 27 raw fields."""

    @F.arrow_udf("array<string>")
    def recovered(texts: pa.Array, accepted: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), accepted.to_pylist())
        return pa.array([[] if t is None else complete_records(t, a) for t, a in pairs], pa.list_(pa.string()))

    text = _text(F.col("content"))
    # A name can be written with escapes, so a text with any of them may be an envelope too.
    may_be_envelope = text.rlike(r"^[ \t\n\r]*\{") & (text.contains('"data"') | text.contains("\\u"))
    damaged = parse_objects(files).select("name", "content", "accepted").where(
        F.is_valid_utf8("content") & (~F.col("accepted") | may_be_envelope)
    )
    records = damaged.select(F.col("name").alias("src_file"), F.posexplode(recovered(text, "accepted")).alias("src_pos", "_text"))
    parsed = records.select("src_file", "src_pos", F.from_json(numbers_as_text(F.col("_text")), RAW_RECORD_SCHEMA, STRICT_JSON).alias("_rec"))
    return parsed.select("src_file", F.col("src_pos").cast("int"), *[F.col(f"_rec.{path}").alias(name) for name, path in RAW_FIELD_PATHS])
