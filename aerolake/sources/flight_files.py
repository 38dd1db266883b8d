"""Landed flight-status JSON objects → raw flight records.

An object is accepted when its name ends in '.json' (case-sensitive) and its bytes
are UTF-8 holding exactly one strict JSON document that is an object or an array of
objects.  Anything else is rejected whole and goes to quarantine.

Spark's JSON reader stops at the end of the first value and ignores what follows,
so on its own it would accept JSON Lines, trailing junk or a stray ']'.  The
document is therefore also read wrapped as `[<text>,"<end marker>"]`: only a text
that is exactly one JSON value makes an array of two elements whose second is the
marker.  The strict parse with the record schema rejects malformed values,
top-level scalars and arrays holding anything but objects.  All of it runs in the
JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.schemas import RAW_FIELD_PATHS, RAW_RECORD_SCHEMA

# Parser options for strict JSON: double-quoted strings only, no NaN or Infinity.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}

# End marker appended after the document; written with a JSON escape so that the
# parsed element starts with a NUL character.
_END_ESCAPED = "\\u0000aerolake-end"
_END_VALUE = "\u0000aerolake-end"


def spread_for_parsing(objects: DataFrame) -> DataFrame:
    """Spread objects over all cores when the scan gives fewer splits than there are cores.

    Parsing is CPU-bound; a table stored as one small file would otherwise be parsed
    by a single task.  A large input already has many more splits than cores and is
    left as it is, so no shuffle is added at scale.
    """
    if objects.isStreaming:
        return objects
    try:
        cores = objects.sparkSession.sparkContext.defaultParallelism
        splits = objects.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (remote clients) keep the scan's splits
        return objects
    return objects if splits >= cores else objects.repartition(cores)


# A field whose value is a number, and the next number outside of strings with all that
# stands before it since the last one.
_NUMBER_FIELD = r'"\s*:\s*-?[0-9]'
_NEXT_NUMBER = r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'


def _text(content: Column) -> Column:
    return content.cast("string")


def numbers_as_text(text: Column) -> Column:
    """The document with its numbers in quotes, so that text fields keep them as written (12.70, 1e2)."""
    return F.when(text.rlike(_NUMBER_FIELD), F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')).otherwise(text)


def parse_objects(objects: DataFrame, name_col: str = "name", content_col: str = "content") -> DataFrame:
    """Add `accepted` (BOOLEAN) and `_records` (array of raw record structs) to JSON objects.

    Only objects whose name ends in '.json' are returned; the rest are not flight files.
    The framing check only scans tokens (`json_array_length`, `get_json_object`), so
    the document is materialised once, by the strict record parse.  That parse also
    enforces strictness (quotes, control characters) on the document; the framing check
    adds well-formed numbers and that nothing follows.
    """
    text = _text(F.col(content_col))
    framed = F.concat(F.lit("["), text, F.lit(f',"{_END_ESCAPED}"]'))
    records = F.from_json(numbers_as_text(text), T.ArrayType(RAW_RECORD_SCHEMA), STRICT_JSON)
    one_document = (
        F.is_valid_utf8(F.col(content_col))
        & F.coalesce(F.json_array_length(framed) == 2, F.lit(False))
        & F.coalesce(F.get_json_object(framed, "$[1]") == F.lit(_END_VALUE), F.lit(False))
        & ~F.coalesce(text.contains(_END_ESCAPED), F.lit(False))
    )
    parsed = spread_for_parsing(objects.where(F.col(name_col).endswith(".json"))).select(
        "*", one_document.alias("_one_document"), records.alias("_records")
    )
    accepted = (
        F.col("_one_document")
        & F.col("_records").isNotNull()
        & ~F.coalesce(F.exists("_records", lambda r: r.isNull()), F.lit(False))
    )
    return parsed.withColumn("accepted", F.coalesce(accepted, F.lit(False))).drop("_one_document")


def malformed_objects(files: DataFrame) -> DataFrame:
    """Quarantine: '.json' objects rejected whole (name, size).

    Rejection gates a generator rather than a filter, for the same reason as in
    `records_of`: the parse is evaluated once.
    """
    parsed = parse_objects(files)
    rejected = F.when(~F.col("accepted"), F.array(F.struct(F.col("name"), F.col("size"))))
    return parsed.select(F.inline(rejected))


def _fields_of(exploded: DataFrame, *others: str) -> DataFrame:
    """Exploded records as src_file, src_pos and the 27 raw fields, after columns to keep."""
    return exploded.select(
        *others,
        "src_file",
        F.col("src_pos").cast("int").alias("src_pos"),
        *[F.col(f"_rec.{path}").alias(name) for name, path in RAW_FIELD_PATHS],
    )


def records_of(parsed: DataFrame, name_col: str = "name") -> DataFrame:
    """One row per record of every accepted object: src_file, src_pos and the 27 raw fields.

    An array gives a record per element (positions from 0); an object gives one
    record at position 0.  Absent keys and null parents give nulls.
    """
    # Acceptance gates the generator's input instead of a filter, so the optimizer
    # cannot push a predicate below the parse and evaluate `from_json` twice.
    exploded = parsed.select(
        F.col(name_col).alias("src_file"),
        F.posexplode(F.when(F.col("accepted"), F.col("_records"))).alias("src_pos", "_rec"),
    )
    return _fields_of(exploded)


def records_and_rejects(files: DataFrame) -> DataFrame:
    """The rows of `raw_flight_records` and one row per rejected object, told apart by `accepted`.

    Every row has its object's `size`; a rejected object's row has no fields.  Both results
    come from one parse.  The rows are flat and hold none of the objects' bytes, so
    they take little room when persisted.
    """
    exploded = parse_objects(files).select(
        "accepted",
        "size",
        F.col("name").alias("src_file"),
        F.posexplode(F.when(F.col("accepted"), F.col("_records")).otherwise(F.array(F.lit(None)))).alias("src_pos", "_rec"),
    )
    return _fields_of(exploded, "accepted", "size")


def raw_flight_records(files: DataFrame) -> DataFrame:
    """Raw flight records of the accepted landed JSON objects, nothing cleaned."""
    return records_of(parse_objects(files))
