"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property: tab to carriage return,
# space, next line, no-break space, ogham space mark, en quad to hair space,
# line and paragraph separators, narrow no-break space, medium mathematical space
# and ideographic space.  Spark's plain `trim` only removes U+0020.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text values that stand for "missing" once white space is stripped.
NULL_TOKENS = ["", "None", "nan"]

# ISO-8601 date-time with an explicit offset or Z and an optional fraction.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space from both ends of a text column."""
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def null_tokens(c: Column, tokens: list[str] | None = None) -> Column:
    """Turn the exact sentinel texts (by default '', 'None', 'nan') into null."""
    tokens = NULL_TOKENS if tokens is None else tokens
    return F.when(~c.isin(tokens), c)


def upper_code(c: Column) -> Column:
    """An airport or airline code compared case- and space-insensitively."""
    return F.upper(strip_ws(c))


def to_utc_timestamp_strict(c: Column) -> Column:
    """ISO-8601 text with an offset (or Z) to a UTC instant; anything else is null."""
    return F.when(c.rlike(ISO_INSTANT), F.try_to_timestamp(c))


def to_utc_date(c: Column) -> Column:
    """The UTC date of a text that holds a date, or a date-time with or without an offset; else null."""
    text = strip_ws(c)
    instant = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"), F.try_to_timestamp(text))
    return F.coalesce(F.try_to_date(text, "yyyy-MM-dd"), F.to_date(instant))
