"""Column-level helpers: text normalisation, calendar attributes and ratios.

All of them return native Spark `Column` expressions, so they run inside
whole-stage generated code rather than in Python.
"""

from aerolake.functions.calendar import (
    day_name,
    is_weekend,
    month_name,
    quarter_label,
    season,
    weekday_number,
    year_month,
)
from aerolake.functions.numbers import exact_round_half_even, percent, round_half_even, to_delay_minutes
from aerolake.functions.text import null_tokens, strip_ws, to_utc_timestamp_strict, upper_code

__all__ = [
    "day_name",
    "exact_round_half_even",
    "is_weekend",
    "month_name",
    "null_tokens",
    "percent",
    "quarter_label",
    "round_half_even",
    "season",
    "strip_ws",
    "to_delay_minutes",
    "to_utc_timestamp_strict",
    "upper_code",
    "weekday_number",
    "year_month",
]
