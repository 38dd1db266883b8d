"""Calendar attributes of a DATE column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meteorological seasons by month number.
SEASON_OF_MONTH = {12: "Winter", 1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring", 5: "Spring",
                   6: "Summer", 7: "Summer", 8: "Summer", 9: "Fall", 10: "Fall", 11: "Fall"}
SEASONS = ["Winter", "Spring", "Summer", "Fall"]
# Weekday names, Monday first, with their three-letter chart labels.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
WEEKDAY_LABELS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def year_month(d: Column) -> Column:
    """'yyyy-MM' text of a date."""
    return F.date_format(d, "yyyy-MM")


def month_name(d: Column) -> Column:
    """Full English month name (January)."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English weekday name (Monday)."""
    return F.date_format(d, "EEEE")


def weekday_number(d: Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(d)


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday; false for a null date."""
    return F.coalesce(F.weekday(d) >= 5, F.lit(False))


def season(d: Column) -> Column:
    """Season of a date: Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer, Sep-Nov Fall."""
    m = F.month(d)
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .when(m.isNotNull(), "Fall")
    )


def quarter_label(d: Column) -> Column:
    """'yyyy-Qn' text of a date."""
    return F.concat(F.date_format(d, "yyyy"), F.lit("-Q"), F.quarter(d).cast("string"))
