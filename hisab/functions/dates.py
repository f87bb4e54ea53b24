"""Date parsing and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year, then a one- or two-digit month and day, separated by dashes, nothing else.
ENTRY_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_entry_date(c: Column | str) -> Column:
    """Parse ``yyyy-M-d`` text (padded or not) to a date; null when it is not a real date.

    The pattern check rejects surrounding spaces and extra digits that the
    lenient field parser would otherwise accept.
    """
    c = _col(c)
    return F.when(c.rlike(ENTRY_DATE_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def month_start(c: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def month_label(c: Column | str) -> Column:
    """English month name and four-digit year, e.g. ``January 2024``."""
    return F.date_format(_col(c), "MMMM yyyy")


def month_code(c: Column | str) -> Column:
    """``yyyy-MM``, e.g. ``2024-01``."""
    return F.date_format(_col(c), "yyyy-MM")


def day_label(c: Column | str) -> Column:
    """Two-digit day, a dot and the three-letter weekday, e.g. ``06.Sat``."""
    return F.date_format(_col(c), "dd.EEE")


def is_weekend(c: Column | str) -> Column:
    """Saturday or Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(_col(c)) >= 5


def is_saturday(c: Column | str) -> Column:
    return F.weekday(_col(c)) == 5


def days_of_month(month: Column | str) -> Column:
    """Array of every calendar day of the month that starts at ``month``."""
    m = _col(month)
    return F.sequence(m, F.last_day(m))
