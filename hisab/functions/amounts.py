"""Amount checks, shares and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_bad_number(c: Column | str) -> Column:
    """NaN or infinite (null stays null)."""
    c = _col(c)
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def is_valid_number(c: Column | str) -> Column:
    """Not null, not NaN and finite."""
    c = _col(c)
    return c.isNotNull() & ~is_bad_number(c)


def share_pct(amount: Column | str, total: Column | str) -> Column:
    """``100 * amount / total``; null when the total is 0 or null."""
    total = _col(total)
    return F.when(total != 0, F.lit(100.0) * _col(amount) / total)


# Decimal text with an optional sign; exponent allowed.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal_text(c: Column | str) -> Column:
    """Parse trimmed decimal text to a double; null for ``nan``, ``''`` or other text."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT_PATTERN), t.cast("double"))


def format_money(c: Column | str) -> Column:
    """Render a double as ``-1234.50``: rounded to six decimals, then to two, halves away from zero.

    Decimal rounding is exact, so there is no binary-float tie error, no
    grouping separator and no negative zero.
    """
    six = F.round(_col(c).cast("decimal(38,6)"), 6)
    return F.round(six, 2).cast("decimal(38,2)").cast("string")
