"""Column expressions shared by the operators; all are built-in Spark functions."""

from hisab.functions.amounts import format_money, is_bad_number, is_valid_number, share_pct
from hisab.functions.dates import (
    day_label,
    days_of_month,
    is_saturday,
    is_weekend,
    month_code,
    month_label,
    month_start,
    parse_entry_date,
)
from hisab.functions.text import strip_outer_whitespace

__all__ = [
    "day_label",
    "days_of_month",
    "format_money",
    "is_bad_number",
    "is_saturday",
    "is_valid_number",
    "is_weekend",
    "month_code",
    "month_label",
    "month_start",
    "parse_entry_date",
    "share_pct",
    "strip_outer_whitespace",
]
