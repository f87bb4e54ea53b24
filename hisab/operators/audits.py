"""Checks over posted records that point owners at likely mistakes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALIKE_COLUMNS = ["ledger_id", "date", "region", "category", "subcategory", "subsubcategory", "amount_local", "rate"]


def duplicate_expenses(expenses: DataFrame) -> DataFrame:
    """Groups of two or more distinct posted expenses that are identical in every recorded field.

    Replays of one entry were already reduced to one row when posting, so a
    group here is made of separate entries, such as a double import.  Text
    compares exactly and nulls group together.  The aggregates are partial,
    so a very common expense is combined map-side before the shuffle.
    """
    groups = expenses.groupBy(*ALIKE_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    return groups.where(F.col("copies") >= 2)
