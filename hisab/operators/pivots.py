"""Long-form pivots with zero-filled cells and margins.

A report pivot has one row per period and one column per observed key.
Column sets depend on the data, so the operators return long form: one
row per (group, period, key) cell, with 0 for an empty cell.  A caller
who wants wide form pivots the long result on an explicit value list.

Only the non-empty cells are aggregated from the input rows.  For each
(group, key) they are folded into a small map of period -> amount, whose
size is bounded by the calendar (months of the data, or days of one
month).  Exploding the group's periods against that map gives the dense
grid, which is produced once and never shuffled.  Margins are folded along
as one more key and one more period, so they take no pass of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hisab.functions.dates import days_of_month

Periods = Callable[[], Column]


def sum_cells(rows: DataFrame, group_cols: Sequence[str], period_col: str, key_col: str,
              measure_col: str) -> DataFrame:
    """Non-empty cells: the measure summed per group, period and key (partial sums map-side)."""
    return rows.groupBy(*group_cols, period_col, key_col).agg(F.sum(measure_col).alias("amount"))


def _period_list(cells: DataFrame, group_cols: list[str], period_col: str,
                 periods: Periods | None) -> DataFrame | None:
    """Each group's observed periods as a sorted array, when periods are not given by the calendar."""
    if periods is not None:
        return None
    return cells.groupBy(*group_cols).agg(F.array_sort(F.collect_set(period_col)).alias("_periods"))


def _explode_periods(df: DataFrame, group_cols: list[str], period_col: str, periods: Periods | None,
                     observed: DataFrame | None) -> DataFrame:
    if periods is None:
        df = df.join(observed, group_cols)
        return df.withColumn(period_col, F.explode("_periods")).drop("_periods")
    return df.withColumn(period_col, F.explode(periods()))


def _lookup(map_col: str, key: str) -> Column:
    return F.coalesce(F.try_element_at(F.col(map_col), F.col(key)), F.lit(0.0))


def long_pivot(rows: DataFrame, group_cols: Sequence[str], period_col: str, key_col: str,
               measure_col: str, periods: Periods | None = None, margins: bool = False) -> DataFrame:
    """Sum ``measure_col`` into a zero-filled period x key grid per group, optionally with margins.

    ``periods`` returns an array column over the group columns giving every
    period of a group (for instance all days of the group's month); without
    it, a group's periods are those observed in its rows.  Margins add row
    totals (key null), column totals (period null) and the grand total
    (both null).  Keys and periods of the input must not be null.
    """
    group_cols = list(group_cols)
    if margins:
        return _pivot_with_margins(rows, group_cols, period_col, key_col, measure_col, periods)
    cells = sum_cells(rows, group_cols, period_col, key_col, measure_col)
    per_key = cells.groupBy(*group_cols, key_col).agg(
        F.map_from_entries(F.collect_list(F.struct(period_col, "amount"))).alias("_by_period"))
    observed = _period_list(cells, group_cols, period_col, periods)
    return (_explode_periods(per_key, group_cols, period_col, periods, observed)
            .select(*group_cols, period_col, key_col, _lookup("_by_period", period_col).alias("amount")))


def _pivot_with_margins(rows: DataFrame, group_cols: list[str], period_col: str, key_col: str, measure_col: str,
                        periods: Periods | None) -> DataFrame:
    """The dense grid with totals.

    Every step works within a group, so rows that are already dealt out by
    group columns are not moved again.
    """
    null_key = F.lit(None).cast(rows.schema[key_col].dataType)
    null_period = F.lit(None).cast(rows.schema[period_col].dataType)
    both = rows.select(*group_cols, period_col, measure_col, F.explode(F.array(F.col(key_col), null_key)).alias(key_col))
    per_key = sum_cells(both, group_cols, period_col, key_col, measure_col).groupBy(*group_cols, key_col).agg(
        F.map_from_entries(F.collect_list(F.struct(period_col, "amount"))).alias("_by_period"), F.sum("amount").alias("_total"))
    if periods is None:  # the row totals have all periods of their group
        of_totals = F.when(F.col(key_col).isNull(), F.map_keys("_by_period"))
        own_periods = F.first(of_totals, ignorenulls=True).over(Window.partitionBy(*group_cols))
    else:
        own_periods = periods()
    dense = per_key.withColumn("_periods", own_periods).withColumn(
        period_col, F.explode(F.concat("_periods", F.array(null_period))))
    amount = F.when(F.col(period_col).isNull(), F.col("_total")).otherwise(_lookup("_by_period", period_col))
    return dense.select(*group_cols, period_col, key_col, amount.alias("amount"))


def daily_periods(month_col: str = "month") -> Periods:
    """Every calendar day of the group's month."""
    return lambda: days_of_month(F.col(month_col))
