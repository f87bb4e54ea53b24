"""Calendar views of posted expenses: date parts, labels and day-by-day tables.

Daily tables cover every real calendar day of a month (28 to 31 days),
with zeros on days without spending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hisab.functions.dates import day_label, days_of_month, is_saturday, is_weekend, month_label, month_start
from hisab.operators.pivots import daily_periods, long_pivot


def with_calendar(expenses: DataFrame) -> DataFrame:
    """Month, year, month number, day and display labels of each posted expense."""
    d = F.col("date")
    return expenses.select(
        "entry_id", month_start(d).alias("month"), F.year(d).alias("year"),
        F.month(d).alias("month_num"), F.dayofmonth(d).alias("day"),
        month_label(d).alias("month_label"), day_label(d).alias("day_label"),
        is_weekend(d).alias("is_weekend"))


def keep_month(expenses: DataFrame, year: int, month: int, region: str | None = None) -> DataFrame:
    """Posted expenses of one calendar month, optionally of one region (exact match)."""
    start = F.make_date(F.lit(int(year)), F.lit(int(month)), F.lit(1))
    kept = expenses.where((F.col("date") >= start) & (F.col("date") <= F.last_day(start)))
    if region is not None:
        kept = kept.where(F.col("region") == F.lit(region))
    return kept


def _days_filled(per_day: DataFrame, value_col: str) -> DataFrame:
    """Extend per-(ledger, day) values to every day of each month present, 0 elsewhere."""
    months = per_day.select("ledger_id", month_start("day").alias("month")).distinct()
    grid = months.select("ledger_id", F.explode(days_of_month(F.col("month"))).alias("day"))
    return (grid.join(per_day, ["ledger_id", "day"], "left")
            .withColumn(value_col, F.coalesce(F.col(value_col), F.lit(0).cast(per_day.schema[value_col].dataType))))


def fill_days(expenses: DataFrame) -> DataFrame:
    """Number of posted expenses on every day of every month with spending."""
    per_day = expenses.groupBy("ledger_id", F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("expenses"))
    return _days_filled(per_day, "expenses").select("ledger_id", "day", "expenses")


def daily_totals_all_months(expenses: DataFrame) -> DataFrame:
    """EUR spending on every day of every month with spending, with weekend flags."""
    per_day = expenses.groupBy("ledger_id", F.col("date").alias("day")).agg(F.sum("amount_eur").alias("total"))
    filled = _days_filled(per_day, "total")
    return filled.select("ledger_id", "day", is_weekend("day").alias("is_weekend"), "total")


def daily_totals(expenses: DataFrame, year: int = 2024, month: int = 2, region: str | None = None) -> DataFrame:
    """EUR spending per calendar day of one month, for each ledger with spending in it."""
    kept = keep_month(expenses, year, month, region)
    filled = daily_totals_all_months(kept)
    return filled.select("ledger_id", "day", day_label("day").alias("day_label"), "is_weekend", "total")


def daily_pivot(expenses: DataFrame, key_col: str, year: int = 2024, month: int = 2,
                region: str | None = None, category: str | None = None,
                subcategory: str | None = None) -> DataFrame:
    """Day x ``key_col`` cells of one month in EUR, every day present, 0 in empty cells."""
    kept = keep_month(expenses, year, month, region)
    if category is not None:
        kept = kept.where(F.col("category") == F.lit(category))
    if subcategory is not None:
        kept = kept.where(F.col("subcategory") == F.lit(subcategory))
    rows = kept.select("ledger_id", month_start("date").alias("month"), F.col("date").alias("day"),
                       key_col, "amount_eur")
    cells = long_pivot(rows, ["ledger_id", "month"], "day", key_col, "amount_eur", daily_periods("month"))
    return cells.select("ledger_id", "day", key_col, "amount")


def daily_drilldown_report(expenses: DataFrame, region: str | None = None) -> DataFrame:
    """Day x category tables with margins for every ledger and month at once.

    A ledger's expenses of one month are dealt out together once; all sums are then made in place.
    """
    kept = expenses if region is None else expenses.where(F.col("region") == F.lit(region))
    rows = kept.select("ledger_id", month_start("date").alias("month"), F.col("date").alias("day"),
                       "category", "amount_eur").repartition("ledger_id", "month")
    full = long_pivot(rows, ["ledger_id", "month"], "day", "category", "amount_eur", daily_periods("month"),
                      margins=True)
    return full.select(
        "ledger_id", "month", "day", "category",
        day_label("day").alias("day_label"),
        F.when(F.col("day").isNotNull(), is_saturday("day")).alias("is_saturday"),
        "amount")
