"""Expense filters, month-by-category pivots, distinct lists and spending shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hisab.constants import BD, INVESTMENT
from hisab.functions.amounts import share_pct
from hisab.functions.dates import month_start
from hisab.operators.pivots import long_pivot, sum_cells


def report_measure(region: str | None) -> str:
    """Monthly expense tables show BD in taka and everything else in EUR."""
    return "amount_local" if region == BD else "amount_eur"


def filter_expenses(expenses: DataFrame, year: int | None = None, month: int | None = None,
                    region: str | None = None, category: str | None = None,
                    subcategory: str | None = None) -> DataFrame:
    """Keep posted expenses equal to every parameter that is set; ``month`` needs a ``year``."""
    kept = expenses
    if year is not None:
        kept = kept.where(F.col("year") == F.lit(int(year)))
        if month is not None:
            kept = kept.where(F.month("date") == F.lit(int(month)))
    for name, value in (("region", region), ("category", category), ("subcategory", subcategory)):
        if value is not None:
            kept = kept.where(F.col(name) == F.lit(value))
    return kept


def filtered_with_measure(expenses: DataFrame, **params) -> DataFrame:
    """The filtered expenses with the report measure chosen by the region parameter."""
    measure = report_measure(params.get("region"))
    return filter_expenses(expenses, **params).select(
        "entry_id", "ledger_id", "date", "region", "category", "subcategory", "subsubcategory",
        F.col(measure).alias("measure"))


def monthly_pivot(expenses: DataFrame, key_col: str, year: int | None = None, region: str | None = None,
                  category: str | None = None, subcategory: str | None = None) -> DataFrame:
    """Month x ``key_col`` cells per ledger, zero-filled, in the report measure."""
    kept = filter_expenses(expenses, year=year, region=region, category=category, subcategory=subcategory)
    rows = kept.select("ledger_id", month_start("date").alias("month"), key_col,
                       F.col(report_measure(region)).alias("measure"))
    return long_pivot(rows, ["ledger_id"], "month", key_col, "measure")


def pivot_margins(expenses: DataFrame, year: int | None = None, region: str | None = None) -> DataFrame:
    """The month x category pivot with row, column and grand totals."""
    kept = filter_expenses(expenses, year=year, region=region)
    rows = kept.select("ledger_id", month_start("date").alias("month"), "category",
                       F.col(report_measure(region)).alias("measure"))
    return category_pivot(by_ledger(sum_cells(rows, ["ledger_id"], "month", "category", "measure")))


def category_pivot(spending: DataFrame) -> DataFrame:
    """The month x category pivot with totals, from monthly sums dealt out :func:`by_ledger`."""
    return long_pivot(spending, ["ledger_id"], "month", "category", "amount", margins=True)


def monthly_spending(expenses: DataFrame, year: int | None = None, region: str | None = None) -> DataFrame:
    """Spending per ledger, month and full category path, from which all coarser monthly sums follow."""
    names = ["category", "subcategory", "subsubcategory"]
    return filter_expenses(expenses, year=year, region=region).groupBy(
        "ledger_id", month_start("date").alias("month"), *names).agg(F.sum(report_measure(region)).alias("amount"))


def by_ledger(sums: DataFrame) -> DataFrame:
    """Sums dealt out by ledger, so that the reports of a ledger need not move them again.

    A ledger has few sums, however many expenses they stem from.
    """
    return sums.repartition("ledger_id")


def drilldown_levels(spending: DataFrame) -> DataFrame:
    """The month pivots of all three category levels with margins, from :func:`monthly_spending`."""
    return pivot_levels(by_ledger(spending))


def pivot_levels(spending: DataFrame) -> DataFrame:
    """The month pivots of all three category levels with margins, from monthly sums dealt out :func:`by_ledger`.

    Each sum counts for its category, for its subcategory below that, and for
    its sub-subcategory below both.  All levels are one pivot, grouped by the
    names above a key, so every parent gets a grid of its own months and keys.
    """
    null = F.lit(None).cast("string")
    levels = [(1, null, null, "category"), (2, F.col("category"), null, "subcategory"),
              (3, F.col("category"), F.col("subcategory"), "subsubcategory")]
    cells = F.array(*[F.struct(F.lit(n).alias("level"), parent.alias("parent_category"), below.alias("parent_subcategory"),
                               F.col(key).alias("key")) for n, parent, below, key in levels])
    rows = spending.where("ledger_id is not null").select("ledger_id", "month", "amount", F.inline(cells))
    pivot = long_pivot(rows, ["ledger_id", "level", "parent_category", "parent_subcategory"], "month", "key", "amount", margins=True)
    return pivot.select("ledger_id", "level", "parent_category", "parent_subcategory", "month", "key", "amount")


def expense_drilldown_report(expenses: DataFrame, year: int | None = None, region: str | None = None) -> DataFrame:
    """All three pivot levels with margins, for every category and subcategory at once."""
    return drilldown_levels(monthly_spending(expenses, year, region))


def distinct_categories(expenses: DataFrame, year: int | None = None, region: str | None = None) -> DataFrame:
    """Categories present per ledger, ranked by text and by first appearance.

    First appearance is the earliest month, then the least ``seq`` in that
    month.  Each window holds one ledger's distinct categories.
    """
    kept = filter_expenses(expenses, year=year, region=region)
    # Two hash aggregations on fixed-width values: the least seq per month,
    # then the earliest month with its least seq.
    per_month = kept.groupBy("ledger_id", "category", month_start("date").alias("m")).agg(
        F.min("seq").alias("s"))
    first = per_month.groupBy("ledger_id", "category").agg(
        F.min("m").alias("_m"), F.min_by("s", "m").alias("_s"))
    by_text = Window.partitionBy("ledger_id").orderBy("category")
    by_first = Window.partitionBy("ledger_id").orderBy("_m", "_s", "category")
    return first.select("ledger_id", "category",
                        F.row_number().over(by_text).cast("int").alias("sorted_rank"),
                        F.row_number().over(by_first).cast("int").alias("first_seen_rank"))


def distinct_subcategories(expenses: DataFrame, year: int | None = None, region: str | None = None,
                           category: str | None = None) -> DataFrame:
    """Subcategories present per ledger (under one category, or all), ranked by text."""
    kept = filter_expenses(expenses, year=year, region=region, category=category)
    subs = kept.select("ledger_id", "subcategory").distinct()
    by_text = Window.partitionBy("ledger_id").orderBy("subcategory")
    return subs.select("ledger_id", "subcategory", F.row_number().over(by_text).cast("int").alias("sorted_rank"))


def expense_share(expenses: DataFrame, level: str = "category", year: int | None = None,
                  region: str | None = None, category: str = "Food",
                  subcategory: str = "Groceries") -> DataFrame:
    """EUR spending per key at one category level and its share of the ledger's total."""
    kept = filter_expenses(expenses, year=year, region=region)
    if level == "category":
        key = "category"
    elif level == "subcategory":
        key = "subcategory"
        kept = kept.where(F.col("category") == F.lit(category))
    elif level == "subsubcategory":
        key = "subsubcategory"
        kept = kept.where((F.col("category") == F.lit(category)) & (F.col("subcategory") == F.lit(subcategory)))
    else:
        raise ValueError(f"unknown level {level!r}; use category, subcategory or subsubcategory")
    sums = kept.groupBy("ledger_id", F.col(key).alias("key")).agg(F.sum("amount_eur").alias("amount"))
    total = F.sum("amount").over(Window.partitionBy("ledger_id"))
    return sums.select("ledger_id", "key", "amount", share_pct(F.col("amount"), total).alias("share_pct"))


def spending_share_report(expenses: DataFrame, year: int | None = None, region: str | None = None) -> DataFrame:
    """Shares at all three levels, each relative to its parent's total."""
    kept = filter_expenses(expenses, year=year, region=region)
    sums = kept.groupBy("ledger_id", "category", "subcategory", "subsubcategory").agg(F.sum("amount_eur").alias("amount"))
    return share_levels(by_ledger(sums))


def share_levels(spending: DataFrame) -> DataFrame:
    """Shares at all three levels, from sums in EUR per category path that are dealt out :func:`by_ledger`."""
    cats = ["category", "subcategory", "subsubcategory"]
    null = F.lit(None).cast("string")
    paths = F.array(*[F.struct(F.lit(n).alias("level"), *[(F.col(c) if i < n else null).alias(c) for i, c in enumerate(cats)])
                      for n in (1, 2, 3)])
    sums = spending.select("ledger_id", "amount", F.inline(paths)).groupBy("ledger_id", "level", *cats).agg(F.sum("amount").alias("amount"))
    parent = Window.partitionBy("ledger_id", "level",
                                F.when(F.col("level") >= 2, F.col("category")),
                                F.when(F.col("level") == 3, F.col("subcategory")))
    return sums.select("ledger_id", "level", *cats, "amount",
                       share_pct(F.col("amount"), F.sum("amount").over(parent)).alias("share_pct"))


def investment_share(investments: DataFrame, year: int | None = None) -> DataFrame:
    """Invested amount per category and its share of the ledger's investments (returns excluded)."""
    kept = investments.where(F.col("type") == F.lit(INVESTMENT))
    if year is not None:
        kept = kept.where(F.col("year") == F.lit(int(year)))
    sums = kept.groupBy("ledger_id", "category").agg(F.sum("amount").alias("amount"))
    total = F.sum("amount").over(Window.partitionBy("ledger_id"))
    return sums.select("ledger_id", "category", "amount", share_pct(F.col("amount"), total).alias("share_pct"))
