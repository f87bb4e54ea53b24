"""Drill-down, daily, share and investment report jobs over a folder of ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hisab.operators import breakdowns, calendar, investments, posting
from hisab.sources.tables import open_tables


def _expenses(spark: SparkSession, folder: str) -> DataFrame:
    return posting.post_expenses(open_tables(spark, folder).expense_entries)


# Posted columns behind the share reports; text such as descriptions is never shuffled for them.
SHARE_INPUTS = {
    "expense": ["ledger_id", "year", "region", "category", "subcategory", "subsubcategory", "amount_eur"],
    "investment": ["ledger_id", "year", "type", "category", "amount"],
}


def _shared_expenses(spark: SparkSession, folder: str) -> DataFrame:
    return posting.post_expenses(open_tables(spark, folder).expense_entries, columns=SHARE_INPUTS["expense"])


def _investments(spark: SparkSession, folder: str) -> DataFrame:
    return posting.post_investments(open_tables(spark, folder).investment_entries)


def filter_expenses(spark: SparkSession, folder: str, year: int | None = None, month: int | None = None,
                    region: str | None = None, category: str | None = None,
                    subcategory: str | None = None) -> DataFrame:
    """Posted expenses selected by the report filters, with the report measure."""
    return breakdowns.filtered_with_measure(_expenses(spark, folder), year=year, month=month, region=region,
                                            category=category, subcategory=subcategory)


def monthly_by_category(spark: SparkSession, folder: str, year: int | None = None,
                        region: str | None = None) -> DataFrame:
    """Month x category spending per ledger (taka for BD, else EUR), zero-filled."""
    return breakdowns.monthly_pivot(_expenses(spark, folder), "category", year, region)


def monthly_by_subcategory(spark: SparkSession, folder: str, year: int | None = None, region: str | None = None,
                           category: str = "Food") -> DataFrame:
    """Month x subcategory spending of one category, zero-filled."""
    return breakdowns.monthly_pivot(_expenses(spark, folder), "subcategory", year, region, category)


def monthly_by_subsubcategory(spark: SparkSession, folder: str, year: int | None = None,
                              region: str | None = None, category: str = "Food",
                              subcategory: str = "Groceries") -> DataFrame:
    """Month x sub-subcategory spending of one subcategory, zero-filled."""
    return breakdowns.monthly_pivot(_expenses(spark, folder), "subsubcategory", year, region, category, subcategory)


def pivot_margins(spark: SparkSession, folder: str, year: int | None = None, region: str | None = None) -> DataFrame:
    """The month x category pivot with row, column and grand totals."""
    return breakdowns.pivot_margins(_expenses(spark, folder), year, region)


def expense_drilldown_report(spark: SparkSession, folder: str, year: int | None = None,
                             region: str | None = None) -> DataFrame:
    """Month pivots with margins at all three category levels, for every parent at once."""
    return breakdowns.expense_drilldown_report(_expenses(spark, folder), year, region)


def distinct_categories(spark: SparkSession, folder: str, year: int | None = None,
                        region: str | None = None) -> DataFrame:
    """Categories present per ledger, ranked by text and by first appearance."""
    return breakdowns.distinct_categories(_expenses(spark, folder), year, region)


def distinct_subcategories(spark: SparkSession, folder: str, year: int | None = None, region: str | None = None,
                           category: str | None = None) -> DataFrame:
    """Subcategories present per ledger (under one category or all), ranked by text."""
    return breakdowns.distinct_subcategories(_expenses(spark, folder), year, region, category)


def expense_share(spark: SparkSession, folder: str, level: str = "category", year: int | None = None,
                  region: str | None = None, category: str = "Food", subcategory: str = "Groceries") -> DataFrame:
    """EUR spending per category level and its percentage of the ledger's total."""
    return breakdowns.expense_share(_shared_expenses(spark, folder), level, year, region, category, subcategory)


def spending_share_report(spark: SparkSession, folder: str, year: int | None = None,
                          region: str | None = None) -> DataFrame:
    """Spending shares at all three category levels, each relative to its parent."""
    return breakdowns.spending_share_report(_shared_expenses(spark, folder), year, region)


def investment_share(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Invested amount per category and its share of the ledger's investments."""
    entries = open_tables(spark, folder).investment_entries
    return breakdowns.investment_share(posting.post_investments(entries, columns=SHARE_INPUTS["investment"]), year)


def fill_days(spark: SparkSession, folder: str) -> DataFrame:
    """Posted expense counts on every calendar day of each month with spending."""
    return calendar.fill_days(_expenses(spark, folder))


def daily_totals(spark: SparkSession, folder: str, region: str | None = None, year: int = 2024,
                 month: int = 2) -> DataFrame:
    """EUR spending per calendar day of one month, gap-filled, with labels."""
    return calendar.daily_totals(_expenses(spark, folder), year, month, region)


def daily_totals_all_months(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-filled daily EUR spending for every ledger and month with spending."""
    return calendar.daily_totals_all_months(_expenses(spark, folder))


def daily_by_category(spark: SparkSession, folder: str, region: str | None = None, year: int = 2024,
                      month: int = 2) -> DataFrame:
    """Day x category spending of one month in EUR, every calendar day present."""
    return calendar.daily_pivot(_expenses(spark, folder), "category", year, month, region)


def daily_by_subcategory(spark: SparkSession, folder: str, region: str | None = None, year: int = 2024,
                         month: int = 2, category: str = "Food") -> DataFrame:
    """Day x subcategory spending of one category in one month, in EUR."""
    return calendar.daily_pivot(_expenses(spark, folder), "subcategory", year, month, region, category)


def daily_by_subsubcategory(spark: SparkSession, folder: str, region: str | None = None, year: int = 2024,
                            month: int = 2, category: str = "Food", subcategory: str = "Groceries") -> DataFrame:
    """Day x sub-subcategory spending of one subcategory in one month, in EUR."""
    return calendar.daily_pivot(_expenses(spark, folder), "subsubcategory", year, month, region, category,
                                subcategory)


def daily_drilldown_report(spark: SparkSession, folder: str, region: str | None = None) -> DataFrame:
    """Day x category tables with day, category and month totals for every ledger and month."""
    return calendar.daily_drilldown_report(_expenses(spark, folder), region)


def list_investments(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger's investments in entry order."""
    return investments.list_investments(_investments(spark, folder))


def list_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger's returns in entry order."""
    return investments.list_returns(_investments(spark, folder))


def loan_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Interest-free loans per counterparty: given, returned and still owed."""
    return investments.loan_balances(_investments(spark, folder))


def investment_pivot(spark: SparkSession, folder: str, year: int | None = None,
                     inv_type: str | None = None) -> DataFrame:
    """Month x investment category sums, with a total per month."""
    return investments.investment_pivot(_investments(spark, folder), year, inv_type)


def investment_report(spark: SparkSession, folder: str) -> DataFrame:
    """The investment view of every ledger as one long table: lists, loans and the pivot."""
    return investments.investment_report(_investments(spark, folder))
