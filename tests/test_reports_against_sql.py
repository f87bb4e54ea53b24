"""Drill-down, daily, share and investment jobs agree with their SQL statements."""

from __future__ import annotations

import pytest

from hisab.plans import report_jobs as jobs
from hisab.plans import report_sql as sql
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (jobs.filter_expenses, sql.FILTER_EXPENSES_SQL, ["entry_id"]),
    (jobs.monthly_by_category, sql.MONTHLY_BY_CATEGORY_SQL, ["ledger_id", "month", "category"]),
    (jobs.monthly_by_subcategory, sql.MONTHLY_BY_SUBCATEGORY_SQL, ["ledger_id", "month", "subcategory"]),
    (jobs.monthly_by_subsubcategory, sql.MONTHLY_BY_SUBSUBCATEGORY_SQL, ["ledger_id", "month", "subsubcategory"]),
    (jobs.pivot_margins, sql.PIVOT_MARGINS_SQL, ["ledger_id", "month", "category"]),
    (jobs.expense_drilldown_report, sql.EXPENSE_DRILLDOWN_REPORT_SQL, None),
    (jobs.distinct_categories, sql.DISTINCT_CATEGORIES_SQL, ["ledger_id", "category"]),
    (jobs.distinct_subcategories, sql.DISTINCT_SUBCATEGORIES_SQL, ["ledger_id", "subcategory"]),
    (jobs.expense_share, sql.EXPENSE_SHARE_SQL, ["ledger_id", "key"]),
    (jobs.spending_share_report, sql.SPENDING_SHARE_REPORT_SQL, None),
    (jobs.investment_share, sql.INVESTMENT_SHARE_SQL, ["ledger_id", "category"]),
    (jobs.fill_days, sql.FILL_DAYS_SQL, ["ledger_id", "day"]),
    (jobs.daily_totals, sql.DAILY_TOTALS_SQL, ["ledger_id", "day"]),
    (jobs.daily_totals_all_months, sql.DAILY_TOTALS_ALL_MONTHS_SQL, ["ledger_id", "day"]),
    (jobs.daily_by_category, sql.DAILY_BY_CATEGORY_SQL, ["ledger_id", "day", "category"]),
    (jobs.daily_by_subcategory, sql.DAILY_BY_SUBCATEGORY_SQL, ["ledger_id", "day", "subcategory"]),
    (jobs.daily_by_subsubcategory, sql.DAILY_BY_SUBSUBCATEGORY_SQL, ["ledger_id", "day", "subsubcategory"]),
    (jobs.daily_drilldown_report, sql.DAILY_DRILLDOWN_REPORT_SQL, None),
    (jobs.list_investments, sql.LIST_INVESTMENTS_SQL, ["ledger_id", "seq"]),
    (jobs.list_returns, sql.LIST_RETURNS_SQL, ["ledger_id", "seq"]),
    (jobs.loan_balances, sql.LOAN_BALANCES_SQL, ["ledger_id", "name"]),
    (jobs.investment_pivot, sql.INVESTMENT_PIVOT_SQL, None),
]


@pytest.mark.parametrize("job,statement,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, statement, key):
    assert_same_rows(job(spark, odd_dir), duckdb_frame(odd_dir, statement), key)


@pytest.mark.parametrize("job,statement,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_small_tables(spark, small_dir, job, statement, key):
    assert_same_rows(job(spark, small_dir), duckdb_frame(small_dir, statement), key)
