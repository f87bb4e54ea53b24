"""Physical plans stay scalable: no row-at-a-time Python, no all-pairs joins, filters reach the scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hisab.operators import breakdowns, calendar
from hisab.plans import batch_runs, cashflow_jobs, category_jobs, file_jobs, report_jobs

JOBS = [
    cashflow_jobs.monthly_summary, cashflow_jobs.summary_totals, cashflow_jobs.wallet_balances,
    cashflow_jobs.total_balance_by_year, cashflow_jobs.ledger_overview, report_jobs.pivot_margins,
    report_jobs.expense_drilldown_report, report_jobs.daily_drilldown_report, report_jobs.spending_share_report,
    report_jobs.list_investments, report_jobs.loan_balances, category_jobs.flatten_categories,
    file_jobs.load_json_ledger_files, file_jobs.duplicate_expenses,
]
UNSCALABLE = ["BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_unscalable_operators(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not [op for op in UNSCALABLE if op in plan]


def test_region_and_type_filters_reach_the_scans(spark, small_dir):
    plan = _plan(cashflow_jobs.monthly_summary(spark, small_dir))
    assert "PushedFilters: [In(region" in plan or "In(region, [BD,GER])" in plan
    assert "In(type, [Investment,Return])" in plan


def test_summary_scans_read_only_needed_columns(spark, small_dir):
    plan = cashflow_jobs.monthly_summary(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "description" not in plan and "subsubcategory" not in plan


def test_year_filter_prunes_posted_partitions(spark, odd_dir, scratch):
    batch_runs.post_entry_batches(spark, odd_dir, scratch).collect()
    posted = spark.read.parquet(f"{scratch}/posted/expense").where(F.col("year") == 2024)
    plan = _plan(posted)
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2024" in plan
    assert posted.select("year").distinct().collect()[0].year == 2024


def test_taka_wallet_reads_only_the_logs_that_move_it(spark, small_dir):
    files = " ".join(cashflow_jobs.bd_wallet_in_eur(spark, small_dir).inputFiles())
    assert "expense_entries" in files and "deposit_entries" in files
    assert "income_entries" not in files and "investment_entries" not in files


def test_share_levels_of_a_small_ledger(spark):
    # Made-up expenses: 30 of Food / Groceries (10 Milk, 20 Bread), 10 of Food / Out, 60 of Rent.
    rows = [("Food", "Groceries", "Milk", 10.0), ("Food", "Groceries", "Bread", 20.0), ("Food", "Out", "", 10.0),
            ("Rent", "", "", 60.0)]
    expenses = spark.createDataFrame([(1, 2024, "GER", *r) for r in rows], "ledger_id long, year int, region string, "
                                     "category string, subcategory string, subsubcategory string, amount_eur double")
    expected = {"category": {"Food": 40.0, "Rent": 60.0}, "subcategory": {"Groceries": 75.0, "Out": 25.0},
                "subsubcategory": {"Milk": 33.33, "Bread": 66.67}}
    for level, shares in expected.items():
        found = {r.key: r.share_pct for r in breakdowns.expense_share(expenses, level).collect()}
        assert found.keys() == shares.keys()
        assert all(abs(found[k] - shares[k]) < 0.01 for k in shares)


def test_drilldown_deals_monthly_sums_out_once(spark):
    from hisab.operators.breakdowns import drilldown_levels

    spending = spark.createDataFrame([], "ledger_id long, month date, category string, subcategory string, subsubcategory string, amount double")
    plan = drilldown_levels(spending)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan and "ENSURE_REQUIREMENTS" not in plan


def test_reports_of_a_ledger_move_its_rows_once(spark):
    """Totals, days and shares are made where the rows were dealt out."""
    rows = spark.createDataFrame([], "ledger_id long, date date, category string, subcategory string, subsubcategory string, amount_eur double")
    daily = _plan(calendar.daily_drilldown_report(rows))
    assert daily.count("Exchange") == 1 and "REPARTITION_BY_COL" in daily
    dealt = breakdowns.by_ledger(breakdowns.monthly_spending(rows))
    for report in (breakdowns.pivot_levels, breakdowns.share_levels, breakdowns.category_pivot):
        assert _plan(report(dealt)).count("Exchange") == 2  # one makes the sums, one deals them out
