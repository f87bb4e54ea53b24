"""Posting, cash-flow and wallet jobs agree with their SQL statements on a second engine."""

from __future__ import annotations

import pytest

from hisab.plans import cashflow_jobs as jobs
from hisab.plans import cashflow_sql as sql
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (jobs.validate_records, sql.VALIDATE_RECORDS_SQL, ["kind", "entry_id"]),
    (jobs.post_expenses, sql.POST_EXPENSES_SQL, ["entry_id"]),
    (jobs.post_income, sql.POST_INCOME_SQL, ["entry_id"]),
    (jobs.post_investments, sql.POST_INVESTMENTS_SQL, ["entry_id"]),
    (jobs.post_deposits, sql.POST_DEPOSITS_SQL, ["entry_id"]),
    (jobs.monthly_income, sql.MONTHLY_INCOME_SQL, ["ledger_id", "month"]),
    (jobs.monthly_ger_expenses, sql.MONTHLY_GER_EXPENSES_SQL, ["ledger_id", "month"]),
    (jobs.monthly_bd_expenses_local, sql.MONTHLY_BD_EXPENSES_LOCAL_SQL, ["ledger_id", "month"]),
    (jobs.monthly_bd_expenses_eur, sql.MONTHLY_BD_EXPENSES_EUR_SQL, ["ledger_id", "month"]),
    (jobs.monthly_investments, sql.MONTHLY_INVESTMENTS_SQL, ["ledger_id", "month"]),
    (jobs.monthly_returns, sql.MONTHLY_RETURNS_SQL, ["ledger_id", "month"]),
    (jobs.active_months, sql.ACTIVE_MONTHS_SQL, ["ledger_id", "month"]),
    (jobs.align_months, sql.ALIGN_MONTHS_SQL, ["ledger_id", "month"]),
    (jobs.monthly_summary, sql.MONTHLY_SUMMARY_SQL, ["ledger_id", "month"]),
    (jobs.summary_totals, sql.SUMMARY_TOTALS_SQL, ["ledger_id", "row_kind"]),
    (jobs.monthly_summary_report, sql.MONTHLY_SUMMARY_REPORT_SQL, ["ledger_id", "ordinal"]),
    (jobs.format_report_amounts, sql.FORMAT_REPORT_AMOUNTS_SQL, ["ledger_id", "row_kind", "month"]),
    (jobs.total_balance, sql.TOTAL_BALANCE_SQL, ["ledger_id"]),
    (jobs.active_years, sql.ACTIVE_YEARS_SQL, ["ledger_id", "year"]),
    (jobs.total_balance_by_year, sql.TOTAL_BALANCE_BY_YEAR_SQL, ["ledger_id", "year"]),
    (jobs.monthly_trend, sql.MONTHLY_TREND_SQL, ["ledger_id", "month"]),
    (jobs.bd_conversion_gap, sql.BD_CONVERSION_GAP_SQL, ["ledger_id", "month"]),
    (jobs.wallet_balances, sql.WALLET_BALANCES_SQL, ["ledger_id"]),
    (jobs.bd_wallet_in_eur, sql.BD_WALLET_IN_EUR_SQL, ["ledger_id"]),
    (jobs.wallet_offsets, sql.WALLET_OFFSETS_SQL, ["ledger_id"]),
    (jobs.with_calendar, sql.WITH_CALENDAR_SQL, ["entry_id"]),
    (jobs.yearly_summary, sql.YEARLY_SUMMARY_SQL, ["ledger_id", "year"]),
]


@pytest.mark.parametrize("job,statement,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, statement, key):
    assert_same_rows(job(spark, odd_dir), duckdb_frame(odd_dir, statement), key)


@pytest.mark.parametrize("job,statement,key", CASES[:16], ids=[c[0].__name__ for c in CASES[:16]])
def test_job_matches_sql_on_small_tables(spark, small_dir, job, statement, key):
    assert_same_rows(job(spark, small_dir), duckdb_frame(small_dir, statement), key)


def test_ledger_overview_agrees_with_its_parts(spark, odd_dir):
    overview = {r.ledger_id: r for r in jobs.ledger_overview(spark, odd_dir).collect()}
    balances = {r.ledger_id: r.total_balance for r in jobs.total_balance(spark, odd_dir).collect()}
    wallet = {r.ledger_id: r for r in jobs.wallet_balances(spark, odd_dir).collect()}
    months = duckdb_frame(odd_dir, sql.MONTHLY_SUMMARY_SQL).groupby("ledger_id").month.count().to_dict()
    from hisab.plans import report_jobs

    loans = report_jobs.loan_balances(spark, odd_dir).toPandas()
    open_loans = loans[loans.owed > 0].groupby("ledger_id").owed.agg(["count", "sum"])
    assert set(overview) == set(balances)
    for ledger, row in overview.items():
        assert row.total_balance == pytest.approx(balances[ledger])
        assert row.wallet_eur == pytest.approx(wallet[ledger].wallet_eur)
        assert row.wallet_bd_eur == pytest.approx(wallet[ledger].wallet_bd / 140)
        assert row.months == months.get(ledger, 0)
        expected = open_loans.loc[ledger] if ledger in open_loans.index else None
        assert row.open_loans == (0 if expected is None else expected["count"])
        assert row.loans_owed == pytest.approx(0.0 if expected is None else expected["sum"])
