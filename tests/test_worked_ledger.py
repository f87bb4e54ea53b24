"""A small ledger whose answers are worked out by hand from the ledger's formulas.

The ledger is made up for the test: one owner, initial balance 1000 EUR,
one deposit of 14000 Tk, four income rows, six expenses (including a
missing, zero and negative rate) and five investment rows.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from hisab.operators import breakdowns, calendar, cashflow, investments, posting, wallets

LEDGER = 1
AT = datetime(2025, 6, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def ledger(spark):
    income = spark.createDataFrame([
        (1, LEDGER, 1, "Salary", 3000.0, "2024-01-05", "EUR", AT),
        (2, LEDGER, 2, "Profit", 200.0, "2024-01-20", "EUR", AT),
        (3, LEDGER, 3, "Salary", 3000.0, "2024-02-05", "EUR", AT),
        (4, LEDGER, 4, "Salary", 3100.0, "2025-01-05", "EUR", AT),
        (4, LEDGER, 4, "Salary", 3100.0, "2025-01-05", "EUR", AT),  # a replayed delivery
    ], "entry_id long, ledger_id long, seq long, source string, amount double, date string, type string, "
       "entered_at timestamp")
    expenses = spark.createDataFrame([
        (5, LEDGER, 5, "GER", "Food", "Groceries", "", 100.0, 140.0, "2024-01-06", AT),
        (6, LEDGER, 6, "GER", "Food", "Restaurant", "Lunch", 50.0, None, "2024-01-06", AT),
        (7, LEDGER, 7, "BD", "Food", "Bazar", "", 2800.0, 0.0, "2024-01-07", AT),
        (8, LEDGER, 8, "BD", "Transport", "CNG", "", 1400.0, 100.0, "2024-02-29", AT),
        (9, LEDGER, 9, "GER", "Transport", "Fuel", None, 60.0, None, "2024-03-31", AT),
        (10, LEDGER, 10, "BD", "Food", "Outside", "NaN", 700.0, -1.0, "2024-03-02", AT),
        (11, LEDGER, 11, "GER", "Food", "Groceries", "", 9.0, None, "2024-02-30", AT),  # not a real date
    ], "entry_id long, ledger_id long, seq long, region string, category string, subcategory string, "
       "subsubcategory string, amount_local double, rate double, date string, entered_at timestamp")
    invest = spark.createDataFrame([
        (12, LEDGER, 12, "Investment", "Karje hasana", 500.0, "2024-02-10", "", "A", "Street 1", AT),
        (13, LEDGER, 13, "Investment", "Karje hasana", 100.0, "2024-01-15", "", "A", "Street 2", AT),
        (14, LEDGER, 14, "Return", "Karje hasana", 200.0, "2024-03-10", "", "A", "Street 2", AT),
        (15, LEDGER, 15, "Investment", "Stocks", 400.0, "2024-01-25", " \tshares\n", None, None, AT),
        (16, LEDGER, 16, "Return", "Karje hasana", 50.0, "2025-01-10", "", "B", "Street 3", AT),
    ], "entry_id long, ledger_id long, seq long, type string, category string, amount double, date string, "
       "description string, name string, address string, entered_at timestamp")
    deposits = spark.createDataFrame([(17, LEDGER, 17, 14000.0, 140.0, AT)],
                                     "entry_id long, ledger_id long, seq long, amount_tk double, rate double, "
                                     "entered_at timestamp")
    settings = spark.createDataFrame([(LEDGER, 1000.0, None, None)],
                                     "ledger_id long, initial_balance_eur double, current_balance_eur double, "
                                     "current_balance_bd double")
    return posting.post_all(income, expenses, invest, deposits), settings


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_posting_converts_and_cleans(ledger):
    p, _ = ledger
    exp = {r.entry_id: r for r in p.expenses.collect()}
    assert sorted(exp) == [5, 6, 7, 8, 9, 10]
    assert (exp[5].rate, exp[5].amount_eur) == (1.0, 100.0)
    assert (exp[7].rate, exp[7].amount_eur) == (140.0, 20.0)
    assert (exp[8].rate, exp[8].amount_eur) == (100.0, 14.0)
    assert (exp[10].rate, exp[10].amount_eur, exp[10].subsubcategory) == (-1.0, 0.0, "")
    assert exp[9].subsubcategory == ""
    inv = {r.entry_id: r for r in p.investments.collect()}
    assert inv[15].description == "shares" and inv[15].name is None
    assert p.income.count() == 4


def test_monthly_summary_totals_and_balances(ledger):
    p, settings = ledger
    summary = cashflow.monthly_summary(cashflow.summary_flows(p.income, p.expenses, p.investments))
    assert _rows(summary, "month", "income", "ger_exp", "bd_exp_tk", "bd_exp_eur", "net_inv", "balance",
                 "cash_balance") == [
        (date(2024, 1, 1), 3200.0, 150.0, 2800.0, 20.0, -500.0, 3530.0, 2530.0),
        (date(2024, 2, 1), 3000.0, 0.0, 1400.0, 10.0, -500.0, 3490.0, 2490.0),
        (date(2024, 3, 1), 0.0, 60.0, 700.0, 5.0, 200.0, -265.0, 135.0),
        (date(2025, 1, 1), 3100.0, 0.0, 0.0, 0.0, 50.0, 3050.0, 3150.0),
    ]
    totals = {r.row_kind: r for r in cashflow.summary_totals(summary, settings).collect()}
    t, a = totals["TOTAL"], totals["AVERAGE"]
    assert (t.months, t.income, t.ger_exp, t.bd_exp_tk, t.bd_exp_eur, t.net_inv, t.balance, t.cash_balance) == (
        4, 9300.0, 210.0, 4900.0, 35.0, -750.0, 9805.0, 8305.0)
    assert (a.income, a.ger_exp, a.bd_exp_tk, a.bd_exp_eur, a.net_inv, a.balance, a.cash_balance) == (
        2325.0, 52.5, 1225.0, 8.75, -187.5, 2451.25, 2076.25)
    assert cashflow.total_balance(cashflow.summary_totals(summary, settings), settings).first().total_balance == 10805
    only_2024 = cashflow.monthly_summary(cashflow.summary_flows(p.income, p.expenses, p.investments, 2024))
    assert cashflow.total_balance(cashflow.summary_totals(only_2024, settings), settings).first().total_balance == 7755


def test_empty_ledger_has_total_of_zeros_and_no_average(spark, ledger):
    p, _ = ledger
    settings = spark.createDataFrame([(2, None, None, None)], "ledger_id long, initial_balance_eur double, "
                                      "current_balance_eur double, current_balance_bd double")
    summary = cashflow.monthly_summary(cashflow.summary_flows(p.income, p.expenses, p.investments))
    rows = cashflow.summary_totals(summary.where("ledger_id = 2"), settings).collect()
    assert [(r.row_kind, r.months, r.balance) for r in rows] == [("TOTAL", 0, 0.0)]


def test_wallets(ledger):
    p, settings = ledger
    w = wallets.wallet_balances(wallets.wallet_flows(p.income, p.expenses, p.investments, p.deposits), settings)
    r = w.first()
    assert (r.wallet_eur, r.cash_wallet_eur, r.wallet_bd) == (7840.0, 8340.0, 9100.0)
    assert wallets.bd_wallet_in_eur(w, 140.0).first().wallet_bd_eur == 65.0
    assert wallets.bd_wallet_in_eur(w, 0.0).first().wallet_bd_eur == 0.0


def test_loans_follow_entry_order(ledger):
    p, _ = ledger
    assert _rows(investments.loan_balances(p.investments), "name", "first_date", "address", "given", "returned",
                 "owed") == [("A", date(2024, 2, 10), "Street 1", 600.0, 200.0, 400.0),
                             ("B", date(2025, 1, 10), "Street 3", 0.0, 50.0, -50.0)]


def test_shares(ledger):
    p, _ = ledger
    shares = {r.key: (r.amount, round(r.share_pct, 1)) for r in breakdowns.expense_share(p.expenses).collect()}
    assert shares == {"Food": (170.0, 69.7), "Transport": (74.0, 30.3)}
    inv = {r.category: (r.amount, r.share_pct) for r in breakdowns.investment_share(p.investments).collect()}
    assert inv == {"Karje hasana": (600.0, 60.0), "Stocks": (400.0, 40.0)}


def test_daily_totals_fill_the_real_calendar(ledger):
    p, _ = ledger
    jan = calendar.daily_totals(p.expenses, 2024, 1).collect()
    assert len(jan) == 31
    by_label = {r.day_label: r.total for r in jan}
    assert by_label["06.Sat"] == 150.0 and by_label["07.Sun"] == 20.0 and sum(by_label.values()) == 170.0
    feb = calendar.daily_totals(p.expenses, 2024, 2).collect()
    assert len(feb) == 29 and {r.day_label: r.total for r in feb}["29.Thu"] == 14.0


def test_trend_keeps_months_with_income(ledger):
    p, _ = ledger
    trend = cashflow.monthly_trend(cashflow.summary_flows(p.income, p.expenses, p.investments))
    rows = {r.month: r for r in trend.collect()}
    assert sorted(rows) == [date(2024, 1, 1), date(2024, 2, 1), date(2025, 1, 1)]
    assert rows[date(2024, 2, 1)].ger_exp is None


def test_pivots_with_margins(ledger):
    p, _ = ledger
    eur = {(r.month, r.category): r.amount for r in breakdowns.pivot_margins(p.expenses).collect()}
    assert eur[(date(2024, 1, 1), "Food")] == 170.0 and eur[(date(2024, 1, 1), "Transport")] == 0.0
    assert eur[(date(2024, 2, 1), "Transport")] == 14.0 and eur[(date(2024, 3, 1), "Transport")] == 60.0
    assert eur[(None, None)] == 244.0
    tk = {(r.month, r.category): r.amount for r in breakdowns.pivot_margins(p.expenses, region="BD").collect()}
    assert tk[(date(2024, 1, 1), "Food")] == 2800.0 and tk[(date(2024, 2, 1), "Transport")] == 1400.0
    assert tk[(date(2024, 3, 1), "Food")] == 700.0 and tk[(None, None)] == 4900.0
    inv = {(r.month, r.category): r.amount for r in investments.investment_pivot(p.investments).collect()}
    assert inv[(date(2024, 1, 1), "Karje hasana")] == 100.0 and inv[(date(2024, 2, 1), "Karje hasana")] == 500.0
    assert inv[(date(2024, 3, 1), "Karje hasana")] == 200.0 and inv[(date(2025, 1, 1), "Karje hasana")] == 50.0
    assert inv[(date(2024, 1, 1), "Stocks")] == 400.0 and inv[(date(2024, 1, 1), None)] == 500.0


def test_report_law_and_formatting(spark, ledger):
    p, settings = ledger
    summary = cashflow.monthly_summary(cashflow.summary_flows(p.income, p.expenses, p.investments))
    report = cashflow.monthly_summary_report(summary, cashflow.summary_totals(summary, settings))
    for r in report.collect():
        assert r.balance - r.cash_balance == pytest.approx(-2 * r.net_inv)
    assert [r.row_kind for r in report.orderBy("ordinal").collect()][-2:] == ["TOTAL", "AVERAGE"]
    text = cashflow.format_report_amounts(report).where(F.col("row_kind") == "MONTH").orderBy("month").first()
    assert (text.label, text.income_text, text.net_inv_text) == ("January 2024", "3200.00", "-500.00")
    ties = spark.createDataFrame([(0.125,), (-0.001,), (1234.5,)], "v double")
    from hisab.functions.amounts import format_money
    assert [r[0] for r in ties.select(format_money("v")).collect()] == ["0.13", "0.00", "1234.50"]
