"""Laws the operators must keep, checked against brute-force versions on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hisab.operators import breakdowns, calendar, posting
from hisab.operators.ranking import position_within
from hisab.sources.tables import open_tables


@pytest.fixture(scope="module")
def expenses(spark, odd_dir):
    return posting.post_expenses(open_tables(spark, odd_dir).expense_entries)


@pytest.mark.parametrize("width", [1, 7, 4096])
def test_bucketed_positions_equal_plain_row_number(expenses, width):
    plain = expenses.withColumn(
        "expected", F.row_number().over(Window.partitionBy("ledger_id").orderBy("seq", "entry_id")))
    ranked = position_within(plain, ["ledger_id"], "seq", "entry_id", "ordinal", bucket_width=width)
    assert ranked.where(F.col("ordinal") != F.col("expected")).count() == 0
    assert ranked.count() == expenses.count()


def test_positions_with_a_leading_key(expenses):
    df = expenses.withColumn("kind", (F.col("entry_id") % 3).cast("int"))
    plain = df.withColumn(
        "expected", F.row_number().over(Window.partitionBy("ledger_id").orderBy("kind", "seq", "entry_id")))
    ranked = position_within(plain, ["ledger_id"], "seq", "entry_id", "ordinal", bucket_width=5,
                             leading_cols=["kind"])
    assert ranked.where(F.col("ordinal") != F.col("expected")).count() == 0


def _sums(df, *keys):
    return {tuple(r[k] for k in keys): r.amount for r in df.collect()}


def test_pivot_margins_add_up(expenses):
    full = breakdowns.pivot_margins(expenses)
    cells = full.where(F.col("month").isNotNull() & F.col("category").isNotNull())
    rows = full.where(F.col("month").isNotNull() & F.col("category").isNull())
    cols = full.where(F.col("month").isNull() & F.col("category").isNotNull())
    grand = _sums(full.where(F.col("month").isNull() & F.col("category").isNull()), "ledger_id")
    direct = _sums(expenses.groupBy("ledger_id").agg(F.sum("amount_eur").alias("amount")), "ledger_id")
    for part in (cells, rows, cols):
        per_ledger = _sums(part.groupBy("ledger_id").agg(F.sum("amount").alias("amount")), "ledger_id")
        assert per_ledger.keys() == grand.keys()
        for ledger, total in grand.items():
            assert per_ledger[ledger] == pytest.approx(total, rel=1e-9, abs=1e-6)
    for ledger, total in grand.items():
        assert direct[ledger] == pytest.approx(total, rel=1e-9, abs=1e-6)


def test_daily_drilldown_has_every_day_and_adds_up(expenses):
    report = calendar.daily_drilldown_report(expenses)
    days = report.where(F.col("day").isNotNull() & F.col("category").isNull())
    per_month = {(r.ledger_id, r.month): r.n for r in days.groupBy("ledger_id", "month")
                 .agg(F.count(F.lit(1)).alias("n")).collect()}
    for (ledger, month), n in per_month.items():
        import calendar as cal
        assert n == cal.monthrange(month.year, month.month)[1]
    month_totals = _sums(report.where(F.col("day").isNull() & F.col("category").isNull()), "ledger_id", "month")
    day_sums = _sums(days.groupBy("ledger_id", "month").agg(F.sum("amount").alias("amount")), "ledger_id", "month")
    for key, total in month_totals.items():
        assert day_sums[key] == pytest.approx(total, rel=1e-9, abs=1e-6)
    saturdays = report.where(F.col("is_saturday")).select(F.dayofweek("day").alias("d")).distinct().collect()
    assert [r.d for r in saturdays] == [7]


def test_shares_add_to_100_within_each_parent(expenses):
    report = breakdowns.spending_share_report(expenses).where(F.col("share_pct").isNotNull())
    sums = (report.groupBy("ledger_id", "level", F.when(F.col("level") >= 2, F.col("category")).alias("p1"),
                           F.when(F.col("level") == 3, F.col("subcategory")).alias("p2"))
            .agg(F.sum("share_pct").alias("total")).collect())
    assert sums and all(r.total == pytest.approx(100.0, abs=1e-6) for r in sums)


def test_results_do_not_depend_on_other_ledgers(spark, expenses):
    one = expenses.select("ledger_id").distinct().orderBy("ledger_id").first().ledger_id
    alone = breakdowns.expense_share(expenses.where(F.col("ledger_id") == one))
    together = breakdowns.expense_share(expenses).where(F.col("ledger_id") == one)
    assert sorted(alone.collect()) == sorted(together.collect())


def test_investment_report_sections_equal_their_views(spark, odd_dir):
    from hisab.operators import investments

    inv = posting.post_investments(open_tables(spark, odd_dir).investment_entries)
    report = investments.investment_report(inv)
    sections = {r.section: r.n for r in report.groupBy("section").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sections["investment"] == investments.list_investments(inv).count()
    assert sections["return"] == investments.list_returns(inv).count()
    assert sections["loan"] == investments.loan_balances(inv).count()
    assert sections["pivot"] == investments.investment_pivot(inv).count()
    owed = {(r.ledger_id, r.name): r.owed for r in report.where("section = 'loan'").collect()}
    assert owed == {(r.ledger_id, r.name): r.owed for r in investments.loan_balances(inv).collect()}
    listed = {(r.ledger_id, r.ordinal, r.amount) for r in report.where("section = 'investment'").collect()}
    assert listed == {(r.ledger_id, r.ordinal, r.amount) for r in investments.list_investments(inv).collect()}
