"""Ledger files and logs that are valid but unusual.  All records here are made up."""

from datetime import date

from hisab.operators.investments import investment_pivot
from hisab.plans import batch_runs
from hisab.streaming import ledger_streams

TABLES = ["income_entries", "expense_entries", "investment_entries", "deposit_entries", "ledger_settings"]


def test_month_totals_hold_money_without_category(spark):
    rows = [(1, "Investment", "Gold", 10.0), (1, "Return", None, 5.0), (2, "Investment", None, 3.0)]
    posted = spark.createDataFrame([(*r, date(2024, 5, 2), 2024) for r in rows],
                                   "ledger_id long, type string, category string, amount double, date date, year int")
    found = {(r.ledger_id, r.category): r.amount for r in investment_pivot(posted).collect()}
    assert found == {(1, "Gold"): 10.0, (1, None): 15.0, (2, None): 3.0}


def test_logs_without_valid_rows(spark, small_dir, scratch):
    for name in TABLES:
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name in ("deposit_entries", "expense_entries"):
            table = table.limit(0)
        table.write.parquet(f"{scratch}/in/{name}.parquet")
    for _ in range(2):
        assert batch_runs.nightly_ledger_refresh(spark, f"{scratch}/in", f"{scratch}/store").count() > 0
    early = batch_runs.incremental_monthly_summary_upsert(spark, f"{scratch}/in", "1990-01-01T00:00:00+00:00", f"{scratch}/early")
    assert early.count() > 0
    assert ledger_streams.stream_post_expense_entries(spark, f"{scratch}/in", f"{scratch}/stream").count() == 0
