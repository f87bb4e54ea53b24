"""Batch runs that write: posting, nightly refresh and incremental merge."""

from __future__ import annotations

import os
from datetime import date
from hisab.plans import batch_runs, cashflow_jobs
from hisab.plans import cashflow_sql as sql
from hisab.sources import store
from tests.compare import assert_same_rows, duckdb_frame


def test_posting_counts_and_rerun_adds_nothing(spark, odd_dir, scratch):
    counts = batch_runs.post_entry_batches(spark, odd_dir, scratch).toPandas()
    checks = cashflow_jobs.validate_records(spark, odd_dir).toPandas()
    for (ledger, kind), group in checks.groupby(["ledger_id", "kind"]):
        row = counts[(counts.ledger_id == ledger) & (counts.kind == kind)].iloc[0]
        assert row.accepted == group.reject_reason.isna().sum()
        assert row.rejected == group.reject_reason.notna().sum()
    assert len(counts) == 4 * checks.ledger_id.nunique()
    first = {k: spark.read.parquet(f"{scratch}/posted/{k}").count() for k in ("income", "expense", "investment",
                                                                              "deposit")}
    quarantined = spark.read.parquet(f"{scratch}/quarantine/expense").count()
    batch_runs.post_entry_batches(spark, odd_dir, scratch).collect()
    again = {k: spark.read.parquet(f"{scratch}/posted/{k}").count() for k in first}
    assert again == first
    assert spark.read.parquet(f"{scratch}/quarantine/expense").count() == quarantined
    assert first["expense"] == cashflow_jobs.post_expenses(spark, odd_dir).count()


def test_nightly_refresh_publishes_the_report_and_repeats(spark, odd_dir, scratch):
    out = batch_runs.nightly_ledger_refresh(spark, odd_dir, scratch)
    assert_same_rows(out, duckdb_frame(odd_dir, sql.MONTHLY_SUMMARY_REPORT_SQL), ["ledger_id", "ordinal"])
    before = store.current_folder(spark, f"{scratch}/reports", "wallet_balances")
    again = batch_runs.nightly_ledger_refresh(spark, odd_dir, scratch)
    assert_same_rows(again, duckdb_frame(odd_dir, sql.MONTHLY_SUMMARY_REPORT_SQL), ["ledger_id", "ordinal"])
    after = store.current_folder(spark, f"{scratch}/reports", "wallet_balances")
    assert before != after
    assert_same_rows(store.read_published(spark, f"{scratch}/reports", "wallet_balances"),
                     duckdb_frame(odd_dir, sql.WALLET_BALANCES_SQL), ["ledger_id"])


def test_incremental_upsert_equals_full_summary(spark, odd_dir, scratch):
    out = batch_runs.incremental_monthly_summary_upsert(spark, odd_dir, root=scratch)
    assert_same_rows(out, duckdb_frame(odd_dir, sql.MONTHLY_SUMMARY_SQL), ["ledger_id", "month"])


def test_posting_counts_match_sql(spark, odd_dir, scratch):
    assert_same_rows(batch_runs.post_entry_batches(spark, odd_dir, scratch),
                     duckdb_frame(odd_dir, sql.POST_ENTRY_BATCHES_SQL), ["ledger_id", "kind"])
