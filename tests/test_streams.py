"""Streaming jobs: entries arrive in several files, with a restart between arrivals and late replays."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hisab.plans import cashflow_jobs, file_jobs
from hisab.streaming import ledger_streams as streams
from hisab.sources.tables import read_table
from tests.compare import assert_same_rows

ENTRY_TABLES = ["income_entries", "expense_entries", "investment_entries", "deposit_entries"]


def _stage(spark, source, staging, table, time_col, part):
    """Write one arrival: part 0 and 1 split the table by time; part 2 replays part 0's rows."""
    df = read_table(spark, source, table)
    cut = df.select(F.percentile_approx(time_col, 0.5)).first()[0]
    first = df.where(F.col(time_col) < F.lit(cut))
    pieces = [first, df.where(F.col(time_col) >= F.lit(cut)), first.limit(50)]
    pieces[part].write.mode("append").parquet(f"{staging}/{table}.parquet")


def _stage_static(spark, source, staging, table):
    read_table(spark, source, table).write.mode("overwrite").parquet(f"{staging}/{table}.parquet")


@pytest.fixture()
def arrivals(spark, odd_dir, tmp_path):
    staging = str(tmp_path / "incoming")
    _stage_static(spark, odd_dir, staging, "ledger_settings")

    def arrive(part, tables=ENTRY_TABLES, time_col="entered_at"):
        for table in tables:
            _stage(spark, odd_dir, staging, table, time_col, part)
    return staging, arrive


def test_posting_stream_survives_restarts_and_late_replays(spark, odd_dir, arrivals, tmp_path):
    staging, arrive = arrivals
    root = str(tmp_path / "out")
    for part in range(3):
        arrive(part, ["expense_entries"])
        out = streams.stream_post_expense_entries(spark, staging, root)
    assert_same_rows(out, cashflow_jobs.post_expenses(spark, odd_dir).toPandas(), ["entry_id"])
    quarantined = spark.read.parquet(f"{root}/quarantine")
    checks = cashflow_jobs.validate_records(spark, odd_dir).where("kind = 'expense' AND reject_reason IS NOT NULL")
    assert quarantined.count() == checks.count()


def test_summary_stream_equals_batch_summary(spark, odd_dir, arrivals, tmp_path):
    staging, arrive = arrivals
    root = str(tmp_path / "out")
    for part in range(3):
        arrive(part, ENTRY_TABLES[:3])
        out = streams.stream_monthly_summary(spark, staging, root)
    assert_same_rows(out, cashflow_jobs.monthly_summary(spark, odd_dir).toPandas(), ["ledger_id", "month"])


def test_wallet_stream_equals_batch_wallets(spark, odd_dir, arrivals, tmp_path):
    staging, arrive = arrivals
    root = str(tmp_path / "out")
    for part in range(3):
        arrive(part)
        out = streams.stream_wallet_balances(spark, staging, root)
    assert_same_rows(out, cashflow_jobs.wallet_balances(spark, odd_dir).toPandas(), ["ledger_id"])


def test_file_import_stream_equals_batch_counts(spark, odd_dir, arrivals, tmp_path):
    staging, arrive = arrivals
    root = str(tmp_path / "out")
    for part in range(3):
        arrive(part, ["ledger_docs"], "received_at")
        out = streams.stream_ledger_file_imports(spark, staging, root)
    assert_same_rows(out, file_jobs.import_counts(spark, odd_dir).toPandas(), ["ledger_id", "record_type"])


def test_streams_before_any_input_return_empty_tables(spark, odd_dir, tmp_path):
    staging = str(tmp_path / "incoming")
    for table in ENTRY_TABLES + ["ledger_docs", "ledger_settings"]:
        read_table(spark, odd_dir, table).limit(0).write.parquet(f"{staging}/{table}.parquet")
    assert streams.stream_monthly_summary(spark, staging, str(tmp_path / "a")).count() == 0
    assert streams.stream_ledger_file_imports(spark, staging, str(tmp_path / "b")).count() == 0
