"""The command-line entry runs a job and writes its result."""

from __future__ import annotations

from hisab.__main__ import available_jobs, main


def test_cli_lists_and_runs_a_job(spark, small_dir, scratch):
    jobs = available_jobs()
    assert {"monthly_summary", "nightly_ledger_refresh", "stream_monthly_summary"} <= set(jobs)
    out = f"{scratch}/summary"
    assert main(["monthly_summary", small_dir, out, "--param", "year=2024"]) == 0
    written = spark.read.parquet(out)
    assert written.count() > 0
    assert {r.month.year for r in written.select("month").collect()} == {2024}
