"""Shared folders come from the session's checkpoint setting; every run gets its own folder."""

from __future__ import annotations

from hisab.session import run_folder, shared_dir


def test_shared_dir_follows_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert shared_dir(spark) == configured.rstrip("/")


def test_run_folders_are_unique_and_under_the_shared_dir(spark):
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second
    assert first.startswith(shared_dir(spark)) and second.startswith(shared_dir(spark))
