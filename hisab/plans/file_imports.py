"""Importing ledger files into the stored ledgers, and the reports over entries and imported records together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hisab.operators import breakdowns, calendar, cashflow, categories, imports, investments
from hisab.plans.batch_runs import post_entry_batches
from hisab.plans.concurrency import run_together
from hisab.plans.ledger_store import append_file_records, posted_path, read_posted
from hisab.session import run_folder
from hisab.sources import csv_files, json_files, store
from hisab.sources.tables import open_tables


def import_files(spark: SparkSession, folder: str, root: str) -> None:
    """Append the records of every ledger file to the stored ledgers, each file once.

    Unreadable and damaged files and rejected CSV rows are listed in quarantine
    tables with a reason.
    """
    docs = json_files.distinct_docs(open_tables(spark, folder).ledger_docs)
    parsed = json_files.parse_json_docs(docs)
    store.publish(json_files.json_records(parsed), root, "json_records")
    store.publish(csv_files.load_csv_ledger_files(docs), root, "csv_rows")
    json_rows, csv_rows = (store.read_published(spark, root, name) for name in ("json_records", "csv_rows"))
    tasks = [
        lambda kind=kind: append_file_records(imports.file_records(json_rows, csv_rows, docs, kind), posted_path(root, kind))
        for kind in imports.FILE_FIELDS]
    rejected = json_files.rejected_json_files(parsed).unionByName(csv_files.damaged_csv_files(docs))
    tasks.append(lambda: store.publish(rejected, root, "quarantined_files"))
    tasks.append(lambda: store.publish(csv_rows.where("reject_reason is not null"), root, "quarantined_csv_rows"))
    run_together(tasks)


def import_ledger_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Import every ledger file: records appended to the stored ledgers, trees merged, settings upserted.

    Returns the upserted settings.
    """
    root = root or run_folder(spark, "file-import")
    t = open_tables(spark, folder)
    import_files(spark, folder, root)
    parsed = json_files.parse_json_docs(t.ledger_docs)
    subtrees = categories.file_subtrees(json_files.incoming_category_trees(parsed))
    store.publish(categories.merge_categories(t.category_nodes, subtrees), root, "category_nodes")
    store.publish(imports.merge_settings(t.ledger_settings, json_files.latest_balances(parsed)), root, "ledger_settings")
    return store.read_published(spark, root, "ledger_settings")


def import_files_and_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Post the entry logs, import the ledger files, and publish the monthly report over both together."""
    root = root or run_folder(spark, "import-refresh")
    post_entry_batches(spark, folder, root)
    import_ledger_files(spark, folder, root)
    posted = read_posted(spark, folder, root)
    summary = cashflow.monthly_summary(cashflow.summary_flows(posted.income, posted.expenses, posted.investments))
    totals = cashflow.summary_totals(summary, open_tables(spark, folder).ledger_settings)
    store.publish(cashflow.monthly_summary_report(summary, totals), root, "monthly_summary_report")
    return store.read_published(spark, root, "monthly_summary_report")


def refresh_all_reports(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Post the entry logs, import the ledger files, and publish every other report over both together.

    Returns the expense drill-down.
    """
    root = root or run_folder(spark, "all-reports")
    post_entry_batches(spark, folder, root)
    import_files(spark, folder, root)
    posted = read_posted(spark, folder, root)
    # Monthly sums of each ledger, from which both the drill-down and the shares follow.
    spending = breakdowns.by_ledger(breakdowns.monthly_spending(posted.expenses)).persist()
    tables = {
        "expense_drilldown": breakdowns.pivot_levels(spending),
        "monthly_trend": cashflow.monthly_trend(cashflow.summary_flows(posted.income, posted.expenses, posted.investments)),
        "spending_shares": breakdowns.share_levels(spending),
        "daily_drilldown": calendar.daily_drilldown_report(posted.expenses),
        "investment_share": breakdowns.investment_share(posted.investments),
        "investment_report": investments.investment_report(posted.investments.withColumn("entry_id", F.coalesce("entry_id", "seq"))),
    }
    try:
        run_together([lambda name=name, df=df: store.publish(df, root, name) for name, df in tables.items()])
    finally:
        spending.unpersist()
    return store.read_published(spark, root, "expense_drilldown")
