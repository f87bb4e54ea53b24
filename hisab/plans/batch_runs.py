"""Batch runs that write ledger state: posting, nightly report refresh and incremental summary merge.

Every run writes under a store root (a folder on shared storage).  Posted
tables are appended by year and sorted by ledger; report tables are replaced whole
through :mod:`hisab.sources.store`, so readers always see a complete
version.  Runs are safe to repeat on the same input.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hisab.constants import KINDS
from hisab.operators import (
    breakdowns,
    calendar,
    cashflow,
    investments,
    posting,
    wallets,
)
from hisab.plans.cashflow_jobs import post_flows
from hisab.plans.concurrency import run_together
from hisab.plans.ledger_store import append_entries, append_rejects, posted_path, quarantine_path, read_posted
from hisab.session import run_folder
from hisab.sources import store
from hisab.sources.tables import ENTRY_TABLES, LedgerTables, open_tables

POSTERS = {
    "income": posting.post_income,
    "expense": posting.post_expenses,
    "investment": posting.post_investments,
    "deposit": posting.post_deposits,
}


def _with_year(kind: str, df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("entered_date")) if kind == "deposit" else df


def post_entry_batches(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Post the four entry logs into the store and report accepted and rejected entries.

    Replays count once, posted rows are appended by year and clustered by ledger,
    rejected entries go to a quarantine with their reason, and a second run
    on the same input adds nothing.  Returns one row per ledger with any
    entry and per kind: ``accepted`` and ``rejected`` distinct entries.
    """
    t = open_tables(spark, folder)
    root = root or run_folder(spark, "ledger-store")

    def post_kind(kind: str) -> None:
        entries = t.table(ENTRY_TABLES[kind])
        posted = _with_year(kind, POSTERS[kind](entries))
        append_entries(posted, posted_path(root, kind), f"{root.rstrip('/')}/id_filters/{kind}")
        rejects = posting.distinct_entries(
            entries.withColumn("reject_reason", posting.reject_reason(kind)).where(F.col("reject_reason").isNotNull()))
        append_rejects(rejects.withColumn("year", F.year("entered_at")), quarantine_path(root, kind))

    # The four logs are independent, so their jobs run side by side.
    run_together([lambda kind=kind: post_kind(kind) for kind in KINDS])
    return batch_counts([posting.validate_entries(t.table(ENTRY_TABLES[kind]), kind) for kind in KINDS])


def batch_counts(checks: list[DataFrame]) -> DataFrame:
    """Accepted and rejected distinct entries per ledger and kind, zeros included."""
    everything = checks[0]
    for c in checks[1:]:
        everything = everything.unionByName(c)
    ledgers = everything.select("ledger_id").distinct()
    grid = ledgers.select("ledger_id", F.explode(F.array(*[F.lit(k) for k in KINDS])).alias("kind"))
    counts = everything.groupBy("ledger_id", "kind").agg(
        F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("accepted"),
        F.count(F.col("reject_reason")).alias("rejected"))
    return (grid.join(counts, ["ledger_id", "kind"], "left")
            .select("ledger_id", "kind", F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
                    F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected")))


def write_report_tables(posted: posting.PostedLedgers, settings: DataFrame, root: str) -> None:
    """Rebuild every report table from posted rows and publish each as a whole new version."""
    flows = cashflow.summary_flows(posted.income, posted.expenses, posted.investments)
    # One row per ledger and month, and one per ledger: several tables are built from each.
    summary = cashflow.monthly_summary(flows).persist()
    wallet = wallets.wallet_balances(
        wallets.wallet_flows(posted.income, posted.expenses, posted.investments, posted.deposits), settings).persist()
    # Monthly sums of each ledger, from which both the category pivot and the shares follow.
    spending = breakdowns.by_ledger(breakdowns.monthly_spending(posted.expenses)).persist()
    totals = cashflow.summary_totals(summary, settings)
    tables = {
        "monthly_summary_report": cashflow.monthly_summary_report(summary, totals),
        "total_balance": cashflow.total_balance(totals, settings),
        "wallet_balances": wallet,
        "bd_wallet_in_eur": wallets.bd_wallet_in_eur(wallet),
        "loan_balances": investments.loan_balances(posted.investments),
        "monthly_by_category": breakdowns.category_pivot(spending),
        "daily_drilldown_report": calendar.daily_drilldown_report(posted.expenses),
        "spending_share_report": breakdowns.share_levels(spending),
    }
    reports = f"{root.rstrip('/')}/reports"
    try:
        run_together([lambda name=name, df=df: store.publish(df, reports, name) for name, df in tables.items()])
    finally:
        summary.unpersist()
        wallet.unpersist()
        spending.unpersist()


def nightly_ledger_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Post the day's entries, rebuild every ledger's reports from all posted rows, publish them.

    Returns the published monthly summary report.  Reports never read the
    category tree.  Running it again on the same input gives the same tables.
    """
    root = root or run_folder(spark, "nightly")
    post_entry_batches(spark, folder, root)
    posted = read_posted(spark, folder, root)
    write_report_tables(posted, open_tables(spark, folder).ledger_settings, root)
    return store.read_published(spark, f"{root.rstrip('/')}/reports", "monthly_summary_report")


def write_monthly_summary_report(spark: SparkSession, folder: str, root: str | None = None,
                                 year: int | None = None) -> DataFrame:
    """Publish the monthly report, total balances and BD wallets in EUR; return the report."""
    t = open_tables(spark, folder)
    root = root or run_folder(spark, "summary-report")
    p = post_flows(t)
    flows = cashflow.summary_flows(p.income, p.expenses, p.investments, year)
    # The summary has one row per ledger and month, so keeping it for the
    # three tables built from it costs little and saves two passes over the entries.
    summary = cashflow.monthly_summary(flows).persist()
    try:
        totals = cashflow.summary_totals(summary, t.ledger_settings)
        wallet = wallets.wallet_balances(wallets.wallet_flows(p.income, p.expenses, p.investments, p.deposits),
                                         t.ledger_settings)
        store.publish(cashflow.monthly_summary_report(summary, totals), root, "monthly_summary_report")
        store.publish(cashflow.total_balance(totals, t.ledger_settings), root, "total_balance")
        store.publish(wallets.bd_wallet_in_eur(wallet), root, "bd_wallet_in_eur")
    finally:
        summary.unpersist()
    return store.read_published(spark, root, "monthly_summary_report")


def post_summary_entries(t: LedgerTables, root: str, period: Column) -> DataFrame:
    """Post the entries of a period into the store, with what the summary needs of them; return their flows."""
    needed = {kind: ["entry_id", "seq", *columns] for kind, columns in cashflow.SUMMARY_INPUTS.items()}
    posted = {kind: POSTERS[kind](t.table(ENTRY_TABLES[kind]).where(period), columns=columns) for kind, columns in needed.items()}
    run_together([lambda kind=kind, df=df: append_entries(df, posted_path(root, kind), f"{root}/id_filters/{kind}")
                  for kind, df in posted.items()])
    return cashflow.summary_flows(posted["income"], posted["expense"], posted["investment"])


def merge_summary_months(stored: DataFrame, all_flows: DataFrame, new_flows: DataFrame) -> DataFrame:
    """Rows of the month partitions touched by new flows, recomputed where a ledger's month changed.

    Only (ledger, month) keys with new flows are recomputed, from all flows
    of those keys; other ledgers in a touched month keep their stored rows.
    """
    touched = new_flows.select("ledger_id", "month").distinct()
    recomputed = cashflow.monthly_summary(all_flows.join(touched, ["ledger_id", "month"], "left_semi"))
    months = touched.select("month").distinct()
    kept = (stored.join(months, "month", "left_semi")
            .join(touched, ["ledger_id", "month"], "left_anti"))
    return kept.unionByName(recomputed.select(*stored.columns))


def store_monthly_summary(flows: DataFrame, path: str) -> None:
    """Write a monthly summary table partitioned by month (the table the upsert maintains)."""
    (cashflow.monthly_summary(flows).hint("rebalance", "month")
     .write.mode("overwrite").partitionBy("month").parquet(path))


def upsert_monthly_summary(spark: SparkSession, path: str, all_flows: DataFrame, new_flows: DataFrame,
                           staging: str) -> None:
    """Merge new flows into the stored summary, overwriting only the month partitions they touch.

    The merged rows read the partitions they replace, so they are written to
    ``staging`` first and then moved in with dynamic partition overwrite.
    """
    stored = spark.read.schema(cashflow.monthly_summary(all_flows).schema).parquet(path)
    merged = merge_summary_months(stored, all_flows, new_flows)
    merged.write.mode("overwrite").parquet(staging)
    (spark.read.schema(merged.schema).parquet(staging).hint("rebalance", "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


def incremental_monthly_summary_upsert(spark: SparkSession, folder: str,
                                       cutoff: str = "2026-07-01T00:00:00+00:00",
                                       root: str | None = None) -> DataFrame:
    """Store the summary of entries posted before ``cutoff``, then merge in the later ones.

    Later entries (backdated ones included) touch some (ledger, month) keys;
    only those keys are recomputed, from the posted rows of their years, and
    only their month partitions are rewritten.  Returns the final stored table.
    """
    t = open_tables(spark, folder)
    root = (root or run_folder(spark, "summary-upsert")).rstrip("/")
    path = f"{root}/monthly_summary"
    is_old = F.col("entered_at") < F.lit(datetime.fromisoformat(cutoff).astimezone(timezone.utc))
    store_monthly_summary(post_summary_entries(t, root, is_old), path)
    new_flows = post_summary_entries(t, root, ~is_old)
    upsert_monthly_summary(spark, path, touched_flows(read_posted(spark, folder, root), new_flows), new_flows, f"{root}/staged_months")
    final = spark.read.schema(cashflow.monthly_summary(new_flows).schema).parquet(path)
    return final.select("ledger_id", "month", *cashflow.SUMMARY_MEASURES)


def touched_flows(posted: posting.PostedLedgers, new_flows: DataFrame) -> DataFrame:
    """Summary flows of all posted rows in the (ledger, month) keys that new flows touch.

    Posted tables have a folder per year, so only the touched years are read.
    """
    touched = new_flows.select("ledger_id", "month").distinct()
    years = [r.year for r in touched.select(F.year("month").alias("year")).distinct().collect()]

    def narrow(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("year").isin(years))

    flows = cashflow.summary_flows(narrow(posted.income), narrow(posted.expenses), narrow(posted.investments))
    return flows.join(touched, ["ledger_id", "month"], "left_semi")
