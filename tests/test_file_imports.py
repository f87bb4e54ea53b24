"""Imports of ledger files: what joins the ledgers, what is kept apart, and reports over both.  All files here are made up."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hisab.constants import CSV_HEADER
from hisab.operators import investments
from hisab.plans import cashflow_jobs, file_imports
from hisab.sources import  store
from hisab.sources.tables import ENTRY_TABLES, read_table

DOCS = "doc_id long, ledger_id long, received_at timestamp, file_name string, format string, content string"


def _csv(*records: dict) -> str:
    rows = [",".join(CSV_HEADER), *(",".join(str(r.get(name, "")) for name in CSV_HEADER) for r in records)]
    return "\n".join(rows) + "\n"


@pytest.fixture()
def tables(spark, odd_dir, scratch):
    """The odd tables with ledger files of our own for one ledger: a JSON file, a CSV file, and one of each that is damaged."""
    folder = f"{scratch}/tables"
    for name in [*ENTRY_TABLES.values(), "ledger_settings", "category_nodes"]:
        read_table(spark, odd_dir, name).write.parquet(f"{folder}/{name}.parquet")
    ledger = read_table(spark, odd_dir, "ledger_settings").agg(F.min("ledger_id")).first()[0]
    expense = {"region": "GER", "category": "Food", "amount_local": 1000.5, "amount_eur": 1000.5, "date": "2031-3-4"}
    docs = [
        (1, "finance_data_2031.json", json.dumps({
            "income": [{"source": "Job", "amount": 5000, "date": "2031-03-01", "type": "EUR"}, {"amount": "70", "date": "2031-03-01"}],
            "expenses": [expense, expense, {**expense, "category": ""}],
            "investments": [{"type": "Investment", "category": "Gold", "amount": 200, "date": "2031-03-09"}]})),
        (2, "old.csv", _csv({"Record Type": "Income", "Date": "2031-03-02", "Amount EUR": 30}, {"Record Type": "Income", "Date": "2031-03-02"},
                            {"Record Type": "Expense", "Date": "2031-03-02", "Region": "GER", "Category": "Fun", "Amount Local": 4, "Amount EUR": 4})),
        (3, "finance_data_2032.json", '{"income": ['), (4, "cut.csv", _csv({"Record Type": "Note", "Description": '"never closed'}))]
    rows = [(n, ledger, datetime(2031, 5, n), name, "", text) for n, name, text in docs]
    spark.createDataFrame([*rows, rows[0]], DOCS).write.parquet(f"{folder}/ledger_docs.parquet")
    return folder, ledger


def test_imported_amounts_show_in_the_monthly_report(spark, tables, scratch):
    folder, ledger = tables
    own = cashflow_jobs.monthly_summary(spark, folder).count()
    for _ in range(2):  # a second run adds nothing
        report = file_imports.import_files_and_refresh(spark, folder, f"{scratch}/store")
        month = report.where((F.col("ledger_id") == ledger) & (F.col("month") == "2031-03-01")).first()
        assert (month.income, month.ger_exp, month.net_inv) == (5030, 2005, -200)
        assert report.where("row_kind = 'MONTH'").count() == own + 1
    rejected = store.read_published(spark, f"{scratch}/store", "quarantined_files").collect()
    assert {(r.doc_id, r.reason) for r in rejected} == {(3, "unreadable_json"), (4, "unclosed_quote")}
    assert store.read_published(spark, f"{scratch}/store", "quarantined_csv_rows").first().reject_reason == "missing_amount"


def test_all_reports_cover_entries_and_files(spark, tables, scratch):
    folder, ledger = tables
    drilldown = file_imports.refresh_all_reports(spark, folder, scratch)
    here = drilldown.where((F.col("ledger_id") == ledger) & (F.col("month") == "2031-03-01"))
    assert {(r.parent_category, r.key): r.amount for r in here.where("level < 3 and amount <> 0").collect()} == {
        (None, "Food"): 2001, (None, "Fun"): 4, (None, None): 2005, ("Food", ""): 2001, ("Food", None): 2001, ("Fun", ""): 4, ("Fun", None): 4}
    read = lambda name: store.read_published(spark, scratch, name).where(F.col("ledger_id") == ledger)
    listed = read("investment_report").where("section = 'investment'").orderBy(F.desc("ordinal")).first()
    assert (listed.category, listed.amount) == ("Gold", 200)  # after all of the ledger's own
    assert read("monthly_trend").where("month = '2031-03-01'").first().investments == 200
    assert read("spending_shares").where("level = 1 and category = 'Fun'").count() == 1
    assert read("daily_drilldown").where("day = '2031-03-04' and category = 'Food'").first().amount == 2001
    assert read("investment_share").where("category = 'Gold'").count() == 1


def test_investment_type_filter_takes_both_spellings(spark, odd_dir):
    posted = spark.createDataFrame([(1, "Investment", 5.0), (1, "Return", 2.0), (1, "return", 9.0)], "ledger_id long, type string, amount double").withColumns(
        {"category": F.lit("Gold"), "date": F.lit("2024-01-05").cast("date"), "year": F.lit(2024)})
    total = lambda **kind: investments.investment_pivot(posted, **kind).where("category is null").first().amount
    assert [total(inv_type=t) for t in ("Investment", "Investments", "Return", "Returns")] == [5, 5, 2, 2] and total() == 7
    with pytest.raises(ValueError):
        total(inv_type="Loan")
