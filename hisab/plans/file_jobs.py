"""Ledger-file jobs: import JSON and CSV files, export ledgers by year, and check round trips.

Jobs that write take an output folder; without one they write to a new
run folder under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hisab.constants import EXPENSE_RECORD
from hisab.operators import audits, categories, exports, imports, posting
from hisab.operators.ranking import position_within
from hisab.session import run_folder
from hisab.sources import csv_files, json_files
from hisab.sources.tables import open_tables
from hisab.sources.year_files import read_documents


def load_json_ledger_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every income, expense and investment element of the readable JSON ledger files."""
    return json_files.load_json_ledger_files(open_tables(spark, folder).ledger_docs)


def latest_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Per ledger, each stored balance from the last JSON ledger file that holds it."""
    t = open_tables(spark, folder)
    return json_files.latest_balances(json_files.parse_json_docs(t.ledger_docs), t.ledger_settings)


def merge_json_imports(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger settings after importing the JSON files: the files' latest balances win."""
    t = open_tables(spark, folder)
    latest = json_files.latest_balances(json_files.parse_json_docs(t.ledger_docs))
    return imports.merge_settings(t.ledger_settings, latest)


def set_initial_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Settings with initial balances replaced by the latest value found in the ledger files."""
    t = open_tables(spark, folder)
    latest = json_files.latest_balances(json_files.parse_json_docs(t.ledger_docs))
    return imports.set_initial_balances(t.ledger_settings, latest.select("ledger_id", "initial_balance_eur"))


def merge_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Stored category trees with the trees of the imported JSON files merged in."""
    t = open_tables(spark, folder)
    trees = json_files.incoming_category_trees(json_files.parse_json_docs(t.ledger_docs))
    return categories.merge_categories(t.category_nodes, categories.file_subtrees(trees))


def load_csv_ledger_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed and checked records of every CSV ledger file, with a reason on rejected rows."""
    return csv_files.load_csv_ledger_files(open_tables(spark, folder).ledger_docs)


def restore_ledgers_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted CSV records of ledgers without any JSON file."""
    docs = open_tables(spark, folder).ledger_docs
    return imports.restore_ledgers_from_csv(docs, csv_files.load_csv_ledger_files(docs))


def import_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records imported per ledger and kind from the accepted ledger files."""
    docs = open_tables(spark, folder).ledger_docs
    return imports.import_counts(json_files.distinct_docs(docs), json_files.parse_json_docs(docs),
                                 csv_files.load_csv_ledger_files(docs))


def append_imported_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Posted expenses followed by the expenses of the accepted JSON files, in entry order."""
    t = open_tables(spark, folder)
    return imports.append_imported_expenses(posting.post_expenses(t.expense_entries),
                                            json_files.json_records(json_files.parse_json_docs(t.ledger_docs)))


def _flat(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return exports.flatten_ledger(posting.post_income(t.income_entries), posting.post_expenses(t.expense_entries),
                                  posting.post_investments(t.investment_entries))


def flatten_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Posted income, expenses and investments in the flat 14-column layout."""
    return _flat(spark, folder)


def duplicate_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical posted expenses recorded as separate entries."""
    return audits.duplicate_expenses(posting.post_expenses(open_tables(spark, folder).expense_entries))


def export_ledgers_csv_by_year(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write one CSV file per ledger and year, then return each file's text."""
    out_dir = out_dir or run_folder(spark, "csv-export")
    csv_files.write_csv_by_year(_flat(spark, folder), out_dir)
    return read_documents(spark, out_dir).select("ledger_id", "year", "document")


def export_ledgers_json_by_year(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write one JSON ledger file per ledger and year, then return each file's text."""
    t = open_tables(spark, folder)
    out_dir = out_dir or run_folder(spark, "json-export")
    lines = exports.json_document_lines(
        posting.post_income(t.income_entries), posting.post_expenses(t.expense_entries),
        posting.post_investments(t.investment_entries), t.ledger_settings,
        categories.categories_document(t.category_nodes))
    exports.write_json_by_year(lines, out_dir)
    return read_documents(spark, out_dir).select("ledger_id", "year", "document")


def _fingerprint(amount: str, inv_type: str) -> Column:
    """64-bit hash of a record's values, in which null and '' are equal texts."""
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (
        "record_type", "date", "region", "category", "subcategory", "subsubcategory", "source", inv_type, "description", "name", "address")]
    return F.xxhash64(*texts, amount, "amount_eur", "rate")


def csv_round_trip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export every ledger to CSV by year, read the files back and count lost or changed records.

    Records are compared by the hashes of their values, so no text is sorted or joined again.
    """
    out_dir = out_dir or run_folder(spark, "csv-round-trip")
    flat = _flat(spark, folder)
    csv_files.write_csv_by_year(flat, out_dir)
    amount = F.when(F.col("record_type") == EXPENSE_RECORD, F.col("amount_local")).otherwise(F.col("amount_eur"))
    written = flat.withColumn("amount", amount).select(
        "ledger_id", F.year("date").alias("year"), "kind_order", "seq", _fingerprint("amount", "type").alias("written"))
    written = position_within(written, ["ledger_id", "year"], "seq", "seq", "line", leading_cols=["kind_order"])
    # A ledger has one file a year, so the year tells its files apart.
    docs = read_documents(spark, out_dir).select("ledger_id", F.col("year").cast("long").alias("doc_id"), F.col("document").alias("content"))
    back = csv_files.type_csv_records(csv_files.tokenize_csv_docs(docs)).select(
        "ledger_id", F.col("doc_id").cast("int").alias("year"), "line",
        F.when(F.col("reject_reason").isNull(), _fingerprint("amount", "inv_type")).alias("back"))
    is_written = F.col("written").isNotNull()
    counts = written.join(back, ["ledger_id", "year", "line"], "full").groupBy("ledger_id").agg(
        F.count("written").alias("records_out"), F.count("back").alias("records_back"),
        F.count_if(is_written & ~F.col("written").eqNullSafe(F.col("back"))).alias("mismatches"))
    return counts.where("records_out > 0")
