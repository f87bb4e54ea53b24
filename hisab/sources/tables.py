"""Reading the ledger tables.

Every table is a Parquet dataset named ``<folder>/<name>.parquet``.  Reads
are lazy: nothing is scanned until an action, and Catalyst prunes columns
and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

ENTRY_TABLES = {
    "income": "income_entries",
    "expense": "expense_entries",
    "investment": "investment_entries",
    "deposit": "deposit_entries",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the ledger data set from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class LedgerTables:
    """Lazy handles on the ledger data set in one folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def income_entries(self) -> DataFrame:
        return self.table("income_entries")

    @property
    def expense_entries(self) -> DataFrame:
        return self.table("expense_entries")

    @property
    def investment_entries(self) -> DataFrame:
        return self.table("investment_entries")

    @property
    def deposit_entries(self) -> DataFrame:
        return self.table("deposit_entries")

    @property
    def ledger_settings(self) -> DataFrame:
        return self.table("ledger_settings")

    @property
    def category_nodes(self) -> DataFrame:
        return self.table("category_nodes")

    @property
    def category_edits(self) -> DataFrame:
        return self.table("category_edits")

    @property
    def ledger_docs(self) -> DataFrame:
        return self.table("ledger_docs")


def open_tables(spark: SparkSession, folder: str) -> LedgerTables:
    return LedgerTables(spark, folder)
