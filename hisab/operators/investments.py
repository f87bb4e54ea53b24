"""Investment views: entry-order lists, loan balances and the month x category pivot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hisab.constants import INVESTMENT, LOAN_CATEGORY, RETURN
from hisab.functions.dates import month_code, month_start
from hisab.operators.ranking import position_within

# Spellings accepted by the investment pivot's type filter.
TYPE_FILTERS = {
    "Investment": INVESTMENT,
    "Investments": INVESTMENT,
    "Return": RETURN,
    "Returns": RETURN,
}


def list_by_type(investments: DataFrame, inv_type: str) -> DataFrame:
    """Rows of one type in entry order: ordinal, month (``yyyy-MM``), category, amount, description."""
    kept = investments.where(F.col("type") == F.lit(inv_type)).select(
        "ledger_id", "seq", "entry_id", month_code("date").alias("month_label"), "category", "amount", "description")
    ranked = position_within(kept, ["ledger_id"], "seq", "entry_id", "ordinal")
    return ranked.select("ledger_id", "seq", "ordinal", "month_label", "category", "amount", "description")


def list_investments(investments: DataFrame) -> DataFrame:
    return list_by_type(investments, INVESTMENT)


def list_returns(investments: DataFrame) -> DataFrame:
    return list_by_type(investments, RETURN)


def loan_balances(investments: DataFrame, loan_category: str = LOAN_CATEGORY) -> DataFrame:
    """Per ledger and counterparty of interest-free loans: first date and address, given, returned, owed.

    The first row is the least ``seq`` (entry order), not the earliest date.
    All three results are decomposable aggregates, so a very frequent name
    is combined map-side before the shuffle.
    """
    loans = investments.where((F.col("category") == F.lit(loan_category)) & F.col("name").isNotNull())
    amount = F.col("amount")
    agg = loans.groupBy("ledger_id", "name").agg(
        F.min(F.struct("seq", "entry_id", "date", "address")).alias("_first"),
        F.sum(F.when(F.col("type") == INVESTMENT, amount).otherwise(F.lit(0.0))).alias("given"),
        F.sum(F.when(F.col("type") == RETURN, amount).otherwise(F.lit(0.0))).alias("returned"))
    return agg.select("ledger_id", "name", F.col("_first.date").alias("first_date"),
                      F.col("_first.address").alias("address"), "given", "returned",
                      (F.col("given") - F.col("returned")).alias("owed"))


def investment_pivot(investments: DataFrame, year: int | None = None, inv_type: str | None = None) -> DataFrame:
    """Month x category sums of investments and/or returns, plus a total per month (category null).

    With both kinds, returns are added to investments, not netted.  Rows
    without a category have no cell, but count in their month's total.
    """
    if inv_type is None:
        kept = investments.where(F.col("type").isin(INVESTMENT, RETURN))
    elif inv_type in TYPE_FILTERS:
        kept = investments.where(F.col("type") == F.lit(TYPE_FILTERS[inv_type]))
    else:
        raise ValueError(f"unknown investment type filter {inv_type!r}")
    if year is not None:
        kept = kept.where(F.col("year") == F.lit(int(year)))
    rows = kept.select("ledger_id", month_start("date").alias("month"), "category", "amount")
    totals = rows.groupBy("ledger_id", "month").agg(F.sum("amount").alias("amount")).select(
        "ledger_id", "month", F.lit(None).cast("string").alias("category"), "amount")
    sums = rows.where(F.col("category").isNotNull()).groupBy("ledger_id", "month", "category").agg(F.sum("amount").alias("sum"))
    categories = sums.select("ledger_id", "category").distinct()
    cells = (totals.select("ledger_id", "month").join(categories, "ledger_id")
             .join(sums, ["ledger_id", "month", "category"], "left")
             .select("ledger_id", "month", "category", F.coalesce("sum", F.lit(0.0)).alias("amount")))
    return cells.unionByName(totals)


def investment_report(investments: DataFrame) -> DataFrame:
    """The investment tab of every ledger as one long table, one ``section`` per view.

    Sections: ``investment`` and ``return`` (entry-order lists), ``loan``
    (balances per counterparty) and ``pivot`` (month x category, with
    month totals under a null category).
    """
    null_s = F.lit(None).cast("string")
    null_d = F.lit(None).cast("double")
    null_i = F.lit(None).cast("int")

    def listing(section: str, df: DataFrame) -> DataFrame:
        return df.select("ledger_id", F.lit(section).alias("section"), "ordinal",
                         F.to_date(F.concat(F.col("month_label"), F.lit("-01"))).alias("month"),
                         "category", null_s.alias("name"), "description", "amount",
                         null_d.alias("returned"), null_d.alias("owed"))

    loans = loan_balances(investments).select(
        "ledger_id", F.lit("loan").alias("section"), null_i.alias("ordinal"), F.col("first_date").alias("month"),
        null_s.alias("category"), "name", F.col("address").alias("description"),
        F.col("given").alias("amount"), "returned", "owed")
    pivot = investment_pivot(investments).select(
        "ledger_id", F.lit("pivot").alias("section"), null_i.alias("ordinal"), "month", "category",
        null_s.alias("name"), null_s.alias("description"), "amount", null_d.alias("returned"), null_d.alias("owed"))
    return (listing("investment", list_investments(investments))
            .unionByName(listing("return", list_returns(investments)))
            .unionByName(loans).unionByName(pivot))
