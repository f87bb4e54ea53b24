"""Monthly cash flow: income, spending, investments and balances per ledger and month.

All monthly measures come from one union of signed flows and a single
grouped aggregation on ``(ledger_id, month)``.  Spark aggregates partially
before the shuffle, so even a ledger holding a large share of all rows
sends at most one partial row per month and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hisab.constants import AS_OF_YEAR, BD, DEFAULT_RATE, GER, INVESTMENT, RETURN
from hisab.functions.amounts import format_money
from hisab.functions.dates import month_label, month_start

MEASURES = ["income", "ger_exp", "bd_exp_tk", "investments", "returns"]

# Posted columns the summary reads from each table, for narrow posting.
SUMMARY_INPUTS = {
    "income": ["ledger_id", "amount", "date", "year"],
    "expense": ["ledger_id", "region", "amount_local", "amount_eur", "date", "year"],
    "investment": ["ledger_id", "type", "amount", "date", "year"],
}
SUMMARY_MEASURES = ["income", "ger_exp", "bd_exp_tk", "bd_exp_eur", "net_inv", "balance", "cash_balance"]


def _year_filter(df: DataFrame, year: int | None) -> DataFrame:
    return df if year is None else df.where(F.col("year") == F.lit(int(year)))


def summary_flows(income: DataFrame, expenses: DataFrame, investments: DataFrame,
                  year: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Posted rows that count towards the monthly summary, one measure per row.

    Columns: ledger_id, month, and the five measures; a measure is null on a
    row of another kind, so ``sum`` tells "no row" (null) from "sums to 0".
    Expenses count only in regions exactly GER or BD, investment rows only
    with type exactly Investment or Return.  ``keep`` names more columns to keep.
    """
    null = F.lit(None).cast("double")
    inc = _year_filter(income, year).select(
        *keep, "ledger_id", month_start("date").alias("month"),
        F.col("amount").alias("income"), null.alias("ger_exp"), null.alias("bd_exp_tk"),
        null.alias("investments"), null.alias("returns"))
    exp = _year_filter(expenses, year).where(F.col("region").isin(GER, BD)).select(
        *keep, "ledger_id", month_start("date").alias("month"), null.alias("income"),
        F.when(F.col("region") == GER, F.col("amount_eur")).alias("ger_exp"),
        F.when(F.col("region") == BD, F.col("amount_local")).alias("bd_exp_tk"),
        null.alias("investments"), null.alias("returns"))
    inv = _year_filter(investments, year).where(F.col("type").isin(INVESTMENT, RETURN)).select(
        *keep, "ledger_id", month_start("date").alias("month"), null.alias("income"),
        null.alias("ger_exp"), null.alias("bd_exp_tk"),
        F.when(F.col("type") == INVESTMENT, F.col("amount")).alias("investments"),
        F.when(F.col("type") == RETURN, F.col("amount")).alias("returns"))
    return inc.unionByName(exp).unionByName(inv)


def monthly_measures(flows: DataFrame) -> DataFrame:
    """Per ledger and active month, each measure's sum, or null where it has no row."""
    return flows.groupBy("ledger_id", "month").agg(*[F.sum(m).alias(m) for m in MEASURES])


def monthly_measure(flows: DataFrame, measure: str) -> DataFrame:
    """One measure per ledger and month, only for months that have a row of it."""
    return (flows.where(F.col(measure).isNotNull())
                 .groupBy("ledger_id", "month").agg(F.sum(measure).alias(measure)))


def monthly_bd_expenses_eur(flows: DataFrame, default_rate: float = DEFAULT_RATE) -> DataFrame:
    """Monthly BD spending in taka divided by the fixed rate (row rates are ignored)."""
    return (monthly_measure(flows, "bd_exp_tk")
            .select("ledger_id", "month", (F.col("bd_exp_tk") / F.lit(float(default_rate))).alias("bd_exp_eur")))


def active_months(flows: DataFrame) -> DataFrame:
    return flows.select("ledger_id", "month").distinct()


def align_months(flows: DataFrame) -> DataFrame:
    """The five measures on every active month, with 0 where a measure has no row."""
    measures = monthly_measures(flows)
    return measures.select("ledger_id", "month", *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in MEASURES])


def monthly_summary(flows: DataFrame, default_rate: float = DEFAULT_RATE) -> DataFrame:
    """Monthly cash flow per ledger.

    ``bd_exp_eur`` converts the month's taka at the fixed rate.  ``net_inv``
    is returns minus investments.  ``balance`` subtracts ``net_inv``, so
    investing raises it (the ledger's long-standing formula);
    ``cash_balance`` adds it.  Values are per month, not running totals.
    """
    return summary_from_measures(monthly_measures(flows), default_rate)


def summary_from_measures(measures: DataFrame, default_rate: float = DEFAULT_RATE) -> DataFrame:
    """The summary columns from per-month measure sums (null where a measure has no row)."""
    a = measures.select("ledger_id", "month", *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in MEASURES])
    bd_eur = F.col("bd_exp_tk") / F.lit(float(default_rate))
    net_inv = F.col("returns") - F.col("investments")
    spent = F.col("income") - F.col("ger_exp") - bd_eur
    return a.select(
        "ledger_id", "month", "income", "ger_exp", "bd_exp_tk",
        bd_eur.alias("bd_exp_eur"),
        net_inv.alias("net_inv"),
        (spent - net_inv).alias("balance"),
        (spent + net_inv).alias("cash_balance"),
    )


def summary_totals(summary: DataFrame, settings: DataFrame) -> DataFrame:
    """TOTAL row for every ledger in ``settings`` and AVERAGE row for ledgers with months.

    Starting from the settings keeps the TOTAL row of a ledger without any
    month (all zeros), which a plain aggregate would drop.
    """
    sums = summary.groupBy("ledger_id").agg(
        F.count(F.lit(1)).alias("months"), *[F.sum(m).alias(m) for m in SUMMARY_MEASURES])
    ledgers = settings.select("ledger_id")
    totals = ledgers.join(sums, "ledger_id", "left").select(
        "ledger_id", F.lit("TOTAL").alias("row_kind"),
        F.coalesce(F.col("months"), F.lit(0)).cast("bigint").alias("months"),
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in SUMMARY_MEASURES])
    averages = totals.where(F.col("months") > 0).select(
        "ledger_id", F.lit("AVERAGE").alias("row_kind"), "months",
        *[(F.col(m) / F.col("months")).alias(m) for m in SUMMARY_MEASURES])
    return totals.unionByName(averages)


def monthly_summary_report(summary: DataFrame, totals: DataFrame) -> DataFrame:
    """Month rows, then TOTAL, then AVERAGE, numbered per ledger by ``ordinal``.

    The window per ledger holds one row per month plus two, so its size is
    bounded by the calendar, not by the number of entries.
    """
    months = summary.select("ledger_id", F.lit("MONTH").alias("row_kind"), "month",
                            F.lit(0).alias("_kind_order"), *SUMMARY_MEASURES)
    tail = totals.select("ledger_id", "row_kind", F.lit(None).cast("date").alias("month"),
                         F.when(F.col("row_kind") == "TOTAL", 1).otherwise(2).alias("_kind_order"),
                         *SUMMARY_MEASURES)
    rows = months.unionByName(tail)
    order = Window.partitionBy("ledger_id").orderBy("_kind_order", "month")
    return rows.select("ledger_id", "row_kind", "month",
                       F.row_number().over(order).cast("int").alias("ordinal"), *SUMMARY_MEASURES)


def format_report_amounts(report: DataFrame) -> DataFrame:
    """Display text for the report: month labels and two-decimal amounts."""
    label = F.when(F.col("row_kind") == "MONTH", month_label("month")).otherwise(F.col("row_kind"))
    return report.select("ledger_id", "row_kind", "month", label.alias("label"),
                         *[format_money(m).alias(f"{m}_text") for m in SUMMARY_MEASURES])


def _initial_balances(settings: DataFrame) -> DataFrame:
    return settings.select("ledger_id", F.coalesce(F.col("initial_balance_eur"), F.lit(0.0)).alias("initial"))


def total_balance(totals: DataFrame, settings: DataFrame) -> DataFrame:
    """Initial EUR balance (0 when unset) plus the TOTAL row's balance."""
    total_rows = totals.where(F.col("row_kind") == "TOTAL").select("ledger_id", "balance")
    return (_initial_balances(settings).join(total_rows, "ledger_id", "left")
            .select("ledger_id", (F.col("initial") + F.coalesce(F.col("balance"), F.lit(0.0))).alias("total_balance")))


def active_years(settings: DataFrame, income: DataFrame, expenses: DataFrame, investments: DataFrame,
                 as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Years in which each ledger has a posted dated record; ``as_of_year`` for a ledger with none."""
    years = (income.select("ledger_id", "year")
             .unionByName(expenses.select("ledger_id", "year"))
             .unionByName(investments.select("ledger_id", "year"))
             .distinct())
    ledgers = settings.select("ledger_id")
    return (ledgers.join(years, "ledger_id", "left")
            .select("ledger_id", F.coalesce(F.col("year"), F.lit(int(as_of_year))).cast("int").alias("year")))


def total_balance_by_year(summary: DataFrame, years: DataFrame, settings: DataFrame) -> DataFrame:
    """For every active year: initial balance plus that year's summed monthly balances.

    One pass computes all years: the summary is grouped by year instead of
    being recomputed once per year.
    """
    per_year = (summary.groupBy("ledger_id", F.year("month").alias("year"))
                .agg(F.sum("balance").alias("flows")))
    return (years.join(per_year, ["ledger_id", "year"], "left")
            .join(_initial_balances(settings), "ledger_id", "left")
            .select("ledger_id", "year",
                    (F.coalesce(F.col("initial"), F.lit(0.0)) + F.coalesce(F.col("flows"), F.lit(0.0)))
                    .alias("total_balance")))


def monthly_trend(flows: DataFrame, default_rate: float = DEFAULT_RATE) -> DataFrame:
    """Months with income, with the other measures null where they have no row."""
    m = monthly_measures(flows).where(F.col("income").isNotNull())
    return m.select("ledger_id", "month", "income", "ger_exp",
                    (F.col("bd_exp_tk") / F.lit(float(default_rate))).alias("bd_exp_eur"),
                    "investments", "returns")


def bd_conversion_gap(expenses: DataFrame, default_rate: float = DEFAULT_RATE) -> DataFrame:
    """BD spending per month at the fixed rate versus at each row's own rate."""
    bd = expenses.where(F.col("region") == BD)
    m = bd.groupBy("ledger_id", month_start("date").alias("month")).agg(
        F.sum("amount_local").alias("tk"), F.sum("amount_eur").alias("bd_exp_rows"))
    fixed = F.col("tk") / F.lit(float(default_rate))
    return m.select("ledger_id", "month", fixed.alias("bd_exp_fixed"), "bd_exp_rows",
                    (fixed - F.col("bd_exp_rows")).alias("gap"))


def ledger_overview(summary: DataFrame, settings: DataFrame, wallet_table: DataFrame, loans: DataFrame,
                    default_rate: float = DEFAULT_RATE) -> DataFrame:
    """One row per ledger: balance, wallets, active months and open interest-free loans.

    Every input is already one row per ledger (or per ledger and month, or
    counterparty), so the joins are between small per-ledger tables.
    """
    months = summary.groupBy("ledger_id").agg(
        F.count(F.lit(1)).alias("months"), F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.sum("balance").alias("_flows"))
    open_loans = loans.groupBy("ledger_id").agg(
        F.count(F.when(F.col("owed") > 0, 1)).alias("open_loans"),
        F.sum(F.when(F.col("owed") > 0, F.col("owed")).otherwise(F.lit(0.0))).alias("loans_owed"))
    return (settings.select("ledger_id", "initial_balance_eur")
            .join(months, "ledger_id", "left").join(wallet_table, "ledger_id", "left")
            .join(open_loans, "ledger_id", "left")
            .select("ledger_id",
                    (F.coalesce(F.col("initial_balance_eur"), F.lit(0.0)) + F.coalesce(F.col("_flows"), F.lit(0.0)))
                    .alias("total_balance"),
                    F.coalesce(F.col("wallet_eur"), F.lit(0.0)).alias("wallet_eur"),
                    F.coalesce(F.col("wallet_bd"), F.lit(0.0)).alias("wallet_bd"),
                    (F.coalesce(F.col("wallet_bd"), F.lit(0.0)) / F.lit(float(default_rate))).alias("wallet_bd_eur"),
                    F.coalesce(F.col("months"), F.lit(0)).cast("bigint").alias("months"),
                    "first_month", "last_month",
                    F.coalesce(F.col("open_loans"), F.lit(0)).cast("bigint").alias("open_loans"),
                    F.coalesce(F.col("loans_owed"), F.lit(0.0)).alias("loans_owed")))


def yearly_summary(summary: DataFrame) -> DataFrame:
    """The monthly summary rolled up per ledger and year: month count, sums and the average monthly balance.

    One aggregation over the monthly rows (at most twelve per ledger and year).
    """
    sums = summary.groupBy("ledger_id", F.year("month").alias("year")).agg(
        F.count(F.lit(1)).alias("months"), *[F.sum(m).alias(m) for m in SUMMARY_MEASURES])
    return sums.select("ledger_id", F.col("year").cast("int").alias("year"), F.col("months").cast("bigint"),
                       *SUMMARY_MEASURES, (F.col("balance") / F.col("months")).alias("average_balance"))
