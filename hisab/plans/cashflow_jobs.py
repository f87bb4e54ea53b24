"""Cash-flow and wallet jobs over a folder of ledger tables.

Each job reads the tables it needs from ``folder`` (lazily), posts the raw
entry logs, and returns the report as a DataFrame.  Nothing is collected
on the driver; the caller runs the action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hisab.constants import AS_OF_YEAR, DEFAULT_RATE
from hisab.operators import calendar, cashflow, histories, investments, posting, wallets
from hisab.sources.tables import LedgerTables, open_tables


def post_flows(t: LedgerTables) -> posting.PostedLedgers:
    """The posted tables with only the columns that the monthly summary and the wallets read."""
    def columns(kind: str) -> list[str]:
        return list(dict.fromkeys(cashflow.SUMMARY_INPUTS.get(kind, []) + wallets.WALLET_INPUTS[kind]))

    return posting.PostedLedgers(
        income=posting.post_income(t.income_entries, columns=columns("income")),
        expenses=posting.post_expenses(t.expense_entries, columns=columns("expense")),
        investments=posting.post_investments(t.investment_entries, columns=columns("investment")),
        deposits=posting.post_deposits(t.deposit_entries, columns=columns("deposit")))


def _flows(spark: SparkSession, folder: str, year: int | None, default_rate: float = DEFAULT_RATE) -> DataFrame:
    t = open_tables(spark, folder)
    cols = cashflow.SUMMARY_INPUTS
    return cashflow.summary_flows(
        posting.post_income(t.income_entries, columns=cols["income"]),
        posting.post_expenses(t.expense_entries, default_rate, columns=cols["expense"]),
        posting.post_investments(t.investment_entries, columns=cols["investment"]),
        year)


def monthly_income(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Income per ledger and month, over all sources and currency labels."""
    return cashflow.monthly_measure(_flows(spark, folder, year), "income")


def monthly_ger_expenses(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """GER spending in EUR per ledger and month."""
    return cashflow.monthly_measure(_flows(spark, folder, year), "ger_exp")


def monthly_bd_expenses_local(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """BD spending in taka per ledger and month, whatever each row's rate."""
    return cashflow.monthly_measure(_flows(spark, folder, year), "bd_exp_tk")


def monthly_bd_expenses_eur(spark: SparkSession, folder: str, year: int | None = None,
                            default_rate: float = DEFAULT_RATE) -> DataFrame:
    """BD spending per month converted at the fixed default rate."""
    return cashflow.monthly_bd_expenses_eur(_flows(spark, folder, year), default_rate)


def monthly_investments(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Investments per ledger and month."""
    return cashflow.monthly_measure(_flows(spark, folder, year), "investments")


def monthly_returns(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Returns per ledger and month."""
    return cashflow.monthly_measure(_flows(spark, folder, year), "returns")


def active_months(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Months with income, GER/BD spending, or an investment or return."""
    return cashflow.active_months(_flows(spark, folder, year))


def align_months(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """The five monthly measures on every active month, with 0 where a measure has no row."""
    return cashflow.align_months(_flows(spark, folder, year))


def monthly_summary(spark: SparkSession, folder: str, year: int | None = None,
                    default_rate: float = DEFAULT_RATE) -> DataFrame:
    """Monthly cash flow per ledger: income, spending, net investment, balances."""
    return cashflow.monthly_summary(_flows(spark, folder, year, default_rate), default_rate)


def summary_totals(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """TOTAL row per ledger (always) and AVERAGE row per ledger with months."""
    t = open_tables(spark, folder)
    return cashflow.summary_totals(monthly_summary(spark, folder, year), t.ledger_settings)


def monthly_summary_report(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Month rows, TOTAL and AVERAGE per ledger, in display order."""
    t = open_tables(spark, folder)
    summary = monthly_summary(spark, folder, year)
    return cashflow.monthly_summary_report(summary, cashflow.summary_totals(summary, t.ledger_settings))


def format_report_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly report rendered as display text."""
    return cashflow.format_report_amounts(monthly_summary_report(spark, folder))


def total_balance(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Initial EUR balance plus the summed monthly balances, per ledger."""
    t = open_tables(spark, folder)
    settings = t.ledger_settings
    totals = cashflow.summary_totals(monthly_summary(spark, folder, year), settings)
    return cashflow.total_balance(totals, settings)


def active_years(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Years in which each ledger has a posted dated record; the as-of year for a ledger with none."""
    t = open_tables(spark, folder)
    keys = ["ledger_id", "year"]
    return cashflow.active_years(
        t.ledger_settings, posting.post_income(t.income_entries, columns=keys),
        posting.post_expenses(t.expense_entries, columns=keys),
        posting.post_investments(t.investment_entries, columns=keys),
        as_of_year)


def total_balance_by_year(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Total balance of every ledger for each of its active years, in one pass."""
    t = open_tables(spark, folder)
    cols = cashflow.SUMMARY_INPUTS
    income = posting.post_income(t.income_entries, columns=cols["income"])
    expenses = posting.post_expenses(t.expense_entries, columns=cols["expense"])
    investments = posting.post_investments(t.investment_entries, columns=cols["investment"])
    settings = t.ledger_settings
    summary = cashflow.monthly_summary(cashflow.summary_flows(income, expenses, investments))
    years = cashflow.active_years(settings, income, expenses, investments, as_of_year)
    return cashflow.total_balance_by_year(summary, years, settings)


def monthly_trend(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Months with income, with spending, investments and returns (null when absent)."""
    return cashflow.monthly_trend(_flows(spark, folder, year))


def bd_conversion_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly BD spending at the fixed rate against the same spending at each row's own rate."""
    t = open_tables(spark, folder)
    return cashflow.bd_conversion_gap(posting.post_expenses(t.expense_entries,
                                                            columns=cashflow.SUMMARY_INPUTS["expense"]))


def _wallets(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    cols = wallets.WALLET_INPUTS
    flows = wallets.wallet_flows(
        posting.post_income(t.income_entries, columns=cols["income"]),
        posting.post_expenses(t.expense_entries, columns=cols["expense"]),
        posting.post_investments(t.investment_entries, columns=cols["investment"]),
        posting.post_deposits(t.deposit_entries, columns=cols["deposit"]))
    return wallets.wallet_balances(flows, t.ledger_settings)


def wallet_balances(spark: SparkSession, folder: str) -> DataFrame:
    """EUR and taka wallets per ledger from all posted flows."""
    return _wallets(spark, folder)


def bd_wallet_in_eur(spark: SparkSession, folder: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Each ledger's taka wallet and its value in EUR at ``rate`` (0 unless the rate is positive)."""
    t, cols = open_tables(spark, folder), wallets.WALLET_INPUTS
    balances = wallets.bd_wallet_balances(posting.post_expenses(t.expense_entries, columns=cols["expense"]),
                                          posting.post_deposits(t.deposit_entries, columns=cols["deposit"]),
                                          t.ledger_settings)
    return wallets.bd_wallet_in_eur(balances, rate)


def wallet_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Stored wallet balance minus the wallet derived from posted flows, per ledger."""
    t = open_tables(spark, folder)
    return wallets.wallet_offsets(_wallets(spark, folder), t.ledger_settings)


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct entry of the four logs with the first failing check, or null when valid."""
    t = open_tables(spark, folder)
    return posting.validate_records(t.income_entries, t.expense_entries, t.investment_entries, t.deposit_entries)


def post_expenses(spark: SparkSession, folder: str, default_rate: float = DEFAULT_RATE) -> DataFrame:
    """Posted expenses: valid entries, one per entry id, converted to EUR."""
    return posting.post_expenses(open_tables(spark, folder).expense_entries, default_rate)


def post_income(spark: SparkSession, folder: str) -> DataFrame:
    """Posted income: valid entries, one per entry id."""
    return posting.post_income(open_tables(spark, folder).income_entries)


def post_investments(spark: SparkSession, folder: str) -> DataFrame:
    """Posted investments and returns, with trimmed descriptions and counterparties only on loans."""
    return posting.post_investments(open_tables(spark, folder).investment_entries)


def post_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """Posted taka deposits: one per entry with a finite amount."""
    return posting.post_deposits(open_tables(spark, folder).deposit_entries)


def with_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts and display labels of every posted expense."""
    return calendar.with_calendar(posting.post_expenses(open_tables(spark, folder).expense_entries))



def ledger_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per ledger: total balance, EUR and taka wallets, active months and open loans."""
    t = open_tables(spark, folder)
    p = post_flows(t)
    summary = cashflow.monthly_summary(cashflow.summary_flows(p.income, p.expenses, p.investments))
    wallet = wallets.wallet_balances(wallets.wallet_flows(p.income, p.expenses, p.investments, p.deposits),
                                     t.ledger_settings)
    loans = investments.loan_balances(posting.post_investments(t.investment_entries))
    return cashflow.ledger_overview(summary, t.ledger_settings, wallet, loans)


def yearly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ledger and year with summary activity: months, yearly sums and the average monthly balance."""
    return cashflow.yearly_summary(monthly_summary(spark, folder))


def monthly_summary_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state that the monthly summary has had, as entries became known, with the days on which it held."""
    t, cols = open_tables(spark, folder), cashflow.SUMMARY_INPUTS
    known = (posting.KNOWN_FROM,)
    return histories.monthly_summary_history(cashflow.summary_flows(
        posting.post_income(t.income_entries, columns=[*cols["income"], *known]),
        posting.post_expenses(t.expense_entries, columns=[*cols["expense"], *known]),
        posting.post_investments(t.investment_entries, columns=[*cols["investment"], *known]), keep=known))


def unify_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Posted expenses with one spelling per ledger for alike category names, and exact region names."""
    return histories.unify_spellings(posting.post_expenses(open_tables(spark, folder).expense_entries))
