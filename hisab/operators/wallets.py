"""Wallet balances derived from posted flows.

The EUR wallet takes income and pays for every non-BD expense (in its
local units, as posted) and every investment row.  The taka wallet takes
deposits and pays for BD expenses.  All four posted tables become one
union of signed amounts and a single aggregation per ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hisab.constants import DEFAULT_RATE, RETURN
from hisab.operators.posting import is_bd

WALLETS = ["wallet_eur", "cash_wallet_eur", "wallet_bd"]

# Posted columns the wallets read from each table, for narrow posting.
WALLET_INPUTS = {
    "income": ["ledger_id", "amount"],
    "expense": ["ledger_id", "region", "amount_local"],
    "investment": ["ledger_id", "type", "amount"],
    "deposit": ["ledger_id", "amount_tk"],
}


def wallet_flows(income: DataFrame, expenses: DataFrame, investments: DataFrame,
                 deposits: DataFrame) -> DataFrame:
    """Signed wallet movements: ledger_id, wallet_eur, cash_wallet_eur, wallet_bd.

    ``wallet_eur`` debits returns like investments (the ledger's stored
    behaviour); ``cash_wallet_eur`` credits them.
    """
    zero = F.lit(0.0)
    inc = income.select("ledger_id", F.col("amount").alias("wallet_eur"),
                        F.col("amount").alias("cash_wallet_eur"), zero.alias("wallet_bd"))
    bd = is_bd()
    exp = expenses.select(
        "ledger_id",
        F.when(bd, zero).otherwise(-F.col("amount_local")).alias("wallet_eur"),
        F.when(bd, zero).otherwise(-F.col("amount_local")).alias("cash_wallet_eur"),
        F.when(bd, -F.col("amount_local")).otherwise(zero).alias("wallet_bd"))
    is_return = F.coalesce(F.col("type") == F.lit(RETURN), F.lit(False))
    inv = investments.select(
        "ledger_id", (-F.col("amount")).alias("wallet_eur"),
        F.when(is_return, F.col("amount")).otherwise(-F.col("amount")).alias("cash_wallet_eur"),
        zero.alias("wallet_bd"))
    dep = deposits.select("ledger_id", zero.alias("wallet_eur"), zero.alias("cash_wallet_eur"),
                          F.col("amount_tk").alias("wallet_bd"))
    return inc.unionByName(exp).unionByName(inv).unionByName(dep)


def wallet_balances(flows: DataFrame, settings: DataFrame) -> DataFrame:
    """One row per ledger in ``settings``; 0 for a ledger without rows.  Initial balance excluded."""
    sums = flows.groupBy("ledger_id").agg(*[F.sum(w).alias(w) for w in WALLETS])
    return (settings.select("ledger_id").join(sums, "ledger_id", "left")
            .select("ledger_id", *[F.coalesce(F.col(w), F.lit(0.0)).alias(w) for w in WALLETS]))


def bd_wallet_balances(expenses: DataFrame, deposits: DataFrame, settings: DataFrame) -> DataFrame:
    """The taka wallet alone, from the two logs that move it; one row per ledger in ``settings``."""
    flows = (expenses.where(is_bd()).select("ledger_id", (-F.col("amount_local")).alias("wallet_bd"))
             .unionByName(deposits.select("ledger_id", F.col("amount_tk").alias("wallet_bd"))))
    sums = flows.groupBy("ledger_id").agg(F.sum("wallet_bd").alias("wallet_bd"))
    return (settings.select("ledger_id").join(sums, "ledger_id", "left")
            .select("ledger_id", F.coalesce("wallet_bd", F.lit(0.0)).alias("wallet_bd")))


def bd_wallet_in_eur(wallets: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """The taka wallet at a caller's rate; 0 unless the rate is positive."""
    eur = (F.col("wallet_bd") / F.lit(float(rate))) if rate and rate > 0 else F.lit(0.0)
    return wallets.select("ledger_id", "wallet_bd", eur.alias("wallet_bd_eur"))


def wallet_offsets(wallets: DataFrame, settings: DataFrame) -> DataFrame:
    """Stored wallet minus derived wallet; derived + offset gives the stored balance."""
    return (settings.select("ledger_id", "current_balance_eur", "current_balance_bd")
            .join(wallets, "ledger_id", "left")
            .select("ledger_id",
                    (F.col("current_balance_eur") - F.coalesce(F.col("wallet_eur"), F.lit(0.0))).alias("eur_offset"),
                    (F.col("current_balance_bd") - F.coalesce(F.col("wallet_bd"), F.lit(0.0))).alias("bd_offset")))
