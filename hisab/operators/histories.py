"""Ledgers put right: every past state of the monthly summary, and one spelling for each name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hisab.constants import BD, GER
from hisab.operators.cashflow import MEASURES, summary_from_measures
from hisab.operators.posting import convert_to_eur

NAME_LEVELS = ["category", "subcategory", "subsubcategory"]


def monthly_summary_history(flows: DataFrame) -> DataFrame:
    """Every state that a ledger's monthly summary has had, with the days on which it held.

    ``flows`` are the summary's flows with ``known_from``, the day on which
    each became known.  They are summed per ledger, month and day first, so a
    running sum goes over the days of one month only.
    """
    keys = ["ledger_id", "month"]
    per_day = flows.groupBy(*keys, "known_from").agg(*[F.sum(m).alias(m) for m in MEASURES])
    days = Window.partitionBy(*keys).orderBy("known_from")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = per_day.select(*keys, "known_from", F.date_sub(F.lead("known_from").over(days), 1).alias("known_to"),
                            *[F.sum(m).over(so_far).alias(m) for m in MEASURES])
    # The summary's columns follow from the sums of one state, which its first day names.
    named = states.select("ledger_id", F.struct("month", "known_from", "known_to").alias("month"), *MEASURES)
    summary = summary_from_measures(named)
    return summary.select("ledger_id", "month.*", *[c for c in summary.columns if c not in keys])


def plain_spelling(text: Column) -> Column:
    """What alike names share: lower-case letters, single inner blanks, no outer ones."""
    return F.lower(F.trim(F.regexp_replace(text, r"[\s\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]+", " ")))


def unify_spellings(expenses: DataFrame) -> DataFrame:
    """Posted expenses with one spelling per ledger for alike category names, and exact region names.

    At each level the most frequent spelling wins, the least one among equals.
    Spellings are counted before they are compared, and only names that change
    are joined back.
    """
    out = expenses
    for level in NAME_LEVELS:
        counts = expenses.groupBy("ledger_id", level).agg(F.count(F.lit(1)).alias("n")).withColumn("plain", plain_spelling(F.col(level)))
        best = Window.partitionBy("ledger_id", "plain").orderBy(F.desc("n"), level)
        changed = counts.withColumn("best", F.first(level).over(best)).where(F.col("best") != F.col(level)).select(
            "ledger_id", level, F.col("best").alias(f"new_{level}"))
        out = out.join(changed, ["ledger_id", level], "left")
    plain = plain_spelling(F.col("region"))
    region = F.when(plain == GER.lower(), GER).when(plain == BD.lower(), BD).otherwise(F.col("region"))
    names = {level: F.coalesce(f"new_{level}", level) for level in NAME_LEVELS}
    repaired = ~region.eqNullSafe(F.col("region"))
    for level in NAME_LEVELS:
        repaired |= F.col(f"new_{level}").isNotNull()
    rate, amount_eur = convert_to_eur(region, F.col("amount_local"), F.col("rate"))
    return out.select("entry_id", "ledger_id", region.alias("region"), *[c.alias(n) for n, c in names.items()], "amount_local",
                      rate.alias("rate"), amount_eur.alias("amount_eur"), repaired.alias("repaired"))
