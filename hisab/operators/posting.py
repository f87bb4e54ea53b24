"""Posting: turn raw entry logs into posted ledger rows.

An entry log holds one row per delivery of a form post; a replayed delivery
repeats the whole row with the same ``entry_id``.  Posting keeps one row per
``entry_id``, checks it, and converts expenses to EUR.

Replays are exact copies, so validity can be decided before de-duplication:
invalid rows are filtered out first and only the surviving columns are
shuffled on ``entry_id``.  That shuffle hashes a uniformly spread key, so a
very large ledger does not make one task hot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hisab.constants import BD, DEFAULT_RATE, GER, LOAN_CATEGORY
from hisab.functions.amounts import is_bad_number
from hisab.functions.dates import parse_entry_date
from hisab.functions.text import strip_outer_whitespace

# Rejection reasons, in the order the checks run.
MISSING_AMOUNT = "missing_amount"
BAD_AMOUNT = "bad_amount"
MISSING_DATE = "missing_date"
BAD_DATE = "bad_date"
MISSING_CATEGORY = "missing_category"

KNOWN_FROM = "known_from"  # the UTC day on which an entry was posted; a posted column only if asked for

# The amount column of each entry kind.
AMOUNT_COLUMN = {
    "income": "amount",
    "expense": "amount_local",
    "investment": "amount",
    "deposit": "amount_tk",
}


def distinct_entries(entries: DataFrame) -> DataFrame:
    """One row per ``entry_id``; replays are exact copies, so any copy will do.

    In a batch, whole-row ``distinct`` is a hash aggregation on the row,
    while ``dropDuplicates`` on the id needs ``first`` over text columns,
    which Spark can only run as a slower sort-based aggregation.  Because a
    replay repeats the entire row, both keep the same rows.  On a stream,
    ``dropDuplicates`` keeps a state store of seen ids, so a replay arriving
    any time later is still dropped.
    """
    if entries.isStreaming:
        return entries.dropDuplicates(["entry_id"])
    return entries.distinct()


def _amount_reason(amount: Column) -> Column:
    return (F.when(amount.isNull(), F.lit(MISSING_AMOUNT))
            .when(is_bad_number(amount), F.lit(BAD_AMOUNT)))


def _date_reason(date_text: Column) -> Column:
    return (F.when(date_text.isNull() | (date_text == ""), F.lit(MISSING_DATE))
            .when(parse_entry_date(date_text).isNull(), F.lit(BAD_DATE)))


def reject_reason(kind: str) -> Column:
    """The first failing check for an entry of ``kind``, or null when it passes.

    Checks run in this order: amount present, amount a finite number, date
    present, date a real ``yyyy-M-d`` date, and (expenses only) a category.
    Deposits carry no date, so only the amount checks apply.
    """
    checks = [_amount_reason(F.col(AMOUNT_COLUMN[kind]))]
    if kind != "deposit":
        checks.append(_date_reason(F.col("date")))
    if kind == "expense":
        category = F.col("category")
        checks.append(F.when(category.isNull() | (category == ""), F.lit(MISSING_CATEGORY)))
    return F.coalesce(*checks) if len(checks) > 1 else checks[0]


def validate_entries(entries: DataFrame, kind: str) -> DataFrame:
    """One row per distinct entry with its ``reject_reason`` (null when valid)."""
    checked = entries.select(
        F.lit(kind).alias("kind"), "entry_id", "ledger_id", reject_reason(kind).alias("reject_reason"))
    return distinct_entries(checked)


def validate_records(income_entries: DataFrame, expense_entries: DataFrame,
                     investment_entries: DataFrame, deposit_entries: DataFrame) -> DataFrame:
    """Check every entry of the four logs; one row per kind and distinct ``entry_id``."""
    parts = [
        validate_entries(income_entries, "income"),
        validate_entries(expense_entries, "expense"),
        validate_entries(investment_entries, "investment"),
        validate_entries(deposit_entries, "deposit"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _valid(entries: DataFrame, kind: str) -> DataFrame:
    return entries.where(reject_reason(kind).isNull())


def _post(entries: DataFrame, kind: str, outputs: dict[str, tuple[list[str], Column]],
          columns: list[str] | None) -> DataFrame:
    """Valid entries of ``kind``, one per ``entry_id``, with the requested posted columns.

    ``outputs`` maps each posted column to the raw columns it is computed
    from and its expression.  Only ``entry_id`` and the raw columns behind
    the requested outputs are kept before de-duplication, so a report that
    needs three columns does not shuffle the rest.
    """
    names = [n for n in outputs if n != KNOWN_FROM] if columns is None else list(columns)
    unknown = [n for n in names if n not in outputs]
    if unknown:
        raise ValueError(f"no posted {kind} column {unknown}; choose from {list(outputs)}")
    raw = ["entry_id"]
    for name in names:
        raw.extend(c for c in outputs[name][0] if c not in raw)
    deduped = distinct_entries(_valid(entries, kind).select(*raw))
    return deduped.select(*[outputs[n][1].alias(n) for n in names])


def _date_outputs() -> dict[str, tuple[list[str], Column]]:
    parsed = parse_entry_date(F.col("date"))
    return {"date": (["date"], parsed), "year": (["date"], F.year(parsed)), KNOWN_FROM: (["entered_at"], utc_date(F.col("entered_at")))}


def _same(*names: str) -> dict[str, tuple[list[str], Column]]:
    return {n: ([n], F.col(n)) for n in names}


def convert_to_eur(region: Column, amount_local: Column, rate: Column,
                   default_rate: float = DEFAULT_RATE) -> tuple[Column, Column]:
    """Return ``(rate, amount_eur)`` for an expense.

    GER amounts are already EUR (rate 1).  Any other region text, including
    a null or misspelt region, is converted: a missing or zero rate becomes
    ``default_rate``; a positive rate divides; anything else gives 0.
    """
    is_ger = F.coalesce(region == F.lit(GER), F.lit(False))
    r = F.when(rate.isNull() | (rate == 0), F.lit(float(default_rate))).otherwise(rate)
    converted = F.when((r > 0) & ~F.isnan(r), amount_local / r).otherwise(F.lit(0.0))
    return (F.when(is_ger, F.lit(1.0)).otherwise(r),
            F.when(is_ger, amount_local).otherwise(converted))


def post_expenses(expense_entries: DataFrame, default_rate: float = DEFAULT_RATE,
                  columns: list[str] | None = None) -> DataFrame:
    """Posted expenses: valid, one per entry, converted to EUR.

    Columns (all by default, or the ``columns`` asked for): entry_id,
    ledger_id, seq, region, category, subcategory, subsubcategory,
    amount_local, rate, amount_eur, date, year.
    """
    rate, amount_eur = convert_to_eur(F.col("region"), F.col("amount_local"), F.col("rate"), default_rate)
    sub_sub = F.col("subsubcategory")
    outputs = {
        **_same("entry_id", "ledger_id", "seq", "region", "category"),
        "subcategory": (["subcategory"], F.coalesce(F.col("subcategory"), F.lit(""))),
        "subsubcategory": (["subsubcategory"],
                           F.when(sub_sub.isNull() | (sub_sub == "NaN"), F.lit("")).otherwise(sub_sub)),
        "amount_local": (["amount_local"], F.col("amount_local")),
        "rate": (["region", "rate"], rate),
        "amount_eur": (["region", "amount_local", "rate"], amount_eur),
        **_date_outputs(),
    }
    return _post(expense_entries, "expense", outputs, columns)


def post_income(income_entries: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Posted income: valid, one per entry.  ``type`` is a label only; it never converts.

    Columns: entry_id, ledger_id, seq, source, amount, type, date, year.
    """
    outputs = {
        **_same("entry_id", "ledger_id", "seq", "source", "amount"),
        "type": (["type"], F.coalesce(F.col("type"), F.lit("EUR"))),
        **_date_outputs(),
    }
    return _post(income_entries, "income", outputs, columns)


def post_investments(investment_entries: DataFrame, loan_category: str = LOAN_CATEGORY,
                     columns: list[str] | None = None) -> DataFrame:
    """Posted investments and returns.

    Descriptions lose outer white space; the counterparty (name, address)
    is kept only on loan rows.  Columns: entry_id, ledger_id, seq, type,
    category, amount, description, name, address, date, year.
    """
    is_loan = F.coalesce(F.col("category") == F.lit(loan_category), F.lit(False))
    outputs = {
        **_same("entry_id", "ledger_id", "seq", "type", "category", "amount"),
        "description": (["description"], strip_outer_whitespace("description")),
        "name": (["category", "name"], F.when(is_loan, F.col("name"))),
        "address": (["category", "address"], F.when(is_loan, F.col("address"))),
        **_date_outputs(),
    }
    return _post(investment_entries, "investment", outputs, columns)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def post_deposits(deposit_entries: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Posted taka deposits: one per entry with a finite amount.  The typed rate is ignored.

    Columns: entry_id, ledger_id, seq, amount_tk, entered_date.
    """
    outputs = {
        **_same("entry_id", "ledger_id", "seq", "amount_tk"),
        "entered_date": (["entered_at"], utc_date(F.col("entered_at"))),
    }
    return _post(deposit_entries, "deposit", outputs, columns)


@dataclass(frozen=True)
class PostedLedgers:
    """The four posted tables of a set of ledgers."""

    income: DataFrame
    expenses: DataFrame
    investments: DataFrame
    deposits: DataFrame


def post_all(income_entries: DataFrame, expense_entries: DataFrame, investment_entries: DataFrame,
             deposit_entries: DataFrame, default_rate: float = DEFAULT_RATE) -> PostedLedgers:
    return PostedLedgers(
        income=post_income(income_entries),
        expenses=post_expenses(expense_entries, default_rate),
        investments=post_investments(investment_entries),
        deposits=post_deposits(deposit_entries),
    )


def is_region(region: str) -> Column:
    """Exact, null-safe region match (``'ger'`` or ``'BD '`` do not match)."""
    return F.coalesce(F.col("region") == F.lit(region), F.lit(False))


def is_bd() -> Column:
    return is_region(BD)


def is_ger() -> Column:
    return is_region(GER)
