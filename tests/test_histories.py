"""Past states of the monthly summary, and one spelling for alike names."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hisab.operators import cashflow, posting
from hisab.plans import cashflow_jobs
from hisab.sources.tables import open_tables
from tests.compare import assert_same_rows


def test_history_gives_the_summary_as_it_stood_on_any_day(spark, odd_dir):
    history = cashflow_jobs.monthly_summary_history(spark, odd_dir).persist()
    latest = history.where("known_to is null").drop("known_from", "known_to")
    assert_same_rows(latest, cashflow_jobs.monthly_summary(spark, odd_dir).toPandas(), ["ledger_id", "month"])
    t = open_tables(spark, odd_dir)
    for day in ("2022-03-15", "2025-01-01"):
        known = [df.where(F.col("entered_at") < F.date_add(F.lit(day).cast("date"), 1)) for df in (
            t.income_entries, t.expense_entries, t.investment_entries)]
        then = cashflow.monthly_summary(cashflow.summary_flows(
            posting.post_income(known[0]), posting.post_expenses(known[1]), posting.post_investments(known[2])))
        held = history.where(f"known_from <= '{day}' and coalesce(known_to >= '{day}', true)").drop("known_from", "known_to")
        assert_same_rows(held, then.toPandas(), ["ledger_id", "month"])
    history.unpersist()


def test_alike_names_take_the_most_frequent_spelling(spark, odd_dir):
    plain = lambda name: " ".join(name.split()).lower()
    rows = cashflow_jobs.post_expenses(spark, odd_dir).collect()
    levels = ["category", "subcategory", "subsubcategory"]
    counts = defaultdict(Counter)
    for r in rows:
        for level in levels:
            counts[r.ledger_id, level, plain(r[level])][r[level]] += 1
    best = {k: min(c, key=lambda name: (-c[name], name.encode())) for k, c in counts.items()}
    found = {r.entry_id: r for r in cashflow_jobs.unify_spellings(spark, odd_dir).collect()}
    assert len(found) == len(rows) and any(r.repaired for r in found.values())
    for r in rows:
        new = found[r.entry_id]
        region = {"ger": "GER", "bd": "BD"}.get(plain(r.region or ""), r.region)
        assert [new.region, *(new[level] for level in levels)] == [region, *(best[r.ledger_id, level, plain(r[level])] for level in levels)]
        assert new.repaired == (region != r.region or any(new[level] != r[level] for level in levels))
        assert new.amount_eur == pytest.approx(r.amount_local if region == "GER" else r.amount_eur)
