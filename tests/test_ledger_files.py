"""Ledger files: readers against plain-Python readings of the same files, writers by round trip."""

from __future__ import annotations

import csv
import io
import json
import math
import re
from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from hisab.plans import file_jobs as jobs
from hisab.sources.tables import open_tables

DATE = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _docs(spark, folder) -> pd.DataFrame:
    return open_tables(spark, folder).ledger_docs.toPandas().drop_duplicates("doc_id")


def _valid_date(text) -> bool:
    if not isinstance(text, str) or not DATE.match(text):
        return False
    y, m, d = (int(x) for x in text.split("-"))
    try:
        pd.Timestamp(year=y, month=m, day=d)
    except ValueError:
        return False
    return True


def _python_json(doc):
    """The object of one JSON ledger file, or None when the text is not exactly one object."""
    try:
        obj = json.loads(doc)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _json_files(docs):
    files = docs[docs.file_name.str.startswith("finance_data") & docs.file_name.str.endswith(".json")]
    return [(r, _python_json(r.content)) for r in files.itertuples(index=False)]


@pytest.mark.parametrize("folder_fixture", ["odd_dir", "small_dir"])
def test_json_records_match_python_json(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    expected = set()
    for row, obj in _json_files(_docs(spark, folder)):
        if obj is None:
            continue
        for key, kind in (("income", "income"), ("expenses", "expense"), ("investments", "investment")):
            for pos, el in enumerate(obj.get(key) or []):
                amount = el.get("amount_eur") if kind == "expense" else el.get("amount")
                if kind == "expense" and isinstance(amount, float) and math.isnan(amount):
                    amount = 0.0
                expected.add((row.doc_id, kind, pos, el.get("date"), amount, el.get("category")))
    got = jobs.load_json_ledger_files(spark, folder).toPandas()
    got_set = set()
    for r in got.itertuples(index=False):
        amount = r.amount_eur if r.kind == "expense" else r.amount
        got_set.add((r.doc_id, r.kind, r.position, r.date, None if pd.isna(amount) else amount,
                     None if r.category is None else r.category))
    expected = {(a, b, c, d, None if (e is None or (isinstance(e, float) and math.isnan(e))) else e, f)
                for a, b, c, d, e, f in expected}
    assert got_set == expected
    assert len(got) == len(expected)


@pytest.mark.parametrize("folder_fixture", ["odd_dir", "small_dir"])
def test_latest_balances_match_python(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    files = [(r, o) for r, o in _json_files(_docs(spark, folder)) if o is not None]
    files.sort(key=lambda x: (x[0].file_name.encode(), x[0].received_at, x[0].doc_id))
    latest = {}
    for row, obj in files:
        for key in ("initial_balance_eur", "current_balance_eur", "current_balance_bd"):
            v = obj.get(key)
            if isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v):
                latest[(row.ledger_id, key)] = float(v)
    got = jobs.latest_balances(spark, folder).toPandas()
    for r in got.itertuples(index=False):
        for key in ("initial_balance_eur", "current_balance_eur", "current_balance_bd"):
            value = getattr(r, key)
            expected = latest.get((r.ledger_id, key))
            assert (pd.isna(value) and expected is None) or value == expected


def _python_csv(content):
    reader = csv.reader(io.StringIO(content, newline=""))
    header = next(reader)
    out = []
    for row in reader:
        if not row or row == [""]:
            continue
        out.append(dict(zip(header, row)))
    return out


def _python_reason(rec):
    kind = rec["Record Type"]
    amount = rec["Amount Local"] if kind == "Expense" else rec["Amount EUR"]
    if amount.strip() == "":
        return "missing_amount"
    if not NUMBER.match(amount.strip()):
        return "bad_amount"
    if rec["Date"] == "":
        return "missing_date"
    if not _valid_date(rec["Date"]):
        return "bad_date"
    if kind == "Expense" and rec["Category"] == "":
        return "missing_category"
    return None


@pytest.mark.parametrize("folder_fixture", ["odd_dir", "small_dir"])
def test_csv_records_match_python_csv(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    docs = _docs(spark, folder)
    expected = {}
    for row in docs[docs.file_name.str.endswith(".csv")].itertuples(index=False):
        for line, rec in enumerate(_python_csv(row.content), start=1):
            if rec.get("Record Type") in ("Income", "Expense", "Investment"):
                expected[(row.doc_id, line)] = (rec["Record Type"], rec["Category"], rec["Description"],
                                                _python_reason(rec))
    got = jobs.load_csv_ledger_files(spark, folder).toPandas()
    got_map = {(r.doc_id, r.line): (r.record_type, r.category, r.description, r.reject_reason)
               for r in got.itertuples(index=False)}
    assert got_map == expected


@pytest.mark.parametrize("folder_fixture", ["odd_dir", "small_dir"])
def test_import_counts_match_python(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    docs = _docs(spark, folder)
    counts = {}
    for ledger in docs.ledger_id.unique():
        for kind in ("income", "expense", "investment"):
            counts[(ledger, kind)] = 0
    for row, obj in _json_files(docs):
        if obj is not None:
            for key, kind in (("income", "income"), ("expenses", "expense"), ("investments", "investment")):
                counts[(row.ledger_id, kind)] += len(obj.get(key) or [])
    for row in docs[docs.file_name.str.endswith(".csv")].itertuples(index=False):
        for rec in _python_csv(row.content):
            kind = {"Income": "income", "Expense": "expense", "Investment": "investment"}.get(rec["Record Type"])
            if kind and _python_reason(rec) is None:
                counts[(row.ledger_id, kind)] += 1
    for ledger in docs.ledger_id.unique():
        counts[(ledger, "total")] = sum(counts[(ledger, k)] for k in ("income", "expense", "investment"))
    got = {(r.ledger_id, r.record_type): r.records for r in jobs.import_counts(spark, folder).collect()}
    assert got == counts


def test_csv_round_trip_loses_and_changes_nothing(spark, odd_dir, scratch):
    result = jobs.csv_round_trip(spark, odd_dir, f"{scratch}/csv").collect()
    assert result
    for r in result:
        assert r.records_back == r.records_out and r.mismatches == 0


def test_csv_round_trip_reads_each_file_once(spark, small_dir, scratch):
    plan = jobs.csv_round_trip(spark, small_dir, f"{scratch}/csv")._jdf.queryExecution().optimizedPlan().toString()
    # Whole files and parts of large files are read apart.
    assert plan.count("_tokenize_batches(") == 2


@pytest.mark.parametrize("job,name", [("export_ledgers_csv_by_year", "ledger.csv"), ("export_ledgers_json_by_year", "ledger.json")])
def test_exports_cost_one_local_file_per_ledger_and_year(spark, small_dir, scratch, job, name):
    docs = {(r.ledger_id, r.year): r.document for r in getattr(jobs, job)(spark, small_dir, scratch).collect()}
    files = {p for p in Path(scratch).glob("ledger_id=*/year=*/*")}
    assert files == {Path(scratch, f"ledger_id={ledger}", f"year={year}", name) for ledger, year in docs}
    assert all(docs[int(p.parts[-3][10:]), int(p.parts[-2][5:])] == p.read_bytes().decode() for p in files)


def test_json_export_holds_every_record_once(spark, odd_dir, scratch):
    docs = jobs.export_ledgers_json_by_year(spark, odd_dir, f"{scratch}/json").toPandas()
    flat = jobs.flatten_ledger(spark, odd_dir).toPandas()
    seen = []
    for r in docs.itertuples(index=False):
        obj = json.loads(r.document)
        assert set(obj) >= {"initial_balance_eur", "current_balance_eur", "current_balance_bd", "categories",
                            "income", "expenses", "investments", "conversion_rates"}
        for key, kind in (("income", "Income"), ("expenses", "Expense"), ("investments", "Investment")):
            for el in obj[key]:
                assert el["date"].startswith(str(r.year))
                seen.append((r.ledger_id, kind, el["date"]))
    expected = [(r.ledger_id, r.record_type, str(r.date)) for r in flat.itertuples(index=False)]
    assert sorted(seen) == sorted(expected)


@pytest.mark.parametrize("job,statement,key", [
    ("flatten_ledger", "FLATTEN_LEDGER_SQL", ["ledger_id", "record_type", "seq"]),
    ("duplicate_expenses", "DUPLICATE_EXPENSES_SQL", None),
])
def test_job_matches_sql(spark, odd_dir, job, statement, key):
    from hisab.plans import file_sql
    from tests.compare import assert_same_rows, duckdb_frame

    assert_same_rows(getattr(jobs, job)(spark, odd_dir), duckdb_frame(odd_dir, getattr(file_sql, statement)), key)


def test_duplicates_are_separate_entries(spark):
    from hisab.operators import audits

    # Made-up posted expenses: two identical entries, one replayed entry counted once, one different.
    rows = [(1, 10, 1, date(2024, 1, 1), "GER", "Food", "", "", 5.0, 1.0),
            (1, 11, 2, date(2024, 1, 1), "GER", "Food", "", "", 5.0, 1.0),
            (1, 12, 3, date(2024, 1, 1), None, "Food", "", "", 5.0, None),
            (1, 13, 4, date(2024, 1, 1), None, "Food", "", "", 5.0, None),
            (1, 14, 5, date(2024, 1, 1), "GER", "food", "", "", 5.0, 1.0)]
    df = spark.createDataFrame(rows, "ledger_id long, entry_id long, seq long, date date, region string, "
                                     "category string, subcategory string, subsubcategory string, "
                                     "amount_local double, rate double")
    got = {(r.region, r.copies, r.first_seq, r.last_seq) for r in audits.duplicate_expenses(df).collect()}
    assert got == {("GER", 2, 1, 2), (None, 2, 3, 4)}
