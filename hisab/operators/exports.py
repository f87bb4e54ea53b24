"""Exporting ledgers as files: the flat record union and per-year JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hisab.constants import EXPENSE_RECORD, INCOME_RECORD, INVESTMENT_RECORD
from hisab.sources import store, year_files
from hisab.sources.json_files import BALANCES

FLAT_COLUMNS = ["ledger_id", "record_type", "kind_order", "seq", "date", "region", "category", "subcategory",
                "subsubcategory", "amount_local", "amount_eur", "rate", "source", "type", "description", "name",
                "address"]


def flatten_ledger(income: DataFrame, expenses: DataFrame, investments: DataFrame) -> DataFrame:
    """Income, expenses and investments tagged and unioned into the flat file layout.

    Records order by ``kind_order`` (income 1, expense 2, investment 3), then ``seq``.
    """
    null_s = F.lit(None).cast("string")
    inc = income.select(
        "ledger_id", F.lit(INCOME_RECORD).alias("record_type"), F.lit(1).alias("kind_order"), "seq", "date",
        null_s.alias("region"), null_s.alias("category"), null_s.alias("subcategory"),
        null_s.alias("subsubcategory"), F.lit(0.0).alias("amount_local"), F.col("amount").alias("amount_eur"),
        F.lit(1.0).alias("rate"), "source", null_s.alias("type"), null_s.alias("description"),
        null_s.alias("name"), null_s.alias("address"))
    exp = expenses.select(
        "ledger_id", F.lit(EXPENSE_RECORD).alias("record_type"), F.lit(2).alias("kind_order"), "seq", "date",
        "region", "category", "subcategory", "subsubcategory", "amount_local", "amount_eur", "rate",
        null_s.alias("source"), null_s.alias("type"), null_s.alias("description"), null_s.alias("name"),
        null_s.alias("address"))
    inv = investments.select(
        "ledger_id", F.lit(INVESTMENT_RECORD).alias("record_type"), F.lit(3).alias("kind_order"), "seq", "date",
        null_s.alias("region"), "category", null_s.alias("subcategory"), null_s.alias("subsubcategory"),
        F.lit(0.0).alias("amount_local"), F.col("amount").alias("amount_eur"), F.lit(1.0).alias("rate"),
        null_s.alias("source"), "type", "description", "name", "address")
    return inc.unionByName(exp).unionByName(inv).select(*FLAT_COLUMNS)


def _record_json(*fields: str) -> Column:
    cols = [F.date_format("date", "yyyy-MM-dd").alias("date") if f == "date" else F.col(f) for f in fields]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def json_document_lines(income: DataFrame, expenses: DataFrame, investments: DataFrame, settings: DataFrame,
                        categories_doc: DataFrame) -> DataFrame:
    """The lines of one JSON ledger document per ledger and year, as (ledger_id, year, section, seq, line).

    Written in (section, seq) order, the lines of a ledger-year form one
    JSON object: balances, categories and ``conversion_rates`` first, then
    the three record lists in ``seq`` order.  A record line starts with a
    comma unless it is the first of its list, which is found with a small
    aggregate instead of a window over the whole ledger-year.
    """
    lists = [
        ("income", 1, income, _record_json("source", "amount", "date", "type")),
        ("expenses", 3, expenses, _record_json("region", "category", "subcategory", "subsubcategory",
                                               "amount_local", "rate", "amount_eur", "date")),
        ("investments", 5, investments, _record_json("type", "category", "amount", "date", "description",
                                                     "name", "address")),
    ]
    years = None
    records = None
    for _, section, df, record in lists:
        keyed = df.select("ledger_id", "year", "seq", record.alias("record"))
        first = keyed.groupBy("ledger_id", "year").agg(F.min("seq").alias("_first"))
        lines = keyed.join(first, ["ledger_id", "year"]).select(
            "ledger_id", "year", F.lit(section).alias("section"), "seq",
            F.concat(F.when(F.col("seq") == F.col("_first"), F.lit("    ")).otherwise(F.lit("  , ")),
                     F.col("record")).alias("line"))
        records = lines if records is None else records.unionByName(lines)
        ky = df.select("ledger_id", "year")
        years = ky if years is None else years.unionByName(ky)
    years = years.distinct()

    balances = F.to_json(F.struct(*[F.col(b) for b in BALANCES]), {"ignoreNullFields": "false"})
    head = (years.join(settings.select("ledger_id", *BALANCES), "ledger_id", "left")
            .join(categories_doc, "ledger_id", "left")
            .select("ledger_id", "year", F.lit(0).alias("section"), F.lit(0).cast("long").alias("seq"),
                    F.concat(F.regexp_replace(balances, r"\}$", ""),
                             F.lit(', "categories": '), F.coalesce(F.col("categories"), F.lit("{}")),
                             F.lit(', "conversion_rates": {}, "income": [')).alias("line")))
    joints = years.select("ledger_id", "year", F.explode(F.array(
        F.struct(F.lit(2).alias("section"), F.lit('  ], "expenses": [').alias("line")),
        F.struct(F.lit(4).alias("section"), F.lit('  ], "investments": [').alias("line")),
        F.struct(F.lit(6).alias("section"), F.lit("  ]}").alias("line")))).alias("j")).select(
        "ledger_id", "year", "j.section", F.lit(0).cast("long").alias("seq"), "j.line")
    return head.unionByName(records).unionByName(joints)


def write_json_by_year(lines: DataFrame, out_dir: str) -> None:
    """Write one JSON document per ledger and year under ``ledger_id=/year=`` folders.

    A ledger-year's lines hash to one task and stream into one file in
    (section, seq) order.
    """
    ordered = year_files.by_year(lines.select("ledger_id", "year", "section", "seq", "line"), ["section", "seq"])
    folder = store.local_path(lines.sparkSession, out_dir)
    if folder is None:
        ordered.write.mode("overwrite").partitionBy("ledger_id", "year").text(out_dir)
    else:
        year_files.write_local_files(ordered, out_dir, folder, "ledger.json")
