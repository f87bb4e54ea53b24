"""Structured Streaming jobs: posting, monthly summary, wallets and file import as entries arrive.

The batch operators work unchanged on streaming DataFrames: posting's
``dropDuplicates`` on ``entry_id`` becomes a state store of seen ids, so a
replay is dropped however late it comes, and no watermark ever drops a
backdated entry.  Each micro-batch's rows go to a log of segments (see
:mod:`hisab.streaming.batch_log`), which are rewritten whole if the batch is
retried and merged as they grow in number.  Aggregates run in update mode;
their current table is the newest row per key.  Progress lives in checkpoint
folders, so a stopped job restarts where it left off without losing or
repeating an entry.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hisab.operators import cashflow, imports, posting, wallets
from hisab.session import run_folder
from hisab.sources import csv_files, json_files, store
from hisab.sources.tables import read_table
from hisab.streaming.batch_log import newest_rows, read_log, segment_writer

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large de-duplication state on disk (RocksDB) unless the session chose a store already."""
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, ROCKSDB_STATE_STORE)


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of table ``name`` in ``folder`` (a Parquet file or a folder of part files)."""
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if store.is_directory(spark, path):
        return reader.parquet(path)
    # A table held as one file: watch its folder for that file name only.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _run(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query failed: {q.exception()}")


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


POSTED_SCHEMA = ("entry_id long, ledger_id long, seq long, region string, category string, subcategory string, "
                 "subsubcategory string, amount_local double, rate double, amount_eur double, date date, year int")


def post_expense_stream(spark: SparkSession, folder: str, root: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start posting expense entries into the log ``root/posted`` and the table ``root/quarantine``.

    Posted rows lie in a folder per year, sorted by ledger and entry order.
    """
    use_rocksdb_state(spark)
    source = table_stream(spark, folder, "expense_entries", max_files_per_trigger)
    columns = [c.split()[0] for c in POSTED_SCHEMA.split(", ")]
    posted = posting.post_expenses(source).select(columns)
    rejects = (source.withColumn("reject_reason", posting.reject_reason("expense"))
               .where(F.col("reject_reason").isNotNull()).dropDuplicates(["entry_id"]))
    write = segment_writer(f"{root}/posted", POSTED_SCHEMA, partition_by=("year",), sort_by=("ledger_id", "seq"))
    return [_start(posted.writeStream.foreachBatch(write), f"{root}/_checkpoints/posted", available_now),
            _start(rejects.writeStream.format("parquet").outputMode("append").option("path", f"{root}/quarantine"),
                   f"{root}/_checkpoints/quarantine", available_now)]


def posted_expenses(spark: SparkSession, root: str) -> DataFrame:
    """Everything that :func:`post_expense_stream` has posted so far."""
    return read_log(spark, f"{root}/posted", POSTED_SCHEMA).drop("batch_id")


def stream_post_expense_entries(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Post expense entries as they arrive; return everything posted so far."""
    root = root or run_folder(spark, "expense-stream")
    _run(post_expense_stream(spark, folder, root))
    return posted_expenses(spark, root)


MEASURES_SCHEMA = "ledger_id long, month date, " + ", ".join(f"{m} double" for m in cashflow.MEASURES)
WALLETS_SCHEMA = "ledger_id long, " + ", ".join(f"{w} double" for w in wallets.WALLETS)


def _start_table(df: DataFrame, root: str, name: str, schema: str, keys: list[str], available_now: bool) -> StreamingQuery:
    """Keep the newest row per key of a streaming aggregate in the log ``root/name``."""
    write = segment_writer(f"{root}/{name}", schema, merge=newest_rows(keys))
    return _start(df.writeStream.outputMode("update").foreachBatch(write), f"{root}/_checkpoints/{name}", available_now)


def _current_table(spark: SparkSession, root: str, name: str, schema: str, keys: list[str]) -> DataFrame:
    return newest_rows(keys)(read_log(spark, f"{root}/{name}", schema)).drop("batch_id")


def monthly_summary_stream(spark: SparkSession, folder: str, root: str, available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start maintaining per-month measure sums from the three entry logs."""
    use_rocksdb_state(spark)
    cols = cashflow.SUMMARY_INPUTS

    def entries(table: str) -> DataFrame:
        return table_stream(spark, folder, table, max_files_per_trigger)

    flows = cashflow.summary_flows(
        posting.post_income(entries("income_entries"), columns=cols["income"]),
        posting.post_expenses(entries("expense_entries"), columns=cols["expense"]),
        posting.post_investments(entries("investment_entries"), columns=cols["investment"]))
    return _start_table(cashflow.monthly_measures(flows), root, "measures", MEASURES_SCHEMA, ["ledger_id", "month"], available_now)


def current_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """The monthly summary as of the last processed micro-batch (empty before the first one)."""
    return cashflow.summary_from_measures(_current_table(spark, root, "measures", MEASURES_SCHEMA, ["ledger_id", "month"]))


def stream_monthly_summary(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep the monthly summary current from the entry logs; return it after the available entries."""
    root = root or run_folder(spark, "summary-stream")
    _run([monthly_summary_stream(spark, folder, root)])
    return current_monthly_summary(spark, root)


def wallet_stream(spark: SparkSession, folder: str, root: str, available_now: bool = True) -> StreamingQuery:
    """Start maintaining per-ledger wallet sums from the four entry logs."""
    use_rocksdb_state(spark)
    cols = wallets.WALLET_INPUTS
    flows = wallets.wallet_flows(
        posting.post_income(table_stream(spark, folder, "income_entries"), columns=cols["income"]),
        posting.post_expenses(table_stream(spark, folder, "expense_entries"), columns=cols["expense"]),
        posting.post_investments(table_stream(spark, folder, "investment_entries"), columns=cols["investment"]),
        posting.post_deposits(table_stream(spark, folder, "deposit_entries"), columns=cols["deposit"]))
    sums = flows.groupBy("ledger_id").agg(*[F.sum(w).alias(w) for w in wallets.WALLETS])
    return _start_table(sums, root, "wallets", WALLETS_SCHEMA, ["ledger_id"], available_now)


def stream_wallet_balances(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep every ledger's wallets current; return them for every ledger in the settings."""
    root = root or run_folder(spark, "wallet-stream")
    _run([wallet_stream(spark, folder, root)])
    current = _current_table(spark, root, "wallets", WALLETS_SCHEMA, ["ledger_id"])
    return (read_table(spark, folder, "ledger_settings").select("ledger_id").join(current, "ledger_id", "left")
            .select("ledger_id", *[F.coalesce(F.col(w), F.lit(0.0)).alias(w) for w in wallets.WALLETS]))


def _import_batch(root: str) -> Callable[[DataFrame, int], None]:
    def handle(docs: DataFrame, batch_id: int) -> None:
        # Five tables come from one batch of files, so each file is read and parsed once.
        docs = docs.persist()
        parsed, csv_rows = json_files.parse_json_docs(docs).persist(), csv_files.load_csv_ledger_files(docs).persist()
        tables = {
            "json_records": json_files.json_records(parsed),
            "csv_records": csv_rows.where("reject_reason is null"),
            "quarantine_files": json_files.rejected_json_files(parsed),
            "quarantine_rows": csv_rows.where("reject_reason is not null"),
            "counts": imports.import_counts(docs, parsed, csv_rows),
        }
        try:
            for name, rows in tables.items():
                rows.write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")
        finally:
            for kept in (csv_rows, parsed, docs):
                kept.unpersist()
    return handle


def file_import_stream(spark: SparkSession, folder: str, root: str, available_now: bool = True) -> StreamingQuery:
    """Start importing ledger files as they arrive; a redelivered ``doc_id`` is dropped."""
    use_rocksdb_state(spark)
    docs = json_files.distinct_docs(table_stream(spark, folder, "ledger_docs"))
    return _start(docs.writeStream.foreachBatch(_import_batch(root)), f"{root}/_checkpoints/docs", available_now)


def stream_ledger_file_imports(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Import ledger files as they arrive; return records imported per ledger and kind so far."""
    root = root or run_folder(spark, "file-import-stream")
    _run([file_import_stream(spark, folder, root)])
    if not store.exists(spark, f"{root}/counts"):
        return spark.createDataFrame([], "ledger_id long, record_type string, records long")
    counts = spark.read.parquet(f"{root}/counts")
    return counts.groupBy("ledger_id", "record_type").agg(F.sum("records").cast("bigint").alias("records"))
