"""One text file per ledger and year, in folders ``ledger_id=/year=``.

A store of many ledgers has a great many small files.  On a local or mounted file
system Hadoop starts several processes for each file and moves them one after
another at the end, so there the tasks write their files themselves and list them
in the table ``_files``, which saves readers a search of all folders.  Other
stores are written and read by Spark.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hisab.session import ship_to_workers
from hisab.sources import store

FILES = "_files"  # Spark's readers skip names that begin with an underscore
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # what Spark calls the folder of null
READ_BYTES = 8_000_000  # texts are handed to Spark in batches of about this size


def by_year(lines: DataFrame, order: list[str]) -> DataFrame:
    """Rows dealt to tasks by ledger and year, in the order of their files."""
    writers = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # An explicit count keeps adaptive execution from merging the writers into a few tasks.
    return lines.repartition(writers, "ledger_id", "year").sortWithinPartitions("ledger_id", "year", *order).drop(*order)


def _file_writer(folder: str, name: str, header: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        files = []
        for key, lines in groupby(rows, key=lambda row: row[:2]):
            ledger_id, year = (NO_VALUE if value is None else value for value in key)
            path = f"{folder}/ledger_id={ledger_id}/year={year}"
            os.makedirs(path, exist_ok=True)
            # A task that runs twice puts the same file in place again, and no reader sees half of one.
            begun = f"{path}/.{name}.{uuid.uuid4().hex[:8]}"
            with open(begun, "wb") as file:
                file.write(header.encode())
                file.writelines(line for _, _, line in lines)
            os.replace(begun, f"{path}/{name}")
            files.append((*key, f"{path}/{name}"))
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in files], kind) for i, kind in enumerate((pa.int64(), pa.int32(), pa.string()))],
                                         ["ledger_id", "year", "file_path"])
    return write


def write_local_files(lines: DataFrame, out_dir: str, folder: str, name: str, header: str = "") -> None:
    """Write the column ``line`` of ordered rows (see ``by_year``) to a file ``name`` per ledger and year.

    ``folder`` is ``out_dir`` as the machines' file system has it.  Lines stream into their files.
    """
    ship_to_workers(lines.sparkSession)
    ended = F.concat("line", F.lit("\n")).cast("binary").alias("line")
    files = lines.select(F.col("ledger_id").cast("long"), F.col("year").cast("int"), ended).mapInArrow(
        _file_writer(folder, name, header), "ledger_id long, year int, file_path string")
    files.write.mode("overwrite").parquet(f"{out_dir}/{FILES}")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = {"ledger_id": pa.int64(), "year": pa.int32(), "file_path": pa.string(), "document": pa.string()}
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], [*kinds])

    rows, size = [], 0
    for files in batches:
        for ledger_id, year, path in zip(*(column.to_pylist() for column in files.columns)):
            with open(path, "rb") as file:
                text = file.read()
            if rows and size + len(text) > READ_BYTES:
                yield batch(rows)
                rows, size = [], 0
            rows.append((ledger_id, year, path, text))
            size += len(text)
    if rows:
        yield batch(rows)


def read_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """Files written by ledger and year, read back whole: ledger_id, year, file_path, document."""
    if store.exists(spark, f"{out_dir}/{FILES}"):
        ship_to_workers(spark)
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        files = spark.read.schema("ledger_id long, year int, file_path string").parquet(f"{out_dir}/{FILES}")
        return files.repartition(tasks, "file_path").mapInArrow(_read_files, "ledger_id long, year int, file_path string, document string")
    files = spark.read.text(out_dir, wholetext=True)
    return files.select(F.col("ledger_id").cast("bigint").alias("ledger_id"), F.col("year").cast("int").alias("year"),
                        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("document"))
