"""Published report tables: whole-table replacement that readers never see half done.

Each publish writes a new version folder ``<root>/<name>/v-<run>`` and then
swaps a small pointer file ``<root>/<name>/_CURRENT`` (written to a temporary
name and renamed, which is atomic on HDFS and local file systems).  Readers
follow the pointer, so a failed run leaves the previous version readable.
File operations go through Hadoop's FileSystem API, so the same code works
on local disks, HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def local_path(spark: SparkSession, path: str) -> str | None:
    """Where the machines' own file system has ``path``; None if it lies in another store."""
    fs, hpath = _fs(spark, path)
    uri = fs.makeQualified(hpath).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    fs, hpath = _fs(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory()) if fs.exists(hpath) else []


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def _new_version() -> str:
    return f"v-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def _make_current(spark: SparkSession, root: str, name: str, version: str) -> None:
    pointer = f"{root.rstrip('/')}/{name}/{POINTER}"
    staging = f"{pointer}.{uuid.uuid4().hex[:8]}.tmp"
    _write_text(spark, staging, version)
    _replace_file(spark, staging, pointer)


def publish(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` and make it current; return its folder."""
    version = _new_version()
    folder = f"{root.rstrip('/')}/{name}/{version}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    _make_current(df.sparkSession, root, name, version)
    return folder


def publish_tables(tables: dict[str, DataFrame], root: str, name: str) -> str:
    """Write several tables as one new version of ``name``, which becomes current as a whole; return its folder."""
    version = _new_version()
    folder = f"{root.rstrip('/')}/{name}/{version}"
    for table, df in tables.items():
        df.write.parquet(f"{folder}/{table}")
        spark = df.sparkSession
    _make_current(spark, root, name, version)
    return folder


def _replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` over ``dst`` in one step (``FileContext.rename`` with OVERWRITE)."""
    jvm = spark.sparkContext._jvm
    gateway = spark.sparkContext._gateway
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_path, dst_path = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(src_path.toUri(), conf)
    options = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(src_path, dst_path, options)


def current_folder(spark: SparkSession, root: str, name: str) -> str | None:
    pointer = f"{root.rstrip('/')}/{name}/{POINTER}"
    if not exists(spark, pointer):
        return None
    return f"{root.rstrip('/')}/{name}/{_read_text(spark, pointer).strip()}"


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a published table."""
    folder = current_folder(spark, root, name)
    if folder is None:
        raise FileNotFoundError(f"table {name!r} has not been published under {root}")
    return spark.read.parquet(folder)
