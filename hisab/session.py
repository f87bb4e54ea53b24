"""Spark session helpers and the shared working folder.

Jobs that write intermediate or published tables put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).  On a
cluster that setting must name shared storage (HDFS, object store).  Only
a local session without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of this library should carry.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "hisab",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local session without one gets a new temporary folder; a cluster session
    without one is an error, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="hisab-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage for this cluster")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/hisab/{job}/run-{uuid.uuid4().hex[:12]}"


_SHIPPED_APPS: set[str] = set()


def ship_to_workers(spark: SparkSession) -> None:
    """Let Python workers import this package, for the few operators that run Python in tasks.

    On a cluster the package is installed on the executors (or passed with
    ``--py-files``) by whoever deploys the job, so nothing happens here.  A
    local session gets a zip of the package added to its Python path once.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED_APPS:
        return
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="hisab-py-"), "hisab.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED_APPS.add(sc.applicationId)
