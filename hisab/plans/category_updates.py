"""Keeping the stored category trees current: owners' edits and imported files, in the order in which they happened."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hisab.operators import categories
from hisab.session import run_folder
from hisab.sources import json_files, store
from hisab.sources.tables import open_tables

TREES = "category_trees"
EVENT = ["after_files", "id"]  # names an event: a file or an edit, and its id


def tree_events(edits: DataFrame, docs: DataFrame) -> DataFrame:
    """Owners' edits and the category trees of readable ledger files, in the layout that ``edit_trees`` applies.

    At the same time, files come before edits.
    """
    files = json_files.incoming_category_trees(json_files.parse_json_docs(docs))
    merges = files.select("ledger_id", F.explode(F.from_json("categories", "map<string, string>")).alias("region", "new_tree"),
                          F.col("received_at").alias("at"), F.lit(False).alias("after_files"), F.col("doc_id").alias("id"),
                          F.lit("merge").alias("action"))
    return categories.owner_edits(edits).unionByName(merges, allowMissingColumns=True)


def apply_new_events(nodes: DataFrame, events: DataFrame, root: str) -> DataFrame:
    """Apply the events that no earlier run has applied to the trees that the last run stored; store and return the new trees.

    ``nodes`` are the trees of the first run.  The applied events are stored in
    the same version as the trees, so a run that fails leaves both as they were.
    """
    spark, applied = nodes.sparkSession, events.select(*EVENT).distinct()
    current = store.current_folder(spark, root, TREES)
    if current:
        nodes, before = spark.read.parquet(f"{current}/nodes"), spark.read.parquet(f"{current}/applied")
        events = events.join(before, EVENT, "left_anti")
        applied = applied.unionByName(before).distinct()
    trees = categories.edit_trees(nodes, events).distinct()
    folder = store.publish_tables({"nodes": trees, "applied": applied}, root, TREES)
    return spark.read.schema(trees.schema).parquet(f"{folder}/nodes")


def update_category_trees(spark: SparkSession, folder: str, cutoff: str = "2024-01-01T00:00:00+00:00",
                          root: str | None = None) -> DataFrame:
    """Store the trees as of ``cutoff``, then bring the stored trees up to date with all later events."""
    t = open_tables(spark, folder)
    root = root or run_folder(spark, "category-trees")
    events = tree_events(t.category_edits, t.ledger_docs)
    until = F.lit(datetime.fromisoformat(cutoff).astimezone(timezone.utc))
    apply_new_events(t.category_nodes, events.where(F.col("at") < until), root)
    return apply_new_events(t.category_nodes, events, root)
