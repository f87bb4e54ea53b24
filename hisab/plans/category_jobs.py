"""Category-tree jobs over a folder of ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hisab.operators import categories, posting
from hisab.sources.tables import open_tables


def flatten_categories(spark: SparkSession, folder: str, seed_defaults: bool = True) -> DataFrame:
    """Every node of every ledger in depth-first order, with the default nodes seeded."""
    t = open_tables(spark, folder)
    return categories.flatten_categories(t.category_nodes, t.ledger_settings, seed_defaults)


def category_children(spark: SparkSession, folder: str, region: str = "GER",
                      parent: list[str] | None = None) -> DataFrame:
    """Children of one node (default GER / Food) or of the top level, for every ledger."""
    return categories.category_children(open_tables(spark, folder).category_nodes, region, parent)


def _edited(spark: SparkSession, folder: str, actions: list[str] | None) -> DataFrame:
    t = open_tables(spark, folder)
    return categories.apply_category_edits(t.category_nodes, t.category_edits, actions)


def add_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trees after the owners' 'add' edits, applied in order."""
    return _edited(spark, folder, ["add"])


def rename_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trees after the owners' 'rename' edits, applied in order."""
    return _edited(spark, folder, ["rename"])


def delete_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trees after the owners' 'delete' edits, applied in order."""
    return _edited(spark, folder, ["delete"])


def replace_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trees after the owners' 'replace' edits, applied in order."""
    return _edited(spark, folder, ["replace"])


def apply_category_edits(spark: SparkSession, folder: str) -> DataFrame:
    """All owners' edits of every kind, applied in order to the stored trees."""
    return _edited(spark, folder, None)


def observed_category_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Category paths used by posted expenses, with how many expenses fall under each."""
    return categories.observed_category_paths(posting.post_expenses(open_tables(spark, folder).expense_entries))


def category_tree_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Expense paths that the ledger's category tree lacks."""
    t = open_tables(spark, folder)
    return categories.category_tree_gaps(posting.post_expenses(t.expense_entries), t.category_nodes)


def export_category_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger's tree per region as a nested JSON object."""
    return categories.export_category_trees(open_tables(spark, folder).category_nodes)
