"""Category trees: one row per node, ``(ledger_id, region, path)``.

A node's ``path`` lists names from the top category down.  Depth-first
order with sorted siblings is plain array order, so ranking needs no
recursion.  Edits are order-dependent per tree: a tree's nodes and edits pass
one task in order, which holds that tree alone.  Trees without edits never
leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hisab.constants import DEFAULT_CATEGORY_TREE
from hisab.functions.trees import apply_edit, insert_path, tree_from_json, tree_paths
from hisab.session import ship_to_workers

NODE_SCHEMA = "ledger_id long, region string, path array<string>"
TREE_KEYS = ["ledger_id", "region"]


def default_nodes() -> list[tuple[str, list[str]]]:
    """The 12 default nodes as (region, path)."""
    nodes = []
    for region, category, children in DEFAULT_CATEGORY_TREE:
        nodes.append((region, [category]))
        nodes.extend((region, [category, child]) for child in children)
    return nodes


def seed_defaults(ledgers: DataFrame) -> DataFrame:
    """The default nodes for every ledger id in ``ledgers`` (a generator per ledger, no join)."""
    literal = F.array(*[F.struct(F.lit(r).alias("region"), F.array(*[F.lit(n) for n in p]).alias("path"))
                        for r, p in default_nodes()])
    return (ledgers.select("ledger_id", F.explode(literal).alias("n"))
            .select("ledger_id", "n.region", "n.path"))


def flatten_categories(nodes: DataFrame, settings: DataFrame, seed: bool = True) -> DataFrame:
    """Every node with depth, name, parent and its depth-first rank within the ledger.

    Array order compares names element by element and puts a prefix before
    its extensions, which is exactly a depth-first walk with sorted siblings.
    """
    all_nodes = nodes.select(*TREE_KEYS, "path")
    if seed:
        all_nodes = all_nodes.unionByName(seed_defaults(settings.select("ledger_id")))
    all_nodes = all_nodes.distinct()
    size = F.size("path")
    walk = Window.partitionBy("ledger_id").orderBy("region", "path")
    return all_nodes.select(
        "ledger_id", "region", "path", size.cast("int").alias("depth"),
        F.element_at("path", -1).alias("name"),
        F.slice("path", F.lit(1), size - 1).alias("parent"),
        F.row_number().over(walk).cast("int").alias("rank"))


def _prefix_is(path: Column, prefix: list[str]) -> Column:
    if not prefix:
        return F.lit(True)
    return F.slice(path, 1, len(prefix)) == F.array(*[F.lit(p) for p in prefix])


def category_children(nodes: DataFrame, region: str = "GER", parent: list[str] | None = None) -> DataFrame:
    """Children of ``parent`` (``[]`` for the top level) in one region, ranked by name."""
    parent = ["Food"] if parent is None else list(parent)
    kids = nodes.where((F.col("region") == F.lit(region)) & (F.size("path") == len(parent) + 1)
                       & _prefix_is(F.col("path"), parent))
    by_name = Window.partitionBy("ledger_id").orderBy("name")
    named = kids.select("ledger_id", F.element_at("path", -1).alias("name"))
    return named.select("ledger_id", "name", F.row_number().over(by_name).cast("int").alias("ordinal"))


EDITS = "ledger_id long, region string, at timestamp, after_files boolean, id long, action string, path array<string>, new_name string, new_tree string"


def owner_edits(edits: DataFrame) -> DataFrame:
    """Owners' edits in the layout that :func:`edit_trees` applies."""
    return edits.select(*TREE_KEYS, F.col("edited_at").alias("at"), F.lit(True).alias("after_files"), F.col("edit_id").alias("id"),
                        "action", "path", "new_name", "new_tree")


def _edited_trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Go through trees one after another, each with its stored nodes first and then its edits in order."""
    key, tree = None, {}

    def rows() -> list[tuple]:
        return [(*key, list(path)) for path in tree_paths(tree)]

    for batch in batches:
        done = []
        for ledger_id, region, action, path, new_name, new_tree in zip(
                *(batch[c] for c in (*TREE_KEYS, "action", "path", "new_name", "new_tree")), strict=True):
            if key != (ledger_id, region):
                done += rows()
                key, tree = (ledger_id, region), {}
            if action == "stored":
                insert_path(tree, path)
            else:
                apply_edit(tree, action, path, new_name, new_tree)
        yield pd.DataFrame(done, columns=[*TREE_KEYS, "path"])
    yield pd.DataFrame(rows(), columns=[*TREE_KEYS, "path"])


def edit_trees(nodes: DataFrame, edits: DataFrame) -> DataFrame:
    """The trees after ``edits`` in the order of ``at``, ``after_files`` and ``id``, each on what the earlier ones left."""
    ship_to_workers(nodes.sparkSession)
    current, edited = nodes.select(*TREE_KEYS, "path"), edits.select(*TREE_KEYS).distinct()
    stored = current.join(edited, TREE_KEYS, "left_semi").withColumn("action", F.lit("stored"))
    order = [*TREE_KEYS, F.asc_nulls_first("at"), "after_files", "id"]
    changed = (edits.unionByName(stored, allowMissingColumns=True).repartition(*TREE_KEYS).sortWithinPartitions(*order)
               .select(*TREE_KEYS, "action", "path", "new_name", "new_tree").mapInPandas(_edited_trees, NODE_SCHEMA))
    return current.join(edited, TREE_KEYS, "left_anti").unionByName(changed)


def apply_category_edits(nodes: DataFrame, edits: DataFrame, actions: list[str] | None = None) -> DataFrame:
    """Apply owners' edits in ``edited_at``, ``edit_id`` order, each on the tree left by the earlier ones.

    Edits of one region never touch another region's tree.
    """
    return edit_trees(nodes, owner_edits(edits if actions is None else edits.where(F.col("action").isin(*actions))))


@F.pandas_udf(T.ArrayType(T.ArrayType(T.StringType())))
def nested_object_paths(texts: pd.Series) -> pd.Series:
    """Key paths of each nested JSON object text; none when the text is not an object."""
    return texts.map(lambda t: [list(path) for path in tree_paths(tree_from_json(t) or {})], na_action=None)


def file_subtrees(files: DataFrame) -> DataFrame:
    """The top categories of ledger files, each with the JSON text of what is below it.

    ``files`` has ``ledger_id``, ``file_order`` and ``categories``, an object of
    regions.  Only its two upper levels are read here.
    """
    inner = "map<string, string>"
    regions = files.select("ledger_id", "file_order", F.explode(F.from_json("categories", inner)).alias("region", "tops"))
    return regions.select("ledger_id", "region", "file_order", F.explode(F.from_json("tops", inner)).alias("top", "subtree"))


def merge_categories(nodes: DataFrame, subtrees: DataFrame) -> DataFrame:
    """Merge incoming trees: each incoming (region, top category) replaces that whole subtree.

    ``subtrees`` has ledger_id, region, top, ``file_order`` (later wins) and the
    JSON text ``subtree``.  Only the last file holding a (region, top category)
    matters, so it is picked by the keys alone, and only its text is parsed.
    """
    ship_to_workers(nodes.sparkSession)
    keys = [*TREE_KEYS, "top"]
    last = subtrees.groupBy(*keys).agg(F.max("file_order").alias("file_order"))
    below = subtrees.join(last, [*keys, "file_order"], "left_semi").select(*keys, nested_object_paths("subtree").alias("below"))
    top = F.array("top")
    winners = below.select(*TREE_KEYS, F.explode(F.concat(F.array(top), F.transform("below", lambda p: F.concat(top, p)))).alias("path"))
    kept = nodes.select(*TREE_KEYS, "path").withColumn("top", F.col("path")[0]).join(last, keys, "left_anti")
    return kept.select(*TREE_KEYS, "path").unionByName(winners).distinct()


def own_paths(expenses: DataFrame) -> Column:
    """A posted expense's paths: [category], [.., subcategory], [.., sub-subcategory] where set."""
    cat, sub, subsub = F.col("category"), F.col("subcategory"), F.col("subsubcategory")
    has_sub = sub != ""
    return F.filter(F.array(
        F.array(cat),
        F.when(has_sub, F.array(cat, sub)),
        F.when(has_sub & (subsub != ""), F.array(cat, sub, subsub)),
    ), lambda p: p.isNotNull())


def observed_category_paths(expenses: DataFrame) -> DataFrame:
    """Paths used by posted expenses, with how many expenses fall under each."""
    exploded = expenses.select("ledger_id", "region", F.explode(own_paths(expenses)).alias("path"))
    return exploded.groupBy("ledger_id", "region", "path").agg(F.count(F.lit(1)).alias("expenses"))


def category_tree_gaps(expenses: DataFrame, nodes: DataFrame) -> DataFrame:
    """Deepest expense paths that are not nodes of the ledger's tree, with counts and EUR sums.

    Expenses are aggregated per path first, so the anti join sees one row
    per distinct path instead of one per expense.
    """
    deepest = expenses.select("ledger_id", "region", F.element_at(own_paths(expenses), -1).alias("path"),
                              "amount_eur")
    sums = deepest.groupBy("ledger_id", "region", "path").agg(
        F.count(F.lit(1)).alias("expenses"), F.sum("amount_eur").alias("amount_eur"))
    return sums.join(nodes.select(*TREE_KEYS, "path"), [*TREE_KEYS, "path"], "left_anti")


def json_string(c: Column) -> Column:
    """A string column as a JSON string literal (quoted and escaped)."""
    return F.regexp_replace(F.to_json(F.array(c)), r"^\[|\]$", "")


def nested_json(nodes: DataFrame, group_cols: list[str], max_depth: int) -> DataFrame:
    """Rebuild nested JSON objects from node paths, one grouped pass per level, bottom-up.

    Returns ``group_cols`` + ``tree``.  Each pass groups a level's nodes by
    parent, so a group holds one node's children.
    """
    children = None
    for depth in range(max_depth, 0, -1):
        level = nodes.where(F.size("path") == depth).select(*group_cols, "path")
        if children is not None:
            level = level.join(children.withColumnRenamed("parent", "path"), [*group_cols, "path"], "left")
            value = F.coalesce(F.col("obj"), F.lit("{}"))
        else:
            value = F.lit("{}")
        entries = level.select(*group_cols, F.slice("path", F.lit(1), F.size("path") - 1).alias("parent"),
                               F.concat(json_string(F.element_at("path", -1)), F.lit(":"), value).alias("entry"))
        children = entries.groupBy(*group_cols, "parent").agg(
            F.concat(F.lit("{"), F.concat_ws(",", F.sort_array(F.collect_list("entry"))), F.lit("}")).alias("obj"))
    if children is None:
        return nodes.select(*group_cols, F.lit("{}").alias("tree")).limit(0)
    return children.where(F.size("parent") == 0).select(*group_cols, F.col("obj").alias("tree"))


def max_tree_depth(nodes: DataFrame) -> int:
    return int(nodes.agg(F.max(F.size("path"))).first()[0] or 0)


def export_category_trees(nodes: DataFrame) -> DataFrame:
    """One nested JSON object per ledger and region."""
    return nested_json(nodes, TREE_KEYS, max_tree_depth(nodes))


def categories_document(nodes: DataFrame) -> DataFrame:
    """Per ledger, the ``categories`` object of a ledger file: region -> nested tree."""
    trees = export_category_trees(nodes)
    return trees.groupBy("ledger_id").agg(F.concat(
        F.lit("{"),
        F.concat_ws(",", F.sort_array(F.collect_list(F.concat(json_string(F.col("region")), F.lit(":"),
                                                               F.col("tree"))))),
        F.lit("}")).alias("categories"))
