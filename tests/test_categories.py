"""Category trees: SQL cross-checks, edit semantics on hand-made trees, and a brute-force edit replay."""

from __future__ import annotations

import json
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hisab.functions import trees
from hisab.operators import categories
from hisab.plans import category_jobs as jobs
from hisab.plans import category_sql as sql
from hisab.plans import file_jobs
from hisab.sources.tables import open_tables
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (jobs.flatten_categories, sql.FLATTEN_CATEGORIES_SQL, ["ledger_id", "rank"]),
    (jobs.category_children, sql.CATEGORY_CHILDREN_SQL, ["ledger_id", "name"]),
    (jobs.observed_category_paths, sql.OBSERVED_CATEGORY_PATHS_SQL, None),
    (jobs.category_tree_gaps, sql.CATEGORY_TREE_GAPS_SQL, None),
]


@pytest.mark.parametrize("job,statement,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_dir, job, statement, key):
    assert_same_rows(job(spark, odd_dir), duckdb_frame(odd_dir, statement), key)


def _edited(paths, *edits):
    """Paths of the tree that has these paths at first, after the edits (action, path, name or new tree)."""
    tree = {}
    for path in paths.split():
        trees.insert_path(tree, path.split("/"))
    for action, path, new in edits:
        trees.apply_edit(tree, action, path.split("/") if path else [], new, new)
    return {"/".join(p) for p in trees.tree_paths(tree)}


def test_add_walks_present_names_and_skips_absent_ones():
    assert "Food/Groceries/Fruit" in _edited("Food Food/Groceries", ("add", "Food/Missing/Groceries", "Fruit"))


def test_add_existing_name_empties_its_subtree():
    assert _edited("Food Food/Groceries Food/Groceries/Milk", ("add", "Food", "Groceries")) == {"Food", "Food/Groceries"}


def test_add_blank_name_does_nothing():
    assert _edited("Food", ("add", "", ""), ("add", "", None)) == {"Food"}


def test_rename_moves_subtree_and_replaces_sibling():
    assert _edited("A A/x A/x/y B B/z", ("rename", "A", "B")) == {"B", "B/x", "B/x/y"}


def test_rename_missing_node_or_same_name_does_nothing():
    assert _edited("A A/x", ("rename", "Z", "Q"), ("rename", "A", "A"), ("rename", "", "Q"), ("rename", "A/y/z", "Q")) == {"A", "A/x"}


def test_delete_removes_subtree_only():
    assert _edited("A A/x A/x/y Ab", ("delete", "A", None)) == {"Ab"}
    assert _edited("Ab", ("delete", "", None)) == {"Ab"}


def test_replace_parses_any_depth_and_ignores_bad_text():
    assert _edited("Old", ("replace", "", "not json"), ("replace", "", "[1, 2]"), ("replace", "", None)) == {"Old"}
    new = json.dumps({"a": {"b": {"c": {"d": {"e": {}}}}}, "f": 1})
    assert _edited("Old", ("replace", "", new)) == {"a", "a/b", "a/b/c", "a/b/c/d", "a/b/c/d/e", "f"}


def test_merge_replaces_only_the_named_top_categories():
    assert _edited("A A/x B B/y", ("merge", "", '{"A": {"z": {}}, "C": {}}')) == {"A", "A/z", "B", "B/y", "C"}


def test_rename_then_delete_of_new_path_removes_renamed_subtree():
    assert _edited("A A/x", ("rename", "A", "B"), ("delete", "B", None)) == set()


def test_an_edit_costs_its_depth_not_the_tree():
    tree = {f"top {i}": {f"sub {j}": {} for j in range(100)} for i in range(2_000)}
    start = time.perf_counter()
    for i in range(50_000):
        trees.apply_edit(tree, "rename", [f"top {i % 2_000}", "sub 7"], "sub 8", None)
        trees.apply_edit(tree, "add", [f"top {i % 2_000}"], "sub 7", None)
    assert time.perf_counter() - start < 5  # looking at all 200,000 nodes for each edit takes over ten minutes


def _plain_edit(tree, action, path, name, new_tree):
    """One edit on a set of paths, by looking at every node."""
    under = lambda top: {p for p in tree if p[:len(top)] == top}
    if action == "add" and name:
        at = ()
        for step in path:
            at = (*at, step) if (*at, step) in tree else at
        return tree - under((*at, name)) | {(*at, name)}
    if action == "rename" and name and path in tree and path[-1] != name:
        new = (*path[:-1], name)
        return tree - under(new) - under(path) | {new + p[len(path):] for p in under(path)}
    if action == "delete" and path:
        return tree - under(path)
    if action == "replace" and new_tree is not None:
        def paths(node, above=()):
            return {(*above, k) for k in node} | {p for k, v in node.items() for p in paths(v, (*above, k))}
        return paths(json.loads(new_tree))
    return tree


def _replay(nodes_pdf, edits_pdf):
    """Sequential replay of every ledger's edits over plain Python sets."""
    found = {}
    for row in nodes_pdf.itertuples(index=False):
        found.setdefault((row.ledger_id, row.region), set()).add(tuple(row.path))
    for row in edits_pdf.sort_values(["ledger_id", "edited_at", "edit_id"]).itertuples(index=False):
        key = row.ledger_id, row.region
        found[key] = _plain_edit(found.get(key, set()), row.action, tuple(row.path), row.new_name, row.new_tree)
    return {(*k, p) for k, tree in found.items() for p in tree}


@pytest.mark.parametrize("folder_fixture", ["odd_dir", "small_dir"])
def test_edits_equal_sequential_replay(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    t = open_tables(spark, folder)
    got = categories.apply_category_edits(t.category_nodes, t.category_edits).toPandas()
    expected = _replay(t.category_nodes.toPandas(), t.category_edits.toPandas())
    assert {(r.ledger_id, r.region, tuple(r.path)) for r in got.itertuples(index=False)} == expected
    assert len(got) == len(expected)


def test_edit_kinds_only_apply_their_action(spark, odd_dir):
    t = open_tables(spark, odd_dir)
    nodes = t.category_nodes.toPandas()
    edits = t.category_edits.toPandas()
    for action, job in [("add", jobs.add_categories), ("rename", jobs.rename_categories),
                        ("delete", jobs.delete_categories), ("replace", jobs.replace_categories)]:
        got = job(spark, odd_dir).toPandas()
        expected = _replay(nodes, edits[edits.action == action])
        assert {(r.ledger_id, r.region, tuple(r.path)) for r in got.itertuples(index=False)} == expected


def test_export_round_trips_paths(spark, odd_dir):
    t = open_tables(spark, odd_dir)
    exported = jobs.export_category_trees(spark, odd_dir).toPandas()
    got = set()
    for row in exported.itertuples(index=False):
        stack = [((), json.loads(row.tree))]
        while stack:
            prefix, obj = stack.pop()
            for name, child in obj.items():
                got.add((row.ledger_id, row.region, prefix + (name,)))
                stack.append((prefix + (name,), child))
    nodes = t.category_nodes.select("ledger_id", "region", "path").toPandas()
    assert got == {(r.ledger_id, r.region, tuple(r.path)) for r in nodes.itertuples(index=False)}


def test_merge_replaces_whole_top_level_subtrees(spark):
    nodes = spark.createDataFrame(
        [(1, "GER", ["Food"]), (1, "GER", ["Food", "Groceries"]), (1, "GER", ["Food", "Restaurant"]),
         (1, "GER", ["Transport"]), (1, "GER", ["Transport", "Fuel"])],
        categories.NODE_SCHEMA)
    files = [(1, 1, {"GER": {"Food": {"Snacks": {}}}, "BD": {"Food": {}}}), (1, 2, {"GER": {"Food": {"Late": {}}}, "US": 5})]
    incoming = categories.file_subtrees(spark.createDataFrame(
        [(ledger, order, json.dumps(tree)) for ledger, order, tree in files], "ledger_id long, file_order int, categories string"))
    got = {(r.region, tuple(r.path)) for r in categories.merge_categories(nodes, incoming).collect()}
    assert got == {("GER", ("Food",)), ("GER", ("Food", "Late")), ("GER", ("Transport",)),
                   ("GER", ("Transport", "Fuel")), ("BD", ("Food",))}


def test_children_of_top_level(spark, odd_dir):
    got = jobs.category_children(spark, odd_dir, region="BD", parent=[]).where(F.col("ordinal") == 1)
    assert got.count() > 0


def test_merge_job_with_hand_made_files(spark, scratch):
    """The files are made up: a later one wins by name, a broken one and an unknown kind count for nothing."""
    day = datetime(2024, 1, 1)
    file = lambda **regions: json.dumps({"categories": regions, "income": []})
    docs = [(1, 7, "finance_data_2024.json", file(GER={"Food": {"Late": {"Deep": {}}}}, BD={"Rent": {}})),
            (2, 7, "finance_data_2023.json", file(GER={"Food": {"Early": {}}, "Fun": {"Games": {}}})),
            (3, 7, "finance_data_all.json", file(GER={"Food": {}})[:-3]), (4, 7, "notes.json", file(GER={"Food": {"Notes": {}}})),
            (5, 8, "finance_data_2024.json", json.dumps({"income": []})), (6, 9, "finance_data_2024.json", file(GER={"New": {}}))]
    spark.createDataFrame([(d, ledger, day, name, "json", text) for d, ledger, name, text in [*docs, docs[0]]],
                          "doc_id long, ledger_id long, received_at timestamp, file_name string, format string, content string"
                          ).write.parquet(f"{scratch}/ledger_docs.parquet")
    nodes = [(7, "GER", ["Food"]), (7, "GER", ["Food", "Old"]), (7, "GER", ["Car"]), (8, "BD", ["Food"])]
    spark.createDataFrame([(i, *n) for i, n in enumerate(nodes)], f"node_id long, {categories.NODE_SCHEMA}").write.parquet(
        f"{scratch}/category_nodes.parquet")
    merged = file_jobs.merge_categories(spark, scratch)
    assert sorted((r.ledger_id, r.region, "/".join(r.path)) for r in merged.collect()) == [
        (7, "BD", "Rent"), (7, "GER", "Car"), (7, "GER", "Food"), (7, "GER", "Food/Late"), (7, "GER", "Food/Late/Deep"),
        (7, "GER", "Fun"), (7, "GER", "Fun/Games"), (8, "BD", "Food"), (9, "GER", "New")]
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and plan.index("ArrowEvalPython") < plan.index("LeftSemi")  # parsed after the choice
