"""Small helpers for one category tree held as nested maps.

A tree maps each name to the tree below it, as the JSON ledger files do; a
leaf has an empty one.  An edit walks down its path and changes one map, so it
costs the depth of its node, however large the tree is, and a renamed node
takes its subtree along without touching it.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

Path = tuple[str, ...]
Tree = dict[str, "Tree"]


def tree_from_json(text: str | None) -> Tree | None:
    """The tree that a nested JSON object describes; None when the text is no object.

    A value that is no object makes a leaf.
    """
    if text is None:
        return None
    try:
        root = json.loads(text)
    except (ValueError, TypeError):
        return None
    if not isinstance(root, dict):
        return None
    pending = [root]
    while pending:
        node = pending.pop()
        for name, child in node.items():
            if isinstance(child, dict):
                pending.append(child)
            else:
                node[name] = {}
    return root


def tree_paths(tree: Tree) -> Iterator[Path]:
    """The path of every node, parents before their children."""
    pending = [((), tree)]
    while pending:
        prefix, node = pending.pop()
        for name, child in node.items():
            path = (*prefix, name)
            yield path
            if child:
                pending.append((path, child))


def insert_path(tree: Tree, path: Iterable[str]) -> None:
    """Make sure that a node and those above it exist."""
    for name in path:
        tree = tree.setdefault(name, {})


def parent_of(tree: Tree, path: Path) -> Tree | None:
    """The map that holds the node at ``path``; None when there is no such node."""
    for name in path[:-1]:
        if name not in tree:
            return None
        tree = tree[name]
    return tree if path and path[-1] in tree else None


def add_child(tree: Tree, path: Iterable[str], name: str | None) -> None:
    """Add ``name`` as an empty child of the node reached by walking ``path``.

    The walk enters each name present under the current node and skips an
    absent one.  An existing child of that name loses its subtree.
    """
    if not name:
        return
    for step in path:
        tree = tree.get(step, tree)
    tree[name] = {}


def rename_node(tree: Tree, path: Path, name: str | None) -> None:
    """Rename the node at ``path``, which keeps its subtree; a sibling of that name is replaced."""
    siblings = parent_of(tree, path)
    if name and siblings is not None and path[-1] != name:
        siblings[name] = siblings.pop(path[-1])


def delete_node(tree: Tree, path: Path) -> None:
    siblings = parent_of(tree, path)
    if siblings is not None:
        del siblings[path[-1]]


def apply_edit(tree: Tree, action: str, path: Iterable[str] | None, new_name: str | None, new_tree: str | None) -> None:
    """Change ``tree`` by one edit; an edit of a node that does not exist does nothing.

    ``replace`` puts ``new_tree`` in the place of the whole tree, ``merge`` puts
    each of its top categories in the place of the one of that name.
    """
    path = tuple(path) if path is not None else ()
    if action == "add":
        add_child(tree, path, new_name)
    elif action == "rename":
        rename_node(tree, path, new_name)
    elif action == "delete":
        delete_node(tree, path)
    elif action in ("replace", "merge"):
        new = tree_from_json(new_tree)
        if new is not None:
            if action == "replace":
                tree.clear()
            tree.update(new)
