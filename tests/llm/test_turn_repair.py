"""Repair of conversations, against trying every edit.  All messages here are made up for the tests."""

import hashlib
import itertools
import re

import numpy as np
import pytest

from hisab.llm.turn_repair import Audits, Repair, repair_conversations

PROPER = re.compile("(s?(ua)+)?")


def best_of_all(messages: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, audit and repaired text of the best edits: every choice per message, up to two inserts before, between and after."""
    faults, seen = [], set()
    for role, text in messages:
        last = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("gone" if not last or (role, text) in seen else "cut" if last not in ".!?" else "")
        seen.add((role, text))
    best = None
    for edits in itertools.product("KRD", repeat=len(messages)):
        if any(f == "gone" and e != "D" for f, e in zip(faults, edits, strict=True)):
            continue
        for inserts in itertools.product(range(3), repeat=len(messages) + 1):
            cost, audit, roles, repaired = 3 * sum(inserts), "", "", []
            for i, n in enumerate(inserts):
                for edit in "I" * n + (edits[i] if i < len(messages) else ""):
                    audit += edit
                    role, text = messages[i] if edit in "KRD" else ("", "")
                    if edit == "D":
                        cost += 4
                        continue
                    if edit != "I":
                        cost += 3 * (edit == "R") + 3 * (faults[i] == "cut")
                    if edit != "K":
                        role = "assistant" if roles.endswith("u") else "user"
                    roles += role[:1] or "-"
                    repaired.append(f"{role}:{text}")
            if PROPER.fullmatch(roles) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, "\n".join(repaired)
    return best


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 3, 1])  # small ones make unequal audits collide
def test_repair_equals_the_best_of_all_edits(modulus):
    random = np.random.default_rng(5)
    roles, texts = ["user", "assistant", "system", "user", "assistant", " "], ["Yes.", "No!", "and then", " ", "Why?", "One. Two"]
    for _ in range(60):
        messages = [(roles[random.integers(6)], texts[random.integers(6)]) for _ in range(random.integers(0, 5))]
        repair = Repair(1, modulus)
        for turn, (role, text) in enumerate(messages):
            repair.add(turn, role, text)
        cost, audit, text = best_of_all(messages)
        assert repair.row()[-3:] == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), messages


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 7])
def test_audits_compare_like_strings(modulus):
    random = np.random.default_rng(2)
    audits, nodes = Audits(modulus), [0]
    for _ in range(400):
        nodes.append(audits.add(nodes[-1 - random.integers(min(6, len(nodes)))], "DIKR"[random.integers(4)]))
    for a, b in random.integers(0, len(nodes), (3000, 2)):
        assert audits.less(nodes[a], nodes[b]) == (audits.text(nodes[a]) < audits.text(nodes[b]))


def test_settling_changes_nothing(monkeypatch):
    random = np.random.default_rng(4)
    messages = [(["user", "assistant", "system"][random.integers(3)], f"Line {i}" + [".", ""][random.integers(2)]) for i in range(600)]
    rows = []
    for nodes in (100_000, 20):
        monkeypatch.setattr("hisab.llm.turn_repair.SETTLE_NODES", nodes)
        repair = Repair(1)
        for turn, (role, text) in enumerate(messages):
            repair.add(turn, role, text)
        rows.append(repair.row())
    assert rows[0] == rows[1]


def test_conversations_with_odd_rows(spark):
    long = "word " * 200_000 + "end."
    rows = [(1, 0, "system", "Be kind.", 1), (1, 1, "user", "Hello?", 1), (1, 3, "assistant", long, 1), (1, 3, "assistant", long, 1),
            (2, None, None, None, 2), (2, None, "user", "Hello?", 2), (3, 5, "assistant", "An answer.", 3), (None, 1, "user", "Hello?", 4)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost long").repartition(3)
    found = {r.conv_id: r[1:] for r in repair_conversations(frame).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (1, 0, 1, 0, 1, 4, "KKKD", digest(f"system:Be kind.\nuser:Hello?\nassistant:{long}")),
        2: (0, 1, 0, 0, 1, 7, "DKI", digest("user:Hello?\nassistant:")),
        3: (0, 0, 0, 0, 0, 3, "IK", digest("user:\nassistant:An answer.")),
        None: (0, 0, 0, 0, 0, 3, "KI", digest("user:Hello?\nassistant:"))}
    assert repair_conversations(frame.limit(0)).count() == 0
