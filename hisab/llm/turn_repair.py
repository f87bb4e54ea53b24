"""Repair of the role order in conversations, by the cheapest edits.

A proper conversation is empty, or has at most one system message and then
user and assistant in turn, ending with the assistant.  Per message, an edit
keeps it, gives it another role or deletes it; empty messages can be inserted
anywhere.  The audit of a repair is the string of its edits' initials.

A dynamic programme goes through a conversation once.  For each of four states
(nothing yet, after the system message, after the user, after the assistant)
it has the cheapest audit that leads there; of equally cheap ones, the least.
Audits are linked nodes, so all states share their common beginning.  Nodes
carry a rolling hash of their audit and ancestors at distances 1, 2, 4 and so
on.  A tie searches the longest common prefix with these and compares the two
edits after it; a prefix that only its hash calls equal is compared itself.

Conversations arrive sorted, message by message.  Each state carries a running
hash of the repaired text, so no text is held, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hisab.session import ship_to_workers

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # a message that ends in mid-sentence and stays
BLANKS = " \t\n\v\f\r"
ENDINGS = (".", "!", "?")
PROPER_PAIRS = {"su", "ua", "au"}

START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
TURN = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}  # whose message can always follow

HASH_BASE, HASH_MODULUS = 911_382_323, (1 << 61) - 1
SETTLE_NODES = 100_000
REPAIRS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


class Audits:
    """Audits as linked nodes: node 0 is the empty one, any other adds an edit to its parent."""

    def __init__(self, modulus: int = HASH_MODULUS):
        self.modulus = modulus
        self.edits, self.lengths, self.hashes, self.up = [""], [0], [0], [()]

    def add(self, parent: int, edit: str) -> int:
        above, jump = [parent], 0
        while jump < len(self.up[above[-1]]):  # the ancestor twice as far is that ancestor's own
            above.append(self.up[above[-1]][jump])
            jump += 1
        self.edits.append(edit)
        self.lengths.append(self.lengths[parent] + 1)
        self.hashes.append((self.hashes[parent] * HASH_BASE + ord(edit)) % self.modulus)
        self.up.append(tuple(above))
        return len(self.edits) - 1

    def text(self, node: int) -> str:
        edits = []
        while node:
            edits.append(self.edits[node])
            node = self.up[node][0]
        return "".join(reversed(edits))

    def prefix(self, node: int, length: int) -> int:
        """The audit's beginning of that length."""
        while (more := self.lengths[node] - length) > 0:
            node = self.up[node][more.bit_length() - 1]
        return node

    def same(self, a: int, b: int) -> bool:
        """Whether two audits of one length are equal, down to the node that they share."""
        while a != b:
            if self.edits[a] != self.edits[b]:
                return False
            a, b = self.up[a][0], self.up[b][0]
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether audit ``a`` comes before ``b``."""
        length = min(self.lengths[a], self.lengths[b])
        x, y = self.prefix(a, length), self.prefix(b, length)
        if self.hashes[x] == self.hashes[y]:
            return self.lengths[a] < self.lengths[b] if self.same(x, y) else self.text(a) < self.text(b)
        for jump in reversed(range(len(self.up[x]))):
            if jump < len(self.up[x]) and self.hashes[self.up[x][jump]] != self.hashes[self.up[y][jump]]:
                x, y = self.up[x][jump], self.up[y][jump]
        if not self.same(self.up[x][0], self.up[y][0]):  # different audits with one hash
            return self.text(a) < self.text(b)
        return self.edits[x] < self.edits[y]


class Repair:
    """One conversation's figures so far, and for each state its cost, audit and repaired text's hash."""

    def __init__(self, conv_id: int | None, modulus: int = HASH_MODULUS):
        self.conv_id, self.audits, self.settled = conv_id, Audits(modulus), []
        self.first_turn = self.last_turn = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.before: str | None = None
        self.seen: set[bytes] = set()
        self.settle_at = SETTLE_NODES
        self.states: dict[int, tuple] = {START: (0, 0, hashlib.sha256())}
        self.insert()

    def offer(self, states: dict[int, tuple], to: int, cost: int, source: int, origin: tuple, edit: str, message: str | None) -> None:
        """Reach state ``to`` by one more edit, if that is cheaper or, for the same cost, comes first."""
        _, audit, digest = origin
        if to in states and states[to][0] < cost:
            return
        node = self.audits.add(audit, edit)
        if to in states and states[to][0] == cost and not self.audits.less(node, states[to][1]):
            return
        if message is not None:
            digest = digest.copy()
            digest.update((message if source == START else "\n" + message).encode("utf-8", "surrogatepass"))
        states[to] = cost, node, digest

    def insert(self) -> None:
        """Let inserted messages lead on from every state; from the start, two can follow each other."""
        for source in (START, SYSTEM, ASSISTANT, USER):
            if source in self.states:
                role = TURN[source]
                self.offer(self.states, NEXT[source, role[0]], self.states[source][0] + COSTS[INSERT], source,
                           self.states[source], INSERT, f"{role}:")

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
        if self.before is not None:
            self.illegal += self.before + role[:1] not in PROPER_PAIRS
        self.before = role[:1]
        message, ending = f"{role}:{text}", text.rstrip(BLANKS)
        key = hashlib.blake2b(f"{len(role)}:{message}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        blank = not ending
        duplicate = not blank and key in self.seen
        truncated = not (blank or duplicate or ending.endswith(ENDINGS))
        self.seen.add(key)
        self.blank, self.duplicate, self.truncated = self.blank + blank, self.duplicate + duplicate, self.truncated + truncated
        states: dict[int, tuple] = {}
        extra = TRUNCATED_COST if truncated else 0
        for state, origin in self.states.items():
            self.offer(states, state, origin[0] + COSTS[DELETE], state, origin, DELETE, None)
            if blank or duplicate:
                continue
            if (state, role[:1]) in NEXT:
                self.offer(states, NEXT[state, role[:1]], origin[0] + COSTS[KEEP] + extra, state, origin, KEEP, message)
            new = TURN[state]
            self.offer(states, NEXT[state, new[0]], origin[0] + COSTS[REROLE] + extra, state, origin, REROLE, f"{new}:{text}")
        self.states = states
        self.insert()
        if len(self.audits.edits) > self.settle_at:
            self.settle()

    def settle(self) -> None:
        """Write down the edits that all states share, and keep only the nodes after them."""
        texts = {state: self.audits.text(node) for state, (_, node, _) in self.states.items()}
        shared = len(commonprefix(list(texts.values())))
        self.settled.append(texts[next(iter(texts))][:shared])
        self.audits, known = Audits(self.audits.modulus), {}
        for state, text in texts.items():
            node = 0
            for edit in text[shared:]:
                if (node, edit) not in known:
                    known[node, edit] = self.audits.add(node, edit)
                node = known[node, edit]
            self.states[state] = self.states[state][0], node, self.states[state][2]
        self.settle_at = SETTLE_NODES + 2 * len(self.audits.edits)

    def row(self) -> tuple:
        ends = [self.states[s] for s in (START, ASSISTANT) if s in self.states]
        cost, audit, digest = ends[0]
        for other in ends[1:]:
            if other[0] < cost or other[0] == cost and self.audits.less(other[1], audit):
                cost, audit, digest = other
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost,
                "".join([*self.settled, self.audits.text(audit)]), digest.hexdigest())


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that bring its roles in order.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Messages stand in the order of ``turn``, nulls first, and within
    a turn by role and text.  A null role or text counts as one space.  A
    message is blank, else a duplicate of an earlier one (same role and text),
    else truncated if it ends without ``.``, ``!`` or ``?``; blank messages and
    duplicates are deleted.  ``gaps`` counts missing turns, ``illegal`` the
    neighbours whose roles do not follow each other.  An empty table gives an
    empty result.

    A conversation's messages pass one task in order, as the hash of its whole
    repaired text needs them; the task holds a few bytes for each of them.
    """
    ship_to_workers(conversations.sparkSession)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, current = [c.split()[0] for c in REPAIRS.split(", ")], None
        types = [pa.string() if c.endswith("string") else pa.int64() for c in REPAIRS.split(", ")]

        def finished(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)

        for batch in batches:
            done = []
            for conv_id, turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text")), strict=True):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = Repair(conv_id)
                current.add(turn, role, text)
            if done:
                yield finished(done)
        if current is not None:
            yield finished([current.row()])

    space = F.lit(" ")
    messages = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
                                    F.coalesce("text", space).alias("text"))
    return (messages.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
            .mapInArrow(repair, REPAIRS))
