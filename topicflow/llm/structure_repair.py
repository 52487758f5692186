"""Repair conversations whose turns are damaged, with the cheapest edits and a record of them.

A repaired conversation has an optional system turn and then pairs of a user's and an assistant's turn, or no turns at all.  Each row is kept (K), given
the role that its place needs (R) or deleted (D), and empty turns may be inserted (I).  A dynamic program goes through the rows; for each role that
the turns so far may end with it keeps the least cost and the audit, the string of edits' letters.  Of equally cheap
audits, the least in ASCII order wins.

Audits that begin alike share their beginning, so that an edit adds one node and copies no string (``Audits``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.sorted_runs import runs

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
SENTENCE_ENDS = ".!?"

_START, _SYSTEM, _USER, _ASSISTANT = "", "s", "u", "a"
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
#: The role that follows, by its initial.
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_LEGAL = {"su", "ua", "au"}
_PRIME = (1 << 61) - 1
_BASE = 911_382_323

_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


class Audits:
    """Strings built letter by letter that share their beginnings; a string is the number of its last node, 0 the empty one."""

    def __init__(self) -> None:
        self.letters = [""]
        self.lengths = [0]
        self.hashes = [0]
        #: For each node those that are 1, 2, 4, ... letters shorter.
        self.shorter: list[list[int]] = [[]]

    def extend(self, node: int, letter: str) -> int:
        """The string of ``node`` with one more letter."""
        shorter = [node]
        while len(self.shorter[shorter[-1]]) >= len(shorter):
            shorter.append(self.shorter[shorter[-1]][len(shorter) - 1])
        self.letters.append(letter)
        self.lengths.append(self.lengths[node] + 1)
        self.hashes.append((self.hashes[node] * _BASE + ord(letter)) % _PRIME)
        self.shorter.append(shorter)
        return len(self.letters) - 1

    def beginning(self, node: int, length: int) -> int:
        """The node of the first ``length`` letters."""
        while self.lengths[node] > length:
            node = self.shorter[node][(self.lengths[node] - length).bit_length() - 1]
        return node

    def equal(self, a: int, b: int) -> bool:
        """Whether two strings of the same length are equal: by hash, and letter by letter if the hashes agree."""
        if self.hashes[a] != self.hashes[b]:
            return False
        while a != b:
            if self.letters[a] != self.letters[b]:
                return False
            a, b = self.shorter[a][0], self.shorter[b][0]
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether ``a`` comes before ``b`` in ASCII order, by a search for the longest beginning that they share."""
        length = min(self.lengths[a], self.lengths[b])
        x, y = self.beginning(a, length), self.beginning(b, length)
        if self.equal(x, y):
            return self.lengths[a] < self.lengths[b]
        for step in reversed(range(len(self.shorter[x]))):
            # After a step up, a node may have fewer ancestors.
            if step < len(self.shorter[x]) and not self.equal(self.shorter[x][step], self.shorter[y][step]):
                x, y = self.shorter[x][step], self.shorter[y][step]
        return self.letters[x] < self.letters[y]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letters[node])
            node = self.shorter[node][0]
        return "".join(reversed(letters))


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and audit for rows given as (initial of the role, fault); blank and duplicate rows are always deleted."""
    audits = Audits()

    def offer(found: dict[str, tuple[int, int]], end: str, cost: int, node: int, letter: str) -> None:
        if end in found and found[end][0] < cost:
            return
        node = audits.extend(node, letter)
        if end not in found or cost < found[end][0] or audits.less(node, found[end][1]):
            found[end] = cost, node

    def insert(found: dict[str, tuple[int, int]]) -> dict[str, tuple[int, int]]:
        # Two inserted turns are enough: more would only come back to the same role.
        for end in (_START, _SYSTEM, _ASSISTANT, _USER):
            if end in found:
                cost, node = found[end]
                offer(found, _NEXT[end], cost + INSERT_COST, node, "I")
        return found

    best = insert({_START: (0, 0)})
    for initial, fault in turns:
        found: dict[str, tuple[int, int]] = {}
        for end, (cost, node) in best.items():
            offer(found, end, cost + DELETE_COST, node, "D")
            if fault in ("blank", "duplicate"):
                continue
            kept = cost + (TRUNCATED_COST if fault == "truncated" else 0)
            if end == _START and initial == _SYSTEM:
                offer(found, _SYSTEM, kept, node, "K")
            if initial == _NEXT[end]:
                offer(found, _NEXT[end], kept, node, "K")
            else:
                offer(found, _NEXT[end], kept + REROLE_COST, node, "R")
        best = insert(found)
    (cost, node), (other_cost, other) = best[_START], best[_ASSISTANT]
    if other_cost < cost or other_cost == cost and audits.less(other, node):
        cost, node = other_cost, other
    return cost, audits.text(node)


def find_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): blank, duplicate of an earlier row, truncated, or None."""
    faults: list[str | None] = []
    seen = set()
    for turn in turns:
        text = turn[1].rstrip(WHITE_SPACE)
        if not text:
            faults.append("blank")
        elif turn in seen:
            faults.append("duplicate")
        else:
            faults.append(None if text[-1] in SENTENCE_ENDS else "truncated")
        seen.add(turn)
    return faults


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The repaired turns that an audit makes of (role, text) rows."""
    repaired: list[dict[str, str]] = []
    rows = iter(turns)
    end = _START
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        end = role[0] if letter == "K" else _NEXT[end]
        repaired.append({"role": role if letter == "K" else _ROLES[end], "text": text})
    return repaired


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in _COUNTS], ("audit", pa.string()),
                        ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    for table in runs(batches, "conv_id"):
        places = [turn for turn in table.column("turn").to_pylist() if turn is not None]
        listed = table.filter(table.column("is_turn"))
        turns = list(zip(listed.column("role").to_pylist(), listed.column("text").to_pylist(), strict=True))
        faults = find_faults(turns)
        initials = [role[:1] for role, _ in turns]
        cost, audit = cheapest_edits(list(zip(initials, faults, strict=True)))
        yield pa.RecordBatch.from_pylist([{
            "conv_id": table.column("conv_id")[0].as_py(),
            "gaps": max(places) - min(places) + 1 - len(set(places)) if places else 0,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in _LEGAL for a, b in zip(initials[:-1], initials[1:], strict=True)),
            "cost": cost, "audit": audit, "repaired": apply_edits(turns, audit)}], schema)


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): what was wrong, the edits, and the repaired turns.

    Rows are taken by ``turn``, nulls first, then by role and text.  gaps: turn numbers missing between the first and the last.
    blank, duplicate, truncated: rows with that fault (only a row's first counts).  illegal: neighbours whose roles do not follow each
    other.  cost and audit: the cheapest edits.  repaired: array of role and text.

    Null roles and texts count as empty, rows without a conv_id are left out, and other columns are ignored.  ``conversations`` (conv_id) names
    conversations to return even if they have no rows; their counts are 0 and their audit is empty.  A task repairs
    one conversation after the other and holds the whole text of one.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                        F.lit(True).alias("is_turn"))
    if conversations is not None:
        named = conversations.select("conv_id").distinct().withColumn("is_turn", F.lit(False))
        rows = rows.unionByName(named, allowMissingColumns=True)
    return (rows.filter("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_repair, "conv_id long, " + ", ".join(f"{name} long" for name in _COUNTS)
                        + ", audit string, repaired array<struct<role: string, text: string>>"))
