"""Groups of equal byte strings, found by inserting whole strings into compressed radix tries.

Each node holds the bytes by which its strings go on from its parent; the node where a string
ends owns the group of all strings equal to it.  When a trie outgrows the memory limit, the
heaviest subtree below its root moves to a temporary file.  Later strings that begin like
that subtree follow it there, and the file gets a trie of its own at the end.
"""

from __future__ import annotations

import os
import struct
import tempfile
from collections.abc import Iterator
from hashlib import sha256
from typing import BinaryIO

_RECORD = struct.Struct("<qqq")
#: Rough size of a node besides its label.
_NODE_BYTES = 400


class _Node:
    __slots__ = ("children", "group", "label")

    def __init__(self, label: bytes, group: int = -1) -> None:
        self.label, self.group = label, group
        self.children: dict[int, _Node] = {}

    def strings(self, prefix: bytes) -> Iterator[tuple[bytes, int]]:
        """Every string that ends in this subtree, with its group."""
        pending = [(prefix + self.label, self)]
        while pending:
            string, node = pending.pop()
            if node.group >= 0:
                yield string, node.group
            pending += [(string + child.label, child) for child in node.children.values()]


def _shared(label: bytes, key: bytes, at: int) -> int:
    """How many bytes of ``label`` stand in ``key`` from ``at`` on, given that not all of them do."""
    low, high = 0, min(len(label), len(key) - at)
    if label[:high] == key[at:at + high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if label[low:middle] == key[at + low:at + middle]:
            low = middle
        else:
            high = middle
    return low


class _Trie:
    """A trie of strings that share their first ``depth`` bytes, which it leaves out."""

    def __init__(self, depth: int) -> None:
        self.root, self.depth, self.held = _Node(b""), depth, 0
        self.weights: dict[int, int] = {}
        self.spilled: list[tuple[bytes, BinaryIO]] = []

    def terminal(self, key: bytes) -> _Node:
        """The node where ``key`` ends, made if there is none."""
        node, at = self.root, self.depth
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = _Node(key[at:])
                self._grow(key, len(key) - at)
                return child
            if key.startswith(child.label, at):
                node, at = child, at + len(child.label)
                continue
            cut = _shared(child.label, key, at)
            middle = node.children[key[at]] = _Node(child.label[:cut])
            child.label = child.label[cut:]
            middle.children[child.label[0]] = child
            self._grow(key, 0)
            node, at = middle, at + cut
        return node

    def _grow(self, key: bytes, size: int) -> None:
        self.held += size + _NODE_BYTES
        self.weights[key[self.depth]] = self.weights.get(key[self.depth], 0) + size + _NODE_BYTES

    def heaviest(self) -> _Node:
        """Take the heaviest subtree off the root."""
        first = max(self.weights, key=self.weights.get)
        self.held -= self.weights.pop(first)
        return self.root.children.pop(first)


class EqualStrings:
    """Collect (string, id) pairs with ``add``; ``close`` then completes ``groups`` and ``group_of``.

    ``groups`` holds [id that stays, its entry, size, SHA-256 in hex] of each group; ``group_of``
    the group of each entry in the order of ``add``.  The smallest id of a group stays, or the
    largest.  Null ids stay only where a group has no other.
    """

    def __init__(self, keep: str = "smallest", memory: int = 96 << 20) -> None:
        self.largest, self.memory = {"smallest": False, "largest": True}[keep], memory
        self.ids: list[int | None] = []
        self.group_of: list[int] = []
        self.groups: list[list] = []
        self._trie = _Trie(0)

    def add(self, key: bytes, identifier: int | None) -> None:
        self.ids.append(identifier)
        self.group_of.append(-1)
        self._insert(self._trie, key, len(self.ids) - 1, -1)

    def close(self) -> None:
        self._finish(self._trie)
        self._trie = _Trie(0)

    def _insert(self, trie: _Trie, key: bytes, entry: int, group: int) -> None:
        for label, file in trie.spilled:
            if key.startswith(label, trie.depth):
                self._write(file, key, entry, group)
                return
        node = trie.terminal(key)
        if node.group < 0:
            if group < 0:
                group = len(self.groups)
                self.groups.append([None, entry, 0, sha256(key).hexdigest()])
            node.group = group
        if entry >= 0:
            self._join(entry, node.group)
        if trie.held > self.memory:
            self._spill(trie, key[:trie.depth])

    def _join(self, entry: int, number: int) -> None:
        group, identifier = self.groups[number], self.ids[entry]
        self.group_of[entry] = number
        group[2] += 1
        if identifier is not None and (group[0] is None or (identifier > group[0] if self.largest else identifier < group[0])):
            group[:2] = identifier, entry

    def _spill(self, trie: _Trie, prefix: bytes) -> None:
        subtree, file = trie.heaviest(), tempfile.TemporaryFile()
        for string, group in subtree.strings(prefix):
            self._write(file, string, -1, group)
        # The longest beginnings come first: a later subtree may begin with a part of an earlier one's label.
        trie.spilled = sorted([*trie.spilled, (subtree.label, file)], key=lambda x: -len(x[0]))

    def _write(self, file: BinaryIO, key: bytes, entry: int, group: int) -> None:
        file.write(_RECORD.pack(entry, group, len(key)) + key)

    def _finish(self, trie: _Trie) -> None:
        spilled, trie.root = trie.spilled, _Node(b"")
        for label, file in spilled:
            below = _Trie(trie.depth + len(label))
            with file:
                file.seek(0, os.SEEK_SET)
                while head := file.read(_RECORD.size):
                    entry, group, size = _RECORD.unpack(head)
                    self._insert(below, file.read(size), entry, group)
            self._finish(below)
