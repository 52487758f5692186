"""The trie of all conversations: one node for each distinct sequence of first turns.

A conversation is a path, one fixed-length code for each turn.  Equal paths are counted first, and the distinct
ones are sorted over range partitions (shards).  The members of a node are neighbours in that order, so a node lies in
one shard unless it is a beginning of a splitter: what the last path of a shard shares with the first path of the
next.  The trie of the splitters, the skeleton, is broadcast.  Each shard finishes all nodes outside it in one pass; of
the skeleton's nodes it returns its part, and these parts are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.hot_keys import join_groups
from topicflow.session import materialize

#: Bytes of a turn in a path: 16 of a SHA-256 of its role and text, 4 for the length of its text in bytes.
TURN_BYTES = 20
#: Bytes of distinct paths that one shard holds, about.
SHARD_BYTES = 64 << 20

_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_bytes", "n_ends"]
_PART = ("node long, parent long, conv_id long, parent_conv_id long, depth long, first_end long, "
         + ", ".join(f"{name} long" for name in _COUNTS))


def _turn_code(role: Column, text: Column) -> Column:
    whole = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.substring(F.sha2(whole, 256), 1, 32), F.lpad(F.hex(F.octet_length(text)), 8, "0"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id and path.

    Turns are ordered by ``turn``, nulls first; rows of the same turn in an order that their role and text fix.  Null
    roles and texts count as empty, and rows without a conv_id are left out.  ``conversations`` (conv_id)
    names conversations to list even if they have no turns.
    """
    code = _turn_code(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    rows = turns.select("conv_id", F.struct("turn", code.alias("code")).alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    codes = F.transform(F.sort_array(F.collect_list("entry")), lambda entry: entry["code"])
    return materialize(rows.filter("conv_id is not null").groupBy("conv_id")
                       .agg(F.unhex(F.array_join(codes, "")).alias("path")))


def _distinct_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("path").agg(F.min("conv_id").alias("first_end"), F.count("*").alias("n_ends"))


def _shared_turns(a: bytes, b: bytes) -> int:
    """Number of first turns that two paths have in common."""
    longest = min(len(a), len(b))
    if a[:longest] == b[:longest]:
        return longest // TURN_BYTES
    at = 0
    while a[at:at + TURN_BYTES] == b[at:at + TURN_BYTES]:
        at += TURN_BYTES
    return at // TURN_BYTES


@dataclass
class Splitter:
    """A path of the skeleton and the numbers of the nodes on it, from the root on."""

    path: bytes
    nodes: list[int]

    def shared(self, path: bytes) -> int:
        return _shared_turns(self.path, path)


def skeleton(bounds: list[tuple[int, bytes, bytes]]) -> dict[int, tuple[Splitter | None, Splitter | None]]:
    """The splitters before and after each shard, from the (shard, first path, last path) of all that hold rows."""
    bounds = sorted(bounds)
    splitters: list[Splitter | None] = [None]
    count = 0
    for (_, _, last), (_, first, _) in zip(bounds[:-1], bounds[1:], strict=True):
        path = first[:_shared_turns(last, first) * TURN_BYTES]
        before = splitters[-1]
        nodes = before.nodes[:before.shared(path) + 1] if before else []
        new = len(path) // TURN_BYTES + 1 - len(nodes)
        splitters.append(Splitter(path, nodes + list(range(count, count + new))))
        count += new
    splitters.append(None)
    return {shard: (splitters[i], splitters[i + 1]) for i, (shard, _, _) in enumerate(bounds)}


@dataclass
class _Node:
    text_bytes: int
    conv_id: int | None = None
    first_end: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_bytes: int = 0
    n_ends: int = 0
    #: Finished children, which lack only this node's conv_id.
    waiting: list[dict] = field(default_factory=list)

    def add_member(self, conv_id: int, count: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += count


class _ShardWalk:
    """Walks the sorted paths of one shard; ``done`` collects the rows of finished nodes."""

    def __init__(self, before: Splitter | None, after: Splitter | None):
        self.before, self.after = before, after
        self.path = b""
        self.branch = [_Node(0)]
        self.done: list[dict] = []
        self._meet_splitters()

    def _meet_splitters(self) -> None:
        """Depths down to which the latest path runs along the splitters beside this shard."""
        self.shared_before = self.before.shared(self.path) if self.before else -1
        self.shared_after = self.after.shared(self.path) if self.after else -1

    def _number(self, depth: int) -> int | None:
        """The skeleton's number of the node at this depth of the latest path, if it is part of it."""
        if 0 <= depth <= self.shared_before:
            return self.before.nodes[depth]
        return self.after.nodes[depth] if 0 <= depth <= self.shared_after else None

    def add(self, path: bytes, first_end: int, n_ends: int) -> None:
        self.close_below(_shared_turns(self.path, path))
        for end in range(len(self.branch) * TURN_BYTES, len(path) + 1, TURN_BYTES):
            self.branch.append(_Node(int.from_bytes(path[end - 4:end], "big")))
        self.path = path
        self._meet_splitters()
        self.branch[-1].first_end, self.branch[-1].n_ends = first_end, n_ends
        self.branch[-1].add_member(first_end, n_ends)

    def close_below(self, depth: int) -> None:
        """Finish the latest path's nodes that are deeper than ``depth``."""
        while len(self.branch) > depth + 1:
            at, node = len(self.branch) - 1, self.branch.pop()
            number, above = self._number(at), self._number(at - 1)
            # What counts once for a node is counted by the first shard that holds a part of it.
            begins_here = at > self.shared_before
            if not node.n_children and number is None:  # a node that several shards share has children
                node.n_leaves = 1
            node.saved_bytes += (node.n_convs - begins_here) * node.text_bytes
            row = {"node": number, "parent": above, "conv_id": node.conv_id, "parent_conv_id": None, "depth": at,
                   "first_end": node.first_end, **{name: getattr(node, name) for name in _COUNTS}}
            for child in node.waiting:
                child["parent_conv_id"] = node.conv_id
            self.done += node.waiting
            if self.branch:
                parent = self.branch[-1]
                parent.add_member(node.conv_id, node.n_convs)
                parent.n_children += begins_here
                parent.n_leaves += node.n_leaves
                parent.saved_bytes += node.saved_bytes
            if self.branch and above is None:
                parent.waiting.append(row)
            else:
                self.done.append(row)


def _walk(batches: Iterator[pa.RecordBatch], sides: dict[int, tuple[Splitter | None, Splitter | None]]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(part.split()[0], pa.int64()) for part in _PART.split(", ")])
    walk = None
    for batch in batches:
        for row in batch.to_pylist():
            walk = walk or _ShardWalk(*sides[row["shard"]])
            walk.add(row["path"], row["first_end"], row["n_ends"])
        if walk:
            yield pa.RecordBatch.from_pylist(walk.done, schema)
            walk.done = []
    if walk:
        walk.close_below(-1)
        yield pa.RecordBatch.from_pylist(walk.done, schema)


def trie_nodes(paths: DataFrame, shards: int | None = None) -> DataFrame:
    """One row per node of the trie of ``paths`` (as made by conversation_paths).

    conv_id: smallest member, a conversation that begins with the node's turns.  With depth it identifies the node;
    parent_conv_id does so for the node one turn above (null for the root).  n_convs: members.  n_children: nodes one turn below.
    n_leaves: childless nodes in the subtree, itself included.  saved_bytes: bytes of text that the subtree's turns would take more if
    each conversation kept its own copy.  n_ends: members without further turns; first_end: the smallest of them.

    No paths give no nodes.  Equal conversations, however many, are one path.  ``shards`` is the number of range
    partitions (default: by the size of the paths).  A shard's tasks hold its unfinished nodes in memory.
    """
    if shards is None:
        size = _distinct_paths(paths).agg(F.sum(F.octet_length("path"))).first()[0] or 0
        shards = max(paths.sparkSession.sparkContext.defaultParallelism, -(-size // SHARD_BYTES))
    sorted_paths = materialize(_distinct_paths(paths).repartitionByRange(shards, "path").sortWithinPartitions("path")
                               .withColumn("shard", F.spark_partition_id()))
    # Two paths for each shard.
    sides = skeleton([tuple(row) for row in sorted_paths.groupBy("shard").agg(F.min("path"), F.max("path")).collect()])
    parts = materialize(sorted_paths.mapInArrow(lambda batches: _walk(batches, sides), _PART))
    joint = (parts.filter("node is not null").groupBy("node", "parent", "depth")
             .agg(F.min("conv_id").alias("conv_id"), F.min("first_end").alias("first_end"), *[F.sum(name).alias(name) for name in _COUNTS]))
    # The skeleton has at most one path for each shard.
    above = F.broadcast(joint.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    nodes = parts.filter("node is null").unionByName(joint, allowMissingColumns=True).join(above, "parent", "left")
    return nodes.select("conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *_COUNTS, "first_end")


def joint_ends(paths: DataFrame) -> DataFrame:
    """The conversations that are equal to another: first_end, the smallest of their group, and conv_id."""
    groups = _distinct_paths(paths).filter("n_ends > 1")
    return join_groups(paths, groups, "path", "n_ends", paths.count()).select("first_end", "conv_id")
