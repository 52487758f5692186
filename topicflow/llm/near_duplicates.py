"""Near-duplicate documents: word-shingle sets with a Jaccard similarity of at least 0.75.

1. Each document's set gets a MinHash signature of ``COORDINATES`` numbers.  Documents with equal
   sets are one node from here on.
2. An inverted join posts nodes under their signature's values.  Two sets at the threshold agree
   in 24 of 32 coordinates on average, and in fewer than ``MATCHES`` about once in a million pairs.  So
   a node with fewer than ``MATCHES`` shared values has no partner, and the others need to be posted
   only under a prefix: all but ``MATCHES`` - 1 of their shared values, rarest first.
3. Within a posting list, collisions are counted, skipping nodes that are connected already.
4. What hangs together by enough collisions forms a family.  The full sets of each family are compared
   in the same way, and confirmed links give the final components.

Long lists and large families are dealt out in blocks.  All blocks meet the first one, which connects most nodes of a
group of near copies, and only the nodes that are left meet all others (``group_edges``).
No step makes all pairs of a group: tasks return one edge per node that they connect.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.components import connected_components, local_components
from topicflow.llm.hot_keys import join_groups
from topicflow.llm.shingles import shingle_sets
from topicflow.llm.sorted_runs import runs
from topicflow.session import materialize

COORDINATES = 32
MATCHES = 12
#: Similarity threshold as a fraction.
NUMERATOR, DENOMINATOR = 3, 4
#: Nodes of a posting list, and shingles of a family, that one block holds.
LIST_BLOCK = 2000
FAMILY_BLOCK = 1_000_000

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 2**63, (COORDINATES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RANDOM.integers(1, 2**63, (COORDINATES, 1), dtype=np.uint64)
#: Shingles hashed at once, so that the intermediate table stays in the processor's cache.
_STRIDE = 2048


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each of COORDINATES hash functions over a non-empty set, as positive 64-bit integers."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), _STRIDE):
        np.minimum(least, (shingles[at:at + _STRIDE] * _FACTORS + _TERMS).min(axis=1), out=least)
    return (least >> np.uint64(1)).astype(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            digests.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            signatures.append(signature(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
            pa.array(signatures, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "digest", "signature"])


def group_edges(members: DataFrame, edges_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Edges that connect the nodes of each group of ``members`` (group, node, blocks and other columns).

    ``edges_of`` connects the nodes of each run, a part of a group: it links each node to the first one of its component, by
    ``rank`` and node.  Nodes with equal values in a column ``known`` are connected already.  A group with one block is one run.  In a
    larger one each block forms a run with the first one, whose nodes come first.  Most nodes of a group of near copies then link to
    the same node.  All others, the strays, are dealt into blocks that form runs with all blocks.
    """
    def runs_of(rows: DataFrame, runs: Column, *columns: str) -> DataFrame:
        pairs = rows.select(*columns, "group", (own > 0).alias("rank"), F.explode(runs).alias("pair"))
        return pairs.select(*columns, "rank", F.xxhash64("group", "pair").alias("run"))

    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = [c for c in members.columns if c not in ("group", "blocks")]
    with_first = F.when(F.col("blocks") == 1, F.array(zero)).when(own == 0, F.sequence(one, F.greatest(F.col("blocks") - 1, one))).otherwise(F.array(own))
    found = materialize(edges_of(runs_of(members, with_first, *others)).distinct())
    large = members.filter("blocks > 1")
    if large.isEmpty():
        return found
    # Of the nodes that a node links to, the one with most links.
    centres = found.groupBy("a").agg(F.count("*").alias("links"))
    linked = found.join(centres, "a").select("a", "links", F.explode(F.array_distinct(F.array("a", "b"))).alias("node"))
    known = linked.groupBy("node").agg(F.max(F.struct("links", "a"))["a"].alias("known"))
    placed = materialize(large.select("group", "node", "blocks").distinct().join(known, "node", "left").withColumn("known", F.coalesce("known", "node")))
    parts = placed.groupBy("group", "known").agg(F.count("*").alias("nodes"))
    groups = parts.groupBy("group").agg(F.sum("nodes").alias("nodes"), F.max("nodes").alias("most"), F.max_by("known", F.struct("nodes", "known")).alias("main"))
    split = join_groups(placed, groups, "group", "nodes", placed.count())
    # As many strays in a block as there are nodes in the others.
    stray_blocks = F.ceil(F.col("blocks") * (F.col("nodes") - F.col("most")) / F.col("nodes"))
    stray_block = F.pmod(F.xxhash64("node", F.lit(1)), stray_blocks)
    pair = lambda block, strays: F.struct(block.cast("long").alias("block"), strays.cast("long").alias("strays"))
    meets = F.transform(F.sequence(one, stray_blocks), lambda i: pair(own, i - 1))
    met = F.transform(F.sequence(one, F.col("blocks")), lambda i: pair(i - 1, stray_block))
    runs = F.when(F.col("known") == F.col("main"), meets).otherwise(F.array_union(meets, met))
    strays = runs_of(split.filter("nodes > most"), runs, "node", "known")
    if strays.isEmpty():
        return found
    return found.unionByName(edges_of(strays.join(large.select(*others).distinct(), "node") if len(others) > 1 else strays))


def _edges(table: pa.Table, component: np.ndarray, known: np.ndarray | None) -> list[np.ndarray]:
    """One edge from every item, or from one of those known to be connected, to the first one of its component."""
    nodes, linked = table.column("node").to_numpy(), np.flatnonzero(component != np.arange(len(component)))
    if known is not None:
        linked = linked[known[linked] != known[component[linked]]]
        linked = linked[np.unique(known[linked], return_index=True)[1]]
    return [nodes[component[linked]], nodes[linked]]


def _by_run(rows: DataFrame) -> DataFrame:
    return rows.repartition("run").sortWithinPartitions("run", "rank", "node")


def _known(table: pa.Table) -> np.ndarray | None:
    return table.column("known").to_numpy() if "known" in table.column_names else None


def _edge_batch(found: list[list[np.ndarray]]) -> pa.RecordBatch:
    sides = [np.concatenate([f[i] for f in found]) if found else np.zeros(0, dtype=np.int64) for i in (0, 1)]
    return pa.RecordBatch.from_arrays([pa.array(s, pa.int64()) for s in sides], names=["a", "b"])


def _collide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that connect the nodes of each posting list which agree in at least MATCHES coordinates."""
    found = []
    for table in runs(batches, "run"):
        if table.num_rows < 2:
            continue
        nodes = table.column("node").to_numpy()
        values, places = (table.column(name).combine_chunks() for name in ("values", "places"))
        rows = np.repeat(np.arange(len(nodes)), np.diff(values.offsets.to_numpy()))
        # Values that no other node has stay different from all others.
        table_of = np.repeat(-1 - np.arange(len(nodes))[:, None], COORDINATES, axis=1)
        table_of[rows, places.flatten().to_numpy()] = values.flatten().to_numpy()
        known = _known(table)
        found.append(_edges(table, local_components(
            len(nodes), lambda i, others, t=table_of: (t[others] == t[i]).sum(axis=1) >= MATCHES, known), known))
    yield _edge_batch(found)


def candidate_edges(sets: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all nodes of ``sets`` (node, signature) whose signatures agree often enough."""
    postings = sets.select("node", F.posexplode("signature").alias("place", "value"))
    common = postings.groupBy("value").agg(F.count("*").alias("frequency")).filter("frequency > 1")
    shared = materialize(join_groups(postings, common, "value", "frequency", COORDINATES * sets.count()).groupBy("node")
                         .agg(F.sort_array(F.collect_list(F.struct("frequency", "value", F.col("place").cast("byte").alias("place")))).alias("shared"))
                         .filter(F.size("shared") >= MATCHES))
    lists = (shared.select("node", F.col("shared.value").alias("values"), F.col("shared.place").alias("places"),
                           F.explode(F.slice("shared", 1, F.size("shared") - (MATCHES - 1))).alias("posted"))
             .select("node", "values", "places", F.col("posted.value").alias("group"), F.ceil(F.col("posted.frequency") / LIST_BLOCK).alias("blocks")))
    return group_edges(lists, lambda rows: _by_run(rows).mapInArrow(_collide, "a long, b long"))


def _similar(sets: list[np.ndarray]):
    """A test of one set against others: intersection over union of at least the threshold, on whole sets."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(numbers.max() + 1, dtype=np.int32)
    cache = {"others": np.zeros(0), "flat": numbers, "starts": starts[:-1]}

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        if len(others) != len(cache["others"]):
            keep = np.repeat(np.isin(np.arange(len(sets)), others), sizes)
            cache.update(others=others, flat=numbers[keep], starts=np.concatenate([[0], np.cumsum(sizes[others])[:-1]]))
        own = numbers[starts[i]:starts[i + 1]]
        marked[own] = 1
        both = np.add.reduceat(marked[cache["flat"]], cache["starts"])
        marked[own] = 0
        return DENOMINATOR * both >= NUMERATOR * (sizes[i] + sizes[others] - both)

    return linked


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that connect the documents of each family whose full sets are similar enough."""
    found = []
    for table in runs(batches, "run"):
        sets = [s for chunk in table.column("text").chunks for s in shingle_sets(chunk)]
        # A doc_id may be repeated with a text that has no words, which links to nothing.
        worded = np.flatnonzero([len(s) for s in sets])
        if len(worded) > 1:
            table = table.take(worded)
            known = _known(table)
            found.append(_edges(table, local_components(len(worded), _similar([sets[i] for i in worded]), known), known))
    yield _edge_batch(found)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    component_id is the smallest doc_id that a document reaches over links, itself included;
    that document is kept.  Texts without words link to nothing.  Rows that repeat a
    doc_id count as one document and share a component.  A row with a null doc_id takes no part: its
    component_id is null and it is kept.  Columns other than doc_id and text are ignored.
    """
    sketches = materialize(documents.select("doc_id", "text").mapInArrow(
        _sketch, "doc_id long, n_shingles long, digest binary, signature array<long>"))
    usable = sketches.filter("doc_id is not null and digest is not null")
    sets = materialize(usable.groupBy("digest").agg(F.min(F.struct("doc_id", "signature", "n_shingles")).alias("least"), F.count("*").alias("copies"))
                       .select("digest", "copies", F.col("least.doc_id").alias("node"), "least.signature", "least.n_shingles"))
    families = connected_components(candidate_edges(sets))
    weighed = materialize(families.join(sets.select("node", "n_shingles"), "node"))
    blocks = weighed.groupBy("component").agg(F.ceil(F.sum("n_shingles") / FAMILY_BLOCK).alias("blocks"), F.count("*").alias("nodes"))
    members = join_groups(weighed, blocks, "component", "nodes", weighed.count()).select("node", F.col("component").alias("group"), "blocks")
    texts = documents.select(F.col("doc_id").alias("node"), "text")
    links = group_edges(members, lambda rows: _by_run(rows.join(texts, "node")).mapInArrow(_confirm, "a long, b long"))
    copies = usable.join(sets.filter("copies > 1").select("digest", "node"), "digest").select(
        F.col("node").alias("a"), F.col("doc_id").alias("b"))
    components = connected_components(links.unionByName(copies)).withColumnRenamed("node", "doc_id")
    found = sketches.select("doc_id", "n_shingles").join(components, "doc_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each component, in the columns of ``documents``; of rows that repeat a doc_id, all stay."""
    dropped = near_duplicates(documents).filter("not kept").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
