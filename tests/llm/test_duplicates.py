import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import ODD
from topicflow.llm import importance, shingles
from topicflow.llm import near_duplicates as near
from topicflow.llm.components import connected_components
from topicflow.llm.exact_duplicates import duplicate_groups, without_duplicates
from topicflow.llm.radix import EqualStrings


@pytest.mark.parametrize("memory", [500, 5_000, 1 << 30])
def test_tries_group_equal_strings_whether_or_not_they_spill(memory):
    draw = random.Random(3)
    strings = [b"shared start " * draw.randint(0, 3) + bytes(draw.choices(b"ab", k=draw.randint(0, 6))) for _ in range(3000)]
    found = EqualStrings("smallest", memory)
    for i, string in enumerate(strings):
        found.add(string, i)
    found.close()
    first, count = {}, {}
    for i, string in enumerate(strings):
        first.setdefault(string, i)
        count[string] = count.get(string, 0) + 1
    for i, string in enumerate(strings):
        assert found.groups[found.group_of[i]] == [first[string], first[string], count[string], sha256(string).hexdigest()]


def test_exact_groups_of_odd_rows(documents):
    rows = duplicate_groups(documents(ODD), keep="largest").collect()
    assert len(rows) == len(ODD)
    cats = [r for r in rows if r.group_size == 3]
    assert {r.doc_id for r in cats} == {1, 2, None} and {r.keep_id for r in cats} == {2}
    assert [r.doc_id for r in cats if r.kept] == [2]
    assert {r.doc_id: r.keep_id for r in rows}[3] == 4  # null counts as empty
    assert sum(r.kept for r in rows if r.doc_id == 6) == 1
    assert {r.text_sha256 for r in cats} == {sha256(ODD[0][1].encode()).hexdigest()}


def test_one_text_in_most_rows_is_found_in_parts(documents):
    rows = [(i, "same" if i % 4 else f"own {i}", "en", "a") for i in range(6000)]
    found = duplicate_groups(documents(rows)).collect()
    same = [r for r in found if r.group_size > 1]
    assert len(same) == 4500 and {(r.keep_id, r.group_size) for r in same} == {(1, 4500)}
    assert [r.doc_id for r in same if r.kept] == [1]


def test_documents_without_exact_duplicates_keep_their_columns(documents):
    table = documents(ODD)
    left = without_duplicates(table)
    assert left.columns == table.columns
    assert left.count() == len({t or "" for _, t, _, _ in ODD})


def test_components_of_a_path_a_star_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200)]
    random.Random(1).shuffle(edges)
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {i: 200 for i in (200, 201, 202)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_force(rows):
    """Component of each id, by comparing all pairs of shingle sets."""
    sets = {}
    for i, text, *_ in rows:
        words = [w.lower() for w in (text or "").encode().split()]
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    return {i: (len(sets[i]), component[i]) for i in sets}


@pytest.mark.parametrize("blocks", ["whole", "many"])
def test_near_duplicates_equal_brute_force(documents, monkeypatch, blocks):
    if blocks == "many":
        monkeypatch.setattr(near, "LIST_BLOCK", 5)
        monkeypatch.setattr(near, "FAMILY_BLOCK", 300)
    draw = random.Random(5)
    rows = []
    for family in range(6):
        base = [f"w{draw.randint(0, 5000)}" for _ in range(60)]
        for copy in range(8):
            words = [w if draw.random() > copy * 0.006 else "changed" for w in base]
            rows.append((family * 100 + copy, " ".join(words).upper() if copy % 2 else " ".join(words), "en", "a"))
    rows += [(901, None, None, None), (902, "", None, None), (903, "Two words", None, None), (904, "two\nwords", None, None), (905, "words two", None, None)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_duplicates(documents(rows)).collect()}
    assert found == brute_force(rows)


def test_near_duplicates_of_odd_rows(documents):
    table = documents(ODD)
    rows = near.near_duplicates(table).collect()
    assert len(rows) == len(ODD)
    assert {r.doc_id: r.component_id for r in rows if r.doc_id} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8}
    assert [(r.component_id, r.kept) for r in rows if r.doc_id is None] == [(None, True)]
    assert near.without_near_duplicates(table).columns == table.columns
    assert near.near_duplicates(table.limit(0)).count() == 0


def test_a_repeated_id_with_an_empty_text_takes_no_part(documents):
    # Made-up near copies; one id is there again without a text.
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:-1], "x"])), (1, None), (2, " \n"), (3, None)]
    found = near.near_duplicates(documents([(i, text, "en", "a") for i, text in rows])).collect()
    assert sorted((r.doc_id, r.component_id, r.n_shingles) for r in found) == [(1, 1, 0), (1, 1, 56), (2, 1, 0), (2, 1, 56), (3, 3, 0)]


def test_long_texts_are_hashed_in_parts(monkeypatch):
    draw = random.Random(4)
    texts = [" ".join("w" * draw.randint(1, 9) + str(draw.randint(0, 99)) for _ in range(n)) for n in (3, 4, 5, 900)] + ["x" * 9000, "", None, " " * 700]
    column = pa.array(texts)
    whole = [s.tolist() for s in shingles.shingle_sets(column)]
    grams = [sorted(zip(*map(np.ndarray.tolist, part))) for part in importance._ngram_buckets(column)]
    monkeypatch.setattr(shingles, "SLICE_BYTES", 100)
    assert [s.tolist() for s in shingles.shingle_sets(column)] == whole
    assert sorted(g for part in importance._ngram_buckets(column) for g in zip(*map(np.ndarray.tolist, part))) == sorted(sum(grams, []))


def test_a_large_group_costs_in_proportion_to_its_size(spark):
    dealt = []

    def star(rows):
        """Connects all nodes of each run but one in a thousand, which links to nothing."""
        dealt.append(rows.count())
        kind = F.when(F.col("node") % 1000 == 7, F.col("node")).otherwise(-1)
        least = rows.groupBy("run", kind.alias("kind")).agg(F.min_by("node", F.struct("rank", "node")).alias("a"), F.collect_list("node").alias("all"))
        return least.select("a", F.explode("all").alias("b")).filter("a != b")

    members = spark.range(20_000).select(F.col("id").alias("node"), F.lit(1).cast("long").alias("group"), F.lit(100).cast("long").alias("blocks"))
    found = connected_components(near.group_edges(members, star)).groupBy("component").count().collect()
    assert [r["count"] for r in found] == [19_980]
    # Twice for the first block, and once more to meet the 20 nodes that nothing connects.
    assert dealt[0] < 2.2 * 20_000 and dealt[1] < 1.3 * 20_000
