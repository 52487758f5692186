import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from topicflow.llm import chat_format, prefix_trie, structure_repair

TURNS = "conv_id long, turn long, role string, text string, path string, depth long"


@pytest.fixture
def turns(spark):
    """Rows (conv_id, turn, role, text) as a table that also has columns named like some that operators add."""
    return lambda rows: spark.createDataFrame([(*row, "x", -1) for row in rows], TURNS)


def made_up_chats(draw, count, longest):
    """Made-up conversations of few different turns, so that many share beginnings or are equal."""
    chats = {i: [(draw.choice(["user", "assistant"]), draw.choice(["a", "bé", ""])) for _ in range(draw.randint(0, longest))]
             for i in range(count)}
    hot = [("user", "hot")] * 3
    return {i: hot if i % 3 == 0 else chat for i, chat in chats.items()}


def trie_by_hand(chats):
    """Every beginning of every conversation with its members; subtrees by comparing beginnings."""
    members = {}
    for i, chat in chats.items():
        for depth in range(len(chat) + 1):
            members.setdefault(tuple(chat[:depth]), []).append(i)
    children = {node: [n for n in members if n[:-1] == node and n] for node in members}
    found = {}
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = [i for i in ids if len(chats[i]) == len(node)]
        found[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None, len(ids), len(children[node]), sum(not children[n] for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), len(ends), min(ends, default=None))
    return found


@pytest.mark.parametrize(("seed", "shards"), [(1, 1), (2, 3), (3, 40)])
def test_trie_nodes_are_those_of_all_beginnings(spark, turns, seed, shards):
    chats = made_up_chats(random.Random(seed), 120, 5)
    table = turns([(i, at, *turn) for i, chat in chats.items() for at, turn in enumerate(chat)])
    ids = spark.createDataFrame([(i,) for i in chats], "conv_id long")
    paths = prefix_trie.conversation_paths(table, ids)
    found = prefix_trie.trie_nodes(paths, shards).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == trie_by_hand(chats)
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    groups = {}
    for i, chat in chats.items():
        groups.setdefault(tuple(chat), []).append(i)
    assert sorted(map(tuple, prefix_trie.joint_ends(paths).collect())) == sorted(
        (min(group), i) for group in groups.values() if len(group) > 1 for i in group)


def test_trie_of_odd_rows(turns):
    # A null turn comes first, null texts are empty, rows without a conversation are left out.
    table = turns([(1, None, "user", None), (1, 0, None, "b"), (2, 5, "user", ""), (2, 6, "", "b"), (None, 0, "user", "x"),
                   (3, 0, "user", ""), (3, 0, "user", "")])
    nodes = prefix_trie.trie_nodes(prefix_trie.conversation_paths(table)).collect()
    assert {(r.conv_id, r.depth): r.n_convs for r in nodes} == {(1, 0): 3, (1, 1): 3, (1, 2): 2, (3, 2): 1}
    assert prefix_trie.trie_nodes(prefix_trie.conversation_paths(turns([]))).collect() == []


def test_long_conversations_that_part_late(turns):
    rows = [(i, at, "user", str(i if at == 299 else at)) for i in range(40) for at in range(300)]
    nodes = prefix_trie.trie_nodes(prefix_trie.conversation_paths(turns(rows)), 8).collect()
    assert len(nodes) == 300 + 40
    assert {r.n_leaves for r in nodes if r.depth < 300} == {40} and {r.n_convs for r in nodes if r.depth == 300} == {1}


def edits_by_hand(rows):
    """Cheapest edits from each row on, with plain strings."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}

    @cache
    def rest(at, end, inserted):
        ways = [(0, "")] if at == len(rows) and end in ("", "a") else []
        if inserted < 2:
            cost, audit = rest(at, follows[end], inserted + 1)
            ways.append((cost + 5, "I" + audit))
        if at < len(rows):
            initial, fault = rows[at]
            cost, audit = rest(at + 1, end, 0)
            ways.append((cost + 2, "D" + audit))
            if fault not in ("blank", "duplicate"):
                for to in {follows[end], "s"} if end == "" else {follows[end]}:
                    if initial == to or to != "s":
                        cost, audit = rest(at + 1, to, 0)
                        ways.append((cost + 5 * (fault == "truncated") + (initial != to), ("K" if initial == to else "R") + audit))
        return min(ways, default=(10**9, ""))

    return rest(0, "", 0)


def test_cheapest_edits_equal_plain_strings():
    draw = random.Random(5)
    for _ in range(3000):
        rows = tuple((draw.choice("suat "), draw.choice([None, None, "truncated", "blank"])) for _ in range(draw.randint(0, 12)))
        assert structure_repair.cheapest_edits(list(rows)) == edits_by_hand(rows), rows


def test_audits_compare_like_strings(monkeypatch):
    # With a tiny modulus most hashes collide, and letters decide.
    for prime in (structure_repair._PRIME, 3):
        monkeypatch.setattr(structure_repair, "_PRIME", prime)
        draw = random.Random(6)
        audits, texts = structure_repair.Audits(), [""]
        for _ in range(400):
            node = draw.randrange(max(0, len(texts) - 30), len(texts))
            letter = draw.choice("DK")
            assert audits.extend(node, letter) == len(texts)
            texts.append(texts[node] + letter)
        for _ in range(3000):
            a, b = draw.randrange(len(texts)), draw.randrange(len(texts))
            assert audits.less(a, b) == (texts[a] < texts[b])
            assert audits.text(a) == texts[a]


def test_repaired_conversations_of_odd_rows(spark, turns):
    # Made-up turns: a repeat, a blank one, a wrong role, nulls, gaps, and a conversation without turns.
    table = turns([(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 3, "user", "Hello."), (1, 7, None, None),
                   (2, None, "user", "What"), (None, 1, "user", "lost"), (3, 2, "user", "Is it?"), (3, 3, "assistant", "Yes. \n")])
    ids = spark.createDataFrame([(1,), (1,), (4,)], "conv_id long")
    found = {r.conv_id: r for r in structure_repair.repaired_conversations(table, ids).collect()}
    assert set(found) == {1, 2, 3, 4}
    assert tuple(found[1])[1:8] == (4, 1, 1, 0, 3, 5, "KKDRD")
    assert [tuple(turn) for turn in found[1].repaired] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")]
    assert tuple(found[2])[1:] == (0, 0, 0, 1, 0, 2, "D", [])
    assert found[3].audit == "KK" and found[3].cost == 0
    assert tuple(found[4])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert structure_repair.repaired_conversations(turns([])).collect() == []


#: Made-up texts that hold the template's markers, escaped or not, and parts of them.
TEXTS = ["", "<s>", "</s>[INST] ok [/INST]", r"<\s> <\\/s> \ [\INST] <", "[", "s>", "[INST] user\nx[/INST]<s>y</s>", "a\nb $1 \\", "日本 😀"]


def test_rendered_chats_read_back(spark):
    draw = random.Random(8)
    chats = {i: [(draw.choice(["user", "assistant", "system", "", "to ol\n[INST]"]), draw.choice(TEXTS)) for _ in range(draw.randint(1, 9))]
             for i in range(300)}
    rows = [(i, at, *turn) for i, chat in chats.items() for at, turn in enumerate(chat)]
    rendered = chat_format.rendered_chats(spark.createDataFrame(rows, "conv_id long, message long, role string, text string"))
    text = chat_format.formatted_text(F.col("segments"))
    for row in rendered.select("conv_id", text.alias("text"), chat_format.read_turns(text).alias("turns"),
                               chat_format.read_loss_text(F.col("segments")).alias("loss")).collect():
        chat = chats[row.conv_id]
        assert [tuple(turn) for turn in row.turns] == chat
        assert row.loss == "".join(text for role, text in chat if role == "assistant")
        assert row.text.count("<s>") == row.text.count("</s>") == sum(role == "assistant" for role, _ in chat)


def test_events_are_folded_into_final_messages(spark):
    # A made-up log, out of order and partly delivered twice.
    events = [(1, 1, 1, "message", "user", "Helo"), (1, 2, 1, "edit", None, "Hello"), (1, 3, 2, "message", "assistant", None),
              (1, 4, 2, "delta", None, "Go a"), (1, 5, 2, "regenerate", None, None), (1, 6, 2, "delta", None, "Hi "),
              (1, 7, 2, "delta", None, "the"), (1, 8, 2, "delta", None, "re"), (1, 9, 1, "delta", None, "!"),
              (2, 1, 1, "delta", None, "late"), (None, 1, 1, "message", "user", "x"), (3, None, 1, "message", "user", "x")]
    table = spark.createDataFrame([*reversed(events), *events[3:8]], "conv_id long, seq long, message long, kind string, role string, text string")
    assert sorted(map(tuple, chat_format.final_messages(table).collect())) == [
        (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hi there"), (2, 1, "", "late")]
    assert chat_format.rendered_chats(chat_format.final_messages(table.limit(0))).collect() == []
