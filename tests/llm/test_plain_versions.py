"""Corpus operators against plain versions that do the same work step by step."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from topicflow.llm import divergence, importance, packing, toxicity


def plain_best_fit(sizes, lengths):
    """Try every open sequence for every piece, largest pieces first."""
    room, filled, place = [], [], [None] * len(sizes)
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    for at, piece in enumerate(order):
        fitting = [(room[s], s) for s in range(len(room)) if room[s] >= sizes[piece] and room[s] > 0]
        if fitting:
            chosen = min(fitting)[1]
        else:
            def price(length):
                left, packed = length - sizes[piece], max(sizes[piece], 1)
                for other in order[at + 1:]:
                    if left > 0 and sizes[other] <= left:
                        left, packed = left - sizes[other], packed + sizes[other]
                return packing.sequence_cost(length) / packed

            chosen = len(room)
            room.append(min((n for n in lengths if n >= sizes[piece]), key=price))
            filled.append(0)
        place[piece] = (chosen, filled[chosen])
        room[chosen] -= sizes[piece]
        filled[chosen] += sizes[piece]
    return place, [min(n for n in lengths if n >= f) for f in filled]


def test_best_fit_equals_trying_every_sequence():
    draw = random.Random(3)
    for _ in range(60):
        sizes = [draw.choice([draw.randint(0, 60), draw.randint(1, 9)]) for _ in range(draw.randint(0, 60))]
        sequence, position, final = packing.best_fit(np.array(sizes, dtype=np.int64), (16, 32, 64))
        assert (list(zip(sequence.tolist(), position.tolist())), final.tolist()) == plain_best_fit(sizes, (16, 32, 64))


def test_importance_equals_products_of_probabilities(documents):
    rows = [(1, "good words, good", "en", "a"), (2, "bad words", "en", "a"), (3, "good words", "en", "a"), (4, "", "en", "a")]
    table, buckets = documents(rows), {}
    for i, text, _, _ in rows:
        buckets[i] = [b for part, _ in importance._ngram_buckets(pa.array([text])) for b in part.tolist()]
    # Five tokens (the comma is one) and three pairs between four tokens, and so on.
    assert {i: len(b) for i, b in buckets.items()} == {1: 7, 2: 3, 3: 3, 4: 0}
    raw, target = [b for own in buckets.values() for b in own], buckets[1]

    def share(bucket):
        return (raw.count(bucket) + 1) / (len(raw) + importance.BUCKETS)

    wanted = {i: sum(math.log((target.count(b) + importance.PRIOR * share(b)) / (len(target) + importance.PRIOR) / share(b)) for b in own)
              for i, own in buckets.items()}
    found = importance.resampled(table, table.filter("doc_id = 1"), 2).collect()
    assert {r.doc_id: pytest.approx(r.log_importance) for r in found} == wanted
    assert sorted(r.draw for r in found if r.kept) == sorted(r.draw for r in found)[-2:]


def test_lexicon_matches_equal_a_search_for_each_stem():
    # Made-up stems, phrases and texts over few letters, so that matches overlap.
    draw = random.Random(5)
    word = lambda longest: "".join(draw.choices("ab", k=draw.randint(1, longest)))
    for _ in range(300):
        weights = {word(4): draw.random() for _ in range(5)}
        phrases = tuple(f"{word(3)} {word(3)}" for _ in range(2))
        text = " ".join(word(5) for _ in range(draw.randint(0, 12)))
        lexicon = toxicity.Lexicon(weights, exceptions=phrases)
        harmless = [(m.start(1), m.end(1)) for phrase in phrases for m in re.finditer(f"(?= ({phrase}) )", f" {text} ")]
        total = sum(weight for stem, weight in weights.items() if any(
            not any(a <= m.start(1) and m.end(1) <= b for a, b in harmless) for m in re.finditer(f"(?= ({stem}))", f" {text} ")))
        assert lexicon.features(text, lexicon.automaton())[0] == pytest.approx(total)


def test_small_languages_are_not_their_own_reference(documents, monkeypatch):
    monkeypatch.setattr(divergence, "MIN_REFERENCE_WORDS", 2000)
    draw = random.Random(6)
    names = ["".join(draw.choices("aeioulmnrst", k=6)) for _ in range(500)]
    prose = lambda: " ".join(draw.choice([draw.choice(["the", "of", "and", "to"]), draw.choice(names)]) for _ in range(120))
    signs = " ".join(f"#{i}%$" for i in range(120))
    rows = [(i, prose(), "en", "a") for i in range(40)] + [(100, signs, "xx", "a"), (101, prose(), "yy", "a"), (102, signs, "en", "a")]
    found = {r.doc_id: r for r in divergence.judged_documents(documents(rows)).collect()}
    assert [i for i, r in sorted(found.items()) if not r.kept] == [100, 102]
    assert found[101].common_distance is None and found[0].common_distance < 0.2
    # A table of reference texts takes the place of the documents themselves.
    given = documents([(i, signs, "en", "a") for i in range(40)]).select("text", "lang")
    assert [r.doc_id for r in divergence.judged_documents(documents(rows), given).filter(F.col("kept") & (F.col("doc_id") >= 100)).collect()] == [100, 102]
