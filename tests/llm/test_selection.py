import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.llm.conftest import ODD
from topicflow.llm import boilerplate, divergence, importance, jobs, mixing, toxicity


def target_levels(sizes, weights, most):
    """Reshare by weight what exceeds each source's limit, until none does."""
    left, fixed = dict(sizes), {}
    while left:
        rest = sum(sizes.values()) - sum(fixed.values())
        share = {s: rest * weights[s] / sum(weights[x] for x in left) for s in left}
        over = {s for s in left if share[s] > most * sizes[s]}
        if not over:
            return fixed | share
        for s in over:
            fixed[s] = most * sizes[s]
            del left[s]
    return fixed


def test_source_targets_equal_stepwise_resharing(spark):
    sizes = {"a": 1000, "b": 10, "c": 5, "é": 300, None: 40, "B": 0}
    order = ["B", "a", "b", "c", "é", None]
    weights = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    expected = target_levels(sizes, weights, 3)
    assert {r.source: pytest.approx(r.target) for r in found} == expected


def test_mixed_documents_repeat_whole_rows(documents):
    rows = [(i, "w " * 10, "en", "a" if i < 900 else "b") for i in range(1000)] + ODD
    mixed = mixing.mixed_documents(documents(rows))
    assert mixed.columns == documents(rows).columns
    counts = Counter(r.doc_id for r in mixed.select("doc_id", "source").collect() if r.source == "b")
    assert max(counts.values()) <= 3
    assert mixed.count() == mixing.mixed_documents(documents(rows)).count()
    assert mixing.mixed_documents(documents(rows).limit(0)).count() == 0


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_measures_equal_plain_counts(spark, documents):
    # Made-up repetitive texts among real ones.
    table = spark.read.parquet(f"{data_root()}/odd/documents.parquet").select("doc_id", "text", "lang", "source").limit(300)
    rows = [tuple(r) for r in table.collect()] + [(None if i is None else i + 10**6, *rest) for i, *rest in ODD] + [
        (2 * 10**6, "a b c a b c a b\na b c a b c a b\n\n \n##", "en", "a")]
    found = divergence.judged_documents(documents(rows)).collect()
    assert len(found) == len(rows)
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert got == Counter((i, *measures(text)) for i, text, _, _ in rows)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in found)


def test_js_distance(spark):
    pairs = [([1.0, 0.0], [0.0, 1.0], 1.0), ([0.5, 0.5], [0.5, 0.5], 0.0), ([1.0, 0.0], [0.5, 0.5], math.sqrt(0.3112781))]
    rows = spark.createDataFrame(pairs, "p array<double>, q array<double>, d double").select("d", divergence.js_distance(F.col("p"), F.col("q")).alias("got"))
    assert all(r.got == pytest.approx(r.d, abs=1e-6) for r in rows.collect())


def test_verdicts_agree_with_held_out_labels(spark):
    folder = f"{data_root()}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    quality = jobs.quality_verdicts(spark, folder).filter("not base_failed").join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    assert dict(quality)[1] > 0.98 and dict(quality)[0] < 0.2
    sample = jobs.importance_sample(spark, folder).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    assert dict(sample)[1] > 0.95 and dict(sample)[0] < 0.25
    toxic = jobs.toxicity_verdicts(spark, folder).filter("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted")).collect()
    assert dict(toxic)[1] > 0.6 and dict(toxic)[0] < 0.05


def test_importance_sample_keeps_k_and_takes_odd_rows(documents):
    table = documents(ODD)
    found = importance.resampled(table, table.filter("doc_id = 1"), 3).collect()
    kept = sorted(r.draw for r in found if r.kept)
    assert len(found) == len(ODD) and len(kept) >= 3 and kept[-3:] == sorted(r.draw for r in found)[-3:]
    assert all(r.kept for r in importance.resampled(table, table.limit(0), 100).collect())
    assert importance.resampled(table.limit(0), table, 3).count() == 0


def test_toxic_words_are_found_in_disguise_but_not_in_exceptions():
    # Made-up insults and spellings.
    lexicon = toxicity.Lexicon({"idiot": 7.0, "trash": 7.0})
    found = lexicon.automaton()
    total = lambda text: lexicon.features(text, found)[0]
    assert total("You 1D10T!") == total("уоu іdіоt") == total("ＩＤＩＯＴＳ") == 7.0
    assert total("an idiot, trash") == 14.0
    assert total("put it in the trash can") == total("nonidiotic") == total("") == 0.0


def test_lexicon_without_labels_scores_all_below_half(spark, documents):
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 0)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(documents(ODD), labels, F.lit(False))
    rows = toxicity.toxicity_scores(documents(ODD), lexicon).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score < 0.5 for r in rows)
    assert toxicity.without_toxic(documents(ODD), lexicon).count() == len(ODD)


def test_lines_that_a_site_repeats_go(spark):
    menu = "<ul><li>Home</li><li>About&nbsp;us</li></ul><script>x='<p>no</p>'</script>"
    rows = [(i, f"http://One.example/{i}", f"{menu}<p>Text <b>{i}</b></p>") for i in range(10)]
    rows += [(10, "http://two.example/", menu), (11, None, menu), (12, "http://one.example/", None), (13, "not a url", "")]
    found = {r.page_id: r for r in boilerplate.without_boilerplate(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(found) == len(rows) and found[3].text == "Text 3" and found[3].n_dropped == 2
    assert found[10].n_dropped == found[11].n_dropped == 0 and found[12].text == found[13].text == ""


def test_small_sites_lose_their_repeated_lines_too(spark):
    rows = [(10 * n + i, f"http://site{n}.example/{i}", f"<nav>Menu {n}</nav><p>Text {i}</p>") for n in range(1, 6) for i in range(n)]
    found = boilerplate.without_boilerplate(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: "Menu 1\nText 0" if i == 10 else f"Text {i % 10}" for i, _, _ in rows}


def test_a_page_that_was_fetched_twice_keeps_its_own_text(spark):
    rows = [(i, f"http://a.example/{i}", f"<nav>Menu</nav><p>Text {i}</p>") for i in range(5)]
    rows += [rows[2], (7, "http://a.example/3", "<nav>Menu</nav><p>Text 3</p>")]
    found = boilerplate.without_boilerplate(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == [(0, "Text 0"), (1, "Text 1"), (2, "Text 2"), (2, "Text 2"), (3, "Text 3"), (4, "Text 4"), (7, "Text 3")]


def test_dropped_lines_equal_plain_counts(spark):
    # Made-up pages: one site with most of them, small ones, repeated urls and lines.
    draw = random.Random(9)
    rows = []
    for i in range(1500):
        host = "hot" if draw.random() < 0.4 else f"h{draw.randint(0, 200)}"
        lines = [f"line {int(draw.expovariate(0.2))}" for _ in range(draw.randint(0, 5))]
        rows.append((i, f"http://{host}.example/{draw.randint(0, 300)}", "".join(f"<p>{line}</p>" for line in lines), host, lines))
    pages = {}
    for _, url, _, host, lines in rows:
        pages.setdefault(host, {}).setdefault(url, set()).update(lines)
    having = {host: Counter(line for lines in urls.values() for line in lines) for host, urls in pages.items()}
    expected = {i: "\n".join(line for line in lines if having[host][line] < 2 or having[host][line] <= 0.2 * len(pages[host])) for i, _, _, host, lines in rows}
    table = spark.createDataFrame([row[:3] for row in rows], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in boilerplate.without_boilerplate(table).collect()} == expected


@pytest.mark.parametrize("few", [0, 100])
def test_copies_follow_the_rates_and_come_near_the_targets(documents, monkeypatch, few):
    monkeypatch.setattr(mixing, "FEW_SOURCES", few)
    draw = random.Random(1)
    rows = [(i, "w " * draw.randint(1, 400), "en", draw.choice(["a"] * 9 + ["b", None])) for i in range(2000)]
    sized = documents(rows).select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    taken = Counter()
    found = mixing.with_copies(sized, mixing.mixing_rates(sized)).collect()
    assert len(found) == len(rows)
    for r in found:
        rate = r.target / r.source_size
        assert math.floor(rate) <= r.copies <= math.ceil(rate)
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[r.source] - r.target) < 0.02 * r.target for r in found)
