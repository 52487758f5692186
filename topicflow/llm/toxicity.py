"""Toxicity by a weighted lexicon of word stems, learned from labelled documents.

Texts are folded first: lower case, look-alike letters of other scripts and digits or signs that stand for
letters become those letters, and everything else becomes a space.  An Aho-Corasick automaton finds all stems
of the lexicon at word starts in one pass.  Matches inside an exception phrase do not count.  The weights of the
distinct stems found, normalised by the text's length, give the score through a logistic curve.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.session import materialize

#: Labelled documents that the lexicon and the curve are fitted on, at most.
TRAINING_DOCUMENTS = 12_000
#: Stems that the driver takes for the lexicon, by default; more are an error, none is left out.
CANDIDATES = 500_000
STEM_LENGTHS = range(3, 11)
#: A stem needs this log ratio of its shares of toxic and clean documents, and this share of toxic documents.
MIN_WEIGHT, MIN_SHARE, MIN_DOCUMENTS = 3.0, 0.004, 4

#: Letters of other scripts, full-width forms aside, that look like the Latin letters below them.
HOMOGLYPHS = str.maketrans("авекмнорстухіјѕԁɡαεικνορτυχ", "abekmhopctyxijsdgaeikvoptux")
#: Digits and signs that stand for letters.
SUBSTITUTES = str.maketrans("013457@$", "oieast" + "as")

#: Phrases in which an otherwise toxic word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "path lose", "sore loser", "scum of the pond")


class _Folding(dict):
    """Character to folded character, filled as characters turn up."""

    def __missing__(self, code: int) -> str:
        letter = chr(code)
        if 0xFF01 <= code <= 0xFF5E:  # full-width forms of ASCII
            letter = chr(code - 0xFEE0)
        letter = letter.lower().translate(HOMOGLYPHS).translate(SUBSTITUTES)
        self[code] = letter if letter.isalpha() else " "
        return self[code]


_FOLDING = _Folding()


def fold(text: str) -> str:
    return text.translate(_FOLDING)


def _stems(text: str) -> set[str]:
    return {word[:n] for word in set(fold(text).split()) for n in STEM_LENGTHS if len(word) >= n}


@dataclass(frozen=True)
class Lexicon:
    """Stem weights, and the bias and slopes of the logistic curve."""

    weights: dict[str, float]
    curve: tuple[float, float, float] = (-4.0, 1.0, 0.0)
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem in self.weights:
            found.add_word(" " + stem, (len(stem), stem))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 1, ""))
        found.make_automaton()
        return found

    def features(self, text: str, automaton: ahocorasick.Automaton) -> tuple[float, float]:
        """Summed weight of the distinct stems in a text, whole and divided by the logarithm of its length."""
        padded = f" {fold(text)} "
        matches = [(end - size, end, stem) for end, (size, stem) in automaton.iter(padded)] if len(automaton) else []
        harmless = [(a, b) for a, b, stem in matches if not stem]
        stems = {stem for a, b, stem in matches if stem and not any(c <= a and b <= d for c, d in harmless)}
        total = sum(self.weights[stem] for stem in stems)
        return total, total / np.log(np.e + len(text) / 500)

    def score(self, features: np.ndarray) -> np.ndarray:
        bias, *slopes = self.curve
        return 1 / (1 + np.exp(-np.clip(bias + features @ np.array(slopes), -30, 30)))


def _fit_curve(features: np.ndarray, labels: np.ndarray, steps: int = 30) -> tuple[float, ...]:
    """Logistic regression with a small penalty, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    weights, penalty = np.zeros(x.shape[1]), np.diag([1e-3, 1e-2, 1e-2])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ weights)
        weights = weights + np.clip(step, -5, 5)
    return tuple(weights.tolist())


def _stem_counts(labelled: DataFrame, toxic: int, wanted: frozenset[str] | None = None) -> DataFrame:
    """In how many documents of a class each stem occurs (only the wanted ones, if given)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(_stems(text) if wanted is None else _stems(text) & wanted)
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["stem", "n"])

    return (labelled.filter(F.col("toxic") == toxic).select("text").mapInArrow(count, "stem string, n long")
            .groupBy("stem").agg(F.sum("n").alias("n")))


def learn_lexicon(documents: DataFrame, labels: DataFrame, held_out: Column, exceptions: tuple[str, ...] = EXCEPTIONS,
                  candidates: int = CANDIDATES) -> Lexicon:
    """Fit a lexicon on documents (doc_id, text) that ``labels`` (doc_id, toxic) marks and ``held_out`` does not exclude.

    At most TRAINING_DOCUMENTS labels are used, chosen by a hash of their id.  Null labels are left out, null texts are empty, and
    long texts are read whole.  Without both classes the lexicon is empty and scores every text below 0.5.  ``exceptions`` are
    phrases in which no word is toxic.  Raises ValueError if more than ``candidates`` stems are frequent in toxic documents.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out)
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    training = materialize(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id"))
    sizes = dict(training.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return Lexicon({}, exceptions=exceptions)
    least = max(MIN_DOCUMENTS, MIN_SHARE * sizes[1])
    in_toxic = dict(_stem_counts(training, 1).filter(F.col("n") >= least).limit(candidates + 1).collect())
    if len(in_toxic) > candidates:
        raise ValueError(f"more than {candidates} stems are frequent in toxic documents")
    in_clean = dict(_stem_counts(training, 0, frozenset(in_toxic)).collect())
    longer = {}
    for stem in sorted(in_toxic, key=lambda s: (in_toxic[s], s)):
        longer[stem[:-1]] = stem  # the most frequent one is set last
    weights: dict[str, float] = {}
    for stem in sorted(in_toxic, key=lambda s: (len(s), s)):
        # Go on to the whole word where nearly all toxic documents with this beginning have it.
        while in_toxic.get(longer.get(stem), 0) >= 0.9 * in_toxic[stem]:
            stem = longer[stem]
        weight = float(np.log((in_toxic[stem] + 0.5) / (sizes[1] + 1)) - np.log((in_clean.get(stem, 0) + 0.5) / (sizes[0] + 1)))
        # A longer stem adds nothing to a beginning of it that is in the lexicon.
        if weight >= MIN_WEIGHT and not any(stem[:n] in weights for n in STEM_LENGTHS if n <= len(stem)):
            weights[stem] = weight
    lexicon = Lexicon(weights, exceptions=exceptions)
    # At most TRAINING_DOCUMENTS rows of three numbers.
    table = training.mapInArrow(_feature_batches(lexicon), "toxic int, total double, density double").toPandas().to_numpy(dtype=float)
    return Lexicon(weights, _fit_curve(table[:, 1:], table[:, 0]), exceptions)


def _feature_batches(lexicon: Lexicon):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            table = np.array([lexicon.features(t.as_py() or "", automaton) for t in batch.column("text")]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(table[:, 0]), pa.array(table[:, 1])], names=["toxic", "total", "density"])

    return measure


def _scoring(lexicon: Lexicon, keep_below: float | None = None):
    """Score the column ``text`` of record batches: append the score, or keep only the rows below a limit."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            table = np.array([lexicon.features(t.as_py() or "", automaton) for t in batch.column("text")]).reshape(-1, 2)
            scores = lexicon.score(table)
            if keep_below is None:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])
            else:
                yield batch.filter(pa.array(scores < keep_below))

    return score


def toxicity_scores(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score) for each document: near 1 for toxic texts, near 0 for others; a null text counts as empty."""
    return documents.select("doc_id", "text").mapInArrow(_scoring(lexicon), "doc_id long, score double")


def without_toxic(documents: DataFrame, lexicon: Lexicon, limit: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that score below ``limit``, with all their columns."""
    return documents.mapInArrow(_scoring(lexicon, limit), documents.schema)
