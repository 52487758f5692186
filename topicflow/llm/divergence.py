"""Quality rules that compare a document's histograms with those of its language.

Two histograms per document: characters by class, and words by which of the
common function words they are.  Each is held against the same histogram of the
language, by Jensen-Shannon distance (0 to 1).  Tables of items, runs of symbols and
shouting lie far from running text.  Short documents have unsteady histograms, so each
comparison has a least length below which it passes.

A language's reference is given as a table of texts, or else made of the documents that pass the simple rules on length
and repetition.  With little text, a few odd documents would be their own reference; such a language is compared with the
characters of all languages together, and not by words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"

#: Function words of English, German, French and Spanish.
COMMON_WORDS = [
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "was", "with", "be", "by", "on", "this", "are",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "dem", "nicht", "ein", "eine",
    "de", "la", "le", "et", "les", "un", "une", "du", "que", "est", "pour", "qui", "dans", "par",
    "el", "en", "y", "los", "del", "se", "las", "por", "con", "para", "al", "es",
]

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Documents below these lengths pass the comparison of the histogram.
CLASS_MIN_CHARS = 100
COMMON_MIN_WORDS = 50
#: Words of reference text that a language needs.
MIN_REFERENCE_WORDS = 20_000
MAX_CLASS_DISTANCE = 0.25
MAX_COMMON_DISTANCE = 0.27


def _repeated_window_words(hashes: Column) -> Column:
    """Words covered by three-word windows that occur more than once.

    ``hashes`` has the hash of each window in order.  Sorted with their places, equal windows
    stand side by side; the places of those that have an equal neighbour, in order,
    cover three words each, less the overlap with the next.
    """
    def neighbour_equal(ordered: Column, entry: Column, i: Column) -> Column:
        near = [F.coalesce(F.get(ordered, j)["hash"] == entry["hash"], F.lit(False)) for j in (i - 1, i + 1)]
        return near[0] | near[1]

    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    # let(x, f) computes x once: the one element of a one-element array.
    let = lambda value, f: F.get(F.transform(F.array(value), f), 0)
    places = let(placed, lambda o: F.sort_array(
        F.transform(F.filter(o, lambda e, i: neighbour_equal(o, e, i)), lambda e: e["place"])))
    covered = let(places, lambda p: F.aggregate(
        F.transform(p, lambda at, i: F.coalesce(F.least(F.get(p, i + 1) - at, F.lit(3)), F.lit(3))),
        F.lit(0), lambda total, n: total + n))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered)


def text_measures(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, lang, word and line counts, and the two histograms.  A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    split = documents.select("doc_id", "lang", text.alias("text"),
                             F.array_remove(F.split(text, SPACE), "").alias("words"),
                             F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER)).alias("lines"))
    words = F.col("words")
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    counted = split.select(
        "doc_id", "lang", "words", windows.alias("windows"), F.length("text").alias("chars"),
        F.length(F.array_join(words, "")).alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("upper"),
        F.regexp_count("text", F.lit(r"[0-9]")).alias("digits"),
        F.regexp_count("text", F.lit(r"[.,;:!?'\"()-]")).alias("marks"),
        F.filter(words, lambda w: w.isin(COMMON_WORDS)).alias("common"))
    others = F.col("word_chars") - F.col("upper") - F.col("digits") - F.col("marks") - F.col("n_symbols")
    classes = [F.col("chars") - F.col("word_chars"), F.col("upper"), F.col("digits"), F.col("marks"), F.col("n_symbols"), others]
    common = F.concat(F.transform(F.array(*map(F.lit, COMMON_WORDS)),
                                  lambda w: F.size("common") - F.size(F.array_remove("common", w))),
                      F.array(F.size("words") - F.size("common")))
    return counted.select(
        "doc_id", "lang", "chars", F.size("words").cast("long").alias("n_words"), F.col("word_chars").cast("long"),
        F.col("n_symbols").cast("long"), F.col("n_dup_lines").cast("long"),
        _repeated_window_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        F.array(*classes).cast("array<long>").alias("classes"), common.cast("array<long>").alias("common"))


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda n: F.when(total > 0, n / total).otherwise(0.0))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of equal length that each sum to 1: 0 if equal, 1 if disjoint."""
    term = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: (term(a, (a + b) / 2) + term(b, (a + b) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def language_references(measures: DataFrame) -> DataFrame:
    """Both histograms summed over all documents of each language (null is a language of its own)."""
    sums = [F.array(*[F.sum(F.get(name, F.lit(i))) for i in range(size)]).alias(f"{name}_reference")
            for name, size in (("classes", 6), ("common", len(COMMON_WORDS) + 1))]
    return measures.groupBy(F.col("lang").alias("reference_lang")).agg(
        *sums, F.sum("chars").alias("all_chars"), F.sum("n_words").alias("all_words"))


def _with_references(measures: DataFrame, references: DataFrame) -> DataFrame:
    """``measures`` with the reference of their language if that has enough text, or else the characters of all languages."""
    references = materialize(references)
    whole = references.agg(*[F.sum(F.get("classes_reference", F.lit(i))) for i in range(6)], F.sum("all_chars")).first()
    *classes, chars = [n or 0 for n in whole]
    enough = references.filter(F.col("all_words") >= MIN_REFERENCE_WORDS)
    joined = measures.join(enough, F.col("lang").eqNullSafe(F.col("reference_lang")), "left")
    return joined.withColumns({
        "classes_reference": F.coalesce("classes_reference", F.array(*[F.lit(n).cast("long") for n in classes])),
        "all_chars": F.coalesce("all_chars", F.lit(chars).cast("long"))})


def judged_documents(documents: DataFrame, references: DataFrame | None = None) -> DataFrame:
    """One row per document: its measures, base_failed, both distances and whether it is kept.

    base_failed: fewer than MIN_WORDS words, or more than half of the words in repeated
    three-word windows.  common_distance is null where the language has too little reference text.  ``references`` has running text
    (text, lang) to compare with; by default that is what passes the base rules here.

    Only doc_id, text and lang are read; other columns are ignored.  A null text counts as empty, rows that repeat are judged
    each, long texts are read whole, and no rows give no rows.
    """
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    measures = materialize(text_measures(documents))
    running = measures.filter(~base_failed) if references is None else text_measures(references.withColumn("doc_id", F.lit(None)))
    joined = _with_references(measures, language_references(running))
    totals = {"classes": "chars", "common": "n_words", "classes_reference": "all_chars", "common_reference": "all_words"}
    shares = joined.select("*", *[_shares(F.col(c), F.col(total)).alias(f"{c}_share") for c, total in totals.items()])
    far = shares.select("*", js_distance(F.col("classes_share"), F.col("classes_reference_share")).alias("class_distance"),
                        F.when(F.col("common_reference").isNotNull(), js_distance(F.col("common_share"), F.col("common_reference_share"))).alias("common_distance"))
    strange = (((F.col("class_distance") > MAX_CLASS_DISTANCE) & (F.col("word_chars") >= CLASS_MIN_CHARS))
               | (F.coalesce(F.col("common_distance") > MAX_COMMON_DISTANCE, F.lit(False)) & (F.col("n_words") >= COMMON_MIN_WORDS)))
    return far.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                      base_failed.alias("base_failed"), "class_distance", "common_distance",
                      (~base_failed & ~strange).alias("kept"))
