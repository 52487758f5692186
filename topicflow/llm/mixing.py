"""Mix sources to target weights by repeating and thinning out their documents.

The mix is as large as the input.  Each source has a weight and gets its share of
the whole by weight, but never more than ``MOST_REPEATS`` times its own size; what
that leaves over goes to the other sources, again by weight.  A document appears
floor(rate) times, plus once more with a probability equal to the fraction, where
rate is its source's target over its source's size.  The draw is a hash of the
document's id and a seed, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicflow.llm.hot_keys import join_groups
from topicflow.session import materialize

MOST_REPEATS = 3
#: Seeds that are tried for each source.
DRAWS = 16
#: Up to this many sources, their rates are sent to all executors, and no document is moved.
FEW_SOURCES = 100_000
#: Weights by order of the source's name (code points, null last), repeating.
WEIGHTS = (1, 2, 3)
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, most_repeats: int = MOST_REPEATS, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per source of ``sized`` (source, size): source, source_size and target.

    The targets are the common level times the weight, cut at ``most_repeats``
    times the source's size.  With the sources in order of the level at which
    each reaches its cut, that level is the largest of the quotients (what is left after
    cutting all sources before this one) / (weight of this one and those after it).
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    by_cut = Window.orderBy(F.col("cut") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cut.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cut.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (sources.withColumn("weight", weight)
            .withColumn("cut", F.col("source_size") * most_repeats)
            .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cut").over(before), F.lit(0)))
            .withColumn("level", F.max(F.col("left") / F.sum("weight").over(onward)).over(everything))
            .select("source", "source_size",
                    F.least(F.col("cut").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _copies(seed: Column) -> Column:
    """Copies of a document at its source's rate: floor(rate), and one more with the fraction as its probability."""
    # 53 bits of the hash make a uniform number in [0, 1).
    draw = F.shiftrightunsigned(F.xxhash64(seed, "doc_id"), 11) / F.lit(float(2**53))
    return (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")).cast("long")


def with_rates(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """``documents`` with the columns of their source's row in ``targets``.  Null sources form one source of their own."""
    # Without nulls, so that the join can hash it.
    named = lambda rows: rows.withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    keyed = named(targets).drop("source")
    if targets.count() <= FEW_SOURCES:
        return named(documents).join(F.broadcast(keyed), "source_key").drop("source_key")
    return join_groups(named(documents), keyed, "source_key", "source_rows", documents.count()).drop("source_key")


def mixing_rates(sized: DataFrame, seed: int = 0) -> DataFrame:
    """Per source of ``sized`` (doc_id, source, size): source, source_rows, source_size, target, rate and seed.

    Documents are drawn by a hash of their id and a seed.  Of ``DRAWS`` seeds each source has the one that brings the words taken
    nearest to its target, which matters where a source has few documents.  A source without any words has rate 1.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    rated = materialize(source_targets(sized).withColumn("rate", rate).withColumn("source_rows", F.lit(0).cast("long")))
    seeds = [F.lit(seed * DRAWS + i) for i in range(DRAWS)]
    taken = with_rates(sized, rated).groupBy("source").agg(
        F.count("*").alias("source_rows"), F.first("target").alias("wanted"),
        F.array(*[F.sum(F.col("size") * _copies(s)) for s in seeds]).alias("taken"))
    off = F.transform("taken", lambda words, i: F.struct(F.abs(words - F.col("wanted")).alias("off"), (i + seed * DRAWS).alias("seed")))
    chosen = taken.select(F.col("source").alias("taken_source"), "source_rows", F.array_min(off)["seed"].alias("seed"))
    return materialize(rated.drop("source_rows").join(chosen, F.col("source").eqNullSafe(F.col("taken_source"))).drop("taken_source"))


def with_copies(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """``documents`` (doc_id, source, ...) with the columns of ``rates`` and the number of copies in the mix.

    Rows that repeat a doc_id and source share one draw.
    """
    return with_rates(documents, rates).withColumn("copies", _copies(F.col("seed")))


def mixed_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix, in the columns of ``documents``, each row as often as the mix has it."""
    sized = materialize(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    rows = documents.select("doc_id", "source", F.struct("*").alias("document"))
    copies = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return with_copies(rows, mixing_rates(sized, seed)).select("document", copies).select("document.*")
