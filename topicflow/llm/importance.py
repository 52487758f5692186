"""Importance resampling: choose the documents that look most like a target text.

Two generative models give the probability of hashed word n-grams (single tokens and pairs), one of
the target documents and one of all raw documents.  A document's importance is the ratio of its
probabilities, as a logarithm.  Adding Gumbel noise and taking the k largest draws k documents
without replacement, with probabilities in proportion to the importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.shingles import text_bytes, text_parts, text_slices, word_hashes
from topicflow.session import materialize

#: Hash buckets of each model.
BUCKETS = 10_000
#: N-grams' worth of the raw model that the target model starts from, so that rare buckets say little.
PRIOR = 100_000.0

_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
#: White space; letters, digits and all non-ASCII bytes; other marks.
_CLASSES = np.full(256, 2, dtype=np.uint8)
_CLASSES[[9, 10, 11, 12, 13, 32]] = 0
_CLASSES[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = 1
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _ngram_buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slice by slice, the bucket of each n-gram and the row of the text that has it."""
    data, starts = text_bytes(column)
    for a, b in text_slices(starts):
        last = np.zeros(0, dtype=np.uint64)  # the token before the part, if the text is hashed in parts
        for part in text_parts(data[starts[a]:starts[b]]):
            edges = starts[a:b + 1] - starts[a] if b - a > 1 else np.array([0, len(part)])
            tokens, firsts = word_hashes(part, edges, _VALUES, _CLASSES)
            owner = np.repeat(np.arange(b - a), np.diff(firsts))
            joined, owners = np.concatenate([last, tokens]), np.concatenate([np.zeros(len(last), dtype=np.int64), owner])
            pairs = ((joined[:-1] * _PAIR) ^ joined[1:]) * _PAIR
            same = owners[1:] == owners[:-1]
            hashes = np.concatenate([tokens, pairs[same]])
            last = joined[-1:]
            yield ((hashes >> np.uint64(20)) % np.uint64(BUCKETS)).astype(np.int64), a + np.concatenate([owner, owners[1:][same]])


def bucket_counts(documents: DataFrame) -> np.ndarray:
    """How many n-grams of the column ``text`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for buckets, _ in _ngram_buckets(batch.column("text")):
                counts += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "n"])

    summed = documents.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS)
    counts[summed["bucket"]] = summed["n"]
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Logarithm of target over raw probability for each bucket, from the counts of both."""
    share = (raw + 1) / (raw.sum() + BUCKETS)
    return np.log((target + PRIOR * share) / (target.sum() + PRIOR)) - np.log(share)


def log_importance(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """(doc_id, log_importance): the sum of the log ratios of a document's n-grams; 0 for a null or empty text."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(batch.num_rows)
            for buckets, owner in _ngram_buckets(batch.column("text")):
                total += np.bincount(owner, weights=ratios[buckets], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total)], names=["doc_id", "log_importance"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, log_importance double")


def kth_largest(rows: DataFrame, column: str, k: int, bins: int = 1000) -> float:
    """The k-th largest value of a column without nulls, from counts in ever narrower ranges."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        inside = rows.filter(F.col(column).between(low, high))
        place = F.least(F.floor((F.col(column) - low) / ((high - low) / bins)), F.lit(bins - 1))
        for _, least, most, count in sorted(inside.groupBy(place.alias("place")).agg(
                F.min(column), F.max(column), F.count("*")).collect(), reverse=True):
            if above + count >= k:
                low, high = least, most
                break
            above += count
    return low


def resampled(documents: DataFrame, target: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """One row per document: doc_id, log_importance, draw (with Gumbel noise) and kept, true for the k largest draws.

    ``target`` holds the target documents in its column text; without any text there, all documents are alike.
    The noise is a hash of doc_id and the seed, so reruns agree and rows that repeat an id and a text
    tie; rows that tie with the k-th are kept too.  With k at or above the number of rows, all are kept.
    Columns other than doc_id and text are ignored.
    """
    scored = log_importance(documents, log_ratios(bucket_counts(target), bucket_counts(documents)))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / F.lit(float(2**53))
    drawn = materialize(scored.withColumn("draw", F.col("log_importance") - F.log(-F.log(uniform))))
    if k <= 0 or drawn.isEmpty():
        return drawn.withColumn("kept", F.lit(False))
    least = kth_largest(drawn, "draw", min(k, drawn.count()))
    return drawn.withColumn("kept", F.col("draw") >= least)
