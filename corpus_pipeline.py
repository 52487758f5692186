"""Prepare the table ``documents`` for training: filter, de-duplicate, mix and pack.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  ``run`` writes what a stage
returns as Parquet and reads it again as the next stage's docs.  All stages but the last return the columns
of ``documents``.

A null text counts as empty; of the empty ones, one document stays.  Long texts are worked on whole.  Rows that repeat a doc_id count as
one document where near duplicates are dropped, and a null doc_id is kept there.  Other columns pass through.  No documents give no places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm import exact_duplicates, mixing, near_duplicates, toxicity
from topicflow.llm.jobs import packed_tokens
from topicflow.session import new_work_dir
from topicflow.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5; the lexicon is learned from the labels in ``tables_dir``."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return toxicity.without_toxic(docs, toxicity.learn_lexicon(docs, labels, F.lit(False)))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_duplicates.without_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that hangs together by near-duplicate links."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated and thinned out until the sources have their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences, one row per piece."""
    return packed_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``tables_dir`` and return what the last one makes."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return STAGES[-1][1](spark, docs, tables_dir)
