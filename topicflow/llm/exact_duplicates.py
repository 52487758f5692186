"""Exact de-duplication of whole texts with compressed radix tries.

Documents are dealt to tasks by the length and a hash of their text, so equal texts meet, and each
task inserts the full texts into a trie (``radix``).  A text that alone would fill more than
a task's share is first spread over several tasks by document id; what those found is then
added up by the text's digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.radix import EqualStrings
from topicflow.session import materialize

GROUPS = "doc_id long, keep_id long, group_size long, first boolean, text_sha256 string, task int"
OUTPUT_ROWS = 50_000


def _hot_texts(keys: DataFrame, tasks: int) -> DataFrame:
    """Lengths and hashes of texts with more rows than an even share of one task: fewer than ``tasks`` of them."""
    counts = keys.groupBy("length", "hash").agg(F.count("*").alias("rows"))
    share = F.greatest(F.lit(1000), F.ceil(F.lit(keys.count() / tasks)))
    hot = counts.filter(F.col("rows") > share).select("length", "hash", F.ceil(F.col("rows") / share).alias("parts"))
    return keys.sparkSession.createDataFrame(hot.collect(), hot.schema)


def duplicate_groups(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal if their bytes are; a null text counts as empty.  Of each group
    the smallest (or largest) doc_id stays.  If that id is repeated with the same text, one of
    its rows stays.  A null doc_id stays only in a group without other ids.  Other columns are ignored.
    """
    spark = documents.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    text = F.coalesce("text", F.lit(""))
    keyed = documents.select("doc_id", text.cast("binary").alias("text"), F.octet_length(text).alias("length"),
                             F.xxhash64(text).alias("hash"))
    hot = _hot_texts(keyed.select("length", "hash"), tasks)
    # The hot texts number fewer than the tasks, so they may be broadcast.
    parts = keyed.join(F.broadcast(hot), ["length", "hash"], "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.lit(-1)).cast("int"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Parts of a hot text may share a task, where they form one group.  So what is added up are tasks' groups.
        found, task_of, task = EqualStrings(keep), [], TaskContext.get().partitionId()
        for batch in batches:
            columns = batch.to_pydict()
            task_of += [-1 if part < 0 else task for part in columns["part"]]
            for identifier, key in zip(columns["doc_id"], columns["text"], strict=True):
                found.add(key, identifier)
        found.close()
        for at in range(0, len(found.ids), OUTPUT_ROWS):
            span = range(at, min(at + OUTPUT_ROWS, len(found.ids)))
            groups = [found.groups[found.group_of[i]] for i in span]
            yield pa.RecordBatch.from_arrays([
                pa.array([found.ids[i] for i in span], pa.int64()), pa.array([g[0] for g in groups], pa.int64()),
                pa.array([g[2] for g in groups], pa.int64()), pa.array([g[1] == i for i, g in zip(span, groups, strict=True)]),
                pa.array([g[3] for g in groups], pa.string()), pa.array([task_of[i] for i in span], pa.int32()),
            ], names=["doc_id", "keep_id", "group_size", "first", "text_sha256", "task"])

    groups = (parts.select("doc_id", "text", "length", "hash", "part").repartition(tasks, "length", "hash", "part")
              .select("doc_id", "text", "part").mapInArrow(find, GROUPS))
    if not hot.isEmpty():
        groups = materialize(groups)
        whole = (groups.filter("task >= 0").select("text_sha256", "task", "keep_id", "group_size").distinct()
                 .groupBy("text_sha256").agg((F.max if keep == "largest" else F.min)("keep_id").alias("whole_id"),
                                             F.sum("group_size").alias("whole_size")))
        groups = groups.join(F.broadcast(whole), "text_sha256", "left").withColumns({
            "keep_id": F.when(F.col("whole_size").isNull(), F.col("keep_id")).otherwise(F.col("whole_id")),
            "group_size": F.coalesce("whole_size", "group_size")})
    return groups.select("doc_id", "keep_id", "group_size",
                         (F.col("first") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")


def without_duplicates(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """The documents that stay, in the columns of ``documents``; one row for each text."""
    # A key without nulls, by which both the join and the removal of repeated rows are partitioned.
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id")
    stay = duplicate_groups(documents, keep).filter("kept").select(key, F.col("text_sha256").alias("sha"))
    rows = documents.select(F.struct("*").alias("document"), key, F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha"))
    return rows.join(stay, ["id", "sha"], "left_semi").dropDuplicates(["id", "sha"]).select("document.*")
