"""Jobs on what streams keep in their saved state: offsets received, and running counts."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.operators.records import RECORD_ID
from topicflow.plans.sqlparts import DISTINCT_RECORDS
from topicflow.session import is_dir, list_paths, new_work_dir
from topicflow.sources.tables import read_table, table_path
from topicflow.sources.topics import stream_files, stream_table
from topicflow.streaming.runner import BatchSink, run_query, saved_state
from topicflow.streaming.seen_offsets import pass_once, received_ranges

#: Parts in which the audited stream reads its input.
PARTS = 4


def seen_offset_ranges(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Unbroken runs of offsets that a stream has received from each topic partition, and how many records came again.

    Gaps between two ranges are offsets that never arrived.  The stream passes each record on once, to the folder
    ``records`` of the work folder.  With the same ``work_dir``, a later call goes on with what is new in the log.
    """
    work = work_dir or new_work_dir(spark, "seen-offsets")
    sink = BatchSink(spark, f"{work}/records")
    run_query(pass_once(stream_table(spark, tables_dir)), f"{work}/checkpoint", sink=sink)
    return received_ranges(spark, f"{work}/checkpoint")


SEEN_OFFSET_RANGES_SQL = """
WITH r AS (SELECT topic, "partition" AS p, "offset" AS o, COUNT(*) - 1 AS again FROM topic_log GROUP BY ALL),
g AS (SELECT *, o - ROW_NUMBER() OVER (PARTITION BY topic, p ORDER BY o) AS run FROM r)
SELECT topic, p AS "partition", MIN(o) AS first_offset, MAX(o) AS last_offset, SUM(again)::BIGINT AS repeats
FROM g GROUP BY topic, p, run
"""


def _keys_in_parts(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    """Stream of all record ids and keys in several batches, so that it can be stopped between them."""
    columns, path = [*RECORD_ID, "key"], table_path(tables_dir, "topic_log")
    if is_dir(spark, path):
        files = len(list_paths(spark, f"{path}/*.parquet"))
        return stream_table(spark, tables_dir, max_files_per_trigger=-(-files // PARTS) or 1).select(*columns)
    # One file is one batch.
    keys = read_table(spark, tables_dir, "topic_log").select(*columns)
    if not is_dir(spark, f"{work}/keys"):
        keys.repartition(PARTS).write.parquet(f"{work}/keys")
    return stream_files(spark, keys.schema, f"{work}/keys", 1)


def running_state_audit(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running counts per topic and key as a stream has saved them, beside counts of the log itself.

    The stream is stopped after its first batch, goes on from its checkpoint, and ends when all input is read.  The counts come
    from its state store, not from its output.  A difference between the two columns means lost or repeated records.
    """
    work = work_dir or new_work_dir(spark, "state-audit")
    counts = pass_once(_keys_in_parts(spark, tables_dir, work)).groupBy("topic", "key").count()
    query = run_query(counts, f"{work}/checkpoint", fmt="noop", output_mode="update", processing_time="0 seconds", wait=False)
    while query.isActive and not query.recentProgress:
        time.sleep(0.1)
    query.stop()
    run_query(counts, f"{work}/checkpoint", fmt="noop", output_mode="update")
    saved = saved_state(spark, f"{work}/checkpoint", "stateStoreSave").select("key.topic", "key.key", F.col("value.count").alias("saved_count"))
    log = read_table(spark, tables_dir, "topic_log").select(*RECORD_ID, "key").distinct().groupBy("topic", "key").agg(F.count("*").alias("log_count"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
    return saved.unionByName(log, allowMissingColumns=True).groupBy("topic", "key").agg(total("saved_count"), total("log_count"))


RUNNING_STATE_AUDIT_SQL = f"""
SELECT topic, key, COUNT(*)::BIGINT AS saved_count, COUNT(*)::BIGINT AS log_count FROM {DISTINCT_RECORDS} GROUP BY topic, key
"""
