"""Publishing streaming results to a topic, and printing them.

``publish_stream`` writes each version of a streaming result (append, update
or complete output) as records to a topic: through Spark's Kafka sink when
``kafka_options`` are given, otherwise as a record folder through the
idempotent ``BatchSink`` (one ``batch=<id>`` folder per batch, written once).
``to_console`` prints each batch (new rows, or the whole running result).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicflow.operators.records import to_records
from topicflow.streaming.runner import BatchSink, run_query


#: Offsets of one batch, of which there can be 2**27.
BATCH_OFFSETS = 1 << 36


def as_records(df: DataFrame, key: Column, value: Column, topic: str, batch_id: int) -> DataFrame:
    """Rows of one batch as records of ``topic``, partition 0.

    Offsets are unique and rise from batch to batch: each task numbers its rows from the
    number of rows in the tasks before it.  ``df`` should be persisted, since it is counted first.
    """
    # The upper bits of the id are the task's number, the lower 33 the row's.
    rows = to_records(df, key, value, topic, F.lit(0)).withColumn("id", F.monotonically_increasing_id())
    task = F.shiftright("id", 33)
    starts, start = [], batch_id * BATCH_OFFSETS
    for number, count in sorted(rows.groupBy(task).count().collect()):  # one row per task
        starts.append((number, start))
        start += count
    bases = F.broadcast(df.sparkSession.createDataFrame(starts, "task long, start long"))
    return rows.join(bases, task == F.col("task")).select(
        "key", "value", "topic", "partition",
        (F.col("start") + F.col("id").bitwiseAND((1 << 33) - 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(1).alias("timestampType"))


def print_rows(df: DataFrame) -> None:
    """Print every row from the task that holds it; nothing passes through the driver."""
    def show(rows: Iterable[Row]) -> None:
        for row in rows:
            print(*row, sep="\t")

    df.foreachPartition(show)


def publish_stream(df: DataFrame, topic: str, checkpoint: str, key: Callable[[], Column], value: Callable[[], Column],
                   path: str | None = None, kafka_options: dict | None = None, output_mode: str = "append",
                   **run_args) -> StreamingQuery:
    """Write every batch of a streaming result to ``topic`` with a checkpoint.

    ``key`` and ``value`` build the record columns from the result's columns.
    """
    if kafka_options is not None:
        shaped = df.select(key().cast("string").alias("key"), value().cast("string").alias("value"),
                           F.lit(topic).alias("topic"))
        return run_query(shaped, checkpoint, fmt="kafka", output_mode=output_mode, options=kafka_options, **run_args)
    if path is None:
        raise ValueError("give path or kafka_options")
    sink = BatchSink(df.sparkSession, path, lambda b, i: as_records(b, key(), value(), topic, i), persist=True)
    return run_query(df, checkpoint, sink=sink, output_mode=output_mode, **run_args)


def to_console(df: DataFrame, checkpoint: str, output_mode: str = "append", **run_args) -> StreamingQuery:
    """Print every row of each batch: the new rows, or the whole running result."""
    return run_query(df, checkpoint, sink=lambda batch, batch_id: print_rows(batch), output_mode=output_mode, **run_args)
