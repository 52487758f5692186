"""Routing of outgoing records to topic partitions, and publishing them.

* ``route_by_key``: an explicit partition wins; otherwise the key hash picks the
  partition; a keyless record hashes its value, and goes to partition 0 when
  that is null too.
* ``route_to_partition``: every record to one caller-chosen partition.
* ``route_by_topic``: keyless records to a one-partition topic per value
  (e.g. ``ticks.<SYMBOL>``).

Rows whose topic is unknown or whose requested partition is out of range are
rejected with a reason instead of being published.  The topics table is a
dimension (one row per topic) and is joined by broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.functions.hashing import key_partition
from topicflow.operators.scans import numbered


def route_by_key(outgoing: DataFrame, topics: DataFrame, key: str = "key", value: str = "value",
                 requested: str | None = "partition") -> DataFrame:
    """Add ``partition`` (routed) and ``reject_reason`` (null when accepted).

    Keys and values are hashed as their UTF-8 bytes, exactly as given.
    """
    dims = F.broadcast(topics.select("topic", F.col("partitions").alias("__n")))
    if requested:
        df = outgoing.withColumnRenamed(requested, "__requested")
    else:
        df = outgoing.withColumn("__requested", F.lit(None).cast("int"))
    df = df.join(dims, "topic", "left")
    n, req = F.col("__n"), F.col("__requested")
    hashed = (F.when(F.col(key).isNotNull(), key_partition(F.col(key), n))
              .when(F.col(value).isNotNull(), key_partition(F.col(value), n))
              .otherwise(F.lit(0)))
    reason = (F.when(n.isNull(), F.lit("unknown_topic"))
              .when(req.isNotNull() & ((req < 0) | (req >= n)), F.lit("partition_out_of_range")))
    return (df.withColumn("reject_reason", reason)
            .withColumn("partition", F.when(F.col("reject_reason").isNull(), F.coalesce(req, hashed)).cast("int"))
            .drop("__n", "__requested"))


def route_to_partition(outgoing: DataFrame, partition: int, partitions: int) -> DataFrame:
    """Every record to ``partition``; raises before anything is written if it is out of range."""
    if partition < 0 or partition >= partitions:
        raise ValueError(f"partition {partition} is outside 0..{partitions - 1}")
    return outgoing.withColumn("partition", F.lit(partition).cast("int"))


def route_by_topic(outgoing: DataFrame, topic: Column) -> DataFrame:
    """Keyless records to the one-partition topic named by ``topic``."""
    return (outgoing.withColumn("topic", topic)
            .withColumn("key", F.lit(None).cast("binary"))
            .withColumn("partition", F.lit(0)))


def with_offsets(records: DataFrame, log_ends: Mapping[tuple[str, int], int], bucket: Column, order: Sequence[str]) -> DataFrame:
    """Give the records of one append their offsets: without gaps from the log end of their partition on, by ``bucket`` and then ``order``.

    ``log_ends`` has the next free offset by topic and partition; a partition that is not in it is empty.  There
    is one entry per topic partition, so it is broadcast.
    """
    ends = records.sparkSession.createDataFrame([(*place, end) for place, end in log_ends.items()], "topic string, partition int, __end long")
    rows = numbered(records, ["topic", "partition"], bucket, order, "__number")
    return (rows.join(F.broadcast(ends), ["topic", "partition"], "left")
            .withColumn("offset", F.coalesce("__end", F.lit(0)) + F.col("__number")).drop("__end", "__number"))


def publish_files(records: DataFrame, path: str, partition_cols=("topic", "partition"),
                  mode: str = "append") -> None:
    """Publish records as a topic table: Parquet partitioned by topic and partition.

    The ``REBALANCE`` hint clusters rows by their output folder, so each folder
    gets few files, while adaptive execution splits a hot folder over several
    tasks and merges small ones; the ``partitionBy`` layout lets readers prune
    whole topics and partitions.  Use ``publish_kafka`` to send the same rows
    to a broker instead.
    """
    cols = list(partition_cols)
    records.hint("rebalance", *cols).write.mode(mode).partitionBy(*cols).parquet(path)


def publish_kafka(records: DataFrame, kafka_options: dict) -> None:
    """Publish records through Spark's Kafka sink (key, value, topic, partition columns)."""
    cols = [c for c in ("key", "value", "topic", "partition") if c in records.columns]
    records.select(*cols).write.format("kafka").options(**kafka_options).save()
