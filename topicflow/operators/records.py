"""Record-level projections: de-duplication, decoding, stamping and listing.

A record is identified by (topic, partition, offset).  Landed logs may carry
exact copies of a record (a replayed landing batch); ``distinct_records`` keeps
one.  Because repeated rows of one id are copies, a ``distinct`` over the
projected columns is the same as keeping one row per id, and it plans as a
hash aggregate with every column as grouping key (a ``first()`` over binary
columns would force a sort-based aggregate).  Copies collapse map-side before
the shuffle, and the shuffle hashes the whole row, so it stays even when one
key or partition is hot.  Callers project only the columns later steps use.
``replay_duplicate_report`` is the check that repeated rows really are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.functions.codecs import text
from topicflow.functions.timecols import time_of_day, truncate_ms

RECORD_ID = ["topic", "partition", "offset"]

TIMESTAMP_TYPE_NAMES = {0: "CreateTime", 1: "LogAppendTime", -1: "NoTimestampType"}


# Session setting: "true" declares that record tables hold no repeated record
# ids (e.g. the cleaned table written by the log ingestion job), so reports
# skip the de-duplication shuffle.
DEDUPLICATED_CONF = "topicflow.records.deduplicated"


def records_are_distinct(spark) -> bool:
    return str(spark.conf.get(DEDUPLICATED_CONF, "false")).lower() == "true"


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset), for tables whose repeated ids are copies.

    Returns the input unchanged when the session declares record tables
    de-duplicated (``topicflow.records.deduplicated=true``).
    """
    if records_are_distinct(records.sparkSession):
        return records
    return records.distinct()


def timed(records: DataFrame) -> DataFrame:
    """Records that carry a real time (timestampType 0 or 1)."""
    return records.where(F.col("timestampType").isin(0, 1))


def to_records(df: DataFrame, key: Column | None, value: Column, topic: Column | str | None = None,
               partition: Column | None = None) -> DataFrame:
    """Shape rows into outgoing records: binary key and value, optional topic and partition.

    Numbers go through ``string`` before ``binary`` (ANSI mode refuses a direct
    cast from bigint to binary).
    """
    cols = [(key.cast("string").cast("binary") if key is not None else F.lit(None).cast("binary")).alias("key"),
            value.cast("string").cast("binary").alias("value")]
    if topic is not None:
        cols.append((F.lit(topic) if isinstance(topic, str) else topic).alias("topic"))
    if partition is not None:
        cols.append(partition.cast("int").alias("partition"))
    return df.select(*cols)


def decode_strings(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (invalid bytes replaced), metadata dropped."""
    return records.select(text("key").alias("key"), text("value").alias("value"))


def timestamp_type_name(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return (F.when(col == 0, F.lit(TIMESTAMP_TYPE_NAMES[0]))
            .when(col == 1, F.lit(TIMESTAMP_TYPE_NAMES[1]))
            .when(col == -1, F.lit(TIMESTAMP_TYPE_NAMES[-1])))


def describe_timestamps(records: DataFrame) -> DataFrame:
    """Topic, partition, offset, key text, timestamp type name and UTC time of day."""
    return records.select("topic", "partition", "offset", text("key").alias("key"),
                          timestamp_type_name("timestampType").alias("timestamp_type"),
                          time_of_day("timestamp").alias("time"))


def stamp_records(messages: DataFrame, topics: DataFrame, created: str = "created",
                  arrived: str = "arrived") -> DataFrame:
    """Timestamp and type that each topic's policy gives a message.

    Log-append topics take the arrival time (type 1); create-time topics keep
    the sender's creation time, or the arrival time when it is missing (type 0).
    Times are cut to whole milliseconds.  Messages of unknown topics are dropped.
    ``topics`` is a dimension table with one row per topic; it is joined by
    broadcast (its size is the number of topics, not the data).
    """
    pol = F.broadcast(topics.select("topic", "timestamp_policy"))
    log_append = F.col("timestamp_policy") == "LogAppendTime"
    return (messages.join(pol, "topic")
            .withColumn("timestamp", truncate_ms(F.when(log_append, F.col(arrived))
                                                 .otherwise(F.coalesce(F.col(created), F.col(arrived)))))
            .withColumn("timestampType", F.when(log_append, 1).otherwise(0).cast("int"))
            .drop("timestamp_policy"))


def dump_records(records: DataFrame, partitions: int) -> DataFrame:
    """Records with the read task that holds them, one task per topic partition.

    ``repartitionById`` sends topic partition p to task p, as the Kafka source
    does, so ``spark_partition`` equals ``partition``.
    """
    return (records.repartitionById(partitions, F.col("partition"))
            .select(F.spark_partition_id().alias("spark_partition"), "topic", "partition", "offset",
                    text("key").alias("key"), text("value").alias("value")))


def gate_partitions(records: DataFrame, accept=lambda p: p % 2 == 0) -> DataFrame:
    """Keep whole topic partitions that ``accept`` (a Column predicate) admits."""
    return records.where(accept(F.col("partition")))
