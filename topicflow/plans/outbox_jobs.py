"""Publishing an application's outbox to topics.

Outbox rows are routed (``operators.routing``), written as a topic table
partitioned by topic and partition, and read back.  Rejected rows (unknown
topic, partition out of range) are set aside with a reason.  The exactly-once
job runs as a stream over the outbox with a checkpoint: message ids are
de-duplicated in streaming state and each micro-batch is written once
(``BatchSink``), so stops and restarts neither lose nor repeat a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from topicflow.functions.codecs import text
from topicflow.functions.timecols import diff_ms, utc_date
from topicflow.operators.diagnostics import partition_range, partition_sizes
from topicflow.operators.records import RECORD_ID
from topicflow.operators.records import stamp_records as stamp
from topicflow.operators.routing import publish_files, route_by_key, route_to_partition, with_offsets
from topicflow.plans.sqlparts import murmur2_ctes
from topicflow.schemas import PUBLISHED, RECORD
from topicflow.session import materialize, new_work_dir
from topicflow.sources.tables import read_table
from topicflow.sources.topics import Positions, stream_files, stream_table, unread
from topicflow.streaming.readers import commit_positions, next_positions
from topicflow.streaming.runner import BatchSink, run_query


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbox rows with retried sends collapsed.  Rows sharing a msg_id are
    identical, so ``distinct`` keeps one per message and plans as a hash
    aggregate (``first()`` over the string columns would need a sort)."""
    return read_table(spark, tables_dir, "outbox").distinct()


def outbox_latency_summary(spark: SparkSession, tables_dir: str, slow_minutes: int = 10) -> DataFrame:
    """Per topic and UTC day of arrival: messages, messages with a creation time,
    mean and largest creation-to-arrival latency, and slow messages."""
    m = _messages(spark, tables_dir).withColumn("__lat", diff_ms("arrived", "created"))
    return (m.groupBy("topic", utc_date("arrived").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count("created").alias("with_created"),
                 F.avg("__lat").alias("mean_latency_ms"), F.max("__lat").alias("max_latency_ms"),
                 F.count(F.when(F.col("__lat") > slow_minutes * 60_000, 1)).alias("slow")))


OUTBOX_LATENCY_SUMMARY_SQL = """
WITH m AS (SELECT DISTINCT * FROM outbox),
l AS (SELECT *, epoch_ms(arrived) - epoch_ms(created) AS lat FROM m)
SELECT topic, CAST(timezone('UTC', arrived) AS DATE) AS day, COUNT(*)::BIGINT AS messages, COUNT(created)::BIGINT AS with_created,
       AVG(lat) AS mean_latency_ms, MAX(lat)::BIGINT AS max_latency_ms,
       COUNT(*) FILTER (WHERE lat > 600000)::BIGINT AS slow
FROM l GROUP BY ALL
"""


def stamp_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timestamp and timestamp type each message gets under its topic's policy."""
    return (stamp(_messages(spark, tables_dir), read_table(spark, tables_dir, "topics"))
            .select("msg_id", "topic", "timestamp", "timestampType"))


STAMP_RECORDS_SQL = """
WITH m AS (SELECT DISTINCT * FROM outbox)
SELECT m.msg_id, m.topic,
       timezone('UTC', make_timestamp((epoch_us(CASE WHEN t.timestamp_policy = 'LogAppendTime' THEN m.arrived
                                     ELSE COALESCE(m.created, m.arrived) END) // 1000) * 1000)) AS "timestamp",
       (CASE WHEN t.timestamp_policy = 'LogAppendTime' THEN 1 ELSE 0 END)::INT AS "timestampType"
FROM m JOIN topics t ON t.topic = m.topic
"""


def _as_records(routed: DataFrame) -> DataFrame:
    return routed.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                         "topic", "partition")


def publish_outbox(spark: SparkSession, outbox: DataFrame, topics: DataFrame, topic_path: str,
                   rejected_path: str) -> None:
    """Route every outbox row and publish it; rejected rows go to ``rejected_path``."""
    routed = route_by_key(outbox, topics).persist()
    try:
        (routed.where(F.col("reject_reason").isNotNull()).drop("partition")
         .write.mode("append").parquet(rejected_path))
        publish_files(_as_records(routed.where(F.col("reject_reason").isNull())), topic_path)
    finally:
        routed.unpersist()


def publish_outbox_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all outbox rows (retries included) routed by key hash or requested
    partition, read the topics back as a stream from the earliest record, and
    count records per topic partition (zeros included)."""
    work = new_work_dir(spark, "outbox-publish")
    topics = read_table(spark, tables_dir, "topics")
    publish_outbox(spark, read_table(spark, tables_dir, "outbox"), topics, f"{work}/topic", f"{work}/rejected")
    back = stream_files(spark, PUBLISHED, f"{work}/topic")
    counts = back.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"))
    sink = BatchSink(spark, f"{work}/counts")
    run_query(counts, f"{work}/checkpoint", sink=sink, output_mode="complete")
    got = sink.latest()
    if got is None:  # no record was accepted
        return spark.createDataFrame([], "topic string, partition int, records bigint")
    # Every partition of each topic that accepted a record, zeros included.
    accepted = topics.join(got.select("topic").distinct(), "topic", "left_semi").select("topic", "partitions")
    return (partition_range(accepted).drop("partitions").join(got, ["topic", "partition"], "left")
            .select("topic", "partition", F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records")))


_ROUTED_CTE = f"""o AS (SELECT o.*, t.partitions FROM outbox o JOIN topics t ON t.topic = o.topic
      WHERE o."partition" IS NULL OR (o."partition" >= 0 AND o."partition" < t.partitions)),
hk AS (SELECT encode(key) AS k FROM o UNION SELECT encode(value) FROM o),
{murmur2_ctes("hk", "k")},
routed AS (SELECT o.*, COALESCE(o."partition", CASE
              WHEN o.key IS NOT NULL THEN (SELECT (hash & 2147483647) % o.partitions FROM mh_out WHERE mh_out.k = encode(o.key))
              WHEN o.value IS NOT NULL THEN (SELECT (hash & 2147483647) % o.partitions FROM mh_out WHERE mh_out.k = encode(o.value))
              ELSE 0 END)::INT AS p FROM o)"""

PUBLISH_OUTBOX_BY_KEY_SQL = f"""
WITH {_ROUTED_CTE},
c AS (SELECT topic, p, COUNT(*) AS n FROM routed GROUP BY ALL),
g AS (SELECT topic, UNNEST(range(partitions)) AS p FROM topics WHERE topic IN (SELECT topic FROM routed))
SELECT g.topic, g.p::INT AS "partition", COALESCE(c.n, 0)::BIGINT AS records
FROM g LEFT JOIN c ON c.topic = g.topic AND c.p = g.p
"""


def publish_to_partition(spark: SparkSession, tables_dir: str, topic: str = "plain-text", partition: int = 0) -> DataFrame:
    """Publish every outbox row of ``topic`` (retries included) to one partition,
    ignoring keys; fails before writing when the partition is out of range."""
    topics = read_table(spark, tables_dir, "topics").where(F.col("topic") == topic)
    n_rows = topics.select("partitions").collect()  # one row: the topic's partition count
    if not n_rows:
        raise ValueError(f"unknown topic {topic}")
    n = n_rows[0][0]
    rows = read_table(spark, tables_dir, "outbox").where(F.col("topic") == topic)
    pinned = route_to_partition(rows.drop("partition"), partition, n)
    work = new_work_dir(spark, "pinned")
    publish_files(_as_records(pinned), f"{work}/topic")
    back = spark.read.schema(PUBLISHED).parquet(f"{work}/topic")
    return (partition_sizes(back, topics.select("topic", "partitions"))
            .select("partition", "records"))


PUBLISH_TO_PARTITION_SQL = """
WITH n AS (SELECT COUNT(*) AS c FROM outbox WHERE topic = 'plain-text'),
g AS (SELECT UNNEST(range(partitions)) AS p FROM topics WHERE topic = 'plain-text')
SELECT p::INT AS "partition", (CASE WHEN p = 0 THEN (SELECT c FROM n) ELSE 0 END)::BIGINT AS records FROM g
"""


def outbox_exactly_once_publish(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish each outbox msg_id once, across stops and restarts.

    The outbox is read as a stream with a checkpoint; ``dropDuplicates`` on
    msg_id keeps the ids already seen in checkpointed state, and every batch
    is written once by an idempotent sink, rejected rows with their reason to a
    folder of their own.  Run it again with the same ``work_dir`` to resume.
    """
    work = work_dir or new_work_dir(spark, "outbox-once")
    topics = read_table(spark, tables_dir, "topics")
    src = stream_table(spark, tables_dir, "outbox", max_files_per_trigger=max_files_per_trigger)

    rejected = BatchSink(spark, f"{work}/rejected")

    def write_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        routed = route_by_key(batch, topics).select("msg_id", "topic", "partition", "key", "value", "reject_reason")
        rejected(routed.where(F.col("reject_reason").isNotNull()), batch_id)
        return routed.where(F.col("reject_reason").isNull()).drop("reject_reason")

    sink = BatchSink(spark, f"{work}/published", write_batch, persist=True)
    run_query(src.dropDuplicates(["msg_id"]), f"{work}/checkpoint", sink=sink)
    return sink.read_all().select("msg_id", "topic", "partition", "key", "value")


OUTBOX_EXACTLY_ONCE_PUBLISH_SQL = f"""
WITH {_ROUTED_CTE.replace("FROM outbox o JOIN", "FROM (SELECT DISTINCT * FROM outbox) o JOIN")}
SELECT msg_id, topic, p AS "partition", key, value FROM routed
"""


def publish_and_follow_outbox(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append the outbox to its topics day by day, with a reader that goes on where it stopped after each day.

    Each day's messages become whole records: routed, stamped by their topic's policy, and numbered from the end of
    their partition's log on, in order of arrival.  After a day's append, the reader takes what lies behind its positions and
    commits new ones.  The result is what it read, with the day on which it did.

    In the work folder, ``topic`` has the records, ``rejected`` the messages without a valid topic or partition and the reason, ``read`` what the
    reader took and ``positions`` where it stood after each day.  With the same ``work_dir``, a call that was stopped goes on, and no step is repeated.
    """
    work = work_dir or new_work_dir(spark, "publish-follow")
    topics = read_table(spark, tables_dir, "topics")
    day = utc_date("arrived")
    routed = materialize(route_by_key(_messages(spark, tables_dir), topics).withColumn("batch_date", day))
    reject = BatchSink(spark, f"{work}/rejected")
    reject(routed.where("reject_reason is not null").drop("partition", "batch_date"), 0)
    accepted = stamp(routed.where("reject_reason is null"), topics).select(
        "batch_date", "topic", "partition", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        "timestamp", "timestampType", "arrived", "msg_id")

    counts = {row["topic"]: row["partitions"] for row in topics.collect()}  # one row per topic
    log_end = next_positions(read_table(spark, tables_dir, "topic_log").select(*RECORD_ID), counts)
    position = log_end
    schema = StructType([*RECORD.fields, StructField("batch_date", DateType())])
    publish = BatchSink(spark, f"{work}/topic", partition_by=("topic", "partition"))
    read, commit = BatchSink(spark, f"{work}/read"), BatchSink(spark, f"{work}/positions")
    days = [row[0] for row in accepted.select("batch_date").distinct().orderBy("batch_date").collect()]
    for number, date in enumerate(days):
        records = with_offsets(accepted.where(F.col("batch_date") == date), log_end, F.date_trunc("minute", "arrived"), ["arrived", "msg_id"])
        publish(records.select(schema.fieldNames()), number)
        log_end = _moved(log_end, spark.read.schema(schema).parquet(publish.batch_path(number)))
        # The reader looks at the whole topic, not only at what this day has added.
        read(publish.read_all(schema).where(unread(position)).select(RECORD.fieldNames()).withColumn("batch_date", F.lit(date)), number)
        position = _moved(position, spark.read.schema(schema).parquet(read.batch_path(number)))
        commit(spark.createDataFrame([(*place, offset) for place, offset in position.items()], "topic string, partition int, next_offset long"), number)
    got = read.read_all(schema) if days else spark.createDataFrame([], schema)
    return got.select("batch_date", *RECORD_ID, text("key").alias("key"), text("value").alias("value"), "timestamp", "timestampType")


def _moved(positions: Positions, records: DataFrame) -> Positions:
    """Positions after ``records`` were written or read; one per topic partition."""
    return {**positions, **{(row["topic"], row["partition"]): row["next_offset"] for row in commit_positions(records).collect()}}


PUBLISH_AND_FOLLOW_OUTBOX_SQL = f"""
WITH {_ROUTED_CTE},
m AS (SELECT DISTINCT * FROM routed),
e AS (SELECT topic, "partition" AS p, MAX("offset") + 1 AS log_end FROM topic_log GROUP BY ALL),
s AS ({STAMP_RECORDS_SQL})
SELECT CAST(timezone('UTC', m.arrived) AS DATE) AS batch_date, m.topic, m.p AS "partition",
       (COALESCE(e.log_end, 0) + ROW_NUMBER() OVER (PARTITION BY m.topic, m.p ORDER BY m.arrived, m.msg_id) - 1)::BIGINT AS "offset",
       m.key, m.value, s."timestamp", s."timestampType"
FROM m JOIN s ON s.msg_id = m.msg_id LEFT JOIN e ON e.topic = m.topic AND e.p = m.p
"""
