"""Jobs that write records of a topic again: to the partitions of a grown topic, and after they failed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions.hashing import key_partition
from topicflow.operators.records import distinct_records
from topicflow.operators.routing import publish_files
from topicflow.plans.sqlparts import DISTINCT_RECORDS, murmur2_ctes
from topicflow.schemas import RECORD
from topicflow.session import list_paths, materialize, new_work_dir
from topicflow.sources.tables import read_table
from topicflow.streaming.runner import BatchSink


def partition_growth_backfill(spark: SparkSession, tables_dir: str, topic_path: str | None = None) -> DataFrame:
    """Move the records of grown topics to where key routing puts them now, so that each key is in one partition.

    Only records that the old partition count had placed by key move; the others stay.  The rewritten topics go to
    ``topic_path`` (or a new work folder), partitioned by topic and partition, with each record's old place beside it.

    Every old partition gets a range of offsets in each new one, wide enough for all its offsets there; the records
    that stay come last.  So a new offset follows from the old one and the width of the ranges before, the order is
    kept without sorting any records, and a topic in which nothing moves keeps its offsets.
    """
    path = topic_path or new_work_dir(spark, "growth-backfill")
    grown = read_table(spark, tables_dir, "topics").where("grown_at is not null").select(
        "topic", "initial_partitions", "partitions", "grown_at")
    by_key = ((F.col("timestamp") < F.col("grown_at"))
              & (F.col("old_partition") == key_partition("key", F.col("initial_partitions"))))
    new = F.when(by_key, key_partition("key", F.col("partitions"))).otherwise(F.col("old_partition"))
    log = (read_table(spark, tables_dir, "topic_log").select(*RECORD.names).join(F.broadcast(grown), "topic")
           .withColumnsRenamed({"partition": "old_partition", "offset": "old_offset"})
           .withColumn("partition", new).drop("initial_partitions", "partitions", "grown_at"))

    place = ["topic", "old_partition", "partition"]
    lowest = F.least(F.min("old_offset"), F.lit(0))
    ranges = log.groupBy(*place).agg(lowest.alias("lowest"), (F.max("old_offset") + 1 - lowest).alias("width"))
    before = (Window.partitionBy("topic", "partition").orderBy(F.col("old_partition") == F.col("partition"), "old_partition")
              .rowsBetween(Window.unboundedPreceding, -1))
    shifts = ranges.select(*place, (F.coalesce(F.sum("width").over(before), F.lit(0)) - F.col("lowest")).alias("shift"))
    # One row for each pair of an old and a new partition, so payloads stay where they are.
    (distinct_records(log).join(F.broadcast(shifts), place).withColumn("offset", F.col("old_offset") + F.col("shift")).drop("shift")
     .hint("rebalance", "topic", "partition").write.partitionBy("topic", "partition").parquet(path))
    written = spark.read.schema(_MOVED).parquet(path)
    return written.select("topic", "old_partition", "old_offset", F.col("partition").alias("new_partition"),
                          F.col("offset").alias("new_offset"))


_MOVED = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int, "
          "old_partition int, old_offset long")

PARTITION_GROWTH_BACKFILL_SQL = f"""
WITH r AS (SELECT r.*, t.partitions, t.initial_partitions, t.grown_at FROM {DISTINCT_RECORDS} r
           JOIN topics t ON t.topic = r.topic WHERE t.grown_at IS NOT NULL),
{murmur2_ctes("r", "key")},
m AS (SELECT r.topic, r."partition" AS p, r."offset" AS o,
             CASE WHEN r."timestamp" < r.grown_at AND r."partition" = (h.hash & 2147483647) % r.initial_partitions
                  THEN (h.hash & 2147483647) % r.partitions ELSE r."partition" END AS q
      FROM r LEFT JOIN mh_out h ON h.k = r.key),
s AS (SELECT topic, p, q, LEAST(MIN(o), 0) AS lowest, MAX(o) + 1 - LEAST(MIN(o), 0) AS width FROM m GROUP BY ALL),
b AS (SELECT *, COALESCE(SUM(width) OVER (PARTITION BY topic, q ORDER BY p = q, p
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM s)
SELECT m.topic, m.p AS old_partition, m.o AS old_offset, m.q::INT AS new_partition,
       (m.o - b.lowest + b.start)::BIGINT AS new_offset
FROM m JOIN b ON b.topic = m.topic AND b.p = m.p AND b.q = m.q
"""


def dead_letter_redrive(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Send the records behind the dead letters back to their topics, each once, however often the job runs.

    ``work_dir`` (or a new work folder) holds what was sent, partitioned by topic and partition, with each record's
    source beside it.  A run writes what is not there yet and moves it into place as a whole, so the topic table is
    its own memory of what was sent.  Dead letters without a source record are set aside under ``unsourced``, where
    the newest batch lists all of them.
    """
    work = work_dir or new_work_dir(spark, "redrive")
    source = ["topic", "source_partition", "source_offset"]
    letters = read_table(spark, tables_dir, "dead_letters").distinct().withColumnRenamed("source_topic", "topic")
    topics = F.broadcast(read_table(spark, tables_dir, "topics").select("topic", "partitions"))
    log = (read_table(spark, tables_dir, "topic_log").withColumnsRenamed({"partition": "source_partition", "offset": "source_offset"})
           .join(topics, "topic"))
    found = log.join(letters.select(*source).na.drop().distinct(), source, "left_semi")

    sent = BatchSink(spark, f"{work}/sent", partition_by=("topic", "partition"))
    runs = len(list_paths(spark, f"{sent.path}/batch=*"))
    if runs:
        found = found.join(sent.read_all(_SENT).select(*source), source, "left_anti")
    routed = F.coalesce(key_partition("key", F.col("partitions")), F.col("source_partition"))
    sent(found.select(*source, routed.alias("partition"), "key", "value").distinct(), runs)
    everything = sent.read_all(_SENT).drop("batch")
    unsourced = letters.join(everything.select(*source), source, "left_anti").withColumnRenamed("topic", "source_topic")
    BatchSink(spark, f"{work}/unsourced")(unsourced, runs)
    return everything.select(*source, "partition", "key", "value")


_SENT = "batch long, topic string, partition int, source_partition int, source_offset long, key binary, value binary"

DEAD_LETTER_REDRIVE_SQL = f"""
WITH r AS (SELECT r.*, t.partitions FROM {DISTINCT_RECORDS} r JOIN topics t ON t.topic = r.topic
           WHERE EXISTS (SELECT 1 FROM dead_letters d WHERE d.source_topic = r.topic AND d.source_partition = r."partition"
                                                        AND d.source_offset = r."offset")),
{murmur2_ctes("r", "key")}
SELECT r.topic, r."partition" AS source_partition, r."offset" AS source_offset,
       COALESCE((h.hash & 2147483647) % r.partitions, r."partition")::INT AS "partition", r.key, r.value
FROM r LEFT JOIN mh_out h ON h.k = r.key
"""


#: Parts in which the keys with one and the same number of records are summed up.
EQUAL_PARTS = 64


def even_key_placement(spark: SparkSession, tables_dir: str, topic_path: str | None = None) -> DataFrame:
    """A partition for every key of every topic, so that the partitions hold about equally many records.

    The keys are laid end to end from the largest to the smallest, each as long as it has records, and the line is cut into as many equal
    parts as the topic has partitions.  A key belongs to the part in which it begins.  So a partition is above the mean by
    less than its smallest key, and a key larger than the mean is alone.  The keyed records are written to ``topic_path`` (or
    a new work folder) in their new partitions.
    """
    path = topic_path or new_work_dir(spark, "even-keys")
    topics = F.broadcast(read_table(spark, tables_dir, "topics").select("topic", F.col("partitions").cast("long").alias("partitions")))
    keyed = distinct_records(read_table(spark, tables_dir, "topic_log").where("key is not null").join(topics.select("topic"), "topic", "left_semi"))
    counts = materialize(keyed.select("topic", "partition", "offset", "key").groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records")))
    # Most keys are small and equally large, so these are summed up in parts.
    part = [F.col("records").desc(), F.col("part")]
    parted = counts.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(EQUAL_PARTS)))
    until = F.sum("records").over(Window.partitionBy("topic", "records", "part").orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    earlier = Window.partitionBy("topic").orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    totals = parted.groupBy("topic", "records", "part").agg(F.sum("records").alias("sum"))
    starts = totals.select("topic", "records", "part", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"),
                           F.sum("sum").over(Window.partitionBy("topic")).alias("total"))
    begin = F.col("before") + F.col("until") - F.col("records")
    placed = materialize(parted.withColumn("until", until).join(starts, ["topic", "records", "part"]).join(topics, "topic").withColumn("begin", begin)
                         .select("topic", "key", "records", F.expr("begin * partitions div total").cast("int").alias("partition")))
    publish_files(keyed.drop("partition").join(placed.drop("records"), ["topic", "key"]), path)
    return placed
