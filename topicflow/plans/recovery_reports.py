"""Reports for operating consumers: failures traced to their source, hand-overs between
group members, and the move of topics and positions to another cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.operators.records import distinct_records
from topicflow.operators.scans import offset_bucket, ordered_scan
from topicflow.plans.consumer_reports import _LAST_VALID_CTES, last_valid_commit
from topicflow.session import materialize, new_work_dir
from topicflow.sources.tables import read_table

PARTITION = ["topic", "partition"]


def dead_letter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of topic ``dead-letter`` with its note and the record that failed.

    status: ``found`` if the source record is in the log, ``missing`` if it is not, ``unknown``
    if there is no note or the note names no source.  Only keys and times of the log are read, and
    it is de-duplicated after the join with the sources that notes name.
    """
    log = read_table(spark, tables_dir, "topic_log")
    letters = log.where(F.col("topic") == "dead-letter").select("partition", "offset").distinct()
    notes = read_table(spark, tables_dir, "dead_letters").dropDuplicates(["partition", "offset"]).drop("failed_at")
    source = ["source_topic", "source_partition", "source_offset"]
    named = notes.select(*source).na.drop().distinct()
    sources = (log.select(F.col("topic").alias(source[0]), F.col("partition").alias(source[1]), F.col("offset").alias(source[2]),
                          F.col("key").alias("source_key"), F.col("timestamp").alias("source_timestamp"))
               .join(named, source, "left_semi").dropDuplicates(source).withColumn("found", F.lit(True)))
    status = (F.when(F.greatest(*[F.col(c).isNull() for c in source]), "unknown")
              .when(F.col("found"), "found").otherwise("missing"))
    return (letters.join(notes, ["partition", "offset"], "left").join(sources, source, "left")
            .select("partition", "offset", "reason", "group_id", *source, "source_key", "source_timestamp", status.alias("status")))


DEAD_LETTER_REPORT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, "timestamp" FROM topic_log),
n AS (SELECT DISTINCT * FROM dead_letters)
SELECT l."partition", l."offset", n.reason, n.group_id, n.source_topic, n.source_partition, n.source_offset,
       s.key AS source_key, s."timestamp" AS source_timestamp,
       CASE WHEN n.source_topic IS NULL OR n.source_partition IS NULL OR n.source_offset IS NULL THEN 'unknown'
            WHEN s.topic IS NULL THEN 'missing' ELSE 'found' END AS status
FROM r l LEFT JOIN n ON n."partition" = l."partition" AND n."offset" = l."offset"
LEFT JOIN r s ON s.topic = n.source_topic AND s."partition" = n.source_partition AND s."offset" = n.source_offset
WHERE l.topic = 'dead-letter'
"""


def _records_below(spark: SparkSession, tables_dir: str, points: DataFrame) -> DataFrame:
    """For each distinct (topic, partition, offset) of ``points``: ``below``, the partition's records before that offset."""
    log = read_table(spark, tables_dir, "topic_log").select(*PARTITION, "offset")
    both = log.distinct().withColumn("is_record", F.lit(1)).unionByName(points.distinct().withColumn("is_record", F.lit(0)))
    scanned = ordered_scan(materialize(both), PARTITION, "offset", offset_bucket(), F.col("is_record"), "sum", "below")
    return scanned.where("is_record = 0").select(*PARTITION, "offset", F.col("below").cast("bigint").alias("below"))


def member_handover_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each time a partition passed from one member of a group to another, by consecutive valid commits.

    ``reread`` counts the records that the new member read again, ``passed`` those between the
    two positions if the new one is ahead.
    """
    topics = read_table(spark, tables_dir, "topics").select("topic", "partitions")
    valid = (read_table(spark, tables_dir, "consumer_commits").join(topics, "topic")
             .where("member_id is not null and next_offset >= 0 and partition >= 0 and partition < partitions")
             .select("group_id", *PARTITION, "committed_at", "member_id", "next_offset").distinct())
    before = Window.partitionBy("group_id", *PARTITION).orderBy("committed_at", "next_offset", "member_id")
    moves = materialize(valid.select(
        "group_id", *PARTITION, "committed_at", F.lag("member_id").over(before).alias("from_member"), F.col("member_id").alias("to_member"),
        F.lag("next_offset").over(before).alias("from_offset"), F.col("next_offset").alias("to_offset")).where("from_member != to_member"))
    points = moves.select(*PARTITION, F.explode(F.array("from_offset", "to_offset")).alias("offset"))
    below = materialize(_records_below(spark, tables_dir, points))
    for end in ("from", "to"):
        moves = moves.join(below.select(*PARTITION, F.col("offset").alias(f"{end}_offset"), F.col("below").alias(f"{end}_below")),
                           [*PARTITION, f"{end}_offset"])
    ahead = F.col("to_below") - F.col("from_below")
    return moves.select("group_id", *PARTITION, "committed_at", "from_member", "to_member", "from_offset", "to_offset",
                        F.greatest(-ahead, F.lit(0)).alias("reread"), F.greatest(ahead, F.lit(0)).alias("passed"))


MEMBER_HANDOVER_REPORT_SQL = """
WITH v AS (SELECT DISTINCT c.group_id, c.topic, c."partition", c.committed_at, c.member_id, c.next_offset
           FROM consumer_commits c JOIN topics t ON t.topic = c.topic
           WHERE c.member_id IS NOT NULL AND c.next_offset >= 0 AND c."partition" >= 0 AND c."partition" < t.partitions),
m AS (SELECT *, LAG(member_id) OVER w AS from_member, LAG(next_offset) OVER w AS from_offset FROM v
      WINDOW w AS (PARTITION BY group_id, topic, "partition" ORDER BY committed_at, next_offset, member_id)),
r AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log)
SELECT m.group_id, m.topic, m."partition", m.committed_at, m.from_member, m.member_id AS to_member, m.from_offset, m.next_offset AS to_offset,
       COUNT(r."offset") FILTER (WHERE r."offset" >= m.next_offset AND r."offset" < m.from_offset) AS reread,
       COUNT(r."offset") FILTER (WHERE r."offset" >= m.from_offset AND r."offset" < m.next_offset) AS passed
FROM m LEFT JOIN r ON r.topic = m.topic AND r."partition" = m."partition" WHERE m.from_member <> m.member_id GROUP BY ALL
"""


def topic_migration(spark: SparkSession, tables_dir: str, copy_path: str | None = None) -> DataFrame:
    """Copy all topics with offsets from 0 without gaps, and translate every group's position.

    The copied records go to ``copy_path`` (or a new work folder), partitioned by topic and partition.  A group's new
    position is the number of records before its old one, so it goes on with exactly what it had not read.
    """
    records = distinct_records(read_table(spark, tables_dir, "topic_log"))
    numbered = ordered_scan(materialize(records), PARTITION, "offset", offset_bucket(), F.lit(1), "sum", "new_offset")
    (numbered.withColumn("offset", F.col("new_offset").cast("bigint")).drop("new_offset").hint("rebalance", *PARTITION)
     .write.partitionBy(*PARTITION).parquet(copy_path or new_work_dir(spark, "topic-migration")))
    positions = last_valid_commit(spark, tables_dir).select("group_id", *PARTITION, F.col("next_offset").alias("offset"))
    below = _records_below(spark, tables_dir, positions.drop("group_id"))
    return positions.join(below, [*PARTITION, "offset"]).select(
        "group_id", *PARTITION, F.col("offset").alias("next_offset"), F.col("below").alias("new_next_offset"))


TOPIC_MIGRATION_SQL = f"""
WITH {_LAST_VALID_CTES},
r AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log)
SELECT lv.group_id, lv.topic, lv."partition", lv.next_offset, COUNT(r."offset") AS new_next_offset
FROM lv LEFT JOIN r ON r.topic = lv.topic AND r."partition" = lv."partition" AND r."offset" < lv.next_offset GROUP BY ALL
"""


def group_rewind_to_time(spark: SparkSession, tables_dir: str, since: str = "2026-03-05 00:00:00+00:00", commits_path: str | None = None) -> DataFrame:
    """Positions that make every group read again what came in from ``since`` on, and how many records that is.

    A position goes back to the partition's first record of that time, and never forward.  The new positions are written as commits to
    ``commits_path``, or else to a new work folder.
    """
    commits_path = commits_path or f"{new_work_dir(spark, 'rewind')}/commits"
    at = F.lit(since).cast("timestamp")
    log = read_table(spark, tables_dir, "topic_log").where(F.col("timestampType").isin(0, 1) & (F.col("timestamp") >= at))
    firsts = log.groupBy(*PARTITION).agg(F.min("offset").alias("at_time"))
    moved = materialize(last_valid_commit(spark, tables_dir).join(firsts, PARTITION, "left").select(
        "group_id", *PARTITION, "next_offset", F.least("next_offset", "at_time").alias("new_next_offset")))
    (moved.select("group_id", *PARTITION, F.col("new_next_offset").alias("next_offset"), F.lit(None).cast("string").alias("member_id"),
                  F.current_timestamp().alias("committed_at"), F.concat(F.lit("rewind to "), F.lit(since)).alias("metadata")).write.parquet(commits_path))
    points = moved.select(*PARTITION, F.explode(F.array("next_offset", "new_next_offset")).alias("offset"))
    below = materialize(_records_below(spark, tables_dir, points))
    for end in ("next_offset", "new_next_offset"):
        moved = moved.join(below.select(*PARTITION, F.col("offset").alias(end), F.col("below").alias(f"below_{end}")), [*PARTITION, end])
    return moved.select("group_id", *PARTITION, "next_offset", "new_next_offset", (F.col("below_next_offset") - F.col("below_new_next_offset")).alias("reread"))


GROUP_REWIND_TO_TIME_SQL = f"""
WITH {_LAST_VALID_CTES},
r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", "timestampType" FROM topic_log),
f AS (SELECT topic, "partition", MIN("offset") AS o FROM r WHERE "timestampType" IN (0, 1) AND "timestamp" >= '2026-03-05 00:00:00+00'::TIMESTAMPTZ GROUP BY ALL),
m AS (SELECT lv.group_id, lv.topic, lv."partition", lv.next_offset, LEAST(lv.next_offset, COALESCE(f.o, lv.next_offset)) AS new_next_offset
      FROM lv LEFT JOIN f ON f.topic = lv.topic AND f."partition" = lv."partition")
SELECT m.*, COUNT(r."offset") AS reread
FROM m LEFT JOIN r ON r.topic = m.topic AND r."partition" = m."partition" AND r."offset" >= m.new_next_offset AND r."offset" < m.next_offset GROUP BY ALL
"""
