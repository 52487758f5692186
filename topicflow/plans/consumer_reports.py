"""Consumer-group positions: latest commits, lag, unread records, time lag,
commit anomalies and progress rates.

Commits are a small table next to the log; the log-side work (log end, counts
below an offset, first record at an offset) is done with grouped aggregates and
``ordered_scan`` over offset buckets, never by pairing every commit with every
record of its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions.timecols import diff_ms, floor_to
from topicflow.operators.records import distinct_records
from topicflow.operators.scans import offset_bucket, ordered_scan
from topicflow.session import materialize
from topicflow.sources.tables import read_table

GROUP_PARTITION = ["group_id", "topic", "partition"]


def _commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit rows with exact repeats collapsed."""
    return read_table(spark, tables_dir, "consumer_commits").distinct()


def _day_bucket():
    return F.floor(F.col("__t") / F.lit(86_400_000_000))


def valid_commits(commits: DataFrame, topics: DataFrame) -> DataFrame:
    """Commits with a non-negative offset on an existing topic partition."""
    dims = F.broadcast(topics.select("topic", "partitions"))
    return (commits.join(dims, "topic")
            .where((F.col("next_offset") >= 0) & (F.col("partition") >= 0) & (F.col("partition") < F.col("partitions")))
            .drop("partitions"))


def last_valid_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid commit per (group, topic, partition); ties go to the highest offset.

    ``max_by`` over a struct ordering is a map-side combinable aggregate.
    """
    topics = read_table(spark, tables_dir, "topics")
    v = valid_commits(_commits(spark, tables_dir), topics)
    best = F.max(F.struct("committed_at", "next_offset"))
    return (v.groupBy(*GROUP_PARTITION).agg(best.alias("__c"))
            .select(*GROUP_PARTITION, F.col("__c.next_offset").alias("next_offset"),
                    F.col("__c.committed_at").alias("committed_at")))


def latest_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent commit per (group, topic, partition), invalid offsets included.

    Ties on time go to the highest offset, then the smallest member id, then the
    smallest metadata (nulls last).
    """
    c = _commits(spark, tables_dir)
    # One min() over a struct whose field order is the tie-break order; time and
    # offset are negated so "latest, highest" sorts first.
    pick = F.min(F.struct((-F.unix_micros("committed_at")).alias("t"), (-F.col("next_offset")).alias("o"),
                          F.col("member_id").isNull().alias("mn"), F.col("member_id").alias("m"),
                          F.col("metadata").isNull().alias("dn"), F.col("metadata").alias("d"),
                          F.col("committed_at").alias("ts"), F.col("next_offset").alias("no")))
    return (c.groupBy(*GROUP_PARTITION).agg(pick.alias("__p"))
            .select(*GROUP_PARTITION, F.col("__p.no").alias("next_offset"), F.col("__p.m").alias("member_id"),
                    F.col("__p.ts").alias("committed_at")))


LATEST_COMMITS_SQL = """
WITH c AS (SELECT DISTINCT * FROM consumer_commits),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY group_id, topic, "partition"
          ORDER BY committed_at DESC, next_offset DESC, member_id ASC NULLS LAST, metadata ASC NULLS LAST) AS rn FROM c)
SELECT group_id, topic, "partition", next_offset, member_id, committed_at FROM r WHERE rn = 1
"""

_LAST_VALID_CTES = """
v AS (SELECT c.* FROM (SELECT DISTINCT * FROM consumer_commits) c JOIN topics t ON t.topic = c.topic
      WHERE c.next_offset >= 0 AND c."partition" >= 0 AND c."partition" < t.partitions),
lv AS (SELECT group_id, topic, "partition", next_offset, committed_at FROM (
         SELECT *, ROW_NUMBER() OVER (PARTITION BY group_id, topic, "partition"
                                      ORDER BY committed_at DESC, next_offset DESC) AS rn FROM v) WHERE rn = 1)"""


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and topic partition: last valid committed offset, log end offset
    (highest offset + 1) and lag = log end - committed (floored at 0; null for a partition without records)."""
    ends = (read_table(spark, tables_dir, "topic_log").groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("log_end_offset")))
    lv = last_valid_commit(spark, tables_dir)
    return (lv.join(ends, ["topic", "partition"], "left")
            .select(*GROUP_PARTITION, "next_offset", "log_end_offset",
                    F.when(F.col("log_end_offset").isNotNull(),
                           F.greatest(F.col("log_end_offset") - F.col("next_offset"), F.lit(0))).alias("lag")))


CONSUMER_LAG_SQL = f"""
WITH {_LAST_VALID_CTES},
e AS (SELECT topic, "partition", MAX("offset") + 1 AS log_end_offset FROM topic_log GROUP BY ALL)
SELECT lv.group_id, lv.topic, lv."partition", lv.next_offset, e.log_end_offset,
       CASE WHEN e.log_end_offset IS NOT NULL THEN GREATEST(e.log_end_offset - lv.next_offset, 0) END AS lag
FROM lv LEFT JOIN e ON e.topic = lv.topic AND e."partition" = lv."partition"
"""


def _commit_positions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    lv = last_valid_commit(spark, tables_dir)
    recs = distinct_records(read_table(spark, tables_dir, "topic_log")
                            .select("topic", "partition", "offset", "timestamp", "timestampType"))
    recs = recs.join(F.broadcast(lv.select("topic", "partition").distinct()), ["topic", "partition"], "left_semi")
    return lv, recs


def unread_records_by_group(spark: SparkSession, tables_dir: str, bucket_width: int = 1 << 20) -> DataFrame:
    """Per group and topic partition: records at or after the last valid commit.

    Commits and records are merged into one offset-ordered table per topic
    partition; a commit's unread count is the partition's records minus the
    records below its offset, the latter a running count over offset buckets.
    """
    lv, recs = _commit_positions(spark, tables_dir)
    merged = (recs.select("topic", "partition", "offset", F.lit(None).cast("string").alias("group_id"),
                          F.lit(1).alias("is_rec"))
              .unionByName(lv.select("topic", "partition", F.col("next_offset").alias("offset"), "group_id",
                                     F.lit(0).alias("is_rec"))))
    # The scan reads its input from several branches: compute it once.
    scanned = ordered_scan(materialize(merged), ["topic", "partition"], "offset",
                           offset_bucket(width=bucket_width), F.col("is_rec"), "sum", "below")
    totals = recs.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("total"))
    return (scanned.where(F.col("is_rec") == 0).join(totals, ["topic", "partition"], "left")
            .select(*GROUP_PARTITION, (F.coalesce(F.col("total"), F.lit(0)) - F.col("below")).cast("bigint")
                    .alias("unread")))


UNREAD_RECORDS_BY_GROUP_SQL = f"""
WITH {_LAST_VALID_CTES},
r AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log)
SELECT lv.group_id, lv.topic, lv."partition",
       (SELECT COUNT(*) FROM r WHERE r.topic = lv.topic AND r."partition" = lv."partition"
           AND r."offset" >= lv.next_offset)::BIGINT AS unread
FROM lv
"""


def consumer_time_lag(spark: SparkSession, tables_dir: str, bucket_width: int = 1 << 20) -> DataFrame:
    """Per group and topic partition: the first record at or after the last valid
    commit, and how old it was at commit time (ms; negative if newer)."""
    lv, recs = _commit_positions(spark, tables_dir)
    rec_struct = F.struct(F.col("offset").alias("o"), F.col("timestamp").alias("t"),
                          F.col("timestampType").alias("tt"))
    merged = (recs.select("topic", "partition", "offset", F.lit(None).cast("string").alias("group_id"),
                          F.lit(None).cast("timestamp").alias("committed_at"), rec_struct.alias("rec"))
              .unionByName(lv.select("topic", "partition", F.col("next_offset").alias("offset"), "group_id",
                                     "committed_at", F.lit(None).cast(recs.select(rec_struct).schema[0].dataType)
                                     .alias("rec"))))
    scanned = ordered_scan(materialize(merged), ["topic", "partition"], "offset",
                           offset_bucket(width=bucket_width), F.col("rec"), "min", "first", direction="after",
                           include_current=True)
    first = F.col("first")
    return (scanned.where(F.col("group_id").isNotNull())
            .select(*GROUP_PARTITION, F.col("offset").alias("next_offset"),
                    first["o"].alias("first_unread_offset"),
                    F.when(first["tt"] != -1, diff_ms(F.col("committed_at"), first["t"])).alias("time_lag_ms")))


CONSUMER_TIME_LAG_SQL = f"""
WITH {_LAST_VALID_CTES},
r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", "timestampType" FROM topic_log),
f AS (SELECT lv.*, (SELECT MIN(("offset", "timestamp", "timestampType")) FROM r
          WHERE r.topic = lv.topic AND r."partition" = lv."partition" AND r."offset" >= lv.next_offset) AS fr
      FROM lv)
SELECT group_id, topic, "partition", next_offset, fr[1] AS first_unread_offset,
       CASE WHEN fr[3] <> -1 THEN epoch_ms(committed_at) - epoch_ms(fr[2]) END::BIGINT AS time_lag_ms
FROM f
"""


def commit_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits flagged ``invalid_offset``, ``unknown_partition`` or ``rewind``
    (below the highest offset an earlier commit of the same group partition
    reached); one row per commit and reason."""
    c = _commits(spark, tables_dir)
    topics = F.broadcast(read_table(spark, tables_dir, "topics").select("topic", "partitions"))
    # Highest offset of strictly earlier commits, scanned in daily buckets of
    # commit time so one busy group partition is not a single task.
    x = ordered_scan(c.join(topics, "topic", "left").withColumn("__t", F.unix_micros("committed_at")),
                     GROUP_PARTITION, "__t", _day_bucket(), F.col("next_offset"), "max", "__prior_max")
    reasons = F.array(
        F.when(F.col("next_offset") < 0, F.lit("invalid_offset")),
        F.when(F.col("partitions").isNull() | (F.col("partition") < 0) | (F.col("partition") >= F.col("partitions")),
               F.lit("unknown_partition")),
        F.when((F.col("next_offset") >= 0) & (F.col("next_offset") < F.col("__prior_max")), F.lit("rewind")))
    return (x.select(*GROUP_PARTITION, "committed_at", "next_offset", F.explode(reasons).alias("reason"))
            .where(F.col("reason").isNotNull()).distinct())


COMMIT_ANOMALIES_SQL = """
WITH c AS (SELECT DISTINCT * FROM consumer_commits),
x AS (SELECT c.*, t.partitions,
             (SELECT MAX(p.next_offset) FROM c p WHERE p.group_id = c.group_id AND p.topic = c.topic
                  AND p."partition" = c."partition" AND p.committed_at < c.committed_at) AS prior_max
      FROM c LEFT JOIN topics t ON t.topic = c.topic),
r AS (SELECT group_id, topic, "partition", committed_at, next_offset, 'invalid_offset' AS reason FROM x
      WHERE next_offset < 0
      UNION ALL
      SELECT group_id, topic, "partition", committed_at, next_offset, 'unknown_partition' FROM x
      WHERE partitions IS NULL OR "partition" < 0 OR "partition" >= partitions
      UNION ALL
      SELECT group_id, topic, "partition", committed_at, next_offset, 'rewind' FROM x
      WHERE next_offset >= 0 AND next_offset < prior_max)
SELECT DISTINCT * FROM r
"""


def group_progress_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and UTC hour: valid commits, offsets advanced (positive steps from
    the previous commit of the same partition) and rewinds (negative steps)."""
    topics = read_table(spark, tables_dir, "topics")
    v = valid_commits(_commits(spark, tables_dir), topics).withColumn("__t", F.unix_micros("committed_at"))
    # Previous commit in (time, offset) order: among commits at the same time,
    # the next lower offset (a tiny window per time); otherwise the latest
    # earlier commit, found by a bucketed scan so a busy partition is spread.
    same_time = Window.partitionBy(*GROUP_PARTITION, "__t").orderBy("next_offset")
    v = v.withColumn("__prev_tie", F.lag("next_offset").over(same_time))
    earlier = F.struct(F.col("__t").alias("t"), F.col("next_offset").alias("o"))
    v = ordered_scan(v, GROUP_PARTITION, "__t", _day_bucket(), earlier, "max", "__prev_time")
    prev = F.coalesce(F.col("__prev_tie"), F.col("__prev_time.o"))
    x = v.withColumn("__adv", F.col("next_offset") - prev)
    return (x.groupBy("group_id", floor_to("committed_at", "hour").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("commits"),
                 F.coalesce(F.sum(F.when(F.col("__adv") > 0, F.col("__adv"))), F.lit(0)).cast("bigint")
                 .alias("advanced"),
                 F.count(F.when(F.col("__adv") < 0, 1)).alias("rewinds")))


GROUP_PROGRESS_RATE_SQL = """
WITH v AS (SELECT c.* FROM (SELECT DISTINCT * FROM consumer_commits) c JOIN topics t ON t.topic = c.topic
           WHERE c.next_offset >= 0 AND c."partition" >= 0 AND c."partition" < t.partitions),
s AS (SELECT *, next_offset - LAG(next_offset) OVER (PARTITION BY group_id, topic, "partition"
                                                     ORDER BY committed_at, next_offset) AS adv FROM v)
SELECT group_id, to_timestamp((epoch_ms(committed_at) // 3600000) * 3600) AS hour_start, COUNT(*)::BIGINT AS commits,
       COALESCE(SUM(adv) FILTER (WHERE adv > 0), 0)::BIGINT AS advanced,
       COUNT(*) FILTER (WHERE adv < 0)::BIGINT AS rewinds
FROM s GROUP BY ALL
"""
