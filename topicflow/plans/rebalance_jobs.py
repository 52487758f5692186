"""Members that join and leave consumer groups while a topic is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.operators.scans import offset_bucket, ordered_scan
from topicflow.plans.sqlparts import DISTINCT_RECORDS
from topicflow.plans.stream_jobs import COUNTED, _partitions_of, _state_partitions, topic_stream
from topicflow.session import materialize, new_work_dir
from topicflow.sources.tables import read_table
from topicflow.streaming.runner import BatchSink, run_query

EARLIER = Window.unboundedPreceding, -1


def group_shares(events: DataFrame, partitions: int) -> DataFrame:
    """(group_id, event_at, partition, member_id): who owns each partition from each instant with events on.

    ``events`` has group_id, member_id, event (join or leave) and event_at; at one instant, leaves come first.  The
    members present divide the partitions in contiguous ranges, in the order of their ids.  Partitions
    without a member present belong to their next owner, or to null if none follows.
    """
    events = events.select("group_id", "member_id", "event", "event_at").distinct()
    in_order = Window.partitionBy("group_id", "member_id").orderBy("event_at", F.col("event") == "join")
    stays = (events.withColumn("until", F.lead("event_at").over(in_order)).where("event = 'join'")
             .select("group_id", "member_id", F.col("event_at").alias("since"), "until"))
    instants = events.select("group_id", "event_at").distinct()
    present = instants.join(stays, "group_id").where("since <= event_at and (until is null or event_at < until)")
    at_once = Window.partitionBy("group_id", "event_at")
    place, members = F.row_number().over(at_once.orderBy("member_id")) - 1, F.count("*").over(at_once).cast("int")
    first = lambda n: n * F.floor(F.lit(partitions) / F.col("members")) + F.least(n, F.lit(partitions) % F.col("members"))
    shares = (present.select("group_id", "event_at", "member_id", place.alias("place"), members.alias("members"))
              .withColumns({"low": first(F.col("place")).cast("int"), "high": first(F.col("place") + 1).cast("int")}).where("low < high")
              .select("group_id", "event_at", "member_id", F.explode(F.sequence("low", F.col("high") - 1)).alias("partition")))
    every = instants.withColumn("partition", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))))
    from_last = Window.partitionBy("group_id", "partition").orderBy(F.desc("event_at"))
    return (every.join(shares, ["group_id", "event_at", "partition"], "left")
            .withColumn("member_id", F.last("member_id", ignorenulls=True).over(from_last)))


def consumer_group_rebalance(spark: SparkSession, tables_dir: str, topic: str = "telemetry",
                             work_dir: str | None = None) -> DataFrame:
    """Records that each member of each group reads of a topic while partitions pass between members.

    A partition changes hands at its lowest offset with a time at or after the membership event.  A first stream finds
    these positions and commits them.  A second one reads the topic from its earliest record and adds up what lies between
    positions.  A member's share is the difference of two running totals, so the work does not grow with records times groups.
    """
    work = work_dir or new_work_dir(spark, "rebalance")
    known = _partitions_of(spark, tables_dir, [topic])
    partitions = known.agg(F.max("partitions")).first()[0] or 0  # one row
    if not partitions:
        return spark.createDataFrame([], "group_id string, partition int, member_id string, records long, first_offset long, last_offset long")
    shares = materialize(group_shares(read_table(spark, tables_dir, "group_members"), partitions))
    instants = materialize(shares.select("partition", F.unix_micros("event_at").alias("us")).distinct())

    def positions(batch: DataFrame, batch_id: int) -> DataFrame:
        """Per partition and instant, the lowest offset between the instant and the next one."""
        rows = batch.select("partition", "offset", F.unix_micros("timestamp").alias("us")).unionByName(instants, allowMissingColumns=True)
        scanned = ordered_scan(materialize(rows), ["partition"], "us", F.floor(F.col("us") / 3_600_000_000),
                               F.when(F.col("offset").isNull(), F.col("us")), "max", "instant", include_current=True)
        return scanned.where("offset is not null").groupBy("partition", "instant").agg(F.min("offset").alias("offset"))

    found = BatchSink(spark, f"{work}/positions", positions)
    run_query(topic_stream(spark, tables_dir, topic, COUNTED), f"{work}/checkpoint-positions", sink=found,
              state_partitions=_state_partitions(spark))
    lowest = found.read_all().groupBy("partition", F.col("instant").alias("us")).agg(F.min("offset").alias("offset"))
    from_last = Window.partitionBy("partition").orderBy(F.desc("us"))
    (instants.join(lowest, ["partition", "us"], "left").select("partition", "us", F.min("offset").over(from_last).alias("next_offset"))
     .write.parquet(f"{work}/commits"))
    commits = spark.read.parquet(f"{work}/commits")
    cuts = commits.where("next_offset is not null").select("partition", F.col("next_offset").alias("offset")).distinct()

    def between(batch: DataFrame, batch_id: int) -> DataFrame:
        """Per partition and committed position, the records up to the next position."""
        rows = batch.select("partition", "offset").withColumn("n", F.lit(1)).unionByName(cuts, allowMissingColumns=True)
        scanned = ordered_scan(materialize(rows), ["partition"], "offset", offset_bucket(),
                               F.when(F.col("n").isNull(), F.col("offset")), "max", "position", include_current=True)
        return scanned.where("n = 1").groupBy("partition", "position").agg(
            F.count("*").alias("records"), F.min("offset").alias("first"), F.max("offset").alias("last"))

    read = BatchSink(spark, f"{work}/read", between)
    run_query(topic_stream(spark, tables_dir, topic, COUNTED), f"{work}/checkpoint-read", sink=read,
              state_partitions=_state_partitions(spark))
    parts = read.read_all().groupBy("partition", "position").agg(
        F.sum("records").alias("records"), F.min("first").alias("first"), F.max("last").alias("last"))
    before = Window.partitionBy("partition").orderBy(F.asc_nulls_first("position")).rowsBetween(*EARLIER)
    totals = materialize(parts.select("partition", "position", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("below"),
                                      F.max("last").over(before).alias("last_below")))
    whole = parts.groupBy("partition").agg(F.sum("records").alias("all"), F.min("first").alias("lowest"), F.max("last").alias("highest"))

    in_order = Window.partitionBy("group_id", "partition").orderBy("us")
    owned = shares.withColumn("us", F.unix_micros("event_at")).join(commits, ["partition", "us"]).select(
        "group_id", "partition", "member_id", F.row_number().over(in_order).alias("turn"), F.col("next_offset").alias("start"),
        F.lead("next_offset").over(in_order).alias("end"))
    owned = owned.join(whole, "partition").where("turn = 1 or start is not null")
    for side in ("start", "end"):
        owned = owned.join(totals.select("partition", F.col("position").alias(side), F.col("below").alias(f"{side}_below"),
                                         F.col("last_below").alias(f"{side}_last")), ["partition", side], "left")
    begun = F.when(F.col("turn") == 1, 0).otherwise(F.col("start_below"))
    return (owned.select("group_id", "partition", "member_id", (F.coalesce("end_below", "all") - begun).alias("records"),
                         F.when(F.col("turn") == 1, F.col("lowest")).otherwise(F.col("start")).alias("first"),
                         F.when(F.col("end").isNull(), F.col("highest")).otherwise(F.col("end_last")).alias("last"))
            .where("records > 0").groupBy("group_id", "partition", "member_id")
            .agg(F.sum("records").alias("records"), F.min("first").alias("first_offset"), F.max("last").alias("last_offset")))


CONSUMER_GROUP_REBALANCE_SQL = f"""
WITH e AS (SELECT DISTINCT group_id, member_id, event, event_at FROM group_members),
i AS (SELECT DISTINCT group_id, event_at FROM e),
s AS (SELECT i.group_id, i.event_at, e.member_id, ARG_MAX(e.event, (e.event_at, e.event = 'join')) AS state
      FROM i JOIN e ON e.group_id = i.group_id AND e.event_at <= i.event_at GROUP BY ALL),
m AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY group_id, event_at ORDER BY member_id) - 1 AS k,
             COUNT(*) OVER (PARTITION BY group_id, event_at) AS m FROM s WHERE state = 'join'),
p AS (SELECT UNNEST(range(partitions))::INT AS p, partitions AS n FROM topics WHERE topic = 'telemetry'),
r AS (SELECT "partition" AS p, "offset" AS o, "timestamp" AS ts FROM {DISTINCT_RECORDS} WHERE topic = 'telemetry'),
a AS (SELECT i.group_id, i.event_at, p.p, m.member_id FROM i CROSS JOIN p
      LEFT JOIN m ON m.group_id = i.group_id AND m.event_at = i.event_at
                 AND p.p >= k * (n // m) + LEAST(k, n % m) AND p.p < (k + 1) * (n // m) + LEAST(k + 1, n % m)),
h AS (SELECT a.group_id, a.event_at, a.p, a.member_id, MIN(r.o) AS start FROM a LEFT JOIN r ON r.p = a.p AND r.ts >= a.event_at GROUP BY ALL),
c AS (SELECT h.group_id, r.p, r.o, COALESCE(MAX(h.event_at) FILTER (WHERE h.start <= r.o), MIN(h.event_at)) AS since
      FROM r JOIN h ON h.p = r.p GROUP BY ALL),
w AS (SELECT c.group_id, c.p, c.o, ARG_MIN(h.member_id, h.event_at) FILTER (WHERE h.member_id IS NOT NULL) AS member_id
      FROM c JOIN h ON h.group_id = c.group_id AND h.p = c.p AND h.event_at >= c.since GROUP BY ALL)
SELECT group_id, p AS "partition", member_id, COUNT(*)::BIGINT AS records, MIN(o) AS first_offset, MAX(o) AS last_offset
FROM w GROUP BY ALL
"""
