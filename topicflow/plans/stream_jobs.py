"""Structured Streaming jobs over topics.

Every job reads its topics as a stream from the earliest record (records
present before the start included), drops replayed copies of a
(topic, partition, offset) with streaming de-duplication, and writes through
idempotent sinks under a checkpoint, so a restart neither loses nor repeats a
batch.  The returned DataFrame reads what the sink received.

Reports "per batch" use the UTC date of the record time as the batch: each
micro-batch writes its partial counts per date, and the result adds them up,
so it does not depend on where micro-batch boundaries fall.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions.codecs import decode_trade, text
from topicflow.functions.timecols import floor_to, utc_date
from topicflow.operators.aggregates import merge_trade_summaries, running_count, running_count_by_key, trade_summary, vwap
from topicflow.operators.diagnostics import number_topic_partitions, partition_map, partition_range
from topicflow.operators.records import decode_strings
from topicflow.plans.payload_jobs import trade_topics
from topicflow.plans.sqlparts import DISTINCT_RECORDS, trade_payload_ctes
from topicflow.schemas import RECORD
from topicflow.session import list_paths, new_work_dir
from topicflow.sources.tables import read_table
from topicflow.sources.topics import Positions, stream_files, stream_table, subscribe_many
from topicflow.streaming.dedup import drop_replays
from topicflow.streaming.progress import ProgressLog, counted
from topicflow.streaming.publish import print_rows, publish_stream
from topicflow.streaming.readers import next_positions, reader_shares
from topicflow.streaming.runner import BatchSink, run_query
from topicflow.streaming.upsert import KeyedTable
from topicflow.streaming import writer as writer_module
from topicflow.streaming.writer import EvenPartitions, PartitionFileWriter


#: What jobs that only count records read of each.
COUNTED = ("topic", "partition", "offset", "timestamp")


def _state_partitions(spark: SparkSession) -> int:
    """State store partitions of a new checkpoint, which keeps them for good: the session setting
    ``topicflow.stream.statePartitions``, or else the cluster's parallelism at this moment."""
    return int(spark.conf.get("topicflow.stream.statePartitions", str(max(1, spark.sparkContext.defaultParallelism))))


def topic_stream(spark: SparkSession, tables_dir: str, topics: Sequence[str] | str, columns: Sequence[str] | None = None,
                 assign: Mapping[str, Sequence[int]] | None = None, positions: Positions | None = None) -> DataFrame:
    """Stream of records of ``topics`` from the earliest record, replayed copies dropped.

    Only ``columns`` (all by default) are read.  ``assign`` and ``positions`` limit what the source reads, as in ``subscribe_many``.
    """
    s = subscribe_many(spark, [topics] if isinstance(topics, str) else list(topics), tables_dir, assign=assign, positions=positions)
    return drop_replays(s.select(*columns) if columns else s)


def _partitions_of(spark: SparkSession, tables_dir: str, topics: Sequence[str]) -> DataFrame:
    return read_table(spark, tables_dir, "topics").where(F.col("topic").isin(list(topics))).select("topic", "partitions")


def _batch_date():
    return utc_date("timestamp").alias("batch_date")


# --------------------------------------------------------------------------- trade feed

def trade_feed_vwap(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per batch date and symbol: trades, total volume, total amount and VWAP of the
    trade topics read as one stream.

    Each micro-batch is persisted once and feeds three outputs: the partition
    map of its read tasks (side output), the records that do not decode
    (quarantine, with topic, partition and offset) and the partial summaries.
    """
    work = work_dir or new_work_dir(spark, "trade-feed")
    topics = trade_topics(spark, tables_dir)
    numbering = number_topic_partitions(_partitions_of(spark, tables_dir, topics), topics)
    maps = BatchSink(spark, f"{work}/partition_map")
    quarantine = BatchSink(spark, f"{work}/quarantine")
    summaries = BatchSink(spark, f"{work}/summaries")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("trade", decode_trade("value")).persist()
        try:
            # Read tasks are numbered per (topic, partition) as the Kafka source
            # lays them out; only the ids are joined, no payload is moved.
            ids = batch.select("topic", "partition").join(F.broadcast(numbering), ["topic", "partition"])
            maps(partition_map(ids), batch_id)
            quarantine(batch.where(F.col("trade").isNull())
                       .select("topic", "partition", "offset", F.lit("undecodable").alias("reason")), batch_id)
            trades = batch.where(F.col("trade").isNotNull()).select(_batch_date(), "trade.*")
            summaries(trade_summary(trades, ["batch_date", "symbol"]), batch_id)
        finally:
            batch.unpersist()

    run_query(topic_stream(spark, tables_dir, topics), f"{work}/checkpoint",
              sink=per_batch, state_partitions=_state_partitions(spark))
    return merge_trade_summaries(summaries.read_all(), ["batch_date", "symbol"]).select(
        "batch_date", "symbol", "trades", "total_volume", "total_amount", "vwap")


TRADE_FEED_VWAP_SQL = f"""
WITH {trade_payload_ctes()}
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS batch_date, symbol, COUNT(*)::BIGINT AS trades, SUM(volume)::BIGINT AS total_volume,
       SUM(price * volume) AS total_amount, CASE WHEN SUM(volume) <> 0 THEN SUM(price * volume) / SUM(volume) END AS vwap
FROM trades GROUP BY ALL
"""


def running_vwap_by_symbol(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running trades, volume, amount and VWAP per symbol over the trade topics.

    A stateful streaming aggregate in update mode: each batch emits only the
    symbols it changed; the result is the newest row per symbol.
    """
    work = work_dir or new_work_dir(spark, "running-vwap")
    trades = (topic_stream(spark, tables_dir, trade_topics(spark, tables_dir))
              .select(decode_trade("value").alias("t")).where(F.col("t").isNotNull()).select("t.*"))
    agg = trade_summary(trades, ["symbol"]).drop("vwap")
    sink = BatchSink(spark, f"{work}/updates")
    run_query(agg, f"{work}/checkpoint", sink=sink, output_mode="update", state_partitions=_state_partitions(spark))
    out = sink.latest_per_key(["symbol"])
    return out.select("symbol", "trades", "total_volume", "total_amount",
                      vwap(F.col("total_amount"), F.col("total_volume")).alias("vwap"))


RUNNING_VWAP_BY_SYMBOL_SQL = f"""
WITH {trade_payload_ctes()}
SELECT symbol, COUNT(*)::BIGINT AS trades, SUM(volume)::BIGINT AS total_volume, SUM(price * volume) AS total_amount,
       CASE WHEN SUM(volume) <> 0 THEN SUM(price * volume) / SUM(volume) END AS vwap
FROM trades GROUP BY symbol
"""


def vwap_per_minute(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                    allowed_lateness: str | None = None) -> DataFrame:
    """Per symbol and UTC minute of record time: trades, volume and VWAP.

    Windows are updated as late records arrive (update mode).  With
    ``allowed_lateness`` (e.g. ``"1 day"``) a watermark bounds the window state
    and records later than that are dropped; by default none is dropped.
    """
    work = work_dir or new_work_dir(spark, "vwap-minute")
    s = topic_stream(spark, tables_dir, trade_topics(spark, tables_dir)).where(F.col("timestampType") != -1)
    if allowed_lateness:
        s = s.withWatermark("timestamp", allowed_lateness)
    trades = s.select("timestamp", decode_trade("value").alias("t")).where(F.col("t").isNotNull())
    agg = (trades.groupBy(F.col("t.symbol").alias("symbol"), F.window("timestamp", "1 minute").alias("w"))
           .agg(F.count(F.lit(1)).alias("trades"), F.sum("t.volume").cast("bigint").alias("total_volume"),
                F.sum(F.col("t.price") * F.col("t.volume")).alias("amount"))
           .select("symbol", F.col("w.start").alias("window_start"), "trades", "total_volume", "amount"))
    sink = BatchSink(spark, f"{work}/updates")
    run_query(agg, f"{work}/checkpoint", sink=sink, output_mode="update", state_partitions=_state_partitions(spark))
    out = sink.latest_per_key(["symbol", "window_start"])
    return out.select("symbol", "window_start", "trades", "total_volume",
                      vwap(F.col("amount"), F.col("total_volume")).alias("vwap"))


VWAP_PER_MINUTE_SQL = f"""
WITH {trade_payload_ctes()}
SELECT symbol, to_timestamp((epoch_ms("timestamp") // 60000) * 60) AS window_start, COUNT(*)::BIGINT AS trades,
       SUM(volume)::BIGINT AS total_volume,
       CASE WHEN SUM(volume) <> 0 THEN SUM(price * volume) / SUM(volume) END AS vwap
FROM trades WHERE "timestampType" <> -1 GROUP BY ALL
"""

# --------------------------------------------------------------------------- partition reports


def stream_partition_report(spark: SparkSession, tables_dir: str, topic: str = "telemetry",
                            work_dir: str | None = None) -> DataFrame:
    """Per batch date and partition of the topic (zeros included): records, and
    all records of that date."""
    work = work_dir or new_work_dir(spark, "partition-report")

    def sizes(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.groupBy(_batch_date(), "partition").agg(F.count(F.lit(1)).alias("records"))

    sink = BatchSink(spark, f"{work}/sizes", sizes)
    run_query(topic_stream(spark, tables_dir, topic, COUNTED), f"{work}/checkpoint",
              sink=sink, state_partitions=_state_partitions(spark))
    counts = sink.read_all().groupBy("batch_date", "partition").agg(F.sum("records").alias("records"))
    n = _partitions_of(spark, tables_dir, [topic]).collect()  # one row: the topic's partition count
    dates = counts.select("batch_date").distinct().withColumn("partitions", F.lit(n[0]["partitions"] if n else 0))
    grid = partition_range(dates)
    w = Window.partitionBy("batch_date")
    return (grid.join(counts, ["batch_date", "partition"], "left")
            .select("batch_date", "partition", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))
            .withColumn("batch_records", F.sum("records").over(w).cast("bigint")))


STREAM_PARTITION_REPORT_SQL = f"""
WITH r AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS batch_date, "partition" FROM {DISTINCT_RECORDS} WHERE topic = 'telemetry'),
c AS (SELECT batch_date, "partition", COUNT(*) AS n FROM r GROUP BY ALL),
g AS (SELECT d.batch_date, UNNEST(range(t.partitions)) AS "partition"
      FROM (SELECT DISTINCT batch_date FROM r) d, (SELECT partitions FROM topics WHERE topic = 'telemetry') t),
j AS (SELECT g.batch_date, g."partition"::INT AS "partition", COALESCE(c.n, 0) AS records
      FROM g LEFT JOIN c ON c.batch_date = g.batch_date AND c."partition" = g."partition")
SELECT batch_date, "partition", records::BIGINT AS records,
       (SUM(records) OVER (PARTITION BY batch_date))::BIGINT AS batch_records FROM j
"""


def multi_topic_partition_map(spark: SparkSession, tables_dir: str, topics=("plain-text", "audit-log"),
                              work_dir: str | None = None) -> DataFrame:
    """Read several topics as one stream and report, per batch date, records per
    read task, topic and partition, with each task's total.

    Read tasks are laid out one per (topic, partition) pair, numbered by topic
    then partition; ``repartitionById`` places each pair on its task and
    ``spark_partition_id()`` records where it really ran.
    """
    work = work_dir or new_work_dir(spark, "partition-map")
    topics = list(topics)
    numbering = number_topic_partitions(_partitions_of(spark, tables_dir, topics), topics)
    tasks = max(1, numbering.count())

    def tasks_of(batch: DataFrame, batch_id: int) -> DataFrame:
        # Counted before they are laid out: each task gets a few rows per day, not its partition's records.
        counts = batch.groupBy(_batch_date(), "topic", "partition").agg(F.count(F.lit(1)).alias("records"))
        return (counts.join(F.broadcast(numbering), ["topic", "partition"])
                .repartitionById(tasks, F.col("spark_partition"))
                .select("batch_date", F.spark_partition_id().alias("spark_partition"), "topic", "partition", "records"))

    sink = BatchSink(spark, f"{work}/maps", tasks_of)
    run_query(topic_stream(spark, tables_dir, topics, COUNTED), f"{work}/checkpoint",
              sink=sink, state_partitions=_state_partitions(spark))
    total = (sink.read_all().groupBy("batch_date", "spark_partition", "topic", "partition")
             .agg(F.sum("records").cast("bigint").alias("records")))
    w = Window.partitionBy("batch_date", "spark_partition")
    return total.withColumn("spark_partition_records", F.sum("records").over(w).cast("bigint"))


MULTI_TOPIC_PARTITION_MAP_SQL = f"""
WITH n AS (SELECT topic, UNNEST(range(partitions)) AS "partition" FROM topics WHERE topic IN ('plain-text', 'audit-log')),
num AS (SELECT topic, "partition", (ROW_NUMBER() OVER (ORDER BY topic, "partition") - 1)::INT AS spark_partition FROM n),
c AS (SELECT CAST(timezone('UTC', r."timestamp") AS DATE) AS batch_date, num.spark_partition, r.topic, r."partition", COUNT(*) AS records
      FROM {DISTINCT_RECORDS} r JOIN num ON num.topic = r.topic AND num."partition" = r."partition" GROUP BY ALL)
SELECT batch_date, spark_partition, topic, "partition", records::BIGINT AS records,
       (SUM(records) OVER (PARTITION BY batch_date, spark_partition))::BIGINT AS spark_partition_records FROM c
"""

# --------------------------------------------------------------------------- decoded rows and running counts


def subscribe_decode_strings(spark: SparkSession, tables_dir: str, topic: str = "plain-text",
                             work_dir: str | None = None, show: bool = True) -> DataFrame:
    """Every record of the topic as key and value text.  Each batch's new rows are
    written out and printed by the tasks that hold them."""
    work = work_dir or new_work_dir(spark, "decode-strings")

    def rows(batch: DataFrame, batch_id: int) -> DataFrame:
        out = decode_strings(batch)
        if show:
            print_rows(out)
        return out

    sink = BatchSink(spark, f"{work}/rows", rows, persist=show)  # printed and written
    run_query(topic_stream(spark, tables_dir, topic), f"{work}/checkpoint",
              sink=sink, state_partitions=_state_partitions(spark))
    return sink.read_all().select("key", "value")




def running_key_counts(spark: SparkSession, tables_dir: str, topic: str = "plain-text",
                       work_dir: str | None = None) -> DataFrame:
    """Running count of records per key (as text), the whole table emitted after each batch."""
    work = work_dir or new_work_dir(spark, "key-counts")
    counts = running_count_by_key(topic_stream(spark, tables_dir, topic, [*COUNTED, "key"]), text("key"))
    sink = BatchSink(spark, f"{work}/snapshots")
    run_query(counts, f"{work}/checkpoint", sink=sink, output_mode="complete",
              state_partitions=_state_partitions(spark))
    return sink.latest().select("key", "count")


RUNNING_KEY_COUNTS_SQL = f"""
SELECT decode(key) AS key, COUNT(*)::BIGINT AS count FROM {DISTINCT_RECORDS} WHERE topic = 'plain-text' GROUP BY ALL
"""


def running_count_relay(spark: SparkSession, tables_dir: str, topic: str = "plain-text",
                        work_dir: str | None = None, relay_trigger: str = "1 second") -> DataFrame:
    """Count all records so far, publish each running total to a relay topic, and
    read the relay topic with a second query on its own trigger.

    The first query's total goes out as one record per batch (key
    ``RunningCount``, value the count as text) through an idempotent sink.  The second query runs at the same
    time; it prints the relay records and keeps them.  It is stopped once the first one has ended and
    nothing is left to read.  The result is the relay topic's last record.
    """
    work = work_dir or new_work_dir(spark, "relay")
    relay = f"{work}/relay-topic"
    total = running_count(topic_stream(spark, tables_dir, topic, COUNTED))

    q1 = publish_stream(total, "relay", f"{work}/checkpoint-count", key=lambda: F.lit("RunningCount"),
                        value=lambda: F.col("count"), path=relay, output_mode="complete", wait=False,
                        state_partitions=_state_partitions(spark))
    relayed = (stream_files(spark, RECORD, f"{relay}/batch=*")
               .select(text("key").alias("key"), text("value").alias("value"), "offset"))

    def show_and_keep(batch: DataFrame, batch_id: int) -> DataFrame:
        print_rows(batch)
        return batch

    kept = BatchSink(spark, f"{work}/relay-read", show_and_keep, persist=True)
    q2 = run_query(relayed, f"{work}/checkpoint-read", sink=kept, processing_time=relay_trigger, wait=False)
    try:
        q1.awaitTermination()
        q2.processAllAvailable()
    finally:
        q1.stop()
        q2.stop()
    got = kept.read_all()
    return got.orderBy(F.col("offset").desc()).limit(1).select("key", "value")


RUNNING_COUNT_RELAY_SQL = f"""
SELECT 'RunningCount' AS key, CAST(COUNT(*) AS VARCHAR) AS value FROM {DISTINCT_RECORDS} WHERE topic = 'plain-text'
"""

# --------------------------------------------------------------------------- readers


def consumer_group_fan_out(spark: SparkSession, tables_dir: str, topic: str = "telemetry", readers: int = 2,
                           work_dir: str | None = None) -> DataFrame:
    """Independent readers (own checkpoint each) all read the whole topic; records
    per reader and partition, zeros included."""
    work = work_dir or new_work_dir(spark, "fan-out")
    sinks, queries = [], []
    for r in range(1, readers + 1):
        sink = BatchSink(spark, f"{work}/reader={r}",
                         lambda b, i: b.groupBy("partition").agg(F.count(F.lit(1)).alias("records")))
        queries.append(run_query(topic_stream(spark, tables_dir, topic, COUNTED), f"{work}/checkpoint-{r}", sink=sink,
                                 wait=False, state_partitions=_state_partitions(spark)))
        sinks.append((r, sink))
    for q in queries:
        q.awaitTermination()
    got = None
    for r, sink in sinks:
        part = sink.read_all().groupBy("partition").agg(F.sum("records").alias("records")).withColumn("reader", F.lit(r))
        got = part if got is None else got.unionByName(part)
    # One row per reader and partition: the topic's partition range, expanded per reader.
    grid = (partition_range(_partitions_of(spark, tables_dir, [topic]))
            .select("partition", F.explode(F.sequence(F.lit(1), F.lit(readers))).alias("reader")))
    return (grid.join(got, ["reader", "partition"], "left")
            .select(F.col("reader").cast("int"), F.col("partition").cast("int"),
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))


def consumer_group_split(spark: SparkSession, tables_dir: str, topic: str = "telemetry", readers: int = 2,
                         work_dir: str | None = None) -> DataFrame:
    """Readers sharing a group divide the topic's partitions in contiguous ranges;
    records per reader and assigned partition (zeros included)."""
    work = work_dir or new_work_dir(spark, "split")
    n = _partitions_of(spark, tables_dir, [topic]).collect()
    shares = reader_shares(n[0]["partitions"] if n else 0, readers)
    queries, parts = [], []
    for r, share in enumerate(shares, start=1):
        if not share:
            continue
        sink = BatchSink(spark, f"{work}/reader={r}",
                         lambda b, i: b.groupBy("partition").agg(F.count(F.lit(1)).alias("records")))
        stream = topic_stream(spark, tables_dir, topic, COUNTED, assign={topic: share})
        queries.append(run_query(stream, f"{work}/checkpoint-{r}", sink=sink, wait=False,
                                 state_partitions=_state_partitions(spark)))
        parts.append((r, share, sink))
    for q in queries:
        q.awaitTermination()
    out = None
    for r, share, sink in parts:
        counts = sink.read_all().groupBy("partition").agg(F.sum("records").alias("records"))
        grid = spark.createDataFrame([(r, p) for p in share], "reader int, partition int")
        rows = (grid.join(counts, "partition", "left")
                .select("reader", "partition", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        return spark.createDataFrame([], "reader int, partition int, records bigint")
    return out


def _share_sql(topic: str, readers: int) -> str:
    return f"""
WITH t AS (SELECT partitions AS n FROM topics WHERE topic = '{topic}'),
p AS (SELECT UNNEST(range(n)) AS "partition", n FROM t),
s AS (SELECT "partition", n, n // {readers} AS base, n % {readers} AS extra FROM p),
a AS (SELECT "partition", CASE WHEN "partition" < extra * (base + 1) THEN "partition" // (base + 1) + 1
                             ELSE extra + ("partition" - extra * (base + 1)) // base + 1 END AS reader FROM s),
c AS (SELECT "partition", COUNT(*) AS records FROM {DISTINCT_RECORDS} WHERE topic = '{topic}' GROUP BY ALL)
SELECT reader::INT AS reader, a."partition"::INT AS "partition", COALESCE(c.records, 0)::BIGINT AS records
FROM a LEFT JOIN c ON c."partition" = a."partition"
"""


CONSUMER_GROUP_SPLIT_SQL = _share_sql("telemetry", 2)

CONSUMER_GROUP_FAN_OUT_SQL = f"""
WITH p AS (SELECT UNNEST(range(partitions)) AS "partition" FROM topics WHERE topic = 'telemetry'),
c AS (SELECT "partition", COUNT(*) AS records FROM {DISTINCT_RECORDS} WHERE topic = 'telemetry' GROUP BY ALL)
SELECT r.reader::INT AS reader, p."partition"::INT AS "partition", COALESCE(c.records, 0)::BIGINT AS records
FROM p CROSS JOIN (SELECT UNNEST(range(1, 3)) AS reader) r LEFT JOIN c ON c."partition" = p."partition"
"""


def resume_after_growth(spark: SparkSession, tables_dir: str, topic: str = "audit-log",
                        work_dir: str | None = None) -> DataFrame:
    """Hand a topic that grew partitions from a first reader to a second one.

    The first reader knows only the partitions the topic had before it grew
    and reads all their records; it then commits its next offsets.  The second
    reader of the same group starts from those positions (and from the
    earliest record of partitions with no position), so together they read
    every record once.  Counts per reader, wave (before or after the growth)
    and partition, zeros included.
    """
    work = work_dir or new_work_dir(spark, "growth")
    meta = read_table(spark, tables_dir, "topics").where(F.col("topic") == topic).collect()[0]
    initial, total, grown_at = meta["initial_partitions"], meta["partitions"], meta["grown_at"]

    def per_wave(batch: DataFrame, batch_id: int) -> DataFrame:
        wave = (F.when(F.lit(grown_at).isNotNull() & (F.col("timestamp") < F.lit(grown_at)), F.lit("before"))
                .otherwise(F.lit("after"))) if grown_at is not None else F.lit("before")
        return batch.groupBy("topic", "partition", wave.alias("wave")).agg(
            F.count(F.lit(1)).alias("records"), F.max("offset").alias("max_offset"))

    first = BatchSink(spark, f"{work}/first", per_wave)
    run_query(topic_stream(spark, tables_dir, topic, COUNTED, assign={topic: range(initial)}),
              f"{work}/checkpoint-first", sink=first, state_partitions=_state_partitions(spark))
    got_first = first.read_all()
    positions = next_positions(got_first.withColumnRenamed("max_offset", "offset"), {topic: total})
    spark.createDataFrame([(*place, offset) for place, offset in positions.items()],
                          "topic string, partition int, next_offset long").write.mode("overwrite").parquet(f"{work}/commits")

    second = BatchSink(spark, f"{work}/second", per_wave)
    run_query(topic_stream(spark, tables_dir, topic, COUNTED, positions=positions), f"{work}/checkpoint-second",
              sink=second, state_partitions=_state_partitions(spark))
    counts = (got_first.withColumn("reader", F.lit("first"))
              .unionByName(second.read_all().withColumn("reader", F.lit("second")))
              .groupBy("reader", "wave", "partition").agg(F.sum("records").alias("records")))
    grid = spark.createDataFrame([(r, w, p) for r in ("first", "second") for w in ("before", "after")
                                  for p in range(total)], "reader string, wave string, partition int")
    return (grid.join(counts, ["reader", "wave", "partition"], "left")
            .select("reader", "wave", "partition", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))


RESUME_AFTER_GROWTH_SQL = f"""
WITH t AS (SELECT * FROM topics WHERE topic = 'audit-log'),
r AS (SELECT r."partition", CASE WHEN r."timestamp" < t.grown_at THEN 'before' ELSE 'after' END AS wave,
             CASE WHEN r."partition" < t.initial_partitions THEN 'first' ELSE 'second' END AS reader
      FROM {DISTINCT_RECORDS} r JOIN t ON t.topic = r.topic),
g AS (SELECT rd.reader, w.wave, UNNEST(range(t.partitions)) AS "partition"
      FROM t, (SELECT UNNEST(['first', 'second']) AS reader) rd, (SELECT UNNEST(['before', 'after']) AS wave) w),
c AS (SELECT reader, wave, "partition", COUNT(*) AS n FROM r GROUP BY ALL)
SELECT g.reader, g.wave, g."partition"::INT AS "partition", COALESCE(c.n, 0)::BIGINT AS records
FROM g LEFT JOIN c ON c.reader = g.reader AND c.wave = g.wave AND c."partition" = g."partition"
"""

# --------------------------------------------------------------------------- failures and restarts


class InjectedBatchFailure(RuntimeError):
    """Raised on purpose inside a batch callback."""


def restart_after_failure(spark: SparkSession, tables_dir: str, topic: str = "telemetry",
                          work_dir: str | None = None, fail_batch: int = 0) -> DataFrame:
    """Count records per batch date in a stream whose batch ``fail_batch`` fails
    once; the failure reaches the waiting caller, the query is restarted from
    its checkpoint and finishes.  The idempotent sink writes each batch once."""
    work = work_dir or new_work_dir(spark, "restart")
    state = {"failed": False}

    def counts(batch: DataFrame, batch_id: int) -> DataFrame:
        if batch_id == fail_batch and not state["failed"]:
            state["failed"] = True
            raise InjectedBatchFailure(f"injected failure in batch {batch_id}")
        return batch.groupBy(_batch_date()).agg(F.count(F.lit(1)).alias("records"))

    sink = BatchSink(spark, f"{work}/counts", counts)
    try:
        run_query(topic_stream(spark, tables_dir, topic, COUNTED), f"{work}/checkpoint", sink=sink,
                  state_partitions=_state_partitions(spark))
    except StreamingQueryException:
        pass  # surfaced to us as the waiting caller; restart below
    if not state["failed"]:
        raise RuntimeError("the injected failure did not happen")
    run_query(topic_stream(spark, tables_dir, topic, COUNTED), f"{work}/checkpoint", sink=sink)
    return (BatchSink(spark, f"{work}/counts").read_all().groupBy("batch_date")
            .agg(F.sum("records").cast("bigint").alias("records")))


RESTART_AFTER_FAILURE_SQL = f"""
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS batch_date, COUNT(*)::BIGINT AS records
FROM {DISTINCT_RECORDS} WHERE topic = 'telemetry' GROUP BY ALL
"""


def failure_propagation(spark: SparkSession, tables_dir: str, topic: str = "telemetry",
                        work_dir: str | None = None) -> DataFrame:
    """Run a stream whose batch callback raises, and report what the waiting caller
    received: one row with the query id, whether it stopped, the error class
    and message, and the size of the batch that failed."""
    work = work_dir or new_work_dir(spark, "failure")
    seen = {}

    def explode_batch(batch: DataFrame, batch_id: int) -> None:
        seen["records"] = batch.count()
        seen["batch"] = batch_id
        raise InjectedBatchFailure(f"batch {batch_id} rejected on purpose")

    q = run_query(topic_stream(spark, tables_dir, topic, COUNTED), f"{work}/checkpoint", sink=explode_batch, wait=False,
                  state_partitions=_state_partitions(spark))
    error, message = None, None
    try:
        q.awaitTermination()
    except StreamingQueryException as e:
        error, message = type(e).__name__, str(e)
    row = (q.id, not q.isActive, error, "InjectedBatchFailure" in (message or ""), seen.get("batch"),
           seen.get("records"))
    return spark.createDataFrame([row], "query_id string, stopped boolean, error string, "
                                        "callback_error_seen boolean, failed_batch long, batch_records long")


# --------------------------------------------------------------------------- writer


_GATED_COLUMNS = ["topic", "partition", "offset", "key", "value"]
_GATED_ARROW = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                          ("key", pa.string()), ("value", pa.string())])


def gated_row_writer(spark: SparkSession, tables_dir: str, topic: str = "telemetry",
                     work_dir: str | None = None) -> DataFrame:
    """Write the topic's records through a per-partition row writer that accepts
    only even topic partitions.

    Records are laid out one task per topic partition (``repartitionById``),
    so the writer's ``open(partition_id, epoch_id)`` sees the topic partition
    and can reject odd ones; accepted rows go to one file per
    (partition, epoch).  The written files are the result.
    """
    work = work_dir or new_work_dir(spark, "gated")
    n = _partitions_of(spark, tables_dir, [topic]).collect()
    parts = n[0]["partitions"] if n else 1
    rows = (topic_stream(spark, tables_dir, topic).repartitionById(parts, F.col("partition"))
            .select("topic", "partition", "offset", text("key").alias("key"), text("value").alias("value")))
    # Ship the writer's code with it, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(writer_module)
    writer = PartitionFileWriter(f"{work}/written", _GATED_COLUMNS, _GATED_ARROW, accept=EvenPartitions())
    q = (rows.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreach(writer)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    files = list_paths(spark, f"{work}/written/epoch=*/part-*.parquet")
    if not files:
        return spark.createDataFrame([], "topic string, partition int, offset bigint, key string, value string")
    return spark.read.parquet(*files).select(*_GATED_COLUMNS)


GATED_ROW_WRITER_SQL = f"""
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value
FROM {DISTINCT_RECORDS} WHERE topic = 'telemetry' AND "partition" % 2 = 0
"""

# --------------------------------------------------------------------------- compacted topic upsert


def streaming_profile_upsert(spark: SparkSession, tables_dir: str, topic: str = "profiles",
                             work_dir: str | None = None, buckets: int = 64) -> DataFrame:
    """Keep a table of the current value per (partition, key) from a compacted topic stream.

    Each batch is merged into a ``KeyedTable``: a record replaces its key's row
    only with a higher offset, and a null value is kept as a tombstone so an
    older record arriving later cannot bring the key back.  Only the hash
    buckets a batch touches are rewritten, as new versions; a replayed batch
    rebuilds only versions that are missing, so restarts change nothing.
    """
    work = work_dir or new_work_dir(spark, "upsert")
    table = KeyedTable(spark, f"{work}/table", ["partition", "key"], "offset", buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("key").isNotNull()).select("partition", "key", "offset", "value", "timestamp")
        table.merge(rows, batch_id)

    run_query(topic_stream(spark, tables_dir, topic), f"{work}/checkpoint", sink=merge,
              state_partitions=_state_partitions(spark))
    current = table.read()
    if current is None:
        return spark.createDataFrame([], "partition int, key string, value string, offset bigint, timestamp timestamp")
    return current.where(F.col("value").isNotNull()).select(
        "partition", text("key").alias("key"), text("value").alias("value"), "offset", "timestamp")


STREAMING_PROFILE_UPSERT_SQL = f"""
WITH r AS (SELECT * FROM {DISTINCT_RECORDS} WHERE topic = 'profiles' AND key IS NOT NULL),
l AS (SELECT "partition", key, ARG_MAX((value, "offset", "timestamp"), "offset") AS x FROM r GROUP BY ALL)
SELECT "partition", decode(key) AS key, decode(x[1]) AS value, x[2] AS "offset", x[3] AS "timestamp"
FROM l WHERE x[1] IS NOT NULL
"""

# --------------------------------------------------------------------------- windows


def windowed_counts_with_watermark(spark: SparkSession, tables_dir: str, topic: str = "clickstream",
                                   window: str = "5 minutes", watermark: str = "10 minutes",
                                   work_dir: str | None = None) -> DataFrame:
    """Records per key and event-time window, emitted once a window is closed by
    the watermark (append mode); records arriving behind the watermark are
    dropped, so window state stays bounded.  Keys are shown as text.

    The folder ``progress`` of the work folder gets a row for each batch: records read, and records dropped as late.
    """
    work = work_dir or new_work_dir(spark, "windowed")
    # The watermark comes before the de-duplication, so that its state is cleared too.
    timed = subscribe_many(spark, [topic], tables_dir).where(F.col("timestampType") != -1)
    s = drop_replays(counted(timed.select("topic", "partition", "offset", "key", "timestamp")).withWatermark("timestamp", watermark),
                     ["timestamp"])
    counts = (s.groupBy(text("key").alias("key"), F.window("timestamp", window).alias("w"))
              .agg(F.count(F.lit(1)).alias("records"))
              .select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records"))
    sink = BatchSink(spark, f"{work}/closed")
    with ProgressLog(spark) as progress:
        run_query(counts, f"{work}/checkpoint", sink=sink, output_mode="append", state_partitions=_state_partitions(spark), query_name=work)
    progress.table().write.mode("append").parquet(f"{work}/progress")
    if not list_paths(spark, f"{work}/closed/batch=*/_SUCCESS"):
        return spark.createDataFrame([], "key string, window_start timestamp, window_end timestamp, records bigint")
    return sink.read_all().select("key", "window_start", "window_end", "records")


def approx_distinct_devices_hourly(spark: SparkSession, tables_dir: str, topic: str = "telemetry",
                                   work_dir: str | None = None, log_buckets: int = 12) -> DataFrame:
    """Per UTC hour of record time: exact records and an estimate of distinct
    devices (keys), updated as late records arrive (update mode).

    The estimate is a HyperLogLog sketch of 2 ** ``log_buckets`` buckets kept in
    streaming state: one binary value of a few KB per hour, whatever the number of
    devices, with a relative error of about 1.6% at 12.
    """
    work = work_dir or new_work_dir(spark, "devices-hourly")
    s = topic_stream(spark, tables_dir, topic).where(F.col("key").isNotNull() & (F.col("timestampType") != -1))
    agg = (s.groupBy(floor_to("timestamp", "hour").alias("hour_start"))
           .agg(F.count(F.lit(1)).alias("records"),
                F.hll_sketch_estimate(F.hll_sketch_agg("key", log_buckets)).cast("double").alias("devices_est")))
    sink = BatchSink(spark, f"{work}/updates")
    run_query(agg, f"{work}/checkpoint", sink=sink, output_mode="update", state_partitions=_state_partitions(spark))
    return sink.latest_per_key(["hour_start"]).select("hour_start", "records", "devices_est")


def throughput_per_minute_stream(spark: SparkSession, tables_dir: str, topics: Sequence[str] | None = None,
                                 work_dir: str | None = None) -> DataFrame:
    """Records, key bytes and value bytes per topic and UTC minute of record time,
    kept up to date over a record stream (update mode, late records included).

    The final state equals the batch report ``log_reports.throughput_per_minute``.
    With ``topics`` None every topic of the log is read.
    """
    work = work_dir or new_work_dir(spark, "throughput")
    read = stream_table(spark, tables_dir) if topics is None else subscribe_many(spark, list(topics), tables_dir)
    s = drop_replays(read.where(F.col("timestampType") != -1).select(
        "topic", "partition", "offset", "timestamp", F.octet_length("key").alias("key_size"), F.octet_length("value").alias("value_size")))
    agg = (s.groupBy("topic", floor_to("timestamp", "minute").alias("minute_start"))
           .agg(F.count(F.lit(1)).alias("records"),
                F.coalesce(F.sum("key_size"), F.lit(0)).cast("bigint").alias("key_bytes"),
                F.coalesce(F.sum("value_size"), F.lit(0)).cast("bigint").alias("value_bytes")))
    sink = BatchSink(spark, f"{work}/updates")
    run_query(agg, f"{work}/checkpoint", sink=sink, output_mode="update")
    return sink.latest_per_key(["topic", "minute_start"]).select("topic", "minute_start", "records", "key_bytes",
                                                                 "value_bytes")


THROUGHPUT_PER_MINUTE_STREAM_SQL = f"""
SELECT topic, to_timestamp((epoch_ms("timestamp") // 60000) * 60) AS minute_start, COUNT(*)::BIGINT AS records,
       COALESCE(SUM(octet_length(key)), 0)::BIGINT AS key_bytes,
       COALESCE(SUM(octet_length(value)), 0)::BIGINT AS value_bytes
FROM {DISTINCT_RECORDS} WHERE "timestampType" <> -1 GROUP BY ALL
"""
