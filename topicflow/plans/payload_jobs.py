"""Payload and record-table jobs: decoding trades and telemetry, compacted
topics, record listings, snapshots, trade publishing and log ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.functions.codecs import decode_trade, encode_trade, json_kind, json_variant, text, typed_field, valid_utf8
from topicflow.functions.timecols import utc_date
from topicflow.operators.records import describe_timestamps, distinct_records, dump_records as dump
from topicflow.operators.routing import publish_files, route_by_topic
from topicflow.operators.scans import offset_bucket, ordered_scan
from topicflow.plans.sqlparts import DISTINCT_RECORDS, trade_payload_ctes
from topicflow.schemas import RECORD
from topicflow.session import materialize, new_work_dir
from topicflow.sources.tables import read_table
from topicflow.sources.topics import read_snapshot, read_topic, stream_table
from topicflow.streaming.dedup import drop_replays
from topicflow.streaming.runner import BatchSink, run_query


def _topic_records(spark: SparkSession, tables_dir: str, topics, cols=None) -> DataFrame:
    """Distinct records of ``topics``, projected to ``cols`` (plus the record id)
    before de-duplication so unused payload bytes are never shuffled."""
    if isinstance(topics, str):
        topics = [topics]
    df = read_table(spark, tables_dir, "topic_log").where(F.col("topic").isin(list(topics)))
    if cols is not None:
        df = df.select(*dict.fromkeys(["topic", "partition", "offset", *cols]))
    return distinct_records(df)


def trade_topics(spark: SparkSession, tables_dir: str) -> list[str]:
    """Names of topics whose payload format is ``trade`` (a lookup on the topic list)."""
    rows = read_table(spark, tables_dir, "topics").where(F.col("payload_format") == "trade").select("topic").collect()
    return sorted(r[0] for r in rows)


# --------------------------------------------------------------------------- trades

def decode_trades(records: DataFrame) -> DataFrame:
    """Records with a ``trade`` struct column, null where the payload does not decode."""
    return records.withColumn("trade", decode_trade("value"))


def decode_trade_payload(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed symbol, price and volume of every decoding trade-topic record.
    Records that do not decode are written to ``quarantine_path``, or else to a new work folder."""
    quarantine_path = quarantine_path or new_work_dir(spark, "decode-trade-payload")
    log = read_topic(spark, tables_dir, trade_topics(spark, tables_dir)).select("topic", "partition", "offset", "value")
    r = materialize(distinct_records(decode_trades(log).drop("value")))  # two outputs, decoded once
    (r.where(F.col("trade").isNull()).select("topic", "partition", "offset", F.lit("undecodable").alias("reason"))
     .write.parquet(quarantine_path))
    return r.where(F.col("trade").isNotNull()).select("topic", "partition", "offset", "trade.*")


DECODE_TRADE_PAYLOAD_SQL = f"""
WITH {trade_payload_ctes()}
SELECT topic, "partition", "offset", symbol, price, volume FROM trades
"""


def encode_publish_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every trade print as a keyless record on topic ``ticks.<symbol>``
    (partition 0), publish the records partitioned by topic, and decode what a
    reader gets back."""
    prints = read_table(spark, tables_dir, "trade_prints")
    out = route_by_topic(prints.select(encode_trade("symbol", "price", "volume").alias("value"), "symbol"),
                         F.concat(F.lit("ticks."), F.col("symbol")))
    work = new_work_dir(spark, "ticks")
    publish_files(out.select("key", "value", "topic", "partition"), f"{work}/topic")
    back = spark.read.parquet(f"{work}/topic")
    v = json_variant(back["value"])
    return back.select("topic", "partition", typed_field(v, "symbol", "string").alias("symbol"),
                       typed_field(v, "price", "number").alias("price"),
                       typed_field(v, "volume", "integer").alias("volume"))


ENCODE_PUBLISH_TRADES_SQL = """
SELECT 'ticks.' || symbol AS topic, 0 AS "partition", symbol, price, volume FROM trade_prints
"""

# --------------------------------------------------------------------------- compacted topics


def current_values(records: DataFrame) -> DataFrame:
    """Current value per (partition, key) of a compacted topic: the highest-offset
    record wins and a null value deletes the key.  ``max`` over an (offset,
    ...) struct is a map-side combinable aggregate, so a hot key costs one
    partial row per task."""
    keyed = records.where(F.col("key").isNotNull())
    last = F.max(F.struct("offset", "value", "timestamp")).alias("__last")
    return (keyed.groupBy("partition", "key").agg(last)
            .where(F.col("__last.value").isNotNull())
            .select("partition", text("key").alias("key"), text(F.col("__last.value")).alias("value"),
                    F.col("__last.offset").alias("offset"), F.col("__last.timestamp").alias("timestamp")))


def compacted_profiles_snapshot(spark: SparkSession, tables_dir: str, topic: str = "profiles") -> DataFrame:
    """Current value of every key of a compacted topic."""
    return current_values(_topic_records(spark, tables_dir, topic, ["key", "value", "timestamp"]))


COMPACTED_PROFILES_SNAPSHOT_SQL = f"""
WITH r AS (SELECT * FROM {DISTINCT_RECORDS} WHERE topic = 'profiles' AND key IS NOT NULL),
l AS (SELECT "partition", key, ARG_MAX((value, "offset", "timestamp"), "offset") AS x FROM r GROUP BY ALL)
SELECT "partition", decode(key) AS key, decode(x[1]) AS value, x[2] AS "offset", x[3] AS "timestamp"
FROM l WHERE x[1] IS NOT NULL
"""


def profile_change_history(spark: SparkSession, tables_dir: str, topic: str = "profiles",
                           bucket_width: int = 1 << 20) -> DataFrame:
    """Change history per (partition, key) in offset order: version number and
    change kind (insert, update, unchanged, delete).

    The previous record of a key comes from ``ordered_scan`` (max of an
    (offset, value digest) struct over lower offsets, in offset buckets), so
    a hot key is spread over many tasks.
    """
    # Two chained scans read this input from several branches: compute it once.
    r = materialize(_topic_records(spark, tables_dir, topic, ["key", "value"]).where(F.col("key").isNotNull())
                    .select("partition", "key", "offset", "value"))
    digest = F.struct(F.col("offset").alias("o"), F.col("value").isNull().alias("n"),
                      F.sha2(F.col("value"), 256).alias("d"), F.octet_length("value").alias("l"))
    r = ordered_scan(r, ["partition", "key"], "offset", offset_bucket(width=bucket_width), digest, "max", "__prev")
    r = ordered_scan(r, ["partition", "key"], "offset", offset_bucket(width=bucket_width), F.lit(1), "sum", "__before")
    prev = F.col("__prev")
    same = (prev["d"] == F.sha2(F.col("value"), 256)) & (prev["l"] == F.octet_length("value"))
    change = (F.when(F.col("value").isNull(), F.lit("delete"))
              .when(prev.isNull() | prev["n"], F.lit("insert"))
              .when(same, F.lit("unchanged"))
              .otherwise(F.lit("update")))
    return r.select("partition", text("key").alias("key"), "offset", text("value").alias("value"),
                    (F.col("__before") + 1).cast("int").alias("version"), change.alias("change"))


PROFILE_CHANGE_HISTORY_SQL = f"""
WITH r AS (SELECT * FROM {DISTINCT_RECORDS} WHERE topic = 'profiles' AND key IS NOT NULL),
s AS (SELECT *, LAG(value) OVER w AS prev, LAG("offset") OVER w AS prev_off, ROW_NUMBER() OVER w AS version FROM r
      WINDOW w AS (PARTITION BY "partition", key ORDER BY "offset"))
SELECT "partition", decode(key) AS key, "offset", decode(value) AS value, version::INT AS version,
       CASE WHEN value IS NULL THEN 'delete' WHEN prev_off IS NULL OR prev IS NULL THEN 'insert'
            WHEN value = prev THEN 'unchanged' ELSE 'update' END AS change
FROM s
"""

# --------------------------------------------------------------------------- telemetry


def decode_telemetry(records: DataFrame) -> DataFrame:
    """Typed telemetry fields; ``decoded`` is false when the value is not a UTF-8 JSON object."""
    v = F.when(valid_utf8("value"), json_variant("value"))
    return records.select(
        "*", (F.coalesce(json_kind(v) == "OBJECT", F.lit(False))).alias("decoded"),
        typed_field(v, "device", "string").alias("device"), typed_field(v, "seq", "integer").alias("seq"),
        typed_field(v, "temp_c", "number").alias("temp_c"), typed_field(v, "battery", "number").alias("battery"),
        typed_field(v, "fw", "string").alias("fw"))


def telemetry_device_summary(spark: SparkSession, tables_dir: str, topic: str = "telemetry") -> DataFrame:
    """Per device (record key): records, valid readings, mean/min/max temperature
    and last contact time."""
    log = read_topic(spark, tables_dir, topic).where(F.col("key").isNotNull())
    r = distinct_records(decode_telemetry(log).select(
        "topic", "partition", "offset", "key", "timestamp", "timestampType", "decoded", "temp_c"))
    temp = F.when(F.col("decoded"), F.col("temp_c"))
    return (r.groupBy("key")
            .agg(F.count(F.lit(1)).alias("records"), F.count(temp).alias("valid_readings"),
                 F.avg(temp).alias("mean_temp_c"), F.min(temp).alias("min_temp_c"), F.max(temp).alias("max_temp_c"),
                 F.max(F.when(F.col("timestampType").isin(0, 1), F.col("timestamp"))).alias("last_seen"))
            .select(text("key").alias("device"), "records", "valid_readings", "mean_temp_c", "min_temp_c",
                    "max_temp_c", "last_seen"))


_TELEMETRY_CTE = f"""d AS (SELECT r.*, TRY(decode(r.value)::JSON) AS j FROM {DISTINCT_RECORDS} r WHERE topic = 'telemetry'),
t AS (SELECT *, json_type(j) = 'OBJECT' AS ok,
             CASE WHEN json_type(j, 'temp_c') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> 'temp_c')::DOUBLE END AS temp_c,
             CASE WHEN json_type(j, 'battery') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> 'battery')::DOUBLE END AS battery,
             CASE WHEN json_type(j, 'seq') IN ('BIGINT', 'UBIGINT') THEN (j ->> 'seq')::BIGINT END AS seq,
             CASE WHEN json_type(j, 'device') = 'VARCHAR' THEN j ->> 'device' END AS device,
             CASE WHEN json_type(j, 'fw') = 'VARCHAR' THEN j ->> 'fw' END AS fw FROM d)"""

TELEMETRY_DEVICE_SUMMARY_SQL = f"""
WITH {_TELEMETRY_CTE}
SELECT decode(key) AS device, COUNT(*)::BIGINT AS records, COUNT(temp_c) FILTER (WHERE ok)::BIGINT AS valid_readings,
       AVG(temp_c) FILTER (WHERE ok) AS mean_temp_c, MIN(temp_c) FILTER (WHERE ok) AS min_temp_c,
       MAX(temp_c) FILTER (WHERE ok) AS max_temp_c,
       MAX("timestamp") FILTER (WHERE "timestampType" IN (0, 1)) AS last_seen
FROM t WHERE key IS NOT NULL GROUP BY key
"""


def telemetry_to_table(spark: SparkSession, tables_dir: str, topic: str = "telemetry",
                       table_path: str | None = None) -> DataFrame:
    """Decode telemetry records into a readings table partitioned by UTC day.

    Runs as a stream over the record files with a checkpoint, so each run
    appends only records it has not written before; records that do not
    decode go to a quarantine folder with topic, partition and offset.
    """
    work = table_path or new_work_dir(spark, "telemetry")
    src = drop_replays(stream_table(spark, tables_dir).where(F.col("topic") == topic))

    quarantine = BatchSink(spark, f"{work}/quarantine")

    def readings(batch: DataFrame, batch_id: int) -> DataFrame:
        d = decode_telemetry(batch)
        quarantine(d.where(~F.col("decoded")).select("topic", "partition", "offset", F.lit("undecodable").alias("reason")), batch_id)
        return d.where(F.col("decoded")).select(
            "partition", "offset", "device", "seq", "temp_c", "battery", "fw", F.col("timestamp").alias("ts"),
            F.when(F.col("timestampType") != -1, utc_date("timestamp")).alias("day"))

    sink = BatchSink(spark, f"{work}/readings", readings, partition_by=("day",), persist=True)
    run_query(src, f"{work}/checkpoint", sink=sink)
    schema = ("partition int, offset bigint, device string, seq bigint, temp_c double, battery double, fw string, "
              "ts timestamp, day date, batch bigint")
    return sink.read_all(schema).select("partition", "offset", "device", "seq", "temp_c", "battery", "fw",
                                                 "ts", F.col("day").cast("date").alias("day"))


TELEMETRY_TO_TABLE_SQL = f"""
WITH {_TELEMETRY_CTE}
SELECT "partition", "offset", device, seq, temp_c, battery, fw, "timestamp" AS ts,
       CASE WHEN "timestampType" <> -1 THEN CAST(timezone('UTC', "timestamp") AS DATE) END AS day
FROM t WHERE ok
"""

# --------------------------------------------------------------------------- listings


def timestamp_report(spark: SparkSession, tables_dir: str, topics=("alerts", "plain-text")) -> DataFrame:
    """Every record of the topics with key text, timestamp type name and UTC time of day."""
    return describe_timestamps(_topic_records(spark, tables_dir, list(topics), ["key", "timestamp", "timestampType"]))


TIMESTAMP_REPORT_SQL = f"""
SELECT topic, "partition", "offset", decode(key) AS key,
       CASE "timestampType" WHEN 0 THEN 'CreateTime' WHEN 1 THEN 'LogAppendTime' WHEN -1 THEN 'NoTimestampType' END
           AS timestamp_type,
       strftime(timezone('UTC', "timestamp"), '%H:%M:%S.%g') AS time
FROM {DISTINCT_RECORDS} WHERE topic IN ('alerts', 'plain-text')
"""


def dump_records(spark: SparkSession, tables_dir: str, topic: str = "clickstream") -> DataFrame:
    """Every record of the topic with the read task holding it, one task per topic partition."""
    n = read_table(spark, tables_dir, "topics").where(F.col("topic") == topic).select("partitions").collect()
    parts = n[0][0] if n else 1
    return dump(_topic_records(spark, tables_dir, topic, ["key", "value"]), parts)


DUMP_RECORDS_SQL = f"""
SELECT "partition" AS spark_partition, topic, "partition", "offset", decode(key) AS key, decode(value) AS value
FROM {DISTINCT_RECORDS} WHERE topic = 'clickstream'
"""


def topic_snapshot(spark: SparkSession, tables_dir: str, topic: str = "profiles", n: int = 5) -> DataFrame:
    """First ``n`` records of the topic by offset then partition."""
    snap = read_snapshot(_topic_records(spark, tables_dir, topic, ["key", "value"]), n)
    return snap.select("partition", "offset", text("key").alias("key"), text("value").alias("value"))


TOPIC_SNAPSHOT_SQL = f"""
SELECT "partition", "offset", decode(key) AS key, decode(value) AS value
FROM {DISTINCT_RECORDS} WHERE topic = 'profiles' ORDER BY "offset", "partition" LIMIT 5
"""

# --------------------------------------------------------------------------- log ingestion


def record_problems(records: DataFrame, topics: DataFrame) -> DataFrame:
    """Add ``reason`` for rows that are not valid records (null when valid)."""
    dims = F.broadcast(topics.select("topic", F.col("partitions").alias("__n")))
    x = records.join(dims, "topic", "left")
    reason = (F.when(F.col("__n").isNull(), F.lit("unknown_topic"))
              .when((F.col("partition") < 0) | (F.col("partition") >= F.col("__n")), F.lit("unknown_partition"))
              .when(F.col("offset") < 0, F.lit("negative_offset"))
              .when(~F.col("timestampType").isin(-1, 0, 1), F.lit("bad_timestamp_type")))
    return x.withColumn("reason", reason).drop("__n")


def ingest_topic_log(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Load landed record files with the fixed record schema into a clean record
    table partitioned by topic and partition.

    Runs as a file stream with a checkpoint: a restart resumes after the last
    committed batch, and replayed copies of a record are dropped by streaming
    de-duplication on (topic, partition, offset).  Invalid rows go to a
    quarantine folder with a reason.
    """
    work = table_path or new_work_dir(spark, "ingest-log")
    topics = read_table(spark, tables_dir, "topics")
    src = stream_table(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)

    quarantine = BatchSink(spark, f"{work}/quarantine")

    def clean(batch: DataFrame, batch_id: int) -> DataFrame:
        checked = record_problems(batch, topics)
        quarantine(checked.where(F.col("reason").isNotNull()), batch_id)
        return checked.where(F.col("reason").isNull()).drop("reason")

    valid_ids = drop_replays(src)
    sink = BatchSink(spark, f"{work}/records", clean, partition_by=("topic", "partition"), persist=True)
    run_query(valid_ids, f"{work}/checkpoint", sink=sink)
    schema = T.StructType(list(RECORD.fields) + [T.StructField("batch", T.LongType())])
    return sink.read_all(schema).select(*RECORD.fieldNames())


INGEST_TOPIC_LOG_SQL = """
SELECT DISTINCT r.* FROM topic_log r JOIN topics t ON t.topic = r.topic
WHERE r."partition" >= 0 AND r."partition" < t.partitions AND r."offset" >= 0 AND r."timestampType" IN (-1, 0, 1)
"""


def payload_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields that the JSON payloads of each topic carry, their types, how often, and from when to when.

    Only payloads that are one JSON object count, and only the fields of that object itself.  A number written without fraction
    and exponent is an integer, any other one a decimal.
    """
    formats = read_table(spark, tables_dir, "topics").where(F.col("payload_format").isin("json", "trade")).select("topic")
    log = read_table(spark, tables_dir, "topic_log").join(F.broadcast(formats), "topic")
    parsed = log.withColumn("v", F.when(valid_utf8("value"), json_variant("value"))).where(json_kind(F.col("v")) == "OBJECT")
    fields = parsed.drop("key", "value").lateralJoin(spark.tvf.variant_explode(F.col("v").outer())).select(
        "topic", "partition", "offset", "timestamp", "timestampType", F.col("key").alias("field"), F.schema_of_variant("value").alias("kind"))
    # Whole numbers that a bigint cannot hold are decimals without a fraction, of 19 digits or more.
    kind = F.col("kind")
    named = (F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.rlike(r"^DECIMAL\((19|[23]\d),0\)$"), "integer")
             .when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "decimal").when(kind == "VOID", "null")
             .otherwise(F.lower(F.regexp_extract(kind, "^([A-Z]+)", 1))))
    timed = F.when(F.col("timestampType").isin(0, 1), F.col("timestamp"))
    return (fields.withColumn("type", named).drop("kind").distinct().groupBy("topic", "field", "type")
            .agg(F.count(F.lit(1)).alias("records"), F.min(timed).alias("first_seen"), F.max(timed).alias("last_seen")))


PAYLOAD_FIELD_INVENTORY_SQL = f"""
WITH r AS (SELECT r.topic, r."partition", r."offset", r."timestamp", r."timestampType", TRY(decode(r.value)::JSON) AS j
           FROM {DISTINCT_RECORDS} r JOIN topics t ON t.topic = r.topic WHERE t.payload_format IN ('json', 'trade')),
e AS (SELECT r.topic, r."partition", r."offset", r."timestamp", r."timestampType", f.key AS field, ARG_MAX(f.type, f.id) AS kind
      FROM (SELECT * FROM r WHERE json_type(j) = 'OBJECT') r, json_each(r.j) f GROUP BY ALL)
SELECT topic, field, CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'decimal'
                     ELSE lower(kind) END AS type, COUNT(*)::BIGINT AS records,
       MIN("timestamp") FILTER (WHERE "timestampType" IN (0, 1)) AS first_seen, MAX("timestamp") FILTER (WHERE "timestampType" IN (0, 1)) AS last_seen
FROM e GROUP BY ALL
"""
