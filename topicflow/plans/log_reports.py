"""Reports over the record log: offsets, copies, retries, keys, sizes, lateness,
routing and retention.

Every report first collapses repeated rows of a (topic, partition, offset) into
one record (``distinct_records``), projecting only the columns it needs so the
de-duplication shuffle carries no unused payload bytes.  Group-bys then run with
map-side partial aggregation; order-dependent steps use ``ordered_scan`` so a
hot partition or key is split over many tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions.codecs import is_json_object, valid_utf8
from topicflow.functions.hashing import key_partition, murmur2, positive_hash
from topicflow.functions.timecols import floor_to
from topicflow.operators.diagnostics import partition_sizes
from topicflow.operators.routing import publish_files
from topicflow.operators.records import distinct_records, timed
from topicflow.operators.scans import offset_bucket, ordered_scan
from topicflow.plans.sqlparts import DISTINCT_RECORDS, murmur2_ctes
from topicflow.session import materialize, new_work_dir
from topicflow.sources.tables import read_table


def _records(spark: SparkSession, tables_dir: str, *cols: str, topic: str | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "topic_log")
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    need = list(dict.fromkeys(["topic", "partition", "offset", *cols]))
    return distinct_records(df.select(*need))


def _timed_ts():
    return F.when(F.col("timestampType").isin(0, 1), F.col("timestamp"))


# --------------------------------------------------------------------------- offsets

def partition_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, first/last offset, missing offsets, first/last time."""
    r = _records(spark, tables_dir, "timestamp", "timestampType")
    return (r.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"), F.min(_timed_ts()).alias("first_ts"),
                 F.max(_timed_ts()).alias("last_ts"))
            .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
            .select("topic", "partition", "records", "min_offset", "max_offset", "missing", "first_ts", "last_ts"))


PARTITION_OFFSET_SUMMARY_SQL = f"""
SELECT topic, "partition", COUNT(*)::BIGINT AS records, MIN("offset") AS min_offset, MAX("offset") AS max_offset,
       (MAX("offset") - MIN("offset") + 1 - COUNT(*))::BIGINT AS missing,
       MIN(CASE WHEN "timestampType" IN (0, 1) THEN "timestamp" END) AS first_ts,
       MAX(CASE WHEN "timestampType" IN (0, 1) THEN "timestamp" END) AS last_ts
FROM {DISTINCT_RECORDS} GROUP BY topic, "partition"
"""


def replay_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: landed rows, distinct records, repeated rows, and record ids whose
    repeated rows disagree in some column.

    Row contents are compared through min and max of a struct (map-side
    combinable); the value enters as its SHA-256 digest and length so the
    shuffle does not carry payload bytes.
    """
    df = read_table(spark, tables_dir, "topic_log")
    content = F.struct("key", F.sha2("value", 256), F.octet_length("value"), "timestamp", "timestampType")
    per_id = (df.groupBy("topic", "partition", "offset")
              .agg(F.count(F.lit(1)).alias("n"), F.min(content).alias("lo"), F.max(content).alias("hi")))
    return (per_id.groupBy("topic")
            .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("records"),
                 F.sum(F.when(~F.col("lo").eqNullSafe(F.col("hi")), 1).otherwise(0)).cast("bigint")
                 .alias("conflicting"))
            .select("topic", "rows", "records", (F.col("rows") - F.col("records")).alias("repeated_rows"),
                    "conflicting"))


REPLAY_DUPLICATE_REPORT_SQL = """
WITH g AS (SELECT topic, "partition", "offset", COUNT(*) AS n,
                  COUNT(DISTINCT (key, value, "timestamp", "timestampType")) AS v
           FROM topic_log GROUP BY topic, "partition", "offset")
SELECT topic, SUM(n)::BIGINT AS rows, COUNT(*)::BIGINT AS records, (SUM(n) - COUNT(*))::BIGINT AS repeated_rows,
       COUNT(*) FILTER (WHERE v > 1)::BIGINT AS conflicting
FROM g GROUP BY topic
"""


def sender_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: create-time records, sender retries (same key, value and create
    time at a later offset of the same partition) and distinct retried keys."""
    r = distinct_records(read_table(spark, tables_dir, "topic_log").where(F.col("timestampType") == 0).select(
        "topic", "partition", "offset", "key", F.sha2("value", 256).alias("vd"), F.octet_length("value").alias("vl"), "timestamp"))
    same = (r.groupBy("topic", "partition", "key", "vd", "vl", "timestamp")
            .agg(F.count(F.lit(1)).alias("n")))
    per_key = same.groupBy("topic", "key").agg(F.sum("n").alias("recs"), F.sum(F.col("n") - 1).alias("retries"))
    return (per_key.groupBy("topic")
            .agg(F.sum("recs").cast("bigint").alias("create_time_records"),
                 F.sum("retries").cast("bigint").alias("retries"),
                 F.count(F.when(F.col("retries") > 0, 1)).alias("retried_keys")))


SENDER_RETRY_REPORT_SQL = f"""
WITH r AS (SELECT * FROM {DISTINCT_RECORDS} WHERE "timestampType" = 0),
g AS (SELECT topic, "partition", key, value, "timestamp", COUNT(*) AS n FROM r
      GROUP BY topic, "partition", key, value, "timestamp"),
k AS (SELECT topic, key, SUM(n) AS recs, SUM(n - 1) AS retries FROM g GROUP BY topic, key)
SELECT topic, SUM(recs)::BIGINT AS create_time_records, SUM(retries)::BIGINT AS retries,
       COUNT(*) FILTER (WHERE retries > 0)::BIGINT AS retried_keys
FROM k GROUP BY topic
"""

# --------------------------------------------------------------------------- spread and keys


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: partition count, records, smallest and largest partition, and
    skew = largest / mean size (null for an empty topic)."""
    topics = F.broadcast(read_table(spark, tables_dir, "topics").select("topic", "partitions"))
    sizes = partition_sizes(_records(spark, tables_dir), topics)
    return (sizes.groupBy("topic")
            .agg(F.sum("records").cast("bigint").alias("records"), F.min("records").alias("min_records"),
                 F.max("records").alias("max_records"))
            .join(topics, "topic")
            .withColumn("skew", F.when(F.col("records") > 0,
                                       F.col("max_records") / (F.col("records") / F.col("partitions"))))
            .select("topic", "partitions", "records", "min_records", "max_records", "skew"))


PARTITION_SKEW_SQL = f"""
WITH c AS (SELECT topic, "partition", COUNT(*) AS n FROM {DISTINCT_RECORDS} GROUP BY topic, "partition"),
g AS (SELECT topic, partitions, UNNEST(range(partitions)) AS "partition" FROM topics),
s AS (SELECT g.topic, g.partitions, COALESCE(c.n, 0) AS n FROM g
      LEFT JOIN c ON c.topic = g.topic AND c."partition" = g."partition")
SELECT topic, ANY_VALUE(partitions)::INT AS partitions, SUM(n)::BIGINT AS records, MIN(n)::BIGINT AS min_records,
       MAX(n)::BIGINT AS max_records,
       CASE WHEN SUM(n) = 0 THEN NULL ELSE MAX(n) / (SUM(n) / ANY_VALUE(partitions)) END::DOUBLE AS skew
FROM s GROUP BY topic
"""


def hot_keys_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per topic, the ``k`` keys with most records (ties by key bytes) and their share.

    The ``row_number() <= k`` filter plans a partial window-group limit before
    the shuffle, so each task forwards at most ``k`` keys per topic.
    """
    per_key = _records(spark, tables_dir, "key").groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    # Totals (keyless records included) come from the same per-key counts, and
    # the keyless row is ranked last and dropped after ranking, so both uses
    # share one scan and one de-duplication.
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("__total"))
    w = Window.partitionBy("topic").orderBy(F.col("key").isNull(), F.col("records").desc(), F.col("key").asc())
    top = (per_key.withColumn("rank", F.row_number().over(w))
           .where((F.col("rank") <= k) & F.col("key").isNotNull()))
    return (top.join(F.broadcast(totals), "topic")
            .select("topic", F.col("rank").cast("int"), "key", "records",
                    (F.col("records") / F.col("__total")).alias("share")))


HOT_KEYS_TOP_K_SQL = f"""
WITH r AS {DISTINCT_RECORDS},
t AS (SELECT topic, COUNT(*) AS total FROM r GROUP BY topic),
c AS (SELECT topic, key, COUNT(*) AS records FROM r WHERE key IS NOT NULL GROUP BY topic, key),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rn FROM c)
SELECT ranked.topic, rn::INT AS rank, key, records::BIGINT AS records, records / total AS share
FROM ranked JOIN t ON t.topic = ranked.topic WHERE rn <= 10
"""


def key_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and key (keyless records as one null key): records, first and last
    time, and the partition of the earliest record."""
    r = _records(spark, tables_dir, "key", "timestamp", "timestampType")
    first = F.min(F.when(F.col("timestampType").isin(0, 1), F.struct("timestamp", "partition", "offset")))
    return (r.groupBy("topic", "key")
            .agg(F.count(F.lit(1)).alias("records"), F.min(_timed_ts()).alias("first_ts"),
                 F.max(_timed_ts()).alias("last_ts"), first.alias("__first"))
            .select("topic", "key", "records", "first_ts", "last_ts",
                    F.col("__first.partition").alias("first_offset_partition")))


KEY_FIRST_LAST_SEEN_SQL = f"""
SELECT topic, key, COUNT(*)::BIGINT AS records,
       MIN("timestamp") FILTER (WHERE "timestampType" IN (0, 1)) AS first_ts,
       MAX("timestamp") FILTER (WHERE "timestampType" IN (0, 1)) AS last_ts,
       (ARG_MIN("partition", ("timestamp", "partition", "offset"))
            FILTER (WHERE "timestampType" IN (0, 1)))::INT AS first_offset_partition
FROM {DISTINCT_RECORDS} GROUP BY topic, key
"""


def key_partition_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys found in two or more partitions of a topic, with the partition list."""
    r = _records(spark, tables_dir, "key").where(F.col("key").isNotNull())
    # Partitions per key first (bounded by the partition count), then records.
    per_part = r.groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("n"))
    return (per_part.groupBy("topic", "key")
            .agg(F.count(F.lit(1)).cast("int").alias("partitions"), F.sum("n").cast("bigint").alias("records"),
                 F.sort_array(F.collect_list("partition")).alias("partition_list"))
            .where(F.col("partitions") >= 2))


KEY_PARTITION_SPREAD_SQL = f"""
SELECT topic, key, COUNT(DISTINCT "partition")::INT AS partitions, COUNT(*)::BIGINT AS records,
       list_sort(list(DISTINCT "partition")) AS partition_list
FROM {DISTINCT_RECORDS} WHERE key IS NOT NULL GROUP BY topic, key HAVING COUNT(DISTINCT "partition") >= 2
"""

# --------------------------------------------------------------------------- sizes and times


def throughput_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and UTC minute of record time: records, key bytes and value bytes."""
    # Sizes first: the de-duplication shuffle then carries no payloads.
    r = distinct_records(read_table(spark, tables_dir, "topic_log").where(F.col("timestampType") != -1).select(
        "topic", "partition", "offset", "timestamp", F.octet_length("key").alias("key_size"), F.octet_length("value").alias("value_size")))
    return (r.groupBy("topic", floor_to("timestamp", "minute").alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.sum("key_size"), F.lit(0)).cast("bigint").alias("key_bytes"),
                 F.coalesce(F.sum("value_size"), F.lit(0)).cast("bigint").alias("value_bytes")))


THROUGHPUT_PER_MINUTE_SQL = f"""
SELECT topic, to_timestamp((epoch_ms("timestamp") // 60000) * 60) AS minute_start, COUNT(*)::BIGINT AS records,
       COALESCE(SUM(octet_length(key)), 0)::BIGINT AS key_bytes,
       COALESCE(SUM(octet_length(value)), 0)::BIGINT AS value_bytes
FROM {DISTINCT_RECORDS} WHERE "timestampType" <> -1 GROUP BY ALL
"""


def late_record_report(spark: SparkSession, tables_dir: str, late_seconds: int = 60,
                       bucket_width: int = 1 << 20) -> DataFrame:
    """Per topic: records, late records (more than ``late_seconds`` behind the
    latest time seen at lower offsets of the same partition) and worst lateness.

    The running maximum is an ``ordered_scan`` over offset ranges of
    ``bucket_width``, so one window task sees at most that many offsets.
    """
    r = _records(spark, tables_dir, "timestamp", "timestampType").where(F.col("timestampType") != -1)
    r = r.withColumn("__t", F.unix_micros("timestamp"))
    r = ordered_scan(r, ["topic", "partition"], "offset", offset_bucket(width=bucket_width), F.col("__t"), "max", "__prior")
    lateness = F.floor((F.col("__prior") - F.col("__t")) / 1000).cast("bigint")
    r = r.withColumn("__late", F.when(lateness > F.lit(late_seconds * 1000), lateness))
    return (r.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("records"), F.count("__late").alias("late_records"),
                 F.max("__late").alias("max_lateness_ms")))


LATE_RECORD_REPORT_SQL = f"""
WITH r AS (SELECT * FROM {DISTINCT_RECORDS} WHERE "timestampType" <> -1),
s AS (SELECT topic, "timestamp", MAX("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r),
l AS (SELECT topic, epoch_ms(prior) - epoch_ms("timestamp") AS lateness FROM s)
SELECT topic, COUNT(*)::BIGINT AS records, COUNT(*) FILTER (WHERE lateness > 60000)::BIGINT AS late_records,
       MAX(lateness) FILTER (WHERE lateness > 60000)::BIGINT AS max_lateness_ms
FROM l GROUP BY topic
"""


def value_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: records, null values, and total, mean and largest value size in bytes."""
    r = distinct_records(read_table(spark, tables_dir, "topic_log").select(
        "topic", "partition", "offset", F.octet_length("value").alias("size")))
    size = F.col("size")
    return (r.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("records"), F.count(F.when(size.isNull(), 1)).alias("null_values"),
                 F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("total_bytes"),
                 F.avg(size).alias("mean_bytes"), F.max(size).cast("int").alias("max_bytes")))


VALUE_SIZE_STATS_SQL = f"""
SELECT topic, COUNT(*)::BIGINT AS records, COUNT(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values,
       COALESCE(SUM(octet_length(value)), 0)::BIGINT AS total_bytes, AVG(octet_length(value)) AS mean_bytes,
       MAX(octet_length(value))::INT AS max_bytes
FROM {DISTINCT_RECORDS} GROUP BY topic
"""


def payload_problems(records: DataFrame, topics: DataFrame) -> DataFrame:
    """Records with a payload problem: ``reason`` is null_value, invalid_utf8 or
    invalid_json (for json and trade topics); null when the payload is fine."""
    fmt = F.broadcast(topics.select("topic", "payload_format"))
    ok_utf8 = valid_utf8("value")
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~ok_utf8, F.lit("invalid_utf8"))
              .when(F.col("payload_format").isin("json", "trade") & ~is_json_object("value"),
                    F.lit("invalid_json")))
    return records.join(fmt, "topic").withColumn("reason", reason)


def payload_validation_report(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Per topic: records, null values, values that are not UTF-8, and JSON-format
    values that are not one JSON object.  Failing records (topic, partition,
    offset, reason) are written to ``quarantine_path``, or else to a new work folder."""
    quarantine_path = quarantine_path or new_work_dir(spark, "payload-validation-report")
    topics = read_table(spark, tables_dir, "topics")
    log = read_table(spark, tables_dir, "topic_log").select("topic", "partition", "offset", "value")
    checked = materialize(distinct_records(payload_problems(log, topics).drop("value")))  # two outputs, checked once
    (checked.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")
     .write.parquet(quarantine_path))
    return (checked.groupBy("topic", "payload_format")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("reason") == "null_value", 1)).alias("null_values"),
                 F.count(F.when(F.col("reason") == "invalid_utf8", 1)).alias("invalid_utf8"),
                 F.count(F.when(F.col("reason") == "invalid_json", 1)).alias("invalid_json")))


PAYLOAD_VALIDATION_REPORT_SQL = f"""
WITH r AS (SELECT r.topic, t.payload_format, r.value, TRY(decode(r.value)) AS txt
           FROM {DISTINCT_RECORDS} r JOIN topics t ON t.topic = r.topic)
SELECT topic, payload_format, COUNT(*)::BIGINT AS records,
       COUNT(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values,
       COUNT(*) FILTER (WHERE value IS NOT NULL AND txt IS NULL)::BIGINT AS invalid_utf8,
       COUNT(*) FILTER (WHERE payload_format IN ('json', 'trade') AND txt IS NOT NULL
                        AND COALESCE(json_type(TRY(txt::JSON)) <> 'OBJECT', TRUE))::BIGINT AS invalid_json
FROM r GROUP BY topic, payload_format
"""

# --------------------------------------------------------------------------- routing


def key_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and distinct non-null key: unsigned 32-bit key hash and the
    partition key routing picks for the topic's partition count."""
    topics = F.broadcast(read_table(spark, tables_dir, "topics").select("topic", "partitions"))
    keys = (read_table(spark, tables_dir, "topic_log").select("topic", "key")
            .where(F.col("key").isNotNull()).distinct())
    return (keys.join(topics, "topic")
            .withColumn("hash", murmur2("key"))
            .select("topic", "key", "hash",
                    F.pmod(F.col("hash").bitwiseAND(F.lit(0x7FFFFFFF)), F.col("partitions")).cast("int")
                    .alias("partition")))


KEY_ROUTING_SQL = f"""
WITH {murmur2_ctes("topic_log", "key")},
tk AS (SELECT DISTINCT topic, key FROM topic_log WHERE key IS NOT NULL)
SELECT tk.topic, tk.key, m.hash, ((m.hash & 2147483647) % t.partitions)::INT AS "partition"
FROM tk JOIN topics t ON t.topic = tk.topic JOIN mh_out m ON m.k = tk.key
"""


def _partitions_at_append(topics: DataFrame):
    n = F.when(F.col("grown_at").isNotNull() & (F.col("timestamp") < F.col("grown_at")),
               F.col("initial_partitions")).otherwise(F.col("partitions"))
    return n


def misrouted_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: keyed records and those not in the partition their key hash picks
    for the partition count at their append time."""
    topics = read_table(spark, tables_dir, "topics").select("topic", "partitions", "initial_partitions", "grown_at")
    r = (_records(spark, tables_dir, "key", "timestamp", "timestampType")
         .where(F.col("key").isNotNull() & (F.col("timestampType") != -1)))
    # Count records per (topic, key, partition, partition count at append) first,
    # so the hash runs once per group instead of once per record.
    groups = (r.join(F.broadcast(topics), "topic")
              .groupBy("topic", "key", "partition", _partitions_at_append(topics).alias("__n"))
              .agg(F.count(F.lit(1)).alias("__c")))
    expected = key_partition(F.col("key"), F.col("__n"))
    return (groups.groupBy("topic")
            .agg(F.sum("__c").cast("bigint").alias("keyed_records"),
                 F.coalesce(F.sum(F.when(F.col("partition") != expected, F.col("__c"))), F.lit(0)).cast("bigint")
                 .alias("misrouted")))


MISROUTED_RECORDS_SQL = f"""
WITH r AS (SELECT * FROM {DISTINCT_RECORDS} WHERE key IS NOT NULL AND "timestampType" <> -1),
{murmur2_ctes("r", "key")}
SELECT r.topic, COUNT(*)::BIGINT AS keyed_records,
       COUNT(*) FILTER (WHERE r."partition" <> (m.hash & 2147483647) %
           CASE WHEN t.grown_at IS NOT NULL AND r."timestamp" < t.grown_at THEN t.initial_partitions
                ELSE t.partitions END)::BIGINT AS misrouted
FROM r JOIN topics t ON t.topic = r.topic JOIN mh_out m ON m.k = r.key GROUP BY r.topic
"""


def growth_key_moves(spark: SparkSession, tables_dir: str, topic: str = "telemetry",
                     new_partitions: int | None = None) -> DataFrame:
    """For a growth of ``topic`` to ``new_partitions`` (default twice the current
    count): per (old, new) partition pair, the keys and records routed there."""
    topics = read_table(spark, tables_dir, "topics").where(F.col("topic") == topic).select("topic", "partitions")
    r = _records(spark, tables_dir, "key", topic=topic).where(F.col("key").isNotNull())
    per_key = r.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n"))
    m = F.lit(new_partitions) if new_partitions else F.col("partitions") * 2
    h = positive_hash("key")
    return (per_key.join(F.broadcast(topics), "topic")
            .select(F.pmod(h, F.col("partitions")).cast("int").alias("old_partition"),
                    F.pmod(h, m).cast("int").alias("new_partition"), "n")
            .groupBy("old_partition", "new_partition")
            .agg(F.count(F.lit(1)).alias("keys"), F.sum("n").cast("bigint").alias("records")))


GROWTH_KEY_MOVES_SQL = f"""
WITH r AS (SELECT * FROM {DISTINCT_RECORDS} WHERE topic = 'telemetry' AND key IS NOT NULL),
pk AS (SELECT key, COUNT(*) AS n FROM r GROUP BY key),
{murmur2_ctes("pk", "key")},
t AS (SELECT partitions FROM topics WHERE topic = 'telemetry')
SELECT ((m.hash & 2147483647) % t.partitions)::INT AS old_partition,
       ((m.hash & 2147483647) % (2 * t.partitions))::INT AS new_partition,
       COUNT(*)::BIGINT AS keys, SUM(pk.n)::BIGINT AS records
FROM pk JOIN mh_out m ON m.k = pk.key CROSS JOIN t GROUP BY ALL
"""

# --------------------------------------------------------------------------- retention and shares


def retention_expiry(spark: SparkSession, tables_dir: str, rewrite_path: str | None = None) -> DataFrame:
    """Per topic partition under time retention: records, expired records and the
    new earliest offset.  The kept records of those topics
    are written there, partitioned by topic and partition."""
    rewrite_path = rewrite_path or new_work_dir(spark, "retention-expiry")
    topics = (read_table(spark, tables_dir, "topics")
              .where(F.col("retention_hours").isNotNull() & (F.col("cleanup_policy") != "compact"))
              .select("topic", "retention_hours"))
    raw = read_table(spark, tables_dir, "topic_log").join(F.broadcast(topics.select("topic")), "topic", "left_semi")
    r = distinct_records(raw)
    now = (timed(r).groupBy("topic").agg(F.max("timestamp").alias("__now"))
           .join(F.broadcast(topics), "topic")
           .select("topic", (F.unix_micros("__now") - F.col("retention_hours").cast("bigint") * 3_600_000_000)
                   .alias("__cutoff")))
    marked = r.join(F.broadcast(now), "topic", "left").withColumn(
        "__expired", (F.col("timestampType") == -1) | F.coalesce(F.unix_micros("timestamp") < F.col("__cutoff"),
                                                                 F.lit(False)))
    publish_files(marked.where(~F.col("__expired")).select(*raw.columns), rewrite_path)
    return (marked.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("__expired"), 1)).alias("expired"),
                 F.min(F.when(~F.col("__expired"), F.col("offset"))).alias("new_start_offset")))


RETENTION_EXPIRY_SQL = f"""
WITH t AS (SELECT topic, retention_hours FROM topics WHERE retention_hours IS NOT NULL AND cleanup_policy <> 'compact'),
r AS (SELECT r.* FROM {DISTINCT_RECORDS} r JOIN t ON t.topic = r.topic),
n AS (SELECT r.topic, MAX("timestamp") - to_hours(ANY_VALUE(t.retention_hours)) AS cutoff
      FROM r JOIN t ON t.topic = r.topic WHERE "timestampType" IN (0, 1) GROUP BY r.topic),
m AS (SELECT r.*, ("timestampType" = -1 OR COALESCE("timestamp" < n.cutoff, FALSE)) AS expired
      FROM r LEFT JOIN n ON n.topic = r.topic)
SELECT topic, "partition", COUNT(*)::BIGINT AS records, COUNT(*) FILTER (WHERE expired)::BIGINT AS expired,
       MIN("offset") FILTER (WHERE NOT expired) AS new_start_offset
FROM m GROUP BY topic, "partition"
"""


def _greedy_shares(readers: int):
    def assign(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["records", "partition"], ascending=[False, True])
        loads = [0] * readers
        owner = []
        for n in pdf["records"]:
            r = min(range(readers), key=lambda i: (loads[i], i))
            loads[r] += int(n)
            owner.append(r)
        out = pd.DataFrame({"reader": [o + 1 for o in owner], "partition": pdf["partition"].to_numpy(),
                            "records": pdf["records"].to_numpy()})
        out["reader_records"] = [loads[o] for o in owner]
        return out
    return assign


def balanced_share_plan(spark: SparkSession, tables_dir: str, topic: str = "telemetry", readers: int = 3) -> DataFrame:
    """Assign the topic's partitions to ``readers`` readers, largest partition first
    to the currently lightest reader (ties to the lowest reader number).

    Only the per-partition sizes (one row per partition) reach the grouped
    Pandas step, one group per topic.
    """
    topics = read_table(spark, tables_dir, "topics").where(F.col("topic") == topic).select("topic", "partitions")
    sizes = partition_sizes(_records(spark, tables_dir, topic=topic), topics)
    return sizes.groupBy("topic").applyInPandas(
        _greedy_shares(readers), "reader int, partition int, records bigint, reader_records bigint")


def session_activity(spark: SparkSession, tables_dir: str, topic: str = "clickstream",
                     gap_minutes: int = 30, bucket_seconds: int = 3600) -> DataFrame:
    """Activity sessions per key: a session ends after ``gap_minutes`` without a
    record.  Uses ``sessionize`` over time buckets of ``bucket_seconds``, so a
    hot key is spread over one task per bucket instead of one task; use
    smaller buckets when a single key holds a large share of the log."""
    from topicflow.functions.codecs import text
    from topicflow.operators.scans import sessionize
    r = (_records(spark, tables_dir, "key", "timestamp", "timestampType", topic=topic)
         .where(F.col("key").isNotNull() & (F.col("timestampType") != -1)))
    # The two chained scans read this input from several branches: compute it once.
    s = sessionize(materialize(r), ["key"], "timestamp", gap_minutes * 60, bucket_seconds)
    return (s.groupBy("key", "session_id")
            .agg(F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
                 F.count(F.lit(1)).alias("records"))
            .select(text("key").alias("key"), "session_start", "session_end", "records"))


SESSION_ACTIVITY_SQL = f"""
WITH r AS (SELECT key, "timestamp" FROM {DISTINCT_RECORDS}
           WHERE topic = 'clickstream' AND key IS NOT NULL AND "timestampType" <> -1),
s AS (SELECT *, LAG("timestamp") OVER (PARTITION BY key ORDER BY "timestamp") AS prev FROM r),
f AS (SELECT *, SUM(CASE WHEN prev IS NULL OR epoch_us("timestamp") - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                    OVER (PARTITION BY key ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS sid FROM s)
SELECT decode(key) AS key, MIN("timestamp") AS session_start, MAX("timestamp") AS session_end,
       COUNT(*)::BIGINT AS records
FROM f GROUP BY key, sid
"""
