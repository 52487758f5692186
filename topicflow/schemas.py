"""Fixed schemas of record tables and payloads.  Schemas are never inferred."""

from pyspark.sql import types as T

# Record schema of a stream source (the Kafka source schema).
RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
RECORD_DDL = ("key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int")

# Records as published to a topic table (the broker assigns offset and time).
PUBLISHED = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
])

TOPICS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partitions", T.IntegerType()),
    T.StructField("initial_partitions", T.IntegerType()),
    T.StructField("grown_at", T.TimestampType()),
    T.StructField("timestamp_policy", T.StringType()),
    T.StructField("cleanup_policy", T.StringType()),
    T.StructField("payload_format", T.StringType()),
    T.StructField("retention_hours", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

SYMBOLS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("tick_size", T.DoubleType()),
    T.StructField("lot_size", T.IntegerType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("delisted_at", T.TimestampType()),
])

OUTBOX = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("created", T.TimestampType()),
    T.StructField("arrived", T.TimestampType()),
])

TRADE_PRINTS = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("venue", T.StringType()),
    T.StructField("traded_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

CONSUMER_COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

DEAD_LETTERS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("source_topic", T.StringType()),
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("source_offset", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("failed_at", T.TimestampType()),
])

# Decoded trade payload.
TRADE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

TABLE_SCHEMAS = {
    "topic_log": RECORD,
    "topics": TOPICS,
    "symbols": SYMBOLS,
    "outbox": OUTBOX,
    "trade_prints": TRADE_PRINTS,
    "consumer_commits": CONSUMER_COMMITS,
    "dead_letters": DEAD_LETTERS,
}
