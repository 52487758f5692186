"""Readers: record tables, topic streams and bounded snapshots."""

from topicflow.sources.tables import read_table, table_path
from topicflow.sources.topics import read_snapshot, read_topic, subscribe, subscribe_many, stream_table

__all__ = ["read_table", "table_path", "read_snapshot", "read_topic", "subscribe", "subscribe_many", "stream_table"]
