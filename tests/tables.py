"""Builders for small record tables that tests write and run jobs on."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from topicflow.functions.hashing import _M, _MASK, _SEED

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=UTC)


def murmur2_py(data: bytes) -> int:
    """Plain-Python 32-bit MurmurHash2 (seed 0x9747b28c), written independently for tests."""
    n = len(data)
    h = (_SEED ^ n) & _MASK
    for i in range(0, n - n % 4, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * _M) & _MASK
        k ^= k >> 24
        k = (k * _M) & _MASK
        h = ((h * _M) & _MASK) ^ k
    tail = data[n - n % 4:]
    if tail:
        h ^= int.from_bytes(tail, "little")
        h = (h * _M) & _MASK
    h ^= h >> 13
    h = (h * _M) & _MASK
    h ^= h >> 15
    return h


def route(key: bytes, partitions: int) -> int:
    return (murmur2_py(key) & 0x7FFFFFFF) % partitions


RECORD_SCHEMA = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                           ("partition", pa.int32()), ("offset", pa.int64()),
                           ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])

TOPICS_SCHEMA = pa.schema([("topic", pa.string()), ("partitions", pa.int32()), ("initial_partitions", pa.int32()),
                           ("grown_at", pa.timestamp("us", tz="UTC")), ("timestamp_policy", pa.string()),
                           ("cleanup_policy", pa.string()), ("payload_format", pa.string()),
                           ("retention_hours", pa.int32()), ("created_at", pa.timestamp("us", tz="UTC"))])


def topic_row(topic, partitions, payload_format="text", initial=None, grown_at=None, policy="CreateTime",
              cleanup="delete", retention=None):
    return {"topic": topic, "partitions": partitions, "initial_partitions": initial or partitions,
            "grown_at": grown_at, "timestamp_policy": policy, "cleanup_policy": cleanup,
            "payload_format": payload_format, "retention_hours": retention, "created_at": T0 - dt.timedelta(days=30)}


class Log:
    """Appends records the way a broker would: offsets rise per topic partition."""

    def __init__(self):
        self.rows, self.next = [], {}

    def append(self, topic, partition, key, value, ts=T0, ts_type=0):
        o = self.next.get((topic, partition), 0)
        self.next[(topic, partition)] = o + 1
        enc = (lambda x: x if isinstance(x, (bytes, type(None))) else x.encode())
        self.rows.append({"key": enc(key), "value": enc(value), "topic": topic, "partition": partition,
                          "offset": o, "timestamp": ts, "timestampType": ts_type})
        return o

    def publish_by_key(self, topic, partitions, key, value, ts=T0):
        return self.append(topic, route(key.encode(), partitions), key, value, ts)


def write_tables(folder: str, log: Log | None = None, topics: list[dict] | None = None, **others) -> str:
    if log is not None:
        pq.write_table(pa.Table.from_pylist(log.rows, schema=RECORD_SCHEMA), f"{folder}/topic_log.parquet")
    if topics is not None:
        pq.write_table(pa.Table.from_pylist(topics, schema=TOPICS_SCHEMA), f"{folder}/topics.parquet")
    for name, table in others.items():
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder
