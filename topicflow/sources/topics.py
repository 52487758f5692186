"""Topic readers: streams from the earliest record, several topics as one,
and bounded snapshots.

A topic source is either Spark's Kafka connector (pass ``kafka_options`` with at
least ``kafka.bootstrap.servers``) or a folder of landed record files with the
record schema.  Both give rows of ``topicflow.schemas.RECORD``, so every
operator downstream is the same.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicflow.schemas import RECORD, TABLE_SCHEMAS
from topicflow.session import is_dir
from topicflow.sources.tables import read_table, table_path


#: Session settings that bound a batch of every stream: new files, and records where the source is Kafka.
MAX_FILES, MAX_RECORDS = "topicflow.stream.maxFilesPerBatch", "topicflow.stream.maxRecordsPerBatch"
#: Files in a batch if the session sets no number.
DEFAULT_MAX_FILES = 1000

#: Next offset to read by topic and partition.
Positions = Mapping[tuple[str, int], int]


def _by_topic(positions: Positions) -> dict[str, dict[str, int]]:
    found: dict[str, dict[str, int]] = {}
    for (topic, partition), offset in sorted(positions.items()):
        found.setdefault(topic, {})[str(partition)] = offset
    return found


def kafka_source_options(topics: Sequence[str], assign: Mapping[str, Sequence[int]] | None = None,
                         positions: Positions | None = None, max_records: str | None = None) -> dict[str, str]:
    """Options of Spark's Kafka source: what to read, and from where on (the earliest record by default)."""
    if positions is not None:
        assign = {topic: [int(p) for p in offsets] for topic, offsets in _by_topic(positions).items()}
    options = {"assign": json.dumps({t: list(p) for t, p in assign.items()})} if assign else {"subscribe": ",".join(topics)}
    options["startingOffsets"] = "earliest" if positions is None else json.dumps(_by_topic(positions))
    return options | ({"maxOffsetsPerTrigger": max_records} if max_records else {})


def unread(positions: Positions) -> Column:
    """Condition on the records at or after the position of their partition; partitions without a position are left out.

    It is made of literals, so that a Parquet scan skips the row groups of records read before.
    """
    starts: dict[tuple[str, int], list[int]] = {}
    for (topic, partition), offset in positions.items():
        starts.setdefault((topic, max(offset, 0)), []).append(partition)
    parts = [(F.col("topic") == topic) & F.col("partition").isin(partitions) & (F.col("offset") >= offset)
             for (topic, offset), partitions in starts.items()]
    return reduce(Column.__or__, parts, F.lit(False))


def stream_files(spark: SparkSession, schema: StructType, path: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder or glob, those present at the start included, in batches of bounded size."""
    limit = max_files or spark.conf.get(MAX_FILES, str(DEFAULT_MAX_FILES))
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", str(limit)).parquet(path)


def stream_table(spark: SparkSession, tables_dir: str, name: str = "topic_log",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the record files of table ``name`` in ``tables_dir``.

    The table is either one file ``<name>.parquet`` or a folder of that name
    into which new files land over time.  Files present when the query starts
    are read too (the file source starts from the earliest file), which is
    what "subscribe from earliest" means for landed files.
    """
    path = table_path(tables_dir, name)
    if not is_dir(spark, path):
        # A single file: the file source lists folders, so give it a glob that
        # matches exactly this file (other folders next to it are never listed).
        path = f"{path[:-1]}[{path[-1]}]"
    return stream_files(spark, TABLE_SCHEMAS.get(name, RECORD), path, max_files_per_trigger)


def subscribe(spark: SparkSession, topic: str, tables_dir: str | None = None,
              kafka_options: dict | None = None, table: str = "topic_log") -> DataFrame:
    """Stream one topic from its earliest record, records published before the
    query started included."""
    return subscribe_many(spark, [topic], tables_dir, kafka_options, table)


KAFKA_PREFIX = "topicflow.kafka."


def session_kafka_options(spark: SparkSession) -> dict | None:
    """Kafka source options set on the session as ``topicflow.kafka.<option>``
    (e.g. ``topicflow.kafka.kafka.bootstrap.servers``), or None when unset."""
    conf = dict(spark.sparkContext.getConf().getAll())
    conf.update(spark.conf.getAll)
    opts = {k[len(KAFKA_PREFIX):]: v for k, v in conf.items() if k.startswith(KAFKA_PREFIX)}
    return opts or None


def subscribe_many(spark: SparkSession, topics: Sequence[str], tables_dir: str | None = None,
                   kafka_options: dict | None = None, table: str = "topic_log",
                   assign: Mapping[str, Sequence[int]] | None = None, positions: Positions | None = None) -> DataFrame:
    """Stream several topics as one.  Rows keep their topic and partition; a
    record present in two topics appears twice (union all semantics).

    The source is Spark's Kafka connector when ``kafka_options`` are given or
    the session carries ``topicflow.kafka.*`` settings; otherwise the record
    files of ``table`` in ``tables_dir``.

    ``assign`` limits the stream to some partitions of each topic, and ``positions`` to the partitions it names, from the
    given offsets on (0 for all records).  The source reads nothing else: Kafka does not fetch it, and the scan of
    record files skips what the file statistics rule out.
    """
    topics = list(topics)
    if kafka_options is None:
        kafka_options = session_kafka_options(spark)
    if kafka_options is not None:
        options = kafka_source_options(topics, assign, positions, spark.conf.get(MAX_RECORDS, None))
        return spark.readStream.format("kafka").options(**(options | kafka_options)).load()
    if tables_dir is None:
        raise ValueError("give tables_dir or kafka_options")
    # The filters are pushed into the Parquet scan of every micro-batch.
    records = stream_table(spark, tables_dir, table).where(F.col("topic").isin(topics))
    if assign is not None:
        parts = [(F.col("topic") == topic) & F.col("partition").isin(list(partitions)) for topic, partitions in assign.items()]
        records = records.where(reduce(Column.__or__, parts, F.lit(False)))
    return records if positions is None else records.where(unread(positions))


def read_topic(spark: SparkSession, tables_dir: str, topics: Sequence[str] | str | None = None,
               table: str = "topic_log") -> DataFrame:
    """Read topics as a bounded table (batch), with the topic filter pushed down."""
    df = read_table(spark, tables_dir, table)
    if topics is None:
        return df
    if isinstance(topics, str):
        topics = [topics]
    return df.where(F.col("topic").isin(list(topics)))


def read_snapshot(records: DataFrame, n: int | None = None) -> DataFrame:
    """The first ``n`` records of a bounded topic table, by offset then partition.

    Returns whatever is present (fewer than ``n`` if the topic is smaller) and
    never waits.  The ordering plus limit plans as a distributed top-k
    (``TakeOrderedAndProject``): each task keeps at most ``n`` rows.
    """
    if n is None:
        return records
    return records.orderBy("offset", "partition").limit(n)
