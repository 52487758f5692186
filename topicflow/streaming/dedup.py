"""De-duplication of replayed records in streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from topicflow.operators.records import RECORD_ID, records_are_distinct
from topicflow.sources.topics import session_kafka_options
from topicflow.streaming.seen_offsets import pass_once


def drop_replays(stream: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Drop replayed copies of a record from a record stream with streaming state.

    The state holds the ranges of offsets received (``seen_offsets``).  If ``also`` names the watermark's column, it holds
    single records instead, and those that the watermark has passed are cleared.

    Skipped when no copies can occur: a Kafka source delivers each offset once
    per query, and a session may declare its record files de-duplicated.  Copies are equal in all columns.
    """
    spark = stream.sparkSession
    if session_kafka_options(spark) is not None or records_are_distinct(spark):
        return stream
    return stream.dropDuplicates([*RECORD_ID, *also]) if also else pass_once(stream)
