"""The offsets that a stream has received from each topic partition, kept as ranges in streaming state.

An offset log is received in long unbroken runs, so ranges take far less state than single record ids: a run takes one range for
every ``bucket`` offsets, however many records it has.  State is kept by topic partition and bucket, which lets many
tasks share a busy partition, and a batch touches only the buckets that its records fall in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from topicflow.operators.records import RECORD_ID
from topicflow.streaming.runner import saved_state

#: Offsets in a bucket.
BUCKET = 1 << 17
STATE = "firsts array<long>, lasts array<long>, repeats array<long>"


class OffsetRanges:
    """Disjoint ranges of offsets, in order, each with the number of offsets received again."""

    def __init__(self, firsts=(), lasts=(), repeats=()) -> None:
        self.firsts, self.lasts, self.repeats = (np.array(c, dtype=np.int64) for c in (firsts, lasts, repeats))

    def holds(self, offsets: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.firsts, offsets, side="right") - 1
        return (at >= 0) & (offsets <= np.append(self.lasts, 0)[at])

    def receive(self, offsets: np.ndarray) -> np.ndarray:
        """Take in offsets in any order; tells which of them are new, the first of several equal ones."""
        new = np.zeros(len(offsets), dtype=bool)
        new[np.unique(offsets, return_index=True)[1]] = True
        new &= ~self.holds(offsets)
        added = np.sort(offsets[new])
        firsts, lasts = np.concatenate([self.firsts, added]), np.concatenate([self.lasts, added])
        order = np.argsort(firsts)
        firsts, lasts, repeats = firsts[order], lasts[order], np.append(self.repeats, np.zeros(len(added), dtype=np.int64))[order]
        starts = np.flatnonzero(np.append(True, firsts[1:] > lasts[:-1] + 1)[:len(firsts)])
        if len(starts):
            self.firsts, self.lasts = firsts[starts], lasts[np.append(starts[1:], len(firsts)) - 1]
            self.repeats = np.add.reduceat(repeats, starts)
            np.add.at(self.repeats, np.searchsorted(self.firsts, offsets[~new], side="right") - 1, 1)
        return new


def _pass_new(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    ranges = OffsetRanges(*(state.get if state.exists else ()))
    for frame in frames:
        yield frame[ranges.receive(frame["offset"].to_numpy())]
    state.update((ranges.firsts.tolist(), ranges.lasts.tolist(), ranges.repeats.tolist()))


def pass_once(records: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """Each record of a stream once, by topic, partition and offset, in whatever order and however often it arrives.

    Records have no null in these three columns.  All other columns pass unchanged.
    """
    # Numbers and times go through pandas as text, which keeps nulls and all digits.
    plain = (T.StringType, T.BinaryType)
    others = [f for f in records.schema if f.name not in RECORD_ID and not isinstance(f.dataType, plain)]
    as_text = {f.name: (F.unix_micros(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)).cast("string") for f in others}
    packed = records.withColumns(as_text) if others else records
    passed = (packed.withColumn("offset_bucket", F.floor(F.col("offset") / bucket)).groupBy("topic", "partition", "offset_bucket")
              .applyInPandasWithState(_pass_new, packed.schema.add("offset_bucket", "long"), STATE, "append", GroupStateTimeout.NoTimeout))
    back = {f.name: F.timestamp_micros(F.col(f.name).cast("long")) if isinstance(f.dataType, T.TimestampType) else F.col(f.name).cast(f.dataType)
            for f in others}
    return (passed.withColumns(back) if others else passed).drop("offset_bucket")


def received_ranges(spark: SparkSession, checkpoint: str, bucket: int = BUCKET) -> DataFrame:
    """The ranges that a stopped stream with ``pass_once`` has received: topic, partition, first_offset, last_offset and repeats.

    They are read from the stream's saved state.  Ranges that continue in the next bucket are joined.
    """
    saved = saved_state(spark, checkpoint, "applyInPandasWithState").select("key.topic", "key.partition", "value.groupState.*")
    ranges = saved.select("topic", "partition", F.explode(F.arrays_zip("firsts", "lasts", "repeats")).alias("range")).select(
        "topic", "partition", F.col("range.firsts").alias("first_offset"), F.col("range.lasts").alias("last_offset"), "range.repeats")
    # Only ranges at the edge of their bucket can go on in another; there are two of them in a bucket at most.
    at_edge = (F.col("first_offset") % bucket == 0) | ((F.col("last_offset") + 1) % bucket == 0)
    order = Window.partitionBy("topic", "partition").orderBy("first_offset")
    begins = F.coalesce(F.lag("last_offset").over(order) + 1 < F.col("first_offset"), F.lit(True))
    joined = (ranges.filter(at_edge).withColumn("begins", begins.cast("long")).withColumn("run", F.sum("begins").over(order))
              .groupBy("topic", "partition", "run").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
                                                        F.sum("repeats").alias("repeats")).drop("run"))
    return ranges.filter(~at_edge).unionByName(joined)
