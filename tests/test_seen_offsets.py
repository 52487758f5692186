"""Ranges of received offsets: against plain sets, and in a stream that is restarted between batches."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicflow.schemas import RECORD
from topicflow.streaming.runner import BatchSink, run_query
from topicflow.streaming.seen_offsets import OffsetRanges, pass_once, received_ranges


def ranges_by_hand(offsets):
    """(first, last, repeats) of each unbroken run."""
    found = []
    for offset in sorted(offsets):
        if found and offset == found[-1][1]:
            found[-1][2] += 1
        elif found and offset == found[-1][1] + 1:
            found[-1][1] = offset
        else:
            found.append([offset, offset, 0])
    return [tuple(r) for r in found]


def test_ranges_equal_plain_sets():
    draw = random.Random(1)
    for _ in range(200):
        ranges, seen, taken = OffsetRanges(), set(), []
        for _ in range(draw.randint(0, 6)):
            batch = [draw.randint(0, 40) for _ in range(draw.randint(0, 15))]
            new = ranges.receive(np.array(batch, dtype="int64")).tolist()
            assert [o for o, n in zip(batch, new) if n] == list(dict.fromkeys(o for o in batch if o not in seen))
            seen.update(batch)
            taken += batch
        assert list(zip(ranges.firsts.tolist(), ranges.lasts.tolist(), ranges.repeats.tolist())) == ranges_by_hand(taken)


@pytest.mark.parametrize("bucket", [4, 1000])
def test_records_pass_once_across_batches_and_restarts(spark, tmp_path, bucket):
    # Made-up records: late ones, replays in the same and in later batches, nulls in every other column.
    draw, sent = random.Random(2), []
    sink = BatchSink(spark, f"{tmp_path}/out")
    for wave in range(4):
        rows = [(None if o % 3 else b"k", None, topic, p, o, None, None if o % 2 else 1)
                for topic in ("a", "b") for p in (0, 1) for o in draw.choices(range(wave * 8, wave * 8 + 14), k=12)]
        spark.createDataFrame(rows, RECORD).coalesce(2).write.mode("append").parquet(f"{tmp_path}/log")
        sent += rows
        stream = pass_once(spark.readStream.schema(RECORD).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/log"), bucket)
        assert stream.schema.simpleString() == RECORD.simpleString()
        run_query(stream, f"{tmp_path}/checkpoint", sink=sink)
    passed = sink.read_all().select(RECORD.fieldNames()).collect()
    key = lambda r: tuple((c is not None, bytes(c) if isinstance(c, (bytes, bytearray)) else c) for c in r)
    assert sorted(map(key, passed)) == sorted({key(r) for r in sent})
    found = received_ranges(spark, f"{tmp_path}/checkpoint", bucket).collect()
    expected = {(t, p, *r) for t in ("a", "b") for p in (0, 1) for r in ranges_by_hand([x[4] for x in sent if x[2:4] == (t, p)])}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_state_does_not_grow_with_an_unbroken_log(spark, tmp_path):
    sizes = []
    for wave in range(3):
        records = spark.range(wave * 5000, (wave + 1) * 5000).select(
            F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
        records.write.mode("append").parquet(f"{tmp_path}/log")
        stream = spark.readStream.schema(records.schema).parquet(f"{tmp_path}/log")
        run_query(pass_once(stream), f"{tmp_path}/checkpoint", sink=lambda batch, i: batch.count())
        saved = spark.read.format("statestore").load(f"{tmp_path}/checkpoint")
        sizes.append(saved.agg(F.sum(F.size("value.groupState.firsts"))).first()[0])
    assert sizes == [1, 1, 1]
    assert [tuple(r) for r in received_ranges(spark, f"{tmp_path}/checkpoint").collect()] == [("t", 0, 0, 14999, 0)]
