"""Topics rewritten after growth, and failed records sent again.  Rows are made up for the tests."""

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tests.tables import T0, Log, route, topic_row, write_tables
from topicflow.plans import republish_jobs
from topicflow.plans.republish_jobs import dead_letter_redrive, partition_growth_backfill
from topicflow.schemas import RECORD


def test_backfill_moves_keyed_records_once_and_keeps_their_order(spark, tmp_tables, tmp_path):
    log = Log()
    for version in ("a", "b"):
        for n in range(1, 501):
            log.append("grown", route(b"key_%d" % n, 3), f"key_{n}", version)
    log.append("grown", 2, None, "without a key")
    topics = [topic_row("grown", 5, initial=3, grown_at=T0 + dt.timedelta(days=1))]
    write_tables(tmp_tables, log, topics)
    rows = partition_growth_backfill(spark, tmp_tables, str(tmp_path / "topic")).collect()
    assert len(rows) == len({(r["new_partition"], r["new_offset"]) for r in rows}) == 1001
    assert [n for _, n in sorted(Counter(r["new_partition"] for r in rows).items())] == [202, 178, 197, 224, 200]

    written = spark.read.parquet(str(tmp_path / "topic")).select(*RECORD.names)
    by_key = {}
    for r in sorted(written.collect(), key=lambda r: r["offset"]):
        by_key.setdefault(r["key"], []).append((r["partition"], bytes(r["value"])))
    assert all(found == [(route(bytes(key), 5), b"a"), (route(bytes(key), 5), b"b")] for key, found in by_key.items() if key)

    second = tmp_path / "second"
    second.mkdir()
    write_tables(str(second), Log(), topics)
    pq.write_table(pa.Table.from_pylist([r.asDict() for r in written.collect()], pq.read_schema(f"{tmp_tables}/topic_log.parquet")),
                   f"{second}/topic_log.parquet")
    again = partition_growth_backfill(spark, str(second)).collect()
    assert len(again) == 1001
    assert all((r["old_partition"], r["old_offset"]) == (r["new_partition"], r["new_offset"]) for r in again)


def test_redrive_sends_each_record_once_over_several_runs(spark, tmp_tables, tmp_path):
    log = Log()
    for key in ("a", "b", None, ""):
        log.append("t", 0, key, "v")
    write_tables(tmp_tables, log, [topic_row("t", 4)])

    def letters(*offsets):
        rows = [{"partition": 0, "offset": i, "source_topic": "t", "source_partition": 0, "source_offset": o, "reason": "r",
                 "group_id": "g", "failed_at": T0} for i, o in enumerate(offsets)]
        schema = pa.schema([("partition", pa.int32()), ("offset", pa.int64()), ("source_topic", pa.string()), ("source_partition", pa.int32()),
                            ("source_offset", pa.int64()), ("reason", pa.string()), ("group_id", pa.string()), ("failed_at", pa.timestamp("us", tz="UTC"))])
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{tmp_tables}/dead_letters.parquet")
        found = dead_letter_redrive(spark, tmp_tables, str(tmp_path / "redrive")).collect()
        return sorted((r["source_offset"], r["partition"]) for r in found)

    assert letters(0, 0, 2, 77, None) == [(0, route(b"a", 4)), (2, 0)]
    assert letters(0, 0, 2, 77, None) == [(0, route(b"a", 4)), (2, 0)]
    assert letters(0, 3) == [(0, route(b"a", 4)), (2, 0), (3, route(b"", 4))]
    unsourced = spark.read.parquet(str(tmp_path / "redrive/unsourced/batch=000000000000")).collect()
    assert sorted(str(r["source_offset"]) for r in unsourced) == ["77", "None"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_keys_are_placed_evenly(spark, tmp_path, folder):
    tables = os.path.join(data_root(), folder)
    placed = republish_jobs.even_key_placement(spark, tables, f"{tmp_path}/topics").collect()
    log = {(r["topic"], r["partition"], r["offset"]): r["key"] for r in pq.read_table(f"{tables}/topic_log.parquet").to_pylist()}
    counts = {r["topic"]: r["partitions"] for r in pq.read_table(f"{tables}/topics.parquet").to_pylist()}
    keys = Counter((topic, key) for (topic, _, _), key in log.items() if key is not None and topic in counts)
    assert {(r.topic, bytes(r.key)): r.records for r in placed} == keys and len(placed) == len(keys)
    loads = {}
    for r in placed:
        assert 0 <= r.partition < counts[r.topic]
        loads.setdefault((r.topic, r.partition), []).append(r.records)
    for (topic, _), own in loads.items():
        mean = sum(n for (t, _), n in keys.items() if t == topic) / counts[topic]
        assert sum(own) - min(own) <= mean and (max(own) <= mean or len(own) == 1)
    written = spark.read.parquet(f"{tmp_path}/topics").groupBy("topic", "partition").count().collect()
    assert {(r["topic"], r["partition"]): r["count"] for r in written} == {place: sum(own) for place, own in loads.items()}
