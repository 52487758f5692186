"""Streaming jobs on small record tables that the tests build (all rows are
made up for the tests).  New input arrives as new files in a
``topic_log.parquet`` folder; running a job again with the same work folder
resumes from its checkpoint, like a restart."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.tables import RECORD_SCHEMA, T0, Log, route, topic_row, write_tables
from topicflow.plans import outbox_jobs, payload_jobs, stream_jobs


def land(folder, log: Log, name="topic_log"):
    """Write the log's rows as one more landed file of the record table."""
    d = os.path.join(folder, f"{name}.parquet")
    os.makedirs(d, exist_ok=True)
    n = len(os.listdir(d))
    pq.write_table(pa.Table.from_pylist(log.rows, schema=RECORD_SCHEMA), os.path.join(d, f"part-{n:05d}.parquet"))
    log.rows = []


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_subscribe_two_waves(spark, tmp_tables, tmp_path):
    write_tables(tmp_tables, topics=[topic_row("t", 4)])
    log, work = Log(), str(tmp_path / "work")
    for n in range(1, 6):
        log.publish_by_key("t", 4, f"[1]key_{n}", f"[1]string_{n}")
    land(tmp_tables, log)
    assert len(stream_jobs.subscribe_decode_strings(spark, tmp_tables, "t", work_dir=work).collect()) == 5
    for n in range(1, 6):
        log.publish_by_key("t", 4, f"[2]key_{n}", f"[2]string_{n}")
    land(tmp_tables, log)
    got = rows(stream_jobs.subscribe_decode_strings(spark, tmp_tables, "t", work_dir=work), "key", "value")
    assert len(got) == 10 and len(set(got)) == 10


def test_running_key_counts_waves(spark, tmp_tables, tmp_path):
    write_tables(tmp_tables, topics=[topic_row("t", 4)])
    log, work = Log(), str(tmp_path / "work")
    for wave, expected in ((1, 250), (2, 500)):
        for n in range(1, 1001):
            log.publish_by_key("t", 4, f"key_{n % 4}", f"string_{n}")
        land(tmp_tables, log)
        got = rows(stream_jobs.running_key_counts(spark, tmp_tables, "t", work_dir=work), "key", "count")
        assert got == [(f"key_{i}", expected) for i in range(4)]


def test_running_count_relay_waves(spark, tmp_tables, tmp_path):
    write_tables(tmp_tables, topics=[topic_row("t", 4)])
    log, work = Log(), str(tmp_path / "work")
    for total in ("1000", "2000"):
        for n in range(1, 1001):
            log.publish_by_key("t", 4, f"key_{n}", f"string_{n}")
        land(tmp_tables, log)
        got = stream_jobs.running_count_relay(spark, tmp_tables, "t", work_dir=work, relay_trigger="1 second")
        assert [tuple(r) for r in got.collect()] == [("RunningCount", total)]


def test_relay_is_read_while_the_count_goes_on(spark, tmp_tables, tmp_path):
    write_tables(tmp_tables, topics=[topic_row("t", 4)])
    log, work = Log(), str(tmp_path / "work")
    for n in range(1, 801):
        log.publish_by_key("t", 4, f"key_{n}", f"string_{n}")
    land(tmp_tables, log)
    # Eight files, one to a batch.
    table = os.path.join(tmp_tables, "topic_log.parquet")
    folder = str(tmp_path / "many")
    spark.read.parquet(table).repartition(8).write.parquet(f"{folder}/topic_log.parquet")
    spark.read.parquet(os.path.join(tmp_tables, "topics.parquet")).write.parquet(f"{folder}/topics.parquet")
    spark.conf.set("topicflow.stream.maxFilesPerBatch", "1")
    try:
        got = stream_jobs.running_count_relay(spark, folder, "t", work_dir=work, relay_trigger="0 seconds")
    finally:
        spark.conf.unset("topicflow.stream.maxFilesPerBatch")
    assert [tuple(r) for r in got.collect()] == [("RunningCount", "800")]
    # A reader that had started after the count would have found all totals at once.
    read = spark.read.option("basePath", f"{work}/relay-read").parquet(f"{work}/relay-read/batch=*")
    assert read.count() == 8 and read.select("batch").distinct().count() > 1


def test_gated_writer_waves(spark, tmp_tables, tmp_path):
    write_tables(tmp_tables, topics=[topic_row("t", 4)])
    log, work = Log(), str(tmp_path / "work")
    written = []
    for wave in (1, 2):
        for n in range(1, 17):
            log.publish_by_key("t", 4, f"[{wave}]key_{n}", f"[{wave}]string_{n}")
        land(tmp_tables, log)
        got = stream_jobs.gated_row_writer(spark, tmp_tables, "t", work_dir=work).collect()
        written.append(len(got))
        assert all(r["partition"] % 2 == 0 for r in got)
    assert written == [4, 11]


def test_resume_after_growth_golden(spark, tmp_tables):
    grown = T0 + dt.timedelta(hours=1)
    log = Log()
    for n in range(1, 501):
        log.publish_by_key("g", 3, f"key_{n}", f"string_{n}", ts=T0)
    for n in range(1, 501):
        log.publish_by_key("g", 5, f"key_{n}", f"string_{n}", ts=grown + dt.timedelta(minutes=1))
    write_tables(tmp_tables, log, [topic_row("g", 5, initial=3, grown_at=grown)])
    got = {(r["reader"], r["wave"], r["partition"]): r["records"]
           for r in stream_jobs.resume_after_growth(spark, tmp_tables, "g").collect()}
    assert [got[("first", "before", p)] for p in range(5)] == [173, 155, 172, 0, 0]
    assert [got[("first", "after", p)] for p in range(5)] == [101, 89, 98, 0, 0]
    assert [got[("second", "before", p)] for p in range(5)] == [0, 0, 0, 0, 0]
    assert [got[("second", "after", p)] for p in range(5)] == [0, 0, 0, 112, 100]


def test_multi_topic_partition_map_golden(spark, tmp_tables):
    log = Log()
    for n in range(1, 101):
        log.publish_by_key("foo", 3, f"key_1_{n}", f"string_1_{n}")
        log.publish_by_key("bar", 6, f"key_2_{n}", f"string_2_{n}")
    write_tables(tmp_tables, log, [topic_row("foo", 3), topic_row("bar", 6)])
    got = stream_jobs.multi_topic_partition_map(spark, tmp_tables, ["foo", "bar"]).collect()
    by = {(r["topic"], r["partition"]): r for r in got}
    assert [by[("foo", p)]["records"] for p in range(3)] == [27, 39, 34]
    assert [by[("bar", p)]["records"] for p in range(6)] == [17, 15, 20, 11, 18, 19]
    # Tasks are numbered by topic then partition: bar 0..5, then foo 6..8.
    assert all(r["spark_partition"] == (r["partition"] if r["topic"] == "bar" else 6 + r["partition"]) for r in got)
    assert all(r["spark_partition_records"] == r["records"] for r in got)


def _trade_log(trades):
    log = Log()
    for sym, price, vol in trades:
        log.append(f"ticks.{sym}", 0, None, f'{{"symbol": "{sym}", "price": {price}, "volume": {vol}}}')
    return log


def test_trade_feed_golden(spark, tmp_tables):
    log = _trade_log([("SYM1", 12.0, 100)] * 100 + [("SYM2", 123.0, 200)] * 100)
    log.append("ticks.SYM1", 0, None, "{x")  # a payload that does not decode
    write_tables(tmp_tables, log, [topic_row("ticks.SYM1", 1, "trade"), topic_row("ticks.SYM2", 1, "trade")])
    got = rows(stream_jobs.trade_feed_vwap(spark, tmp_tables), "symbol", "trades", "total_volume", "total_amount",
               "vwap")
    assert got == [("SYM1", 100, 10000, 120000.0, 12.0), ("SYM2", 100, 20000, 2460000.0, 123.0)]


def test_trade_feed_weighting_and_zero_volume(spark, tmp_tables):
    log = _trade_log([("X", 10.0, 1)])
    log.append("ticks.X", 1, None, '{"volume": 3, "price": 20.0, "symbol": "X", "venue": "V"}')
    log.append("ticks.X", 1, None, '{"symbol": "Z", "price": 5.0, "volume": 0}')
    write_tables(tmp_tables, log, [topic_row("ticks.X", 2, "trade")])
    got = {r["symbol"]: r for r in stream_jobs.trade_feed_vwap(spark, tmp_tables).collect()}
    assert (got["X"]["trades"], got["X"]["total_volume"], got["X"]["total_amount"]) == (2, 4, 70.0)
    assert got["X"]["vwap"] == pytest.approx(17.5)
    assert got["Z"]["vwap"] is None


def _basic(folder):
    log = Log()
    for n in range(1, 1001):
        log.publish_by_key("t", 4, f"key_{n}", f"string_{n}")
    return write_tables(folder, log, [topic_row("t", 4)])


def test_split_and_fan_out_golden(spark, tmp_tables):
    _basic(tmp_tables)
    split = rows(stream_jobs.consumer_group_split(spark, tmp_tables, "t", readers=2), "reader", "partition", "records")
    per_reader = {}
    for r, _, n in split:
        per_reader[r] = per_reader.get(r, 0) + n
    assert per_reader == {1: 505, 2: 495}
    five = rows(stream_jobs.consumer_group_split(spark, tmp_tables, "t", readers=5), "reader", "partition")
    assert sorted({r for r, _ in five}) == [1, 2, 3, 4] and len(five) == 4
    fan = rows(stream_jobs.consumer_group_fan_out(spark, tmp_tables, "t", readers=2), "reader", "partition", "records")
    assert [n for r, _, n in fan if r == 1] == [252, 253, 237, 258]
    assert [n for r, _, n in fan if r == 2] == [252, 253, 237, 258]


def test_failure_reaches_caller(spark, tmp_tables):
    _basic(tmp_tables)
    row = stream_jobs.failure_propagation(spark, tmp_tables, "t").collect()[0]
    assert row["stopped"] and row["callback_error_seen"] and row["error"] == "StreamingQueryException"
    assert row["batch_records"] == 1000


def test_restart_equals_clean_run(spark, tmp_tables):
    _basic(tmp_tables)
    with_failure = rows(stream_jobs.restart_after_failure(spark, tmp_tables, "t"), "batch_date", "records")
    clean = rows(stream_jobs.stream_partition_report(spark, tmp_tables, "t"), "batch_date", "batch_records")
    assert with_failure == sorted(set(clean)) == [(T0.date(), 1000)]


def test_profile_upsert_replay_changes_nothing(spark, tmp_tables, tmp_path):
    log = Log()
    log.append("p", 0, "u1", "a")
    log.append("p", 0, "u1", "b")
    log.append("p", 0, "u2", "x")
    log.append("p", 0, "u2", None)          # delete
    log.append("p", 1, "U1 ", "c")          # differs by case and space: another key
    log.append("p", 1, None, "keyless")     # ignored
    write_tables(tmp_tables, topics=[topic_row("p", 2, "json", cleanup="compact")])
    land(tmp_tables, log)
    work = str(tmp_path / "work")
    first = rows(stream_jobs.streaming_profile_upsert(spark, tmp_tables, "p", work_dir=work), "partition", "key", "value")
    assert first == [(0, "u1", "b"), (1, "U1 ", "c")]
    assert rows(payload_jobs.compacted_profiles_snapshot(spark, tmp_tables, "p"), "partition", "key", "value") == first
    again = rows(stream_jobs.streaming_profile_upsert(spark, tmp_tables, "p", work_dir=work), "partition", "key", "value")
    assert again == first


def test_outbox_exactly_once_across_restarts(spark, tmp_tables, tmp_path):
    schema = pa.schema([("msg_id", pa.int64()), ("topic", pa.string()), ("key", pa.string()), ("value", pa.string()),
                        ("partition", pa.int32()), ("created", pa.timestamp("us", tz="UTC")),
                        ("arrived", pa.timestamp("us", tz="UTC"))])
    msgs = [{"msg_id": i, "topic": "t" if i % 10 else "nowhere", "key": f"key_{i}", "value": "v", "partition": None,
             "created": T0, "arrived": T0} for i in range(1, 201)]
    write_tables(tmp_tables, topics=[topic_row("t", 4)])
    folder = os.path.join(tmp_tables, "outbox.parquet")
    os.makedirs(folder)
    pq.write_table(pa.Table.from_pylist(msgs[:120], schema=schema), f"{folder}/part-0.parquet")
    work = str(tmp_path / "work")
    outbox_jobs.outbox_exactly_once_publish(spark, tmp_tables, work_dir=work)
    # Retried sends (same msg_id, same content) arrive with the next file.
    pq.write_table(pa.Table.from_pylist(msgs[100:], schema=schema), f"{folder}/part-1.parquet")
    got = outbox_jobs.outbox_exactly_once_publish(spark, tmp_tables, work_dir=work).collect()
    ids = [r["msg_id"] for r in got]
    assert len(ids) == len(set(ids)) == 180
    assert all(r["partition"] == route(r["key"].encode(), 4) for r in got)


def test_windowed_counts_drop_late_records(spark, tmp_tables, tmp_path):
    write_tables(tmp_tables, topics=[topic_row("c", 1)])
    log, work = Log(), str(tmp_path / "work")
    for m in range(0, 60, 2):
        log.append("c", 0, "k", "v", ts=T0 + dt.timedelta(minutes=m))
    land(tmp_tables, log)
    stream_jobs.windowed_counts_with_watermark(spark, tmp_tables, "c", work_dir=work)
    log.append("c", 0, "k", "late", ts=T0)                      # 58 minutes behind: dropped
    log.append("c", 0, "k", "v", ts=T0 + dt.timedelta(hours=3))  # moves the watermark on
    land(tmp_tables, log)
    got = rows(stream_jobs.windowed_counts_with_watermark(spark, tmp_tables, "c", work_dir=work),
               "window_start", "records")
    assert got[0] == (T0.replace(tzinfo=None), 3)
    assert sum(n for _, n in got) == 30
    # The queries' own reports tell how much each batch read and dropped.
    reports = spark.read.parquet(f"{work}/progress").orderBy("batch_id").collect()
    assert sum(r.records for r in reports) == 32 and sum(r.dropped_late for r in reports) == 1


def test_publish_goldens(spark, tmp_tables):
    schema = pa.schema([("msg_id", pa.int64()), ("topic", pa.string()), ("key", pa.string()), ("value", pa.string()),
                        ("partition", pa.int32()), ("created", pa.timestamp("us", tz="UTC")),
                        ("arrived", pa.timestamp("us", tz="UTC"))])
    msgs = [{"msg_id": i, "topic": "t", "key": f"key_{i}", "value": f"string_{i}", "partition": None,
             "created": T0, "arrived": T0} for i in range(1, 1001)]
    msgs.append({"msg_id": 5000, "topic": "t", "key": "x", "value": "y", "partition": 9, "created": None, "arrived": T0})
    write_tables(tmp_tables, topics=[topic_row("t", 4), topic_row("six", 6)],
                 outbox=pa.Table.from_pylist(msgs, schema=schema))
    got = rows(outbox_jobs.publish_outbox_by_key(spark, tmp_tables), "topic", "partition", "records")
    assert [n for _, _, n in got] == [252, 253, 237, 258]
    with pytest.raises(ValueError):
        outbox_jobs.publish_to_partition(spark, tmp_tables, topic="t", partition=4)
    pinned = rows(outbox_jobs.publish_to_partition(spark, tmp_tables, topic="t", partition=0), "partition", "records")
    assert pinned == [(0, 1001), (1, 0), (2, 0), (3, 0)]


def test_topic_snapshot(spark, tmp_tables):
    log = Log()
    for n in range(1, 6):
        log.publish_by_key("s", 4, f"Key_{n}", f"Value_{n}")
    write_tables(tmp_tables, log, [topic_row("s", 4)])
    got = payload_jobs.topic_snapshot(spark, tmp_tables, "s", n=10).collect()
    sizes = [sum(1 for r in got if r["partition"] == p) for p in range(4)]
    assert sizes == [1, 1, 3, 0]
    assert len(payload_jobs.topic_snapshot(spark, tmp_tables, "s", n=2).collect()) == 2


def test_replayed_landing_files_are_read_once(spark, tmp_tables, tmp_path):
    write_tables(tmp_tables, topics=[topic_row("t", 2)])
    log, work = Log(), str(tmp_path / "work")
    for n in range(10):
        log.append("t", n % 2, f"k{n}", f"v{n}", ts=T0 + dt.timedelta(seconds=n))
    first = list(log.rows)
    land(tmp_tables, log)
    got = stream_jobs.stream_partition_report(spark, tmp_tables, "t", work_dir=work)
    assert sum(r["records"] for r in got.collect()) == 10
    log.rows = [dict(r) for r in first[5:]]  # a replayed landing batch: copies of records already read
    for n in range(10, 16):
        log.append("t", n % 2, f"k{n}", f"v{n}", ts=T0 + dt.timedelta(seconds=n))
    land(tmp_tables, log)
    got = stream_jobs.stream_partition_report(spark, tmp_tables, "t", work_dir=work).collect()
    assert sorted((r["partition"], r["records"]) for r in got) == [(0, 8), (1, 8)]


def test_session_setting_switches_to_the_kafka_source(spark, tmp_tables):
    from topicflow.sources.topics import session_kafka_options, subscribe
    spark.conf.set("topicflow.kafka.kafka.bootstrap.servers", "broker-1:9092")
    try:
        assert session_kafka_options(spark) == {"kafka.bootstrap.servers": "broker-1:9092"}
        # No Kafka connector is installed here: reaching Spark's Kafka source is the check.
        with pytest.raises(Exception, match="(?i)kafka"):
            subscribe(spark, "t", tmp_tables)
    finally:
        spark.conf.unset("topicflow.kafka.kafka.bootstrap.servers")
    assert session_kafka_options(spark) is None


def test_upsert_rewrites_only_touched_buckets(spark, tmp_tables, tmp_path):
    import glob
    write_tables(tmp_tables, topics=[topic_row("p", 1, "json", cleanup="compact")])
    log, work = Log(), str(tmp_path / "work")
    for n in range(40):
        log.append("p", 0, f"u{n}", f"a{n}")
    land(tmp_tables, log)
    stream_jobs.streaming_profile_upsert(spark, tmp_tables, "p", work_dir=work, buckets=16)
    first_versions = len(glob.glob(f"{work}/table/b=*/v*"))
    late = {"key": b"u2", "value": b"stale", "topic": "p", "partition": 0, "offset": 1, "timestamp": T0,
            "timestampType": 0}                      # an older record of u2 landing late
    log.append("p", 0, "u1", None)                   # delete u1
    log.append("p", 0, "u3", "b3")                   # update u3
    log.rows.append(late)
    land(tmp_tables, log)
    got = {r["key"]: r["value"] for r in
           stream_jobs.streaming_profile_upsert(spark, tmp_tables, "p", work_dir=work, buckets=16).collect()}
    assert "u1" not in got and got["u2"] == "a2" and got["u3"] == "b3" and len(got) == 39
    new_versions = len(glob.glob(f"{work}/table/b=*/v*")) - first_versions
    assert 1 <= new_versions <= 3  # only the buckets of u1, u2, u3 were rewritten


def test_restart_and_partition_map(spark, tmp_tables):
    _basic(tmp_tables)
    got = rows(stream_jobs.restart_after_failure(spark, tmp_tables, "t"), "batch_date", "records")
    assert got == [(T0.date(), 1000)]
    maps = stream_jobs.multi_topic_partition_map(spark, tmp_tables, ["t"]).collect()
    assert sorted(r["records"] for r in maps) == sorted([252, 253, 237, 258])


def test_records_landing_late_with_low_offsets_are_kept(spark, tmp_tables, tmp_path):
    write_tables(tmp_tables, topics=[topic_row("t", 1)])
    log, work = Log(), str(tmp_path / "work")
    for n in range(10):
        log.append("t", 0, f"k{n}", f"v{n}")
    late = log.rows[:3]
    log.rows = log.rows[3:]
    land(tmp_tables, log)
    stream_jobs.stream_partition_report(spark, tmp_tables, "t", work_dir=work)
    log.rows = late
    land(tmp_tables, log)
    got = stream_jobs.stream_partition_report(spark, tmp_tables, "t", work_dir=work)
    assert sum(r["records"] for r in got.collect()) == 10


def test_a_batch_that_cannot_be_moved_fails_and_is_written_on_restart(spark, tmp_path, monkeypatch):
    from topicflow.streaming import runner
    sink = runner.BatchSink(spark, str(tmp_path / "out"))
    monkeypatch.setattr(runner, "rename_path", lambda *_: False)
    with pytest.raises(OSError, match="could not move"):
        sink(spark.range(3), 0)
    monkeypatch.undo()
    sink(spark.range(3), 0)
    assert sink.read_all().count() == 3


def test_published_offsets_are_unique_and_rise_across_batches(spark):
    from pyspark.sql import functions as F
    from topicflow.streaming.publish import as_records
    offsets = []
    for batch in range(2):
        rows = spark.range(0, 40, numPartitions=4).where("id % 3 > 0").persist()
        offsets.append([r["offset"] for r in as_records(rows, F.lit("k"), F.col("id"), "t", batch).collect()])
    assert len(set(offsets[0])) == 26 and max(offsets[0]) - min(offsets[0]) == 25
    assert max(offsets[0]) < min(offsets[1])


def test_exactly_one_json_object(spark):
    from topicflow.functions.codecs import is_json_object
    # Made-up payloads, most of them deliberately broken.
    cases = {'{"a":1}': True, ' {"a":{"b":[1]}}\n': True, '{"a":1} {"b":2}': False, '{"a":1} x}': False, '{"a":1},{"b":2}': False,
             '{"a":1}],[{"b":2}': False, '[{"a":1}]': False, '"x"': False, "": False, "{x": False, '{"a":1,"a":2}': True}
    got = spark.createDataFrame([(k,) for k in cases], "t string").select("t", is_json_object("t").alias("ok")).collect()
    assert {r["t"]: r["ok"] for r in got} == cases
