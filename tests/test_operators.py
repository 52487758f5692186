"""Operators against brute-force Python versions, exact round trips and error
bounds, on small rows built here (made up for the tests) and on the sf0.01 tables."""

import bisect
import datetime as dt
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.tables import T0
from topicflow.functions.codecs import decode_trade, encode_trade, is_json_object, text
from topicflow.operators.scans import ordered_scan, sessionize
from topicflow.plans import  trade_reports


def sf(name="sf0.01"):
    return os.path.join(data_root(), name)


def test_ordered_scan_matches_brute_force_across_buckets(spark):
    rnd = random.Random(3)
    data = [(g, o, rnd.randint(-50, 50)) for g in ("a", "b") for o in rnd.sample(range(200), 60)]
    df = spark.createDataFrame(data, "g string, o long, v long")
    tiny = F.floor(F.col("o") / 7)  # many buckets per group
    out = ordered_scan(df, ["g"], "o", tiny, F.col("v"), "max", "prior_max")
    out = ordered_scan(out, ["g"], "o", tiny, F.col("v"), "sum", "running", include_current=True)
    out = ordered_scan(out, ["g"], "o", tiny, F.col("v"), "min", "next_min", direction="after")
    for r in out.collect():
        same = [d for d in data if d[0] == r["g"]]
        before = [v for _, o, v in same if o < r["o"]]
        after = [v for _, o, v in same if o > r["o"]]
        assert r["prior_max"] == (max(before) if before else None)
        assert r["running"] == sum(v for _, o, v in same if o <= r["o"])
        assert r["next_min"] == (min(after) if after else None)


def test_sessionize_matches_brute_force(spark):
    rnd = random.Random(5)
    times = sorted(T0 + dt.timedelta(minutes=rnd.choice([0, 1, 5, 29, 30, 31, 45, 120]) * i) for i in range(40))
    times += [times[3], times[10]]  # equal times share a session
    df = spark.createDataFrame([("k", t) for t in times], "key string, ts timestamp")
    got = (sessionize(df, ["key"], "ts", 30 * 60, bucket_seconds=600)
           .groupBy("session_id").agg(F.min("ts").alias("s"), F.count(F.lit(1)).alias("n")).collect())
    got = sorted((r["s"].replace(tzinfo=None), r["n"]) for r in got)
    expected, start, n, prev = [], None, 0, None
    for t in sorted(times):
        if prev is None or (t - prev) > dt.timedelta(minutes=30):
            if start is not None:
                expected.append((start.replace(tzinfo=None), n))
            start, n = t, 0
        n, prev = n + 1, t
    expected.append((start.replace(tzinfo=None), n))
    assert got == expected


def test_text_replaces_invalid_utf8_like_python(spark):
    # Byte strings made up for the test, several deliberately invalid UTF-8.
    samples = [b"plain", b"ab\xffcd", b"\xe2\x82", b"\xc3\xa9\xe2\x82\xac", b"", None, b"\xf0\x9f\x98", b"x\x80\x80y"]
    df = spark.createDataFrame([(bytearray(s) if s is not None else None,) for s in samples], "b binary")
    got = [r[0] for r in df.select(text("b")).collect()]
    assert got == [s.decode("utf-8", "replace") if s is not None else None for s in samples]


def test_trade_payload_round_trip_and_rejects(spark):
    rows = [("SYM1", 12.0, 100), (" sym ", None, 5), ("É", 1e-3, 7)]
    df = spark.createDataFrame(rows, "symbol string, price double, volume long")
    back = df.select(decode_trade(encode_trade("symbol", "price", "volume")).alias("t")).collect()
    assert back[0]["t"] == ("SYM1", 12.0, 100) and back[2]["t"] == ("É", 1e-3, 7)
    assert back[1]["t"] is None  # a null price does not decode as a trade
    # Payloads made up to exercise each rejection rule.
    bad = ['{x', '{"symbol":"A","price":"n/a","volume":1}', '{"symbol":"A","price":1}', '[1]',
           '{"symbol":1,"price":1,"volume":1}', '{"symbol":"A","price":1,"volume":1.5}', None]
    bdf = spark.createDataFrame([(b,) for b in bad], "v string")
    assert all(r[0] is None for r in bdf.select(decode_trade(F.col("v").cast("binary"))).collect())
    ok = spark.createDataFrame([('  {"volume":2,"venue":"X","price":3,"symbol":"b "}  ',)], "v string")
    assert ok.select(decode_trade(F.col("v").cast("binary"))).collect()[0][0] == ("b ", 3.0, 2)
    objs = spark.createDataFrame([("{}",), ("[]",), ('"s"',), ("",), ('{"a":1} x',), (' {"a": [1, {"b": 2}]}\n',)],
                                 "v string")
    assert [r[0] for r in objs.select(is_json_object("v")).collect()] == [True, False, False, False, False, True]


def test_trade_ingest_increments_equal_one_load(spark, tmp_path):
    prints = spark.read.parquet(os.path.join(sf(), "trade_prints.parquet"))
    one = trade_reports.ingest_trade_prints(spark, sf(), table_path=str(tmp_path / "one"))
    cut = prints.agg(F.percentile_approx(F.unix_micros("received_at"), 0.5)).collect()[0][0]
    early = prints.where(F.unix_micros("received_at") <= cut)
    late = prints.where(F.unix_micros("received_at") > cut)
    table = str(tmp_path / "inc")
    trade_reports.merge_trades(spark, table, early)
    trade_reports.merge_trades(spark, table, late)
    final = trade_reports.merge_trades(spark, table, late)  # repeating an increment changes nothing
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, one.collect()))


def _rank_ok(values, q, got, slack=0.01):
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
    return got in values and lo <= q * n + slack * n and hi >= q * n - slack * n


def test_payload_codec_round_trip_and_failfast(spark):
    from topicflow.functions.codecs import decode_payload, encode_payload
    df = spark.createDataFrame([("A", 1.5, 3), ("B", None, 4)], "symbol string, price double, volume long")
    back = df.select(decode_payload(encode_payload("symbol", "price", "volume"),
                                    "symbol string, price double, volume long").alias("p")).select("p.*")
    assert sorted(map(tuple, back.collect())) == [("A", 1.5, 3), ("B", None, 4)]
    bad = spark.createDataFrame([("{x",)], "v string")  # a malformed payload, made up for the test
    with pytest.raises(Exception):
        bad.select(decode_payload("v", "a int")).collect()
    assert bad.select(decode_payload("v", "a int", mode="PERMISSIVE").alias("p")).collect()[0]["p"]["a"] is None


def test_console_sink_prints_every_row(spark, tmp_tables, tmp_path, monkeypatch):
    from tests.tables import Log, topic_row, write_tables
    from topicflow.operators.records import decode_strings
    from topicflow.sources.topics import subscribe
    from topicflow.streaming import publish
    log, printed = Log(), []
    for n in range(30):
        log.publish_by_key("t", 4, f"key_{n}", f"string_{n}")
    write_tables(tmp_tables, log, [topic_row("t", 4)])

    monkeypatch.setattr(publish, "print_rows", lambda df: printed.extend(tuple(r) for r in df.collect()))
    publish.to_console(decode_strings(subscribe(spark, "t", tmp_tables)), str(tmp_path / "cp"))
    assert sorted(printed) == sorted((f"key_{n}", f"string_{n}") for n in range(30))


def test_route_by_key_rules(spark):
    from tests.tables import route
    from topicflow.operators.routing import route_by_key
    topics = spark.createDataFrame([("t", 6)], "topic string, partitions int")
    # Outbox rows made up for the test, one per routing rule.
    rows = [("t", "abc", "v", None), ("t", None, "payload", None), ("t", None, None, None), ("t", "abc", "v", 5),
            ("t", "abc", "v", 6), ("t", "abc", "v", -1), ("nowhere", "abc", "v", None), ("t", "", "v", None)]
    df = spark.createDataFrame(rows, "topic string, key string, value string, partition int")
    got = [(r["partition"], r["reject_reason"]) for r in route_by_key(df, topics).collect()]
    assert got == [(route(b"abc", 6), None), (route(b"payload", 6), None), (0, None), (5, None),
                   (None, "partition_out_of_range"), (None, "partition_out_of_range"), (None, "unknown_topic"),
                   (route(b"", 6), None)]
