"""Queries whose result SQL cannot state, checked against brute-force Python
versions and error bounds on the sf0.01 tables."""

import collections
import os

import pyarrow.parquet as pq

from tests.conftest import data_root
from topicflow.plans import log_reports, stream_jobs


def sf(name="sf0.01"):
    return os.path.join(data_root(), name)


def _records(topic=None):
    t = pq.read_table(os.path.join(sf(), "topic_log.parquet")).to_pylist()
    seen, out = set(), []
    for r in t:
        rid = (r["topic"], r["partition"], r["offset"])
        if rid in seen or (topic and r["topic"] != topic):
            continue
        seen.add(rid)
        out.append(r)
    return out


def test_subscribe_decode_strings_matches_python_decoding(spark):
    got = collections.Counter(tuple(r) for r in stream_jobs.subscribe_decode_strings(spark, sf(), show=False).collect())
    dec = (lambda b: None if b is None else b.decode("utf-8", "replace"))
    expected = collections.Counter((dec(r["key"]), dec(r["value"])) for r in _records("plain-text"))
    assert got == expected
    assert any("�" in (v or "") for _, v in expected)  # the table does hold invalid bytes


def test_hourly_device_estimates_within_bound(spark):
    exact = collections.defaultdict(set)
    counts = collections.Counter()
    for r in _records("telemetry"):
        if r["key"] is None or r["timestampType"] == -1:
            continue
        hour = r["timestamp"].replace(minute=0, second=0, microsecond=0)
        exact[hour].add(r["key"])
        counts[hour] += 1
    got = {r["hour_start"]: r for r in stream_jobs.approx_distinct_devices_hourly(spark, sf()).collect()}
    assert len(got) == len(exact)
    for hour, keys in exact.items():
        row = got[hour.replace(tzinfo=None)]
        assert row["records"] == counts[hour]
        assert abs(row["devices_est"] - len(keys)) <= 0.05 * len(keys)


def test_balanced_share_plan_matches_greedy(spark):
    parts = {}
    topics = pq.read_table(os.path.join(sf(), "topics.parquet")).to_pylist()
    n = next(t["partitions"] for t in topics if t["topic"] == "telemetry")
    sizes = collections.Counter(r["partition"] for r in _records("telemetry"))
    order = sorted(range(n), key=lambda p: (-sizes.get(p, 0), p))
    loads = [0, 0, 0]
    for p in order:
        r = min(range(3), key=lambda i: (loads[i], i))
        loads[r] += sizes.get(p, 0)
        parts[p] = r + 1
    got = log_reports.balanced_share_plan(spark, sf(), readers=3).collect()
    assert sorted(r["partition"] for r in got) == list(range(n))
    for r in got:
        assert r["reader"] == parts[r["partition"]]
        assert r["records"] == sizes.get(r["partition"], 0)
        assert r["reader_records"] == loads[r["reader"] - 1]
