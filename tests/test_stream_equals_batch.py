"""Running and windowed streaming results do not depend on how the input is
split into batches: the log landed as three files, with a run after each,
ends where one run over the whole log ends."""

import math
import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from topicflow.plans import stream_jobs


def _land_in_parts(src: str, dst: str, parts: int = 3) -> list[str]:
    table = pq.read_table(os.path.join(src, "topic_log.parquet"))
    folder = os.path.join(dst, "topic_log.parquet")
    os.makedirs(folder)
    for name in ("topics.parquet",):
        pq.write_table(pq.read_table(os.path.join(src, name)), os.path.join(dst, name))
    step = math.ceil(table.num_rows / parts)
    return [(folder, table.slice(i * step, step)) for i in range(parts)]


def _same(a, b):
    a, b = sorted(a, key=repr), sorted(b, key=repr)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9)
            else:
                assert u == v


@pytest.mark.parametrize("job,kwargs", [
    (stream_jobs.running_vwap_by_symbol, {}),
    (stream_jobs.running_key_counts, {"topic": "plain-text"}),
    (stream_jobs.vwap_per_minute, {}),
    (stream_jobs.approx_distinct_devices_hourly, {}),
    (stream_jobs.trade_feed_vwap, {}),
])
def test_three_landings_equal_one_run(spark, tmp_path, job, kwargs):
    src = os.path.join(data_root(), "sf0.001")
    whole = [tuple(r) for r in job(spark, src, **kwargs).collect()]
    dst = str(tmp_path / "tables")
    os.makedirs(dst)
    work = str(tmp_path / "work")
    last = None
    for i, (folder, part) in enumerate(_land_in_parts(src, dst)):
        pq.write_table(part, os.path.join(folder, f"part-{i}.parquet"))
        last = [tuple(r) for r in job(spark, dst, work_dir=work, **kwargs).collect()]
    _same(last, whole)


def test_streamed_throughput_equals_batch_report(spark, tmp_path):
    from topicflow.plans import log_reports
    src = os.path.join(data_root(), "sf0.001")
    batch = [tuple(r) for r in log_reports.throughput_per_minute(spark, src).collect()]
    dst = str(tmp_path / "tables")
    os.makedirs(dst)
    work = str(tmp_path / "work")
    last = None
    for i, (folder, part) in enumerate(_land_in_parts(src, dst)):
        pq.write_table(part, os.path.join(folder, f"part-{i}.parquet"))
        last = [tuple(r) for r in stream_jobs.throughput_per_minute_stream(spark, dst, work_dir=work).collect()]
    _same(last, batch)
