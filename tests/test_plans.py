"""Plan shape: column pruning at the scan, pushed topic filters, JVM-side
expressions only, and bucketed windows for order-dependent reports."""

import os

import pytest

from tests.conftest import data_root
from topicflow.sources.topics import subscribe_many
from topicflow.streaming.runner import run_query
from topicflow.plans import consumer_reports, log_reports, payload_jobs, trade_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def tables():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("job", [log_reports.partition_offset_summary, log_reports.partition_skew,
                                 log_reports.hot_keys_top_k, log_reports.key_first_last_seen,
                                 log_reports.late_record_report, log_reports.misrouted_records,
                                 log_reports.key_routing, log_reports.growth_key_moves,
                                 consumer_reports.consumer_lag,
                                 payload_jobs.timestamp_report])
def test_payload_bytes_are_not_read(spark, job):
    plan = _plan(job(spark, tables()))
    assert "ReadSchema: struct<" in plan or "ReadSchema" in plan
    assert "value:binary" not in plan


@pytest.mark.parametrize("job", [log_reports.growth_key_moves, payload_jobs.compacted_profiles_snapshot,
                                 payload_jobs.timestamp_report, payload_jobs.telemetry_device_summary,
                                 payload_jobs.dump_records])
def test_topic_filter_reaches_the_scan(spark, job):
    plan = _plan(job(spark, tables()))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("topic" in line and ("EqualTo" in line or "In(" in line) for line in pushed)


@pytest.mark.parametrize("job", [log_reports.partition_offset_summary, log_reports.sender_retry_report,
                                 log_reports.key_routing, log_reports.misrouted_records, log_reports.late_record_report,
                                 consumer_reports.consumer_time_lag, trade_reports.ohlc_bars_per_minute,
                                 trade_reports.sliding_vwap, payload_jobs.decode_trade_payload,
                                 payload_jobs.profile_change_history, log_reports.session_activity])
def test_no_python_in_batch_plans(spark, job):
    plan = _plan(job(spark, tables()))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


@pytest.mark.parametrize("job", [log_reports.late_record_report, consumer_reports.unread_records_by_group,
                                 payload_jobs.profile_change_history, log_reports.session_activity])
def test_ordered_reports_window_by_bucket(spark, job):
    plan = _plan(job(spark, tables()))
    windows = [line for line in plan.splitlines() if "windowspecdefinition" in line]
    assert windows and any("__bucket" in line for line in windows)


def test_declared_distinct_records_skip_the_deduplication(spark, tmp_path):
    import duckdb
    from tests.compare import compare, duck
    folder = tmp_path / "clean"
    folder.mkdir()
    src = tables()
    duckdb.sql(f"COPY (SELECT DISTINCT * FROM '{src}/topic_log.parquet') TO '{folder}/topic_log.parquet'")
    duckdb.sql(f"COPY (SELECT * FROM '{src}/topics.parquet') TO '{folder}/topics.parquet'")
    plain = _plan(log_reports.partition_offset_summary(spark, str(folder)))
    spark.conf.set("topicflow.records.deduplicated", "true")
    try:
        df = log_reports.partition_offset_summary(spark, str(folder))
        lean = _plan(df)
        assert not compare(df, duck(str(folder)), log_reports.PARTITION_OFFSET_SUMMARY_SQL)
    finally:
        spark.conf.unset("topicflow.records.deduplicated")
    assert lean.count("Exchange hashpartitioning") < plain.count("Exchange hashpartitioning")


@pytest.mark.parametrize("job", ["value_size_stats", "throughput_per_minute", "sender_retry_report"])
def test_payloads_are_not_shuffled(spark, job):
    from topicflow.plans import log_reports
    plan = getattr(log_reports, job)(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    above, _, below = plan.rpartition("Aggregate")
    first_group = below.splitlines()[0]
    assert "value#" not in first_group, first_group


def test_a_resuming_reader_skips_row_groups_read_before(spark, tmp_path):
    # Made-up log of one partition in offset order, with small row groups.
    (spark.range(100_000).selectExpr("cast(null as binary) key", "cast(cast(id as string) as binary) value", "'t' topic", "0 partition", "id offset",
                                     "timestamp_seconds(id) timestamp", "0 timestampType").coalesce(1).sortWithinPartitions("offset")
     .write.option("parquet.block.size", 100_000).parquet(f"{tmp_path}/topic_log.parquet"))
    read = subscribe_many(spark, ["t"], str(tmp_path), positions={("t", 0): 90_000, ("t", 1): 0})
    rows = []
    query = run_query(read.select("offset"), f"{tmp_path}/checkpoint", sink=lambda batch, i: rows.append(batch.count()))
    plan = query._jsq.explainInternal(False)
    assert rows == [10_000]
    assert "GreaterThanOrEqual(offset,90000)" in plan
    # The scan itself returned less than half of the log.
    assert query.lastProgress["numInputRows"] < 50_000

