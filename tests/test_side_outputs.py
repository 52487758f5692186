"""Side outputs: quarantined rows with reasons, rewritten tables, and reruns that
append nothing twice.  Rows are made up for the tests."""

import datetime as dt

import pyarrow as pa

from tests.tables import T0, Log, topic_row, write_tables
from topicflow.plans import log_reports, payload_jobs, trade_reports


def test_ingest_quarantines_invalid_rows_and_resumes(spark, tmp_tables, tmp_path):
    log = Log()
    log.append("t", 0, "k", "v")
    log.append("t", 1, "k", "w")
    log.rows.append(dict(log.rows[0]))                      # a replayed copy
    log.append("t", 7, "k", "bad partition")
    log.append("nowhere", 0, "k", "unknown topic")
    log.rows.append({**log.rows[0], "offset": -3})          # negative offset
    log.rows.append({**log.rows[0], "offset": 9, "timestampType": 5})
    write_tables(tmp_tables, log, [topic_row("t", 2)])
    work = str(tmp_path / "ingest")
    got = payload_jobs.ingest_topic_log(spark, tmp_tables, table_path=work)
    assert sorted((r["topic"], r["partition"], r["offset"]) for r in got.collect()) == [("t", 0, 0), ("t", 1, 0)]
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{work}/quarantine").collect())
    assert reasons == ["bad_timestamp_type", "negative_offset", "unknown_partition", "unknown_topic"]
    again = payload_jobs.ingest_topic_log(spark, tmp_tables, table_path=work)  # resume: nothing new
    assert again.count() == 2


def test_telemetry_table_appends_without_repeats(spark, tmp_tables, tmp_path):
    log = Log()
    log.append("telemetry", 0, "d1", '{"device":"d1","seq":1,"temp_c":20.5,"battery":0.5,"fw":"1"}')
    log.append("telemetry", 0, "d1", '{"device":"d1","seq":"2","temp_c":"hot"}')   # wrong types give nulls
    log.append("telemetry", 0, "d1", "not json")
    log.append("telemetry", 0, "d1", '{"seq":3}', ts=dt.datetime(1969, 12, 31, 23, 59, 59, 999000,
                                                                   tzinfo=dt.timezone.utc), ts_type=-1)
    write_tables(tmp_tables, log, [topic_row("telemetry", 1, "json")])
    work = str(tmp_path / "tel")
    rows = payload_jobs.telemetry_to_table(spark, tmp_tables, table_path=work).collect()
    by = {r["offset"]: r for r in rows}
    assert sorted(by) == [0, 1, 3]
    assert (by[0]["seq"], by[0]["temp_c"], by[0]["day"]) == (1, 20.5, T0.date())
    assert by[1]["seq"] is None and by[1]["temp_c"] is None and by[1]["device"] == "d1"
    assert by[3]["day"] is None
    assert [r["offset"] for r in spark.read.parquet(f"{work}/quarantine").collect()] == [2]
    assert payload_jobs.telemetry_to_table(spark, tmp_tables, table_path=work).count() == 3


def test_retention_rewrite_keeps_unexpired(spark, tmp_tables, tmp_path):
    log = Log()
    for h in range(0, 10):
        log.append("r", 0, "k", f"v{h}", ts=T0 + dt.timedelta(hours=h))
    log.append("keep", 0, "k", "v", ts=T0)
    write_tables(tmp_tables, log, [topic_row("r", 1, retention=4), topic_row("keep", 1)])
    out = str(tmp_path / "rewritten")
    got = log_reports.retention_expiry(spark, tmp_tables, rewrite_path=out).collect()
    assert [(r["topic"], r["records"], r["expired"], r["new_start_offset"]) for r in got] == [("r", 10, 5, 5)]
    kept = spark.read.parquet(out).collect()
    assert sorted(r["offset"] for r in kept) == [5, 6, 7, 8, 9]


def test_payload_and_symbol_quarantines(spark, tmp_tables, tmp_path):
    log = Log()
    log.append("j", 0, "k", '{"a":1}')
    log.append("j", 0, "k", "[1,2]")
    log.append("j", 0, "k", b"\xff\xfe")
    log.append("j", 0, "k", None)
    write_tables(tmp_tables, log, [topic_row("j", 1, "json")])
    q = str(tmp_path / "payload-q")
    row = log_reports.payload_validation_report(spark, tmp_tables, quarantine_path=q).collect()[0]
    assert (row["records"], row["null_values"], row["invalid_utf8"], row["invalid_json"]) == (4, 1, 1, 1)
    assert sorted(r["reason"] for r in spark.read.parquet(q).collect()) == ["invalid_json", "invalid_utf8",
                                                                           "null_value"]
    schema = pa.schema([("trade_id", pa.int64()), ("symbol", pa.string()), ("price", pa.float64()),
                        ("volume", pa.int64()), ("venue", pa.string()), ("traded_at", pa.timestamp("us", tz="UTC")),
                        ("received_at", pa.timestamp("us", tz="UTC"))])
    sym_schema = pa.schema([("symbol", pa.string()), ("company", pa.string()), ("currency", pa.string()),
                            ("tick_size", pa.float64()), ("lot_size", pa.int32()),
                            ("listed_at", pa.timestamp("us", tz="UTC")), ("delisted_at", pa.timestamp("us", tz="UTC"))])
    later = T0 + dt.timedelta(days=1)
    prints = [(1, "AAA", 1.0, 1, None, T0, T0), (2, "OLD", 1.0, 1, None, later, later), (3, " aaa", 1.0, 1, None, T0, T0),
              (4, "ZZZ", 1.0, 1, None, T0, T0), (5, "OLD", 1.0, 2, None, T0, T0)]
    write_tables(tmp_tables, trade_prints=pa.Table.from_pylist(
        [dict(zip(schema.names, p)) for p in prints], schema=schema),
        symbols=pa.Table.from_pylist([{"symbol": "AAA", "company": "A", "currency": "EUR", "tick_size": 0.01,
                                       "lot_size": 1, "listed_at": T0, "delisted_at": None},
                                      {"symbol": "OLD", "company": "O", "currency": "EUR", "tick_size": 0.01,
                                       "lot_size": 1, "listed_at": T0, "delisted_at": later}], schema=sym_schema))
    sq = str(tmp_path / "symbol-q")
    got = sorted(tuple(r) for r in trade_reports.trade_symbol_validation(spark, tmp_tables, quarantine_path=sq).collect())
    assert got == [(" aaa", "unnormalized", 1, 1), ("AAA", "listed", 1, 1), ("OLD", "delisted", 1, 1),
                   ("OLD", "listed", 1, 2), ("ZZZ", "unknown", 1, 1)]
    assert sorted(r["trade_id"] for r in spark.read.parquet(sq).collect()) == [2, 3, 4]


def test_replayed_batch_reaches_downstream_reader_once(spark, tmp_path):
    from pyspark.sql import functions as F

    from topicflow.schemas import RECORD
    from topicflow.streaming.publish import as_records
    from topicflow.streaming.runner import BatchSink, run_query
    relay = str(tmp_path / "relay")
    sink = BatchSink(spark, relay, lambda b, i: as_records(b, F.lit("RunningCount"), F.col("n"), "relay", i))
    batch = spark.createDataFrame([(1000,)], "n long")
    sink(batch, 0)
    sink(batch, 0)           # the same batch id again, as after a restart
    sink(spark.createDataFrame([(2000,)], "n long"), 1)
    downstream = spark.readStream.schema(RECORD).option("basePath", relay).parquet(f"{relay}/batch=*")
    seen = BatchSink(spark, str(tmp_path / "seen"))
    run_query(downstream, str(tmp_path / "cp"), sink=seen)
    values = sorted(r["value"].decode() for r in seen.read_all().collect())
    assert values == ["1000", "2000"]
