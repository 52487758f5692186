"""Reports use UTC days, hours and minutes whatever the session time zone is."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import data_root
from topicflow.plans import log_reports, outbox_jobs, payload_jobs, trade_reports


def _instants(df):
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(f.name).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_results_do_not_depend_on_session_time_zone(spark):
    tables = os.path.join(data_root(), "sf0.001")
    jobs = [log_reports.throughput_per_minute, outbox_jobs.outbox_latency_summary, trade_reports.vwap_by_venue_day,
            trade_reports.ohlc_bars_per_minute, payload_jobs.timestamp_report]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for job in jobs:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
            utc = _instants(job(spark, tables))
            spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
            assert _instants(job(spark, tables)) == utc, job.__name__
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
