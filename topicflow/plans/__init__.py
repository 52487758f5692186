"""Named jobs.  Each takes ``(spark, tables_dir)`` plus keyword parameters and
returns a DataFrame; ``tables_dir`` is the folder holding the input tables
(``topic_log.parquet``, ``topics.parquet``, ...).

Modules:

* ``log_reports``      -- reports over the record log (offsets, keys, sizes, lateness).
* ``consumer_reports`` -- consumer-group positions, lag and commit checks.
* ``trade_reports``    -- trade ingestion, bars, VWAPs and trade checks.
* ``republish_jobs``   -- grown topics rewritten, failed records sent again.
* ``rebalance_jobs``   -- group members that join and leave while a topic is read.
* ``outbox_jobs``      -- publishing an outbox: routing, stamping, exactly-once.
* ``payload_jobs``     -- decoding payloads, compacted topics, telemetry tables.
* ``stream_jobs``      -- Structured Streaming jobs over a topic.
* ``recovery_reports`` -- failures traced, hand-overs between members, migration, rewinding groups.
* ``state_jobs``       -- what streams keep in their saved state.
* ``sketch_reports``   -- approximate distinct counts, heavy hitters, quantiles.
* ``models``           -- key clustering, price anomaly scores, traffic forecast.
"""
