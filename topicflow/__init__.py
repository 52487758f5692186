"""topicflow: analytics on keyed, partitioned message logs with Spark.

The library treats a topic as a table of records with the stream-source record
schema (key, value, topic, partition, offset, timestamp, timestampType), so the
same transforms run over Spark's Kafka connector or over landed Parquet files.

Subpackages:

* ``sources``    -- readers for record tables and topic streams.
* ``functions``  -- Column expressions: key hashing, payload codecs, time helpers.
* ``operators``  -- DataFrame -> DataFrame transforms (routing, aggregates, reports).
* ``streaming``  -- Structured Streaming runners, idempotent batch sinks, readers.
* ``plans``      -- named jobs taking ``(spark, tables_dir)`` and returning a DataFrame.
"""

__version__ = "0.1.0"
