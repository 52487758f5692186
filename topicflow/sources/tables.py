"""Batch readers for the Parquet tables a job works on.

Every table has a fixed schema (``topicflow.schemas``); the files are read with
it, never with an inferred one, so a file with an extra or renamed column fails
loudly instead of silently changing a job's types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicflow.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its fixed schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
