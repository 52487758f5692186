"""Aggregates over records and trades.

All of them are plain ``groupBy().agg()`` calls, so Spark runs a partial
(map-side) aggregate before the shuffle: a hot symbol or key costs one partial
row per task, not a skewed task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vwap(amount: Column, volume: Column) -> Column:
    """amount / volume, null when volume is 0 (``try_divide`` never raises)."""
    return F.try_divide(amount, volume.cast("double"))


def trade_summary(trades: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Per group: trades, total_volume, total_amount = sum(price * volume), vwap."""
    return (trades.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.sum("volume").cast("bigint").alias("total_volume"),
                 F.sum(F.col("price") * F.col("volume")).alias("total_amount"))
            .withColumn("vwap", vwap(F.col("total_amount"), F.col("total_volume"))))


def merge_trade_summaries(summaries: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Combine partial trade summaries (e.g. one per micro-batch) into totals."""
    return (summaries.groupBy(*by)
            .agg(F.sum("trades").cast("bigint").alias("trades"),
                 F.sum("total_volume").cast("bigint").alias("total_volume"),
                 F.sum("total_amount").alias("total_amount"))
            .withColumn("vwap", vwap(F.col("total_amount"), F.col("total_volume"))))


def running_count_by_key(records: DataFrame, key: Column) -> DataFrame:
    """Count per key; on a stream this is a stateful running count."""
    return records.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("count"))


def running_count(records: DataFrame) -> DataFrame:
    """Count of all records; on a stream, a running total (one row)."""
    return records.groupBy().agg(F.count(F.lit(1)).alias("count"))
