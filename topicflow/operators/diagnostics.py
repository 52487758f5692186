"""How records spread over partitions and read tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def partition_range(dims: DataFrame, n_col: str = "partitions") -> DataFrame:
    """One row per partition 0..n-1 of each row of ``dims`` (e.g. topics)."""
    return dims.withColumn("partition", F.explode(F.sequence(F.lit(0), F.col(n_col) - 1)))


def partition_sizes(records: DataFrame, dims: DataFrame, by: Sequence[str] = ("topic",),
                    count_name: str = "records") -> DataFrame:
    """Size of every partition 0..partitions-1 of each group, zeros included.

    ``dims`` has the group columns and ``partitions``.  Counts are a grouped
    count (map-side combined); the zero rows come from expanding each group's
    partition range, which is bounded by the partition count.  Records in
    partitions outside the range are ignored.
    """
    by = list(by)
    counts = records.groupBy(*by, "partition").agg(F.count(F.lit(1)).alias(count_name))
    grid = partition_range(dims.select(*by, "partitions")).drop("partitions")
    return (grid.join(counts, [*by, "partition"], "left")
            .withColumn(count_name, F.coalesce(F.col(count_name), F.lit(0)).cast("bigint")))


def partition_map(records: DataFrame, task: str = "spark_partition") -> DataFrame:
    """Records per read task, topic and topic partition, with each task's total.

    ``task`` names a column holding the task number; pass records that carry
    ``spark_partition_id()`` or a numbering of (topic, partition) pairs.
    """
    counts = records.groupBy(task, "topic", "partition").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy(task)
    return counts.withColumn("spark_partition_records", F.sum("records").over(w).cast("bigint"))


def number_topic_partitions(dims: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Number every (topic, partition) of ``topics`` from 0, by topic then partition."""
    sel = partition_range(dims.where(F.col("topic").isin(list(topics))).select("topic", "partitions"))
    w = Window.orderBy("topic", "partition")
    # One row per topic partition: a global window over this small table is fine.
    return sel.select("topic", "partition", (F.row_number().over(w) - 1).cast("int").alias("spark_partition"))
