"""Reader patterns over one topic: independent readers (fan-out), readers that
share a group and divide the partitions, and hand-over of positions between
readers of the same group.

Each reader is its own streaming query with its own checkpoint -- its own
identity and progress.  Its share of the partitions and its start are given to the source
(``assign`` and ``positions`` of ``sources.topics.subscribe_many``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reader_shares(partitions: int, readers: int) -> list[list[int]]:
    """Contiguous partition ranges per reader; the first ``partitions mod readers``
    readers take one more.  Readers beyond the partition count get none."""
    base, extra = divmod(partitions, readers)
    shares, start = [], 0
    for r in range(readers):
        size = base + (1 if r < extra else 0)
        shares.append(list(range(start, start + size)))
        start += size
    return shares


def commit_positions(records: DataFrame) -> DataFrame:
    """Next offset to read per topic partition after ``records`` were consumed."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))


def next_positions(records: DataFrame, partitions: Mapping[str, int]) -> dict[tuple[str, int], int]:
    """Where a reader goes on that has read ``records``: an offset for each partition of the topics, 0 for those not read yet.

    ``partitions`` gives each topic's number of partitions, of which there are few enough for the driver.
    """
    read = {(r["topic"], r["partition"]): r["next_offset"] for r in commit_positions(records).collect()}
    return {(topic, p): read.get((topic, p), 0) for topic, count in partitions.items() for p in range(count)}


def resume_from(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records a reader resuming from ``positions`` reads: at or after the committed
    offset of their partition, and every record of partitions with no position
    (new partitions are read from their earliest record).  ``positions`` has
    one row per topic partition and is broadcast."""
    pos = F.broadcast(positions.select("topic", "partition", F.col("next_offset").alias("__from")))
    return (records.join(pos, ["topic", "partition"], "left")
            .where(F.col("offset") >= F.coalesce(F.col("__from"), F.lit(0)))
            .drop("__from"))
