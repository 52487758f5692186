"""Skew-safe ordered scans.

Several reports need, for each row, an aggregate over the rows *before* (or
*after*) it in an order within a group: the latest time seen earlier in a topic
partition, the number of records below a committed offset, the previous value
of a key.  A plain window ``partitionBy(group)`` sends each group to one task,
and one topic partition or key may hold a third of all rows.

``ordered_scan`` splits each group into buckets of the ordering column
(e.g. offset ranges or hours) and computes:

1. the aggregate over earlier rows of the same bucket, with a window
   partitioned by (group, bucket) -- bounded work per task;
2. the aggregate of each whole bucket (a small table: one row per bucket);
3. the aggregate over earlier buckets, with a window over that small table;

and combines 1 and 3.  The aggregate must be associative (min, max, sum,
count), which is all the reports use.  The big side is shuffled once, by
(group, bucket), which both the window and the join back reuse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COMBINE = {"max": F.greatest, "min": F.least}


def _agg(kind: str, c: Column) -> Column:
    return {"max": F.max, "min": F.min, "sum": F.sum}[kind](c)


def ordered_scan(df: DataFrame, group: Sequence[str], order: str, bucket: Column, value: Column,
                 kind: str, out: str, direction: str = "before", include_current: bool = False) -> DataFrame:
    """Add column ``out``: ``kind`` (max, min or sum) of ``value`` over the rows of the
    same ``group`` whose ``order`` is strictly lower (``before``) or, for ``after``,
    at least the current one (``include_current``) / strictly higher.

    ``order`` must be a numeric column; ``bucket`` must be a non-decreasing
    function of it (e.g. ``floor(order / width)``), so equal order values share
    a bucket.  Rows where ``value`` is null do not contribute.  Group and order
    columns must not be null.
    """
    group = list(group)
    b, v = "__bucket", "__scan_value"
    base = df.withColumn(b, bucket).withColumn(v, value)
    # Frames always run from "unbounded preceding", which Spark evaluates
    # incrementally; an "after" scan is a "before" scan over descending order
    # (a frame ending at "unbounded following" would be recomputed per row).
    desc = direction != "before"
    order_col = F.col(order).desc() if desc else F.col(order)
    frame = (Window.unboundedPreceding, 0 if include_current else -1)
    w_in = Window.partitionBy(*group, b).orderBy(order_col).rangeBetween(*frame)
    data = base.withColumn("__in_bucket", _agg(kind, F.col(v)).over(w_in))

    # Derived from the windowed rows, which are already partitioned by
    # (group, bucket): this aggregate needs no shuffle of its own.
    per_bucket = data.groupBy(*group, b).agg(_agg(kind, F.col(v)).alias("__bucket_total"))
    w_b = (Window.partitionBy(*group).orderBy(F.col(b).desc() if desc else F.col(b))
           .rowsBetween(Window.unboundedPreceding, -1))
    per_bucket = per_bucket.select(*group, b, _agg(kind, F.col("__bucket_total")).over(w_b).alias("__other"))

    # Every (group, bucket) of the data has a row in ``per_bucket``, so an inner
    # join keeps all rows; it also lets both branches carry the same inferred
    # not-null filters, so Spark computes the shared input once and reuses it.
    joined = data.join(per_bucket, [*group, b])
    if kind == "sum":
        combined = F.coalesce(F.col("__in_bucket"), F.lit(0)) + F.coalesce(F.col("__other"), F.lit(0))
    else:
        # greatest/least skip nulls, so a missing side simply does not count.
        combined = _COMBINE[kind](F.col("__in_bucket"), F.col("__other"))
    return joined.withColumn(out, combined).drop(b, v, "__in_bucket", "__other")


def numbered(df: DataFrame, group: Sequence[str], bucket: Column, order: Sequence[str], out: str) -> DataFrame:
    """Add column ``out``: the row's number in its ``group``, from 0 without gaps, in the order of ``bucket`` and then of ``order``.

    Rows are numbered within their bucket, and a prefix sum over the buckets' sizes gives each its first number.  So a
    group is spread over as many tasks as it has buckets.  Group columns and the bucket must not be null.
    """
    keys = [*group, "__bucket"]
    data = df.withColumn("__bucket", bucket).withColumn("__in_bucket", F.row_number().over(Window.partitionBy(*group, "__bucket").orderBy(*order)) - 1)
    earlier = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("__size")).select(*keys, F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__first"))
    return data.join(firsts, keys).withColumn(out, F.col("__first") + F.col("__in_bucket")).drop("__bucket", "__in_bucket", "__first")


def offset_bucket(offset: str = "offset", width: int = 1 << 20) -> Column:
    """Offset range of ``width`` offsets holding the row (bounds per-task work)."""
    return F.floor(F.col(offset) / F.lit(width))


def sessionize(df: DataFrame, key: Sequence[str], ts: str, gap_seconds: int,
               bucket_seconds: int = 3600) -> DataFrame:
    """Split each key's rows into sessions that end after ``gap_seconds`` without a row.

    A row starts a new session when the time since the previous row of its key
    exceeds the gap; equal times share a session.  Adds ``session_id``, a number that
    increases with time within a key and changes exactly where a session starts.  The previous time and the running session
    number use ``ordered_scan`` over hourly buckets, so a hot key is spread
    over many tasks instead of one.
    """
    key = list(key)
    t = "__t_us"
    data = df.withColumn(t, F.unix_micros(F.col(ts)))
    bucket = F.floor(F.col(t) / F.lit(bucket_seconds * 1_000_000))
    data = ordered_scan(data, key, t, bucket, F.col(t), "max", "__prev_t")
    data = data.withColumn("__starts", F.when(F.col("__prev_t").isNull() |
                                              (F.col(t) - F.col("__prev_t") > F.lit(gap_seconds * 1_000_000)),
                                              1).otherwise(0))
    data = ordered_scan(data, key, t, bucket, F.col("__starts"), "sum", "session_id", include_current=True)
    return data.drop(t, "__prev_t", "__starts")
