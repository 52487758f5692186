"""Joins that keep their balance when one key holds a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this part of all rows is hot, so there are fewer than 1 / HOT_PART of them.
HOT_PART = 1 / 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """``rows`` with the columns of ``groups``, which has one row per ``key`` with its number of rows in ``size``.

    Rows of hot keys stay where they are and meet their groups, which are few, by broadcast.  The others are shuffled.
    ``total`` is the number of rows.  Keys are not null.
    """
    hot = F.broadcast(groups.filter(F.col(size) > total * HOT_PART))
    rest = rows.join(hot.select(key), key, "left_anti").join(groups.filter(F.col(size) <= total * HOT_PART), key)
    return rows.join(hot, key).unionByName(rest)
