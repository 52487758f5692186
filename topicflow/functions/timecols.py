"""Time helpers that are independent of the session time zone.

Timestamps are instants; these helpers work on epoch microseconds so UTC days,
hours and minutes come out the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ts: Column | str, unit: str) -> Column:
    """Start of the UTC ``unit`` (second, minute, hour, day) holding ``ts``."""
    us = F.unix_micros(_c(ts))
    step = F.lit(_US[unit])
    return F.timestamp_micros(us - F.pmod(us, step))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(_US["day"])).cast("int"))


def diff_ms(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole milliseconds (floor of the microsecond gap)."""
    return F.floor((F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(1000)).cast("bigint")


def truncate_ms(ts: Column | str) -> Column:
    """Cut an instant to whole milliseconds (no rounding)."""
    return F.timestamp_millis(F.unix_millis(_c(ts)))


def time_of_day(ts: Column | str) -> Column:
    """UTC time of day as ``HH:mm:ss.SSS`` (24-hour clock)."""
    ms = F.pmod(F.unix_millis(_c(ts)), F.lit(86_400_000))
    return F.format_string("%02d:%02d:%02d.%03d",
                           (ms / 3_600_000).cast("int"), (F.pmod(ms, F.lit(3_600_000)) / 60_000).cast("int"),
                           (F.pmod(ms, F.lit(60_000)) / 1000).cast("int"), F.pmod(ms, F.lit(1000)).cast("int"))
