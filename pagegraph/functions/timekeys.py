"""Conversions between text hour stamps, UTC times and epoch milliseconds.

Converted records carry ``ymdh`` as ``yyyy-MM-dd-HHmmss`` in UTC.  Stored
tables key hours by their first 13 characters and days by their first 10.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_key(ymdh: Column | str) -> Column:
    return F.substring(_col(ymdh), 1, 13)


def day_key(ymdh: Column | str) -> Column:
    return F.substring(_col(ymdh), 1, 10)


def ymdh_hour(ymdh: Column | str) -> Column:
    """The UTC hour of a ``yyyy-MM-dd-HHmmss`` stamp, or null if it does not parse."""
    return F.try_to_timestamp(hour_key(ymdh), F.lit("yyyy-MM-dd-HH"))


def ymdh_day(ymdh: Column | str) -> Column:
    """The UTC day of a stamp, from its first 10 characters."""
    return F.try_to_date(day_key(ymdh), "yyyy-MM-dd")


def ymdh_time(ymdh: Column | str) -> Column:
    """The full stamp, seconds kept, as a UTC time."""
    return F.try_to_timestamp(_col(ymdh), F.lit("yyyy-MM-dd-HHmmss"))


def epoch_millis(ts: Column | str) -> Column:
    return F.unix_millis(_col(ts))
