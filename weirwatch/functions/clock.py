"""UTC date and time bucketing, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Floor the timestamp to the start of its tumbling window, with windows aligned to the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_microseconds(duration)))
    )


def epoch_day(timestamp: Column) -> Column:
    """Return the number of whole days since the Unix epoch."""
    day = timedelta(days=1)
    return (F.unix_seconds(period_start(timestamp, day)) / day.total_seconds()).cast(
        "int"
    )


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(epoch_day(timestamp))
