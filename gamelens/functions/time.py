"""Event-time arithmetic: timestamps, calendar dates and tumbling windows.

All expressions work on epoch seconds and do not depend on the session time
zone, so a day runs from 00:00:00 to 23:59:59 UTC wherever the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def event_time(seconds: Column) -> Column:
    """Epoch seconds to a timestamp; NULL stays NULL."""
    return F.timestamp_seconds(seconds)


def event_date(seconds: Column, zone: str = "UTC") -> Column:
    """Epoch seconds to the calendar date in ``zone`` (UTC by default)."""
    if zone.upper() in ("UTC", "Z", "+00:00", "GMT"):
        local = seconds
    else:
        local = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), zone))
    return F.date_from_unix_date(F.floor(local / F.lit(SECONDS_PER_DAY)).cast("int"))


def window_start_seconds(seconds: Column, width: int) -> Column:
    """Start of the epoch-aligned ``[start, start + width)`` window of a time."""
    return seconds - F.pmod(seconds, F.lit(width))


def window_bounds(seconds: Column, width: int = 60) -> tuple[Column, Column]:
    """``window_start`` and ``window_end`` timestamps of a time's window."""
    start = window_start_seconds(seconds, width)
    return (F.timestamp_seconds(start).alias("window_start"),
            F.timestamp_seconds(start + F.lit(width)).alias("window_end"))


def micros_window_bounds(ts: Column, width: int = 60) -> tuple[Column, Column]:
    """``window_start`` and ``window_end`` of a timestamp's window, to the microsecond."""
    micros = F.unix_micros(ts)
    step = int(width) * 1_000_000
    start = micros - F.pmod(micros, F.lit(step))
    return (F.timestamp_micros(start).alias("window_start"),
            F.timestamp_micros(start + F.lit(step)).alias("window_end"))
