"""Timestamp arithmetic on exchange-local time (`timestamp_ntz`), independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from `start` to `end` as a decimal with microsecond precision."""
    return F.expr(f"CAST({end} - {start} AS DECIMAL(18, 6))")


def as_event_time(time: str) -> Column:
    """Interpret `time` as UTC. Watermarks need a zoned timestamp, and a plain cast would be affected by DST."""
    return F.timestamp_seconds(seconds_between(EPOCH, time))
