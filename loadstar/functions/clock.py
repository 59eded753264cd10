"""Time arithmetic on zone-less timestamps, independent of the session time zone.

Run and file times are stored as TIMESTAMP_NTZ (wall-clock values).  Casting
them to zoned timestamps would make differences depend on the session's zone
(an hour off across a daylight-saving change), so durations and orderings are
taken on the stored values directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1)


def _seconds(interval: Column) -> Column:
    """An interval in seconds, exact to the microsecond."""
    return interval.cast("interval second").cast("decimal(20,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """end minus start in seconds, microseconds kept."""
    return _seconds(end - start).cast("double")


def micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp (for ordering and stamps)."""
    return (_seconds(ts - ntz_literal(_EPOCH)) * 1_000_000).cast("bigint")


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal taken as written (built from text, so no zone applies)."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
