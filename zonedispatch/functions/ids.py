"""Identifier arithmetic for new rows."""

from __future__ import annotations

import datetime as dt

# 100-nanosecond ticks from the start of the Gregorian calendar (1582-10-15) to
# the Unix epoch, as time-based UUIDs count them.
GREGORIAN_OFFSET_TICKS = 122192928000000000


def ticks_at(batch_ts: dt.datetime) -> int:
    """Time-based UUID clock value of a UTC instant, computed exactly in integers."""
    if batch_ts.tzinfo is None:
        batch_ts = batch_ts.replace(tzinfo=dt.timezone.utc)
    delta = batch_ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    return micros * 10 + GREGORIAN_OFFSET_TICKS
