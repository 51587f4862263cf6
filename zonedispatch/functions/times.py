"""Order placement times as text and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text: date, a space or T, time, and an optional fraction of 1 to 6
# digits; no offset and no Z.
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def parse_time(text: Column) -> Column:
    """The local timestamp of accepted text, null for any other text or an invalid date."""
    return F.when(text.rlike(TIME_TEXT), F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))


def format_time(ts: Column) -> Column:
    """YYYY-MM-DD HH:MM:SS, then a dot and the fraction without trailing zeros if it is not zero.

    This is exactly how a timestamp without a time zone casts to text, which
    involves no time zone at all.
    """
    return ts.cast("string")


def wall_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock time, counted as if both were UTC.

    Differences of these are exact whatever the session time zone, also across
    daylight-saving changes.
    """
    seconds = F.date_part(F.lit("SECOND"), ts)
    utc = F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), seconds, F.lit("UTC"))
    return F.unix_micros(utc)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from start to end, for timestamps without a time zone."""
    return wall_micros(end) - wall_micros(start)


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from start to end, rounded toward zero."""
    return F.call_function("div", micros_between(start, end), F.lit(60_000_000))


def hour_start(ts: Column) -> Column:
    """The start of the hour of a timestamp without a time zone, whatever the session time zone.

    Built from the wall-clock fields, so no time zone conversion can shift a
    time inside a daylight-saving gap into another hour.
    """
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
