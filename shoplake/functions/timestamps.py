"""Event-time text: validation, parsing and the wire format.

A valid event time is text ``YYYY-MM-DD``, then ``T`` or one space, then
``hh:mm:ss``, an optional fraction of 1 to 9 digits and a final ``Z``, naming
a real calendar date in years 0001-9999. The shape is matched first because
a bare cast also accepts unpadded fields, a time without a date and year 0;
the cast then rejects impossible dates and times (February 30, hour 24,
second 60) and truncates the fraction to microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.contract import WIRE_TIME_FORMAT

UTC_TIME_SHAPE = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,9})?Z\z"
)


def parse_utc_time(text: Column) -> Column:
    """The instant named by valid event-time text; NULL when invalid."""
    return F.when(text.rlike(UTC_TIME_SHAPE), text.try_cast("timestamp"))


def wire_time(ts: Column) -> Column:
    """UTC text with milliseconds and ``Z``, truncated (the session is UTC)."""
    return F.date_format(ts, WIRE_TIME_FORMAT)
