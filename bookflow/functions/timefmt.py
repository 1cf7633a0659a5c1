"""Time formats shown by the workshop pages, and zone-free epoch milliseconds.

All timestamps are wall-clock values without a zone (``timestamp_ntz``), read
as UTC. Formatting an NTZ value never shifts it by the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

# Display formats: 24-hour time, day and month, with year, with year and time,
# ISO date, ISO date and time.
HH_MM = "HH:mm"
DD_MON = "dd MMM"
DD_MON_YYYY = "dd MMM yyyy"
DD_MON_YYYY_HH_MM = "dd MMM yyyy HH:mm"
ISO_DATE = "yyyy-MM-dd"
ISO_DATE_TIME = "yyyy-MM-dd HH:mm:ss"

HOURS_48_MS = 172_800_000
EPOCH = dt.datetime(1970, 1, 1)


def fmt(c: Column | str, pattern: str) -> Column:
    return F.date_format(col_(c), pattern)


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock value, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", ntz(EPOCH), col_(c))


def epoch_millis(c: Column | str) -> Column:
    """Whole milliseconds since the epoch, rounded down."""
    return F.floor(epoch_micros(c) / F.lit(1000)).cast("long")


def ntz(value: dt.datetime | str | Column) -> Column:
    """A literal wall-clock timestamp, or the given column.

    Built from its text, so neither the Python process zone nor the session
    zone can shift it.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")


def as_datetime(value: dt.datetime | str) -> dt.datetime:
    return dt.datetime.fromisoformat(value) if isinstance(value, str) else value


def minute_hhmm(c: Column | str) -> Column:
    """A minute of day as 'HH:MM' (907 gives '15:07')."""
    c = col_(c)
    return F.format_string("%02d:%02d", F.floor(c / 60).cast("int"), (c % 60).cast("int"))


def slot_start(date_col: Column | str, minute_col: Column | str) -> Column:
    """Wall-clock start of a slot: its date plus its minute of day."""
    return F.timestamp_add("MINUTE", col_(minute_col), col_(date_col).cast("timestamp_ntz"))
