"""Opening hours of the bookable machines and the week rule.

Machines open on four weekdays in two-hour windows and are booked in
15-minute cells. A week runs Monday to Friday; a Sunday belongs to the week
before it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

# Weekly opening hours: (weekday with Sunday = 0, start minute, end minute).
# Monday 15:00-17:00, Wednesday 10:00-12:00, Thursday 15:00-17:00, Friday 10:00-12:00.
OPENING_HOURS = [(1, 900, 1020), (3, 600, 720), (4, 900, 1020), (5, 600, 720)]
SLOT_MINUTES = 15
BOOKABLE_MACHINES = ["laser_cutter", "wind_tunnel"]


def cells_per_week(hours=OPENING_HOURS, step: int = SLOT_MINUTES) -> int:
    return sum((end - start) // step for _, start, end in hours)


def weekday_sun0(date_col: Column | str) -> Column:
    """Day of week with Sunday = 0 and Saturday = 6."""
    return F.dayofweek(col_(date_col)) - 1


def week_monday(date_col: Column | str) -> Column:
    """Monday of the date's week; a Sunday maps to the Monday six days before."""
    return F.date_trunc("week", col_(date_col)).cast("date")


def in_opening_hours(weekday: Column, minute: Column, hours=OPENING_HOURS) -> Column:
    """True when ``minute`` lies in [start, end) of that weekday's window."""
    cond = F.lit(False)
    for day, start, end in hours:
        cond = cond | ((weekday == day) & (minute >= start) & (minute < end))
    return cond
