"""Calendar jobs for the bookable machines: grid, schedule, availability, hours check.

The weekly grid is a fixed template (32 cells per machine-week for the default
opening hours). It is expanded per covered week with ``explode`` of a literal
array, never a join, so the work is linear in the number of weeks. Booked
rows are first reduced to one row per cell (partial aggregation, so a
popular cell never lands whole in one task) and then left-joined to the grid
on the cell key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import (
    BOOKABLE_MACHINES,
    OPENING_HOURS,
    SLOT_MINUTES,
    cells_per_week,
    in_opening_hours,
    week_monday,
    weekday_sun0,
)
from ..functions.text import trim_ws
from ..functions.timefmt import minute_hhmm, ntz, slot_start

EM_DASH_SEP = " — "


def _template(machines=BOOKABLE_MACHINES, hours=OPENING_HOURS, step: int = SLOT_MINUTES) -> Column:
    """Literal array of (resource_type, day offset from Monday, minute) for one week."""
    cells = [
        F.struct(F.lit(m).alias("resource_type"), F.lit(day - 1).alias("day_offset"), F.lit(minute).alias("slot_minute"))
        for m in machines
        for day, start, end in hours
        for minute in range(start, end, step)
    ]
    return F.array(*cells)


def covered_weeks(slots: DataFrame, machines: list[str] | None = None) -> DataFrame:
    """Distinct Mondays of the weeks that hold a slot date (optionally of some machines only)."""
    rows = slots if machines is None else slots.filter(F.col("resource_type").isin(machines))
    return rows.select(week_monday("slot_date").alias("week_start")).distinct()


def expand_grid(weeks: DataFrame, machines=BOOKABLE_MACHINES, hours=OPENING_HOURS) -> DataFrame:
    """Every bookable cell of every given week, for every machine."""
    cell = F.explode(_template(machines, hours)).alias("c")
    return weeks.select("week_start", cell).select(
        F.col("c.resource_type").alias("resource_type"),
        "week_start",
        F.date_add("week_start", F.col("c.day_offset")).alias("slot_date"),
        F.col("c.slot_minute").cast("int").alias("slot_minute"),
    )


def slot_grid(slots: DataFrame) -> DataFrame:
    """Bookable 15-minute cells of both machines for every week the slot data touches."""
    return expand_grid(covered_weeks(slots)).withColumn("time_str", minute_hhmm("slot_minute"))


def _booked_per_cell(slots: DataFrame) -> DataFrame:
    """One row per cell holding 'booked' rows: the lowest id and its stream and team."""
    booked = slots.filter(F.col("status") == "booked")
    first = F.min(F.struct("id", "timetable_stream", "team")).alias("b")
    return booked.groupBy("resource_type", "slot_date", "slot_minute").agg(first)


def week_schedule(slots: DataFrame) -> DataFrame:
    """Every grid cell with whether it is booked, the booking id and a stream — team label."""
    grid = expand_grid(covered_weeks(slots))
    cells = _booked_per_cell(slots)
    joined = grid.join(cells, ["resource_type", "slot_date", "slot_minute"], "left")
    label = F.concat(
        F.coalesce(F.col("b.timetable_stream"), F.lit("null")), F.lit(EM_DASH_SEP),
        F.coalesce(F.col("b.team"), F.lit("null")),
    )
    return joined.select(
        "resource_type", "slot_date", "slot_minute",
        F.col("b").isNotNull().alias("booked"),
        F.col("b.id").alias("booking_id"),
        F.when(F.col("b").isNotNull(), label).alias("label"),
    )


def week_schedule_document(slots: DataFrame) -> DataFrame:
    """The schedule as one nested row per machine and week: Monday, Friday and a map day -> cells.

    Each group holds at most the 32 cells of one week, so gathering it with
    ``collect_list`` is bounded regardless of how many bookings exist.
    """
    cells = week_schedule(slots).withColumn("week_start", week_monday("slot_date")).withColumn(
        "time_str", minute_hhmm("slot_minute")
    )
    per_day = cells.groupBy("resource_type", "week_start", "slot_date").agg(
        F.array_sort(F.collect_list(F.struct("slot_minute", "time_str", "booked", "booking_id", "label"))).alias("cells")
    )
    return per_day.groupBy("resource_type", "week_start").agg(
        F.map_from_entries(F.collect_list(F.struct(F.date_format("slot_date", "yyyy-MM-dd"), "cells"))).alias("days")
    ).select("resource_type", "week_start", F.date_add("week_start", 4).alias("week_end"), "days")


def slot_availability(slots: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each grid cell as 'booked', 'past' (ended at or before ``as_of``) or 'available'."""
    sched = week_schedule(slots)
    ends = F.timestamp_add("MINUTE", F.lit(SLOT_MINUTES), slot_start("slot_date", "slot_minute"))
    state = (
        F.when(F.col("booked"), F.lit("booked"))
        .when(ends <= ntz(as_of), F.lit("past"))
        .otherwise(F.lit("available"))
    )
    return sched.select("resource_type", "slot_date", "slot_minute", state.alias("state"))


def weekly_slot_utilisation(slots: DataFrame, machines=BOOKABLE_MACHINES, hours=OPENING_HOURS) -> DataFrame:
    """Per machine and covered week: cells taken by booked slots out of the weekly total."""
    total = cells_per_week(hours)
    weeks = covered_weeks(slots, machines)
    frame = weeks.select(F.explode(F.array(*[F.lit(m) for m in machines])).alias("resource_type"), "week_start")
    on_grid = in_opening_hours(weekday_sun0("slot_date"), F.col("slot_minute"), hours) & (
        (F.col("slot_minute") % SLOT_MINUTES) == 0
    )
    taken = (
        slots.filter((F.col("status") == "booked") & F.col("resource_type").isin(machines) & on_grid)
        .select("resource_type", "slot_date", "slot_minute")
        .distinct()
        .groupBy("resource_type", week_monday("slot_date").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("booked_cells"))
    )
    booked = F.coalesce("booked_cells", F.lit(0)).cast("long")
    return frame.join(taken, ["resource_type", "week_start"], "left").select(
        "resource_type", "week_start", booked.alias("booked_cells"),
        F.lit(total).cast("long").alias("total_cells"),
        (booked / F.lit(float(total))).alias("utilisation"),
    )


# ---- request calendar checks -----------------------------------------------------

DATE_RE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIME_RE = "^[0-9]{2}:[0-9]{2}$"


def parse_slot_fields(date_text: Column, time_text: Column) -> dict[str, Column]:
    """Parsed date, hour and minute of a requested slot, with validity flags.

    The date is the trimmed text when it is exactly YYYY-MM-DD and a real
    calendar day; the time is the first five characters of the trimmed text
    when they read HH:MM.
    """
    d = trim_ws(date_text)
    parsed = F.try_to_date(d, "yyyy-MM-dd")
    date_ok = d.rlike(DATE_RE) & parsed.isNotNull() & (F.date_format(parsed, "yyyy-MM-dd") == d)
    t = F.substring(trim_ws(time_text), 1, 5)
    time_ok = t.rlike(TIME_RE)
    h = F.when(time_ok, F.substring(t, 1, 2).cast("int"))
    m = F.when(time_ok, F.substring(t, 4, 2).cast("int"))
    return {
        "date": F.when(date_ok, parsed),
        "date_ok": F.coalesce(date_ok, F.lit(False)),
        "time_ok": F.coalesce(time_ok, F.lit(False)),
        "hour": h,
        "minute": m,
    }


def hours_flags(p: dict[str, Column], as_of: dt.datetime | Column, hours=OPENING_HOURS) -> tuple[Column, Column]:
    """(in_hours, not_past) for parsed slot fields."""
    mins = p["hour"] * 60 + p["minute"]
    in_hours = (
        p["date_ok"] & p["time_ok"] & ((p["minute"] % SLOT_MINUTES) == 0)
        & in_opening_hours(weekday_sun0(p["date"]), mins, hours)
    )
    end = F.timestamp_add("MINUTE", mins + SLOT_MINUTES, p["date"].cast("timestamp_ntz"))
    not_past = p["date_ok"] & p["time_ok"] & (p["hour"] <= 23) & (p["minute"] <= 59) & (end > ntz(as_of))
    return F.coalesce(in_hours, F.lit(False)), F.coalesce(not_past, F.lit(False))


def slots_in_hours(requests: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per slot request: whether it lies on the opening-hours grid and has not yet ended."""
    p = parse_slot_fields(F.col("slot_date"), F.col("slot_time"))
    in_hours, not_past = hours_flags(p, as_of)
    return requests.select("seq", in_hours.alias("in_hours"), not_past.alias("not_past"))


# Reference SQL (DuckDB dialect) over tables registered under their own names.

_GRID_CTE = """
weeks AS (SELECT DISTINCT date_trunc('week', slot_date)::DATE AS week_start FROM slot_bookings),
tmpl AS (
  SELECT m.resource_type, d.day_offset, s.minute AS slot_minute
  FROM (VALUES ('laser_cutter'), ('wind_tunnel')) m(resource_type),
       (VALUES (0, 900), (2, 600), (3, 900), (4, 600)) d(day_offset, start_minute),
       range(0, 120, 15) r(step),
       LATERAL (SELECT d.start_minute + r.step AS minute) s
),
grid AS (
  SELECT t.resource_type, w.week_start, (w.week_start + t.day_offset)::DATE AS slot_date,
         CAST(t.slot_minute AS INTEGER) AS slot_minute
  FROM weeks w, tmpl t
)
"""

SLOT_GRID_SQL = f"""
WITH {_GRID_CTE}
SELECT resource_type, week_start, slot_date, slot_minute,
       lpad(CAST(slot_minute // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(slot_minute % 60 AS VARCHAR), 2, '0') AS time_str
FROM grid
"""

WEEK_SCHEDULE_SQL = f"""
WITH {_GRID_CTE},
b AS (
  SELECT resource_type, slot_date, slot_minute, id, timetable_stream, team,
         row_number() OVER (PARTITION BY resource_type, slot_date, slot_minute ORDER BY id) AS rn
  FROM slot_bookings WHERE status = 'booked'
)
SELECT g.resource_type, g.slot_date, g.slot_minute, b.id IS NOT NULL AS booked, b.id AS booking_id,
       CASE WHEN b.id IS NOT NULL THEN coalesce(b.timetable_stream, 'null') || ' — ' || coalesce(b.team, 'null') END AS label
FROM grid g LEFT JOIN b ON b.rn = 1 AND b.resource_type = g.resource_type
  AND b.slot_date = g.slot_date AND b.slot_minute = g.slot_minute
"""

SLOT_AVAILABILITY_SQL = f"""
WITH {_GRID_CTE},
b AS (SELECT DISTINCT resource_type, slot_date, slot_minute FROM slot_bookings WHERE status = 'booked')
SELECT g.resource_type, g.slot_date, g.slot_minute,
       CASE WHEN b.resource_type IS NOT NULL THEN 'booked'
            WHEN g.slot_date + INTERVAL (g.slot_minute + 15) MINUTE <= TIMESTAMP '2025-07-07 00:00:00' THEN 'past'
            ELSE 'available' END AS state
FROM grid g LEFT JOIN b USING (resource_type, slot_date, slot_minute)
"""

WEEKLY_SLOT_UTILISATION_SQL = """
WITH weeks AS (
  SELECT DISTINCT date_trunc('week', slot_date)::DATE AS week_start FROM slot_bookings
  WHERE resource_type IN ('laser_cutter', 'wind_tunnel')
), frame AS (
  SELECT m.resource_type, w.week_start FROM weeks w, (VALUES ('laser_cutter'), ('wind_tunnel')) m(resource_type)
), cells AS (
  SELECT DISTINCT resource_type, slot_date, slot_minute FROM slot_bookings
  WHERE status = 'booked' AND resource_type IN ('laser_cutter', 'wind_tunnel') AND slot_minute % 15 = 0
    AND ((dayofweek(slot_date) IN (1, 4) AND slot_minute >= 900 AND slot_minute < 1020)
      OR (dayofweek(slot_date) IN (3, 5) AND slot_minute >= 600 AND slot_minute < 720))
), taken AS (
  SELECT resource_type, date_trunc('week', slot_date)::DATE AS week_start, count(*) AS n FROM cells GROUP BY 1, 2
)
SELECT f.resource_type, f.week_start, CAST(coalesce(t.n, 0) AS BIGINT) AS booked_cells,
       CAST(32 AS BIGINT) AS total_cells, coalesce(t.n, 0) / 32.0 AS utilisation
FROM frame f LEFT JOIN taken t USING (resource_type, week_start)
"""

SLOTS_IN_HOURS_SQL = r"""
WITH p AS (
  SELECT seq, regexp_replace(slot_date, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS d,
         left(regexp_replace(slot_time, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g'), 5) AS t
  FROM slot_requests
), q AS (
  SELECT seq, d, t,
         coalesce(regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL
                  AND strftime(try_strptime(d, '%Y-%m-%d'), '%Y-%m-%d') = d, false) AS date_ok,
         coalesce(regexp_full_match(t, '[0-9]{2}:[0-9]{2}'), false) AS time_ok
  FROM p
), r AS (
  SELECT seq, date_ok, time_ok,
         CASE WHEN date_ok THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS dd,
         CASE WHEN time_ok THEN CAST(substr(t, 1, 2) AS INTEGER) END AS h,
         CASE WHEN time_ok THEN CAST(substr(t, 4, 2) AS INTEGER) END AS m
  FROM q
)
SELECT seq,
       coalesce(date_ok AND time_ok AND m % 15 = 0 AND (
         (dayofweek(dd) IN (1, 4) AND h * 60 + m >= 900 AND h * 60 + m < 1020)
         OR (dayofweek(dd) IN (3, 5) AND h * 60 + m >= 600 AND h * 60 + m < 720)), false) AS in_hours,
       coalesce(date_ok AND time_ok AND h <= 23 AND m <= 59
                AND dd + to_minutes(h * 60 + m + 15) > TIMESTAMP '2025-07-07 00:00:00', false) AS not_past
FROM r
"""
