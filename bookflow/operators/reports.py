"""Queue, archive and ready-list reports over the booking tables.

Each report is a projection of one fact table, optionally left-joined to the
printer dimension, filtered, ordered and (for public top lists) capped. Joins
to ``printers`` are plain equi-joins: Spark broadcasts the dimension when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back
to a sort-merge join otherwise. Capped lists compile to a
``TakeOrderedAndProject`` (a per-partition top-k, then a merge), never a full
sort.

Ordering follows the stored-database convention the pages were built on:
NULL timestamps sort last ascending and first descending; ties go to the lower id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import like_pattern_from_search, trim_py
from ..functions.timefmt import (
    DD_MON,
    DD_MON_YYYY,
    DD_MON_YYYY_HH_MM,
    HH_MM,
    HOURS_48_MS,
    ISO_DATE,
    epoch_millis,
    fmt,
    minute_hhmm,
    ntz,
)

ACTIVE = ["queued", "printing"]
PRINT_REJECTED_CAP = 50
READY_CAP = 100
CNC_REJECTED_CAP = 100


def _with_printer(bookings: DataFrame, printers: DataFrame) -> DataFrame:
    p = printers.select(
        F.col("id").alias("_pid"), F.col("label").alias("printer_label"), F.col("name").alias("printer_name")
    )
    return bookings.join(p, bookings["printer_id"] == p["_pid"], "left").drop("_pid")


def _oldest_first(ts: str = "created_at") -> list[Column]:
    return [F.col(ts).asc_nulls_last(), F.col("id").asc()]


def _newest_first(ts: str = "created_at") -> list[Column]:
    return [F.col(ts).desc_nulls_first(), F.col("id").asc()]


def print_queue(bookings: DataFrame, printers: DataFrame) -> DataFrame:
    """Public print queue: active jobs, oldest first; notes and paths hidden."""
    active = bookings.filter(F.col("status").isin(ACTIVE))
    return (
        _with_printer(active, printers)
        .orderBy(*_oldest_first())
        .select(
            "id", "printer_id", "course_stream", "timetable_stream", "team", "project", "material",
            "duration", "status", "file_original_name", "printer_label", "printer_name",
            fmt("created_at", HH_MM).alias("booking_time"),
            fmt("created_at", DD_MON).alias("booking_date"),
        )
    )


def print_queue_admin(bookings: DataFrame, printers: DataFrame) -> DataFrame:
    """Staff print queue: the public queue plus notes, file details and creation time."""
    active = bookings.filter(F.col("status").isin(ACTIVE))
    return (
        _with_printer(active, printers)
        .orderBy(*_oldest_first())
        .select(
            "id", "printer_id", "course_stream", "timetable_stream", "team", "project", "material",
            "duration", "status", "file_original_name", "notes", "file_path", "file_size", "file_mime",
            "storage_provider", "created_at", "printer_label", "printer_name",
            fmt("created_at", HH_MM).alias("booking_time"),
            fmt("created_at", DD_MON_YYYY).alias("booking_date"),
        )
    )


ARCHIVE_COLUMNS = [
    "id", "printer_id", "course_stream", "timetable_stream", "team", "project", "material", "duration",
    "notes", "file_path", "file_original_name", "file_size", "file_mime", "storage_provider", "status",
    "reject_reason", "completed_at", "collected_at", "created_at",
]


def archive_search(
    bookings: DataFrame, printers: DataFrame, status: str = "all", search: str | None = None
) -> DataFrame:
    """Finished print jobs, newest first, with an optional case-blind search.

    ``status`` is 'all', 'completed' or 'rejected'. In ``search``, '%' and '_'
    are wildcards and a backslash makes the next character literal.
    """
    wanted = ["completed", "rejected"] if status in (None, "", "all") else [status]
    rows = _with_printer(bookings.filter(F.col("status").isin(wanted)), printers)
    term = trim_py(search)
    if term:
        pattern = like_pattern_from_search(term)
        hit = F.lit(False)
        for c in ["team", "course_stream", "timetable_stream", "project", "printer_label"]:
            hit = hit | F.coalesce(F.col(c).ilike(pattern), F.lit(False))
        rows = rows.filter(hit)
    return rows.orderBy(*_newest_first()).select(
        *ARCHIVE_COLUMNS, "printer_label", "printer_name",
        fmt("created_at", HH_MM).alias("booking_time"),
        fmt("created_at", DD_MON_YYYY).alias("booking_date"),
    )


def print_rejected(bookings: DataFrame, cap: int = PRINT_REJECTED_CAP) -> DataFrame:
    """The most recently created rejected print jobs with their reason (top ``cap``)."""
    return (
        bookings.filter(F.col("status") == "rejected")
        .orderBy(*_newest_first())
        .limit(cap)
        .select(
            "timetable_stream", "team", "file_original_name", "reject_reason",
            fmt("created_at", DD_MON).alias("booking_date"),
        )
    )


def _ready_columns() -> list[Column]:
    ms = epoch_millis("ready_at")
    return [
        ms.alias("completed_at_ms"),
        (ms + F.lit(HOURS_48_MS)).alias("due_at_ms"),
        fmt("ready_at", DD_MON).alias("completed_date"),
    ]


def print_ready_rows(bookings: DataFrame) -> DataFrame:
    """Completed, uncollected print jobs with their ready time (uncapped)."""
    return bookings.filter((F.col("status") == "completed") & F.col("collected_at").isNull()).withColumn(
        "ready_at", F.coalesce("completed_at", "created_at")
    )


def cnc_ready_rows(cnc: DataFrame) -> DataFrame:
    """Completed CNC jobs with their ready time (uncapped)."""
    return cnc.filter(F.col("status") == "completed").withColumn(
        "ready_at", F.coalesce("completed_at", "created_at")
    )


def print_ready(bookings: DataFrame, cap: int = READY_CAP) -> DataFrame:
    """The most recently finished print jobs awaiting collection, with 48-hour deadline."""
    return (
        print_ready_rows(bookings)
        .orderBy(*_newest_first("ready_at"))
        .limit(cap)
        .select("id", "timetable_stream", "team", "project", "file_original_name", *_ready_columns())
    )


def cnc_queue(cnc: DataFrame) -> DataFrame:
    """Public CNC queue: queued jobs, oldest first."""
    return (
        cnc.filter(F.col("status") == "queued")
        .orderBy(*_oldest_first())
        .select(
            "id", "course_stream", "timetable_stream", "team", "project", "status", "is_legacy",
            "legacy_note", "top_file_original_name", "bottom_file_original_name",
            "leading_file_original_name", fmt("created_at", DD_MON_YYYY_HH_MM).alias("created_str"),
        )
    )


def cnc_ready(cnc: DataFrame, cap: int = READY_CAP) -> DataFrame:
    """The most recently finished CNC jobs, with 48-hour deadline."""
    return (
        cnc_ready_rows(cnc)
        .orderBy(*_newest_first("ready_at"))
        .limit(cap)
        .select("id", "timetable_stream", "team", "project", "is_legacy", "legacy_note", *_ready_columns())
    )


def cnc_rejected(cnc: DataFrame, cap: int = CNC_REJECTED_CAP) -> DataFrame:
    """The most recently created rejected CNC jobs."""
    return (
        cnc.filter(F.col("status") == "rejected")
        .orderBy(*_newest_first())
        .limit(cap)
        .select(
            "timetable_stream", "team", "project", "reject_reason", "is_legacy", "legacy_note",
            fmt("created_at", DD_MON).alias("booking_date"),
        )
    )


def cnc_by_status(cnc: DataFrame, status: str = "queued") -> DataFrame:
    """CNC jobs of one status (exact match), newest first, with stored paths."""
    return (
        cnc.filter(F.col("status") == F.lit(status))
        .orderBy(*_newest_first())
        .select(
            "id", "course_stream", "timetable_stream", "team", "project", "status", "reject_reason",
            "is_legacy", "legacy_note", "top_file_path", "top_file_original_name", "bottom_file_path",
            "bottom_file_original_name", "leading_file_path", "leading_file_original_name",
            "storage_provider", fmt("created_at", DD_MON_YYYY_HH_MM).alias("created_str"),
        )
    )


def boards(bookings: DataFrame, cnc: DataFrame, printers: DataFrame) -> DataFrame:
    """Every job on the public boards: 'queue', 'ready' for collection, or 'rejected'.

    Prints leave the ready board when they are collected. ``shown_at`` is the
    time a job is listed under, ``due_at`` the end of its 48 hours on the ready board.
    """
    status = F.col("status")
    shared = ["id", "timetable_stream", "team", "project", "reject_reason", "completed_at", "created_at"]
    labels = printers.select(F.col("id").alias("printer_id"), F.col("label").alias("printer_label"))
    waiting = (status == "completed") & F.col("collected_at").isNull()
    board = F.when(status.isin("queued", "printing"), "queue").when(waiting, "ready").when(status == "rejected", "rejected")
    prints = bookings.join(labels, "printer_id", "left").select(
        F.lit("print").alias("kind"), *shared, "printer_label", board.alias("board")
    )
    board = F.when(status == "queued", "queue").when(status == "completed", "ready").when(status == "rejected", "rejected")
    cuts = cnc.select(F.lit("cnc").alias("kind"), *shared, F.lit(None).cast("string").alias("printer_label"), board.alias("board"))
    ready = F.col("board") == "ready"
    return (
        prints.unionByName(cuts).filter("board IS NOT NULL")
        .withColumn("shown_at", F.when(ready, F.coalesce("completed_at", "created_at")).otherwise(F.col("created_at")))
        .select(
            "kind", "id", "board", "timetable_stream", "team", "project", "printer_label",
            F.when(F.col("board") == "rejected", F.col("reject_reason")).alias("reject_reason"), "shown_at",
            F.when(ready, F.timestamp_add("HOUR", F.lit(48), F.col("shown_at"))).alias("due_at"),
        )
    )


def slot_list(slots: DataFrame, resource_type: str | None = None, status: str | None = None) -> DataFrame:
    """Slot bookings under optional exact filters, latest slot first."""
    rows = slots
    if resource_type:
        rows = rows.filter(F.col("resource_type") == F.lit(resource_type))
    if status:
        rows = rows.filter(F.col("status") == F.lit(status))
    return rows.orderBy(
        F.col("slot_date").desc_nulls_first(), F.col("slot_minute").desc_nulls_first(), F.col("id").asc()
    ).select(
        *slots.columns,
        fmt("slot_date", ISO_DATE).alias("date_str"),
        minute_hhmm("slot_minute").alias("time_str"),
        fmt("created_at", DD_MON_YYYY_HH_MM).alias("created_str"),
    )


def countdown_text(left_ms: Column) -> Column:
    """'Overdue' when nothing is left, else '<d>d <h>h <m>m', floored."""
    s = F.floor(left_ms / F.lit(1000))
    days = F.floor(s / 86400)
    hours = F.floor((s % 86400) / 3600)
    minutes = F.floor((s % 3600) / 60)
    return F.when(left_ms <= 0, F.lit("Overdue")).otherwise(
        F.format_string("%dd %dh %dm", days, hours, minutes)
    )


def collection_countdown(bookings: DataFrame, cnc: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Time left to collect every finished print and CNC job, uncapped."""
    asof_col = epoch_millis(ntz(as_of))

    def part(rows: DataFrame, kind: str) -> DataFrame:
        due = epoch_millis("ready_at") + F.lit(HOURS_48_MS)
        return rows.filter(F.col("ready_at").isNotNull()).select(
            F.lit(kind).alias("kind"), "id", due.alias("due_at_ms")
        )

    both = part(print_ready_rows(bookings), "print").unionByName(part(cnc_ready_rows(cnc), "cnc"))
    return both.withColumn("time_left", countdown_text(F.col("due_at_ms") - asof_col))


# Reference SQL (DuckDB dialect) over tables registered under their own names;
# the test suite compares each report above with its statement.

SLOT_LIST_SQL = """
SELECT *, strftime(slot_date, '%Y-%m-%d') AS date_str,
       lpad(CAST(slot_minute // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(slot_minute % 60 AS VARCHAR), 2, '0') AS time_str,
       strftime(created_at, '%d %b %Y %H:%M') AS created_str
FROM slot_bookings
"""

COLLECTION_COUNTDOWN_SQL = """
WITH ready AS (
  SELECT 'print' AS kind, id, coalesce(completed_at, created_at) AS ready_at FROM bookings
  WHERE status = 'completed' AND collected_at IS NULL
  UNION ALL
  SELECT 'cnc', id, coalesce(completed_at, created_at) FROM cnc_bookings WHERE status = 'completed'
), d AS (
  SELECT kind, id, epoch_us(ready_at) // 1000 + 172800000 AS due_at_ms,
         epoch_us(ready_at) // 1000 + 172800000 - epoch_us(TIMESTAMP '2025-07-07 00:00:00') // 1000 AS lft
  FROM ready WHERE ready_at IS NOT NULL
)
SELECT kind, id, due_at_ms,
       CASE WHEN lft <= 0 THEN 'Overdue'
            ELSE CAST((lft // 1000) // 86400 AS VARCHAR) || 'd ' || CAST(((lft // 1000) % 86400) // 3600 AS VARCHAR)
                 || 'h ' || CAST(((lft // 1000) % 3600) // 60 AS VARCHAR) || 'm' END AS time_left
FROM d
"""
