"""How the workshop is used: printer hours, turnaround, stored files and web traffic.

All reports aggregate before they shuffle; only one row per printer, week or
distinct duration reaches a later join or window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import week_monday
from ..functions.text import empty_to
from ..sources.tables import CNC_PARTS

COLLECTION_HOURS = 48

# Statuses after which a job or slot no longer needs its files.
FINAL_PRINT = ["completed", "rejected"]
FINAL_SLOT = ["completed", "cancelled"]
FINAL_CNC = ["completed", "rejected", "collected"]


def printer_utilisation_by_week(printers: DataFrame, bookings: DataFrame, starts: DataFrame) -> DataFrame:
    """Per printer and week, the hours of the jobs started on it and completed on it.

    A job counts whole in one week, with one hour when it has no usable
    duration. A start logged twice counts once; a later restart counts again.
    Weeks in which nothing was started or completed are left out.
    """
    duration = F.col("duration")
    hours = F.when((duration > 0) & ~F.isnan(duration), duration).otherwise(F.lit(1.0))
    jobs = bookings.select(
        F.col("id").alias("booking_id"), "printer_id", "status", hours.alias("hours"),
        F.coalesce("completed_at", "created_at").alias("done_at"),
    )
    started = starts.select("booking_id", "printer_id", "started_at").distinct().join(
        jobs.select("booking_id", "hours"), "booking_id"
    ).select("printer_id", week_monday("started_at").alias("week_start"), F.col("hours").alias("started"), F.lit(0.0).alias("completed"))
    completed = jobs.filter((F.col("status") == "completed") & F.col("done_at").isNotNull()).select(
        "printer_id", week_monday("done_at").alias("week_start"), F.lit(0.0).alias("started"), F.col("hours").alias("completed")
    )
    fleet = printers.select(F.col("id").alias("printer_id"), "label")
    used = (
        started.unionByName(completed).groupBy("printer_id", "week_start")
        .agg(F.sum("started").alias("started_hours"), F.sum("completed").alias("completed_hours"))
        .join(fleet.select("printer_id"), "printer_id", "left_semi")
    )
    weeks = used.agg(F.collect_set("week_start").alias("weeks"))  # one row, as long as the calendar
    frame = fleet.crossJoin(weeks).select("printer_id", "label", F.explode("weeks").alias("week_start"))
    return frame.join(used, ["printer_id", "week_start"], "left").fillna(0.0, ["started_hours", "completed_hours"]).select(
        "printer_id", "label", "week_start", "started_hours", "completed_hours"
    )


def turnaround_by_week(bookings: DataFrame, cnc: DataFrame) -> DataFrame:
    """Per kind and week of completion: jobs, median and 90% turnaround, and parts fetched late or never.

    Both percentiles are turnarounds that occurred. Jobs whose completion isn't
    later than their creation are tickets without a real duration and left out.
    """
    columns = ["created_at", "completed_at", "collected_at"]
    prints = bookings.filter(F.col("status") == "completed").select(F.lit("print").alias("kind"), *columns)
    cuts = cnc.filter(F.col("status").isin("completed", "collected")).select(F.lit("cnc").alias("kind"), *columns)
    late = F.col("collected_at") > F.timestamp_add("HOUR", F.lit(COLLECTION_HOURS), F.col("completed_at"))
    by_duration = (
        prints.unionByName(cuts).filter("completed_at > created_at")
        .groupBy(
            "kind", week_monday("completed_at").alias("week_start"),
            F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("completed_at")).alias("took"),
        )
        .agg(F.count("*").alias("n"), F.count_if(late).alias("late"), F.count_if(F.col("collected_at").isNull()).alias("left"))
    )
    week = Window.partitionBy("kind", "week_start")
    ranked = by_duration.withColumn("upto", F.sum("n").over(week.orderBy("took"))).withColumn("jobs", F.sum("n").over(week))

    def reached(percent: int) -> Column:
        """The shortest turnaround that ``percent`` of the jobs did not exceed, in hours."""
        return F.min(F.when(100 * F.col("upto") >= percent * F.col("jobs"), F.col("took"))) / 3.6e9

    return ranked.groupBy("kind", "week_start").agg(
        F.sum("n").alias("jobs"), reached(50).alias("median_hours"), reached(90).alias("p90_hours"),
        F.sum("late").alias("collected_late"), F.sum("left").alias("uncollected"),
    )


def storage_usage(inventory: DataFrame, bookings: DataFrame, slots: DataFrame, cnc: DataFrame) -> DataFrame:
    """Files and bytes of each store by what still needs them, and references whose file is gone.

    A file is 'open' while any row without a final status refers to it, else
    'finished' while any row does, else 'unreferenced'. Temporary uploads are
    'temporary' whatever refers to them; a reference to nothing is 'missing'.
    """

    def references(df: DataFrame, final: list[str], paths: list[str]) -> DataFrame:
        is_open = ~F.coalesce(F.col("status").isin(final), F.lit(False))
        return df.select(
            empty_to("storage_provider", "local").alias("storage_provider"),
            F.explode(F.array_compact(F.array(*paths))).alias("file_path"), is_open.alias("open"),
        )

    wanted = (
        references(bookings, FINAL_PRINT, ["file_path"])
        .unionByName(references(slots, FINAL_SLOT, ["file_path"]))
        .unionByName(references(cnc, FINAL_CNC, [f"{part}_file_path" for part in CNC_PARTS]))
        .groupBy("storage_provider", "file_path").agg(F.max("open").alias("open"))
    )
    temporary = F.col("area") == "tmp"
    kept = inventory.filter(~temporary).select("storage_provider", "file_path", "size", F.lit(True).alias("stored"))
    state = (
        F.when(F.col("stored").isNull(), "missing").when(F.col("open"), "open")
        .when(F.col("open").isNotNull(), "finished").otherwise("unreferenced")
    )
    files = kept.join(wanted, ["storage_provider", "file_path"], "full").select("storage_provider", state.alias("state"), "size")
    uploads = inventory.filter(temporary).select("storage_provider", F.lit("temporary").alias("state"), "size")
    return files.unionByName(uploads).groupBy("storage_provider", "state").agg(
        F.count("*").alias("files"), F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes")
    )


def route(path: Column) -> Column:
    """``path`` without its query, with numbers between slashes written as ':id'."""
    return F.regexp_replace(F.substring_index(path, "?", 1), r"(^|/)[0-9]+(?=/|\z)", "$1:id")


def api_traffic(log: DataFrame) -> DataFrame:
    """Per day, method and route: requests, different clients, client errors, throttled requests and server errors.

    Lines that are equal in every column are one request. They are merged
    first, then counted by client, so that a busy route is never one task's work.
    """
    status = F.col("status_code")
    by_client = (
        log.select("ts", "client", "method", "path", "status_code").distinct()
        .groupBy(F.to_date("ts").alias("day"), "method", route(F.col("path")).alias("route"), "client")
        .agg(
            F.count("*").alias("requests"), F.count_if(status.between(400, 499)).alias("client_errors"),
            F.count_if(status == 429).alias("throttled"), F.count_if(status.between(500, 599)).alias("server_errors"),
        )
    )
    return by_client.groupBy("day", "method", "route").agg(
        F.sum("requests").alias("requests"), F.count("*").alias("clients"),
        *[F.sum(c).alias(c) for c in ("client_errors", "throttled", "server_errors")],
    )
