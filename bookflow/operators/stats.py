"""Counts for the staff dashboard and the printer fleet view.

All counts are single-pass conditional aggregations (``count_if``), which
Spark computes map-side (partial aggregation) before any shuffle, so a hot
printer or material never lands whole in one task. Per-printer counts are
aggregated first and then joined to the printer dimension, which keeps idle
printers with zero counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIVE = ["queued", "printing"]


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("long")


def _active_per_printer(bookings: DataFrame) -> DataFrame:
    return (
        bookings.filter(F.col("status").isin(ACTIVE) & F.col("printer_id").isNotNull())
        .groupBy("printer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def printer_queue_counts(printers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every printer with its number of active jobs (0 when idle), by id."""
    counts = _active_per_printer(bookings)
    return (
        printers.join(counts, printers["id"] == counts["printer_id"], "left")
        .select("id", "name", "label", "spec", "status", F.coalesce("n", F.lit(0)).cast("long").alias("queue_count"))
        .orderBy("id")
    )


def status_totals(bookings: DataFrame) -> DataFrame:
    """All print jobs and those queued, printing, completed and rejected (exact status)."""
    s = F.col("status")
    return bookings.agg(
        F.count(F.lit(1)).alias("total_bookings"),
        _count_if(s == "queued").alias("queued_bookings"),
        _count_if(s == "printing").alias("printing_bookings"),
        _count_if(s == "completed").alias("completed_bookings"),
        _count_if(s == "rejected").alias("rejected_bookings"),
    )


def printer_stats(printers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per printer: active ('queued'), completed and total assigned jobs, by id."""
    s = F.col("status")
    per = (
        bookings.filter(F.col("printer_id").isNotNull())
        .groupBy("printer_id")
        .agg(
            _count_if(s.isin(ACTIVE)).alias("q"),
            _count_if(s == "completed").alias("c"),
            F.count(F.lit(1)).alias("t"),
        )
    )
    return (
        printers.join(per, printers["id"] == per["printer_id"], "left")
        .select(
            printers["id"].alias("printer_id"), "label", "status",
            F.coalesce("q", F.lit(0)).cast("long").alias("queued"),
            F.coalesce("c", F.lit(0)).cast("long").alias("completed"),
            F.coalesce("t", F.lit(0)).cast("long").alias("total_bookings"),
        )
        .orderBy("printer_id")
    )


def _value_counts(bookings: DataFrame, column: str, alias: str) -> DataFrame:
    return (
        bookings.groupBy(F.col(column).alias(alias))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col(alias).asc_nulls_last())
    )


def course_counts(bookings: DataFrame) -> DataFrame:
    """Jobs per stored course_stream (as 'stream'), largest first."""
    return _value_counts(bookings, "course_stream", "stream")


def material_counts(bookings: DataFrame) -> DataFrame:
    """Jobs per stored material, largest first."""
    return _value_counts(bookings, "material", "material")


def resource_backlog(slots: DataFrame, cnc: DataFrame) -> DataFrame:
    """Booked laser and wind-tunnel slots (past ones included) and queued CNC jobs."""
    booked = F.col("status") == "booked"
    s = slots.agg(
        _count_if(booked & (F.col("resource_type") == "laser_cutter")).alias("laser_booked_count"),
        _count_if(booked & (F.col("resource_type") == "wind_tunnel")).alias("wind_booked_count"),
    )
    c = cnc.agg(_count_if(F.col("status") == "queued").alias("cnc_booked_count"))
    return s.crossJoin(c)


def dashboard(printers: DataFrame, bookings: DataFrame, slots: DataFrame, cnc: DataFrame) -> DataFrame:
    """The staff statistics document as one row.

    All print-job counts come from a single scan: one aggregation over the
    grouping sets (printer), (course stream), (material) and () with
    conditional counts, combined map-side before the shuffle. The lists are
    bounded by the number of printers, course streams and materials and are
    gathered, sorted, with ``collect_list`` of structs; the printer list
    follows the (dimension-sized) printer table in id order.
    """
    s = F.col("status")
    sets = bookings.groupingSets(
        [["printer_id"], ["course_stream"], ["material"], []], "printer_id", "course_stream", "material"
    ).agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("total"),
        _count_if(s == "queued").alias("queued_n"),
        _count_if(s == "printing").alias("printing_n"),
        _count_if(s.isin(ACTIVE)).alias("active_n"),
        _count_if(s == "completed").alias("completed_n"),
        _count_if(s == "rejected").alias("rejected_n"),
    )
    # grouping_id bits follow (printer_id, course_stream, material): 0b011 = by printer, 0b101 = by course,
    # 0b110 = by material, 0b111 = grand total. The grouped rows are consumed by one aggregation, so
    # bookings is scanned once.
    g = F.col("_g")

    def ordered(cond, key: str, alias: str) -> F.Column:
        # count descending, then key ascending with NULL last
        entry = F.struct(
            F.struct((-F.col("total")).alias("neg"), F.col(key).isNull().alias("knull"), F.col(key).alias("key")).alias("k"),
            F.struct(F.col(key).alias(alias), F.col("total").alias("count")).alias("v"),
        )
        return F.transform(F.array_sort(F.collect_list(F.when(cond, entry))), lambda x: x["v"])

    counts = F.struct(F.col("active_n").alias("queued"), F.col("completed_n").alias("completed"),
                      F.col("total").alias("total_bookings"))
    doc = sets.agg(
        F.max(F.when(g == 7, F.col("total"))).alias("total_bookings"),
        F.max(F.when(g == 7, F.col("queued_n"))).alias("queued_bookings"),
        F.max(F.when(g == 7, F.col("printing_n"))).alias("printing_bookings"),
        F.max(F.when(g == 7, F.col("completed_n"))).alias("completed_bookings"),
        F.max(F.when(g == 7, F.col("rejected_n"))).alias("rejected_bookings"),
        F.map_from_entries(F.collect_list(
            F.when((g == 3) & F.col("printer_id").isNotNull(), F.struct("printer_id", counts)))).alias("_per_printer"),
        ordered(g == 5, "course_stream", "stream").alias("stream_stats"),
        ordered(g == 6, "material", "material").alias("material_stats"),
    )
    fleet = printers.agg(F.array_sort(F.collect_list(F.struct("id", "label", "status"))).alias("_fleet"))

    def printer_entry(p):
        c = F.col("_per_printer")[p["id"]]
        return F.struct(
            p["label"].alias("label"), p["status"].alias("status"),
            F.coalesce(c["queued"], F.lit(0)).cast("long").alias("queued"),
            F.coalesce(c["completed"], F.lit(0)).cast("long").alias("completed"),
            F.coalesce(c["total_bookings"], F.lit(0)).cast("long").alias("total_bookings"),
        )

    out = doc.crossJoin(fleet).crossJoin(resource_backlog(slots, cnc)).withColumn(
        "printer_stats", F.transform("_fleet", printer_entry)
    )
    return out.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
          ("total_bookings", "queued_bookings", "printing_bookings", "completed_bookings", "rejected_bookings")],
        "printer_stats", "stream_stats", "material_stats",
        "laser_booked_count", "wind_booked_count", "cnc_booked_count",
    )


def dashboard_json(dash: DataFrame) -> DataFrame:
    """The dashboard row as one JSON object, NULL fields kept."""
    return dash.select(
        F.to_json(F.struct(*dash.columns), {"ignoreNullFields": "false"}).alias("json")
    )


def printer_occupancy(printers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Each printer's shown state ('busy' with any active job, else its status) and first active job."""
    active = bookings.filter(F.col("status").isin(ACTIVE) & F.col("printer_id").isNotNull())
    # earliest created_at (NULL last), then lowest id: min over an ordering struct
    first = active.groupBy("printer_id").agg(
        F.min(F.struct(F.col("created_at").isNull().alias("n"), "created_at", "id")).alias("first")
    )
    joined = printers.join(first, printers["id"] == first["printer_id"], "left")
    return joined.select(
        printers["id"].alias("printer_id"),
        "label",
        F.when(F.col("first").isNotNull(), F.lit("busy")).otherwise(F.col("status")).alias("occupancy"),
        F.col("first.id").alias("first_booking_id"),
    ).orderBy("printer_id")


def fleet_summary(printers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Printers available, busy and in maintenance, by shown state."""
    occ = F.col("occupancy")
    return printer_occupancy(printers, bookings).agg(
        _count_if(occ == "available").alias("available"),
        _count_if(occ == "busy").alias("busy"),
        _count_if(occ == "maintenance").alias("maintenance"),
    )



# Reference SQL (DuckDB dialect) over tables registered under their own names;
# the test suite compares each operator above with its statement.

STATUS_TOTALS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_bookings,
       CAST(count(*) FILTER (WHERE status = 'queued') AS BIGINT) AS queued_bookings,
       CAST(count(*) FILTER (WHERE status = 'printing') AS BIGINT) AS printing_bookings,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed_bookings,
       CAST(count(*) FILTER (WHERE status = 'rejected') AS BIGINT) AS rejected_bookings
FROM bookings
"""

COURSE_COUNTS_SQL = """
SELECT course_stream AS stream, CAST(count(*) AS BIGINT) AS count
FROM bookings GROUP BY course_stream
"""

MATERIAL_COUNTS_SQL = """
SELECT material, CAST(count(*) AS BIGINT) AS count
FROM bookings GROUP BY material
"""

RESOURCE_BACKLOG_SQL = """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM slot_bookings
        WHERE resource_type = 'laser_cutter' AND status = 'booked') AS laser_booked_count,
       (SELECT CAST(count(*) AS BIGINT) FROM slot_bookings
        WHERE resource_type = 'wind_tunnel' AND status = 'booked') AS wind_booked_count,
       (SELECT CAST(count(*) AS BIGINT) FROM cnc_bookings WHERE status = 'queued') AS cnc_booked_count
"""

PRINTER_OCCUPANCY_SQL = """
WITH active AS (
  SELECT printer_id, id, created_at,
         row_number() OVER (PARTITION BY printer_id ORDER BY created_at ASC NULLS LAST, id) AS rn
  FROM bookings WHERE status IN ('queued', 'printing') AND printer_id IS NOT NULL
)
SELECT p.id AS printer_id, p.label,
       CASE WHEN a.id IS NOT NULL THEN 'busy' ELSE p.status END AS occupancy,
       a.id AS first_booking_id
FROM printers p LEFT JOIN active a ON a.printer_id = p.id AND a.rn = 1
"""

FLEET_SUMMARY_SQL = f"""
WITH occ AS ({PRINTER_OCCUPANCY_SQL})
SELECT CAST(count(*) FILTER (WHERE occupancy = 'available') AS BIGINT) AS available,
       CAST(count(*) FILTER (WHERE occupancy = 'busy') AS BIGINT) AS busy,
       CAST(count(*) FILTER (WHERE occupancy = 'maintenance') AS BIGINT) AS maintenance
FROM occ
"""
