"""Rate-limit audit of the HTTP request log, in batch and streaming form.

Three limits apply per client (the network address):

* 'api'    every request to '/api' or '/api/...'          1200 per 15 minutes
* 'submit' POST to '/api/bookings', '/api/slots', '/api/cnc' 60 per 10 minutes (one shared count)
* 'login'  POST to '/api/admin/login' that failed (>= 400)    25 per 15 minutes

Windows are tumbling and aligned to multiples of their length since the
epoch. Rows identical in every column are counted once.

The stream drops copies in its state store: a request is remembered until rows
of its time can no longer arrive. Each micro-batch then counts the requests it
saw for the first time and commits these counts once per batch id, so a
micro-batch that runs again after a restart changes nothing. A window's total
is the sum of its counts over all batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefmt import epoch_micros
from ..session import checkpoint_dir
from ..sources.tables import REQUEST_LOG
from . import state
from .sources import read_parquet_stream

# (class, window minutes, limit)
LIMITS = [("api", 15, 1200), ("submit", 10, 60), ("login", 15, 25)]
SUBMIT_PATHS = ["/api/bookings", "/api/slots", "/api/cnc"]
LOGIN_PATH = "/api/admin/login"
LATE_ALLOWANCE = "3 hours"
COUNTS_SCHEMA = ("client string, limit_class string, window_start timestamp_ntz, window_end timestamp_ntz, "
                 "request_count bigint")


def route(path: Column) -> Column:
    """The path without its query string."""
    return F.split(path, "\\?", 2)[0]


def limit_classes() -> Column:
    """The limit classes a request counts in, as an array."""
    p = route(F.col("path"))
    post = F.col("method") == "POST"
    conds = {
        "api": (p == "/api") | p.startswith("/api/"),
        "submit": post & p.isin(SUBMIT_PATHS),
        "login": post & (p == LOGIN_PATH) & (F.col("status_code") >= 400),
    }
    return F.array_compact(F.array(*[F.when(conds[name], F.lit(name)) for name, _, _ in LIMITS]))


def _window_bounds(minutes_col: Column) -> tuple[Column, Column]:
    length = minutes_col.cast("long") * F.lit(60_000_000)
    start_us = F.floor(epoch_micros("ts") / length) * length
    start = F.timestamp_add("MICROSECOND", start_us, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return start, F.timestamp_add("MICROSECOND", length, start)


def _limits_df(spark: SparkSession, limits=LIMITS) -> DataFrame:
    # three rows: a fixed, bounded table
    return F.broadcast(spark.createDataFrame(limits, "limit_class string, minutes int, max_requests int"))


def window_counts(log: DataFrame, limits=LIMITS) -> DataFrame:
    """Requests per client, class and window; every row counts."""
    rows = log.select("ts", "client", F.explode(limit_classes()).alias("limit_class"))
    rows = rows.join(_limits_df(log.sparkSession, limits), "limit_class")
    start, end = _window_bounds(F.col("minutes"))
    return rows.groupBy("client", "limit_class", start.alias("window_start"), end.alias("window_end")).agg(
        F.count(F.lit(1)).alias("request_count"))


def over_limit(counts: DataFrame, limits=LIMITS) -> DataFrame:
    return counts.join(_limits_df(counts.sparkSession, limits), "limit_class").filter("request_count > max_requests").select(
        "client", "limit_class", "window_start", "window_end", "request_count"
    )


def rate_limit_audit(spark: SparkSession, log: DataFrame, limits=LIMITS) -> DataFrame:
    """Batch form: clients, classes and windows with more requests than the limit."""
    return over_limit(window_counts(log.dropDuplicates(), limits), limits)


# ---- streaming -----------------------------------------------------------------------------

def start_rate_limit_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                            late: str = LATE_ALLOWANCE, max_files_per_trigger: int | None = None):
    """Start the streaming audit over the Parquet request log at ``source``.

    Each micro-batch commits its counts to ``sink``; restart with the same
    ``checkpoint`` and ``sink`` to resume. Returns the StreamingQuery
    (trigger: available now).
    """
    raw = read_parquet_stream(spark, source, REQUEST_LOG, max_files_per_trigger)
    counted = raw.filter(F.size(limit_classes()) > 0)
    timed = counted.withColumn("event_time", F.col("ts").cast("timestamp")).withWatermark("event_time", late)

    def commit_counts(batch: DataFrame, batch_id: int) -> None:
        state.write_snapshot(spark, sink, batch_id, {"counts": window_counts(batch)})

    return (
        timed.dropDuplicates().writeStream.outputMode("append").option("checkpointLocation", checkpoint)
        .foreachBatch(commit_counts).trigger(availableNow=True).start()
    )


def audit_from_counts(spark: SparkSession, sink: str, limits=LIMITS) -> DataFrame:
    """Add up the counts of all micro-batches and keep the windows over the limit."""
    counts = state.read_all(spark, sink, "counts", COUNTS_SCHEMA)
    window = ["client", "limit_class", "window_start", "window_end"]
    return over_limit(counts.groupBy(*window).agg(F.sum("request_count").alias("request_count")), limits)


def rate_limit_audit_stream(spark: SparkSession, source: str, work_dir: str | None = None) -> DataFrame:
    """Run the streaming audit to the end of the available log and return its result."""
    base = work_dir or f"{checkpoint_dir(spark).rstrip('/')}/rate-limit-{uuid.uuid4().hex}"
    query = start_rate_limit_stream(spark, source, f"{base}/counts", f"{base}/checkpoint")
    query.awaitTermination()
    return audit_from_counts(spark, f"{base}/counts")


RATE_LIMIT_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM request_log),
c AS (
  SELECT ts, client, 'api' AS limit_class, 15 AS minutes, 1200 AS lim FROM d
  WHERE split_part(path, '?', 1) = '/api' OR starts_with(split_part(path, '?', 1), '/api/')
  UNION ALL
  SELECT ts, client, 'submit', 10, 60 FROM d
  WHERE method = 'POST' AND split_part(path, '?', 1) IN ('/api/bookings', '/api/slots', '/api/cnc')
  UNION ALL
  SELECT ts, client, 'login', 15, 25 FROM d
  WHERE method = 'POST' AND split_part(path, '?', 1) = '/api/admin/login' AND status_code >= 400
), w AS (
  SELECT client, limit_class, lim,
         make_timestamp((epoch_us(ts) // (minutes * 60000000)) * (minutes * 60000000)) AS window_start,
         make_timestamp((epoch_us(ts) // (minutes * 60000000)) * (minutes * 60000000) + minutes * 60000000) AS window_end
  FROM c
)
SELECT client, limit_class, window_start, window_end, CAST(count(*) AS BIGINT) AS request_count
FROM w GROUP BY client, limit_class, lim, window_start, window_end HAVING count(*) > lim
"""
