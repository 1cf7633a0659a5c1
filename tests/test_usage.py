"""Usage reports on small tables, with the rows worked out by hand. All rows are made up for the tests."""

import datetime as dt

from bookflow import jobs
from bookflow.operators import usage


def at(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)  # the 1st is a Monday


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_printer_hours(spark):
    printers = spark.createDataFrame([(1, "01"), (2, "02")], "id long, label string")
    bookings = spark.createDataFrame(
        [
            (10, 1, "completed", 2.5, at(9), at(1)),
            (11, 1, "completed", float("nan"), None, at(7)),  # a Sunday
            (12, 2, "queued", -1.0, None, at(1)),
            (13, 99, "completed", 5.0, at(20), at(1)),
            (14, None, "Completed", 5.0, at(1), at(1)),
        ],
        "id long, printer_id long, status string, duration double, completed_at timestamp_ntz, created_at timestamp_ntz",
    )
    starts = spark.createDataFrame(
        [(10, 2, at(2)), (10, 2, at(2)), (10, 2, at(3)), (12, 1, at(8)), (77, 1, at(25))],
        "booking_id long, printer_id long, started_at timestamp_ntz",
    )
    first, second = at(1).date(), at(8).date()
    assert rows(usage.printer_utilisation_by_week(printers, bookings, starts)) == [
        (1, "01", first, 0.0, 1.0), (1, "01", second, 1.0, 2.5), (2, "02", first, 5.0, 0.0), (2, "02", second, 0.0, 0.0),
    ]


def test_turnaround(spark):
    schema = "status string, created_at timestamp_ntz, completed_at timestamp_ntz, collected_at timestamp_ntz"
    prints = [("completed", at(1), at(1, h), at(1, h)) for h in range(1, 10)]
    prints += [("completed", at(1), at(3), at(5, 0, 1)), ("completed", at(2), at(2), None), ("queued", at(1), at(2), None)]
    cuts = [("collected", at(1), at(8), at(10)), ("completed", at(1), at(8, 1), None), ("completed", None, at(9), None)]
    found = usage.turnaround_by_week(spark.createDataFrame(prints, schema), spark.createDataFrame(cuts, schema))
    assert rows(found) == [("cnc", at(8).date(), 2, 168.0, 169.0, 0, 1), ("print", at(1).date(), 10, 5.0, 9.0, 1, 0)]


def test_stored_files(spark):
    inventory = spark.createDataFrame(
        [("a", "local", "root", 1), ("a", "s3", "root", 2), ("b", "local", "root", 4), ("c", "local", "tmp", 8), ("d", "local", "root", 16)],
        "file_path string, storage_provider string, area string, size long",
    )
    one = "status string, storage_provider string, file_path string"
    bookings = spark.createDataFrame([("completed", None, "a"), (None, "", "a"), ("rejected", "local", "b"), ("queued", "s3", None)], one)
    slots = spark.createDataFrame([("booked", "local", "c"), ("cancelled", "local", "gone")], one)
    cnc = spark.createDataFrame(
        [("queued", "local", "gone", None, "gone")],
        "status string, storage_provider string, top_file_path string, bottom_file_path string, leading_file_path string",
    )
    assert rows(usage.storage_usage(inventory, bookings, slots, cnc)) == [
        ("local", "finished", 1, 4), ("local", "missing", 2, 0), ("local", "open", 1, 1),
        ("local", "temporary", 1, 8), ("local", "unreferenced", 1, 16), ("s3", "unreferenced", 1, 2),
    ]


def test_traffic(spark):
    log = [
        (at(1, 1), "x", "GET", "/api/slots/12?x=1/2", 200), (at(1, 1), "x", "GET", "/api/slots/12?x=1/2", 200),
        (at(1, 2), "x", "GET", "/api/slots/7", 429), (at(1, 3), "y", "GET", "/api/slots/7", 500),
        (at(1, 3), "y", "GET", "/1/2/3a/", 404), (at(2), "y", "POST", "/api/slots/7\n", 200),
    ]
    found = usage.api_traffic(spark.createDataFrame(log, "ts timestamp_ntz, client string, method string, path string, status_code int"))
    assert rows(found) == [
        (at(1).date(), "GET", "/:id/:id/3a/", 1, 1, 1, 0, 0),
        (at(1).date(), "GET", "/api/slots/:id", 3, 2, 1, 1, 1),
        (at(2).date(), "POST", "/api/slots/7\n", 1, 1, 0, 0, 0),
    ]


def test_whole_tables(spark, sf0001):
    inventory = spark.read.parquet(f"{sf0001}/file_inventory.parquet").count()
    assert jobs.storage_usage(spark, sf0001).filter("state <> 'missing'").groupBy().sum("files").first()[0] == inventory
    log = spark.read.parquet(f"{sf0001}/request_log.parquet").distinct().count()
    assert jobs.api_traffic(spark, sf0001).groupBy().sum("requests").first()[0] == log
    assert jobs.turnaround_by_week(spark, sf0001).filter("median_hours > p90_hours OR median_hours IS NULL").isEmpty()
    hours = jobs.printer_utilisation_by_week(spark, sf0001)
    assert hours.count() == 48 * hours.select("week_start").distinct().count() > 0
