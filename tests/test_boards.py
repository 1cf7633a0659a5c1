"""The public boards: small tables with rows worked out by hand, and the stream against the batch replay."""

import datetime as dt

from bookflow import jobs
from bookflow.operators import reports

FIELDS = "id long, status string, reject_reason string, created_at timestamp_ntz, completed_at timestamp_ntz, collected_at timestamp_ntz, timetable_stream string, team string, project string"


def test_boards(spark):
    a, b, c = (dt.datetime(2024, 1, d) for d in (1, 2, 4))
    row = lambda i, status, done=None, fetched=None: (i, status, "why", a, done, fetched, "s", "t", "p")
    prints = [row(1, "printing"), row(2, "completed", b), row(3, "completed", b, c), row(4, "rejected"), row(5, "Queued"), row(6, None)]
    bookings = spark.createDataFrame([(*r, r[0] + 6) for r in prints], FIELDS + ", printer_id long")
    cnc = spark.createDataFrame([row(1, "printing"), row(2, "completed", b, c), row(3, "queued"), row(4, "collected", b, c)], FIELDS)
    printers = spark.createDataFrame([(7, "01")], "id long, label string")
    found = reports.boards(bookings, cnc, printers).drop("timetable_stream", "team", "project")
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[:2]) == [
        ("cnc", 2, "ready", None, None, b, c), ("cnc", 3, "queue", None, None, a, None),
        ("print", 1, "queue", "01", None, a, None), ("print", 2, "ready", None, None, b, c), ("print", 4, "rejected", None, "why", a, None),
    ]


def test_stream_keeps_the_boards(spark, sf0001):
    replayed = jobs.live_queue_batch(spark, sf0001)
    want = replayed.filter(
        "kind <> 'slot' AND (status IN ('queued', 'rejected') OR kind = 'print' AND status = 'printing'"
        " OR status = 'completed' AND (kind = 'cnc' OR collected_at IS NULL))"
    )
    found = jobs.live_boards(spark, sf0001)
    assert {(r.kind, r.id) for r in found.collect()} == {(r.kind, r.id) for r in want.collect()} != set()
