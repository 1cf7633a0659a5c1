"""Start-up migration steps: reference SQL, idempotence and the documented edge cases."""

import datetime as dt
import os

import pytest

from bookflow import jobs
from bookflow.operators import settings
from bookflow.sources.tables import SchemaMismatch, read_table

from .compare import rows_of_spark

AS_OF = dt.datetime(2025, 7, 7)


def test_startup_migration_is_idempotent(spark, scratch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    first_out = os.path.join(scratch, "first")
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in
              jobs.startup_migration(spark, tables, AS_OF, out_dir=first_out).collect()}
    assert counts["bookings"][0] == counts["bookings"][1]
    assert counts["slot_bookings"][1] <= counts["slot_bookings"][0]
    assert counts["cnc_bookings"][1] >= counts["cnc_bookings"][0]
    second_out = os.path.join(scratch, "second")
    again = {r.table_name: (r.rows_before, r.rows_after) for r in
             jobs.startup_migration(spark, first_out, AS_OF, out_dir=second_out).collect()}
    for name in again:
        assert again[name][0] == again[name][1] == counts[name][1]
    for name in ("bookings", "slot_bookings", "cnc_bookings"):
        a = rows_of_spark(spark.read.parquet(os.path.join(first_out, f"{name}.parquet")))
        b = rows_of_spark(spark.read.parquet(os.path.join(second_out, f"{name}.parquet")))
        assert a == b
    migrated = spark.read.parquet(os.path.join(first_out, "bookings.parquet"))
    assert not set(migrated.columns) & {"student_name", "student_id", "stream"}


def test_load_printers_insert_if_absent(spark):
    existing = spark.createDataFrame([(5, "Old", "K02", "x", "maintenance")], "id long, name string, label string, spec string, status string")
    out = settings.load_printers(spark, existing, "K", "New", "s", n=3)
    rows = {r.label: r for r in out.collect()}
    assert set(rows) == {"K01", "K02", "K03"}
    assert rows["K02"].status == "maintenance" and rows["K02"].id == 5
    assert sorted(r.id for r in out.collect()) == [5, 6, 7]
    again = settings.load_printers(spark, out, "K", "New", "s", n=3)
    assert rows_of_spark(again) == rows_of_spark(out)


def test_strict_read_refuses_type_change(spark, scratch):
    path = os.path.join(scratch, "printers.parquet")
    spark.createDataFrame([(1, "a", "b", "c", "d")], "id string, name string, label string, spec string, status string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "printers")


def test_startup_migration_conforms_old_dumps(spark, scratch):
    old = os.path.join(scratch, "old")
    # an old-shaped dump: no provider, status or legacy columns (made up for the test)
    spark.createDataFrame([(1, None, "Design", "1A", "Team", "Wing", "PLA", 1.0, "Aero", None)],
                          "id long, printer_id long, course_stream string, timetable_stream string, team string, "
                          "project string, material string, duration double, stream string, created_at timestamp_ntz"
                          ).write.parquet(os.path.join(old, "bookings.parquet"))
    spark.createDataFrame([(5, "cnc", dt.date(2024, 1, 8), 900, "", "1A", "T", None)],
                          "id long, resource_type string, slot_date date, slot_minute int, course_stream string, "
                          "timetable_stream string, team string, created_at timestamp_ntz"
                          ).write.parquet(os.path.join(old, "slot_bookings.parquet"))
    spark.createDataFrame([(9, "C", "1A", "T", "P")],
                          "id long, course_stream string, timetable_stream string, team string, project string"
                          ).write.parquet(os.path.join(old, "cnc_bookings.parquet"))
    out = os.path.join(scratch, "new")
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in
              jobs.startup_migration(spark, old, AS_OF, out_dir=out).collect()}
    assert counts == {"bookings": (1, 1), "slot_bookings": (1, 1), "cnc_bookings": (1, 2)}
    b = spark.read.parquet(os.path.join(out, "bookings.parquet")).first()
    assert (b.storage_provider, b.status) == ("local", "queued")
    c = {r.id: r for r in spark.read.parquet(os.path.join(out, "cnc_bookings.parquet")).collect()}
    assert c[9].is_legacy is False and c[10].source_slot_booking_id == 5 and c[10].status == "queued"
    assert c[10].course_stream == "Morphing Wing" and c[10].created_at == AS_OF
