"""Calendar jobs: grid shape, reference SQL and the boundary cases of the hours check."""

import datetime as dt
import os

import pytest

from bookflow import jobs
from bookflow.operators import slots

from .compare import assert_same

CASES = [
    (jobs.slot_grid, slots.SLOT_GRID_SQL),
    (jobs.week_schedule, slots.WEEK_SCHEDULE_SQL),
    (jobs.slot_availability, slots.SLOT_AVAILABILITY_SQL),
    (jobs.weekly_slot_utilisation, slots.WEEKLY_SLOT_UTILISATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, tables), tables, sql)


def _slot_table(spark, rows):
    schema = "id long, resource_type string, slot_date date, slot_minute int, timetable_stream string, team string, status string"
    return spark.createDataFrame(rows, schema)


def test_sunday_belongs_to_previous_week(spark):
    df = _slot_table(spark, [(1, "laser_cutter", dt.date(2024, 1, 7), 900, "1A", "t", "booked")])
    grid = slots.slot_grid(df).collect()
    assert len(grid) == 64
    dates = sorted({r.slot_date for r in grid})
    assert dates[0] == dt.date(2024, 1, 1) and dates[-1] == dt.date(2024, 1, 5)
    assert dt.date(2024, 1, 2) not in dates
    assert sum(1 for r in grid if r.resource_type == "laser_cutter") == 32


def _requests(spark, rows):
    return spark.createDataFrame(rows, "seq long, slot_date string, slot_time string")


def test_hours_boundaries(spark):
    as_of = dt.datetime(2024, 1, 1, 12, 0)
    reqs = _requests(spark, [
        (1, "2024-01-08", "15:00"), (2, "2024-01-08", "16:45"), (3, "2024-01-08", "17:00"),
        (4, "2024-01-08", "15:10"), (5, "2024-01-08", "14:60"), (6, "2024-02-30", "15:00"),
        (7, " 2024-01-08 ", "15:00:59"), (8, "2024/01/08", "15:00"), (9, "2024-01-08", "9:00"),
        (10, None, "15:00"), (11, "2024-01-09", "15:00"),
    ])
    got = {r.seq: (r.in_hours, r.not_past) for r in slots.slots_in_hours(reqs, as_of).collect()}
    assert got[1] == (True, True)
    assert got[2] == (True, True)
    assert got[3] == (False, True)
    assert got[4] == (False, True)
    assert got[5] == (True, False)
    assert got[6] == (False, False)
    assert got[7] == (True, True)
    assert got[8] == (False, False)
    assert got[9] == (False, False)
    assert got[10] == (False, False)
    assert got[11] == (False, True)


def test_slot_under_way_is_not_past(spark):
    reqs = _requests(spark, [(1, "2024-01-08", "15:00")])
    under_way = slots.slots_in_hours(reqs, dt.datetime(2024, 1, 8, 15, 14)).collect()[0]
    ended = slots.slots_in_hours(reqs, dt.datetime(2024, 1, 8, 15, 15)).collect()[0]
    assert under_way.not_past and not ended.not_past


def test_week_document_groups_cells(spark):
    df = _slot_table(spark, [(1, "laser_cutter", dt.date(2024, 1, 8), 900, "1A", "Team", "booked"),
                             (2, "laser_cutter", dt.date(2024, 1, 8), 900, "1B", "Other", "booked")])
    docs = {r.resource_type: r for r in slots.week_schedule_document(df).collect()}
    laser = docs["laser_cutter"]
    assert laser.week_start == dt.date(2024, 1, 8) and laser.week_end == dt.date(2024, 1, 12)
    assert sorted(laser.days) == ["2024-01-08", "2024-01-10", "2024-01-11", "2024-01-12"]
    monday = laser.days["2024-01-08"]
    assert [c.time_str for c in monday][:2] == ["15:00", "15:15"] and len(monday) == 8
    assert monday[0].booked and monday[0].booking_id == 1 and monday[0].label == "1A — Team"
    assert sum(len(v) for v in docs["wind_tunnel"].days.values()) == 32


def test_scan_real_upload_folder(spark, scratch):
    import os

    from bookflow.operators import files

    root = os.path.join(scratch, "uploads")
    os.makedirs(os.path.join(root, "tmp"))
    for name, body in [("a.stl", b"solid"), ("b.step", b"ISO"), ("tmp/0123456789abcdef0123456789abcdef", b"x")]:
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(body)
    got = {(r.area, r.file_path): r.size for r in files.scan_attachment_folder(spark, root).collect()}
    assert got == {("root", "a.stl"): 5, ("root", "b.step"): 3, ("tmp", "0123456789abcdef0123456789abcdef"): 1}
