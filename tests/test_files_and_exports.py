"""Release policies, orphan grace period, maintenance writes, CSV and JSON exports."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from bookflow import jobs
from bookflow.sources import export
from bookflow.sources.tables import CNC_BOOKINGS, read_table

AS_OF = dt.datetime(2025, 7, 7)


def _cnc(spark, rows):
    base = {f.name: None for f in CNC_BOOKINGS.fields}
    full = []
    for r in rows:
        d = dict(base)
        d.update(r)
        full.append(tuple(d[f.name] for f in CNC_BOOKINGS.fields))
    return spark.createDataFrame(full, CNC_BOOKINGS)


def test_csv_file_and_quoting(spark, scratch):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    lines = jobs.export_csv(spark, d, out_dir=scratch)
    text = open(os.path.join(scratch, export.CSV_FILE_NAME), encoding="utf-8").read()
    assert text.startswith(export.CSV_HEADER + "\n")
    assert lines.count() == read_table(spark, d, "bookings").count() + 1
    nums = [r.line_no for r in lines.collect()]
    assert sorted(nums) == list(range(len(nums)))


def test_csv_note_quotes(spark):
    b = spark.createDataFrame(
        [(1, None, 'a "b"', 1.0, "queued", "local", dt.datetime(2024, 1, 1))],
        "id long, printer_id long, notes string, duration double, status string, storage_provider string, created_at timestamp_ntz",
    )
    for c in ("course_stream", "timetable_stream", "team", "project", "file_original_name", "material", "reject_reason"):
        b = b.withColumn(c, F.lit(None).cast("string"))
    p = spark.createDataFrame([], "id long, label string")
    line = [r.line for r in export.csv_lines(b, p).collect() if r.line_no == 1][0]
    assert line == '1,"","","","","","","",1,"a ""b""",queued,"",local,"2024-01-01 00:00:00"'


def test_json_round_trip(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = jobs.export_json(spark, d).collect()
    report = {r.id: r.asDict() for r in jobs.print_queue_admin(spark, d).collect()}
    assert len(out) == len(report)
    for r in out:
        obj = json.loads(r.json)
        row = report[r.id]
        assert list(obj) == list(row)
        for k, v in row.items():
            if isinstance(v, dt.datetime):
                assert dt.datetime.fromisoformat(obj[k]) == v
            else:
                assert obj[k] == v


def test_csv_parts_are_joined_in_order(spark, scratch):
    lines = spark.range(50_000).select(F.col("id").alias("line_no"), F.concat(F.lit("line "), "id").alias("line")).repartition(7)
    with open(export.write_csv_file(spark, lines, scratch).removeprefix("file:"), encoding="utf-8") as file:
        assert file.read().splitlines() == [f"line {i}" for i in range(50_000)]
    with pytest.raises(FileExistsError):
        export.write_csv_file(spark, lines, scratch)
    assert [name for name in os.listdir(scratch) if "staging" in name] == []
