"""Form rules, file-name rules and upload screening on small rows built here (odd values included)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bookflow.functions.text import extension, like_pattern_from_search, safe_name, trim_ws, utf16_length
from bookflow.operators import files

UPLOAD = "struct<name:string,size:bigint,mime:string,head:binary>"


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("name,ext", [
    ("A.STL", ".stl"), ("a.stp", ".stp"), ("dir/part.v2.Step", ".step"), (".stl", ""), ("noext", ""),
    ("a.", "."), ("..stl", ".stl"), ("..", ""), (None, ""), ("x/.hidden", ""),
])
def test_extension(spark, name, ext):
    assert _one(spark, extension, name) == ext


@pytest.mark.parametrize("raw,safe", [
    ("dir/my  part#1.stl", "my part_1.stl"), ("   ", "print-file"), (None, "print-file"),
    ("wing😀.stl", "wing__.stl"), ("é.stl", "_.stl"), ("a" * 300, "a" * 180),
])
def test_safe_name(spark, raw, safe):
    assert _one(spark, safe_name, raw) == safe


def test_trim_and_length(spark):
    assert _one(spark, trim_ws, " \t team 7 　") == "team 7"
    assert _one(spark, utf16_length, "a😀") == 3


def test_like_pattern():
    assert like_pattern_from_search("50%") == "%50%%"
    assert like_pattern_from_search("a\\_b") == "%a\\_b%"
    assert like_pattern_from_search("a\\b") == "%ab%"


def _print_requests(spark, rows):
    schema = (f"seq long, course_stream string, timetable_stream string, team string, project string, "
              f"material string, duration string, notes string, file {UPLOAD}")
    return spark.createDataFrame(rows, schema)


STL = ("part.stl", 10, "model/stl", b"so")


def test_screening_policies(spark):
    p = spark.createDataFrame([(1, ("A.STL", 1, None, b"so"))], f"seq long, file {UPLOAD}")
    s = spark.createDataFrame([(2, "wind_tunnel", ("a.3mf", 1, None, b"no"))], f"seq long, resource_type string, file {UPLOAD}")
    c = spark.createDataFrame([(3, ("a.stp", 1, None, b"IS"), None, None)], f"seq long, top {UPLOAD}, bottom {UPLOAD}, leading {UPLOAD}")
    got = {(r.kind, r.part): (r.extension, r.error) for r in files.screen_attachments(p, s, c).collect()}
    assert got == {("print", "file"): (".stl", None), ("slot", "file"): (".3mf", files.ZIP_SIGNATURE_ERROR),
                   ("cnc", "top"): (".stp", files.CNC_TYPE_ERROR)}


def test_store_keys_are_distinct_and_shaped(spark):
    p = spark.createDataFrame([(i, (f"dir/part {i}.stl", 1, "", b"so")) for i in range(50)], f"seq long, file {UPLOAD}")
    s = spark.createDataFrame([], f"seq long, resource_type string, file {UPLOAD}")
    c = spark.createDataFrame([], f"seq long, top {UPLOAD}, bottom {UPLOAD}, leading {UPLOAD}")
    as_of = dt.datetime(2024, 3, 5, 10, 0)
    rows = files.store_attachments(p, s, c, as_of, provider="s3", prefix="/print-files/").collect()
    paths = [r.file_path for r in rows]
    assert len(set(paths)) == 50
    assert all(x.startswith("print-files/2024-03-05/1709632800000-") and x.endswith(".stl") for x in paths)
    uuid_part = paths[0].split("/")[-1][len("1709632800000-"):-4]
    assert len(uuid_part) == 36 and uuid_part[14] == "4" and uuid_part[19] in "89ab"
    assert all(r.file_mime == "application/octet-stream" for r in rows)
    assert all(r.file_original_name.startswith("part ") for r in rows)


def test_countdown_text(spark):
    from bookflow.operators.reports import countdown_text

    df = spark.createDataFrame([(0,), (-5,), (90_061_000,), (59_999,), (172_800_000,)], "left long")
    got = [r.t for r in df.select(countdown_text(F.col("left")).alias("t")).collect()]
    assert got == ["Overdue", "Overdue", "1d 1h 1m", "0d 0h 0m", "2d 0h 0m"]
