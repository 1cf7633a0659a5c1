"""Jobs that change tables write new snapshots (never over an existing path)."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from bookflow import jobs
from bookflow.operators import files
from bookflow.sources.tables import read_table

AS_OF = dt.datetime(2025, 7, 7)


@pytest.fixture()
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _read(spark, out, name):
    return spark.read.parquet(os.path.join(out, f"{name}.parquet"))


def test_command_jobs_write_table_and_release_list(spark, small, scratch):
    out = os.path.join(scratch, "complete")
    outcomes = jobs.complete_prints(spark, small, out_dir=out)
    applied = outcomes.filter("applied").count()
    new = _read(spark, out, "bookings")
    assert new.count() == read_table(spark, small, "bookings").count()
    release = _read(spark, out, "bookings_release")
    assert release.count() == outcomes.filter(F.col("release_path").isNotNull()).count() <= applied
    out2 = os.path.join(scratch, "cnc")
    cnc_out = jobs.complete_cnc(spark, small, out_dir=out2)
    files = cnc_out.select(F.explode("files")).count()
    assert _read(spark, out2, "cnc_bookings_release").count() == files
    out3 = os.path.join(scratch, "printers")
    jobs.set_printer_status(spark, small, out_dir=out3)
    assert _read(spark, out3, "printers").count() == read_table(spark, small, "printers").count()


def test_append_and_store_write(spark, small, scratch):
    as_of = dt.datetime(2024, 6, 5, 10, 20)
    out = os.path.join(scratch, "append")
    added = jobs.append_accepted(spark, small, as_of=as_of, out_dir=out)
    per_kind = {r.kind: r["count"] for r in added.groupBy("kind").count().collect()}
    assert _read(spark, out, "bookings").count() == read_table(spark, small, "bookings").count() + per_kind.get("print", 0)
    store = os.path.join(scratch, "store")
    stored = jobs.store_attachments(spark, small, as_of=as_of, out_dir=store)
    parts = {(r["kind"], r["seq"], r["part"]): r["upload"]["head"] for r in files.upload_parts(
        *[read_table(spark, small, f"{form}_requests") for form in ("print", "slot", "cnc")]).collect()}
    keys = {r["file_path"]: parts[r["kind"], r["seq"], r["part"]] for r in stored.collect()}
    assert len(keys) == stored.count() > 0
    for path, content in keys.items():
        with open(os.path.join(store, "files", path), "rb") as body:
            assert body.read() == (content or b"")
    # a run that repeats this one goes on with the keys drawn before
    again = jobs.store_attachments(spark, small, as_of=as_of, out_dir=store)
    assert {r["file_path"] for r in again.collect()} == set(keys)
    assert {r["file_path"] for r in jobs.store_attachments(spark, small, as_of=as_of).collect()}.isdisjoint(keys)


def test_dashboard_json_document(spark, small, scratch):
    path = os.path.join(scratch, "dashboard.json")
    jobs.dashboard(spark, small, out_path=path)
    lines = [l for f in sorted(os.listdir(path)) if f.startswith("part-") for l in open(os.path.join(path, f))]
    assert len(lines) == 1
    doc = json.loads(lines[0])
    assert doc["total_bookings"] == read_table(spark, small, "bookings").count()
    assert len(doc["printer_stats"]) == read_table(spark, small, "printers").count()
