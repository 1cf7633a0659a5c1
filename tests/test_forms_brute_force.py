"""Form rules over the real request tables, against plain Python versions of the same rules."""

import datetime as dt
import os
import re

import pytest

from bookflow import jobs
from bookflow.operators import files
from bookflow.sources.tables import read_table

from .sequential_model import js_trim

AS_OF = dt.datetime(2024, 6, 5, 10, 20)
CAP = 100 * 1024 * 1024
HOURS = {1: (900, 1020), 3: (600, 720), 4: (900, 1020), 5: (600, 720)}


def ext_of(name):
    base = (name or "").split("/")[-1]
    if base == ".." or "." not in base:
        return ""
    i = base.rindex(".")
    return "" if i == 0 else base[i:].lower()


def u16(s):
    return len(s.encode("utf-16-le")) // 2


def number(text):
    t = js_trim(text)
    if t == "":
        return 0.0
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t, re.ASCII):
        return float(t)
    if re.fullmatch(r"0[xX][0-9a-fA-F]+", t):
        return float(int(t[2:], 16))
    return None


def parse_slot(date_text, time_text):
    d = js_trim(date_text)
    date = None
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", d, re.ASCII):
        try:
            date = dt.date.fromisoformat(d)
        except ValueError:
            date = None
    t = js_trim(time_text)[:5]
    hm = (int(t[:2]), int(t[3:])) if re.fullmatch(r"\d{2}:\d{2}", t, re.ASCII) else None
    return date, hm


def hours_flags(date_text, time_text):
    date, hm = parse_slot(date_text, time_text)
    if date is None or hm is None:
        return False, False
    h, m = hm
    wd = (date.weekday() + 1) % 7
    start_end = HOURS.get(wd)
    in_hours = m % 15 == 0 and start_end is not None and start_end[0] <= h * 60 + m < start_end[1]
    end = dt.datetime.combine(date, dt.time()) + dt.timedelta(minutes=h * 60 + m + 15)
    not_past = h <= 23 and m <= 59 and end > AS_OF
    return in_hours, not_past


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hours_flags(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = {r.seq: hours_flags(r.slot_date, r.slot_time) for r in read_table(spark, d, "slot_requests").collect()}
    got = {r.seq: (r.in_hours, r.not_past) for r in jobs.slots_in_hours(spark, d, as_of=AS_OF).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_screening(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = {}
    for r in read_table(spark, d, "print_requests").collect():
        if r.file is not None:
            e = ext_of(r.file.name)
            err = files.PRINT_TYPE_ERROR if e != ".stl" else (files.PRINT_SIZE_ERROR if (r.file.size or 0) > CAP else None)
            want[("print", r.seq, "file")] = (e, err)
    for r in read_table(spark, d, "slot_requests").collect():
        if r.file is not None:
            e = ext_of(r.file.name)
            head = r.file.head or b""
            err = (files.SIZE_ERROR if (r.file.size or 0) > CAP else
                   files.LASER_TYPE_ERROR if r.resource_type == "laser_cutter" and e != ".dxf" else
                   files.ZIP_SIGNATURE_ERROR if e == ".3mf" and bytes(head[:2]) != b"PK" else None)
            want[("slot", r.seq, "file")] = (e, err)
    for r in read_table(spark, d, "cnc_requests").collect():
        for part in ("top", "bottom", "leading"):
            u = getattr(r, part)
            if u is not None:
                e = ext_of(u.name)
                err = files.CNC_TYPE_ERROR if e != ".step" else (files.SIZE_ERROR if (u.size or 0) > CAP else None)
                want[("cnc", r.seq, part)] = (e, err)
    got = {(r.kind, r.seq, r.part): (r.extension, r.error) for r in jobs.screen_attachments(spark, d).collect()}
    assert got == want
