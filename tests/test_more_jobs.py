"""Jobs without reference SQL, checked against plain Python versions of their rules on real and odd rows."""

import datetime as dt
import os
import re

from bookflow import jobs
from bookflow.sources.tables import read_table

from .sequential_model import js_trim

AS_OF = dt.datetime(2025, 7, 7)


def _tables(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def py_safe_name(text):
    base = (text if text is not None else "print-file").split("/")[-1]
    collapsed = js_trim(re.sub("[\t\n\x0b\f\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]+", " ", base))
    out = []
    for ch in collapsed:
        if re.match(r"[a-zA-Z0-9._ -]", ch):
            out.append(ch)
        else:
            out.append("__" if ord(ch) > 0xFFFF else "_")
    safe = "".join(out)[:180]
    return safe or "print-file"


def test_resolve_attachments_brute_force(spark):
    d = _tables("odd")
    got = {(r.kind, r.id, r.part): (r.state, r.download_name, r.mime) for r in jobs.resolve_attachments(spark, d).collect()}
    inv = {(r.file_path, r.storage_provider) for r in read_table(spark, d, "file_inventory").collect() if r.area == "root"}
    want = {}

    def add(kind, row, prefix, part):
        path = row[f"{prefix}file_path"]
        prov = row["storage_provider"] or "local"
        if path is None:
            want[(kind, row["id"], part)] = ("none", None, None)
            return
        name = row[f"{prefix}file_original_name"]
        state = "present" if (path, prov) in inv else "missing"
        mime = row[f"{prefix}file_mime"] or "application/octet-stream"
        want[(kind, row["id"], part)] = (state, py_safe_name(name if name else path), mime)

    for r in read_table(spark, d, "bookings").collect():
        add("print", r.asDict(), "", "file")
    for r in read_table(spark, d, "slot_bookings").collect():
        add("slot", r.asDict(), "", "file")
    for r in read_table(spark, d, "cnc_bookings").collect():
        for p in ("top", "bottom", "leading"):
            add("cnc", r.asDict(), f"{p}_", p)
    assert got == want
