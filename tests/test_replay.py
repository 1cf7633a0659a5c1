"""The set-at-a-time command replay equals one-by-one application in seq order."""

import datetime as dt
import os

import pytest

from bookflow import jobs
from bookflow.operators import replay, transitions
from bookflow.sources.tables import read_table

from .sequential_model import overdue, replay as sequential_replay

AS_OF = dt.datetime(2025, 7, 7)


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return {n: read_table(spark, d, n) for n in ("commands", "bookings", "cnc_bookings", "slot_bookings", "printers")}


@pytest.fixture(scope="module")
def model(tables):
    return sequential_replay(
        _rows(tables["commands"]), _rows(tables["bookings"]), _rows(tables["cnc_bookings"]),
        _rows(tables["slot_bookings"]), _rows(tables["printers"]),
    )


def test_live_queue_equals_sequential_model(tables, model):
    got = replay.live_queue(tables["commands"], tables["bookings"], tables["cnc_bookings"],
                            tables["slot_bookings"], tables["printers"]).collect()
    final = {(r.kind, r.id): (r.status, r.printer_id, r.reject_reason, r.completed_at, r.collected_at) for r in got}
    assert len(got) == len(final)
    want = model[0]
    assert set(final) == set(want)
    diffs = [(k, final[k], want[k]) for k in want if final[k] != want[k]]
    assert not diffs, diffs[:5]


def test_overdue_alerts_equal_sequential_model(tables, model):
    got = replay.overdue_alerts(tables["commands"], tables["bookings"], tables["cnc_bookings"], tables["printers"], AS_OF)
    have = {(r.kind, r.id, r.completed_at, r.due_at, r.seq) for r in got.collect()}
    assert have == overdue(model[1], model[2], AS_OF)


def _single_action_model(tables, kind, actions):
    """Replay only one family of commands with the sequential model."""
    cmds = [c for c in _rows(tables["commands"]) if c["kind"] == kind and c["action"] in actions]
    return sequential_replay(cmds, _rows(tables["bookings"]), _rows(tables["cnc_bookings"]),
                             _rows(tables["slot_bookings"]), _rows(tables["printers"]))[0]


@pytest.mark.parametrize("name,kind,actions,fn", [
    ("complete_prints", "print", ["complete"], lambda t: transitions.complete_prints(t["commands"], t["bookings"])),
    ("reject_prints", "print", ["reject"], lambda t: transitions.reject_prints(t["commands"], t["bookings"])),
    ("collect_prints", "print", ["collect"], lambda t: transitions.collect_prints(t["commands"], t["bookings"])),
    ("cancel_prints", "print", ["cancel"], lambda t: transitions.cancel_prints(t["commands"], t["bookings"])),
    ("assign_printers", "print", ["assign"],
     lambda t: transitions.assign_printers(t["commands"], t["bookings"], t["printers"])),
    ("start_prints", "print", ["start"], lambda t: transitions.start_prints(t["commands"], t["bookings"], t["printers"])),
])
def test_single_print_action_tables(tables, name, kind, actions, fn):
    new = fn(tables)[1]
    want = {k[1]: v for k, v in _single_action_model(tables, kind, actions).items() if k[0] == "print"}
    got = {r.id: (r.status, r.printer_id, r.reject_reason, r.completed_at, r.collected_at) for r in new.collect()}
    assert got == want


@pytest.mark.parametrize("name,actions,fn", [
    ("complete_cnc", ["complete"], lambda t: transitions.complete_cnc(t["commands"], t["cnc_bookings"])),
    ("reject_cnc", ["reject"], lambda t: transitions.reject_cnc(t["commands"], t["cnc_bookings"])),
    ("collect_cnc", ["collect"], lambda t: transitions.collect_cnc(t["commands"], t["cnc_bookings"])),
])
def test_single_cnc_action_tables(tables, name, actions, fn):
    new = fn(tables)[1]
    want = {k[1]: v for k, v in _single_action_model(tables, "cnc", actions).items() if k[0] == "cnc"}
    got = {r.id: (r.status, None, r.reject_reason, r.completed_at, r.collected_at) for r in new.collect()}
    assert got == want


@pytest.mark.parametrize("name,actions,fn", [
    ("complete_slots", ["complete"], lambda t: transitions.complete_slots(t["commands"], t["slot_bookings"])),
    ("cancel_slots", ["cancel", "admin_cancel"], lambda t: transitions.cancel_slots(t["commands"], t["slot_bookings"])),
    ("delete_slots", ["delete"], lambda t: transitions.delete_slots(t["commands"], t["slot_bookings"], None)),
])
def test_single_slot_action_tables(tables, name, actions, fn):
    new = fn(tables)[1]
    want = {k[1]: v[0] for k, v in _single_action_model(tables, "slot", actions).items() if k[0] == "slot"}
    got = {r.id: r.status for r in new.collect()}
    assert got == want


def test_set_printer_status_tables(tables):
    out = transitions.set_printer_status(tables["commands"], tables["printers"], tables["bookings"])
    final = _single_action_model(tables, "printer", ["maintenance", "available"])
    got = {r.id: (r.status, r.printer_id, r.reject_reason, r.completed_at, r.collected_at) for r in out["bookings"].collect()}
    want = {k[1]: v for k, v in final.items() if k[0] == "print"}
    assert got == want


def test_job_wrappers_run(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert jobs.live_queue(spark, d).count() >= 0
