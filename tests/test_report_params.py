"""Report parameters: machine and status filters."""

import os

import pytest

from bookflow import jobs
from bookflow.operators import reports

from .compare import assert_same


def _d():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("rtype,status", [("cnc", None), ("laser_cutter", "booked"), (None, "cancelled")])
def test_slot_list_filters(spark, rtype, status):
    conds = []
    if rtype:
        conds.append(f"resource_type = '{rtype}'")
    if status:
        conds.append(f"status = '{status}'")
    sql = reports.SLOT_LIST_SQL.rstrip() + " WHERE " + " AND ".join(conds)
    assert_same(jobs.slot_list(spark, _d(), resource_type=rtype, status=status), _d(), sql)
