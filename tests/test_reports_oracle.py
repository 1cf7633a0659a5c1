"""Reports and counts agree with their reference SQL on the sf0.01 tables."""

import pytest

from bookflow import jobs
from bookflow.operators import reports, stats

from .compare import assert_same

CASES = [
    (jobs.slot_list, reports.SLOT_LIST_SQL),
    (jobs.collection_countdown, reports.COLLECTION_COUNTDOWN_SQL),
    (jobs.status_totals, stats.STATUS_TOTALS_SQL),
    (jobs.course_counts, stats.COURSE_COUNTS_SQL),
    (jobs.material_counts, stats.MATERIAL_COUNTS_SQL),
    (jobs.resource_backlog, stats.RESOURCE_BACKLOG_SQL),
    (jobs.printer_occupancy, stats.PRINTER_OCCUPANCY_SQL),
    (jobs.fleet_summary, stats.FLEET_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, tables), tables, sql)
