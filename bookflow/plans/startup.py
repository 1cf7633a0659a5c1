"""Start-up migration: bring the three raw booking dumps to the current schema and rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import migrate
from ..sources.sinks import write_tables
from ..sources.tables import table_path


def startup_migration(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime, out_dir: str | None = None
) -> DataFrame:
    """Migrate bookings, slot_bookings and cnc_bookings; report row counts before and after.

    With ``out_dir`` the three migrated tables are written there first, and
    the counts are taken from what was written. Running the job on its own
    output writes identical rows and adds none.
    """
    # raw dumps may come from older schemas: read what is there (merging file schemas) and let
    # the conform step add missing columns with their defaults
    before = {
        n: spark.read.option("mergeSchema", "true").parquet(table_path(tables_dir, n))
        for n in ("bookings", "slot_bookings", "cnc_bookings")
    }
    after = migrate.migrate_tables(before["bookings"], before["slot_bookings"], before["cnc_bookings"], as_of)
    if out_dir is not None:
        write_tables(after, out_dir)
        after = {n: spark.read.parquet(f"{out_dir.rstrip('/')}/{n}.parquet") for n in after}
    return migrate.row_counts(before, after)
