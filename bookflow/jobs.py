"""Named jobs: each loads its tables from ``tables_dir`` and returns a DataFrame.

Every function here takes ``(spark, tables_dir)`` plus keyword parameters with
the workshop's defaults, reads the Parquet tables it needs with their declared
schemas, and returns the (lazy) result of the operator. Nothing is collected
on the driver; callers decide how to write or show the result.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import (
    admission,
    audit,
    demand,
    files,
    migrate,
    replay,
    reports,
    retention,
    settings,
    slots,
    stats,
    transitions,
    usage,
    validate,
)
from .plans import intake, maintenance, rebuild, startup
from .session import checkpoint_dir
from .streaming import intake as stream_intake
from .streaming import live, rate_limits, state
from .sources import export, sinks
from .sources.tables import read_table, table_path, table_row_counts

# Default reference time: the end of the current snapshot of the tables.
DEFAULT_AS_OF = dt.datetime(2025, 7, 7, 0, 0, 0)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---- reports -----------------------------------------------------------------

def print_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public print queue: active jobs, oldest first, with printer label and formatted time and date."""
    return reports.print_queue(_t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "printers"))


def print_queue_admin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff print queue: the public queue plus notes, stored file details and creation time."""
    return reports.print_queue_admin(_t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "printers"))


def archive_search(spark: SparkSession, tables_dir: str, status: str = "all", search: str | None = None) -> DataFrame:
    """Finished print jobs, newest first, filtered by status and an optional case-blind wildcard search."""
    return reports.archive_search(
        _t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "printers"), status=status, search=search
    )


def print_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most recently created rejected print jobs with their reason."""
    return reports.print_rejected(_t(spark, tables_dir, "bookings"))


def print_ready(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most recently finished print jobs awaiting collection, with the 48-hour deadline."""
    return reports.print_ready(_t(spark, tables_dir, "bookings"))


def cnc_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queued CNC jobs, oldest first, with the three surface file names and any legacy note."""
    return reports.cnc_queue(_t(spark, tables_dir, "cnc_bookings"))


def cnc_ready(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most recently finished CNC jobs with the 48-hour collection deadline."""
    return reports.cnc_ready(_t(spark, tables_dir, "cnc_bookings"))


def cnc_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most recently created rejected CNC jobs."""
    return reports.cnc_rejected(_t(spark, tables_dir, "cnc_bookings"))


def cnc_by_status(spark: SparkSession, tables_dir: str, status: str = "queued") -> DataFrame:
    """CNC jobs of one status (exact match), newest first, with stored paths."""
    return reports.cnc_by_status(_t(spark, tables_dir, "cnc_bookings"), status=status)


def slot_list(spark: SparkSession, tables_dir: str, resource_type: str | None = None, status: str | None = None) -> DataFrame:
    """Slot bookings under optional machine and status filters, latest slot first."""
    return reports.slot_list(_t(spark, tables_dir, "slot_bookings"), resource_type=resource_type, status=status)


def collection_countdown(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Time left to collect every finished print and CNC job, or 'Overdue'."""
    return reports.collection_countdown(
        _t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "cnc_bookings"), as_of
    )


# ---- counts ------------------------------------------------------------------

def printer_queue_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every printer with its number of active print jobs (0 when idle)."""
    return stats.printer_queue_counts(_t(spark, tables_dir, "printers"), _t(spark, tables_dir, "bookings"))


def status_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print job totals: all, queued, printing, completed and rejected."""
    return stats.status_totals(_t(spark, tables_dir, "bookings"))


def printer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per printer: active, completed and total assigned jobs."""
    return stats.printer_stats(_t(spark, tables_dir, "printers"), _t(spark, tables_dir, "bookings"))


def course_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print jobs per course stream, largest first."""
    return stats.course_counts(_t(spark, tables_dir, "bookings"))


def material_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print jobs per material, largest first."""
    return stats.material_counts(_t(spark, tables_dir, "bookings"))


def resource_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked laser and wind-tunnel slots and queued CNC jobs."""
    return stats.resource_backlog(_t(spark, tables_dir, "slot_bookings"), _t(spark, tables_dir, "cnc_bookings"))


def dashboard(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The statistics document; with ``out_path`` it is also written there as one JSON object."""
    doc = stats.dashboard(
        _t(spark, tables_dir, "printers"), _t(spark, tables_dir, "bookings"),
        _t(spark, tables_dir, "slot_bookings"), _t(spark, tables_dir, "cnc_bookings"),
    )
    if out_path is not None:
        sinks.write_text_lines(stats.dashboard_json(doc), out_path)
    return doc


def printer_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each printer's shown state (busy with an active job, else its status) and first active job."""
    return stats.printer_occupancy(_t(spark, tables_dir, "printers"), _t(spark, tables_dir, "bookings"))


def fleet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many printers are available, busy or in maintenance."""
    return stats.fleet_summary(_t(spark, tables_dir, "printers"), _t(spark, tables_dir, "bookings"))


# ---- calendar ----------------------------------------------------------------

def slot_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookable 15-minute cells of both machines for every week the slot data touches."""
    return slots.slot_grid(_t(spark, tables_dir, "slot_bookings"))


def week_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grid cell with whether it is booked, the booking id and its stream and team label."""
    return slots.week_schedule(_t(spark, tables_dir, "slot_bookings"))


def slot_availability(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every grid cell as booked, past or available at as_of."""
    return slots.slot_availability(_t(spark, tables_dir, "slot_bookings"), as_of)


def slots_in_hours(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per slot request: on the opening-hours grid, and not yet ended at as_of."""
    return slots.slots_in_hours(_t(spark, tables_dir, "slot_requests"), as_of)


def weekly_slot_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per machine and week: booked cells out of the 32 bookable ones."""
    return slots.weekly_slot_utilisation(_t(spark, tables_dir, "slot_bookings"))


# ---- usage -------------------------------------------------------------------

def printer_utilisation_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per printer and week, the print hours started and completed, to plan fleet capacity."""
    return usage.printer_utilisation_by_week(
        _t(spark, tables_dir, "printers"), _t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "print_starts")
    )


def turnaround_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long print and CNC jobs take, and how many parts are fetched late or never, week by week."""
    return usage.turnaround_by_week(_t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "cnc_bookings"))


def storage_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What fills each file store, and how many referenced files are gone."""
    return usage.storage_usage(_t(spark, tables_dir, "file_inventory"), *_booking_tables(spark, tables_dir))


def api_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily requests, clients and failures of every route."""
    return usage.api_traffic(_t(spark, tables_dir, "request_log"))


# ---- migration -----------------------------------------------------------------

def _booking_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        _t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "slot_bookings"), _t(spark, tables_dir, "cnc_bookings")
    )


def _write(out_dir: str | None, tables: dict[str, DataFrame]) -> None:
    """Write changed tables as new snapshots when an output folder is given."""
    if out_dir is not None:
        sinks.write_tables(tables, out_dir)


_BOOKING_NAMES = ("bookings", "slot_bookings", "cnc_bookings")


def conform_schema(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Target schema of the booking tables and which columns each input lacks, with defaults."""
    raw = {n: spark.read.parquet(table_path(tables_dir, n)) for n in _BOOKING_NAMES}
    _write(out_dir, {n: migrate.conform(df, n) for n, df in raw.items()})
    return migrate.schema_report(spark, raw)


def backfill_defaults(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Required values of old rows filled with fixed defaults."""
    tables = _booking_tables(spark, tables_dir)
    _write(out_dir, {n: migrate.fill_defaults(df, n) for n, df in zip(_BOOKING_NAMES, tables)})
    return migrate.backfill_report(*tables)


def normalize_status(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every booking status mapped to its table's allowed set."""
    tables = _booking_tables(spark, tables_dir)
    _write(out_dir, {n: migrate.normalize_status(df, n) for n, df in zip(_BOOKING_NAMES, tables)})
    return migrate.status_report(*tables)


def backfill_completed_at(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Completed jobs without a completion time take their creation time."""
    b, c = _t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "cnc_bookings")
    _write(out_dir, {
        n: migrate.fill_completed_at(migrate.normalize_status(df, n))
        for n, df in (("bookings", b), ("cnc_bookings", c))
    })
    return migrate.completed_at_report(b, c)


def drop_personal_columns(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Print jobs without the legacy personal-data columns."""
    out = migrate.drop_personal_columns(_t(spark, tables_dir, "bookings"))
    _write(out_dir, {"bookings": out})
    return out


def dedupe_team_slots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One booked slot per machine and team (the earliest made); other booked ones removed."""
    out = migrate.dedupe_team_slots(_t(spark, tables_dir, "slot_bookings"))
    _write(out_dir, {"slot_bookings": out})
    return out


def migrate_legacy_cnc(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """CNC jobs copied from not-yet-copied legacy CNC slots; a second run adds nothing."""
    cnc = _t(spark, tables_dir, "cnc_bookings")
    rows = migrate.legacy_cnc_rows(_t(spark, tables_dir, "slot_bookings"), cnc, as_of)
    _write(out_dir, {"cnc_bookings": migrate.append_legacy_cnc(cnc, rows)})
    return rows.select(*migrate.LEGACY_CNC_COLUMNS)


def startup_migration(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """The whole idempotent start-up chain over the three raw dumps; row counts before and after."""
    return startup.startup_migration(spark, tables_dir, as_of, out_dir)


def audit_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row that breaks a key, uniqueness, reference or not-null rule."""
    return audit.audit_constraints(
        _t(spark, tables_dir, "printers"), *_booking_tables(spark, tables_dir)
    )


def load_printers(spark: SparkSession, tables_dir: str, prefix: str = "", name: str = "Printer", spec: str = "",
                  n: int = 18, out_dir: str | None = None) -> DataFrame:
    """Insert-if-absent load of printers labelled ``prefix`` and a number from 01 to ``n``."""
    out = settings.load_printers(spark, _t(spark, tables_dir, "printers"), prefix, name, spec, n)
    _write(out_dir, {"printers": out})
    return out


def upsert_settings(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    out_dir: str | None = None) -> DataFrame:
    """The settings table from its change feed: last write per key wins, cnc_live seeded."""
    out = settings.upsert_settings(spark, _t(spark, tables_dir, "setting_changes"), as_of)
    _write(out_dir, {"app_settings": out})
    return out


def load_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the booking tables, each read with its declared schema (mismatches fail)."""
    return table_row_counts(spark, tables_dir, ["printers", "bookings", "slot_bookings", "cnc_bookings", "setting_changes"])


# ---- attachments and retention ---------------------------------------------------

def _request_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        _t(spark, tables_dir, "print_requests"), _t(spark, tables_dir, "slot_requests"),
        _t(spark, tables_dir, "cnc_requests"),
    )


def screen_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every uploaded file checked against its form's extension, size and signature rules."""
    return files.screen_attachments(*_request_tables(spark, tables_dir))


def store_attachments(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      provider: str = "local", prefix: str = files.DEFAULT_S3_PREFIX,
                      out_dir: str | None = None) -> DataFrame:
    """Storage keys for accepted uploads; with ``out_dir`` each body is written under its key, in the subfolder ``files``.

    The keys are stored in ``out_dir`` before any body. A run that repeats a
    failed one with the same folder goes on with these keys.
    """
    reqs = _request_tables(spark, tables_dir)
    stored = files.store_attachments(*reqs, as_of, provider=provider, prefix=prefix)
    if out_dir is not None:
        keys = f"{out_dir.rstrip('/')}/file_keys"
        state.write_snapshot(spark, keys, 0, {"keys": stored})
        stored = state.read_snapshot(spark, state.latest(spark, keys), "keys")
        files.write_objects(files.file_bodies(*reqs, stored), f"{out_dir.rstrip('/')}/files")
    return stored


def scan_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locally stored files of the upload folder and its temporary subfolder."""
    return files.scan_attachments(_t(spark, tables_dir, "file_inventory"))


def resolve_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file slot of every booking as none, missing or present, with download name and type."""
    return files.resolve_attachments(*_booking_tables(spark, tables_dir), _t(spark, tables_dir, "file_inventory"))


def retention_candidates(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         days: int = retention.DEFAULT_RETENTION_DAYS, batch: int = retention.DEFAULT_BATCH) -> DataFrame:
    """Per table, the files of the oldest finished rows past the retention period."""
    return retention.retention_candidates(*_booking_tables(spark, tables_dir), as_of, days, batch)


def release_attachments(spark: SparkSession, tables_dir: str, policy: str = "retention",
                        as_of: dt.datetime = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Rows whose file columns are cleared under the retention or CNC-transition policy, from removal results."""
    tables = _booking_tables(spark, tables_dir)
    outcomes = retention.release_attachments(
        *tables, _t(spark, tables_dir, "release_results"), policy=policy, as_of=as_of
    )
    _write(out_dir, {n: retention.clear_files(df, n, outcomes, policy) for n, df in zip(_BOOKING_NAMES, tables)})
    return outcomes


def referenced_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct local paths still referenced by any booking."""
    return retention.referenced_files(*_booking_tables(spark, tables_dir))


def orphan_files(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Unreferenced local files and temporary uploads at least 30 minutes old."""
    refs = retention.referenced_files(*_booking_tables(spark, tables_dir))
    return retention.orphan_files(_t(spark, tables_dir, "file_inventory"), refs, as_of)


def maintenance_cycle(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      days: int = retention.DEFAULT_RETENTION_DAYS, batch: int = retention.DEFAULT_BATCH,
                      out_dir: str | None = None) -> DataFrame:
    """Retention then orphan sweep: files each part removed (tables and manifest written with out_dir)."""
    return maintenance.maintenance_cycle(spark, tables_dir, as_of, days, batch, out_dir)


# ---- submissions -------------------------------------------------------------------

def validate_print_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First failing print-form rule per submission (NULL when acceptable)."""
    return validate.print_request_errors(_t(spark, tables_dir, "print_requests"))


def validate_cnc_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First failing CNC-form rule per submission."""
    return validate.cnc_request_errors(_t(spark, tables_dir, "cnc_requests"))


def validate_slot_requests(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """First failing slot-form rule per request, each judged alone against the bookings."""
    return validate.slot_request_errors(_t(spark, tables_dir, "slot_requests"), _t(spark, tables_dir, "slot_bookings"), as_of)


def manual_tickets(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Staff manual-collection forms as completed tickets, refusing forms with an empty field."""
    return validate.manual_tickets(_t(spark, tables_dir, "print_requests"), _t(spark, tables_dir, "cnc_requests"), as_of)


def admit_slots(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Slot requests admitted in arrival order without double booking a cell or a team."""
    judged = admission.admit_slot_requests(
        spark, _t(spark, tables_dir, "slot_requests"), _t(spark, tables_dir, "slot_bookings"), as_of
    )
    return judged.select("seq", "error", "accepted")


def append_accepted(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    provider: str = "local", out_dir: str | None = None) -> DataFrame:
    """Accepted submissions of the three forms as new rows with fresh ids."""
    pr, sr, cr = _request_tables(spark, tables_dir)
    b, s, c = _booking_tables(spark, tables_dir)
    p_new = admission.new_print_rows(pr, validate.print_request_errors(pr), b, as_of, provider)
    c_new = admission.new_cnc_rows(cr, validate.cnc_request_errors(cr), c, as_of, provider)
    s_new = admission.new_slot_rows(admission.admit_slot_requests(spark, sr, s, as_of), s, as_of, provider)
    _write(out_dir, {"bookings": intake.append_rows(b, p_new), "slot_bookings": intake.append_rows(s, s_new),
                     "cnc_bookings": intake.append_rows(c, c_new)})
    cols = admission.APPENDED_COLUMNS
    return p_new.select(*cols).unionByName(s_new.select(*cols)).unionByName(c_new.select(*cols))


def rebuild_bookings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bookings rebuilt from the submission logs, as first stored (the three booking tables with out_dir)."""
    rows, tables = rebuild.rebuild_bookings(spark, *_request_tables(spark, tables_dir))
    _write(out_dir, tables)
    return rows


def refusal_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused submissions per form, week and first failing rule, judged as on arrival."""
    return demand.refusal_reasons(spark, *_request_tables(spark, tables_dir))


def slot_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which weekdays and times are asked for on each machine, and how often they are granted."""
    return demand.slot_demand(spark, _t(spark, tables_dir, "slot_requests"))


def team_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions, refusals and completed jobs per course stream and team."""
    return demand.team_activity(spark, *_request_tables(spark, tables_dir), *_booking_tables(spark, tables_dir))


def print_intake_batch(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Batch form of print_intake."""
    return intake.print_intake(_t(spark, tables_dir, "print_requests"), _t(spark, tables_dir, "bookings"), as_of)["outcomes"]


def cnc_intake_batch(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Batch form of cnc_intake."""
    return intake.cnc_intake(_t(spark, tables_dir, "cnc_requests"), _t(spark, tables_dir, "cnc_bookings"), as_of)["outcomes"]


def slot_intake_batch(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Batch form of slot_intake."""
    return intake.slot_intake(
        spark, _t(spark, tables_dir, "slot_requests"), _t(spark, tables_dir, "slot_bookings"), as_of
    )["outcomes"]


def _run_folder(spark: SparkSession, work_dir: str | None, name: str) -> str:
    return work_dir or f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _intake_stream(spark: SparkSession, tables_dir: str, kind: str, req: str, table: str, as_of: dt.datetime,
                   work_dir: str | None) -> DataFrame:
    base = _run_folder(spark, work_dir, f"{kind}-intake")
    stream_intake.start_intake_stream(
        spark, kind, table_path(tables_dir, req), _t(spark, tables_dir, table), f"{base}/state",
        f"{base}/checkpoint", as_of,
    ).awaitTermination()
    return stream_intake.outcomes(spark, f"{base}/state")


def print_intake(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 work_dir: str | None = None) -> DataFrame:
    """Reads print submissions as a stream; accepted rows and refusals are committed per micro-batch."""
    return _intake_stream(spark, tables_dir, "print", "print_requests", "bookings", as_of, work_dir)


def cnc_intake(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
               work_dir: str | None = None) -> DataFrame:
    """Reads CNC submissions as a stream; accepted rows and refusals are committed per micro-batch."""
    return _intake_stream(spark, tables_dir, "cnc", "cnc_requests", "cnc_bookings", as_of, work_dir)


def slot_intake(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                work_dir: str | None = None) -> DataFrame:
    """Reads slot requests as a stream; expiry, admission and appends are committed per micro-batch."""
    return _intake_stream(spark, tables_dir, "slot", "slot_requests", "slot_bookings", as_of, work_dir)


# ---- commands ----------------------------------------------------------------------------

def _cmds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "commands")


def _apply(out_dir: str | None, table_name: str, result: tuple[DataFrame, DataFrame],
           release_cols: tuple[str, ...] | None = None) -> DataFrame:
    """Outcomes of a command job; with ``out_dir`` also the new table and the files to release."""
    outcomes, new_table = result
    if out_dir is not None:
        tables = {table_name: new_table}
        if release_cols is not None:
            tables[f"{table_name}_release"] = outcomes.filter(F.col(release_cols[0]).isNotNull()).select(
                "seq", "id", *release_cols)
        sinks.write_tables(tables, out_dir)
    return outcomes


def assign_printers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Printer assignment commands applied in seq order (usable printers, active jobs)."""
    return _apply(out_dir, "bookings", transitions.assign_printers(
        _cmds(spark, tables_dir), _t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "printers")))


def start_prints(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Start commands: queued, assigned jobs on usable printers start printing."""
    return _apply(out_dir, "bookings", transitions.start_prints(
        _cmds(spark, tables_dir), _t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "printers")))


_RELEASE = ("release_path", "release_provider")


def complete_prints(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Completion commands on active print jobs, releasing their files."""
    return _apply(out_dir, "bookings",
                  transitions.complete_prints(_cmds(spark, tables_dir), _t(spark, tables_dir, "bookings")), _RELEASE)


def reject_prints(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejection commands with a reason on active print jobs, releasing their files."""
    return _apply(out_dir, "bookings",
                  transitions.reject_prints(_cmds(spark, tables_dir), _t(spark, tables_dir, "bookings")), _RELEASE)


def collect_prints(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collection commands on completed, uncollected print jobs."""
    return _apply(out_dir, "bookings",
                  transitions.collect_prints(_cmds(spark, tables_dir), _t(spark, tables_dir, "bookings")))


def cancel_prints(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Team cancellations delete queued print jobs whose team matches case-blind."""
    return _apply(out_dir, "bookings",
                  transitions.cancel_prints(_cmds(spark, tables_dir), _t(spark, tables_dir, "bookings")), _RELEASE)


def set_printer_status(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Printer status commands; maintenance rejects that printer's active jobs."""
    out = transitions.set_printer_status(_cmds(spark, tables_dir), _t(spark, tables_dir, "printers"),
                                         _t(spark, tables_dir, "bookings"))
    if out_dir is not None:
        sinks.write_tables({
            "printers": out["printers"], "bookings": out["bookings"],
            "bookings_release": out["outcomes"].filter(F.col("release_path").isNotNull()),
        }, out_dir)
    return out["outcomes"]


def _cnc_release(outcomes: DataFrame) -> DataFrame:
    return outcomes.select("seq", "id", F.inline("files")).select(
        "seq", "id", F.col("path").alias("release_path"), F.col("provider").alias("release_provider"))


def _apply_cnc(out_dir: str | None, result: tuple[DataFrame, DataFrame], releases: bool) -> DataFrame:
    outcomes, new_table = result
    if out_dir is not None:
        tables = {"cnc_bookings": new_table}
        if releases:
            tables["cnc_bookings_release"] = _cnc_release(outcomes)
        sinks.write_tables(tables, out_dir)
    return outcomes


def complete_cnc(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Completion commands on queued CNC jobs, releasing their files."""
    return _apply_cnc(out_dir, transitions.complete_cnc(_cmds(spark, tables_dir), _t(spark, tables_dir, "cnc_bookings")), True)


def reject_cnc(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejection commands with a reason on queued CNC jobs, releasing their files."""
    return _apply_cnc(out_dir, transitions.reject_cnc(_cmds(spark, tables_dir), _t(spark, tables_dir, "cnc_bookings")), True)


def collect_cnc(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collection commands on completed CNC jobs."""
    return _apply_cnc(out_dir, transitions.collect_cnc(_cmds(spark, tables_dir), _t(spark, tables_dir, "cnc_bookings")), False)


def complete_slots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Completion commands on booked slots, releasing their files."""
    return _apply(out_dir, "slot_bookings",
                  transitions.complete_slots(_cmds(spark, tables_dir), _t(spark, tables_dir, "slot_bookings")), _RELEASE)


def cancel_slots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Team and staff cancellations of booked slots, releasing their files."""
    return _apply(out_dir, "slot_bookings",
                  transitions.cancel_slots(_cmds(spark, tables_dir), _t(spark, tables_dir, "slot_bookings")), _RELEASE)


def delete_slots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Staff deletions of slots, keeping a row whose file could not be removed."""
    return _apply(out_dir, "slot_bookings", transitions.delete_slots(
        _cmds(spark, tables_dir), _t(spark, tables_dir, "slot_bookings"), _t(spark, tables_dir, "release_results")))


def expire_slots(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 out_dir: str | None = None) -> DataFrame:
    """Ended booked slots of teams that request that machine become cancelled."""
    expired, new_table = transitions.expire_slots(
        _t(spark, tables_dir, "slot_requests"), _t(spark, tables_dir, "slot_bookings"), as_of)
    if out_dir is not None:
        sinks.write_tables({"slot_bookings": new_table,
                            "slot_bookings_release": expired.filter(F.col("release_path").isNotNull())}, out_dir)
    return expired


# ---- exports ---------------------------------------------------------------------------

def export_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All print jobs as CSV lines, newest first (one file written with out_dir)."""
    lines = export.csv_lines(_t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "printers"))
    if out_dir is not None:
        export.write_csv_file(spark, lines, out_dir)
    return lines


def export_json(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The staff queue as JSON objects with every column present (JSON lines with out_path)."""
    report = reports.print_queue_admin(_t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "printers"))
    if out_path is not None:
        export.write_json_lines(report, out_path)
    return export.json_objects(report)


# ---- logs and streams ----------------------------------------------------------------------

def rate_limit_audit(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Reads the request log as a stream (available-now trigger) and returns the clients over a limit."""
    return rate_limits.rate_limit_audit_stream(spark, table_path(tables_dir, "request_log"), work_dir)


def rate_limit_audit_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of rate_limit_audit."""
    return rate_limits.rate_limit_audit(spark, _t(spark, tables_dir, "request_log"))


def live_queue_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of live_queue."""
    return replay.live_queue(
        _cmds(spark, tables_dir), _t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "cnc_bookings"),
        _t(spark, tables_dir, "slot_bookings"), _t(spark, tables_dir, "printers"),
    )


def overdue_alerts_batch(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Batch form of overdue_alerts."""
    return replay.overdue_alerts(
        _cmds(spark, tables_dir), _t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "cnc_bookings"),
        _t(spark, tables_dir, "printers"), as_of,
    )


def _command_stream(spark: SparkSession, tables_dir: str, as_of: dt.datetime, work_dir: str | None) -> str:
    base = _run_folder(spark, work_dir, "commands")
    initial = {n: _t(spark, tables_dir, n) for n in live.STATE_TABLES}
    live.start_command_stream(
        spark, table_path(tables_dir, "commands"), initial, f"{base}/state", f"{base}/checkpoint", as_of
    ).awaitTermination()
    return f"{base}/state"


def live_queue(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Reads commands as a stream and returns the state after the last committed micro-batch."""
    root = _command_stream(spark, tables_dir, DEFAULT_AS_OF, work_dir)
    return live.live_state(spark, root, {n: _t(spark, tables_dir, n) for n in live.STATE_TABLES})


def live_boards(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Reads commands as a stream and returns the public queue, ready and rejected boards."""
    root = _command_stream(spark, tables_dir, DEFAULT_AS_OF, work_dir)
    return live.live_boards(spark, root, {n: _t(spark, tables_dir, n) for n in live.STATE_TABLES})


def overdue_alerts(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   work_dir: str | None = None) -> DataFrame:
    """Reads commands as a stream and returns every completion not collected within 48 hours."""
    return live.alerts(spark, _command_stream(spark, tables_dir, as_of, work_dir), as_of)
