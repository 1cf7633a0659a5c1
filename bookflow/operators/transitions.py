"""Command-driven state changes of print jobs, CNC jobs, slots and printers.

Commands arrive in a log with an arrival ``seq``; a row delivered twice
(same ``seq``) counts once. Applied one at a time, a command changes its row
only when its guard holds against the row's state *at that moment*. For each
single action this has a set-at-a-time form:

* actions that move a row out of the state their guard needs (complete,
  reject, collect, start, cancel, delete) apply at most once per row: the
  first command (by ``seq``) whose guard holds on the original state wins,
  and every later one sees the changed row and fails;
* actions that keep the guard true (printer assignment, printer status)
  apply whenever their guard holds, and the last applied one sets the value.

"First per row" is a map-side-combined ``min(seq)`` per id joined back by id,
never a window over a possibly hot id. Release lists name the files of rows
that changed, with their provider ('local' when empty).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import provider_or_local, trim_ws, utf16_prefix
from ..functions.timefmt import ntz
from ..sources.tables import CNC_PARTS

ACTIVE = ["queued", "printing"]
REASON_MAX = 500


def command_log(commands: DataFrame, kind: str, actions: list[str]) -> DataFrame:
    """Commands of one kind and action set, each ``seq`` once."""
    return commands.filter((F.col("kind") == kind) & F.col("action").isin(actions)).dropDuplicates(["seq"])


def clean_reason(c: Column | str = "reason") -> Column:
    """Reason trimmed (NULL reads as '') and cut to 500 UTF-16 units."""
    return utf16_prefix(F.coalesce(trim_ws(c), F.lit("")), REASON_MAX)


def _against(cmds: DataFrame, table: DataFrame, cols: list[str]) -> DataFrame:
    """Commands with the target row's current columns prefixed 't_' (t_exists false when absent)."""
    t = table.select(F.col("id").alias("_tid"), F.lit(True).alias("t_exists"), *[F.col(c).alias(f"t_{c}") for c in cols])
    return cmds.join(t, cmds["id"] == t["_tid"], "left").drop("_tid").fillna(False, ["t_exists"])


def first_applying(judged: DataFrame, guard: Column) -> DataFrame:
    """Mark ``applied`` on the first command per id whose guard holds."""
    g = judged.withColumn("_ok", F.coalesce(guard, F.lit(False)))
    firsts = g.filter("_ok").groupBy(F.col("id").alias("_fid")).agg(F.min("seq").alias("_first"))
    return (
        g.join(firsts, g["id"] == firsts["_fid"], "left")
        .withColumn("applied", F.coalesce(F.col("seq") == F.col("_first"), F.lit(False)))
        .drop("_ok", "_fid", "_first")
    )


def _release(path: str = "t_file_path", provider: str = "t_storage_provider") -> list[Column]:
    has = F.col("applied") & F.col(path).isNotNull()
    return [
        F.when(has, F.col(path)).alias("release_path"),
        F.when(has, provider_or_local(provider)).alias("release_provider"),
    ]


def _update(table: DataFrame, applied: DataFrame, sets: dict[str, Column]) -> DataFrame:
    """New table: rows with an applied command take the new values (one applied command per id)."""
    a = applied.filter("applied").select(F.col("id").alias("_aid"), *[v.alias(f"_new_{k}") for k, v in sets.items()])
    j = table.join(a, table["id"] == a["_aid"], "left")
    hit = F.col("_aid").isNotNull()
    return j.select(*[
        (F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c)
         if c in sets else F.col(c))
        for c in table.columns
    ])


def _delete(table: DataFrame, applied: DataFrame) -> DataFrame:
    gone = applied.filter("applied").select(F.col("id").alias("_did"))
    return table.join(gone, table["id"] == gone["_did"], "left_anti")


# ---- print jobs ---------------------------------------------------------------------

def assign_printers(commands: DataFrame, bookings: DataFrame, printers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(outcomes, new bookings). Every command with a usable printer on an active job applies."""
    cmds = command_log(commands, "print", ["assign"]).withColumnRenamed("printer_id", "cmd_printer")
    judged = _against(cmds, bookings, ["status"])
    usable = printers.filter(F.coalesce(F.col("status") != "maintenance", F.lit(True))).select(
        F.col("id").alias("_pid"), F.lit(True).alias("_usable")
    )
    judged = judged.join(usable, judged["cmd_printer"] == usable["_pid"], "left").drop("_pid")
    guard = (F.col("cmd_printer") > 0) & F.coalesce(F.col("_usable"), F.lit(False)) & F.col("t_exists") & F.col(
        "t_status").isin(ACTIVE)
    out = judged.withColumn("applied", F.coalesce(guard, F.lit(False)))
    last = out.filter("applied").groupBy("id").agg(F.max_by("cmd_printer", "seq").alias("_last")).withColumn(
        "applied", F.lit(True)
    )
    new = _update(bookings, last, {"printer_id": F.col("_last")})
    return out.select("seq", "id", "applied", F.col("cmd_printer").alias("printer_id")), new


def start_prints(commands: DataFrame, bookings: DataFrame, printers: DataFrame) -> tuple[DataFrame, DataFrame]:
    cmds = command_log(commands, "print", ["start"]).drop("printer_id")
    judged = _against(cmds, bookings, ["status", "printer_id"])
    usable = printers.filter(F.coalesce(F.col("status") != "maintenance", F.lit(True))).select(
        F.col("id").alias("_pid"), F.lit(True).alias("_usable")
    )
    judged = judged.join(usable, judged["t_printer_id"] == usable["_pid"], "left").drop("_pid")
    guard = F.col("t_exists") & (F.col("t_status") == "queued") & F.coalesce(F.col("_usable"), F.lit(False))
    out = first_applying(judged, guard)
    new = _update(bookings, out, {"status": F.lit("printing")})
    return out.select("seq", "id", "applied"), new


def complete_prints(commands: DataFrame, bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    cmds = command_log(commands, "print", ["complete"])
    judged = _against(cmds, bookings, ["status", "file_path", "storage_provider"])
    out = first_applying(judged, F.col("t_exists") & F.col("t_status").isin(ACTIVE))
    new = _update(bookings, out, {"status": F.lit("completed"), "completed_at": F.col("ts")})
    return out.select("seq", "id", "applied", *_release()), new


def reject_prints(commands: DataFrame, bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    cmds = command_log(commands, "print", ["reject"]).withColumn("_reason", clean_reason())
    judged = _against(cmds, bookings, ["status", "file_path", "storage_provider"])
    out = first_applying(judged, (F.col("_reason") != "") & F.col("t_exists") & F.col("t_status").isin(ACTIVE))
    new = _update(bookings, out, {"status": F.lit("rejected"), "reject_reason": F.col("_reason")})
    return out.select(
        "seq", "id", "applied", F.when(F.col("applied"), F.col("_reason")).alias("reject_reason"), *_release()
    ), new


def collect_prints(commands: DataFrame, bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    cmds = command_log(commands, "print", ["collect"])
    judged = _against(cmds, bookings, ["status", "collected_at"])
    out = first_applying(judged, F.col("t_exists") & (F.col("t_status") == "completed") & F.col("t_collected_at").isNull())
    new = _update(bookings, out, {"collected_at": F.col("ts")})
    return out.select("seq", "id", "applied"), new


def team_matches(command_team: Column, stored_team: Column) -> Column:
    """Trimmed command team is non-empty and equals the stored team case-blind (stored one untrimmed)."""
    t = F.coalesce(trim_ws(command_team), F.lit(""))
    return (t != "") & (F.lower(t) == F.lower(stored_team))


def cancel_prints(commands: DataFrame, bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    cmds = command_log(commands, "print", ["cancel"])
    judged = _against(cmds, bookings, ["status", "team", "file_path", "storage_provider"])
    guard = F.col("t_exists") & (F.col("t_status") == "queued") & team_matches(F.col("team"), F.col("t_team"))
    out = first_applying(judged, guard)
    return out.select("seq", "id", "applied", *_release()), _delete(bookings, out)


def set_printer_status(commands: DataFrame, printers: DataFrame, bookings: DataFrame) -> dict[str, DataFrame]:
    """Printer status commands; the first applied maintenance per printer rejects its active jobs."""
    cmds = command_log(commands, "printer", ["maintenance", "available"]).withColumn("_reason", clean_reason())
    known = printers.select(F.col("id").alias("_pid"), F.lit(True).alias("_known"))
    judged = cmds.join(known, cmds["printer_id"] == known["_pid"], "left").drop("_pid")
    guard = F.coalesce(F.col("_known"), F.lit(False)) & ((F.col("action") == "available") | (F.col("_reason") != ""))
    out = judged.withColumn("applied", guard)
    first_maint = out.filter(F.col("applied") & (F.col("action") == "maintenance")).groupBy("printer_id").agg(
        F.min_by(F.struct("seq", "_reason"), "seq").alias("_m")
    ).select(F.col("printer_id").alias("_mp"), F.col("_m.seq").alias("_mseq"), F.col("_m._reason").alias("_mreason"))
    jobs = bookings.filter(F.col("status").isin(ACTIVE)).join(
        first_maint, F.col("printer_id") == F.col("_mp")
    )
    job_rows = jobs.select(
        F.col("_mseq").alias("seq"), "printer_id", F.lit(True).alias("applied"), F.col("id").alias("job_id"),
        F.col("file_path").alias("release_path"),
        F.when(F.col("file_path").isNotNull(), provider_or_local("storage_provider")).alias("release_provider"),
    )
    own_rows = out.select(
        "seq", "printer_id", "applied", F.lit(None).cast("long").alias("job_id"),
        F.lit(None).cast("string").alias("release_path"), F.lit(None).cast("string").alias("release_provider"),
    )
    last = out.filter("applied").groupBy("printer_id").agg(F.max_by("action", "seq").alias("_status"))
    new_printers = printers.join(last, printers["id"] == last["printer_id"], "left").select(
        *[F.coalesce(F.col("_status"), F.col("status")).alias("status") if c == "status" else printers[c]
          for c in printers.columns]
    )
    rejected = jobs.select(F.col("id"), F.lit(True).alias("applied"), F.col("_mreason").alias("_r"))
    new_bookings = _update(bookings, rejected, {"status": F.lit("rejected"), "reject_reason": F.col("_r")})
    return {"outcomes": own_rows.unionByName(job_rows), "printers": new_printers, "bookings": new_bookings}


# ---- CNC jobs -------------------------------------------------------------------------

def _cnc_files() -> Column:
    prov = provider_or_local("t_storage_provider")
    arr = F.array(*[F.struct(F.col(f"t_{p}_file_path").alias("path"), prov.alias("provider")) for p in CNC_PARTS])
    files = F.filter(arr, lambda x: x["path"].isNotNull())
    empty = F.array().cast("array<struct<path:string,provider:string>>")
    return F.when(F.col("applied"), files).otherwise(empty).alias("files")


CNC_FILE_COLS = [f"{p}_file_path" for p in CNC_PARTS] + ["storage_provider"]


def complete_cnc(commands: DataFrame, cnc: DataFrame) -> tuple[DataFrame, DataFrame]:
    cmds = command_log(commands, "cnc", ["complete"])
    judged = _against(cmds, cnc, ["status", *CNC_FILE_COLS])
    out = first_applying(judged, F.col("t_exists") & (F.col("t_status") == "queued"))
    new = _update(cnc, out, {"status": F.lit("completed"), "completed_at": F.col("ts")})
    return out.select("seq", "id", "applied", _cnc_files()), new


def reject_cnc(commands: DataFrame, cnc: DataFrame) -> tuple[DataFrame, DataFrame]:
    cmds = command_log(commands, "cnc", ["reject"]).withColumn("_reason", clean_reason())
    judged = _against(cmds, cnc, ["status", *CNC_FILE_COLS])
    out = first_applying(judged, (F.col("_reason") != "") & F.col("t_exists") & (F.col("t_status") == "queued"))
    new = _update(cnc, out, {"status": F.lit("rejected"), "reject_reason": F.col("_reason")})
    return out.select(
        "seq", "id", "applied", F.when(F.col("applied"), F.col("_reason")).alias("reject_reason"), _cnc_files()
    ), new


def collect_cnc(commands: DataFrame, cnc: DataFrame) -> tuple[DataFrame, DataFrame]:
    cmds = command_log(commands, "cnc", ["collect"])
    judged = _against(cmds, cnc, ["status"])
    out = first_applying(judged, F.col("t_exists") & (F.col("t_status") == "completed"))
    new = _update(cnc, out, {"status": F.lit("collected"), "collected_at": F.col("ts")})
    return out.select("seq", "id", "applied"), new


# ---- slots ------------------------------------------------------------------------------

def complete_slots(commands: DataFrame, slots: DataFrame) -> tuple[DataFrame, DataFrame]:
    cmds = command_log(commands, "slot", ["complete"])
    judged = _against(cmds, slots, ["status", "file_path", "storage_provider"])
    out = first_applying(judged, F.col("t_exists") & (F.col("t_status") == "booked"))
    return out.select("seq", "id", "applied", *_release()), _update(slots, out, {"status": F.lit("completed")})


def cancel_slots(commands: DataFrame, slots: DataFrame) -> tuple[DataFrame, DataFrame]:
    cmds = command_log(commands, "slot", ["cancel", "admin_cancel"])
    judged = _against(cmds, slots, ["status", "team", "file_path", "storage_provider"])
    team_ok = (F.col("action") == "admin_cancel") | team_matches(F.col("team"), F.col("t_team"))
    out = first_applying(judged, F.col("t_exists") & (F.col("t_status") == "booked") & team_ok)
    return out.select("seq", "id", "applied", *_release()), _update(slots, out, {"status": F.lit("cancelled")})


def file_removed_flags(table: DataFrame, results: DataFrame | None) -> DataFrame:
    """id -> whether the row's file counts as removed in the removal results."""
    if results is None:
        return table.select("id", F.lit(False).alias("_removed"))
    done = results.filter(F.col("removed")).select(
        F.col("file_path").alias("_rp"), provider_or_local("storage_provider").alias("_rs")
    ).distinct()
    j = table.join(done, (table["file_path"] == done["_rp"]) & (provider_or_local(table["storage_provider"]) == done["_rs"]), "left")
    return j.select("id", F.col("_rp").isNotNull().alias("_removed"))


def delete_slots(commands: DataFrame, slots: DataFrame, results: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    cmds = command_log(commands, "slot", ["delete"])
    state = slots.join(file_removed_flags(slots, results), "id")
    judged = _against(cmds, state, ["file_path", "_removed"])
    out = first_applying(judged, F.col("t_exists") & (F.col("t_file_path").isNull() | F.col("t__removed")))
    return out.select("seq", "id", "applied"), _delete(slots, out)


def expire_slots(requests: DataFrame, slots: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Ended booked slots of teams that submit a slot request for that machine become cancelled."""
    from .validate import slot_request_fields

    asking = slot_request_fields(requests, as_of).filter(F.col("pre_error").isNull()).select(
        "resource_type", "k_stream", "k_team"
    ).distinct()
    end = F.timestamp_add("MINUTE", F.col("slot_minute") + 15, F.col("slot_date").cast("timestamp_ntz"))
    ended = slots.filter((F.col("status") == "booked") & (end <= ntz(as_of))).withColumn(
        "k_stream", F.lower("timetable_stream")
    ).withColumn("k_team", F.lower("team"))
    hit = ended.join(asking, ["resource_type", "k_stream", "k_team"], "left_semi")
    out = hit.select(
        "id", F.col("file_path").alias("release_path"),
        F.when(F.col("file_path").isNotNull(), provider_or_local("storage_provider")).alias("release_provider"),
    )
    new = _update(slots, hit.select("id", F.lit(True).alias("applied")), {"status": F.lit("cancelled")})
    return out, new



# Reference SQL (DuckDB dialect) over tables registered under their own names.

_ONCE = "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS _r FROM commands) WHERE _r = 1"


def _first_applying_sql(kind: str, actions: str, table: str, guard: str, extra: str = "") -> str:
    return f"""
WITH c AS ({_ONCE}),
j AS (
  SELECT c.seq, c.id, c.ts, c.printer_id AS cmd_printer, c.action, t.*, ({guard}) AS ok
  FROM c LEFT JOIN {table} t ON t.id = c.id
  WHERE c.kind = '{kind}' AND c.action IN ({actions})
),
f AS (SELECT id, min(seq) AS first FROM j WHERE ok GROUP BY id)
SELECT j.seq, j.id, coalesce(j.seq = f.first, false) AS applied{extra}
FROM j LEFT JOIN f ON f.id = j.id
"""


_RELEASE_SQL = (", CASE WHEN coalesce(j.seq = f.first, false) AND j.file_path IS NOT NULL THEN j.file_path END AS release_path"
                ", CASE WHEN coalesce(j.seq = f.first, false) AND j.file_path IS NOT NULL"
                " THEN coalesce(nullif(j.storage_provider, ''), 'local') END AS release_provider")

COMPLETE_PRINTS_SQL = _first_applying_sql(
    "print", "'complete'", "bookings", "t.status IN ('queued', 'printing')", _RELEASE_SQL)
COLLECT_PRINTS_SQL = _first_applying_sql(
    "print", "'collect'", "bookings", "t.status = 'completed' AND t.collected_at IS NULL")
COLLECT_CNC_SQL = _first_applying_sql("cnc", "'collect'", "cnc_bookings", "t.status = 'completed'")
COMPLETE_SLOTS_SQL = _first_applying_sql("slot", "'complete'", "slot_bookings", "t.status = 'booked'", _RELEASE_SQL)
START_PRINTS_SQL = f"""
WITH c AS ({_ONCE}),
j AS (
  SELECT c.seq, c.id, (t.status = 'queued' AND p.id IS NOT NULL AND p.status IS DISTINCT FROM 'maintenance') AS ok
  FROM c LEFT JOIN bookings t ON t.id = c.id LEFT JOIN printers p ON p.id = t.printer_id
  WHERE c.kind = 'print' AND c.action = 'start'
),
f AS (SELECT id, min(seq) AS first FROM j WHERE ok GROUP BY id)
SELECT j.seq, j.id, coalesce(j.seq = f.first, false) AS applied FROM j LEFT JOIN f ON f.id = j.id
"""
ASSIGN_PRINTERS_SQL = f"""
WITH c AS ({_ONCE})
SELECT c.seq, c.id,
       coalesce(c.printer_id > 0 AND p.id IS NOT NULL AND p.status IS DISTINCT FROM 'maintenance'
                AND t.status IN ('queued', 'printing'), false) AS applied,
       c.printer_id
FROM c LEFT JOIN bookings t ON t.id = c.id LEFT JOIN printers p ON p.id = c.printer_id
WHERE c.kind = 'print' AND c.action = 'assign'
"""
DELETE_SLOTS_SQL = f"""
WITH c AS ({_ONCE}),
done AS (SELECT DISTINCT file_path, coalesce(nullif(storage_provider, ''), 'local') AS sp FROM release_results WHERE removed),
j AS (
  SELECT c.seq, c.id,
         (t.id IS NOT NULL AND (t.file_path IS NULL OR d.file_path IS NOT NULL)) AS ok
  FROM c LEFT JOIN slot_bookings t ON t.id = c.id
  LEFT JOIN done d ON d.file_path = t.file_path AND d.sp = coalesce(nullif(t.storage_provider, ''), 'local')
  WHERE c.kind = 'slot' AND c.action = 'delete'
),
f AS (SELECT id, min(seq) AS first FROM j WHERE ok GROUP BY id)
SELECT j.seq, j.id, coalesce(j.seq = f.first, false) AS applied FROM j LEFT JOIN f ON f.id = j.id
"""

_TEAM_SQL = r"regexp_replace(c.team, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')"
_TEAM_OK_SQL = f"(coalesce({_TEAM_SQL}, '') <> '' AND lower({_TEAM_SQL}) = lower(t.team))"

CANCEL_PRINTS_SQL = _first_applying_sql(
    "print", "'cancel'", "bookings", f"t.status = 'queued' AND {_TEAM_OK_SQL}", _RELEASE_SQL)
CANCEL_SLOTS_SQL = _first_applying_sql(
    "slot", "'cancel', 'admin_cancel'", "slot_bookings",
    f"t.status = 'booked' AND (c.action = 'admin_cancel' OR {_TEAM_OK_SQL})", _RELEASE_SQL)

_REASON_SQL = "left(coalesce(regexp_replace(c.reason, '^" + r"[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]" + "+|" + r"[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]" + "+$', '', 'g'), ''), 500)"
REJECT_PRINTS_SQL = f"""
WITH c AS ({_ONCE}),
j AS (
  SELECT c.seq, c.id, {_REASON_SQL} AS reason, t.file_path, t.storage_provider,
         ({_REASON_SQL} <> '' AND t.status IN ('queued', 'printing')) AS ok
  FROM c LEFT JOIN bookings t ON t.id = c.id
  WHERE c.kind = 'print' AND c.action = 'reject'
),
f AS (SELECT id, min(seq) AS first FROM j WHERE ok GROUP BY id)
SELECT j.seq, j.id, coalesce(j.seq = f.first, false) AS applied,
       CASE WHEN coalesce(j.seq = f.first, false) THEN j.reason END AS reject_reason{_RELEASE_SQL}
FROM j LEFT JOIN f ON f.id = j.id
"""

SET_PRINTER_STATUS_SQL = f"""
WITH c AS ({_ONCE}),
a AS (
  SELECT c.seq, c.printer_id, c.action,
         (p.id IS NOT NULL AND (c.action = 'available' OR {_REASON_SQL} <> '')) AS applied
  FROM c LEFT JOIN printers p ON p.id = c.printer_id
  WHERE c.kind = 'printer' AND c.action IN ('maintenance', 'available')
),
fm AS (SELECT printer_id, min(seq) AS seq FROM a WHERE applied AND action = 'maintenance' GROUP BY printer_id)
SELECT seq, printer_id, applied, CAST(NULL AS BIGINT) AS job_id, CAST(NULL AS VARCHAR) AS release_path,
       CAST(NULL AS VARCHAR) AS release_provider
FROM a
UNION ALL
SELECT fm.seq, b.printer_id, true, b.id, b.file_path,
       CASE WHEN b.file_path IS NOT NULL THEN coalesce(nullif(b.storage_provider, ''), 'local') END
FROM fm JOIN bookings b ON b.printer_id = fm.printer_id
WHERE b.status IN ('queued', 'printing')
"""
