"""Replaying the whole command log over the four state tables, in ``seq`` order.

A row's fate depends on its own commands and, for print jobs, on printer
status at each moment and on maintenance of the printer the job holds at
that moment. Instead of folding each row's commands one by one (which would
put a much-commanded row into one task), the replay is decomposed into
set-at-a-time steps that give the same final state:

* printer status at any moment is the last applied printer command before it
  (printer commands depend on nothing else);
* a print job stays active until its first *exit*: the first completion, the
  first rejection with a reason, the first matching cancellation while still
  queued, or the first maintenance of the printer it holds at that moment;
  each candidate is a ``min`` over commands (map-side combined), and the
  exit is the smallest of them;
* while active, every assignment to a usable printer applies, so the printer
  held at any moment is the target of the last usable assignment before it;
* after completion, only the first collection applies.

Nearest-before and nearest-after lookups use :func:`asof.asof_lookup`.
Intermediate results are checkpointed (to ``spark.checkpoint.dir``) at stage
boundaries: this keeps the plan small and lets a long replay resume from
materialised steps after an executor is lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import ntz
from ..session import checkpoint_dir
from .asof import asof_lookup
from .transitions import ACTIVE, clean_reason, command_log, team_matches

PRINT_ACTIONS = ["assign", "start", "complete", "reject", "collect", "cancel"]
CNC_ACTIONS = ["complete", "reject", "collect"]
SLOT_ACTIONS = ["complete", "cancel", "admin_cancel", "delete"]
BEFORE_ALL = -1
AFTER_ALL = 1 << 62

OUTPUT_COLUMNS = ["kind", "id", "status", "printer_id", "reject_reason", "completed_at", "collected_at"]


def printer_events(commands: DataFrame, printers: DataFrame) -> DataFrame:
    """Applied printer commands: (printer_id, seq, action, reason)."""
    pc = command_log(commands, "printer", ["maintenance", "available"]).withColumn("reason", clean_reason())
    known = printers.select(F.col("id").alias("_pid"))
    applied = pc.join(known, pc["printer_id"] == known["_pid"], "left_semi").filter(
        (F.col("action") == "available") | (F.col("reason") != "")
    )
    return applied.select("printer_id", "seq", "action", "reason")


def _status_at(df: DataFrame, printer_col: str, pos_col: str, events: DataFrame, printers: DataFrame,
               out: str) -> DataFrame:
    """Add ``out``: status of printer ``printer_col`` just before ``pos_col`` (NULL for unknown printers)."""
    ev = events.select(F.col("printer_id").alias(printer_col), "seq", "action")
    looked = asof_lookup(df, ev, [printer_col], pos_col, "seq", ["action"], "_pev", "prev")
    base = printers.select(F.col("id").alias("_bp"), F.col("status").alias("_bstatus"))
    j = looked.join(base, F.col(printer_col) == F.col("_bp"), "left")
    status = F.when(F.col("_bp").isNull(), F.lit(None)).otherwise(F.coalesce(F.col("_pev.action"), F.col("_bstatus")))
    return j.withColumn(out, status).drop("_pev", "_bp", "_bstatus")


def _min_struct(cond: Column, *fields: str) -> Column:
    return F.min(F.when(cond, F.struct(*[F.col(f) for f in fields])))


def replay_prints(commands: DataFrame, bookings: DataFrame, printers: DataFrame) -> dict[str, DataFrame]:
    """Final print jobs and their applied completions (with the collection that followed)."""
    checkpoint_dir(commands.sparkSession)
    events = printer_events(commands, printers)
    jobs = bookings.select(
        F.col("id").alias("job"), F.col("status").alias("o_status"), F.col("printer_id").alias("o_printer"),
        F.col("team").alias("o_team"), F.col("reject_reason").alias("o_reason"),
        F.col("completed_at").alias("o_completed"), F.col("collected_at").alias("o_collected"),
    )
    own = command_log(commands, "print", PRINT_ACTIONS).withColumn("reason", clean_reason())
    # used by four steps below: materialise once instead of scanning and shuffling four times
    own = own.join(jobs, own["id"] == jobs["job"]).drop("id").checkpoint(eager=True)
    act = F.col("action")
    active0 = F.coalesce(F.col("o_status").isin(ACTIVE), F.lit(False))

    # usable assignments (only matter while active)
    assigns = own.filter((act == "assign") & (F.col("printer_id") > 0) & active0).select(
        "job", "seq", F.col("printer_id").alias("target")
    )
    assigns = _status_at(assigns, "target", "seq", events, printers, "_tstatus")
    usable = assigns.filter(F.col("_tstatus").isNotNull() & (F.col("_tstatus") != "maintenance")).select(
        "job", "seq", "target"
    ).checkpoint(eager=True)

    # starts: printer held just before the command must exist and not be in maintenance
    starts = own.filter((act == "start") & (F.col("o_status") == "queued")).select("job", "seq", "o_printer")
    starts = asof_lookup(starts, usable, ["job"], "seq", "seq", ["target"], "_held", "prev")
    starts = starts.withColumn("held", F.coalesce(F.col("_held.target"), F.col("o_printer")))
    starts = _status_at(starts, "held", "seq", events, printers, "_hstatus")
    first_start = starts.filter(F.col("_hstatus").isNotNull() & (F.col("_hstatus") != "maintenance")).groupBy(
        "job").agg(F.min("seq").alias("start_seq")).checkpoint(eager=True)

    # exits from the active state
    own_s = own.join(first_start, "job", "left")
    team_ok = team_matches(F.col("team"), F.col("o_team"))
    cancel_ok = (act == "cancel") & (F.col("o_status") == "queued") & team_ok & (
        F.col("start_seq").isNull() | (F.col("seq") < F.col("start_seq")))
    exits = own_s.filter(active0).groupBy("job").agg(
        _min_struct(act == "complete", "seq", "ts").alias("x_complete"),
        _min_struct((act == "reject") & (F.col("reason") != ""), "seq", "reason").alias("x_reject"),
        _min_struct(cancel_ok, "seq").alias("x_cancel"),
    )

    # maintenance of the printer held during each run between usable assignments
    runs = jobs.filter(active0).select("job", F.lit(BEFORE_ALL).cast("long").alias("pos"),
                                       F.col("o_printer").alias("held")).unionByName(
        usable.select("job", F.col("seq").alias("pos"), F.col("target").alias("held"))
    )
    runs = asof_lookup(runs, usable, ["job"], "pos", "seq", [], "_end", "next")
    maint = events.filter(F.col("action") == "maintenance").select(F.col("printer_id").alias("held"), "seq", "reason")
    # all jobs that a printer held from the start share its first maintenance, so they need no look at its events
    first_maint = maint.groupBy("held").agg(F.min(F.struct(F.col("seq").alias("pos"), "reason")).alias("_m"))
    held_first = runs.filter(F.col("pos") == BEFORE_ALL).join(first_maint, "held")
    later = runs.filter((F.col("pos") != BEFORE_ALL) & F.col("held").isNotNull())
    runs = asof_lookup(later, maint, ["held"], "pos", "seq", ["reason"], "_m", "next").unionByName(held_first)
    hits = runs.filter(F.col("_m").isNotNull() & (F.col("_end").isNull() | (F.col("_m.pos") < F.col("_end.pos"))))
    x_maint = hits.groupBy("job").agg(F.min(F.struct(F.col("_m.pos").alias("seq"), F.col("_m.reason").alias("reason")))
                                      .alias("x_maint")).checkpoint(eager=True)

    state = jobs.join(exits, "job", "left").join(x_maint, "job", "left").join(first_start, "job", "left")
    pos = {k: F.coalesce(F.col(f"{k}.seq"), F.lit(AFTER_ALL)) for k in ("x_complete", "x_reject", "x_cancel", "x_maint")}
    exit_pos = F.least(*pos.values())
    state = state.withColumn("exit_pos", F.when(active0, exit_pos)).withColumn(
        "exit_kind",
        F.when(~active0 | (F.col("exit_pos") == AFTER_ALL), F.lit(None))
        .when(pos["x_complete"] == F.col("exit_pos"), F.lit("complete"))
        .when(pos["x_reject"] == F.col("exit_pos"), F.lit("reject"))
        .when(pos["x_cancel"] == F.col("exit_pos"), F.lit("cancel"))
        .otherwise(F.lit("maintenance")),
    )

    # printer held at the end: last usable assignment before the exit
    state = state.withColumn("_until", F.when(active0, F.col("exit_pos"))).checkpoint(eager=True)
    state = asof_lookup(state, usable, ["job"], "_until", "seq", ["target"], "_last", "prev").checkpoint(eager=True)

    # collection: first after the completion (or any, for jobs already completed)
    collects = own.filter(act == "collect").select("job", "seq", "ts")
    state = state.withColumn(
        "_collect_from",
        F.when(F.col("exit_kind") == "complete", F.col("x_complete.seq"))
        .when((F.col("o_status") == "completed") & F.col("o_collected").isNull(), F.lit(BEFORE_ALL)),
    )
    state = asof_lookup(state, collects, ["job"], "_collect_from", "seq", ["ts"], "_col", "next")

    k = F.col("exit_kind")
    status = (
        F.when(k == "complete", F.lit("completed"))
        .when(k.isin("reject", "maintenance"), F.lit("rejected"))
        .when(active0 & F.col("start_seq").isNotNull(), F.lit("printing"))
        .otherwise(F.col("o_status"))
    )
    reason = (
        F.when(k == "reject", F.col("x_reject.reason"))
        .when(k == "maintenance", F.col("x_maint.reason"))
        .otherwise(F.col("o_reason"))
    )
    completed_at = F.when(k == "complete", F.col("x_complete.ts")).otherwise(F.col("o_completed"))
    collect_ok = F.col("_collect_from").isNotNull() & F.col("o_collected").isNull()
    collected_at = F.when(collect_ok & F.col("_col").isNotNull(), F.col("_col.ts")).otherwise(F.col("o_collected"))
    final = state.filter(~F.coalesce(k == "cancel", F.lit(False))).select(
        F.lit("print").alias("kind"), F.col("job").alias("id"), status.alias("status"),
        F.when(active0, F.coalesce(F.col("_last.target"), F.col("o_printer"))).otherwise(F.col("o_printer"))
        .alias("printer_id"),
        reason.alias("reject_reason"), completed_at.alias("completed_at"), collected_at.alias("collected_at"),
    )
    completions = state.filter(k == "complete").select(
        F.lit("print").alias("kind"), F.col("job").alias("id"), F.col("x_complete.seq").alias("seq"),
        F.col("x_complete.ts").alias("completed_at"),
        F.when(F.col("o_collected").isNull(), F.col("_col.ts")).alias("collected_ts"),
    )
    return {"final": final, "completions": completions}


def replay_cnc(commands: DataFrame, cnc: DataFrame) -> dict[str, DataFrame]:
    jobs = cnc.select(
        F.col("id").alias("job"), F.col("status").alias("o_status"), F.col("reject_reason").alias("o_reason"),
        F.col("completed_at").alias("o_completed"), F.col("collected_at").alias("o_collected"),
    )
    own = command_log(commands, "cnc", CNC_ACTIONS).withColumn("reason", clean_reason())
    own = own.join(jobs, own["id"] == jobs["job"]).drop("id")
    act = F.col("action")
    queued = F.coalesce(F.col("o_status") == "queued", F.lit(False))
    exits = own.filter(queued).groupBy("job").agg(
        _min_struct(act == "complete", "seq", "ts").alias("x_complete"),
        _min_struct((act == "reject") & (F.col("reason") != ""), "seq", "reason").alias("x_reject"),
    )
    state = jobs.join(exits, "job", "left")
    pc = F.coalesce(F.col("x_complete.seq"), F.lit(AFTER_ALL))
    pr = F.coalesce(F.col("x_reject.seq"), F.lit(AFTER_ALL))
    kind = F.when(~queued, F.lit(None)).when((pc < pr), F.lit("complete")).when(pr < pc, F.lit("reject"))
    state = state.withColumn("exit_kind", kind).withColumn(
        "_collect_from",
        F.when(F.col("exit_kind") == "complete", F.col("x_complete.seq"))
        .when(F.col("o_status") == "completed", F.lit(BEFORE_ALL)),
    )
    collects = own.filter(act == "collect").select("job", "seq", "ts")
    state = asof_lookup(state, collects, ["job"], "_collect_from", "seq", ["ts"], "_col", "next")
    k = F.col("exit_kind")
    collected = F.col("_col").isNotNull()
    status = (
        F.when(collected, F.lit("collected"))
        .when(k == "complete", F.lit("completed"))
        .when(k == "reject", F.lit("rejected"))
        .otherwise(F.col("o_status"))
    )
    final = state.select(
        F.lit("cnc").alias("kind"), F.col("job").alias("id"), status.alias("status"),
        F.lit(None).cast("long").alias("printer_id"),
        F.when(k == "reject", F.col("x_reject.reason")).otherwise(F.col("o_reason")).alias("reject_reason"),
        F.when(k == "complete", F.col("x_complete.ts")).otherwise(F.col("o_completed")).alias("completed_at"),
        F.when(collected, F.col("_col.ts")).otherwise(F.col("o_collected")).alias("collected_at"),
    )
    completions = state.filter(k == "complete").select(
        F.lit("cnc").alias("kind"), F.col("job").alias("id"), F.col("x_complete.seq").alias("seq"),
        F.col("x_complete.ts").alias("completed_at"), F.col("_col.ts").alias("collected_ts"),
    )
    return {"final": final, "completions": completions}


def replay_slots(commands: DataFrame, slots: DataFrame) -> DataFrame:
    jobs = slots.select(F.col("id").alias("job"), F.col("status").alias("o_status"), F.col("team").alias("o_team"),
                        F.col("file_path").alias("o_file"))
    own = command_log(commands, "slot", SLOT_ACTIONS)
    own = own.join(jobs, own["id"] == jobs["job"]).drop("id")
    act = F.col("action")
    change_ok = (F.col("o_status") == "booked") & (
        (act == "complete") | (act == "admin_cancel") | ((act == "cancel") & team_matches(F.col("team"), F.col("o_team")))
    )
    per = own.groupBy("job").agg(
        _min_struct(change_ok, "seq", "action").alias("x_change"),
        F.count_if((act == "delete") & F.col("o_file").isNull()).alias("n_delete"),
    )
    state = jobs.join(per, "job", "left")
    status = (
        F.when(F.col("x_change.action") == "complete", F.lit("completed"))
        .when(F.col("x_change").isNotNull(), F.lit("cancelled"))
        .otherwise(F.col("o_status"))
    )
    return state.filter(F.coalesce(F.col("n_delete"), F.lit(0)) == 0).select(
        F.lit("slot").alias("kind"), F.col("job").alias("id"), status.alias("status"),
        F.lit(None).cast("long").alias("printer_id"), F.lit(None).cast("string").alias("reject_reason"),
        F.lit(None).cast("timestamp_ntz").alias("completed_at"), F.lit(None).cast("timestamp_ntz").alias("collected_at"),
    )


def replay_all(commands: DataFrame, bookings: DataFrame, cnc: DataFrame, slots: DataFrame,
               printers: DataFrame) -> dict[str, DataFrame]:
    """Final states and applied completions of one replay, each step computed once."""
    p = replay_prints(commands, bookings, printers)
    c = replay_cnc(commands, cnc)
    s = replay_slots(commands, slots)
    final = p["final"].select(*OUTPUT_COLUMNS).unionByName(c["final"].select(*OUTPUT_COLUMNS)).unionByName(
        s.select(*OUTPUT_COLUMNS))
    return {
        "final": final,
        "completions": p["completions"].unionByName(c["completions"]),
        "printers": final_printers(commands, printers),
    }


def live_queue(commands: DataFrame, bookings: DataFrame, cnc: DataFrame, slots: DataFrame,
               printers: DataFrame) -> DataFrame:
    """Final state of every remaining print job, CNC job and slot after replaying all commands."""
    return replay_all(commands, bookings, cnc, slots, printers)["final"]


def apply_final(table: DataFrame, final: DataFrame, kind: str) -> DataFrame:
    """The table after a replay: deleted rows gone, replayed columns taken from ``final``."""
    cols = [c for c in ("status", "printer_id", "reject_reason", "completed_at", "collected_at") if c in table.columns]
    f = final.filter(F.col("kind") == kind).select(F.col("id").alias("_fid"), *[F.col(c).alias(f"_f_{c}") for c in cols])
    j = table.join(f, table["id"] == f["_fid"])
    return j.select(*[F.col(f"_f_{c}").cast(table.schema[c].dataType).alias(c) if c in cols else table[c]
                      for c in table.columns])


def final_printers(commands: DataFrame, printers: DataFrame) -> DataFrame:
    """Printers with the status of their last applied status command."""
    last = printer_events(commands, printers).groupBy("printer_id").agg(F.max_by("action", "seq").alias("_s"))
    return printers.join(last, printers["id"] == last["printer_id"], "left").select(
        *[F.coalesce(F.col("_s"), printers["status"]).alias("status") if c == "status" else printers[c]
          for c in printers.columns]
    )


def overdue_alerts(commands: DataFrame, bookings: DataFrame, cnc: DataFrame, printers: DataFrame,
                   as_of: dt.datetime) -> DataFrame:
    """Applied completions not followed by an applied collection within 48 hours (due at or before as_of)."""
    comp = replay_prints(commands, bookings, printers)["completions"].unionByName(replay_cnc(commands, cnc)["completions"])
    return alerts_from_completions(comp, as_of)


def alerts_from_completions(comp: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Completions due (48 hours later) at or before ``as_of`` with no collection by then."""
    due = F.timestamp_add("HOUR", F.lit(48), F.col("completed_at"))
    late = comp.withColumn("due_at", due).filter(
        (F.col("due_at") <= ntz(as_of))
        & (F.col("collected_ts").isNull() | (F.col("collected_ts") > F.col("due_at")))
    )
    return late.select("kind", "id", "completed_at", "due_at", "seq")
