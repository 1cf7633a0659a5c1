"""The command stream: keep job, slot and printer state current, and raise overdue alerts.

Commands are read from an append-only Parquet folder. The tables they act on
are never rewritten. Each micro-batch replays its commands, in ``seq`` order,
for the jobs that they can reach, and commits one row for every job, slot or
printer that came out changed (see :mod:`.state`). The current state is the
tables as given with the newest change of each row. Now and then a batch also
commits the newest change of every row so far, so that readers open few files.

A command issued before one that arrived earlier is applied all the same,
however old it is, and listed as out of order. The ``seq`` of applied commands
and the completions are written in order, of ``seq`` and of the day on which
they fall due: a batch that looks for copies, or for what is due now, skips all
files and row groups outside its range.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ..functions.timefmt import ntz
from ..operators import replay, reports
from ..operators.transitions import ACTIVE
from ..session import checkpoint_dir
from ..sources.tables import COMMANDS
from . import state
from .sources import read_parquet_stream

#: Positions of the command order that one window task looks at.
SEQ_BUCKET = 65_536
ALERT_LATENESS = dt.timedelta(hours=4)
COMPACT_EVERY = 20  # batches
STATE_TABLES = ("bookings", "cnc_bookings", "slot_bookings", "printers")
KINDS = {"bookings": "print", "cnc_bookings": "cnc", "slot_bookings": "slot", "printers": "printer"}
MUTABLE = ["status", "printer_id", "reject_reason", "completed_at", "collected_at"]
BOARD = ("board struct<board: string, timetable_stream: string, team: string, project: string, printer_label: string, "
         "reject_reason: string, shown_at: timestamp_ntz, due_at: timestamp_ntz>")
CHANGES_SCHEMA = ("kind string, id bigint, status string, printer_id bigint, reject_reason string, "
                  f"completed_at timestamp_ntz, collected_at timestamp_ntz, gone boolean, {BOARD}, batch_id int")
COMPLETIONS_SCHEMA = "kind string, id bigint, seq bigint, completed_at timestamp_ntz, was_collected boolean, due_on date"
ALERTS_SCHEMA = "kind string, id bigint, completed_at timestamp_ntz, due_at timestamp_ntz, seq bigint"
META_SCHEMA = "max_seq bigint, max_ts timestamp_ntz, compacted int"


def _meta(spark: SparkSession, root: str):
    """What the newest batch knew: highest ``seq`` and time so far, and the batch that last gathered all changes."""
    newest = state.latest(spark, root)
    return state.read_snapshot(spark, newest, "meta").first() if newest else None


def _newest(changes: DataFrame) -> DataFrame:
    fields = changes.columns
    newest = changes.groupBy("kind", "id").agg(F.max_by(F.struct(*fields), "batch_id").alias("newest"))
    return newest.select("newest.*")


def changes(spark: SparkSession, root: str) -> DataFrame:
    """The newest change of every job, slot and printer that commands have changed."""
    done, meta = state.committed_attempts(spark, root), _meta(spark, root)
    if meta is None:
        return spark.createDataFrame([], CHANGES_SCHEMA)
    paths = [f"{path}/changes" for batch, path in done.items() if meta.compacted is None or batch > meta.compacted]
    if meta.compacted is not None:
        paths.append(f"{done[meta.compacted]}/compacted")
    return _newest(spark.read.schema(CHANGES_SCHEMA).parquet(*paths))


def _changed(table: DataFrame, name: str, news: DataFrame) -> DataFrame:
    """A table with the changes of its rows, without rows that are gone."""
    news = news.filter(F.col("kind") == KINDS[name]).select(F.col("id").alias("_id"), F.struct(*MUTABLE, "gone").alias("_new"))
    joined = table.join(news, F.col("id") == F.col("_id"), "left").filter("NOT coalesce(_new.gone, false)")
    new = F.col("_new")
    return joined.select(*[
        F.when(new.isNotNull(), new[c]).otherwise(F.col(c)).alias(c) if c in MUTABLE else F.col(c) for c in table.columns])


def current_tables(spark: SparkSession, root: str, initial: dict[str, DataFrame]) -> dict[str, DataFrame]:
    news = changes(spark, root)
    return {name: _changed(initial[name], name, news) for name in STATE_TABLES}


def overtaken(cmds: DataFrame, max_seq: int | None = None, max_ts: dt.datetime | None = None) -> DataFrame:
    """Commands that were issued before one with a lower ``seq``, or whose ``seq`` is below one applied earlier.

    ``max_seq`` and ``max_ts`` are the highest ones of earlier batches. The
    highest time so far is found in buckets of the order first, so that no
    window holds all commands.
    """
    dealt = cmds.withColumn("_bucket", F.floor(F.col("seq") / SEQ_BUCKET))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    tops = dealt.groupBy("_bucket").agg(F.max("ts").alias("_top")).select("_bucket", F.max("_top").over(before).alias("_before"))
    within = Window.partitionBy("_bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.lit(None).cast("timestamp_ntz") if max_ts is None else ntz(max_ts)
    latest = F.greatest(F.max("ts").over(within), F.col("_before"), earlier)
    late = (F.col("ts") < F.col("_latest")) | (F.col("seq") <= F.lit(max_seq).cast("long"))
    return dealt.join(tops, "_bucket").withColumn("_latest", latest).filter(late).select(*cmds.columns)


def _reached(cmds: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows that commands can change: those they name, and active prints on a printer that goes into maintenance."""
    named = cmds.select(F.col("kind").alias("_kind"), F.col("id").alias("_named")).distinct()
    found = {}
    for name in ("bookings", "cnc_bookings", "slot_bookings"):
        mine = named.filter(F.col("_kind") == KINDS[name]).select("_named")
        rows = tables[name].join(mine, F.col("id") == F.col("_named"), "left")
        reached = F.col("_named").isNotNull()
        if name == "bookings":
            stopped = replay.printer_events(cmds, tables["printers"]).filter("action = 'maintenance'")
            rows = rows.join(stopped.select(F.col("printer_id").alias("_stopped")).distinct(), F.col("printer_id") == F.col("_stopped"), "left")
            reached = reached | (F.col("_stopped").isNotNull() & F.col("status").isin(ACTIVE))
        found[name] = rows.filter(reached).select(*tables[name].columns).checkpoint(eager=True)
    return found


def _states(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of all tables in one shape: kind, id and what commands change."""
    parts = []
    for name, table in tables.items():
        fields = dict(zip(MUTABLE, ("string", "long", "string", "timestamp_ntz", "timestamp_ntz")))
        if name in ("slot_bookings", "printers"):
            table = table.select("id", "status")
        parts.append(table.select(F.lit(KINDS[name]).alias("kind"), "id", *[
            F.col(c) if c in table.columns else F.lit(None).cast(kind).alias(c) for c, kind in fields.items()]))
    return reduce(DataFrame.unionByName, parts)


def _differences(before: dict[str, DataFrame], after: DataFrame, boards: DataFrame) -> DataFrame:
    """One row for each row of ``before`` that ``after`` lacks or has with other values, with its place on the boards."""
    old = _states(before).select("kind", "id", F.struct(*MUTABLE).alias("_old"))
    new = after.select("kind", "id", F.struct(*MUTABLE).alias("_new"))
    boards = boards.select("kind", "id", F.struct(*[c for c in boards.columns if c not in ("kind", "id")]).alias("board"))
    differ = old.join(new, ["kind", "id"], "left").filter(~F.col("_old").eqNullSafe(F.col("_new")))
    return differ.join(boards, ["kind", "id"], "left").select(
        "kind", "id", "_new.*", F.col("_new").isNull().alias("gone"), "board")


def _alerts(completions: DataFrame, news: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Completions due by ``as_of`` whose job was not collected in time, as its newest change tells."""
    now = news.select("kind", "id", "status", "collected_at")
    collected = F.when(F.col("kind") == "cnc", F.col("status") == "collected").otherwise(~F.col("was_collected"))
    known = completions.join(now, ["kind", "id"], "left").withColumn("collected_ts", F.when(collected, F.col("collected_at")))
    return replay.alerts_from_completions(known, as_of)


def apply_commands(spark: SparkSession, batch: DataFrame, batch_id: int, root: str,
                   initial: dict[str, DataFrame], as_of: dt.datetime) -> None:
    """Replay one micro-batch of commands and commit what it changed.

    A micro-batch without new commands changes nothing and writes nothing.
    """
    done = state.committed_attempts(spark, root)
    if batch_id in done:
        return
    cmds = batch.select(*COMMANDS.fieldNames()).dropDuplicates(["seq"]).checkpoint(eager=True)
    first, last = cmds.agg(F.min("seq"), F.max("seq")).first()
    if first is None:
        return
    applied = state.read_all(spark, root, "applied", "seq bigint").filter(F.col("seq").between(first, last))
    cmds = cmds.join(applied, "seq", "left_anti").select(*COMMANDS.fieldNames()).checkpoint(eager=True)
    top = cmds.agg(F.max("seq").alias("seq"), F.max("ts").alias("ts")).first()
    if top.seq is None:
        return
    meta, earlier = _meta(spark, root), changes(spark, root)
    tables = {name: _changed(initial[name], name, earlier) for name in STATE_TABLES}
    before = _reached(cmds, tables)
    result = replay.replay_all(cmds, *before.values(), tables["printers"])
    final = result["final"].checkpoint(eager=True)
    boards = reports.boards(*[replay.apply_final(before[n], final, KINDS[n]) for n in ("bookings", "cnc_bookings")], tables["printers"])
    after = final.unionByName(_states({"printers": result["printers"]}))
    changed = _differences(before | {"printers": tables["printers"]}, after, boards)
    changed = changed.withColumn("batch_id", F.lit(batch_id)).checkpoint(eager=True)

    was = _states(before).select("kind", "id", F.col("collected_at").isNotNull().alias("was_collected"))
    due_on = F.timestamp_add("HOUR", F.lit(48), F.col("completed_at")).cast("date")
    completions = result["completions"].join(was, ["kind", "id"]).withColumn("due_on", due_on)
    completions = completions.select("kind", "id", "seq", "completed_at", "was_collected", "due_on").checkpoint(eager=True)

    # alerts are raised once all commands given in time must have arrived
    max_ts = max(top.ts, meta.max_ts) if meta else top.ts
    until = min(max_ts - ALERT_LATENESS, as_of)
    due = completions
    if meta:
        since = min(meta.max_ts - ALERT_LATENESS, as_of)
        older = state.read_all(spark, root, "completions", COMPLETIONS_SCHEMA).filter(F.col("due_on").between(since.date(), until.date()))
        older = older.filter(F.timestamp_add("HOUR", F.lit(48), F.col("completed_at")) > ntz(since))
        due = due.unionByName(older)
    newest = _newest(earlier.unionByName(changed))
    last_compacted = meta.compacted if meta else None
    compacts = sum(last_compacted is None or b > last_compacted for b in done) >= COMPACT_EVERY
    new_meta = [(max(top.seq, meta.max_seq) if meta else top.seq, max_ts, batch_id if compacts else last_compacted)]
    state.write_snapshot(spark, root, batch_id, {
        "changes": changed,
        "completions": completions.orderBy("due_on"),
        "applied": cmds.select("seq").orderBy("seq"),
        "out_of_order": overtaken(cmds, *(meta[:2] if meta else ())).withColumn("batch_id", F.lit(batch_id)),
        "alerts": _alerts(due, newest, until),
        "meta": spark.createDataFrame(new_meta, META_SCHEMA),
    } | ({"compacted": newest} if compacts else {}))


def start_command_stream(spark: SparkSession, source: str, initial: dict[str, DataFrame], root: str,
                         checkpoint: str, as_of: dt.datetime, max_files_per_trigger: int | None = None):
    """Start the command stream (available-now trigger); restart with the same folders to resume."""
    checkpoint_dir(spark)
    return (
        read_parquet_stream(spark, source, COMMANDS, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: apply_commands(spark, df, bid, root, initial, as_of))
        .trigger(availableNow=True).start()
    )


def live_state(spark: SparkSession, root: str, initial: dict[str, DataFrame]) -> DataFrame:
    """Current state in the replay's shape: kind, id, status, printer_id, reject_reason, completed_at, collected_at."""
    tables = current_tables(spark, root, initial)
    return _states({name: table for name, table in tables.items() if name != "printers"})


def live_views(spark: SparkSession, root: str, initial: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Queue, ready and rejected lists of the current state."""
    t = current_tables(spark, root, initial)
    return {
        "print_queue": reports.print_queue(t["bookings"], t["printers"]),
        "print_ready": reports.print_ready(t["bookings"]),
        "print_rejected": reports.print_rejected(t["bookings"]),
        "cnc_queue": reports.cnc_queue(t["cnc_bookings"]),
        "cnc_ready": reports.cnc_ready(t["cnc_bookings"]),
        "cnc_rejected": reports.cnc_rejected(t["cnc_bookings"]),
    }


def live_boards(spark: SparkSession, root: str, initial: dict[str, DataFrame]) -> DataFrame:
    """The public boards: jobs as given, and in place of those that changed, what the batches wrote for them."""
    news = changes(spark, root)
    given = reports.boards(initial["bookings"], initial["cnc_bookings"], initial["printers"])
    moved = news.filter("board IS NOT NULL").select("kind", "id", "board.*")
    return given.join(news.select("kind", "id"), ["kind", "id"], "left_anti").unionByName(moved)


def out_of_order(spark: SparkSession, root: str) -> DataFrame:
    """Every command that arrived out of order, with the batch that carried it."""
    return state.read_all(spark, root, "out_of_order", StructType([*COMMANDS.fields, StructField("batch_id", IntegerType())]))


def raised_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that the stream has raised so far, each once."""
    return state.read_all(spark, root, "alerts", ALERTS_SCHEMA)


def alerts(spark: SparkSession, root: str, as_of: dt.datetime) -> DataFrame:
    """All overdue alerts by what is known now (final once the stream has ended)."""
    return _alerts(state.read_all(spark, root, "completions", COMPLETIONS_SCHEMA), changes(spark, root), as_of)
