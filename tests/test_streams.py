"""Streams equal their batch forms, also after a stop and a restart on the same checkpoint."""

import datetime as dt
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from bookflow.operators import replay
from bookflow.sources.tables import read_table
from bookflow.streaming import live, rate_limits

from .compare import rows_of_spark


def _split(spark, df, order, parts, staging):
    """Write ``df`` as ``parts`` files in ``order``, returning their paths in order."""
    paths = []
    bounds = df.select(order).orderBy(order).collect()
    cut = [bounds[int(len(bounds) * i / parts)][0] for i in range(parts)] + [None]
    for i in range(parts):
        piece = df.filter(F.col(order) >= cut[i])
        if cut[i + 1] is not None:
            piece = piece.filter(F.col(order) < cut[i + 1])
        d = os.path.join(staging, f"piece{i}")
        piece.coalesce(1).write.parquet(d)
        paths.append([os.path.join(d, f) for f in sorted(os.listdir(d)) if f.endswith(".parquet")][0])
    return paths


def _feed(paths, src):
    os.makedirs(src, exist_ok=True)
    for p in paths:
        shutil.copy(p, os.path.join(src, f"part-{time.time_ns()}.parquet"))
        time.sleep(1.1)


@pytest.fixture()
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _split_rows(path, parts, staging):
    """Cut a Parquet file into ``parts`` files by row position (arrival order kept)."""
    import pyarrow.parquet as pq

    table = pq.read_table(path)
    os.makedirs(staging, exist_ok=True)
    out = []
    step = -(-table.num_rows // parts)
    for i in range(parts):
        p = os.path.join(staging, f"rows{i}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        out.append(p)
    return out


def test_rate_limit_stream_restart(spark, scratch):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    log = read_table(spark, d, "request_log")
    limits = [("api", 15, 3), ("submit", 10, 1), ("login", 15, 1)]
    pieces = _split_rows(os.path.join(d, "request_log.parquet"), 4, os.path.join(scratch, "stage"))
    src = os.path.join(scratch, "src")
    _feed(pieces[:2], src)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    rate_limits.start_rate_limit_stream(spark, src, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    _feed(pieces[2:], src)
    rate_limits.start_rate_limit_stream(spark, src, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    got = rows_of_spark(rate_limits.audit_from_counts(spark, sink, limits))
    want = rows_of_spark(rate_limits.rate_limit_audit(spark, log, limits))
    assert got == want and len(want) >= 5
    # every micro-batch keeps one count per window, and all counts add up to the distinct requests
    kept = [spark.read.parquet(f"{path}/counts") for path in rate_limits.state.committed_attempts(spark, sink).values()]
    assert len(kept) >= 4  # Spark adds batches without data to clear its state
    for counts in kept:
        assert counts.count() == counts.select("client", "limit_class", "window_start").distinct().count()
    total = sum(counts.agg(F.sum("request_count")).first()[0] or 0 for counts in kept)
    assert total == rate_limits.window_counts(log.dropDuplicates()).agg(F.sum("request_count")).first()[0]


def _overtaken(*deliveries):
    """The seq of every command that comes after one with a higher seq or a later time, one by one."""
    found, last_seq, last_ts = set(), -1, dt.datetime.min
    for commands in deliveries:
        rows = sorted({(r.seq, r.ts) for r in commands.collect()})
        found |= {seq for seq, _ in rows if seq <= last_seq}
        for seq, ts in rows:
            if ts < last_ts:
                found.add(seq)
            last_ts = max(last_ts, ts)
        last_seq = max(last_seq, rows[-1][0])
    return found


def test_overtaken_commands_over_many_buckets(spark, monkeypatch, small):
    monkeypatch.setattr(live, "SEQ_BUCKET", 7)
    cmds = read_table(spark, small, "commands").dropDuplicates(["seq"])
    want = _overtaken(cmds)
    assert want and {r.seq for r in live.overtaken(cmds).collect()} == want


def test_command_stream_restart(spark, scratch, small):
    tables = {n: read_table(spark, small, n) for n in live.STATE_TABLES}
    cmds = read_table(spark, small, "commands")
    as_of = dt.datetime(2025, 7, 7)
    paths = _split(spark, cmds, "seq", 3, os.path.join(scratch, "stage"))
    src, root, ckpt = (os.path.join(scratch, x) for x in ("src", "state", "ckpt"))
    _feed(paths[:2], src)
    live.start_command_stream(spark, src, tables, root, ckpt, as_of, max_files_per_trigger=1).awaitTermination()
    _feed(paths[2:], src)
    live.start_command_stream(spark, src, tables, root, ckpt, as_of, max_files_per_trigger=1).awaitTermination()
    want = rows_of_spark(replay.live_queue(cmds, tables["bookings"], tables["cnc_bookings"], tables["slot_bookings"],
                                           tables["printers"]))
    assert rows_of_spark(live.live_state(spark, root, tables)) == want
    want_alerts = rows_of_spark(replay.overdue_alerts(cmds, tables["bookings"], tables["cnc_bookings"],
                                                      tables["printers"], as_of))
    assert rows_of_spark(live.alerts(spark, root, as_of)) == want_alerts
    assert {r.seq for r in live.out_of_order(spark, root).collect()} == _overtaken(cmds)
    raised = [r.seq for r in live.raised_alerts(spark, root).collect()]
    seen_until = cmds.agg(F.max("ts")).first()[0] - live.ALERT_LATENESS
    due = {r.seq for r in live.alerts(spark, root, as_of).collect() if r.due_at <= seen_until}
    assert len(raised) == len(set(raised)) and due <= set(raised)


def test_command_copies_across_batches_apply_once(spark, scratch, small):
    tables = {n: read_table(spark, small, n) for n in live.STATE_TABLES}
    cmds = read_table(spark, small, "commands")
    as_of = dt.datetime(2025, 7, 7)
    ordered = sorted(r.seq for r in cmds.select("seq").distinct().collect())
    cut = ordered[len(ordered) // 2]
    first = cmds.filter(F.col("seq") < cut)
    # the second delivery repeats the last 20 commands of the first one
    repeat = first.filter(F.col("seq") >= ordered[len(ordered) // 2 - 20])
    second = cmds.filter(F.col("seq") >= cut).unionByName(repeat)
    stage = os.path.join(scratch, "stage")
    paths = []
    for i, part in enumerate((first, second)):
        d = os.path.join(stage, f"p{i}")
        part.coalesce(1).write.parquet(d)
        paths.append([os.path.join(d, f) for f in os.listdir(d) if f.endswith(".parquet")][0])
    src, root, ckpt = (os.path.join(scratch, x) for x in ("src", "state", "ckpt"))
    _feed(paths, src)
    live.start_command_stream(spark, src, tables, root, ckpt, as_of, max_files_per_trigger=1).awaitTermination()
    want = rows_of_spark(replay.live_queue(cmds, tables["bookings"], tables["cnc_bookings"], tables["slot_bookings"],
                                           tables["printers"]))
    assert rows_of_spark(live.live_state(spark, root, tables)) == want


def test_out_of_order_commands_are_reported(spark, scratch, small):
    tables = {n: read_table(spark, small, n) for n in live.STATE_TABLES}
    cmds = read_table(spark, small, "commands").dropDuplicates(["seq"])
    ordered = sorted(r.seq for r in cmds.select("seq").collect())
    cut = ordered[len(ordered) // 2]
    early, late = cmds.filter(F.col("seq") < cut), cmds.filter(F.col("seq") >= cut)
    early = early.withColumn("ts", F.timestamp_add("DAY", F.lit(-400), "ts"))  # no command is too old to apply
    stage = os.path.join(scratch, "stage")
    paths = []
    for i, part in enumerate((late, early)):
        d = os.path.join(stage, f"p{i}")
        part.coalesce(1).write.parquet(d)
        paths.append([os.path.join(d, f) for f in os.listdir(d) if f.endswith(".parquet")][0])
    src, root, ckpt = (os.path.join(scratch, x) for x in ("src", "state", "ckpt"))
    _feed(paths, src)
    live.start_command_stream(spark, src, tables, root, ckpt, dt.datetime(2025, 7, 7),
                              max_files_per_trigger=1).awaitTermination()
    reported = {r.seq for r in live.out_of_order(spark, root).collect()}
    assert reported == _overtaken(late, early) >= {r.seq for r in early.collect()}


def test_batches_write_only_what_changed(spark, scratch, small, monkeypatch):
    """Ten commands change at most ten jobs; gathering all changes now and then alters nothing."""
    monkeypatch.setattr(live, "COMPACT_EVERY", 2)
    tables = {n: read_table(spark, small, n) for n in live.STATE_TABLES}
    cmds = read_table(spark, small, "commands").dropDuplicates(["seq"]).filter("kind <> 'printer'").orderBy("seq").limit(60).checkpoint()
    root, as_of = os.path.join(scratch, "state"), dt.datetime(2025, 7, 7)
    seqs = sorted(r.seq for r in cmds.collect())
    for batch in range(6):
        mine = cmds.filter(F.col("seq").isin(seqs[batch * 10 : batch * 10 + 10]))
        live.apply_commands(spark, mine, batch, root, tables, as_of)
        path = live.state.committed_attempts(spark, root)[batch].removeprefix("file:")
        named = {(r.kind, r.id) for r in mine.collect()}
        assert {(r.kind, r.id) for r in spark.read.parquet(f"{path}/changes").collect()} <= named
        assert os.path.isdir(f"{path}/compacted") == (batch in (2, 5))
    want = replay.live_queue(cmds, tables["bookings"], tables["cnc_bookings"], tables["slot_bookings"], tables["printers"])
    assert rows_of_spark(live.live_state(spark, root, tables)) == rows_of_spark(want)
    current = live.current_tables(spark, root, tables)
    boards = live.reports.boards(current["bookings"], current["cnc_bookings"], current["printers"])
    assert rows_of_spark(live.live_boards(spark, root, tables)) == rows_of_spark(boards)
