"""Slot requests judged at the moment each of them arrives.

Here the clock moves: a booking keeps its team from another one only until it
has ended at the arrival of the next request, so a busy team books again and
again. Following such a team booking by booking would take as many rounds of
jobs as it holds bookings. Each round therefore settles whole histories:

* given who holds each cell so far, every team's requests are walked through
  in order, each accepted one closing the time until its slot ends;
* every cell then goes to the earliest request that won it.

Rounds repeat until no cell changes hands. Each settles at least one more
request for good, as what it depends on arrived before it, so the result is
that of judging one by one; the number of rounds is that of the longest chain
of requests in which teams wait for each other's cells.

All clocks are compared in quarters of an hour, the length of a slot. In one
quarter only a team's first request for a cell that is still free can succeed,
so a walk has at most one step per quarter, however many requests a team sends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import SLOT_MINUTES
from ..functions.timefmt import epoch_micros, slot_start
from ..session import checkpoint_dir
from . import validate
from .asof import asof_lookup
from .validate import CELL_KEY, TEAM_KEY


def _quarter(moment: Column) -> Column:
    return F.floor(epoch_micros(moment) / (SLOT_MINUTES * 60_000_000)).cast("long")


def _accepted_in_turn(steps: Column) -> Column:
    """Of a team's requests in order, those that find it without a booking that still runs."""
    start = F.struct(F.lit(-(2**62)).alias("free"), F.filter(steps, lambda s: F.lit(False)).alias("held"))
    walked = F.aggregate(
        steps, start,
        lambda team, s: F.when(
            s["quarter"] >= team["free"],
            F.struct(s["ends"].alias("free"), F.concat(team["held"], F.array(s)).alias("held")),
        ).otherwise(team),
    )
    return walked["held"]


def _holders(candidates: DataFrame, holders: DataFrame | None) -> DataFrame:
    """One round: the request that wins each cell, given who held the cells before."""
    if holders is not None:
        held = holders.select(*CELL_KEY, F.col("seq").alias("_holder"))
        candidates = candidates.join(held, CELL_KEY, "left").filter("_holder IS NULL OR seq <= _holder")
    steps = candidates.groupBy(*TEAM_KEY, "quarter").agg(
        F.min(F.struct("seq", "quarter", "ends", "k_date", "k_minute")).alias("_step"))
    walks = steps.groupBy(*TEAM_KEY).agg(F.sort_array(F.collect_list("_step")).alias("_steps"))
    won = walks.select(*TEAM_KEY, F.inline(_accepted_in_turn(F.col("_steps"))))
    first = won.groupBy(*CELL_KEY).agg(F.min(F.struct("seq", "ends", "k_stream", "k_team")).alias("_first"))
    return first.select(*CELL_KEY, "_first.*").checkpoint(eager=True)


def settle(candidates: DataFrame) -> tuple[DataFrame, int]:
    """Who holds each cell in the end, and the number of rounds it took.

    ``candidates`` are requests that pass all rules on their own: seq, team and
    cell keys, ``quarter`` of arrival and the quarter in which the slot ``ends``.
    """
    # of one team's equal wishes in the same quarter only the first can succeed
    firsts = candidates.groupBy(*TEAM_KEY, "k_date", "k_minute", "quarter", "ends").agg(F.min("seq").alias("seq"))
    firsts = firsts.checkpoint(eager=True)
    before, rounds = None, 0
    while True:
        after = _holders(firsts, before)
        rounds += 1
        both = after if before is None else after.unionByName(before)
        if both.groupBy(*CELL_KEY, "seq").count().filter(F.col("count") < 2).isEmpty():
            return after, rounds
        before = after


def judge_on_arrival(spark: SparkSession, requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every slot request judged in ``seq`` order at its own ``received_at``, against those accepted before it.

    No other bookings exist and none is cancelled. Columns: seq, error,
    accepted, received_at, the cell keys, the trimmed stream and team fields,
    file, and the input columns named in ``keep``.
    """
    checkpoint_dir(spark)
    fields = validate.slot_request_fields(requests, F.col("received_at"), keep)
    ends = _quarter(slot_start("k_date", "k_minute")) + 1
    fields = fields.withColumn("quarter", _quarter(F.col("as_of"))).withColumn("ends", ends).checkpoint(eager=True)
    holders, _ = settle(fields.filter("pre_error IS NULL AND post_error IS NULL"))

    # a team's bookings end in the order they were made, so the next one to end is the earliest that still runs
    asked = fields.filter("pre_error IS NULL").select(*TEAM_KEY, "quarter").distinct()
    running = asof_lookup(asked, holders, TEAM_KEY, "quarter", "ends", ["seq"], "_running")
    cells = holders.select(*CELL_KEY, F.col("seq").alias("_holder"))
    judged = fields.join(running, [*TEAM_KEY, "quarter"], "left").join(cells, CELL_KEY, "left")
    error = validate.slot_error(
        F.coalesce(F.col("_running.seq") < F.col("seq"), F.lit(False)),
        F.coalesce(F.col("_holder") < F.col("seq"), F.lit(False)),
    )
    return judged.select(
        "seq", error.alias("error"), error.isNull().alias("accepted"), F.col("as_of").alias("received_at"),
        "resource_type", "k_date", "k_minute", "t_course_stream", "t_timetable_stream", "t_team", "file", *keep,
    )
