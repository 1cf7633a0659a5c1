"""What the submission forms tell about their users: refusals, wanted times, and how active teams are.

Every request is judged as it was on arrival: print and CNC forms by their own
rules, slot requests one after another (see :mod:`.arrivals`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import BOOKABLE_MACHINES, SLOT_MINUTES, week_monday
from ..functions.text import trim_ws
from . import validate
from .arrivals import judge_on_arrival
from .slots import parse_slot_fields


def outcomes(spark: SparkSession, print_requests: DataFrame, slot_requests: DataFrame, cnc_requests: DataFrame,
             keep: tuple[str, ...]) -> DataFrame:
    """One row per request of any form: kind, seq, error (NULL when accepted) and the columns in ``keep``."""
    slots = judge_on_arrival(spark, slot_requests, tuple(c for c in keep if c != "received_at"))
    judged = {
        "print": validate.print_request_errors(print_requests, keep),
        "slot": slots.select("seq", "error", *keep),
        "cnc": validate.cnc_request_errors(cnc_requests, keep),
    }
    return reduce(DataFrame.unionByName, [df.withColumn("kind", F.lit(kind)) for kind, df in judged.items()])


def refusal_reasons(spark: SparkSession, print_requests: DataFrame, slot_requests: DataFrame,
                    cnc_requests: DataFrame) -> DataFrame:
    """Refused requests per form, week of arrival and first failing rule."""
    refused = outcomes(spark, print_requests, slot_requests, cnc_requests, ("received_at",)).filter("error IS NOT NULL")
    week = week_monday(F.col("received_at").cast("date"))
    return refused.groupBy("kind", week.alias("week_start"), "error").agg(F.count(F.lit(1)).alias("refused"))


def slot_demand(spark: SparkSession, slot_requests: DataFrame) -> DataFrame:
    """How often each machine is asked for, per weekday and quarter hour, and what came of it.

    Counts requests for a real date and time on a bookable machine, also
    outside the opening hours.
    """
    judged = judge_on_arrival(spark, slot_requests, ("slot_date", "slot_time"))
    asked = parse_slot_fields(F.col("slot_date"), F.col("slot_time"))
    real = asked["date_ok"] & asked["time_ok"] & (asked["hour"] <= 23) & (asked["minute"] <= 59)
    quarter = asked["hour"] * 60 + F.floor(asked["minute"] / SLOT_MINUTES) * SLOT_MINUTES

    def refused_with(message: str) -> Column:
        return F.count_if(F.coalesce(F.col("error") == message, F.lit(False)))

    return judged.filter(F.col("resource_type").isin(BOOKABLE_MACHINES) & real).groupBy(
        "resource_type", (F.weekday(asked["date"]) + 1).alias("weekday"), quarter.cast("int").alias("slot_minute")
    ).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("accepted").alias("accepted"),
        refused_with(validate.MSG_TAKEN).alias("taken"), refused_with(validate.MSG_CLOSED).alias("closed"),
    )


def team_activity(spark: SparkSession, print_requests: DataFrame, slot_requests: DataFrame, cnc_requests: DataFrame,
                  bookings: DataFrame, slots: DataFrame, cnc: DataFrame) -> DataFrame:
    """Submissions, refusals and completed jobs of every team.

    Teams are told apart by course stream and team name, whatever their case
    and outer white space. Blank names form a team of their own, so that the
    submissions add up; all counts are combined before the shuffle, as one
    such name may stand on a large share of the rows.
    """
    names = ("course_stream", "team")
    sent = outcomes(spark, print_requests, slot_requests, cnc_requests, names).select(
        *names, F.lit(1).alias("sent"), F.col("error").isNotNull().cast("int").alias("refused"), F.lit(0).alias("done"))
    done = [
        bookings.filter("status = 'completed'"),
        cnc.filter("status IN ('completed', 'collected')"),
        slots.filter((F.col("status") == "completed") & F.col("resource_type").isin(BOOKABLE_MACHINES)),
    ]
    rows = reduce(DataFrame.unionByName, [sent] + [
        df.select(*names, F.lit(0).alias("sent"), F.lit(0).alias("refused"), F.lit(1).alias("done")) for df in done])
    return rows.groupBy(*[F.lower(F.coalesce(trim_ws(c), F.lit(""))).alias(c) for c in names]).agg(
        F.sum("sent").alias("submissions"), F.sum("refused").alias("refusals"), F.sum("done").alias("completed_jobs"))
