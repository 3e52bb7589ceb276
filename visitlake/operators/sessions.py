"""Browsing sessions: runs of a user's visits without a long break.

Visits are put in order within one user and hour. Only the ends of each hour
then meet in one task per user, so a user with very many visits is spread over
as many tasks as hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlake.operators.counts import with_visit_time

#: A longer break between two visits starts a new session.
BREAK_MINUTES = 30


def _by_hour(visits: DataFrame) -> DataFrame:
    """Timed visits with their hour; ``visit`` orders them by time, then key."""
    timed = with_visit_time(visits).where("visit_time IS NOT NULL")
    hour = F.struct(F.to_date("visit_time").alias("day"), F.hour("visit_time").alias("hour"))
    return timed.select("user_id", hour.alias("hour"), F.struct("visit_time", "key", "page").alias("visit"))


def _apart(before: str, after: str, minutes: int) -> Column:
    """Whether two times lie more than ``minutes`` apart."""
    return F.col(after) > F.col(before) + F.make_dt_interval(mins=F.lit(minutes))


def sessions(visits: DataFrame, break_minutes: int = BREAK_MINUTES) -> DataFrame:
    """(user_id, session_start, session_end, visit_count, entry_page, exit_page).

    Each visit is at most ``break_minutes`` after the one before it in its session.
    Visits without a valid time are left out.
    """
    in_hour = Window.partitionBy("user_id", "hour").orderBy("visit")
    rows = _by_hour(visits).withColumn("before", F.lag("visit.visit_time").over(in_hour))
    rows = rows.withColumn("part", F.count_if(_apart("before", "visit.visit_time", break_minutes)).over(in_hour))
    parts = rows.groupBy("user_id", "hour", "part").agg(F.min("visit").alias("first"), F.max("visit").alias("last"), F.count("*").alias("visits"))
    of_user = Window.partitionBy("user_id").orderBy("first")
    parts = parts.withColumn("before", F.lag("last.visit_time").over(of_user))
    parts = parts.withColumn("session", F.count_if(_apart("before", "first.visit_time", break_minutes)).over(of_user))
    found = parts.groupBy("user_id", "session").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("visits").alias("visit_count"))
    return found.select(
        "user_id",
        F.col("first.visit_time").alias("session_start"),
        F.col("last.visit_time").alias("session_end"),
        "visit_count",
        F.col("first.page").alias("entry_page"),
        F.col("last.page").alias("exit_page"),
    )


def page_moves(visits: DataFrame, break_minutes: int = BREAK_MINUTES) -> DataFrame:
    """(from_page, to_page, moves, users): steps from one visit to the next in a session, and how many users made them."""
    hours = _by_hour(visits)
    in_hour = Window.partitionBy("user_id", "hour").orderBy("visit")
    within = hours.select("user_id", F.lag("visit").over(in_hour).alias("before"), "visit")
    ends = hours.groupBy("user_id", "hour").agg(F.min("visit").alias("visit"), F.max("visit").alias("last"))
    across = ends.select("user_id", F.lag("last").over(Window.partitionBy("user_id").orderBy("hour")).alias("before"), "visit")
    steps = within.unionByName(across).where(F.col("before").isNotNull() & ~_apart("before.visit_time", "visit.visit_time", break_minutes))
    by_user = steps.groupBy(F.col("before.page").alias("from_page"), F.col("visit.page").alias("to_page"), "user_id").agg(F.count("*").alias("moves"))
    return by_user.groupBy("from_page", "to_page").agg(F.sum("moves").alias("moves"), F.count("*").alias("users"))
