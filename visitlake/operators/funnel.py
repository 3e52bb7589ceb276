"""How many users go through a series of pages, step by step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAY = ["user_id", "day"]


def _latest(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the greatest ``value`` among the user's strictly earlier rows.

    Rows are put in order within one user and day; one value for each day is
    carried over from the days before, so a very active user is spread over tasks.
    """
    rows = rows.withColumn("_value", value)
    # Of rows at one time, later steps come first, so that none of them sees another.
    in_day = Window.partitionBy(*_DAY).orderBy("at", F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*_DAY).agg(F.max("_value").alias("_of_day"))
    days = days.select(*[F.col(c).alias(f"_{c}") for c in _DAY], F.max("_of_day").over(before).alias("_carried"))
    rows = rows.withColumn("_seen", F.max("_value").over(in_day))
    rows = rows.join(days, (F.col("user_id") == F.col("_user_id")) & (F.col("day") == F.col("_day")))
    return rows.withColumn(name, F.greatest("_seen", "_carried")).drop("_value", "_seen", "_carried", "_user_id", "_day")


def funnel(visits: DataFrame, group: str, pages: Sequence[str], days: int = 30) -> DataFrame:
    """(group, step, page, users, share) for each value of ``group`` and each page.

    ``visits`` has ``user_id``, ``page`` and ``visit_time``. A user reaches a step with
    visits to all pages up to it, in order and each later than the one before, the
    last at most ``days`` days after the first. Query strings do not matter, and other
    visits may lie between. ``share`` is relative to the first step.
    """
    path = F.substring_index("page", "?", 1)
    step = F.array_position(F.array(*map(F.lit, pages)), path)
    rows = visits.select(group, "user_id", "visit_time", step.cast("int").alias("step"))
    groups = rows.select(group).distinct()
    rows = rows.where("step > 0").select(group, "user_id", F.to_date("visit_time").alias("day"), F.col("visit_time").alias("at"), "step").distinct()
    # ``began``: the latest first visit of a series that ends with this row.
    rows = rows.withColumn("began", F.when(F.col("step") == 1, F.col("at")))
    for k in range(2, len(pages) + 1):
        rows = _latest(rows, F.when(F.col("step") == k - 1, F.col("began")), "_start")
        rows = rows.withColumn("began", F.when(F.col("step") == k, F.col("_start")).otherwise(F.col("began"))).drop("_start")
    reached = rows.where(F.col("at") <= F.col("began") + F.make_dt_interval(F.lit(days))).select(group, "user_id", "step").distinct()
    counts = reached.groupBy(F.col(group).alias("_group"), F.col("step").alias("_step")).agg(F.count("*").alias("users"))
    steps = F.explode(F.array(*[F.struct(F.lit(k).alias("step"), F.lit(page).alias("page")) for k, page in enumerate(pages, 1)])).alias("s")
    every = groups.select(group, steps).select(group, "s.*")
    every = every.join(counts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("step") == F.col("_step")), "left")
    every = every.select(group, "step", "page", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))
    first = F.max(F.when(F.col("step") == 1, F.col("users"))).over(Window.partitionBy(group))
    return every.withColumn("share", F.when(first > 0, F.col("users") / first))
