"""Days on which a group's visits are far from their usual level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Days that set the usual level, and how many of them need visits.
LEVEL_DAYS, LEAST_DAYS = 28, 14


def _median(values: Column, size: int) -> Column:
    """Median of an array of ``size`` numbers."""
    ordered = F.array_sort(values)
    return (ordered[(size - 1) // 2] + ordered[size // 2]) / 2


def unusual_days(daily: DataFrame, group: str, days: int = LEVEL_DAYS, least: int = LEAST_DAYS, times: int = 5) -> DataFrame:
    """(group, visit_date, visits, expected, spread, unusual) for each day that can be judged.

    ``daily`` holds ``visits`` for each group and ``day`` that has any. The ``days``
    before a day set its level: ``expected`` is their median, days without visits
    counting 0, and ``spread`` the median distance from it. A day is judged if
    ``least`` of them had visits and it is not after the last day of all groups. It is
    unusual if it is more than ``times`` the spread (or 1) away from its level.
    """
    last = daily.agg(F.max("day").alias("last"))
    # Every count goes to its own day and to those whose level it sets.
    sent = daily.select(group, "visits", "day", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("later"))
    seen = sent.groupBy(group, F.date_add("day", F.col("later")).alias("visit_date")).agg(
        F.coalesce(F.max(F.when(F.col("later") == 0, F.col("visits"))), F.lit(0)).cast("bigint").alias("visits"),
        F.collect_list(F.when(F.col("later") > 0, F.col("visits"))).alias("before"),
    )
    judged = seen.where(F.size("before") >= least).join(F.broadcast(last), F.col("visit_date") <= F.col("last"))
    level = F.concat("before", F.array_repeat(F.lit(0).cast("bigint"), days - F.size("before")))
    judged = judged.withColumn("level", level).withColumn("expected", _median(F.col("level"), days))
    judged = judged.withColumn("spread", _median(F.transform("level", lambda v: F.abs(v - F.col("expected"))), days))
    far = F.abs(F.col("visits") - F.col("expected")) > times * F.greatest("spread", F.lit(1.0))
    return judged.select(group, "visit_date", "visits", "expected", "spread", far.alias("unusual"))
