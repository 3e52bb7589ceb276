"""Visit counts and rankings.

All counts are hash aggregations with a partial (map-side) step, so a hot
group such as one very active user costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlake.catalogs import COUNTABLE
from visitlake.functions.values import visit_time


def check_countable(by: str) -> str:
    """Raise unless ``by`` is one of the countable visit columns."""
    if by not in COUNTABLE:
        raise ValueError(f"cannot count visits by {by!r}; choose one of {', '.join(COUNTABLE)}")
    return by


def count_records(records: DataFrame, by: str) -> DataFrame:
    """Accepted records per verbatim value of ``by``; repeats all count."""
    check_countable(by)
    return records.groupBy(by).agg(F.count(F.lit(1)).alias("visit_count"))


def count_stored(table: DataFrame, by: str, key: str = "key") -> DataFrame:
    """Stored rows (distinct keys) per value of ``by``.

    Reads only the key and the grouped column; rows without the column are not
    counted, so there is no null group.
    """
    check_countable(by)
    return (
        table.select(key, by)
        .where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.count(key).alias("visit_count"))
    )


def reconcile(left: DataFrame, right: DataFrame, by: str, left_name: str, right_name: str) -> DataFrame:
    """Full comparison of two count tables on exactly equal group values."""
    a = left.select(F.col(by), F.col("visit_count").alias(left_name))
    b = right.select(F.col(by), F.col("visit_count").alias(right_name))
    return a.join(b, by, "full_outer").select(
        by, left_name, right_name, (F.col(left_name) - F.col(right_name)).alias("difference")
    )


def top_k(counts: DataFrame, by: str, k: int = 10) -> DataFrame:
    """The ``k`` groups with the highest ``visit_count``; ties by value ascending.

    ``orderBy().limit()`` runs as a per-task top-k and one small merge.
    """
    ordered = [F.desc("visit_count"), F.asc(by)]
    top = counts.orderBy(*ordered).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*ordered)).cast("int").alias("rank"), by, "visit_count"
    )


def top_k_per_group(counts: DataFrame, group: str, by: str, k: int = 10) -> DataFrame:
    """The ``k`` best values of ``by`` inside every ``group``.

    The rank filter lets Spark keep only ``k`` rows per group in each task
    before the shuffle, so a large group never lands whole in one task.
    """
    w = Window.partitionBy(group).orderBy(F.desc("visit_count"), F.asc(by))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(group, "rank", by, "visit_count")


def share_within(counts: DataFrame, group: str) -> DataFrame:
    """Add each row's share of its group's total ``visit_count``.

    Group totals are aggregated apart and joined back, rather than a window
    over the group, so no task has to hold a whole group.
    """
    totals = counts.groupBy(group).agg(F.sum("visit_count").alias("_total"))
    return counts.join(totals, group).select(
        *counts.columns, (F.col("visit_count") / F.col("_total")).alias("share")
    )


def histogram(counts: DataFrame, value: str = "visit_count", name: str = "users") -> DataFrame:
    """How many groups have each count."""
    return counts.groupBy(value).agg(F.count(F.lit(1)).alias(name))


def with_visit_time(table: DataFrame) -> DataFrame:
    """Add ``visit_time``: the stored timestamp read as a local date-time, or null."""
    return table.withColumn("visit_time", visit_time("timestamp"))


def count_by_time(table: DataFrame, bucket: Column, name: str, by: str | None = "country") -> DataFrame:
    """Stored keys per time bucket (and ``by``); invalid times form the null bucket."""
    timed = with_visit_time(table).select("key", *([by] if by else []), bucket.alias(name))
    cols = [name] + ([by] if by else [])
    return timed.groupBy(*cols).agg(F.count("key").alias("visit_count"))


def first_last_visits(table: DataFrame) -> DataFrame:
    """Per stored user id: stored keys and smallest and largest valid visit time."""
    return (
        with_visit_time(table)
        .groupBy("user_id")
        .agg(
            F.count("key").alias("visit_count"),
            F.min("visit_time").alias("first_visit"),
            F.max("visit_time").alias("last_visit"),
        )
    )


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(ts.cast("date"), "month")
