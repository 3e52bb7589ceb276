"""Visitors followed over months, and counts over every combination of dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlake.operators.counts import month_start, with_visit_time


def retention(visits: DataFrame) -> DataFrame:
    """(cohort_month, months_later, active_users, cohort_users, retention).

    A user belongs to the cohort of the month of the first visit. Visits are
    reduced to one row for each user and month before months are compared.
    """
    timed = with_visit_time(visits).where("visit_time IS NOT NULL")
    months = timed.select("user_id", month_start(F.col("visit_time")).alias("month")).distinct()
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    later = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    active = months.groupBy("cohort_month", later.cast("int").alias("months_later")).agg(F.count("*").alias("active_users"))
    first = F.first("active_users").over(Window.partitionBy("cohort_month").orderBy("months_later"))
    return active.withColumn("cohort_users", first).withColumn("retention", F.col("active_users") / F.col("cohort_users"))


def cube(rows: DataFrame, dimensions: Mapping[str, Column], user: str = "user_id") -> DataFrame:
    """Rows and distinct users for every combination of the dimensions, with all subtotals.

    ``dims`` names the dimensions that a row is counted by; the others are null
    in it. Rows are first counted for each user and full combination. A user's
    combinations then form one list, from which that user's subtotals are made, so no
    task holds the subtotals of many users at once. A full combination adds its rows
    to every subtotal, and each of a user's combinations one visitor to its own.
    """
    names = list(dimensions)
    full = 2 ** len(names) - 1
    counted = rows.groupBy(F.col(user).alias("_user"), *[c.alias(name) for name, c in dimensions.items()]).agg(F.count("*").alias("n"))
    by_user = counted.groupBy("_user").agg(F.collect_list(F.struct(*names, "n")).alias("_rows"))

    def combinations(used: int) -> Column:
        """A user's different combinations of the dimensions in the bit set ``used``; only full ones carry their rows."""

        def combination(row: Column) -> Column:
            values = [F.when(F.lit(used >> k & 1 == 1), row[name]).alias(name) for k, name in enumerate(names)]
            return F.struct(F.lit(used).alias("_from"), *values, F.when(F.lit(used == full), row["n"]).otherwise(0).alias("n"))

        return F.array_distinct(F.transform("_rows", combination))

    visited = by_user.select(F.inline(F.concat(*[combinations(used) for used in range(full + 1)])))
    sets = F.when(F.col("_from") == full, F.sequence(F.lit(0), F.lit(full))).otherwise(F.array("_from"))
    parts = visited.withColumn("_set", F.explode(sets))
    used = {name: F.col("_set").bitwiseAND(1 << k) != 0 for k, name in enumerate(names)}
    visitor = (F.col("_set") == F.col("_from")).cast("bigint")
    parts = parts.select("_set", *[F.when(used[name], F.col(name)).alias(name) for name in names], "n", visitor.alias("visitor"))
    totals = parts.groupBy("_set", *names).agg(F.sum("n").alias("visit_count"), F.sum("visitor").alias("visitor_count"))
    dims = F.concat_ws(",", *[F.when(used[name], F.lit(name)) for name in names])
    return totals.select(dims.alias("dims"), *names, "visit_count", "visitor_count")
