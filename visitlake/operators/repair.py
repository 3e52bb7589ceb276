"""Keys that one load route wrote in another form, brought back to one form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.catalogs import USERS, VISITS, Catalog
from visitlake.functions.values import visit_time
from visitlake.operators.cleaning import full_user_id
from visitlake.operators.records import with_key


def full_time(text: str) -> Column:
    """A valid visit time with ``T`` between date and time; other texts as they are."""
    t = F.col(text)
    return F.when(visit_time(t).isNotNull(), F.concat(F.left(t, F.lit(10)), F.lit("T"), F.substring(t, F.lit(12), F.length(t)))).otherwise(t)


def _merged(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """One row for each new key: the row that had it before, or else the one with the greatest old key.

    The result is range-partitioned by key, ready to be stored sorted.
    """
    best = F.max(F.struct(F.col("old_key") == F.col("key"), "old_key", *catalog.value_columns)).alias("best")
    merged = rows.repartitionByRange("key").groupBy("key").agg(best, F.count("*").alias("merged_rows"))
    return merged.select("key", F.col("best.old_key").alias("old_key"), "merged_rows", *[F.col(f"best.{c}").alias(c) for c in catalog.value_columns])


def repaired_visits(visits: DataFrame) -> DataFrame:
    """(key, old_key, merged_rows, visit columns) with full user ids and times."""
    rows = visits.withColumnRenamed("key", "old_key").withColumn("user_id", full_user_id(F.col("user_id"))).withColumn("timestamp", full_time("timestamp"))
    return _merged(with_key(rows, VISITS), VISITS)


def repaired_users(users: DataFrame) -> DataFrame:
    """(key, old_key, merged_rows, profile columns) with full user ids."""
    return _merged(users.select(full_user_id(F.col("key")).alias("key"), F.col("key").alias("old_key"), *USERS.value_columns), USERS)
