"""Enriching visits with user profiles: an inner, many-to-one equi-join of
``visits.user_id`` to the users key, by exact text.

Three physical routes give the same rows:

* ``broadcast`` copies the users table to every task; used only after a
  check of its rows and bytes proves it small, otherwise the shuffle route runs instead.
* ``shuffle`` hash-partitions both sides on the user id. Users holding a large
  share of visits are salted: their visits spread over many tasks and their
  profile is copied to each, so one hot user never lands in one task.
* ``bucketed`` joins copies of both tables stored bucketed and sorted alike by
  user id (see ``visitlake.plans.enrichment``), so no rows move between tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VISIT_COLUMNS = ["key", "user_id", "page", "country", "timestamp"]
PROFILE_COLUMNS = ["first_name", "last_name", "age", "gender"]
ENRICHED_COLUMNS = VISIT_COLUMNS + PROFILE_COLUMNS


def fits_broadcast(df: DataFrame, max_rows: int, max_bytes: int = 256 * 1024 * 1024) -> bool:
    """True when ``df`` has at most ``max_rows`` rows with ``max_bytes`` of text; stops reading past the row bound."""
    text = F.octet_length(F.concat_ws("", *df.columns))
    rows, size = df.limit(max_rows + 1).agg(F.count("*"), F.coalesce(F.sum(text), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def hot_values(df: DataFrame, column: str, min_share: float, tracked: int = 10_000) -> list[str]:
    """Values of ``column`` holding about ``min_share`` of the rows or more.

    One pass: a frequent-items sketch (bounded memory per task, merged once)
    and the row count. Each estimate is within about ``3.5 / tracked`` of the
    rows, so values near the threshold may fall either way, which only decides
    whether they are salted. At most ``1 / min_share`` values qualify, so the
    list is bounded however large ``df`` grows.
    """
    limit = int(1 / min_share) + 1
    row = df.agg(
        F.count(F.lit(1)).alias("_total"),
        F.expr(f"approx_top_k(`{column}`, {limit}, {int(tracked)})").alias("_top"),
    ).first()
    if row is None or not row["_total"]:
        return []
    threshold = row["_total"] * min_share
    return [t["item"] for t in row["_top"] if t["item"] is not None and t["count"] >= threshold]


def _profiles(users: DataFrame) -> DataFrame:
    return users.select(F.col("key").alias("_user_key"), *PROFILE_COLUMNS)


def _finish(joined: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    return joined.select(*carry, *ENRICHED_COLUMNS)


def enrich_broadcast(visits: DataFrame, users: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Broadcast hash join; the caller has checked the users side is small.

    ``carry`` names extra visit columns kept in front of the result.
    """
    profiles = F.broadcast(_profiles(users))
    v = visits.select(*carry, *VISIT_COLUMNS)
    return _finish(v.join(profiles, v["user_id"] == profiles["_user_key"], "inner"), carry)


def enrich_shuffle(
    visits: DataFrame,
    users: DataFrame,
    hot: list[str] | None = None,
    salts: int | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Shuffle join on user id with hot users salted over ``salts`` tasks."""
    spark = visits.sparkSession
    v = visits.select(*carry, *VISIT_COLUMNS)
    profiles = _profiles(users)
    if hot is None:
        hot = hot_values(v, "user_id", min_share=0.01)
    if salts is None:
        salts = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if hot:
        is_hot_visit = F.col("user_id").isin(hot)
        v = v.withColumn("_salt", F.when(is_hot_visit, F.pmod(F.xxhash64("key"), F.lit(salts))).otherwise(F.lit(0)).cast("int"))
        is_hot_user = F.col("_user_key").isin(hot)
        profiles = profiles.withColumn(
            "_salt",
            F.explode(F.when(is_hot_user, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
        )
        cond = (v["user_id"] == profiles["_user_key"]) & (v["_salt"] == profiles["_salt"])
    else:
        cond = v["user_id"] == profiles["_user_key"]
    return _finish(v.join(profiles.hint("merge"), cond, "inner"), carry)


def enrich(visits: DataFrame, users: DataFrame, strategy: str = "auto", broadcast_max_rows: int = 500_000) -> DataFrame:
    """Enrich visits; ``strategy`` is ``auto``, ``broadcast`` or ``shuffle``.

    ``auto`` and ``broadcast`` broadcast users only when they have at most
    ``broadcast_max_rows`` rows, and shuffle otherwise.
    """
    if strategy not in ("auto", "broadcast", "shuffle"):
        raise ValueError(f"unknown join strategy {strategy!r}")
    if strategy != "shuffle" and fits_broadcast(users, broadcast_max_rows):
        return enrich_broadcast(visits, users)
    return enrich_shuffle(visits, users)


def enrich_bucketed(
    visits_bucketed: DataFrame, users_bucketed: DataFrame, hot: list[str], visits_files: DataFrame | None = None
) -> DataFrame:
    """Join bucketed copies without an exchange.

    Visits of hot users are filtered out of the bucketed scan (the filter
    reaches Parquet, whose statistics skip their sorted row groups) and joined
    by broadcasting the few hot profiles instead, so the hot bucket does not
    serialise one task. ``visits_files`` reads the same visits by path, without
    bucketing, so the hot users' rows are scanned by many tasks.
    """
    profiles = _profiles(users_bucketed).hint("merge")
    v = visits_bucketed.select(*VISIT_COLUMNS)
    if not hot:
        return _finish(v.join(profiles, v["user_id"] == profiles["_user_key"], "inner"))
    cold = v.where(~F.col("user_id").isin(hot))
    cold_joined = cold.join(profiles, cold["user_id"] == profiles["_user_key"], "inner")
    hot_profiles = F.broadcast(_profiles(users_bucketed).where(F.col("_user_key").isin(hot)))
    source = (visits_files if visits_files is not None else visits_bucketed).select(*VISIT_COLUMNS)
    hot_visits = source.where(F.col("user_id").isin(hot))
    hot_joined = hot_visits.join(hot_profiles, hot_visits["user_id"] == hot_profiles["_user_key"], "inner")
    return _finish(cold_joined).unionByName(_finish(hot_joined))
