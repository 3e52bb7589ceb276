"""Versions of user profiles: by change batch, and as known at the time of a visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlake.catalogs import USERS
from visitlake.functions.values import export_date
from visitlake.operators.counts import with_visit_time
from visitlake.operators.records import USERS_FILE_DATE_STEM, keyed_change_records, keyed_profile_records

PROFILE = USERS.value_columns
#: Orders the sources of a value: changes before export files, later ones first.
_PICK = "struct<change: boolean, batch: int, day: date, file: string, value: string>"


def profile_versions(users: DataFrame, changes: DataFrame) -> DataFrame:
    """(key, version, from_batch, to_batch, profile): every version of each profile.

    ``users`` is the table before any change. The batches of ``changes`` apply in
    order of ``batch_no``: in a batch each column takes its greatest value, and null
    keeps the earlier one. A batch that alters nothing makes no version.
    ``from_batch`` is null for the stored profile, ``to_batch`` for the current one.

    Changes are reduced to one row for each user and batch before they are put in
    order, so a user with very many changes stays small.
    """
    batches = keyed_change_records(changes).groupBy("key", "batch_no").agg(*[F.max(c).alias(c) for c in PROFILE])
    steps = users.select("key", F.lit(None).cast("int").alias("batch_no"), *PROFILE).unionByName(
        batches.select("key", F.col("batch_no").cast("int").alias("batch_no"), *PROFILE)
    )
    in_order = Window.partitionBy("key").orderBy(F.asc_nulls_first("batch_no"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full = steps.select("key", "batch_no", F.struct(*[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in PROFILE]).alias("profile"))
    full = full.where(" OR ".join(f"profile.{c} IS NOT NULL" for c in PROFILE))
    changed = full.withColumn("before", F.lag("profile").over(in_order)).where(~F.col("before").eqNullSafe(F.col("profile")))
    return changed.select(
        "key",
        F.row_number().over(in_order).cast("int").alias("version"),
        F.col("batch_no").alias("from_batch"),
        F.lead("batch_no").over(in_order).alias("to_batch"),
        "profile.*",
    )


def _pick(column: str, change: bool, batch: Column, day: Column, file: Column) -> Column:
    source = F.struct(F.lit(change), batch, day, file, F.col(column)).cast(_PICK)
    return F.when(F.col(column).isNotNull(), source).alias(column)


def profile_sources(records: DataFrame, changes: DataFrame) -> DataFrame:
    """(key, known_from, one pick for each column): what became known of a user, and when.

    A profile export counts from the start of the day in its file name, or from
    ever if that has none; a change counts from ``received_at``. The greatest pick
    known at some time has the value that the users table would hold then.
    """
    none = F.lit(None)
    day = export_date("file_name", USERS_FILE_DATE_STEM)
    exported = keyed_profile_records(records).select(
        "key", day.cast("timestamp_ntz").alias("known_from"), *[_pick(c, False, none, day, F.col("file_name")) for c in PROFILE]
    )
    changed = keyed_change_records(changes).select(
        "key", F.col("received_at").cast("timestamp_ntz").alias("known_from"), *[_pick(c, True, F.col("batch_no"), none, none) for c in PROFILE]
    )
    return exported.unionByName(changed).groupBy("key", "known_from").agg(*[F.max(c).alias(c) for c in PROFILE])


def enrich_as_of(visits: DataFrame, sources: DataFrame) -> DataFrame:
    """Visits with a valid time and the profile that was known at that time.

    Visits and sources of one user and day are put in order together, behind a row
    that carries what earlier days left. No visit is paired with more than one
    version, and a very active user is spread over as many tasks as days. Visits
    of users not yet known are dropped.
    """
    nothing = [F.lit(None).cast(_PICK).alias(c) for c in PROFILE]
    timed = with_visit_time(visits).where("visit_time IS NOT NULL")
    visit = F.struct("key", "user_id", "page", "country", "visit_time").alias("visit")
    asked = timed.select(F.col("user_id").alias("user"), F.to_date("visit_time").alias("day"), F.col("visit_time").alias("at"), F.lit(2).alias("turn"), visit, *nothing)
    no_visit = F.lit(None).cast(asked.schema["visit"].dataType).alias("visit")
    known = sources.select(F.col("key").alias("user"), F.to_date("known_from").alias("day"), F.col("known_from").alias("at"), F.lit(1).alias("turn"), no_visit, *PROFILE)

    by_day = known.groupBy("user", "day").agg(*[F.max(c).alias(c) for c in PROFILE], F.lit(False).alias("visited"))
    days = asked.select("user", "day").distinct().select("user", "day", *nothing, F.lit(True).alias("visited"))
    by_day = by_day.unionByName(days).groupBy("user", "day").agg(*[F.max(c).alias(c) for c in PROFILE], F.max("visited").alias("visited"))
    earlier = Window.partitionBy("user").orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, -1)
    carried = by_day.select("user", "day", "visited", *[F.max(c).over(earlier).alias(c) for c in PROFILE]).where("visited")
    carried = carried.select("user", "day", F.lit(None).cast("timestamp_ntz").alias("at"), F.lit(0).alias("turn"), no_visit, *PROFILE)

    so_far = Window.partitionBy("user", "day").orderBy(F.asc_nulls_first("at"), "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    together = asked.unionByName(known).unionByName(carried)
    found = together.select("visit", *[F.max(c).over(so_far)["value"].alias(c) for c in PROFILE]).where("visit IS NOT NULL")
    return found.dropna(how="all", subset=PROFILE).select("visit.*", *PROFILE)
