"""From accepted export records to one row per table key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.catalogs import USERS, VISITS, Catalog
from visitlake.functions.text import strip_controls
from visitlake.functions.values import export_date
from visitlake.tables import latest_per_key, latest_record_per_key

# Profile export files are ordered by the date in their name, then by name.
USERS_FILE_DATE_STEM = r"users_(?:full|delta)_"


def trimmed(records: DataFrame, fields: list[str] | tuple[str, ...]) -> DataFrame:
    """Strip U+0000..U+0020 from both ends of every field; keep line identity."""
    keep = [c for c in records.columns if c not in fields]
    return records.select(*keep, *[strip_controls(f).alias(f) for f in fields])


def with_key(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add the row key: the key parts joined by the separator.

    A null part counts as empty so every part keeps its place; the separator
    is never escaped, and no column is ever parsed back out of a key.
    """
    parts = [F.coalesce(F.col(p), F.lit("")) for p in catalog.key_parts]
    key = parts[0] if len(parts) == 1 else F.concat_ws(catalog.key_sep, *parts)
    return df.withColumn(catalog.key, key)


def users_batch_order(file_name: Column | str = "file_name") -> list[Column]:
    """Precedence of profile export files: later export date wins, then name."""
    fn = F.col(file_name) if isinstance(file_name, str) else file_name
    return [export_date(fn, USERS_FILE_DATE_STEM), fn]


def keyed_visits(records: DataFrame, batch: Column | None = None) -> DataFrame:
    """One visits row per ``country#user_id#timestamp`` key.

    ``records`` are accepted visit records (trimmed here). The row's values
    come from the record of the latest batch, then the greatest ``visit_id`` in
    byte order, then the greatest value. ``visit_id`` is not stored.

    Records move between tasks once: the rows come range-partitioned by key, ready to
    be stored sorted. Only the key moves with a record, not the fields it is made of.
    """
    keyed = with_key(trimmed(records, ["visit_id", "user_id", "page", "country", "timestamp"]), VISITS)
    batches = [batch.alias("_batch")] if batch is not None else []
    lengths = [F.length(p).alias(f"_{p}") for p in VISITS.key_parts]
    ranged = keyed.select(VISITS.key, "visit_id", "page", *batches, *lengths).repartitionByRange(F.col(VISITS.key))
    order: list[Column | str] = ["_batch"] * len(batches) + ["visit_id", "page"]
    return latest_record_per_key(ranged.select("*", *_key_fields(VISITS)), VISITS.key, VISITS.value_columns, order)


def _key_fields(catalog: Catalog) -> list[Column]:
    """The parts that a key is made of, cut out by their lengths in columns ``_<part>``; a null length gives null."""
    fields, start = [], F.lit(1)
    for part in catalog.key_parts:
        fields.append(F.substring(F.col(catalog.key), start, F.col(f"_{part}")).alias(part))
        start = start + F.coalesce(F.col(f"_{part}"), F.lit(0)) + len(catalog.key_sep)
    return fields


def keyed_profile_records(records: DataFrame) -> DataFrame:
    """Trimmed profile records with their users key; an empty one fails the job."""
    rows = trimmed(records, ["user_id", "first_name", "last_name", "age", "gender"])
    key = F.when(F.col("user_id") == "", F.raise_error(F.lit("empty user_id in profile records"))).otherwise(F.col("user_id"))
    return rows.withColumn(USERS.key, key)


def keyed_change_records(changes: DataFrame) -> DataFrame:
    """Profile changes with their users key; an empty one fails the job."""
    key = strip_controls("user_id")
    return changes.withColumn(USERS.key, F.when(key == "", F.raise_error(F.lit("empty user_id in profile changes"))).otherwise(key))


def keyed_users(records: DataFrame, batch_order: list[Column] | None = None) -> DataFrame:
    """One users row per ``user_id`` (exact text after trimming).

    Each column takes its value from the latest export file holding the key,
    then the greatest value in byte order. An empty key fails the job, so the
    table is never switched to a version holding it.
    """
    rows = keyed_profile_records(records)
    order = batch_order if batch_order is not None else users_batch_order()
    return latest_per_key(rows, USERS.key, USERS.value_columns, order)


def keyed_user_changes(changes: DataFrame) -> DataFrame:
    """One row per changed user: for each column, the non-null value of the
    highest ``batch_no``, then the greatest value; all-null records vanish."""
    return latest_per_key(keyed_change_records(changes), USERS.key, USERS.value_columns, ["batch_no"])


def change_precedence_columns(columns: list[str]) -> list[str]:
    """Names of the columns recording which change batch supplied each value."""
    return [f"{c}_batch" for c in columns]


def apply_changes_in_any_order(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply profile changes so that arrival order does not matter.

    ``current`` holds the users columns plus ``<column>_batch``, the batch that
    supplied each value (null for values from a bulk load). Per key and column,
    the value with the greatest (batch, value) wins, and a loaded value loses
    to any change. Applying the same changes again changes nothing.
    """
    cols = USERS.value_columns
    best = keyed_changes_with_batch(changes)
    old, new = current.alias("old"), best.alias("new")
    joined = old.join(new, F.col("old.key") == F.col("new.key"), "full_outer")
    picked = []
    for c in cols:
        old_pick = F.when(
            F.col(f"old.{c}").isNotNull(),
            F.struct(F.coalesce(F.col(f"old.{c}_batch"), F.lit(-(2**31))).alias("b"), F.col(f"old.{c}").alias("v")),
        )
        new_pick = F.col(f"new.{c}_pick")
        picked.append(F.greatest(old_pick, new_pick).alias(f"_{c}"))
    merged = joined.select(F.coalesce(F.col("new.key"), F.col("old.key")).alias("key"), *picked)
    out = merged.select(
        "key",
        *[F.col(f"_{c}.v").alias(c) for c in cols],
        *[F.when(F.col(f"_{c}.b") > -(2**31), F.col(f"_{c}.b")).cast("int").alias(f"{c}_batch") for c in cols],
    )
    return out.dropna(how="all", subset=cols)


def keyed_changes_with_batch(changes: DataFrame) -> DataFrame:
    """Per changed key and column, the (batch_no, value) that wins, or null."""
    return keyed_change_records(changes).groupBy("key").agg(
        *[
            F.max(
                F.when(F.col(c).isNotNull(), F.struct(F.col("batch_no").cast("int").alias("b"), F.col(c).alias("v")))
            ).alias(f"{c}_pick")
            for c in USERS.value_columns
        ]
    )


def keyed_records(records: DataFrame, catalog: Catalog) -> DataFrame:
    """One row per key for any catalog, from records with named fields.

    Visits and users follow their own rules. Elsewhere the key is made of the
    catalog's key parts, or is a field itself, and each column takes its value
    from the last file in byte order of name, then the greatest value.
    """
    own = {VISITS.name: keyed_visits, USERS.name: keyed_users}.get(catalog.name)
    if own:
        return own(records).withColumnRenamed("key", catalog.key)
    fields = [c for c in records.columns if c not in ("file_name", "line_no")]
    rows = trimmed(records, fields)
    return latest_per_key(with_key(rows, catalog) if catalog.key_parts else rows, catalog.key, catalog.value_columns, ["file_name"])


def conform(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Keep the catalog's key and columns, under their stored names and types.

    Columns that the catalog does not list (such as ``visit_id``) are dropped. A
    value that does not fit its type becomes null.
    """
    return df.select(
        F.col(catalog.key).cast("string").alias(catalog.stored_key),
        *[F.col(c.name).try_cast(c.type).alias(c.qualifier) for c in catalog.columns],
    )
