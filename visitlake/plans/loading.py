"""Loading export lines into the keyed visits and users tables.

Every load validates its target first, builds one row per key, merges it with
the stored rows (new keys inserted, supplied values overwriting) and publishes
the merged table as one new version.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.catalogs import USERS, VISITS, Catalog
from visitlake.operators.erasure import without_erased
from visitlake.operators.records import conform, keyed_records, keyed_user_changes, keyed_users, keyed_visits
from visitlake.plans import inputs
from visitlake.plans.sql_base import STRIP, USERS_CSV_CTE, USERS_CTE, VISITS_CSV_CTE, VISITS_CTE, with_ctes
from visitlake.sources.catalog_reader import read_table
from visitlake.sources.files import header_fields, read_export_lines, read_split_lines
from visitlake.sources.lines import PROFILE_FIELDS, VISIT_FIELDS, parse_lines, without_cr
from visitlake.tables import Warehouse


def bulk_load_visits(warehouse: Warehouse, lines: DataFrame, split: str = "positional") -> DataFrame:
    """Load visit lines into the existing visits table (upsert by key)."""
    warehouse.require(VISITS.name)
    records = without_erased(warehouse, parse_lines(lines, VISIT_FIELDS, split), "user_id")
    return warehouse.upsert(VISITS, keyed_visits(records), ranged=True)


def bulk_load_users(warehouse: Warehouse, lines: DataFrame, split: str = "positional") -> DataFrame:
    """Load profile lines into the existing users table (upsert by key)."""
    warehouse.require(USERS.name)
    return warehouse.upsert(USERS, without_erased(warehouse, keyed_users(parse_lines(lines, PROFILE_FIELDS, split)), "key"))


def reload_visits(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Replace the visits table's contents with the rows built from ``lines``.

    Creates the table if absent. Nothing stored before survives; the new
    contents are published as one version, and a failed reload leaves the old one.
    """
    warehouse.create(VISITS)
    records = without_erased(warehouse, parse_lines(lines, VISIT_FIELDS), "user_id")
    return warehouse.publish(VISITS, keyed_visits(records), ranged=True)


def upsert_visit_files(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert each export file as one batch, files applied in byte order of name.

    Applying the batches one after another and merging them in one pass with
    the file name as precedence give the same table: per key the latest file
    wins, then the greatest visit_id, then the greatest value. The single pass
    rewrites the table once instead of once per file.
    """
    warehouse.require(VISITS.name)
    records = without_erased(warehouse, parse_lines(lines, VISIT_FIELDS), "user_id")
    return warehouse.upsert(VISITS, keyed_visits(records, batch=F.col("file_name")), ranged=True)


def apply_user_changes(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Apply typed change records to the users table in one merge."""
    warehouse.require(USERS.name)
    return warehouse.upsert(USERS, without_erased(warehouse, keyed_user_changes(changes), "key"))


def load_visit_files(warehouse: Warehouse, path: str, split: str = "positional") -> DataFrame:
    """Load text export files of visits into the visits table, created if absent."""
    warehouse.create(VISITS)
    return bulk_load_visits(warehouse, without_cr(read_export_lines(warehouse.spark, path)), split)


def load_profile_files(warehouse: Warehouse, path: str, split: str = "positional") -> DataFrame:
    """Load text export files of user profiles into the users table, created if absent."""
    warehouse.create(USERS)
    return bulk_load_users(warehouse, without_cr(read_export_lines(warehouse.spark, path)), split)


#: Largest stored file of a load driven by a catalog.
MAX_FILE_BYTES = 256 * 1024 * 1024


def read_catalog(spark: SparkSession, path: str) -> Catalog:
    """The table description in the JSON file at ``path``; visits and users keep their own key rule and ranges."""
    catalog = Catalog.from_json(spark.read.text(path, wholetext=True).first()["value"])
    known = {VISITS.name: VISITS, USERS.name: USERS}.get(catalog.name)
    return replace(catalog, key_parts=known.key_parts, split_points=known.split_points) if known else catalog


def load_files_by_catalog(warehouse: Warehouse, catalog_path: str, data_path: str, max_file_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Load quoted-CSV files into the table that a JSON catalog names; returns the table read through the catalog.

    The files' header names their fields. Values stay text unless the catalog
    gives a type. Fails before writing if the table does not exist or the files
    lack a field. The warehouse's writer options apply to the stored files, none of
    which exceeds ``max_file_bytes``.
    """
    spark = warehouse.spark
    catalog = read_catalog(spark, catalog_path)
    warehouse.require(catalog.name)
    fields = header_fields(spark, data_path)
    missing = {*(catalog.key_parts or (catalog.key,)), *catalog.value_columns} - set(fields)
    if missing:
        raise ValueError(f"files under {data_path} have no field {', '.join(sorted(missing))}")
    records = parse_lines(without_cr(read_split_lines(spark, data_path)), fields, "csv")
    rows = keyed_records(records, catalog)
    user = {VISITS.name: "user_id", USERS.name: catalog.key}.get(catalog.name)
    rows = without_erased(warehouse, rows, user) if user else rows
    warehouse.upsert(catalog, conform(rows, catalog), max_file_bytes=max_file_bytes)
    return read_table(warehouse, catalog)


def visits_table(spark: SparkSession, folder: str | Warehouse, warehouse: Warehouse | None = None) -> tuple[Warehouse, DataFrame]:
    """A warehouse whose visits table holds all visit lines of ``folder``.

    A warehouse in place of the folder is used as it is, without loading.
    """
    if isinstance(folder, Warehouse):
        return folder, folder.read(VISITS.name)
    wh = warehouse or Warehouse.scratch(spark)
    wh.create(VISITS)
    return wh, bulk_load_visits(wh, inputs.visit_lines(spark, folder))


def users_table(spark: SparkSession, folder: str | Warehouse, warehouse: Warehouse | None = None) -> tuple[Warehouse, DataFrame]:
    """A warehouse whose users table holds all profile lines of ``folder``, or that warehouse itself."""
    if isinstance(folder, Warehouse):
        return folder, folder.read(USERS.name)
    wh = warehouse or Warehouse.scratch(spark)
    wh.create(USERS)
    return wh, bulk_load_users(wh, inputs.profile_lines(spark, folder))


# -- jobs ---------------------------------------------------------------------


def load_visits_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load all visit lines into an empty visits table; returns the table."""
    return visits_table(spark, folder)[1]


def load_visits_csv_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """Load visit lines split as quoted CSV (values kept as text)."""
    wh = Warehouse.scratch(spark)
    wh.create(VISITS)
    return bulk_load_visits(wh, inputs.visit_lines(spark, folder), split="csv")


def load_users_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load all profile lines into an empty users table; returns the table."""
    return users_table(spark, folder)[1]


def load_users_csv_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """Load profile lines split as quoted CSV (values kept as text)."""
    wh = Warehouse.scratch(spark)
    wh.create(USERS)
    return bulk_load_users(wh, inputs.profile_lines(spark, folder), split="csv")


def upsert_visits_direct(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every visit export file, one batch per file, into an empty table."""
    wh = Warehouse.scratch(spark)
    wh.create(VISITS)
    return upsert_visit_files(wh, inputs.visit_lines(spark, folder))


def upsert_user_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Load the users table, then apply all profile change batches to it."""
    wh, _ = users_table(spark, folder)
    return apply_user_changes(wh, inputs.profile_changes(spark, folder))


def reload_visits_table(spark: SparkSession, folder: str) -> DataFrame:
    """Fully reload the visits table from all visit lines; returns the table."""
    return reload_visits(Warehouse.scratch(spark), inputs.visit_lines(spark, folder))


# -- reference SQL ------------------------------------------------------------

LOAD_VISITS_BULK_SQL = with_ctes(VISITS_CTE, "SELECT * FROM visits")

RELOAD_VISITS_TABLE_SQL = LOAD_VISITS_BULK_SQL

LOAD_VISITS_CSV_BULK_SQL = with_ctes(VISITS_CSV_CTE, "SELECT * FROM visits")

LOAD_USERS_BULK_SQL = with_ctes(USERS_CTE, "SELECT * FROM users")

LOAD_USERS_CSV_BULK_SQL = with_ctes(USERS_CSV_CTE, "SELECT * FROM users")

UPSERT_VISITS_DIRECT_SQL = with_ctes(
    VISITS_CTE,
    """
SELECT key, user_id, page, country, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY file_name DESC, visit_id DESC, page DESC) AS rn FROM v_keyed
) WHERE rn = 1
""",
)

_CHANGE_COLUMNS = ("first_name", "last_name", "age", "gender")

UPSERT_USER_CHANGES_SQL = with_ctes(
    USERS_CTE
    + """,
ch AS (
  SELECT """
    + STRIP.format("user_id")
    + """ AS key, first_name, last_name, age, gender, batch_no FROM profile_changes
),
ch_w AS (
  SELECT *, """
    + ", ".join(
        f"max(CASE WHEN {c} IS NOT NULL THEN batch_no END) OVER (PARTITION BY key) AS b_{c}" for c in _CHANGE_COLUMNS
    )
    + """ FROM ch
),
ch_k AS (
  SELECT key, """
    + ", ".join(f"max(CASE WHEN batch_no = b_{c} THEN {c} END) AS {c}" for c in _CHANGE_COLUMNS)
    + """ FROM ch_w GROUP BY key
)""",
    """
SELECT * FROM (
  SELECT coalesce(c.key, u.key) AS key, """
    + ", ".join(f"coalesce(c.{c}, u.{c}) AS {c}" for c in _CHANGE_COLUMNS)
    + """
  FROM users u FULL OUTER JOIN ch_k c ON u.key = c.key
) WHERE NOT (first_name IS NULL AND last_name IS NULL AND age IS NULL AND gender IS NULL)
""",
)
