"""Jobs on the key space: ranges, split points, lookups, previews, layouts,
cell reshaping and catalog reads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.catalogs import USERS, VISIT_SPLIT_POINTS, VISITS, VISITS_ENRICHED, Catalog
from visitlake.operators import cells, keyspace, layout
from visitlake.operators.quality import invalid_profiles
from visitlake.plans import inputs
from visitlake.plans.enrichment import enriched_table
from visitlake.plans.loading import users_table, visits_table
from visitlake.plans.sql_base import ENRICHED_CTE, USERS_CTE, VISITS_CTE, with_ctes
from visitlake.sources.catalog_reader import read_table
from visitlake.sources.event_log import own_event_log, shuffle_bytes
from visitlake.tables import Warehouse


def assign_key_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored visit key with its range under the six split points."""
    _, visits = visits_table(spark, folder)
    return keyspace.assign_ranges(visits, VISIT_SPLIT_POINTS)


def key_range_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored visits in each of the seven key ranges."""
    _, visits = visits_table(spark, folder)
    return keyspace.range_counts(visits, VISIT_SPLIT_POINTS)


def approx_split_points(spark: SparkSession, folder: str) -> DataFrame:
    """Six split points giving seven nearly equal key ranges."""
    _, visits = visits_table(spark, folder)
    return keyspace.split_points(visits, ranges=7)


def preview_visits_table(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty smallest keys of the visits table, untruncated."""
    _, visits = visits_table(spark, folder)
    return keyspace.preview(visits, 20)


def _answered(answer: Callable, spark: SparkSession, folder: str, kind: str, warehouse: Warehouse | None) -> DataFrame:
    """Answer the requests of ``folder`` from a stored warehouse, or from one loaded from the same folder."""
    wh, enriched = enriched_table(spark, warehouse or folder)
    tables = {VISITS.name: wh.read(VISITS.name), USERS.name: wh.read(USERS.name), VISITS_ENRICHED.name: enriched}
    return answer(inputs.lookups(spark, folder).where(F.col("kind") == kind), tables)


def lookup_keys(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Exact-key requests answered against visits, users and enriched visits."""
    return _answered(keyspace.lookup_keys, spark, folder, "key", warehouse)


def scan_key_prefix(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Key-prefix requests with matched rows and key bounds."""
    return _answered(keyspace.scan_prefixes, spark, folder, "prefix", warehouse)


def visits_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Stored visits as long-form cells."""
    _, visits = visits_table(spark, folder)
    return cells.to_cells(visits, VISITS)


def visits_to_sparse_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored visits as one row of non-null cells per key."""
    _, visits = visits_table(spark, folder)
    return cells.to_sparse_rows(visits, VISITS)


def cells_to_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form cells gathered back into visit rows."""
    return cells.from_cells(visits_to_cells(spark, folder), VISITS).select(VISITS.key, *VISITS.value_columns)


def read_visits_by_catalog(spark: SparkSession, folder: str, catalog: Catalog = VISITS) -> DataFrame:
    """The visits table read through its column catalog."""
    wh, _ = visits_table(spark, folder)
    return read_table(wh, catalog)


def read_users_by_catalog(spark: SparkSession, folder: str, catalog: Catalog = USERS) -> DataFrame:
    """The users table read through its column catalog."""
    wh, _ = users_table(spark, folder)
    return read_table(wh, catalog)


def invalid_profile_values(spark: SparkSession, folder: str) -> DataFrame:
    """Stored profiles with an invalid age or gender."""
    _, users = users_table(spark, folder)
    return invalid_profiles(users)


#: Local property of the jobs that write a layout; holds its location.
LAYOUT_PROPERTY = "visitlake.layout"


def write_layouts(warehouse: Warehouse, rows: DataFrame, partitions: int | None = None) -> dict[str, str]:
    """Write ``rows`` once per layout, each as its own table; returns table names."""
    names = {}
    context = warehouse.spark.sparkContext
    for name in layout.LAYOUTS:
        table = f"visits_{name}"
        location = f"{warehouse.root}/{table}"
        # Jobs are labelled, so that the event log tells what each layout shuffles.
        context.setJobDescription(f"layout {name}")
        context.setLocalProperty(LAYOUT_PROPERTY, location)
        try:
            arranged = layout.arrange(rows, name, partitions, VISITS.key, VISITS.key_parts)
            writer = arranged.write.mode("errorifexists").options(**warehouse.write_options)
            writer.option("path", location).saveAsTable(warehouse.qualified(table))
        finally:
            context.setJobDescription(None)
            context.setLocalProperty(LAYOUT_PROPERTY, None)
        names[name] = table
    return names


def layout_report(warehouse: Warehouse, names: dict[str, str]) -> DataFrame:
    """File count and sizes of each layout's table, the shuffle it needs and the bytes it shuffled.

    The bytes come from Spark's event log; they are null without an uncompressed one.
    """
    spark = warehouse.spark
    shuffles = {"unsorted": "round robin", "sorted": "range by key", "hashed": "hash by key"}
    log = own_event_log(spark)
    shuffled = {r["label"]: r["shuffle_bytes"] for r in shuffle_bytes(spark, log, LAYOUT_PROPERTY).collect()} if log else {}
    parts = []
    for name, table in names.items():
        location = f"{warehouse.root}/{table}"
        stats = layout.file_stats(spark, location).agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("length").alias("total_bytes"),
            F.min("length").alias("min_file_bytes"),
            F.max("length").alias("max_file_bytes"),
        )
        written = shuffled.get(location, 0) if log else None
        parts.append(stats.select(F.lit(name).alias("layout"), "*", F.lit(shuffles[name]).alias("shuffle"), F.lit(written).cast("bigint").alias("shuffle_bytes")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def visits_layout_files(spark: SparkSession, folder: str) -> DataFrame:
    """File count, file sizes and shuffled bytes of the visits table in each of the three layouts."""
    wh, visits = visits_table(spark, folder)
    return layout_report(wh, write_layouts(wh, visits))


def arrange_visits_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The visits table written unsorted, key-sorted and key-hashed; returns
    the rows of each layout's table with the layout name."""
    wh, visits = visits_table(spark, folder)
    names = write_layouts(wh, visits)
    frames = [wh.read(t).select(F.lit(name).alias("layout"), VISITS.key, *VISITS.value_columns) for name, t in names.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -- reference SQL ------------------------------------------------------------

_RANGE_ID = " + ".join(f"CAST(key >= '{p}' AS INTEGER)" for p in VISIT_SPLIT_POINTS)

ASSIGN_KEY_RANGES_SQL = with_ctes(VISITS_CTE, f"SELECT key, CAST({_RANGE_ID} AS INTEGER) AS range_id FROM visits")

KEY_RANGE_ROW_COUNTS_SQL = with_ctes(
    VISITS_CTE,
    f"""
SELECT CAST(r.range_id AS INTEGER) AS range_id, r.lower_bound, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM (SELECT * FROM (VALUES {", ".join(f"({i}, {'NULL' if i == 0 else repr(VISIT_SPLIT_POINTS[i - 1])})" for i in range(len(VISIT_SPLIT_POINTS) + 1))}) AS t(range_id, lower_bound)) r
LEFT JOIN (SELECT {_RANGE_ID} AS range_id, count(*) AS n FROM visits GROUP BY 1) c ON r.range_id = c.range_id
""",
)

PREVIEW_VISITS_TABLE_SQL = with_ctes(VISITS_CTE, "SELECT * FROM visits ORDER BY key LIMIT 20")

_TARGETS = """,
targets AS (
  SELECT 'visits' AS target, key FROM visits
  UNION ALL SELECT 'users', key FROM users
  UNION ALL SELECT 'visits_enriched', key FROM enriched
)"""

LOOKUP_KEYS_SQL = with_ctes(
    ENRICHED_CTE + _TARGETS,
    """
SELECT l.request_id, l.target, t.key FROM lookups l JOIN targets t ON l.target = t.target AND l.probe = t.key
WHERE l.kind = 'key'
""",
)

SCAN_KEY_PREFIX_SQL = with_ctes(
    ENRICHED_CTE + _TARGETS,
    """
SELECT l.request_id, l.target, count(t.key) AS matched_rows, min(t.key) AS first_key, max(t.key) AS last_key
FROM lookups l LEFT JOIN targets t ON l.target = t.target AND starts_with(t.key, l.probe || '#')
WHERE l.kind = 'prefix'
GROUP BY l.request_id, l.target
""",
)

VISITS_TO_CELLS_SQL = with_ctes(
    VISITS_CTE,
    """
SELECT key, 'info' AS family, 'user_id' AS qualifier, user_id AS value FROM visits
UNION ALL SELECT key, 'info', 'page', page FROM visits
UNION ALL SELECT key, 'info', 'country', country FROM visits
UNION ALL SELECT key, 'info', 'timestamp', "timestamp" FROM visits
""",
)

VISITS_TO_SPARSE_ROWS_SQL = with_ctes(
    VISITS_CTE,
    """
SELECT key, [struct_pack(family := 'info', qualifier := 'country', value := country),
             struct_pack(family := 'info', qualifier := 'page', value := page),
             struct_pack(family := 'info', qualifier := 'timestamp', value := "timestamp"),
             struct_pack(family := 'info', qualifier := 'user_id', value := user_id)] AS cells
FROM visits
""",
)

CELLS_TO_VISITS_SQL = with_ctes(VISITS_CTE, "SELECT * FROM visits")
READ_VISITS_BY_CATALOG_SQL = CELLS_TO_VISITS_SQL
READ_USERS_BY_CATALOG_SQL = with_ctes(USERS_CTE, "SELECT * FROM users")

INVALID_PROFILE_VALUES_SQL = with_ctes(
    USERS_CTE,
    """
SELECT * FROM (
  SELECT key, age, gender,
         coalesce(regexp_full_match(age, '[0-9]{1,3}') AND try_cast(age AS INTEGER) <= 120, false) AS age_valid,
         coalesce(gender IN ('M', 'F'), false) AS gender_valid
  FROM users
) WHERE NOT age_valid OR NOT gender_valid
""",
)

ARRANGE_VISITS_LAYOUT_SQL = with_ctes(
    VISITS_CTE,
    """
SELECT l.layout, v.* FROM visits v CROSS JOIN (VALUES ('unsorted'), ('sorted'), ('hashed')) AS l(layout)
""",
)
