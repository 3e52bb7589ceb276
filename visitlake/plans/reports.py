"""Statistics tables and text reports of visit counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.catalogs import COUNTABLE, stats_catalog
from visitlake.operators import counts
from visitlake.plans import inputs
from visitlake.plans.loading import visits_table
from visitlake.plans.sql_base import VISIT_RECORDS_CTE, VISITS_CTE, with_ctes
from visitlake.session import unique_dir
from visitlake.tables import Warehouse


def write_counts_text(counts_df: DataFrame, by: str, path: str) -> None:
    """Write ``value<TAB>count`` lines ordered by value, with no header.

    Fails before writing anything when ``path`` exists. Files are plain UTF-8
    text; the range-partitioned sort keeps part files in value order.
    """
    lines = counts_df.orderBy(by).select(
        F.concat_ws("\t", F.col(by), F.col("visit_count").cast("string")).alias("value")
    )
    lines.write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read report lines back in value order; only ``\\n`` ends a line."""
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    count = F.substring_index("line", "\t", -1)
    value = F.substring("line", F.lit(1), F.length("line") - F.length(count) - 1)
    return lines.orderBy(value)


def stats_rows(warehouse: Warehouse) -> DataFrame:
    """All three statistics tables as (stat_table, group_value, visit_count)."""
    frames = [
        warehouse.read(f"stats_{by}").select(
            F.lit(f"stats_{by}").alias("stat_table"), F.col("key").alias("group_value"), "visit_count"
        )
        for by in COUNTABLE
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def store_stats(warehouse: Warehouse, visits: DataFrame, replace: bool) -> DataFrame:
    """Write visit counts per country, user and page to their statistics tables.

    With ``replace`` each table holds only these counts; otherwise counts of groups
    present are replaced and other groups keep their stored counts.
    """
    for by in COUNTABLE:
        catalog = stats_catalog(by)
        warehouse.create(catalog)
        rows = counts.count_stored(visits, by).select(F.col(by).alias("key"), "visit_count")
        if replace:
            warehouse.publish(catalog, rows)
        else:
            warehouse.upsert(catalog, rows)
    return stats_rows(warehouse)


def load_stats_snapshot(warehouse: Warehouse, snapshot: DataFrame) -> None:
    """Store a previous run's statistics into the three tables."""
    for by in COUNTABLE:
        catalog = stats_catalog(by)
        warehouse.create(catalog)
        rows = snapshot.where(F.col("stat_table") == f"stats_{by}").select(
            F.col("group_value").alias("key"), F.col("visit_count").cast("bigint")
        ).dropDuplicates(["key"])
        warehouse.publish(catalog, rows)


def save_visit_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert this run's counts over the stored statistics."""
    wh, visits = visits_table(spark, folder)
    load_stats_snapshot(wh, inputs.stats_snapshot(spark, folder))
    return store_stats(wh, visits, replace=False)


def rebuild_visit_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the statistics tables from scratch with this run's counts."""
    wh, visits = visits_table(spark, folder)
    load_stats_snapshot(wh, inputs.stats_snapshot(spark, folder))
    return store_stats(wh, visits, replace=True)


def stats_snapshot_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored statistics against counts from the current visits, per group.

    One row per (stat_table, group_value) in either side: ``stored_count`` from
    the snapshot, ``current_count`` from the visits table (null where absent)
    and their difference, so a save or rebuild can be reviewed before it runs.
    """
    _, visits = visits_table(spark, folder)
    current = None
    for by in COUNTABLE:
        part = counts.count_stored(visits, by).select(
            F.lit(f"stats_{by}").alias("stat_table"), F.col(by).alias("group_value"), F.col("visit_count").alias("current_count")
        )
        current = part if current is None else current.unionByName(part)
    stored = (
        inputs.stats_snapshot(spark, folder)
        .select("stat_table", "group_value", F.col("visit_count").cast("bigint").alias("stored_count"))
        .dropDuplicates(["stat_table", "group_value"])
    )
    joined = stored.join(current, ["stat_table", "group_value"], "full_outer")
    return joined.select(
        "stat_table",
        "group_value",
        "stored_count",
        "current_count",
        (F.col("current_count") - F.col("stored_count")).alias("difference"),
    )


def visit_count_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per raw country value from the lines, as a text report read back."""
    path = unique_dir(spark, "report")
    by_country = counts.count_records(inputs.visit_records(spark, folder), "country")
    write_counts_text(by_country, "country", path)
    return read_text_lines(spark, path)


def table_visit_count_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored visits per page from the visits table, as a text report read back."""
    _, visits = visits_table(spark, folder)
    path = unique_dir(spark, "report")
    write_counts_text(counts.count_stored(visits, "page"), "page", path)
    return read_text_lines(spark, path)


# -- reference SQL ------------------------------------------------------------

_CURRENT_STATS = """,
current_stats AS (
  SELECT 'stats_country' AS stat_table, country AS group_value, count(*) AS visit_count FROM visits GROUP BY country
  UNION ALL SELECT 'stats_user_id', user_id, count(*) FROM visits GROUP BY user_id
  UNION ALL SELECT 'stats_page', page, count(*) FROM visits GROUP BY page
)"""

REBUILD_VISIT_STATS_SQL = with_ctes(VISITS_CTE + _CURRENT_STATS, "SELECT * FROM current_stats")

SAVE_VISIT_STATS_SQL = with_ctes(
    VISITS_CTE + _CURRENT_STATS,
    """
SELECT * FROM current_stats
UNION ALL
SELECT DISTINCT s.stat_table, s.group_value, s.visit_count FROM stats_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM current_stats c WHERE c.stat_table = s.stat_table AND c.group_value = s.group_value)
""",
)

VISIT_COUNT_TEXT_REPORT_SQL = with_ctes(
    VISIT_RECORDS_CTE,
    "SELECT country || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM v_records GROUP BY country",
)

TABLE_VISIT_COUNT_TEXT_REPORT_SQL = with_ctes(
    VISITS_CTE, "SELECT page || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM visits GROUP BY page"
)

STATS_SNAPSHOT_DRIFT_SQL = with_ctes(
    VISITS_CTE + _CURRENT_STATS,
    """
SELECT coalesce(s.stat_table, c.stat_table) AS stat_table, coalesce(s.group_value, c.group_value) AS group_value,
       s.visit_count AS stored_count, c.visit_count AS current_count, c.visit_count - s.visit_count AS difference
FROM (SELECT DISTINCT stat_table, group_value, visit_count FROM stats_snapshot) s
FULL OUTER JOIN current_stats c ON s.stat_table = c.stat_table AND s.group_value = c.group_value
""",
)
