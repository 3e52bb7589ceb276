"""Streaming jobs run to completion over the input tables of one folder.

Each reads its input table as a file stream, processes everything available
(``availableNow``), stops, and returns its result table. Run again with the
same checkpoint and warehouse, a job picks up only files it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlake.catalogs import USERS, VISITS
from visitlake.plans.loading import users_table
from visitlake.plans.sql_base import USERS_CTE, VISITS_CTE, visit_time, with_ctes
from visitlake.session import unique_dir
from visitlake.streaming import jobs
from visitlake.tables import Warehouse


def _arriving(folder: str, name: str) -> str:
    """Path under which a file stream finds the input table ``name``, be it one file or a folder of files.

    A file stream takes a plain path for a folder; braces make it a pattern, which may also match a file.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def stream_visit_counts_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-country line counts; final table after all lines streamed."""
    wh = Warehouse.scratch(spark)
    lines = jobs.line_stream(spark, _arriving(folder, "visit_lines"), "*")
    jobs.country_counts(lines, wh, unique_dir(spark, "checkpoint")).awaitTermination()
    return wh.read(jobs.COUNTRY_COUNTS.name).select("country", "visit_count")


def stream_daily_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day, per-page counts of records not too late for their file."""
    output = unique_dir(spark, "daily-page-counts")
    lines = jobs.line_stream(spark, _arriving(folder, "visit_lines"), "*")
    jobs.daily_page_counts(lines, output, unique_dir(spark, "checkpoint")).awaitTermination()
    return jobs.read_daily_page_counts(spark, output).select("visit_date", "page", "visit_count")


def stream_enrich_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched records appended as visit lines stream in."""
    _, users = users_table(spark, folder)
    output = unique_dir(spark, "enriched-stream")
    lines = jobs.line_stream(spark, _arriving(folder, "visit_lines"), "*")
    jobs.enrich_stream(lines, users, output, unique_dir(spark, "checkpoint")).awaitTermination()
    return jobs.read_enriched_stream(spark, output)


def stream_ingest_visit_files(spark: SparkSession, folder: str) -> DataFrame:
    """Visits table after streaming every export file in."""
    wh = Warehouse.scratch(spark)
    lines = jobs.line_stream(spark, _arriving(folder, "visit_lines"), "*")
    quarantine = unique_dir(spark, "quarantine")
    jobs.ingest_visit_files(lines, wh, quarantine, unique_dir(spark, "checkpoint")).awaitTermination()
    return wh.read(VISITS.name)


def stream_profile_changes_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Users table after streaming all profile changes over the loaded users."""
    wh, users = users_table(spark, folder)
    jobs.start_users_live(wh, users)
    changes = jobs.change_stream(spark, _arriving(folder, "profile_changes"), "*")
    jobs.profile_changes_upsert(changes, wh, unique_dir(spark, "checkpoint")).awaitTermination()
    return wh.read(USERS.name)



# -- reference SQL ------------------------------------------------------------

STREAM_ENRICH_VISITS_SQL = with_ctes(
    VISITS_CTE + "," + USERS_CTE,
    """
SELECT r.file_name, r.line_no, r.key, r.visit_id, r.page, u.first_name, u.last_name, u.age, u.gender
FROM v_keyed r JOIN users u ON r.user_id = u.key
""",
)

STREAM_DAILY_PAGE_COUNTS_SQL = with_ctes(
    VISITS_CTE,
    f"""
SELECT CAST(visit_time AS DATE) AS visit_date, page, count(*) AS visit_count FROM (
  SELECT page, {visit_time('"timestamp"')} AS visit_time,
         CAST(try_strptime(nullif(regexp_extract(regexp_extract(file_name, '[^/]*$'), 'visits_([0-9]{{8}})', 1), ''), '%Y%m%d') AS TIMESTAMP) AS window_start
  FROM v_trimmed
) WHERE visit_time IS NOT NULL AND (window_start IS NULL OR visit_time >= window_start - INTERVAL 24 HOURS)
GROUP BY ALL
""",
)
