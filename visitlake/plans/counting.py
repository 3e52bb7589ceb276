"""Counting jobs: visits per column from raw lines or from the visits table,
rankings, time series and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.functions.values import canonical_page
from visitlake.operators import approx, counts
from visitlake.plans import inputs
from visitlake.plans.loading import visits_table
from visitlake.plans.sql_base import VISIT_RECORDS_CTE, VISITS_CTE, visit_time, with_ctes


def count_file_visits(spark: SparkSession, folder: str, by: str) -> DataFrame:
    """Accepted visit lines per verbatim value of ``by``, without loading a table."""
    counts.check_countable(by)
    return counts.count_records(inputs.visit_records(spark, folder), by)


def count_table_visits(spark: SparkSession, folder: str, by: str) -> DataFrame:
    """Stored visits (distinct keys) per value of ``by`` from the visits table."""
    counts.check_countable(by)
    _, visits = visits_table(spark, folder)
    return counts.count_stored(visits, by)


def count_file_visits_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted visit lines per verbatim country."""
    return count_file_visits(spark, folder, "country")


def count_file_visits_by_user_id(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted visit lines per verbatim user_id."""
    return count_file_visits(spark, folder, "user_id")


def count_file_visits_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted visit lines per verbatim page."""
    return count_file_visits(spark, folder, "page")


def count_table_visits_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Stored visits per country."""
    return count_table_visits(spark, folder, "country")


def count_table_visits_by_user_id(spark: SparkSession, folder: str) -> DataFrame:
    """Stored visits per user_id."""
    return count_table_visits(spark, folder, "user_id")


def count_table_visits_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """Stored visits per page."""
    return count_table_visits(spark, folder, "page")


def reconcile_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Country counts from raw lines against counts from the loaded table."""
    file_counts = count_file_visits(spark, folder, "country")
    table_counts = count_table_visits(spark, folder, "country")
    return counts.reconcile(file_counts, table_counts, "country", "file_count", "table_count")


def top_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """The ten users with the most stored visits."""
    return counts.top_k(count_table_visits(spark, folder, "user_id"), "user_id", 10)


def visits_by_country_and_user(spark: SparkSession, folder: str) -> DataFrame:
    """Stored visits per (country, user_id)."""
    _, visits = visits_table(spark, folder)
    return visits.groupBy("country", "user_id").agg(F.count("key").alias("visit_count"))


def top_users_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most active users within each country."""
    return counts.top_k_per_group(visits_by_country_and_user(spark, folder), "country", "user_id", 10)


def visits_per_user_per_country_top(spark: SparkSession, folder: str) -> DataFrame:
    """The most active user of each country; among equals the smallest user id."""
    return counts.top_k_per_group(visits_by_country_and_user(spark, folder), "country", "user_id", 1).drop("rank")


def distinct_visitors_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored user ids per country."""
    _, visits = visits_table(spark, folder)
    return visits.groupBy("country").agg(F.count_distinct("user_id").alias("visitors"))


def page_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Stored visits per (country, page) and the page's share of the country."""
    _, visits = visits_table(spark, folder)
    per_page = visits.groupBy("country", "page").agg(F.count("key").alias("visit_count"))
    return counts.share_within(per_page, "country")


def page_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pages with their canonical path and stored visits, exposing
    case, trailing-slash and query-string variants of the same page."""
    _, visits = visits_table(spark, folder)
    per_page = counts.count_stored(visits, "page")
    return per_page.select("page", canonical_page("page").alias("canonical_page"), "visit_count")


def visit_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of users having each number of stored visits."""
    return counts.histogram(count_table_visits(spark, folder, "user_id"))


def visit_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored key with its timestamp read as a local date-time, or null."""
    _, visits = visits_table(spark, folder)
    return counts.with_visit_time(visits).select("key", "visit_time")


def daily_visits_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Stored visits per calendar day and country."""
    _, visits = visits_table(spark, folder)
    return counts.count_by_time(visits, F.to_date("visit_time"), "visit_date")


def hourly_visits_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Stored visits per hour of day (as written) and country."""
    _, visits = visits_table(spark, folder)
    return counts.count_by_time(visits, F.hour("visit_time").cast("int"), "hour_of_day")


def monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users and stored visits per calendar month."""
    _, visits = visits_table(spark, folder)
    timed = counts.with_visit_time(visits).withColumn("month", counts.month_start(F.col("visit_time")))
    return timed.groupBy("month").agg(
        F.count_distinct("user_id").alias("active_users"), F.count("key").alias("visit_count")
    )


def user_first_last_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: stored visits, first and last valid visit time."""
    _, visits = visits_table(spark, folder)
    return counts.first_last_visits(visits)


def new_visitors_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Users by the month of their first valid stored visit."""
    first = user_first_last_visit(spark, folder)
    return first.groupBy(counts.month_start(F.col("first_visit")).alias("month")).agg(
        F.count(F.lit(1)).alias("new_users")
    )


def approx_distinct_visitors_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct visiting users per country (HyperLogLog++)."""
    _, visits = visits_table(spark, folder)
    return approx.approx_distinct(visits, "country", "user_id", "visitors")


def approx_visits_per_user_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of stored visits per user."""
    per_user = count_table_visits(spark, folder, "user_id")
    return approx.approx_quantiles(per_user, "visit_count", [0.5, 0.9, 0.99])


def approx_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated twenty most visited pages from a frequent-items sketch."""
    _, visits = visits_table(spark, folder)
    return approx.approx_top(visits.select("page"), "page", 20)


# -- reference SQL ------------------------------------------------------------


def _file_counts_sql(by: str) -> str:
    return with_ctes(VISIT_RECORDS_CTE, f"SELECT {by}, count(*) AS visit_count FROM v_records GROUP BY {by}")


def _table_counts_sql(by: str) -> str:
    return with_ctes(VISITS_CTE, f"SELECT {by}, count(key) AS visit_count FROM visits GROUP BY {by}")


COUNT_FILE_VISITS_BY_COUNTRY_SQL = _file_counts_sql("country")
COUNT_FILE_VISITS_BY_USER_ID_SQL = _file_counts_sql("user_id")
COUNT_FILE_VISITS_BY_PAGE_SQL = _file_counts_sql("page")
COUNT_TABLE_VISITS_BY_COUNTRY_SQL = _table_counts_sql("country")
COUNT_TABLE_VISITS_BY_USER_ID_SQL = _table_counts_sql("user_id")
COUNT_TABLE_VISITS_BY_PAGE_SQL = _table_counts_sql("page")

RECONCILE_COUNTRY_COUNTS_SQL = with_ctes(
    VISITS_CTE,
    """
SELECT coalesce(f.country, t.country) AS country, f.n AS file_count, t.n AS table_count, f.n - t.n AS difference
FROM (SELECT country, count(*) AS n FROM v_records GROUP BY country) f
FULL OUTER JOIN (SELECT country, count(*) AS n FROM visits GROUP BY country) t ON f.country = t.country
""",
)

TOP_ACTIVE_USERS_SQL = with_ctes(
    VISITS_CTE,
    """
SELECT CAST(row_number() OVER (ORDER BY visit_count DESC, user_id) AS INTEGER) AS rank, user_id, visit_count
FROM (SELECT user_id, count(*) AS visit_count FROM visits GROUP BY user_id)
QUALIFY rank <= 10
""",
)

VISITS_BY_COUNTRY_AND_USER_SQL = with_ctes(
    VISITS_CTE, "SELECT country, user_id, count(*) AS visit_count FROM visits GROUP BY country, user_id"
)

TOP_USERS_PER_COUNTRY_SQL = with_ctes(
    VISITS_CTE,
    """
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY visit_count DESC, user_id) AS INTEGER) AS rank,
       user_id, visit_count
FROM (SELECT country, user_id, count(*) AS visit_count FROM visits GROUP BY country, user_id)
QUALIFY rank <= 10
""",
)

VISITS_PER_USER_PER_COUNTRY_TOP_SQL = with_ctes(
    VISITS_CTE,
    """
SELECT country, user_id, visit_count
FROM (SELECT country, user_id, count(*) AS visit_count FROM visits GROUP BY country, user_id) c
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT country, user_id, count(*) AS visit_count FROM visits GROUP BY country, user_id) o
  WHERE o.country = c.country AND (o.visit_count > c.visit_count OR (o.visit_count = c.visit_count AND o.user_id < c.user_id)))
""",
)

DISTINCT_VISITORS_BY_COUNTRY_SQL = with_ctes(
    VISITS_CTE, "SELECT country, count(DISTINCT user_id) AS visitors FROM visits GROUP BY country"
)

PAGE_SHARE_BY_COUNTRY_SQL = with_ctes(
    VISITS_CTE,
    """
SELECT country, page, visit_count, visit_count / sum(visit_count) OVER (PARTITION BY country) AS share
FROM (SELECT country, page, count(*) AS visit_count FROM visits GROUP BY country, page)
""",
)

VISIT_COUNT_HISTOGRAM_SQL = with_ctes(
    VISITS_CTE,
    "SELECT visit_count, count(*) AS users FROM (SELECT user_id, count(*) AS visit_count FROM visits GROUP BY user_id) GROUP BY visit_count",
)

_TIMED = f"""timed AS (SELECT key, user_id, country, {visit_time('"timestamp"')} AS visit_time FROM visits)"""

VISIT_TIMES_SQL = with_ctes(VISITS_CTE + ",\n" + _TIMED, "SELECT key, visit_time FROM timed")

DAILY_VISITS_BY_COUNTRY_SQL = with_ctes(
    VISITS_CTE + ",\n" + _TIMED,
    "SELECT CAST(visit_time AS DATE) AS visit_date, country, count(*) AS visit_count FROM timed GROUP BY ALL",
)

HOURLY_VISITS_BY_COUNTRY_SQL = with_ctes(
    VISITS_CTE + ",\n" + _TIMED,
    "SELECT CAST(hour(visit_time) AS INTEGER) AS hour_of_day, country, count(*) AS visit_count FROM timed GROUP BY ALL",
)

MONTHLY_ACTIVE_USERS_SQL = with_ctes(
    VISITS_CTE + ",\n" + _TIMED,
    """
SELECT CAST(date_trunc('month', visit_time) AS DATE) AS month, count(DISTINCT user_id) AS active_users,
       count(*) AS visit_count
FROM timed GROUP BY ALL
""",
)

USER_FIRST_LAST_VISIT_SQL = with_ctes(
    VISITS_CTE + ",\n" + _TIMED,
    """
SELECT user_id, count(*) AS visit_count, min(visit_time) AS first_visit, max(visit_time) AS last_visit
FROM timed GROUP BY user_id
""",
)

NEW_VISITORS_BY_MONTH_SQL = with_ctes(
    VISITS_CTE + ",\n" + _TIMED,
    """
SELECT CAST(date_trunc('month', first_visit) AS DATE) AS month, count(*) AS new_users
FROM (SELECT user_id, min(visit_time) AS first_visit FROM timed GROUP BY user_id) GROUP BY ALL
""",
)

PAGE_VARIANTS_SQL = with_ctes(
    VISITS_CTE,
    """
SELECT page,
       translate(CASE WHEN regexp_replace(split_part(page, '?', 1), '/+$', '') = '' AND starts_with(split_part(page, '?', 1), '/')
                      THEN '/' ELSE regexp_replace(split_part(page, '?', 1), '/+$', '') END,
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS canonical_page,
       count(*) AS visit_count
FROM visits GROUP BY page
""",
)
