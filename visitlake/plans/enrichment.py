"""Enrichment jobs: visits joined with user profiles, and what the join drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.catalogs import USERS, VISITS, VISITS_ENRICHED
from visitlake.functions.values import age_band
from visitlake.operators import joins, layout
from visitlake.operators.cells import group_families
from visitlake.plans.loading import users_table, visits_table
from visitlake.plans.sql_base import ENRICHED_CTE, with_ctes
from visitlake.tables import Warehouse


def loaded(spark: SparkSession, folder: str) -> tuple[Warehouse, DataFrame, DataFrame]:
    """A fresh warehouse with the visits and users tables loaded from ``folder``."""
    wh, visits = visits_table(spark, folder)
    _, users = users_table(spark, folder, wh)
    return wh, visits, users


def save_enriched(warehouse: Warehouse, enriched: DataFrame) -> DataFrame:
    """Create ``visits_enriched`` if absent and upsert rows under the visit key."""
    warehouse.create(VISITS_ENRICHED)
    return warehouse.upsert(VISITS_ENRICHED, enriched)


def enriched_table(spark: SparkSession, folder: str | Warehouse) -> tuple[Warehouse, DataFrame]:
    """A fresh warehouse holding visits, users and the saved enriched visits.

    A warehouse in place of the folder is used as it is: its enriched visits are
    read if they are stored, and joined and saved only if not.
    """
    if isinstance(folder, Warehouse) and folder.exists(VISITS_ENRICHED.name):
        return folder, folder.read(VISITS_ENRICHED.name)
    wh, visits, users = loaded(spark, folder)
    return wh, save_enriched(wh, joins.enrich(visits, users))


def bucketed_copy(warehouse: Warehouse, rows: DataFrame, name: str, column: str, buckets: int, hot: list[str]) -> str:
    """Store ``rows`` as a table bucketed and sorted by ``column``; returns its folder.

    Rows of ordinary values are hash-partitioned into their bucket, one file per
    bucket. Rows of hot values are spread over several writer tasks, which add
    extra files to the same bucket, so no single task writes a hot bucket.
    """
    location = f"{warehouse.root}/{name}-{buckets}"
    if hot:
        cold = rows.where(~F.col(column).isin(hot)).repartition(buckets, column)
        spread = max(2, buckets // 4)
        hot_rows = rows.where(F.col(column).isin(hot)).repartition(spread)
        rows = cold.unionByName(hot_rows)
    else:
        rows = rows.repartition(buckets, column)
    (
        rows.write.bucketBy(buckets, column)
        .sortBy(column)
        .option("path", location)
        .mode("errorifexists")
        .saveAsTable(warehouse.qualified(name))
    )
    return location


def bucket_count(spark: SparkSession, location: str, target_bytes: int = 128 * 1024 * 1024) -> int:
    """Buckets for a copy of the table stored at ``location``: about one per
    ``target_bytes`` of its files. Sizes come from the file listing."""
    total = layout.file_stats(spark, location).agg(F.sum("length")).first()[0] or 0
    return max(1, -(-total // target_bytes))


def enrich_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich every stored visit and save the result as ``visits_enriched``."""
    return enriched_table(spark, folder)[1]


def enrich_visits_shuffle(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich with a shuffle join on user id (no side copied to every task),
    salting users that hold a large share of the visits."""
    _, visits, users = loaded(spark, folder)
    return joins.enrich_shuffle(visits, users)


def enrich_visits_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich over copies of both tables bucketed and sorted by user id."""
    wh, visits, users = loaded(spark, folder)
    buckets = bucket_count(spark, wh.location(VISITS.name))
    hot = joins.hot_values(visits.select("user_id"), "user_id", min_share=0.01)
    visits_path = bucketed_copy(wh, visits, "visits_by_user", "user_id", buckets, hot)
    bucketed_copy(wh, users, "users_by_user", "key", buckets, [])
    return joins.enrich_bucketed(
        wh.read("visits_by_user"), wh.read("users_by_user"), hot, visits_files=spark.read.parquet(visits_path)
    )


def enriched_family_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched visits with visit and user fields nested in two records."""
    _, enriched = enriched_table(spark, folder)
    return group_families(enriched, VISITS_ENRICHED)


def enriched_visits_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched visits per stored gender."""
    _, enriched = enriched_table(spark, folder)
    return enriched.groupBy("gender").agg(F.count("key").alias("visit_count"))


def enriched_visits_by_gender_and_page(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched visits per stored gender and page."""
    _, enriched = enriched_table(spark, folder)
    return enriched.groupBy("gender", "page").agg(F.count("key").alias("visit_count"))


def enriched_visits_by_age_band_and_country(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched visits per ten-year age band and country."""
    _, enriched = enriched_table(spark, folder)
    return enriched.groupBy(age_band("age").alias("age_band"), "country").agg(F.count("key").alias("visit_count"))


def visits_without_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Visiting user ids with no stored profile, with their stored visit counts."""
    _, visits, users = loaded(spark, folder)
    per_user = visits.groupBy("user_id").agg(F.count("key").alias("visit_count"))
    return per_user.join(users.select(F.col("key").alias("user_id")), "user_id", "left_anti")


def users_without_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Stored profiles whose key is no stored visit's user id."""
    _, visits, users = loaded(spark, folder)
    visitors = visits.select(F.col("user_id").alias("key")).distinct()
    return users.join(visitors, "key", "left_anti").select("key", *USERS.value_columns)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the visits, users and enriched visits tables."""
    wh, enriched = enriched_table(spark, folder)
    parts = [
        wh.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in (VISITS.name, USERS.name)
    ]
    parts.append(enriched.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(VISITS_ENRICHED.name).alias("table_name"), "row_count"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# -- reference SQL ------------------------------------------------------------

ENRICH_VISITS_SQL = with_ctes(ENRICHED_CTE, "SELECT * FROM enriched")
ENRICH_VISITS_SHUFFLE_SQL = ENRICH_VISITS_SQL
ENRICH_VISITS_BUCKETED_SQL = ENRICH_VISITS_SQL

ENRICHED_FAMILY_GROUPS_SQL = with_ctes(
    ENRICHED_CTE,
    """
SELECT key,
       struct_pack(user_id := user_id, page := page, country := country, "timestamp" := "timestamp") AS visit,
       struct_pack(first_name := first_name, last_name := last_name, age := age, gender := gender) AS "user"
FROM enriched
""",
)

ENRICHED_VISITS_BY_GENDER_SQL = with_ctes(ENRICHED_CTE, "SELECT gender, count(*) AS visit_count FROM enriched GROUP BY gender")

ENRICHED_VISITS_BY_GENDER_AND_PAGE_SQL = with_ctes(
    ENRICHED_CTE, "SELECT gender, page, count(*) AS visit_count FROM enriched GROUP BY gender, page"
)

ENRICHED_VISITS_BY_AGE_BAND_AND_COUNTRY_SQL = with_ctes(
    ENRICHED_CTE,
    """
SELECT CASE WHEN regexp_full_match(age, '[0-9]{1,3}') AND CAST(age AS INTEGER) <= 120
            THEN CAST(floor(CAST(age AS INTEGER) / 10) * 10 AS INTEGER) END AS age_band,
       country, count(*) AS visit_count
FROM enriched GROUP BY ALL
""",
)

VISITS_WITHOUT_PROFILE_SQL = with_ctes(
    ENRICHED_CTE,
    """
SELECT user_id, count(*) AS visit_count FROM visits
WHERE user_id NOT IN (SELECT key FROM users) GROUP BY user_id
""",
)

USERS_WITHOUT_VISITS_SQL = with_ctes(
    ENRICHED_CTE,
    """
SELECT key, first_name, last_name, age, gender FROM users
WHERE key NOT IN (SELECT user_id FROM visits)
""",
)

TABLE_ROW_COUNTS_SQL = with_ctes(
    ENRICHED_CTE,
    """
SELECT 'visits' AS table_name, count(*) AS row_count FROM visits
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'visits_enriched', count(*) FROM enriched
""",
)
