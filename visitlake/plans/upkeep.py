"""Upkeep of stored tables: repair of keys, and a watch on unusual traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.catalogs import USERS, VISITS, VISITS_ENRICHED
from visitlake.functions.values import canonical_country
from visitlake.operators import joins
from visitlake.operators.counts import with_visit_time
from visitlake.operators.repair import repaired_users, repaired_visits
from visitlake.operators.unusual import unusual_days
from visitlake.plans.enrichment import loaded
from visitlake.plans.loading import visits_table
from visitlake.plans.sql_base import ENRICHED_CTE, VISITS_CTE, visit_time, with_ctes
from visitlake.tables import Warehouse


def repair_keys(warehouse: Warehouse) -> DataFrame:
    """Repair the keys of the stored visits and users and join them anew; returns what became of each key.

    The first version of both tables stays readable while the result is used.
    """
    parts = []
    for catalog, repaired in ((VISITS, repaired_visits), (USERS, repaired_users)):
        rows = repaired(warehouse.read(catalog.name))
        parts.append(rows.select(F.lit(catalog.name).alias("table_name"), "*"))
        warehouse.publish(catalog, rows, ranged=True)
    warehouse.create(VISITS_ENRICHED)
    warehouse.publish(VISITS_ENRICHED, joins.enrich(warehouse.read(VISITS.name), warehouse.read(USERS.name)))
    every = parts[0].unionByName(parts[1], allowMissingColumns=True)
    return every.select("table_name", "key", "old_key", "merged_rows", *VISITS.value_columns, *USERS.value_columns)


def unify_stored_keys(spark: SparkSession, folder: str | Warehouse) -> DataFrame:
    """Stored visits and profiles with ids and times in one form, so that both tables join again."""
    return repair_keys(loaded(spark, folder)[0])


def unusual_traffic_days(spark: SparkSession, folder: str | Warehouse) -> DataFrame:
    """Each country's visits by day against their usual level, to catch missing exports, outages and campaigns."""
    timed = with_visit_time(visits_table(spark, folder)[1]).where("visit_time IS NOT NULL")
    daily = timed.groupBy(canonical_country("country").alias("country"), F.to_date("visit_time").alias("day")).agg(F.count("*").alias("visits"))
    return unusual_days(daily, "country")


# -- reference SQL ------------------------------------------------------------

_FULL_ID = "CASE WHEN regexp_full_match({0}, '[0-9]{{1,7}}') THEN lpad({0}, 8, '0') ELSE {0} END"

UNIFY_STORED_KEYS_SQL = with_ctes(
    ENRICHED_CTE
    + f""",
fixed AS (
  SELECT key AS old_key, {_FULL_ID.format("user_id")} AS user_id, page, country,
         CASE WHEN {visit_time('"timestamp"')} IS NOT NULL THEN left("timestamp", 10) || 'T' || substr("timestamp", 12) ELSE "timestamp" END AS "timestamp"
  FROM visits
),
fixed_visits AS (SELECT country || '#' || user_id || '#' || "timestamp" AS key, * FROM fixed),
fixed_users AS (SELECT {_FULL_ID.format("key")} AS key, key AS old_key, first_name, last_name, age, gender FROM users)""",
    """
SELECT 'visits' AS table_name, key, old_key, count(*) OVER (PARTITION BY key) AS merged_rows, user_id, page, country, "timestamp",
       NULL AS first_name, NULL AS last_name, NULL AS age, NULL AS gender
FROM fixed_visits QUALIFY row_number() OVER (PARTITION BY key ORDER BY old_key = key DESC, old_key DESC) = 1
UNION ALL
SELECT 'users', key, old_key, count(*) OVER (PARTITION BY key), NULL, NULL, NULL, NULL, first_name, last_name, age, gender
FROM fixed_users QUALIFY row_number() OVER (PARTITION BY key ORDER BY old_key = key DESC, old_key DESC) = 1
""",
)

UNUSUAL_TRAFFIC_DAYS_SQL = with_ctes(
    VISITS_CTE
    + f""",
timed AS (
  SELECT translate(country, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS country, CAST({visit_time('"timestamp"')} AS DATE) AS day FROM visits
),
daily AS (SELECT country, day, count(*) AS n FROM timed WHERE day IS NOT NULL GROUP BY ALL),
days AS (
  SELECT country, CAST(d AS DATE) AS day FROM (SELECT DISTINCT country FROM daily),
         (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS d FROM daily)
),
filled AS (SELECT country, day, coalesce(n, 0) AS n FROM days LEFT JOIN daily USING (country, day)),
levels AS (
  SELECT a.country, a.day, a.n, count(*) FILTER (b.n > 0) AS seen, list(coalesce(b.n, 0)) AS found
  FROM filled a JOIN filled b ON a.country = b.country AND b.day >= a.day - 28 AND b.day < a.day GROUP BY ALL
),
expectations AS (
  SELECT *, list_resize(found, 28, 0) AS level, list_aggregate(list_resize(found, 28, 0), 'median') AS expected FROM levels WHERE seen >= 14
)""",
    """
SELECT country, day AS visit_date, n AS visits, expected, spread, abs(n - expected) > 5 * greatest(spread, 1) AS unusual
FROM (SELECT *, list_aggregate(list_transform(level, lambda x: abs(x - expected)), 'median') AS spread FROM expectations)
""",
)
