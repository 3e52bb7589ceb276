"""Jobs on profile versions: the history of every profile, and visits with the profile known at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlake.catalogs import PROFILE_HISTORY
from visitlake.operators.profiles import enrich_as_of, profile_sources, profile_versions
from visitlake.plans import inputs
from visitlake.plans.loading import users_table, visits_table
from visitlake.plans.sql_base import STRIP, USERS_CTE, VISITS_CTE, visit_time, with_ctes
from visitlake.tables import Warehouse


def store_profile_history(warehouse: Warehouse, users: DataFrame, changes: DataFrame) -> DataFrame:
    """Store every version of each profile as ``user_profile_history``; an empty user id fails before anything is stored."""
    warehouse.create(PROFILE_HISTORY)
    return warehouse.publish(PROFILE_HISTORY, profile_versions(users, changes))


def user_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each user's profile, from the exports through all change batches."""
    wh, users = users_table(spark, folder)
    return store_profile_history(wh, users, inputs.profile_changes(spark, folder))


def enrich_visits_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Stored visits with their user's profile as it was known at the time of the visit."""
    _, visits = visits_table(spark, folder)
    return enrich_as_of(visits, profile_sources(inputs.profile_records(spark, folder), inputs.profile_changes(spark, folder)))


# -- reference SQL ------------------------------------------------------------

_PROFILE = ("first_name", "last_name", "age", "gender")
_FILLED = " OR ".join(f"{c} IS NOT NULL" for c in _PROFILE)

USER_PROFILE_HISTORY_SQL = with_ctes(
    USERS_CTE
    + f""",
steps AS (
  SELECT key, NULL::INTEGER AS batch_no, {", ".join(_PROFILE)} FROM users
  UNION ALL
  SELECT {STRIP.format("user_id")} AS key, batch_no, {", ".join(f"max({c})" for c in _PROFILE)} FROM profile_changes GROUP BY ALL
),
states AS (
  SELECT a.key, a.batch_no, {", ".join(f"arg_max(b.{c}, coalesce(b.batch_no, -1)) FILTER (b.{c} IS NOT NULL) AS {c}" for c in _PROFILE)}
  FROM steps a JOIN steps b ON a.key = b.key AND coalesce(b.batch_no, -1) <= coalesce(a.batch_no, -1)
  GROUP BY a.key, a.batch_no
),
changed AS (
  SELECT * FROM states WHERE {_FILLED}
  WINDOW w AS (PARTITION BY key ORDER BY batch_no NULLS FIRST)
  QUALIFY lag(key) OVER w IS NULL OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _PROFILE)}
)""",
    f"""
SELECT key, CAST(row_number() OVER w AS INTEGER) AS version, batch_no AS from_batch, lead(batch_no) OVER w AS to_batch, {", ".join(_PROFILE)}
FROM changed WINDOW w AS (PARTITION BY key ORDER BY batch_no NULLS FIRST)
""",
)

ENRICH_VISITS_AS_OF_SQL = with_ctes(
    VISITS_CTE
    + ","
    + USERS_CTE
    + f""",
timed AS (SELECT key, user_id, page, country, {visit_time('"timestamp"')} AS visit_time FROM visits),
known AS (
  SELECT key, try_strptime(nullif(left(batch, strpos(batch, '|') - 1), ''), '%Y%m%d') AS known_from, 0 AS change, batch, {", ".join(_PROFILE)} FROM p_trimmed
  UNION ALL
  SELECT {STRIP.format("user_id")}, received_at, 1, lpad(batch_no::VARCHAR, 12, '0'), {", ".join(_PROFILE)} FROM profile_changes
)""",
    f"""
SELECT v.key, v.user_id, v.page, v.country, v.visit_time,
       {", ".join(f"arg_max(k.{c}, (change, batch, k.{c})) FILTER (k.{c} IS NOT NULL) AS {c}" for c in _PROFILE)}
FROM timed v JOIN known k ON k.key = v.user_id AND (k.known_from IS NULL OR k.known_from <= v.visit_time)
WHERE v.visit_time IS NOT NULL GROUP BY ALL
HAVING count(k.first_name) + count(k.last_name) + count(k.age) + count(k.gender) > 0
""",
)
