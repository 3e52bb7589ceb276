"""How visitors behave: sessions, paths through the site, related pages, retention, and the marketing cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.functions.values import age_band, visit_time as time_of
from visitlake.operators import cohorts, related
from visitlake.operators.counts import month_start, with_visit_time
from visitlake.operators.funnel import funnel
from visitlake.operators.sessions import page_moves, sessions
from visitlake.plans.enrichment import enriched_table
from visitlake.plans.loading import visits_table
from visitlake.plans.sql_base import ENRICHED_CTE, VISITS_CTE, visit_time, with_ctes
from visitlake.tables import Warehouse


def visit_sessions(spark: SparkSession, folder: str | Warehouse) -> DataFrame:
    """Browsing sessions of every user: start, end, length, entry page and exit page."""
    return sessions(visits_table(spark, folder)[1])


def page_flows(spark: SparkSession, folder: str | Warehouse) -> DataFrame:
    """How often visitors go from one page to the next within a session."""
    return page_moves(visits_table(spark, folder)[1])


def related_pages(spark: SparkSession, folder: str | Warehouse) -> DataFrame:
    """The ten pages whose visitors overlap most with those of each page, to recommend further pages."""
    return related.related_pages(visits_table(spark, folder)[1])


def monthly_retention(spark: SparkSession, folder: str | Warehouse) -> DataFrame:
    """How many of each month's new visitors visit again in every later month."""
    return cohorts.retention(visits_table(spark, folder)[1])


def marketing_cube(spark: SparkSession, folder: str | Warehouse) -> DataFrame:
    """Enriched visits and distinct visitors by country, gender, age band and month, with all subtotals.

    With a warehouse in place of the folder, its stored enriched visits are read as they are.
    """
    _, enriched = enriched_table(spark, folder)
    month = month_start(time_of("timestamp"))
    return cohorts.cube(enriched, {"country": F.col("country"), "gender": F.col("gender"), "age_band": age_band("age"), "month": month})


#: Pages that lead to a purchase, in order.
CHECKOUT_PAGES = ("/pricing", "/cart", "/checkout")


def checkout_funnel(spark: SparkSession, folder: str | Warehouse) -> DataFrame:
    """How many visitors of each gender go from pricing through the cart to checkout within 30 days."""
    _, enriched = enriched_table(spark, folder)
    return funnel(with_visit_time(enriched).where("visit_time IS NOT NULL"), "gender", CHECKOUT_PAGES)


# -- reference SQL ------------------------------------------------------------

_SESSIONS = (
    VISITS_CTE
    + f""",
timed AS (SELECT * FROM (SELECT *, {visit_time('"timestamp"')} AS t FROM visits) WHERE t IS NOT NULL),
breaks AS (
  SELECT *, coalesce(t > lag(t) OVER w + INTERVAL 30 MINUTE, true) AS opens, lead(page) OVER w AS next_page, lead(t) OVER w AS next_t
  FROM timed WINDOW w AS (PARTITION BY user_id ORDER BY t, key)
)"""
)

VISIT_SESSIONS_SQL = with_ctes(
    _SESSIONS + ", numbered AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY t, key) AS session FROM breaks)",
    """
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS visit_count,
       arg_min(page, (t, key)) AS entry_page, arg_max(page, (t, key)) AS exit_page
FROM numbered GROUP BY user_id, session
""",
)

PAGE_FLOWS_SQL = with_ctes(
    _SESSIONS,
    """
SELECT page AS from_page, next_page AS to_page, count(*) AS moves, count(DISTINCT user_id) AS users
FROM breaks WHERE next_t <= t + INTERVAL 30 MINUTE GROUP BY ALL
""",
)

RELATED_PAGES_SQL = with_ctes(
    VISITS_CTE
    + """,
visitors AS (SELECT DISTINCT page, user_id FROM visits),
sizes AS (SELECT page, count(*) AS users FROM visitors GROUP BY page),
shared AS (
  SELECT a.page, b.page AS related_page, count(*) AS shared_users
  FROM visitors a JOIN visitors b ON a.user_id = b.user_id AND a.page <> b.page GROUP BY ALL
),
rated AS (
  SELECT shared.*, shared_users / (s.users + r.users - shared_users) AS similarity
  FROM shared JOIN sizes s ON s.page = shared.page JOIN sizes r ON r.page = related_page
)""",
    """
SELECT page, CAST(row_number() OVER (PARTITION BY page ORDER BY similarity DESC, shared_users DESC, related_page) AS INTEGER) AS rank,
       related_page, shared_users, similarity
FROM rated QUALIFY rank <= 10
""",
)

MONTHLY_RETENTION_SQL = with_ctes(
    _SESSIONS
    + """,
months AS (SELECT DISTINCT user_id, CAST(date_trunc('month', t) AS DATE) AS month FROM timed),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM months GROUP BY user_id)""",
    """
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, count(*) AS active_users,
       any_value(cohort_users) AS cohort_users, count(*) / any_value(cohort_users) AS retention
FROM months JOIN cohorts USING (user_id)
JOIN (SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY cohort_month) USING (cohort_month)
GROUP BY 1, 2
""",
)

MARKETING_CUBE_SQL = with_ctes(
    ENRICHED_CTE
    + f""",
facts AS (
  SELECT user_id, country, gender,
         CASE WHEN regexp_full_match(age, '[0-9]{{1,3}}') AND CAST(age AS INTEGER) <= 120 THEN CAST(floor(CAST(age AS INTEGER) / 10) * 10 AS INTEGER) END AS age_band,
         CAST(date_trunc('month', {visit_time('"timestamp"')}) AS DATE) AS month
  FROM enriched
)""",
    """
SELECT concat_ws(',', CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(gender) = 0 THEN 'gender' END,
                 CASE WHEN grouping(age_band) = 0 THEN 'age_band' END, CASE WHEN grouping(month) = 0 THEN 'month' END) AS dims,
       country, gender, age_band, month, count(*) AS visit_count, count(DISTINCT user_id) AS visitor_count
FROM facts GROUP BY CUBE (country, gender, age_band, month)
""",
)

CHECKOUT_FUNNEL_SQL = with_ctes(
    ENRICHED_CTE
    + f""",
timed AS (SELECT gender, user_id, split_part(page, '?', 1) AS page, {visit_time('"timestamp"')} AS t FROM enriched),
one AS (SELECT * FROM timed WHERE page = '/pricing' AND t IS NOT NULL),
two AS (SELECT one.gender, user_id, one.t AS began, timed.t FROM one JOIN timed USING (user_id) WHERE timed.page = '/cart' AND timed.t > one.t AND timed.t <= one.t + INTERVAL 720 HOUR),
three AS (SELECT two.gender, user_id FROM two JOIN timed USING (user_id) WHERE timed.page = '/checkout' AND timed.t > two.t AND timed.t <= began + INTERVAL 720 HOUR),
reached AS (
  SELECT gender, 1 AS step, count(DISTINCT user_id) AS users FROM one GROUP BY gender
  UNION ALL SELECT gender, 2, count(DISTINCT user_id) FROM two GROUP BY gender
  UNION ALL SELECT gender, 3, count(DISTINCT user_id) FROM three GROUP BY gender
),
steps AS (SELECT * FROM (SELECT DISTINCT gender FROM timed WHERE t IS NOT NULL), (VALUES (1, '/pricing'), (2, '/cart'), (3, '/checkout')) s(step, page))""",
    """
SELECT gender, step, page, coalesce(users, 0) AS users,
       coalesce(users, 0) / nullif(max(CASE WHEN step = 1 THEN users END) OVER (PARTITION BY gender), 0) AS share
FROM steps LEFT JOIN reached USING (gender, step)
""",
)
