"""The typed visits table for analysis, and a comparison of the routes that load visits."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.catalogs import VISITS, Catalog, Column
from visitlake.operators.cleaning import clean_visits, judged_visits
from visitlake.operators.layout import file_stats
from visitlake.plans import inputs
from visitlake.plans.loading import bulk_load_visits, upsert_visit_files
from visitlake.plans.sql_base import VISITS_CSV_CTE, VISITS_CTE, visit_time, with_ctes
from visitlake.tables import Warehouse

CLEAN_VISITS = Catalog(
    name="visits_clean",
    key="visit_id",
    columns=tuple(Column(n, "visit", n) for n in ("user_id", "page", "country")) + (Column("visit_time", "visit", "visit_time", "timestamp_ntz"),),
)

# Lines that give no clean visit, identified by (file_name, line_no).
SET_ASIDE = Catalog(
    name="visit_lines_set_aside",
    key="file_name",
    columns=(Column("line_no", "line", "line_no", "bigint"), Column("line", "line", "line"), Column("reason", "line", "reason")),
)

# How long each load took and what it stored.
ROUTE_COSTS = Catalog(
    name="load_route_costs",
    key="route",
    columns=(Column("seconds", "cost", "seconds", "double"),)
    + tuple(Column(n, "cost", n, "bigint") for n in ("stored_rows", "files", "total_bytes", "min_file_bytes", "max_file_bytes")),
)

#: The ways to load visit lines into an existing table.
ROUTES = {
    "bulk": bulk_load_visits,
    "csv": lambda warehouse, lines: bulk_load_visits(warehouse, lines, split="csv"),
    "direct": upsert_visit_files,
}


def store_clean_visits(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Store the clean visits of ``lines``, and apart from them every other line with its reason."""
    judged = judged_visits(lines)
    warehouse.create(SET_ASIDE)
    warehouse.publish(SET_ASIDE, judged.where("reason IS NOT NULL"), sort=False)
    warehouse.create(CLEAN_VISITS)
    return warehouse.publish(CLEAN_VISITS, clean_visits(judged))


def clean_visits_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed visits, each once, with ids and countries in one form."""
    return store_clean_visits(Warehouse.scratch(spark), inputs.visit_lines(spark, folder))


def compare_routes(report: Warehouse, lines: DataFrame) -> DataFrame:
    """Load ``lines`` by every route into a table of its own; keys on which the tables disagree, with each page.

    What each load took is stored in ``report`` as ``load_route_costs``.
    """
    spark, pages, costs = report.spark, [], []
    for route, load in ROUTES.items():
        warehouse = Warehouse.scratch(spark, f"route_{route}")
        warehouse.create(VISITS)
        began = time.perf_counter()
        table = load(warehouse, lines)
        seconds = time.perf_counter() - began
        files = file_stats(spark, warehouse.location(VISITS.name)).agg(F.count("*"), F.sum("length"), F.min("length"), F.max("length")).first()
        costs.append((route, seconds, table.count(), *files))
        pages.append(table.select("key", F.lit(route).alias("route"), "page"))
    report.create(ROUTE_COSTS)
    report.publish(ROUTE_COSTS, spark.createDataFrame(costs, ROUTE_COSTS.ddl()))
    stored = pages[0].unionByName(pages[1]).unionByName(pages[2])
    by_key = stored.groupBy("key").agg(
        *[F.max(F.when(F.col("route") == route, F.col("page"))).alias(f"{route}_page") for route in ROUTES],
        F.count("*").alias("tables"),
        (F.min("page") != F.max("page")).alias("differ"),
    )
    return by_key.where((F.col("tables") < len(ROUTES)) | F.col("differ")).drop("tables", "differ")


def compare_load_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Keys on which the bulk, quoted-CSV and per-file loads of the same visits disagree."""
    return compare_routes(Warehouse.scratch(spark), inputs.visit_lines(spark, folder))


# -- reference SQL ------------------------------------------------------------

CLEAN_VISITS_TABLE_SQL = with_ctes(
    VISITS_CSV_CTE,
    f"""
SELECT visit_id, user_id, page, country, visit_time FROM (
  SELECT visit_id, CASE WHEN regexp_full_match(user_id, '[0-9]{{1,7}}') THEN lpad(user_id, 8, '0') ELSE user_id END AS user_id, page,
         translate(country, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS country,
         {visit_time('"timestamp"')} AS visit_time, file_name, line_no
  FROM v_trimmed WHERE visit_id <> '' AND user_id <> ''
) WHERE visit_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY file_name DESC, line_no DESC) = 1
""",
)

_BULK = VISITS_CTE.replace("visits AS (", "bulk AS (")
_CSV = VISITS_CSV_CTE
for _name in ("v_lines", "v_split", "v_records", "v_trimmed", "v_keyed"):
    _CSV = _CSV.replace(_name, f"csv_{_name}")

COMPARE_LOAD_ROUTES_SQL = with_ctes(
    _BULK
    + ","
    + _CSV.replace("visits AS (", "csv AS (")
    + """,
direct AS (
  SELECT key, page FROM v_keyed QUALIFY row_number() OVER (PARTITION BY key ORDER BY file_name DESC, visit_id DESC, page DESC) = 1
)""",
    """
SELECT key, bulk.page AS bulk_page, csv.page AS csv_page, direct.page AS direct_page
FROM bulk FULL JOIN csv USING (key) FULL JOIN direct USING (key)
WHERE bulk.page IS DISTINCT FROM csv.page OR bulk.page IS DISTINCT FROM direct.page
""",
)
