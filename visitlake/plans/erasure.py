"""Erasing users from every stored table, for good."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.catalogs import COUNTABLE, USERS, VISITS, VISITS_ENRICHED, Catalog, Column
from visitlake.operators.erasure import ERASED_USERS, erased_form, without_erased
from visitlake.plans.reports import store_stats
from visitlake.tables import Warehouse

# What each request removed.
ERASED_ROWS = Catalog(
    name="erased_rows",
    key="table_name",
    columns=(Column("request_id", "request", "request_id", "bigint"), Column("erased_rows", "request", "erased_rows", "bigint")),
)


def erase_users(warehouse: Warehouse, requests: DataFrame) -> list[str]:
    """Remove every user that ``requests`` (request_id, user_id) name from all stored tables.

    The ids are stored first, so loads leave these users out from then on, and a
    call that failed can be repeated. ``erased_rows`` tells how many rows each
    request removed from each table; of several requests for one user the first
    counts. Statistics are counted anew from the remaining visits. Null and empty
    ids erase nobody.

    Old versions of the tables that ``warehouse`` wrote are removed. Returns the
    folders of versions that others wrote, which may still hold erased users and
    have to be removed where they are kept.
    """
    warehouse.create(ERASED_USERS)
    known = warehouse.read(ERASED_USERS.name)
    named = requests.select(erased_form("user_id").alias("user_id"), F.col("request_id").cast("bigint").alias("request_id"))
    named = named.where("user_id != ''").groupBy("user_id").agg(F.min("request_id").alias("request_id"))
    warehouse.upsert(ERASED_USERS, named.join(known, "user_id", "left_anti"))
    erased = warehouse.read(ERASED_USERS.name)

    warehouse.create(ERASED_ROWS)
    left = []
    for catalog, user in ((VISITS, "user_id"), (USERS, "key"), (VISITS_ENRICHED, "user_id")):
        rows = warehouse.read(catalog.name)
        by_user = rows.groupBy(erased_form(user).alias("user_id")).agg(F.count("*").alias("rows"))
        removed = by_user.join(erased, "user_id").groupBy("request_id").agg(F.sum("rows").alias("erased_rows"))
        report = removed.select(F.lit(catalog.name).alias("table_name"), "request_id", "erased_rows")
        warehouse.upsert(ERASED_ROWS, report, keys=["table_name", "request_id"])
        warehouse.publish(catalog, without_erased(warehouse, rows, user))
    store_stats(warehouse, warehouse.read(VISITS.name), replace=True)
    for table in (VISITS.name, USERS.name, VISITS_ENRICHED.name, *(f"stats_{by}" for by in COUNTABLE)):
        left += warehouse.forget_superseded(table)
    return left
