"""Users who asked to be erased, and rows without them."""

from __future__ import annotations

from pyspark.sql import Column as Expression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.catalogs import Catalog, Column
from visitlake.functions.text import strip_controls
from visitlake.operators.cleaning import full_user_id
from visitlake.tables import Warehouse

# Ids that no load may bring back, in full form, each with the first request that named it.
ERASED_USERS = Catalog(name="erased_users", key="user_id", columns=(Column("request_id", "request", "request_id", "bigint"),))


def erased_form(user: str) -> Expression:
    """The form in which ids of erased users are compared: trimmed, with leading zeros."""
    return full_user_id(strip_controls(F.col(user)))


def without_erased(warehouse: Warehouse, rows: DataFrame, user: str) -> DataFrame:
    """``rows`` without those whose column ``user`` names an erased user."""
    if not warehouse.exists(ERASED_USERS.name):
        return rows
    erased = warehouse.read(ERASED_USERS.name).select(F.col("user_id").alias("_erased"))
    return rows.join(erased, erased_form(user) == F.col("_erased"), "left_anti")
