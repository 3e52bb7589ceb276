"""The nightly run: every stored table brought up to date, stage by stage.

Each stage works from the tables that earlier ones stored and publishes whole
versions, so a stage that fails leaves every table readable as it was. A run can
start again at the stage that failed, and running it twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from visitlake.catalogs import COUNTABLE, USERS, VISITS, VISITS_ENRICHED, Catalog, Column
from visitlake.operators import joins
from visitlake.operators.erasure import without_erased
from visitlake.operators.records import keyed_user_changes, keyed_users
from visitlake.plans import inputs, reports
from visitlake.plans.lines import QUARANTINE
from visitlake.plans.loading import UPSERT_USER_CHANGES_SQL, bulk_load_visits
from visitlake.plans.sql_base import VISITS_CTE, with_ctes
from visitlake.sources.lines import PROFILE_FIELDS, VISIT_FIELDS, parse_lines, quarantined_lines
from visitlake.tables import Warehouse, merge_ranged

# Rows of every stored table after a run.
TABLE_SIZES = Catalog(name="table_sizes", key="table_name", columns=(Column("row_count", "size", "row_count", "bigint"),))


@dataclass(frozen=True)
class Exports:
    """What arrived for a run: visit lines, profile lines and profile changes."""

    visit_lines: DataFrame
    profile_lines: DataFrame
    profile_changes: DataFrame


def set_rejected_aside(warehouse: Warehouse, exports: Exports) -> None:
    """Keep the visit lines that no load accepts, for inspection."""
    warehouse.create(QUARANTINE)
    warehouse.publish(QUARANTINE, quarantined_lines(exports.visit_lines, VISIT_FIELDS), sort=False)


def load_visits(warehouse: Warehouse, exports: Exports) -> None:
    """Merge the accepted visits into the visits table."""
    warehouse.create(VISITS)
    bulk_load_visits(warehouse, exports.visit_lines)


def load_users(warehouse: Warehouse, exports: Exports) -> None:
    """Merge exported profiles, with the changes on top of them, into the users table in one step."""
    warehouse.create(USERS)
    exported = keyed_users(parse_lines(exports.profile_lines, PROFILE_FIELDS))
    merged = merge_ranged(exported, keyed_user_changes(exports.profile_changes), [USERS.key], USERS.value_columns)
    warehouse.upsert(USERS, without_erased(warehouse, merged, USERS.key))


def enrich(warehouse: Warehouse, exports: Exports) -> None:
    """Join the stored visits with the stored users."""
    warehouse.create(VISITS_ENRICHED)
    warehouse.publish(VISITS_ENRICHED, joins.enrich(warehouse.read(VISITS.name), warehouse.read(USERS.name)))


def count(warehouse: Warehouse, exports: Exports) -> None:
    """Count the stored visits by country, user and page; groups that vanished keep their count."""
    reports.store_stats(warehouse, warehouse.read(VISITS.name), replace=False)


def report_sizes(warehouse: Warehouse, exports: Exports) -> None:
    """Store how many rows each table has now."""
    names = [QUARANTINE.name, VISITS.name, USERS.name, VISITS_ENRICHED.name, *(f"stats_{by}" for by in COUNTABLE)]
    sizes = [(name, warehouse.read(name).count()) for name in names]
    warehouse.create(TABLE_SIZES)
    warehouse.publish(TABLE_SIZES, warehouse.spark.createDataFrame(sizes, TABLE_SIZES.ddl()))


STAGES: dict[str, Callable[[Warehouse, Exports], None]] = {
    "rejected": set_rejected_aside,
    "visits": load_visits,
    "users": load_users,
    "enriched": enrich,
    "statistics": count,
    "sizes": report_sizes,
}


def run_nightly(warehouse: Warehouse, exports: Exports, start: str = "rejected") -> DataFrame:
    """Run all stages from ``start`` on; returns the stored row counts."""
    names = list(STAGES)
    for name in names[names.index(start) :]:
        STAGES[name](warehouse, exports)
    return warehouse.read(TABLE_SIZES.name)


def nightly_traffic_run(spark: SparkSession, folder: str) -> DataFrame:
    """One run over all exports on top of an earlier run's statistics; returns the enriched visits."""
    warehouse = Warehouse.scratch(spark)
    reports.load_stats_snapshot(warehouse, inputs.stats_snapshot(spark, folder))
    exports = Exports(inputs.visit_lines(spark, folder), inputs.profile_lines(spark, folder), inputs.profile_changes(spark, folder))
    run_nightly(warehouse, exports)
    return warehouse.read(VISITS_ENRICHED.name)


# -- reference SQL ------------------------------------------------------------

NIGHTLY_TRAFFIC_RUN_SQL = with_ctes(
    VISITS_CTE + f", current_users AS ({UPSERT_USER_CHANGES_SQL})",
    """
SELECT v.key, v.user_id, v.page, v.country, v."timestamp", u.first_name, u.last_name, u.age, u.gender
FROM visits v JOIN current_users u ON v.user_id = u.key
""",
)
