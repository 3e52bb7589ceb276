"""Erasing users: they leave every table and version, and stay away."""

import pytest

from visitlake.catalogs import USERS, VISITS
from visitlake.operators import joins
from visitlake.operators.layout import file_stats
from visitlake.plans.enrichment import save_enriched
from visitlake.plans.erasure import erase_users
from visitlake.plans.loading import bulk_load_users, bulk_load_visits
from visitlake.plans.reports import store_stats
from visitlake.tables import Warehouse

VISIT_LINES = ["1,42,/a,FR,t1", "2,00000042,/a,FR,t1", "3,7,/a,FR,t1", "4,x9,/b,FR,t2"]
USER_LINES = ["00000042,Ana,Lo,30,F", "7,Bo,Li,40,M", "x9,Cy,Lu,50,M"]


@pytest.fixture()
def wh(spark, lines_df):
    wh = Warehouse.scratch(spark)
    wh.create(VISITS)
    wh.create(USERS)
    visits, users = bulk_load_visits(wh, lines_df(VISIT_LINES)), bulk_load_users(wh, lines_df(USER_LINES))
    save_enriched(wh, joins.enrich(visits, users))
    store_stats(wh, visits, replace=False)
    return wh


def users_in(wh):
    return {name: sorted(r[0] for r in wh.read(name).select(column).collect()) for name, column in (("visits", "user_id"), ("users", "key"), ("visits_enriched", "user_id"), ("stats_user_id", "key"))}


def test_erased_users_leave_every_table_and_stay_away(spark, wh, lines_df):
    requests = spark.createDataFrame([(5, " 42\t"), (6, "0042"), (7, None), (8, " "), (9, "nobody")], "request_id bigint, user_id string")
    assert erase_users(wh, requests) == []
    gone = {"visits": ["7", "x9"], "users": ["7", "x9"], "visits_enriched": ["7", "x9"], "stats_user_id": ["7", "x9"]}
    assert users_in(wh) == gone
    assert {(r.key, r.visit_count) for r in wh.read("stats_page").collect()} == {("/a", 1), ("/b", 1)}
    removed = {("visits", 5, 2), ("users", 5, 1), ("visits_enriched", 5, 1)}
    assert {tuple(r) for r in wh.read("erased_rows").collect()} == removed
    for table in ("visits", "users", "visits_enriched"):
        stored = spark.read.parquet(*[f.path for f in file_stats(spark, f"{wh.root}/{table}").collect()])
        assert stored.where("concat_ws(',', *) LIKE '%42%'").count() == 0
    bulk_load_visits(wh, lines_df(VISIT_LINES))
    bulk_load_users(wh, lines_df(USER_LINES))
    assert erase_users(wh, requests) == [] and users_in(wh) == gone
    assert {tuple(r) for r in wh.read("erased_rows").collect()} == removed


def test_versions_of_other_writers_are_named(spark, wh):
    other = Warehouse(spark, wh.root, wh.database)
    left = erase_users(other, spark.createDataFrame([(1, "7")], "request_id bigint, user_id string"))
    assert len(left) == 7 - 1 and all("/v-" in folder for folder in left)
    assert "7" not in users_in(other)["visits"]
