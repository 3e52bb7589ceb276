"""Sessions, page moves, retention and the cube on hand-written visits."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from visitlake.catalogs import VISITS_ENRICHED
from visitlake.operators.cohorts import cube, retention
from visitlake.operators.funnel import funnel
from visitlake.operators.related import related_pages
from visitlake.operators.sessions import page_moves, sessions
from visitlake.plans.behaviour import marketing_cube
from visitlake.tables import Warehouse

SCHEMA = "key string, user_id string, page string, country string, timestamp string"


def visits(spark, *rows):
    """Visits from (user, time, page, country)."""
    return spark.createDataFrame([(f"{c}#{u}#{t}", u, p, c, t) for u, t, p, c in rows], SCHEMA)


def browsing(spark):
    return visits(
        spark,
        ("u1", "2025-01-01T09:45:00", "/a", "FR"),
        ("u1", "2025-01-01T10:15:00", "/b", "FR"),  # exactly 30 minutes later, in another hour
        ("u1", "2025-01-01T10:45:00", "/a", "BE"),
        ("u1", "2025-01-01T11:15:00.000001", "/a", "FR"),  # just too late
        ("u1", "2025-01-01T23:50:00", "/n", "FR"),
        ("u1", "2025-01-02T00:10:00", "/n", "FR"),  # past midnight
        ("u1", "not-a-date", "/x", "FR"),
        ("u2", "2025-01-01T10:00:00", "/b", "FR"),  # same second: the key decides
        ("u2", "2025-01-01T10:00:00", "/a", "BE"),
    )


def test_sessions_end_at_breaks_only(spark):
    found = {(r.user_id, r.session_start): (r.session_end, r.visit_count, r.entry_page, r.exit_page) for r in sessions(browsing(spark)).collect()}
    at = dt.datetime
    assert found == {
        ("u1", at(2025, 1, 1, 9, 45)): (at(2025, 1, 1, 10, 45), 3, "/a", "/a"),
        ("u1", at(2025, 1, 1, 11, 15, 0, 1)): (at(2025, 1, 1, 11, 15, 0, 1), 1, "/a", "/a"),
        ("u1", at(2025, 1, 1, 23, 50)): (at(2025, 1, 2, 0, 10), 2, "/n", "/n"),
        ("u2", at(2025, 1, 1, 10)): (at(2025, 1, 1, 10), 2, "/a", "/b"),
    }


def test_moves_stay_within_a_session(spark):
    found = {(r.from_page, r.to_page): (r.moves, r.users) for r in page_moves(browsing(spark)).collect()}
    assert found == {("/a", "/b"): (2, 2), ("/b", "/a"): (1, 1), ("/n", "/n"): (1, 1)}


def test_a_very_active_user_is_spread_over_hours(spark):
    """Whole visits are dealt out by user and hour; only one row per break and hour goes by user."""
    plan = sessions(browsing(spark))._jdf.queryExecution().executedPlan().toString()
    by_hour, by_user = plan.rindex("hashpartitioning(user_id"), plan.index("hashpartitioning(user_id")
    assert "hour" in plan[by_hour : by_hour + 60] and "hour" not in plan[by_user : by_user + 60]
    assert "HashAggregate" in plan[by_user:by_hour] or "SortAggregate" in plan[by_user:by_hour]


def test_retention_follows_each_month(spark):
    rows = [("u1", "2024-12-31"), ("u1", "2025-01-01"), ("u1", "2025-01-05"), ("u2", "2024-12-01"), ("u3", "2025-01-01"), ("u3", "2026-01-01")]
    found = retention(visits(spark, *[(u, f"{d}T00:00:00", "/", "FR") for u, d in rows], ("u4", "never", "/", "FR")))
    month = dt.date
    assert sorted(tuple(r) for r in found.collect()) == [
        (month(2024, 12, 1), 0, 2, 2, 1.0),
        (month(2024, 12, 1), 1, 1, 2, 0.5),
        (month(2025, 1, 1), 0, 1, 1, 1.0),
        (month(2025, 1, 1), 12, 1, 1, 1.0),
    ]


def test_cube_counts_a_user_once_in_every_subtotal(spark):
    rows = spark.createDataFrame([("u1", "FR", "F"), ("u1", "FR", "F"), ("u1", "BE", "F"), ("u2", "FR", None)], "user_id string, country string, gender string")
    found = cube(rows, {"country": F.col("country"), "gender": F.col("gender")})
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(
        [
            ("", None, None, 4, 2),
            ("country", "BE", None, 1, 1),
            ("country", "FR", None, 3, 2),
            ("gender", None, "F", 3, 1),
            ("gender", None, None, 1, 1),
            ("country,gender", "BE", "F", 1, 1),
            ("country,gender", "FR", "F", 2, 1),
            ("country,gender", "FR", None, 1, 1),
        ],
        key=str,
    )


def test_cube_makes_its_copies_after_the_shuffle(spark):
    rows = spark.createDataFrame([("u1", "x")], "user_id string, a string")
    plan = cube(rows, {"a": F.col("a")})._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Generate explode", 1)
    assert above.count("Exchange") == 1 and below.count("Exchange") == 2


def test_cube_reads_stored_enriched_visits(spark):
    wh = Warehouse.scratch(spark)
    wh.create(VISITS_ENRICHED)
    row = ("FR#u1#2025-01-01T00:00:00", "u1", "/", "FR", "2025-01-01T00:00:00", "Ana", "Lo", "34", "F")
    wh.publish(VISITS_ENRICHED, spark.createDataFrame([row], VISITS_ENRICHED.ddl()))
    before = wh.location(VISITS_ENRICHED.name)
    rows = marketing_cube(spark, wh).collect()
    assert len(rows) == 16 and {r.age_band for r in rows} == {None, 30}
    assert wh.location(VISITS_ENRICHED.name) == before


def test_funnel_takes_any_series_in_order_and_time(spark):
    rows = [
        ("u1", "F", "/pricing?x=1", "2025-01-01T10:00:00"),
        ("u1", "F", "/cart", "2025-01-20T10:00:00"),
        ("u1", "F", "/pricing", "2025-01-25T10:00:00"),  # after the cart, so it starts nothing for it
        ("u1", "F", "/checkout", "2025-01-31T10:00:00"),  # exactly 30 days
        ("u2", "F", "/pricing", "2025-01-01T10:00:00"),
        ("u2", "F", "/cart", "2025-01-01T10:00:00"),  # not later
        ("u2", "F", "/checkout", "2025-01-02T10:00:00"),
        ("u3", "F", "/pricing", "2025-01-01T10:00:00"),
        ("u3", "F", "/cart", "2025-01-01T10:00:01"),
        ("u3", "F", "/checkout", "2025-01-31T10:00:01"),  # a second too late
        ("u4", "M", "/Pricing", "2025-01-01T10:00:00"),
    ]
    visits = spark.createDataFrame(rows, "user_id string, gender string, page string, time string").withColumn("visit_time", F.expr("cast(time AS timestamp_ntz)"))
    found = {(r.gender, r.step): (r.users, r.share) for r in funnel(visits, "gender", ("/pricing", "/cart", "/checkout")).collect()}
    assert found == {("F", 1): (3, 1.0), ("F", 2): (2, 2 / 3), ("F", 3): (1, 1 / 3), ("M", 1): (0, None), ("M", 2): (0, None), ("M", 3): (0, None)}


@pytest.mark.parametrize("portion", [1, 1000])
def test_related_pages_share_most_visitors(spark, portion):
    seen = {"/a": "1 2 3", "/b": "1 2", "/c": "3", "": "1 2 3 4", "/A": "9"}
    rows = [(user, f"2025-01-01T10:00:0{k}", page, "FR") for page, users in seen.items() for user in users.split() for k in range(2)]
    rows += [("1", "2025-01-02T10:00:00", None, "FR"), (None, "2025-01-02T10:00:00", "/c", "FR")]
    found = related_pages(visits(spark, *rows), most=2, portion=portion).collect()
    assert sorted(tuple(r) for r in found) == [
        ("", 1, "/a", 3, 0.75),
        ("", 2, "/b", 2, 0.5),
        ("/a", 1, "", 3, 0.75),
        ("/a", 2, "/b", 2, 2 / 3),
        ("/b", 1, "/a", 2, 2 / 3),
        ("/b", 2, "", 2, 0.5),
        ("/c", 1, "/a", 1, 1 / 3),
        ("/c", 2, "", 1, 0.25),
    ]


def test_related_pages_count_pairs_by_number(spark):
    """Texts of pages may be long, so pairs carry numbers, which still rank ties in byte order."""
    found = related_pages(visits(spark, *[("1", "2025-01-01T10:00:00", page, "FR") for page in ("é", "b", "Z")]))
    assert re.search(r"HashAggregate\(keys=\[one#\d+L, other#\d+L\]", found._jdf.queryExecution().executedPlan().toString())
    assert sorted((r.page, r.rank, r.related_page) for r in found.collect()) == [
        ("Z", 1, "b"), ("Z", 2, "é"), ("b", 1, "Z"), ("b", 2, "é"), ("é", 1, "Z"), ("é", 2, "b"),
    ]


def test_cube_keeps_no_subtotals_of_single_users(spark):
    """Subtotals of every user would outgrow a task's memory; they are counted as they arise."""
    rows = spark.createDataFrame([("u1", "FR", None), ("u1", "FR", "M"), ("u2", None, "M")], "user_id string, country string, gender string")
    found = cube(rows, {"country": F.col("country"), "gender": F.col("gender")})
    assert not re.search(r"keys=\[_user[^\]]*_set", found._jdf.queryExecution().executedPlan().toString())
    assert {tuple(r) for r in found.collect()} == {
        ("", None, None, 3, 2),
        ("country", "FR", None, 2, 1),
        ("country", None, None, 1, 1),
        ("gender", None, None, 1, 1),
        ("gender", None, "M", 2, 2),
        ("country,gender", "FR", None, 1, 1),
        ("country,gender", "FR", "M", 1, 1),
        ("country,gender", None, "M", 1, 1),
    }
