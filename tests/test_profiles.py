"""Profile versions and as-of enrichment on hand-written rows."""

import datetime as dt

import pytest

from visitlake.catalogs import PROFILE_HISTORY
from visitlake.operators.profiles import enrich_as_of, profile_sources, profile_versions
from visitlake.plans.profiles import store_profile_history
from visitlake.tables import Warehouse

USERS = "key string, first_name string, last_name string, age string, gender string"
CHANGES = "change_id bigint, user_id string, first_name string, last_name string, age string, gender string, batch_no int, received_at timestamp_ntz"


def changes(spark, *rows):
    return spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], CHANGES)


def day(month, number, hour=0):
    return dt.datetime(2025, month, number, hour)


def versions(df):
    return sorted(tuple(r) for r in df.collect())


def test_each_real_change_makes_a_version(spark):
    users = spark.createDataFrame([("u1", "Ana", "Lo", "30", "F"), ("u2", "Bo", "Li", "", "M")], USERS)
    found = profile_versions(
        users,
        changes(
            spark,
            ("u1", None, None, "31", None, 2, day(1, 2)),
            ("u1", None, None, "31", None, 3, day(1, 3)),  # nothing new
            ("u1", "", None, "31", None, 5, day(1, 1)),  # an empty string is a value
            ("u1", "Ana", None, None, None, 5, day(1, 1)),  # the greatest value of a batch counts
            ("u1", "Zoe", None, None, None, 7, day(1, 9)),
            (" u3 ", None, None, None, "X", 4, day(1, 4)),
            ("u4", None, None, None, None, 4, day(1, 4)),  # supplies nothing
        ),
    )
    assert versions(found) == [
        ("u1", 1, None, 2, "Ana", "Lo", "30", "F"),
        ("u1", 2, 2, 7, "Ana", "Lo", "31", "F"),
        ("u1", 3, 7, None, "Zoe", "Lo", "31", "F"),
        ("u2", 1, None, None, "Bo", "Li", "", "M"),
        ("u3", 1, 4, None, None, None, None, "X"),
    ]


def test_an_empty_user_id_stores_nothing(spark):
    wh = Warehouse.scratch(spark)
    users = spark.createDataFrame([("u1", "Ana", "Lo", "30", "F")], USERS)
    store_profile_history(wh, users, changes(spark))
    with pytest.raises(Exception, match="empty user_id"):
        store_profile_history(wh, users, changes(spark, (" ", "x", None, None, None, 1, day(1, 1))))
    assert wh.read(PROFILE_HISTORY.name).count() == 1


def test_a_visit_meets_the_profile_known_at_its_time(spark):
    records = spark.createDataFrame(
        [
            ("landing/users_full_20250110_a.csv", 1, "u1", "Ana", "Lo", "30", "F"),
            ("landing/users_delta_20250301_a.csv", 1, "u1", "Ana", "Lo", "31", "F"),
            ("landing/users.csv", 1, "u2", "Bo", "Li", "40", "M"),  # undated: known from ever
        ],
        "file_name string, line_no bigint, user_id string, first_name string, last_name string, age string, gender string",
    )
    changed = changes(
        spark,
        ("u1", None, "Ray", None, None, 9, day(2, 5, 12)),
        ("u1", None, "Old", None, None, 3, day(4, 1)),  # an earlier batch that came later
        ("u3", None, None, None, "F", 1, day(2, 5, 12)),
    )
    visits = [
        ("u1", "2025-01-09T23:59:59"),
        ("u1", "2025-01-10T00:00:00"),
        ("u1", "2025-02-05 12:00:00"),
        ("u1", "2025-02-05T11:59:59"),
        ("u1", "2025-05-01T00:00:00"),
        ("u1", "not-a-date"),
        ("u2", "1999-01-01T00:00:00"),
        ("u3", "2025-02-05T11:00:00"),
        ("u3", "2025-02-06T11:00:00"),
        ("u9", "2025-02-06T11:00:00"),
    ]
    table = spark.createDataFrame(
        [(f"FR#{u}#{t}", u, "/", "FR", t) for u, t in visits], "key string, user_id string, page string, country string, timestamp string"
    )
    found = enrich_as_of(table, profile_sources(records, changed))
    assert found.columns == ["key", "user_id", "page", "country", "visit_time", "first_name", "last_name", "age", "gender"]
    assert {r.key[3:]: (r.first_name, r.last_name, r.age, r.gender) for r in found.collect()} == {
        "u1#2025-01-10T00:00:00": ("Ana", "Lo", "30", "F"),
        "u1#2025-02-05T11:59:59": ("Ana", "Lo", "30", "F"),
        "u1#2025-02-05 12:00:00": ("Ana", "Ray", "30", "F"),
        "u1#2025-05-01T00:00:00": ("Ana", "Ray", "31", "F"),
        "u2#1999-01-01T00:00:00": ("Bo", "Li", "40", "M"),
        "u3#2025-02-06T11:00:00": (None, None, None, "F"),
    }
