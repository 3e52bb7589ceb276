"""A small dirty visits export and a profile export, built here, through
parsing, counting, loading and joining."""

import pytest
from pyspark.sql import functions as F

from visitlake.catalogs import USERS, VISIT_SPLIT_POINTS, VISITS
from visitlake.operators import counts, joins, keyspace
from visitlake.plans.loading import bulk_load_users, bulk_load_visits
from visitlake.sources.lines import VISIT_FIELDS, parse_lines, quarantined_lines
from visitlake.tables import TableMissing, Warehouse

DIRTY_VISITS = [
    "visit_id,user_id,page,country,timestamp",
    "01,0001,/a,FR,2025-01-01T10:00:00",
    "02,0001,/b,FR,2025-01-01T10:00:00",
    "03,0002,/a, FR ,2025-01-02T10:00:00",
    "04,0002,,BE,2025-01-03T10:00:00",
    "05,0003,/a,BE,",
    "06,0003,/a,US,2025-01-04T10:00:00,,",
    '07,0003,"/a,b",BE,2025-01-05T10:00:00',
    "visit_id,user_id,page,country,timestamp",
    "08,0999,/b,USA,2025-03-30T02:30:00",
    "09,0001,/a,AT,not-a-date",
    "10,0001,/a",
    "",
    "﻿visit_id,user_id,page,country,timestamp",
]

# Made-up profiles for the test; CRLF line ends as in real exports.
PROFILES = [
    "user_id,first_name,last_name,age,gender\r",
    "0001,Zoé,Le Test,30,F\r",
    "0002,Noël,Exemple,41,M\r",
    "0002,Noël,Exemple,42,M\r",
    "3,Remi,Court,25,M\r",
    "0004,Inès,Absente,52,F\r",
]


@pytest.fixture()
def visit_lines(lines_df):
    return lines_df(DIRTY_VISITS)


@pytest.fixture()
def profile_lines(lines_df):
    from visitlake.functions.text import drop_trailing_cr

    df = lines_df(PROFILES, "landing/users/users_full_20250101_p000.csv")
    return df.withColumn("line", drop_trailing_cr("line"))


def as_dict(df, k="key", v="visit_count"):
    return {r[k]: r[v] for r in df.collect()}


def test_accepted_and_quarantined(visit_lines):
    records = parse_lines(visit_lines, VISIT_FIELDS)
    ids = sorted(r.visit_id for r in records.collect())
    # The line with a byte-order mark is not a header, so it is a record.
    assert ids == ["01", "02", "03", "04", "06", "08", "09", "﻿visit_id"]
    rejected = {r.line_no: r.field_count for r in quarantined_lines(visit_lines, VISIT_FIELDS).collect()}
    assert rejected == {6: 4, 8: 6, 12: 3, 13: 0}


def test_file_counts_are_verbatim(visit_lines):
    records = parse_lines(visit_lines, VISIT_FIELDS).where(F.col("line_no") < 14)
    assert as_dict(counts.count_records(records, "country"), "country") == {
        " FR ": 1, "AT": 1, "BE": 1, "FR": 2, "US": 1, "USA": 1,
    }
    assert as_dict(counts.count_records(records, "page"), "page") == {"": 1, "/a": 4, "/b": 2}


def test_unknown_count_column_is_rejected(visit_lines):
    with pytest.raises(ValueError):
        counts.count_records(visit_lines, "timestamp")


def test_bulk_load_keys_ranges_and_counts(spark, visit_lines):
    wh = Warehouse.scratch(spark)
    wh.create(VISITS)
    table = bulk_load_visits(wh, visit_lines.where(F.col("line_no") < 14))
    rows = {r.key: r.page for r in table.collect()}
    assert rows == {
        "AT#0001#not-a-date": "/a",
        "BE#0002#2025-01-03T10:00:00": "",
        "FR#0001#2025-01-01T10:00:00": "/b",
        "FR#0002#2025-01-02T10:00:00": "/a",
        "US#0003#2025-01-04T10:00:00": "/a",
        "USA#0999#2025-03-30T02:30:00": "/b",
    }
    ranges = {r.key: r.range_id for r in keyspace.assign_ranges(table, VISIT_SPLIT_POINTS).collect()}
    assert [ranges[k] for k in sorted(ranges)] == [0, 1, 4, 4, 5, 6]
    assert as_dict(counts.count_stored(table, "country"), "country") == {"AT": 1, "BE": 1, "FR": 2, "US": 1, "USA": 1}
    assert as_dict(counts.count_stored(table, "page"), "page") == {"": 1, "/a": 3, "/b": 2}
    # Loading the same lines again leaves the table unchanged.
    again = bulk_load_visits(wh, visit_lines.where(F.col("line_no") < 14))
    assert sorted(again.collect()) == sorted(table.collect())


def test_load_into_missing_table_fails_before_writing(spark, visit_lines):
    wh = Warehouse.scratch(spark)
    with pytest.raises(TableMissing):
        bulk_load_visits(wh, visit_lines)
    assert not wh.exists(VISITS.name)


def test_users_and_join(spark, visit_lines, profile_lines):
    wh = Warehouse.scratch(spark)
    wh.create(VISITS)
    wh.create(USERS)
    visits = bulk_load_visits(wh, visit_lines.where(F.col("line_no") < 14))
    users = bulk_load_users(wh, profile_lines)
    assert {r.key: r.age for r in users.collect()} == {"0001": "30", "0002": "42", "3": "25", "0004": "52"}
    for strategy in ("broadcast", "shuffle"):
        enriched = joins.enrich(visits, users, strategy)
        got = sorted((r.key, r.first_name) for r in enriched.collect())
        assert got == [
            ("AT#0001#not-a-date", "Zoé"),
            ("BE#0002#2025-01-03T10:00:00", "Noël"),
            ("FR#0001#2025-01-01T10:00:00", "Zoé"),
            ("FR#0002#2025-01-02T10:00:00", "Noël"),
        ]


def test_salted_join_equals_plain_join(spark, visit_lines, profile_lines):
    wh = Warehouse.scratch(spark)
    wh.create(VISITS)
    wh.create(USERS)
    visits = bulk_load_visits(wh, visit_lines)
    users = bulk_load_users(wh, profile_lines)
    plain = joins.enrich_shuffle(visits, users, hot=[])
    salted = joins.enrich_shuffle(visits, users, hot=["0001", "0002"], salts=5)
    assert sorted(plain.collect()) == sorted(salted.collect())
    assert len(salted.collect()) == 4


def test_empty_user_key_fails_and_keeps_table(spark, lines_df):
    wh = Warehouse.scratch(spark)
    wh.create(USERS)
    good = lines_df(["user_id,first_name,last_name,age,gender", "0001,A,B,30,F"], "users_full_20250101.csv")
    bulk_load_users(wh, good)
    bad = lines_df(["user_id,first_name,last_name,age,gender", " ,A,B,30,F"], "users_delta_20250201.csv")
    with pytest.raises(Exception):
        bulk_load_users(wh, bad)
    assert [r.key for r in wh.read(USERS.name).collect()] == ["0001"]


def test_later_export_date_wins(spark, lines_df):
    wh = Warehouse.scratch(spark)
    wh.create(USERS)
    full = lines_df(["0001,Old,Name,30,F"], "landing/users/users_full_20250101_p000.csv")
    delta = lines_df(["0001,New,Name,31,F", "0001,New,Name,29,F"], "landing/users/users_delta_20250201_p000.csv")
    users = bulk_load_users(wh, full.unionByName(delta))
    row = users.collect()[0]
    assert (row.first_name, row.age) == ("New", "31")


def test_hot_values_find_the_heavy_user(spark):
    rows = [("hot",)] * 400 + [(f"u{i}",) for i in range(600)]
    df = spark.createDataFrame(rows, "user_id string").repartition(4)
    assert joins.hot_values(df, "user_id", min_share=0.05) == ["hot"]
    assert joins.hot_values(df.limit(0), "user_id", min_share=0.05) == []


def test_clean_unique_lines_count_alike_from_file_and_table(spark, lines_df):
    clean = lines_df(
        ["visit_id,user_id,page,country,timestamp"]
        + [f"{i:05d},{i % 7:04d},/p{i % 3},{['BE', 'FR', 'USA'][i % 3]},2025-01-01T00:00:{i:02d}" for i in range(40)]
    )
    records = parse_lines(clean, VISIT_FIELDS)
    wh = Warehouse.scratch(spark)
    wh.create(VISITS)
    table = bulk_load_visits(wh, clean)
    csv_wh = Warehouse.scratch(spark)
    csv_wh.create(VISITS)
    assert sorted(bulk_load_visits(csv_wh, clean, split="csv").collect()) == sorted(table.collect())
    for by in ("country", "user_id", "page"):
        assert as_dict(counts.count_records(records, by), by) == as_dict(counts.count_stored(table, by), by)
