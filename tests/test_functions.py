"""Column expressions on small hand-made rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from visitlake.catalogs import VISIT_SPLIT_POINTS
from visitlake.functions import (
    age_band,
    canonical_country,
    canonical_page,
    csv_fields,
    drop_trailing_cr,
    export_date,
    is_valid_age,
    is_valid_gender,
    key_prefixes,
    positional_fields,
    range_id,
    strip_controls,
    visit_time,
)


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_positional_split_drops_trailing_empty_fields(spark):
    got = one_col(spark, ["a,b,c,d,e", "a,b,c,d,e,,", "a,b,c,d,", "", ",,,", ",x", 'a,"b,c",d'], positional_fields)
    assert got == [
        ["a", "b", "c", "d", "e"],
        ["a", "b", "c", "d", "e"],
        ["a", "b", "c", "d"],
        [],
        [],
        ["", "x"],
        ["a", '"b', 'c"', "d"],
    ]


def test_csv_split_handles_quotes(spark):
    got = one_col(
        spark,
        ['a,"/search?q=a,b",c', 'a,"say ""hi""",c', 'a,"open,c', 'a,b"c,d', "a,b,,", ',"",x', '"",""'],
        csv_fields,
    )
    assert got == [
        ["a", "/search?q=a,b", "c"],
        ["a", 'say "hi"', "c"],
        None,
        None,
        ["a", "b"],
        ["", "", "x"],
        [],
    ]


def test_strip_controls_removes_tabs_returns_and_nul(spark):
    got = one_col(spark, [" \tFR\r ", "\x00x\x1f", "a b", "", " x"], strip_controls)
    assert got == ["FR", "x", "a b", "", " x"]


def test_drop_trailing_cr_removes_only_one(spark):
    assert one_col(spark, ["a\r", "a\r\r", "a", "\r", ""], drop_trailing_cr) == ["a", "a\r", "a", "", ""]


def test_visit_time_rule(spark):
    values = [
        "2025-03-30T02:30:00",
        "2025-01-01 10:00:00",
        "2025-01-01T10:00:00.5",
        "2025-01-01T10:00:00.123456Z",
        "2025-01-01T10:00:00Z",
        "2025-02-29T10:00:00",
        "2025-01-01T24:00:00",
        "not-a-date",
        "",
        "2025-01-01T10:00:00.1234567",
        "2025-01-01T10:00",
        "2025-1-01T10:00:00",
    ]
    got = one_col(spark, values, visit_time)
    assert got[:5] == [
        dt.datetime(2025, 3, 30, 2, 30),
        dt.datetime(2025, 1, 1, 10, 0),
        dt.datetime(2025, 1, 1, 10, 0, 0, 500000),
        dt.datetime(2025, 1, 1, 10, 0, 0, 123456),
        dt.datetime(2025, 1, 1, 10, 0),
    ]
    assert got[5:] == [None] * 7


def test_export_date(spark):
    got = one_col(
        spark,
        [
            "landing/visits/2025/03/visits_20250314_p000_017.csv",
            "landing/visits/2025/03/other_20250314.csv",
            "visits_20251399_x.csv",
            "landing/visits_20250101/visits.csv",
        ],
        export_date,
    )
    assert got == [dt.date(2025, 3, 14), None, None, None]


def test_profile_checks(spark):
    ages = ["34", " 34", "n/a", "-1", "130", "120", "0", "", "0034", None]
    assert one_col(spark, ages, is_valid_age) == [True, False, False, False, False, True, True, False, False, False]
    assert one_col(spark, ages, age_band) == [30, None, None, None, None, 120, 0, None, None, None]
    genders = ["M", "F", "f", "X", "M ", "", None]
    assert one_col(spark, genders, is_valid_gender) == [True, True, False, False, False, False, False]


def test_canonical_country_uppercases_ascii_only(spark):
    got = one_col(spark, [" fr ", "usa", "US", "\tbe\r", "é", ""], canonical_country)
    assert got == ["FR", "USA", "US", "BE", "é", ""]


def test_range_id_follows_byte_order(spark):
    keys = ["AT#1#t", "BE#1#t", "MA#1#t", "US#1#t", "USA#1#t", "#1#t", "fr#1#t", "UK#1#t", "DZ"]
    got = one_col(spark, keys, lambda c: range_id(c, VISIT_SPLIT_POINTS))
    assert got == [0, 1, 4, 5, 6, 0, 6, 5, 2]


def test_key_prefixes(spark):
    got = one_col(spark, ["FR#00000042#2025-01-01T10:00:00", "nokey", "a##b", ""], key_prefixes)
    assert got == [["FR", "FR#00000042"], [], ["a", "a#"], []]


def test_canonical_page(spark):
    pages = ["/Home/", "/", "//", "/pricing?utm=x", "/Café/", "", "?q=1", "/a/b//", None]
    assert one_col(spark, pages, canonical_page) == ["/home", "/", "/", "/pricing", "/café", "", "", "/a/b", None]
