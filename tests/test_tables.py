"""Keyed-table semantics: upserts, reloads, statistics reruns, publishing."""

import pytest
from pyspark.sql import functions as F

from visitlake.catalogs import USERS, VISITS, VISITS_ENRICHED, Catalog, Column, stats_catalog
from visitlake.functions.values import range_id
from visitlake.operators.layout import arrange, file_stats, move_rows
from visitlake.operators.records import apply_changes_in_any_order, keyed_user_changes, keyed_visits
from visitlake.plans.loading import reload_visits, upsert_visit_files, visits_table
from visitlake.sources.lines import VISIT_FIELDS, parse_lines
from visitlake.tables import KEPT_VERSIONS, TableMissing, Warehouse

PAIR = Catalog(name="pairs", key="key", columns=(Column("a", "f", "a"), Column("b", "f", "b")))
SCHEMA = "key string, a string, b string"


def stored(wh, name="pairs"):
    return sorted(tuple(r) for r in wh.read(name).collect())


@pytest.fixture()
def wh(spark):
    w = Warehouse.scratch(spark)
    w.create(PAIR)
    return w


@pytest.mark.parametrize(
    "before, incoming, expected",
    [
        ([("k1", "a", "x")], [("k2", "b", "y")], [("k1", "a", "x"), ("k2", "b", "y")]),
        ([("k1", "a", "x")], [("k1", "b", None)], [("k1", "b", "x")]),
        ([("k1", "a", "x")], [("k1", "b", "")], [("k1", "b", "")]),
        ([], [("k1", None, None)], []),
    ],
)
def test_upsert_cases(spark, wh, before, incoming, expected):
    if before:
        wh.publish(PAIR, spark.createDataFrame(before, SCHEMA))
    wh.upsert(PAIR, spark.createDataFrame(incoming, SCHEMA))
    assert stored(wh) == expected


def test_stats_rerun_replaces_and_reload_empties(spark):
    wh = Warehouse.scratch(spark)
    cat = stats_catalog("country")
    wh.create(cat)
    wh.publish(cat, spark.createDataFrame([("FR", 5), ("BE", 2)], "key string, visit_count bigint"))
    wh.upsert(cat, spark.createDataFrame([("FR", 3)], "key string, visit_count bigint"))
    assert stored(wh, cat.name) == [("BE", 2), ("FR", 3)]
    wh.publish(cat, spark.createDataFrame([("FR", 3)], "key string, visit_count bigint"))
    assert stored(wh, cat.name) == [("FR", 3)]


def test_failed_publish_leaves_previous_version(spark, wh):
    wh.publish(PAIR, spark.createDataFrame([("k1", "a", "x")], SCHEMA))
    broken = spark.createDataFrame([("k2", "b", "y")], SCHEMA).withColumn(
        "a", F.raise_error(F.lit("write fails")).cast("string")
    )
    with pytest.raises(Exception):
        wh.publish(PAIR, broken)
    assert stored(wh) == [("k1", "a", "x")]


def test_earlier_snapshot_stays_readable(spark, wh):
    first = wh.publish(PAIR, spark.createDataFrame([("k1", "a", "x")], SCHEMA))
    wh.publish(PAIR, spark.createDataFrame([("k2", "b", "y")], SCHEMA))
    assert [r.key for r in first.collect()] == ["k1"]
    assert stored(wh) == [("k2", "b", "y")]


def test_read_missing_table_raises(spark):
    with pytest.raises(TableMissing):
        Warehouse.scratch(spark).read("nothing")


def test_reload_drops_old_keys(spark, lines_df):
    wh = Warehouse.scratch(spark)
    first = lines_df(["1,u1,/a,FR,2025-01-01T00:00:00"])
    second = lines_df(["2,u2,/b,BE,2025-01-02T00:00:00"])
    reload_visits(wh, first)
    table = reload_visits(wh, second)
    assert [r.key for r in table.collect()] == ["BE#u2#2025-01-02T00:00:00"]
    assert [r.key for r in reload_visits(wh, second).collect()] == ["BE#u2#2025-01-02T00:00:00"]


def test_file_batches_in_one_pass_equal_one_by_one(spark, lines_df):
    files = {
        "visits_20250101_a.csv": ["9,u1,/old,FR,2025-01-01T00:00:00", "1,u2,/x,BE,2025-01-01T00:00:00"],
        "visits_20250108_b.csv": ["1,u1,/new,FR,2025-01-01T00:00:00", "0,u1,/zzz,FR,2025-01-01T00:00:00"],
        "visits_20250115_c.csv": ["5,u3,/y,ES,2025-01-03T00:00:00"],
    }
    all_lines = None
    one_by_one = Warehouse.scratch(spark)
    one_by_one.create(VISITS)
    for name in sorted(files):
        df = lines_df(files[name], name)
        all_lines = df if all_lines is None else all_lines.unionByName(df)
        upsert_visit_files(one_by_one, df)
    single = Warehouse.scratch(spark)
    single.create(VISITS)
    upsert_visit_files(single, all_lines)
    assert stored(single, "visits") == stored(one_by_one, "visits")
    assert dict((r[0], r[2]) for r in stored(single, "visits"))["FR#u1#2025-01-01T00:00:00"] == "/new"
    # Applying every file again changes nothing.
    upsert_visit_files(single, all_lines)
    assert stored(single, "visits") == stored(one_by_one, "visits")


CHANGES = "change_id bigint, user_id string, first_name string, last_name string, age string, gender string, batch_no int"


def test_changes_in_any_order_equal_batch_upsert(spark):
    base = spark.createDataFrame([("u1", "A", "B", "30", "F"), ("u2", "C", "D", "40", "M")], USERS.ddl())
    # Made-up change records for the test.
    changes = spark.createDataFrame(
        [
            (1, "u1", "X", None, None, None, 3),
            (2, " u1", "Y", None, "", None, 5),
            (3, "u1", "Z", None, None, None, 5),
            (4, "u9", None, "New", None, None, 2),
            (5, "u8", None, None, None, None, 1),
            (6, "u2", None, None, None, "F", 1),
        ],
        CHANGES,
    )
    wh = Warehouse.scratch(spark)
    wh.create(USERS)
    wh.publish(USERS, base)
    batch = sorted(tuple(r) for r in wh.upsert(USERS, keyed_user_changes(changes)).collect())
    assert batch == [("u1", "Z", "B", "", "F"), ("u2", "C", "D", "40", "F"), ("u9", None, "New", None, None)]
    live = base.select("*", *[F.lit(None).cast("int").alias(f"{c}_batch") for c in USERS.value_columns])
    late_first = apply_changes_in_any_order(live, changes.where("batch_no = 5"))
    then_rest = apply_changes_in_any_order(late_first, changes.where("batch_no < 5"))
    again = apply_changes_in_any_order(then_rest, changes)
    for got in (then_rest, again):
        assert sorted(tuple(r)[:5] for r in got.collect()) == batch


def test_keyed_visits_pick_greatest_visit_id(spark, lines_df):
    lines = lines_df(["01,u,/b,FR,t", "02,u,/a,FR,t", "02,u,/c,FR,t", "1,u,/z,FR,t"])
    rows = keyed_visits(parse_lines(lines, VISIT_FIELDS)).collect()
    # Byte order, not numeric: "1" is greater than "02".
    assert [(r.key, r.page) for r in rows] == [("FR#u#t", "/z")]
    rows = keyed_visits(parse_lines(lines.where("line_no < 4"), VISIT_FIELDS)).collect()
    assert [(r.key, r.page) for r in rows] == [("FR#u#t", "/c")]


def test_layouts_hold_the_same_rows(spark, small):
    from visitlake.plans.keyspace import layout_report, write_layouts

    wh, visits = visits_table(spark, small)
    names = write_layouts(wh, visits, partitions=4)
    expected = stored(wh, "visits")
    for table in names.values():
        assert stored(wh, table) == expected
    report = {r.layout: r for r in layout_report(wh, names).collect()}
    assert set(report) == {"unsorted", "sorted", "hashed"}
    assert all(r.files >= 1 and r.total_bytes > 0 for r in report.values())
    file = spark.read.parquet(wh.read("visits_unsorted").inputFiles()[0])
    keys = [r.key for r in file.select("key").coalesce(1).collect()]
    assert len(keys) > 100 and keys != sorted(keys)


def test_keys_that_columns_hold_are_not_shuffled(spark):
    rows = [("FR#u#t", "u", "/", "FR", "t"), ("odd", "u", None, "FR", "t"), (None, "u", "/", "FR", "t"), ("##t", "", "/", None, "t")]
    visits = spark.createDataFrame(rows, VISITS.ddl())
    moved = []
    move_rows(visits, lambda light, _: moved.append(light) or light, "key", VISITS.key_parts)
    assert [r.key for r in moved[0].collect()] == [None, "odd", None, None]
    for layout in ("unsorted", "sorted", "hashed"):
        found = arrange(visits, layout, 2, parts=VISITS.key_parts)
        assert found.columns == visits.columns and sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("catalog", [VISITS, VISITS_ENRICHED])
def test_publishing_shuffles_no_keys_that_columns_hold(spark, monkeypatch, catalog):
    moved = []

    def watched(df, move, *rest):
        return move_rows(df, lambda light, by: moved.append(light) or move(light, by), *rest)

    monkeypatch.setattr("visitlake.tables.move_rows", watched)
    wh = Warehouse.scratch(spark)
    wh.create(catalog)
    rest = (None,) * (len(catalog.columns) - 4)
    rows = [("FR#u#t", "u", "/", "FR", "t", *rest), ("odd", "u", None, "FR", "t", *rest)]
    wh.publish(catalog, spark.createDataFrame(rows, catalog.ddl()))
    assert [r.key for r in moved[0].collect()] == [None, "odd"] and stored(wh, catalog.name) == rows


def test_text_report_order_and_existing_path(spark):
    import tempfile

    from visitlake.plans.reports import read_text_lines, write_counts_text

    counts_df = spark.createDataFrame(
        [("USA", 3), ("US", 5), (" FR ", 1), ("", 2), ("fr", 4), ("a\tb", 6)], "country string, visit_count bigint"
    )
    path = tempfile.mkdtemp(prefix="report-") + "/out"
    write_counts_text(counts_df, "country", path)
    lines = [r.line for r in read_text_lines(spark, path).collect()]
    assert lines == ["\t2", " FR \t1", "US\t5", "USA\t3", "a\tb\t6", "fr\t4"]
    with pytest.raises(Exception):
        write_counts_text(counts_df, "country", path)
    assert [r.line for r in read_text_lines(spark, path).collect()] == lines


def test_two_warehouse_objects_do_not_lose_each_others_rows(spark):
    one = Warehouse.scratch(spark)
    one.create(USERS)
    other = Warehouse(spark, one.root, one.database)
    columns = "key string, first_name string, last_name string, age string, gender string"
    other.upsert(USERS, spark.createDataFrame([("1", "A", "B", "30", "F")], columns))
    one.upsert(USERS, spark.createDataFrame([("2", "C", "D", "31", "M")], columns))
    assert sorted(r.key for r in one.read(USERS.name).collect()) == ["1", "2"]


def test_visit_files_keep_to_one_key_range(spark, small):
    _, visits = visits_table(spark, small)
    ranges = visits.groupBy(F.input_file_name().alias("file")).agg(F.countDistinct(range_id("key", VISITS.split_points)).alias("n"))
    assert {r.n for r in ranges.collect()} == {1}
    assert visits.columns == VISITS.stored_columns


def test_superseded_versions_are_removed(spark, wh):
    for k in range(8):
        wh.upsert(PAIR, spark.createDataFrame([(f"k{k}", "a", "b")], SCHEMA))
    assert len(stored(wh)) == 8
    folders = {r.path.rsplit("/", 2)[1] for r in file_stats(spark, f"{wh.root}/pairs").collect()}
    assert len(folders) == KEPT_VERSIONS + 1


def test_loads_move_each_record_once(spark, lines_df):
    keyed = keyed_visits(parse_lines(lines_df(["1,u,/a,FR,t"]), VISIT_FIELDS))
    plan = keyed.sortWithinPartitions("key")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Exchange rangepartitioning(key" in plan


def test_fields_are_cut_out_of_keys_as_they_were(spark):
    fields = "visit_id string, user_id string, page string, country string, timestamp string"
    records = [("1", "a#b", "/x", "c", "t#"), ("2", None, "/y", "é", "t"), ("3", "", "/z", None, None), ("4", "u", None, "", "")]
    rows = keyed_visits(spark.createDataFrame(records, fields)).select("user_id", "page", "country", "timestamp", "key").collect()
    keys = {"c#a#b#t#", "é##t", "##", "#u#"}
    assert {tuple(r)[:4] for r in rows} == {r[1:] for r in records} and {r.key for r in rows} == keys


def test_files_of_loaded_visits_do_not_overlap(spark, small):
    _, visits = visits_table(spark, small)
    bounds = visits.groupBy(F.input_file_name().alias("file")).agg(F.min("key").alias("low"), F.max("key").alias("high")).collect()
    ordered = sorted((r.low, r.high) for r in bounds)
    assert len(ordered) > 1 and all(a[1] < b[0] for a, b in zip(ordered, ordered[1:]))
