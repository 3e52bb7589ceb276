"""Export files, catalogs, generators and single-key reads."""

import os
import tempfile

from pyspark.sql import functions as F

from visitlake.catalogs import USERS, VISITS
from visitlake.operators.keyspace import get_rows, scan_prefix
from visitlake.operators.layout import cluster_by_splits
from visitlake.operators.records import conform
from visitlake.plans.loading import bulk_load_users, bulk_load_visits
from visitlake.sources.generate import generate_users, generate_visits
from visitlake.sources.lines import VISIT_FIELDS, parse_lines
from visitlake.tables import Warehouse


def write_files(files):
    folder = tempfile.mkdtemp(prefix="exports-")
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return folder


def test_generated_exports_load_at_any_partitioning(spark):
    visits = generate_visits(spark, n=2000, n_users=50, seed=7)
    users = generate_users(spark, n=50, seed=7)
    assert visits.count() == 2001 and users.count() == 51
    again = generate_visits(spark, n=2000, n_users=50, seed=7).repartition(5)
    assert sorted(visits.collect()) == sorted(again.collect())
    wh = Warehouse.scratch(spark)
    wh.create(VISITS)
    wh.create(USERS)
    table = bulk_load_visits(wh, visits)
    assert 1900 < table.count() <= 2000
    assert bulk_load_users(wh, users).count() == 50
    assert {r.country for r in table.select("country").distinct().collect()} <= {"BE", "DZ", "ES", "FR", "UK", "USA"}


def test_get_rows_prefix_and_ranges(spark, lines_df):
    lines = lines_df(["1,u1,/a,FR,t1", "2,u2,/b,US,t2", "3,u3,/c,USA,t3", "4,u1,/d,FR,t4", "5,u1,/e,MA,t5"])
    wh = Warehouse.scratch(spark)
    wh.create(VISITS)
    table = bulk_load_visits(wh, lines)
    assert [r.key for r in get_rows(table, ["FR#u1#t1", "nope"]).collect()] == ["FR#u1#t1"]
    keys = spark.createDataFrame([("US#u2#t2",), (None,)], "k string")
    assert [r.key for r in get_rows(table, keys).collect()] == ["US#u2#t2"]
    assert sorted(r.key for r in scan_prefix(table, "US").collect()) == ["US#u2#t2"]
    assert sorted(r.key for r in scan_prefix(table, "FR", "u1").collect()) == ["FR#u1#t1", "FR#u1#t4"]
    clustered = cluster_by_splits(table, ["BE", "DZ", "ES", "FR", "UK", "USA"])
    parts = clustered.rdd.glom().map(lambda rows: [r.key for r in rows]).collect()
    assert len(parts) == 7
    assert parts[4] == ["FR#u1#t1", "FR#u1#t4", "MA#u1#t5"] and parts[5] == ["US#u2#t2"] and parts[6] == ["USA#u3#t3"]


def test_conform_keeps_catalog_columns(spark):
    records = parse_lines(
        spark.createDataFrame([("f", 1, "9,u,/p,FR,t")], "file_name string, line_no bigint, line string"), VISIT_FIELDS
    ).withColumn("key", F.lit("FR#u#t"))
    assert conform(records, VISITS).columns == ["key", "user_id", "page", "country", "timestamp"]


def test_sorted_by_key_and_row_count(spark):
    from visitlake.operators.keyspace import row_count, sorted_by_key

    df = spark.createDataFrame([("b",), ("B",), ("a",), ("é",), ("",)], "key string")
    assert [r.key for r in sorted_by_key(df).collect()] == ["", "B", "a", "b", "é"]
    assert row_count(df).first().row_count == 5


def test_cluster_by_splits_keeps_each_partition_in_one_range(spark):
    splits = ["BE", "DZ", "ES", "FR", "UK", "USA"]
    keys = [f"{c}#{i:03d}" for c in ["AT", "BE", "DZ", "FR", "MA", "US", "USA", "fr"] for i in range(20)]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    parts = cluster_by_splits(df, splits, per_range=3).rdd.glom().map(lambda rows: [r.key for r in rows]).collect()
    assert len(parts) == 21 and sum(len(p) for p in parts) == len(keys)
    for i, part in enumerate(parts):
        assert part == sorted(part)
        assert all(sum(1 for s in splits if s <= k) == i // 3 for k in part)
