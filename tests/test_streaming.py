"""Streaming jobs stopped and restarted give the batch results, once."""

import tempfile

import pytest
from pyspark.sql import functions as F

from visitlake.catalogs import VISITS
from visitlake.operators import counts
from visitlake.plans import inputs
from visitlake.plans.loading import upsert_visit_files, users_table
from visitlake.streaming import jobs
from visitlake.streaming import runs
from visitlake.streaming.runs import stream_daily_page_counts
from visitlake.tables import Warehouse


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def land(spark, medium, folder, names):
    """Copy the lines of some export files into a landing folder, one Parquet file each."""
    source = spark.read.parquet(inputs.table_path(medium, "visit_lines"))
    for name in names:
        stem = name.rsplit("/", 1)[-1].replace(".", "_")
        source.where(F.col("file_name") == name).coalesce(1).write.parquet(f"{folder}/{stem}")


def file_names(spark, medium):
    lines = spark.read.parquet(inputs.table_path(medium, "visit_lines"))
    return sorted(r.file_name for r in lines.select("file_name").distinct().collect())


def test_restarts_neither_lose_nor_repeat(spark, small):
    names = file_names(spark, small)
    landing = tempfile.mkdtemp(prefix="landing-")
    checkpoint_counts = tempfile.mkdtemp(prefix="ck-")
    checkpoint_ingest = tempfile.mkdtemp(prefix="ck-")
    checkpoint_daily = tempfile.mkdtemp(prefix="ck-")
    quarantine = tempfile.mkdtemp(prefix="q-")
    daily_parts = tempfile.mkdtemp(prefix="daily-")
    wh = Warehouse.scratch(spark)

    def run_all():
        lines = jobs.line_stream(spark, landing + "/*")
        jobs.country_counts(lines, wh, checkpoint_counts).awaitTermination()
        files = jobs.line_stream(spark, landing + "/*", files_per_trigger=1)
        jobs.ingest_visit_files(files, wh, quarantine, checkpoint_ingest).awaitTermination()
        jobs.daily_page_counts(jobs.line_stream(spark, landing + "/*"), daily_parts, checkpoint_daily).awaitTermination()

    land(spark, small, landing, names[:1])
    run_all()
    run_all()  # nothing new: no change
    land(spark, small, landing, names[1:])
    run_all()
    run_all()

    all_lines = inputs.visit_lines(spark, small)
    records = inputs.visit_records(spark, small)
    assert rows(wh.read(jobs.COUNTRY_COUNTS.name)) == rows(counts.count_records(records, "country"))
    batch = Warehouse.scratch(spark)
    batch.create(VISITS)
    assert rows(wh.read(VISITS.name)) == rows(upsert_visit_files(batch, all_lines))
    quarantined = spark.read.parquet(quarantine).drop("batch_id")
    from visitlake.sources.lines import VISIT_FIELDS, quarantined_lines

    assert rows(quarantined) == rows(quarantined_lines(all_lines, VISIT_FIELDS))
    daily = jobs.read_daily_page_counts(spark, daily_parts).select("visit_date", "page", "visit_count")
    assert rows(daily) == rows(stream_daily_page_counts(spark, small))


def test_daily_counts_keep_files_of_any_window_in_any_order(spark, lines_df):
    header = "visit_id,user_id,page,country,timestamp"
    files = {
        "visits_20250101_p000.csv": ["1,u,/a,FR,2025-01-01T10:00:00", "2,u,/a,FR,2035-01-01T10:00:00"],
        "visits_20250108_p000.csv": ["3,u,/a,FR,2025-01-08T10:00:00", "4,u,/late,FR,2025-01-06T23:00:00"],
        "visits_20250101_p001.csv": ["5,u,/a,FR,2025-01-02T10:00:00"],
        "undated.csv": ["6,u,/a,FR,2025-01-01T11:00:00"],
    }
    landing, output, checkpoint = (tempfile.mkdtemp(prefix=p) for p in ("landing-", "daily-", "ck-"))
    for name, texts in files.items():
        lines_df([header, *texts], name).coalesce(1).write.parquet(f"{landing}/{name[:-4]}")
        jobs.daily_page_counts(jobs.line_stream(spark, landing + "/*"), output, checkpoint).awaitTermination()
    got = {(str(r.visit_date), r.page): (r.visit_count, r.settled) for r in jobs.read_daily_page_counts(spark, output).collect()}
    assert got == {
        ("2025-01-01", "/a"): (2, True),
        ("2025-01-02", "/a"): (1, True),
        ("2025-01-08", "/a"): (1, False),
        ("2035-01-01", "/a"): (1, False),
    }


def test_enrich_stream_appends_each_line_once(spark, small):
    _, users = users_table(spark, small)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="out-") + "/enriched"
    checkpoint = tempfile.mkdtemp(prefix="ck-")
    names = file_names(spark, small)
    land(spark, small, landing, names[:2])
    jobs.enrich_stream(jobs.line_stream(spark, landing + "/*"), users, out, checkpoint).awaitTermination()
    land(spark, small, landing, names[2:])
    jobs.enrich_stream(jobs.line_stream(spark, landing + "/*"), users, out, checkpoint).awaitTermination()
    jobs.enrich_stream(jobs.line_stream(spark, landing + "/*"), users, out, checkpoint).awaitTermination()
    got = jobs.read_enriched_stream(spark, out)
    assert got.count() == got.select("file_name", "line_no").distinct().count()
    from visitlake.streaming.runs import stream_enrich_visits

    assert rows(got) == rows(stream_enrich_visits(spark, small))


def test_enrich_stream_shuffle_route_gives_same_rows(spark, small):
    _, users = users_table(spark, small)
    landing = tempfile.mkdtemp(prefix="landing-")
    land(spark, small, landing, file_names(spark, small))
    outs = []
    for bound in (500_000, 0):
        out = tempfile.mkdtemp(prefix="out-") + "/enriched"
        lines = jobs.line_stream(spark, landing + "/*")
        jobs.enrich_stream(lines, users, out, tempfile.mkdtemp(prefix="ck-"), broadcast_max_rows=bound).awaitTermination()
        outs.append(rows(jobs.read_enriched_stream(spark, out)))
    assert outs[0] == outs[1] and len(outs[0]) > 0


def test_ingest_does_not_depend_on_arrival(spark, tmp_path):
    wh = Warehouse.scratch(spark)
    wh.create(VISITS)
    other = ("US#u9#t", "u9", "/loaded", "US", "t")
    wh.upsert(VISITS, spark.createDataFrame([other], VISITS.stored_columns))
    parts = [
        [("visits_20250108.csv", 1, "3,u1,/late-file,FR,t")],
        [("visits_20250101.csv", 2, "9,u1,/early-file,FR,t"), ("visits_20250101.csv", 3, "9,u2,/greatest,FR,t")],
        [("visits_20250101.csv", 4, "1,u2,/least,FR,t"), ("visits_20250101.csv", 5, "cut,short")],
    ]
    for part in parts:
        spark.createDataFrame(part, jobs.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        lines = jobs.line_stream(spark, str(tmp_path / "in"))
        jobs.ingest_visit_files(lines, wh, str(tmp_path / "rejected"), str(tmp_path / "progress")).awaitTermination()
    expected = [("FR#u1#t", "u1", "/late-file", "FR", "t"), ("FR#u2#t", "u2", "/greatest", "FR", "t"), other]
    assert sorted(map(tuple, wh.read(VISITS.name).collect())) == expected


@pytest.mark.parametrize("job", [runs.stream_daily_page_counts, runs.stream_visit_counts_by_country, runs.stream_ingest_visit_files])
def test_visit_streams_read_a_table_of_many_files(spark, small, tmp_path, job):
    """A table stored as a folder of part files streams like one stored as a single file."""
    lines = spark.read.parquet(inputs.table_path(small, "visit_lines"))
    lines.repartition(3).write.parquet(inputs.table_path(str(tmp_path), "visit_lines"))
    assert rows(job(spark, str(tmp_path))) == rows(job(spark, small)) != []


def test_enrich_stream_reads_tables_of_many_files(spark, small, tmp_path):
    for name in ("visit_lines", "profile_lines"):
        spark.read.parquet(inputs.table_path(small, name)).repartition(3).write.parquet(inputs.table_path(str(tmp_path), name))
    assert rows(runs.stream_enrich_visits(spark, str(tmp_path))) == rows(runs.stream_enrich_visits(spark, small)) != []
