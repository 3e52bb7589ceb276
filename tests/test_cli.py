"""The command line finds jobs by name."""

import pytest

from visitlake.__main__ import find_job, main
from visitlake.plans import counting
from visitlake.streaming import runs


def test_find_job():
    assert find_job("top_active_users") is counting.top_active_users
    assert find_job("stream_visit_counts_by_country") is runs.stream_visit_counts_by_country
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_reports_read_tables_loaded_from_text_files(spark, tmp_path):
    (tmp_path / "visits_1.csv").write_bytes(b"visit_id,user_id,page,country,timestamp\r\n1,u1,/a,FR,t1\r\n2,u1,/b,FR,t2\r\n")
    (tmp_path / "visits_2.csv").write_text("visit_id,user_id,page,country,timestamp\n3,u2,/a,US,t1\n4,u2,/a\n")
    stored = ["--warehouse", str(tmp_path / "tables"), "--database", "cli_test"]
    main(["load_visit_files", str(tmp_path / "visits_*.csv"), *stored])
    for job, expected in [("count_table_visits_by_country", {("FR", 2), ("US", 1)}), ("count_table_visits_by_page", {("/a", 2), ("/b", 1)})]:
        main([job, *stored, "--output", str(tmp_path / job)])
        assert {tuple(r) for r in spark.read.parquet(str(tmp_path / job)).collect()} == expected
    with pytest.raises(SystemExit):
        main(["count_table_visits_by_country"])
