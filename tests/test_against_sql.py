"""Every job with reference SQL returns the same rows as DuckDB running it,
on the smallest tables and on the copy with nulls and repeated keys."""

import pytest

from oracle import diff
from registry import CHECKED


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_small(spark, small, name):
    job, sql = CHECKED[name]
    assert diff(job(spark, small), small, sql) is None


@pytest.mark.parametrize(
    "name",
    ["load_visits_bulk", "load_users_bulk", "upsert_user_changes", "lookup_keys", "scan_key_prefix", "enrich_visits"],
)
def test_odd(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    job, sql = CHECKED[name]
    assert diff(job(spark, folder), folder, sql) is None
