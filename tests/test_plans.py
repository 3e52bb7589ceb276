"""Physical plans: pruning, pushdown, join strategies, no Python in the plans."""

import contextlib
import io

import pytest

from visitlake.operators import counts, joins
from visitlake.plans import counting, enrichment, keyspace, lines
from visitlake.plans.loading import visits_table


def plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_table_count_reads_key_and_column_only(spark, small):
    _, visits = visits_table(spark, small)
    text = plan(counts.count_stored(visits, "country"))
    assert "ReadSchema: struct<key:string,country:string>" in text
    assert "HashAggregate" in text and "partial_count" in text


def test_unknown_column_rejected_before_reading(spark, small):
    with pytest.raises(ValueError):
        counting.count_table_visits(spark, "/nonexistent", "visit_id")


def test_small_users_broadcast(spark, small):
    _, visits, users = enrichment.loaded(spark, small)
    text = plan(joins.enrich(visits, users, "broadcast"))
    assert "BroadcastHashJoin" in text


def test_shuffle_route_copies_no_side_whole(spark, small):
    _, visits, users = enrichment.loaded(spark, small)
    text = plan(joins.enrich_shuffle(visits, users, hot=["00000042"], salts=4))
    assert "BroadcastHashJoin" not in text and "BroadcastExchange" not in text


def test_bucketed_join_has_no_exchange(spark, small):
    wh, visits, users = enrichment.loaded(spark, small)
    enrichment.bucketed_copy(wh, visits, "v_b", "user_id", 8, [])
    enrichment.bucketed_copy(wh, users, "u_b", "key", 8, [])
    text = plan(joins.enrich_bucketed(wh.read("v_b"), wh.read("u_b"), []))
    assert "Exchange" not in text
    assert "SortMergeJoin" in text


def test_top_per_group_limits_before_shuffle(spark, small):
    text = plan(counting.top_users_per_country(spark, small))
    assert "WindowGroupLimit" in text


def test_lookup_filter_reaches_parquet(spark, small):
    _, visits = visits_table(spark, small)
    text = plan(visits.where("key = 'FR#00000042#2025-05-04T04:13:00'"))
    assert "PushedFilters: [IsNotNull(key), EqualTo(key,FR#00000042#2025-05-04T04:13:00)]" in text
    text = plan(visits.where(visits.key.startswith("FR#")))
    assert "StringStartsWith(key,FR#)" in text


@pytest.mark.parametrize(
    "job",
    [
        lines.parse_visit_lines,
        lines.duplicate_visit_lines,
        counting.visit_times,
        counting.approx_top_pages,
        keyspace.scan_key_prefix,
        enrichment.enrich_visits_shuffle,
    ],
)
def test_no_python_in_plans(spark, small, job):
    text = plan(job(spark, small), "simple")
    assert "EvalPython" not in text and "PythonUDF" not in text
