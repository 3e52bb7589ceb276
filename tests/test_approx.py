"""Approximate jobs stay within their stated error of the exact answers."""

from oracle import duckdb_rows

from visitlake.plans import counting, keyspace
from visitlake.plans.sql_base import VISITS_CTE, with_ctes


def exact(folder, body):
    return duckdb_rows(folder, with_ctes(VISITS_CTE, body))[1]


def test_distinct_visitors_within_five_percent(spark, medium):
    truth = dict(exact(medium, "SELECT country, count(DISTINCT user_id) FROM visits GROUP BY country"))
    got = {r.country: r.visitors for r in counting.approx_distinct_visitors_by_country(spark, medium).collect()}
    assert set(got) == set(truth)
    for country, n in truth.items():
        assert abs(got[country] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, medium):
    per_user = sorted(c for (c,) in exact(medium, "SELECT count(*) FROM visits GROUP BY user_id"))
    n = len(per_user)
    got = {r.quantile: r.visit_count for r in counting.approx_visits_per_user_quantiles(spark, medium).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, value in got.items():
        ranks = [i + 1 for i, c in enumerate(per_user) if c == value]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n


def test_top_pages_within_error(spark, medium):
    counts = dict(exact(medium, "SELECT page, count(*) FROM visits GROUP BY page"))
    total = sum(counts.values())
    rows = counting.approx_top_pages(spark, medium).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, min(20, len(counts)) + 1))
    for r in rows:
        assert abs(r.visit_count - counts[r.page]) <= 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[19]
    must = {p for p, c in counts.items() if c > twentieth + 0.002 * total}
    assert must <= {r.page for r in rows}


def test_split_points_balance_ranges(spark, medium):
    keys = sorted(k for (k,) in exact(medium, "SELECT key FROM visits"))
    n = len(keys)
    points = [r.split_point for r in keyspace.approx_split_points(spark, medium).orderBy("split_no").collect()]
    assert len(points) == 6 and all(a < b for a, b in zip(points, points[1:]))
    sizes = [0] * 7
    for k in keys:
        sizes[sum(1 for p in points if p.encode() <= k.encode())] += 1
    assert all(abs(s - n / 7) <= 0.01 * n for s in sizes)


def test_split_points_from_a_sample(spark, medium):
    from visitlake.operators.keyspace import split_points
    from visitlake.plans.loading import visits_table

    _, visits = visits_table(spark, medium)
    keys = sorted(r.key for r in visits.select("key").collect())
    n = len(keys)
    points = [r.split_point for r in split_points(visits, 7, sample_rows=20_000).orderBy("split_no").collect()]
    sizes = [0] * 7
    for k in keys:
        sizes[sum(1 for p in points if p.encode() <= k.encode())] += 1
    assert sum(sizes) == n and all(abs(s - n / 7) <= 0.01 * n for s in sizes)
