"""Key repair and unusual days on hand-written rows."""

import datetime as dt

from visitlake.catalogs import USERS, VISITS, VISITS_ENRICHED
from visitlake.operators.repair import repaired_visits
from visitlake.operators.unusual import unusual_days
from visitlake.plans.upkeep import repair_keys
from visitlake.tables import Warehouse


def visit(user, time, page):
    return (f"FR#{user}#{time}", user, page, "FR", time)


def contents(wh, catalog):
    return sorted(tuple(r) for r in wh.read(catalog.name).collect())


def test_repaired_tables_join_again(spark):
    wh = Warehouse.scratch(spark)
    for catalog in (VISITS, USERS):
        wh.create(catalog)
    visits = [
        visit("00000042", "2025-01-01T10:00:00", "/kept"),
        visit("42", "2025-01-01 10:00:00", "/merged"),
        visit("42", "2025-01-02 10:00:00.5Z", "/b"),
        visit("042", "2025-01-02T10:00:00.5Z", "/a"),
        visit("x7", "not a date", "/c"),
    ]
    wh.publish(VISITS, spark.createDataFrame(visits, VISITS.ddl()))
    wh.publish(USERS, spark.createDataFrame([("0042", "Ana", "Lo", "30", "F"), ("42", "Eva", "Lo", "30", "F")], USERS.ddl()))
    found = {(r.table_name, r.key): (r.old_key, r.merged_rows) for r in repair_keys(wh).collect()}
    assert found == {
        ("visits", "FR#00000042#2025-01-01T10:00:00"): ("FR#00000042#2025-01-01T10:00:00", 2),
        ("visits", "FR#00000042#2025-01-02T10:00:00.5Z"): ("FR#42#2025-01-02 10:00:00.5Z", 2),
        ("visits", "FR#x7#not a date"): ("FR#x7#not a date", 1),
        ("users", "00000042"): ("42", 2),
    }
    assert [r[2] for r in contents(wh, VISITS)] == ["/kept", "/b", "/c"]
    assert [r[5] for r in contents(wh, VISITS_ENRICHED)] == ["Eva", "Eva"]
    before = contents(wh, VISITS), contents(wh, USERS)
    assert all(r.merged_rows == 1 and r.old_key == r.key for r in repair_keys(wh).collect())
    assert (contents(wh, VISITS), contents(wh, USERS)) == before


def test_repaired_rows_move_once(spark):
    rows = repaired_visits(spark.createDataFrame([visit("42", "2025-01-01 10:00:00", "/a")], VISITS.ddl()))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Exchange rangepartitioning(key" in plan


def test_days_are_judged_by_the_four_weeks_before(spark):
    def day(k):
        return dt.date(2025, 1, 1) + dt.timedelta(k)

    rows = [("FR", day(k), 100 + k % 2) for k in range(28)] + [("FR", day(29), 140), ("FR", day(30), 106), ("BE", day(40), 1)]
    rows += [("DE", day(2 * k), 10) for k in range(13)]  # too few days with visits
    found = unusual_days(spark.createDataFrame(rows, "country string, day date, visits bigint"), "country").collect()
    assert {r.country for r in found} == {"FR"}
    by_day = {(r.visit_date - day(0)).days: (r.visits, r.expected, r.spread, r.unusual) for r in found}
    assert min(by_day) == 14 and max(by_day) == 40
    assert by_day[28] == (0, 100.5, 0.5, True)  # a day without visits
    assert by_day[29] == (140, 100.5, 0.5, True)
    assert by_day[30] == (106, 100.5, 0.5, True)
    assert by_day[14] == (100, 50.0, 50.0, False)  # fourteen zeros lie in its four weeks
    assert by_day[40][0] == 0
