"""Loads driven by a catalog, the clean table and the nightly run."""

import json
import os
import tempfile

import pytest

from visitlake.catalogs import USERS, VISITS, VISITS_ENRICHED, Catalog
from visitlake.operators.layout import file_stats
from visitlake.plans import cleaning, nightly
from visitlake.plans.loading import load_files_by_catalog
from visitlake.tables import TableMissing, Warehouse

HEADER = "visit_id,user_id,page,country,timestamp"


def write(**files):
    folder = tempfile.mkdtemp(prefix="exports-")
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return folder


def test_any_csv_loads_through_any_catalog(spark):
    catalog = write(
        catalog=json.dumps(
            {
                "table": {"name": "shop.orders"},
                "rowkey": "id",
                "keyParts": ["shop", "number"],
                "columns": {"id": {"cf": "rowkey", "col": "id"}, "item": {"cf": "i", "col": "what"}, "pieces": {"cf": "i", "col": "n", "type": "int"}},
            }
        )
    )
    data = write(a="﻿shop,number,item,pieces\r\nx,1,\"tea, green\",007\r\nx,2,cup,many\r\n", b="shop,number,item,pieces\nx,1,tea,8\nx,3,,\n")
    wh = Warehouse.scratch(spark)
    with pytest.raises(TableMissing):
        load_files_by_catalog(wh, f"{catalog}/catalog", data)
    wh.create(Catalog.from_json(open(f"{catalog}/catalog").read()))
    found = load_files_by_catalog(wh, f"{catalog}/catalog", data)
    assert sorted(tuple(r) for r in found.collect()) == [("x#1", "tea", 8), ("x#2", "cup", None)]
    assert wh.read("orders").columns == ["id", "what", "n"]
    with pytest.raises(ValueError, match="no field"):
        load_files_by_catalog(wh, f"{catalog}/catalog", write(a="shop,item\nx,tea\n"))


def test_stored_files_keep_to_a_size_and_take_writer_options(spark):
    wh = Warehouse(spark, Warehouse.scratch(spark).root + "/small", "small_files", {"compression": "gzip"})
    wh.create(VISITS)
    catalog = write(catalog=VISITS.to_json())
    rows = "\n".join(f"{k},{k:08},/page/{k * 7919 % 10007},FR,2025-01-01T00:00:00" for k in range(20_000))
    found = load_files_by_catalog(wh, f"{catalog}/catalog", write(a=f"{HEADER}\n{rows}\n"), max_file_bytes=40_000)
    assert found.count() == 20_000
    files = file_stats(spark, wh.location("visits")).collect()
    assert len(files) > 3 and max(f.length for f in files) <= 40_000 and all(".gz." in f.path for f in files)
    every = file_stats(spark, f"{wh.root}/visits").collect()
    assert len(every) == len(files)  # the larger files are gone


def test_clean_visits_and_reasons(spark, lines_df):
    wh = Warehouse.scratch(spark)
    lines = lines_df(
        [
            HEADER,
            "1,42,/a,fr,2025-01-01T00:00:00",
            "1,43,/a,fr,not-a-date",
            '2, 00000042,"/x,y", usa ,2025-01-01 00:00:00.5Z',
            ",42,/a,FR,2025-01-01T00:00:00",
            "3,,/a,FR,2025-01-01T00:00:00",
            "4,42,/a",
            '5,42,"/a,FR,2025-01-01T00:00:00',
            "",
            "1,44,,,2025-01-02T00:00:00",
        ]
    )
    found = {r.visit_id: (r.user_id, r.page, r.country, str(r.visit_time)) for r in cleaning.store_clean_visits(wh, lines).collect()}
    assert found == {"1": ("00000044", "", "", "2025-01-02 00:00:00"), "2": ("00000042", "/x,y", "USA", "2025-01-01 00:00:00.500000")}
    aside = {r.line_no: r.reason for r in wh.read("visit_lines_set_aside").collect()}
    assert aside == {
        3: "invalid time",
        5: "no visit id",
        6: "no user id",
        7: "wrong number of fields",
        8: "misplaced quote",
        9: "wrong number of fields",
    }


def test_routes_disagree_where_quotes_or_files_matter(spark, lines_df):
    first = lines_df(["9,u1,/old,FR,t1", '1,u2,"/q",FR,t1', "1,u3,/same,FR,t1", '1,u4,"/x,y",FR,t1'], "visits_20250101.csv")
    lines = first.unionByName(lines_df(["1,u1,/new,FR,t1"], "visits_20250102.csv"))
    wh = Warehouse.scratch(spark)
    found = {r.key: (r.bulk_page, r.csv_page, r.direct_page) for r in cleaning.compare_routes(wh, lines).collect()}
    assert found == {"FR#u1#t1": ("/old", "/old", "/new"), "FR#u2#t1": ('"/q"', "/q", '"/q"'), "FR#u4#t1": (None, "/x,y", None)}
    costs = {r.route: r for r in wh.read("load_route_costs").collect()}
    assert {k: r.stored_rows for k, r in costs.items()} == {"bulk": 3, "csv": 4, "direct": 3}
    assert all(r.seconds > 0 and 0 < r.min_file_bytes <= r.max_file_bytes <= r.total_bytes for r in costs.values())


@pytest.fixture()
def exports(spark, lines_df):
    changes = spark.createDataFrame(
        [(1, "u1", None, None, "31", None, 1), (2, "u3", "Cy", None, None, None, 1)],
        "change_id bigint, user_id string, first_name string, last_name string, age string, gender string, batch_no int",
    )
    visits = lines_df([HEADER, "1,u1,/a,FR,t1", "2,u2,/a,FR,t1", "3,u3,/b,FR,t1", "broken"])
    return nightly.Exports(visits, lines_df(["u1,Ana,Lo,30,F"], "users_full_20250101.csv"), changes)


def contents(wh, names=("visits", "users", "visits_enriched", "stats_page", "visit_lines_quarantine")):
    return {name: sorted(tuple(r) for r in wh.read(name).collect()) for name in names}


def test_nightly_run_fills_every_table_and_repeats_itself(spark, exports):
    wh = Warehouse.scratch(spark)
    sizes = {r.table_name: r.row_count for r in nightly.run_nightly(wh, exports).collect()}
    assert sizes == {"visit_lines_quarantine": 1, "visits": 3, "users": 2, "visits_enriched": 2, "stats_country": 1, "stats_user_id": 3, "stats_page": 2}
    first = contents(wh)
    assert first["users"] == [("u1", "Ana", "Lo", "31", "F"), ("u3", "Cy", None, None, None)]
    nightly.run_nightly(wh, exports)
    assert contents(wh) == first


def test_a_failed_stage_leaves_tables_and_the_run_resumes(spark, exports, lines_df, monkeypatch):
    wh = Warehouse.scratch(spark)
    nightly.run_nightly(wh, exports)
    before = contents(wh)
    broken = nightly.Exports(lines_df([HEADER, "4,u1,/c,FR,t2"]), lines_df([",no,id,1,F"], "users_full_20250102.csv"), exports.profile_changes)
    with pytest.raises(Exception, match="empty user_id"):
        nightly.run_nightly(wh, broken)
    after = contents(wh)
    assert len(after["visits"]) == 4 and {k: after[k] for k in ("users", "visits_enriched", "stats_page")} == {k: before[k] for k in ("users", "visits_enriched", "stats_page")}
    nightly.run_nightly(wh, exports, start="users")
    assert wh.read(VISITS_ENRICHED.name).count() == 3 and wh.read(USERS.name).count() == 2
