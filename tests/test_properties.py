"""Splitting and key rules against plain-Python versions on generated text."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from visitlake.functions.text import positional_field_count, positional_fields, strip_controls
from visitlake.functions.values import key_prefixes, range_id

ALPHABET = st.sampled_from(list('ab,"# \t\r\x00éZ'))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def split_like_export(line):
    """Every comma separates; empty fields at the end are dropped."""
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def prefixes(key):
    parts = key.split("#")
    return ["#".join(parts[:i]) for i in range(1, len(parts))]


@SETTINGS
@given(TEXTS)
def test_positional_split_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = df.select(
        "line",
        positional_fields(F.col("line")).alias("fields"),
        positional_field_count(F.col("line")).alias("n"),
        strip_controls("line").alias("stripped"),
        key_prefixes("line").alias("prefixes"),
    ).collect()
    for row in got:
        expected = split_like_export(row.line)
        assert row.fields == expected
        assert row.n == len(expected)
        assert row.stripped == row.line.strip("".join(chr(c) for c in range(0x21)))
        assert row.prefixes == prefixes(row.line)


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("ABDEFKSUZa#")), max_size=6), min_size=1, max_size=40))
def test_range_id_matches_byte_order(spark, keys):
    splits = ["BE", "DZ", "ES", "FR", "UK", "USA"]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    for row in df.select("key", range_id("key", splits).alias("r")).collect():
        assert row.r == sum(1 for s in splits if s.encode() <= row.key.encode())


def csv_like_export(line):
    """Quoted-CSV fields, or None when a quote is unbalanced or misplaced."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, value = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        value.append('"')
                        j += 2
                        continue
                    break
                value.append(line[j])
                j += 1
            fields.append("".join(value))
            i = j + 1
            if i < n and line[i] != ",":
                return None
        else:
            j = i
            while j < n and line[j] != ",":
                if line[j] == '"':
                    return None
                j += 1
            fields.append(line[i:j])
            i = j
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append("")
            break
    while fields and fields[-1] == "":
        fields.pop()
    return fields


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list('ab,"')), max_size=10), min_size=1, max_size=40))
def test_csv_split_matches_python(spark, texts):
    from visitlake.functions.text import csv_fields

    df = spark.createDataFrame([(t,) for t in texts], "line string")
    for row in df.select("line", csv_fields(F.col("line")).alias("fields")).collect():
        assert row.fields == csv_like_export(row.line), row.line


VALUES = st.one_of(st.none(), st.sampled_from(["", "a", "b", "Z"]))
ROWS = st.dictionaries(st.sampled_from(["k1", "k2", "k3", "k4"]), st.tuples(VALUES, VALUES), max_size=4)


@SETTINGS
@given(ROWS, ROWS)
def test_upsert_matches_a_dictionary_merge(spark, before, incoming):
    from visitlake.catalogs import Catalog, Column
    from visitlake.tables import Warehouse

    catalog = Catalog(name="pairs", key="key", columns=(Column("a", "f", "a"), Column("b", "f", "b")))
    stored = {k: v for k, v in before.items() if v != (None, None)}
    wh = Warehouse.scratch(spark)
    wh.create(catalog)
    if stored:
        wh.publish(catalog, spark.createDataFrame([(k, *v) for k, v in stored.items()], catalog.ddl()))
    batch = spark.createDataFrame([(k, *v) for k, v in incoming.items()], catalog.ddl())
    got = {r.key: (r.a, r.b) for r in wh.upsert(catalog, batch).collect()}
    expected = dict(stored)
    for k, (a, b) in incoming.items():
        old = expected.get(k, (None, None))
        new = (a if a is not None else old[0], b if b is not None else old[1])
        if new != (None, None):
            expected[k] = new
    assert got == expected


RECORD = st.tuples(
    st.sampled_from(["1", "01", "2", " 2", "10"]),
    st.sampled_from(["u1", "u2", " u1"]),
    st.sampled_from(["/a", "/b", "", "/A "]),
    st.sampled_from(["FR", "US", "USA", " FR"]),
    st.sampled_from(["t1", "t2"]),
)


@SETTINGS
@given(st.lists(RECORD, min_size=1, max_size=30))
def test_visit_collapse_matches_brute_force(spark, records):
    from visitlake.operators.records import keyed_visits

    df = spark.createDataFrame(
        [("f", i, *r) for i, r in enumerate(records)],
        "file_name string, line_no bigint, visit_id string, user_id string, page string, country string, timestamp string",
    )
    got = {r.key: (r.user_id, r.page, r.country, r.timestamp) for r in keyed_visits(df).collect()}
    best = {}
    for visit_id, user, page, country, ts in records:
        v, u, p, c, t = (x.strip() for x in (visit_id, user, page, country, ts))
        key = f"{c}#{u}#{t}"
        cand = (v.encode(), p.encode(), u.encode(), c.encode(), t.encode())
        if key not in best or cand > best[key][0]:
            best[key] = (cand, (u, p, c, t))
    assert got == {k: v for k, (_, v) in best.items()}
