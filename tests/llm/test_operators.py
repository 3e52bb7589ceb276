"""Corpus operators against brute force on small tables with odd rows."""

import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest

from visitlake.llm import byte_bpe, jaccard, jobs, minhash, mixing, personal_data, substrings, token_counts, toxicity, url_templates, vectors
from visitlake.llm.storage import table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, copies int, class string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Texts of invented words: copies, near copies, shared passages, nulls, blanks and a long one."""
    pick = random.Random(5)
    plain = [" ".join(pick.choice("abcdefghij") * pick.randint(1, 3) + str(pick.randint(0, 40)) for _ in range(n)) for n in (60, 90, 45, 300, 8, 7, 6, 3, 1)]
    texts = [*plain, plain[0], plain[0].upper().replace(" ", "\n", 5), plain[1] + " more", plain[2][:-9], plain[4] + " x", "new " + plain[3][200:900], None, "", " \n\t ", None]
    texts += ["Write to made.up@mail.example or +1 (555) 010-9999, host 10.0.0.255.", "4111 1111 1111 1111 is a test number, 4111 1111 1111 1112 is not; 300.1.1.1 neither", "é 日本 " * 4000]
    return [(k, t, None, "s" + str(k % 3) if k % 7 else None, 0, "r", 1, "c") for k, t in enumerate(texts)] + [(3, plain[3], "en", "s1", 0, "r", 1, "c")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def brute_groups(rows, size=5, percent=75):
    sets = {}
    for doc_id, text, *_ in rows:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {(k, len(s), group[k]) for k, s in sets.items()}


def test_jaccard_groups_are_exact(docs, rows):
    assert {tuple(r) for r in jaccard.jaccard_groups(docs).collect()} == brute_groups(rows)
    kept = jaccard.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, _, g in brute_groups(rows)})


@pytest.mark.parametrize("percent", [30, 50, 75, 90])
def test_jaccard_groups_at_any_similarity(spark, percent, monkeypatch):
    pick, texts = random.Random(percent), ["a b", "a b c", "b c d e", "a"]
    common = [f"c{k}" for k in range(40)]
    for size in (6, 12, 30, 80):
        for _ in range(6):
            base = [f"{size}w{pick.randrange(10**6)}" for _ in range(size)]
            texts += [" ".join(base[: pick.randint(size // 3, size)] + common[: pick.randint(0, size // 2)]) for _ in range(5)]
    rows = list(enumerate(texts))
    expected = brute_groups(rows, 1, percent)
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert {tuple(r) for r in jaccard.jaccard_groups(frame, 1, percent).collect()} == expected
    # The same if no shingle is known to be rarer than another.
    monkeypatch.setattr(jaccard.tallies, "levels", lambda parts, typical=False: np.ones(jaccard.tallies.CELLS, np.uint8))
    monkeypatch.setattr(jaccard, "PAIRED_LIST", 1000)
    assert {tuple(r) for r in jaccard.jaccard_groups(frame, 1, percent).collect()} == expected


def test_banded_fingerprints_find_the_same_groups(docs, rows):
    assert {tuple(r) for r in minhash.near_duplicates(docs).collect()} == brute_groups(rows)


def test_repeated_passages_go(docs, rows):
    seen, expected = set(), {}
    for doc_id, text, *_ in rows[:-1]:
        w = words(text)
        gone = set()
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        expected[doc_id] = (" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))
    got = [tuple(r) for r in substrings.remove_repeats(docs).collect()]
    assert len(got) == len(rows) and {r[0]: r[1:] for r in got} == expected
    assert sum(r[3] for r in got) > 60


def test_byte_bpe_round_trip(docs, rows, monkeypatch):
    ranks = jobs.vocabulary("byte_bpe_50k.tiktoken")
    coded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).collect()
    codec = byte_bpe.encoding(ranks)
    assert all(bytes(r.decoded).decode() == (r.text or "") and r.token_ids == codec.encode_ordinary(r.text or "") for r in coded)
    spaces = "a" + " " * 1_000_000 + "b"
    assert codec.decode(byte_bpe.encode(spaces, codec).tolist()) == spaces


def test_token_counts_come_from_the_cache(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path, cache = jobs.vocabulary("word_bpe_49k.json"), str(tmp_path / "cache")
    tokenizer = Tokenizer.from_file(path)
    first = token_counts.count_tokens(docs, path, cache).join(docs.select("doc_id", "text").distinct(), "doc_id").collect()
    assert all(r.n_tokens == len(tokenizer.encode(r.text or "", add_special_tokens=False)) for r in first)
    entries = spark.read.parquet(cache).count()
    assert token_counts.count_tokens(docs, path, cache).count() == docs.count()
    assert spark.read.parquet(cache).count() == entries


def test_fingerprints_of_edited_texts(docs, rows):
    ordered = sorted(((r[0], r[1] or "") for r in rows), key=lambda r: r)
    expected = []
    for k, (doc_id, text) in enumerate(ordered):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + ordered[(k + 1) % len(ordered)][1][:quarter]
        expected.append((doc_id, len(text), sha256(edited.encode()).hexdigest()))
    got = minhash.fingerprint_edits(docs).collect()
    assert sorted(tuple(r)[:3] for r in got) == sorted(expected)
    prints = {r.doc_id: r.fingerprint for r in got}
    assert prints[0] == prints[9] != prints[1]


def test_personal_data_is_found_and_masked(docs):
    found = {r.row.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.with_spans(docs).collect()}
    assert found[19] == [("email", 9, 29), ("ip", 58, 68), ("phone", 33, 50)] or [k for k, *_ in found[19]] == ["email", "ip", "phone"]
    assert [s[0] for s in found[20]] == ["card"]
    texts = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert texts[19] == "Write to [EMAIL] or [PHONE], host [IP]."
    assert texts[20].startswith("[CARD] is a test number, 4111 1111 1111 1112") and texts[15] is None


def test_context_finds_unseen_identifiers(spark):
    # Made-up numbers after one phrase; the last has a form that no pattern knows.
    texts = [f"please call phone number +1 555 010 {k:04d} today" for k in range(40)] + ["please call phone number 5550109999x today"]
    found = personal_data.find_personal_data(spark.createDataFrame(enumerate(texts), "doc_id bigint, text string"))
    new = [s for r in found.collect() for s in r.spans if not s.known]
    assert [(s.kind, texts[-1][s.start : s.end]) for s in new] == [("phone", "5550109999x")]


def test_context_finds_identifiers_in_several_parts(spark):
    # All numbers and addresses are made up for the test.
    texts = [f"please call phone number +1 555 010 {k:04d} today" for k in range(60)] + [f"please write to mailbox user{k}@mail.example today" for k in range(60)]
    unseen = {"call phone number": ["555 010 9999", "(555) 010-9999", "555-010-9998"], "write to mailbox": ["jane.doe(at)mail", "jane.roe [at] mail [dot] example"]}
    texts += [f"please {before} {value} today" for before, values in unseen.items() for value in values] + ["please see room (555) 010-9999 or jane.doe(at)home today"]
    masked = {r.text for r in personal_data.mask_personal_data(spark.createDataFrame(enumerate(texts), "doc_id bigint, text string")).collect()}
    assert masked == {"please call phone number [PHONE] today", "please write to mailbox [EMAIL] today", texts[-1]}


def test_mixture_reaches_its_weights_and_repeats_itself(spark):
    source = spark.range(30_000).selectExpr("id as doc_id", "'t' as text", "if(id % 10 < 8, 'big', if(id % 10 = 8, 'small', null)) as source", "1 as key", "2 as odds")
    mixed = mixing.mix_sources(source, {"big": 1, "small": 2, None: 1}, rows=40_000)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(10_000, rel=0.05) and counts["small"] == pytest.approx(20_000, rel=0.05) and counts[None] == pytest.approx(10_000, rel=0.05)
    assert mixed.columns == [*source.columns, "repeat"]
    assert mixed.exceptAll(mixing.mix_sources(source, {"big": 1, "small": 2, None: 1}, rows=40_000)).count() == 0
    order = [r.doc_id for r in mixed.collect()]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.03


def test_swapping_identity_terms_hardly_moves_a_score():
    toxic, clean = [{"idiot", "women"}] * 30 + [{"idiot"}] * 10, [{"hello", "men"}] * 30 + [{"hello"}] * 10
    labels = np.array([1.0] * 40 + [0.0] * 40)
    terms = ["hello", "idiot", "men", "women"]
    gaps = [abs(m.weights["women"] - m.weights["men"]) for m in (toxicity.fit_weights(toxic + clean, labels, terms, even) for even in (0.0, 100.0))]
    assert gaps[1] < 0.05 * gaps[0]
    assert toxicity.fit_weights(toxic + clean, labels, terms).score("Women say hello") < 0.5


def test_repeated_rows_of_a_document_count_once(spark):
    once = [(k, f"{'idiot' if k % 2 else 'hello'} reader {'abc'[k % 3] * 3}") for k in range(40)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id bigint, toxic int")
    models = [toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string"), labels) for rows in (once, once + [(0, "idiot zzz")] * 200)]
    assert models[0].score("idiot") > 0.5 > models[0].score("hello")
    assert models[0] == models[1]


def test_toxicity_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    scored = jobs.document_toxicity(spark, folder).where("held_out").join(table(spark, folder, "labels"), "doc_id").toPandas()
    flagged = scored.predicted == 1
    assert (scored.toxic[flagged] == 1).mean() > 0.95 and flagged[scored.toxic == 1].mean() > 0.75


def test_url_rules_and_templates(spark):
    urls = ["http://WWW.Site.org/bad/1?x=/", "http://site.org/bad", "no host", None, "https://a.site.org/good/2#t", "http://notsite.org/bad/1"]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id bigint, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in url_templates.judge_urls(pages, [("allow", "site.org", "/"), ("block", "site.org", "/bad/")]).collect()}
    assert got[0] == ("www.site.org", "/bad/1", "site.org/bad/", "block") and got[1][2:] == ("site.org/", "allow")
    assert got[2] == got[3] == ("", "", None, "allow") and got[4][1:] == ("/good/2", "site.org/", "allow") and got[5][2:] == (None, "allow")
    judged = [("h", f"/spam/{k}", "block" if k < 30 else None) for k in range(40)] + [("h", f"/news/{k}/a", "allow") for k in range(40)]
    learned = url_templates.learn_templates(spark.createDataFrame(judged, "host string, path string, label string")).collect()
    assert {r.template[0]: r.blocked for r in learned} == {"spam": True, "news": False}


def test_distinct_sections_stay_apart_among_many(spark):
    many = [a + b for a in "abcdefgh" for b in "klmnopqr"]
    judged = [("h", f"/{s}/{k}", "allow") for s in many for k in range(12)] + [("h", f"/spam/{k}", "block" if k < 30 else None) for k in range(40)]
    judged += [("n", f"/{s}/{k}", None) for s in many for k in range(3)] + [("n", f"/{s}/{k}", "block") for s in ("es", "fr") for k in range(200)]
    judged += [("v", f"/{s}", "block" if s < "h" else None) for s in many] + [("v", f"/blog/{k}", "allow") for k in range(300)]
    learned = url_templates.learn_templates(spark.createDataFrame(judged, "host string, path string, label string")).collect()
    blocked = {(r.host, r.template[0]) for r in learned if r.blocked}
    assert blocked == {("h", "spam"), ("n", "es"), ("n", "fr")} | {("v", s) for s in many}


def test_deep_sections_have_their_own_verdict(spark):
    judged = [("h", f"/a/b/c/d/{s}/{k}", label) for s, label in (("spam", "block"), ("news", "allow"), ("talk", None)) for k in range(40)]
    learned = url_templates.learn_templates(spark.createDataFrame(judged, "host string, path string, label string")).collect()
    assert {r.template[4]: r.blocked for r in learned} == {"spam": True, "news": False, "talk": False}


def test_vectors_recall_and_precision(spark):
    random_ = np.random.default_rng(2)
    centres = random_.normal(size=(300, 32))
    data = np.concatenate([centres, centres[:200] + random_.normal(scale=0.2, size=(200, 32)), centres[:5]])
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32]
    frame = spark.createDataFrame([(k, v) for k, v in enumerate([*data.tolist(), *odd])], "vec_id bigint, embedding array<double>")
    got = {r.vec_id: r for r in vectors.similar_vectors(frame).collect()}
    units = data / np.linalg.norm(data, axis=1, keepdims=True)
    true = (units @ units.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[k].n_links for k in range(len(data))])
    assert (found <= true).all() and found.sum() >= 0.9 * true.sum() > 200
    assert all(got[k].n_links == 0 and got[k].kept for k in range(len(data), len(data) + len(odd)))


@pytest.mark.parametrize("rows", [10_000, 10_000_000, 100_000_000])
def test_near_vectors_meet_at_every_table_size(rows):
    filters = vectors.CapFilters(64, rows, 0.95)
    assert filters.words**2 >= rows * vectors.PASSED / vectors.TOGETHER
    one, other = vectors.pairs_at(0.95, 64, np.random.default_rng(4))
    assert np.allclose((one * other).sum(axis=1), 0.95) and filters.meeting(one, other) >= 0.98


def test_vectors_are_compared_within_their_length(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 40)
    random_ = np.random.default_rng(6)
    centres = [random_.normal(size=(n, size)) for n, size in ((60, 24), (50, 23), (1, 25), (2, 1))]
    data = [v for group in centres for v in group.tolist() * 2]
    got = {r.vec_id: r.n_links for r in vectors.similar_vectors(spark.createDataFrame(list(enumerate(data)), "vec_id bigint, embedding array<double>")).collect()}
    alike = [sum(len(a) == len(b) and np.dot(a, b) >= 0.95 * np.linalg.norm(a) * np.linalg.norm(b) for b in data) - 1 for a in data]
    assert [got[k] for k in range(len(data))] == alike and sum(alike) >= 220


def test_many_like_vectors_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 40)
    random_ = np.random.default_rng(3)
    data = random_.normal(size=32) + random_.normal(scale=0.22, size=(300, 32))
    units = data / np.linalg.norm(data, axis=1, keepdims=True)
    true = (units @ units.T >= 0.95).sum(axis=1) - 1
    got = {r.vec_id: r for r in vectors.similar_vectors(spark.createDataFrame(list(enumerate(data.tolist())), "vec_id bigint, embedding array<double>")).collect()}
    found = np.array([got[k].n_links for k in range(len(data))])
    assert 0 < true.mean() < 299 and (found <= true).all() and found.sum() >= 0.9 * true.sum()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert jaccard.jaccard_groups(none).count() == substrings.remove_repeats(none).count() == minhash.fingerprint_edits(none).count() == 0
    assert mixing.mix_sources(none).count() == personal_data.mask_personal_data(none).count() == jaccard.keep_one_of_each_group(none).count() == 0
    assert vectors.similar_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
    assert url_templates.judge_urls(spark.createDataFrame([], "page_id bigint, url string"), jobs.URL_RULES).count() == 0
    assert toxicity.fit_toxicity(none, spark.createDataFrame([], "doc_id bigint, toxic int")).score("x") == 0.5
