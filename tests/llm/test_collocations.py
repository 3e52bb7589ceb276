"""Phrase mining against brute force."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from visitlake.llm import collocations
from visitlake.llm.storage import table

SCHEMA = "text string, lang string, left int, word string"


def brute(rows, least=10, top=2000, covered=50):
    counts, total = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        total[lang] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        found, longer = [], Counter()
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= least:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], a)
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least or 100 * longer[phrase] >= covered * a and longer[phrase]:
                continue
            cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.fixture(scope="module")
def rows():
    """Invented words of very different frequency in three languages, with odd texts."""
    pick = random.Random(3)
    common = [f"w{int(pick.paretovariate(0.6))}" for _ in range(300)]
    texts = [" ".join(pick.choice(common) + pick.choice(["", "", ",", "\n", ". É"]) for _ in range(400)) for _ in range(40)]
    texts += ["a a a a a a a a a a a a a a", "A a\tB", "...", "", None, " x" * 9, "x y " * 4, "long" * 2000, "new york city. " * 30]
    rows = [(t, ["en", "de", None, "und"][k % 4], 1, "row") for k, t in enumerate(texts)]
    return rows + rows[:3] + [("new york state " * 5, "en", 0, "x")] * 2


@pytest.mark.parametrize("ranked", [collocations.RANKED, 40, 0])
def test_phrases_agree_with_brute_force(spark, rows, ranked):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = [tuple(r) for r in collocations.collocations(docs, ranked=ranked).collect()]
    expected = brute(rows)
    assert len(got) == len(expected) > 100 and set(got) == expected


def test_best_phrases_of_the_tables(spark, small, data_dir):
    for folder in (small, f"{data_dir}/odd"):
        docs = table(spark, folder, "documents")
        got = {tuple(r) for r in collocations.collocations(docs, least=5, top=50).collect()}
        assert got == brute([tuple(r) for r in docs.select("text", "lang").collect()], least=5, top=50)


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_crowded_tiles_count_like_sparse_ones():
    codes = np.concatenate([np.random.default_rng(1).integers(0, 3000, 1_000_000), [1 << 40, 1 << 40, 1 << 23]])
    found, counts = collocations._counted(codes)
    expected = np.unique(codes, return_counts=True)
    assert (found == expected[0]).all() and (counts == expected[1]).all()
    found, counts = collocations._counted(np.concatenate([found, found]), np.concatenate([counts, counts]))
    assert (found == expected[0]).all() and (counts == 2 * expected[1]).all()
