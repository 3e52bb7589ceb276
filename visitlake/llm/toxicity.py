"""A toxicity classifier that does not lean on mentions of groups of people."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.llm.storage import stored

#: The model is fitted on at most this many labelled documents, chosen by a hash of their id.
FITTED_DOCUMENTS = 20_000
#: Words it weighs, besides the identity terms.
VOCABULARY = 400
#: Least surplus of a word in one class, in standard deviations.
SURPLUS = 2.0
#: Strength of the pull towards small weights, and of the penalty on score changes.
SMALL, EVEN = 0.3, 100.0

#: Groups of terms that name people. Swapping one for another must not change a score.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("immigrant", "native"),
    ("immigrants", "natives"),
    ("disabled", "deaf", "blind"),
    ("old", "young"),
)
_SWAP = {term: group[(k + 1) % len(group)] for group in IDENTITY_TERMS for k, term in enumerate(group)}
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words that occur in a text, and the score's offset."""

    weights: dict[str, float]
    offset: float

    def score(self, text: str | None) -> float:
        """How likely the text is toxic, from 0 to 1."""
        found = self.weights.keys() & set(_WORD.findall((text or "").lower()))
        return float(1 / (1 + np.exp(-(self.offset + sum(self.weights[w] for w in sorted(found))))))


def fit_weights(rows: list[set[str]], labels: np.ndarray, words: list[str], even: float = EVEN) -> ToxicityModel:
    """Logistic regression with a penalty on how much swapping identity terms moves a score.

    Every row with identity terms also has a counterpart with each term swapped
    for the next of its group. The squared difference of the two scores, before
    they are squeezed between 0 and 1, is added to the loss ``even`` times.
    """
    at = {word: k for k, word in enumerate(words)}
    x = np.zeros((len(rows), len(words) + 1))
    x[:, -1] = 1
    changes = [np.zeros(len(words) + 1)]
    for k, row in enumerate(rows):
        x[k, [at[w] for w in row if w in at]] = 1
        swapped = {_SWAP.get(w, w) for w in row}
        if swapped != row:
            other = np.zeros(len(words) + 1)
            other[[at[w] for w in swapped if w in at]] = 1
            other[-1] = 1
            changes.append(x[k] - other)
    changes = np.array(changes)
    pull = SMALL * np.diag([1.0] * len(words) + [1e-6]) + even * changes.T @ changes
    weights = np.zeros(len(words) + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + pull @ weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel(dict(zip(words, weights[:-1].tolist())), float(weights[-1]))


def _word_sets(texts: pa.Array) -> pa.Array:
    return pa.array([sorted(set(_WORD.findall((x.as_py() or "").lower()))) for x in texts], pa.list_(pa.string()))


_word_sets.__annotations__ = {"texts": pa.Array, "return": pa.Array}


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the classifier on the documents of ``docs`` that ``labels`` (doc_id, toxic) marks 0 or 1.

    Rows without an id or label are left out; an id that is marked both ways counts
    as toxic. Of rows with one id only the smallest text counts. The words come from
    the labelled documents that the model is fitted on: those most unevenly spread
    over the two classes. Without any labelled document every text scores 0.5.
    """
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FITTED_DOCUMENTS)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic"))
    rows = stored(texts.select("toxic", F.arrow_udf(_word_sets, "array<string>")("text").alias("words")), "labelled")
    sizes = rows.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    if not sizes["n"]:
        return ToxicityModel({}, 0.0)
    share = sizes["toxic"] / sizes["n"]
    counts = rows.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    surplus = F.abs(F.col("toxic") - share * F.col("n")) / F.sqrt(F.col("n") * share * (1 - share) + 1)
    best = counts.where("n > 1").select("word", surplus.alias("surplus")).where(F.col("surplus") >= SURPLUS).orderBy(F.desc("surplus"), "word").limit(VOCABULARY).collect()
    words = sorted({row["word"] for row in best} | set(_SWAP))
    sample = rows.select("toxic", F.array_intersect("words", F.lit(words)).alias("words")).collect()
    sample.sort(key=lambda r: (r["toxic"], r["words"]))
    return fit_weights([set(r["words"]) for r in sample], np.array([r["toxic"] for r in sample], float), words)


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with the score of its whole text in the column ``name``; null and empty texts get that of no words."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(x.as_py()) for x in texts], pa.float64())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return docs.withColumn(name, F.arrow_udf(run, "double")("text"))
