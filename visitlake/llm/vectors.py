"""Near-duplicate embeddings, found with spherical-cap filters.

A filter is a direction, and a vector passes the few filters nearest to it, so
every vector passes equally many. Directions are pairs of code words: one for the
first half of a vector's coordinates and one for the second, after a random
rotation. So a vector needs only its products with the words of both halves to
find its nearest filters.
Vectors with a small angle between them pass many filters together; those of one
filter are compared exactly. Vectors of each length have filters of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from visitlake.llm.components import components, named, spanning_links
from visitlake.llm.storage import stored

#: Filters that a vector passes at least, and vectors in a filter on average.
PASSED, TOGETHER = 24, 160
#: Share of vector pairs just near enough that must pass a filter together, and pairs tried to tell.
MEET, TRIED = 0.995, 1000
#: Coordinates that vectors are laid in at least, so that the filters of short ones differ.
LEAST_SIZE = 16
#: Vectors of one filter that one task compares with as many others.
BLOCK = 1000
_GRID = 2.0**20


def _on_grid(numbers: np.ndarray) -> np.ndarray:
    """Numbers rounded so that sums of their products are exact, in whatever order they are added."""
    return np.round(numbers * _GRID) / _GRID


class CapFilters:
    """Filters for vectors of ``size`` coordinates, as many as ``rows`` vectors need, numbered from ``first``.

    Vectors that fit one block all pass a single filter.
    More vectors need more and narrower filters. Each vector then passes as many
    more as it takes for two vectors at ``cosine`` to meet as often as among few.
    A vector passes the same filters in every task that asks.
    """

    def __init__(self, size: int, rows: int, cosine: float, first: int = 0, seed: int = 7):
        self.first, self.words = first, 1
        if rows <= BLOCK:
            return
        random = np.random.default_rng(seed)
        whole = max(size, LEAST_SIZE)
        self.turn = _on_grid(np.linalg.qr(random.normal(size=(whole, whole)))[0][:size])
        self.half = (whole + 1) // 2
        one, other = pairs_at(cosine, size, random)
        self.each = PASSED
        while True:
            self.words = max(16, int(np.ceil(np.sqrt(max(self.each, rows * self.each / TOGETHER)))))
            parts = [random.normal(size=(self.words, n)) for n in (self.half, whole - self.half)]
            self.codes = [_on_grid(p / np.linalg.norm(p, axis=1, keepdims=True)) for p in parts]
            if self.each >= rows or self.meeting(one, other) >= MEET:
                break
            self.each += self.each // 2

    def meeting(self, one: np.ndarray, other: np.ndarray) -> float:
        """The share of rows in which the unit vectors of ``one`` and ``other`` pass a filter together."""
        return float(np.mean([len(np.intersect1d(a, b, assume_unique=True)) > 0 for a, b in zip(self.passed(one), self.passed(other))]))

    def _nearest(self, turned: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The code words nearest to each row, nearest first, and their products with it."""
        products = turned @ codes.T
        count = min(self.each, self.words)
        word = np.argpartition(products, self.words - count, axis=1)[:, self.words - count :]
        near = np.take_along_axis(products, word, 1)
        order = np.argsort(-near, axis=1)
        return np.take_along_axis(word, order, 1), np.take_along_axis(near, order, 1)

    def passed(self, units: np.ndarray) -> np.ndarray:
        """The numbers of the filters that each unit vector passes, a row for each, in ascending order."""
        if self.words == 1:
            return np.full((len(units), 1), self.first)
        turned = _on_grid(_on_grid(units) @ self.turn)
        left, a = self._nearest(turned[:, : self.half], self.codes[0])
        right, b = self._nearest(turned[:, self.half :], self.codes[1])
        # A pair of words has at least rank * rank pairs that are as near, itself included.
        rank = np.arange(1, a.shape[1] + 1)
        i, j = np.nonzero(np.outer(rank, rank) <= self.each)
        best = np.argpartition(a[:, i] + b[:, j], len(i) - self.each, axis=1)[:, len(i) - self.each :]
        return np.sort(self.first + np.take_along_axis(left, i[best], 1) * self.words + np.take_along_axis(right, j[best], 1), axis=1)


def pairs_at(cosine: float, size: int, random: np.random.Generator, count: int = TRIED) -> tuple[np.ndarray, np.ndarray]:
    """Random unit vectors, and for each another one at ``cosine`` to it."""
    one, aside = (unit_vectors(random.normal(size=(count, size))) for _ in range(2))
    if size == 1:
        return one, one
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    return one, cosine * one + np.sqrt(max(0.0, 1 - cosine**2)) * unit_vectors(aside)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, without overflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def filters_by_length(rows: dict[int, int], cosine: float) -> dict[int, CapFilters]:
    """Filters for each vector length, given how many vectors have it; no two lengths share a filter's number."""
    filters, first = {}, 0
    for size in sorted(rows):
        filters[size] = CapFilters(size, rows[size], cosine, first)
        first += filters[size].words ** 2
    return filters


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of ``batches`` with vectors of one length each, and these vectors as rows."""
    for batch in batches:
        sizes = pc.list_value_length(batch["vector"]).to_numpy()
        for size in np.unique(sizes):
            same = batch.filter(pa.array(sizes == size))
            for at in range(0, len(same), BLOCK):
                part = same[at : at + BLOCK]
                yield part, np.array(part["vector"].to_pylist(), np.float64)


def _passed(filters: dict[int, CapFilters], kind: type) -> Callable:
    """One row for each filter that a vector passes, with the vector as packed numbers of ``kind``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors in _by_length(batches):
            passed = filters[vectors.shape[1]].passed(unit_vectors(vectors))
            owner = pa.array(np.repeat(np.arange(len(part)), passed.shape[1]))
            number = pa.array(passed.ravel(), pa.int64())
            data = pa.array([v.tobytes() for v in vectors.astype(kind)], pa.binary())
            yield pa.RecordBatch.from_arrays([number, part["class"].take(owner), part["copies"].take(owner), data.take(owner)], ["filter", "class", "copies", "vector"])

    return run


def _sizes(filters: dict[int, CapFilters]) -> Callable:
    """How many vectors of each batch pass each filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, vectors in _by_length(batches):
            number, size = np.unique(filters[vectors.shape[1]].passed(unit_vectors(vectors)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(number, pa.int64()), pa.array(size, pa.int64())], ["filter", "size"])

    return run


def _met_before(passed: np.ndarray, own: int) -> np.ndarray:
    """Which pairs of vectors pass a filter with a number below ``own`` together."""
    owner = np.nonzero(passed < own)[0]
    numbers, column = np.unique(passed[passed < own], return_inverse=True)
    met = np.zeros((len(passed), len(passed)), bool)
    for at in range(0, len(numbers), BLOCK):
        some = (column >= at) & (column < at + BLOCK)
        holds = np.zeros((len(passed), BLOCK), np.float32)
        holds[owner[some], column[some] - at] = 1
        met |= holds @ holds.T > 0
    return met


def _compared(filters: dict[int, CapFilters], kind: type, cosine: float) -> Callable:
    """Links within two blocks of one filter: how many vectors each class gains, and links that span the components.

    A pair is counted in the first filter that both pass, so in no other.
    """

    def run(table: pa.Table) -> pa.Table:
        keys, copies, block = (table[c].to_numpy() for c in ("class", "copies", "block"))
        units = unit_vectors(np.stack([np.frombuffer(x.as_py(), kind) for x in table["vector"]]))
        near = np.triu(units @ units.T >= cosine, 1)
        if table["low"][0] != table["high"][0]:
            near &= block[:, None] != block
        linked = np.flatnonzero(near.any(axis=0) | near.any(axis=1))
        if not len(linked):
            return pa.table({c: pa.array([], pa.int64()) for c in ("class", "low", "gained")})
        keys, copies = keys[linked], copies[linked]
        near = near[np.ix_(linked, linked)] & ~_met_before(filters[units.shape[1]].passed(units[linked]), table["filter"][0].as_py())
        a, b = np.nonzero(near)
        gained = np.bincount(a, copies[b], len(keys)) + np.bincount(b, copies[a], len(keys))
        node, low = spanning_links(keys[a], keys[b])
        return pa.table({
            "class": pa.array(np.concatenate([keys, node])),
            "low": pa.concat_arrays([pa.nulls(len(keys), pa.int64()), pa.array(low, pa.int64())]),
            "gained": pa.array(np.concatenate([gained.astype(np.int64), np.zeros(len(node), np.int64)])),
        })

    return run


def _in_blocks(classes: DataFrame, filters: dict[int, CapFilters], kind: type) -> DataFrame:
    """Vectors by filter, in pairs of blocks (``low``, ``high``) where a filter has more than one block.

    So every two vectors of a filter meet, and no task gets more than two blocks,
    however many vectors are alike.
    """
    sizes = classes.mapInArrow(_sizes(filters), "filter bigint, size bigint").groupBy("filter").agg(F.sum("size").alias("size"))
    large = stored(sizes.where(F.col("size") > BLOCK), "large-filters")
    rows = classes.mapInArrow(_passed(filters, kind), "filter bigint, class bigint, copies bigint, vector binary").join(large, "filter", "left")
    blocks = F.coalesce(F.ceil(F.col("size") / BLOCK), F.lit(1))
    rows = rows.withColumn("block", F.pmod("class", blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    rows = rows.select("filter", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "class", "copies", "vector")
    return rows.repartition("filter", "low", "high")


def similar_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding).

    Rows are linked if the cosine of their angle is at least ``cosine`` in double
    precision. ``n_links`` counts the other rows linked directly, ``component_id``
    is the smallest vec_id that a chain of links reaches, and ``kept`` marks the
    row that bears it. Vectors are compared with all others of their length, equal
    ones once. Filters find nearly all links; none below ``cosine`` is reported.

    Null, empty and zero vectors and those with null or non-finite numbers have no
    links. Other columns are ignored.
    """
    number = F.col("embedding")
    sound = F.forall(number, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(number, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.when(sound, number).alias("vector"))
    rows = rows.withColumn("class", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    classes = stored(rows.where("class is not null").groupBy("class").agg(F.first("vector").alias("vector"), F.count("*").alias("copies")), "vectors")
    lengths = classes.groupBy(F.size("vector").alias("size")).count().collect()
    filters = filters_by_length({r["size"]: r["count"] for r in lengths}, cosine)
    kind = np.float32 if classes.schema["vector"].dataType.elementType == FloatType() else np.float64
    pairs = _in_blocks(classes.repartition("class"), filters, kind).groupBy("filter", "low", "high")
    links = stored(pairs.applyInArrow(_compared(filters, kind, cosine), "class bigint, low bigint, gained bigint"), "vector-links")
    gained = links.groupBy("class").agg(F.sum("gained").alias("gained"))
    names = named(rows.select("class", F.col("vec_id").alias("id")), components(links.select("class", "low")))
    counts = stored(classes.select("class", "copies").join(gained, "class", "left").join(names.select("class", "component_id"), "class"), "vector-groups")
    rows = rows.select("vec_id", "class").join(counts, "class", "left")
    linked = F.coalesce(F.col("copies") - 1 + F.coalesce("gained", F.lit(0)), F.lit(0)).cast("bigint")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", linked.alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
