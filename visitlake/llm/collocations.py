"""Phrases of two and three words that occur together far more often than apart.

Frequent words are ranked by frequency. The ranks of two neighbouring words give
a pair its place in a square, and the square is cut into tiles of fixed size.
Every task counts its pairs tile by tile: crowded tiles by direct address, the
others by sorting. Counts of one tile then meet and add up. The frequent pairs
are ranked in turn, and a pair and the word after it are counted in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlake.llm.storage import stored
from visitlake.llm.words import Words, mix, portions, text_bytes

#: Items of one kind that get a rank; lookups need 8 bytes for each of them in every task.
RANKED = 1 << 20
#: A tile holds the pairs of 2,048 by 2,048 ranks.
_SIDE = 11
_CELLS = 1 << 2 * _SIDE
#: Tiles travel in this many groups, so that the rows sent do not grow with the square of the ranks.
_GROUPS = 1 << 12
#: Pairs that a task gathers before it counts them, and counts that it keeps before it hands them on.
_GATHERED = 1 << 20
_KEPT = 1 << 22

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[[0x20, 0x09]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PAIRS = "item bigint, left bigint, right bigint, n bigint"


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of an item followed by a word."""
    return mix(left * _STEP + right)


def _words(texts: pa.Array, langs: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a batch, the text of each, its hash within its language, and whether the next word follows in one piece."""
    data, places = text_bytes(texts)
    data = _LOWER[data]
    inside = ~_ENDS_WORD[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = ~inside[:-1] | ~inside[1:]
    cut[places] = True
    starts = np.flatnonzero(inside & cut[:-1])
    ends = np.flatnonzero(inside & cut[1:]) + 1
    words = Words(data, starts, ends, np.searchsorted(starts, places))
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    names, lang = np.unique(langs.to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    name_bytes, name_places = text_bytes(pa.array(names, pa.string()))
    seeds = Words(name_bytes, name_places[:-1], name_places[1:], name_places).hashes()
    piece = np.concatenate([[0], np.cumsum(_ENDS_PIECE[data])])
    follows = np.zeros(len(starts), bool)
    follows[:-1] = (owner[1:] == owner[:-1]) & (piece[starts[1:]] == piece[ends[:-1]])
    return words, owner, _joined(seeds[lang][owner], words.hashes()), follows


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    for batch in batches:
        at = 0
        for texts in portions(batch["text"]):
            yield texts, batch["lang"][at : at + len(texts)]
            at += len(texts)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, item, n) for each word of a portion; a null word counts all words of the language."""
    for texts, langs in _portions(batches):
        words, owner, items, _ = _words(texts, langs)
        found, at, counts = np.unique(items, return_index=True, return_counts=True)
        data = words.data.tobytes()
        spelled = [data[i:j].decode() for i, j in zip(words.starts[at].tolist(), words.ends[at].tolist())]
        sizes = np.diff(words.first)
        columns = [
            pa.concat_arrays([langs.take(pa.array(owner[at])), langs]),
            pa.array(spelled + [None] * len(texts), pa.string()),
            pa.array(np.concatenate([found, np.zeros(len(texts), np.uint64)]).astype(np.int64)),
            pa.array(np.concatenate([counts, sizes])),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "item", "n"])


class Ranks:
    """Places of the most frequent items in order of frequency, looked up by hash."""

    def __init__(self, items: np.ndarray, complete: bool):
        self.items = items.astype(np.uint64)
        self.order = np.argsort(self.items).astype(np.int32)
        self.sorted = self.items[self.order]
        self.complete = complete

    def of(self, items: np.ndarray) -> np.ndarray:
        """The rank of each item, or -1."""
        if not len(self.items):
            return np.full(len(items), -1)
        at = np.minimum(np.searchsorted(self.sorted, items), len(self.sorted) - 1)
        return np.where(self.sorted[at] == items, self.order[at].astype(np.int64), -1)


def _ranks(items: DataFrame, most: int) -> Ranks:
    """Ranks of at most ``most`` items (item, n), taken in whole bands of like frequency."""
    band = F.floor(8 * F.log2("n"))
    least, total, complete = None, 0, True
    for row in items.groupBy(band.alias("band")).count().orderBy(F.desc("band")).collect():
        if total + row["count"] > most:
            complete = False
            break
        least, total = row["band"], total + row["count"]
    if least is None:
        return Ranks(np.zeros(0, np.uint64), complete)
    top = items.where(band >= least).select("item", "n").toArrow().sort_by([("n", "descending"), ("item", "ascending")])
    return Ranks(top["item"].to_numpy(), complete)


def _counted(codes: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order and how often each occurs: by direct address in crowded tiles, by sorting elsewhere."""
    tiles = codes >> 2 * _SIDE
    sizes = np.bincount(tiles)
    crowded = sizes >= _CELLS // 8
    found, counts = [], []
    for tile in np.flatnonzero(crowded):
        here = tiles == tile
        n = np.bincount(codes[here] & (_CELLS - 1), None if weights is None else weights[here], _CELLS)
        at = np.flatnonzero(n)
        found.append(at + (tile << 2 * _SIDE))
        counts.append(n[at].astype(np.int64))
    rest = ~crowded[tiles]
    if rest.any():
        sparse = codes[rest]
        if weights is None:
            sparse = np.sort(sparse)
            weight = None
        else:
            order = np.argsort(sparse, kind="stable")
            sparse, weight = sparse[order], weights[rest][order]
        starts = np.flatnonzero(np.concatenate([[True], sparse[1:] != sparse[:-1]]))
        found.append(sparse[starts])
        counts.append(np.diff(np.append(starts, len(sparse))) if weight is None else np.add.reduceat(weight, starts))
    if not found:
        return codes[:0], codes[:0]
    found, counts = np.concatenate(found), np.concatenate(counts)
    order = np.argsort(found, kind="stable")
    return found[order], counts[order]


def _tile_rows(codes: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each group of tiles, with its cells as compressed steps."""
    groups = (mix((codes >> 2 * _SIDE).astype(np.uint64)) % np.uint64(_GROUPS)).astype(np.int16)
    order = np.argsort(groups, kind="stable")
    groups, codes, counts = groups[order], codes[order], counts[order]
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    ends = np.append(starts[1:], len(codes))
    packed = [pa.compress(np.stack([np.diff(codes[a:b], prepend=0), counts[a:b]]).tobytes(), "zstd", asbytes=True) for a, b in zip(starts, ends)]
    columns = [pa.array(groups[starts].astype(np.int32)), pa.array(ends - starts), pa.array(packed, pa.binary())]
    yield pa.RecordBatch.from_arrays(columns, ["tiles", "size", "cells"])


def _neighbours(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each run of ``size`` words in one piece: its hash, that of all but its last word, the last word, and all but the first."""
    for texts, langs in _portions(batches):
        _, _, words, follows = _words(texts, langs)
        items, whole = words, np.ones(len(words), bool)
        for k in range(1, size):
            whole = whole[:-1] & follows[k - 1 : len(follows) - 1]
            shorter, items = items, _joined(items[:-1], words[k:])
        if len(items):
            yield items[whole], shorter[:-1][whole], words[size - 1 :][whole], shorter[1:][whole]


def _ranked_runs(size: int, shorter: Ranks, words: Ranks) -> Callable:
    """Counts by tile of the runs whose parts both have ranks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []
        codes = counts = np.zeros(0, np.int64)

        def merged() -> tuple[np.ndarray, np.ndarray]:
            new, n = _counted(np.concatenate(gathered)) if gathered else (codes[:0], codes[:0])
            gathered.clear()
            return _counted(np.concatenate([codes, new]), np.concatenate([counts, n])) if len(codes) else (new, n)

        for _, left, right, rest in _neighbours(batches, size):
            a, b = shorter.of(left), words.of(right)
            known = (a >= 0) & (b >= 0)
            if shorter.complete and size > 2:
                known[known] = shorter.of(rest[known]) >= 0
            a, b = a[known], b[known]
            tile = (a >> _SIDE) * (RANKED >> _SIDE) + (b >> _SIDE)
            low = (1 << _SIDE) - 1
            gathered.append((tile << 2 * _SIDE) | ((a & low) << _SIDE) | (b & low))
            if sum(map(len, gathered)) > _GATHERED:
                codes, counts = merged()
                if len(codes) > _KEPT:
                    yield from _tile_rows(codes, counts)
                    codes = counts = codes[:0]
        codes, counts = merged()
        if len(codes):
            yield from _tile_rows(codes, counts)

    return run


def _summed_tiles(shorter: Ranks, words: Ranks, least: int) -> Callable:
    """Runs that occur ``least`` times or more, from rows in order of their group of tiles."""

    def frequent(codes: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        found, n = _counted(np.concatenate(codes), np.concatenate(counts))
        found, n = found[n >= least], n[n >= least]
        row, column = np.divmod(found >> 2 * _SIDE, RANKED >> _SIDE)
        low = (1 << _SIDE) - 1
        left = shorter.items[(row << _SIDE) + (found >> _SIDE & low)]
        right = words.items[(column << _SIDE) + (found & low)]
        return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (_joined(left, right), left, right, n)], ["item", "left", "right", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, codes, counts, waiting = None, [], [], 0
        for batch in batches:
            for tiles, size, cells in zip(batch["tiles"].to_pylist(), batch["size"].to_pylist(), batch["cells"]):
                if tiles != now and codes:
                    yield frequent(codes, counts)
                    codes, counts, waiting = [], [], 0
                steps, n = np.frombuffer(pa.decompress(cells.as_py(), 16 * size, "zstd"), np.int64).reshape(2, size)
                now, waiting = tiles, waiting + size
                codes.append(np.cumsum(steps))
                counts.append(n)
                if waiting > _CELLS:
                    codes, counts = ([x] for x in _counted(np.concatenate(codes), np.concatenate(counts)))
                    waiting = 0
        if codes:
            yield frequent(codes, counts)

    return run


def _other_runs(size: int, shorter: Ranks, words: Ranks) -> Callable:
    """Counts within a portion of the runs that have a part without a rank."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items, left, right, _ in _neighbours(batches, size):
            a, b = shorter.of(left) >= 0, words.of(right) >= 0
            open_ = ~(a & b) & (a | (not shorter.complete)) & (b | (not words.complete))
            found, at, counts = np.unique(items[open_], return_index=True, return_counts=True)
            columns = [x.astype(np.int64) for x in (found, left[open_][at], right[open_][at], counts)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["item", "left", "right", "n"])

    return run


def _frequent_runs(texts: DataFrame, size: int, shorter: Ranks, words: Ranks, least: int) -> DataFrame:
    """(item, left, right, n) of every run of ``size`` words that occurs ``least`` times or more."""
    tiles = texts.mapInArrow(_ranked_runs(size, shorter, words), "tiles int, size bigint, cells binary")
    found = tiles.repartition("tiles").sortWithinPartitions("tiles").mapInArrow(_summed_tiles(shorter, words, least), _PAIRS)
    if not (shorter.complete and words.complete):
        others = texts.mapInArrow(_other_runs(size, shorter, words), _PAIRS)
        found = found.union(others.groupBy("item", "left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    return stored(found, f"runs-{size}")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, covered: int = 50, ranked: int = RANKED) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends;
    words lie between spaces and tabs. A phrase has two or three words of one
    piece and occurs ``a`` >= ``least`` times. Cut in two, its parts occur ``l`` and
    ``r`` times, and its score is ``a * a / (l * r)`` in millionths; of both cuts of
    three words the lower one counts. A pair goes if a phrase of three words that
    holds it occurs at least ``covered`` percent as often. ``n`` is the number of
    words in the language. Phrases with the same score are ordered by ``a``, then
    by their bytes.

    A null ``lang`` is ``und``; null and empty texts have no words; repeated rows
    count each time; other columns are ignored. Words are told apart by 64-bit
    hashes. ``ranked`` bounds the items that are looked up in memory; the others
    are counted by a shuffle, with the same result.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words = texts.mapInArrow(_word_counts, "lang string, word string, item bigint, n bigint")
    words = words.groupBy("lang", "word", "item").agg(F.sum("n").alias("n"))
    words = stored(words.where((F.col("n") >= least) | F.col("word").isNull()), "words")
    totals = words.where("word is null").select("lang", F.col("n").alias("total"))
    words = words.where(F.col("word").isNotNull() & (F.col("n") >= least)).select("lang", "word", "item", "n")
    word_ranks = _ranks(words, ranked)
    pairs = _frequent_runs(texts, 2, word_ranks, word_ranks, least)
    triples = _frequent_runs(texts, 3, _ranks(pairs, ranked), word_ranks, least)

    left = words.select("lang", F.col("word").alias("first"), F.col("item").alias("left"), F.col("n").alias("l"))
    right = words.select(F.col("word").alias("last"), F.col("item").alias("right"), F.col("n").alias("r"))
    pairs = pairs.join(left, "left").join(right, "right").withColumn("phrase", F.concat_ws(" ", "first", "last"))

    one = pairs.select(F.col("item").alias("left"), F.col("right").alias("middle"), "lang", F.col("phrase").alias("begin"), F.col("l").alias("l1"), F.col("n").alias("l2"))
    two = pairs.select(F.col("item").alias("rest"), F.col("left").alias("middle"), "right", "last", F.col("n").alias("r1"), F.col("r").alias("r2"))
    triples = triples.join(one, "left").join(two, ["middle", "right"])
    longer = triples.select(F.explode(F.array("left", "rest")).alias("item"), "n").groupBy("item").agg(F.max("n").alias("longer"))
    pairs = pairs.join(longer, "item", "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("n"), F.lit(True)))

    def cut(first: str, rest: str) -> Column:
        return F.struct(F.col(first).alias("l"), F.col(rest).alias("r"))

    phrases = pairs.select("lang", "phrase", "n", F.array(cut("l", "r")).alias("cuts"))
    phrases = phrases.union(triples.select("lang", F.concat_ws(" ", "begin", "last"), "n", F.array(cut("l1", "r1"), cut("l2", "r2"))))
    # The lowest score counts, and of equal ones the first cut; 38 digits hold every product.
    score = "cast(1000000 * cast(n as decimal(19, 0)) * n div (cast(c.l as decimal(19, 0)) * c.r) as bigint)"
    best = F.array_min(F.expr(f"transform(cuts, (c, k) -> struct({score} as score, k, c.l, c.r))"))
    phrases = phrases.select("lang", "phrase", F.col("n").alias("a"), best.alias("best")).select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    phrases = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return phrases.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
