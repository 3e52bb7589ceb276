"""Removal of passages that already occur earlier in the corpus, found with minimisers.

A window is a run of consecutive words. Each window belongs to the smallest hash
among its short word runs, its minimiser. Neighbouring windows mostly share one,
so they travel together as one packed string to the bucket of that minimiser.
Equal windows have equal minimisers and meet in one bucket, where sorting them
shows every occurrence but the first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.llm.storage import bucket_count
from visitlake.llm.words import find_words, mix, portions

#: Words in the runs among which a window's minimiser is chosen.
SEED_WORDS = 4
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def run_hashes(words: np.ndarray, size: int, step: np.ndarray) -> np.ndarray:
    """A hash for each run of ``size`` consecutive word hashes, built up from runs of powers of two."""
    n, done, out = len(words) - size + 1, 0, None
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, length, factor = words, 1, step
    while True:
        if size & length:
            part = power[done : done + n]
            out = part if out is None else out * factor + part
            done += length
        if 2 * length > size:
            return mix(out)
        power = power[:-length] * factor + power[length:]
        factor = factor * factor
        length *= 2


def run_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` consecutive values."""
    length = 1
    while 2 * length <= size:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    return np.minimum(values[: len(values) - (size - length)], values[size - length :])


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run; ``breaks`` is true where one starts."""
    starts = np.flatnonzero(breaks)
    return starts, np.diff(np.append(starts, len(breaks)))


def _later(keys: np.ndarray, *places: np.ndarray) -> np.ndarray:
    """True for each row of two hashes whose first equal row has other ``places``."""
    order = np.argsort(keys[0], kind="stable")
    a, b = keys[0][order], keys[1][order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(a)), 0))]
    out = np.zeros(len(a), bool)
    for place in places:
        out[order] |= place[order] != place[first]
    return out


def _packed(*columns: np.ndarray) -> bytes:
    """Integer columns of one length, as compressed steps."""
    return pa.compress(np.stack([np.diff(c.astype(np.int64), prepend=0) for c in columns]).tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, width: int, length: int) -> np.ndarray:
    steps = np.frombuffer(pa.decompress(data, 8 * width * length, "zstd"), np.int64)
    return np.cumsum(steps.reshape(width, length), axis=1)


_LEVEL = 3
_PACKED = "bucket int, n int, places binary, size bigint, words binary"


def _pack(window: int, buckets: int) -> Callable:
    """Windows by bucket; those that repeat within a portion are settled and need not be compared again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch, sort_keys=[("doc_id", "ascending"), ("tie", "ascending")]))
            ids, ties, at = batch["doc_id"].to_numpy(), batch["tie"].to_numpy(), 0
            for part in portions(batch["text"]):
                rows = pack(part, ids[at : at + len(part)], ties[at : at + len(part)])
                at += len(part)
                if rows:
                    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], ["bucket", "n", "places", "size", "words"])

    def pack(texts: pa.Array, ids: np.ndarray, ties: np.ndarray) -> list[tuple]:
        words = find_words(texts)
        hashes = words.hashes()
        sizes = np.maximum(np.diff(words.first) - window + 1, 0)
        owner = np.repeat(np.arange(len(texts)), sizes)
        if not len(owner):
            return []
        place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        first = words.first[owner] + place
        known = _later(np.stack([run_hashes(hashes, window, step)[first] for step in _STEPS[:, None]]), ids[owner], ties[owner], place)
        least = run_minima(run_hashes(hashes, SEED_WORDS, _STEPS[:1]), window - SEED_WORDS + 1)[first]
        breaks = np.ones(len(known), bool)
        breaks[1:] = (owner[1:] != owner[:-1]) | (known[1:] != known[:-1]) | (~known[1:] & (least[1:] != least[:-1]))
        starts, lengths = _runs(breaks)
        bucket = (least[starts] % np.uint64(buckets)).astype(np.int64)
        bucket[known[starts]] = buckets + ids[0] % buckets  # to be handed on only
        order = np.argsort(bucket, kind="stable")
        starts, lengths, bucket = starts[order], lengths[order], bucket[order]
        own, begin, end = owner[starts], words.starts[first[starts]], words.ends[first[starts] + lengths + window - 2]
        rows, data = [], words.data.tobytes()
        for a, n in zip(*_runs(np.diff(bucket, prepend=-1) != 0)):
            group = slice(a, a + n)
            packed = _packed(ids[own[group]], ties[own[group]], place[starts[group]], lengths[group])
            text = b" ".join([data[i:j] for i, j in zip(begin[group].tolist(), end[group].tolist())]) if bucket[a] < buckets else b""
            rows.append((int(bucket[a]), int(n), packed, len(text), pa.Codec("zstd", _LEVEL).compress(text, asbytes=True)))
        return rows

    return run


def _repeats(window: int, buckets: int) -> Callable:
    """Word ranges (doc_id, tie, from, to) that windows occurring earlier cover, from one bucket."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        ids, ties, places, lengths = np.concatenate([_unpacked(r["places"], 4, r["n"]) for r in rows], axis=1)
        if rows[0]["bucket"] < buckets:
            words = find_words(pa.array([pa.decompress(r["words"], r["size"], "zstd", asbytes=True) for r in rows], pa.binary()).cast(pa.string()))
            hashes = words.hashes()
            first = np.cumsum(lengths + window - 1) - (lengths + window - 1)
            order = np.lexsort((places, ties, ids))
            ids, ties, places, lengths, first = (x[order] for x in (ids, ties, places, lengths, first))
            owner = np.repeat(np.arange(len(ids)), lengths)
            step = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            at = first[owner] + step
            later = _later(
                np.stack([run_hashes(hashes, window, s)[at] for s in _STEPS[:, None]]), ids[owner], ties[owner], places[owner] + step
            )
            breaks = np.ones(len(later), bool)
            breaks[1:] = (owner[1:] != owner[:-1]) | (later[1:] != later[:-1])
            starts, lengths = _runs(breaks)
            starts, lengths = starts[later[starts]], lengths[later[starts]]
            places = places[owner[starts]] + step[starts]
            ids, ties = ids[owner[starts]], ties[owner[starts]]
        return pa.table({"doc_id": ids, "tie": ties, "from": places, "to": places + lengths + window - 1})

    return run


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, removed = [], [], []
        for text, ranges in zip(batch["text"], batch["ranges"]):
            words = (text.as_py() or "").encode().split()
            if ranges.as_py():
                edges = np.zeros(len(words) + 1, np.int64)
                for r in ranges.as_py():
                    edges[r["from"]] += 1
                    edges[r["to"]] -= 1
                kept = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            else:
                kept = words
            texts.append(b" ".join(kept).decode())
            totals.append(len(words))
            removed.append(len(words) - len(kept))
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "kept_text": pa.array(texts, pa.string()), "n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64())})


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """(doc_id, kept_text, n_words, n_removed) for each row of ``docs``.

    Words are runs without white space, as they stand. A word goes if a window
    of ``window`` words covers it that also starts earlier: in a document with a
    smaller doc_id, or earlier in the same one. Windows are judged on the texts
    as given. ``kept_text`` has the other words with one space between them.

    Null, empty and short texts have no windows and lose nothing. A null doc_id
    counts as the smallest number. Texts that share a doc_id are put in an order
    of their own, and equal rows count as one document, so that neither of them
    removes the other. Other columns are ignored. Windows are compared by two
    64-bit hashes.
    """
    buckets = bucket_count(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    docs = docs.withColumn("order", F.coalesce("doc_id", F.lit(-(2**62)))).withColumn("tie", F.xxhash64("text").bitwiseAND(0xFFFFFFFF))
    packed = docs.where("text is not null").select(F.col("order").alias("doc_id"), "tie", "text").mapInArrow(_pack(window, buckets), _PACKED)
    ranges = packed.groupBy("bucket").applyInArrow(_repeats(window, buckets), "doc_id bigint, tie bigint, from bigint, to bigint")
    ranges = ranges.groupBy(F.col("doc_id").alias("order"), "tie").agg(F.collect_list(F.struct("from", "to")).alias("ranges"))
    rows = docs.join(ranges, ["order", "tie"], "left").select("doc_id", "text", "ranges")
    return rows.mapInArrow(_without, "doc_id bigint, kept_text string, n_words bigint, n_removed bigint")
