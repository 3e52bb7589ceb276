"""Groups of documents whose word shingles overlap: an exact, size-aware Jaccard join.

Small and large shingle sets are joined in different ways. Two small sets are
linked exactly when they have a subset of the needed size in common, so small
sets list all such subsets and meet in a plain grouping. That list explodes for
large sets, which instead enter the inverted lists of their rarest shingles.
The boundary is the largest size at which listing subsets costs no more than
the inverted lists would.

Equal sets are one class throughout, so copies never meet each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.llm import tallies
from visitlake.llm.components import components, named, spanning_links
from visitlake.llm.storage import bucket_count, stored
from visitlake.llm.words import find_words, mix, portions, shingle_hashes

#: Shingles that sets list beyond those that a partner may lack, so that linked sets have several listed ones in common.
SHARED = 3
#: An inverted list with more classes than this links its classes to one of them instead of pairing them.
PAIRED_LIST = 64
#: Shingles that one comparing task holds; larger groups are cut into parts that meet pairwise.
TASK_SHINGLES = 10_000_000


def needed_overlap(n: int, m: int, percent: int) -> int:
    """Smallest intersection with which sets of ``n`` and ``m`` elements reach ``percent`` % similarity."""
    return -(-percent * (n + m) // (100 + percent))


def listed(n: int, percent: int) -> int:
    """How many of its rarest shingles a set of ``n`` enters in inverted lists.

    Any linked partner shares at least ``percent`` % of the ``n`` shingles.
    """
    common = -(-percent * n // 100)
    return n - common + np.minimum(common, SHARED)


def needed_listed(n: int, m: int, percent: int) -> int:
    """How many listed shingles two linked sets of ``n`` and ``m`` have in common at least.

    All sets list their shingles in one order. So of two sets, the one whose list
    ends first has its other common shingles among those that it does not list.
    """
    return needed_overlap(n, m, percent) - np.maximum(n - listed(n, percent), m - listed(m, percent))


def partner_sizes(n: int, percent: int) -> range:
    """Sizes of sets that can be linked with a set of ``n``."""
    return range(-(-percent * n // 100), 100 * n // percent + 1)


def boundary(percent: int) -> int:
    """Largest size for which a set has no more subsets to list than shingles to enter and send."""
    n = 1
    while sum(comb(n + 1, needed_overlap(n + 1, m, percent)) for m in partner_sizes(n + 1, percent)) <= listed(n + 1, percent) + n + 1:
        n += 1
    return n


def _subsets(shingles: np.ndarray, most: int, percent: int) -> list[int]:
    """Signatures of the subsets that a small set shares with its partners; odd if both sizes must occur."""
    n, out = len(shingles), []
    for m in partner_sizes(n, percent):
        if m <= most:
            sets = np.array(list(combinations(shingles.tolist(), needed_overlap(n, m, percent))), np.uint64)
            sums = mix(mix(sets).sum(axis=1, dtype=np.uint64) + np.uint64(min(n, m) * 1000 + max(n, m)))
            out += (sums & ~np.uint64(1) | np.uint64(n != m)).view(np.int64).tolist()
    return out


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """(class, sorted distinct shingles) of each text; no class for texts without words."""
    for part in portions(texts):
        words = find_words(part, lower=True)
        hashes = words.hashes()
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            found = np.unique(shingle_hashes(hashes[a:b], size))
            key = mix(mix(found).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(found))) if b > a else None
            yield None if key is None else int(key.view(np.int64)[0]), found


def _profile(size: int, percent: int) -> Callable:
    """Documents' classes and small sets' subsets; at the end of a task its tally of shingles."""
    most = boundary(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(tallies.CELLS, np.uint32)
        for batch in batches:
            keys, sizes, subsets = [], [], []
            seen = set()
            for key, found in _sets(batch["text"], size):
                keys.append(key)
                sizes.append(len(found))
                subsets.append(_subsets(found, most, percent) if 0 < len(found) <= most and key not in seen else None)
                if key not in seen:
                    np.add.at(counts, tallies.cells(found), 1)
                seen.add(key)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(subsets, pa.list_(pa.int64())), pa.nulls(len(keys), pa.int32()), pa.nulls(len(keys), pa.binary())],
                ["doc_id", "n_shingles", "class", "subsets", "slice", "counters"],
            )
        for k, part in tallies.slices(counts):
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.list_(pa.int64())), pa.array([k], pa.int32()), pa.array([part], pa.binary())],
                ["doc_id", "n_shingles", "class", "subsets", "slice", "counters"],
            )

    return run


def _small_links(profile: DataFrame) -> DataFrame:
    """Links of small sets: each group of one subset is a star round its smallest class."""
    rows = profile.where("subsets is not null").select("class", "n_shingles", F.explode("subsets").alias("subset")).distinct()
    hubs = rows.groupBy("subset").agg(F.min("class").alias("hub"), F.min("n_shingles").alias("a"), F.max("n_shingles").alias("b"))
    hubs = hubs.where("subset % 2 = 0 or a < b").select("subset", "hub")
    return rows.join(hubs, "subset").where("class != hub").select("class", "hub")


def _entries(size: int, percent: int, buckets: int, levels: np.ndarray) -> Callable:
    """Rarest shingles of large sets, packed by bucket: classes, the sizes of their sets, how many shingles each has there, the shingles."""
    least = -(-percent * (boundary(percent) + 1) // 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, parts = {}, []
            for key, found in _sets(batch["text"], size):
                if len(found) >= least and key not in keys:
                    keys[key] = len(found)
                    rare = np.argsort(levels[tallies.cells(found)], kind="stable")[: listed(len(found), percent)]
                    parts.append(found[rare])
            if not parts:
                continue
            flat, owner = np.concatenate(parts), np.repeat(np.arange(len(parts), dtype=np.int32), [len(x) for x in parts])
            bucket = ((flat & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            flat, owner, bucket = (flat[order] >> np.uint64(32)).astype("<u4"), owner[order], bucket[order]
            ids, sizes, rows = np.array(list(keys), "<i8"), np.array(list(keys.values()), "<u4"), []
            edges = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
            for a, b in zip(edges, edges[1:]):
                own, runs = np.unique(owner[a:b], return_counts=True)
                rows.append((int(bucket[a]), ids[own].tobytes(), sizes[own].tobytes(), runs.astype("<u4").tobytes(), flat[a:b].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 4))], ["bucket", "classes", "sizes", "runs", "shingles"])

    return run


def _candidates(percent: int) -> Callable:
    """Pairs of classes from one bucket's inverted lists: shingles shared there, and how many are needed over all buckets.

    A long list gives links to its smallest class, which need no more.
    """

    def run(table: pa.Table) -> pa.Table:
        classes, of_class = (np.concatenate([np.frombuffer(x.as_py(), kind) for x in table[c]]) for c, kind in (("classes", "<i8"), ("sizes", "<u4")))
        ids = np.repeat(classes, np.concatenate([np.frombuffer(r.as_py(), "<u4") for r in table["runs"]]))
        shingles = np.concatenate([np.frombuffer(s.as_py(), "<u4") for s in table["shingles"]])
        order = np.lexsort((ids, shingles))
        ids, shingles = ids[order], shingles[order]
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (shingles[1:] != shingles[:-1])  # a class can come from several batches
        ids, shingles = ids[new], shingles[new]
        starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        sizes = np.diff(np.append(starts, len(ids)))
        pairs = [np.zeros((0, 2), np.int64)]
        for n in np.unique(sizes[(sizes > 1) & (sizes <= PAIRED_LIST)]):
            lists = ids[starts[sizes == n][:, None] + np.arange(n)]
            a, b = np.triu_indices(n, 1)
            pairs.append(np.stack([lists[:, a].ravel(), lists[:, b].ravel()], axis=1))
        pairs, shared = _counted(np.concatenate(pairs))
        classes, at = np.unique(classes, return_index=True)
        n, m = of_class[at].astype(np.int64)[np.searchsorted(classes, pairs)].T
        fit = needed_overlap(n, m, percent) <= np.minimum(n, m)
        pairs, shared, needed = pairs[fit], shared[fit], needed_listed(n[fit], m[fit], percent)
        stars = [np.stack([ids[a + 1 : a + n], np.full(n - 1, ids[a])], axis=1) for a, n in zip(starts, sizes) if n > PAIRED_LIST]
        if stars:
            node, low = spanning_links(*np.concatenate(stars).T)
            pairs = np.concatenate([pairs, np.stack([low, node], axis=1)])
            shared, needed = (np.concatenate([x, np.zeros(len(node), np.int64)]) for x in (shared, needed))
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1], "shared": shared.astype(np.int64), "needed": needed.astype(np.int64)})

    return run


def _counted(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows and how often each occurs."""
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    starts = np.flatnonzero(np.concatenate([[True] * bool(len(pairs)), (pairs[1:] != pairs[:-1]).any(axis=1)]))
    return pairs[starts], np.diff(np.append(starts, len(pairs)))


def _chosen_sets(size: int, wanted: np.ndarray) -> Callable:
    """(class, shingles) of the classes to compare; a few others slip through the fixed-size filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {key: s for key, s in _sets(batch["text"], size) if key is not None and wanted[tallies.cells(mix(np.array([key]).view(np.uint64)))[0]]}
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array([s.tobytes() for s in found.values()], pa.binary())], ["class", "shingles"])

    return run


def _tally_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(tallies.CELLS, np.int64)
    for batch in batches:
        counts += np.bincount(tallies.cells(mix(batch["node"].to_numpy().view(np.uint64))), minlength=tallies.CELLS)
    for k, part in tallies.slices(counts):
        yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([part], pa.binary())], ["slice", "counters"])


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that span the components of the given sorted sets, found by exact comparison.

    Grows one component at a time: a set is compared only with sets that no
    component has reached yet, so a dense group costs little more than one
    comparison for each of its members.
    """
    sizes = np.array([len(s) for s in sets])
    elements, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    left, links, queue = np.arange(len(sets)), [], []
    rest, rest_starts = flat, starts[:-1]
    marked = np.zeros(len(elements), bool)
    while len(left):
        if not queue:
            queue.append(left[0])
            keep = np.arange(len(left)) > 0
        else:
            keep = np.ones(len(left), bool)
        at = queue.pop()
        own = flat[starts[at] : starts[at + 1]]
        marked[own] = True
        common = np.add.reduceat(marked[rest], rest_starts, dtype=np.int64)
        marked[own] = False
        near = keep & (100 * common >= percent * (sizes[left] + sizes[at] - common))
        links += [(int(at), int(x)) for x in left[near]]
        queue += left[near].tolist()
        keep &= ~near
        if not keep.all():
            rest = rest[np.repeat(keep, sizes[left])]
            left = left[keep]
            rest_starts = np.concatenate([[0], np.cumsum(sizes[left])[:-1]]).astype(np.int64)
    return links


def _compare(percent: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        keys = table["class"].to_numpy()
        links = linked([np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]], percent)
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": keys[ends[:, 0]], "b": keys[ends[:, 1]]})

    return run


def jaccard_groups(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``.

    Words are runs without white space, with A-Z lower-cased. A text's set holds
    its distinct shingles of ``size`` words, or the whole text as one if it is
    shorter. Sets with ``percent`` % similarity or more are linked, and
    ``component_id`` is the smallest doc_id that a chain of links reaches.

    Null and wordless texts have no shingles and stay alone. Rows with the same
    doc_id are taken as documents of their own that share a name. A null doc_id
    stays null and names no component unless it is alone. Other columns are
    ignored. Sets are told apart by 64-bit hashes.
    """
    return _labelled(*_joined(docs, size, percent))


def _joined(docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Every row's class, and the component of each class."""
    spark, docs = docs.sparkSession, docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    profile = stored(docs.mapInArrow(_profile(size, percent), "doc_id bigint, n_shingles bigint, class bigint, subsets array<bigint>, slice int, counters binary"), "profile")
    rows, tally = profile.where("slice is null"), profile.where("slice is not null")

    entries = docs.mapInArrow(_entries(size, percent, bucket_count(spark), tallies.levels(tally, typical=True)), "bucket int, classes binary, sizes binary, runs binary, shingles binary")
    pairs = entries.groupBy("bucket").applyInArrow(_candidates(percent), "a bigint, b bigint, shared bigint, needed bigint")
    close = pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.min("needed").alias("needed")).where("shared >= needed")
    return _groups(docs, rows, close.select("a", "b"), _small_links(rows), size, percent)


def _labelled(rows: DataFrame, names: DataFrame) -> DataFrame:
    return rows.select("doc_id", "n_shingles", "class").join(names, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of ``jaccard_groups``.

    Texts without words stay. Rows that share a doc_id and a set of shingles, or
    a doc_id and no words, count as one document, of which any one row stays. A
    group without any doc_id also keeps one row.
    """
    names = _joined(docs, size, percent)[1]
    chosen = names.groupBy("low").agg(F.min(F.struct(F.col("first").isNull(), "first", "class")).alias("x"))
    chosen = chosen.select(F.col("x.class").alias("chosen"), F.col("x.first").alias("first"))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([key for key, _ in _sets(texts, size)], pa.int64())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("id"), F.arrow_udf(run, "bigint")("text").alias("class"))
    rows = rows.join(chosen, (F.col("class") == F.col("chosen")) & F.col("id").eqNullSafe(F.col("first")), "left")
    return rows.where("class is null or chosen is not null").dropDuplicates(["class", "id"]).select("row.*")


def verified_groups(docs: DataFrame, bands: Callable[[pa.Array], np.ndarray], size: int, percent: int) -> DataFrame:
    """Groups as of ``jaccard_groups``, with links only among texts that share a value of ``bands``.

    ``bands`` gives a row of 64-bit numbers for each text of an Arrow array.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes = zip(*((key, len(found)) for key, found in _sets(batch["text"], size)))
            values = bands(batch["text"])
            lists = [None if key is None else row for key, row in zip(keys, values.view(np.int64).tolist())]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "class": pa.array(keys, pa.int64()), "bands": pa.array(lists, pa.list_(pa.int64()))})

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows = stored(docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, class bigint, bands array<bigint>"), "bands")
    banded = rows.groupBy("class").agg(F.first("bands").alias("bands")).select("class", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("class").alias("hub"), F.count("*").alias("n")).where("n > 1")
    close = banded.join(hubs, "band").where("class != hub").select("hub", "class")
    return _labelled(*_groups(docs, rows, close, None, size, percent))


def _groups(docs: DataFrame, rows: DataFrame, close: DataFrame, sure: DataFrame | None, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """``rows``, and the named components of the links that exact comparison finds within the components of ``close``, and of ``sure`` links."""
    near = components(close)

    members = stored(near.union(near.select("low", "low").distinct()), "members")
    sizes = rows.where("class is not null").groupBy(F.col("class").alias("node")).agg(F.first("n_shingles").alias("n"))
    parts = members.join(sizes, "node").groupBy("low").agg(F.ceil(F.sum("n") / TASK_SHINGLES).alias("parts"))
    blocks = members.join(parts, "low").withColumn("part", F.expr("pmod(xxhash64(node), parts)"))
    blocks = blocks.withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
    blocks = blocks.select(F.col("node").alias("class"), "low", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))

    wanted = tallies.levels(members.mapInArrow(_tally_classes, "slice int, counters binary")) > 0
    sets = docs.mapInArrow(_chosen_sets(size, wanted), "class bigint, shingles binary").groupBy("class").agg(F.first("shingles").alias("shingles"))
    large = blocks.join(sets, "class").groupBy("low", "i", "j").applyInArrow(_compare(percent), "a bigint, b bigint")
    found = components(large.union(sure) if sure else large)

    return rows, stored(named(rows.select("class", F.col("doc_id").alias("id")), found), "names")
