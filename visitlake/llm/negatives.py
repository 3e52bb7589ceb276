"""Hard negatives: for an anchor and a like row, rows of other labels that come close to it.

Every block of rows keeps one list for each dimension, sorted by value. An
anchor reads all lists from the end that its sign favours. Rows that turn up are
scored whole. The values reached so far bound the score of every row not yet
seen, and the search of a block ends once none of them can belong to the result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlake.llm.storage import stored

#: Components of this size or more do not fit 64-bit scores.
LARGEST = float(1 << 18)
#: Rows of a block at least and at most; the latter need about 100 MB at 64 dimensions.
_BLOCK = (1 << 12, 1 << 17)
_FIRST_DEPTH = 64
_EVERY = (-(1 << 62), 1 << 62)
_FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


class SortedLists:
    """Rows of one block with their order in each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").astype(np.int32)

    def best(self, vector: np.ndarray, wanted: Callable, windows: list[tuple[int, int]], most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(row numbers, scores) of the ``most`` best wanted rows with a score in each window, ties by id."""
        used = np.flatnonzero(vector) if vector.any() else np.array([0])
        up, down = used[vector[used] >= 0], used[vector[used] < 0]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
        seen, depth, rows = np.zeros(len(self.ids), bool), 0, len(self.ids)
        open_ = list(range(len(windows)))
        while open_ and depth < rows:
            reached = min(rows, max(_FIRST_DEPTH, 2 * depth))
            turned_up = np.zeros(rows, bool)
            turned_up[self.order[rows - reached : rows - depth, up]] = True
            turned_up[self.order[depth:reached, down]] = True
            new = np.flatnonzero(turned_up & ~seen)
            seen[new] = True
            depth = reached
            new = new[wanted(self.ids[new], self.labels[new])]
            scores = self.vectors[new] @ vector
            last_up = self.vectors[self.order[rows - depth, up], up]
            last_down = self.vectors[self.order[depth - 1, down], down]
            threshold = int(last_up @ vector[up] + last_down @ vector[down])
            for w in list(open_):
                low, high = windows[w]
                inside = (scores >= low) & (scores <= high)
                at, score = (np.concatenate(x) for x in zip(found[w], (new[inside], scores[inside])))
                kept = np.lexsort((self.ids[at], -score))[:most]
                found[w] = at[kept], score[kept]
                if threshold < low or (len(kept) == most and threshold < found[w][1][-1]):
                    open_.remove(w)
        return found


def _search(window: Callable, same: bool, most: int) -> Callable:
    """The best rows of one block for each of some anchors and their positives."""

    def matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
        return np.concatenate([x.flatten().to_numpy() for x in column.chunks]).reshape(rows, -1) if rows else np.zeros((0, 1), np.int64)

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if len(rows) and len(anchors):
            lists = SortedLists(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"], len(rows)))
            vectors = matrix(anchors["vector"], len(anchors))
            for vector, anchor, label, positives in zip(vectors, *(anchors[c].to_pylist() for c in ("anchor_id", "label", "positives"))):

                def wanted(ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
                    return (labels == label) & (ids != anchor) if same else labels != label

                found = lists.best(vector, wanted, [window(p["score"]) for p in positives], most)
                for p, (at, scores) in zip(positives, found):
                    out.append((np.full(len(at), anchor), np.full(len(at), p["id"]), np.full(len(at), p["score"]), lists.ids[at], scores))
        columns = [np.concatenate(x).astype(np.int64) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 5
        return pa.table(columns, names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    return run


def _best(rows: DataFrame, anchors: DataFrame, blocks: int, parts: int, search: Callable, most: int) -> DataFrame:
    """The best rows of all blocks, ranked for each anchor and positive.

    Anchors meet every block in parts, so that a task holds one block and one part.
    """

    def one(column: str, of: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(of)).cast("int")

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    rows = rows.withColumn("block", one("vec_id", blocks)).withColumn("part", every(parts))
    anchors = anchors.withColumn("part", one("anchor_id", parts)).withColumn("block", every(blocks))
    keys = [F.size("vector").alias("size"), "block", "part"]
    found = rows.groupBy(*keys).cogroup(anchors.groupBy(*keys)).applyInArrow(search, _FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` tells which
    of them are anchors. Components times ``scale`` are rounded down, and the
    score of two rows is the inner product of these integers. An anchor's
    positives are the best ``positives`` other rows of its label. Each of them gets
    the best ``negatives`` rows of other labels that score from ``low`` to ``high``
    percent of it. Equal scores are ordered by ``vec_id``.

    The search is exact. Rows take no part if id, label or vector is null, if the
    vector is empty, or if a component is null, not finite or at least 2**18 in size.
    Vectors of different lengths are not compared. Of rows that share a ``vec_id``,
    the smallest counts. Other columns are ignored.
    """

    def percents(score: int) -> tuple[int, int]:
        return -(-low * score // 100), high * score // 100

    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= LARGEST))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & ~unusable)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    usable = usable.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", vector.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    usable = stored(usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.*"), "vectors")
    total, asking = usable.agg(F.count("*"), F.count_if("anchor")).first()
    size = min(max(total // int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _BLOCK[0]), _BLOCK[1])
    blocks, parts = total // size + 1, asking // _BLOCK[1] + 1

    anchors = usable.where("anchor").select(*[F.col(c).alias(name) for c, name in (("vec_id", "anchor_id"), ("label", "label"), ("vector", "vector"))])
    usable = usable.drop("anchor")
    itself = F.array(F.struct(F.col("anchor_id").alias("id"), F.lit(0).cast("bigint").alias("score")))
    like = _best(usable, anchors.withColumn("positives", itself), blocks, parts, _search(lambda _: _EVERY, True, positives), positives)
    like = like.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives"))
    found = _best(usable, anchors.join(like, "anchor_id"), blocks, parts, _search(percents, False, negatives), negatives)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
