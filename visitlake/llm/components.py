"""Connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.llm.storage import stored


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node of its component) with the components of the links ``a``-``b``."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, low = spanning_links(batch["node"].to_numpy(), batch["low"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(low)], ["node", "low"])


def components(links: DataFrame) -> DataFrame:
    """(node, low) for each linked node but the smallest of its component, which is ``low``.

    ``links`` has two bigint columns; rows with a null or with equal ends add
    nothing. Each batch of links is first reduced to a spanning forest where it
    lies. Then every node's neighbours move to its smallest neighbour, larger
    ones first and smaller ones second, until only stars are left; that takes
    a number of passes that grows with the logarithm of the longest path.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where(a.isNotNull() & b.isNotNull() & (a != b))
    links = stored(links.mapInArrow(_contract, "node bigint, low bigint").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("low", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("to"))
        larger = both.where("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("to").alias("low"))
        larger = larger.where("node != low").distinct()
        least = larger.groupBy("node").agg(F.min("low").alias("to"))
        smaller = larger.join(least, "node").select(F.explode(F.array(F.struct("node", F.col("to").alias("low")), F.struct(F.col("low").alias("node"), F.col("to").alias("low")))).alias("x")).select("x.*")
        links = stored(smaller.where("node != low").distinct(), "links")
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, low))")).first()
        if now == before or not now[0]:
            return links
        before = now


def named(rows: DataFrame, links: DataFrame) -> DataFrame:
    """(class, first, low, component_id): each class's smallest id, its component, and the smallest id in that.

    ``rows`` (class, id) may repeat; null classes are left out. ``links`` is what
    ``components`` returns for the classes.
    """
    classes = rows.where("class is not null").groupBy("class").agg(F.min("id").alias("first"))
    classes = classes.join(links.withColumnRenamed("node", "class"), "class", "left").withColumn("low", F.coalesce("low", "class"))
    lowest = classes.groupBy("low").agg(F.min("first").alias("component_id"))
    return classes.join(lowest, "low").select("class", "first", "low", "component_id")
