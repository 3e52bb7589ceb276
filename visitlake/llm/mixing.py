"""Mixtures of sources by repeating documents a random number of times."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.llm.storage import stored

#: Up to this many sources, their rates are sent to every task.
BROADCAST_SOURCES = 10_000
#: A Poisson number with a larger mean is drawn as the sum of several.
LARGEST_MEAN = 200.0


def _uniform(*key: Column) -> Column:
    """A number in [0, 1) that depends on nothing but the key."""
    return F.xxhash64(*key).bitwiseAND(2**53 - 1) / F.lit(2.0**53)


def _rates(sizes: DataFrame, weights: Mapping[str | None, float] | None, rows: int | None) -> DataFrame:
    """(source, parts, odds): how many draws a document's count sums up, and the distribution of each.

    ``odds[k]`` is the chance of at most k. It ends where doubles reach 1.
    """
    if weights is None:
        weight = F.lit(1.0)
    else:
        pairs = [F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))) for name, value in weights.items()]
        weight = F.coalesce(*pairs, F.lit(0.0))
    sizes = stored(sizes.withColumn("weight", weight), "sources")
    total = sizes.agg(F.sum("weight").alias("weight"), F.sum("n").alias("n")).first()
    mean = F.col("weight") / (total["weight"] or 1.0) * float(rows if rows is not None else total["n"] or 0) / F.col("n")
    parts = F.greatest(F.ceil(mean / LARGEST_MEAN), F.lit(1))
    sizes = sizes.select("source", parts.cast("int").alias("parts"), (mean / parts).alias("mean"))
    odds = F.expr(
        """aggregate(
            sequence(1, cast(ceil(mean + 12 * sqrt(mean) + 20) as int)),
            struct(exp(-mean) as p, array(exp(-mean)) as odds),
            (a, k) -> struct(a.p * mean / k as p, concat(a.odds, array(element_at(a.odds, -1) + a.p * mean / k)) as odds),
            a -> a.odds)"""
    )
    return sizes.select("source", "parts", odds.alias("odds"))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, rows: int | None = None, seed: int = 0) -> DataFrame:
    """``docs`` repeated so that sources reach their target shares, in a random order over the whole table.

    Each document appears a Poisson number of times whose mean is what its
    source needs: its share of ``rows`` (as many as ``docs`` has, if not given)
    over its number of documents. ``weights`` gives the shares, in any unit;
    sources it lacks get none. Without it every source gets the same. The
    column ``repeat`` numbers a document's copies from 1; a column of that name
    is replaced, and all others are kept.

    Counts and order depend only on ``seed``, doc_id and text: a run that starts
    again gives the same rows, and equal rows are drawn alike. A null source is
    a source of its own. The order is that of the output's files and their rows.
    """
    seed, docs = F.lit(seed), docs.drop("repeat")
    rates = stored(_rates(docs.groupBy("source").agg(F.count("*").alias("n")), weights, rows), "rates")
    few = rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    rates = rates.withColumnRenamed("source", "name")
    named = docs.select(F.struct("*").alias("row"), F.xxhash64(seed, "doc_id", "text").alias("key"))
    drawn = named.join(F.broadcast(rates) if few else rates, F.col("row.source").eqNullSafe(F.col("name")))
    copies = F.aggregate(
        F.sequence(F.lit(1), "parts"), F.lit(0), lambda sum_, part: sum_ + F.size(F.filter("odds", lambda most: most <= _uniform(F.col("key"), part)))
    )
    drawn = drawn.select("row", "key", copies.alias("copies")).where("copies > 0")
    drawn = drawn.select("row", "key", F.explode(F.sequence(F.lit(1), "copies")).alias("repeat"))
    drawn = drawn.withColumn("place", F.xxhash64("key", "repeat", F.lit("place")))
    return drawn.repartition("place").sortWithinPartitions("place", "key").select("row.*", "repeat")
