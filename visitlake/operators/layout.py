"""Physical layouts of a keyed table: the rows stay the same, files differ."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.catalogs import VISIT_SPLIT_POINTS
from visitlake.functions.values import range_id

LAYOUTS = ("unsorted", "sorted", "hashed")


def move_rows(df: DataFrame, move: Callable[[DataFrame, Column], DataFrame], key: str, parts: Sequence[str] = (), sep: str = "#") -> DataFrame:
    """``df`` after ``move(rows, key)`` has shuffled it, without moving keys that other columns hold already.

    A key that equals the columns ``parts`` joined by ``sep``, null counting as
    empty, is left out and made again where its row arrives. Other keys move as they are.
    """
    types = dict(df.dtypes)
    if not parts or any(types.get(p) != "string" for p in (key, *parts)):
        return move(df, F.col(key))
    joined = F.concat_ws(sep, *[F.coalesce(F.col(p), F.lit("")) for p in parts])
    light = df.withColumn("_joined", F.col(key).eqNullSafe(joined)).withColumn(key, F.when(~F.col("_joined"), F.col(key)))
    whole = F.when(F.col("_joined"), joined).otherwise(F.col(key))
    return move(light, whole).withColumn(key, whole).select(*df.columns)


def arrange(df: DataFrame, layout: str, partitions: int | None = None, key: str = "key", parts: Sequence[str] = ()) -> DataFrame:
    """Lay rows out ``unsorted`` (dealt out evenly, in no order), ``sorted`` (range
    partitioned and sorted by key), ``hashed`` (hash partitioned by key) or
    ``ranges`` (one partition per visits key range, sorted by key).

    ``parts`` names the columns that keys are made of, so that keys need not be shuffled with them."""
    numbers = [partitions] if partitions else []
    if layout == "unsorted":
        return move_rows(df, lambda rows, _: rows.repartition(partitions) if partitions else rows.hint("rebalance"), key, parts)
    if layout == "sorted":
        return move_rows(df, lambda rows, by: rows.repartitionByRange(*numbers, by), key, parts).sortWithinPartitions(key)
    if layout == "hashed":
        return move_rows(df, lambda rows, by: rows.repartition(*numbers, by), key, parts)
    if layout == "ranges":
        return cluster_by_splits(df, VISIT_SPLIT_POINTS, key)
    raise ValueError(f"unknown layout {layout!r}; choose one of {', '.join(LAYOUTS + ('ranges',))}")


def file_stats(spark: SparkSession, path: str) -> DataFrame:
    """Parquet files under ``path`` with their sizes, listed without reading content."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
    )


def cluster_by_splits(df: DataFrame, split_points: Sequence[str], key: str = "key", per_range: int = 1) -> DataFrame:
    """Give every key range under ``split_points`` its own partitions, sorted by key.

    Range ``i`` holds the keys with ``i`` split points at or below them, so a
    file never straddles two ranges. With ``per_range`` above one, each range is
    spread over that many partitions by a hash of the key, which keeps a large
    range from being written by one task.
    """
    ranges = len(split_points) + 1
    rid = range_id(key, split_points)
    if per_range > 1:
        part = rid * per_range + F.pmod(F.xxhash64(key), F.lit(per_range)).cast("int")
    else:
        part = rid
    return df.repartitionById(ranges * per_range, part).sortWithinPartitions(key)
