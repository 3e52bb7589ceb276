"""Key ranges, split points, key lookups and key-prefix scans."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlake.functions.values import key_prefixes, range_id


def assign_ranges(table: DataFrame, split_points: Sequence[str], key: str = "key") -> DataFrame:
    """Each key with the number of split points at or below it."""
    return table.select(key, range_id(key, split_points).alias("range_id"))


def range_counts(table: DataFrame, split_points: Sequence[str], key: str = "key") -> DataFrame:
    """Stored keys per range, every range listed (0 when empty), with its lower bound."""
    spark = table.sparkSession
    bounds = spark.createDataFrame(
        [(i, None if i == 0 else split_points[i - 1]) for i in range(len(split_points) + 1)],
        "range_id int, lower_bound string",
    )
    counts = assign_ranges(table, split_points, key).groupBy("range_id").agg(F.count(key).alias("row_count"))
    return bounds.join(counts, "range_id", "left").select(
        "range_id", "lower_bound", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def split_points(table: DataFrame, ranges: int = 7, key: str = "key", sample_rows: int = 200_000, seed: int = 42) -> DataFrame:
    """``ranges - 1`` split points giving ranges of nearly equal row counts.

    Quantiles come from a uniform sample of about ``sample_rows`` keys (all keys
    when the table is smaller). The rank error of a sample quantile is about
    ``sqrt(p(1-p)/n)``, under 0.12% of rows for 200,000 samples, whatever the
    table size. Only the bounded sample is sorted in one task.
    """
    total = table.count()
    keys = table.select(key)
    if total > sample_rows:
        keys = keys.sample(fraction=sample_rows / total, seed=seed)
    ranked = keys.select(
        key,
        F.row_number().over(Window.orderBy(key)).alias("_rank"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"),
    )
    splits = table.sparkSession.range(1, ranges).select(F.col("id").cast("int").alias("split_no"))
    positions = ranked.join(
        F.broadcast(splits),
        F.col("_rank") == F.floor(F.col("_n") * F.col("split_no") / ranges).cast("int") + 1,
    )
    return positions.select("split_no", F.col(key).alias("split_point"))


def lookup_keys(requests: DataFrame, targets: Mapping[str, DataFrame], key: str = "key") -> DataFrame:
    """Exact-key requests answered against several keyed tables.

    ``requests`` has ``request_id``, ``target`` and ``probe``. A request matches
    a row whose key equals the probe exactly; nulls and misses give no row.
    """
    keys = _keys_by_target(targets, key)
    return requests.where(F.col("probe").isNotNull()).join(
        keys, (requests["target"] == keys["_target"]) & (requests["probe"] == keys["_key"]), "inner"
    ).select("request_id", "target", F.col("_key").alias("key"))


def scan_prefixes(requests: DataFrame, targets: Mapping[str, DataFrame], key: str = "key", sep: str = "#") -> DataFrame:
    """Prefix requests with matched row count and smallest and largest key.

    A key matches when it begins with ``probe + sep``. Each key is expanded to
    its field prefixes, so matching is an equality join. Keys are counted by
    prefix before they meet the requests, so a prefix of very many keys costs
    one row for each task. Every request gets a row.
    """
    keys = _keys_by_target(targets, key)
    prefixed = keys.select("_target", "_key", F.explode(key_prefixes("_key", sep)).alias("_prefix"))
    stats = prefixed.groupBy("_target", "_prefix").agg(
        F.count(F.lit(1)).alias("matched_rows"), F.min("_key").alias("first_key"), F.max("_key").alias("last_key")
    )
    joined = requests.join(
        stats, (requests["target"] == stats["_target"]) & (requests["probe"] == stats["_prefix"]), "left"
    )
    return joined.select(
        "request_id",
        "target",
        F.coalesce("matched_rows", F.lit(0)).cast("bigint").alias("matched_rows"),
        "first_key",
        "last_key",
    )


def _keys_by_target(targets: Mapping[str, DataFrame], key: str) -> DataFrame:
    frames = [df.select(F.lit(name).alias("_target"), F.col(key).alias("_key")) for name, df in targets.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def preview(table: DataFrame, n: int = 20, key: str = "key") -> DataFrame:
    """The ``n`` rows with the smallest keys, values untruncated."""
    return table.orderBy(key).limit(n)



def get_rows(table: DataFrame, keys, key: str = "key") -> DataFrame:
    """Rows with exactly the given keys.

    A short Python list becomes an ``IN`` filter that reaches Parquet (files are sorted
    by key, so their statistics skip data); a DataFrame of keys is
    matched with a semi join.
    """
    if isinstance(keys, DataFrame):
        wanted = keys.select(F.col(keys.columns[0]).alias(key)).where(F.col(key).isNotNull())
        return table.join(wanted, key, "left_semi")
    return table.where(F.col(key).isin(list(keys)))


def scan_prefix(table: DataFrame, *parts: str, key: str = "key", sep: str = "#") -> DataFrame:
    """Rows whose key begins with the given leading key fields and a separator,
    such as one country or one user in a country. The filter reaches Parquet."""
    prefix = sep.join(parts) + sep
    return table.where(F.col(key).startswith(prefix))


def sorted_by_key(table: DataFrame, key: str = "key") -> DataFrame:
    """Rows in byte order of the key (Spark's default string collation)."""
    return table.orderBy(key)


def row_count(table: DataFrame) -> DataFrame:
    """One row holding the table's number of rows."""
    return table.agg(F.count(F.lit(1)).alias("row_count"))
