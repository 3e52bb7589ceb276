"""Intermediate tables on storage that every executor can reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlake.session import unique_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts lineage: work done so far survives the loss of any executor, and a
    later job starts from the files.
    """
    path = unique_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bucket_count(spark: SparkSession) -> int:
    """Buckets for packed exchanges: a few for each shuffle partition, so that partitions even out."""
    return 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
