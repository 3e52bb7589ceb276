"""The input tables of a job, read from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlake.sources.lines import PROFILE_FIELDS, VISIT_FIELDS, parse_lines, read_lines


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet input table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def visit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw visit export lines."""
    return read_lines(spark, table_path(folder, "visit_lines"))


def profile_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw profile export lines."""
    return read_lines(spark, table_path(folder, "profile_lines"))


def visit_records(spark: SparkSession, folder: str, split: str = "positional") -> DataFrame:
    """Accepted visit records with verbatim fields."""
    return parse_lines(visit_lines(spark, folder), VISIT_FIELDS, split)


def profile_records(spark: SparkSession, folder: str, split: str = "positional") -> DataFrame:
    """Accepted profile records with verbatim fields."""
    return parse_lines(profile_lines(spark, folder), PROFILE_FIELDS, split)


def profile_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Typed profile change records."""
    return spark.read.parquet(table_path(folder, "profile_changes"))


def lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Key and key-prefix lookup requests."""
    return spark.read.parquet(table_path(folder, "lookups"))


def stats_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics a previous run stored."""
    return spark.read.parquet(table_path(folder, "stats_snapshot"))
