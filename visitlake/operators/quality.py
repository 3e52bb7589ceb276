"""Data-quality reports over raw lines, records and stored profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.catalogs import VISITS
from visitlake.functions.text import strip_controls
from visitlake.functions.values import (
    canonical_country,
    is_valid_age,
    is_valid_gender,
    visit_time,
    window_start,
)
from visitlake.operators.records import trimmed, with_key


def duplicate_lines(lines: DataFrame, header_prefix: str) -> DataFrame:
    """Line texts occurring at least twice, with count and first position.

    Headers and blank lines are skipped. Counting starts before the shuffle, so
    a line repeated very often costs one row for each task.
    """
    body = lines.where(~F.col("line").startswith(header_prefix) & (F.col("line") != ""))
    found = body.groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"), F.min(F.struct("file_name", "line_no")).alias("_first"))
    return found.where("occurrences > 1").select(
        "line", "occurrences", F.col("_first.file_name").alias("first_file"), F.col("_first.line_no").alias("first_line_no")
    )


def key_collisions(records: DataFrame) -> DataFrame:
    """Keys shared by records with different visit ids, which a load collapses."""
    keyed = with_key(trimmed(records, ["visit_id", "user_id", "page", "country", "timestamp"]), VISITS)
    return (
        keyed.groupBy("key")
        .agg(
            F.count_distinct("visit_id").alias("distinct_visit_ids"),
            F.count(F.lit(1)).alias("records"),
            F.max("visit_id").alias("kept_visit_id"),
        )
        .where("distinct_visit_ids >= 2")
    )


def late_records(records: DataFrame) -> DataFrame:
    """Records whose valid time precedes the start of their file's window."""
    timed = records.select(
        "file_name",
        "line_no",
        "visit_id",
        visit_time(strip_controls("timestamp")).alias("visit_time"),
        window_start("file_name").alias("_start"),
    )
    return timed.where(F.col("visit_time") < F.col("_start")).select(
        "file_name",
        "line_no",
        "visit_id",
        "visit_time",
        F.expr("timestampdiff(SECOND, visit_time, _start)").cast("bigint").alias("lateness_seconds"),
    )


def invalid_times(records: DataFrame) -> DataFrame:
    """Records whose stripped timestamp text is not a valid time."""
    stripped = records.select("file_name", "line_no", strip_controls("timestamp").alias("timestamp"))
    return stripped.where(visit_time("timestamp").isNull())


def country_variants(records: DataFrame) -> DataFrame:
    """Every raw country value with its canonical code and accepted-line count."""
    return (
        records.groupBy(F.col("country").alias("raw_country"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("raw_country", canonical_country("raw_country").alias("canonical"), "lines")
    )


def invalid_profiles(users: DataFrame) -> DataFrame:
    """Stored profiles with an age outside 0..120 or a gender other than M or F."""
    flagged = users.select(
        "key", "age", "gender", is_valid_age("age").alias("age_valid"), is_valid_gender("gender").alias("gender_valid")
    )
    return flagged.where(~F.col("age_valid") | ~F.col("gender_valid"))


def file_summary(classified: DataFrame) -> DataFrame:
    """Per export file: lines, header lines, accepted records and the rest."""
    return (
        classified.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if("is_header").alias("header_lines"),
            F.count_if("accepted").alias("accepted_lines"),
        )
        .withColumn("rejected_lines", F.col("lines") - F.col("header_lines") - F.col("accepted_lines"))
    )
