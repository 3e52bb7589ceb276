"""Raw export lines: one row per text line of a delimited export file.

Input tables have ``file_name``, ``line_no`` and ``line``. A header line starts
with the name of the first field and may recur mid-file; it is dropped wherever
it occurs. Every other line is split into fields, either positionally (every
comma separates, quotes mean nothing) or as quoted CSV, and is accepted only
with exactly the expected number of fields once trailing empty fields are
discarded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.functions.text import csv_fields, drop_trailing_cr, positional_field_count, positional_fields

VISIT_FIELDS = ("visit_id", "user_id", "page", "country", "timestamp")
PROFILE_FIELDS = ("user_id", "first_name", "last_name", "age", "gender")

SPLITTERS = {"positional": positional_fields, "csv": csv_fields}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a line table, removing the one carriage return CRLF files leave."""
    return without_cr(spark.read.parquet(path))


def without_cr(lines: DataFrame) -> DataFrame:
    """Lines without the carriage return that CRLF files leave at their end."""
    return lines.select("file_name", "line_no", drop_trailing_cr("line").alias("line"))


def classify_lines(lines: DataFrame, fields: Sequence[str], split: str = "positional") -> DataFrame:
    """Add ``is_header``, ``field_count`` (null for headers or unparsable CSV)
    and ``accepted`` to each line."""
    header = F.col("line").startswith(fields[0])
    if split == "positional":
        count = positional_field_count(F.col("line"))
    else:
        count = F.size(SPLITTERS[split](F.col("line")))
    return (
        lines.withColumn("is_header", header)
        .withColumn("field_count", F.when(~header & (count >= 0), count))
        .withColumn("accepted", F.coalesce(F.col("field_count") == len(fields), F.lit(False)))
    )


def parse_lines(lines: DataFrame, fields: Sequence[str], split: str = "positional") -> DataFrame:
    """Accepted records with their fields named, values verbatim.

    Positional lines are accepted on a comma count, so the split itself runs
    only once, on accepted lines.
    """
    header = F.col("line").startswith(fields[0])
    if split == "positional":
        accepted = lines.where(~header & (positional_field_count(F.col("line")) == len(fields)))
        parts = accepted.select("file_name", "line_no", positional_fields(F.col("line")).alias("_f"))
    else:
        parsed = lines.where(~header).select("file_name", "line_no", SPLITTERS[split](F.col("line")).alias("_f"))
        parts = parsed.where(F.size("_f") == len(fields))
    return parts.select(
        "file_name",
        "line_no",
        *[F.col("_f").getItem(i).alias(name) for i, name in enumerate(fields)],
    )


def quarantined_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Lines that are neither headers nor accepted, with their field count."""
    classified = classify_lines(lines, fields)
    return classified.where(~F.col("is_header") & ~F.col("accepted")).select(
        "file_name", "line_no", "line", F.col("field_count").cast("int").alias("field_count")
    )
