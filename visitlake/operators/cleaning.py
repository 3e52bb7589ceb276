"""Typed visits from raw export lines, with a reason for each line that is no use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.functions.text import csv_fields, strip_controls
from visitlake.functions.values import canonical_country, visit_time
from visitlake.sources.lines import VISIT_FIELDS
from visitlake.tables import latest_record_per_key

#: Digits of a full user id; shorter ones have lost their leading zeros.
USER_ID_DIGITS = 8


def full_user_id(user_id: Column) -> Column:
    """A numeric user id with its leading zeros; other ids as they are."""
    return F.when(user_id.rlike(rf"^[0-9]{{1,{USER_ID_DIGITS}}}\z"), F.lpad(user_id, USER_ID_DIGITS, "0")).otherwise(user_id)


def judged_visits(lines: DataFrame) -> DataFrame:
    """Every line but headers as (file_name, line_no, line, reason, visit columns).

    ``reason`` tells why a line is set aside and is null for a usable record.
    """
    body = lines.where(~F.col("line").startswith(VISIT_FIELDS[0])).withColumn("_f", csv_fields(F.col("line")))
    visit_id, user_id, page, country, time = (strip_controls(F.get("_f", F.lit(k))) for k in range(5))
    rows = body.select(
        "file_name",
        "line_no",
        "line",
        F.size("_f").alias("_n"),
        visit_id.alias("visit_id"),
        full_user_id(user_id).alias("user_id"),
        page.alias("page"),
        canonical_country(country).alias("country"),
        visit_time(time).alias("visit_time"),
    )
    reason = (
        F.when(F.col("_n").isNull() | (F.col("_n") < 0), "misplaced quote")
        .when(F.col("_n") != len(VISIT_FIELDS), "wrong number of fields")
        .when(F.col("visit_id") == "", "no visit id")
        .when(F.col("user_id") == "", "no user id")
        .when(F.col("visit_time").isNull(), "invalid time")
    )
    return rows.withColumn("reason", reason).drop("_n")


def clean_visits(judged: DataFrame) -> DataFrame:
    """One row for each visit id: its usable record in the last file by name, and there the last line."""
    columns = ["user_id", "page", "country", "visit_time"]
    return latest_record_per_key(judged.where("reason IS NULL"), "visit_id", columns, ["file_name", "line_no"])
