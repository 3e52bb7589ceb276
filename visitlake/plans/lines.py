"""Jobs over raw export lines: parsing, quarantine and line-level checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlake.catalogs import Catalog, Column
from visitlake.operators import quality
from visitlake.plans import inputs
from visitlake.plans.sql_base import PROFILE_RECORDS_CTE, STRIP, VISIT_RECORDS_CTE, VISITS_CTE, visit_time, with_ctes
from visitlake.sources.lines import VISIT_FIELDS, classify_lines, quarantined_lines
from visitlake.tables import Warehouse

# Rejected lines, identified by (file_name, line_no).
QUARANTINE = Catalog(
    name="visit_lines_quarantine",
    key="file_name",
    columns=(
        Column("line_no", "line", "line_no", "bigint"),
        Column("line", "line", "line"),
        Column("field_count", "line", "field_count", "int"),
    ),
)


def parse_visit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted visit records, five verbatim text fields each."""
    return inputs.visit_records(spark, folder)


def parse_profile_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted profile records, five verbatim text fields each."""
    return inputs.profile_records(spark, folder)


def quarantine_visit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected visit lines to a quarantine table and return it."""
    wh = Warehouse.scratch(spark)
    wh.create(QUARANTINE)
    rejected = quarantined_lines(inputs.visit_lines(spark, folder), VISIT_FIELDS)
    return wh.publish(QUARANTINE, rejected, sort=False).select("file_name", "line_no", "line", "field_count")


def visit_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, headers, accepted and rejected lines per visit export file."""
    return quality.file_summary(classify_lines(inputs.visit_lines(spark, folder), VISIT_FIELDS))


def duplicate_visit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Visit line texts that occur more than once, with their first position."""
    return quality.duplicate_lines(inputs.visit_lines(spark, folder), VISIT_FIELDS[0])


def visit_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Visit keys held by more than one visit id."""
    return quality.key_collisions(inputs.visit_records(spark, folder))


def late_visit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records timed before their export file's window."""
    return quality.late_records(inputs.visit_records(spark, folder))


def invalid_visit_times(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records whose timestamp is not a valid time."""
    return quality.invalid_times(inputs.visit_records(spark, folder))


def country_code_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw country values with canonical code and line count."""
    return quality.country_variants(inputs.visit_records(spark, folder))


# -- reference SQL ------------------------------------------------------------

PARSE_VISIT_LINES_SQL = with_ctes(VISIT_RECORDS_CTE, "SELECT * FROM v_records")

PARSE_PROFILE_LINES_SQL = with_ctes(PROFILE_RECORDS_CTE, "SELECT * FROM p_records")

QUARANTINE_VISIT_LINES_SQL = with_ctes(
    VISIT_RECORDS_CTE,
    """
SELECT file_name, line_no, line,
       CAST(CASE WHEN regexp_replace(line, ',+$', '') = '' THEN 0
                 ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END AS INTEGER) AS field_count
FROM v_split WHERE NOT is_header AND len(fields) <> 5
""",
)

VISIT_FILE_SUMMARY_SQL = with_ctes(
    VISIT_RECORDS_CTE,
    """
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE is_header) AS header_lines,
       count(*) FILTER (WHERE len(fields) = 5) AS accepted_lines,
       count(*) - count(*) FILTER (WHERE is_header) - count(*) FILTER (WHERE len(fields) = 5) AS rejected_lines
FROM v_split GROUP BY file_name
""",
)

DUPLICATE_VISIT_LINES_SQL = with_ctes(
    VISIT_RECORDS_CTE,
    """
SELECT line, count(*) AS occurrences,
       arg_min(file_name, (file_name, line_no)) AS first_file,
       arg_min(line_no, (file_name, line_no)) AS first_line_no
FROM v_lines WHERE NOT starts_with(line, 'visit_id') AND line <> ''
GROUP BY line HAVING count(*) > 1
""",
)

VISIT_KEY_COLLISIONS_SQL = with_ctes(
    VISITS_CTE,
    """
SELECT key, count(DISTINCT visit_id) AS distinct_visit_ids, count(*) AS records, max(visit_id) AS kept_visit_id
FROM v_keyed GROUP BY key HAVING count(DISTINCT visit_id) >= 2
""",
)

LATE_VISIT_LINES_SQL = with_ctes(
    VISITS_CTE,
    f"""
SELECT file_name, line_no, visit_id, visit_time,
       CAST(floor(epoch(window_start) - epoch(visit_time)) AS BIGINT) AS lateness_seconds
FROM (
  SELECT file_name, line_no, visit_id, {visit_time(STRIP.format('"timestamp"'))} AS visit_time,
         CAST(try_strptime(nullif(regexp_extract(regexp_extract(file_name, '[^/]*$'), 'visits_([0-9]{{8}})', 1), ''), '%Y%m%d') AS TIMESTAMP) AS window_start
  FROM v_records
) WHERE visit_time < window_start
""",
)

INVALID_VISIT_TIMES_SQL = with_ctes(
    VISITS_CTE,
    f"""
SELECT file_name, line_no, "timestamp" FROM v_trimmed WHERE {visit_time('"timestamp"')} IS NULL
""",
)

COUNTRY_CODE_VARIANTS_SQL = with_ctes(
    VISIT_RECORDS_CTE,
    """
SELECT country AS raw_country,
       translate(regexp_replace(country, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS canonical,
       count(*) AS lines
FROM v_records GROUP BY country
""",
)
