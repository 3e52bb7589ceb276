"""Column expressions shared by the operators: text cleaning, field splitting,
time parsing and value checks. All are built-in Spark expressions, so they run
inside whole-stage code generation."""

from visitlake.functions.text import (
    CONTROL_CHARS,
    csv_fields,
    drop_trailing_cr,
    drop_trailing_empty,
    positional_fields,
    strip_controls,
)
from visitlake.functions.values import (
    age_band,
    canonical_country,
    canonical_page,
    export_date,
    is_valid_age,
    is_valid_gender,
    key_prefixes,
    range_id,
    visit_time,
)

__all__ = [
    "CONTROL_CHARS",
    "age_band",
    "canonical_country",
    "canonical_page",
    "csv_fields",
    "drop_trailing_cr",
    "drop_trailing_empty",
    "export_date",
    "is_valid_age",
    "is_valid_gender",
    "key_prefixes",
    "positional_fields",
    "range_id",
    "strip_controls",
    "visit_time",
]
