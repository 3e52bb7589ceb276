"""Readers for raw export lines and for stored tables through a catalog."""

from visitlake.sources.lines import (
    PROFILE_FIELDS,
    VISIT_FIELDS,
    classify_lines,
    parse_lines,
    quarantined_lines,
    read_lines,
)

__all__ = [
    "PROFILE_FIELDS",
    "VISIT_FIELDS",
    "classify_lines",
    "parse_lines",
    "quarantined_lines",
    "read_lines",
]
