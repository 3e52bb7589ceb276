"""Value rules: visit times, export dates, profile checks, key ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlake.functions.text import strip_controls

# A visit time: date, then T or one space, then the time of day, an optional
# fraction of 1 to 6 digits and an optional final Z (dropped, no zone shift).
_VISIT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?\z"

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def visit_time(text: Column | str) -> Column:
    """Read a time text as timestamp_ntz, or null when it is not a real time.

    The shape is checked first; the cast then rejects impossible calendar
    values such as 2025-02-29 or 25:00. No zone or daylight-saving rule applies.
    """
    t = _c(text)
    normal = F.regexp_replace(t, r"^(.{10})[T ](.*?)Z?\z", "$1 $2")
    return F.when(t.rlike(_VISIT_TIME), normal.try_cast("timestamp_ntz"))


def export_date(file_name: Column | str, stem: str = "visits_") -> Column:
    """The date YYYYMMDD written right after ``stem`` in the file's last path segment."""
    segment = F.substring_index(_c(file_name), "/", -1)
    digits = F.regexp_extract(segment, stem + r"([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def window_start(file_name: Column | str) -> Column:
    """Start of the window a visit export file covers: midnight of its name's date."""
    return export_date(file_name).cast("timestamp_ntz")


def is_valid_age(age: Column | str) -> Column:
    """1 to 3 ASCII digits with value 0 to 120."""
    a = _c(age)
    return F.coalesce(a.rlike(r"^[0-9]{1,3}\z") & (a.try_cast("int") <= 120), F.lit(False))


def is_valid_gender(gender: Column | str) -> Column:
    """Exactly M or F."""
    return F.coalesce(_c(gender).isin("M", "F"), F.lit(False))


def age_band(age: Column | str) -> Column:
    """Ten-year band (34 gives 30) of a valid age, else null."""
    a = _c(age)
    return F.when(is_valid_age(a), (F.floor(a.try_cast("int") / 10) * 10).cast("int"))


def canonical_country(country: Column | str) -> Column:
    """Country stripped of U+0000..U+0020 with ASCII letters upper-cased.

    Spark's upper() would also change accented letters, so only a-z are mapped.
    """
    return F.translate(strip_controls(country), _LOWER, _UPPER)


def canonical_page(page: Column | str) -> Column:
    """Page path with the query string dropped, trailing slashes removed
    (the root ``/`` stays) and ASCII letters lower-cased."""
    path = F.substring_index(strip_controls(page), "?", 1)
    trimmed = F.regexp_replace(path, "/+$", "")
    rooted = F.when((trimmed == "") & path.startswith("/"), F.lit("/")).otherwise(trimmed)
    return F.translate(rooted, _UPPER, _LOWER)


def range_id(key: Column | str, split_points: Sequence[str]) -> Column:
    """Number of split points at or below the key in byte order (0..len(splits))."""
    splits = F.array(*[F.lit(s) for s in split_points])
    return F.size(F.filter(splits, lambda s: s <= _c(key))).cast("int")


def key_prefixes(key: Column | str, sep: str = "#") -> Column:
    """Every leading run of key fields that a separator follows.

    ``FR#00000042#2025-01-01T10:00:00`` gives ``FR`` and ``FR#00000042``. A key
    begins with ``p + sep`` exactly when ``p`` is one of these, so prefix
    requests become equality joins.
    """
    parts = F.split(_c(key), sep, -1)
    n = F.size(parts)
    return F.when(
        n > 1,
        F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.array_join(F.slice(parts, 1, i), sep)),
    ).otherwise(F.array().cast("array<string>"))
