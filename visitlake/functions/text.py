"""Text expressions for raw export lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what the loaders strip from both ends of a field.
# Spark's plain trim() removes only spaces, so tabs and carriage returns would stay.
CONTROL_CHARS = "".join(chr(code) for code in range(0x21))

# One quoted-CSV field: either enclosed in double quotes (a doubled quote inside
# stands for one quote, commas inside are data) or a run without commas or quotes.
_CSV_FIELD = r'"(?:[^"]|"")*"|[^,"]*'
_CSV_LINE = rf"^(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*\z"


def strip_controls(col: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(CONTROL_CHARS))


def drop_trailing_cr(col: Column | str) -> Column:
    """Remove one trailing carriage return, left by CRLF files."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.endswith("\r"), F.left(c, F.length(c) - 1)).otherwise(c)


def _without_trailing_commas(line: Column) -> Column:
    return F.rtrim(line, F.lit(","))


def positional_fields(line: Column) -> Column:
    """Split at every comma with no quoting; empty fields at the end are dropped.

    A blank line, or one made only of commas, gives no fields at all.
    """
    body = _without_trailing_commas(line)
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, ",", -1))


def positional_field_count(line: Column) -> Column:
    """Number of fields ``positional_fields`` gives, counted without splitting."""
    body = _without_trailing_commas(line)
    commas = F.length(body) - F.length(F.replace(body, F.lit(","), F.lit("")))
    return F.when(body == "", F.lit(0)).otherwise(commas + 1)


def drop_trailing_empty(fields: Column) -> Column:
    """Drop the empty strings at the end of an array of fields."""
    last_filled = F.array_position(F.reverse(F.transform(fields, lambda f: f != "")), True)
    keep = F.when(last_filled == 0, F.lit(0)).otherwise(F.size(fields) - last_filled + 1)
    return F.slice(fields, 1, keep)


def csv_fields(line: Column) -> Column:
    """Split a quoted-CSV line; null when a quote is unbalanced or misplaced.

    Enclosing quotes are removed and a doubled quote becomes one quote. Empty
    fields at the end are dropped, as for positional splitting.
    """
    # Every match starts at a comma, so no match is empty and none is skipped.
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD})"), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
    parsed = F.when(line.rlike(_CSV_LINE), drop_trailing_empty(unquoted))
    # Without a double quote, quoted-CSV and positional splitting agree.
    return F.when(line.contains('"'), parsed).otherwise(positional_fields(line))
