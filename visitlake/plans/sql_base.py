"""Reference SQL (DuckDB dialect) for checking the jobs on small tables.

Each job that has one states its expected result as plain SQL over the raw
input tables, registered as views under their names. These shared common
table expressions restate the rules independently of the Spark code:
one trailing carriage return removed, headers dropped, positional splitting
with trailing empty fields discarded, U+0000..U+0020 stripped by loaders, one
row per key with the greatest visit_id's values, and profile precedence by
export date then file name.
"""

VISIT_RECORDS_CTE = r"""
v_lines AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM visit_lines
),
v_split AS (
  SELECT file_name, line_no, line,
         starts_with(line, 'visit_id') AS is_header,
         CASE WHEN starts_with(line, 'visit_id') THEN NULL
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields
  FROM v_lines
),
v_records AS (
  SELECT file_name, line_no, fields[1] AS visit_id, fields[2] AS user_id, fields[3] AS page,
         fields[4] AS country, fields[5] AS "timestamp"
  FROM v_split WHERE len(fields) = 5
)"""

STRIP = "regexp_replace({0}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _strip(col: str) -> str:
    return STRIP.format(col)


VISITS_CTE = VISIT_RECORDS_CTE + rf""",
v_trimmed AS (
  SELECT file_name, line_no, {_strip('visit_id')} AS visit_id, {_strip('user_id')} AS user_id,
         {_strip('page')} AS page, {_strip('country')} AS country, {_strip('"timestamp"')} AS "timestamp"
  FROM v_records
),
v_keyed AS (
  SELECT *, country || '#' || user_id || '#' || "timestamp" AS key FROM v_trimmed
),
visits AS (
  SELECT key, user_id, page, country, "timestamp" FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY visit_id DESC, page DESC) AS rn FROM v_keyed
  ) WHERE rn = 1
)"""

VISIT_TIME = (
    "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?Z?') "
    "THEN try_cast(regexp_replace(regexp_replace({0}, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END"
)


def visit_time(col: str) -> str:
    """SQL reading a time text under the visit-time rule, null when invalid."""
    return VISIT_TIME.format(col)


PROFILE_RECORDS_CTE = r"""
p_lines AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM profile_lines
),
p_split AS (
  SELECT file_name, line_no, line,
         CASE WHEN starts_with(line, 'user_id') THEN NULL
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields
  FROM p_lines
),
p_records AS (
  SELECT file_name, line_no, fields[1] AS user_id, fields[2] AS first_name, fields[3] AS last_name,
         fields[4] AS age, fields[5] AS gender
  FROM p_split WHERE len(fields) = 5
)"""

USERS_CTE = PROFILE_RECORDS_CTE + rf""",
p_trimmed AS (
  SELECT {_strip('user_id')} AS key, {_strip('first_name')} AS first_name, {_strip('last_name')} AS last_name,
         {_strip('age')} AS age, {_strip('gender')} AS gender,
         coalesce(strftime(try_strptime(regexp_extract(regexp_extract(file_name, '[^/]*$'), 'users_(?:full|delta)_([0-9]{{8}})', 1), '%Y%m%d'), '%Y%m%d'), '')
           || '|' || file_name AS batch
  FROM p_records
),
p_latest AS (SELECT key, max(batch) AS batch FROM p_trimmed GROUP BY key),
users AS (
  SELECT t.key, max(first_name) AS first_name, max(last_name) AS last_name, max(age) AS age, max(gender) AS gender
  FROM p_trimmed t JOIN p_latest l ON t.key = l.key AND t.batch = l.batch
  GROUP BY t.key
)"""

ENRICHED_CTE = (
    VISITS_CTE
    + ","
    + USERS_CTE
    + """,
enriched AS (
  SELECT v.key, v.user_id, v.page, v.country, v."timestamp", u.first_name, u.last_name, u.age, u.gender
  FROM visits v JOIN users u ON v.user_id = u.key
)"""
)


def with_ctes(ctes: str, body: str) -> str:
    """A statement made of common table expressions and a final query."""
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


# Quoted-CSV splitting: a field is either enclosed in double quotes (doubled
# quotes inside) or free of commas and quotes; a line that does not parse is
# rejected. Enclosing quotes are removed, trailing empty fields dropped.
_CSV_FIELD = '"(?:[^"]|"")*"|[^,"]*'


def csv_fields(line: str) -> str:
    """SQL splitting a quoted-CSV line; null when a quote is unbalanced or misplaced."""
    raw = (
        f"list_transform(regexp_extract_all(',' || {line}, ',({_CSV_FIELD})', 1), "
        "lambda f: CASE WHEN starts_with(f, '\"') THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END)"
    )
    valid = f"regexp_full_match({line}, '(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*')"
    keep = (
        f"CASE WHEN list_bool_or(list_transform({raw}, lambda x: x <> '')) "
        f"THEN len({raw}) - list_position(list_reverse(list_transform({raw}, lambda x: x <> '')), true) + 1 ELSE 0 END"
    )
    return f"CASE WHEN {valid} THEN list_slice({raw}, 1, {keep}) END"


VISITS_CSV_CTE = VISITS_CTE.replace(
    """CASE WHEN starts_with(line, 'visit_id') THEN NULL
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields""",
    f"CASE WHEN starts_with(line, 'visit_id') THEN NULL ELSE {csv_fields('line')} END AS fields",
)

USERS_CSV_CTE = USERS_CTE.replace(
    """CASE WHEN starts_with(line, 'user_id') THEN NULL
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields""",
    f"CASE WHEN starts_with(line, 'user_id') THEN NULL ELSE {csv_fields('line')} END AS fields",
)
