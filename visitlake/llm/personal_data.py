"""Personal data in texts: known patterns, and unseen identifiers found by their context.

Addresses and numbers that the patterns find are seeds. The two words before a
seed are its context. A context counts for a kind as far as the identifiers seen
after it are of that kind, and an identifier counts as far as its contexts do;
both are scored in turn on the whole corpus. Contexts that end up almost pure
then mark the identifiers after them that no pattern knows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlake.llm.storage import stored

#: Kinds in order of report. Each pattern finds what its plain form in the comment finds, without trying a run of characters again from its middle.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
#: Anything of ``LEAST`` or more characters that might be an identifier; its context decides.
_OTHER = r"(?<![A-Za-z0-9@._+-])(?:" + "|".join([
    # Groups of digits with spaces, brackets or hyphens between them, six digits or more.
    r"(?=(?:[\x20()-]{0,3}[0-9]){6})\(?[0-9]++(?:[\x20()-]{1,3}+[0-9]{2,}+)++(?:[@._+-]*+[A-Za-z0-9]++)*+",
    # Words joined as in an address, also with the signs spelled out in brackets.
    r"[A-Za-z0-9_+-]++(?:(?:[@.]|\x20?[(\[{](?i:at|dot)[)\]}]\x20?)[A-Za-z0-9_+-]++)++",
    # Unbroken runs with a digit.
    r"(?=[A-Za-z@._+-]{0,40}[0-9])[A-Za-z0-9@._+-]{6,}+",
]) + ")"
LEAST = 6
#: What a text must hold for the pattern to be worth trying.
_HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+", "other": ""}

ROUNDS = 3
#: A context marks new identifiers from this score on, and only with this many different seeds.
PURE, SEEDS = 0.9, 10

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _luhn(digits: Column) -> Column:
    """Whether the digits' check sum is right."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(F.filter(values, lambda v: v.isNotNull()), F.lit(0), lambda a, v: a + v) % 10 == 0


def _holds(kind: Column, value: Column) -> Column:
    """Whether a match of ``kind`` is personal data."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        .when(kind == "card", F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _matches(docs: DataFrame) -> DataFrame:
    """(digest, kind, start, end, value, context) of all matches in the different texts of ``docs``."""
    text, found = F.col("text"), []
    for kind, pattern in [*PATTERNS.items(), ("other", _OTHER)]:
        gaps = F.split(text, pattern, -1)
        tail = F.transform(gaps, lambda g: F.struct(F.length(g).alias("gap"), F.right(g, F.lit(60)).alias("before")))
        hit = text.contains(_HINTS[kind]) & (F.lit(kind in ("email", "other")) | text.rlike("[0-9]"))
        found.append(F.when(hit, F.struct(F.lit(kind).alias("kind"), F.arrays_zip(tail.alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values")).alias("parts"))))
    rows = docs.where("text is not null").select(F.md5("text").alias("digest"), F.explode(F.array(*found)).alias("x"))
    rows = stored(rows.where(F.size("x.parts") > 1).select("digest", "x.*").dropDuplicates(["digest", "kind"]), "matches")
    parts = rows.select("digest", "kind", F.posexplode("parts").alias("at", "part")).select("digest", "kind", "at", "part.gaps.*", F.col("part.values").alias("value"))
    end = F.sum(F.col("gap") + F.coalesce(F.length("value"), F.lit(0))).over(Window.partitionBy("digest", "kind").orderBy("at"))
    context = F.lower(F.regexp_extract("before", r"(\S+\s+\S+)\s*[^\w\s]*$", 1))
    spans = parts.withColumn("end", end).where(F.col("value").isNotNull() & ((F.col("kind") != "other") | (F.length("value") >= LEAST)))
    return spans.select("digest", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value", context.alias("context"))


def _discovered(spans: DataFrame) -> DataFrame:
    """Spans of kind ``other`` whose context is almost pure for a kind, as spans of that kind."""
    by_start = Window.partitionBy("digest").orderBy("start", "end")
    known = F.col("kind") != "other"
    before = F.max(F.when(known, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(known, F.col("start"))).over(by_start.rowsBetween(0, Window.unboundedFollowing))
    free = ~(F.coalesce(before > F.col("start"), F.lit(False)) | F.coalesce(after < F.col("end"), F.lit(False)))
    seen = stored(spans.withColumn("free", free).where((known | F.col("free")) & (F.col("context") != "")).drop("free"), "contexts")

    links = seen.select("context", "value", "kind").distinct()
    totals = links.groupBy("context").agg(F.countDistinct("value").alias("total"))
    seeds = links.where("kind != 'other'").groupBy("context", "kind").agg(F.count("*").alias("seeds")).where(F.col("seeds") >= SEEDS)
    patterns = stored(seeds.join(totals, "context").withColumn("score", F.col("seeds") / (F.col("total") + 1)), "patterns")
    others = links.where("kind = 'other'").select("context", "value")
    scored = patterns
    for _ in range(ROUNDS):
        values = others.join(scored.select("context", "kind", "score"), "context").groupBy("value", "kind").agg(F.max("score").alias("score"))
        gained = others.join(values, "value").groupBy("context", "kind").agg(F.sum("score").alias("gained"))
        scored = patterns.drop("score").join(gained, ["context", "kind"], "left")
        scored = scored.withColumn("score", (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / (F.col("total") + 1))
    # New identifiers alone must not carry a context: seeds are half of what it shows.
    pure = scored.where((F.col("score") >= PURE) & (2 * F.col("seeds") >= F.col("total")))
    best = pure.groupBy("context").agg(F.max_by("kind", "score").alias("kind"))
    return seen.where("kind = 'other'").drop("kind").join(best, "context").select("digest", "kind", "start", "end")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(digest, spans): the personal data of each different text that has any, by the MD5 of the text.

    ``spans`` has structs (rank, kind, start, end, known) in order of kind and
    start. Positions count characters from 0, and the end is not included.
    ``known`` tells matches of the patterns from identifiers found by context.
    Null texts have none. Copies of a text count once.
    """
    spans = stored(_matches(docs.select("text")).where((F.col("kind") == "other") | _holds(F.col("kind"), F.col("value"))), "spans")
    known = spans.where("kind != 'other'").select("digest", "kind", "start", "end", F.lit(True).alias("known"))
    spans = known.union(_discovered(spans).withColumn("known", F.lit(False)))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("rank")
    return stored(spans.groupBy("digest").agg(F.array_sort(F.collect_list(F.struct(rank, "kind", "start", "end", "known"))).alias("spans")), "personal")


def with_spans(docs: DataFrame) -> DataFrame:
    """(row, spans): every row of ``docs`` as a struct without its text, and the personal data of that or an empty list."""
    found = find_personal_data(docs)
    rows = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), F.md5("text").alias("digest")).join(found, "digest", "left")
    return rows.select("row", F.coalesce("spans", F.expr(f"cast(array() as {found.schema['spans'].dataType.simpleString()})")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]`` in place of each piece of personal data.

    Where pieces overlap, the earliest names the whole. ``n_chars``, if there is
    such a column, is counted anew for changed texts. Null texts stay null.
    """
    by_start = Window.partitionBy("digest").orderBy("start", "end")
    spans = find_personal_data(docs).select("digest", F.inline("spans"))
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("apart", (F.col("start") >= F.coalesce(reached, F.lit(0))).cast("int")).withColumn("piece", F.sum("apart").over(by_start))
    pieces = spans.groupBy("digest", "piece").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", "start").alias("kind"))
    pieces = stored(pieces.groupBy("digest").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("pieces")), "pieces")

    rows = docs.select(F.struct("*").alias("row"), F.md5("text").alias("digest")).join(pieces, "digest", "left")
    text = F.col("row.text")

    def replaced(piece: Column, at: Column) -> Column:
        begin = F.when(at == 0, 0).otherwise(F.try_element_at("pieces", at).end)
        return F.concat(F.substring(text, begin + 1, piece.start - begin), F.lit("["), F.upper(piece.kind), F.lit("]"))

    masked = F.concat(F.array_join(F.transform("pieces", replaced), ""), F.substring(text, F.element_at("pieces", -1).end + 1, F.length(text)))
    row = F.col("row").withField("text", F.coalesce(masked, text))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.when(F.col("pieces").isNull(), F.col("row.n_chars")).otherwise(F.length(masked).cast(docs.schema["n_chars"].dataType)))
    return rows.select(row.alias("row")).select("row.*")
