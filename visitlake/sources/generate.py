"""Synthetic visit and profile export lines of any size, for load tests.

Rows are drawn from ``spark.range`` with hash-based choices, so the output
depends only on the parameters and the seed, never on partitioning, and any
size is generated in parallel. The output is a line table (header first), the
same shape the parsers and loaders take.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Value domains of generated visits.
PAGES = ["/", "/home", "/help", "/about", "/products", "/pricing", "/contact", "/hr", "/blog"]
COUNTRIES = ["BE", "DZ", "ES", "FR", "UK", "USA"]

# Invented names for generated profiles.
FIRST_NAMES_F = ["Alix", "Bérénice", "Camille", "Dalia", "Elsa", "Fanny", "Gaëlle", "Hélène", "Iris", "Joëlle"]
FIRST_NAMES_M = ["Anatole", "Basile", "Côme", "Denis", "Émile", "Fabien", "Gaspard", "Hugo", "Ilan", "Jérôme"]
LAST_NAMES = ["Aubert", "Le Bihan", "Caron", "Dufresne", "Estève", "Faure", "Guérin", "Hamon", "Ibarra", "Joly"]

SECONDS_IN_2025 = 365 * 24 * 3600


def _draw(seed: int, field: str, modulus: int) -> Column:
    """A uniform integer in [0, modulus) fixed by seed, field and row id."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), F.col("id")), F.lit(modulus))


def _pick(values: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def _with_header(spark: SparkSession, body: DataFrame, header: str, file_name: str) -> DataFrame:
    head = spark.range(1).select(F.lit(file_name).alias("file_name"), F.lit(1).cast("bigint").alias("line_no"), F.lit(header).alias("line"))
    return head.unionByName(body)


def generate_visits(spark: SparkSession, n: int = 10_000, n_users: int = 500, seed: int = 42) -> DataFrame:
    """Visit export lines: sequential padded ids, uniform user, page, country
    and second of 2025."""
    file_name = f"generated/visits_20250101_{seed}.csv"
    seconds = _draw(seed, "second", SECONDS_IN_2025)
    start = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    ts = F.replace((start + F.make_dt_interval(secs=seconds)).cast("string"), F.lit(" "), F.lit("T"))
    fields = [
        F.format_string("%05d", F.col("id")),
        F.format_string("%04d", _draw(seed, "user", n_users) + 1),
        _pick(PAGES, _draw(seed, "page", len(PAGES))),
        _pick(COUNTRIES, _draw(seed, "country", len(COUNTRIES))),
        ts,
    ]
    body = spark.range(1, n + 1).select(
        F.lit(file_name).alias("file_name"), (F.col("id") + 1).alias("line_no"), F.concat_ws(",", *fields).alias("line")
    )
    return _with_header(spark, body, "visit_id,user_id,page,country,timestamp", file_name)


def generate_users(spark: SparkSession, n: int = 500, seed: int = 42) -> DataFrame:
    """Profile export lines: padded ids, gender M or F, a first name matching
    the gender, a last name and an age from 18 to 75."""
    file_name = f"generated/users_full_20250101_{seed}.csv"
    female = _draw(seed, "gender", 2) == 0
    first = F.when(
        female, _pick(FIRST_NAMES_F, _draw(seed, "first", len(FIRST_NAMES_F)))
    ).otherwise(_pick(FIRST_NAMES_M, _draw(seed, "first", len(FIRST_NAMES_M))))
    fields = [
        F.format_string("%04d", F.col("id")),
        first,
        _pick(LAST_NAMES, _draw(seed, "last", len(LAST_NAMES))),
        (_draw(seed, "age", 58) + 18).cast("string"),
        F.when(female, F.lit("F")).otherwise(F.lit("M")),
    ]
    body = spark.range(1, n + 1).select(
        F.lit(file_name).alias("file_name"), (F.col("id") + 1).alias("line_no"), F.concat_ws(",", *fields).alias("line")
    )
    return _with_header(spark, body, "user_id,first_name,last_name,age,gender", file_name)
