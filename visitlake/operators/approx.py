"""Approximate answers with stated error, for fast dashboards.

Each uses a mergeable sketch aggregated partially in every task, so the
final merge handles one small sketch per task instead of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str, column: str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count of ``column`` per ``group``.

    ``rsd`` is the relative standard deviation; 0.01 keeps estimates well inside
    5% of the exact value, and small counts are exact.
    """
    return df.groupBy(group).agg(F.approx_count_distinct(column, rsd).alias(name))


def approx_quantiles(df: DataFrame, column: str, probabilities: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Quantiles of ``column`` with rank error at most ``1 / accuracy`` of the rows."""
    probs = list(probabilities)
    values = df.agg(F.percentile_approx(column, probs, accuracy).alias("_v"))
    exploded = values.select(
        F.posexplode(F.col("_v")).alias("_i", column)
    )
    lookup = F.array(*[F.lit(p) for p in probs])
    return exploded.select(F.element_at(lookup, F.col("_i") + 1).cast("double").alias("quantile"), F.col(column).cast("bigint"))


def approx_top(df: DataFrame, column: str, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """Most frequent values of ``column`` with estimated counts.

    A frequent-items sketch tracking ``tracked`` items bounds each count's
    error by about ``3.5 / tracked`` of the rows. Ranked by count descending,
    then value ascending.
    """
    top = df.agg(F.expr(f"approx_top_k(`{column}`, {int(k)}, {int(tracked)})").alias("_top"))
    items = top.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias(column), F.col("_t.count").cast("bigint").alias("visit_count")
    )
    ordered = [F.desc("visit_count"), F.asc(column)]
    return items.select(F.row_number().over(Window.orderBy(*ordered)).cast("int").alias("rank"), column, "visit_count")
