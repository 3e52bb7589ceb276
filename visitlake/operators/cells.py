"""Reshaping between wide rows, long-form cells, sparse rows and families."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.catalogs import Catalog

CELL_TYPE = "array<struct<family:string,qualifier:string,value:string>>"


def to_cells(table: DataFrame, catalog: Catalog) -> DataFrame:
    """One ``(key, family, qualifier, value)`` row per non-null column value.

    Empty strings are values and give a row; nulls give none.
    """
    families = F.create_map(*[x for c in catalog.columns for x in (F.lit(c.qualifier), F.lit(c.family))])
    long = table.unpivot(
        ids=[catalog.key],
        values=[c.qualifier for c in catalog.columns],
        variableColumnName="qualifier",
        valueColumnName="value",
    )
    return long.where(F.col("value").isNotNull()).select(
        catalog.key, families[F.col("qualifier")].alias("family"), "qualifier", "value"
    )


def to_sparse_rows(table: DataFrame, catalog: Catalog) -> DataFrame:
    """One row per key holding its non-null cells, ordered by family then qualifier."""
    ordered = sorted(catalog.columns, key=lambda c: (c.family.encode(), c.qualifier.encode()))
    cells = F.array(
        *[
            F.struct(F.lit(c.family).alias("family"), F.lit(c.qualifier).alias("qualifier"), F.col(c.qualifier).alias("value"))
            for c in ordered
        ]
    )
    return table.select(catalog.key, F.filter(cells, lambda cell: cell["value"].isNotNull()).alias("cells"))


def from_cells(cells: DataFrame, catalog: Catalog) -> DataFrame:
    """Gather cells into one row per key; a missing cell is null.

    Cells are unique per key and qualifier; should one repeat, the greatest
    value is kept so the result does not depend on row order.
    """
    return cells.groupBy(catalog.key).agg(
        *[F.max(F.when(F.col("qualifier") == c.qualifier, F.col("value"))).alias(c.qualifier) for c in catalog.columns]
    )


def group_families(table: DataFrame, catalog: Catalog) -> DataFrame:
    """Nest each family's columns into one struct named after the family."""
    families: dict[str, list[str]] = {}
    for c in catalog.columns:
        families.setdefault(c.family, []).append(c.qualifier)
    return table.select(
        catalog.key, *[F.struct(*[F.col(q) for q in cols]).alias(fam) for fam, cols in families.items()]
    )
