"""Keyed Parquet tables in the Spark catalog, published as whole versions.

Each write goes to a new folder; the table is then pointed at it with
``ALTER TABLE ... SET LOCATION``, a single catalog update. Readers see either
the old version or the new one, never a mix, and a failed write leaves the old
version in place. Upserts read the current version and write the merged rows
to the next one, since Parquet cannot update rows in place. The last few old
versions are kept, so DataFrames analysed against them stay readable; older ones
are removed by the ``Warehouse`` object that wrote them. One writer per table at a
time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.catalogs import Catalog
from visitlake.functions.values import range_id
from visitlake.operators.layout import file_stats, move_rows
from visitlake.session import unique_dir

#: Superseded versions of a table that stay readable.
KEPT_VERSIONS = 3

#: Keeps files of narrow rows near a few hundred megabytes. Keys repeat much text, which zstd packs a third smaller than snappy.
WRITE_OPTIONS = {"maxRecordsPerFile": "10000000", "compression": "zstd"}


class TableMissing(RuntimeError):
    """The table a load or read names does not exist."""


class Warehouse:
    """A database of keyed tables rooted at one shared folder.

    ``write_options`` are Parquet writer options for every version written, such
    as ``compression`` or ``maxRecordsPerFile``.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "web_site", write_options: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.write_options = WRITE_OPTIONS | (write_options or {})
        self._written: dict[str, list[str]] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}'")

    @classmethod
    def scratch(cls, spark: SparkSession, name: str = "web_site") -> Warehouse:
        """A new, empty warehouse under the shared folder, with its own database."""
        root = unique_dir(spark, "warehouse")
        return cls(spark, root, database=f"{name}_{root.rsplit('-', 1)[-1]}")

    # -- names and metadata -------------------------------------------------

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def require(self, table: str) -> None:
        if not self.exists(table):
            raise TableMissing(f"table {self.database}.{table} does not exist")

    def read(self, table: str) -> DataFrame:
        self.require(table)
        return self.spark.table(self.qualified(table))

    def location(self, table: str) -> str:
        row = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}").where(
            F.col("col_name") == "Location"
        ).first()
        return row["data_type"]

    def _new_version(self, table: str) -> str:
        return f"{self.root}/{table}/v-{uuid.uuid4().hex}"

    # -- creating and publishing ---------------------------------------------

    def create(self, catalog: Catalog) -> None:
        """Create the table empty if it is absent.

        The first version's folder does not exist yet, which reads as empty.
        """
        if self.exists(catalog.name):
            return
        location = self._new_version(catalog.name)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(catalog.name)} ({catalog.ddl()}) "
            f"USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{location}'"
        )

    def empty(self, catalog: Catalog) -> None:
        """Create the table, or switch it to a new, empty version."""
        if not self.exists(catalog.name):
            self.create(catalog)
            return
        self._switch(catalog.name, self._new_version(catalog.name))

    def _switch(self, table: str, location: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(self.qualified(table))

    def _remove_superseded(self, table: str) -> None:
        """Remove the versions that this object wrote, but for the current one and the last few before it."""
        written = self._written[table]
        while len(written) > KEPT_VERSIONS + 1:
            self._delete(written.pop(0))

    def forget_superseded(self, table: str) -> list[str]:
        """Remove every old version that this object wrote; returns the folders of others that are still there."""
        current = self.location(table)
        for location in [v for v in self._written.get(table, []) if not current.endswith(v.split(":", 1)[-1])]:
            self._delete(location)
            self._written[table].remove(location)
        folder = F.regexp_extract("path", r"^(.*/v-[0-9a-f]{32})/", 1).alias("folder")
        found = [r["folder"] for r in file_stats(self.spark, f"{self.root}/{table}").select(folder).distinct().collect()]
        return sorted(v for v in found if v.rsplit("/", 1)[-1] != current.rstrip("/").rsplit("/", 1)[-1])

    def _delete(self, written: str) -> None:
        """Remove a version that this object wrote."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(written)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def _largest_file(self, location: str) -> tuple[int, int]:
        """Bytes and rows of the largest file of a version."""
        largest = file_stats(self.spark, location).agg(F.max(F.struct("length", "path"))).first()[0]
        return (largest["length"], self.spark.read.parquet(largest["path"]).count()) if largest else (0, 0)

    def publish(
        self, catalog: Catalog, rows: DataFrame, *, sort: bool = True, ranged: bool = False, max_file_bytes: int | None = None
    ) -> DataFrame:
        """Write ``rows`` as the table's next version and switch the table to it.

        With ``sort`` the rows are range-partitioned and sorted by key, so each
        file holds one contiguous key interval and Parquet statistics let key,
        prefix and range filters skip files and row groups. If the catalog has
        split points, no file holds keys of two of their ranges. ``ranged`` says
        the rows are already range-partitioned by key and only need sorting.
        With ``max_file_bytes`` a version with a larger file is staged again in
        smaller ones before the table is switched; only a file of one row may exceed it.
        """
        self.require(catalog.name)
        stored = rows.select(*catalog.stored_columns)
        if sort:
            if not ranged:
                key, parts = catalog.stored_key, catalog.stored_parts
                stored = move_rows(stored, lambda light, by: light.repartitionByRange(by), key, parts, catalog.key_sep)
            if catalog.split_points:
                stored = stored.withColumn("_range", range_id(catalog.stored_key, catalog.split_points))
            stored = stored.sortWithinPartitions(*["_range"] * bool(catalog.split_points), catalog.stored_key)
        writer = stored.write.mode("errorifexists").options(**self.write_options)
        if "_range" in stored.columns:
            writer = writer.partitionBy("_range")
        location = self._new_version(catalog.name)
        writer.parquet(location)
        size, count = self._largest_file(location) if max_file_bytes else (0, 0)
        while max_file_bytes and size > max_file_bytes and count > 1:
            self._delete(location)
            location = self._new_version(catalog.name)
            writer.option("maxRecordsPerFile", max(1, int(0.8 * count * max_file_bytes / size))).parquet(location)
            before, (size, count) = size, self._largest_file(location)
            if size > 0.9 * before:
                self._delete(location)
                raise ValueError(f"files of {catalog.name} cannot be kept within {max_file_bytes} bytes")
        self._switch(catalog.name, location)
        self._written.setdefault(catalog.name, []).append(location)
        self._remove_superseded(catalog.name)
        return self.read(catalog.name)

    def upsert(
        self, catalog: Catalog, batch: DataFrame, keys: list[str] | None = None, max_file_bytes: int | None = None, *, ranged: bool = False
    ) -> DataFrame:
        """Merge one row per key into the table and publish the result.

        New keys are inserted; for stored keys each non-null supplied value
        replaces the stored one and a null keeps it. A row whose values are all
        null after the merge is not stored. ``keys`` overrides the catalog key
        for tables identified by several columns. ``ranged`` says that the batch is
        already range-partitioned by key, so an empty table takes it without another shuffle.
        """
        keys = keys or [catalog.stored_key]
        columns = [c for c in catalog.stored_columns if c not in keys]
        current = self.read(catalog.name)
        if not current.inputFiles():
            return self.publish(catalog, batch.dropna(how="all", subset=columns), ranged=ranged, max_file_bytes=max_file_bytes)
        merged = merge_ranged(current, batch.select(*catalog.stored_columns), keys, columns)
        return self.publish(catalog, merged, ranged=keys == [catalog.stored_key], max_file_bytes=max_file_bytes)


def merge_ranged(current: DataFrame, batch: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Column-wise upsert of ``batch`` (one row per key) over ``current`` with
    one shuffle.

    Both sides are range-partitioned by key together; each key's stored and
    supplied rows then meet in one task, where the supplied non-null value
    wins per column. The output stays range-partitioned, ready to be written
    sorted.
    """
    both = current.select(*keys, *columns, F.lit(0).alias("_src")).unionByName(
        batch.select(*keys, *columns, F.lit(1).alias("_src"))
    )
    ranged = both.repartitionByRange(*[F.col(k) for k in keys])
    merged = ranged.groupBy(*keys).agg(
        *[
            F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("_src"), F.col(c).alias("v"))))["v"].alias(c)
            for c in columns
        ]
    )
    return merged.dropna(how="all", subset=columns)


def latest_per_key(rows: DataFrame, key: str, columns: list[str], order: list[Column | str]) -> DataFrame:
    """Collapse rows sharing a key, column by column.

    Each column takes its non-null value from the row that is greatest in
    ``order``, then the greatest value itself; a key whose every value is null
    gives no row. Partial aggregation runs before the shuffle.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    picked = rows.groupBy(key).agg(
        *[
            F.max(F.when(F.col(c).isNotNull(), F.struct(*order_cols, F.col(c).alias("v"))))["v"].alias(c)
            for c in columns
        ]
    )
    return picked.dropna(how="all", subset=columns)


def latest_record_per_key(rows: DataFrame, key: str, columns: list[str], order: list[Column | str]) -> DataFrame:
    """Keep, per key, the whole row that is greatest in ``order`` and then in
    ``columns``; one struct aggregate, partially computed before the shuffle."""
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)], *[F.col(c) for c in columns])
    best = rows.groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(key, *[F.col("_best")[c].alias(c) for c in columns])
