"""Streaming counterparts of the batch loads, counts and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitlake.catalogs import USERS, VISITS, Catalog, Column
from visitlake.functions.text import drop_trailing_cr, strip_controls
from visitlake.functions.values import visit_time, window_start
from visitlake.operators import joins
from visitlake.operators.records import (
    apply_changes_in_any_order,
    change_precedence_columns,
    trimmed,
    with_key,
)
from visitlake.sources.lines import VISIT_FIELDS, classify_lines, parse_lines
from visitlake.tables import Warehouse, latest_record_per_key

LINE_SCHEMA = "file_name string, line_no bigint, line string"
CHANGE_SCHEMA = (
    "change_id bigint, user_id string, first_name string, last_name string, age string, gender string, "
    "batch_no int, received_at timestamp"
)

COUNTRY_COUNTS = Catalog(
    name="stream_country_counts", key="country", columns=(Column("visit_count", "stats", "visit_count", "bigint"),)
)
USERS_LIVE = Catalog(
    name="users_live",
    key="key",
    columns=USERS.columns
    + tuple(Column(n, "meta", n, "int") for n in change_precedence_columns(USERS.value_columns)),
)
VISITS_LIVE = Catalog(
    name="visits_live",
    key="key",
    columns=VISITS.columns + (Column("file_name", "meta", "file_name"), Column("visit_id", "meta", "visit_id")),
    split_points=VISITS.split_points,
)


def _reader(spark: SparkSession, schema: str, pattern: str, files_per_trigger: int | None):
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader


def line_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_trigger: int | None = None
) -> DataFrame:
    """Visit or profile lines arriving as Parquet files in ``folder``.

    Only file names matching ``pattern`` are read. The schema is fixed, never
    inferred; one carriage return is removed from each line.
    """
    lines = _reader(spark, LINE_SCHEMA, pattern, files_per_trigger).parquet(folder)
    return lines.select("file_name", "line_no", drop_trailing_cr("line").alias("line"))


def change_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_trigger: int | None = None
) -> DataFrame:
    """Profile change records arriving as Parquet files in ``folder``."""
    return _reader(spark, CHANGE_SCHEMA, pattern, files_per_trigger).parquet(folder)


def _start(stream, checkpoint: str, once: bool) -> StreamingQuery:
    writer = stream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _upsert_changed(warehouse: Warehouse, catalog: Catalog, batch: DataFrame, keys: list[str]) -> None:
    """Upsert the groups a stateful micro-batch updated.

    The micro-batch is kept in memory while it is checked and written, so the
    stateful plan behind it runs once; a micro-batch that changed nothing
    (one Spark runs only to move the watermark) publishes no new version.
    """
    batch.persist()
    try:
        if not batch.isEmpty():
            warehouse.upsert(catalog, batch, keys=keys)
    finally:
        batch.unpersist()


def country_counts(lines: DataFrame, warehouse: Warehouse, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running accepted-line counts per verbatim country value.

    The aggregation state lives in the checkpoint; each micro-batch's updated
    totals replace the stored ones, so a replayed micro-batch is harmless.
    """
    warehouse.create(COUNTRY_COUNTS)
    counts = parse_lines(lines, VISIT_FIELDS).groupBy("country").agg(F.count(F.lit(1)).alias("visit_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _upsert_changed(warehouse, COUNTRY_COUNTS, batch, [COUNTRY_COUNTS.key])

    stream = counts.writeStream.outputMode("update").foreachBatch(publish)
    return _start(stream, checkpoint, once)


def daily_page_counts(lines: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Visit counts per (day of visit time, page) from kept records, in parts.

    Records are accepted, trimmed and validly timed; a record more than 24
    hours before its file's window start is too late and is dropped. Each
    micro-batch writes its own counts to ``output`` (``batch_id=N``), replaced
    whole if it is replayed, so nothing is lost or counted twice in whatever
    order files arrive. ``read_daily_page_counts`` adds the parts up.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        records = trimmed(parse_lines(batch, VISIT_FIELDS), list(VISIT_FIELDS))
        start = window_start("file_name")
        timed = records.select("page", visit_time("timestamp").alias("visit_time"), start.alias("_start")).where("visit_time is not null")
        kept = timed.where(F.col("_start").isNull() | (F.col("visit_time") >= F.col("_start") - F.expr("INTERVAL 24 HOURS")))
        counts = kept.groupBy(F.to_date("visit_time").alias("visit_date"), "page").agg(F.count(F.lit(1)).alias("visit_count"))
        latest = batch.select(start.alias("latest_window")).agg(F.max("latest_window").alias("latest_window"))
        parts = counts.withColumn("latest_window", F.lit(None).cast(latest.schema["latest_window"].dataType))
        windows = latest.select(F.lit(None).cast("date").alias("visit_date"), F.lit(None).cast("string").alias("page"), F.lit(0).cast("bigint").alias("visit_count"), "latest_window")
        parts.unionByName(windows).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return _start(lines.writeStream.foreachBatch(write), checkpoint, once)


def read_daily_page_counts(spark: SparkSession, output: str) -> DataFrame:
    """(visit_date, page, visit_count, settled) over all parts that ``daily_page_counts`` has written.

    A day is settled once a file has arrived whose window starts two or more
    days after it. Files without a window date can still add to it.
    """
    parts = spark.read.parquet(output)
    latest = F.lit(parts.agg(F.max("latest_window")).first()[0]).cast("date")
    counts = parts.where("visit_date is not null").groupBy("visit_date", "page").agg(F.sum("visit_count").alias("visit_count"))
    settled = F.coalesce(latest >= F.date_add("visit_date", 2), F.lit(False))
    return counts.select("visit_date", "page", "visit_count", settled.alias("settled"))


def enrich_stream(
    lines: DataFrame, users: DataFrame, output: str, checkpoint: str, once: bool = True, broadcast_max_rows: int = 500_000
) -> StreamingQuery:
    """Append enriched records for every accepted line whose user has a profile.

    The users table is fixed for the run. Each micro-batch is joined with the
    checked broadcast, or with the salted shuffle join when users are too many,
    and written to its own folder under ``output`` (``batch_id=N``), replaced
    whole if the micro-batch is replayed, so restarts neither lose nor repeat
    rows.
    """
    broadcastable = joins.fits_broadcast(users, broadcast_max_rows)
    carry = ["file_name", "line_no", "visit_id"]

    def write(batch: DataFrame, batch_id: int) -> None:
        records = with_key(trimmed(parse_lines(batch, VISIT_FIELDS), list(VISIT_FIELDS)), VISITS)
        if broadcastable:
            enriched = joins.enrich_broadcast(records, users, carry=carry)
        else:
            enriched = joins.enrich_shuffle(records, users, carry=carry)
        out = enriched.select("file_name", "line_no", "key", "visit_id", "page", *USERS.value_columns)
        out.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    stream = lines.writeStream.foreachBatch(write)
    return _start(stream, checkpoint, once)


def read_enriched_stream(spark: SparkSession, output: str) -> DataFrame:
    """All rows ``enrich_stream`` has written, without the batch folder column."""
    return spark.read.parquet(output).drop("batch_id")


def ingest_visit_files(
    lines: DataFrame, warehouse: Warehouse, quarantine: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Upsert arriving export files into the visits table.

    Rejected lines go to ``quarantine`` in one folder per micro-batch, rewritten
    whole if the micro-batch is replayed. Per key the later file wins by name,
    then the greatest visit_id, then the greatest value. ``visits_live``
    remembers the file and visit that supplied each row, so a micro-batch may
    hold many files or part of one, in any order. Rows that other jobs load into
    the visits table stay, unless a file has their key.
    """
    warehouse.create(VISITS)
    warehouse.create(VISITS_LIVE)
    columns = VISITS_LIVE.value_columns

    def publish(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch, VISIT_FIELDS)
        rejected = classified.where(~F.col("is_header") & ~F.col("accepted")).select(
            "file_name", "line_no", "line", F.col("field_count").cast("int").alias("field_count")
        )
        rejected.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        records = with_key(trimmed(parse_lines(batch, VISIT_FIELDS), list(VISIT_FIELDS)), VISITS).select("key", *columns)
        order = ["file_name", "visit_id", "page"]
        records = latest_record_per_key(records, "key", columns, order)
        both = warehouse.read(VISITS_LIVE.name).unionByName(records).repartitionByRange("key")
        live = latest_record_per_key(both, "key", columns, order)
        live = warehouse.publish(VISITS_LIVE, live, ranged=True)
        warehouse.upsert(VISITS, live.join(records.select("key"), "key", "left_semi"))

    stream = lines.writeStream.foreachBatch(publish)
    return _start(stream, checkpoint, once)


def profile_changes_upsert(changes: DataFrame, warehouse: Warehouse, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Apply change records to the users table per micro-batch, in any order.

    ``users_live`` must hold the loaded users (see ``start_users_live``). There
    each value remembers the batch that supplied it, so a change from an older
    batch arriving late cannot overwrite a newer one. Changed users are then
    written to the users table.
    """
    warehouse.create(USERS)
    warehouse.require(USERS_LIVE.name)

    def publish(batch: DataFrame, batch_id: int) -> None:
        current = warehouse.read(USERS_LIVE.name)
        live = warehouse.publish(USERS_LIVE, apply_changes_in_any_order(current, batch))
        changed = batch.select(strip_controls("user_id").alias("key")).distinct()
        warehouse.upsert(USERS, live.join(changed, "key", "left_semi"))

    stream = changes.writeStream.foreachBatch(publish)
    return _start(stream, checkpoint, once)


def start_users_live(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Create ``users_live`` from a users table, with no change applied yet."""
    warehouse.create(USERS_LIVE)
    rows = users.select(
        "key", *USERS.value_columns, *[F.lit(None).cast("int").alias(n) for n in change_precedence_columns(USERS.value_columns)]
    )
    return warehouse.publish(USERS_LIVE, rows)
