"""What jobs cost, read from Spark's event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_EVENT = """
`Event` string, `Stage IDs` array<int>, `Properties` map<string, string>,
`Stage Info` struct<`Stage ID`: int, `Stage Attempt ID`: int, `Accumulables`: array<struct<`Name`: string, `Value`: string>>>
"""
_WRITTEN = "internal.metrics.shuffle.write.bytesWritten"


def own_event_log(spark: SparkSession) -> str | None:
    """Pattern of this application's event log files; None if it keeps no log that can be read as text."""
    conf = spark.sparkContext.getConf()
    compressed = conf.get("spark.eventLog.compress", "true") == "true"
    if conf.get("spark.eventLog.enabled", "false") != "true" or compressed:
        return None
    return f"{conf.get('spark.eventLog.dir', '/tmp/spark-events').rstrip('/')}/*{spark.sparkContext.applicationId}*"


def shuffle_bytes(spark: SparkSession, log: str, label: str) -> DataFrame:
    """(label, shuffle_bytes): bytes that jobs wrote for shuffles, by the value of their local property ``label``.

    ``log`` is a path or pattern of uncompressed event logs. Stages that still run
    when the log is read are missing.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(log).where(F.col("value").rlike("SparkListener(JobStart|StageCompleted)"))
    events = lines.select(F.from_json("value", _EVENT).alias("e")).select("e.*")
    labels = events.select(F.explode("Stage IDs").alias("stage"), F.col("Properties")[label].alias("label")).where("label IS NOT NULL").distinct()
    metrics = events.where("Event = 'SparkListenerStageCompleted'").select(
        F.col("Stage Info.Stage ID").alias("stage"), F.inline(F.filter("Stage Info.Accumulables", lambda m: m.Name == _WRITTEN)).alias("name", "bytes")
    )
    return metrics.join(labels, "stage").groupBy("label").agg(F.sum(F.col("bytes").cast("bigint")).alias("shuffle_bytes"))
