"""Continuous landing of the activity (audit) log into a clean, partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.streaming.common import file_stream, run_to_completion

ACTIVITY_COLUMNS = ["id", "tenant_id", "user_id", "action", "action_key", "entity_type", "entity_id", "created_at"]


def clean_activity(logs: DataFrame, lateness: str | None = "5 days 5 minutes") -> DataFrame:
    """Each event once, with ``action_key`` (trimmed, lower-case action) for grouping.

    On a stream, repeated deliveries are removed by id with state kept for
    ``lateness`` of event time; a copy arriving after that is older than the
    watermark and is dropped as late, which only ever drops copies because
    first deliveries arrive within ``lateness``.  Events without a time keep
    their dedupe state for good.
    """
    rows = logs.select("id", "tenant_id", "user_id", "action", "entity_type", "entity_id",
                       F.col("created_at").cast("timestamp").alias("created_at"))
    if logs.isStreaming and lateness:
        rows = rows.withWatermark("created_at", lateness).dropDuplicates(["id", "created_at"])
    else:
        rows = rows.dropDuplicates(["id"])
    return rows.withColumn("action_key", F.lower(F.trim("action"))).select(*ACTIVITY_COLUMNS)


def land_activity(spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the landing stream: append clean events to ``table_path``, partitioned by event date."""
    stream = (clean_activity(file_stream(spark, source_path, max_files_per_trigger))
              .withColumn("event_date", F.to_date("created_at"))
              # One writer per date: each micro-batch adds one file per date it touches, not one per task.
              .repartition("event_date"))
    writer = (stream.writeStream.format("parquet").outputMode("append").partitionBy("event_date")
              .option("checkpointLocation", checkpoint_path).option("path", table_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_landing(spark: SparkSession, source_path: str, work_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the landing stream until caught up and return the landed table."""
    table = f"{work_dir}/activity"
    run_to_completion(land_activity(spark, source_path, table, f"{work_dir}/checkpoint",
                                    max_files_per_trigger=max_files_per_trigger))
    return spark.read.parquet(table).select(*ACTIVITY_COLUMNS)


ACTIVITY_LOG_STREAM_SQL = """
SELECT DISTINCT id, tenant_id, user_id, action, lower(trim(action)) AS action_key, entity_type, entity_id, created_at
FROM audit_logs
"""
