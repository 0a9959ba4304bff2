"""Webhook intake as a stream: verify deliveries as they land and keep events and rejects.

Verification and flattening are stateless, so each micro-batch is handled on
its own in ``foreachBatch``: accepted events go to ``events/batch=<id>`` and
rejected deliveries (with their reason) to ``rejects/batch=<id>``.  A
replayed micro-batch overwrites its own folders, so nothing is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import webhooks
from ledgerlake.streaming.common import batch_ids, file_stream, run_to_completion


def run_intake(spark: SparkSession, source_path: str, keys: dict[str, str], state_dir: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the intake stream until caught up; return all accepted events so far."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = webhooks.verify_deliveries(batch, keys)
        webhooks.flatten_events(accepted).write.mode("overwrite").parquet(f"{state_dir}/events/batch={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{state_dir}/rejects/batch={batch_id}")

    query = (file_stream(spark, source_path, max_files_per_trigger).writeStream
             .option("checkpointLocation", f"{state_dir}/checkpoint").foreachBatch(apply)
             .trigger(availableNow=True).start())
    run_to_completion(query)
    ids = batch_ids(spark, f"{state_dir}/events")
    return spark.read.parquet(*[f"{state_dir}/events/batch={i}" for i in ids])
