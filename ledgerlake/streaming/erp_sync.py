"""Streaming ERP sync: keep entity and KPI tables current as documents land.

Each micro-batch of landed documents is merged into the stored tables, whose rows
are split into parts by a hash of their key: a batch reads and rewrites only the
parts that its own rows fall into.  All tables and the batch's number become
current together, so a batch that is repeated after a stop changes nothing twice.

All merges go by (seq, pos) or by fetch time and give the same tables in any
order, so documents that land late still end in the state of one sync over all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import erp_entities as ent
from ledgerlake.operators import erp_sync as sync
from ledgerlake.plans.erp import document_kpis, merged_entity_tables, sync_rejects
from ledgerlake.session import checkpoint_root
from ledgerlake.sources import erp
from ledgerlake.sources.table_set import TableSet
from ledgerlake.streaming.common import file_stream, run_to_completion

ENTITY_TABLES = ("erp_invoices", "erp_purchase_orders", "erp_gl_accounts", "erp_suppliers")
TABLE_KEYS = {**dict.fromkeys(ENTITY_TABLES, ent.ENTITY_KEY), "kpis": ["tenant_id", "dashboard_id", "key", "day"],
              "outcome": ["tenant_id", "provider"]}


def _tables_of(docs: DataFrame, records: DataFrame) -> dict[str, DataFrame]:
    """What the stored tables would hold if ``docs`` were all documents."""
    return merged_entity_tables(records) | {
        "kpis": sync.latest_kpis(document_kpis(docs)), "outcome": sync.sync_outcome_parts(sync.document_stats(docs))}


def _fold(name: str, stored: DataFrame, fresh: DataFrame) -> DataFrame:
    if name in ENTITY_TABLES:
        return ent.fold_versions(stored, fresh, ent.ENTITY_KEY, ent.ENTITY_TABLE_COLUMNS[name], ent.ENTITY_TABLE_MUTABLE[name])
    return (sync.latest_kpis if name == "kpis" else sync.fold_outcome_parts)(stored.unionByName(fresh))


def process_batch(docs: DataFrame, batch_id: int, state_dir: str, parts: int) -> None:
    """Merge one micro-batch of landed documents into the tables below ``state_dir``.

    Documents that can't be parsed and records without an id go to
    ``rejects/batch=<id>``, which a repeated batch overwrites.
    """
    spark = docs.sparkSession
    state = TableSet(spark, f"{state_dir}/tables")
    progress = state.read("progress")
    if progress is not None:
        last_batch, parts = progress.select("batch_id", "parts").first()
        if batch_id <= last_batch:
            return
    checkpoint_root(spark)
    docs = docs.checkpoint()
    records = erp.entity_records(docs).checkpoint()
    sync_rejects(docs, records).write.mode("overwrite").parquet(f"{state_dir}/rejects/batch={batch_id}")
    merged = {}
    for name, fresh in _tables_of(docs, records).items():
        part = F.pmod(F.xxhash64(*TABLE_KEYS[name]), F.lit(parts)).cast("int")
        fresh = fresh.checkpoint()
        touched = {row.part for row in fresh.select(part.alias("part")).distinct().collect()}  # at most ``parts`` numbers
        stored = state.read(name, touched)
        merged[name] = (fresh if stored is None else _fold(name, stored, fresh)).withColumn("part", part)
    state.publish({"progress": spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(parts).alias("parts"))}, parts=merged)


def start_sync(spark: SparkSession, source_path: str, state_dir: str, available_now: bool = True,
               max_files_per_trigger: int | None = None, parts: int = 16):
    """Start the streaming sync from landed documents at ``source_path``.

    ``parts`` is the number of parts of each table; the first batch below
    ``state_dir`` fixes it.  Take as many as keep one part at a few hundred MB.
    """
    stream = file_stream(spark, source_path, max_files_per_trigger, erp.LANDED_DOCUMENT)
    writer = (stream.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint")
              .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, state_dir, parts)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def sync_state(spark: SparkSession, state_dir: str, connections: DataFrame) -> dict[str, DataFrame]:
    """Current outcome, entity tables and KPI tables from the state the stream has written; empty before its first batch."""
    state = TableSet(spark, f"{state_dir}/tables")
    tables = {name: state.read(name) for name in TABLE_KEYS}
    if None in tables.values():
        nothing = spark.createDataFrame([], erp.LANDED_DOCUMENT)
        empty = _tables_of(nothing, erp.entity_records(nothing))
        tables = {name: empty[name] if table is None else table for name, table in tables.items()}
    kpis = tables.pop("kpis")
    return tables | {"outcome": sync.combine_outcome_parts(tables["outcome"], connections),
                     "kpi_definitions": sync.kpi_definitions(kpis), "kpi_values": sync.kpi_values(kpis),
                     "kpi_snapshots": sync.kpi_snapshots(kpis)}


def run_sync(spark: SparkSession, source_path: str, connections: DataFrame, state_dir: str,
             max_files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Run (or resume) the streaming sync until caught up; return the resulting state."""
    run_to_completion(start_sync(spark, source_path, state_dir,
                                 max_files_per_trigger=max_files_per_trigger))
    return sync_state(spark, state_dir, connections)
