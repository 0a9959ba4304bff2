"""Sales jobs over the deal and user tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import deals as d
from ledgerlake.operators import records
from ledgerlake.session import checkpoint_root, scratch_path
from ledgerlake.sources.sinks import append_rows, write_version
from ledgerlake.sources.tables import read_table


def deal_stage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return d.stage_summary(read_table(spark, tables_dir, "deals"))


def deal_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return d.stage_velocity(read_table(spark, tables_dir, "deals"))


def win_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return d.win_loss(read_table(spark, tables_dir, "deals"))


def region_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return d.region_monthly_revenue(read_table(spark, tables_dir, "deals"))


def deal_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return d.deal_list(read_table(spark, tables_dir, "deals"), read_table(spark, tables_dir, "users"))


def deal_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return d.deal_with_history(read_table(spark, tables_dir, "deals"), read_table(spark, tables_dir, "users"))


def patch_deals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stored deal change requests; write new deal and history versions and the rejects."""
    out_dir = out_dir or scratch_path(spark, "patch_deals")
    deals = read_table(spark, tables_dir, "deals")
    valid, rejected = d.deal_changes(read_table(spark, tables_dir, "record_changes"), deals)
    checkpoint_root(spark)
    # The parsed changes feed three writes; parse and match them once.
    state, history = d.apply_deal_changes(deals, valid.checkpoint())
    append_rows(rejected, f"{out_dir}/deal_change_rejects")
    write_version(history, f"{out_dir}/deal_history")
    return spark.read.parquet(write_version(state, f"{out_dir}/deals")).select(
        "id", "tenant_id", "stage", "amount", "probability", "close_date", "updated_at", "added")


def patch_campaigns(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stored metric changes to the campaigns and write them as a new version."""
    out_dir = out_dir or scratch_path(spark, "patch_campaigns")
    patched = records.patch_campaigns(read_table(spark, tables_dir, "campaigns"), read_table(spark, tables_dir, "campaign_changes"))
    return spark.read.parquet(write_version(patched, f"{out_dir}/campaigns")).select(
        "id", "tenant_id", "status", "spend", "impressions", "clicks", "conversions", "revenue_attributed", "applied")
