"""Streaming jobs run over the stored tables as their landing folders.

Each job runs its stream with ``availableNow`` until it has caught up with
the source, then reads the resulting table.  ``work_dir`` holds the stream's
checkpoint and output; run again with the same ``work_dir`` to resume.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import scratch_path
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming import activity, erp_sync, live

LIVE_AS_OF = "2026-07-01 00:00:00"


def _path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def live_kpis(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Hourly revenue, transactions and active users per tenant with the change against the previous hour."""
    hourly = live.run_rollup(spark, _path(tables_dir, "bank_transactions"),
                             work_dir or scratch_path(spark, "live_kpis"))
    return live.with_change(hourly)


def live_kpi_periods(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The same KPIs per calendar week, month and quarter, from the hours that the stream has stored."""
    hourly = live.run_rollup(spark, _path(tables_dir, "bank_transactions"),
                             work_dir or scratch_path(spark, "live_kpi_periods"))
    return live.with_change(live.period_kpis(hourly), ("tenant_id", "cycle"), "period_start")


def live_hourly_revenue(spark: SparkSession, tables_dir: str, as_of: str = LIVE_AS_OF,
                        work_dir: str | None = None) -> DataFrame:
    """Per-tenant revenue chart of the 12 hours before ``as_of``."""
    hourly = live.run_rollup(spark, _path(tables_dir, "bank_transactions"),
                             work_dir or scratch_path(spark, "live_hourly_revenue"),
                             since=live.chart_span(as_of)[0])
    return live.hourly_revenue_chart(hourly, as_of)


def live_category_revenue(spark: SparkSession, tables_dir: str, as_of: str = LIVE_AS_OF,
                          work_dir: str | None = None) -> DataFrame:
    """Per-tenant revenue by category over the 12 hours before ``as_of``."""
    hourly = live.run_rollup(spark, _path(tables_dir, "bank_transactions"),
                             work_dir or scratch_path(spark, "live_category_revenue"),
                             rollup=live.hourly_category_revenue, keys=("tenant_id", "hour", "category"),
                             since=live.chart_span(as_of)[0])
    return live.category_revenue(hourly, as_of)


def activity_log_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Land the activity log as a clean table, each event once."""
    return activity.run_landing(spark, _path(tables_dir, "audit_logs"), work_dir or scratch_path(spark, "activity"))


def erp_streaming_sync(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the streaming ERP sync over the landed documents and return the per-(tenant, provider) outcome."""
    connections = read_table(spark, tables_dir, "data_connections")
    state = erp_sync.run_sync(spark, _path(tables_dir, "erp_documents"), connections,
                              work_dir or scratch_path(spark, "erp_streaming_sync"))
    return state["outcome"]
