"""Streams equal their batch results, across several micro-batches and after a restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import erp_sync as sync
from ledgerlake.plans import erp as erp_jobs
from ledgerlake.sources import erp
from ledgerlake.streaming import activity, erp_sync, live
from tests.conftest import rows_of


def test_hourly_kpis_stream_equals_batch_after_restart(spark, sf01, workdir):
    src = spark.read.parquet(os.path.join(sf01, "bank_transactions.parquet"))
    times = sorted(r.created_at for r in src.select("created_at").collect())
    cut = times[len(times) // 2]
    landing = f"{workdir}/landing"
    # Rows land in event-time order (within the feed's promised lateness): older half first.
    src.filter(F.col("created_at") < F.lit(cut)).repartition(3).write.parquet(landing)
    state = f"{workdir}/hourly"
    first = live.run_rollup(spark, landing, state)
    assert first.count() > 0
    # New rows land in the same folder; the stream resumes from its checkpoint.
    src.filter(F.col("created_at") >= F.lit(cut)).repartition(2).write.mode("append").parquet(landing)
    streamed = live.run_rollup(spark, landing, state)
    batch = live.hourly_tenant_kpis(src, None)
    cols = ["tenant_id", "hour", "revenue", "transactions"]
    assert rows_of(streamed.select(*cols)) == rows_of(batch.select(*cols))
    exact = batch.join(src.groupBy("tenant_id", F.window("created_at", "1 hour").start.alias("hour")).agg(
        F.count_distinct("created_by").alias("exact")), ["tenant_id", "hour"])
    for r in exact.collect():
        assert abs(r.active_users - r.exact) <= max(1, 0.05 * r.exact)


def test_activity_landing_keeps_each_event_once_across_restarts(spark, sf01, workdir):
    logs = spark.read.parquet(os.path.join(sf01, "audit_logs.parquet"))
    landing = f"{workdir}/logs"
    logs.repartition(2).write.parquet(landing)
    out_dir = f"{workdir}/landed"
    activity.run_landing(spark, landing, out_dir)
    logs.limit(200).write.mode("append").parquet(landing)    # redelivered copies, landing later
    landed = activity.run_landing(spark, landing, out_dir, max_files_per_trigger=1)
    again = activity.run_landing(spark, landing, out_dir)     # restart: nothing new, nothing twice
    want = logs.dropDuplicates(["id"]).count()
    assert landed.count() == want and again.count() == want
    assert landed.select("id").distinct().count() == want
    keys = {r.action_key for r in landed.select("action_key").distinct().collect()}
    assert all(k is None or k == k.strip().lower() for k in keys)


def test_streaming_sync_equals_batch_sync(spark, sf01, workdir):
    docs = spark.read.parquet(os.path.join(sf01, "erp_documents.parquet"))
    connections = spark.read.parquet(os.path.join(sf01, "data_connections.parquet"))
    seqs = sorted(r.seq for r in docs.select("seq").collect())
    third = len(seqs) // 3
    landing = f"{workdir}/docs"
    # The newest third lands first, so the older documents arrive late.
    docs.filter(F.col("seq") >= seqs[2 * third]).write.parquet(landing)
    state = f"{workdir}/sync"
    erp_sync.run_sync(spark, landing, connections, state)
    docs.filter(F.col("seq") < seqs[third]).write.mode("append").parquet(landing)
    docs.filter((F.col("seq") >= seqs[third]) & (F.col("seq") < seqs[2 * third])).repartition(2) \
        .write.mode("append").parquet(landing)
    result = erp_sync.run_sync(spark, landing, connections, state, max_files_per_trigger=1)
    assert rows_of(result["outcome"]) == rows_of(sync.sync_outcome(docs, connections))
    batch_tables = erp_jobs.merged_entity_tables(erp.entity_records(docs))
    for name in erp_sync.ENTITY_TABLES:
        cols = [c for c in batch_tables[name].columns if c != "loads"]
        assert rows_of(result[name].select(*cols)) == rows_of(batch_tables[name].select(*cols)), name
    kpis = erp_jobs.document_kpis(docs.distinct()).checkpoint()
    for name, table in (("kpi_definitions", sync.kpi_definitions(kpis)), ("kpi_values", sync.kpi_values(kpis)),
                        ("kpi_snapshots", sync.kpi_snapshots(kpis))):
        assert rows_of(result[name]) == rows_of(table), name


def test_users_of_many_hours_count_once_in_a_period(spark):
    # Each of 60,000 made-up users acts in two hours of one week.
    rows = spark.range(120_000).selectExpr("'t' tenant_id", "timestamp'2026-03-02' + make_dt_interval(0, cast(id % 50 as int)) created_at",
                                           "cast(1 as decimal(18,2)) amount", "id % 60000 created_by")
    periods = live.period_kpis(live.hourly_tenant_kpis(rows, None)).collect()
    assert sorted((r.cycle, str(r.period_start), r.revenue, r.transactions) for r in periods) == [
        ("month", "2026-03-01", 120_000, 120_000), ("quarter", "2026-01-01", 120_000, 120_000), ("week", "2026-03-02", 120_000, 120_000)]
    assert all(abs(r.active_users - 60_000) <= 3_000 for r in periods)


@pytest.mark.parametrize("as_of", ["2026-07-01 00:00:00"])
def test_live_charts_zero_fill(spark, sf01, workdir, as_of):
    src = spark.read.parquet(os.path.join(sf01, "bank_transactions.parquet"))
    hourly = live.hourly_tenant_kpis(src, None)
    chart = live.hourly_revenue_chart(hourly, as_of)
    per_tenant = chart.groupBy("tenant_id").count().collect()
    assert all(r["count"] == 12 for r in per_tenant)
    labels = sorted({r.label for r in chart.select("label").collect()})
    assert labels == [f"{h:02d}:00" for h in range(12, 24)]


def test_webhook_intake_stream_equals_batch(spark, sf01, workdir):
    from ledgerlake.operators import webhooks
    from ledgerlake.streaming import webhooks as webhook_stream

    # A made-up verifier key: deliveries signed with other keys are rejected, which is what is compared.
    keys = {"quickbooks": "made-up-key", "xero": "made-up-key"}
    deliveries = spark.read.parquet(os.path.join(sf01, "erp_notifications.parquet"))
    signed = deliveries.withColumn("signature", webhooks.hmac_sha256_base64(F.col("body"), "made-up-key"))
    landing = f"{workdir}/hooks"
    signed.filter("seq % 2 = 0").write.parquet(landing)
    state = f"{workdir}/intake"
    webhook_stream.run_intake(spark, landing, keys, state)
    signed.filter("seq % 2 = 1").write.mode("append").parquet(landing)
    events = webhook_stream.run_intake(spark, landing, keys, state)
    accepted, _ = webhooks.verify_deliveries(signed, keys)
    assert rows_of(events) == rows_of(webhooks.flatten_events(accepted))
