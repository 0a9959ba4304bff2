"""An accounting sync that goes on from its stored tables."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from ledgerlake.plans.erp import merged_entity_tables, sync_landed
from ledgerlake.sources.erp import entity_records
from tests.conftest import data_root, rows_of

DOCS = "seq long, tenant_id string, provider string, kind string, fetched_at timestamp, body string"
CONNECTIONS = "id long, tenant_id string, provider string, status string, last_sync_at timestamp, sync_count int"


def at(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day)


def invoice(number: str, balance: int, changed: int) -> dict:
    """An invoice made up for the test."""
    return {"Id": number, "DocNumber": f"N{balance}", "TotalAmt": 50, "Balance": balance, "MetaData": {"LastUpdatedTime": f"2026-01-{changed:02}T08:00:00+08:00"}}


def landed(spark, *documents: tuple):
    return spark.createDataFrame([(seq, "t", "quickbooks", "invoices", at(day), body if isinstance(body, str) else json.dumps({"QueryResponse": {"Invoice": body}}))
                                  for seq, day, body in documents], DOCS)


def test_two_syncs_equal_one(spark, workdir):
    folder = os.path.join(data_root(), "sf0.001")
    docs, connections = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("erp_documents", "data_connections"))
    middle = docs.approxQuantile("seq", [0.5], 0.0)[0]
    sync_landed(docs.filter(F.col("seq") <= middle), connections, workdir)
    state = sync_landed(docs, connections, workdir)
    for name, table in merged_entity_tables(entity_records(docs)).items():
        assert rows_of(state.read(name)) == rows_of(table.select(state.read(name).columns))
    assert state.read("loaded_documents").count() == docs.count()
    assert sync_landed(docs, connections, workdir).commit == state.commit == 2


def test_a_failed_sync_leaves_cursors_alone(spark, workdir):
    connections = spark.createDataFrame([(1, "t", "quickbooks", "active", at(1), 4)], CONNECTIONS)
    state = sync_landed(landed(spark, (1, 5, "{")), connections, workdir)
    assert state.read("data_connections").first()[4:] == (at(1), 4)
    assert state.read("sync_log").first().status == "failed" and state.read("erp_invoices").count() == 0
