"""Jobs that keep what they can't load, and reports cut before copies are removed."""

from __future__ import annotations

import datetime as dt
import os

from ledgerlake.operators import usage
from ledgerlake.plans import erp
from ledgerlake.sources.erp import LANDED_DOCUMENT
from ledgerlake.sources.upload import load_upload
from tests.conftest import rows_of


def test_documents_and_records_that_cannot_be_loaded_are_kept(spark, workdir):
    day = dt.datetime(2026, 1, 1)
    # Made-up documents: one is cut off, one holds an invoice without an id.
    spark.createDataFrame([(1, "t", "quickbooks", "invoices", day, '[{"Id": "a"}, {"Balance": 3}]'), (2, "t", "quickbooks", "invoices", day, '[{"Id"')],
                          LANDED_DOCUMENT).write.parquet(f"{workdir}/erp_documents.parquet")
    assert erp.erp_entity_records(spark, workdir, f"{workdir}/records").count() == 2
    assert rows_of(spark.read.parquet(f"{workdir}/records/rejects").select("seq", "reject_reason")) == [(2, "body is not valid JSON")]
    assert [r.external_id for r in erp.normalize_invoices(spark, workdir, f"{workdir}/invoices").collect()] == ["a"]
    rejected = spark.read.parquet(f"{workdir}/invoices/rejects").select("seq", "pos", "reject_reason").collect()
    assert [(r.seq, r.pos) for r in rejected] == [(1, 1)] and rejected[0].reject_reason


def test_upload_rejects_are_kept(spark, workdir):
    with open(os.path.join(workdir, "upload.csv"), "w") as f:
        f.write("id,day\n1,2026-01-01\nx,2026-01-02\n,\n")
    rows = load_upload(spark, f"{workdir}/upload.csv", workdir, {"id": "bigint", "day": "date"})
    assert [r.id for r in rows.collect()] == [1]
    assert rows_of(spark.read.parquet(f"{workdir}/rejects")) == [("x", "2026-01-02", "bad value in id")]


def test_copies_take_no_place_among_the_latest(spark):
    at = dt.datetime(2026, 1, 1)
    logs = spark.createDataFrame([(i // 5, "t", i // 5, "login", at + dt.timedelta(hours=i // 10)) for i in range(100)],
                                 "id long, tenant_id string, user_id long, action string, created_at timestamp")
    users = spark.createDataFrame([], "id long, email string, first_name string, last_name string, role_name string, tenant_id string")
    latest = usage.activity_log_latest(logs, users, 3)
    assert [(r["rank"], r.id) for r in latest.orderBy("rank").collect()] == [(1, 19), (2, 18), (3, 17)]
    page = usage.recent_records(logs, ["tenant_id", "id", "created_at"], page=2, page_size=4)
    assert [(r["rank"], r.id) for r in page.orderBy("rank").collect()] == [(5, 15), (6, 14), (7, 13), (8, 12)]
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2  # each task keeps its own best rows before the shuffle
