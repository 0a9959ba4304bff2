"""Operators for business tables the shared data lacks, checked on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import dashboards as dash
from ledgerlake.operators import records, reference_data as ref
from ledgerlake.plans import finance, sales
from ledgerlake.sources.upload import MissingColumnsError, ingest_upload
from ledgerlake.streaming import subscriptions as subs

D = dt.date(2026, 6, 1)
T = dt.datetime(2026, 6, 1, 12, 0)


def test_latest_fx_rates_keeps_every_currency(spark):
    currencies = spark.createDataFrame([("EUR", "Euro"), ("GBP", "Pound"), ("JPY", "Yen")], "code string, name string")
    rates = spark.createDataFrame([
        ("USD", "EUR", 0.90, D), ("USD", "EUR", 0.92, D + dt.timedelta(days=3)),
        ("USD", "GBP", 0.80, D), ("EUR", "JPY", 160.0, D + dt.timedelta(days=9)),
    ], "base_currency string, target_currency string, rate double, rate_date date")
    out = {r.code: (r.rate, r.rate_date) for r in ref.latest_fx_rates(currencies, rates).collect()}
    assert out == {"EUR": (0.92, D + dt.timedelta(days=3)), "GBP": (0.80, D), "JPY": (None, None)}


def test_registers_rank_per_tenant(spark):
    deps = spark.createDataFrame([("a", 1, "Ops"), ("b", 1, "Sales")], "tenant_id string, id long, name string")
    assets = spark.createDataFrame([
        ("a", 10, 1, "active", D), ("a", 11, 2, "active", D + dt.timedelta(days=1)),
        ("a", 12, 1, "disposed", D), ("b", 13, 1, "active", None),
    ], "tenant_id string, id long, department_id long, status string, purchase_date date")
    out = {r.id: (r.department_name, r["rank"]) for r in ref.fixed_asset_register(assets, deps).collect()}
    assert out == {11: (None, 1), 10: ("Ops", 2), 13: ("Sales", 1)}
    budgets = spark.createDataFrame([
        ("a", 1, "travel", 2026, D, Decimal("100"), Decimal("150"), Decimal("50"), 50.0),
        ("a", 1, "travel", 2026, D, Decimal("100"), Decimal("90"), Decimal("-10"), -10.0),
        ("a", 1, "rent", 2026, D, Decimal("500"), Decimal("400"), Decimal("-100"), -20.0),
    ], "tenant_id string, department_id long, category string, fiscal_year int, period_date date, "
       "budget_amount decimal(18,2), actual_amount decimal(18,2), variance decimal(18,2), variance_pct double")
    var = {r.category: r for r in ref.budget_variance(budgets, deps).collect()}
    assert var["rent"]["rank"] == 1 and var["travel"]["rank"] == 2
    assert var["travel"].variance == Decimal("40.00") and var["travel"].var_pct == 20.0
    assert ref.budget_lines(budgets, deps, fiscal_year=2025).count() == 0


def test_claims_and_leads(spark):
    employees = spark.createDataFrame([("a", 1, "Ada", "Lovelace"), ("a", 2, None, "Hopper")],
                                      "tenant_id string, id long, first_name string, last_name string")
    claims = spark.createDataFrame([
        ("a", 100, 1, "submitted", T, None, None), ("a", 101, 2, "submitted", T + dt.timedelta(hours=1), None, None),
    ], "tenant_id string, id long, employee_id long, status string, submitted_at timestamp, approved_by long, "
       "approved_at timestamp")
    listed = {r.id: (r.employee_name, r["rank"]) for r in ref.expense_claim_list(claims, employees).collect()}
    assert listed == {101: (None, 1), 100: ("Ada Lovelace", 2)}
    decisions = spark.createDataFrame([
        ("a", 100, 1, "approved", 9, T), ("a", 100, 2, "rejected", 8, T + dt.timedelta(hours=2)),
        ("a", 101, 3, None, 8, T), ("a", 999, 4, "approved", 8, T),
    ], "tenant_id string, id long, seq long, status string, actor_id long, changed_at timestamp")
    reviewed = {r.id: r for r in records.review_expense_claims(claims, decisions).collect()}
    assert reviewed[100].status == "rejected" and reviewed[100].approved_by == 9 and reviewed[100].approved_at == T
    assert reviewed[101].status is None
    leads = spark.createDataFrame([
        ("a", 1, "new", "web", 0, None, T, None), ("a", 2, "new", "event", 5, 3, T + dt.timedelta(hours=1), None),
    ], "tenant_id string, id long, status string, source string, score int, assigned_to long, created_at timestamp, "
       "converted_at timestamp")
    assert [r.id for r in ref.lead_list(leads, status="new").orderBy("rank").collect()] == [2, 1]
    changes = spark.createDataFrame([
        ("a", 1, 1, "converted", None, None, T + dt.timedelta(days=1)),
        ("a", 1, 2, "lost", 40, None, T + dt.timedelta(days=2)),
        ("a", 2, 3, None, None, 7, T + dt.timedelta(days=1)),
    ], "tenant_id string, id long, seq long, status string, score int, assigned_to long, changed_at timestamp")
    patched = {r.id: r for r in records.patch_leads(leads, changes).collect()}
    assert patched[1].status == "lost" and patched[1].score == 40
    assert patched[1].converted_at == T + dt.timedelta(days=1)
    assert patched[2].status == "new" and patched[2].assigned_to == 7 and patched[2].converted_at is None


def test_append_defaults_fill_only_nulls(spark):
    rows = spark.createDataFrame([(1, "x", None, 0), (2, "y", "proposal", None)],
                                 "id long, name string, stage string, probability int")
    out = records.append_records("deals", rows, ["id", "tenant_id", "name", "stage", "probability", "created_at"],
                                 tenant_id="t1", as_of=T)
    got = {r.id: (r.tenant_id, r.stage, r.probability, r.created_at) for r in out.collect()}
    assert got == {1: ("t1", "prospect", 0, T), 2: ("t1", "proposal", 50, T)}


def test_bank_postings_are_replay_safe(spark):
    accounts = spark.createDataFrame([("a", 1, Decimal("100.00")), ("a", 2, None)],
                                     "tenant_id string, id long, current_balance decimal(18,2)")
    txns = spark.createDataFrame([(5, "a", 1, Decimal("1.00"), None)],
                                 "id long, tenant_id string, bank_account_id long, amount decimal(18,2), reference string")
    postings = spark.createDataFrame(
        [(1, 5, "a", 1, Decimal("1.00")), (3, 6, "a", 1, Decimal("9.00")), (2, 6, "a", 1, Decimal("-30.00")),
         (4, 7, "a", 1, None), (5, 8, "b", 1, Decimal("1.00")), (6, None, "a", 1, Decimal("1.00")), (7, 9, "a", 2, Decimal("4.00"))],
        "seq long, transaction_id long, tenant_id string, bank_account_id long, amount decimal(18,2)")
    valid, rejected = records.check_bank_postings(postings, accounts)
    assert {r.seq: r.reject_reason for r in rejected.collect()} == {4: "no amount", 5: "unknown account", 6: "no transaction id"}
    posted = records.new_bank_transactions(valid, txns)
    moved = records.move_balances(accounts, posted)
    assert {r.id: (r.current_balance, r.posted, r.posted_amount) for r in moved.collect()} == {
        1: (Decimal("70.00"), 1, Decimal("-30.00")), 2: (None, 1, Decimal("4.00"))}
    again = records.new_bank_transactions(valid, txns.unionByName(posted))
    assert again.count() == 0
    assert {r.id: (r.current_balance, r.posted) for r in records.move_balances(moved, again).collect()} == {
        1: (Decimal("70.00"), 0), 2: (None, 0)}


def test_patched_tables_keep_all_columns_and_can_be_patched_again(spark, tmp_path):
    tables = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    for job, name in ((finance.patch_invoices, "invoices"), (sales.patch_deals, "deals"), (sales.patch_campaigns, "campaigns")):
        out = str(tmp_path / name)
        job(spark, tables, out)
        stored = spark.read.parquet(f"{tables}/{name}.parquet")
        assert set(stored.columns) <= set(spark.read.parquet(f"{out}/{name}").columns)
    changes = spark.createDataFrame([(1, "a", 1, Decimal("0.00"), None)],
                                    "seq long, tenant_id string, campaign_id long, spend decimal(18,2), status string")
    changes = changes.selectExpr("*", *(f"cast(null as long) {c}" for c in ("impressions", "clicks", "conversions", "revenue_attributed")))
    campaign = spark.createDataFrame([("a", 1, "x", "draft", 1, 1, 1, 1, Decimal("5.00"))],
                                     "tenant_id string, id long, name string, status string, impressions long, clicks long, "
                                     "conversions long, revenue_attributed long, spend decimal(18,2)")
    twice = records.patch_campaigns(records.patch_campaigns(campaign, changes), changes).collect()
    assert [(r.name, r.status, r.spend, r.applied) for r in twice] == [("x", "draft", Decimal("0.00"), 1)]


def test_subscriptions_fold_and_routing(spark):
    schema = "seq long, client_id long, tenant_id string, op string, dashboards array<bigint>, role string"
    cmds = spark.createDataFrame([
        (1, 1, "a", "connect", [], "Viewer"), (2, 1, "a", "subscribe", [1, 2], None), (3, 1, "a", "unsubscribe", [2], None),
        (4, 2, "a", "connect", [], None), (5, 3, "a", "connect", [], "Viewer"), (6, 3, "a", "subscribe", [1], None),
        (7, 3, "a", "close", [], None), (8, 4, "b", "connect", [], None), (9, 4, "b", "subscribe", [3], None),
        (10, 4, "b", "close", [], None), (11, 4, "b", "connect", [], None),
    ], schema)
    state = {r.client_id: (r.role, list(r.dashboards)) for r in subs.subscription_state(subs.command_ops(cmds)).collect()}
    assert state == {1: ("Viewer", [1]), 2: (None, []), 4: (None, [])}
    halves = subs.fold_ops(subs.command_ops(cmds.filter("seq <= 5")), subs.command_ops(cmds.filter("seq > 5")))
    assert sorted(map(tuple, subs.subscription_state(halves).collect())) == \
        sorted(map(tuple, subs.subscription_state(subs.command_ops(cmds)).collect()))
    updates = spark.createDataFrame([(100, "a", 1, "kpi"), (101, "a", 2, "kpi"), (102, "a", 2, "alert"),
                                     (103, "b", 3, "kpi")], "update_id long, tenant_id string, dashboard_id bigint, kind string")
    access = spark.createDataFrame([("Viewer", 1)], "role_name string, dashboard_id bigint")
    routed = sorted((r.update_id, r.client_id) for r in
                    subs.route_updates(updates, subs.subscription_state(subs.command_ops(cmds)), access).collect())
    assert routed == [(100, 1), (100, 2), (101, 2), (102, 1), (102, 2), (103, 4)]


def test_upload_ingest_rejects_and_blank_rows(spark, workdir):
    path = os.path.join(workdir, "upload.csv")
    with open(path, "w") as f:
        # Made-up customer rows for this test.
        f.write("customer_id,name,industry,region,plan,status,revenue,signup_date,last_purchase_date\n")
        f.write("1,Acme,Retail,EU,growth,Active,1200.50,2025-01-02,2026-05-01\n")
        f.write(",,,,,,,,\n")
        f.write("x,Bad,Retail,EU,growth,Active,10,2025-01-02,2026-05-01\n")
        f.write("3,Late,Retail,EU,growth,Active,n/a,2025-13-02,\n")
    good, rejects = ingest_upload(spark, path)
    assert [(r.customer_id, r.revenue) for r in good.collect()] == [(1, Decimal("1200.50"))]
    reasons = sorted(r.reject_reason for r in rejects.collect())
    assert reasons == ["bad value in customer_id", "bad value in revenue, signup_date"]
    with open(os.path.join(workdir, "short.csv"), "w") as f:
        f.write("customer_id,name\n1,Acme\n")
    with pytest.raises(MissingColumnsError):
        ingest_upload(spark, os.path.join(workdir, "short.csv"))


def test_dashboard_panels_and_charts(spark):
    snaps = spark.createDataFrame([("a", 1, "revenue", 10.0, "", None, None, None, T),
                                   ("a", 1, "cogs", 4.0, "$4", 1.5, "warn", 5.0, T)],
                                  "tenant_id string, dashboard_id int, key string, raw double, display string, "
                                  "delta double, alert_level string, target double, updated_at timestamp")
    defs = spark.createDataFrame([("a", 1, "revenue", "Revenue", "currency", 1), ("a", 1, "cogs", "Cogs", "currency", 2)],
                                 "tenant_id string, dashboard_id int, key string, label string, unit string, "
                                 "display_order int")
    panel = {r.key: (r.display, r.delta) for r in dash.dashboard_kpis(snaps, defs).collect()}
    assert panel == {"revenue": ("10.0", 0.0), "cogs": ("$4", 1.5)}
    values = spark.createDataFrame([("a", 1, "revenue", D, 1.0), ("a", 1, "revenue", D + dt.timedelta(days=1), 2.0),
                                    ("a", 1, "cogs", D + dt.timedelta(days=1), 3.0)],
                                   "tenant_id string, dashboard_id int, key string, recorded_at date, raw double")
    charts, series, points = dash.chart_points_from_kpi_values(values, defs)
    out = dash.dashboard_charts(charts, series, points).collect()[0]
    assert list(out.labels) == ["2026-06-01", "2026-06-02"]
    assert [(d.label, list(d.data)) for d in out.datasets] == [("revenue", [1.0, 2.0]), ("cogs", [3.0])]
    assert records.list_recent(values.withColumn("id", F.lit(1)).withColumn("created_at", F.lit(T)),
                               "paged").count() == 3
