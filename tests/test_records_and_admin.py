"""Generic record operators, sign-up rules and the dashboard catalog on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import admin, dashboards as dash, records

T = dt.datetime(2026, 6, 1, 12, 0)


def test_lookup_search_and_patch(spark):
    table = spark.createDataFrame([
        ("a", 1, "Alpha GmbH", "open", Decimal("5.00"), 1, T),
        ("a", 2, "Beta", "OPEN", Decimal("9.00"), 0, T),
        ("b", 1, None, "gmbh-pending", None, 2, T),
    ], "tenant_id string, id long, name string, status string, spend decimal(18,2), clicks int, updated_at timestamp")
    keys = spark.createDataFrame([("a", 1), ("a", 1), ("b", 9)], "tenant_id string, id long")
    assert [(r.tenant_id, r.id) for r in records.lookup_by_id(table, keys).collect()] == [("a", 1)]
    found = records.search_sort_page(table, search="GMBH", sort=[F.col("id").asc()])
    assert sorted((r.tenant_id, r.id) for r in found.collect()) == [("a", 1), ("b", 1)]
    changes = spark.createDataFrame([
        ("a", 1, 2, Decimal("7.50"), None, T + dt.timedelta(hours=2)),
        ("a", 1, 1, Decimal("6.00"), 4, T + dt.timedelta(hours=1)),
        ("a", 7, 3, Decimal("1.00"), 1, T),
    ], "tenant_id string, id long, seq long, spend decimal(18,2), clicks int, changed_at timestamp")
    out = {(r.tenant_id, r.id): r for r in records.patch_records(table, changes, ["spend", "clicks"]).collect()}
    assert (out[("a", 1)].spend, out[("a", 1)].clicks) == (Decimal("7.50"), 4)
    assert out[("a", 1)].updated_at == T + dt.timedelta(hours=2)
    assert out[("a", 2)].spend == Decimal("9.00") and len(out) == 3


def test_notifications_read_keeps_first_time(spark):
    notes = spark.createDataFrame([("a", 1, False, None), ("a", 2, False, None)],
                                  "tenant_id string, id long, is_read boolean, read_at timestamp")
    reads = spark.createDataFrame([("a", 1, T + dt.timedelta(hours=1)), ("a", 1, T)],
                                  "tenant_id string, id long, changed_at timestamp")
    out = {r.id: (r.is_read, r.read_at) for r in records.mark_notifications_read(notes, reads).collect()}
    assert out == {1: (True, T), 2: (False, None)}


def test_sign_up_rules(spark):
    users = spark.createDataFrame([(1, " Taken@Example.com ")], "id long, email string")
    tenants = spark.createDataFrame([("t2", "active"), ("t1", "active"), ("t0", "suspended")],
                                    "id string, status string")
    # Made-up sign-up requests for this test.
    signups = spark.createDataFrame([
        (10, "  Ada   King Lovelace ", "ADA@example.com", True),
        (11, "Ada Again", "ada@EXAMPLE.com", True),
        (12, "No Terms", "x@example.com", False),
        (13, "   ", "y@example.com", True),
        (14, "Taken", "taken@example.com", True),
        (15, "Solo", "solo@example.com", True),
        (16, "No Mail", None, True),
    ], "request_id long, name string, email string, accepted_terms boolean")
    created, rejected = admin.register_users(users, signups, tenants)
    made = {r.request_id: (r.email, r.first_name, r.last_name, r.tenant_id, r.role_name) for r in created.collect()}
    assert made == {10: ("ada@example.com", "Ada", "  King Lovelace", "t1", "Analyst"),
                    15: ("solo@example.com", "Solo", "", "t1", "Analyst")}
    reasons = {r.request_id: r.reject_reason for r in rejected.collect()}
    assert reasons == {11: "duplicate request", 12: "terms not accepted", 13: "name missing",
                       14: "email already registered", 16: "email missing"}


def test_catalog_counts_roles_and_alerts(spark):
    dashboards = spark.createDataFrame([
        (1, "P&L", 1, 1, "Daily", True), (2, "Cash", 1, 2, "Weekly", True), (3, "Old", 2, 3, "Daily", False),
    ], "id long, name string, category_id long, display_order int, refresh_cycle string, is_active boolean")
    categories = spark.createDataFrame([(1, "Finance", 1, "#111111"), (2, "Archive", 2, "#222222"),
                                        (3, "Empty", 3, "#333333")],
                                       "id long, name string, display_order int, color string")
    roles = spark.createDataFrame([(1, "Admin"), (2, "Viewer"), (3, "Nobody")], "id long, name string")
    access = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, 1)], "role_id long, dashboard_id long")
    defs = spark.createDataFrame([("a", 1, "revenue"), ("a", 1, "cogs"), ("b", 1, "revenue")], "tenant_id string, dashboard_id long, key string")
    charts = spark.createDataFrame([(10, 1, False)], "id long, dashboard_id long, is_active boolean")
    cat = {r.id: r for r in dash.dashboard_catalog(dashboards, categories, access, roles, defs, charts).collect()}
    assert set(cat) == {1, 2} and cat[1].total == 2
    assert (cat[1].kpi_count, cat[1].chart_count, list(cat[1].roles)) == (2, 1, ["Admin", "Viewer"])
    viewer_only = dash.dashboard_catalog(dashboards, categories, access, roles, defs, charts, role=2)
    assert [r.id for r in viewer_only.collect()] == [1]
    counts = {r.name: r.dashboard_count for r in dash.category_dashboard_counts(categories, dashboards).collect()}
    assert counts == {"Finance": 2, "Archive": 0, "Empty": 0}
    grants = {r.role_name: (r.grants, list(r.dashboards)) for r in
              dash.role_dashboard_access(roles, access, dashboards).collect()}
    assert grants == {"Admin": (3, ["Cash", "P&L"]), "Viewer": (1, ["P&L"]), "Nobody": (0, [])}
    notes = spark.createDataFrame([("a", i, 1, "alert", T + dt.timedelta(minutes=i)) for i in range(60)],
                                  "tenant_id string, id long, dashboard_id long, type string, created_at timestamp")
    alerts = dash.dashboard_alerts(notes)
    assert alerts.count() == 20 and alerts.agg(F.min("id")).first()[0] == 40
    with pytest.raises(ValueError, match="at most 50"):
        dash.notification_feed(notes, dashboards, limit=80)
    feed = dash.notification_feed(notes, dashboards, limit=50)
    assert feed.count() == 50 and {r.dashboard_name for r in feed.collect()} == {"P&L"}


def test_incremental_kpi_folds_and_ordered_lists(spark):
    from ledgerlake.operators import erp_sync as sync

    d = dt.date(2026, 6, 1)
    stored = spark.createDataFrame([("a", 1, "revenue", d, 1.0, "$1", "xero"), ("a", 1, "cogs", d, 2.0, "$2", "xero")],
                                   "tenant_id string, dashboard_id int, key string, recorded_at date, raw double, "
                                   "display string, source string")
    newer = spark.createDataFrame([("a", 1, "revenue", d, 5.0, "$5", "quickbooks")], stored.schema)
    merged = {r.key: r.raw for r in sync.merge_kpi_values(stored, newer).collect()}
    assert merged == {"revenue": 5.0, "cogs": 2.0}
    snaps = spark.createDataFrame([("a", 1, "revenue", 1.0), ("a", 1, "cogs", 2.0), ("a", 2, "equity", 3.0)],
                                  "tenant_id string, dashboard_id int, key string, raw double")
    fresh = spark.createDataFrame([("a", 1, "revenue", 9.0)], snaps.schema)
    out = sorted((r.dashboard_id, r.key, r.raw) for r in sync.replace_snapshots(snaps, fresh).collect())
    assert out == [(1, "revenue", 9.0), (2, "equity", 3.0)]
    campaigns = spark.createDataFrame([("a", 1, dt.date(2026, 1, 1)), ("a", 2, dt.date(2026, 3, 1)),
                                       ("a", 3, None)], "tenant_id string, id long, start_date date")
    ranked = {r.id: r["rank"] for r in records.list_ordered(campaigns, [("start_date", False)]).collect()}
    assert ranked == {2: 1, 1: 2, 3: 3}
