"""Live clients that reconnect, deliveries whose ids overlap, sign-ups after a rejected one, and extreme amounts."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.functions.numbers import lenient_money
from ledgerlake.operators import admin
from ledgerlake.streaming import subscriptions as live


def test_only_commands_of_a_connection_count(spark):
    rows = [(1, "never", "subscribe", [7]), (2, "back", "connect", None), (3, "back", "close", None), (4, "back", "subscribe", [7]), (5, "back", "connect", None),
            (6, "back", "subscribe", [8]), (7, "again", "connect", None), (8, "again", "subscribe", [1]), (9, "again", "connect", None), (10, "gone", "connect", None),
            (11, "gone", "close", None), (12, "gone", "subscribe", [1])]
    commands = spark.createDataFrame([(seq, client, "t", op, None, boards) for seq, client, op, boards in rows],
                                     "seq long, client_id string, tenant_id string, op string, role string, dashboards array<long>")
    halves = [live.command_ops(commands.filter(part)) for part in ("seq % 2 = 0", "seq % 2 = 1")]
    for ops in (live.command_ops(commands), live.fold_ops(*halves)):
        assert {r.client_id: r.dashboards for r in live.subscription_state(ops).collect()} == {"back": [8], "again": []}


def test_role_and_subscriptions_end_with_the_connection(spark):
    commands = spark.createDataFrame([
        (1, "c", "t", "connect", "Admin", None), (2, "c", "t", "subscribe", None, [7]), (3, "c", "t", "close", None, None),
        (4, "c", "t", "connect", None, None), (5, "d", "t", "connect", None, None), (6, "d", "t", "set_role", "Viewer", None),
    ], "seq long, client_id string, tenant_id string, op string, role string, dashboards array<long>")
    state = {r.client_id: (r.role, r.dashboards) for r in live.subscription_state(live.command_ops(commands)).collect()}
    assert state == {"c": (None, []), "d": ("Viewer", [])}


def test_an_alert_and_an_update_with_one_id_are_both_delivered(spark):
    updates = spark.createDataFrame([(5, "t", 7, "kpi"), (5, "t", 7, "alert")], "update_id long, tenant_id string, dashboard_id long, kind string")
    clients = spark.createDataFrame([("c", "t", None, [7])], "client_id string, tenant_id string, role string, dashboards array<long>")
    access = spark.createDataFrame([("Admin", 7)], "role_name string, dashboard_id long")
    assert {r.kind for r in live.route_updates(updates, clients, access).collect()} == {"kpi", "alert"}


def test_addressed_updates_equal_a_plain_match(spark):
    # Made-up clients over three blocks of numbers, with and without roles and subscriptions.
    clients = [(1 + i * 977, "ab"[i % 2], ("Admin", "Viewer", None)[i % 3], [d for d in range(4) if (i >> d) & 1]) for i in range(80)]
    updates = [(i, "abc"[i % 3], i % 5, "alert" if i % 7 == 0 else "kpi") for i in range(40)]
    may_see = {("Admin", 0), ("Admin", 1), ("Admin", 4), ("Viewer", 1)}
    frames = (spark.createDataFrame(updates + updates[:5], "update_id long, tenant_id string, dashboard_id long, kind string"),
              spark.createDataFrame(clients, "client_id long, tenant_id string, role string, dashboards array<long>"),
              spark.createDataFrame(sorted(may_see), "role_name string, dashboard_id long"))
    want = {(u, c) for u, tenant, board, kind in updates for c, home, role, boards in clients
            if tenant == home and (kind == "alert" or ((not boards or board in boards) and (role is None or (role, board) in may_see)))}
    addressed = live.address_updates(*frames).checkpoint()
    assert sorted((r.update_id, r.number) for r in live.client_numbers(addressed).collect()) == sorted(want)
    assert sum(r.client_count for r in addressed.collect()) == len(want) and addressed.count() <= 3 * len(updates)
    assert {(r.update_id, r.client_id) for r in live.route_updates(*frames).collect()} == want


def test_an_incomplete_signup_does_not_block_a_later_one(spark):
    # Invented sign-ups.
    users = spark.createDataFrame([], "email string")
    tenants = spark.createDataFrame([("t", "active")], "id string, status string")
    signups = spark.createDataFrame([(1, " ", "a@example.com", True), (2, "Ann", "A@example.com", True), (3, "Ann", "a@example.com", True)],
                                    "request_id long, name string, email string, accepted_terms boolean")
    created, rejected = admin.register_users(users, signups, tenants)
    assert [r.request_id for r in created.collect()] == [2]
    assert {r.request_id: r.reject_reason for r in rejected.collect()} == {1: "name missing", 3: "duplicate request"}


def test_an_amount_too_large_for_money_is_null(spark):
    rows = spark.createDataFrame([("1e20",), ("1,234.5",)], "amount string").select(lenient_money(F.col("amount")).cast("string").alias("m"))
    assert [r.m for r in rows.collect()] == [None, "1234.50"]
