"""Change merges equal applying the changes one by one, in any batching."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from ledgerlake.operators import deals as deal_ops
from ledgerlake.operators import invoices as inv_ops

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
CHANGE_SCHEMA = ("seq long, tenant_id string, entity string, record_id long, action string, actor_id long, "
                 "changed_at timestamp, body string")


def _t(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def _naive(t: dt.datetime) -> dt.datetime:
    """A UTC time as Spark returns it to Python (naive, in the pinned UTC process zone)."""
    return t.replace(tzinfo=None)


def _apply_invoice_changes_one_by_one(invoices, changes):
    state = {(r["tenant_id"], r["id"]): dict(r, applied=0) for r in invoices}
    for c in sorted(changes, key=lambda c: c["seq"]):
        key = (c["tenant_id"], c["record_id"])
        if c["entity"] != "invoices" or c["action"] != "update" or key not in state:
            continue
        try:
            body = json.loads(c["body"])
        except (TypeError, ValueError):
            continue
        if not isinstance(body, dict):
            continue
        row = state[key]
        row["applied"] += 1
        if body.get("status") is not None:
            row["status"] = str(body["status"])
        if body.get("dispute_status") is not None:
            row["dispute_status"] = str(body["dispute_status"])
        if body.get("paid_date") is not None:
            try:
                row["paid_date"] = dt.date.fromisoformat(str(body["paid_date"]))
            except ValueError:
                pass
    return sorted((r["id"], r["tenant_id"], r["status"], r["paid_date"], r["dispute_status"], r["applied"])
                  for r in state.values())


def test_invoice_patches_equal_sequential_application(spark):
    invoices = [
        {"id": 1, "tenant_id": "a", "status": "open", "paid_date": None, "dispute_status": None},
        {"id": 2, "tenant_id": "a", "status": "open", "paid_date": None, "dispute_status": "none"},
        {"id": 3, "tenant_id": "b", "status": "paid", "paid_date": dt.date(2026, 1, 2), "dispute_status": None},
    ]
    changes = [
        (1, "a", "invoices", 1, "update", 7, _t(5), '{"status": "paid", "paid_date": "2026-02-01"}'),
        (2, "a", "invoices", 1, "update", 7, _t(1), '{"status": null, "dispute_status": "open"}'),
        (3, "a", "invoices", 1, "update", 7, _t(2), '{"paid_date": "2026-13-45"}'),
        (4, "a", "invoices", 2, "update", 7, _t(3), '{"status": "Paid"'),
        (5, "a", "invoices", 3, "update", 7, _t(3), '{"status": "void"}'),
        (6, "b", "invoices", 3, "update", 7, _t(3), '{"status": "open", "paid_date": null}'),
        (7, "a", "invoices", 99, "update", 7, _t(3), '{"status": "void"}'),
        (8, "a", "invoices", 2, "update", 7, _t(4), '["status"]'),
        (9, "a", "invoices", 2, "update", 7, _t(4), '{"dispute_status": "won"}'),
        (10, "a", "invoices", 2, "update", 7, _t(4), '{"dispute_status": "won"}'),
    ]
    inv_df = spark.createDataFrame([tuple(r.values()) for r in invoices],
                                   "id long, tenant_id string, status string, paid_date date, dispute_status string")
    ch_df = spark.createDataFrame(changes, CHANGE_SCHEMA)
    valid, rejected = inv_ops.invoice_changes(ch_df, inv_df)
    got = sorted(tuple(r) for r in inv_ops.apply_invoice_changes(inv_df, valid).collect())
    names = ["seq", "tenant_id", "entity", "record_id", "action", "actor_id", "changed_at", "body"]
    expected = _apply_invoice_changes_one_by_one(invoices, [dict(zip(names, c)) for c in changes])
    assert got == expected
    assert {r.seq for r in rejected.collect()} == {4, 5, 7, 8}
    # Applying in two batches (kept in seq order) gives the same state.
    first = ch_df.filter("seq <= 5")
    second = ch_df.filter("seq > 5")
    v1, _ = inv_ops.invoice_changes(first, inv_df)
    mid = inv_ops.apply_invoice_changes(inv_df, v1).drop("applied")
    v2, _ = inv_ops.invoice_changes(second, mid)
    again = sorted(tuple(r)[:5] for r in inv_ops.apply_invoice_changes(mid, v2).collect())
    assert again == [g[:5] for g in got]


DEAL_SCHEMA = ("id long, tenant_id string, stage string, amount decimal(18,2), probability int, close_date date, "
               "created_at timestamp, updated_at timestamp, stage_history array<struct<from_stage:string,"
               "to_stage:string,changed_by:bigint,changed_at:timestamp,duration_days:int>>")


def test_deal_patches_add_history_for_real_stage_changes(spark):
    hist = [("prospect", "qualified", 1, _t(24), 1)]
    deals = spark.createDataFrame([
        (1, "a", "qualified", Decimal("100.00"), 20, None, T0, T0, hist),
        (2, "a", None, None, None, None, T0, T0, None),
    ], DEAL_SCHEMA)
    changes = spark.createDataFrame([
        (1, "a", "deals", 1, "update", 5, _t(72), '{"stage": "qualified", "amount": "250.5"}'),
        (2, "a", "deals", 1, "update", 6, _t(120), '{"stage": "proposal", "probability": 60}'),
        (3, "a", "deals", 1, "update", 6, _t(100), '{"stage": "Proposal", "amount": "1,000"}'),
        (4, "a", "deals", 2, "update", 6, _t(50), '{"stage": "prospect", "close_date": "2026-03-01"}'),
        (5, "a", "deals", 2, "update", 6, _t(60), '{"stage": "prospect"}'),
        (6, "b", "deals", 1, "update", 6, _t(60), '{"stage": "closed_won"}'),
    ], CHANGE_SCHEMA)
    valid, _ = deal_ops.deal_changes(changes, deals)
    state, history = deal_ops.apply_deal_changes(deals, valid)
    s = {r.id: r for r in state.collect()}
    h = {r.id: r.stage_history for r in history.collect()}
    assert s[1].stage == "Proposal" and s[1].amount == Decimal("250.50") and s[1].probability == 60
    assert s[1].added == 2 and s[1].updated_at == _naive(_t(100))
    added = h[1][1:]
    assert [(e.from_stage, e.to_stage, e.changed_by) for e in added] == [
        ("qualified", "proposal", 6), ("proposal", "Proposal", 6)]
    assert added[0].duration_days == 4          # since the stored element (day 1) to day 5
    assert added[1].duration_days == 0          # latest element so far is the day-5 one, later in time
    assert s[2].stage == "prospect" and s[2].added == 1 and s[2].close_date == dt.date(2026, 3, 1)
    assert h[2][0].from_stage is None and h[2][0].duration_days == 2


def _normalized_invoice(seq, pos, ext, status, total, fetched):
    return (seq, pos, "t", "quickbooks", ext, f"N{ext}", "Cust", dt.date(2026, 1, 1), dt.date(2026, 2, 1), status,
            Decimal(total), Decimal(total), "USD", fetched)


NORM_SCHEMA = ("seq long, pos int, tenant_id string, external_source string, external_id string, "
               "invoice_number string, customer_name string, issue_date date, due_date date, status string, "
               "total_amount decimal(18,2), amount_due decimal(18,2), currency string, fetched_at timestamp")
