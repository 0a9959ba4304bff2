"""Jobs without reference SQL, checked against plain-Python versions over the whole sf0.01 tables."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import hmac
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from ledgerlake.operators import deals as deal_ops
from ledgerlake.operators import erp_sync as sync
from ledgerlake.operators import webhooks
from ledgerlake.sources import erp
from tests import brute_erp as brute


def _table(sf01, name):
    return pq.read_table(os.path.join(sf01, f"{name}.parquet")).to_pylist()


def _utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t is not None and t.tzinfo else t


def _json_obj(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def _decimal(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return Decimal(str(v).strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def _int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v):
        return int(v)
    return None


def _date(v):
    if not isinstance(v, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def test_deal_patches_equal_sequential_application(spark, sf01):
    deals = {(d["tenant_id"], d["id"]): dict(d) for d in _table(sf01, "deals")}
    for d in deals.values():
        d["added"] = 0
        d["updated_at"] = _utc(d["updated_at"])
    changes = sorted((c for c in _table(sf01, "record_changes") if c["entity"] == "deals" and c["action"] == "update"),
                     key=lambda c: c["seq"])
    for c in changes:
        d = deals.get((c["tenant_id"], c["record_id"]))
        body = _json_obj(c["body"])
        if d is None or body is None:
            continue
        stage = body.get("stage")
        stage = None if stage is None else (stage if isinstance(stage, str) else json.dumps(stage))
        if stage is not None:
            if stage != d["stage"]:
                d["added"] += 1
            d["stage"] = stage
        for field, parse in (("amount", _decimal), ("probability", _int), ("close_date", _date)):
            value = parse(body.get(field))
            if value is not None:
                d[field] = value
        d["updated_at"] = _utc(c["changed_at"])
    want = sorted((d["id"], d["tenant_id"], d["stage"], d["amount"], d["probability"], d["close_date"],
                   d["updated_at"], d["added"]) for d in deals.values())
    df_deals = spark.read.parquet(os.path.join(sf01, "deals.parquet"))
    valid, _ = deal_ops.deal_changes(spark.read.parquet(os.path.join(sf01, "record_changes.parquet")), df_deals)
    state, _ = deal_ops.apply_deal_changes(df_deals, valid)
    got = sorted(tuple(r) for r in state.select("id", "tenant_id", "stage", "amount", "probability", "close_date", "updated_at", "added").collect())
    assert got == want


def test_batch_sync_outcome_matches_plain_count(spark, sf01):
    docs = _table(sf01, "erp_documents")
    active = {(c["tenant_id"], c["provider"]) for c in _table(sf01, "data_connections")
              if c["status"] == "active" and c["provider"] in ("quickbooks", "xero")}
    counts = {r["seq"]: 0 for r in docs}
    for r in brute.entity_records(docs):
        counts[r["seq"]] += 1
    want = {}
    for d in docs:
        key = (d["tenant_id"], d["provider"])
        if key not in active:
            continue
        ok = brute.parse(d["body"]) is not None
        o = want.setdefault(key, {"docs": 0, "rej": 0, "sections": set(), "records": 0, "last": None})
        o["docs"] += 1
        o["rej"] += 0 if ok else 1
        if ok:
            o["sections"].add(d["kind"])
            o["records"] += counts[d["seq"]]
            o["last"] = max(filter(None, [o["last"], _utc(d["fetched_at"])]))
    want_rows = sorted((t, p, "success" if o["docs"] > o["rej"] else "failed", sorted(o["sections"]), o["docs"],
                        o["rej"], o["records"], o["last"]) for (t, p), o in want.items())
    out = sync.sync_outcome(spark.read.parquet(os.path.join(sf01, "erp_documents.parquet")),
                            spark.read.parquet(os.path.join(sf01, "data_connections.parquet")))
    got = sorted((r.tenant_id, r.provider, r.status, list(r.sections), r.documents, r.rejected, r.records,
                  r.last_fetched_at) for r in out.collect())
    assert got == want_rows


# Verifier keys the shared test deliveries were signed with (made up for testing).
KEYS = {"quickbooks": "qbo-verifier-7Hq2-fixture", "xero": "xero-webhook-Lm9x-fixture"}


def _accepted(deliveries):
    out = []
    for d in deliveries:
        key = KEYS.get(d["provider"])
        if key is None or d["signature"] is None:
            continue
        sig = base64.b64encode(hmac.new(key.encode(), d["body"].encode("utf-8"), hashlib.sha256).digest()).decode()
        if sig == d["signature"] and brute.parse(d["body"]) is not None:
            out.append(d)
    return out


def test_webhook_intake_and_sync_requests(spark, sf01):
    deliveries = _table(sf01, "erp_notifications")
    accepted = _accepted(deliveries)
    assert accepted, "some deliveries carry valid signatures"
    want = []
    for d in accepted:
        b = json.loads(d["body"])
        if d["provider"] == "quickbooks":
            items = [(n.get("realmId"), e.get("name"), e.get("id")) for n in b.get("eventNotifications") or []
                     for e in ((n.get("dataChangeEvent") or {}).get("entities") or [])]
        else:
            items = [(e.get("tenantId"), e.get("eventCategory"), e.get("resourceId")) for e in b.get("events") or []]
        want += [(d["seq"], i, *item) for i, item in enumerate(items)]
    df = spark.read.parquet(os.path.join(sf01, "erp_notifications.parquet"))
    acc, _ = webhooks.verify_deliveries(df, KEYS)
    got = sorted((r.seq, r.pos, r.realm, r.entity, r.entity_id) for r in webhooks.flatten_events(acc).collect())
    assert got == sorted(want)
    conns = _table(sf01, "data_connections")
    first_seq = {}
    for d in sorted(accepted, key=lambda d: d["seq"]):
        first_seq.setdefault(d["body"], d["seq"])
    want_req = []
    for d in accepted:
        if first_seq[d["body"]] != d["seq"]:
            continue
        b = json.loads(d["body"])
        if d["provider"] == "quickbooks":
            elems = [(n.get("realmId"), any(e.get("name") in webhooks.QUICKBOOKS_SYNC_ENTITIES
                                            for e in ((n.get("dataChangeEvent") or {}).get("entities") or [])))
                     for n in b.get("eventNotifications") or []]
        else:
            elems = [(e.get("tenantId"), e.get("eventCategory") in webhooks.XERO_SYNC_CATEGORIES)
                     for e in b.get("events") or []]
        for pos, (realm, wanted) in enumerate(elems):
            match = sorted((c["id"], c["tenant_id"]) for c in conns if c["provider"] == d["provider"]
                           and c["status"] == "active" and c["external_id"] == realm)
            if wanted and match:
                want_req.append((d["seq"], pos, match[0][1], d["provider"],
                                 "incremental" if d["provider"] == "quickbooks" else "full"))
    req = webhooks.sync_requests(acc, spark.read.parquet(os.path.join(sf01, "data_connections.parquet")))
    assert sorted((r.seq, r.pos, r.tenant_id, r.provider, r.mode) for r in req.collect()) == sorted(want_req)


def _money(v):
    return Decimal(str(brute.lenient(v))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@pytest.mark.parametrize("as_of", [dt.datetime(2026, 7, 1)])
def test_incremental_extract_selection(spark, sf01, as_of):
    conns = _table(sf01, "data_connections")
    chosen = {}
    for c in sorted(conns, key=lambda c: c["id"]):
        if c["status"] == "active" and c["provider"] in ("quickbooks", "xero"):
            chosen.setdefault((c["tenant_id"], c["provider"]), c)
    want = []
    for r in brute.entity_records(_table(sf01, "erp_documents")):
        c = chosen.get((r["tenant_id"], r["provider"]))
        if c is None:
            continue
        rec = r["record"] if isinstance(r["record"], dict) else {}
        if r["provider"] == "quickbooks" and c["last_sync_at"] is not None:
            text = (rec.get("MetaData") or {}).get("LastUpdatedTime")
            try:
                updated = dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc) if isinstance(text, str) else None
            except ValueError:
                updated = None
            if r["kind"] in ("invoices", "bills", "purchase_orders") and updated and updated > c["last_sync_at"]:
                want.append((r["seq"], r["pos"], "incremental"))
            continue
        if r["provider"] == "quickbooks" and r["kind"] == "invoices":
            day = _date(str(rec.get("TxnDate") or "").split("T")[0])
            if day is None or day <= (as_of.date() - dt.timedelta(days=90)):
                continue
        want.append((r["seq"], r["pos"], "full"))
    records = erp.entity_records(spark.read.parquet(os.path.join(sf01, "erp_documents.parquet")))
    out = sync.incremental_extract(records, spark.read.parquet(os.path.join(sf01, "data_connections.parquet")),
                                   as_of.strftime("%Y-%m-%d %H:%M:%S"))
    assert sorted((r.seq, r.pos, r.mode) for r in out.collect()) == sorted(want)
