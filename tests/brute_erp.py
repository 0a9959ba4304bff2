"""Plain-Python versions of the ERP parsing rules, used to check the Spark jobs row by row.

They walk each document directly (recursion, loops) instead of using the set
formulations of the library, so agreement is a meaningful check.
"""

from __future__ import annotations

import json
import math
import re

REPORT_KINDS = {"profit_and_loss", "balance_sheet", "cash_flow", "ar_aging", "ap_aging", "trial_balance"}
QB_LISTS = ["Invoice", "Bill", "Account", "Vendor", "Customer", "PurchaseOrder"]
XERO_LISTS = {"Invoices": "InvoiceID", "Accounts": "AccountID", "Contacts": "ContactID",
              "BankTransactions": "BankTransactionID", "PurchaseOrders": "PurchaseOrderID"}
NUM = re.compile(r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)")


def parse(body):
    try:
        return json.loads(body)
    except (ValueError, TypeError):
        return None


def lenient(text):
    if text is None:
        return 0.0
    m = NUM.match(str(text).replace(",", ""))
    return float(m.group(1)) if m else 0.0


def starts_num(text):
    return text is not None and NUM.match(text.replace(",", "")) is not None


def entity_records(docs):
    out = []
    for d in docs:
        if d["kind"] in REPORT_KINDS:
            continue
        b = parse(d["body"])
        if b is None:
            continue
        lst, idf = None, None
        if d["provider"] == "quickbooks":
            idf = "Id"
            if isinstance(b, list):
                lst = b
            elif isinstance(b, dict) and isinstance(b.get("QueryResponse"), dict):
                for k in QB_LISTS:
                    if isinstance(b["QueryResponse"].get(k), list):
                        lst = b["QueryResponse"][k]
                        break
        elif isinstance(b, dict):
            for k, f in XERO_LISTS.items():
                if isinstance(b.get(k), list):
                    lst, idf = b[k], f
                    break
        for pos, rec in enumerate(lst or []):
            rid = rec.get(idf) if isinstance(rec, dict) else None
            out.append({"seq": d["seq"], "pos": pos, "tenant_id": d["tenant_id"], "provider": d["provider"],
                        "kind": d["kind"], "record_id": None if rid is None else str(rid), "record": rec})
    return out


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def report_nodes(docs):
    out = []
    for d in docs:
        if d["kind"] not in REPORT_KINDS:
            continue
        b = parse(d["body"])
        if b is None:
            continue
        if d["provider"] == "quickbooks":
            top = ((b.get("Rows") or {}).get("Row") or []) if isinstance(b, dict) else []
        else:
            reps = b.get("Reports") if isinstance(b, dict) else None
            top = (reps[0].get("Rows") or []) if reps else []

        def walk(nodes, prefix):
            for i, n in enumerate(nodes):
                path = prefix + [i]
                if d["provider"] == "quickbooks":
                    cells = [_text(c.get("value")) for c in (n.get("ColData") or [])]
                    header = [_text(c.get("value")) for c in n["Header"]["ColData"]] if n.get("Header") else None
                    summary = [_text(c.get("value")) for c in n["Summary"]["ColData"]] if n.get("Summary") else None
                    kids = (n.get("Rows") or {}).get("Row") or []
                else:
                    cells = [_text(c.get("Value")) for c in (n.get("Cells") or [])]
                    header = summary = None
                    kids = n.get("Rows") or []
                out.append({"seq": d["seq"], "tenant_id": d["tenant_id"], "provider": d["provider"],
                            "kind": d["kind"], "path": path, "cells": cells, "header": header,
                            "summary": summary})
                walk(kids, path)
        walk(top, [])
    return out


def qbo_value(nodes, labels):
    """Value and label used for one quickbooks document and one metric's label list."""
    for label in labels:
        lab = label.lower()

        def cell_hits(n, exact):
            s0 = n["summary"][0] if n["summary"] else None
            c0 = n["cells"][0] if n["cells"] else None
            for cells, first in ((n["summary"], s0), (n["cells"], c0)):
                if first is None:
                    continue
                ok = first.strip().lower() == lab if exact else lab in first.lower()
                if ok:
                    return cells
            return None

        exact = any(cell_hits(n, True) is not None for n in nodes)
        for n in sorted(nodes, key=lambda n: n["path"]):
            cells = cell_hits(n, exact)
            if cells is not None:
                return lenient(cells[1] if len(cells) > 1 else None), label
    return 0.0, None


def xero_value(nodes, labels):
    """Result of the zero-skipping search for one xero document and one metric's label list."""
    children = {}
    for n in nodes:
        children.setdefault(tuple(n["path"][:-1]), []).append(n)
    for v in children.values():
        v.sort(key=lambda n: n["path"])

    def search(label):
        lab = label.lower()
        exact = any(c is not None and c.strip().lower() == lab for n in nodes for c in n["cells"])

        def node_value(n):
            for i, c in enumerate(n["cells"]):
                if c is not None and (c.strip().lower() == lab if exact else lab in c.lower()):
                    for later in n["cells"][i + 1:]:
                        if later is not None and starts_num(later):
                            return lenient(later)
                    return 0.0
            return None

        def walk(parent):
            # returns ('value', v) for a non-zero result, ('zero', None) when a zero match stops this level,
            # or (None, None) when nothing matched here.
            for n in children.get(parent, []):
                v = node_value(n)
                if v is not None:
                    if v != 0:
                        return "value", v
                    return "zero", None
                state, got = walk(tuple(n["path"]))
                if state == "value":
                    return state, got
            return None, None

        def walk_top():
            for n in children.get((), []):
                v = node_value(n)
                if v is not None:
                    return v
                state, got = walk(tuple(n["path"]))
                if state == "value":
                    return got
            return 0.0

        return walk_top()

    result = search(labels[0])
    if result == 0 and len(labels) > 1:
        result = search(labels[1])
    return result


def aging(nodes, provider):
    t = {"total": 0.0, "current": 0.0, "days_1_30": 0.0, "days_31_60": 0.0, "days_61_90": 0.0, "over_90": 0.0}
    keys = ["current", "days_1_30", "days_31_60", "days_61_90", "over_90"]
    for n in nodes:
        c = n["cells"]
        if provider == "quickbooks" and len(n["path"]) == 1:
            if len(c) >= 7:
                for i, k in enumerate(keys):
                    t[k] += lenient(c[2 + i])
            if len(c) >= 1:
                t["total"] += lenient(c[-1])
        if provider == "xero" and len(n["path"]) == 2 and len(c) >= 6:
            for i, k in enumerate(keys):
                t[k] += lenient(c[1 + i])
            t["total"] += lenient(c[-1])
    t["overdue"] = t["total"] - t["current"]
    return t


def js_round(x):
    return math.floor(x + 0.5)


def money_text(v):
    v = 0.0 if v is None else float(v)
    a = abs(v)
    if a >= 1e9:
        return "$%.2fB" % (v / 1e9)
    if a >= 1e6:
        return "$%.2fM" % (v / 1e6)
    if a >= 1e3:
        return "$%.1fK" % (v / 1e3)
    return "$" + format(js_round(v), ",d")
