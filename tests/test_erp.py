"""ERP parsing checked against plain-Python walks of the same documents, plus hand-built edge cases."""

from __future__ import annotations

import base64
import hashlib
import hmac
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import lenient_number, money_text, ratio_text
from ledgerlake.operators import erp_reports as rep
from ledgerlake.operators import webhooks
from ledgerlake.sources import erp
from tests import brute_erp as brute

DOC_SCHEMA = "seq long, tenant_id string, provider string, kind string, fetched_at timestamp, body string"


@pytest.fixture(scope="module")
def landed(spark, sf01):
    path = os.path.join(sf01, "erp_documents.parquet")
    return spark.read.parquet(path), pq.read_table(path).to_pylist()


def test_entity_records_match_plain_walk(landed):
    docs, py_docs = landed
    want = {(r["seq"], r["pos"]): r for r in brute.entity_records(py_docs)}
    got = {(r.seq, r.pos): r for r in erp.entity_records(docs).collect()}
    assert set(got) == set(want)
    for k, r in want.items():
        assert json.loads(got[k].record) == r["record"]
        assert got[k].record_id == r["record_id"]


def test_report_nodes_match_plain_walk(landed):
    docs, py_docs = landed
    want = {(r["seq"], tuple(r["path"])): r for r in brute.report_nodes(py_docs)}
    got = {(r.seq, tuple(r.path)): r for r in erp.report_nodes(docs).collect()}
    assert set(got) == set(want)
    for k, r in want.items():
        g = got[k]
        assert list(g.cells) == r["cells"]
        assert (list(g.summary) if g.summary is not None else None) == r["summary"]
        assert (list(g.header) if g.header is not None else None) == r["header"]


def test_statement_values_and_aging_match_plain_walk(landed):
    docs, py_docs = landed
    nodes, headers = erp.report_nodes(docs), erp.report_headers(docs)
    by_doc = {}
    for n in brute.report_nodes(py_docs):
        by_doc.setdefault(n["seq"], []).append(n)
    qbo = {(r.seq, r.metric): r for r in rep.qbo_report_values(nodes, headers).collect()}
    xero = {(r.seq, r.metric): r.value for r in rep.xero_report_values(nodes, headers).collect()}
    checked = 0
    for d in py_docs:
        labels = rep.STATEMENT_LABELS[d["provider"]].get(d["kind"])
        if not labels or brute.parse(d["body"]) is None:
            continue
        for metric, names in labels:
            nodes_of_doc = by_doc.get(d["seq"], [])
            if d["provider"] == "quickbooks":
                value, used = brute.qbo_value(nodes_of_doc, names)
                assert qbo[(d["seq"], metric)].value == pytest.approx(value)
                assert qbo[(d["seq"], metric)].label_used == used
            else:
                assert xero[(d["seq"], metric)] == pytest.approx(brute.xero_value(nodes_of_doc, names))
            checked += 1
    assert checked == len(qbo) + len(xero)
    aging = {r.seq: r for r in rep.aging_totals(nodes, headers).collect()}
    for d in py_docs:
        if d["kind"] in ("ar_aging", "ap_aging") and brute.parse(d["body"]) is not None:
            want = brute.aging(by_doc.get(d["seq"], []), d["provider"])
            for col, value in want.items():
                assert aging[d["seq"]][col] == pytest.approx(value)


def _xero_doc(rows) -> str:
    return json.dumps({"Reports": [{"ReportDate": "1 June 2026", "Rows": rows}]})


def _row(*cells, rows=None):
    node = {"RowType": "Row", "Cells": [{"Value": c} for c in cells]}
    if rows is not None:
        node["Rows"] = rows
    return node


def test_xero_zero_match_skips_the_rest_of_its_parent(spark):
    body = _xero_doc([
        _row("Income", rows=[_row("Total Income", "0.00"), _row("Total Income", "999")]),
        _row("Other", rows=[_row("total income", "n/a", "1,234.50")]),
    ])
    early_zero_at_top = _xero_doc([_row("Total Income", "0"), _row("Total Income", "5")])
    docs = spark.createDataFrame([(1, "t", "xero", "profit_and_loss", None, body),
                                  (2, "t", "xero", "profit_and_loss", None, early_zero_at_top)], DOC_SCHEMA)
    out = {(r.seq, r.metric): r.value for r in
           rep.xero_report_values(erp.report_nodes(docs), erp.report_headers(docs)).collect()}
    assert out[(1, "revenue")] == 1234.5
    assert out[(2, "revenue")] == 0.0


def test_qbo_exact_label_beats_substring(spark):
    def node(label, value, summary=False):
        cells = {"ColData": [{"value": label}, {"value": value}]}
        return {"Summary": cells} if summary else cells
    body = json.dumps({"Header": {"StartPeriod": "2026-01-01", "EndPeriod": "2026-06-30"},
                       "Rows": {"Row": [node("Total Liabilities and Equity", "900"),
                                        {"Rows": {"Row": [node("x", "1")]}, **node("TOTAL LIABILITIES ", "300", True)}]}})
    docs = spark.createDataFrame([(7, "t", "quickbooks", "balance_sheet", None, body)], DOC_SCHEMA)
    out = {r.metric: (r.value, r.label_used) for r in
           rep.qbo_report_values(erp.report_nodes(docs), erp.report_headers(docs)).collect()}
    assert out["total_liabilities"] == (300.0, "total liabilities")
    assert out["total_assets"] == (0.0, None)


def test_number_parsing_and_display(spark):
    df = spark.createDataFrame([("1,234.5",), (" -7.25abc",), ("n/a",), ("",), (None,), (".5",), ("1e3",)], "s string")
    assert [r[0] for r in df.select(lenient_number(F.col("s"))).collect()] == [1234.5, -7.25, 0.0, 0.0, 0.0, 0.5, 1000.0]
    vals = spark.createDataFrame([(v,) for v in (0.0, 999.4, -1500.0, 2.5e6, 1.234e9, None, 1234.5)], "v double")
    assert [r[0] for r in vals.select(money_text(F.col("v"))).collect()] == [
        "$0", "$999", "$-1.5K", "$2.50M", "$1.23B", "$0", "$1.2K"]
    assert [brute.money_text(v) for v in (0.0, 999.4, -1500.0, 2.5e6, 1.234e9, None)] == [
        "$0", "$999", "$-1.5K", "$2.50M", "$1.23B", "$0"]
    ratios = spark.createDataFrame([(1.5,), (2.0,), (0.3,), (10.25,)], "v double")
    assert [r[0] for r in ratios.select(ratio_text(F.col("v"))).collect()] == ["1.5x", "2x", "0.3x", "10.25x"]


def test_webhook_signature_matches_standard_hmac(spark):
    key = "test-key-made-up"  # a made-up verifier key for this test
    bodies = ['{"events": [{"resourceId": "r1", "eventCategory": "INVOICE", "tenantId": "org"}]}',
              '{"eventNotifications": [{"realmId": "9", "dataChangeEvent": {"entities": '
              '[{"name": "Invoice", "id": "1"}, {"name": "Bill", "id": "2"}]}}]}',
              '{"truncated": ']
    sigs = [base64.b64encode(hmac.new(key.encode(), b.encode(), hashlib.sha256).digest()).decode() for b in bodies]
    rows = [(1, None, "xero", sigs[0], bodies[0]), (2, None, "quickbooks", sigs[1], bodies[1]),
            (3, None, "xero", sigs[2], bodies[2]), (4, None, "xero", "bad", bodies[0]),
            (5, None, "xero", None, bodies[0]), (6, None, "other", sigs[0], bodies[0])]
    deliveries = spark.createDataFrame(rows, "seq long, received_at timestamp, provider string, signature string, "
                                             "body string")
    accepted, rejected = webhooks.verify_deliveries(deliveries, {"quickbooks": key, "xero": key})
    assert sorted(r.seq for r in accepted.collect()) == [1, 2]
    reasons = {r.seq: r.reject_reason for r in rejected.collect()}
    assert reasons == {3: "body is not valid JSON", 4: "signature mismatch", 5: "missing signature",
                       6: "no key for provider"}
    events = sorted((r.seq, r.pos, r.realm, r.entity, r.entity_id) for r in webhooks.flatten_events(accepted).collect())
    assert events == [(1, 0, "org", "INVOICE", "r1"), (2, 0, "9", "Invoice", "1"), (2, 1, "9", "Bill", "2")]
