"""Landed documents and their records are parsed once, with odd ones read as before."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.sources.erp import LANDED_DOCUMENT, entity_records

# Made up for the test: both formats, a bare array, broken text, records without an id and documents without records.
DOCUMENTS = [
    ("t1", "quickbooks", "invoices", '{"QueryResponse": {"Invoice": [{"Id": "7", "TotalAmt": 5, "Balance": 2}, {"TotalAmt": 1}]}}'),
    ("t1", "quickbooks", "bills", ' [{"Id": "8", "VendorRef": {"name": "V"}, "MetaData": {"LastUpdatedTime": "2026-01-02T03:04:05Z"}}]'),
    ("t2", "xero", "invoices", '{"Invoices": [{"InvoiceID": "a", "Type": "ACCREC"}, {"InvoiceID": "b", "Type": "ACCPAY"}, {"Type": "ACCPAY"}]}'),
    ("t2", "xero", "accounts", '{"Accounts": [{"AccountID": "c", "Name": "Cash", "Type": "Bank"}]'),
    ("t2", "xero", "contacts", "[1, 2]"),
    ("t2", "xero", "contacts", '{"Contacts": [{"ContactID": "d", "IsSupplier": true, "UpdatedDateUTC": "2026-01-01"}]}'),
    ("t1", "quickbooks", "vendors", None),
    (None, "other", "vendors", "{}"),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [(seq, *row[:3], dt.datetime(2026, 1, 1), row[3]) for seq, row in enumerate(DOCUMENTS)]
    return entity_records(spark.createDataFrame(rows, LANDED_DOCUMENT))


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_body_is_not_parsed_again_for_each_of_its_records(records):
    above, found, below = plan_of(records).partition("Generate posexplode")
    assert found and "from_json" not in above
    assert not [line for line in below.splitlines() if "Filter" in line and "from_json" in line]


def test_odd_documents_give_their_whole_records(records):
    assert [(r.seq, r.pos, r.record_id) for r in records.orderBy("seq", "pos").collect()] == [
        (0, 0, "7"), (0, 1, None), (1, 0, "8"), (2, 0, "a"), (2, 1, "b"), (2, 2, None), (5, 0, "d")]
