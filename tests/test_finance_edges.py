"""Null, boundary and repeated-row rules of the finance reports on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.operators import cash, invoices, ledger

INVOICE_SCHEMA = ("id long, tenant_id string, type string, status string, amount decimal(18,2), "
                  "due_date date, issued_date date")
AS_OF = dt.date(2026, 7, 1)


def _inv(spark, rows):
    return spark.createDataFrame(rows, INVOICE_SCHEMA)


def _days_before(days: int) -> dt.date:
    return AS_OF - dt.timedelta(days=days)


def test_aging_bucket_boundaries_and_status_rules(spark):
    d = _days_before
    rows = [
        (1, "a", "receivable", "open", Decimal("10.00"), d(0), None),     # current (d = 0)
        (2, "a", "receivable", "open", Decimal("20.00"), d(-5), None),    # current (not yet due)
        (3, "a", "receivable", "Paid", Decimal("1.00"), d(1), None),      # d30: 'Paid' is not 'paid'
        (4, "a", "receivable", "open", Decimal("2.00"), d(30), None),     # d30
        (5, "a", "receivable", "open", Decimal("3.00"), d(31), None),     # d60
        (6, "a", "receivable", "open", Decimal("4.00"), d(60), None),     # d60
        (7, "a", "receivable", "open", Decimal("-5.00"), d(61), None),    # d90, credit kept
        (8, "a", "receivable", "paid", Decimal("100.00"), d(90), None),   # excluded: paid
        (9, "a", "receivable", None, Decimal("100.00"), d(90), None),     # excluded: null status
        (10, "a", "receivable", "open", Decimal("100.00"), None, None),   # no due date: nowhere
        (11, "a", "payable", "open", Decimal("100.00"), d(90), None),     # other type
        (12, "a", "receivable", "open", None, d(45), None),               # counted, amount skipped
    ]
    tenants = spark.createDataFrame([("a",), ("b",)], "id string")
    out = {r.tenant_id: r for r in invoices.invoice_aging(_inv(spark, rows), tenants, AS_OF).collect()}
    a = out["a"]
    assert (a.current_count, a.current_amt) == (2, Decimal("30.00"))
    assert (a.d30_count, a.d30_amt) == (2, Decimal("3.00"))
    assert (a.d60_count, a.d60_amt) == (3, Decimal("7.00"))
    assert (a.d90_count, a.d90_amt) == (1, Decimal("-5.00"))
    b = out["b"]
    assert (b.current_count, b.d30_count, b.d60_count, b.d90_count) == (0, 0, 0, 0)
    assert b.current_amt is None and b.d90_amt is None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["open", "paid", "Paid", None]), st.integers(-100, 200),
                          st.integers(-500, 500)), min_size=1, max_size=25))
def test_aging_buckets_cover_every_dated_unpaid_invoice(spark, items):
    rows = [(i, "t", "receivable", s, Decimal(a), AS_OF - dt.timedelta(days=d), None)
            for i, (s, d, a) in enumerate(items)]
    tenants = spark.createDataFrame([("t",)], "id string")
    r = invoices.invoice_aging(_inv(spark, rows), tenants, AS_OF).collect()[0]
    unpaid = [(s, d, a) for s, d, a in items if s is not None and s != "paid"]
    assert r.current_count + r.d30_count + r.d60_count + r.d90_count == len(unpaid)
    total = sum((x or Decimal(0)) for x in (r.current_amt, r.d30_amt, r.d60_amt, r.d90_amt))
    assert total == sum(Decimal(a) for _, _, a in unpaid)


ENTRY_SCHEMA = "id long, tenant_id string, account_id long, debit decimal(18,2), credit decimal(18,2), entry_date date"
ACCOUNT_SCHEMA = "id long, tenant_id string, account_code string, account_name string, account_type string"


def test_trial_balance_counts_copies_once_and_keeps_unused_accounts(spark):
    accounts = spark.createDataFrame([(1, "a", "100", "Cash", "asset"), (2, "a", "200", "Unused", "asset"),
                                      (3, "b", "100", "Cash", "asset")], ACCOUNT_SCHEMA)
    e = dt.date(2026, 1, 1)
    entries = spark.createDataFrame([
        (10, "a", 1, Decimal("5.00"), Decimal("0.00"), e),
        (10, "a", 1, Decimal("5.00"), Decimal("0.00"), e),   # a copy of entry 10
        (11, "a", 1, None, Decimal("2.00"), e),
        (12, "b", 1, Decimal("9.00"), Decimal("0.00"), e),   # account 1 belongs to tenant a: ignored
        (13, "a", 99, Decimal("9.00"), Decimal("0.00"), e),  # unknown account: ignored
    ], ENTRY_SCHEMA)
    out = {r.account_id: r for r in ledger.trial_balance(accounts, entries).collect()}
    assert (out[1].total_debit, out[1].total_credit) == (Decimal("5.00"), Decimal("2.00"))
    assert (out[2].total_debit, out[2].total_credit) == (Decimal("0.00"), Decimal("0.00"))
    assert (out[3].total_debit, out[3].total_credit) == (Decimal("0.00"), Decimal("0.00"))


def test_statements_null_rules(spark):
    accounts = spark.createDataFrame([(1, "a", "4000", "Sales", "revenue"), (2, "a", "1000", "Cash", "asset"),
                                      (3, "a", "4100", "Other", "revenue")], ACCOUNT_SCHEMA)
    e = dt.date(2026, 1, 1)
    entries = spark.createDataFrame([
        (1, "a", 1, Decimal("1.00"), Decimal("10.00"), e),
        (2, "a", 3, None, Decimal("4.00"), e),               # all debits null: the group nets 0
        (3, "a", 2, Decimal("7.00"), Decimal("2.00"), e),
        (4, "a", 2, Decimal("3.00"), None, e),               # null side: contributes nothing
    ], ENTRY_SCHEMA)
    inc = {r.account_name: r.net for r in ledger.income_statement(accounts, entries).collect()}
    assert inc == {"Sales": Decimal("9.00"), "Other": Decimal("0.00")}
    bal = {r.account_type: r.balance for r in ledger.balance_sheet(accounts, entries).collect()}
    assert bal == {"asset": Decimal("5.00")}


def test_cash_flow_zero_and_null_amounts(spark):
    rows = [(1, "a", dt.date(2026, 6, 30), Decimal("5.00")), (2, "a", dt.date(2026, 6, 30), Decimal("-3.00")),
            (3, "a", dt.date(2026, 6, 30), Decimal("0.00")), (4, "a", dt.date(2026, 6, 30), None),
            (5, "a", dt.date(2026, 5, 1), Decimal("100.00"))]
    txns = spark.createDataFrame(rows, "id long, tenant_id string, transaction_date date, amount decimal(18,2)")
    out = cash.daily_cash_flow(txns, AS_OF).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.inflows, r.outflows, r.net) == (Decimal("5.00"), Decimal("3.00"), Decimal("2.00"))
