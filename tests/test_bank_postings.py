"""Bank postings that are booked again, or by a run that stops halfway, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.plans.finance import book_postings

POSTINGS = ("seq long, transaction_id long, tenant_id string, bank_account_id long, transaction_date date, amount decimal(18,2), "
            "type string, category string, received_at timestamp")


@pytest.fixture()
def tables(spark):
    day = dt.date(2026, 6, 1)
    posting = lambda seq, txn, account, amount: (seq, txn, "t", account, day, Decimal(amount), "credit", None, None)
    postings = spark.createDataFrame([posting(1, 100, 1, 5), posting(2, 100, 1, 9), posting(3, 101, 2, -3), posting(4, 7, 1, 50), posting(5, 102, 9, 1)], POSTINGS)
    accounts = spark.createDataFrame([(1, "t", Decimal(10)), (2, "t", None)], "id long, tenant_id string, current_balance decimal(18,2)")
    txns = spark.createDataFrame([(7, "t", 1, day, Decimal(50), "x")], "id long, tenant_id string, bank_account_id long, transaction_date date, amount decimal(18,2), reference string")
    return postings, accounts, txns


def balances(state):
    return {r.id: (r.current_balance, r.posted) for r in state.read("bank_accounts").collect()}


def test_repeated_postings_change_nothing(tables, workdir):
    postings, accounts, txns = tables
    assert balances(book_postings(postings.filter("seq < 3"), accounts, txns, workdir)) == {1: (15, 1), 2: (None, 0)}
    assert balances(book_postings(postings, accounts, txns, workdir)) == {1: (15, 0), 2: (None, 1)}
    state = book_postings(postings, accounts, txns, workdir)
    assert balances(state) == {1: (15, 0), 2: (None, 0)}
    assert sorted(r.id for r in state.read("bank_transactions").collect()) == [100, 101]
    assert [r.seq for r in state.read("rejects").collect()] == [5]
