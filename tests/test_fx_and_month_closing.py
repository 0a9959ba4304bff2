"""Exchange rates by day and month closings against plain versions, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from ledgerlake.operators.exchange import fx_exposure
from ledgerlake.operators.ledger import close_months

INVOICES = "id long, tenant_id string, type string, status string, currency string, amount decimal(18,2), issued_date date"


def test_invoices_take_the_newest_rate_of_their_day(spark):
    rng = random.Random(8)
    day = lambda: dt.date(2026, 1, 1) + dt.timedelta(rng.randrange(120))
    quotes = {(rng.choice("AB") * 3, day()): rng.uniform(0.5, 2) for _ in range(30)}
    invoices = [(i, "t", rng.choice(["receivable", "payable", "other", None]), rng.choice(["open", "paid", "Paid", None]),
                 rng.choice(["AAA", " aaa", "BBB", "CCC", "USD", "", None]), rng.choice([None, Decimal(i), Decimal(-i)]), rng.choice([None, day(), day()]))
                for i in range(400)]
    as_of = dt.date(2026, 4, 1)
    rate = lambda currency, on: max(((d, r) for (c, d), r in quotes.items() if c == currency and d <= on), default=(None, None))[1]
    want, unrated = {}, set()
    for i, tenant, kind, status, currency, amount, issued in invoices:
        code = (currency or "").strip().upper()
        if kind not in ("receivable", "payable") or status in (None, "paid") or code in ("", "USD") or amount is None or issued is None:
            continue
        if not rate(code, issued) or not rate(code, as_of):
            unrated.add(i)
            continue
        total = want.setdefault((kind, code), [0, Decimal(0), 0.0, 0.0])
        for at, value in enumerate((1, amount, float(amount) / rate(code, issued), float(amount) / rate(code, as_of))):
            total[at] += value
    table = spark.createDataFrame([("USD", code, value, on) for (code, on), value in quotes.items()], "base_currency string, target_currency string, rate double, rate_date date")
    exposure, rejects = fx_exposure(spark.createDataFrame(invoices, INVOICES), table, str(as_of))
    got = {(r.type, r.currency): r[3:] for r in exposure.collect()}
    assert {r.id for r in rejects.collect()} == unrated and unrated
    assert got.keys() == want.keys()
    for key, (count, amount, booked, current) in want.items():
        assert got[key][:2] == (count, amount) and abs(got[key][2] - booked) < 1e-6 and abs(got[key][3] - current) < 1e-6


def test_a_late_entry_changes_its_month_and_all_later_ones(spark):
    accounts = spark.createDataFrame([(1, "t"), (2, "t")], "id long, tenant_id string")
    entry = lambda i, account, day, debit, credit: (i, "t", account, day and dt.date.fromisoformat(day), *(None if side is None else Decimal(side) for side in (debit, credit)))
    schema = "id long, tenant_id string, account_id long, entry_date date, debit decimal(18,2), credit decimal(18,2)"
    entries = [entry(1, 1, "2025-12-05", 10, None), entry(1, 1, "2025-12-05", 10, None), entry(2, 1, "2026-03-31", None, 4), entry(3, 1, "2026-04-01", 99, 0),
               entry(4, 9, "2026-01-01", 1, 0), entry(5, 1, None, 1, 0), entry(6, None, "2026-01-01", 1, 0)]
    closings = lambda months: {(r.account_id, r.month.month): (int(r.opening), int(r.closing)) for r in months.collect()}
    months, rejects = close_months(accounts, spark.createDataFrame(entries, schema), "2026-03-31")
    assert closings(months) == {(1, 12): (0, 10), (1, 1): (10, 10), (1, 2): (10, 10), (1, 3): (10, 6)}
    assert {r.id: r.reject_reason for r in rejects.collect()} == {4: "unknown account", 5: "no entry date", 6: "unknown account"}
    late = entries + [entry(7, 1, "2026-02-10", 100, 0)]
    months, _ = close_months(accounts, spark.createDataFrame(late, schema), "2026-03-31")
    assert closings(months) == {(1, 12): (0, 10), (1, 1): (10, 10), (1, 2): (10, 110), (1, 3): (110, 106)}
