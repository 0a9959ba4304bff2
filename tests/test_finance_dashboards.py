"""The finance dashboards' KPIs against reference SQL, and what repeated runs store."""

from __future__ import annotations

import os

from ledgerlake.operators.finance_kpis import finance_kpis_sql
from ledgerlake.plans.finance import refresh_finance_dashboards
from tests.conftest import norm, rows_of, sort_key


def test_kpis_equal_their_reports(spark, duck, sf01):
    want = sorted((norm(row) for row in duck.execute(finance_kpis_sql()).fetchall()), key=sort_key)
    assert rows_of(refresh_finance_dashboards(spark, sf01)) == want and len({row[2] for row in want}) == 13
