"""Bank cash-flow reports: daily and weekly movement, balances and statements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.ranking import top_k

MONEY_SUM = "decimal(28,2)"


def _flows():
    amount = F.col("amount")
    return (F.sum(F.when(amount > 0, amount)).cast(MONEY_SUM).alias("inflows"),
            F.sum(F.when(amount < 0, -amount)).cast(MONEY_SUM).alias("outflows"))


def daily_cash_flow(txns: DataFrame, as_of: str | dt.date, days: int = 30) -> DataFrame:
    """Inflows, outflows and net per tenant and day from ``as_of - days`` on (no upper bound).

    Only days with transactions appear.  Zero amounts count only in net.
    """
    recent = txns.filter(F.col("transaction_date") >= F.date_sub(F.lit(as_of).cast("date"), days))
    return (recent.groupBy("tenant_id", F.col("transaction_date").alias("day"))
            .agg(*_flows(), F.sum("amount").cast(MONEY_SUM).alias("net")))


def weekly_cash_flow(txns: DataFrame, as_of: str | dt.date, days: int = 91) -> DataFrame:
    """Inflows and outflows per tenant and Monday-based week from ``as_of - days`` on."""
    recent = txns.filter(F.col("transaction_date") >= F.date_sub(F.lit(as_of).cast("date"), days))
    week = F.date_trunc("week", F.col("transaction_date")).cast("date")
    return recent.groupBy("tenant_id", week.alias("week")).agg(*_flows())


def cash_balance(tenants: DataFrame, bank_accounts: DataFrame) -> DataFrame:
    """Sum of the current balances of each tenant's active bank accounts, 0 when there are none."""
    balances = bank_accounts.filter("is_active").groupBy("tenant_id").agg(F.sum("current_balance").alias("balance"))
    return tenants.select(F.col("id").alias("tenant_id")).join(balances, "tenant_id", "left").select(
        "tenant_id", F.coalesce("balance", F.lit(0)).cast(MONEY_SUM).alias("cash_balance"))


def cash_forecast(tenants: DataFrame, accounts: DataFrame, invoices: DataFrame, as_of: str, weeks: int = 13) -> DataFrame:
    """Each tenant's expected cash for the ``weeks`` from ``as_of`` on, from its balances and unpaid invoices.

    Receivables are expected in and payables out in the week they fall due; what is
    overdue counts in the first week, and invoices without a due date in none.
    """
    start = F.lit(as_of).cast("date")
    week = F.greatest(F.floor(F.datediff("due_date", start) / 7), F.lit(0)).cast("int") + 1
    sums = [F.sum(F.when(F.col("type") == kind, F.col("amount"))).alias(name) for kind, name in (("receivable", "expected_in"), ("payable", "expected_out"))]
    due = invoices.filter(F.col("type").isin("receivable", "payable") & (F.col("status") != "paid") & F.col("due_date").isNotNull()).groupBy(
        "tenant_id", week.alias("week")).agg(*sums).filter(F.col("week") <= weeks)
    grid = cash_balance(tenants, accounts).select("tenant_id", "cash_balance", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week"))
    money = lambda column: F.coalesce(column, F.lit(0)).cast("decimal(28,2)")
    rows = grid.join(due, ["tenant_id", "week"], "left").withColumns({name: money(F.col(name)) for name in ("expected_in", "expected_out")})
    so_far = Window.partitionBy("tenant_id").orderBy("week")  # as many rows as weeks
    closing = F.col("cash_balance") + F.sum(F.col("expected_in") - F.col("expected_out")).over(so_far)
    return rows.select("tenant_id", "week", F.date_add(start, 7 * (F.col("week") - 1)).alias("week_start"), "expected_in", "expected_out",
                       closing.cast("decimal(28,2)").alias("closing"))


CASH_FORECAST_SQL = """
WITH i AS (
  SELECT tenant_id, type, amount, greatest(floor((due_date - DATE '2026-07-01') / 7), 0) + 1 AS week FROM invoices
  WHERE status <> 'paid' AND due_date IS NOT NULL),
w AS (
  SELECT t.id AS tenant_id, CAST(n AS INTEGER) AS week,
    CAST(coalesce((SELECT sum(amount) FROM i WHERE i.tenant_id = t.id AND i.week = n AND type = 'receivable'), 0) AS DECIMAL(28,2)) AS expected_in,
    CAST(coalesce((SELECT sum(amount) FROM i WHERE i.tenant_id = t.id AND i.week = n AND type = 'payable'), 0) AS DECIMAL(28,2)) AS expected_out,
    coalesce((SELECT sum(current_balance) FROM bank_accounts a WHERE a.tenant_id = t.id AND is_active), 0) AS cash
  FROM tenants t, range(1, 14) r(n))
SELECT tenant_id, week, DATE '2026-07-01' + 7 * (week - 1) AS week_start, expected_in, expected_out,
  CAST(cash + sum(expected_in - expected_out) OVER (PARTITION BY tenant_id ORDER BY week) AS DECIMAL(28,2)) AS closing
FROM w
"""


def bank_statement(txns: DataFrame, limit: int = 100, account_id: int | None = None) -> DataFrame:
    """The latest ``limit`` transactions of every bank account, newest date first."""
    rows = txns if account_id is None else txns.filter(F.col("bank_account_id") == account_id)
    rows = rows.select("tenant_id", "bank_account_id", "id", "transaction_date", "amount", "type", "category")
    latest = top_k(rows, ["tenant_id", "bank_account_id"],
                   [F.col("transaction_date").desc_nulls_first(), F.col("id").desc()], limit)
    return latest.select("tenant_id", "bank_account_id", F.col("rank").cast("int"), "id", "transaction_date",
                         "amount", "type", "category")


DAILY_CASH_FLOW_SQL = """
SELECT tenant_id, transaction_date AS day,
  CAST(sum(amount) FILTER (WHERE amount > 0) AS DECIMAL(28,2)) inflows,
  CAST(sum(-amount) FILTER (WHERE amount < 0) AS DECIMAL(28,2)) outflows,
  CAST(sum(amount) AS DECIMAL(28,2)) net
FROM bank_transactions WHERE transaction_date >= DATE '2026-07-01' - INTERVAL 30 DAY
GROUP BY 1, 2
"""

WEEKLY_CASH_FLOW_SQL = """
SELECT tenant_id, CAST(date_trunc('week', transaction_date) AS DATE) AS week,
  CAST(sum(amount) FILTER (WHERE amount > 0) AS DECIMAL(28,2)) inflows,
  CAST(sum(-amount) FILTER (WHERE amount < 0) AS DECIMAL(28,2)) outflows
FROM bank_transactions WHERE transaction_date >= DATE '2026-07-01' - INTERVAL 91 DAY
GROUP BY 1, 2
"""

BANK_STATEMENT_SQL = """
SELECT * FROM (
  SELECT tenant_id, bank_account_id,
    CAST(row_number() OVER (PARTITION BY tenant_id, bank_account_id
         ORDER BY transaction_date DESC NULLS FIRST, id DESC) AS INTEGER) AS rank,
    id, transaction_date, amount, type, category
  FROM bank_transactions) WHERE rank <= 100
"""

CASH_BALANCE_SQL = """
SELECT t.id AS tenant_id, CAST(coalesce(sum(a.current_balance), 0) AS DECIMAL(28,2)) AS cash_balance
FROM tenants t LEFT JOIN bank_accounts a ON a.tenant_id = t.id AND a.is_active
GROUP BY 1
"""
