"""KPIs of the finance dashboards, each taken from the report that states its figure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators import cash, ledger

# Dashboard of each KPI.
DASHBOARDS = {"cashBal": 3, "inflows": 3, "outflows": 3, "totalDr": 14, "totalCr": 14, "variance": 14, "totalAssets": 15, "totalLiab": 15,
              "equity": 15, "revenue": 16, "netIncome": 16, "totalAR": 17, "totalAP": 18}


def shares(report: DataFrame, **values: Column) -> DataFrame:
    """``(tenant_id, key, share)``: what each row of a report adds to the KPIs named; nulls add nothing."""
    entries = F.explode(F.array(*(F.struct(F.lit(key).alias("key"), value.cast("decimal(28,2)").alias("share")) for key, value in values.items())))
    return report.select("tenant_id", entries.alias("entry")).select("tenant_id", "entry.key", "entry.share").filter("share is not null")


def finance_kpis(tenants: DataFrame, bank_accounts: DataFrame, transactions: DataFrame, gl_accounts: DataFrame, gl_entries: DataFrame,
                 invoices: DataFrame, as_of: str) -> DataFrame:
    """``(tenant_id, dashboard_id, key, value)``: every KPI of every tenant, 0 where nothing is summed.

    Bank movements are those of the day before ``as_of``; receivables and payables
    are the invoices not yet paid.
    """
    amount, kind = F.col("amount"), F.col("account_type")
    yesterday = transactions.filter(F.col("transaction_date") == F.date_sub(F.lit(as_of).cast("date"), 1))
    when = lambda condition, value: F.when(condition, value)
    parts = [
        shares(cash.cash_balance(tenants, bank_accounts), cashBal=F.col("cash_balance")),
        shares(yesterday, inflows=when(amount > 0, amount), outflows=when(amount < 0, -amount)),
        shares(ledger.trial_balance(gl_accounts, gl_entries), totalDr=F.col("total_debit"), totalCr=F.col("total_credit"),
               variance=F.col("total_debit") - F.col("total_credit")),
        shares(ledger.balance_sheet(gl_accounts, gl_entries), totalAssets=when(kind == "asset", F.col("balance")),
               totalLiab=when(kind == "liability", F.col("balance")), equity=when(kind == "equity", F.col("balance"))),
        shares(ledger.income_statement(gl_accounts, gl_entries), revenue=when(kind == "revenue", F.col("net")),
               netIncome=when(kind == "revenue", F.col("net")).otherwise(-F.col("net"))),
        shares(invoices.filter(F.col("status") != "paid"), totalAR=when(F.col("type") == "receivable", amount), totalAP=when(F.col("type") == "payable", amount))]
    sums = parts[0]
    for part in parts[1:]:
        sums = sums.unionByName(part)
    sums = sums.groupBy("tenant_id", "key").agg(F.sum("share").alias("share"))
    grid = tenants.select(F.col("id").alias("tenant_id"), F.explode(F.create_map(
        *(F.lit(part) for key, dashboard in DASHBOARDS.items() for part in (key, dashboard)))).alias("key", "dashboard_id"))
    return grid.join(sums, ["tenant_id", "key"], "left").select(
        "tenant_id", "dashboard_id", "key", F.coalesce("share", F.lit(0)).cast("decimal(28,2)").alias("value"))


def finance_kpis_sql() -> str:
    """Reference SQL for the KPIs as of July 2026, over the reference SQL of the reports."""
    sums = {
        "cashBal": f"SELECT tenant_id, cash_balance AS v FROM ({cash.CASH_BALANCE_SQL})",
        "inflows": "SELECT tenant_id, amount AS v FROM bank_transactions WHERE transaction_date = DATE '2026-06-30' AND amount > 0",
        "outflows": "SELECT tenant_id, -amount AS v FROM bank_transactions WHERE transaction_date = DATE '2026-06-30' AND amount < 0",
        "totalDr": f"SELECT tenant_id, total_debit AS v FROM ({ledger.TRIAL_BALANCE_SQL})",
        "totalCr": f"SELECT tenant_id, total_credit AS v FROM ({ledger.TRIAL_BALANCE_SQL})",
        "variance": f"SELECT tenant_id, total_debit - total_credit AS v FROM ({ledger.TRIAL_BALANCE_SQL})",
        **{key: f"SELECT tenant_id, balance AS v FROM ({ledger.BALANCE_SHEET_SQL}) WHERE account_type = '{kind}'"
           for key, kind in (("totalAssets", "asset"), ("totalLiab", "liability"), ("equity", "equity"))},
        "revenue": f"SELECT tenant_id, net AS v FROM ({ledger.INCOME_STATEMENT_SQL}) WHERE account_type = 'revenue'",
        "netIncome": f"SELECT tenant_id, CASE account_type WHEN 'revenue' THEN net ELSE -net END AS v FROM ({ledger.INCOME_STATEMENT_SQL})",
        **{key: f"SELECT tenant_id, amount AS v FROM invoices WHERE type = '{kind}' AND status <> 'paid'"
           for key, kind in (("totalAR", "receivable"), ("totalAP", "payable"))}}
    return " UNION ALL ".join(
        f"SELECT t.id AS tenant_id, {DASHBOARDS[key]} AS dashboard_id, '{key}' AS key, CAST(coalesce(sum(v), 0) AS DECIMAL(28,2)) AS value "
        f"FROM tenants t LEFT JOIN ({rows}) s ON s.tenant_id = t.id GROUP BY t.id" for key, rows in sums.items())
