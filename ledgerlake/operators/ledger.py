"""General-ledger reports: trial balance, statements, account ledgers and entry loads.

Entries are the largest table, so every report aggregates entries per
``(tenant_id, account_id)`` before joining the (much smaller) account table;
the join then moves one row per account instead of one per entry.  Entries
delivered twice carry the same id and are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.ranking import top_k_once
from ledgerlake.sources.tables import once_per_id

MONEY_SUM = "decimal(28,2)"


def _entry_totals(entries: DataFrame, *extra_keys) -> DataFrame:
    """Debit and credit sums, signed total and entry count per tenant and account."""
    return (once_per_id(entries.select("id", "tenant_id", "account_id", "debit", "credit", *extra_keys))
            .groupBy("tenant_id", "account_id", *extra_keys)
            .agg(F.sum("debit").alias("debit_sum"),
                 F.sum("credit").alias("credit_sum"),
                 F.sum(F.col("debit") - F.col("credit")).alias("signed_sum"),
                 F.count(F.lit(1)).alias("entry_count")))


def _accounts(accounts: DataFrame, *cols) -> DataFrame:
    return accounts.select(F.col("id").alias("account_id"), "tenant_id", *cols)


def trial_balance(accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """Debit and credit totals of every account, unused and inactive ones as zeros.

    Entries whose account id matches no account of their tenant are ignored.
    """
    totals = _entry_totals(entries)
    out = _accounts(accounts, "account_code", "account_name", "account_type").join(
        totals, ["tenant_id", "account_id"], "left")
    return out.select(
        "account_id", "tenant_id", "account_code", "account_name", "account_type",
        F.coalesce(F.col("debit_sum"), F.lit(0)).cast(MONEY_SUM).alias("total_debit"),
        F.coalesce(F.col("credit_sum"), F.lit(0)).cast(MONEY_SUM).alias("total_credit"))


def income_statement(accounts: DataFrame, entries: DataFrame,
                     revenue_type: str = "revenue", expense_type: str = "expense") -> DataFrame:
    """Net per tenant, account type and account name for revenue and expense accounts.

    Revenue nets credits minus debits, expense debits minus credits; a group
    whose debit or credit sum is null nets 0.  Accounts sharing a name merge.
    Only accounts with entries appear.  ``rank`` orders each tenant's lines by
    type descending, then net descending, then name.
    """
    typed = _accounts(accounts, "account_type", "account_name").filter(
        F.col("account_type").isin(revenue_type, expense_type))
    joined = _entry_totals(entries).join(typed, ["tenant_id", "account_id"], "inner")
    grouped = joined.groupBy("tenant_id", "account_type", "account_name").agg(
        F.sum("debit_sum").alias("d"), F.sum("credit_sum").alias("c"))
    net = (F.when(F.col("d").isNull() | F.col("c").isNull(), F.lit(0))
           .when(F.col("account_type") == revenue_type, F.col("c") - F.col("d"))
           .otherwise(F.col("d") - F.col("c")))
    out = grouped.select("tenant_id", "account_type", "account_name", net.cast(MONEY_SUM).alias("net"))
    w = Window.partitionBy("tenant_id").orderBy(
        F.col("account_type").desc(), F.col("net").desc(), F.col("account_name").asc_nulls_last())
    return out.withColumn("rank", F.row_number().over(w))


def balance_sheet(accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """Balance per tenant for asset, liability and equity accounts.

    Assets sum debit minus credit, the others credit minus debit, entry by
    entry: an entry with a null side contributes nothing.  No retained
    earnings are added.
    """
    typed = _accounts(accounts, "account_type").filter(
        F.col("account_type").isin("asset", "liability", "equity"))
    joined = _entry_totals(entries).join(typed, ["tenant_id", "account_id"], "inner")
    signed = F.when(F.col("account_type") == "asset", F.col("signed_sum")).otherwise(-F.col("signed_sum"))
    return (joined.groupBy("tenant_id", "account_type")
            .agg(F.coalesce(F.sum(signed), F.lit(0)).cast(MONEY_SUM).alias("balance")))


def account_ledger(accounts: DataFrame, entries: DataFrame, limit: int = 500) -> DataFrame:
    """The latest ``limit`` entries of every account, newest entry date first.

    Entries are cut to ``limit`` per account before the join, so a hot account
    sends at most ``limit`` rows per task through the shuffle.
    """
    cols = ["id", "tenant_id", "account_id", "entry_date", "debit", "credit", "description",
            "reference", "source"]
    latest = top_k_once(entries.select(*cols), ["tenant_id", "account_id"],
                   [F.col("entry_date").desc_nulls_first(), F.col("id").desc()], limit)
    named = latest.join(_accounts(accounts, "account_name"), ["tenant_id", "account_id"], "inner")
    return named.select("account_id", F.col("rank").cast("int").alias("rank"),
                        F.col("id").alias("entry_id"), "tenant_id", "entry_date", "debit", "credit",
                        "description", "reference", "source", "account_name")


def chart_of_accounts(accounts: DataFrame) -> DataFrame:
    """Each tenant's accounts ranked by account code (byte order, nulls last), then id."""
    w = Window.partitionBy("tenant_id").orderBy(F.col("account_code").asc_nulls_last(), F.col("id").asc())
    return accounts.select(
        "tenant_id", F.row_number().over(w).alias("rank"), "id", "account_code", "account_name",
        "account_type", "parent_id", "is_active")


ENTRY_COLUMNS = ["id", "tenant_id", "account_id", "entry_date", "debit", "credit", "description",
                 "reference", "source", "created_at"]


def split_journal_entries(incoming: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split incoming journal entries into rows to append and rejects with a reason.

    A row is accepted when its account id names an account of the same tenant.
    Repeated ids are kept once.  Accepted rows get 0 for a missing debit or
    credit, as manual entry does.
    """
    rows = once_per_id(incoming.select(*ENTRY_COLUMNS))
    keys = accounts.select(F.col("tenant_id"), F.col("id").alias("account_id"), F.lit(True).alias("_known"))
    tagged = rows.join(keys, ["tenant_id", "account_id"], "left")
    reason = (F.when(F.col("account_id").isNull(), F.lit("missing account"))
              .when(F.col("_known").isNull(), F.lit("unknown account")))
    tagged = tagged.withColumn("reject_reason", reason)
    accepted = tagged.filter(F.col("reject_reason").isNull()).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(18,2)").alias(c) if c in ("debit", "credit")
          else F.col(c) for c in ENTRY_COLUMNS])
    rejected = tagged.filter(F.col("reject_reason").isNotNull()).select(*ENTRY_COLUMNS, "reject_reason")
    return accepted, rejected


def monthly_revenue_change(accounts: DataFrame, entries: DataFrame,
                           revenue_type: str = "revenue") -> DataFrame:
    """Monthly revenue per tenant with the change against the prior month present.

    value = credits minus debits (missing sides as 0) on revenue accounts.
    ``change_pct`` = 100 x (value - prior) / |prior|, null when there is no
    prior or it is 0; ``direction`` is up, down or flat.
    """
    dated = entries.select("id", "tenant_id", "account_id", "debit", "credit",
                           F.trunc("entry_date", "month").alias("month"))
    per_account = (once_per_id(dated)
                   .groupBy("tenant_id", "account_id", "month")
                   .agg((F.sum(F.coalesce("credit", F.lit(0))) - F.sum(F.coalesce("debit", F.lit(0))))
                        .alias("v")))
    typed = _accounts(accounts, "account_type").filter(F.col("account_type") == revenue_type)
    monthly = (per_account.join(typed, ["tenant_id", "account_id"], "inner")
               .groupBy("tenant_id", "month").agg(F.sum("v").cast(MONEY_SUM).alias("value")))
    return with_period_change(monthly, ["tenant_id"], "month")


def with_period_change(series: DataFrame, keys: list[str], period: str,
                       value: str = "value") -> DataFrame:
    """Add ``prior``, ``change_pct`` and ``direction`` to a KPI series ordered by ``period``."""
    w = Window.partitionBy(*keys).orderBy(F.col(period).asc_nulls_last())
    prior = F.lag(value).over(w)
    out = series.withColumn("prior", prior)
    pct = F.when(F.col("prior").isNull() | (F.col("prior") == 0), F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * (F.col(value) - F.col("prior")).cast("double") / F.abs(F.col("prior")).cast("double"))
    out = out.withColumn("change_pct", pct)
    direction = (F.when(F.col("change_pct") > 0, F.lit("up")).when(F.col("change_pct") < 0, F.lit("down"))
                 .when(F.col("change_pct") == 0, F.lit("flat")))
    return out.withColumn("direction", direction)


def close_months(accounts: DataFrame, entries: DataFrame, until: str) -> tuple[DataFrame, DataFrame]:
    """Every account's months up to the day ``until``, each opening where the last one closed, and the rejected entries.

    An account's months start with its first entry and have no gaps; ``closing`` is
    ``opening + debit - credit`` for every account type.  Entries are summed per
    account and month before anything else, so the running balance goes over at most
    one row per month, also for an account that holds a third of the ledger.
    Entries without a date or without an account of their tenant are rejected with a reason.
    """
    last = F.lit(until).cast("date")
    once = once_per_id(entries.select("id", "tenant_id", "account_id", "entry_date", "debit", "credit"))
    known = _accounts(accounts)
    sides = [F.coalesce(F.sum(side), F.lit(0)).cast(MONEY_SUM).alias(side) for side in ("debit", "credit")]
    sums = once.filter(F.col("entry_date") <= last).groupBy(
        "tenant_id", "account_id", F.trunc("entry_date", "month").alias("month")).agg(*sides).join(known, ["tenant_id", "account_id"], "left_semi")
    calendar = sums.groupBy("tenant_id", "account_id").agg(F.min("month").alias("first")).select(
        "tenant_id", "account_id", F.explode(F.sequence("first", F.trunc(last, "month"), F.expr("interval 1 month"))).alias("month"))
    months = sums.unionByName(calendar, allowMissingColumns=True).groupBy("tenant_id", "account_id", "month").agg(*sides)
    so_far = Window.partitionBy("tenant_id", "account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("debit") - F.col("credit")).over(so_far).cast(MONEY_SUM)
    closed = months.withColumn("closing", closing).select(
        "account_id", "tenant_id", "month", (F.col("closing") - F.col("debit") + F.col("credit")).cast(MONEY_SUM).alias("opening"),
        "debit", "credit", "closing")
    undated = once.filter("entry_date is null").withColumn("reject_reason", F.lit("no entry date"))
    unknown = once.filter("entry_date is not null").join(known, ["tenant_id", "account_id"], "left_anti").withColumn(
        "reject_reason", F.lit("unknown account"))
    return closed, undated.unionByName(unknown)


CLOSE_LEDGER_MONTHS_SQL = """
WITH e AS (
  SELECT DISTINCT e.id, e.tenant_id, e.account_id, date_trunc('month', e.entry_date) AS month, e.debit, e.credit
  FROM gl_entries e JOIN gl_accounts a ON a.id = e.account_id AND a.tenant_id = e.tenant_id
  WHERE e.entry_date <= DATE '2026-06-30'),
g AS (
  SELECT account_id, tenant_id, unnest(generate_series(min(month)::TIMESTAMP, TIMESTAMP '2026-06-01', INTERVAL 1 MONTH))::DATE AS month
  FROM e GROUP BY 1, 2),
m AS (
  SELECT g.account_id, g.tenant_id, g.month, coalesce(sum(debit), 0) AS debit, coalesce(sum(credit), 0) AS credit
  FROM g LEFT JOIN e ON e.account_id = g.account_id AND e.tenant_id = g.tenant_id AND e.month = g.month GROUP BY 1, 2, 3),
c AS (SELECT *, sum(debit - credit) OVER (PARTITION BY account_id, tenant_id ORDER BY month) AS closing FROM m)
SELECT account_id, tenant_id, month, CAST(closing - debit + credit AS DECIMAL(28,2)) AS opening, CAST(debit AS DECIMAL(28,2)) AS debit,
  CAST(credit AS DECIMAL(28,2)) AS credit, CAST(closing AS DECIMAL(28,2)) AS closing
FROM c
"""



# Reference SQL (DuckDB, tables registered as views under their names).
TRIAL_BALANCE_SQL = """
WITH e AS (SELECT DISTINCT * FROM gl_entries),
t AS (SELECT tenant_id, account_id, sum(debit) d, sum(credit) c FROM e GROUP BY 1, 2)
SELECT a.id AS account_id, a.tenant_id, a.account_code, a.account_name, a.account_type,
       CAST(coalesce(t.d, 0) AS DECIMAL(28,2)) AS total_debit,
       CAST(coalesce(t.c, 0) AS DECIMAL(28,2)) AS total_credit
FROM gl_accounts a LEFT JOIN t ON t.account_id = a.id AND t.tenant_id = a.tenant_id
"""

INCOME_STATEMENT_SQL = """
WITH e AS (SELECT DISTINCT * FROM gl_entries),
g AS (
  SELECT e.tenant_id, a.account_type, a.account_name, sum(e.debit) d, sum(e.credit) c
  FROM e JOIN gl_accounts a ON a.id = e.account_id AND a.tenant_id = e.tenant_id
  WHERE a.account_type IN ('revenue', 'expense')
  GROUP BY 1, 2, 3),
n AS (
  SELECT tenant_id, account_type, account_name,
         CAST(CASE WHEN d IS NULL OR c IS NULL THEN 0
                   WHEN account_type = 'revenue' THEN c - d ELSE d - c END AS DECIMAL(28,2)) AS net
  FROM g)
SELECT tenant_id, account_type, account_name, net,
       CAST(row_number() OVER (PARTITION BY tenant_id
            ORDER BY account_type DESC, net DESC, account_name ASC NULLS LAST) AS INTEGER) AS rank
FROM n
"""

BALANCE_SHEET_SQL = """
WITH e AS (SELECT DISTINCT * FROM gl_entries)
SELECT e.tenant_id, a.account_type,
       CAST(coalesce(sum(CASE WHEN a.account_type = 'asset' THEN e.debit - e.credit
                              ELSE e.credit - e.debit END), 0) AS DECIMAL(28,2)) AS balance
FROM e JOIN gl_accounts a ON a.id = e.account_id AND a.tenant_id = e.tenant_id
WHERE a.account_type IN ('asset', 'liability', 'equity')
GROUP BY 1, 2
"""

ACCOUNT_LEDGER_SQL = """
WITH e AS (SELECT DISTINCT * FROM gl_entries),
j AS (
  SELECT e.account_id, e.id AS entry_id, e.tenant_id, e.entry_date, e.debit, e.credit,
         e.description, e.reference, e.source, a.account_name,
         row_number() OVER (PARTITION BY e.tenant_id, e.account_id
                            ORDER BY e.entry_date DESC NULLS FIRST, e.id DESC) AS rn
  FROM e JOIN gl_accounts a ON a.id = e.account_id AND a.tenant_id = e.tenant_id)
SELECT account_id, CAST(rn AS INTEGER) AS rank, entry_id, tenant_id, entry_date, debit, credit,
       description, reference, source, account_name
FROM j WHERE rn <= 500
"""

CHART_OF_ACCOUNTS_SQL = """
SELECT tenant_id,
       CAST(row_number() OVER (PARTITION BY tenant_id
            ORDER BY account_code COLLATE "C" ASC NULLS LAST, id ASC) AS INTEGER) AS rank,
       id, account_code, account_name, account_type, parent_id, is_active
FROM gl_accounts
"""

APPEND_GL_ENTRIES_SQL = """
WITH e AS (SELECT DISTINCT * FROM gl_entries)
SELECT e.id, e.tenant_id, e.account_id, e.entry_date,
       CAST(coalesce(e.debit, 0) AS DECIMAL(18,2)) AS debit,
       CAST(coalesce(e.credit, 0) AS DECIMAL(18,2)) AS credit,
       e.description, e.reference, e.source, e.created_at
FROM e
WHERE e.account_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM gl_accounts a WHERE a.id = e.account_id AND a.tenant_id = e.tenant_id)
"""

REVENUE_KPI_CHANGE_SQL = """
WITH e AS (SELECT DISTINCT * FROM gl_entries),
m AS (
  SELECT e.tenant_id, CAST(date_trunc('month', e.entry_date) AS DATE) AS month,
         CAST(sum(coalesce(e.credit, 0)) - sum(coalesce(e.debit, 0)) AS DECIMAL(28,2)) AS value
  FROM e JOIN gl_accounts a ON a.id = e.account_id AND a.tenant_id = e.tenant_id
  WHERE a.account_type = 'revenue'
  GROUP BY 1, 2),
p AS (SELECT *, lag(value) OVER (PARTITION BY tenant_id ORDER BY month ASC NULLS LAST) AS prior FROM m)
SELECT tenant_id, month, value, prior,
       CASE WHEN prior IS NULL OR prior = 0 THEN NULL
            ELSE 100.0 * CAST(value - prior AS DOUBLE) / abs(CAST(prior AS DOUBLE)) END AS change_pct,
       CASE WHEN prior IS NULL OR prior = 0 THEN NULL
            WHEN value > prior THEN 'up' WHEN value < prior THEN 'down' ELSE 'flat' END AS direction
FROM p
"""
