"""Generic record tables: scans, recent lists, lookups, bulk appends with defaults and field patches.

Dozens of business tables (customers, employees, inventory, risks, releases,
...) are only listed, looked up and appended to.  These operators serve them
all, for every tenant at once; each table is described by its columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.ranking import top_k
from ledgerlake.functions.text import contains_ci
from ledgerlake.sources.tables import read_table


def scan_table(spark, tables_dir: str, name: str, tenant_id: str | None = None) -> DataFrame:
    """Read a table, restricted to one tenant when given (the filter reaches the Parquet scan)."""
    df = read_table(spark, tables_dir, name)
    return df if tenant_id is None else df.filter(F.col("tenant_id") == tenant_id)


# How a table's list is served: rows per page, and how ties on created_at break.
LIST_VARIANTS = {
    "first_page": {"page_size": 100, "tie": "asc"},     # first 100 rows, plus lookup by id
    "paged": {"page_size": 50, "tie": "asc"},           # 50 rows per page
    "recent": {"page_size": 100, "tie": "desc"},        # first 100, ties by id descending
}


def list_recent(table: DataFrame, variant: str = "paged", page: int = 1, scope: str = "tenant_id",
                page_size: int | None = None) -> DataFrame:
    """One page of each ``scope`` (tenant, or user for favourites) newest first by created_at, nulls last."""
    v = LIST_VARIANTS[variant]
    size = page_size or v["page_size"]
    tie = F.col("id").asc() if v["tie"] == "asc" else F.col("id").desc()
    rows = table.filter(F.col(scope).isNotNull())
    return top_k(rows, [scope], [F.col("created_at").desc_nulls_last(), tie], size, offset=(page - 1) * size)


def lookup_by_id(table: DataFrame, keys: DataFrame, key_cols: tuple[str, ...] = ("tenant_id", "id")) -> DataFrame:
    """Rows whose key is in ``keys``, each once; keys without a match give nothing."""
    return table.join(keys.select(*key_cols).distinct(), list(key_cols), "left_semi")


def list_filtered(table: DataFrame, filters: dict[str, object], order: list[Column], page: int = 1,
                  page_size: int = 50, scope: str = "tenant_id") -> DataFrame:
    """Equality filters (None = off), then one ordered page per ``scope``."""
    rows = table
    for col, value in filters.items():
        if value is not None:
            rows = rows.filter(F.col(col) == value)
    return top_k(rows, [scope], order, page_size, offset=(page - 1) * page_size)


def search_sort_page(table: DataFrame, search: str | None = None, filters: dict[str, object] | None = None,
                     sort: list[Column] | None = None, page: int = 1, page_size: int = 50,
                     scope: str = "tenant_id") -> DataFrame:
    """The data explorer: case-insensitive search over every text column, filters, sort and a page per scope."""
    rows = table
    if search:
        text_cols = [f.name for f in table.schema.fields if f.dataType.simpleString() == "string"]
        hit = F.lit(False)
        for c in text_cols:
            hit = hit | contains_ci(F.col(c), search)
        rows = rows.filter(hit)
    for col, value in (filters or {}).items():
        rows = rows.filter(F.col(col) == value)
    order = sort or [F.col("id").asc()]
    return top_k(rows, [scope], order, page_size, offset=(page - 1) * page_size)


def _now(as_of) -> Column:
    return F.lit(as_of).cast("timestamp")


# Defaults a bulk append fills in when a column is missing or null, per table.
APPEND_DEFAULTS = {
    "gl_entries": {"debit": lambda as_of: F.lit(0).cast("decimal(18,2)"),
                   "credit": lambda as_of: F.lit(0).cast("decimal(18,2)")},
    "invoices": {"issued_date": lambda as_of: F.to_date(_now(as_of)), "currency": lambda as_of: F.lit("USD")},
    "fixed_assets": {"salvage_value": lambda as_of: F.lit(0).cast("decimal(18,2)")},
    "deals": {"stage": lambda as_of: F.lit("prospect"), "probability": lambda as_of: F.lit(50)},
    "leads": {"score": lambda as_of: F.lit(0)},
    "forecasts": {"snapshot_date": lambda as_of: F.to_date(_now(as_of))},
}


def append_records(table: str, rows: DataFrame, columns: list[str], tenant_id: str | None = None,
                   as_of: dt.datetime | str | None = None) -> DataFrame:
    """Rows ready to append to ``table``: allowed columns only, tenant stamped, defaults filled.

    Only null values take a default (a stored probability of 0 stays 0).  For
    fixed assets a missing book value starts at the purchase cost.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    present = set(rows.columns)
    defaults = APPEND_DEFAULTS.get(table, {})
    out = []
    for c in columns:
        value = F.col(c) if c in present else F.lit(None)
        if c == "tenant_id" and tenant_id is not None:
            value = F.lit(tenant_id)
        elif c in defaults:
            value = F.coalesce(value, defaults[c](as_of))
        elif table == "fixed_assets" and c == "book_value":
            value = F.coalesce(value, F.col("purchase_cost") if "purchase_cost" in present else F.lit(None))
        elif c == "created_at":
            value = F.coalesce(value, _now(as_of))
        out.append(value.alias(c))
    return rows.select(*out)


def patch_records(target: DataFrame, changes: DataFrame, fields: list[str], key: tuple[str, ...] = ("tenant_id", "id"),
                  stamp: str | None = "updated_at", count: str | None = None) -> DataFrame:
    """Apply field changes in ``seq`` order: non-null values overwrite, null means keep.

    ``changes`` holds the key, ``seq``, optionally ``changed_at`` and one column
    per field.  Per field the latest non-null value wins, which equals applying
    the changes one by one; unknown keys do nothing.  ``stamp`` gets the
    latest change time.  ``count`` names a last column for the number of changes
    of each row; one left by an earlier patch is replaced.
    """
    aggs = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f"_new_{f}") for f in fields]
    if stamp and "changed_at" in changes.columns:
        aggs.append(F.max_by("changed_at", "seq").alias("_stamp"))
    latest = changes.groupBy(*key).agg(*aggs, F.count(F.lit(1)).alias("_count"))
    kept = [c for c in target.columns if c != count]
    out = target.select(*kept).join(latest, list(key), "left")
    cols = []
    for c in kept:
        if c in fields:
            cols.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c))
        elif stamp and c == stamp and "_stamp" in out.columns:
            cols.append(F.coalesce(F.col("_stamp"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    if count:
        cols.append(F.coalesce("_count", F.lit(0)).cast("bigint").alias(count))
    return out.select(*cols)


def patch_campaigns(campaigns: DataFrame, changes: DataFrame) -> DataFrame:
    """Campaigns after metric changes in ``seq`` order, with the number ``applied`` to each.

    Values are set, not added, so 0 overwrites too; null keeps the old value.
    """
    fields = ["status", "spend", "impressions", "clicks", "conversions", "revenue_attributed"]
    return patch_records(campaigns, changes.withColumnRenamed("campaign_id", "id"), fields, stamp=None, count="applied")


def patch_leads(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Lead changes: status, score and assignee overwrite when non-null.

    Every change that sets status ``converted`` stamps ``converted_at`` with its
    time; the latest such stamp is kept and later changes never clear it.
    """
    patched = patch_records(leads, changes, ["status", "score", "assigned_to"])
    conv = changes.filter(F.col("status") == "converted").groupBy("tenant_id", "id").agg(
        F.max_by("changed_at", "seq").alias("_conv"))
    out = patched.join(conv, ["tenant_id", "id"], "left")
    return out.withColumn("converted_at", F.coalesce("_conv", "converted_at")).drop("_conv")


def review_expense_claims(claims: DataFrame, changes: DataFrame) -> DataFrame:
    """Approval decisions on expense claims, in ``seq`` order.

    The status is always overwritten, even by null.  An ``approved`` decision
    stamps the approver and time; they survive a later rejection.
    """
    last = changes.groupBy("tenant_id", "id").agg(F.max_by(F.struct("status", "changed_at"), "seq").alias("_last"))
    approved = changes.filter(F.col("status") == "approved").groupBy("tenant_id", "id").agg(
        F.max_by(F.struct("actor_id", "changed_at"), "seq").alias("_appr"))
    out = claims.join(last, ["tenant_id", "id"], "left").join(approved, ["tenant_id", "id"], "left")
    return out.select(
        *[c for c in claims.columns if c not in ("status", "approved_by", "approved_at")],
        F.when(F.col("_last").isNotNull(), F.col("_last.status")).otherwise(F.col("status")).alias("status"),
        F.coalesce(F.col("_appr.actor_id"), F.col("approved_by")).alias("approved_by"),
        F.coalesce(F.col("_appr.changed_at"), F.col("approved_at")).alias("approved_at"))


def check_bank_postings(postings: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Postings that can be booked, and the others with a ``reject_reason``.

    A posting needs a transaction id, an amount and an account of its own tenant.
    """
    known = accounts.select("tenant_id", F.col("id").alias("bank_account_id"), F.lit(True).alias("_known"))
    reason = (F.when(F.col("transaction_id").isNull(), F.lit("no transaction id"))
              .when(F.col("amount").isNull(), F.lit("no amount"))
              .when(F.col("_known").isNull(), F.lit("unknown account")))
    checked = postings.join(known, ["tenant_id", "bank_account_id"], "left").withColumn("reject_reason", reason)
    checked = checked.select(*postings.columns, "reject_reason")
    return checked.filter("reject_reason is null").drop("reject_reason"), checked.filter("reject_reason is not null")


def new_bank_transactions(postings: DataFrame, txns: DataFrame) -> DataFrame:
    """Rows to append to ``txns``: of each transaction id that is not stored yet, the posting that came first."""
    first = postings.groupBy("transaction_id").agg(F.min_by(F.struct(*postings.columns), "seq").alias("p")).select("p.*")
    fresh = first.withColumnsRenamed({"transaction_id": "id", "received_at": "created_at"}).join(
        txns.select("id"), "id", "left_anti")
    return fresh.select(*[F.col(f.name) if f.name in fresh.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in txns.schema])


def move_balances(accounts: DataFrame, posted: DataFrame) -> DataFrame:
    """Accounts with the signed amounts of newly ``posted`` transactions added to their balances.

    ``posted`` and ``posted_amount`` tell how many there were and their sum; those
    of an earlier run are replaced.  An unknown (null) balance stays unknown.
    """
    moves = posted.groupBy("tenant_id", F.col("bank_account_id").alias("id")).agg(
        F.count(F.lit(1)).alias("posted"), F.sum("amount").alias("posted_amount"))
    kept = [c for c in accounts.columns if c not in ("posted", "posted_amount")]
    moved = F.coalesce("posted_amount", F.lit(0)).cast("decimal(28,2)")
    out = accounts.select(*kept).join(moves, ["tenant_id", "id"], "left")
    return out.select(*[(F.col(c) + moved).cast("decimal(28,2)").alias(c) if c == "current_balance" else c for c in kept],
                      F.coalesce("posted", F.lit(0)).cast("bigint").alias("posted"), moved.alias("posted_amount"))


def mark_notifications_read(notifications: DataFrame, reads: DataFrame) -> DataFrame:
    """Mark notifications read; ``read_at`` keeps the first time a notification was read."""
    first = reads.groupBy("tenant_id", "id").agg(F.min("changed_at").alias("_read"))
    out = notifications.join(first, ["tenant_id", "id"], "left")
    return out.select(*[F.when(F.col("_read").isNotNull(), F.lit(True)).otherwise(F.col("is_read")).alias(c)
                        if c == "is_read" else
                        F.coalesce(F.col("read_at"), F.col("_read")).alias(c) if c == "read_at" else F.col(c)
                        for c in notifications.columns])


def list_ordered(table: DataFrame, order_by: list[tuple[str, bool]], filters: dict[str, object] | None = None,
                 scope: str = "tenant_id") -> DataFrame:
    """An unpaged list per ``scope`` with its order as a ``rank`` column (accounts by code, campaigns
    by start date descending, forecasts by period, active bank accounts).

    The rank is computed with the skew-safe group rank, so a tenant with most
    of the rows is still ordered by many tasks.
    """
    from ledgerlake.functions.ranking import rank_in_groups

    rows = table
    for col, value in (filters or {}).items():
        rows = rows.filter(F.col(col) == value)
    return rank_in_groups(rows, [scope], [*order_by, ("id", True)])


PATCH_CAMPAIGNS_SQL = """
WITH l AS (
  SELECT tenant_id, campaign_id AS id, count(*) AS applied,
    arg_max(status, seq) FILTER (WHERE status IS NOT NULL) AS status,
    arg_max(spend, seq) FILTER (WHERE spend IS NOT NULL) AS spend,
    arg_max(impressions, seq) FILTER (WHERE impressions IS NOT NULL) AS impressions,
    arg_max(clicks, seq) FILTER (WHERE clicks IS NOT NULL) AS clicks,
    arg_max(conversions, seq) FILTER (WHERE conversions IS NOT NULL) AS conversions,
    arg_max(revenue_attributed, seq) FILTER (WHERE revenue_attributed IS NOT NULL) AS revenue_attributed
  FROM campaign_changes GROUP BY 1, 2)
SELECT c.id, c.tenant_id, coalesce(l.status, c.status) AS status, coalesce(l.spend, c.spend) AS spend,
  coalesce(l.impressions, c.impressions) AS impressions, coalesce(l.clicks, c.clicks) AS clicks,
  coalesce(l.conversions, c.conversions) AS conversions,
  coalesce(l.revenue_attributed, c.revenue_attributed) AS revenue_attributed,
  CAST(coalesce(l.applied, 0) AS BIGINT) AS applied
FROM campaigns c LEFT JOIN l ON l.tenant_id = c.tenant_id AND l.id = c.id
"""

POST_BANK_TRANSACTIONS_SQL = """
WITH v AS (
  SELECT p.*, row_number() OVER (PARTITION BY transaction_id ORDER BY seq) AS n
  FROM bank_postings p JOIN bank_accounts a ON a.tenant_id = p.tenant_id AND a.id = p.bank_account_id
  WHERE transaction_id IS NOT NULL AND amount IS NOT NULL),
m AS (
  SELECT tenant_id, bank_account_id, count(*) AS posted, sum(amount) AS amount FROM v
  WHERE n = 1 AND NOT EXISTS (SELECT 1 FROM bank_transactions t WHERE t.id = v.transaction_id) GROUP BY 1, 2)
SELECT a.id, a.tenant_id, CAST(a.current_balance + coalesce(m.amount, 0) AS DECIMAL(28,2)) AS current_balance,
  CAST(coalesce(m.posted, 0) AS BIGINT) AS posted, CAST(coalesce(m.amount, 0) AS DECIMAL(28,2)) AS posted_amount
FROM bank_accounts a LEFT JOIN m ON m.tenant_id = a.tenant_id AND m.bank_account_id = a.id
"""
