"""Invoice reports: aging, summary, lists, lines, search, patches and lookups.

Per-tenant reports aggregate invoices by tenant first (partial aggregation
keeps the shuffle to one row per task and tenant, whatever the skew) and then
left-join from the tenant table, so a tenant without invoices still gets its
row of zeros.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.ranking import top_k
from ledgerlake.functions.text import contains_ci
from ledgerlake.operators.records import patch_records

MONEY_SUM = "decimal(28,2)"
AGING_BUCKETS = ("current", "d30", "d60", "d90")


def _unpaid() -> F.Column:
    """Status present and not exactly ``paid`` (``Paid`` and ``paid `` stay unpaid)."""
    return F.col("status").isNotNull() & (F.col("status") != "paid")


def _tenant_rows(tenants: DataFrame) -> DataFrame:
    return tenants.select(F.col("id").alias("tenant_id"))


def invoice_aging(invoices: DataFrame, tenants: DataFrame, as_of: str | dt.date,
                  invoice_type: str = "receivable") -> DataFrame:
    """Unpaid invoices per tenant in four overdue buckets as of ``as_of``.

    Days overdue d = as_of - due_date: current d <= 0, d30 1-30, d60 31-60 and
    d90 61 or more.  Counts are 0 when empty; amounts sum non-null amounts and
    are null when nothing is summed.  A null due date counts nowhere.
    """
    days = F.datediff(F.lit(as_of).cast("date"), F.col("due_date"))
    bucket = (F.when(days <= 0, "current").when(days <= 30, "d30").when(days <= 60, "d60")
              .when(days.isNotNull(), "d90"))
    open_items = (invoices.filter((F.col("type") == invoice_type) & _unpaid())
                  .select("tenant_id", "amount", bucket.alias("bucket")))
    aggs = []
    for name in AGING_BUCKETS:
        hit = F.col("bucket") == name
        aggs += [F.count_if(hit).alias(f"{name}_count"),
                 F.sum(F.when(hit, F.col("amount"))).alias(f"{name}_amt")]
    per_tenant = open_items.groupBy("tenant_id").agg(*aggs)
    out = _tenant_rows(tenants).join(per_tenant, "tenant_id", "left")
    cols = ["tenant_id"]
    for name in AGING_BUCKETS:
        cols += [F.coalesce(F.col(f"{name}_count"), F.lit(0)).cast("bigint").alias(f"{name}_count"),
                 F.col(f"{name}_amt").cast(MONEY_SUM).alias(f"{name}_amt")]
    return out.select(*cols)


def invoice_summary(invoices: DataFrame, tenants: DataFrame, as_of: str | dt.date,
                    invoice_type: str = "receivable") -> DataFrame:
    """Count, total, paid and overdue amounts per tenant for one invoice type."""
    overdue = (F.col("due_date") < F.lit(as_of).cast("date")) & _unpaid()
    per_tenant = (invoices.filter(F.col("type") == invoice_type).groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum("amount").alias("total_amount"),
        F.sum(F.when(F.col("status") == "paid", F.col("amount"))).alias("paid"),
        F.sum(F.when(overdue, F.col("amount"))).alias("overdue")))
    out = _tenant_rows(tenants).join(per_tenant, "tenant_id", "left")
    return out.select("tenant_id", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                      *[F.col(c).cast(MONEY_SUM).alias(c) for c in ("total_amount", "paid", "overdue")])


def invoice_list(invoices: DataFrame, invoice_type: str | None = None, status: str | None = None,
                 page: int = 1, page_size: int = 50) -> DataFrame:
    """One page of each tenant's invoices, newest issue date first (nulls first), then id."""
    rows = invoices
    if invoice_type is not None:
        rows = rows.filter(F.col("type") == invoice_type)
    if status is not None:
        rows = rows.filter(F.col("status") == status)
    rows = rows.select("tenant_id", "id", "invoice_number", "type", "customer_vendor", "amount",
                       "issued_date", "due_date", "status")
    paged = top_k(rows, ["tenant_id"], [F.col("issued_date").desc_nulls_first(), F.col("id").desc()],
                  page_size, offset=(page - 1) * page_size)
    return paged.select("tenant_id", F.col("rank").cast("int"), "id", "invoice_number", "type",
                        "customer_vendor", "amount", "issued_date", "due_date", "status")


def invoice_with_lines(invoices: DataFrame) -> DataFrame:
    """Each invoice with its lines sorted by line number, their count and their total.

    Lines travel inside the invoice row, so no join or shuffle is needed: the
    sort and sums are array functions evaluated per row.
    """
    items = F.coalesce(F.col("line_items"), F.array())
    keyed = F.transform(items, lambda x: F.struct(x["line_no"].alias("k1"), x["description"].alias("k2"),
                                                  x["amount"].alias("k3"), x.alias("v")))
    ordered = F.transform(F.sort_array(keyed), lambda s: s["v"])
    total = F.aggregate(items, F.lit(0).cast(MONEY_SUM),
                        lambda acc, x: (acc + F.coalesce(x["amount"], F.lit(0))).cast(MONEY_SUM))
    return invoices.select("id", "tenant_id", "invoice_number", "amount",
                           F.size(items).cast("int").alias("line_count"),
                           total.cast(MONEY_SUM).alias("lines_total"),
                           ordered.alias("line_items"))


def search_invoices(invoices: DataFrame, term: str, page: int = 1, page_size: int = 50) -> DataFrame:
    """Invoices whose text fields contain ``term`` (any case), largest amount first, paged per tenant."""
    fields = ["invoice_number", "type", "customer_vendor", "currency", "status", "dispute_status"]
    hit = F.lit(False)
    for c in fields:
        hit = hit | contains_ci(F.col(c), term)
    rows = invoices.filter(hit).select("tenant_id", "id", "customer_vendor", "amount")
    paged = top_k(rows, ["tenant_id"], [F.col("amount").desc_nulls_last(), F.col("id").asc()], page_size,
                  offset=(page - 1) * page_size)
    return paged.select("tenant_id", F.col("rank").cast("int"), "id", "customer_vendor", "amount")


def lookup_invoices(invoices: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored invoices named by ``keys`` (tenant_id, id), each once; unknown keys give nothing."""
    return invoices.join(keys.select("tenant_id", "id").distinct(), ["tenant_id", "id"], "left_semi")


def tenant_finance_overview(tenants: DataFrame, invoices: DataFrame, bank_transactions: DataFrame,
                            as_of: str | dt.date, cash_days: int = 30) -> DataFrame:
    """Receivable and payable exposure and recent net cash, one row per tenant."""
    day = F.lit(as_of).cast("date")
    overdue = (F.col("due_date") < day) & _unpaid()
    exposure = invoices.groupBy("tenant_id").agg(
        F.count_if((F.col("type") == "receivable") & _unpaid()).alias("ar_open"),
        F.sum(F.when((F.col("type") == "receivable") & overdue, F.col("amount"))).alias("ar_overdue_amt"),
        F.sum(F.when((F.col("type") == "payable") & overdue, F.col("amount"))).alias("ap_overdue_amt"))
    cash = (bank_transactions.filter(F.col("transaction_date") >= F.date_sub(day, cash_days))
            .groupBy("tenant_id").agg(F.sum("amount").alias("net_cash_30d")))
    out = _tenant_rows(tenants).join(exposure, "tenant_id", "left").join(cash, "tenant_id", "left")
    zero = F.lit(0)
    return out.select("tenant_id", F.coalesce("ar_open", zero).cast("bigint").alias("ar_open"),
                      *[F.coalesce(c, zero).cast(MONEY_SUM).alias(c)
                        for c in ("ar_overdue_amt", "ap_overdue_amt", "net_cash_30d")])


INVOICE_CHANGE_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("paid_date", T.StringType()),
    T.StructField("dispute_status", T.StringType()),
])


def invoice_changes(record_changes: DataFrame, invoices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid invoice update requests, parsed, and the rejected ones with a reason.

    A request is valid when it targets an invoice of the same tenant and its
    body is a JSON object.  ``paid_date`` text that is not a yyyy-mm-dd date is
    treated as absent.
    """
    req = record_changes.filter((F.col("entity") == "invoices") & (F.col("action") == "update"))
    known = invoices.select("tenant_id", F.col("id").alias("record_id"), F.lit(True).alias("_known"))
    req = req.join(known, ["tenant_id", "record_id"], "left")
    is_object = F.json_object_keys(F.col("body")).isNotNull()
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown invoice"))
              .when(~F.coalesce(is_object, F.lit(False)), F.lit("body is not a JSON object")))
    req = req.withColumn("reject_reason", reason)
    rejected = req.filter(F.col("reject_reason").isNotNull()).select(
        "seq", "tenant_id", "record_id", "changed_at", "body", "reject_reason")
    body = F.from_json(F.col("body"), INVOICE_CHANGE_SCHEMA)
    valid = (req.filter(F.col("reject_reason").isNull())
             .select("seq", "tenant_id", F.col("record_id").alias("id"), body.alias("b"))
             .select("seq", "tenant_id", "id", F.col("b.status").alias("status"),
                     F.try_to_date(F.col("b.paid_date"), "yyyy-MM-dd").alias("paid_date"),
                     F.col("b.dispute_status").alias("dispute_status")))
    return valid, rejected


def apply_invoice_changes(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Next invoice state after applying ``changes`` in ``seq`` order.

    For each field the latest change carrying a non-null value wins, which is
    the same as applying the changes one by one; older values are kept
    otherwise.  All other columns stay as they are.  ``applied`` counts the valid
    changes per invoice; a count from earlier changes is replaced.  The changes
    are reduced to one row per invoice before the join.
    """
    return patch_records(invoices, changes, ["status", "paid_date", "dispute_status"], stamp=None, count="applied")


INVOICE_AGING_SQL = """
WITH o AS (
  SELECT tenant_id, amount, DATE '2026-07-01' - due_date AS d FROM invoices
  WHERE type = 'receivable' AND status IS NOT NULL AND status <> 'paid'),
a AS (
  SELECT tenant_id,
    count(*) FILTER (WHERE d <= 0) c0, sum(amount) FILTER (WHERE d <= 0) a0,
    count(*) FILTER (WHERE d BETWEEN 1 AND 30) c1, sum(amount) FILTER (WHERE d BETWEEN 1 AND 30) a1,
    count(*) FILTER (WHERE d BETWEEN 31 AND 60) c2, sum(amount) FILTER (WHERE d BETWEEN 31 AND 60) a2,
    count(*) FILTER (WHERE d >= 61) c3, sum(amount) FILTER (WHERE d >= 61) a3
  FROM o GROUP BY 1)
SELECT t.id AS tenant_id,
  CAST(coalesce(c0, 0) AS BIGINT) current_count, CAST(a0 AS DECIMAL(28,2)) current_amt,
  CAST(coalesce(c1, 0) AS BIGINT) d30_count, CAST(a1 AS DECIMAL(28,2)) d30_amt,
  CAST(coalesce(c2, 0) AS BIGINT) d60_count, CAST(a2 AS DECIMAL(28,2)) d60_amt,
  CAST(coalesce(c3, 0) AS BIGINT) d90_count, CAST(a3 AS DECIMAL(28,2)) d90_amt
FROM tenants t LEFT JOIN a ON a.tenant_id = t.id
"""

INVOICE_SUMMARY_SQL = """
WITH a AS (
  SELECT tenant_id, count(*) total, sum(amount) total_amount,
         sum(amount) FILTER (WHERE status = 'paid') paid,
         sum(amount) FILTER (WHERE due_date < DATE '2026-07-01' AND status IS NOT NULL AND status <> 'paid') overdue
  FROM invoices WHERE type = 'receivable' GROUP BY 1)
SELECT t.id AS tenant_id, CAST(coalesce(total, 0) AS BIGINT) total,
  CAST(total_amount AS DECIMAL(28,2)) total_amount, CAST(paid AS DECIMAL(28,2)) paid,
  CAST(overdue AS DECIMAL(28,2)) overdue
FROM tenants t LEFT JOIN a ON a.tenant_id = t.id
"""

INVOICE_LIST_SQL = """
SELECT * FROM (
  SELECT tenant_id,
    CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY issued_date DESC NULLS FIRST, id DESC) AS INTEGER) AS rank,
    id, invoice_number, type, customer_vendor, amount, issued_date, due_date, status
  FROM invoices) WHERE rank <= 50
"""

INVOICE_SEARCH_VIEW_SQL = """
SELECT * FROM (
  SELECT tenant_id,
    CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY amount DESC NULLS LAST, id ASC) AS INTEGER) AS rank,
    id, customer_vendor, amount
  FROM invoices
  WHERE coalesce(contains(lower(invoice_number), 'gmbh'), false) OR coalesce(contains(lower(type), 'gmbh'), false)
     OR coalesce(contains(lower(customer_vendor), 'gmbh'), false) OR coalesce(contains(lower(currency), 'gmbh'), false)
     OR coalesce(contains(lower(status), 'gmbh'), false) OR coalesce(contains(lower(dispute_status), 'gmbh'), false)
) WHERE rank <= 50
"""

LOOKUP_CHANGED_INVOICES_SQL = """
SELECT i.id, i.tenant_id, i.invoice_number, i.status, i.amount FROM invoices i
WHERE EXISTS (SELECT 1 FROM record_changes c
              WHERE c.entity = 'invoices' AND c.tenant_id = i.tenant_id AND c.record_id = i.id)
"""

TENANT_FINANCE_OVERVIEW_SQL = """
WITH i AS (
  SELECT tenant_id,
    count(*) FILTER (WHERE type = 'receivable' AND status IS NOT NULL AND status <> 'paid') ar_open,
    sum(amount) FILTER (WHERE type = 'receivable' AND due_date < DATE '2026-07-01' AND status IS NOT NULL AND status <> 'paid') ar_o,
    sum(amount) FILTER (WHERE type = 'payable' AND due_date < DATE '2026-07-01' AND status IS NOT NULL AND status <> 'paid') ap_o
  FROM invoices GROUP BY 1),
b AS (SELECT tenant_id, sum(amount) net FROM bank_transactions
      WHERE transaction_date >= DATE '2026-07-01' - INTERVAL 30 DAY GROUP BY 1)
SELECT t.id AS tenant_id, CAST(coalesce(ar_open, 0) AS BIGINT) ar_open,
  CAST(coalesce(ar_o, 0) AS DECIMAL(28,2)) ar_overdue_amt, CAST(coalesce(ap_o, 0) AS DECIMAL(28,2)) ap_overdue_amt,
  CAST(coalesce(net, 0) AS DECIMAL(28,2)) net_cash_30d
FROM tenants t LEFT JOIN i ON i.tenant_id = t.id LEFT JOIN b ON b.tenant_id = t.id
"""

INVOICE_WITH_LINES_SQL = """
SELECT id, tenant_id, invoice_number, amount,
  CAST(coalesce(len(line_items), 0) AS INTEGER) AS line_count,
  CAST(coalesce(list_sum([coalesce(x.amount, 0) FOR x IN line_items]), 0) AS DECIMAL(28,2)) AS lines_total,
  coalesce([s.v FOR s IN list_sort([{'k1': x.line_no, 'k2': x.description, 'k3': x.amount, 'v': x}
                                   FOR x IN line_items], 'ASC', 'NULLS FIRST')], []) AS line_items
FROM invoices
"""

PATCH_INVOICES_SQL = """
WITH c AS (
  SELECT r.seq, r.tenant_id, r.record_id AS id,
         json_extract_string(r.body, '$.status') AS status,
         try_cast(json_extract_string(r.body, '$.paid_date') AS DATE) AS paid_date,
         json_extract_string(r.body, '$.dispute_status') AS dispute_status
  FROM record_changes r
  WHERE r.entity = 'invoices' AND r.action = 'update' AND json_valid(r.body)
    AND json_type(r.body) = 'OBJECT'
    AND EXISTS (SELECT 1 FROM invoices i WHERE i.tenant_id = r.tenant_id AND i.id = r.record_id)),
l AS (
  SELECT tenant_id, id, count(*) AS applied,
         arg_max(status, seq) FILTER (WHERE status IS NOT NULL) AS status,
         arg_max(paid_date, seq) FILTER (WHERE paid_date IS NOT NULL) AS paid_date,
         arg_max(dispute_status, seq) FILTER (WHERE dispute_status IS NOT NULL) AS dispute_status
  FROM c GROUP BY 1, 2)
SELECT i.id, i.tenant_id, coalesce(l.status, i.status) AS status,
       coalesce(l.paid_date, i.paid_date) AS paid_date,
       coalesce(l.dispute_status, i.dispute_status) AS dispute_status,
       CAST(coalesce(l.applied, 0) AS BIGINT) AS applied
FROM invoices i LEFT JOIN l ON l.tenant_id = i.tenant_id AND l.id = i.id
"""
