"""ERP sync: KPI tables, snapshots, the per-tenant sync outcome, cursors and incremental selection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.erp_reports import kpi_data_type
from ledgerlake.sources.erp import REPORT_KINDS, is_parseable, record_list, with_envelope

ERP_PROVIDERS = ("quickbooks", "xero")
FINANCE_DASHBOARDS = (1, 2, 3, 4, 5)


def kpi_definitions(kpis: DataFrame) -> DataFrame:
    """One definition per (tenant, dashboard, KPI key), created by the first document that produced it."""
    first = "first_seq" if "first_seq" in kpis.columns else "seq"
    return kpis.groupBy("tenant_id", "dashboard_id", F.col("key").alias("metric_key")).agg(
        F.min(first).alias("first_seq")).select(
        "tenant_id", "dashboard_id", "metric_key", kpi_data_type(F.col("metric_key")).alias("data_type"),
        "first_seq")


def register_definitions(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Add unseen definitions to ``existing``; existing definitions never change."""
    key = ["tenant_id", "dashboard_id", "metric_key"]
    return existing.unionByName(fresh.join(existing.select(*key), key, "left_anti"))


def kpi_values(kpis: DataFrame) -> DataFrame:
    """One value per (tenant, dashboard, key, UTC sync day); the latest fetch of the day wins (then seq).

    ``kpis`` carries each document's ``fetched_at`` and ``provider``.
    """
    return kpis.groupBy("tenant_id", "dashboard_id", "key", F.to_date("fetched_at").alias("recorded_at")).agg(
        F.max_by(F.struct("raw", "display", F.col("provider").alias("source")),
                 F.struct("fetched_at", "seq")).alias("v")).select(
        "tenant_id", "dashboard_id", "key", "recorded_at", "v.raw", "v.display", "v.source")


def kpi_snapshots(kpis: DataFrame) -> DataFrame:
    """Current snapshot rows: per (tenant, dashboard) the KPIs of the latest document that produced any."""
    latest = kpis.groupBy("tenant_id", "dashboard_id").agg(
        F.max(F.struct("fetched_at", "seq")).alias("last")).select(
        "tenant_id", "dashboard_id", F.col("last.seq").alias("seq"))
    rows = kpis.join(latest, ["tenant_id", "dashboard_id", "seq"], "left_semi")
    return rows.select("tenant_id", "dashboard_id", "key", "raw", "display", F.lit(0.0).alias("delta"),
                       F.col("provider").alias("source"), "seq")


def dashboard_snapshot(tenants: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per tenant and finance dashboard: the snapshot as a map, empty with source ``none`` when absent.

    A map holds one dashboard's few KPIs, so it is built per (tenant,
    dashboard) group; tenants get their five dashboard rows by ``explode``.
    """
    maps = snapshots.groupBy("tenant_id", "dashboard_id").agg(
        F.map_from_entries(F.collect_list(F.struct(
            "key", F.struct("raw", "display", "delta", "source")))).alias("kpis"),
        F.first("source").alias("source"))
    grid = tenants.select(F.col("id").alias("tenant_id"),
                          F.explode(F.array(*[F.lit(d) for d in FINANCE_DASHBOARDS])).alias("dashboard_id"))
    out = grid.join(maps, ["tenant_id", "dashboard_id"], "left")
    empty = F.create_map().cast("map<string,struct<raw:double,display:string,delta:double,source:string>>")
    kpis = F.coalesce(F.col("kpis"), empty)
    return out.select("tenant_id", F.col("dashboard_id").cast("int"), F.coalesce("source", F.lit("none")).alias("source"),
                      F.size(kpis).cast("int").alias("kpi_count"), kpis.alias("kpis"))


def kpi_history(values: DataFrame, as_of: str | dt.date, days: int = 30, dashboard_id: int | None = None,
                key: str | None = None) -> DataFrame:
    """Stored KPI values since ``as_of - days`` (no upper bound), by date."""
    rows = values.filter(F.col("recorded_at") >= F.date_sub(F.lit(as_of).cast("date"), days))
    if dashboard_id is not None:
        rows = rows.filter(F.col("dashboard_id") == dashboard_id)
    if key is not None:
        rows = rows.filter(F.col("key") == key)
    return rows


def active_erp_connections(connections: DataFrame) -> DataFrame:
    """(tenant_id, provider, connection_id, last_sync_at) of each tenant's lowest-id active ERP connection."""
    active = connections.filter((F.col("status") == "active") & F.col("provider").isin(*ERP_PROVIDERS))
    return active.groupBy("tenant_id", "provider").agg(
        F.min_by(F.struct(F.col("id").alias("connection_id"), "last_sync_at", "sync_count"), "id").alias("c")
    ).select("tenant_id", "provider", "c.connection_id", "c.last_sync_at", "c.sync_count")


def document_stats(documents: DataFrame) -> DataFrame:
    """Per document: parseable flag and the number of entity records it holds.

    Works on any slice of the documents (a whole landing or one micro-batch);
    :func:`sync_outcome` sums these per tenant and provider.
    """
    ok = is_parseable(F.col("body"))
    records = F.when(~F.col("kind").isin(*REPORT_KINDS) & ok,
                     F.coalesce(F.size(record_list()), F.lit(0))).otherwise(F.lit(0))
    return with_envelope(documents).select("seq", "tenant_id", "provider", "kind", "fetched_at", ok.alias("parseable"),
                            records.cast("bigint").alias("records"))


def sync_outcome_parts(stats: DataFrame) -> DataFrame:
    """Additive per-(tenant, provider) partial outcome of a slice of documents."""
    return stats.groupBy("tenant_id", "provider").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(~F.col("parseable")).alias("rejected"),
        F.collect_set(F.when(F.col("parseable"), F.col("kind"))).alias("sections"),
        F.sum("records").alias("records"),
        F.max(F.when(F.col("parseable"), F.col("fetched_at"))).alias("last_fetched_at"))


def fold_outcome_parts(parts: DataFrame) -> DataFrame:
    """Partial outcomes of several slices as one per (tenant, provider)."""
    return parts.groupBy("tenant_id", "provider").agg(
        F.sum("documents").alias("documents"), F.sum("rejected").alias("rejected"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("sections")))).alias("sections"),
        F.sum("records").alias("records"), F.max("last_fetched_at").alias("last_fetched_at"))


def combine_outcome_parts(parts: DataFrame, connections: DataFrame) -> DataFrame:
    """Final sync outcome per (tenant, provider) with an active connection, from partial outcomes."""
    merged = fold_outcome_parts(parts)
    active = active_erp_connections(connections).select("tenant_id", "provider")
    out = merged.join(active, ["tenant_id", "provider"], "left_semi")
    return out.select(
        "tenant_id", "provider",
        F.when(F.col("documents") > F.col("rejected"), F.lit("success")).otherwise(F.lit("failed")).alias("status"),
        "sections", F.col("documents").cast("bigint"), F.col("rejected").cast("bigint"),
        F.col("records").cast("bigint"), "last_fetched_at")


def sync_outcome(documents: DataFrame, connections: DataFrame) -> DataFrame:
    """One outcome row per (tenant, provider) with an active connection and at least one document.

    documents and rejected count landed documents (a response landed twice
    counts twice); sections are the sorted kinds of parseable documents;
    records counts entity records in parseable entity documents.
    """
    return combine_outcome_parts(sync_outcome_parts(document_stats(documents)), connections)


def newest_updates(records: DataFrame) -> DataFrame:
    """``(tenant_id, provider, newest_update)``: when the latest changed of the loaded records was changed in its system."""
    times = F.from_json("record", "struct<MetaData: struct<LastUpdatedTime: string>, UpdatedDateUTC: string>")
    updated = F.coalesce(times["MetaData"]["LastUpdatedTime"], times["UpdatedDateUTC"]).try_cast("timestamp")
    return records.groupBy("tenant_id", "provider").agg(F.max(updated).alias("newest_update"))


def with_cursors(connections: DataFrame, synced: DataFrame | None) -> DataFrame:
    """``connections`` as they are now with the cursors that earlier syncs left in ``synced``."""
    if synced is None:
        return connections
    left = synced.select("id", F.struct("last_sync_at", "sync_count").alias("_left"))
    return connections.join(left, "id", "left").select(*(
        F.coalesce(f"_left.{c}", c).alias(c) if c in ("last_sync_at", "sync_count") else c for c in connections.columns))


def advance_cursors(connections: DataFrame, outcome: DataFrame, updates: DataFrame) -> DataFrame:
    """The connections after a sync: successful ones count one more and stand at the newest record update loaded.

    ``updates`` comes from :func:`newest_updates`.  The time of a record's change is
    used, not that of its fetch: a change made before a fetch can arrive after it.
    A cursor never moves back, and a failed sync leaves it where it was.
    """
    done = outcome.filter(F.col("status") == "success").join(updates, ["tenant_id", "provider"], "left").select(
        "tenant_id", "provider", F.struct("newest_update").alias("_done"))
    out = connections.join(done, ["tenant_id", "provider"], "left")
    moved = F.col("_done").isNotNull() & F.coalesce(F.col("status") == "active", F.lit(False))
    moves = {"last_sync_at": F.greatest("last_sync_at", "_done.newest_update"),
             "sync_count": (F.coalesce("sync_count", F.lit(0)) + 1).cast("int")}
    return out.select(*(F.when(moved, moves[c]).otherwise(F.col(c)).alias(c) if c in moves else c for c in connections.columns))


def sync_log(outcome: DataFrame) -> DataFrame:
    """One sync log row per outcome, timed at its newest parseable document."""
    error = F.when(F.col("status") == "success", F.lit(None).cast("string")).otherwise(
        F.lit("no parseable document"))
    return outcome.select("tenant_id", F.col("provider").alias("source"), "status",
                          F.col("records").alias("row_count"), error.alias("error"),
                          F.col("sections"), F.col("last_fetched_at").alias("created_at"))


def sync_history(log: DataFrame, limit: int = 50) -> DataFrame:
    """Latest ``limit`` ERP sync runs per tenant, newest first (nulls first), ties by source."""
    rows = log.filter(F.col("source").isin(*ERP_PROVIDERS))
    w = Window.partitionBy("tenant_id").orderBy(F.col("created_at").desc_nulls_first(), F.col("source").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)
    return ranked.select("tenant_id", F.col("rank").cast("int"), "source", "status", "row_count", "error",
                         "created_at")


def synced_row_counts(documents: DataFrame, invoices: DataFrame, purchase_orders: DataFrame,
                      accounts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Row counts of the four ERP-loaded tables per tenant that has any landed document; 0 when none."""
    tenants = documents.select("tenant_id").distinct()
    out = tenants
    for name, table in (("invoices", invoices), ("purchase_orders", purchase_orders), ("accounts", accounts),
                        ("suppliers", suppliers)):
        out = out.join(table.groupBy("tenant_id").agg(F.count(F.lit(1)).alias(name)), "tenant_id", "left")
    return out.select("tenant_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                     for c in ("invoices", "purchase_orders", "accounts", "suppliers")])


INCREMENTAL_KINDS = ("invoices", "bills", "purchase_orders")


def incremental_extract(records: DataFrame, connections: DataFrame, as_of: str | dt.datetime,
                        full_window_days: int = 90) -> DataFrame:
    """Records a sync must load given each tenant's connection cursor and mode.

    quickbooks with a cursor syncs incrementally: only invoices, bills and
    purchase orders updated strictly after the cursor.  Otherwise (and always
    for xero) the sync is full, except that quickbooks invoices must be dated
    after ``as_of - full_window_days``.
    """
    conn = active_erp_connections(connections)
    rows = records.join(conn, ["tenant_id", "provider"], "inner")
    incremental = (F.col("provider") == "quickbooks") & F.col("last_sync_at").isNotNull()
    meta = F.from_json("record", "struct<MetaData: struct<LastUpdatedTime: string>, TxnDate: string>")
    updated = meta["MetaData"]["LastUpdatedTime"].try_cast("timestamp")
    txn_date = F.try_to_date(F.substring_index(meta["TxnDate"], "T", 1), "yyyy-MM-dd")
    window_start = F.date_sub(F.to_date(F.lit(as_of).cast("timestamp")), full_window_days)
    keep_incremental = F.col("kind").isin(*INCREMENTAL_KINDS) & F.coalesce(updated > F.col("last_sync_at"),
                                                                            F.lit(False))
    keep_full = F.when((F.col("provider") == "quickbooks") & (F.col("kind") == "invoices"),
                       F.coalesce(txn_date > window_start, F.lit(False))).otherwise(F.lit(True))
    kept = rows.filter(F.when(incremental, keep_incremental).otherwise(keep_full))
    return kept.select("seq", "pos", "tenant_id", "provider", "kind",
                       F.when(incremental, F.lit("incremental")).otherwise(F.lit("full")).alias("mode"))


def latest_kpis(kpis: DataFrame) -> DataFrame:
    """Per (tenant, dashboard, key, UTC day) the KPI row of the day's latest fetch, then highest ``seq``.

    ``first_seq`` keeps the first document that had the KPI.  The rows can be folded
    with later or earlier ones by calling this on both, and hold all that
    :func:`kpi_definitions`, :func:`kpi_values` and :func:`kpi_snapshots` need: the
    latest document of a dashboard is also the latest of its day for each of its KPIs.
    """
    first = F.col("first_seq") if "first_seq" in kpis.columns else F.col("seq")
    row = F.struct("seq", "raw", "display", "provider", "fetched_at")
    return kpis.groupBy("tenant_id", "dashboard_id", "key", F.to_date("fetched_at").alias("day")).agg(
        F.max_by(row, F.struct("fetched_at", "seq")).alias("row"), F.min(first).alias("first_seq")).select(
        "tenant_id", "dashboard_id", "key", "day", "row.*", "first_seq")


def merge_kpi_values(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fold a newer sync's KPI values into the stored ones: a newer value for the same
    (tenant, dashboard, key, day) replaces the stored one; everything else is kept."""
    key = ["tenant_id", "dashboard_id", "key", "recorded_at"]
    return existing.join(fresh.select(*key), key, "left_anti").unionByName(fresh.select(*existing.columns))


def replace_snapshots(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Replace the whole snapshot of every (tenant, dashboard) present in ``fresh``; keep the others."""
    key = ["tenant_id", "dashboard_id"]
    kept = existing.join(fresh.select(*key).distinct(), key, "left_anti")
    return kept.unionByName(fresh.select(*existing.columns))


ERP_BATCH_SYNC_SQL = """
WITH conn AS (
  SELECT DISTINCT tenant_id, provider FROM data_connections
  WHERE status = 'active' AND provider IN ('quickbooks', 'xero')),
d AS (
  SELECT e.*, json_valid(e.body) AS ok,
    CASE WHEN NOT json_valid(e.body)
              OR e.kind IN ('profit_and_loss', 'balance_sheet', 'cash_flow', 'ar_aging', 'ap_aging', 'trial_balance')
         THEN 0
         WHEN e.provider = 'quickbooks' AND starts_with(ltrim(e.body), '[') THEN json_array_length(e.body)
         WHEN e.provider = 'quickbooks' THEN coalesce(
           json_array_length(e.body, '$.QueryResponse.Invoice'), json_array_length(e.body, '$.QueryResponse.Bill'),
           json_array_length(e.body, '$.QueryResponse.Account'), json_array_length(e.body, '$.QueryResponse.Vendor'),
           json_array_length(e.body, '$.QueryResponse.Customer'),
           json_array_length(e.body, '$.QueryResponse.PurchaseOrder'), 0)
         ELSE coalesce(json_array_length(e.body, '$.Invoices'), json_array_length(e.body, '$.Accounts'),
           json_array_length(e.body, '$.Contacts'), json_array_length(e.body, '$.BankTransactions'),
           json_array_length(e.body, '$.PurchaseOrders'), 0) END AS records
  FROM erp_documents e JOIN conn USING (tenant_id, provider))
SELECT tenant_id, provider,
  CASE WHEN count(*) FILTER (WHERE ok) > 0 THEN 'success' ELSE 'failed' END AS status,
  coalesce(list_sort(list_distinct(list(kind) FILTER (WHERE ok))), []) AS sections,
  count(*) AS documents, count(*) FILTER (WHERE NOT ok) AS rejected,
  CAST(sum(records) AS BIGINT) AS records, max(fetched_at) FILTER (WHERE ok) AS last_fetched_at
FROM d GROUP BY 1, 2
"""

SYNC_HISTORY_SQL = """
WITH o AS (""" + ERP_BATCH_SYNC_SQL + """)
SELECT tenant_id,
  CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY last_fetched_at DESC NULLS FIRST, provider ASC) AS INTEGER)
    AS rank,
  provider AS source, status, records AS row_count,
  CASE WHEN status = 'success' THEN NULL ELSE 'no parseable document' END AS error, last_fetched_at AS created_at
FROM o
"""


ERP_SYNCED_ROW_COUNTS_SQL = r"""
WITH docs AS (
  SELECT e.seq, e.tenant_id, e.provider, e.kind, e.body FROM erp_documents e
  WHERE json_valid(e.body)
    AND e.kind NOT IN ('profit_and_loss', 'balance_sheet', 'cash_flow', 'ar_aging', 'ap_aging', 'trial_balance')),
lists AS (
  SELECT tenant_id, provider, kind,
    CASE WHEN provider = 'quickbooks' AND starts_with(ltrim(body), '[') THEN CAST(json(body) AS JSON[])
         WHEN provider = 'quickbooks' THEN CAST(coalesce(json_extract(body, '$.QueryResponse.Invoice'),
              json_extract(body, '$.QueryResponse.Bill'), json_extract(body, '$.QueryResponse.Account'),
              json_extract(body, '$.QueryResponse.Vendor'), json_extract(body, '$.QueryResponse.Customer'),
              json_extract(body, '$.QueryResponse.PurchaseOrder')) AS JSON[])
         ELSE CAST(coalesce(json_extract(body, '$.Invoices'), json_extract(body, '$.Accounts'),
              json_extract(body, '$.Contacts'), json_extract(body, '$.BankTransactions'),
              json_extract(body, '$.PurchaseOrders')) AS JSON[]) END AS recs
  FROM docs),
recs AS (SELECT tenant_id, provider, kind, unnest(recs) AS r FROM lists),
keyed AS (
  SELECT tenant_id, provider, kind, r, json_extract_string(r, '$.Type') AS xtype,
    CASE WHEN provider = 'quickbooks' THEN json_extract_string(r, '$.Id')
         WHEN kind = 'invoices' THEN json_extract_string(r, '$.InvoiceID')
         WHEN kind = 'accounts' THEN json_extract_string(r, '$.AccountID')
         WHEN kind = 'contacts' THEN json_extract_string(r, '$.ContactID')
         WHEN kind = 'purchase_orders' THEN json_extract_string(r, '$.PurchaseOrderID') END AS ext
  FROM recs),
entities AS (
  SELECT tenant_id, 'invoices' AS tbl, provider AS src, ext FROM keyed
  WHERE kind = 'invoices' AND (provider = 'quickbooks' OR xtype = 'ACCREC')
  UNION SELECT tenant_id, 'purchase_orders', provider || '_bill', ext FROM keyed
  WHERE (provider = 'quickbooks' AND kind = 'bills') OR (provider = 'xero' AND kind = 'invoices' AND xtype = 'ACCPAY')
  UNION SELECT tenant_id, 'purchase_orders', provider, ext FROM keyed WHERE kind = 'purchase_orders'
  UNION SELECT tenant_id, 'accounts', provider, ext FROM keyed
  WHERE kind = 'accounts' AND (provider = 'xero' OR json_extract_string(r, '$.Active') = 'true')
  UNION SELECT tenant_id, 'suppliers', provider, ext FROM keyed
  WHERE (provider = 'quickbooks' AND kind = 'vendors' AND json_extract_string(r, '$.Active') = 'true')
     OR (provider = 'xero' AND kind = 'contacts' AND json_extract_string(r, '$.IsSupplier') = 'true')),
counted AS (
  SELECT tenant_id, tbl, count(*) AS n FROM entities WHERE coalesce(ext, '') <> '' GROUP BY 1, 2),
tenants_with_docs AS (SELECT DISTINCT tenant_id FROM erp_documents)
SELECT t.tenant_id,
  coalesce(max(n) FILTER (WHERE tbl = 'invoices'), 0) AS invoices,
  coalesce(max(n) FILTER (WHERE tbl = 'purchase_orders'), 0) AS purchase_orders,
  coalesce(max(n) FILTER (WHERE tbl = 'accounts'), 0) AS accounts,
  coalesce(max(n) FILTER (WHERE tbl = 'suppliers'), 0) AS suppliers
FROM tenants_with_docs t LEFT JOIN counted c USING (tenant_id) GROUP BY 1
"""


ERP_INCREMENTAL_EXTRACT_SQL = r"""
WITH lists AS (
  SELECT seq, tenant_id, provider, kind,
    CASE WHEN provider = 'quickbooks' AND starts_with(ltrim(body), '[') THEN CAST(json(body) AS JSON[])
         WHEN provider = 'quickbooks' THEN CAST(coalesce(json_extract(body, '$.QueryResponse.Invoice'),
              json_extract(body, '$.QueryResponse.Bill'), json_extract(body, '$.QueryResponse.Account'),
              json_extract(body, '$.QueryResponse.Vendor'), json_extract(body, '$.QueryResponse.Customer'),
              json_extract(body, '$.QueryResponse.PurchaseOrder')) AS JSON[])
         ELSE CAST(coalesce(json_extract(body, '$.Invoices'), json_extract(body, '$.Accounts'),
              json_extract(body, '$.Contacts'), json_extract(body, '$.BankTransactions'),
              json_extract(body, '$.PurchaseOrders')) AS JSON[]) END AS recs
  FROM erp_documents
  WHERE json_valid(body)
    AND kind NOT IN ('profit_and_loss', 'balance_sheet', 'cash_flow', 'ar_aging', 'ap_aging', 'trial_balance')),
recs AS (
  SELECT seq, tenant_id, provider, kind, generate_subscripts(recs, 1) - 1 AS pos, unnest(recs) AS r FROM lists),
conn AS (
  SELECT tenant_id, provider, last_sync_at FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, provider ORDER BY id) AS rn FROM data_connections
    WHERE status = 'active' AND provider IN ('quickbooks', 'xero')) WHERE rn = 1),
j AS (
  SELECT recs.*, conn.last_sync_at,
         provider = 'quickbooks' AND conn.last_sync_at IS NOT NULL AS incremental
  FROM recs JOIN conn USING (tenant_id, provider))
SELECT seq, CAST(pos AS INTEGER) AS pos, tenant_id, provider, kind,
       CASE WHEN incremental THEN 'incremental' ELSE 'full' END AS mode
FROM j
WHERE CASE WHEN incremental THEN kind IN ('invoices', 'bills', 'purchase_orders') AND coalesce(
             TRY_CAST(json_extract_string(r, '$.MetaData.LastUpdatedTime') AS TIMESTAMPTZ) > last_sync_at, false)
           WHEN provider = 'quickbooks' AND kind = 'invoices' THEN coalesce(
             CAST(try_strptime(split_part(json_extract_string(r, '$.TxnDate'), 'T', 1), '%Y-%m-%d') AS DATE)
               > DATE '2026-07-01' - INTERVAL 90 DAY, false)
           ELSE true END
"""
