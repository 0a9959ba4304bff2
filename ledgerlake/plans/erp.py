"""ERP jobs: unwrap landed documents, parse statements, map and merge entities, build KPIs, sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import erp_entities as ent
from ledgerlake.operators import erp_reports as rep
from ledgerlake.operators import erp_sync as sync
from ledgerlake.operators import webhooks
from ledgerlake.session import checkpoint_root, scratch_path
from ledgerlake.sources import erp
from ledgerlake.sources.sinks import append_rows, write_version
from ledgerlake.sources.table_set import TableSet
from ledgerlake.sources.tables import read_table

FINANCE_AS_OF = "2026-07-01"
SYNC_AS_OF = "2026-07-01 00:00:00"


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "erp_documents")


def erp_entity_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every record of the landed documents; documents that can't be parsed are added to ``rejects`` below ``out_dir``."""
    docs = _docs(spark, tables_dir)
    append_rows(erp.split_parseable(docs)[1], f"{out_dir or scratch_path(spark, 'erp_entity_records')}/rejects")
    return erp.entity_records(docs)


def erp_report_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return erp.report_nodes(_docs(spark, tables_dir))


NORMALIZED_COLUMNS = {
    "invoices": ["seq", "pos", "tenant_id", "external_source", "external_id", "invoice_number", "customer_name",
                 "issue_date", "due_date", "status", "subtotal", "tax_amount", "total_amount", "amount_due",
                 "currency", "notes"],
    "bills": ["seq", "pos", "tenant_id", "source", "external_id", "vendor_name", "order_date", "expected_date",
              "total_amount", "status"],
    "accounts": ["seq", "pos", "tenant_id", "external_source", "external_id", "account_code", "account_name",
                 "account_type", "account_subtype", "balance", "is_active"],
    "vendors": ["seq", "pos", "tenant_id", "external_source", "external_id", "supplier_name", "email", "phone",
                "outstanding_balance", "status"],
    "purchase_orders": ["seq", "pos", "tenant_id", "source", "external_id", "vendor_name", "order_date",
                        "total_amount", "status"],
}

MAPPERS = {
    "invoices": ent.normalize_invoices,
    "bills": ent.normalize_bills,
    "accounts": ent.normalize_accounts,
    "vendors": ent.normalize_vendors,
    "purchase_orders": ent.normalize_purchase_orders,
}


def _normalized(spark: SparkSession, tables_dir: str, entity: str, out_dir: str | None) -> DataFrame:
    """The landed records of one kind in the library's columns; those without an id are added to ``rejects`` below ``out_dir``."""
    rows, rejects = MAPPERS[entity](erp.entity_records(_docs(spark, tables_dir)))
    append_rows(rejects, f"{out_dir or scratch_path(spark, f'normalize_{entity}')}/rejects")
    return rows.select(*NORMALIZED_COLUMNS[entity])


def normalize_invoices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _normalized(spark, tables_dir, "invoices", out_dir)


def normalize_bills(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _normalized(spark, tables_dir, "bills", out_dir)


def normalize_accounts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _normalized(spark, tables_dir, "accounts", out_dir)


def normalize_vendors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _normalized(spark, tables_dir, "vendors", out_dir)


def normalize_purchase_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _normalized(spark, tables_dir, "purchase_orders", out_dir)


def merged_entity_tables(records: DataFrame) -> dict[str, DataFrame]:
    """Current ERP entity tables (invoices, purchase orders with bills, accounts, suppliers) from records."""
    mapped = {entity: mapper(records)[0] for entity, mapper in MAPPERS.items()}
    orders = [mapped[entity].withColumnRenamed("source", "external_source").select(
        "seq", "pos", "tenant_id", "fetched_at", "external_source", "external_id", *ent.ENTITY_TABLE_COLUMNS["erp_purchase_orders"])
        for entity in ("bills", "purchase_orders")]
    rows = {"erp_invoices": mapped["invoices"], "erp_purchase_orders": orders[0].unionByName(orders[1]),
            "erp_gl_accounts": mapped["accounts"], "erp_suppliers": mapped["vendors"]}
    return {name: ent.upsert_entities(df, ent.ENTITY_KEY, ent.ENTITY_TABLE_COLUMNS[name],
                                      ent.ENTITY_TABLE_MUTABLE[name]) for name, df in rows.items()}


def sync_rejects(docs: DataFrame, records: DataFrame) -> DataFrame:
    """Documents that can't be parsed and records without an id, each with its ``reject_reason``."""
    columns = ["seq", "tenant_id", "provider", "kind", "pos", "reject_reason"]
    rejects = erp.split_parseable(docs)[1].withColumn("pos", F.lit(None).cast("int")).select(columns)
    for mapper in MAPPERS.values():
        rejects = rejects.unionByName(mapper(records)[1].select(columns))
    return rejects


def upsert_erp_entities(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every landed ERP record into current entity tables; write each as a new version.

    Returns the current invoice table.
    """
    out_dir = out_dir or scratch_path(spark, "upsert_erp_entities")
    checkpoint_root(spark)
    tables = merged_entity_tables(erp.entity_records(_docs(spark, tables_dir)).checkpoint())
    paths = {name: write_version(df, f"{out_dir}/{name}") for name, df in tables.items()}
    invoices = spark.read.parquet(paths["erp_invoices"])
    return invoices.select("tenant_id", "external_source", "external_id", *ent.INVOICE_TABLE_COLUMNS, "updated_at")


def _statements(docs: DataFrame):
    """Report nodes, headers and per-document statement figures of ``docs``.

    The node table feeds both formats' label searches and the aging rules, so
    it is checkpointed once to the session's checkpoint folder instead of
    walking every tree several times.
    """
    checkpoint_root(docs.sparkSession)
    nodes = erp.report_nodes(docs).checkpoint()
    headers = erp.report_headers(docs).checkpoint()
    figures = rep.statement_figures(rep.report_values(nodes, headers), headers)
    return nodes, headers, figures


def _reports(spark: SparkSession, tables_dir: str, *kinds: str, provider: str | None = None) -> DataFrame:
    """Landed reports of the given kinds and provider; no other report's tree is walked."""
    docs = _docs(spark, tables_dir)
    docs = docs.filter(F.col("kind").isin(*kinds)) if kinds else docs
    return docs.filter(F.col("provider") == provider) if provider else docs


def qbo_report_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _reports(spark, tables_dir, provider="quickbooks")
    return rep.qbo_report_values(erp.report_nodes(docs), erp.report_headers(docs))


def xero_report_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _reports(spark, tables_dir, provider="xero")
    return rep.xero_report_values(erp.report_nodes(docs), erp.report_headers(docs))


def erp_profit_and_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.profit_and_loss(_statements(_reports(spark, tables_dir, "profit_and_loss"))[2])


def erp_balance_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.balance_sheet(_statements(_reports(spark, tables_dir, "balance_sheet"))[2])


def erp_cash_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.cash_flow(_statements(_reports(spark, tables_dir, "cash_flow"))[2])


def qbo_aging_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _reports(spark, tables_dir, "ar_aging", "ap_aging", provider="quickbooks")
    return rep.qbo_aging_totals(erp.report_nodes(docs), erp.report_headers(docs))


def xero_aging_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _reports(spark, tables_dir, "ar_aging", "ap_aging", provider="xero")
    return rep.xero_aging_totals(erp.report_nodes(docs), erp.report_headers(docs))


def document_kpis(docs: DataFrame) -> DataFrame:
    """KPI rows of every parsed statement and aging document, with the document's provider and fetch time."""
    nodes, headers, figures = _statements(docs)
    return rep.statement_kpis(figures, rep.aging_totals(nodes, headers))


def statement_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_kpis(_docs(spark, tables_dir)).select("seq", "tenant_id", "dashboard_id", "key", "raw",
                                                          "display")


def register_kpi_definitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sync.kpi_definitions(document_kpis(_docs(spark, tables_dir)))


def upsert_kpi_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sync.kpi_values(document_kpis(_docs(spark, tables_dir)))


def refresh_kpi_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sync.kpi_snapshots(document_kpis(_docs(spark, tables_dir)))


def erp_dashboard_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    snaps = sync.kpi_snapshots(document_kpis(_docs(spark, tables_dir)))
    return sync.dashboard_snapshot(read_table(spark, tables_dir, "tenants"), snaps)


def kpi_history(spark: SparkSession, tables_dir: str, as_of: str = FINANCE_AS_OF, days: int = 30,
                dashboard_id: int = 1) -> DataFrame:
    """KPI values of one dashboard since ``days`` before ``as_of``; only reports that feed it since then are parsed."""
    kinds = [kind for kind, dashboard in rep.DASHBOARD_OF_KIND.items() if dashboard == dashboard_id]
    recent = F.col("fetched_at") >= F.date_sub(F.lit(as_of).cast("date"), days).cast("timestamp")
    docs = _docs(spark, tables_dir).filter(F.col("kind").isin(*kinds) & recent)
    values = sync.kpi_values(document_kpis(docs))
    return sync.kpi_history(values, as_of, days, dashboard_id).select(
        "tenant_id", "key", "recorded_at", "raw", "display")


def invoice_register_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    inv, _ = ent.normalize_invoices(erp.entity_records(_docs(spark, tables_dir)))
    return ent.invoice_register_kpis(ent.upsert_invoices(inv))


def sync_landed(landed: DataFrame, connections: DataFrame, state_dir: str) -> TableSet:
    """Continue the accounting sync of all tenants below ``state_dir`` with the ``landed`` documents it hasn't loaded yet.

    The first run starts from empty tables.  Every run merges the new documents'
    records into the entity tables, as a load later than all before, and their KPIs
    into the KPI tables; it adds rejects, one log row per tenant and provider and
    the list of documents loaded, and moves the connections' cursors.  All tables
    change together at its end, so a run that stops halfway can simply be repeated.
    Documents are told apart by ``seq`` alone: late ones are loaded too, and without
    new ones nothing changes.
    """
    spark = landed.sparkSession
    checkpoint_root(spark)
    state = TableSet(spark, state_dir)
    loaded = state.read("loaded_documents")
    # Written first, so that all steps see the same documents while more land.
    docs = (landed if loaded is None else landed.join(loaded.select("seq"), "seq", "left_anti")).checkpoint()
    if state.commit and docs.isEmpty():
        return state
    records = erp.entity_records(docs).checkpoint()
    kpis = document_kpis(docs).checkpoint()
    replaced = {}
    for name, table in merged_entity_tables(records).items():
        stored = state.read(name)
        replaced[name] = table if stored is None else ent.load_after(
            stored, table, ent.ENTITY_KEY, ent.ENTITY_TABLE_COLUMNS[name], ent.ENTITY_TABLE_MUTABLE[name])
    for name, fresh, merge in (("kpi_definitions", sync.kpi_definitions(kpis), sync.register_definitions),
                               ("kpi_values", sync.kpi_values(kpis), sync.merge_kpi_values),
                               ("kpi_snapshots", sync.kpi_snapshots(kpis), sync.replace_snapshots)):
        stored = state.read(name)
        replaced[name] = fresh if stored is None else merge(stored, fresh)
    connections = sync.with_cursors(connections, state.read("data_connections"))
    outcome = sync.sync_outcome(docs, connections).checkpoint()
    replaced |= {"sync_outcome": outcome, "data_connections": sync.advance_cursors(connections, outcome, sync.newest_updates(records))}
    state.publish(replaced, {
        "rejects": sync_rejects(docs, records), "loaded_documents": docs.select("seq"),
        "sync_log": sync.sync_log(outcome).withColumn("run", F.lit(state.commit + 1))})
    return state


def erp_batch_sync(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sync all landed documents and return the outcome: one row per tenant and provider."""
    docs, connections = _docs(spark, tables_dir), read_table(spark, tables_dir, "data_connections")
    return sync_landed(docs, connections, out_dir or scratch_path(spark, "erp_batch_sync")).read("sync_outcome")


def erp_synced_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _docs(spark, tables_dir)
    checkpoint_root(spark)
    t = merged_entity_tables(erp.entity_records(docs).checkpoint())
    return sync.synced_row_counts(docs, t["erp_invoices"], t["erp_purchase_orders"], t["erp_gl_accounts"], t["erp_suppliers"])


def sync_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log a sync of all landed documents writes, newest runs first."""
    outcome = sync.sync_outcome(_docs(spark, tables_dir), read_table(spark, tables_dir, "data_connections"))
    return sync.sync_history(sync.sync_log(outcome))


def erp_incremental_extract(spark: SparkSession, tables_dir: str, as_of: str = SYNC_AS_OF) -> DataFrame:
    return sync.incremental_extract(erp.entity_records(_docs(spark, tables_dir)),
                                    read_table(spark, tables_dir, "data_connections"), as_of)


def erp_webhook_intake(spark: SparkSession, tables_dir: str, keys: dict[str, str],
                       out_dir: str | None = None) -> DataFrame:
    """Verify stored webhook deliveries; write rejects with their reason; return the flattened events."""
    accepted, rejected = webhooks.verify_deliveries(read_table(spark, tables_dir, "erp_notifications"), keys)
    append_rows(rejected, f"{out_dir or scratch_path(spark, 'erp_webhook_intake')}/webhook_rejects")
    return webhooks.flatten_events(accepted)


def erp_sync_requests(spark: SparkSession, tables_dir: str, keys: dict[str, str]) -> DataFrame:
    accepted, _ = webhooks.verify_deliveries(read_table(spark, tables_dir, "erp_notifications"), keys)
    return webhooks.sync_requests(accepted, read_table(spark, tables_dir, "data_connections"))
