"""Finance jobs over the ledger, invoice and bank tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import cash, exchange, finance_kpis, invoices as inv, ledger, records
from ledgerlake.session import checkpoint_root, scratch_path
from ledgerlake.sources.sinks import append_rows, write_version
from ledgerlake.sources.table_set import TableSet
from ledgerlake.sources.tables import read_table

FINANCE_AS_OF = "2026-07-01"


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def trial_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.trial_balance(_t(spark, tables_dir, "gl_accounts"), _t(spark, tables_dir, "gl_entries"))


def income_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.income_statement(_t(spark, tables_dir, "gl_accounts"), _t(spark, tables_dir, "gl_entries"))


def balance_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.balance_sheet(_t(spark, tables_dir, "gl_accounts"), _t(spark, tables_dir, "gl_entries"))


def account_ledger(spark: SparkSession, tables_dir: str, limit: int = 500) -> DataFrame:
    return ledger.account_ledger(_t(spark, tables_dir, "gl_accounts"), _t(spark, tables_dir, "gl_entries"), limit)


def chart_of_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.chart_of_accounts(_t(spark, tables_dir, "gl_accounts"))


def append_gl_entries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the stored entries as an incoming batch into an empty ledger table.

    Accepted rows are appended to ``<out_dir>/gl_entries``; rejects go to
    ``<out_dir>/gl_entry_rejects`` with their reason.  Returns the ledger table.
    """
    out_dir = out_dir or scratch_path(spark, "append_gl_entries")
    accepted, rejected = ledger.split_journal_entries(_t(spark, tables_dir, "gl_entries"),
                                                      _t(spark, tables_dir, "gl_accounts"))
    target = f"{out_dir}/gl_entries"
    append_rows(accepted, target)
    append_rows(rejected, f"{out_dir}/gl_entry_rejects")
    return spark.read.parquet(target)


def close_ledger_months(spark: SparkSession, tables_dir: str, until: str = "2026-06-30", out_dir: str | None = None) -> DataFrame:
    """Close all months up to ``until`` anew and return them; late entries change their own month and all later ones.

    The months and the rejected entries become current together below ``out_dir``.
    """
    months, rejects = ledger.close_months(_t(spark, tables_dir, "gl_accounts"), _t(spark, tables_dir, "gl_entries"), until)
    state = TableSet(spark, out_dir or scratch_path(spark, "close_ledger_months"))
    state.publish({"ledger_months": months, "rejects": rejects})
    return state.read("ledger_months")


def fx_exposure(invoices: DataFrame, quotes: DataFrame, out_dir: str, as_of: str = FINANCE_AS_OF) -> DataFrame:
    """Value unpaid foreign-currency invoices by ``quotes``; invoices without a rate go to the rejects below ``out_dir``."""
    exposure, rejects = exchange.fx_exposure(invoices, quotes, as_of)
    state = TableSet(invoices.sparkSession, out_dir)
    state.publish({"fx_exposure": exposure, "rejects": rejects})
    return state.read("fx_exposure")


def revenue_kpi_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.monthly_revenue_change(_t(spark, tables_dir, "gl_accounts"), _t(spark, tables_dir, "gl_entries"))


def invoice_aging(spark: SparkSession, tables_dir: str, as_of: str = FINANCE_AS_OF,
                  invoice_type: str = "receivable") -> DataFrame:
    return inv.invoice_aging(_t(spark, tables_dir, "invoices"), _t(spark, tables_dir, "tenants"), as_of,
                             invoice_type)


def invoice_summary(spark: SparkSession, tables_dir: str, as_of: str = FINANCE_AS_OF,
                    invoice_type: str = "receivable") -> DataFrame:
    return inv.invoice_summary(_t(spark, tables_dir, "invoices"), _t(spark, tables_dir, "tenants"), as_of,
                               invoice_type)


def invoice_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.invoice_list(_t(spark, tables_dir, "invoices"))


def invoice_with_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.invoice_with_lines(_t(spark, tables_dir, "invoices"))


def invoice_search_view(spark: SparkSession, tables_dir: str, term: str = "gmbh") -> DataFrame:
    return inv.search_invoices(_t(spark, tables_dir, "invoices"), term)


def lookup_changed_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    changes = _t(spark, tables_dir, "record_changes").filter(F.col("entity") == "invoices")
    keys = changes.select("tenant_id", F.col("record_id").alias("id"))
    found = inv.lookup_invoices(_t(spark, tables_dir, "invoices"), keys)
    return found.select("id", "tenant_id", "invoice_number", "status", "amount")


def patch_invoices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stored invoice change requests; write the next invoice version and the rejects."""
    out_dir = out_dir or scratch_path(spark, "patch_invoices")
    invoices = _t(spark, tables_dir, "invoices")
    valid, rejected = inv.invoice_changes(_t(spark, tables_dir, "record_changes"), invoices)
    checkpoint_root(spark)
    patched = inv.apply_invoice_changes(invoices, valid.checkpoint())
    append_rows(rejected, f"{out_dir}/invoice_change_rejects")
    path = write_version(patched, f"{out_dir}/invoices")
    return spark.read.parquet(path).select("id", "tenant_id", "status", "paid_date", "dispute_status", "applied")


def tenant_finance_overview(spark: SparkSession, tables_dir: str, as_of: str = FINANCE_AS_OF) -> DataFrame:
    return inv.tenant_finance_overview(_t(spark, tables_dir, "tenants"), _t(spark, tables_dir, "invoices"),
                                       _t(spark, tables_dir, "bank_transactions"), as_of)


def daily_cash_flow(spark: SparkSession, tables_dir: str, as_of: str = FINANCE_AS_OF) -> DataFrame:
    return cash.daily_cash_flow(_t(spark, tables_dir, "bank_transactions"), as_of)


def weekly_cash_flow(spark: SparkSession, tables_dir: str, as_of: str = FINANCE_AS_OF) -> DataFrame:
    return cash.weekly_cash_flow(_t(spark, tables_dir, "bank_transactions"), as_of)


def bank_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cash.bank_statement(_t(spark, tables_dir, "bank_transactions"))


def cash_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cash.cash_balance(_t(spark, tables_dir, "tenants"), _t(spark, tables_dir, "bank_accounts"))


def cash_forecast_13_weeks(spark: SparkSession, tables_dir: str, as_of: str = FINANCE_AS_OF) -> DataFrame:
    return cash.cash_forecast(*(_t(spark, tables_dir, name) for name in ("tenants", "bank_accounts", "invoices")), as_of)


def refresh_finance_dashboards(spark: SparkSession, tables_dir: str, as_of: str = FINANCE_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Refresh the finance dashboards' KPIs of all tenants and return them.

    Below ``out_dir`` the run replaces the ``snapshots``, keeps one value per KPI and
    day in the ``history`` and adds KPIs not seen before to the ``definitions``; a
    repeated run for the same day adds nothing.
    """
    names = ("tenants", "bank_accounts", "bank_transactions", "gl_accounts", "gl_entries", "invoices")
    checkpoint_root(spark)
    kpis = finance_kpis.finance_kpis(*(_t(spark, tables_dir, name) for name in names), as_of).checkpoint()
    state = TableSet(spark, out_dir or scratch_path(spark, "refresh_finance_dashboards"))
    key = ["tenant_id", "dashboard_id", "key"]
    today, defined = kpis.withColumn("recorded_at", F.lit(as_of).cast("date")), kpis.select(*key)
    history, definitions = state.read("history"), state.read("definitions")
    if history is not None:
        today = history.join(today.select(*key, "recorded_at"), [*key, "recorded_at"], "left_anti").select(today.columns).unionByName(today)
        defined = defined.join(definitions, key, "left_anti")
    state.publish({"snapshots": kpis, "history": today}, {"definitions": defined})
    return state.read("snapshots")


def book_postings(postings: DataFrame, accounts: DataFrame, txns: DataFrame, state_dir: str) -> TableSet:
    """Book ``postings`` below ``state_dir``, on top of what earlier runs have booked there.

    ``accounts`` and ``txns`` are the tables before the first run.  New transactions,
    rejects and the new balances of all accounts become current together, so a run
    that stops halfway counts for nothing, and postings that arrive again are neither
    appended nor added to a balance.
    """
    checkpoint_root(postings.sparkSession)
    state = TableSet(postings.sparkSession, state_dir)
    booked, refused, balances = (state.read(name) for name in ("bank_transactions", "rejects", "bank_accounts"))
    valid, rejected = records.check_bank_postings(postings, accounts)
    stored = txns if booked is None else txns.unionByName(booked)
    # Written once: the appended rows and the balances must come from the same postings.
    posted = records.new_bank_transactions(valid, stored).checkpoint()
    if refused is not None:
        rejected = rejected.join(refused.select("seq"), "seq", "left_anti").select(refused.columns)
    state.publish({"bank_accounts": records.move_balances(accounts if balances is None else balances, posted)},
                  {"bank_transactions": posted, "rejects": rejected})
    return state


def post_bank_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Book the stored bank postings and return all accounts with their new balances."""
    state = book_postings(*(_t(spark, tables_dir, name) for name in ("bank_postings", "bank_accounts", "bank_transactions")),
                          out_dir or scratch_path(spark, "post_bank_transactions"))
    return state.read("bank_accounts").select("id", "tenant_id", "current_balance", "posted", "posted_amount")
