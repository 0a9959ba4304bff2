"""Statements, aging totals and dashboard KPIs from flattened ERP report trees.

Input nodes come from :func:`ledgerlake.sources.erp.report_nodes` (one row
per node with its pre-order ``path``).  Labelled totals are found by joining
nodes to a small, fixed label table (a broadcast of a constant list) and
reducing the matches per document and metric; no document is ever walked in
a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import (lenient_number, money_text, percent_text, ratio_text, safe_ratio,
                                          starts_with_number)

STATEMENT_KINDS = ("profit_and_loss", "balance_sheet", "cash_flow")
AGING_KINDS = ("ar_aging", "ap_aging")

# Labels searched for each metric, first label then fallback, per payload format and report kind.
STATEMENT_LABELS = {
    "quickbooks": {
        "profit_and_loss": [
            ("revenue", ["total income", "gross profit"]),
            ("cogs", ["cost of goods", "cost of sales"]),
            ("gross_profit", ["gross profit"]),
            ("operating_expenses", ["total expenses"]),
            ("operating_income", ["operating income", "net operating income"]),
            ("net_income", ["net income"]),
        ],
        "balance_sheet": [
            ("total_assets", ["total assets"]),
            ("current_assets", ["total current assets"]),
            ("total_liabilities", ["total liabilities"]),
            ("current_liabilities", ["total current liabilities"]),
            ("equity", ["total equity", "net equity"]),
        ],
        "cash_flow": [
            ("operating_cash_flow", ["net cash provided by operating"]),
            ("investing_cash_flow", ["net cash provided by investing"]),
            ("financing_cash_flow", ["net cash provided by financing"]),
            ("net_cash_change", ["net change in cash"]),
        ],
    },
    "xero": {
        "profit_and_loss": [
            ("revenue", ["Total Income", "Total Revenue"]),
            ("cogs", ["Cost of Sales", "Cost of Goods"]),
            ("gross_profit", ["Gross Profit"]),
            ("operating_expenses", ["Total Expenses", "Total Operating"]),
            ("net_income", ["Net Profit", "Net Income"]),
        ],
        "balance_sheet": [
            ("total_assets", ["total assets"]),
            ("current_assets", ["total current assets"]),
            ("total_liabilities", ["total liabilities"]),
            ("current_liabilities", ["total current liabilities"]),
            ("equity", ["total equity", "net assets"]),
        ],
        "cash_flow": [
            ("operating_cash_flow", ["Operating Activities"]),
            ("investing_cash_flow", ["Investing Activities"]),
            ("financing_cash_flow", ["Financing Activities"]),
            ("net_cash_change", ["Net Change"]),
        ],
    },
}

PNL_METRICS = ["revenue", "cogs", "gross_profit", "operating_expenses", "operating_income", "net_income"]
BALANCE_METRICS = ["total_assets", "current_assets", "total_liabilities", "current_liabilities", "equity"]
CASH_METRICS = ["operating_cash_flow", "investing_cash_flow", "financing_cash_flow", "net_cash_change"]
AGING_BUCKETS = ["current", "days_1_30", "days_31_60", "days_61_90", "over_90"]


def label_table(spark: SparkSession, provider: str) -> DataFrame:
    """(kind, metric, priority, label) rows of one payload format."""
    rows = [(kind, metric, prio, label)
            for kind, metrics in STATEMENT_LABELS[provider].items()
            for metric, labels in metrics
            for prio, label in enumerate(labels)]
    return spark.createDataFrame(rows, "kind string, metric string, priority int, label string")


def _metric_grid(documents: DataFrame, labels: DataFrame, provider: str) -> DataFrame:
    """One row per (parseable statement document of ``provider``, metric it reports)."""
    metrics = labels.select("kind", "metric").distinct()
    docs = documents.filter((F.col("provider") == provider) & F.col("kind").isin(*STATEMENT_KINDS))
    return docs.select("seq", "tenant_id", "kind").join(F.broadcast(metrics), "kind")


def _qbo_matches(nodes: DataFrame, literal: bool = False) -> DataFrame:
    """(seq, metric, label, text) of each quickbooks metric that matched a label.

    ``literal=True`` switches off two corrections: exact labels get no
    preference, and the value is always read from the node's own cells, so a
    total held only in a summary reads 0.
    """
    labels = label_table(nodes.sparkSession, "quickbooks")
    qn = nodes.filter((F.col("provider") == "quickbooks") & F.col("kind").isin(*STATEMENT_KINDS))
    j = qn.select("seq", "kind", "path", "cells", "summary").join(F.broadcast(labels), "kind")
    lab = F.lower(F.col("label"))
    s0, c0 = F.get(F.col("summary"), 0), F.get(F.col("cells"), 0)
    s_hit = F.coalesce(F.lower(s0).contains(lab), F.lit(False))
    c_hit = F.coalesce(F.lower(c0).contains(lab), F.lit(False))
    s_ex = F.coalesce(F.lower(F.trim(s0)) == lab, F.lit(False))
    c_ex = F.coalesce(F.lower(F.trim(c0)) == lab, F.lit(False))
    own = F.get(F.col("cells"), 1)
    v_hit = own if literal else F.when(s_hit, F.get(F.col("summary"), 1)).otherwise(own)
    v_exact = own if literal else F.when(s_ex, F.get(F.col("summary"), 1)).otherwise(own)
    exact = F.lit(False) if literal else (s_ex | c_ex)
    j = j.select("seq", "metric", "priority", "label", "path", (s_hit | c_hit).alias("hit"), exact.alias("exact"),
                 v_hit.alias("v_hit"), v_exact.alias("v_exact"))
    per_label = j.filter("hit").groupBy("seq", "metric", "priority", "label").agg(
        F.max("exact").alias("any_exact"),
        F.min_by("v_exact", F.when(F.col("exact"), F.col("path"))).alias("v_exact"),
        F.min_by("v_hit", F.col("path")).alias("v_hit"))
    chosen = per_label.groupBy("seq", "metric").agg(
        F.min_by(F.struct("label", F.when(F.col("any_exact"), F.col("v_exact")).otherwise(F.col("v_hit"))
                          .alias("text")), "priority").alias("m"))
    return chosen.select("seq", "metric", F.col("m.label").alias("label_used"),
                         lenient_number(F.col("m.text")).alias("value"))


def qbo_report_values(nodes: DataFrame, documents: DataFrame, literal: bool = False) -> DataFrame:
    """Labelled totals of quickbooks statements: one row per (document, metric).

    A node matches a label when the first cell of its summary, else its own
    first cell, contains it (any case).  If some node has such a cell equal
    to the label (any case, outer spaces ignored) only exact matches count.
    The first match in pre-order wins and its value is the second cell of the
    matching cells.  The fallback label is used only when the first label
    matches nothing.
    """
    labels = label_table(nodes.sparkSession, "quickbooks")
    grid = _metric_grid(documents, labels, "quickbooks")
    out = grid.join(_qbo_matches(nodes, literal), ["seq", "metric"], "left")
    return out.select("seq", "tenant_id", "kind", "metric", "label_used",
                      F.coalesce("value", F.lit(0.0)).alias("value"))


def _first_value_after(cells: F.Column, matches, strip_commas: bool = True) -> F.Column:
    """Value of the first numeric cell right of the first cell satisfying ``matches``; 0 if none."""
    idx = F.array_position(F.transform(cells, matches), True)
    after = F.slice(cells, (idx + 1).cast("int"), F.greatest(F.size(cells) - idx, F.lit(0)).cast("int"))
    first_num = F.get(F.filter(after, lambda c: starts_with_number(c, strip_commas)), 0)
    return F.when(first_num.isNull(), F.lit(0.0)).otherwise(lenient_number(first_num, strip_commas))


def _xero_results(nodes: DataFrame, literal: bool = False) -> DataFrame:
    """(seq, metric, value) of each xero metric with at least one match, fallback applied.

    ``literal=True`` switches off two corrections: exact labels get no
    preference, and numbers keep their thousands commas (``1,234.5`` reads 1).
    """
    labels = label_table(nodes.sparkSession, "xero")
    xn = nodes.filter((F.col("provider") == "xero") & F.col("kind").isin(*STATEMENT_KINDS))
    j = xn.select("seq", "kind", "path", "cells").join(F.broadcast(labels), "kind")
    lab = F.lower(F.col("label"))
    hit = F.exists("cells", lambda c: F.coalesce(F.lower(c).contains(lab), F.lit(False)))
    exact = F.lit(False) if literal else F.exists(
        "cells", lambda c: F.coalesce(F.lower(F.trim(c)) == lab, F.lit(False)))
    strip = not literal
    j = j.filter(hit).select(
        "seq", "metric", "priority", F.struct(
            F.col("path"), exact.alias("exact"),
            _first_value_after(F.col("cells"), lambda c: F.coalesce(F.lower(c).contains(lab), F.lit(False)),
                               strip).alias("v_hit"),
            _first_value_after(F.col("cells"), lambda c: F.coalesce(F.lower(F.trim(c)) == lab, F.lit(False)),
                               strip).alias("v_exact")).alias("m"))
    per_label = j.groupBy("seq", "metric", "priority").agg(F.sort_array(F.collect_list("m")).alias("ms"))
    any_exact = F.exists("ms", lambda m: m["exact"])
    candidates = F.transform(
        F.filter("ms", lambda m: ~any_exact | m["exact"]),
        lambda m: F.struct(m["path"].alias("path"),
                           F.when(any_exact, m["v_exact"]).otherwise(m["v_hit"]).alias("v")))
    per_label = per_label.select("seq", "metric", "priority", candidates.alias("cs"))
    zeros = F.filter("cs", lambda c: c["v"] == 0)

    def hidden(m):
        def by(z):
            depth = F.size(z["path"]) - 1
            return (z["path"] < m["path"]) & (F.slice(m["path"], 1, depth) == F.slice(z["path"], 1, depth))
        return F.exists(zeros, by)

    visible = F.filter("cs", lambda m: (m["v"] != 0) & ~hidden(m))
    result = F.coalesce(F.get(visible, 0)["v"], F.lit(0.0))
    per_label = per_label.select("seq", "metric", "priority", result.alias("v"))
    chosen = per_label.groupBy("seq", "metric").agg(
        F.max(F.when(F.col("priority") == 0, F.col("v"))).alias("v0"),
        F.max(F.when(F.col("priority") == 1, F.col("v"))).alias("v1"))
    first = F.coalesce(F.col("v0"), F.lit(0.0))
    value = F.when(first != 0, first).otherwise(F.coalesce(F.col("v1"), F.lit(0.0)))
    return chosen.select("seq", "metric", value.alias("value"))


def xero_report_values(nodes: DataFrame, documents: DataFrame, literal: bool = False) -> DataFrame:
    """Labelled totals of xero statements, with the zero-skipping search: one row per (document, metric).

    A node matches when any cell contains the label (any case); exact cells
    only if the document has one.  Its value is the first cell right of the
    matching cell that begins with a number.  Searching in pre-order, a zero
    value hides the rest of its parent's subtree (the whole document at the
    top level); the first visible non-zero value is the result, else 0.  The
    fallback label's result is used when the first label's is 0.

    The matches of one label in one document are gathered into one array
    (bounded by that document's size) and the hiding rule is applied to it
    with array functions.
    """
    labels = label_table(nodes.sparkSession, "xero")
    grid = _metric_grid(documents, labels, "xero")
    out = grid.join(_xero_results(nodes, literal), ["seq", "metric"], "left")
    return out.select("seq", "tenant_id", "kind", "metric", F.coalesce("value", F.lit(0.0)).alias("value"))


def report_values(nodes: DataFrame, documents: DataFrame, literal: bool = False) -> DataFrame:
    """(seq, metric, value) of both formats for metrics that matched; others are 0 in the figures."""
    return _qbo_matches(nodes, literal).select("seq", "metric", "value").unionByName(_xero_results(nodes, literal))


def statement_figures(values: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per statement document with every figure it reports, pivoted in one aggregation.

    Adds working capital and the two balance-sheet ratios (2 decimals, halves
    up, 0 unless the divisor is positive).
    """
    metrics = PNL_METRICS + BALANCE_METRICS + CASH_METRICS
    wide = values.groupBy("seq").agg(*[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m)
                                       for m in metrics])
    docs = headers.filter(F.col("kind").isin(*STATEMENT_KINDS))
    out = docs.join(wide, "seq", "left")
    # A metric the document's format reports but no label matched is 0; xero reports no operating income.
    filled = []
    for m in metrics:
        reported = F.lit(False)
        for provider, kinds in STATEMENT_LABELS.items():
            for kind, pairs in kinds.items():
                if m in dict(pairs):
                    reported = reported | ((F.col("provider") == provider) & (F.col("kind") == kind))
        filled.append(F.when(reported, F.coalesce(F.col(m), F.lit(0.0))).alias(m))
    out = out.select("seq", "tenant_id", "provider", "kind", "fetched_at", "period", *filled)
    return out.select(
        "seq", "tenant_id", "provider", "kind", "fetched_at", "period", *metrics,
        (F.col("current_assets") - F.col("current_liabilities")).alias("working_capital"),
        safe_ratio(F.col("current_assets"), F.col("current_liabilities"), 2).alias("current_ratio"),
        safe_ratio(F.col("total_liabilities"), F.col("equity"), 2).alias("debt_to_equity"))


def profit_and_loss(figures: DataFrame) -> DataFrame:
    """One row per profit-and-loss document with its six figures (xero has no operating income)."""
    return figures.filter(F.col("kind") == "profit_and_loss").select(
        "seq", "tenant_id", "provider", "period", *PNL_METRICS)


def balance_sheet(figures: DataFrame) -> DataFrame:
    """One row per balance-sheet document with totals, working capital and two ratios."""
    return figures.filter(F.col("kind") == "balance_sheet").select(
        "seq", "tenant_id", "provider", *BALANCE_METRICS, "working_capital", "current_ratio", "debt_to_equity")


def cash_flow(figures: DataFrame) -> DataFrame:
    """One row per cash-flow document: operating, investing, financing and net change."""
    return figures.filter(F.col("kind") == "cash_flow").select("seq", "tenant_id", "provider", *CASH_METRICS)


def aging_totals(nodes: DataFrame, headers: DataFrame, literal: bool = False) -> DataFrame:
    """Aging bucket totals of every aging document of both formats, by position.

    quickbooks reads top-level rows: rows with 7 or more cells add cells 2-6
    to the five buckets, and every row with a cell adds its last cell to the
    total.  xero reads second-level rows with 6 or more cells: cells 1-5 to
    the buckets and the last cell to the total.  overdue = total - current.
    ``literal=True`` keeps thousands commas in xero numbers, so ``1,234.5``
    reads 1.
    """
    qb = F.col("provider") == "quickbooks"

    def num(text):
        return F.when(qb | F.lit(not literal), lenient_number(text)).otherwise(lenient_number(text, False))

    n = F.size("cells")
    in_scope = F.when(qb, F.size("path") == 1).otherwise(F.size("path") == 2)
    long_row = in_scope & F.when(qb, n >= 7).otherwise(n >= 6)
    first = F.when(qb, F.lit(2)).otherwise(F.lit(1))
    total_ok = in_scope & F.when(qb, n >= 1).otherwise(n >= 6)
    rows = nodes.filter(F.col("kind").isin(*AGING_KINDS))
    sums = [F.sum(F.when(long_row, num(F.get(F.col("cells"), first + i))).otherwise(0.0)).alias(b)
            for i, b in enumerate(AGING_BUCKETS)]
    sums.append(F.sum(F.when(total_ok, num(F.get(F.col("cells"), n - 1))).otherwise(0.0)).alias("total"))
    per_doc = rows.groupBy("seq").agg(*sums)
    docs = headers.filter(F.col("kind").isin(*AGING_KINDS))
    out = docs.select("seq", "tenant_id", "provider", "kind", "fetched_at").join(per_doc, "seq", "left")
    zero = F.lit(0.0)
    out = out.select("seq", "tenant_id", "provider", "kind", "fetched_at", F.coalesce("total", zero).alias("total"),
                     *[F.coalesce(b, zero).alias(b) for b in AGING_BUCKETS])
    return out.withColumn("overdue", F.col("total") - F.col("current"))


AGING_COLUMNS = ["seq", "tenant_id", "kind", "total", *AGING_BUCKETS, "overdue"]


def qbo_aging_totals(nodes: DataFrame, headers: DataFrame) -> DataFrame:
    """Aging totals of quickbooks aging documents (see :func:`aging_totals`)."""
    return aging_totals(nodes, headers).filter(F.col("provider") == "quickbooks").select(*AGING_COLUMNS)


def xero_aging_totals(nodes: DataFrame, headers: DataFrame, literal: bool = False) -> DataFrame:
    """Aging totals of xero aging documents (see :func:`aging_totals`)."""
    return aging_totals(nodes, headers, literal).filter(F.col("provider") == "xero").select(*AGING_COLUMNS)


# Dashboard of each report kind's KPIs.
DASHBOARD_OF_KIND = {"profit_and_loss": 1, "balance_sheet": 2, "cash_flow": 3, "ar_aging": 4, "ap_aging": 5}
PERCENT_KPIS = ("gross_margin", "net_margin", "ar_collection_rate")
RATIO_KPIS = ("current_ratio", "debt_to_equity")


def kpi_data_type(key: F.Column) -> F.Column:
    """``percent``, ``ratio`` or ``currency`` for a KPI key."""
    return (F.when(key.isin(*PERCENT_KPIS), F.lit("percent")).when(key.isin(*RATIO_KPIS), F.lit("ratio"))
            .otherwise(F.lit("currency")))


def _pct(part: F.Column, whole: F.Column) -> F.Column:
    """part / whole x 100 when ``whole`` is positive, else 0."""
    return F.when(whole > 0, part / whole * 100).otherwise(F.lit(0.0))


# Dashboard KPIs of each report kind: (key, figure it shows, display format), in display order.
KPI_CATALOG = {
    "profit_and_loss": [("revenue", "revenue", "money"), ("cogs", "cogs", "money"),
                        ("gross_profit", "gross_profit", "money"),
                        ("operating_expenses", "operating_expenses", "money"),
                        ("net_income", "net_income", "money"), ("gross_margin", "gross_margin", "percent"),
                        ("net_margin", "net_margin", "percent")],
    "balance_sheet": [("total_assets", "total_assets", "money"), ("current_assets", "current_assets", "money"),
                      ("total_liabilities", "total_liabilities", "money"), ("equity", "equity", "money"),
                      ("working_capital", "working_capital", "money"), ("current_ratio", "current_ratio", "ratio"),
                      ("debt_to_equity", "debt_to_equity", "ratio")],
    "cash_flow": [("operating_cash_flow", "operating_cash_flow", "money"),
                  ("investing_cash_flow", "investing_cash_flow", "money"),
                  ("financing_cash_flow", "financing_cash_flow", "money"),
                  ("net_cash_change", "net_cash_change", "money"), ("free_cash_flow", "free_cash_flow", "money")],
    "ar_aging": [("total_ar", "total", "money"), ("ar_current", "current", "money"),
                 ("ar_overdue", "overdue", "money"), ("ar_1_30", "days_1_30", "money"),
                 ("ar_31_60", "days_31_60", "money"), ("ar_61_90", "days_61_90", "money"),
                 ("ar_over_90", "over_90", "money"), ("ar_collection_rate", "collection_rate", "percent")],
    "ap_aging": [("total_ap", "total", "money"), ("ap_current", "current", "money"),
                 ("ap_overdue", "overdue", "money"), ("ap_1_30", "days_1_30", "money"),
                 ("ap_31_60", "days_31_60", "money"), ("ap_61_90", "days_61_90", "money"),
                 ("ap_over_90", "over_90", "money")],
}


def kpi_catalog(spark: SparkSession) -> DataFrame:
    """The KPI catalogue as a small table: kind, figure, key, display format and dashboard."""
    rows = [(kind, figure, key, fmt, DASHBOARD_OF_KIND[kind])
            for kind, kpis in KPI_CATALOG.items() for key, figure, fmt in kpis]
    return spark.createDataFrame(rows, "kind string, figure string, key string, format string, dashboard_id int")


def statement_kpis(figures: DataFrame, aging: DataFrame) -> DataFrame:
    """Dashboard KPI rows from every parsed document: the figures unpivoted, matched to the catalogue, formatted.

    Columns: seq, tenant_id, provider, fetched_at, dashboard_id, key, raw,
    display.  Percent KPIs carry a guard (revenue or total positive); when it
    fails the value is 0 and shows as ``0%``.
    """
    c = F.col
    docs = figures.unionByName(aging, allowMissingColumns=True)
    has_rev, has_total = c("revenue") > 0, c("total") > 0
    derived = {
        "gross_margin": (_pct(c("gross_profit"), c("revenue")), has_rev),
        "net_margin": (_pct(c("net_income"), c("revenue")), has_rev),
        "free_cash_flow": (c("operating_cash_flow") + c("investing_cash_flow"), F.lit(True)),
        "collection_rate": (_pct(c("current"), c("total")), has_total),
    }
    figures_used = sorted({figure for kpis in KPI_CATALOG.values() for _, figure, _ in kpis})
    cells = [F.struct(*(derived.get(f) or (c(f), F.lit(True)))).cast("struct<raw:double,ok:boolean>").alias(f)
             for f in figures_used]
    wide = docs.select("seq", "tenant_id", "provider", "kind", "fetched_at", *cells)
    long = wide.unpivot(["seq", "tenant_id", "provider", "kind", "fetched_at"], figures_used, "figure", "v")
    rows = long.join(F.broadcast(kpi_catalog(figures.sparkSession)), ["kind", "figure"])
    raw = c("v.raw")
    display = (F.when(c("format") == "percent", percent_text(raw, F.coalesce(c("v.ok"), F.lit(False))))
               .when(c("format") == "ratio", ratio_text(raw)).otherwise(money_text(raw)))
    return rows.select("seq", "tenant_id", "provider", "fetched_at", "dashboard_id", "key", raw.alias("raw"),
                       display.alias("display"))
