"""Worked examples of the report rules, each on a few hand-built rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions.numbers import money_text
from ledgerlake.operators import cash, deals, erp_reports as rep, ledger, usage
from ledgerlake.sources import erp
from ledgerlake.streaming import subscriptions as subs

DOC = "seq long, tenant_id string, provider string, kind string, fetched_at timestamp, body string"


def _nodes(spark, rows):
    docs = spark.createDataFrame(rows, DOC)
    return erp.report_nodes(docs), erp.report_headers(docs)


def test_statement_null_sides(spark):
    accounts = spark.createDataFrame([(1, "a", "5000", "Costs", "expense"), (2, "a", "1000", "Cash", "asset")],
                                     "id long, tenant_id string, account_code string, account_name string, "
                                     "account_type string")
    d = dt.date(2026, 1, 1)
    rows = []
    for i, acc in enumerate((1, 2)):
        rows += [(10 * i + 1, "a", acc, Decimal("100"), None, d), (10 * i + 2, "a", acc, Decimal("0"), Decimal("30"), d)]
    entries = spark.createDataFrame(rows, "id long, tenant_id string, account_id long, debit decimal(18,2), "
                                          "credit decimal(18,2), entry_date date")
    assert ledger.income_statement(accounts, entries).collect()[0].net == Decimal("70.00")
    assert ledger.balance_sheet(accounts, entries).collect()[0].balance == Decimal("-30.00")


def test_cash_weeks_and_outflow_only_day(spark):
    txns = spark.createDataFrame([(1, "a", dt.date(2024, 1, 7), Decimal("-40")), (2, "a", dt.date(2024, 1, 8), Decimal("5"))],
                                 "id long, tenant_id string, transaction_date date, amount decimal(18,2)")
    weeks = sorted(r.week for r in cash.weekly_cash_flow(txns, dt.date(2024, 1, 10), 30).collect())
    assert weeks == [dt.date(2024, 1, 1), dt.date(2024, 1, 8)]
    day = [r for r in cash.daily_cash_flow(txns, dt.date(2024, 1, 10), 30).collect() if r.day == dt.date(2024, 1, 7)][0]
    assert (day.inflows, day.outflows, day.net) == (None, Decimal("40.00"), Decimal("-40.00"))


def test_weighted_pipeline_and_amount_order(spark):
    rows = [(1, "a", "prospect", Decimal("100"), None), (2, "a", "prospect", Decimal("100"), 0),
            (3, "a", "prospect", Decimal("100"), 80)]
    df = spark.createDataFrame(rows, "id long, tenant_id string, stage string, amount decimal(18,2), probability int") \
        .withColumn("cycle_days", F.lit(None).cast("int"))
    assert deals.stage_summary(df).collect()[0].weighted == 130.0
    listed = spark.createDataFrame([(1, "a", "x", Decimal("5"), "s", 1, 1), (2, "a", "y", None, "s", 1, 1),
                                    (3, "a", "z", Decimal("9"), "s", 1, 1)],
                                   "id long, tenant_id string, name string, amount decimal(18,2), stage string, "
                                   "owner_id long, region_id long")
    users = spark.createDataFrame([], "id long, tenant_id string, first_name string, last_name string")
    order = [r.id for r in deals.deal_list(listed, users).orderBy("rank").collect()]
    assert order == [2, 3, 1]


def test_pending_counts_differ_between_overview_and_stats(spark):
    now = dt.datetime(2026, 6, 30, 20)
    users = spark.createDataFrame([(1, True, True, now), (2, False, True, now), (3, None, True, now)],
                                  "id long, email_verified boolean, is_active boolean, created_at timestamp") \
        .withColumn("last_login_at", F.lit(None).cast("timestamp"))
    logs = spark.createDataFrame([], "id long, action string, created_at timestamp")
    assert usage.usage_overview(users, logs, now).collect()[0].users_unverified == 1
    assert usage.user_stats(users, now).collect()[0].pending == 2


def _qb_doc(rows):
    return json.dumps({"Header": {"StartPeriod": "2026-01-01", "EndPeriod": "2026-06-30"}, "Rows": {"Row": rows}})


def test_summary_only_total_and_fallback_rules(spark):
    summary_only = _qb_doc([{"Summary": {"ColData": [{"value": "Total Income"}, {"value": "1,200.50"}]}}])
    zero_first = _qb_doc([{"ColData": [{"value": "Total Income"}, {"value": "0"}]},
                          {"ColData": [{"value": "Gross Profit"}, {"value": "9"}]}])
    xero = json.dumps({"Reports": [{"ReportDate": "1 June 2026", "Rows": [
        {"Cells": [{"Value": "Total Income"}, {"Value": "0"}]}, {"Cells": [{"Value": "Total Revenue"}, {"Value": "9"}]}]}]})
    nodes, headers = _nodes(spark, [(1, "t", "quickbooks", "profit_and_loss", None, summary_only),
                                    (2, "t", "quickbooks", "profit_and_loss", None, zero_first),
                                    (3, "t", "xero", "profit_and_loss", None, xero)])
    pnl = {r.seq: r.revenue for r in rep.profit_and_loss(rep.statement_figures(rep.report_values(nodes, headers),
                                                                               headers)).collect()}
    assert pnl == {1: 1200.5, 2: 0.0, 3: 9.0}


def test_balance_ratios_and_positional_aging(spark):
    bs = _qb_doc([{"Summary": {"ColData": [{"value": label}, {"value": value}]}} for label, value in
                  (("Total Current Assets", "300"), ("Total Current Liabilities", "200"), ("Total Equity", "-1"))])
    qb_aging = _qb_doc([{"ColData": [{"value": v} for v in ["a", "b", "10", "20", "30", "40", "50", "150"]]},
                        {"ColData": [{"value": "c"}, {"value": "5"}]}])
    xero_aging = json.dumps({"Reports": [{"Rows": [{"RowType": "Section", "Rows": [
        {"Cells": [{"Value": v} for v in ["a", "1", "2", "3", "4", "5"]]}]}]}]})
    nodes, headers = _nodes(spark, [(1, "t", "quickbooks", "balance_sheet", None, bs),
                                    (2, "t", "quickbooks", "ar_aging", None, qb_aging),
                                    (3, "t", "xero", "ar_aging", None, xero_aging)])
    b = rep.balance_sheet(rep.statement_figures(rep.report_values(nodes, headers), headers)).collect()[0]
    assert (b.working_capital, b.current_ratio, b.debt_to_equity) == (100.0, 1.5, 0.0)
    ag = {r.seq: r for r in rep.aging_totals(nodes, headers).collect()}
    assert (ag[2].total, ag[2].current, ag[2].overdue) == (155.0, 10.0, 145.0)
    assert (ag[3].over_90, ag[3].total, ag[3].overdue) == (5.0, 5.0, 4.0)


def test_money_text_examples(spark):
    vals = spark.createDataFrame([(v,) for v in (999.4, 999.5, 1500.0, -2.5e6, 3e9, -2.5, None)], "v double")
    assert [r[0] for r in vals.select(money_text(F.col("v"))).collect()] == [
        "$999", "$1,000", "$1.5K", "$-2.50M", "$3.00B", "$-2", "$0"]


def test_repeated_stage_gives_one_history_row(spark):
    t = dt.datetime(2026, 1, 1)
    d = spark.createDataFrame([(1, "a", "prospect", None, None, None, t, t, None)],
                              "id long, tenant_id string, stage string, amount decimal(18,2), probability int, "
                              "close_date date, created_at timestamp, updated_at timestamp, "
                              "stage_history array<struct<from_stage:string,to_stage:string,changed_by:bigint,"
                              "changed_at:timestamp,duration_days:int>>")
    changes = spark.createDataFrame(
        [(i + 1, "a", "deals", 1, "update", 5, t + dt.timedelta(days=i + 1), json.dumps({"stage": s}))
         for i, s in enumerate(["prospect", None, "proposal", "proposal"])],
        "seq long, tenant_id string, entity string, record_id long, action string, actor_id long, "
        "changed_at timestamp, body string")
    valid, _ = deals.deal_changes(changes, d)
    state, history = deals.apply_deal_changes(d, valid)
    assert state.collect()[0].added == 1 and len(history.collect()[0].stage_history) == 1


def test_client_without_subscriptions_receives_every_dashboard(spark):
    cmds = spark.createDataFrame([(1, 1, "a", "connect", [], None), (2, 1, "a", "subscribe", [4], None),
                                  (3, 1, "a", "unsubscribe", [4], None)],
                                 "seq long, client_id long, tenant_id string, op string, dashboards array<bigint>, role string")
    state = subs.subscription_state(subs.command_ops(cmds))
    updates = spark.createDataFrame([(1, "a", 4, "kpi"), (2, "a", 7, "kpi")],
                                    "update_id long, tenant_id string, dashboard_id bigint, kind string")
    access = spark.createDataFrame([], "role_name string, dashboard_id bigint")
    assert sorted(r.update_id for r in subs.route_updates(updates, state, access).collect()) == [1, 2]


def test_literal_mode_reproduces_the_original_parser(spark):
    summary_only = _qb_doc([{"Summary": {"ColData": [{"value": "Total Income"}, {"value": "1,200.50"}]}}])
    xero = json.dumps({"Reports": [{"ReportDate": "1 June 2026", "Rows": [
        {"Cells": [{"Value": "Total Income"}, {"Value": "1,234.50"}]}]}]})
    xero_aging = json.dumps({"Reports": [{"Rows": [{"RowType": "Section", "Rows": [
        {"Cells": [{"Value": v} for v in ["a", "1,000", "2", "3", "4", "5", "1,015"]]}]}]}]})
    nodes, headers = _nodes(spark, [(1, "t", "quickbooks", "profit_and_loss", None, summary_only),
                                    (2, "t", "xero", "profit_and_loss", None, xero),
                                    (3, "t", "xero", "ap_aging", None, xero_aging)])
    fixed = {r.seq: r.value for r in rep.qbo_report_values(nodes, headers).filter("metric = 'revenue'").collect()}
    literal = {r.seq: r.value for r in
               rep.qbo_report_values(nodes, headers, literal=True).filter("metric = 'revenue'").collect()}
    assert fixed == {1: 1200.5} and literal == {1: 0.0}
    assert rep.xero_report_values(nodes, headers).filter("metric = 'revenue'").collect()[0].value == 1234.5
    assert rep.xero_report_values(nodes, headers, literal=True).filter("metric = 'revenue'").collect()[0].value == 1.0
    assert rep.xero_aging_totals(nodes, headers).collect()[0].total == 1015.0
    assert rep.xero_aging_totals(nodes, headers, literal=True).collect()[0].current == 1.0
