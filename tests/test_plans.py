"""Physical plans: filters reach the scan, top-k is bounded early, no Python runs per row."""

from __future__ import annotations

from ledgerlake.plans import finance, sales, usage


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_filters_and_columns_reach_the_parquet_scan(spark, sf01):
    plan = _plan(finance.invoice_aging(spark, sf01))
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,receivable), IsNotNull(status), " \
           "Not(EqualTo(status,paid))" in plan
    schemas = [part.split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert "struct<tenant_id:string,type:string,amount:decimal(18,2),due_date:date,status:string>" in schemas
    assert "struct<id:string>" in schemas


def test_per_group_top_k_is_limited_before_the_shuffle(spark, sf01):
    for df in (finance.account_ledger(spark, sf01), finance.invoice_list(spark, sf01),
               sales.deal_list(spark, sf01)):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert "WindowGroupLimit" in plan


def test_account_ledger_is_limited_before_copies_are_compared(spark, sf01):
    plan = finance.account_ledger(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    # Plans print from the result down, so what runs first on the entries stands last.
    assert plan.rindex("WindowGroupLimit") > plan.rindex("functions=[]")


def test_no_python_evaluation_in_reports(spark, sf01):
    for job in (finance.trial_balance, finance.invoice_with_lines, sales.patch_deals, usage.export_summary,
                usage.activity_log_search):
        plan = _plan(job(spark, sf01))
        assert "EvalPython" not in plan and "PythonUDF" not in plan
