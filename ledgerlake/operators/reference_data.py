"""Reference-data and planning reports: exchange rates, fixed assets, budgets, claims and leads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.ranking import rank_in_groups, top_k
from ledgerlake.functions.text import full_name


def latest_fx_rates(currencies: DataFrame, rates: DataFrame, base: str = "USD") -> DataFrame:
    """Every currency by code with its newest rate from ``base`` and that rate's date (nulls if none).

    ``rates``: base_currency, target_currency, rate, rate_date.  The newest
    rate is taken per target with ``max_by``, so no rate history is sorted.
    """
    newest = rates.filter(F.col("base_currency") == base).groupBy(F.col("target_currency").alias("code")).agg(
        F.max_by(F.struct("rate", "rate_date"), F.struct("rate_date", "rate")).alias("n"))
    out = currencies.join(newest, "code", "left")
    return out.select("code", "name", F.col("n.rate").alias("rate"), F.col("n.rate_date").alias("rate_date"))


def fixed_asset_register(assets: DataFrame, departments: DataFrame, status: str | None = "active") -> DataFrame:
    """Assets of a status with their department's name; ``rank`` orders each tenant's assets newest
    purchase first (no depreciation is computed)."""
    rows = assets if status is None else assets.filter(F.col("status") == status)
    deps = departments.select("tenant_id", F.col("id").alias("department_id"), F.col("name").alias("department_name"))
    out = rows.join(deps, ["tenant_id", "department_id"], "left")
    return rank_in_groups(out, ["tenant_id"], [("purchase_date", False), ("id", False)])


def budget_lines(budgets: DataFrame, departments: DataFrame, fiscal_year: int | None = None,
                 department_id: int | None = None) -> DataFrame:
    """Budget rows with department names, optionally one fiscal year and department, by period date."""
    rows = budgets
    if fiscal_year is not None:
        rows = rows.filter(F.col("fiscal_year") == fiscal_year)
    if department_id is not None:
        rows = rows.filter(F.col("department_id") == department_id)
    deps = departments.select("tenant_id", F.col("id").alias("department_id"), F.col("name").alias("department_name"))
    return rows.join(deps, ["tenant_id", "department_id"], "left")


def budget_variance(budgets: DataFrame, departments: DataFrame) -> DataFrame:
    """Per tenant, department name and category: summed budget, actual and variance, and the
    unweighted mean of the row variance percentages; ``rank`` puts the largest absolute variance first."""
    rows = budget_lines(budgets, departments)
    out = rows.groupBy("tenant_id", "department_name", "category").agg(
        F.sum("budget_amount").cast("decimal(28,2)").alias("budget"),
        F.sum("actual_amount").cast("decimal(28,2)").alias("actual"),
        F.sum("variance").cast("decimal(28,2)").alias("variance"),
        F.avg("variance_pct").alias("var_pct"))
    out = out.withColumn("abs_variance", F.abs("variance"))
    ranked = rank_in_groups(out, ["tenant_id"], [("abs_variance", False), ("department_name", True),
                                                 ("category", True)])
    return ranked.drop("abs_variance")


def expense_claim_list(claims: DataFrame, employees: DataFrame, status: str | None = None,
                       employee_id: int | None = None) -> DataFrame:
    """Claims with the employee's full name (null if either part is); ``rank`` orders each tenant's
    claims newest submission first."""
    rows = claims
    if status is not None:
        rows = rows.filter(F.col("status") == status)
    if employee_id is not None:
        rows = rows.filter(F.col("employee_id") == employee_id)
    emps = employees.select("tenant_id", F.col("id").alias("employee_id"), full_name().alias("employee_name"))
    out = rows.join(emps, ["tenant_id", "employee_id"], "left")
    return rank_in_groups(out, ["tenant_id"], [("submitted_at", False), ("id", False)])


def lead_list(leads: DataFrame, status: str | None = None, source: str | None = None, page: int = 1,
              page_size: int = 50) -> DataFrame:
    """Each tenant's leads filtered by status and source, newest first, one page."""
    rows = leads
    for col, value in (("status", status), ("source", source)):
        if value is not None:
            rows = rows.filter(F.col(col) == value)
    return top_k(rows, ["tenant_id"], [F.col("created_at").desc_nulls_last(), F.col("id").desc()], page_size,
                 offset=(page - 1) * page_size)
