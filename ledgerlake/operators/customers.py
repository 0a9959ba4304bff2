"""Customer analytics: status counts, growth, revenue segments, RFM segments, top and at-risk lists.

Revenue totals are summed as decimals and converted once, so a total does
not depend on how the rows were split into tasks.

A customer table carries, per tenant, ``customer_id``, ``name``,
``industry``, ``revenue``, ``purchases``, ``signup`` (date of the first
purchase) and ``last_purchase``.  Status and every threshold below are this
library's definitions; each threshold is a parameter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.ranking import rank_in_groups, top_k


def _money_total(col: str) -> F.Column:
    """Order-independent total of a money column, as a double."""
    return F.sum(F.col(col).cast("decimal(38,6)")).cast("double")


def with_status(customers: DataFrame, as_of: str | dt.date, active_days: int = 365,
                at_risk_days: int = 730) -> DataFrame:
    """Add ``status``: Active when the last purchase is within ``active_days`` of ``as_of``,
    At Risk within ``at_risk_days``, else Churned (also without purchases)."""
    day = F.lit(as_of).cast("date")
    status = (F.when(F.col("last_purchase") >= F.date_sub(day, active_days), F.lit("Active"))
              .when(F.col("last_purchase") >= F.date_sub(day, at_risk_days), F.lit("At Risk"))
              .otherwise(F.lit("Churned")))
    return customers.withColumn("status", status)


def customer_metrics(customers: DataFrame) -> DataFrame:
    """Counts by status, churn share and revenue totals per tenant."""
    out = customers.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "Active").alias("active"),
        F.count_if(F.col("status") == "At Risk").alias("at_risk"),
        F.count_if(F.col("status") == "Churned").alias("churned"),
        _money_total("revenue").alias("total_revenue"))
    return out.select("tenant_id", "total", "active", "at_risk", "churned",
                      (F.col("churned") / F.col("total")).alias("churn_share"), "total_revenue",
                      (F.col("total_revenue") / F.col("total")).alias("mean_revenue"))


def customer_growth(customers: DataFrame) -> DataFrame:
    """Monthly sign-ups per tenant, zero-filled from its first to last sign-up month.

    ``running_total`` accumulates sign-ups; ``growth_pct`` is its percent
    change against the previous month (null for the first month or after a
    zero total).  Months are few per tenant, so the running window is small.
    """
    signed = customers.filter(F.col("signup").isNotNull()).select(
        "tenant_id", F.trunc("signup", "month").alias("month"))
    per_month = signed.groupBy("tenant_id", "month").agg(F.count(F.lit(1)).alias("signups"))
    spans = per_month.groupBy("tenant_id").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = spans.select("tenant_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    out = months.join(per_month, ["tenant_id", "month"], "left").withColumn(
        "signups", F.coalesce("signups", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("tenant_id").orderBy("month")
    out = out.withColumn("running_total", F.sum("signups").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    prev = F.lag("running_total").over(w)
    out = out.withColumn("_prev", prev)
    pct = F.when(F.col("_prev").isNull() | (F.col("_prev") == 0), F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * (F.col("running_total") - F.col("_prev")) / F.col("_prev"))
    return out.select("tenant_id", "month", "signups", F.col("running_total").cast("bigint"),
                      pct.alias("growth_pct"))


def revenue_segments(customers: DataFrame, by: str = "industry") -> DataFrame:
    """Customer count, revenue and share of the tenant's revenue per segment (industry, region or plan)."""
    seg = customers.groupBy("tenant_id", F.col(by)).agg(
        F.count(F.lit(1)).alias("customers"), _money_total("revenue").alias("revenue"))
    tenant_total = F.sum("revenue").over(Window.partitionBy("tenant_id"))
    return seg.withColumn("share", F.when(tenant_total == 0, F.lit(None).cast("double"))
                          .otherwise(F.col("revenue") / tenant_total))


RFM_QUINTILES = 5


def _score(below: F.Column, ties: F.Column, n: F.Column, higher_is_better: bool) -> F.Column:
    """Quintile score 1..5 from exact counts (integer arithmetic, so no rounding at the cut points).

    Cut point k (k = 1..4) is the smallest value whose cumulative share reaches
    k/5.  For a value x: cut k < x  iff  5 * (rows below x) >= k * n, and
    cut k > x  iff  5 * (rows at or below x) < k * n.
    """
    hits = F.lit(0)
    for k in range(1, RFM_QUINTILES):
        if higher_is_better:
            cond = below * RFM_QUINTILES >= n * k
        else:
            cond = (below + ties) * RFM_QUINTILES < n * k
        hits = hits + F.when(cond, F.lit(1)).otherwise(F.lit(0))
    return (hits + 1).cast("int")


def rfm_segments(customers: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Recency, frequency and monetary quintile scores and a named segment per customer with purchases.

    Scores rank customers within their tenant (5 best; equal values share a
    score).  Segments, first match: R, F, M all 4+ Champions; R and F 3+ Loyal
    Customers; F 3+ At-Risk; R 2+ Hibernating; else Lost.
    """
    day = F.lit(as_of).cast("date")
    base = customers.filter(F.col("purchases") > 0).select(
        "tenant_id", "customer_id", F.datediff(day, F.col("last_purchase")).alias("recency_days"),
        F.col("purchases").cast("bigint").alias("frequency"), F.col("revenue").cast("double").alias("monetary"))
    n = base.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("_n"))
    # The three measures are stacked and ranked in one skew-safe pass, then pivoted back per customer.
    long = base.select("tenant_id", "customer_id", F.inline(F.array(
        F.struct(F.lit("r").alias("measure"), F.col("recency_days").cast("double").alias("value")),
        F.struct(F.lit("f").alias("measure"), F.col("frequency").cast("double").alias("value")),
        F.struct(F.lit("m").alias("measure"), F.col("monetary").alias("value")))))
    ranked = rank_in_groups(long, ["tenant_id", "measure"], [("value", True)], rank_col="_rank", ties_col="_ties")
    pivoted = ranked.groupBy("tenant_id", "customer_id").agg(*[
        F.max(F.when(F.col("measure") == tag, F.col(col))).alias(f"_{tag}{col}")
        for tag in ("r", "f", "m") for col in ("_rank", "_ties")])
    scored = base.join(pivoted, ["tenant_id", "customer_id"]).join(n, "tenant_id")
    r = _score(F.col("_r_rank") - 1, F.col("_r_ties"), F.col("_n"), higher_is_better=False)
    f = _score(F.col("_f_rank") - 1, F.col("_f_ties"), F.col("_n"), higher_is_better=True)
    m = _score(F.col("_m_rank") - 1, F.col("_m_ties"), F.col("_n"), higher_is_better=True)
    out = scored.select("tenant_id", "customer_id", F.col("recency_days").cast("int"), "frequency", "monetary",
                        r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
    c = F.col
    segment = (F.when((c("r_score") >= 4) & (c("f_score") >= 4) & (c("m_score") >= 4), F.lit("Champions"))
               .when((c("r_score") >= 3) & (c("f_score") >= 3), F.lit("Loyal Customers"))
               .when(c("f_score") >= 3, F.lit("At-Risk"))
               .when(c("r_score") >= 2, F.lit("Hibernating"))
               .otherwise(F.lit("Lost")))
    return out.withColumn("segment", segment)


def top_customers(customers: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` customers by revenue per tenant, ties by customer id."""
    rows = customers.select("tenant_id", "customer_id", "name", F.col("revenue").cast("double").alias("revenue"),
                            F.col("purchases").cast("bigint").alias("purchases"))
    top = top_k(rows, ["tenant_id"], [F.col("revenue").desc(), F.col("customer_id").asc()], k)
    return top.select("tenant_id", F.col("rank").cast("int"), "customer_id", "name", "revenue", "purchases")


def at_risk_customers(customers: DataFrame, as_of: str | dt.date, inactive_days: int = 90) -> DataFrame:
    """Customers to alert on: status At Risk, or Active with no purchase for over ``inactive_days``."""
    days = F.datediff(F.lit(as_of).cast("date"), F.col("last_purchase"))
    flagged = customers.filter((F.col("status") == "At Risk") | ((F.col("status") == "Active") & (days > inactive_days)))
    return flagged.select("customer_id", "tenant_id", "status", days.cast("int").alias("days_since"),
                          F.when(F.col("status") == "At Risk", F.lit("status")).otherwise(F.lit("inactive"))
                          .alias("reason"), F.col("revenue").cast("double").alias("revenue"))


def campaign_roi(campaigns: DataFrame) -> DataFrame:
    """Return on spend per campaign with spend above zero, ranked per tenant (highest first, then id).

    roi = revenue_attributed / spend rounded to 2 decimals, halves away from
    zero.  The rank is computed with :func:`rank_in_groups`, so a tenant with
    most campaigns is still ranked by many tasks.
    """
    rows = campaigns.filter(F.col("spend") > 0).select(
        "tenant_id", "id", "name", "type", F.col("spend").cast("decimal(18,2)").alias("spend"),
        F.col("revenue_attributed").cast("decimal(18,2)").alias("revenue_attributed"))
    rows = rows.withColumn("roi", F.round(F.col("revenue_attributed") / F.col("spend"), 2).cast("double"))
    ranked = rank_in_groups(rows, ["tenant_id"], [("roi", False), ("id", True)])
    return ranked.select("tenant_id", "id", "name", "type", "spend", "revenue_attributed", "roi",
                         F.col("rank").cast("int"))
