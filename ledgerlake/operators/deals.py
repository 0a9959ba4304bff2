"""Sales pipeline reports and deal change application."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.ranking import top_k
from ledgerlake.functions.text import full_name

MONEY_SUM = "decimal(28,2)"

# Display order of the open and won pipeline stages.
PIPELINE_STAGES = ["prospect", "qualified", "proposal", "negotiation", "closed_won"]


def stage_summary(deals: DataFrame, excluded_stage: str = "closed_lost",
                  default_probability: int = 50) -> DataFrame:
    """Count, total, probability-weighted amount and mean cycle per tenant and stage.

    Stages compare exactly; null stages and ``excluded_stage`` are left out.
    A null probability weighs as ``default_probability`` (a stored 0 stays 0).
    """
    rows = deals.filter(F.col("stage").isNotNull() & (F.col("stage") != excluded_stage))
    prob = F.coalesce(F.col("probability"), F.lit(default_probability))
    weighted = F.col("amount").cast("double") * prob.cast("double") / F.lit(100.0)
    out = rows.groupBy("tenant_id", "stage").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("amount").cast(MONEY_SUM).alias("total"),
        F.sum(weighted).alias("weighted"),
        F.avg(F.col("cycle_days").cast("double")).alias("avg_cycle"))
    order = F.lit(None).cast("int")
    for i, stage in reversed(list(enumerate(PIPELINE_STAGES, start=1))):
        order = F.when(F.col("stage") == stage, F.lit(i)).otherwise(order)
    return out.withColumn("stage_order", order)


def stage_velocity(deals: DataFrame) -> DataFrame:
    """Mean recorded days and transition count per tenant and destination stage."""
    hist = deals.select("tenant_id", F.explode("stage_history").alias("h"))
    return hist.groupBy("tenant_id", F.col("h.to_stage").alias("to_stage")).agg(
        F.avg(F.col("h.duration_days").cast("double")).alias("avg_days"),
        F.count(F.lit(1)).alias("transitions"))


def win_loss(deals: DataFrame) -> DataFrame:
    """Won and lost deals per tenant, stage, loss reason and competitor, most frequent first."""
    rows = deals.filter(F.col("stage").isin("closed_won", "closed_lost"))
    out = rows.groupBy("tenant_id", "stage", "loss_reason", "competitor").agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").cast(MONEY_SUM).alias("total"))
    w = Window.partitionBy("tenant_id").orderBy(
        F.col("count").desc(), F.col("stage").asc_nulls_last(), F.col("loss_reason").asc_nulls_last(),
        F.col("competitor").asc_nulls_last())
    return out.withColumn("rank", F.row_number().over(w))


def region_monthly_revenue(deals: DataFrame, region_id: int | None = None) -> DataFrame:
    """Won revenue and deal count per tenant, region and month of actual close."""
    rows = deals.filter(F.col("stage") == "closed_won")
    if region_id is not None:
        rows = rows.filter(F.col("region_id") == region_id)
    return rows.groupBy("tenant_id", "region_id", F.trunc("actual_close", "month").alias("month")).agg(
        F.sum("amount").cast(MONEY_SUM).alias("revenue"), F.count(F.lit(1)).alias("deals"))


def region_leaderboard(regions: DataFrame, users: DataFrame, deals: DataFrame) -> DataFrame:
    """Every region with its manager's name and won deal count and revenue, highest first.

    Won deals are aggregated per region before the joins.  ``rank`` orders each
    tenant's regions by revenue, then deal count, then region id.
    """
    won = (deals.filter(F.col("stage") == "closed_won").groupBy("tenant_id", "region_id")
           .agg(F.count(F.lit(1)).alias("deal_count"), F.sum("amount").alias("total_revenue")))
    managers = users.select("tenant_id", F.col("id").alias("manager_id"),
                            full_name().alias("manager_name"))
    out = (regions.select("tenant_id", F.col("id").alias("region_id"), "name", "manager_id")
           .join(won, ["tenant_id", "region_id"], "left")
           .join(managers, ["tenant_id", "manager_id"], "left"))
    out = out.select("tenant_id", "region_id", "name", "manager_name",
                     F.coalesce("deal_count", F.lit(0)).cast("bigint").alias("deal_count"),
                     F.coalesce("total_revenue", F.lit(0)).cast(MONEY_SUM).alias("total_revenue"))
    w = Window.partitionBy("tenant_id").orderBy(F.col("total_revenue").desc(), F.col("deal_count").desc(),
                                                F.col("region_id").asc_nulls_last())
    return out.withColumn("rank", F.row_number().over(w))


def _owners(users: DataFrame) -> DataFrame:
    return users.select("tenant_id", F.col("id").alias("owner_id"), full_name().alias("owner_name"))


def deal_list(deals: DataFrame, users: DataFrame, stage: str | None = None, owner: int | None = None,
              region: int | None = None, page: int = 1, page_size: int = 50) -> DataFrame:
    """One page of each tenant's deals, largest amount first (nulls first), with the owner's name.

    The page is cut per tenant before the owner join, so the join sees at most
    ``page_size`` deals per tenant.
    """
    rows = deals
    for col, value in (("stage", stage), ("owner_id", owner), ("region_id", region)):
        if value is not None:
            rows = rows.filter(F.col(col) == value)
    rows = rows.select("tenant_id", "id", "name", "amount", "stage", "owner_id", "region_id")
    paged = top_k(rows, ["tenant_id"], [F.col("amount").desc_nulls_first(), F.col("id").asc()], page_size,
                  offset=(page - 1) * page_size)
    named = paged.join(_owners(users), ["tenant_id", "owner_id"], "left")
    return named.select("tenant_id", F.col("rank").cast("int"), "id", "name", "amount", "stage", "owner_name",
                        "region_id")


def deal_with_history(deals: DataFrame, users: DataFrame) -> DataFrame:
    """Each deal with its owner's name and its stage history sorted by time (nulls last)."""
    hist = F.coalesce(F.col("stage_history"), F.array())
    keyed = F.transform(hist, lambda h: F.struct(h["changed_at"].isNull().alias("k0"),
                                                 h["changed_at"].alias("k1"), h["from_stage"].alias("k2"),
                                                 h["to_stage"].alias("k3"), h.alias("v")))
    ordered = F.transform(F.sort_array(keyed), lambda s: s["v"])
    rows = deals.select("id", "tenant_id", "stage", "owner_id", ordered.alias("stage_history"))
    named = rows.join(_owners(users), ["tenant_id", "owner_id"], "left")
    return named.select("id", "tenant_id", "stage", F.col("owner_name").alias("owner"),
                        F.size("stage_history").cast("int").alias("history_count"), "stage_history")


DEAL_CHANGE_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("probability", T.StringType()),
    T.StructField("close_date", T.StringType()),
])


def deal_changes(record_changes: DataFrame, deals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid deal update requests, parsed, and the rejected ones with a reason.

    Amounts may arrive as JSON numbers or numeric text; values that do not
    parse are treated as absent.
    """
    req = record_changes.filter((F.col("entity") == "deals") & (F.col("action") == "update"))
    known = deals.select("tenant_id", F.col("id").alias("record_id"), F.lit(True).alias("_known"))
    req = req.join(known, ["tenant_id", "record_id"], "left")
    is_object = F.coalesce(F.json_object_keys(F.col("body")).isNotNull(), F.lit(False))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown deal"))
              .when(~is_object, F.lit("body is not a JSON object")))
    req = req.withColumn("reject_reason", reason)
    rejected = req.filter(F.col("reject_reason").isNotNull()).select(
        "seq", "tenant_id", "record_id", "changed_at", "body", "reject_reason")
    b = F.from_json(F.col("body"), DEAL_CHANGE_SCHEMA)
    valid = (req.filter(F.col("reject_reason").isNull())
             .select("seq", "tenant_id", F.col("record_id").alias("id"), "actor_id", "changed_at", b.alias("b"))
             .select("seq", "tenant_id", "id", "actor_id", "changed_at",
                     F.col("b.stage").alias("stage"),
                     F.col("b.amount").try_cast("decimal(18,2)").alias("amount"),
                     F.col("b.probability").try_cast("int").alias("probability"),
                     F.try_to_date(F.col("b.close_date"), "yyyy-MM-dd").alias("close_date")))
    return valid, rejected


def apply_deal_changes(deals: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next deal state and the stage-history elements the changes add.

    Non-null fields overwrite in ``seq`` order (the latest non-null value per
    field wins).  A change with a stage that differs from the stage current at
    that point adds a history element; ``duration_days`` counts whole days
    (truncated toward zero) since the latest history element so far, stored or
    added, else since creation.
    All other columns stay; ``added`` counts the new elements, and a count from
    earlier changes is replaced.
    The stage sequence is resolved with a window over each deal's stage changes
    seeded with the stored stage, so no change is applied in a driver loop.
    """
    deals = deals.drop("added")
    base = deals.select("tenant_id", "id", F.col("stage").alias("stored_stage"), "created_at",
                        F.aggregate(F.coalesce("stage_history", F.array()), F.lit(None).cast("timestamp"),
                                    lambda acc, h: F.greatest(acc, h["changed_at"])).alias("stored_last"))
    staged = changes.filter(F.col("stage").isNotNull()).join(base, ["tenant_id", "id"], "inner")
    w = Window.partitionBy("tenant_id", "id").orderBy("seq")
    staged = staged.withColumn("from_stage", F.when(F.row_number().over(w) == 1, F.col("stored_stage"))
                               .otherwise(F.lag("stage").over(w)))
    staged = staged.withColumn("is_move", ~F.col("stage").eqNullSafe(F.col("from_stage")))
    moved_at = F.when(F.col("is_move"), F.col("changed_at"))
    earlier = F.max(moved_at).over(w.rowsBetween(Window.unboundedPreceding, -1))
    ref = F.coalesce(F.greatest(F.col("stored_last"), earlier), F.col("created_at"))
    staged = staged.withColumn("ref_time", ref)
    seconds = F.unix_seconds(F.col("changed_at")) - F.unix_seconds(F.col("ref_time"))
    added = staged.filter("is_move").select(
        "tenant_id", "id", "seq",
        F.struct(F.col("from_stage"), F.col("stage").alias("to_stage"), F.col("actor_id").alias("changed_by"),
                 F.col("changed_at"), (seconds / 86400).cast("int").alias("duration_days"))
        .alias("element"))
    latest = changes.groupBy("tenant_id", "id").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"new_{c}")
          for c in ("stage", "amount", "probability", "close_date")],
        F.max_by("changed_at", "seq").alias("new_updated_at"))
    counts = added.groupBy("tenant_id", "id").agg(
        F.count(F.lit(1)).alias("added"),
        F.sort_array(F.collect_list(F.struct("seq", "element"))).alias("_new"))
    out = (deals.join(latest, ["tenant_id", "id"], "left").join(counts, ["tenant_id", "id"], "left"))
    changed = {c: F.coalesce(F.col(f"new_{c}"), F.col(c)) for c in ("stage", "amount", "probability", "close_date", "updated_at")}
    changed["stage_history"] = F.concat(F.coalesce("stage_history", F.array()),
                                        F.transform(F.coalesce("_new", F.array()), lambda s: s["element"]))
    state = out.select(*[changed.get(c, F.col(c)).alias(c) for c in deals.columns],
                       F.coalesce("added", F.lit(0)).cast("int").alias("added"))
    return state, state.select("id", "tenant_id", "stage_history")


DEAL_STAGE_SUMMARY_SQL = """
SELECT tenant_id, stage, count(*) AS count, CAST(sum(amount) AS DECIMAL(28,2)) AS total,
  sum(CAST(amount AS DOUBLE) * coalesce(probability, 50) / 100.0) AS weighted,
  avg(CAST(cycle_days AS DOUBLE)) AS avg_cycle,
  CAST(CASE stage WHEN 'prospect' THEN 1 WHEN 'qualified' THEN 2 WHEN 'proposal' THEN 3
       WHEN 'negotiation' THEN 4 WHEN 'closed_won' THEN 5 END AS INTEGER) AS stage_order
FROM deals WHERE stage IS NOT NULL AND stage <> 'closed_lost'
GROUP BY 1, 2
"""

DEAL_VELOCITY_SQL = """
WITH h AS (SELECT tenant_id, unnest(stage_history) AS h FROM deals)
SELECT tenant_id, h.to_stage AS to_stage, avg(CAST(h.duration_days AS DOUBLE)) AS avg_days,
       count(*) AS transitions
FROM h GROUP BY 1, 2
"""

WIN_LOSS_SQL = """
WITH g AS (
  SELECT tenant_id, stage, loss_reason, competitor, count(*) AS count,
         CAST(sum(amount) AS DECIMAL(28,2)) AS total
  FROM deals WHERE stage IN ('closed_won', 'closed_lost') GROUP BY 1, 2, 3, 4)
SELECT *, CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY count DESC, stage ASC NULLS LAST,
       loss_reason ASC NULLS LAST, competitor ASC NULLS LAST) AS INTEGER) AS rank
FROM g
"""

REGION_MONTHLY_REVENUE_SQL = """
SELECT tenant_id, region_id, CAST(date_trunc('month', actual_close) AS DATE) AS month,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, count(*) AS deals
FROM deals WHERE stage = 'closed_won' GROUP BY 1, 2, 3
"""

DEAL_LIST_SQL = """
WITH r AS (
  SELECT d.*, row_number() OVER (PARTITION BY d.tenant_id ORDER BY d.amount DESC NULLS FIRST, d.id ASC) AS rn
  FROM deals d)
SELECT r.tenant_id, CAST(r.rn AS INTEGER) AS rank, r.id, r.name, r.amount, r.stage,
       u.first_name || ' ' || u.last_name AS owner_name, r.region_id
FROM r LEFT JOIN users u ON u.id = r.owner_id AND u.tenant_id = r.tenant_id
WHERE r.rn <= 50
"""

DEAL_WITH_HISTORY_SQL = """
SELECT d.id, d.tenant_id, d.stage, u.first_name || ' ' || u.last_name AS owner,
  CAST(coalesce(len(d.stage_history), 0) AS INTEGER) AS history_count,
  coalesce([s.v FOR s IN list_sort([{'k0': h.changed_at IS NULL, 'k1': h.changed_at, 'k2': h.from_stage,
                                      'k3': h.to_stage, 'v': h} FOR h IN d.stage_history],
                                   'ASC', 'NULLS FIRST')], []) AS stage_history
FROM deals d LEFT JOIN users u ON u.id = d.owner_id AND u.tenant_id = d.tenant_id
"""
