"""Live finance KPIs and charts from the bank transaction feed.

The feed's event time is ``created_at``.  Rows can arrive late (up to a few
days behind the newest event read), so windows are kept open for that long by
a watermark and emitted once closed (append mode).  Reports read the closed
hours from the stream's table and complete the still-open trailing hours from
the source, so a report never misses a row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.streaming.common import file_stream, run_to_completion

MONEY_SUM = "decimal(28,2)"
DEFAULT_LATENESS = "3 days 5 minutes"
# Log2 of a user sketch's registers: a standard error of 0.8%, so that even the worst of billions of rows stays within 5%.
USER_SKETCH_SIZE = 14
CYCLES = ("week", "month", "quarter")


def hourly_tenant_kpis(txns: DataFrame, lateness: str | None = DEFAULT_LATENESS) -> DataFrame:
    """Revenue (positive amounts), transaction count and active users per tenant and hour.

    Works on a batch or a streaming DataFrame; ``lateness`` sets the watermark
    on a stream.  ``users`` is a sketch of the hour's distinct users, from which
    ``active_users`` is estimated; sketches of many hours can be merged, which
    counts could not.  A sketch takes a few bytes per user and at most 8 KB.
    """
    rows = txns.select("tenant_id", F.col("created_at").cast("timestamp").alias("created_at"), "amount",
                       "created_by")
    if txns.isStreaming and lateness:
        rows = rows.withWatermark("created_at", lateness)
    out = rows.groupBy("tenant_id", F.window("created_at", "1 hour")).agg(
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("revenue"),
        F.count("amount").alias("transactions"),
        F.hll_sketch_agg("created_by", F.lit(USER_SKETCH_SIZE)).alias("users"))
    return out.select("tenant_id", F.col("window.start").alias("hour"),
                      F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"), "transactions",
                      F.hll_sketch_estimate("users").alias("active_users"), "users")


def period_kpis(hourly: DataFrame) -> DataFrame:
    """Revenue, transactions and active users per tenant and calendar week, month and quarter, from hourly rows.

    A user active in many hours of a period counts once, as the hours' sketches are merged.
    """
    periods = F.array(*(F.struct(F.lit(cycle).alias("cycle"), F.to_date(F.date_trunc(cycle, "hour")).alias("period_start"))
                        for cycle in CYCLES))
    return hourly.select("tenant_id", F.inline(periods), "revenue", "transactions", "users").groupBy(
        "tenant_id", "cycle", "period_start").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("transactions").alias("transactions"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"))


def hourly_category_revenue(txns: DataFrame, lateness: str | None = DEFAULT_LATENESS) -> DataFrame:
    """Revenue and count of positive transactions per tenant, hour and category (null a category)."""
    rows = txns.select("tenant_id", F.col("created_at").cast("timestamp").alias("created_at"), "amount",
                       "category").filter(F.col("amount") > 0)
    if txns.isStreaming and lateness:
        rows = rows.withWatermark("created_at", lateness)
    out = rows.groupBy("tenant_id", F.window("created_at", "1 hour"), "category").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("count"))
    return out.select("tenant_id", F.col("window.start").alias("hour"), "category",
                      F.col("revenue").cast(MONEY_SUM).alias("revenue"), "count")


def _from(rows: DataFrame, since: Column | None) -> DataFrame:
    return rows if since is None else rows.filter(F.col("created_at") >= since)


def start_rollup(spark: SparkSession, source_path: str, sink_path: str, checkpoint_path: str,
                 rollup=hourly_tenant_kpis, available_now: bool = True, max_files_per_trigger: int | None = None,
                 since: Column | None = None):
    """Start the hourly rollup stream from ``source_path`` into the Parquet table ``sink_path``.

    With ``since``, only rows from that time on are read.

    Restarting with the same checkpoint resumes where the last run stopped;
    the file sink commits each micro-batch once.
    """
    stream = rollup(_from(file_stream(spark, source_path, max_files_per_trigger), since))
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path).option("path", sink_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def complete_hours(closed: DataFrame, source: DataFrame, rollup=hourly_tenant_kpis,
                   keys: tuple[str, ...] = ("tenant_id", "hour")) -> DataFrame:
    """Closed hours from the stream's table plus the still-open hours recomputed from ``source``.

    The watermark is global, so every hour up to the newest closed one is
    closed for all tenants; only source rows after it are aggregated again.
    """
    newest = closed.agg(F.max("hour")).first()[0]
    tail = source if newest is None else source.filter(
        F.col("created_at") >= F.lit(newest).cast("timestamp") + F.expr("INTERVAL 1 HOUR"))
    open_hours = rollup(tail, None).join(closed.select(*keys).distinct(), list(keys), "left_anti")
    return closed.unionByName(open_hours)


def with_change(kpis: DataFrame, series: tuple[str, ...] = ("tenant_id",), time: str = "hour") -> DataFrame:
    """Add the revenue change against the previous ``time`` present in each ``series``: percent and up/down trend."""
    before = F.lag("revenue").over(Window.partitionBy(*series).orderBy(time))
    out = kpis.withColumn("_prev", before)
    pct = F.when(F.col("_prev") != 0, F.lit(100.0) * (F.col("revenue") - F.col("_prev")).cast("double")
                 / F.abs(F.col("_prev")).cast("double"))
    trend = F.when(F.col("revenue") > F.col("_prev"), F.lit("up")).when(F.col("_prev").isNotNull(), F.lit("down"))
    return out.select(*series, time, "revenue", "transactions", "active_users", pct.alias("revenue_change_pct"),
                      trend.alias("trend"))


def chart_span(as_of: str | dt.datetime, hours: int = 12) -> tuple[Column, Column]:
    """Start and end of the ``hours`` before ``as_of``."""
    end = F.lit(as_of).cast("timestamp")
    return end - F.make_dt_interval(F.lit(0), F.lit(hours)), end


def hourly_revenue_chart(hourly: DataFrame, as_of: str | dt.datetime, hours: int = 12) -> DataFrame:
    """Per-tenant revenue for each of the ``hours`` hourly buckets before ``as_of``, zero-filled.

    Tenants with at least one transaction in the span get all buckets,
    labelled ``HH:00``.
    """
    start, end = chart_span(as_of, hours)
    span = hourly.filter((F.col("hour") >= start) & (F.col("hour") < end))
    tenants = span.select("tenant_id").distinct()
    grid = tenants.select("tenant_id", F.explode(F.sequence(
        start, end - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    out = grid.join(span.select("tenant_id", "hour", "revenue"), ["tenant_id", "hour"], "left")
    return out.select("tenant_id", "hour", F.date_format("hour", "HH:00").alias("label"),
                      F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"))


def category_revenue(hourly_categories: DataFrame, as_of: str | dt.datetime, hours: int = 12) -> DataFrame:
    """Revenue and count per tenant and category over the ``hours`` before ``as_of``."""
    start, end = chart_span(as_of, hours)
    span = hourly_categories.filter((F.col("hour") >= start) & (F.col("hour") < end))
    return span.groupBy("tenant_id", "category").agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
                                                     F.sum("count").cast("bigint").alias("count"))


def run_rollup(spark: SparkSession, source_path: str, work_dir: str, rollup=hourly_tenant_kpis,
               keys: tuple[str, ...] = ("tenant_id", "hour"), max_files_per_trigger: int | None = None,
               since: Column | None = None) -> DataFrame:
    """Run (or resume) a rollup stream until caught up; return the complete hourly table.

    A chart of the latest hours passes its start as ``since``, so that the history
    before it is neither read nor aggregated; a resumed run may only move it forward.
    """
    sink = f"{work_dir}/table"
    query = start_rollup(spark, source_path, sink, f"{work_dir}/checkpoint", rollup,
                         max_files_per_trigger=max_files_per_trigger, since=since)
    run_to_completion(query)
    source = _from(spark.read.parquet(source_path), since)
    closed = spark.read.schema(rollup(source, None).schema).parquet(sink)
    return complete_hours(closed, source, rollup, keys)


LIVE_KPI_PERIODS_SQL = """
WITH p AS (
  SELECT tenant_id, cycle, CAST(date_trunc(cycle, created_at AT TIME ZONE 'UTC') AS DATE) AS period_start,
         CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(28,2)) AS revenue,
         count(amount) AS transactions, count(DISTINCT created_by) AS active_users
  FROM bank_transactions, (VALUES ('week'), ('month'), ('quarter')) cycles(cycle)
  WHERE created_at IS NOT NULL GROUP BY ALL),
q AS (SELECT *, lag(revenue) OVER (PARTITION BY tenant_id, cycle ORDER BY period_start) AS prev FROM p)
SELECT tenant_id, cycle, period_start, revenue, transactions, active_users,
       100 * CAST(revenue - prev AS DOUBLE) / CAST(abs(nullif(prev, 0)) AS DOUBLE) AS revenue_change_pct,
       CASE WHEN revenue > prev THEN 'up' WHEN prev IS NOT NULL THEN 'down' END AS trend
FROM q
"""

LIVE_HOURLY_REVENUE_SQL = """
WITH h AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-06-30 12:00:00+00', TIMESTAMPTZ '2026-06-30 23:00:00+00',
                                         INTERVAL 1 HOUR)) AS hour),
s AS (SELECT * FROM bank_transactions
      WHERE created_at >= TIMESTAMPTZ '2026-06-30 12:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
t AS (SELECT DISTINCT tenant_id FROM s),
r AS (SELECT tenant_id, date_trunc('hour', created_at) AS hour, sum(amount) FILTER (WHERE amount > 0) AS revenue
      FROM s GROUP BY 1, 2)
SELECT t.tenant_id, h.hour, strftime(h.hour AT TIME ZONE 'UTC', '%H:00') AS label,
       CAST(coalesce(r.revenue, 0) AS DECIMAL(28,2)) AS revenue
FROM t CROSS JOIN h LEFT JOIN r ON r.tenant_id = t.tenant_id AND r.hour = h.hour
"""

LIVE_CATEGORY_REVENUE_SQL = """
SELECT tenant_id, category, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, count(*) AS count
FROM bank_transactions
WHERE created_at >= TIMESTAMPTZ '2026-06-30 12:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
  AND amount > 0
GROUP BY 1, 2
"""
