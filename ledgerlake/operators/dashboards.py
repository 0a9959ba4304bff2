"""Dashboard assembly: catalog, KPI panels, charts, bundles, access, alerts and exports.

Tables (all DataFrames):

* ``dashboards``: id, name, category_id, display_order, refresh_cycle, is_active
* ``categories``: id, name, display_order, color
* ``roles``: id, name;  ``access``: role_id, dashboard_id
* ``kpi_defs``: tenant_id, dashboard_id, key, label, unit, display_order
* ``snapshots``: tenant_id, dashboard_id, key, raw, display, delta, alert_level, target, updated_at
* ``charts``: id, dashboard_id, title, chart_type, display_order, is_active
* ``series``: id, chart_id, name, display_order;  ``points``: chart_id, series_id, period_date, label, value
* ``overrides``: tenant_id, dashboard_id, custom_name, is_enabled
* ``notifications``: id, tenant_id, dashboard_id, type, title, message, created_at, is_read, read_at

Per-dashboard collections (role names, KPI maps, chart points) are gathered
per dashboard or chart, whose size is set by the dashboard's definition, not
by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.limits import at_most
from ledgerlake.functions.ranking import global_top_k, rank_groups, top_k


def _role_names(access: DataFrame, roles: DataFrame) -> DataFrame:
    return (access.join(roles.select(F.col("id").alias("role_id"), F.col("name").alias("role_name")), "role_id")
            .groupBy("dashboard_id").agg(F.sort_array(F.collect_set("role_name")).alias("roles")))


def dashboard_catalog(dashboards: DataFrame, categories: DataFrame, access: DataFrame, roles: DataFrame,
                      kpi_defs: DataFrame, charts: DataFrame, overrides: DataFrame | None = None,
                      tenant_id: str | None = None, category: int | None = None, role: int | None = None,
                      cycle: str | None = None, search: str | None = None) -> DataFrame:
    """Active dashboards in display order with category, KPI and chart counts and role names.

    Counts are pre-aggregated per dashboard before the joins; charts count
    inactive ones too.  ``role`` keeps dashboards the role may see (an
    existence test).  ``search`` matches dashboard or category names.  With
    ``tenant_id`` the tenant's custom name and ``is_enabled`` (default true)
    are added; disabled dashboards stay listed.  ``total`` counts the matches.
    """
    rows = dashboards.filter(F.col("is_active"))
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"),
                             F.col("color").alias("category_color"))
    rows = rows.join(cats, "category_id", "left")
    if category is not None:
        rows = rows.filter(F.col("category_id") == category)
    if cycle is not None:
        rows = rows.filter(F.col("refresh_cycle") == cycle)
    if role is not None:
        rows = rows.join(access.filter(F.col("role_id") == role).select(F.col("dashboard_id").alias("id")),
                         "id", "left_semi")
    if search:
        term = search.lower()
        rows = rows.filter(F.coalesce(F.lower("name").contains(term), F.lit(False))
                           | F.coalesce(F.lower("category_name").contains(term), F.lit(False)))
    defs = kpi_defs if tenant_id is None else kpi_defs.filter(F.col("tenant_id") == tenant_id)
    kpis = defs.groupBy(F.col("dashboard_id").alias("id")).agg(F.count_distinct("key").alias("kpi_count"))
    n_charts = charts.groupBy(F.col("dashboard_id").alias("id")).agg(F.count(F.lit(1)).alias("chart_count"))
    names = _role_names(access, roles).withColumnRenamed("dashboard_id", "id")
    out = rows.join(kpis, "id", "left").join(n_charts, "id", "left").join(names, "id", "left")
    if overrides is not None and tenant_id is not None:
        own = overrides.filter(F.col("tenant_id") == tenant_id).select(
            F.col("dashboard_id").alias("id"), "custom_name", "is_enabled")
        out = out.join(own, "id", "left")
    else:
        out = out.withColumn("custom_name", F.lit(None).cast("string")).withColumn("is_enabled", F.lit(None).cast("boolean"))
    out = out.withColumn("total", out.select(F.count(F.lit(1))).scalar())
    return out.select(
        "id", "name", "category_id", "category_name", "category_color", "display_order", "refresh_cycle",
        F.coalesce("kpi_count", F.lit(0)).cast("bigint").alias("kpi_count"),
        F.coalesce("chart_count", F.lit(0)).cast("bigint").alias("chart_count"),
        F.coalesce("roles", F.array().cast("array<string>")).alias("roles"),
        "custom_name", F.coalesce("is_enabled", F.lit(True)).alias("is_enabled"), "total")


def dashboard_kpis(snapshots: DataFrame, kpi_defs: DataFrame, dashboard_id: int | None = None) -> DataFrame:
    """Per tenant, dashboard and KPI in display order: label, display value, raw, delta, unit, alert, target.

    The display value is the formatted text, or the raw value as text when that
    is null or empty; a missing delta is 0.
    """
    snaps = snapshots if dashboard_id is None else snapshots.filter(F.col("dashboard_id") == dashboard_id)
    out = snaps.join(kpi_defs, ["tenant_id", "dashboard_id", "key"], "inner")
    display = F.coalesce(F.nullif(F.col("display"), F.lit("")), F.col("raw").cast("string"))
    return out.select("tenant_id", "dashboard_id", "display_order", "key", "label", display.alias("display"), "raw",
                      F.coalesce("delta", F.lit(0.0)).alias("delta"), "unit", "alert_level", "target",
                      F.col("updated_at").alias("last_update"))


def dashboard_charts(charts: DataFrame, series: DataFrame, points: DataFrame, dashboard_id: int | None = None,
                     tenant_col: str | None = "tenant_id") -> DataFrame:
    """Chart datasets per active chart: labels in first-seen date order and one dataset per series.

    Doughnut charts get one unlabelled dataset; charts with series get one
    dataset per series in display order (not padded to the labels); other
    charts one dataset named after the chart.  Points are gathered per chart
    (and tenant), bounded by the chart's history.
    """
    active = charts.filter(F.col("is_active"))
    if dashboard_id is not None:
        active = active.filter(F.col("dashboard_id") == dashboard_id)
    keys = [tenant_col] if tenant_col else []
    pts = points.join(active.select(F.col("id").alias("chart_id"), "dashboard_id", "title", "chart_type"), "chart_id")
    pts = pts.join(series.select(F.col("id").alias("series_id"), F.col("name").alias("series_name"),
                                 F.col("display_order").alias("series_order")), "series_id", "left")
    per_series = pts.groupBy(*keys, "chart_id", "dashboard_id", "title", "chart_type", "series_id", "series_name",
                             "series_order").agg(
        F.sort_array(F.collect_list(F.struct("period_date", "label", "value"))).alias("pts"))
    per_series = per_series.select(
        *keys, "chart_id", "dashboard_id", "title", "chart_type", "series_order",
        F.struct(F.col("series_name").alias("label"), F.transform("pts", lambda p: p["value"]).alias("data"))
        .alias("dataset"), F.transform("pts", lambda p: p["label"]).alias("labels"), "pts")
    charts_out = per_series.groupBy(*keys, "chart_id", "dashboard_id", "title", "chart_type").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("series_order", F.lit(0)).alias("o"), "dataset")))
        .alias("ds"),
        F.array_sort(F.flatten(F.collect_list("pts"))).alias("all_pts"))
    labels = F.array_distinct(F.transform("all_pts", lambda p: p["label"]))
    values = F.transform("all_pts", lambda p: p["value"])
    datasets = (F.when(F.col("chart_type") == "doughnut",
                       F.array(F.struct(F.lit(None).cast("string").alias("label"), values.alias("data"))))
                .when(F.size("ds") > 1, F.transform("ds", lambda d: d["dataset"]))
                .otherwise(F.array(F.struct(F.col("title").alias("label"), values.alias("data")))))
    return charts_out.select(*keys, "dashboard_id", "chart_id", "title", "chart_type", labels.alias("labels"),
                             datasets.alias("datasets"))


def dashboard_bundle(dashboards: DataFrame, categories: DataFrame, snapshots: DataFrame, kpi_defs: DataFrame,
                     access: DataFrame, roles: DataFrame, dashboard_id: int | None = None) -> DataFrame:
    """One row per tenant and dashboard: dashboard fields, category and colour, KPI map and role names.

    A dashboard without KPIs has one row, without a tenant and with an empty map.
    No active check, as when a dashboard is opened directly.  ``charts`` stays
    empty here; :func:`dashboard_charts` serves them.
    """
    kpis = dashboard_kpis(snapshots, kpi_defs, dashboard_id)
    maps = kpis.groupBy("tenant_id", F.col("dashboard_id").alias("id")).agg(F.map_from_entries(F.collect_list(
        F.struct("key", F.struct("label", "display", "raw", "delta", "unit")))).alias("kpis"))
    rows = dashboards if dashboard_id is None else dashboards.filter(F.col("id") == dashboard_id)
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"), "color")
    empty = F.expr(f"cast(map() as {maps.schema['kpis'].dataType.simpleString()})")
    out = rows.join(maps, "id", "left").withColumn("kpis", F.coalesce("kpis", empty)).join(cats, "category_id", "left").join(
        _role_names(access, roles).withColumnRenamed("dashboard_id", "id"), "id", "left")
    return out.select("tenant_id", "id", "name", "category_name", "color", "refresh_cycle", "kpis",
                      F.coalesce("roles", F.array().cast("array<string>")).alias("roles"),
                      F.array().cast("array<string>").alias("charts"))


def category_dashboard_counts(categories: DataFrame, dashboards: DataFrame) -> DataFrame:
    """Every category with its number of active dashboards and its place in display order."""
    active = dashboards.filter(F.col("is_active")).groupBy("category_id").agg(F.count(F.lit(1)).alias("n"))
    out = categories.join(active, categories["id"] == active["category_id"], "left").select(
        categories["id"], "name", "display_order", F.coalesce("n", F.lit(0)).cast("bigint").alias("dashboard_count"))
    return rank_groups(out, [F.col("display_order").asc_nulls_last(), F.col("id")])


def role_dashboard_access(roles: DataFrame, access: DataFrame, dashboards: DataFrame) -> DataFrame:
    """Per role: number of grants (not distinct) and the sorted distinct names of its dashboards.

    A role without grants gets 0 and an empty list.
    """
    grants = access.join(dashboards.select(F.col("id").alias("dashboard_id"), F.col("name").alias("dashboard_name")),
                         "dashboard_id", "left")
    per_role = grants.groupBy("role_id").agg(
        F.count(F.lit(1)).alias("grants"),
        F.sort_array(F.collect_set("dashboard_name")).alias("dashboards"))
    out = roles.join(per_role, roles["id"] == per_role["role_id"], "left")
    return out.select(roles["id"].alias("role_id"), roles["name"].alias("role_name"),
                      F.coalesce("grants", F.lit(0)).cast("bigint").alias("grants"),
                      F.coalesce("dashboards", F.array().cast("array<string>")).alias("dashboards"))


def dashboard_alerts(notifications: DataFrame, dashboard_id: int | None = None, k: int = 20) -> DataFrame:
    """The latest ``k`` notifications of each tenant's dashboards."""
    rows = notifications if dashboard_id is None else notifications.filter(F.col("dashboard_id") == dashboard_id)
    return top_k(rows.filter(F.col("dashboard_id").isNotNull()), ["tenant_id", "dashboard_id"],
                 [F.col("created_at").desc_nulls_first(), F.col("id").desc()], k)


def notification_feed(notifications: DataFrame, dashboards: DataFrame, type_: str | None = None,
                      dashboard_id: int | None = None, limit: int = 20, max_limit: int = 50) -> DataFrame:
    """Each tenant's newest notifications with the dashboard name; asking for more than ``max_limit`` is an error."""
    rows = notifications
    if type_ is not None:
        rows = rows.filter(F.col("type") == type_)
    if dashboard_id is not None:
        rows = rows.filter(F.col("dashboard_id") == dashboard_id)
    newest = top_k(rows, ["tenant_id"], [F.col("created_at").desc_nulls_last(), F.col("id").desc()],
                   at_most(limit, max_limit, "limit"))
    names = dashboards.select(F.col("id").alias("dashboard_id"), F.col("name").alias("dashboard_name"))
    return newest.join(names, "dashboard_id", "left")


def export_rows(kpis: DataFrame, fmt: str = "json") -> DataFrame:
    """KPI rows shaped for export, with the tenant and dashboard they belong to: JSON keeps key, label, unit,
    value and delta; CSV has label, value, delta (null as 0) and unit."""
    if fmt == "csv":
        return kpis.select("tenant_id", "dashboard_id", "label", F.col("display").alias("value"), F.coalesce("delta", F.lit(0.0)).alias("delta"),
                           "unit")
    return kpis.select("tenant_id", "dashboard_id", "key", "label", "unit", F.col("display").alias("value"), "delta")


def export_log_rows(kpis: DataFrame, dashboards: DataFrame, fmt: str, as_of) -> DataFrame:
    """One report-export log row per exported (tenant, dashboard), with the ``folder`` its file is in."""
    per = kpis.groupBy("tenant_id", "dashboard_id").agg(F.count(F.lit(1)).alias("rows"))
    names = dashboards.select(F.col("id").alias("dashboard_id"), F.col("name").alias("dashboard_name"))
    folder = F.concat(F.lit("tenant_id="), "tenant_id", F.lit("/dashboard_id="), F.col("dashboard_id").cast("string"))
    return per.join(names, "dashboard_id", "left").select(
        "tenant_id", "dashboard_id", "dashboard_name", F.lit(fmt).alias("format"), folder.alias("folder"), "rows",
        F.lit(as_of).cast("timestamp").alias("created_at"))


def newest(rows: DataFrame, k: int) -> DataFrame:
    """Global newest ``k`` rows by created_at, then id."""
    return global_top_k(rows, [F.col("created_at").desc_nulls_last(), F.col("id").desc()], k)


def chart_points_from_kpi_values(values: DataFrame, kpi_defs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Charts, series and points that plot each dashboard's stored KPI values over time.

    One line chart per dashboard, one series per KPI key, one point per
    recorded day (labelled yyyy-MM-dd).  Ids are derived from the keys.
    """
    charts = kpi_defs.select("dashboard_id").distinct().select(
        F.col("dashboard_id").alias("id"), "dashboard_id",
        F.concat(F.lit("Dashboard "), F.col("dashboard_id").cast("string"), F.lit(" history")).alias("title"),
        F.lit("line").alias("chart_type"), F.lit(1).alias("display_order"), F.lit(True).alias("is_active"))
    series = kpi_defs.select("dashboard_id", "key", "display_order").distinct().select(
        F.xxhash64("dashboard_id", "key").alias("id"), F.col("dashboard_id").alias("chart_id"),
        F.col("key").alias("name"), "display_order")
    points = values.select("tenant_id", F.col("dashboard_id").alias("chart_id"),
                           F.xxhash64("dashboard_id", "key").alias("series_id"),
                           F.col("recorded_at").alias("period_date"),
                           F.date_format("recorded_at", "yyyy-MM-dd").alias("label"), F.col("raw").alias("value"))
    return charts, series, points
