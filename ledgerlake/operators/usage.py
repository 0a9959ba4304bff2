"""Platform usage analytics over users, the activity (audit) log and exports.

These reports are platform-wide: they have no tenant key, like the admin
console they serve.  Log rows delivered twice share an id and count once.
Daily trends are built on a date spine so every day appears, with zeros.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.limits import at_most
from ledgerlake.functions.ranking import global_rank, global_top_k, rank_groups, top_k_once
from ledgerlake.functions.text import contains_ci, full_name, full_name_or_blank
from ledgerlake.sources.tables import once_per_id


def _ts(value) -> F.Column:
    return F.lit(value).cast("timestamp")


def date_spine(spark, end_day: F.Column, days: int) -> DataFrame:
    """One row per date of the ``days`` dates ending at ``end_day``."""
    return spark.range(1).select(F.explode(F.sequence(F.date_sub(end_day, days - 1), end_day)).alias("date"))


def user_stats(users: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Total, verified, pending (everyone not verified), new this week and logged in today."""
    now = _ts(as_of)
    midnight = F.to_date(now).cast("timestamp")
    return users.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("email_verified")).alias("verified"),
        (F.count(F.lit(1)) - F.count_if(F.col("email_verified"))).alias("pending"),
        F.count_if(F.col("created_at") >= now - F.expr("INTERVAL 7 DAYS")).alias("new_7d"),
        F.count_if(F.col("last_login_at") >= midnight).alias("logged_in_today"))


def registration_trend(users: DataFrame, as_of: str | dt.datetime, days: int = 30,
                       max_days: int = 90) -> DataFrame:
    """Registrations, verified and active users per creation day, zero-filled over ``days`` dates."""
    days = at_most(days, max_days, "days")
    now = _ts(as_of)
    recent = users.filter(F.col("created_at") >= now - F.make_dt_interval(F.lit(days)))
    per_day = recent.groupBy(F.to_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count_if(F.col("email_verified")).alias("verified"),
        F.count_if(F.col("is_active")).alias("active"))
    spine = date_spine(users.sparkSession, F.to_date(now), days)
    out = spine.join(per_day, "date", "left")
    return out.select("date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                for c in ("registrations", "verified", "active")])


def login_trend(logs: DataFrame, as_of: str | dt.datetime, days: int = 14, max_days: int = 60) -> DataFrame:
    """Successful, failed and all ``login*`` events per day, zero-filled over ``days`` dates."""
    days = at_most(days, max_days, "days")
    now = _ts(as_of)
    rows = (once_per_id(logs.select("id", "action", "created_at"))
            .filter(F.col("action").startswith("login")
                    & (F.col("created_at") >= now - F.make_dt_interval(F.lit(days)))))
    per_day = rows.groupBy(F.to_date("created_at").alias("date")).agg(
        F.count_if(F.col("action") == "login_success").alias("successful"),
        F.count_if(F.col("action") == "login_failed").alias("failed"),
        F.count(F.lit(1)).alias("total"))
    out = date_spine(logs.sparkSession, F.to_date(now), days).join(per_day, "date", "left")
    return out.select("date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                for c in ("successful", "failed", "total")])


def dashboard_usage(logs: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` dashboards by views, with distinct viewers and the last access time.

    The dashboard is the log's entity id taken as text, unchanged.
    """
    views = once_per_id(logs.select("id", "action", "entity_type", "entity_id", "user_id", "created_at")).filter(
        (F.col("action") == "dashboard_view") & (F.col("entity_type") == "dashboard"))
    per = views.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("users"),
        F.max("created_at").alias("last_access"))
    top = global_top_k(per, [F.col("views").desc(), F.col("entity_id").asc_nulls_last()], k)
    return top.select(F.col("rank").cast("int"), "entity_id", "views", "users", "last_access")


def role_distribution(users: DataFrame) -> DataFrame:
    """Users and active users per role id, largest first."""
    per = users.groupBy("role_id").agg(F.count(F.lit(1)).alias("users"),
                                       F.count_if(F.col("is_active")).alias("active"))
    ranked = rank_groups(per, [F.col("users").desc(), F.col("role_id").asc_nulls_last()])
    return ranked.select("role_id", "users", "active", F.col("rank").cast("int"))


def action_counts(logs: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent actions as stored (case and spaces kept)."""
    per = once_per_id(logs.select("id", "action")).groupBy("action").agg(F.count(F.lit(1)).alias("count"))
    top = global_top_k(per, [F.col("count").desc(), F.col("action").asc_nulls_last()], k)
    return top.select(F.col("rank").cast("int"), "action", "count")


def _log_people(logs: DataFrame, users: DataFrame, tenants: DataFrame | None = None) -> DataFrame:
    """Log rows with the acting user's email, names and role, and the tenant's name."""
    people = users.select(F.col("id").alias("user_id"), "email", "first_name", "last_name", "role_name")
    out = logs.join(people, "user_id", "left")
    if tenants is not None:
        out = out.join(tenants.select(F.col("id").alias("tenant_id"), F.col("name").alias("tenant_name")),
                       "tenant_id", "left")
    return out


def attach_totals(page: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of the one-row aggregate ``totals`` to every row of ``page``.

    Each column becomes a scalar subquery: the aggregate runs once and its
    value is inlined, so no join is planned.
    """
    for c in totals.columns:
        page = page.withColumn(c, totals.select(c).scalar())
    return page


def activity_log_search(logs: DataFrame, users: DataFrame, tenants: DataFrame, action: str = "all",
                        user_id: int | None = None, search: str | None = None, start=None, end=None,
                        page: int = 1, limit: int = 50, max_limit: int = 100) -> DataFrame:
    """Filtered, searched and paged activity log with user, role and tenant names and paging totals.

    Search is case-insensitive on the user's email, action, entity type and IP
    address; both time bounds are inclusive.  ``total`` counts every match.
    """
    limit = at_most(limit, max_limit, "limit")
    rows = once_per_id(logs.select("id", "tenant_id", "user_id", "action", "entity_type", "entity_id",
                                   "ip_address", "created_at"))
    if action and action != "all":
        rows = rows.filter(F.col("action") == action)
    if user_id is not None:
        rows = rows.filter(F.col("user_id") == user_id)
    if start is not None:
        rows = rows.filter(F.col("created_at") >= _ts(start))
    if end is not None:
        rows = rows.filter(F.col("created_at") <= _ts(end))
    rows = _log_people(rows, users, tenants)
    if search:
        rows = rows.filter(contains_ci(F.col("email"), search) | contains_ci(F.col("action"), search)
                           | contains_ci(F.col("entity_type"), search) | contains_ci(F.col("ip_address"), search))
    rows = rows.withColumn("user_name", full_name())
    paged = global_top_k(rows, [F.col("created_at").desc(), F.col("id").desc()], limit,
                         offset=(page - 1) * limit)
    totals = rows.agg(F.count(F.lit(1)).alias("total")).select(
        "total", F.ceil(F.col("total") / F.lit(limit)).cast("bigint").alias("pages"))
    totals = totals.select("total", "pages", (F.lit(page) < F.col("pages")).alias("has_next"),
                           F.lit(page > 1).alias("has_prev"))
    out = attach_totals(paged, totals)
    return out.select((F.col("rank") - F.lit((page - 1) * limit)).cast("int").alias("rank"), "id", "action",
                      "entity_type", "entity_id", "ip_address", "created_at", "email", "user_name", "role_name",
                      "tenant_name", "total", "pages", "has_next", "has_prev")


def activity_log_latest(logs: DataFrame, users: DataFrame, k: int = 20) -> DataFrame:
    """The newest ``k`` log rows with the user's email and name; cut before copies are removed and names joined."""
    top = top_k_once(logs.select("id", "user_id", "action", "created_at"), [], [F.col("created_at").desc(), F.col("id").desc()], k)
    named = _log_people(top, users)
    return named.select(F.col("rank").cast("int"), "id", "action", "created_at", "email",
                        full_name().alias("name"))


def activity_log_export_rows(logs: DataFrame, users: DataFrame, tenants: DataFrame, search: str | None = None,
                             action: str | None = None, start=None, end=None, k: int = 10000) -> DataFrame:
    """The newest ``k`` matching log rows for a CSV export; missing text becomes empty.

    Search matches the user's email only.
    """
    rows = once_per_id(logs.select("id", "tenant_id", "user_id", "action", "entity_type", "entity_id",
                                   "ip_address", "created_at"))
    if action and action != "all":
        rows = rows.filter(F.col("action") == action)
    if start is not None:
        rows = rows.filter(F.col("created_at") >= _ts(start))
    if end is not None:
        rows = rows.filter(F.col("created_at") <= _ts(end))
    rows = _log_people(rows, users, tenants)
    if search:
        rows = rows.filter(contains_ci(F.col("email"), search))
    top = global_top_k(rows, [F.col("created_at").desc(), F.col("id").desc()], k)
    blank = F.lit("")
    return top.select(F.col("rank").cast("int"), "id", "action", "entity_type", "entity_id",
                      F.coalesce("ip_address", blank).alias("ip_address"),
                      F.coalesce("email", blank).alias("email"),
                      full_name_or_blank().alias("name"),
                      F.coalesce("tenant_name", blank).alias("tenant_name"), "created_at")


def export_summary(logs: DataFrame) -> DataFrame:
    """Report exports per format (from the log's export events) with the latest export time."""
    meta = F.try_parse_json(F.col("metadata"))
    fmt = F.try_variant_get(meta, "$.format", "variant")
    rows = (once_per_id(logs.select("id", "action", "metadata", "created_at"))
            .filter(F.col("action") == "report_export")
            .select(F.when(F.schema_of_variant(fmt) == "STRING", F.try_variant_get(meta, "$.format", "string"))
                    .alias("format"), "created_at")
            .filter(F.col("format").isNotNull()))
    per = rows.groupBy("format").agg(F.count(F.lit(1)).alias("count"), F.max("created_at").alias("latest"))
    return rank_groups(per, [F.col("count").desc(), F.col("format").asc()]).select(
        "format", "count", "latest", F.col("rank").cast("int"))


def user_directory(users: DataFrame, search: str | None = None, limit: int = 100, offset: int = 0) -> DataFrame:
    """Platform user directory: display name, derived status and login count, newest first."""
    rows = users
    if search:
        rows = rows.filter(contains_ci(F.col("email"), search) | contains_ci(F.col("first_name"), search)
                           | contains_ci(F.col("last_name"), search))
    active = F.coalesce(F.col("is_active"), F.lit(False))
    status = (F.when(~active, F.lit("suspended")).when(F.coalesce("email_verified", F.lit(False)), F.lit("verified"))
              .otherwise(F.lit("pending")))
    rows = rows.select("id", "tenant_id", F.coalesce(full_name(), F.col("email")).alias("name"), "email",
                       status.alias("status"), (~active).alias("is_suspended"),
                       F.coalesce("login_count", F.lit(0)).cast("int").alias("login_count"), "created_at")
    top = global_top_k(rows, [F.col("created_at").desc_nulls_last(), F.col("id").desc()], limit, offset=offset)
    return top.select((F.col("rank") - F.lit(offset)).cast("int").alias("rank"), "id", "tenant_id", "name", "email",
                      "status", "is_suspended", "login_count", "created_at")


def user_export_rows(users: DataFrame) -> DataFrame:
    """Every user for the CSV export, ranked newest first across the whole table."""
    last_login = F.when(F.col("last_login_at").isNull(), F.lit("Never")).otherwise(
        F.date_format(F.col("last_login_at"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))
    rows = users.select("id", F.coalesce(full_name(), F.col("email")).alias("name"), "email", "created_at",
                        last_login.alias("last_login"), F.col("email_verified").alias("verified"),
                        F.col("is_active").alias("active"),
                        F.coalesce("login_count", F.lit(0)).cast("int").alias("login_count"))
    ranked = global_rank(rows, [F.col("created_at").desc_nulls_last(), F.col("id").desc()])
    return ranked.select(F.col("rank").cast("bigint"), "id", "name", "email", "created_at", "last_login",
                         "verified", "active", "login_count")


def recent_records(table: DataFrame, columns: list[str], page: int = 1, page_size: int = 50,
                   time_col: str = "created_at", scope: str = "tenant_id") -> DataFrame:
    """One page of a record table per ``scope``, newest first (nulls last), then id descending.

    This is the generic list every record table is served by; rows without a
    scope are not listed, and whole copies of a row only once.
    """
    rows = table.filter(F.col(scope).isNotNull()).select(*columns)
    paged = top_k_once(rows, [scope], [F.col(time_col).desc_nulls_last(), F.col("id").desc()], page * page_size).filter(
        F.col("rank") > (page - 1) * page_size)
    rest = [c for c in columns if c != scope]
    return paged.select(scope, F.col("rank").cast("int"), *rest)


def usage_overview(users: DataFrame, logs: DataFrame, as_of: str | dt.datetime,
                   session_hours: int = 24) -> DataFrame:
    """Fifteen platform counts in one row.

    Users: total, active, verified, new in 7 days, new in 24 hours, unverified
    and suspended (inactive but verified).  Sessions are successful logins;
    one is unexpired while younger than ``session_hours``.  Login actions (any
    action starting ``login``): total, successes, failures and last 24 hours.
    Exports: report export events.
    """
    now = _ts(as_of)
    day_ago = now - F.expr("INTERVAL 24 HOURS")
    u = users.agg(
        F.count(F.lit(1)).alias("users_total"),
        F.count_if(F.col("is_active")).alias("users_active"),
        F.count_if(F.col("email_verified")).alias("users_verified"),
        F.count_if(F.col("created_at") >= now - F.expr("INTERVAL 7 DAYS")).alias("users_new_7d"),
        F.count_if(F.col("created_at") >= day_ago).alias("users_new_24h"),
        F.count_if(~F.col("email_verified")).alias("users_unverified"),
        F.count_if(~F.col("is_active") & F.col("email_verified")).alias("users_suspended"))
    rows = once_per_id(logs.select("id", "action", "created_at"))
    expiry = F.col("created_at") + F.make_dt_interval(F.lit(0), F.lit(session_hours))
    lg = rows.agg(
        F.count_if(F.col("action") == "login_success").alias("sessions_total"),
        F.count_if((F.col("action") == "login_success") & (F.col("created_at") >= day_ago)).alias("sessions_24h"),
        F.count_if((F.col("action") == "login_success") & (expiry > now)).alias("sessions_unexpired"),
        F.count_if(F.col("action").startswith("login")).alias("logins_total"),
        F.count_if(F.col("action") == "login_success").alias("logins_success"),
        F.count_if(F.col("action") == "login_failed").alias("logins_failed"),
        F.count_if(F.col("action").startswith("login") & (F.col("created_at") >= day_ago)).alias("logins_24h"),
        F.count_if(F.col("action") == "report_export").alias("exports_total"))
    return attach_totals(u, lg)


def sessions_by_hour(sessions: DataFrame, as_of: str | dt.datetime, days: int = 7) -> DataFrame:
    """Sessions started in the last ``days`` days per hour of day: always 24 rows, labelled ``HH:00``."""
    now = _ts(as_of)
    per = (sessions.filter(F.col("created_at") >= now - F.make_dt_interval(F.lit(days)))
           .groupBy(F.hour("created_at").alias("hour")).agg(F.count(F.lit(1)).alias("sessions")))
    hours = sessions.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    out = hours.join(per, "hour", "left")
    return out.select("hour", F.concat(F.lpad(F.col("hour").cast("string"), 2, "0"), F.lit(":00")).alias("label"),
                      F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"))


USER_STATS_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE email_verified) AS verified,
  count(*) - count(*) FILTER (WHERE email_verified) AS pending,
  count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-30 20:00:00+00' - INTERVAL 7 DAY) AS new_7d,
  count(*) FILTER (WHERE last_login_at >= TIMESTAMPTZ '2026-06-30 00:00:00+00') AS logged_in_today
FROM users
"""

REGISTRATION_TREND_SQL = """
WITH s AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2026-06-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)),
u AS (SELECT CAST(created_at AS DATE) AS date, count(*) r, count(*) FILTER (WHERE email_verified) v,
             count(*) FILTER (WHERE is_active) a
      FROM users WHERE created_at >= TIMESTAMPTZ '2026-06-30 20:00:00+00' - INTERVAL 30 DAY GROUP BY 1)
SELECT s.date, CAST(coalesce(r, 0) AS BIGINT) registrations, CAST(coalesce(v, 0) AS BIGINT) verified,
       CAST(coalesce(a, 0) AS BIGINT) active
FROM s LEFT JOIN u ON u.date = s.date
"""

LOGIN_TREND_SQL = """
WITH s AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2026-06-17', DATE '2026-07-01', INTERVAL 1 DAY) t(d)),
l AS (SELECT DISTINCT * FROM audit_logs),
g AS (SELECT CAST(created_at AS DATE) AS date, count(*) FILTER (WHERE action = 'login_success') s,
             count(*) FILTER (WHERE action = 'login_failed') f, count(*) t
      FROM l WHERE starts_with(action, 'login')
        AND created_at >= TIMESTAMPTZ '2026-06-30 20:00:00+00' - INTERVAL 14 DAY GROUP BY 1)
SELECT s.date, CAST(coalesce(g.s, 0) AS BIGINT) successful, CAST(coalesce(g.f, 0) AS BIGINT) failed,
       CAST(coalesce(g.t, 0) AS BIGINT) total
FROM s LEFT JOIN g ON g.date = s.date
"""

DASHBOARD_USAGE_SQL = """
WITH l AS (SELECT DISTINCT * FROM audit_logs),
g AS (SELECT entity_id, count(*) views, count(DISTINCT user_id) users, max(created_at) last_access
      FROM l WHERE action = 'dashboard_view' AND entity_type = 'dashboard' GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY views DESC, entity_id ASC NULLS LAST) rn FROM g)
SELECT CAST(rn AS INTEGER) rank, entity_id, views, users, last_access FROM r WHERE rn <= 20
"""

ROLE_DISTRIBUTION_SQL = """
WITH g AS (SELECT role_id, count(*) users, count(*) FILTER (WHERE is_active) active FROM users GROUP BY 1)
SELECT role_id, users, active,
       CAST(row_number() OVER (ORDER BY users DESC, role_id ASC NULLS LAST) AS INTEGER) rank FROM g
"""

ACTION_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM audit_logs),
g AS (SELECT action, count(*) AS count FROM l GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY count DESC, action ASC NULLS LAST) rn FROM g)
SELECT CAST(rn AS INTEGER) rank, action, count FROM r WHERE rn <= 50
"""

ACTIVITY_LOG_SEARCH_SQL = """
WITH l AS (SELECT DISTINCT * FROM audit_logs),
m AS (
  SELECT l.*, u.email, u.first_name || ' ' || u.last_name AS user_name, u.role_name, t.name AS tenant_name
  FROM l LEFT JOIN users u ON u.id = l.user_id LEFT JOIN tenants t ON t.id = l.tenant_id
  WHERE l.created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND l.created_at <= TIMESTAMPTZ '2026-06-30 20:00:00+00'
    AND (coalesce(contains(lower(u.email), 'login'), false) OR coalesce(contains(lower(l.action), 'login'), false)
      OR coalesce(contains(lower(l.entity_type), 'login'), false)
      OR coalesce(contains(lower(l.ip_address), 'login'), false))),
r AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) rn, count(*) OVER () total FROM m)
SELECT CAST(rn AS INTEGER) rank, id, action, entity_type, entity_id, ip_address, created_at, email, user_name,
       role_name, tenant_name, CAST(total AS BIGINT) total, CAST(ceil(total / 50) AS BIGINT) pages,
       1 < ceil(total / 50) AS has_next, false AS has_prev
FROM r WHERE rn <= 50
"""

ACTIVITY_LOG_LATEST_SQL = """
WITH l AS (SELECT DISTINCT * FROM audit_logs),
r AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) rn FROM l)
SELECT CAST(rn AS INTEGER) rank, r.id, r.action, r.created_at, u.email, u.first_name || ' ' || u.last_name AS name
FROM r LEFT JOIN users u ON u.id = r.user_id WHERE rn <= 20
"""

EXPORT_ACTIVITY_LOG_SQL = """
WITH l AS (SELECT DISTINCT * FROM audit_logs),
m AS (
  SELECT l.*, u.email, u.first_name, u.last_name, t.name AS tenant_name
  FROM l LEFT JOIN users u ON u.id = l.user_id LEFT JOIN tenants t ON t.id = l.tenant_id
  WHERE coalesce(contains(lower(u.email), 'example'), false)),
r AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) rn FROM m)
SELECT CAST(rn AS INTEGER) rank, id, action, entity_type, entity_id, coalesce(ip_address, '') ip_address,
       coalesce(email, '') email, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS name,
       coalesce(tenant_name, '') tenant_name, created_at
FROM r WHERE rn <= 10000
"""

EXPORT_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT * FROM audit_logs),
e AS (SELECT json_extract_string(metadata, '$.format') AS format, created_at FROM l
      WHERE action = 'report_export' AND json_valid(metadata) AND json_type(metadata) = 'OBJECT'
        AND json_type(metadata, '$.format') = 'VARCHAR'),
g AS (SELECT format, count(*) AS count, max(created_at) AS latest FROM e GROUP BY 1)
SELECT format, count, latest, CAST(row_number() OVER (ORDER BY count DESC, format ASC) AS INTEGER) rank FROM g
"""

USER_DIRECTORY_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) rn FROM users)
SELECT CAST(rn AS INTEGER) rank, id, tenant_id, coalesce(first_name || ' ' || last_name, email) AS name, email,
  CASE WHEN is_active IS NOT TRUE THEN 'suspended' WHEN email_verified IS TRUE THEN 'verified' ELSE 'pending' END status,
  is_active IS NOT TRUE AS is_suspended, CAST(coalesce(login_count, 0) AS INTEGER) login_count, created_at
FROM r WHERE rn <= 100
"""

EXPORT_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS BIGINT) rank, id,
  coalesce(first_name || ' ' || last_name, email) AS name, email, created_at,
  CASE WHEN last_login_at IS NULL THEN 'Never'
       ELSE strftime(last_login_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z' END AS last_login,
  email_verified AS verified, is_active AS active, CAST(coalesce(login_count, 0) AS INTEGER) login_count
FROM users
"""

RECENT_AUDIT_LOGS_SQL = """
WITH l AS (SELECT DISTINCT * FROM audit_logs WHERE tenant_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY created_at DESC NULLS LAST, id DESC) rn FROM l)
SELECT tenant_id, CAST(rn AS INTEGER) rank, id, user_id, action, entity_type, entity_id, severity, created_at
FROM r WHERE rn <= 50
"""
