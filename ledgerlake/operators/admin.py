"""Administrative changes to users and data connections, applied as set-based merges.

Change requests arrive as rows with an arrival order ``seq``; each merge
reduces them to one row per target key (latest request wins) and joins that
onto the target, which equals applying them one at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _json_string(body: F.Column, field: str) -> F.Column:
    """The JSON string member ``field`` of ``body``; null when absent, not text or not JSON."""
    v = F.try_parse_json(body)
    member = F.try_variant_get(v, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(v, f"$.{field}", "string"))


def user_status_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply suspend and restore requests; the request with the largest ``seq`` per user wins.

    Requests match users on id alone (an admin action spans tenants).
    """
    req = (changes.filter((F.col("entity") == "users") & F.col("action").isin("suspend", "restore"))
           .groupBy(F.col("record_id").alias("id"))
           .agg(F.max_by(F.struct("action", "changed_at"), "seq").alias("last")))
    out = users.select("id", "is_active", "updated_at").join(req, "id", "left")
    changed = F.col("last").isNotNull()
    return out.select(
        "id",
        F.when(changed, F.col("last.action") == "restore").otherwise(F.col("is_active")).alias("is_active"),
        F.when(changed, F.col("last.changed_at")).otherwise(F.col("updated_at")).alias("updated_at"),
        changed.alias("changed"))


def delete_users(users: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove users by id.  Returns (remaining users, one row per key with ``found``)."""
    ids = keys.select("id").distinct()
    present = users.select("id").distinct().withColumn("found", F.lit(True))
    report = ids.join(present, "id", "left").select("id", F.coalesce("found", F.lit(False)).alias("found"))
    remaining = users.join(ids, "id", "left_anti")
    return remaining, report


def connection_status_changes(connections: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply disconnect and failure requests to data connections in ``seq`` order.

    ``disconnect`` sets status ``disconnected`` and keeps the error message;
    ``fail`` sets status ``error`` and the body's ``error_message`` text.
    """
    req = changes.filter((F.col("entity") == "data_connections") & F.col("action").isin("disconnect", "fail"))
    req = req.join(connections.select("tenant_id", F.col("id").alias("record_id")), ["tenant_id", "record_id"],
                   "left_semi")
    req = req.select(F.col("record_id").alias("id"), "tenant_id", "seq", "action", "changed_at",
                     _json_string(F.col("body"), "error_message").alias("msg"))
    latest = req.groupBy("tenant_id", "id").agg(
        F.max_by(F.struct("action", "changed_at"), "seq").alias("last"),
        F.max_by(F.struct("msg"), F.when(F.col("action") == "fail", F.col("seq"))).alias("last_fail"))
    out = connections.select("id", "tenant_id", "status", "error_message", "updated_at").join(
        latest, ["tenant_id", "id"], "left")
    status = (F.when(F.col("last.action") == "disconnect", F.lit("disconnected"))
              .when(F.col("last.action") == "fail", F.lit("error")).otherwise(F.col("status")))
    return out.select(
        "id", "tenant_id", status.alias("status"),
        F.when(F.col("last_fail").isNotNull(), F.col("last_fail.msg")).otherwise(F.col("error_message"))
        .alias("error_message"),
        F.coalesce(F.col("last.changed_at"), F.col("updated_at")).alias("updated_at"))


ERP_PROVIDERS = ("quickbooks", "xero")


def connection_status(connections: DataFrame, as_of: str | dt.datetime, expiry_days: int = 7) -> DataFrame:
    """ERP connections with status, last sync and flags for due syncs and tokens about to expire."""
    now = F.lit(as_of).cast("timestamp")
    active = F.coalesce(F.col("status") == "active", F.lit(False))
    expiring = active & F.coalesce(F.col("token_expires_at") < now + F.make_dt_interval(F.lit(expiry_days)),
                                   F.lit(False))
    rows = connections.filter(F.col("provider").isin(*ERP_PROVIDERS)).select(
        "id", "tenant_id", "provider", "status", "last_sync_at", "sync_count", active.alias("sync_due"),
        expiring.alias("expiring"), "created_at")
    w = Window.partitionBy("tenant_id").orderBy(F.col("created_at").desc_nulls_first(), F.col("id").asc())
    return rows.withColumn("rank", F.row_number().over(w)).drop("created_at")


def register_users(users: DataFrame, signups: DataFrame, tenants: DataFrame,
                   role_name: str = "Analyst") -> tuple[DataFrame, DataFrame]:
    """The data half of sign-up: validate requests and create analyst users.

    ``signups`` holds (request_id, name, email, accepted_terms).  A request
    needs accepted terms, a name and an email.  Emails are trimmed and
    lower-cased; an address already used by any user (ignoring case) or by an
    earlier complete request is rejected.  The trimmed name splits at its first space.
    New users are active, non-admin and join the lowest-id active tenant.
    Returns (created users, rejected requests with a reason).
    """
    req = signups.select("request_id", "name", F.lower(F.trim("email")).alias("email"), "accepted_terms")
    taken = users.select(F.lower(F.trim("email")).alias("email")).filter(F.col("email").isNotNull()) \
        .distinct().withColumn("_taken", F.lit(True))
    name = F.trim(F.col("name"))
    complete = F.col("accepted_terms") & (name != "") & (F.col("email") != "")
    first = req.filter(complete).groupBy("email").agg(F.min("request_id").alias("_first"))
    req = req.join(taken, "email", "left").join(first, "email", "left")
    reason = (F.when(~F.coalesce(F.col("accepted_terms"), F.lit(False)), F.lit("terms not accepted"))
              .when(name.isNull() | (name == ""), F.lit("name missing"))
              .when(F.col("email").isNull() | (F.col("email") == ""), F.lit("email missing"))
              .when(F.col("_taken").isNotNull(), F.lit("email already registered"))
              .when(F.col("request_id") != F.col("_first"), F.lit("duplicate request")))
    req = req.withColumn("reject_reason", reason)
    home = tenants.filter(F.col("status") == "active").select(F.min("id")).scalar()
    parts = F.split(name, " ", 2)
    accepted = req.filter(F.col("reject_reason").isNull()).withColumn("tenant_id", home)
    created = accepted.select(
        F.xxhash64("email").alias("id"), "tenant_id", "email", F.get(parts, 0).alias("first_name"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("last_name"), F.lit(role_name).alias("role_name"),
        F.lit(True).alias("is_active"), F.lit(False).alias("is_admin"), F.lit(False).alias("email_verified"),
        "request_id")
    rejected = req.filter(F.col("reject_reason").isNotNull()).select("request_id", "email", "reject_reason")
    return created, rejected


USER_STATUS_CHANGES_SQL = """
WITH c AS (
  SELECT record_id AS id, arg_max(action, seq) AS action, arg_max(changed_at, seq) AS changed_at
  FROM record_changes WHERE entity = 'users' AND action IN ('suspend', 'restore') GROUP BY 1)
SELECT u.id, CASE WHEN c.id IS NULL THEN u.is_active ELSE c.action = 'restore' END AS is_active,
       CASE WHEN c.id IS NULL THEN u.updated_at ELSE c.changed_at END AS updated_at, c.id IS NOT NULL AS changed
FROM users u LEFT JOIN c ON c.id = u.id
"""

DELETE_USERS_SQL = """
SELECT DISTINCT record_id AS id, EXISTS (SELECT 1 FROM users u WHERE u.id = record_id) AS found
FROM record_changes WHERE entity = 'users' AND action = 'delete'
"""

CONNECTION_STATUS_CHANGES_SQL = """
WITH c AS (
  SELECT r.* FROM record_changes r
  WHERE r.entity = 'data_connections' AND r.action IN ('disconnect', 'fail')
    AND EXISTS (SELECT 1 FROM data_connections d WHERE d.tenant_id = r.tenant_id AND d.id = r.record_id)),
l AS (SELECT tenant_id, record_id, arg_max(action, seq) AS action, arg_max(changed_at, seq) AS changed_at
      FROM c GROUP BY 1, 2),
f AS (SELECT tenant_id, record_id,
             arg_max(CASE WHEN json_valid(body) AND json_type(body, '$.error_message') = 'VARCHAR'
                          THEN json_extract_string(body, '$.error_message') END, seq) AS msg
      FROM c WHERE action = 'fail' GROUP BY 1, 2)
SELECT d.id, d.tenant_id,
  CASE l.action WHEN 'disconnect' THEN 'disconnected' WHEN 'fail' THEN 'error' ELSE d.status END AS status,
  CASE WHEN f.record_id IS NOT NULL THEN f.msg ELSE d.error_message END AS error_message,
  coalesce(l.changed_at, d.updated_at) AS updated_at
FROM data_connections d
LEFT JOIN l ON l.tenant_id = d.tenant_id AND l.record_id = d.id
LEFT JOIN f ON f.tenant_id = d.tenant_id AND f.record_id = d.id
"""

CONNECTION_STATUS_SQL = """
SELECT id, tenant_id, provider, status, last_sync_at, sync_count,
  coalesce(status = 'active', false) AS sync_due,
  coalesce(status = 'active' AND token_expires_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' + INTERVAL 7 DAY, false)
    AS expiring,
  CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY created_at DESC NULLS FIRST, id ASC) AS INTEGER) AS rank
FROM data_connections WHERE provider IN ('quickbooks', 'xero')
"""
