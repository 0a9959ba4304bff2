"""Platform usage and administration jobs over users, tenants, the activity log and connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import admin, usage
from ledgerlake.session import scratch_path
from ledgerlake.sources.sinks import export_csv, write_version
from ledgerlake.sources.tables import read_table

USAGE_AS_OF = "2026-06-30 20:00:00"
CONNECTIONS_AS_OF = "2026-07-01 00:00:00"


def user_stats(spark: SparkSession, tables_dir: str, as_of: str = USAGE_AS_OF) -> DataFrame:
    return usage.user_stats(read_table(spark, tables_dir, "users"), as_of)


def registration_trend(spark: SparkSession, tables_dir: str, as_of: str = USAGE_AS_OF, days: int = 30) -> DataFrame:
    return usage.registration_trend(read_table(spark, tables_dir, "users"), as_of, days)


def login_trend(spark: SparkSession, tables_dir: str, as_of: str = USAGE_AS_OF, days: int = 14) -> DataFrame:
    return usage.login_trend(read_table(spark, tables_dir, "audit_logs"), as_of, days)


def dashboard_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.dashboard_usage(read_table(spark, tables_dir, "audit_logs"))


def role_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.role_distribution(read_table(spark, tables_dir, "users"))


def action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.action_counts(read_table(spark, tables_dir, "audit_logs"))


def activity_log_search(spark: SparkSession, tables_dir: str, action: str = "all", search: str = "login",
                        start: str = "2026-06-01 00:00:00", end: str = USAGE_AS_OF, page: int = 1,
                        limit: int = 50) -> DataFrame:
    return usage.activity_log_search(read_table(spark, tables_dir, "audit_logs"), read_table(spark, tables_dir, "users"),
                                     read_table(spark, tables_dir, "tenants"), action=action, search=search,
                                     start=start, end=end, page=page, limit=limit)


def activity_log_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.activity_log_latest(read_table(spark, tables_dir, "audit_logs"), read_table(spark, tables_dir, "users"))


def export_activity_log(spark: SparkSession, tables_dir: str, search: str = "example",
                        out_dir: str | None = None) -> DataFrame:
    """Write the newest 10,000 matching log rows as one CSV file and return the exported rows."""
    rows = usage.activity_log_export_rows(read_table(spark, tables_dir, "audit_logs"),
                                          read_table(spark, tables_dir, "users"),
                                          read_table(spark, tables_dir, "tenants"), search=search)
    export_csv(rows.orderBy("rank"), f"{out_dir or scratch_path(spark, 'export_activity_log')}/csv")
    return rows


def export_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.export_summary(read_table(spark, tables_dir, "audit_logs"))


def user_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.user_directory(read_table(spark, tables_dir, "users"))


def export_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every user, newest first, as one CSV file and return the exported rows."""
    rows = usage.user_export_rows(read_table(spark, tables_dir, "users"))
    export_csv(rows.orderBy("rank"), f"{out_dir or scratch_path(spark, 'export_users')}/csv")
    return rows


def recent_audit_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["tenant_id", "id", "user_id", "action", "entity_type", "entity_id", "severity", "created_at"]
    return usage.recent_records(read_table(spark, tables_dir, "audit_logs"), cols)


def usage_overview(spark: SparkSession, tables_dir: str, as_of: str = USAGE_AS_OF) -> DataFrame:
    return usage.usage_overview(read_table(spark, tables_dir, "users"), read_table(spark, tables_dir, "audit_logs"),
                                as_of)


def user_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return admin.user_status_changes(read_table(spark, tables_dir, "users"),
                                     read_table(spark, tables_dir, "record_changes"))


def delete_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete the users named by delete requests; write the remaining users as a new version."""
    changes = read_table(spark, tables_dir, "record_changes")
    keys = changes.filter((F.col("entity") == "users") & (F.col("action") == "delete")).select(
        F.col("record_id").alias("id"))
    remaining, report = admin.delete_users(read_table(spark, tables_dir, "users"), keys)
    write_version(remaining, f"{out_dir or scratch_path(spark, 'delete_users')}/users")
    return report


def connection_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return admin.connection_status_changes(read_table(spark, tables_dir, "data_connections"),
                                           read_table(spark, tables_dir, "record_changes"))


def connection_status(spark: SparkSession, tables_dir: str, as_of: str = CONNECTIONS_AS_OF) -> DataFrame:
    return admin.connection_status(read_table(spark, tables_dir, "data_connections"), as_of)
