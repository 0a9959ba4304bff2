"""Reading the Parquet tables the reports run on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    Nothing is selected here: each report selects its own columns and filters,
    and Catalyst pushes both into the Parquet scan.  Report days, weeks and
    hours are UTC, so the session clock is put on UTC first.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def once_per_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Keep one row per ``key`` for tables whose repeated rows are whole copies.

    The audit log and the ledger receive some rows twice with the same id, and
    such rows are identical.  Removing identical rows (``distinct`` over the
    selected columns, which include ``key``) is then the same as keeping one
    row per id, and it plans as a partial + final hash aggregate: copies in one
    input split go before the shuffle, and no sort is needed (keeping "any
    row per id" instead would need a sort-based aggregate over text columns).
    """
    if key not in df.columns:
        raise ValueError(f"{key} must be among the selected columns")
    return df.distinct()
