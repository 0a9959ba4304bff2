"""Bounds on what executors and Python workers hold at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def sent_if_small(rows: DataFrame, most: int, entries: Column | None = None) -> DataFrame:
    """``rows`` marked for sending to all tasks if there are at most ``most``; joined by a shuffle otherwise.

    Where rows hold lists, ``entries`` gives the entries of a row, and these are
    counted instead.  Give a table that is already stored, as it is counted here.
    """
    size = rows.agg(F.coalesce(F.sum(entries), F.lit(0))).first()[0] if entries is not None else rows.count()
    return F.broadcast(rows) if size <= most else rows


def use_short_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Send at most ``rows`` texts at a time to Python workers.

    Spark's usual 10,000 texts and what becomes of them can take more memory outside
    the heap than an executor has left.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)
