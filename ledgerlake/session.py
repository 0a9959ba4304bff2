"""Spark session settings the jobs rely on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session clock (all report dates are UTC days),
# adaptive execution for runtime join choice, partition coalescing and skew
# splitting, and ANSI arithmetic so bad casts fail loudly.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ledgerlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep stream checkpoints write below it.  Raises
    when the setting is absent: a machine-local folder would not survive the
    loss of an executor on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:  # remote sessions: the server applies spark.checkpoint.dir itself
        context = None
    if context is None:
        if root:
            return root
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    root = root or context.getConf().get("spark.checkpoint.dir", None)
    if root:
        context.setCheckpointDir(root)
        return root
    current = context._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rsplit("/", 1)[0]
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")
