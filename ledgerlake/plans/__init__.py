"""Runnable jobs: each reads the stored tables from a folder, runs one report and returns it.

Every job takes ``(spark, tables_dir)`` plus the report's parameters with
their usual defaults, so the same code runs on a laptop folder or a cluster
path.  Jobs that also write (exports, new table versions, rejects) write
below the session's ``spark.checkpoint.dir`` unless given an ``out_dir``.
"""
