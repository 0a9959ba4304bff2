"""Writers: new table versions, appends, rejects and exports."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_version(df: DataFrame, table_root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version folder below ``table_root`` and return its path.

    Versions are never written over their input: a failed or repeated run
    leaves the previous version intact and readers switch only once the new
    folder is complete.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    path = os.path.join(table_root, f"version={stamp}-{uuid.uuid4().hex[:8]}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_rows(df: DataFrame, table_path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the Parquet table at ``table_path``."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_path)


def join_files(spark: SparkSession, parts: str, target: str, head: str = "") -> str:
    """Put ``head`` and the finished part files of folder ``parts``, in their order, into the new file ``target``.

    Works on any storage that Spark writes to.  The bytes are copied as they are, a
    small buffer at a time.
    """
    hadoop = spark._jvm.org.apache.hadoop
    conf = spark._jsc.hadoopConfiguration()
    folder = hadoop.fs.Path(parts)
    files = folder.getFileSystem(conf)
    found = [status.getPath() for status in files.listStatus(folder) if status.getPath().getName().startswith("part-")]
    out = files.create(hadoop.fs.Path(target), False)
    try:
        out.write(head.encode())
        for path in sorted(found, key=lambda path: int(path.getName().split("-")[1])):
            part = files.open(path)
            hadoop.io.IOUtils.copyBytes(part, out, conf, False)
            part.close()
    finally:
        out.close()
    return target


def export_csv(df: DataFrame, folder: str) -> str:
    """Write ``df`` in its order as one CSV file with a header row and quoted fields; return the file's path.

    Sorted rows are written by many tasks at once, and only the finished parts are
    joined.  Timestamps are written as ISO-8601 UTC text.
    """
    (df.write.mode("errorifexists").option("quoteAll", True).option("escape", '"')
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").csv(f"{folder}/parts"))
    header = ",".join('"' + name.replace('"', '""') + '"' for name in df.columns)
    return join_files(df.sparkSession, f"{folder}/parts", f"{folder}/export.csv", header + "\n")


def export_json(df: DataFrame, folder: str, file_by: list[str]) -> None:
    """Write ``df`` as JSON lines below ``folder``, each group of equal ``file_by`` columns in a folder of its own."""
    (df.repartition(*file_by).write.mode("errorifexists").partitionBy(*file_by)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").json(folder))
