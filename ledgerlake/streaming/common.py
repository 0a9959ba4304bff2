"""Stream sources and run helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def _is_file(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jpath).isFile()


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                schema: str | None = None) -> DataFrame:
    """Read a Parquet table (a folder of files, or one file) as a stream.

    Without a declared ``schema`` the files' own is used, so there must be some.
    A stream source watches a folder; a single file is read by watching its
    folder for that file name only.
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_completion(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until an ``availableNow`` query has processed everything it found, then surface any error."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the complete ``batch=<id>`` folders below ``folder``, in order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch=") and
                  fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{n}/_SUCCESS")))


def latest_version(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The newest complete ``batch=<id>`` version below ``folder`` (optionally older than ``before``)."""
    ids = [i for i in batch_ids(spark, folder) if before is None or i < before]
    return spark.read.parquet(f"{folder}/batch={ids[-1]}") if ids else None
