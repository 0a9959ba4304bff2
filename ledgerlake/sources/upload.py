"""Uploaded CSV files: required columns, blank rows, typed values and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.sinks import append_rows

# Columns an uploaded customer file must have, with the type each is read as.
CUSTOMER_UPLOAD_COLUMNS = {
    "customer_id": "bigint",
    "name": "string",
    "industry": "string",
    "region": "string",
    "plan": "string",
    "status": "string",
    "revenue": "decimal(18,2)",
    "signup_date": "date",
    "last_purchase_date": "date",
}


class MissingColumnsError(ValueError):
    """The upload lacks required columns."""


def ingest_upload(spark: SparkSession, path: str, columns: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Read a CSV upload with a header row into (typed rows, rejects with a reason).

    Every required column must be present, else the whole upload fails.  Rows
    whose fields are all empty are dropped.  A value that does not convert to
    its column's type sends the row to the rejects, keeping its text.
    """
    columns = columns or CUSTOMER_UPLOAD_COLUMNS
    raw = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path)
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise MissingColumnsError(f"upload lacks required columns: {', '.join(missing)}")
    text = {c: F.nullif(F.trim(F.col(c)), F.lit("")) for c in columns}
    blank = F.lit(True)
    for t in text.values():
        blank = blank & t.isNull()
    rows = raw.filter(~blank)
    typed = {c: text[c].try_cast(t) if t != "date" else F.try_to_date(text[c], "yyyy-MM-dd")
             for c, t in columns.items()}
    bad = [F.when(text[c].isNotNull() & typed[c].isNull(), F.lit(c)) for c in columns]
    rows = rows.select(*[text[c].alias(f"_raw_{c}") for c in columns], *[typed[c].alias(c) for c in columns],
                       F.concat_ws(", ", *bad).alias("_bad"))
    good = rows.filter(F.col("_bad") == "").select(*columns)
    rejects = rows.filter(F.col("_bad") != "").select(
        *[F.col(f"_raw_{c}").alias(c) for c in columns],
        F.concat(F.lit("bad value in "), F.col("_bad")).alias("reject_reason"))
    return good, rejects


def load_upload(spark: SparkSession, path: str, out_dir: str, columns: dict[str, str] | None = None) -> DataFrame:
    """The typed rows of an upload; its rejects are added to ``rejects`` below ``out_dir`` for the uploader to mend."""
    good, rejects = ingest_upload(spark, path, columns)
    append_rows(rejects, f"{out_dir}/rejects")
    return good
