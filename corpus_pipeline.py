"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns what the next one works
on.  All but the last keep the columns of the documents table, and the row number
that the first one adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import exact_dedup, language_id, near_dedup, packing, personal_data, token_pieces
from ledgerlake.llm.queries import tokenizer_file
from ledgerlake.llm.sizes import sent_if_small, use_short_batches
from ledgerlake.session import checkpoint_root, scratch_path
from ledgerlake.sources.tables import read_table

SMALL = 2_000_000  # row numbers sent to all tasks at most; more are joined by a shuffle
ROW = "_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, as ids may be null or repeated.

    New numbers are stored with the rows, so that they stay; rows that have one keep it.
    Every stage begins here, so this is also where batches for Python workers are kept short.
    """
    use_short_batches(docs.sparkSession)
    if ROW in docs.columns:
        return docs
    path = scratch_path(docs.sparkSession, "corpus-rows")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered ``rows`` except those in ``dropped``; texts are not shuffled for it while these are few."""
    checkpoint_root(rows.sparkSession)
    return rows.join(sent_if_small(dropped.select(ROW).checkpoint(), SMALL), ROW, "left_anti").select(rows.columns)


def all_but_first(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Numbers of the rows in ``groups`` (row number, group) that don't have the smallest doc_id of their group."""
    several = groups.groupBy("group").agg(F.count(F.lit(1)).alias("size")).filter("size > 1").select("group")
    members = groups.join(several, "group").join(rows.select(ROW, "doc_id"), ROW)
    first = members.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias("first"))
    return members.join(first, "group").filter(F.col(ROW) != F.col("first"))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no recognisable language: null texts and texts without letters."""
    rows = numbered(docs)
    found = language_id.identify_language(rows, language_id.learn_profiles(rows), ROW)
    # Without labelled documents no language is known, which says nothing about a text.
    wordless = rows.filter(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return without(rows, found.filter(F.col("lang_pred") == language_id.UNKNOWN).join(wordless.select(ROW), ROW, "left_semi"))


def one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every text."""
    rows = numbered(docs)
    copies = exact_dedup.exact_duplicates(rows, id_col=ROW).filter("group_size > 1")
    return without(rows, all_but_first(rows, copies.select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("group"))))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    rows = numbered(docs)
    groups = near_dedup.near_duplicates(rows, id_col=ROW).select(F.col("doc_id").alias(ROW), F.col("component_id").alias("group"))
    return without(rows, all_but_first(rows, groups.checkpoint()))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data, and words that reveal it, by their kind; every document stays."""
    rows = numbered(docs)
    found = personal_data.find_personal_data(rows, id_col=ROW).filter(F.size("spans") > 0).checkpoint()
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(personal_data.redact(F.col("text"), F.col("spans")))
    cleaned = rows.join(sent_if_small(found, SMALL // 10, F.size("spans")), ROW, "left").withColumn("text", text)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(rows.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of the documents, packed into sequences of 1,024 tokens, with their ids as little-endian 32-bit numbers."""
    rows = numbered(docs).select(F.struct(ROW, "doc_id").alias("row"), "text")
    pieces = token_pieces.token_pieces(rows, tokenizer_file("byte_bpe_50k.json"), id_col="row").withColumnRenamed("doc_id", "row")
    # Places are found without the ids, which are many times their size and cheap to compute again.
    placed = packing.pack_pieces(pieces.drop("ids"))
    return placed.join(pieces.select("row", "piece", "ids"), ["row", "piece"]).select(
        "row.doc_id", "piece", "start", "length", "sequence_id", "offset", "ids")


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_each_text),
    ("near copies", one_of_each_group),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored below the checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
