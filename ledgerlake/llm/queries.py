"""The corpus operators applied to the stored tables: one job per operator, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    byte_bpe, exact_dedup, html_text, language_id, line_dedup, near_dedup, packing, personal_data, size_shards,
    token_alignment, token_pieces, vector_links)
from ledgerlake.llm import token_counts as pieces
from ledgerlake.llm.sizes import use_short_batches
from ledgerlake.sources.tables import read_table

CONTEXT_TOKENS = 4096


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    counted = pieces.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of them, by a checksum of the id, is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    profiles = language_id.learn_profiles(docs.filter(~held_out))
    return language_id.identify_language(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    use_short_batches(spark)
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(read_table(spark, tables_dir, "documents"), ranks)
    digested = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                              F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids")
    return byte_bpe.decode_ids(digested, ranks).select("doc_id", "n_tokens", "ids_sha256",
                                                       F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    return html_text.extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    groups = exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the group of near-duplicates it belongs to."""
    groups = near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every embedding its number of near-duplicates under the same label, and their group."""
    groups = vector_links.link_vectors(read_table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of at most 1,024 tokens."""
    pieces = token_pieces.token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, split by language and length."""
    metadata = {"language": F.crc32("lang"), "length": F.log2(F.octet_length("text") + 1)}
    sharded = size_shards.shard_by_size(read_table(spark, tables_dir, "documents"), metadata, shards=8)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS[:4]),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document how many lines it has, how many it loses as others share them, and the digest of the rest."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of two vocabularies over every document, and how many documents support its links."""
    model = tokenizer_file("piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"), model)
