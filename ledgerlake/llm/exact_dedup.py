"""Exact de-duplication against a history of texts kept in minimal perfect hash tables.

The history is one table of blocks.  A block holds the digests of its share of
the distinct texts in the slots of a minimal perfect hash, so it needs no keys
beside them, and for each slot the document that stays and the number of copies.
Arriving texts are grouped by digest first; each distinct digest is then looked
up once and its 32 bytes are compared with those in the slot.  Digests that are
not in the history form groups of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST = np.dtype("V32")


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    # A single space is left as it is, so most words need no replacement.
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where a level of the hash puts digests, given as rows of four 64-bit words."""
    with np.errstate(over="ignore"):
        mixed = (words[:, 0] + np.uint64(2 * level + 1) * words[:, 1]) ^ (words[:, 2] >> np.uint64(level % 32))
    return (mixed % np.uint64(size)).astype(np.int64)


def build_levels(words: np.ndarray) -> list[np.ndarray]:
    """Bit arrays of a minimal perfect hash of distinct digests.

    Each level has two places per digest that is left; digests alone at their
    place are settled there, the others go to the next level.
    """
    levels = []
    while len(words):
        at = positions(words, len(levels), 2 * len(words))
        alone = np.bincount(at, minlength=2 * len(words)) == 1
        levels.append(alone)
        words = words[~alone[at]]
    return levels


def find_slots(levels: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """Slot of every digest; -1 for those that no level settles, which are no members."""
    slots, left, before = np.full(len(words), -1), np.arange(len(words)), 0
    for level, bits in enumerate(levels):
        at = positions(words[left], level, len(bits))
        hit = bits[at]
        slots[left[hit]] = before + np.cumsum(bits)[at[hit]] - 1
        left, before = left[~hit], before + int(bits.sum())
    return slots


def as_words(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    data = b"".join(map(bytes, digests))
    return np.frombuffer(data, DIGEST), np.frombuffer(data, np.uint64).reshape(-1, 4)


def block_of(digest: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(blocks)).cast("int")


def build_history(groups: DataFrame, blocks: int) -> DataFrame:
    """The history's blocks from ``(digest, keep_id, copies)`` with distinct 32-byte digests.

    Choose ``blocks`` so that a block holds some thousand digests.
    """
    def run(block: pd.DataFrame) -> pd.DataFrame:
        digests, words = as_words(block["digest"])
        levels = build_levels(words)
        order = np.argsort(find_slots(levels, words))
        return pd.DataFrame({
            "block": [int(block["block"].iloc[0])], "level_sizes": [[len(bits) for bits in levels]],
            "levels": [[np.packbits(bits).tobytes() for bits in levels]], "digests": [digests[order].tobytes()],
            "keep_ids": [block["keep_id"].to_numpy(np.int64)[order]], "copies": [block["copies"].to_numpy(np.int64)[order]]})

    return groups.select(block_of(F.col("digest"), blocks).alias("block"), "digest", "keep_id", "copies").groupBy("block").applyInPandas(
        run, "block int, level_sizes array<long>, levels array<binary>, digests binary, keep_ids array<long>, copies array<long>")


def look_up(groups: DataFrame, history: DataFrame, blocks: int) -> DataFrame:
    """``groups`` (digest, keep_id, copies) merged with the history: members get its document and its copies on top."""
    def run(arriving: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = arriving[["digest", "keep_id", "copies"]].copy()
        if len(found) and len(stored):
            block = stored.iloc[0]
            levels = [np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool)
                      for bits, size in zip(block["levels"], block["level_sizes"])]
            digests, words = as_words(found["digest"])
            slots = find_slots(levels, words)
            member = (slots >= 0) & (np.frombuffer(block["digests"], DIGEST)[slots] == digests)
            kept, copies = np.asarray(block["keep_ids"])[slots], np.asarray(block["copies"])[slots]
            found["keep_id"] = np.where(member, np.minimum(kept, found["keep_id"]), found["keep_id"])
            found["copies"] += np.where(member, copies, 0)
        return found

    keyed = groups.select(block_of(F.col("digest"), blocks).alias("block"), "digest", "keep_id", "copies")
    return keyed.groupBy("block").cogroup(history.groupBy("block")).applyInPandas(run, "digest binary, keep_id long, copies long")


def count_copies(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))


def exact_duplicates(docs: DataFrame, history_share: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
                     block_digests: int = 5_000) -> DataFrame:
    """``(doc_id, keep_id, group_size, digest)`` of every row of ``docs``.

    Texts are equal when their :func:`normalised` forms are; of equal ones the row
    with the smallest id stays.  Ids must be whole numbers; rows whose id is null
    are left out, as none could be named as staying.  Rows that share an id and a
    text count as two copies.  The lower ``history_share`` of the id range is
    stored as the history and the rest looked up in it, as it would arrive later.
    Null texts count as empty, and an empty table gives an empty result.
    """
    from ledgerlake.session import checkpoint_root

    checkpoint_root(docs.sparkSession)
    digests = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.unhex(F.sha2(normalised(F.col(text_col)), 256)).alias("digest")).checkpoint()
    low, high, rows = digests.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    if not rows:
        return digests.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(0).cast("long").alias("group_size"), "digest")
    last = low + int((high - low) * history_share)
    blocks = -(-rows // block_digests)
    stored = count_copies(digests.filter(F.col("doc_id") <= last))
    arriving = count_copies(digests.filter(F.col("doc_id") > last))
    merged = look_up(arriving, build_history(stored, blocks), blocks)
    groups = stored.unionByName(merged).groupBy("digest").agg(
        F.min("keep_id").alias("keep_id"), F.max("copies").alias("group_size"))
    # Texts that occur once need no join; those with copies are few beside the rows.  They are written first, so
    # that both sides of the join are plain shuffles and Spark can split a text that fills a third of the table.
    repeated = groups.filter(F.col("group_size") > 1).checkpoint()
    return digests.join(repeated, "digest", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), "digest")
