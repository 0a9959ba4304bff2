"""Near-duplicate documents by MinHash over word shingles.

Each distinct shingle set gets a signature by one-permutation hashing: one hash
per shingle, the smallest in each of ``BINS`` ranges, and empty bins filled from
others in a fixed random order.  Bands of the signature are buckets.  A bucket's
members are first compared with its smallest and largest id, which joins most
groups with few pairs.  Where a bucket still holds several groups, all pairs between
these follow, except those whose shingle counts rule the similarity out.  Every
candidate pair is checked on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.shingles import PLACES, mix, shingle_sets
from ledgerlake.llm.sizes import sent_if_small

BINS = 128
BANDS = 32  # of BINS / BANDS values; two sets with similarity 0.75 share no band once in 200,000 times
SHIFT = np.uint64(64 - BINS.bit_length() + 1)
COUNTS = 512  # ranges in which the shingles of a set are counted
MANY = 255  # the largest count kept


@lru_cache(maxsize=1)
def fill_order() -> np.ndarray:
    """For each bin, itself and then all bins in random order: where an empty bin looks for a value."""
    rng = np.random.default_rng(11)
    return np.hstack([np.arange(BINS)[:, None], np.array([rng.permutation(BINS) for _ in range(BINS)])])


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Bucket keys of a non-empty sorted shingle set, one per band."""
    bins = np.arange(BINS, dtype=np.uint64)
    at = np.searchsorted(shingles, bins << SHIFT)
    smallest = shingles[np.minimum(at, len(shingles) - 1)]
    filled = (at < len(shingles)) & (smallest >> SHIFT == bins)
    order = fill_order()
    values = smallest[order[np.arange(BINS), filled[order].argmax(axis=1)]].reshape(BANDS, -1)
    with np.errstate(over="ignore"):
        return mix((values * PLACES[:values.shape[1]]).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def range_counts(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of ``COUNTS`` equal ranges, up to ``MANY``."""
    ranges = (shingles >> np.uint64(64 - COUNTS.bit_length() + 1)).astype(np.int64)
    return np.minimum(np.bincount(ranges, minlength=COUNTS), MANY).astype(np.uint8).tobytes()


def signatures(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``(doc_id, n_shingles, set_key, bands, counts)``; equal sets have equal keys, empty ones a null key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands, counts = [], [], [], []
            for shingles in shingle_sets((text.as_py() for text in batch.column(1)), words):
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bands.append(band_keys(shingles) if len(shingles) else None)
                counts.append(range_counts(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                              pa.array(bands, pa.list_(pa.int64())), pa.array(counts, pa.binary())],
                                             ["doc_id", "n_shingles", "set_key", "bands", "counts"])

    rows = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(text_col).cast("string").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, n_shingles long, set_key binary, bands array<long>, counts binary")


def shared_buckets(sets: DataFrame) -> DataFrame:
    """``(bucket, rep, n_shingles, first, last)``: members of all buckets of ``sets`` (rep, n_shingles, bands) that have several."""
    members = sets.select("rep", "n_shingles", F.explode("bands").alias("bucket"))
    member = F.struct("rep", "n_shingles")
    centres = members.groupBy("bucket").agg(F.min(member).alias("first"), F.max(member).alias("last")).filter(
        "first.rep != last.rep").checkpoint()  # written first, so that Spark can split a full bucket in the join
    return members.join(centres, "bucket")


def centre_pairs(shared: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)``, a < b, that share a bucket with one of them at its centre.

    Pairs whose sizes alone rule the similarity out are left out.
    """
    stars = shared.select("rep", "n_shingles", F.explode(F.array("first", "last")).alias("centre"))
    fits = F.least("n_shingles", "centre.n_shingles") >= similarity * F.greatest("n_shingles", "centre.n_shingles")
    return stars.filter(fits & (F.col("rep") != F.col("centre.rep"))).select(
        F.least("rep", "centre.rep").alias("a"), F.greatest("rep", "centre.rep").alias("b")).distinct()


def possible_pairs(members: pa.StructArray, percent: int) -> np.ndarray:
    """Pairs of ids, smaller first, of one or two tiles' members that are in different groups and may be similar enough.

    Two sets have at most the smaller of their counts in common in each range, so no similar pair is missed.
    """
    tile, ids, sizes, groups = (members.field(name).to_numpy() for name in ("tile", "rep", "n_shingles", "group"))
    counts = np.frombuffer(b"".join(members.field("counts").to_pylist()), np.uint8).reshape(-1, COUNTS)
    full = (counts == MANY).any(axis=1)  # true counts may be larger there
    found = [np.empty((2, 0), np.int64)]
    one_tile = tile.min() == tile.max()
    for at in range(len(ids)) if one_tile else np.flatnonzero(tile == tile.min()):
        near = np.arange(at + 1, len(ids)) if one_tile else np.flatnonzero(tile != tile[at])
        smaller, larger = np.minimum(sizes[near], sizes[at]), np.maximum(sizes[near], sizes[at])
        near = near[(groups[near] != groups[at]) & (100 * smaller >= percent * larger)]
        common = np.minimum(counts[near], counts[at]).sum(axis=1, dtype=np.int64)
        near = near[full[near] & full[at] | (100 * common >= percent * (sizes[near] + sizes[at] - common))]
        found.append(np.sort([np.full(len(near), ids[at]), ids[near]], axis=0))
    return np.hstack(found)


def pairs_between_groups(shared: DataFrame, sets: DataFrame, groups: DataFrame, percent: int, tile: int = 2_000) -> DataFrame:
    """Pairs ``(a, b)``, a < b, that share a bucket, are in different ``groups`` (id, component_id) and may be similar enough.

    Full buckets are compared in tiles of about ``tile`` members, two at a time, so that tasks can share them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column(0):
                a, b = possible_pairs(members.values, percent)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    grouped = shared.select("bucket", "rep").join(groups.withColumnRenamed("id", "rep"), "rep", "left").select(
        "bucket", "rep", F.coalesce("component_id", "rep").alias("group")).checkpoint()
    mixed = grouped.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.min("group").alias("low"), F.max("group").alias("high")).filter(
        "low != high").select("bucket", F.ceil(F.col("members") / tile).cast("int").alias("tiles")).checkpoint()
    placed = grouped.join(mixed, "bucket").withColumn("tile", F.pmod(F.xxhash64("rep"), "tiles").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    compared = placed.join(sets.select("rep", "n_shingles", "counts"), "rep").groupBy(
        "bucket", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")).agg(
        F.collect_list(F.struct("tile", "rep", "n_shingles", "group", "counts")).alias("members"))
    return compared.select("members").mapInArrow(run, "a long, b long").distinct()


def confirmed(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, words: int, percent: int, broadcast_ids: int) -> DataFrame:
    """The ``pairs`` whose full shingle sets are similar enough."""
    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles.tobytes() for shingles in shingle_sets((text.as_py() for text in batch.column(1)), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                left, right = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
                common = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().checkpoint()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary"))
    needed = texts.join(sent_if_small(ids, broadcast_ids), "id", "left_semi")
    sets = needed.mapInArrow(to_sets, "id long, shingles binary").checkpoint()
    both = pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b").join(
        sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a").select("a", "b", "left", "right")
    return both.mapInArrow(similar, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75,
                    broadcast_ids: int = 2_000_000) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every row of ``docs``.

    Documents are linked when their sets of ``words``-word shingles have at least
    ``percent`` per cent of their union in common; ``component_id`` is the smallest
    id that links lead to.  Texts with equal sets are one group from the start.
    Null, empty and blank texts have no shingles and no links.  Ids must be whole
    numbers; rows with a null id are left out; repeated rows keep a row each.
    Other columns are ignored.  The ids of candidates are sent to all tasks when
    there are at most ``broadcast_ids`` and joined by a shuffle beyond that.
    """
    from ledgerlake.session import checkpoint_root

    checkpoint_root(docs.sparkSession)
    signed = signatures(docs, id_col, text_col, words).checkpoint()
    sets = signed.filter("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        F.first("counts").alias("counts")).checkpoint()
    shared = shared_buckets(sets).checkpoint()
    pairs = centre_pairs(shared, percent / 100).checkpoint()
    links = confirmed(pairs, docs, id_col, text_col, words, percent, broadcast_ids).checkpoint()
    components = connected_components(links)
    pairs = pairs_between_groups(shared, sets, components, percent).join(pairs, ["a", "b"], "left_anti").checkpoint()
    more = confirmed(pairs, docs, id_col, text_col, words, percent, broadcast_ids).checkpoint()
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))
    # A document's group: that of the smallest id with the same set, or of what this is linked to.
    groups = sets.select("set_key", "rep").join(components.withColumnRenamed("id", "rep"), "rep", "left").select(
        "set_key", F.coalesce("component_id", "rep").alias("component_id"))
    return signed.drop("bands", "counts").join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
