"""Shards of near-equal bytes by a k-d tree over document metadata.

The tree starts with one node that holds all documents.  Each level splits every
node at its weighted median along the dimension in which the node is widest, until
each leaf has its share of the bytes.  Medians are exact: rows are sorted across
the cluster and their sizes summed up in that order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_before(rows: DataFrame, group: list[str], order: list[str], weight: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``weight`` over the rows before each in its group.

    Groups may be of any size: the rows are dealt by range to many tasks, each adds
    up its own, and a small table of sums per task and group gives where it starts.
    """
    dealt = rows.repartitionByRange(*group, *order).withColumn("_task", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("_task", *group).agg(F.sum(weight).alias("_sum")).withColumn(
        "_start", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    inside = Window.partitionBy("_task", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = dealt.withColumn("_inside", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    return summed.join(starts, ["_task", *group]).withColumn(name, F.col("_start") + F.col("_inside")).drop("_task", "_start", "_inside")


def shard_by_size(docs: DataFrame, dimensions: dict[str, Column], shards: int | None = None, target_bytes: int | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, size, text_crc32, shard, slot)`` of every row of ``docs``.

    ``size`` is the text's UTF-8 bytes and one more, for a separator.  There are
    ``shards`` leaves, or as many as ``target_bytes`` each need.  ``dimensions`` are
    numeric columns; a null counts as below all values.  Rows equal in the dimension
    of a split are ordered by text checksum and id, so copies stay together unless a
    border runs through their group.  ``slot`` counts a shard's rows from 0 in id
    order.  Null texts count as empty, repeated rows each get a slot, an empty table
    gives none, and other columns are ignored.
    """
    from ledgerlake.session import checkpoint_root

    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    axes = [f"_axis{i}" for i in range(len(dimensions))]
    rows = docs.select(F.col(id_col).alias("_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       *(F.coalesce(column.cast("double"), F.lit(float("-1e300"))).alias(axis) for axis, column in zip(axes, dimensions.values())))
    rows = rows.select("*", F.monotonically_increasing_id().alias("_row"), F.lit(0).alias("first")).checkpoint()
    ranges = rows.agg(F.sum("size").alias("total"), *(F.min(a).alias(f"{a}_min") for a in axes), *(F.max(a).alias(f"{a}_max") for a in axes)).first()
    leaves = shards or max(1, math.ceil((ranges["total"] or 0) / target_bytes))
    rows = rows.withColumn("leaves", F.lit(leaves))
    for _ in range(math.ceil(math.log2(leaves))):
        widths = [(F.max(a) - F.min(a)) / ((ranges[f"{a}_max"] or 0) - (ranges[f"{a}_min"] or 0) or 1.0) for a in axes]
        # One row per node, so at most as many as there are shards.
        nodes = rows.groupBy("first").agg(
            F.sum("size").alias("total"), F.array_position(F.array(*widths), F.array_max(F.array(*widths))).alias("widest"))
        valued = rows.join(F.broadcast(nodes), "first").withColumn("_value", F.element_at(F.array(*axes), F.col("widest").cast("int")))
        placed = total_before(valued, ["first"], ["_value", "text_crc32", "_id", "_row"], "size", "_before")
        low = F.floor(F.col("leaves") / 2).cast("int")
        is_low = F.col("_before") + F.col("size") / 2 < F.col("total") * low / F.col("leaves")
        rows = placed.select("_id", "size", "text_crc32", "_row", *axes, F.when(is_low, F.col("first")).otherwise(F.col("first") + low).alias("first"),
                             F.when(is_low, low).otherwise(F.col("leaves") - low).alias("leaves"))
    counted = total_before(rows.withColumn("_one", F.lit(1).cast("long")), ["first"], ["_id", "_row"], "_one", "slot")
    return counted.select(F.col("_id").alias(id_col), "size", "text_crc32", F.col("first").alias("shard"), "slot")
