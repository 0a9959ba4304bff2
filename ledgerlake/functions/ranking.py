"""Top-k and paging expressed with window functions Spark can bound early."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int,
          rank_col: str = "rank", offset: int = 0) -> DataFrame:
    """Rows ranked ``offset+1 .. offset+k`` within each ``partition_by`` group.

    ``row_number() <= literal`` lets Spark insert a partial WindowGroupLimit
    before the shuffle, so each input split sends at most ``offset+k`` rows per
    group: a tenant holding a third of the rows costs no more shuffle than a
    small one.  The order must end in a unique key so ranks are stable.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.filter((F.col(rank_col) > F.lit(offset)) & (F.col(rank_col) <= F.lit(offset + k)))


def top_k_once(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int,
               rank_col: str = "rank") -> DataFrame:
    """:func:`top_k` over rows of which some are whole copies of others; each is kept once.

    Copies share a dense rank, so Spark cuts every group before the first shuffle
    and only the few rows left are compared with each other.  The order must end
    in a key that only copies share.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.dense_rank().over(w)).filter(F.col(rank_col) <= F.lit(k)).distinct()


def global_top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str = "rank",
                 offset: int = 0) -> DataFrame:
    """The first ``k`` rows after ``offset`` in one global order, with their rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps its
    own best ``offset+k`` rows and only those reach the final merge.  The rank
    is then numbered over at most ``k`` rows.
    """
    head = df.orderBy(*order_by).limit(offset + k)
    w = Window.orderBy(*order_by)
    ranked = head.withColumn(rank_col, F.row_number().over(w))
    return ranked.filter(F.col(rank_col) > F.lit(offset)) if offset else ranked


def rank_groups(df: DataFrame, order_by: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of an aggregated result in one global order.

    For results that are already one row per group of a small domain (roles,
    actions, export formats): they arrive as a handful of rows, so numbering
    them in one window is cheap.  Use :func:`global_rank` for row-level data.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def global_rank(df: DataFrame, order_by: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row of ``df`` 1..n in one global order without a single-task window.

    A range-partitioned sort spreads the rows over many tasks; each row is
    tagged with its partition and position, the per-partition counts (one row
    per partition) give each partition's starting offset, and the rank is that
    offset plus the position.  The tagged sort is checkpointed so both passes
    read exactly the same partitions, also after an executor is lost.
    """
    spark = df.sparkSession
    from ledgerlake.session import checkpoint_root

    checkpoint_root(spark)
    tagged = (df.orderBy(*order_by)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_start",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))).select("_part", "_start")
    ranked = tagged.join(F.broadcast(offsets), "_part")
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return ranked.withColumn(rank_col, F.col("_start") + position + F.lit(1)).drop("_part", "_mono", "_start")


def _sort_expr(name: str, ascending: bool) -> Column:
    return F.col(name).asc_nulls_last() if ascending else F.col(name).desc_nulls_last()


def rank_in_groups(df: DataFrame, group_by: Sequence[str], order_by: Sequence[tuple[str, bool]],
                   rank_col: str = "rank", ties_col: str | None = None) -> DataFrame:
    """SQL ``rank()`` within each group, computed without one task per group.

    ``order_by`` is a list of (column, ascending) pairs, nulls last.  Each row
    gets ``rank`` = 1 + the number of rows of its group that sort strictly
    before it (ties share a rank), and optionally ``ties_col`` = the number of
    rows sharing its sort key.

    A group holding a third of all rows would make a per-group window run in
    one task.  Instead the distinct (group, key) values are counted (partial
    aggregation), range-partitioned and sorted across many tasks, running
    counts are taken within each partition, and each partition's offset per
    group comes from a small per-partition total table.  The counts are then
    joined back on the key.
    """
    from ledgerlake.session import checkpoint_root

    keys = [c for c, _ in order_by]
    sort = [*(F.col(g).asc_nulls_last() for g in group_by), *(_sort_expr(c, a) for c, a in order_by)]
    counted = df.groupBy(*group_by, *keys).agg(F.count(F.lit(1)).alias("_cnt"))
    checkpoint_root(df.sparkSession)
    spread = (counted.repartitionByRange(*sort).sortWithinPartitions(*sort)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    local = spread.withColumn("_run", F.sum("_cnt").over(
        Window.partitionBy("_part", *group_by).orderBy("_mono")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    totals = spread.groupBy("_part", *group_by).agg(F.sum("_cnt").alias("_tot"))
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(
        Window.partitionBy(*group_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = local.join(offsets.select("_part", *group_by, "_off"), ["_part", *group_by])
    ranked = ranked.select(*group_by, *keys, (F.col("_off") + F.col("_run") - F.col("_cnt") + 1).alias(rank_col),
                           F.col("_cnt").alias("_ties"))
    cond = [df[c].eqNullSafe(ranked[c]) for c in (*group_by, *keys)]
    out = df.join(ranked, cond, "left").select(df["*"], ranked[rank_col], ranked["_ties"])
    return out.withColumnRenamed("_ties", ties_col) if ties_col else out.drop("_ties")
