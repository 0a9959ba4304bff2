"""Connected components of link tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``edges`` (a, b): the smallest id reachable by links.

    Each round points every id at the smallest id among its neighbours' and halves
    the remaining chains, so long chains take a number of rounds that grows with
    the logarithm of their length.  Only links between different components stay,
    and their number falls from round to round.  Null ends and links of an id to
    itself are left out.  Rounds are written to the shared checkpoint folder.
    """
    from ledgerlake.session import checkpoint_root

    checkpoint_root(edges.sparkSession)
    links = edges.filter("a is not null and b is not null and a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    parents = None
    while not links.isEmpty():
        # Hook every id onto its smallest lower neighbour, then follow the pointers to their roots.
        hooks = links.groupBy("high").agg(F.min("low").alias("low")).checkpoint()
        roots = follow(hooks)
        if parents is None:
            parents = roots.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
        else:
            moved = parents.join(roots, F.col("component_id") == F.col("high"), "left").select(
                "id", F.coalesce("low", "component_id").alias("component_id"))
            parents = moved.unionByName(roots.select(F.col("high").alias("id"), F.col("low").alias("component_id")))
        parents = parents.checkpoint()
        lifted = links.join(roots.select("high", F.col("low").alias("high_root")), "high", "left").join(
            roots.select(F.col("high").alias("low"), F.col("low").alias("low_root")), "low", "left").select(
            F.coalesce("high_root", "high").alias("a"), F.coalesce("low_root", "low").alias("b"))
        links = lifted.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    if parents is None:
        return links.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
    return parents.unionByName(parents.select(F.col("component_id").alias("id"), "component_id").distinct())


def follow(hooks: DataFrame) -> DataFrame:
    """``hooks`` (high, low) with every pointer moved to the end of its chain; pointers always lead to smaller ids."""
    while True:
        ahead = hooks.select(F.col("high").alias("low"), F.col("low").alias("next"))
        moved = hooks.join(ahead, "low", "left").select("high", F.coalesce("next", "low").alias("low"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if moved.filter("moved").isEmpty():
            return moved.select("high", "low")
        hooks = moved.select("high", "low")
