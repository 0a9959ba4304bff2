"""Ranking helpers agree with plain window functions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.functions.ranking import global_rank, rank_in_groups, top_k


def _data(spark, n=3000):
    rnd = random.Random(7)
    # Group "hot" holds most rows, as a dominant tenant would.
    rows = [("hot" if i % 4 else f"g{i % 7}", i, float(rnd.randint(0, 40)) if i % 11 else None) for i in range(n)]
    return spark.createDataFrame(rows, "g string, id long, v double")


def test_rank_in_groups_equals_sql_rank(spark):
    df = _data(spark)
    got = rank_in_groups(df, ["g"], [("v", False), ("id", True)])
    want = df.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(),
                                                                              F.col("id").asc_nulls_last())))
    assert sorted((r.id, r["rank"]) for r in got.collect()) == sorted((r.id, r["rank"]) for r in want.collect())
    ties = rank_in_groups(df, ["g"], [("v", True)], ties_col="ties")
    want = df.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last()))) \
        .withColumn("ties", F.count(F.lit(1)).over(Window.partitionBy("g", "v")))
    assert sorted((r.id, r["rank"], r.ties) for r in ties.collect()) == \
        sorted((r.id, r["rank"], r.ties) for r in want.collect())


def test_global_rank_and_top_k(spark):
    df = _data(spark)
    got = global_rank(df.repartition(5), [F.col("v").desc_nulls_last(), F.col("id").desc()])
    want = df.withColumn("rank", F.row_number().over(Window.orderBy(F.col("v").desc_nulls_last(), F.col("id").desc())))
    assert sorted((r.id, r["rank"]) for r in got.collect()) == sorted((r.id, r["rank"]) for r in want.collect())
    top = top_k(df, ["g"], [F.col("id").desc()], 3, offset=2)
    assert all(3 <= r["rank"] <= 5 for r in top.collect())
    assert top.filter(F.col("g") == "hot").count() == 3
