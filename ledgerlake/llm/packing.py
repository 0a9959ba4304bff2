"""Packing of token pieces into as few fixed-length sequences as possible, by a grouping genetic algorithm.

Pieces are dealt into regions of a few thousand.  Several islands evolve packings
of each region on their own; then their elites migrate to one place and evolve
together.  A crossover puts whole well-filled sequences of one parent into the
other, drops the sequences that hold the same pieces, and best-fits what these
leave over.  The poorly filled sequences of all regions are then dissolved and
packed again in fewer regions, until one region is left or their number stays.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_bins(sizes: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below: by total size, and by large items with the room beside them."""
    counts = np.bincount(sizes, minlength=capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    half = capacity // 2
    small = np.arange(1, half + 1)  # items below this size are left out of a bound
    alone = number[-1] - number[capacity - small]
    paired = number[capacity - small] - number[half]
    room = paired * capacity - (total[capacity - small] - total[half])
    rest = total[half] - total[small - 1] - room
    return int(max(-(-total[-1] // capacity), (alone + paired + np.maximum(-(-rest // capacity), 0)).max()))


def best_fit(order: np.ndarray, sizes: np.ndarray, bins: np.ndarray, free: list[int], capacity: int) -> None:
    """Put items into the fullest bin that has room, opening new ones; changes ``bins`` and ``free``."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    for number, room in enumerate(free):
        by_room[room].append(number)
    rooms = sum(1 << room for room, numbers in enumerate(by_room) if numbers)
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, len(free)
            free.append(capacity)
        left = free[number] = room - size
        by_room[left].append(number)
        rooms |= 1 << left
        bins[item] = number


def pack_all(order: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    bins = np.empty(len(sizes), np.int64)
    best_fit(order, sizes, bins, [], capacity)
    return bins


def fitness(bins: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins are better, then more uneven ones, whose room is of more use."""
    fill = np.bincount(bins, sizes) / capacity
    return -len(fill), float((fill * fill).sum())


def cross(base: np.ndarray, donor: np.ndarray, sizes: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """``base`` with about half of the donor's well-filled bins injected whole."""
    fill = np.bincount(donor, sizes)
    injected = (fill >= np.median(fill)) & (rng.random(len(fill)) < 0.5)
    taken = injected[donor]
    broken = np.bincount(base[taken], minlength=base.max() + 1) > 0
    stays = ~taken & ~broken[base]
    child = np.where(taken, donor, base + len(fill))
    placed = taken | stays
    child[placed] = np.unique(child[placed], return_inverse=True)[1]
    free = (capacity - np.bincount(child[placed], sizes[placed])).astype(int).tolist() if placed.any() else []
    displaced = np.flatnonzero(~placed)
    best_fit(displaced[np.argsort(-sizes[displaced], kind="stable")], sizes, child, free, capacity)
    return child


def evolve(sizes: np.ndarray, capacity: int, elites: list[np.ndarray], seed: int, population: int = 6, generations: int = 16) -> np.ndarray:
    """The best packing found, as a bin number per item; stops early when none can be better."""
    rng = np.random.default_rng(seed)
    least = least_bins(sizes, capacity)
    pool = [*elites] or [pack_all(np.argsort(-sizes, kind="stable"), sizes, capacity)]
    while len(pool) < population and max(p.max() for p in pool[:1]) + 1 > least:
        noisy = sizes * rng.uniform(0.8, 1.25, len(sizes))  # nearly largest first
        pool.append(pack_all(np.argsort(-noisy), sizes, capacity))
    scored = sorted(((fitness(p, sizes, capacity), i, p) for i, p in enumerate(pool)), key=lambda x: x[:2], reverse=True)
    for born in range(generations * (len(scored) > 1)):
        if -scored[0][0][0] <= least:
            break
        first, second = rng.choice(len(scored), 2, replace=False)
        child = cross(scored[first][2], scored[second][2], sizes, capacity, rng)
        scored = sorted([*scored, (fitness(child, sizes, capacity), len(pool) + born, child)], key=lambda x: x[:2], reverse=True)[:-1]
    return scored[0][2]


def pack_regions(items: DataFrame, regions: int, capacity: int, islands: int) -> DataFrame:
    """``(item, size, region, bin)`` for ``items`` (item, size)."""
    def island(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("item")
        seed = int(group["region"].iloc[0]) * islands + int(group["island"].iloc[0])
        return group.assign(bin=evolve(group["size"].to_numpy(np.int64), capacity, [], seed))

    def mainland(group: pd.DataFrame) -> pd.DataFrame:
        elites = [part.sort_values("item") for _, part in group.groupby("island")]
        sizes = elites[0]["size"].to_numpy(np.int64)
        best = evolve(sizes, capacity, [part["bin"].to_numpy(np.int64) for part in elites], int(group["region"].iloc[0]))
        return elites[0][["item", "size", "region"]].assign(bin=best)

    placed = items.select("item", "size", F.pmod(F.xxhash64("item"), F.lit(regions)).alias("region"))
    settled = placed.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
    schema = "item long, size long, region long"
    evolved = settled.groupBy("region", "island").applyInPandas(island, f"{schema}, island int, bin long")
    return evolved.groupBy("region").applyInPandas(mainland, f"{schema}, bin long")


def pack_pieces(pieces: DataFrame, capacity: int = 1024, length_col: str = "length", region_items: int = 4096, islands: int = 3,
                well_filled: float = 0.995) -> DataFrame:
    """``pieces`` with the sequence each is put into (``sequence_id``) and its ``offset`` there.

    Sequences hold at most ``capacity`` tokens and have no gaps.  Every row is
    packed, repeated ones too; other columns are kept.  Null lengths count as 0;
    longer rows than ``capacity`` are an error.  An empty table stays empty.
    """
    from ledgerlake.session import checkpoint_root

    checkpoint_root(pieces.sparkSession)
    numbered = pieces.withColumn("_item", F.monotonically_increasing_id()).checkpoint()
    size = F.coalesce(F.col(length_col), F.lit(0)).cast("long")
    items = numbered.select(F.col("_item").alias("item"), size.alias("size"))
    longest, left = items.agg(F.max("size"), F.count_if(F.col("size") < capacity)).first()
    if (longest or 0) > capacity:
        raise ValueError(f"a piece has {longest} tokens, more than the {capacity} of a sequence")
    # A sequence is named by the piece at its start, so names never clash between regions and rounds.
    packed = items.filter(F.col("size") == capacity).select("item", F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    items = items.filter(F.col("size") < capacity)
    while left:
        regions = math.ceil(left / region_items)
        bins = pack_regions(items, regions, capacity, islands).groupBy("region", "bin").agg(
            F.sort_array(F.collect_list(F.struct("item", "size"))).alias("members"), F.sum("size").alias("fill")).checkpoint()
        well = F.col("fill") >= well_filled * capacity
        left = bins.filter(~well).agg(F.coalesce(F.sum(F.size("members")), F.lit(0))).first()[0] if regions > 1 else 0
        if math.ceil(left / region_items) >= regions:  # hardly any well-filled: other regions would be no better
            left = 0
        done = well if left else F.lit(True)
        members = bins.filter(done).select(F.col("members")[0]["item"].alias("sequence_id"), "members", F.posexplode("members").alias("at", "member"))
        before = F.aggregate(F.slice("members", 1, F.col("at")), F.lit(0).cast("long"), lambda total, m: total + m["size"])
        packed = packed.unionByName(members.select("member.item", "sequence_id", before.alias("offset")))
        items = bins.filter(~done).select(F.inline("members"))
    return numbered.join(packed, numbered["_item"] == packed["item"]).drop("_item", "item")
