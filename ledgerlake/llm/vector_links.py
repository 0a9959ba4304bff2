"""Links between embedding vectors of the same label by cosine, without comparing all pairs in full.

Unit vectors with a cosine of at least ``c`` are at most ``2 - 2c`` apart in squared
distance.  The vectors are rotated onto their principal axes and split into blocks
of axes; each block gets a share of that squared distance in proportion to its
variance.  A close pair then stays within the share of at least one block.  Each
block is joined by range over a grid on its widest axes, and the pairs found are
checked on the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components

TILE = 1024  # vectors of a cell that one task compares with as many others
SLACK = 1e-6  # added to the squared distances allowed, for rounding


def usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``(id, label, vector)`` of the rows that can have links, with vectors in double precision."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & whole & F.exists("vector", lambda x: x != 0))


def rotation(rows: DataFrame, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Principal axes (as columns, widest first) and their variances, from the sum of all unit vectors' outer products."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            units = unit_matrix(batch.column(0).to_pylist())
            total += units.T @ units
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["part"])

    parts = rows.select("vector").mapInArrow(run, "part array<double>").select(F.posexplode("part").alias("at", "value"))
    moments = np.zeros(dimensions * dimensions)
    for at, value in parts.groupBy("at").agg(F.sum("value")).collect():  # dimensions squared
        moments[at] = value
    variances, axes = np.linalg.eigh(moments.reshape(dimensions, dimensions))
    return axes[:, ::-1], np.maximum(variances[::-1], 0)


def unit_matrix(vectors: list) -> np.ndarray:
    matrix = np.array([np.asarray(v, np.float64) for v in vectors])
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def link_vectors(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", blocks: int = 4, grid_axes: int = 2) -> DataFrame:
    """``(id, n_links, component_id)`` of every row of ``vectors``.

    Two vectors are linked when their labels are equal and their cosine is at least
    ``cosine``.  ``component_id`` is the smallest id that links lead to.  Vectors
    that are null, zero, of another length than most or hold null, infinite or NaN
    components have no links, nor have rows with a null label.  Ids must be distinct
    whole numbers; a null id gives a row without links.  Other columns are ignored.
    """
    from ledgerlake.session import checkpoint_root

    checkpoint_root(vectors.sparkSession)
    every = vectors.select(F.col(id_col).cast("long").alias("id"))
    rows = usable(vectors, id_col, vector_col, label_col)
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return every.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    rows = rows.filter(F.size("vector") == length["length"])
    axes, variances = rotation(rows, length["length"])
    bounds = np.linspace(0, len(axes), min(blocks, len(axes)) + 1).astype(int)
    shares = np.add.reduceat(variances, bounds[:-1]) / variances.sum()
    budgets = (2 - 2 * cosine) * shares + SLACK
    found = compare_cells(place_in_cells(rows, axes, bounds, budgets, grid_axes), bounds, budgets, grid_axes, cosine).checkpoint()
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    return every.join(counts, "id", "left").join(components, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def place_in_cells(rows: DataFrame, axes: np.ndarray, bounds: np.ndarray, budgets: np.ndarray, grid_axes: int) -> DataFrame:
    """A row per vector, block and grid cell that it may share with a close vector.

    Cells are twice as wide as a block's allowed distance.  A vector lies in every
    cell that half that distance around it touches, at most two along each axis.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units = unit_matrix(batch.column(2).to_pylist())
            turned = units @ axes
            for block, (first, last) in enumerate(zip(bounds, bounds[1:])):
                reach = np.sqrt(budgets[block])
                keys = turned[:, first:min(last, first + grid_axes)]
                low, high = np.floor((keys - reach / 2) / (2 * reach)), np.floor((keys + reach / 2) / (2 * reach))
                for corner in range(1 << keys.shape[1]):
                    upper = np.array([corner >> axis & 1 for axis in range(keys.shape[1])], bool)
                    here = np.flatnonzero(((low != high) | ~upper).all(axis=1))
                    cells = np.where(upper, high, low)[here].astype(np.int64)
                    names = [f"{block}:" + ",".join(map(str, cell)) for cell in cells.tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(here)), batch.column(1).take(pa.array(here)), pa.array(names, pa.string()),
                         pa.array([u.tobytes() for u in units[here]], pa.binary()), pa.array([t.tobytes() for t in turned[here]], pa.binary())],
                        ["id", "label", "cell", "unit", "turned"])

    return rows.mapInArrow(run, "id long, label string, cell string, unit binary, turned binary")


def compare_cells(placed: DataFrame, bounds: np.ndarray, budgets: np.ndarray, grid_axes: int, cosine: float) -> DataFrame:
    """``(id, root, links)``: links found per vector, and one smaller id that they lead to within the task.

    A full cell is dealt into tiles, and each pair of tiles is a group of its own.  A
    pair of vectors counts only in the first block whose share it keeps to, and there
    only in the first cell that both lie in, so every link counts once.
    """
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["tile", "id"])
        block, cell = group["cell"].iloc[0].split(":")
        block, cell = int(block), np.array(cell.split(","), np.int64)
        ids, tiles = group["id"].to_numpy(), group["tile"].to_numpy()
        units = np.frombuffer(b"".join(group["unit"]), np.float64).reshape(len(ids), -1)
        turned = np.frombuffer(b"".join(group["turned"]), np.float64).reshape(len(ids), -1)
        reach = np.sqrt(budgets[block])
        low = np.floor((turned[:, bounds[block]:bounds[block] + len(cell)] - reach / 2) / (2 * reach)).astype(np.int64)
        part = turned[:, bounds[block]:bounds[block + 1]]
        norms = (part * part).sum(axis=1)
        one_tile = group["left_tile"].iloc[0] == group["right_tile"].iloc[0]
        split = len(ids) if one_tile else int(np.searchsorted(tiles, tiles[-1])) if tiles[0] != tiles[-1] else 0
        columns = np.arange(len(ids)) if one_tile else np.arange(split, len(ids))
        links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = i = parent[parent[i]]
            return i

        for start in range(0, split, 256):
            rows = np.arange(start, min(start + 256, split))
            near = norms[rows, None] + norms[columns] - 2 * part[rows] @ part[columns].T <= budgets[block] + SLACK
            if one_tile:
                near &= rows[:, None] < columns
            a, b = np.nonzero(near)
            a, b = rows[a], columns[b]
            for piece in range(0, len(a), 1 << 16):
                i, j = a[piece:piece + (1 << 16)], b[piece:piece + (1 << 16)]
                apart = np.add.reduceat((turned[i] - turned[j]) ** 2, bounds[:-1], axis=1) <= budgets
                keep = apart[:, block] & (apart.argmax(axis=1) == block) & (np.maximum(low[i], low[j]) == cell).all(axis=1)
                i, j = i[keep], j[keep]
                keep = (units[i] * units[j]).sum(axis=1) >= cosine
                i, j = i[keep], j[keep]
                links += np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
                for x, y in zip(i.tolist(), j.tolist()):
                    x, y = root(x), root(y)
                    if x != y:
                        x, y = (x, y) if ids[x] < ids[y] else (y, x)
                        parent[y] = x
        linked = np.flatnonzero(links)
        return pd.DataFrame({"id": ids[linked], "root": ids[[root(i) for i in linked]], "links": links[linked]}, dtype=np.int64)

    sizes = placed.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles")).checkpoint()
    dealt = placed.join(sizes, ["label", "cell"]).withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    paired = dealt.withColumn("other", other).select(
        "*", F.least("tile", "other").alias("left_tile"), F.greatest("tile", "other").alias("right_tile"))
    return paired.groupBy("label", "cell", "left_tile", "right_tile").applyInPandas(run, "id long, root long, links long")
