"""Prefix trees of conversations: which openings are shared, by how many, and how many characters that saves.

Conversations are held as digests of their turns and sorted, so that those with a
common opening are neighbours.  The links between neighbours are worked off from
the longest common opening to the shortest with a union-find structure: every
merge of components is a branching node, whose figures add up from theirs.

Sorted conversations are cut into blocks of bounded size.  Nodes inside a block
are complete; what a block knows of a node that reaches over its edge is
contracted to one row under the digest of the node's opening, and these rows are
added up across blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_BYTES = 20  # 16 of the digest of role and text, 4 of the text's length in characters
BLOCK_BYTES = 1 << 25
PARTS = """opening binary, above binary, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long,
n_leaves long, saved_chars long, ends string, place long"""
NO_ENDS = hashlib.sha256().hexdigest()


def conversation_keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``(id, turns)``: of every conversation its turns in order, ``TURN_BYTES`` each."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    key = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long").alias("id"), F.struct("turn", key.alias("key")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("id")), allowMissingColumns=True)
    listed = rows.filter("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return listed.select("id", F.unhex(F.array_join(F.transform("turns", lambda turn: turn["key"]), "")).alias("turns"))


def common_turns(a: bytes, b: bytes) -> int:
    """Number of equal turns at the start of two conversations."""
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    if a[:high * TURN_BYTES] == b[:high * TURN_BYTES]:
        return high
    while high - low > 1:  # equal up to low, different within high
        middle = (low + high) // 2
        low, high = (middle, high) if a[low * TURN_BYTES:middle * TURN_BYTES] == b[low * TURN_BYTES:middle * TURN_BYTES] else (low, middle)
    return low


def opening_digests(turns: bytes, depth: int) -> list[bytes]:
    """Digests of the first 0, 1, ... ``depth`` turns; none for a depth of -1."""
    digest = hashlib.blake2b(digest_size=16)
    found = [digest.digest()] if depth >= 0 else []
    for at in range(depth):
        digest.update(turns[at * TURN_BYTES:(at + 1) * TURN_BYTES])
        found.append(digest.digest())
    return found


class Block:
    """The tree of neighbouring conversations, and how far it reaches over the block's edges.

    ``before`` and ``after`` are the turns that the first and the last conversation
    share with their neighbours outside, -1 where there is none.
    """

    def __init__(self, ids: list[int], turns: list[bytes], before: int, after: int):
        self.ids, self.turns = ids, turns
        self.lengths = [len(t) // TURN_BYTES for t in turns]
        self.links = [before, *map(common_turns, turns, turns[1:]), after]
        chars = [np.frombuffer(t, ">u4")[4::5].cumsum(dtype=np.int64) for t in turns]
        self.chars = lambda at, depth: int(chars[at][depth - 1]) if depth > 0 else 0  # of a conversation's first turns
        self.link_chars = [0, *accumulate(self.chars(i, self.links[i]) for i in range(len(ids)))]
        self.leaves = [0, *accumulate(following < length for following, length in zip(self.links[1:], self.lengths))]
        self.left, self.right = opening_digests(turns[0], before), opening_digests(turns[-1], after)
        # Nodes with one set of members, from the depth `top` to `bottom`.
        self.first: list[int] = []
        self.last: list[int] = []
        self.top: list[int] = []
        self.bottom: list[int] = []
        self.smallest: list[int] = []
        self.children: list[int] = []
        self.parent: list[int] = []
        self._merge()

    def _merge(self) -> None:
        """Merge neighbours from the deepest link to the shallowest."""
        component = list(range(len(self.ids)))
        first, last, depth, smallest = list(component), list(component), list(self.lengths), list(self.ids)
        below: list[list[int]] = [[] for _ in component]  # finished nodes right below each component

        def find(at: int) -> int:
            while component[at] != at:
                component[at] = component[component[at]]
                at = component[at]
            return at

        def finish(at: int, link: int) -> None:
            """Members `at` share nothing more above ``link``: that is their node."""
            node = len(self.first)
            for values, value in ((self.first, first[at]), (self.last, last[at]), (self.top, link + 1), (self.bottom, depth[at]),
                                  (self.smallest, smallest[at]), (self.children, len(below[at])), (self.parent, -1)):
                values.append(value)
            for child in below[at]:
                self.parent[child] = node
            below[at], depth[at] = [node], link

        for right in sorted(range(1, len(self.ids)), key=self.links.__getitem__, reverse=True):
            a, b, link = find(right - 1), find(right), self.links[right]
            for side in (a, b):
                if depth[side] > link:
                    finish(side, link)
            start, end, least = first[a], last[b], min(smallest[a], smallest[b])
            if len(below[a]) < len(below[b]):
                a, b = b, a
            component[b] = a
            below[a] += below[b]
            below[b] = []
            first[a], last[a], smallest[a] = start, end, least
        finish(find(0), -1)

    def opening(self, node: int, depth: int) -> bytes | None:
        """Digest of a node's opening if it has members outside the block."""
        if self.first[node] == 0 and depth < len(self.left):
            return self.left[depth]
        return self.right[depth] if self.last[node] == len(self.ids) - 1 and depth < len(self.right) else None

    def rows(self, place: int) -> Iterator[tuple]:
        """One row per opening, in the order of ``PARTS``; rows without ``opening`` are complete but for their parents."""
        for node, first in enumerate(self.first):
            last, bottom, parent = self.last[node], self.bottom[node], self.parent[node]
            for depth in range(self.top[node], bottom + 1):
                opening = self.opening(node, depth)
                above = node if depth > self.top[node] else parent
                continued = first == 0 and self.links[0] >= depth  # the link over the edge is counted here
                links = last - first + continued
                saved = self.link_chars[last + 1] - self.link_chars[first + (not continued)] - links * self.chars(first, depth - 1)
                children = self.children[node] if depth == bottom else 1
                children -= first == 0 and self.links[0] > depth  # that child begins in an earlier block
                ends = ""
                if depth == bottom and self.lengths[first] == depth:
                    end = first
                    while end <= last and self.lengths[end] == depth:
                        end += 1
                    ends = ",".join(map(str, self.ids[first:end]))
                yield (opening, self.opening(above, depth - 1) if depth else None, self.smallest[node], depth,
                       self.smallest[above] if depth else None, last - first + 1, children, self.leaves[last + 1] - self.leaves[first],
                       saved, ends if opening else hashlib.sha256(ends.encode()).hexdigest(), place)


def edge_links(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """For each partition that has rows, the turns its first and last conversation share with those outside.

    One row per partition is looked at, in order; only two numbers of each come back.
    """
    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first = first or batch.slice(0, 1)
                last = batch.slice(batch.num_rows - 1)
        if first is not None:
            yield pa.RecordBatch.from_arrays([first.column(0), first.column(2), last.column(2)], ["part", "first", "last"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pydict({"part": pa.array([row["part"]], pa.int32()), "shared": pa.array(
                    [-1 if before is None else common_turns(before, row["first"])], pa.int32())})
                before = row["last"]

    rows = ordered.mapInArrow(edges, "part int, first binary, last binary").repartition(1).sortWithinPartitions("part")
    found = sorted((row.part, row.shared) for row in rows.mapInArrow(compare, "part int, shared int").collect())
    return {part: (shared, after) for (part, shared), (_, after) in zip(found, [*found[1:], (0, -1)])}


def block_parts(ordered: DataFrame, block_rows: int) -> DataFrame:
    """What each block of the sorted conversations knows of the tree, as ``PARTS``."""
    edges = edge_links(ordered)
    schema = pa.schema([(name, {"binary": pa.binary(), "long": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind])
                        for name, kind in map(str.split, PARTS.split(","))])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
        ids: list[int] = []
        turns: list[bytes] = []
        size, number, before, part = 0, 0, -1, 0
        for batch in batches:
            for row_part, row_id, row_turns in zip(*(column.to_pylist() for column in batch.columns)):
                if not number and not ids:
                    part, before = row_part, edges[row_part][0]
                elif len(ids) >= block_rows or size >= BLOCK_BYTES:
                    after = common_turns(turns[-1], row_turns)
                    yield (part << 32) + number, Block(ids, turns, before, after)
                    ids, turns, size, number, before = [], [], 0, number + 1, after
                ids.append(row_id)
                turns.append(row_turns)
                size += len(row_turns)
        if ids:
            yield (part << 32) + number, Block(ids, turns, before, edges[part][1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for place, block in blocks(batches):
            for row in block.rows(place):
                rows.append(row)
                if len(rows) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return ordered.mapInArrow(run, PARTS)


def joined_digests(parts: DataFrame) -> DataFrame:
    """``(opening, ends_sha256)``: the digest of all ``ends`` of an opening, read piece by piece in their order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opening, digest = None, hashlib.sha256()
        found = lambda: pa.RecordBatch.from_pydict({"opening": pa.array([opening], pa.binary()), "ends_sha256": [digest.hexdigest()]})
        for batch in batches:
            for key, ends in zip(batch.column(0).to_pylist(), batch.column(1)):
                if key != opening:
                    if opening is not None:
                        yield found()
                    opening, digest = key, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ends.as_py().encode())
        if opening is not None:
            yield found()

    pieces = parts.filter("ends != ''").repartition("opening").sortWithinPartitions("opening", "place")
    return pieces.select("opening", "ends").mapInArrow(run, "opening binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block_rows: int = 20_000) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    An opening is the first ``depth`` turns of a conversation, and its members are
    all conversations that begin so; the root, without turns, has all as members.

    * ``conv_id``: the smallest member, which names the node together with ``depth``;
    * ``parent_conv_id``: that of the opening one turn shorter, null for the root;
    * ``n_convs``, ``n_children``, ``n_leaves``: members, openings one turn longer,
      and openings from here on that none continues;
    * ``saved_chars``: characters of text that are stored once instead of once per
      member, in this opening's last turn and all turns below it;
    * ``ends_sha256``: digest of the ids of the members that end here, in order and
      parted by commas, as the ids of a common conversation can be too many for a row.

    Turns are ordered by ``turn``, nulls first; turns with the same number have an
    order that depends on their content alone.  A null role or text counts as empty, and
    rows with a null conv_id are left out.  ``conversations`` may name ids that have
    no turns.  Without any conversation there is no root.  Other columns are ignored.
    """
    from ledgerlake.session import checkpoint_root

    checkpoint_root(turns.sparkSession)
    # The id is part of the order, so that copies of one conversation are spread over several tasks.
    ordered = conversation_keys(turns, conversations).repartitionByRange("turns", "id").sortWithinPartitions("turns", "id").select(
        F.spark_partition_id().alias("part"), "id", "turns").checkpoint()
    parts = block_parts(ordered, block_rows).checkpoint()
    sums = ("n_convs", "n_children", "n_leaves", "saved_chars")
    reaching = parts.filter("opening is not null")
    # Written before it is joined: parents of many nodes are then plain shuffles, which Spark can split.
    shared = reaching.groupBy("opening").agg(
        F.first("above").alias("above"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        *(F.sum(name).alias(name) for name in sums)).join(joined_digests(reaching), "opening", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))).checkpoint()
    inner = parts.filter("opening is null").withColumnRenamed("ends", "ends_sha256")
    columns = ["conv_id", "depth", "parent_conv_id", *sums, "ends_sha256"]
    below = inner.filter("above is not null").drop("parent_conv_id").unionByName(shared.filter("above is not null"), allowMissingColumns=True)
    parents = shared.select(F.col("opening").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    root = shared.filter("above is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return below.join(parents, "above").select(columns).unionByName(
        inner.filter("above is null").select(columns)).unionByName(root.select(columns))
