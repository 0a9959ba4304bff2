"""Alignment of two tokenizers over the same texts, and how well its links are supported by the whole corpus.

The tokens of a text end at ascending byte offsets.  Where two tokenizers agree,
their offsets run in step at some index shift, and the aligner skips such runs
with probes of doubling length.  Where they differ, it walks to the next offset
that both have and goes on from there with a new shift.  Tokens between two shared
offsets form a group, in which each token of one tokenizer is linked with each of
the other.

The corpus then tells in how many documents two token ids are linked.  Documents
are counted in blocks of bounded size, so that only the distinct pairs of a block
are shuffled, once to be counted and once on their way back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.token_counts import SPACE_MARK
from ledgerlake.llm.token_pieces import read_tokenizer

FIRST_PROBE = 8
PART_CHARS = 1 << 19  # text aligned at a time
BLOCK_CHARS = 1 << 23  # text of a block
LINK = np.dtype([("pair", np.uint64), ("links", np.uint32)])


def shared_offsets(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes in ``a`` and in ``b`` of the values that both hold; both ascend and end with the same value."""
    raw_a, raw_b, list_a, list_b = a.tobytes(), b.tobytes(), a.tolist(), b.tolist()
    size, end = a.itemsize, len(raw_a)
    starts_a, starts_b, lengths = [], [], []
    i = j = 0  # where the probes stand, in bytes
    while i < end:
        start, shift, step = i, j - i, size * FIRST_PROBE
        while i < end and raw_a[i:i + step] == raw_b[i + shift:i + shift + step]:
            i += step
            step *= 2
        while step > size and i < end:  # the first difference is less than a step away
            step //= 2
            if raw_a[i:i + step] == raw_b[i + shift:i + shift + step]:
                i += step
        i = min(i, end)
        starts_a.append(start // size)
        starts_b.append((start + shift) // size)
        lengths.append((i - start) // size)
        if i < end:
            at_a, at_b = i // size, (i + shift) // size
            while list_a[at_a] != list_b[at_b]:
                if list_a[at_a] < list_b[at_b]:
                    at_a += 1
                else:
                    at_b += 1
            i, j = at_a * size, at_b * size
    runs = np.array(lengths, np.int64)
    within = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    return np.repeat(np.array(starts_a, np.int64), runs) + within, np.repeat(np.array(starts_b, np.int64), runs) + within


def ids_in_groups(groups: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and occurrences of the distinct ids in each group, by group."""
    found, times = np.unique(groups * size + ids, return_counts=True)
    return found // size, found % size, times


class Aligner:
    """Aligns a byte-level BPE with a SentencePiece model, which puts a space before every text."""

    def __init__(self, tokenizer: bytes, model: bytes):
        self.first = read_tokenizer(tokenizer)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.sizes = self.first.n_vocab, self.second.get_piece_size()
        pieces = enumerate(map(self.second.id_to_piece, range(self.sizes[1])))
        self.bytes = ([self.first.decode_single_token_bytes(i) for i in range(self.sizes[0])],
                      [bytes([int(piece[3:-1], 16)]) if self.second.is_byte(i) else piece.replace(SPACE_MARK, " ").encode() for i, piece in pieces])
        self.widths = [np.array(list(map(len, tokens)), np.int64) for tokens in self.bytes]
        # Every id as text with what may follow it, by id and whether it ends its side of a group.
        self.words = [f"{i}{sign}" for size, signs in zip(self.sizes, (",|", ",;")) for i in range(size) for sign in signs]
        self.packer = zstandard.ZstdCompressor(level=1)

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Ids of both; none where one of them doesn't give back the text."""
        out = []
        for text, second in zip(texts, self.second.encode(texts, num_threads=1)):
            text = " " + text
            first = self.first.encode_ordinary(text)
            whole = text.encode()
            same = second and all(b"".join(map(tokens.__getitem__, ids)) == whole for tokens, ids in zip(self.bytes, (first, second)))
            out.append((first, second) if same else ([], []))
        return out

    def align(self, texts: list[str]) -> list[list]:
        """Columns ``n_a, n_b, n_groups, n_links, groups, links`` for ``texts``."""
        encoded = self.encode(texts)
        # Offsets go on from text to text.  All texts end at shared offsets, so no group reaches over two.
        counts = [np.array([len(ids[side]) for ids in encoded], np.int64) for side in (0, 1)]
        ids = [np.fromiter(chain.from_iterable(pair[side] for pair in encoded), np.int64, counts[side].sum()) for side in (0, 1)]
        ends = [widths[side_ids].cumsum() for widths, side_ids in zip(self.widths, ids)]
        cuts = [np.concatenate(([0], at + 1)) for at in shared_offsets(*ends)]  # groups begin and end here
        sizes = [np.diff(cut) for cut in cuts]
        last = np.searchsorted(cuts[0], np.cumsum(counts[0]))  # groups up to the end of each text
        n_groups = np.diff(last, prepend=0)
        links = np.concatenate(([0], np.cumsum(sizes[0] * sizes[1])))[last]
        groups = [np.repeat(np.arange(len(size)), size) for size in sizes]
        return [counts[0].tolist(), counts[1].tolist(), n_groups.tolist(), np.diff(links, prepend=0).tolist(),
                self._written(ids, cuts, groups, counts), self._links(ids, groups, last)]

    def _written(self, ids: list, cuts: list, groups: list, counts: list) -> list[str]:
        """``a1,a2|b1;a3|b2,b3`` for each text: the ids of each group, those of the first tokenizer before the bar."""
        words = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        for side in (0, 1):
            closing = np.zeros(len(ids[side]), np.int64)
            closing[cuts[side][1:] - 1] = 1
            # A token comes after those of its own side and after the other side's of all groups before.
            words[np.arange(len(ids[side])) + cuts[1 - side][groups[side] + side]] = 2 * (ids[side] + side * self.sizes[0]) + closing
        numbers, ends = words.tolist(), np.cumsum(counts[0] + counts[1]).tolist()
        return ["".join(map(self.words.__getitem__, numbers[start:end]))[:-1] for start, end in zip([0, *ends], ends)]

    def _links(self, ids: list, groups: list, last: np.ndarray) -> list[bytes]:
        """The distinct linked pairs of each text with their number of links, packed."""
        group_a, id_a, times_a = ids_in_groups(groups[0], ids[0], self.sizes[0])
        group_b, id_b, times_b = ids_in_groups(groups[1], ids[1], self.sizes[1])
        partners = np.bincount(group_b, minlength=len(group_a) and group_a[-1] + 1)
        rows = partners[group_a]
        a = np.repeat(np.arange(len(group_a)), rows)
        b = np.arange(len(a)) - np.repeat(np.cumsum(rows) - rows, rows) + np.repeat((np.cumsum(partners) - partners)[group_a], rows)
        text = np.searchsorted(last, group_a[a], "right")
        span = self.sizes[0] * self.sizes[1]
        keys = text * span + id_a[a] * self.sizes[1] + id_b[b]
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        found = np.empty(len(starts), LINK)
        found["pair"] = keys[starts] % span
        found["links"] = np.add.reduceat((times_a[a] * times_b[b])[order], starts) if len(starts) else 0
        ends = np.searchsorted(keys[starts] // span, np.arange(len(last)), "right").tolist()
        return [self.packer.compress(found[start:end].tobytes()) for start, end in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def aligner(tokenizer: bytes, model: bytes) -> Aligner:
    """One aligner per worker."""
    return Aligner(tokenizer, model)


def unpack(links: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    unpacker = zstandard.ZstdDecompressor()
    return [np.frombuffer(unpacker.decompress(value.as_py()), LINK) for value in links]


def align_tokens(docs: DataFrame, tokenizer: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_a, n_b, n_groups, n_links, groups, block, links)`` of every row of ``docs``.

    ``tokenizer`` is the content of a byte-level BPE's JSON file (a) and ``model``
    that of a SentencePiece model file (b); both read a space before the text, and
    strings that look like special tokens are ordinary text.  ``groups`` lists
    the ids of all groups in order, as in ``a1,a2|b1;a3|b2,b3``.  ``block`` and
    ``links`` are for :func:`count_links`.

    A null or empty text has no tokens, nor has one that a tokenizer changes.
    Repeated rows and null ids each keep their own row; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(tokenizer, model).align
        task, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                texts: list[str] = []
                size = 0
                while start + len(texts) < batch.num_rows and size < PART_CHARS:
                    texts.append(batch.column(1)[start + len(texts)].as_py() or "")
                    size += len(texts[-1])
                block = (task << 32) + done // BLOCK_CHARS
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), *map(pa.array, align(texts)), pa.array([block] * len(texts))],
                    [id_col, "n_a", "n_b", "n_groups", "n_links", "groups", "links", "block"])
                start += len(texts)
                done += size + len(texts)

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, "
                                "groups string, links binary, block long")


def pairs_of_blocks(aligned: DataFrame) -> DataFrame:
    """``(block, pair, docs)``: in how many documents of its block each pair is linked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # a block may come in several batches; their counts are added up later
            blocks = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    pairs, docs = np.unique(np.concatenate(unpack(batch.column(1).slice(start, end - start)))["pair"], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), blocks[start])), pa.array(pairs.astype(np.int64)), pa.array(docs)],
                                                     ["block", "pair", "docs"])

    found = aligned.select("block", "links").mapInArrow(run, "block long, pair long, docs long")
    return found.groupBy("block", "pair").agg(F.sum("docs").alias("docs"))


def count_links(aligned: DataFrame, model: bytes) -> DataFrame:
    """``aligned`` with the corpus's support for each row's links, in place of ``block`` and ``links``.

    A pair of ids counts as many documents as have it linked.  ``n_best`` are a row's
    links whose pair counts as much as the best of all pairs with the same first id;
    ``count_sum`` adds up the counts of all its links.  ``model`` is the second
    tokenizer's file, as given to :func:`align_tokens`.
    """
    from ledgerlake.session import checkpoint_root

    checkpoint_root(aligned.sparkSession)
    stored = aligned.checkpoint()  # so that texts are encoded once
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    blocks = pairs_of_blocks(stored).checkpoint()
    counts = blocks.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("first", F.floor(F.col("pair") / F.lit(pieces)))
    best = counts.groupBy("first").agg(F.max("docs").alias("most"))  # at most one row per id of the first vocabulary
    known = counts.join(F.broadcast(best), "first").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    known = blocks.select("block", "pair").join(known, "pair")
    kept = [name for name in stored.columns if name not in ("block", "links")]

    def run(rows: pa.Table, table: pa.Table) -> pa.Table:
        table = table.sort_by("pair")
        pairs, docs, best = (table[name].to_numpy() for name in ("pair", "docs", "best"))
        sums = []
        for found in unpack(rows["links"]):
            at, links = np.searchsorted(pairs, found["pair"].astype(np.int64)), found["links"].astype(np.int64)
            sums.append((int(links[best[at]].sum()), int((links * docs[at]).sum())) if len(at) else (0, 0))
        n_best, count_sum = zip(*sums)
        return rows.select(kept).append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))

    schema = stored.select(kept).withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")}).schema
    return stored.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(run, schema)
