"""Byte-level BPE encoding with a lazily built transducer, and streaming decoding.

A merge list is compiled into a finite-state transducer over bytes.  Its states
are sets of threads: places in the vocabulary's trie where a token that has begun
may stand, each with the token before it.  Every step names the token that ends
there if the text ends there.  Tokens are emitted once all threads agree on them.
States and transitions are made when a text first needs them, so the cost of
encoding is linear in the text, whatever its words look like.
"""

from __future__ import annotations

import base64
import codecs
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# How texts are parted before encoding: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = 1 << 62  # above all ranks
LOW = (1 << 32) - 1  # the lower half of a packed number
# The same for texts whose characters are all below U+0100, in the faster standard module.
_L, _N, _S = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
LATIN_SPLIT = re.compile(f" ?[{_L}]++| ?[{_N}]++|'(?:[sdmt]|ll|ve|re)| ?[^{_S}{_L}{_N}]++|[{_S}]+(?![^{_S}])|[{_S}]+")


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file: one base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Transducer:
    """Encodes byte strings into the ids that merging by lowest rank gives.

    A thread is the number ``node << 32 | 1 + token before``, a step the number
    ``token ended << 32 | next state << 8``.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = 400_000, window: int = 1 << 14):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.max_states = max_states
        self.window = window
        self.children: dict[int, int] = {}  # the vocabulary's trie, by node * 256 + byte
        self.token_at: list[int] = [-1]
        self.depth: list[int] = [0]
        for token, rank in ranks.items():
            node = 0
            for depth, byte in enumerate(token, 1):
                nxt = self.children.get(node << 8 | byte)
                if nxt is None:
                    nxt = self.children[node << 8 | byte] = len(self.token_at)
                    self.token_at.append(-1)
                    self.depth.append(depth)
                node = nxt
            self.token_at[node] = rank
        inner = {edge >> 8 for edge in self.children}
        self.goes_on = [node in inner for node in range(len(self.token_at))]
        self.adjacent: dict[int, bool] = {}
        self.edges: tuple[dict[int, list], dict[int, list]] = ({}, {})
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[tuple[int, ...], int] = {(0,): 0}
        self.threads: list[tuple[int, ...]] = [(0,)]
        self.steps: dict[int, int] = {}  # by state * 256 + byte

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """What stands at the left (0) or right (1) edge of ``token`` while it is merged, with the rank that ends each."""
        known = self.edges[side].get(token)
        if known is None:
            known, part, until = [], self.tokens[token], NEVER
            while True:
                known.append((part, until))
                halves = self.halves(part)
                if halves is None:
                    break
                part, until = halves[side], self.ranks[part]
            known.reverse()
            self.edges[side][token] = known
        return known

    def may_follow(self, before: int, token: int) -> bool:
        """Whether merging leaves ``token`` whole right after ``before`` (-1: at the start).

        Merges happen in the order of their ranks, and of equal ones the leftmost first.
        The two stay apart unless their edges, at some moment, are a pair of lower rank
        than the merges that come next on either side.
        """
        if before < 0:
            return True
        known = self.adjacent.get(before << 32 | token)
        if known is None:
            if len(self.adjacent) > 2 * self.max_states:
                self.adjacent.clear()
            left, right = self.edge(before, 1), self.edge(token, 0)
            i = j = 0
            known = True
            while known:
                (a, a_until), (b, b_until) = left[i], right[j]
                rank = self.ranks.get(a + b, NEVER)
                known = not (rank < a_until and rank <= b_until and rank != NEVER)
                if a_until == b_until == NEVER:
                    break
                if a_until <= b_until:
                    i += 1
                if b_until <= a_until:
                    j += 1
            self.adjacent[before << 32 | token] = known
        return known

    def _make_step(self, state: int, byte: int) -> int:
        threads, ended = [], -1
        for thread in self.threads[state]:
            node = self.children.get(thread >> 32 << 8 | byte)
            if node is None:
                continue
            before = thread & LOW
            if ended < 0:
                token = self.token_at[node]
                if token >= 0 and self.may_follow(before - 1, token):
                    ended = token
            if self.goes_on[node]:
                threads.append(node << 32 | before)
        threads.append(ended + 1)
        key = tuple(threads)
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.threads)
            self.threads.append(key)
        step = self.steps[state << 8 | byte] = ended << 32 | number << 8
        return step

    def _agreed(self, steps: list[int], state: int) -> int:
        """The last place in ``steps`` where a token ends for all threads of ``state``."""
        ends = {len(steps) - self.depth[thread >> 32] for thread in self.threads[state]}
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(last - len(self.tokens[steps[last - 1] >> 32]))
        return ends.pop()

    def _emit(self, steps: list[int], end: int) -> list[int]:
        """The tokens up to ``end``, found from the last one backwards."""
        out = []
        while end > 0:
            token = steps[end - 1] >> 32
            out.append(token)
            end -= len(self.tokens[token])
        out.reverse()
        return out

    def encode(self, data: bytes) -> tuple[int, ...]:
        if len(self.threads) > self.max_states:
            self._forget()
        out: list[int] = []
        steps: list[int] = []
        step, known = 0, self.steps.get
        for start in range(0, len(data), self.window):
            for byte in data[start:start + self.window]:
                at = step & LOW
                step = known(at | byte)
                if step is None:
                    step = self._make_step(at >> 8, byte)
                steps.append(step)
            if start + self.window < len(data):
                sure = self._agreed(steps, (step & LOW) >> 8)
                out += self._emit(steps, sure)
                del steps[:sure]
        return (*out, *self._emit(steps, len(steps)))


class Encoder(dict):
    """Ids of texts; remembers the ids of parts met before, up to ``max_parts``."""

    def __init__(self, ranks_file: bytes, pattern: str = SPLIT_PATTERN, max_parts: int = 300_000):
        import regex

        super().__init__()
        self.transducer = Transducer(read_ranks(ranks_file))
        self.pattern = regex.compile(pattern)
        self.latin = LATIN_SPLIT if pattern == SPLIT_PATTERN else self.pattern
        self.max_parts = max_parts

    def __missing__(self, part: str) -> tuple[int, ...]:
        ids = self.transducer.encode(part.encode())
        if len(part) <= 64:
            self[part] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        if len(self) > self.max_parts:
            self.clear()
        try:
            text.encode("latin-1")
            parts = self.latin.findall(text)
        except UnicodeEncodeError:
            parts = self.pattern.findall(text)
        return list(chain.from_iterable(map(self.__getitem__, parts)))


class StreamDecoder:
    """Turns ids that arrive piece by piece into text.

    The state between calls is the incomplete character at the end, at most three
    bytes.  Bytes that are no UTF-8 become U+FFFD.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        """Text that is complete with ``ids``; ``last`` closes the stream."""
        return self.characters.decode(b"".join(map(self.tokens.__getitem__, ids)), last)


@lru_cache(maxsize=2)
def encoder(ranks_file: bytes, pattern: str) -> Encoder:
    """One encoder per vocabulary and worker, so that later batches find its states."""
    return Encoder(ranks_file, pattern)


@lru_cache(maxsize=2)
def token_bytes(ranks_file: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(ranks_file).items()}


def encode_texts(docs: DataFrame, ranks_file: bytes, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``(id_col, ids)``: the token ids of every whole text of ``docs``.

    ``ranks_file`` is the content of a rank file.  A null or empty text gives an
    empty list; strings that look like special tokens are ordinary text; repeated
    rows each keep their own result row; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_file, pattern).encode
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [encode(text or "") for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], [id_col, "ids"])

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_file: bytes, ids_col: str = "ids", text_col: str = "decoded",
               chunk: int = 1 << 16) -> DataFrame:
    """``encoded`` with its ids turned back into text, in place of the ids column.

    Ids are decoded ``chunk`` at a time.  Null or empty lists give an empty text;
    an id outside the vocabulary is an error.
    """
    kept = [name for name in encoded.columns if name != ids_col]
    if text_col in kept:
        raise ValueError(f"{text_col} is already a column")

    def decode(tokens: dict[int, bytes], ids: list[int]) -> str:
        stream = StreamDecoder(tokens)
        return "".join([*(stream.feed(ids[i:i + chunk]) for i in range(0, len(ids), chunk)), stream.feed((), last=True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(ranks_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = part.column(len(kept))
                flat, ends = ids.flatten().to_numpy().tolist(), pc.fill_null(pc.list_value_length(ids), 0).to_numpy().cumsum().tolist()
                texts = [decode(tokens, flat[first:last]) for first, last in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], pa.array(texts, pa.string())], [*kept, text_col])

    rows = encoded.select(*(F.col(f"`{name}`") for name in [*kept, ids_col]))
    return rows.mapInArrow(run, StructType([*rows.schema.fields[:-1], StructField(text_col, StringType())]))
