"""Documents as token sequences cut to a model's context length."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Contractions, words, numbers, other signs and white space, written so that no part is scanned twice.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def read_tokenizer(content: bytes) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer's JSON file; special tokens in texts are recognised, as that file's library does."""
    spec = json.loads(content)
    alphabet = byte_alphabet()
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    vocabulary = {token: rank for token, rank in spec["model"]["vocab"].items() if token not in special}
    merged = [vocabulary["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of merged tokens must follow the order of the merges")
    ranks = {bytes(map(alphabet.__getitem__, token)): rank for token, rank in vocabulary.items()}
    return tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer: bytes, length: int = 1024, end_id: int = 2, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: every document's ids and an end id, cut into pieces of at most ``length``.

    Only the first piece may be shorter.  ``ids`` holds them as little-endian 32-bit
    numbers.  A null or empty text is the end id alone; repeated rows each have their
    own pieces; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = read_tokenizer(tokenizer)
        special = encoding.special_tokens_set
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, starts, sizes, ids = [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    text = text or ""
                    marked = any(token in text for token in special)
                    tokens = encoding.encode(text, allowed_special="all") if marked else encoding.encode_ordinary(text)
                    tokens.append(end_id)
                    data = np.array(tokens, "<u4").tobytes()
                    cuts = [0, *range(len(tokens) % length or length, len(tokens) + 1, length)]
                    for first, last in zip(cuts, cuts[1:]):
                        rows.append(row)
                        starts.append(first)
                        sizes.append(last - first)
                        ids.append(data[4 * first:4 * last])
                numbers = np.array(rows)
                pieces = np.arange(len(rows)) - np.searchsorted(numbers, numbers)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(numbers)), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema[0].dataType.simpleString()}, piece int, start long, length long, ids binary")
