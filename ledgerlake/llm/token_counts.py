"""Token counts of whole texts with a SentencePiece model.

Texts are encoded in Arrow batches on the executors and only the lengths come
back.  A worker encodes about ``batch_bytes`` of text at a time, whatever the
number of rows, and cuts long texts where no token can span the cut, so memory
and the encoder's queue stay small and the counts equal those of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE_MARK = "▁"
# A single space between two characters that are neither spaces nor the model's space mark.
CUT = re.compile(f"(?<=[^ {SPACE_MARK}]) (?=[^ {SPACE_MARK}])")


class PieceCounter:
    """Counts tokens of texts, cutting long ones at word starts when the model allows it."""

    def __init__(self, model: bytes, batch_bytes: int, fragment_chars: int):
        import sentencepiece

        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.batch_bytes = batch_bytes
        self.fragment_chars = fragment_chars if self._cuts_are_safe() else None

    def _cuts_are_safe(self) -> bool:
        """No piece continues past a word end, and a text's first word is encoded as if a space stood before it."""
        pieces = map(self.encoder.id_to_piece, range(self.encoder.get_piece_size()))
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
            return False
        whole, first, second = self.encoder.encode(["a, b", "a,", "b"], num_threads=1)
        return whole == first + second

    def fragments(self, text: str) -> Iterator[str]:
        """Parts of ``text`` whose token counts add up to that of the whole."""
        start = 0
        while self.fragment_chars and len(text) - start > self.fragment_chars:
            cut = CUT.search(text, start + self.fragment_chars)
            if cut is None:
                break
            yield text[start:cut.start()]
            start = cut.end()
        yield text[start:]

    def count(self, texts: list[str]) -> list[int]:
        counts = [0] * len(texts)
        rows: list[int] = []
        parts: list[str] = []
        size = 0
        for row, text in enumerate(texts):
            for part in self.fragments(text):
                rows.append(row)
                parts.append(part)
                size += len(part)
                if size >= self.batch_bytes:
                    self._add(counts, rows, parts)
                    rows, parts, size = [], [], 0
        self._add(counts, rows, parts)
        return counts

    def _add(self, counts: list[int], rows: list[int], parts: list[str]) -> None:
        for row, ids in zip(rows, self.encoder.encode(parts, num_threads=1)):
            counts[row] += len(ids)


@lru_cache(maxsize=2)
def counter(model: bytes, batch_bytes: int, fragment_chars: int) -> PieceCounter:
    """One counter per model and worker."""
    return PieceCounter(model, batch_bytes, fragment_chars)


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                 batch_bytes: int = 1 << 20, fragment_chars: int = 1 << 14) -> DataFrame:
    """``(id_col, n_bytes, n_tokens)`` of every row of ``docs``.

    ``model`` is the content of a SentencePiece model file.  Begin and end tokens
    are not counted.  A null text counts as empty (0 bytes, 0 tokens); repeated
    rows and null ids each keep their own result row; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = counter(model, batch_bytes, fragment_chars)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()),
                 pa.array(pieces.count(texts.to_pylist()), pa.int64())], [id_col, "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_bytes long, n_tokens long")
