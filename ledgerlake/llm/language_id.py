"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter trigram is the product
of its letters' vectors, each rotated by its place in the trigram; a text is the
sum of its trigrams, and a language the sum of its texts.  A text gets the
language whose profile has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
LATIN = 0x250  # letters below have vectors of their own, those above share OTHERS vectors
OTHERS = 432
SYMBOLS = LATIN + OTHERS
ROWS = 128  # texts compared at a time
BLOCK = 512  # trigrams added up at a time


@lru_cache(maxsize=1)
def letter_symbols() -> np.ndarray:
    """Symbol of every code point; 0 for all that are no letters."""
    codes = np.arange(0x110000)
    symbols = np.where(codes < LATIN, codes, LATIN + codes % OTHERS).astype(np.int32)
    letters = np.fromiter((chr(c).isalpha() for c in codes), bool, len(codes))
    return np.where(letters, symbols, 0)


@lru_cache(maxsize=2)
def letter_vectors(dimensions: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters' vectors as rotated for the first, second and third place of a trigram."""
    base = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (SYMBOLS, dimensions))
    return np.roll(base, 2, axis=1), np.roll(base, 1, axis=1), base


def trigrams(text: str) -> np.ndarray:
    """Letter trigrams of the lower-cased text as numbers; words are parted by one blank."""
    symbols = letter_symbols()[np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)]
    padded = np.concatenate(([0], symbols, [0])).astype(np.int64)
    kept = padded[np.concatenate(([True], (padded[1:] != 0) | (padded[:-1] != 0)))]
    if len(kept) < 3:
        return np.empty(0, np.int64)
    return (kept[:-2] * SYMBOLS + kept[1:-1]) * SYMBOLS + kept[2:]


def bundle(texts: list[str], dimensions: int, seed: int) -> np.ndarray:
    """One row per text: the sum of its trigram vectors, each weighted by the root of its count.

    The vectors of ``BLOCK`` trigrams are in memory at a time, however many the texts have.
    """
    grams = [trigrams(text) for text in texts]
    rows = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
    found, counts = np.unique(np.concatenate(grams) * len(texts) + rows, return_counts=True)  # by trigram, then text
    gram, row = np.divmod(found, len(texts))
    distinct, at = np.unique(gram, return_inverse=True)
    first, second, third = letter_vectors(dimensions, seed)
    total = np.zeros((len(texts), dimensions), np.float32)
    for start in range(0, len(distinct), BLOCK):
        block = distinct[start:start + BLOCK]
        low, high = np.searchsorted(at, (start, start + BLOCK))
        weights = np.zeros((len(texts), len(block)), np.float32)
        weights[row[low:high], at[low:high] - start] = np.sqrt(counts[low:high])
        bound = first[block // SYMBOLS ** 2]
        bound *= second[block // SYMBOLS % SYMBOLS]
        bound *= third[block % SYMBOLS]
        total += weights @ bound
    return total


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def learn_profiles(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   sample_per_language: int = 4000, dimensions: int = 1024, seed: int = 7) -> dict[str, list[float]]:
    """A profile vector per language of ``labelled``.

    Learns from about ``sample_per_language`` rows of each language, or all where there
    are fewer: those whose ids have the smallest hashes.  Rows without text or language
    teach nothing; an empty table gives no profiles.
    """
    rows = labelled.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang"))
    rows = rows.filter("_id is not null and _text is not null and _lang is not null")
    counts = rows.groupBy("_lang").count().collect()  # a row per language
    if not counts:
        return {}
    shares = F.create_map(*(F.lit(x) for lang, count in counts for x in (lang, sample_per_language / count)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                vectors = unit_rows(bundle(part.column(0).to_pylist(), dimensions, seed))
                for lang, vector in zip(part.column(1).to_pylist(), vectors):
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()),
                                          pa.array(list(sums.values()), pa.list_(pa.float64()))], ["lang", "part"])

    sample = rows.filter(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < shares[F.col("_lang")] * (1 << 30)).select("_text", "_lang")
    parts = sample.mapInArrow(run, "lang string, part array<double>")
    sums = parts.select("lang", F.posexplode("part").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value"))
    profiles: dict[str, list[float]] = {}
    for lang, at, value in sums.collect():  # languages times dimensions
        profiles.setdefault(lang, [0.0] * dimensions)[at] = value
    return dict(sorted(profiles.items()))


def identify_language(docs: DataFrame, profiles: dict[str, list[float]], id_col: str = "doc_id",
                      text_col: str = "text", seed: int = 7) -> DataFrame:
    """``(id_col, lang_pred, score)`` of every row of ``docs``, judged from its whole text alone.

    ``score`` is the cosine with the winning profile, 0 where it is negative; equal
    cosines go to the language first in the alphabet.  Texts that are null or hold
    no letters, and all texts when there are no profiles, get ``und`` with score 0.
    """
    names = [*profiles]
    matrix = unit_rows(np.array([*profiles.values()] or [[0.0]], np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = [], []
            for start in range(0, batch.num_rows if names else 0, ROWS):
                vectors = bundle([t or "" for t in batch.column(1).slice(start, ROWS).to_pylist()], matrix.shape[1], seed)
                cosines = unit_rows(vectors) @ matrix.T
                best = cosines.argmax(axis=1)
                lettered = vectors.any(axis=1)
                languages += [names[i] if known else UNKNOWN for i, known in zip(best, lettered)]
                scores += np.where(lettered, cosines.max(axis=1).clip(0, 1), 0).tolist()
            if not names:
                languages, scores = [UNKNOWN] * batch.num_rows, [0.0] * batch.num_rows
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()),
                                              pa.array(scores, pa.float64())], [id_col, "lang_pred", "score"])

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, lang_pred string, score double")
