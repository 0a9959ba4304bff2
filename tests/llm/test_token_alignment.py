"""Alignment of two tokenizers against a plain version, on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
import tokenizers

from ledgerlake.llm import token_alignment
from ledgerlake.llm.queries import tokenizer_file
from ledgerlake.llm.token_pieces import byte_alphabet

SCHEMA = "doc_id long, text string, links int, block string"
TEXTS = ["The cat isn't on the mat.", "Ünïcödé wörds, 漢字 and 😀 signs", None, "", " ", "  two  spaces ", "a▁b", "<s> </s> <|endoftext|>", "a" * 5000,
         "ab" * 2000 + " ", "tabs\tand\nlines\r\n", "\u0000\x1c odd", "The cat isn't on the mat.", "12345 67,890.12", "ﬁ ligature ½"]


def plain(texts: list[str | None]) -> list[tuple]:
    first = tokenizers.Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))
    alphabet = byte_alphabet()
    found = []
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        bytes_a = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or {b"".join(bytes_a), b"".join(bytes_b)} != {(" " + text).encode()}:
            found.append(([], [], []))
            continue
        ends = [np.cumsum(list(map(len, side))).tolist() for side in (bytes_a, bytes_b)]
        groups, start = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            cut = [side.index(end) + 1 for side in ends]
            groups.append((a[start[0]:cut[0]], b[start[1]:cut[1]]))
            start = cut
        found.append((a, b, groups))
    links = [Counter((x, y) for left, right in groups for x in left for y in right) for _, _, groups in found]
    docs = Counter(pair for pairs in links for pair in pairs)
    best: dict = defaultdict(int)
    for (x, _), count in docs.items():
        best[x] = max(best[x], count)
    return [(len(a), len(b), len(groups), sum(pairs.values()),
             ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups),
             sum(n for (x, y), n in pairs.items() if docs[x, y] == best[x]), sum(n * docs[pair] for pair, n in pairs.items()))
            for (a, b, groups), pairs in zip(found, links)]


def test_alignment_equals_a_plain_one(spark, monkeypatch):
    rng = random.Random(5)
    words = "the quick brownish fox, overjumped lazily 17 dögs; unbelievable antidisestablishment".split(" ")
    texts = [*TEXTS, *(" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(40))]
    monkeypatch.setattr(token_alignment, "PART_CHARS", 300)
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", 900)
    model = tokenizer_file("piece_bpe_32k.model")
    table = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(texts)], SCHEMA).repartition(3)
    got = token_alignment.count_links(token_alignment.align_tokens(table, tokenizer_file("byte_bpe_50k.json"), model), model).collect()
    want = plain(texts)
    assert sum(row[0] == 0 for row in want) >= 3
    assert [tuple(row[1:]) for row in sorted(got)] == want


def test_shared_offsets():
    rng = random.Random(6)
    for _ in range(300):
        a, b = ({*rng.sample(range(200), rng.randint(0, 199)), 200} for _ in range(2))
        b = b if rng.random() < 0.5 else set(a) ^ {rng.randrange(200)}
        arrays = [np.array(sorted(side), np.int64) for side in (a, b)]
        found = token_alignment.shared_offsets(*arrays)
        assert [side[at].tolist() for side, at in zip(arrays, found)] == [sorted(a & b)] * 2


def test_no_documents(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(spark.createDataFrame([], SCHEMA), tokenizer_file("byte_bpe_50k.json"), model)
    assert token_alignment.count_links(aligned, model).collect() == []
