"""Dropping of shared lines against a plain version, on small made-up texts."""

from __future__ import annotations

import random

from ledgerlake.llm.line_dedup import drop_repeated_lines

SCHEMA = "doc_id long, text string, line string, keeper int"


def key(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))


def plain(rows: list[tuple]) -> list[tuple]:
    holders: dict[str, list] = {}
    for doc, text, *_ in rows:
        for line in {key(line) for line in (text or "").split("\n")}:
            holders.setdefault(line, []).append(-1 if doc is None else doc)
    out = []
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(k := key(line)) < 20 or len(holders[k]) < 3 or max(holders[k]) == (-1 if doc is None else doc)]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def order(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_shared_lines_stay_in_one_document(spark):
    notice = "All rights reserved by nobody"
    pool = [notice, f"  {notice.upper()}\t", "É" * 19, "É" * 20, "é" * 20, "short", "", " ", "x" * 20, "\x85" + "x" * 19, "a line of its own, number one"]
    rng = random.Random(4)
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 9))) for _ in range(40)]
    rows = [(i, text, "x", 1) for i, text in enumerate([*texts, None, "", "\n", notice, "\n".join([notice] * 3)])]
    rows += [(44, notice + "\nwith the same id", "y", 2), rows[3], (None, texts[0], None, None), (None, notice, None, None)]
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert order(got.collect()) == order(plain(rows))


def test_long_text_of_shared_lines(spark):
    text = "\n".join(f"made-up line with the number {n % 7000}" for n in range(20_000))
    rows = [(i, text, None, None) for i in range(3)]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: (20_000, 20_000, ""), 1: (20_000, 20_000, ""), 2: (20_000, 0, text)}


def test_no_documents(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
