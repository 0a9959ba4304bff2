"""The prefix tree of conversations against a plain version, on small made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerlake.llm.prefix_trie import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, opening int"


def plain(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    below = lambda node: [n for n in members if n[:len(node)] == node]
    rows = set()
    for node, ids in members.items():
        tree = below(node)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        rows.add((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), sum(len(n) == len(node) + 1 for n in tree),
                  sum(not any(len(m) > len(n) for m in below(n)) for n in tree),
                  sum((len(members[n]) - 1) * len(n[-1][1]) for n in tree if n), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("block_rows", [1, 2, 7, 1000])
def test_tree_equals_a_plain_one(spark, block_rows):
    rng = random.Random(block_rows)
    texts = ["hi", "", "héllo 😀", "so it is"]
    conversations = {i * 7: [(rng.choice("ua"), rng.choice(texts)) for _ in range(rng.randint(0, 5))] for i in range(60)}
    conversations |= {1000 + i: [("u", "hi")] * 3 for i in range(30)}  # one very common conversation
    rows = [(i, n or None, role, text or None, "x", 1) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "u", "of no conversation", "x", 1))
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = prefix_tree(spark.createDataFrame(rows, SCHEMA), ids, block_rows).collect()
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == plain(conversations)


def test_long_conversations_and_equal_turn_numbers(spark):
    long = [("u", f"made-up turn {n}") for n in range(3000)]
    conversations = {1: long, 2: long[:2000] + [("u", "other")], 3: long[:2000], -4: long}
    rows = [(i, n, *turn, None, None) for i, turns in conversations.items() for n, turn in enumerate(turns)]
    got = prefix_tree(spark.createDataFrame(rows, SCHEMA), block_rows=2).collect()
    assert len(got) == 3002 and {(r.n_convs, r.n_leaves) for r in got} == {(4, 2), (3, 2), (2, 1), (1, 1)} - {(3, 2)}
    root = next(r for r in got if r.depth == 0)
    assert (root.conv_id, root.parent_conv_id) == (-4, None)
    assert root.saved_chars == sum(len(t) for _, t in long[:2000]) * 3 + sum(len(t) for _, t in long[2000:])
    repeated = [(i, 0, "u", text, None, None) for i, order in enumerate(("ab", "ba")) for text in order]
    assert {r.n_convs for r in prefix_tree(spark.createDataFrame(repeated, SCHEMA)).collect()} == {2}


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
