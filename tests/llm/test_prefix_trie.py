"""The prefix trie against one built from whole openings, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from feedrank.llm.prefix_trie import prefix_trie, summarize

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, node string, depth string"


def by_openings(rows):
    """(conv_id, depth, parent's conv_id, members, children, leaves, saved characters, digest of those ending there) per opening."""
    members, children, ends = defaultdict(list), defaultdict(int), defaultdict(list)
    for conv_id, turns in rows:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    leaves, saved = defaultdict(int), defaultdict(int)
    for opening in sorted(members, key=len, reverse=True):
        leaves[opening] = leaves[opening] or 1
        if opening:
            saved[opening] += (len(members[opening]) - 1) * len(opening[-1][1])
            children[opening[:-1]] += 1
            leaves[opening[:-1]] += leaves[opening]
            saved[opening[:-1]] += saved[opening]

    def least(opening):
        return min((i for i in members[opening] if i is not None), default=None)

    def digest(opening):
        return hashlib.sha256(",".join(map(str, sorted(i for i in ends[opening] if i is not None))).encode()).hexdigest()

    return sorted(((least(o), len(o), least(o[:-1]) if o else None, len(m), children[o], leaves[o], saved[o], digest(o)) for o, m in members.items()), key=repr)


def made_up(n: int, seed: int) -> list[tuple]:
    """Made-up conversations that share openings of many lengths; every third one is the same."""
    draw = random.Random(seed)
    rows = [(k, [("user", "hello")] * 7 if k % 3 == 0 else [(draw.choice(["user", "assistant", None]), draw.choice(["yes", "no", "", None])) for _ in range(draw.randrange(12))]) for k in range(n)]
    return [*rows, (n + 70_000, []), (n + 140_000, None), (n + 200_000, [("user", "hello")] * 40), rows[4], (None, rows[5][1]), (None, [("user", "nobody's")])]


@pytest.mark.parametrize("block", [1, 3, 4])
def test_trie_equals_one_built_from_whole_openings(spark, block):
    rows = made_up(200, block)
    frame = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(3)
    found = sorted((tuple(r) for r in summarize(*prefix_trie(frame, block)).collect()), key=repr)
    assert found == by_openings(rows)


def test_turns_do_not_run_into_each_other(spark):
    rows = [(1, [("user", "ab")]), (2, [("usera", "b")]), (3, [("user", "a"), ("", "b")])]
    nodes, ends = prefix_trie(spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA))
    assert nodes.count() == 5 and ends.select("node").distinct().count() == 3


def test_no_conversations_give_no_trie(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert summarize(nodes, ends).count() == 0
