"""The prefix tree against a plain one. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from paddock.llm import conversation_tree

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_tree(rows, ids=()):
    """All prefixes by brute force, from rows of (id, turn, role, text)."""
    talks = {i: [] for i in ids}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members = defaultdict(list)
    for conv, turns in sorted(talks.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaf = lambda n: not any(m[:-1] == n for m in members if len(m) == len(n) + 1)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(convs), len(node), parent, len(convs), len(children), sum(map(leaf, below)), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _tree(spark, rows, ids=None):
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id BIGINT, turn BIGINT, role STRING, text STRING, depth INT")
    named = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id BIGINT")
    return [tuple(r[c] for c in COLUMNS) for r in conversation_tree.prefix_tree(turns, named).collect()]


def test_tree_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(conversation_tree, "BLOCK_CHARS", 10)
    random.seed(1)
    rows = []
    for conv in random.sample(range(10_000), 120):
        for turn in range(random.randint(1, 7)):
            rows.append((conv, random.choice([turn, turn, None]), random.choice(["user", "bot", None]), random.choice(["hi", "hi", "é yes", "", None])))
    rows += rows[:20]  # repeated rows are turns of their own
    got = _tree(spark, rows, sorted({r[0] for r in rows} | {3, 20_000}))
    assert len(got) == len(set(got)) and set(got) == plain_tree(rows, [3, 20_000])


def test_common_first_turns_and_long_conversations(spark):
    rows = [(conv, turn, "user", "hello" if turn < 2 else str(conv)) for conv in range(3000) for turn in range(3)]
    rows += [(5000, turn, "user", "x" * (turn % 7)) for turn in range(3000)]
    got = {(r[0], r[1]): r for r in _tree(spark, rows)}
    digest = hashlib.sha256(b"").hexdigest()
    assert len(got) == 1 + 2 + 3000 + 3000
    assert got[0, 0] == (0, 0, None, 3001, 2, 3001, 2999 * 10, digest)
    assert got[0, 2] == (0, 2, 0, 3000, 3000, 3000, 2999 * 5, digest)
    assert got[5000, 3000][:6] == (5000, 3000, 5000, 1, 0, 1)


def test_equal_conversations_and_none(spark):
    same = [(conv, 0, "user", "hi") for conv in range(5)]
    assert set(_tree(spark, same)) == plain_tree(same)
    assert _tree(spark, [], [1, 2]) == [(1, 0, None, 2, 0, 1, 0, hashlib.sha256(b"1,2").hexdigest())]
    assert _tree(spark, []) == [] and _tree(spark, [(None, 1, "user", "hi")]) == []
