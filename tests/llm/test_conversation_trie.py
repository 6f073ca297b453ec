"""The tree of conversation beginnings against a plain version, on invented turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from clickstar.llm.conversation_trie import prefix_tree
from clickstar.llm.subtree_totals import centroid_totals, subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members, kids = defaultdict(list), defaultdict(int)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for turns in members:
        kids[turns[:-1]] += bool(turns)
    out = {}
    for top, inside in members.items():
        below = [t for t in members if t[: len(top)] == top]
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(top))
        out[min(inside), len(top)] = (
            min(members[top[:-1]]) if top else None, len(inside), kids[top], sum(not kids[t] for t in below),
            sum((len(members[t]) - 1) * len(t[-1][1]) for t in below if t), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return out


def found(df) -> dict:
    rows = [tuple(r) for r in df.collect()]
    assert len({r[:2] for r in rows}) == len(rows)
    return {r[:2]: r[2:] for r in rows}


def test_matches_a_plain_tree(spark):
    pick = random.Random(5)
    said = [("user", "hi"), ("user", "é東"), ("assistant", "hi"), ("", ""), ("user", "")]
    conversations = {c: [pick.choice(said) for _ in range(pick.randrange(7))] for c in range(-3, 90)}
    conversations |= {c: [said[0], said[2]] for c in range(200, 260)}  # a much-copied conversation
    conversations[500] = [said[k % 2] for k in range(120)]
    rows = [(c, k or None, r or None, t or None, "x") for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    pick.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], SCHEMA)
    assert found(prefix_tree(turns, ids)) == plain_tree(conversations)


def test_repeated_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", None)] * 2, SCHEMA)
    assert found(prefix_tree(turns)) == plain_tree({1: [("user", "a")] * 2})
    assert found(prefix_tree(spark.createDataFrame([], SCHEMA))) == {}


@pytest.mark.parametrize("piece_nodes", [25, 5000])
def test_pieces_of_any_size_give_the_same_sums(spark, piece_nodes):
    """One chain of 60 nodes, from whose third node on every path i > 0 leaves with two nodes of its own."""
    chain = [(0, d, 0 if d else None, d) for d in range(60)]
    twigs = [(i, 2 + i % 50 + k, 0 if k == 0 else i, 1000) for i in range(1, 80) for k in (0, 1)]
    nodes = spark.createDataFrame(chain + twigs, "conv_id long, depth long, parent_conv_id long, v long")
    paths = [(0, d, 0) for d in range(60)] + [(i, d, 0 if d < 2 + i % 50 else i) for i in range(1, 80) for d in range(4 + i % 50)]
    got = found(subtree_totals(nodes, spark.createDataFrame(paths, "conv_id long, depth long, owner long"), ["v"], piece_nodes))
    hung = lambda d: sum(2000 for i in range(1, 80) if 2 + i % 50 > d)
    want = {(0, d): (sum(range(d, 60)) + hung(d),) for d in range(60)}
    want |= {(i, 2 + i % 50 + k): (2000 - 1000 * k,) for i in range(1, 80) for k in (0, 1)}
    assert got == want


def test_centroid_totals_of_random_forests():
    pick = random.Random(1)
    for _ in range(200):
        n = pick.randrange(1, 60)
        parent = [pick.randrange(-1, k) if pick.random() < 0.5 else k - 1 for k in range(n)]
        values = [pick.randrange(9) for _ in range(n)]
        plain = list(values)
        for k in reversed(range(n)):
            if parent[k] >= 0:
                plain[parent[k]] += plain[k]
        assert centroid_totals(parent, values) == plain
