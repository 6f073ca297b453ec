"""Removal of repeated passages against a comparison of all passages."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from clickstar.llm import repeated_passages
from clickstar.llm.repeated_passages import Prefixes, drop_repeated_passages, prefix_levels
from tests.llm.documents import odd_texts, table, texts_by_id


def plain(texts: dict[int, str]) -> dict[int, tuple]:
    words = {d: [w for w in re.split("[\x20\x09-\x0d]+", t) if w] for d, t in texts.items()}
    first: dict[tuple, int] = {}
    for d in sorted(words):
        for k in range(len(words[d]) - 12):
            first.setdefault(tuple(words[d][k : k + 13]), d)
    out = {}
    for d, own in words.items():
        gone = {j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < d for j in range(k, k + 13)}
        out[d] = (" ".join(w for k, w in enumerate(own) if k not in gone), len(own), len(gone))
    return out


def invented() -> list[str]:
    pick = random.Random(11)
    source = [pick.choice("abcdefghij") * pick.randrange(1, 3) for _ in range(400)]
    texts = []
    for _ in range(120):
        parts = [pick.choices(source, k=pick.randrange(8))]
        for _ in range(pick.randrange(4)):
            at = pick.randrange(380)
            parts += [source[at : at + pick.randrange(8, 40)], pick.choices(source, k=pick.randrange(5))]
        texts.append(" ".join(w for part in parts for w in part))
    return texts + ["same words " * 30] * 5


@pytest.mark.parametrize("size, stretches, seen", [(2_000_000, 10_000, 200_000), (300, 10_000, 3), (300, 3, 3), (2_000_000, 1, 3)])
def test_repeated_passages(spark, monkeypatch, size, stretches, seen):
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", size)
    monkeypatch.setattr(repeated_passages, "GROUP_STRETCHES", stretches)
    monkeypatch.setattr(repeated_passages, "SEEN_PASSAGES", seen)
    docs = table(spark, odd_texts() + invented())
    got = {r.doc_id: tuple(r)[1:] for r in drop_repeated_passages(docs).collect()}
    assert got == plain(texts_by_id(docs))


def test_frequent_prefixes_are_extended_until_groups_are_small(spark, monkeypatch):
    # Invented texts: a third begin with the same twelve words and go on differently, in pairs.
    monkeypatch.setattr(repeated_passages, "GROUP_STRETCHES", 20)
    texts = [" ".join(["each of these texts begins with the same words as all others"] * (k % 3 == 0) + [f"w{k // 6}x{j}" for j in range(30)]) for k in range(600)]
    docs = table(spark, texts)
    levels = prefix_levels(docs.selectExpr("doc_id", "cast(text AS binary) text"), 13)
    prefixes, sizes = Prefixes(13, levels), Counter()
    for text in texts:
        _, _, keys, may, left = prefixes.of(text.encode())
        assert not left.any()
        sizes.update(keys[may].tolist())
    assert len(levels) > 1 and max(sizes.values()) <= 20
    got = {r.doc_id: tuple(r)[1:] for r in drop_repeated_passages(docs).collect()}
    assert got == plain(texts_by_id(docs))


def test_odd_tables(spark):
    docs = table(spark, odd_texts()[:12])
    assert drop_repeated_passages(docs.limit(0)).count() == 0
    odd = docs.unionByName(docs).unionByName(docs.selectExpr("cast(null as long) doc_id", "text", "lang", "source", "n_chars"))
    assert drop_repeated_passages(odd.selectExpr("*", "'mine' spans", "1 of_doc", "2 first")).count() == 36
