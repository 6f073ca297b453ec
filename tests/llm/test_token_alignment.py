"""Token alignment against a plain version that knows nothing of blocks, windows or remembered words."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickstar.llm import token_alignment
from clickstar.llm.token_alignment import align_tokens, token_links
from clickstar.llm.vocabulary import byte_letters
from tests.llm.documents import odd_texts, table, tokenizer

FILES = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")


def plain_links(rows: list[tuple[int, str | None]]) -> list[tuple]:
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    letters = {c: k for k, c in enumerate(byte_letters())}

    def b_bytes(k: int) -> bytes:
        piece = b.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(k) else piece.replace("▁", " ").encode()

    groups, holding = [], Counter()
    for _, text in rows:
        whole = f" {text}".encode()
        a_ids = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_parts, b_parts = [bytes(letters[c] for c in a.id_to_token(k)) for k in a_ids], list(map(b_bytes, b_ids))
        found = []
        if text and b"".join(a_parts) == whole == b"".join(b_parts):
            ends = [{sum(map(len, parts[: k + 1])): k + 1 for k in range(len(parts))} for parts in (a_parts, b_parts)]
            i = j = 0
            for end in sorted(ends[0].keys() & ends[1].keys()):
                found.append((a_ids[i : ends[0][end]], b_ids[j : ends[1][end]]))
                i, j = ends[0][end], ends[1][end]
        groups.append(found)
        holding.update({(x, y) for p, q in found for x in p for y in q})
    most = Counter()
    for (x, _), n in holding.items():
        most[x] = max(most[x], n)
    out = []
    for (doc_id, _), found in zip(rows, groups):
        links = [(x, y) for p, q in found for x in p for y in q]
        shown = ";".join(f"{','.join(map(str, p))}|{','.join(map(str, q))}" for p, q in found)
        out.append((
            doc_id, sum(len(p) for p, _ in found), sum(len(q) for _, q in found), len(found), len(links),
            sum(holding[x] == most[x[0]] for x in links), sum(holding[x] for x in links),
            hashlib.sha256(shown.encode()).hexdigest() if shown else "",
        ))
    return sorted(out, key=str)


def random_texts() -> list[str]:
    pick = random.Random(3)
    alphabet = [*" \n\t\r 　 \x85\x0b\x1c", *"aeTxé東ﬁ😀▁.,;:'\"<>/|{}()*-_0179", "'s", ");\r", "the ", " and", "</s>", "<0x0A>", "=====", "\r\n", "  "]
    return ["".join(pick.choices(alphabet, k=pick.randrange(1, 60))) for _ in range(600)]


def test_matches_a_plain_version(spark, monkeypatch):
    texts = [t for t in odd_texts() if len(t or "") < 20_000] + random_texts()
    docs = table(spark, texts)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    want = plain_links(rows)
    assert sorted(map(tuple, align_tokens(docs, *FILES).collect()), key=str) == want
    doubled = docs.unionByName(docs).withColumnRenamed("source", "pairs")
    assert sorted(map(tuple, align_tokens(doubled, *FILES).collect()), key=str) == plain_links(rows * 2)


def test_small_memory_and_blocks_change_nothing(monkeypatch):
    texts = random_texts()
    want = token_alignment.Aligner(*FILES).links(texts)
    monkeypatch.setattr(token_alignment, "MAX_REMEMBERED", 20)
    monkeypatch.setattr(token_alignment, "MAX_WORDS", 20)
    small = token_alignment.Aligner(*FILES)
    assert [small.links(texts[k : k + 7])[1] for k in range(0, len(texts), 7)] == [want[1][k : k + 7] for k in range(0, len(texts), 7)]


def test_long_words_are_not_remembered_without_end(monkeypatch):
    monkeypatch.setattr(token_alignment, "MAX_REMEMBERED", 1000)
    aligner, pick = token_alignment.Aligner(*FILES), random.Random(5)
    for _ in range(20):
        figures = aligner.links(["".join(pick.choices("abcdefghij", k=900)), "the end"])[0]
        assert len(aligner.linked) <= 1000 + figures[:, 3].sum()


def test_pairs_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "the the"), (2, "the"), (None, "the"), (3, None)], "doc_id long, text string")
    _, pairs = token_links(docs, *FILES)
    assert [(r["count"], r.best) for r in pairs.collect()] == [(3, 1)]
    assert align_tokens(docs.limit(0), *FILES).count() == 0
    assert {r.doc_id: r.count_sum for r in align_tokens(docs, *FILES).collect()} == {1: 6, 2: 3, None: 3, 3: 0}
