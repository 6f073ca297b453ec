"""Remembered words must not depend on how many of them fit."""

from __future__ import annotations

from array import array

from clickstar.llm import vocabulary
from clickstar.llm.packed_ids import IdEncoder
from clickstar.llm.sentencepiece_codec import Codec
from clickstar.llm.token_counts import CountingTransducer
from tests.llm.documents import sentence, tokenizer


def test_a_tiny_store_gives_the_same_ids(monkeypatch):
    texts = [sentence(k, 40) + f" only{k}" for k in range(60)]
    codec = Codec(tokenizer("piece_bpe_32k.model"))
    want = [codec.reference.encode(t) for t in texts]
    encoder = IdEncoder(tokenizer("byte_bpe_50k.json"))
    counter = CountingTransducer(tokenizer("word_bpe_49k.json"))
    ids = [encoder.encode(t) for t in texts]
    counts = [counter.chunk_map(t.encode()) for t in texts]
    monkeypatch.setattr(vocabulary, "MAX_PIECES", 5)
    small = Codec(tokenizer("piece_bpe_32k.model"))
    got = [ids.tolist() for k in range(0, 60, 4) for ids in small.encode(texts[k : k + 4])]
    assert got == want
    assert [encoder.encode(t) for t in texts] == ids
    assert [counter.chunk_map(t.encode()) for t in texts] == counts


def test_a_word_is_stored_once_whatever_marks_follow_it():
    encoder = IdEncoder(tokenizer("byte_bpe_50k.json"))
    text = "the end, (the) end. that's the end?! end;x end,\n--end-- été, end"
    assert encoder.encode(text) == array("I", encoder.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
    assert {piece for piece in encoder.known if piece.startswith(" end")} == {" end", " end;x"}


def test_pieces_in_use_are_encoded_once(monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_PIECES", 10)
    asked = []
    known = vocabulary.Remembered(lambda piece: asked.append(piece) or len(piece))
    for k in range(100):
        assert known["common"] == 6 and known[f"rare{k}"] == len(f"rare{k}")
    assert asked.count("common") == 1
    assert len(known) + len(known.older) <= 20
