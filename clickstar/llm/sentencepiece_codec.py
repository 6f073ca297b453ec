"""SentencePiece models run by the tokenizers library: encoding, decoding and a parity check."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Regex, Tokenizer, models, normalizers

from clickstar.llm.text import arrow_map
from clickstar.llm.vocabulary import RememberedBatches

SPACE = "▁"  # the metaspace marker that stands for a blank
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
_WORD = f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"


def _cutter(pieces: list[str], byte_fallback: bool) -> re.Pattern:
    """How to cut a text where no piece of the vocabulary spans the cut, so the parts can be encoded alone.

    That is before blanks, and between Latin letters and those ASCII marks that
    no piece joins to one.  Without byte fallback, unknown neighbours become one
    token, so only blanks are cut there.
    """
    joined = set(re.findall(f"(?<=[{LATIN}])[^{LATIN}]|[^{LATIN}](?=[{LATIN}])", "\0".join(pieces)))
    marks = "".join(chr(k) for k in [9, 10, 13, *range(33, 127)] if not chr(k).isalpha() and chr(k) not in joined)
    if not byte_fallback or not marks:
        return re.compile(_WORD)
    marks = re.escape(marks)
    return re.compile(f"{SPACE}*[{LATIN}]+(?=[{marks}])|{SPACE}*[{marks}]+(?=[{LATIN}])|{_WORD}")


def _merges(pieces: dict[str, float]) -> list[tuple[str, str]]:
    """Merge rules in order: the model joins the two neighbours whose union scores highest."""
    rules = [
        (-score, number, piece[:cut], piece[cut:])
        for number, (piece, score) in enumerate(pieces.items())
        for cut in range(1, len(piece))
        if piece[:cut] in pieces and piece[cut:] in pieces
    ]
    return [(a, b) for _, _, a, b in sorted(rules)]


class Codec:
    """A SentencePiece model file rebuilt as a tokenizer.

    Supports unigram and BPE models with or without byte fallback.  Symbols that
    users added to the vocabulary, and pieces with a blank inside, are refused.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            proto = ModelProto.FromString(file.read())
        kinds = {p.type for p in proto.pieces}
        if USER_DEFINED in kinds or any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces if p.type == NORMAL):
            raise ValueError("models with user-defined symbols or blanks inside pieces are not supported")
        trainer = proto.trainer_spec
        self.unigram = trainer.model_type == UNIGRAM
        unknown = next(k for k, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        if trainer.model_type == UNIGRAM:
            scores = [(p.piece, p.score) for p in proto.pieces]
            model = models.Unigram(scores, unk_id=unknown, byte_fallback=trainer.byte_fallback)
        elif trainer.model_type == BPE:
            model = models.BPE(
                {p.piece: k for k, p in enumerate(proto.pieces)},
                _merges({p.piece: p.score for p in proto.pieces if p.type == NORMAL}),
                unk_token=proto.pieces[unknown].piece, fuse_unk=True, byte_fallback=trainer.byte_fallback,
            )
        else:
            raise ValueError("only unigram and BPE models are supported")
        spec = proto.normalizer_spec
        self.steps = normalizers.Sequence(
            ([normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else [])
            + ([normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")] if spec.remove_extra_whitespaces else [])
        )
        self.identity = not spec.precompiled_charsmap and not spec.remove_extra_whitespaces
        self.prefix = SPACE if spec.add_dummy_prefix else ""
        self.cut = _cutter([p.piece for p in proto.pieces if p.type == NORMAL], trainer.byte_fallback).findall
        self.tokenizer = Tokenizer(model)
        self.reference = SentencePieceProcessor(model_file=path)
        self.known = RememberedBatches(self._encoded)
        self.text_of = [
            bytes([int(p.piece[3:5], 16)]) if p.type == BYTE
            else b"" if p.type == CONTROL
            else " ⁇ ".encode() if p.type == UNKNOWN
            else p.piece.replace(SPACE, " ").encode()
            for p in proto.pieces
        ]

    def normalised(self, text: str) -> str:
        """The text as the model reads it, blanks written as markers."""
        plain = text if self.identity else self.steps.normalize_str(text)
        return self.prefix + plain.replace(" ", SPACE) if plain else ""

    def _encoded(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words, which go to the library as one batch, on all its threads."""
        return (array("i", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text."""
        cut = [self.cut(self.normalised(t)) for t in texts]
        ids = self.known.of(set().union(*cut))
        return [np.frombuffer(b"".join(map(ids.__getitem__, pieces)), np.int32) for pieces in cut]

    def decode(self, ids: list[int] | np.ndarray) -> str:
        """The text of ids; bytes that are not UTF-8 become U+FFFD."""
        text = b"".join(map(self.text_of.__getitem__, np.asarray(ids).tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ") if self.prefix else text

    def agrees(self, text: str, ids: np.ndarray) -> bool:
        """Whether the SentencePiece library gives the same ids."""
        return self.reference.encode(text) == ids.tolist()


@cache
def codec(path: str) -> Codec:
    return Codec(path)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row; null or empty text gives no ids.

    ``model_path`` is a SentencePiece model at the same place on every machine.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            found = codec(model_path).encode(part["text"].to_pylist())
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], ids], names=["doc_id", "ids"])

    return _texts(docs).transform(arrow_map, run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` of encoded documents; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            texts = [codec(model_path).decode(ids or []) for ids in part["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").transform(arrow_map, run, "doc_id long, text string")


def verified_encoding(docs: DataFrame, model_path: str) -> DataFrame:
    """What encoding gives for every row, with both checks made on the whole text.

    Returns doc_id, n_tokens, ``round_trip`` (decoding gives back the text as
    the model reads it) and ``parity`` (the SentencePiece library gives the same ids).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_path)
        for part in _slices(batches):
            texts = part["text"].to_pylist()
            found = own.encode(texts)
            back = [own.prefix + own.decode(ids).replace(" ", SPACE) == own.normalised(t) if t else not len(ids) for t, ids in zip(texts, found)]
            same = [own.agrees(t, ids) for t, ids in zip(texts, found)]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([len(x) for x in found], pa.int64()), pa.array(back), pa.array(same)],
                names=["doc_id", "n_tokens", "round_trip", "parity"],
            )

    return _texts(docs).transform(arrow_map, run, "doc_id long, n_tokens long, round_trip boolean, parity boolean")
