"""Token counts from a finite-state transducer compiled out of a tokenizer.

Between two runs of ASCII white space the tokenizer's work does not depend on
the text around it.  The transducer therefore has one state, "between words",
whose transitions are whole words annotated with the number of tokens they
emit; they are compiled from the tokenizer when a word is first met.  A chunk of
text cut at any byte is a map from the word left open before it to the word left
open after it and the tokens emitted in between.  These maps compose, so the
chunks of a long text are counted independently and combined by a prefix scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickstar.llm.text import arrow_map, document_bytes
from clickstar.llm.vocabulary import Remembered, WordPieces

CHUNK = 1 << 18
_SPACE = b" \t\n\x0b\x0c\r"


class ChunkMap(NamedTuple):
    """What a chunk does to the open word before it: ``head`` closes it, ``tail`` is left open.

    ``tail`` is None for a chunk without white space, which only lengthens the open word.
    """

    head: bytes
    emitted: int
    tail: bytes | None


class CountingTransducer:
    """Counts the tokens of a lower-casing byte-level BPE file, without special tokens around the text."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        emitted = WordPieces(tokenizer, lambda text: len(tokenizer.encode(text, add_special_tokens=False)), len, lowered=True)
        self.emits = Remembered(lambda word: emitted(word.decode("utf-8", "replace")))

    def chunk_map(self, chunk: bytes) -> ChunkMap:
        words = chunk.split()
        if not words:
            return ChunkMap(b"", 0, b"" if chunk else None)
        head = words.pop(0) if chunk[0] not in _SPACE else b""
        if chunk[-1] in _SPACE:
            tail = b""
        elif words:
            tail = words.pop()
        elif chunk[0] in _SPACE:
            tail = b""
        else:
            tail = None
        return ChunkMap(head, sum(map(self.emits.__getitem__, words)), tail)

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of chunk ``a`` followed by chunk ``b``; associative."""
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.emitted, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.emitted, a.tail + b.head)
        return ChunkMap(a.head, a.emitted + self.emits[a.tail + b.head] + b.emitted, b.tail)

    def scan(self, maps: list[ChunkMap]) -> list[ChunkMap]:
        """All prefix compositions, in a logarithmic number of steps over the whole list."""
        step = 1
        while step < len(maps):
            maps = maps[:step] + [self.compose(a, b) for a, b in zip(maps, maps[step:])]
            step *= 2
        return maps

    def count(self, text: bytes, chunk: int = CHUNK) -> int:
        if not text:
            return 0
        total = self.scan([self.chunk_map(text[k : k + chunk]) for k in range(0, len(text), chunk)])[-1]
        return self.emits[total.head] + total.emitted + self.emits[total.tail or b""]


@cache
def _transducer(path: str) -> CountingTransducer:
    return CountingTransducer(path)


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every row of ``docs``; null text counts as empty.

    ``tokenizer_path`` is a byte-level BPE file that lowers case and drops white space, at the
    same place on every machine.  Special strings inside a text are single
    tokens, as the library has it by default.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(tokenizer_path)
        for batch in batches:
            counts = [transducer.count(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(t.as_py()) for t in batch["text"]], pa.int64()), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    return (
        document_bytes(docs)
        .transform(arrow_map, run, "doc_id long, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
