"""Token ids on disk: bit-packed blocks in document order, unpacked by numpy.

A store is a Parquet table with one row per block.  ``bits`` holds the ids of
whole documents, each in the fewest bits that fit the vocabulary; ``offsets``
says where in the block every document starts, so one document can be read
without unpacking the rest.  Spark commits the files, so a lost executor leaves
no half-written ones.
"""

from __future__ import annotations

import re
import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from clickstar.llm.text import arrow_map, document_bytes
from clickstar.llm.vocabulary import MARKS, Remembered, byte_letters

BLOCK_IDS = 1 << 20
SCHEMA = "part int, part_ids long, width int, n_ids long, doc_ids array<long>, offsets array<long>, bits binary"

WHITE = "\t-\r \x85\xa0  -     　"
_LETTERS, _MARKS = "[A-Za-zÀ-ÖØ-öø-ÿ]", f"[{re.escape(MARKS)}]"
# A plain word with the blank before it, the marks behind one, any other word, or white space that belongs to no word.
_PIECE = re.compile(
    f" ?{_LETTERS}+(?={_MARKS}*(?:[{WHITE}]|\\Z))|(?<={_LETTERS}){_MARKS}+(?=[{WHITE}]|\\Z)"
    f"| ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)
# What the tokenizer never cuts before it looks up tokens.
_UNCUT = re.compile(f" ?{_LETTERS}+|{_MARKS}+").fullmatch


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids in ``width`` bits each (at most 32), lowest bit first; eight ids fill ``width`` bytes."""
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(lanes), width), np.uint8)
    for k in range(8):
        first, shift = divmod(k * width, 8)
        value = lanes[:, k] << np.uint64(shift)
        for b in range(-(-(shift + width) // 8)):
            out[:, first + b] |= (value >> np.uint64(8 * b)).astype(np.uint8)
    return out.tobytes()


def unpack(bits: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids number ``start`` to ``stop`` of packed bits; reads only the bytes that hold them."""
    low, high = start // 8, -(-stop // 8)
    octets = np.frombuffer(bits, np.uint8)[low * width : high * width].reshape(-1, width)
    ids = np.empty((len(octets), 8), np.uint32)
    for k in range(8):
        first, shift = divmod(k * width, 8)
        value = np.zeros(len(octets), np.uint64)
        for b in range(-(-(shift + width) // 8)):
            value |= octets[:, first + b].astype(np.uint64) << np.uint64(8 * b)
        ids[:, k] = (value >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    return ids.reshape(-1)[start - 8 * low : stop - 8 * low]


class IdEncoder:
    """Ids of whole texts from a byte-level BPE file, looked up word by word."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.width = max(self.tokenizer.get_vocab_size() - 1, 1).bit_length()
        self.tokens, self.letters = self.tokenizer.model.tokenize, byte_letters()
        self.known = Remembered(self._piece)

    def _piece(self, piece: str) -> bytes:
        if not _UNCUT(piece):
            return self._whole(piece)
        return array("I", [t.id for t in self.tokens(charmap_decode(piece.encode(), "strict", self.letters)[0])]).tobytes()

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers."""
        if any(s in text for s in self.specials):  # these cut a text at other places than white space does
            return self._whole(text)
        return b"".join(map(self.known.__getitem__, _PIECE.findall(text)))


@cache
def _encoder(path: str) -> IdEncoder:
    return IdEncoder(path)


def write_ids(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every row of ``docs``, append ``end_id`` to each and write a store to ``path``.

    Documents lie in ascending doc_id order; rows without an id come first, rows
    that repeat an id lie side by side.  Null text counts as empty.  ``path``
    must not exist yet.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_path), TaskContext.get().partitionId()
        end, width = np.uint32(end_id).tobytes(), max(encoder.width, int(end_id).bit_length())
        schema = pa.schema(
            [("part", pa.int32()), ("part_ids", pa.int64()), ("width", pa.int32()), ("n_ids", pa.int64()),
             ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("bits", pa.binary())]
        )
        before, names, offsets, held = 0, [], [0], []

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), np.uint32)
            row = {"part": part, "part_ids": before, "width": width, "n_ids": len(ids), "doc_ids": names, "offsets": offsets, "bits": pack(ids, width)}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for name, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text.as_py().decode("utf-8", "replace")) + end
                names.append(name.as_py())
                held.append(ids)
                offsets.append(offsets[-1] + len(ids) // 4)
                if offsets[-1] >= BLOCK_IDS:
                    yield closed()
                    before, names, offsets, held = before + offsets[-1], [], [0], []
        if names:
            yield closed()

    (
        document_bytes(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .transform(arrow_map, run, SCHEMA)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a store with ``block_start``, the ids before each."""
    store = spark.read.schema(SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        store.groupBy("part").agg(F.sum("n_ids").alias("n"))
        .select(F.col("part").alias("of_part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    )
    # One small row per written file, so it can go to every task.
    joined = store.join(F.broadcast(parts), F.col("part") == F.col("of_part"))
    return joined.withColumn("block_start", F.col("part_ids") + F.col("part_start")).drop("of_part", "part_start")


def read_ids(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document, one array per row stored under ``doc_id``; unpacks nothing else."""
    rows = (
        spark.read.schema(SCHEMA).parquet(path)
        .filter(F.array_contains("doc_ids", F.lit(doc_id).cast("long")))
        .select("width", "bits", "offsets", "doc_ids")
        .toLocalIterator()
    )
    return [
        unpack(r.bits, r.width, r.offsets[k], r.offsets[k + 1]) for r in rows for k, name in enumerate(r.doc_ids) if name == doc_id
    ]


def stored_digests(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 (of the ids as little-endian 32-bit integers), read from a store."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["bits"], row["width"], 0, row["n_ids"])
                at = row["offsets"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array([row["block_start"] + a for a in at[:-1]], pa.int64()),
                        pa.array(np.diff(at).astype(np.int64)),
                        pa.array([zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:])], pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return _blocks(spark, path).transform(arrow_map, run, "doc_id long, start long, n_tokens long, ids_crc32 long")
