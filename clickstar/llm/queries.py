"""Whole-table jobs over the document tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.decontamination import contamination
from clickstar.llm.exact_duplicates import exact_duplicates
from clickstar.llm.language_id import identify_languages
from clickstar.llm.near_duplicates import near_duplicates
from clickstar.llm.packed_ids import stored_digests, write_ids
from clickstar.llm.repeated_lines import drop_repeated_lines
from clickstar.llm.repeated_passages import drop_repeated_passages
from clickstar.llm.sentencepiece_codec import verified_encoding
from clickstar.llm.token_counts import token_counts
from clickstar.llm.token_alignment import align_tokens
from clickstar.llm.toxicity import toxicity_scores
from clickstar.plans.workspace import run_folder


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document, by SimHash over four-word shingles."""
    return near_duplicates(_documents(spark, tables_dir), words=4, max_bits=4)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    return contamination(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it outgrows a 2,048-token context."""
    return token_counts(_documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids as bit-packed blocks and describe what the files hold."""
    path = f"{run_folder(spark, 'token-ids')}/ids"
    write_ids(_documents(spark, tables_dir), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return stored_digests(spark, path)


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return align_tokens(_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(_documents(spark, tables_dir))


def verified_sentencepiece(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document with a SentencePiece model and check both."""
    return verified_encoding(_documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that every document loses because three or more documents share them."""
    return drop_repeated_lines(_documents(spark, tables_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document from its text, declared language and source."""
    return identify_languages(_documents(spark, tables_dir), F.col("lang"), F.col("source"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that every document loses because a smaller document has the same 13 words in a row."""
    return drop_repeated_passages(_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labels, chosen by checksum, is held out to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out)
    return toxicity_scores(_documents(spark, tables_dir), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
