"""A training corpus from raw documents, in five steps that each build on what the one before kept.

``STAGES`` lists the steps; each takes the session, the documents so far and the
folder of tables.  ``run`` applies them to the ``documents`` table and writes what
each step leaves to the cluster's shared folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.decontamination import drop_contaminated
from clickstar.llm.exact_duplicates import drop_exact_duplicates
from clickstar.llm.language_id import drop_unidentified
from clickstar.llm.near_duplicates import drop_near_duplicates
from clickstar.llm.queries import tokenizer_file
from clickstar.llm.sentencepiece_codec import encode_documents
from clickstar.llm.text import staged


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is certain; texts without letters go."""
    return drop_unidentified(docs, F.col("lang"), F.col("source"))


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: four-word shingles, four bits at most."""
    return drop_near_duplicates(docs, words=4, max_bits=4)


def unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and SentencePiece ids of every document left."""
    return encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", identified),
    ("exact-duplicates", distinct),
    ("near-duplicates", dissimilar),
    ("benchmark-leaks", unleaked),
    ("token-ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
