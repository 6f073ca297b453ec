"""Small document tables for the tests, invented here, with the odd cases every operator must take."""

from __future__ import annotations

import os
import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

WORDS = "river stone The lamp, under paper; cloud été naïve garden Winter- road 42 tree's moon ÅNGSTRÖM sail corn wheel 東京 glass".split(" ")


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + pick.choice([" ", " ", " ", "\n", "  ", "\t", ". "]) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, one word, no letters, a long text, copies and near copies."""
    base, other = sentence(1, 160), sentence(2, 90)
    return [
        None, "", " \n\t ", "word", "\x0b\x1c\x85 a\x00b", "!!! ??? ...", "x" * 5000, sentence(3, 30_000),
        base, base, " " + base.replace("  ", " ") + "\n", base + " more", "start " + base, base.upper(), other, other + other,
        base[:400] + other[:300], sentence(4, 12), sentence(5, 13), "<|endoftext|> and <|startoftext|>\n x", "a  b   c \n d",
        "I'll we've don't 's it's 12345 a1b2 ▁   z", "İstanbul ΣΑΣ ﬁ é ½",
    ]


def table(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    langs = ["en", "fr", None]
    rows = [(7 * k % 101 + 101 * (k // 101), t, langs[k % 3], f"src{k % 2}" if k % 5 else None, None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def texts_by_id(docs: DataFrame) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
