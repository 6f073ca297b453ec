"""Language identification: a text's own likelihood fused with what is known about where it comes from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.text import arrow_map, staged, without_documents

# Texts of each declared language that the letter model is fitted on, about, if there are more.
LANGUAGE_DOCS = 5_000
SLOTS = 1 << 16
# Neighbouring letter triples repeat each other's evidence; this share of it counts.
INDEPENDENT = 0.2
# So many texts weigh as much as what the broader group says.
WEIGHT = 20.0
# A text is in no known language if its letter triples are so many log units less likely
# than that language's usually are; short texts vary more, by the second number over the root of their triples.
UNUSUAL, UNUSUAL_SHORT = 3.0, 6.0
SUFFIX = r"\.([^.]+)$"


def _triples(text: bytes) -> np.ndarray:
    """A slot for every three neighbouring bytes; case, digits, marks and gaps between words are levelled."""
    line = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.int32)
    line[(line < 97) | (line > 122) & (line < 128)] = 32
    slots = (line[:-2] * 961 + line[1:-1] * 31 * 7 + line[2:] * 5) * 40503 >> 3 & SLOTS - 1
    return slots[line[1:-1] != 32]


def _letter_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and log probabilities (slot, language) from a bounded sample of each declared language."""
    usable = labelled.filter("declared IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    sizes = usable.groupBy(F.col("declared").alias("of_language")).agg(F.count(F.lit(1)).alias("n"))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) * F.col("n") < LANGUAGE_DOCS * (1 << 30)
    sample = usable.join(F.broadcast(sizes), (F.col("declared") == F.col("of_language")) & (chosen | (F.col("n") <= LANGUAGE_DOCS)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, text in zip(batch["declared"].to_pylist(), batch["text"]):
                own = counts.setdefault(name, np.zeros(SLOTS, np.int64))
                own += np.bincount(_triples(text.as_py()), minlength=SLOTS)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array(list(counts), pa.string()), "counts": pa.array([c.tobytes() for c in counts.values()], pa.binary())}
        )

    total: dict[str, np.ndarray] = {}
    counted = sample.select("declared", F.col("text").cast("binary").alias("text")).repartition(8)
    for r in counted.transform(arrow_map, run, "lang string, counts binary").toLocalIterator():
        total[r.lang] = total.get(r.lang, 0) + np.frombuffer(r.counts, np.int64)
    names = sorted(total)
    if not names:
        return [], np.zeros((SLOTS, 0), np.float32)
    smooth = np.stack([total[n] for n in names], axis=1) + 0.1
    return names, np.log(smooth / smooth.sum(axis=0)).astype(np.float32)


def _host(address: Column) -> Column:
    return F.lower(F.regexp_extract(address, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)", 1))


def identify_languages(docs: DataFrame, declared: Column, address: Column, min_confidence: float = 0.5) -> DataFrame:
    """The language of every row of ``docs``, with the confidence and whether it is accepted.

    ``declared`` is the language the markup or metadata names, ``address`` the
    page's address or source name.  Four kinds of evidence are multiplied:

    * letter triples of the whole text under a model of each declared language;
    * how often texts of each language carry this declaration;
    * languages seen on the same host, drawn towards those of its address
      suffix, which are drawn towards those of all documents.

    The counts behind the last two come from aggregations over all rows, so a
    declaration is trusted as far as it agrees with the texts.  A missing
    declaration or address gives no evidence.  A text without letters, null or
    empty ones included, has no language and is not accepted.  Nor is a text whose
    letters are far less likely than those of its best language usually are.

    Returns doc_id, language, confidence and accepted.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.lower(declared).alias("declared"),
        F.coalesce(_host(address), F.lit("")).alias("host"),
    )
    names, model = _letter_model(rows)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        for batch in batches:
            scores, triples = [], []
            for text in batch["text"]:
                slots = _triples(text.as_py())
                triples.append(len(slots))
                scores.append((INDEPENDENT * table[slots].sum(axis=0, dtype=np.float64)).tolist() if len(slots) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["declared"], batch["host"], pa.array(scores, pa.list_(pa.float64())), pa.array(triples, pa.int64())],
                names=["doc_id", "declared", "host", "scores", "triples"],
            )

    own = staged(
        rows.withColumn("text", F.coalesce("text", F.lit("")).cast("binary"))
        .select("doc_id", "declared", "host", "text")
        .transform(arrow_map, run, "doc_id long, declared string, host string, scores array<double>, triples long"),
        "language-scores",
    )
    if not names:
        return own.select(
            "doc_id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("accepted")
        )
    best = F.array_position("scores", F.array_max("scores")).cast("int") - 1
    likelihood = F.array_max("scores") / INDEPENDENT / F.col("triples")
    seen = staged(
        own.filter("scores IS NOT NULL").groupBy("host", "declared", best.alias("best")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(likelihood).alias("likelihood")
        ),
        "language-counts",
    )
    languages = range(len(names))
    per_best = seen.groupBy("best").agg(F.sum("n"), F.sum("likelihood") / F.sum("n")).collect()  # a row a language
    totals, usual = {r[0]: r[1] for r in per_best}, {r[0]: r[2] for r in per_best}
    least = F.array(*[F.lit(float(usual.get(i, 0.0))) for i in languages])[best] - UNUSUAL - UNUSUAL_SHORT / F.sqrt("triples")
    everywhere = [(totals.get(i, 0) + 1) / (sum(totals.values()) + len(names)) for i in languages]

    def counted(key: Column, name: str) -> DataFrame:
        """Texts of each language per value of ``key``, as an array."""
        per_language = [F.sum(F.when(F.col("best") == i, F.col("n")).otherwise(0)) for i in languages]
        return seen.groupBy(key.alias(name)).agg(F.array(*per_language).alias(f"{name}_n"), F.sum("n").alias(f"{name}_all"))

    def drawn(name: str, towards: list[Column]) -> list[Column]:
        """Shares of each language under ``name``, drawn towards broader ones when few texts tell."""
        return [(F.col(f"{name}_n")[i] + WEIGHT * towards[i]) / (F.col(f"{name}_all") + WEIGHT) for i in languages]

    of_suffix = counted(F.regexp_extract("host", SUFFIX, 1), "suffix")
    on_host = counted(F.col("host"), "site").withColumn("site_suffix", F.regexp_extract("site", SUFFIX, 1))
    priors = on_host.join(of_suffix, F.col("site_suffix") == F.col("suffix")).select(
        "site", F.array(*drawn("site", drawn("suffix", [F.lit(p) for p in everywhere]))).alias("prior")
    )
    n_texts = float(sum(totals.values()))
    declarations = counted(F.col("declared"), "markup").filter("markup IS NOT NULL").select(
        "markup",
        F.array(*[
            (F.col("markup_n")[i] + WEIGHT * F.col("markup_all") / n_texts) / (totals.get(i, 0) + WEIGHT) for i in languages
        ]).alias("given"),
    )
    evidence = [
        F.col("scores")[i] + F.log(F.coalesce(F.col("prior")[i], F.lit(everywhere[i]))) + F.log(F.coalesce(F.col("given")[i], F.lit(1.0)))
        for i in languages
    ]
    fused = [F.struct(e.alias("score"), F.lit(name).alias("language")) for e, name in zip(evidence, names)]
    judged = (
        own.join(priors, own["host"] == priors["site"], "left")
        .join(declarations, own["declared"] == declarations["markup"], "left")
        .withColumn("fused", F.when(F.col("scores").isNotNull(), F.array(*fused)))
        .withColumn("top", F.array_max("fused"))
    )
    return judged.select(
        "doc_id",
        F.col("top.language").alias("language"),
        F.coalesce(1 / sum((F.exp(F.col("fused")[i]["score"] - F.col("top.score")) for i in languages), F.lit(0.0)), F.lit(0.0)).alias("confidence"),
        F.coalesce(likelihood >= least, F.lit(False)).alias("accepted"),
    ).withColumn("accepted", F.col("accepted") & (F.col("confidence") >= min_confidence))


def drop_unidentified(docs: DataFrame, declared: Column, address: Column) -> DataFrame:
    """``docs`` without the documents whose language is not accepted; all columns are kept."""
    return without_documents(docs, identify_languages(docs, declared, address).filter("NOT accepted"))
