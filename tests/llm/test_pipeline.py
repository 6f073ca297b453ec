"""The corpus pipeline over the smallest tables: what stays, and what every stage returns."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_only_drop_rows(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny).cache()
        assert docs.columns == columns, name
        after = docs.count()
        assert 0.3 * before <= after <= before, name
        before = after
    final = corpus_pipeline.run(spark, tiny)
    assert final.columns == ["doc_id", "ids"]
    assert {r.doc_id for r in final.collect()} == {r.doc_id for r in docs.collect()}
