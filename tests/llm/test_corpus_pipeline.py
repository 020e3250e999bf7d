"""The stages of the corpus pipeline, one after the other."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    tokens = corpus_pipeline.tokenize(spark, docs, root)
    same = tokens.join(docs, "doc_id").where("decoded = text and n_tokens > 0 or text = ''")
    assert same.count() == before
