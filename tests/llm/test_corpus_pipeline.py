from __future__ import annotations

import corpus_pipeline


def test_stages_take_effect_and_keep_the_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    stages = dict(corpus_pipeline.STAGES)
    for name in list(stages)[:-1]:
        docs = stages[name](spark, docs, small_dir).checkpoint()
        assert docs.columns == columns, name
        assert docs.count() <= rows
        rows = docs.count()
    assert docs.select("text").distinct().count() == rows
    packed = stages["packing"](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == rows


def test_odd_and_no_rows_pass_all_stages(spark, odd_docs, no_docs, small_dir):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, small_dir).checkpoint()
        assert {"doc_id", "sequence_id", "offset"} <= set(docs.columns)
    assert docs.count() == 0
