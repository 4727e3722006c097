"""The stages one after another, on planted documents. All texts and credentials are made up."""

from __future__ import annotations

import random

import corpus_pipeline
from paddock.llm import byte_bpe


def test_every_stage_takes_effect(spark, tmp_path):
    random.seed(6)
    rare = lambda: "".join(random.choices("abcdefghijklmnop", k=7))
    text = lambda: " ".join(random.choice(["the", "of", "and", "to", rare(), rare()]) for _ in range(100)) + "."
    leak, copy = " ".join(rare() for _ in range(12)), text()
    texts = [text() for _ in range(20)] + [copy, copy, copy + " End.", f"{text()} {leak}", f"{text()} write to jo@example.com", "too short", None]
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id BIGINT, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id: r.text for r in byte_bpe.decode_documents(result, byte_bpe.multilingual_ranks()).collect()}
    assert set(kept) == {*range(21), 24}
    assert kept == {i: (texts[i].replace("jo@example.com", "<EMAIL>")) for i in kept}


def test_no_documents(spark, tmp_path):
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id BIGINT, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
