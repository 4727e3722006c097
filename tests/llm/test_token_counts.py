"""Token counts against the library on whole texts."""

from __future__ import annotations

import os

import pytest

from paddock.llm import token_counts

TEXTS = [
    None, "", " ", "   ", "a", " a", "a ", "a  b", "a\n\nb\tc ", "x▁y", "<s> </s>", "日本語 text é", "\x00", "word " * 3000, "long" * 5000, "a", "a",
]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_counts_equal_the_library(spark, model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    # Made-up rows; the extra columns have the names of result columns.
    rows = [(i, text, 7, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, n_tokens INT, id STRING")
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, model).collect()}
    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or ""))
        assert tuple(got[i]) == (i, len((text or "").encode()), n, n > 4096), repr(text)[:50]


def test_an_empty_table_gives_no_rows(spark, model):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id BIGINT, text STRING"), model).collect() == []


def test_forgetting_pre_tokens_does_not_change_counts(model, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_KNOWN", 3)
    counter = token_counts.PieceCounter(model)
    texts = ["one two three four five", "six seven eight", "one two nine"]
    assert [counter.counts([t])[0] for t in texts] == [len(counter.processor.encode(t)) for t in texts]


def test_long_pre_tokens_are_not_remembered(model):
    counter = token_counts.PieceCounter(model)
    texts = ["\u8a9e" * 5000 + str(i) for i in range(20)] + ["short words"]
    assert counter.counts(texts) == [len(counter.processor.encode(text)) for text in texts]
    assert set(counter.known) == {" short", " words"}
