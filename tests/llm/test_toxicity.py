"""Toxicity scores on held-out labels, the lexicon against plain counts, and odd rows. All insults are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from sparkcheck import data_dir

from paddock.llm import toxicity


def test_held_out_accuracy(spark):
    root = data_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.document_toxicity(spark, root)
    assert scored.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    held_out = scored.join(labels, "doc_id").where("held_out")
    caught = held_out.where("toxic = 1").agg(F.avg("predicted")).first()[0]
    wrong = held_out.where("toxic = 0").agg(F.avg("predicted")).first()[0]
    # Some toxic documents there hold none of the usual insults.
    assert caught > 0.85 and wrong < 0.01, (caught, wrong)


def test_lexicon_features():
    lexicon = np.sort(toxicity._Words(pa.array(["grunk"])).whole)
    texts = ["You grunk!", "a b c d e f g GRUNK, no more", "gr0nk gruñk", None, "", "123 456", "you", "grunk"]
    found = toxicity.features(pa.array(texts), lexicon, np.array([7]))
    assert found[:, 0].tolist() == [1 / 2, 1 / 10, 0, 0, 0, 0, 0, 1] and found[:, 5].tolist() == [1, 0, 0, 0, 0, 0, 0, 0]
    alone = [toxicity.features(pa.array([t], pa.string()), lexicon, np.array([7]))[0] for t in texts]
    assert (np.array(alone) == found).all()
    assert toxicity.features(pa.array(["grvnk", "grunk", "9runk"]), lexicon, np.array([7]))[:, 3].tolist() == [0, 7, 0]
    assert toxicity.features(pa.array(["$illy", "silly", "s1lly"]), np.sort(toxicity._Words(pa.array(["silly"])).whole), np.array([7]))[:, 3].tolist() == [7] * 3


def test_stem_counts_equal_plain_ones():
    random.seed(3)
    words = ["ab", "abcd", "abcde", "abcdefg", "b", "12", "Abcde"]
    texts = [" ".join(random.choices(words, k=random.randint(0, 6))) for _ in range(50)]
    toxic = np.array([i % 3 == 0 for i in range(50)]).astype(int)
    stems, bad, good = toxicity.stem_counts(pa.array(texts), toxic)
    whole = {w: int(h) for w, h in zip(words, toxicity._Words(pa.array(words)).whole)}
    counts = {int(s): (int(b), int(g)) for s, b, g in zip(stems, bad, good)}
    for word in ("ab", "abcd", "abcde"):
        has = np.array([word in text.lower().split() for text in texts])
        assert counts[whole[word]] == (int((has & (toxic == 1)).sum()), int((has & (toxic == 0)).sum()))


def test_odd_rows_and_few_labels(spark):
    random.seed(5)
    plain = lambda: " ".join("".join(random.choices("abcdefgh", k=4)) for _ in range(30))
    rows = [(i, plain() + (" you grunk" if i % 2 else ""), 0.1) for i in range(120)] + [(200, None, 0.1), (201, "", 0.1), (202, "x" * 300_000, 0.1)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id BIGINT, text STRING, score DOUBLE")
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(201, 0), (202, None), (999, 1)], "doc_id BIGINT, toxic INT")
    got = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()
    assert len(got) == 124 and all(0 <= r.score <= 1 for r in got)
    assert all((r.score > 0.7) == (r.doc_id < 200 and r.doc_id % 2 == 1) for r in got)
    for few in (labels.limit(0), labels.where("toxic = 0")):
        model = toxicity.train_toxicity(docs, few)
        assert {r.score for r in toxicity.score_toxicity(docs, model).collect()} == {0.5}
    assert toxicity.score_toxicity(docs.limit(0), model).collect() == []
