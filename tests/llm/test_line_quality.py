"""Quality scores on held-out labels, and on odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from sparkcheck import data_dir

from paddock.llm import line_quality


def test_held_out_accuracy(spark):
    root = data_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    scored = line_quality.document_scores(spark, root).join(labels, "doc_id").where("held_out")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    kept = scored.where("quality = 1").agg(F.avg("predicted")).first()[0]
    assert right > 0.98 and kept > 0.98


def test_odd_rows(spark):
    good, bad = "This is a plain line, and it goes on.\nSo does this one, with more words.", "BUY### NOW%%% !!!\n$$$ BUY### NOW%%%"
    texts = {1: good, 2: bad, 3: None, 4: "", 5: " \n\t\n", 6: good * 500, 7: good, 7_000: "x"}
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in texts.items()], "doc_id BIGINT, text STRING, score DOUBLE")
    labels = spark.createDataFrame([(1, 1), (2, 0), (6, None), (99, 1)], "doc_id BIGINT, quality INT")
    model = line_quality.train_quality(docs, labels)
    got = {r.doc_id: r.score for r in line_quality.score_quality(docs, model).collect()}
    assert set(got) == set(texts) and all(0 <= s <= 1 for s in got.values())
    assert got[1] == got[7] > 0.7 > got[2] and got[3] == got[4] == got[5] == 0


def test_a_score_does_not_depend_on_other_rows():
    texts = ["of one thing", "of another of", "of words\nof lines", "", "x of", None, "of"] * 3
    model = line_quality.QualityModel(pa.array(texts), np.arange(len(texts)) % 2)
    alone = [model.score(pa.array([text], pa.string()))[0] for text in texts]
    assert np.allclose(model.score(pa.array(texts)), alone, rtol=1e-9)


def test_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b c", 3, "x"), (2, "d !!", 4, "y")], "doc_id BIGINT, text STRING, quality INT, picked STRING")
    model = line_quality.train_quality(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id BIGINT, quality INT"))
    assert line_quality.score_quality(docs, model).count() == 2


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id BIGINT, text STRING")
    labels = spark.createDataFrame([], "doc_id BIGINT, quality INT")
    model = line_quality.train_quality(docs, labels)
    assert [r.score for r in line_quality.score_quality(docs, model).collect()] == [0.5]
    assert line_quality.score_quality(docs.limit(0), model).collect() == []
