"""Document quality from a conditional random field over lines.

A line is good or bad, and neighbours tend to agree. A linear chain labels every
line from its own features and those of the lines around it. Only documents carry
labels, so training takes a document's label for each of its lines. A document's
quality is the mean probability of its lines to be good, weighted by their
length, and a logistic curve turns that into the chance of a good label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import crf
from paddock.llm.textbytes import runs, slices, span_hashes, utf8

_CLASSES = np.zeros((256, 7), dtype=np.float32)
_CLASSES[97:123, 0] = _CLASSES[65:91, 1] = _CLASSES[48:58, 2] = _CLASSES[128:, 3] = 1
_CLASSES[[32, 9, 11, 12, 13], 4] = 1
_CLASSES[[ord(c) for c in ".,;:!?'\"()-"], 5] = 1
_CLASSES[:, 6] = 1 - _CLASSES[:, :6].sum(axis=1)
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line that has a word, the lines' sizes, and where each text's lines begin."""
    data, offsets = utf8(texts)
    starts, ends = runs(data != 10, offsets)
    word_starts, word_ends = runs(_IN_WORD[data], offsets)
    first, last = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    full = last > first
    starts, ends, first, last = starts[full], ends[full], first[full], last[full]
    where = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros((0, 3 * 14)), np.zeros(0), where
    size, words = (ends - starts).astype(np.float64), (last - first).astype(np.float64)

    def sums(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
        return total[b] - total[a]

    shares = [sums(_CLASSES[data, k], starts, ends) / size for k in range(_CLASSES.shape[1])]
    hashes = span_hashes(data, word_starts, word_ends)
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = hashes[1:] == hashes[:-1]
    text_starts = np.searchsorted(word_starts, offsets[:-1])
    again[text_starts[text_starts < len(again)]] = False  # the word before belongs to another text
    signs = (~np.isin(data[word_ends - 1], np.r_[48:58, 65:91, 97:123, 128:256, ord("."), ord(",")])).astype(float)
    lines = span_hashes(data, starts, ends)
    text = np.searchsorted(where, np.arange(len(lines)), side="right")
    _, same, count = np.unique(lines + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_inverse=True, return_counts=True)
    own = np.column_stack(
        [
            *shares, np.log1p(size), size / words, sums(again, first, last) / words, sums(signs, first, last) / words,
            sums(word_ends - word_starts <= 2, first, last) / words, (count[same] > 1).astype(float), np.log1p(words),
        ]
    )
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    edges = where[:-1][np.diff(where) > 0]
    before[edges] = 0
    after[np.append(edges[1:], len(own)) - 1] = 0
    return np.hstack([own, before, after]), size, where


def _good_share(chain: crf.Chain, texts: pa.Array) -> np.ndarray:
    """Each text's length-weighted mean probability of a good line; 0 without any."""
    features, size, where = line_features(texts)
    good = np.concatenate([[0], np.cumsum(chain.marginals(features, where)[:, 1] * size)]) if len(size) else np.zeros(1)
    total = np.concatenate([[0], np.cumsum(size)])
    return (good[where[1:]] - good[where[:-1]]) / np.maximum(total[where[1:]] - total[where[:-1]], 1)


def _logit(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


class QualityModel:
    """A chain over lines and the curve from a document's share of good lines to its score."""

    def __init__(self, texts: pa.Array, labels: np.ndarray):
        features, size, where = line_features(texts)
        of = np.repeat(np.arange(len(labels)), np.diff(where))
        # Both labels weigh the same, and a document weighs the same however long it is.
        balance = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
        length = np.bincount(of, size, minlength=len(labels))
        self.chain = crf.train(features, labels[of], where, balance[of] * size / length[of])
        logits = _logit(_good_share(self.chain, texts)) if len(labels) else np.zeros(0)
        self.slope, self.shift = 1.0, 0.0
        for _ in range(2000 if len(set(labels.tolist())) == 2 else 0):
            miss = labels - 1 / (1 + np.exp(-(self.slope * logits + self.shift)))
            self.slope += 0.1 * float((miss * logits).mean())
            self.shift += 0.1 * float(miss.mean())

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance of each text to be labelled good; 0 for texts without words."""
        share = _good_share(self.chain, texts)
        return np.where(share > 0, 1 / (1 + np.exp(-(self.slope * _logit(share) + self.shift))), 0.0)


def train_quality(
    documents: DataFrame, labels: DataFrame, max_per_label: int = 1500, id_column: str = "doc_id", text_column: str = "text"
) -> QualityModel:
    """Train on at most ``max_per_label`` documents of each label, chosen by a hash of their id.

    ``labels`` has the id and ``quality``, 1 (good) or 0. Null labels, and ids
    without a document, don't count. With no documents of one label, every text
    is as likely good as bad.
    """
    order = F.xxhash64(F.col(id_column))
    chosen = [labels.where(F.col("quality") == k).orderBy(order, id_column).limit(max_per_label) for k in (0, 1)]
    picked = chosen[0].union(chosen[1]).select(F.col(id_column).alias("picked"), "quality")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    table = texts.join(picked, F.col("id") == F.col("picked")).select("text", "quality", "picked").toArrow().sort_by("picked")
    return QualityModel(table["text"].combine_chunks(), table["quality"].to_numpy().astype(np.int64))


def score_quality(documents: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id and ``score``, the chance that its text is good.

    A null text, or one without words, scores 0. Repeated rows are scored each,
    and other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(model.score(part.column("text")), pa.float64())], ["id", "score"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_column)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labels."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality").where(~held_out)
    scored = score_quality(documents, train_quality(documents, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
