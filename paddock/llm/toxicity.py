"""Toxic documents, found by boosted trees over a few dense features.

Insults differ by language and take many endings, so their lexicon is learned: word
beginnings that toxic documents have far more often than others. Words are read with
disguises undone, such as digits and signs for letters. The trees see how dense the
lexicon's words are, how near they stand to words such as "you", and how much a text
shouts, punctuates and disguises. Isotonic regression on documents that neither lexicon
nor trees have seen turns the trees' votes into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.textbytes import runs, slices, span_hashes, utf8
from paddock.session import new_run_dir

#: Words that speak to the reader, in English, French, German and Spanish.
SECOND_PERSON = """
you your yours yourself u ur tu te toi ton ta tes vous votre vos
du dich dir dein deine ihr euch euer tú ti tus usted ustedes vosotros
""".split()
#: Digits and signs that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: The lexicon holds whole words and word beginnings of so many bytes.
STEM_BYTES = (4, 6, 8)
#: A lexicon entry's link to toxic documents: far beyond chance among millions of beginnings, and eight times as frequent.
MIN_G = 25.0
MIN_RATIO = 8.0
MAX_ENTRIES = 5000
#: A lexicon word speaks to the reader if a word of SECOND_PERSON is so many words away at most.
NEAR = 5

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[ord(c) for c in DISGUISES]] = [ord(c) for c in DISGUISES.values()]
_LETTER = np.zeros(256, dtype=bool)
_LETTER[np.r_[65:91, 97:123, 128:256]] = True
_DISGUISE = np.zeros(256, dtype=bool)
_DISGUISE[[ord(c) for c in DISGUISES]] = True
_IN_WORD = _LETTER | _DISGUISE
_UPPER, _LOUD, _MARK = (np.zeros(256, dtype=bool) for _ in range(3))
_UPPER[65:91] = True
_LOUD[[33, 63]] = True
_MARK[np.r_[33:48, 58:65, 91:97, 123:127]] = True
FEATURES = 12


class _Words:
    """The words of many texts, with the hashes by which the lexicon knows them."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = utf8(texts)
        starts, ends = runs(_IN_WORD[self.data], self.offsets)
        letters = np.concatenate([[0], np.cumsum(_LETTER[self.data])])
        real = letters[ends] > letters[starts]  # numbers are not words
        self.starts, self.ends = starts[real], ends[real]
        self.first = np.searchsorted(self.starts, self.offsets)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        plain = _PLAIN[self.data]
        self.whole = span_hashes(plain, self.starts, self.ends)
        self.stems = [self.whole]
        for size in STEM_BYTES:
            long = self.ends - self.starts > size
            cut = span_hashes(plain, self.starts[long], self.starts[long] + size) + np.uint64(size)
            self.stems.append(np.zeros(len(self.whole), dtype=np.uint64))
            self.stems[-1][long] = cut

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Per text: the sum over its words."""
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[self.first])


_YOU = np.sort(_Words(pa.array(SECOND_PERSON)).whole)


def stem_counts(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each stem, and the number of toxic and of other texts that have it."""
    words = _Words(texts)
    pairs = np.unique(np.column_stack([np.tile(words.text.astype(np.uint64), len(words.stems)), np.concatenate(words.stems)]), axis=0)
    pairs = pairs[pairs[:, 1] > 0]
    stems, place = np.unique(pairs[:, 1], return_inverse=True)
    bad = np.bincount(place, toxic[pairs[:, 0].astype(np.int64)], minlength=len(stems)).astype(np.int64)
    return stems, bad, np.bincount(place, minlength=len(stems)) - bad


def features(texts: pa.Array, lexicon: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One row per text. ``lexicon`` is sorted; ``weights`` are whole numbers, so that sums do not depend on their order."""
    words = _Words(texts)
    weight = np.zeros(len(words.whole), dtype=np.int64)
    for stems in words.stems if len(lexicon) else ():
        place = np.minimum(np.searchsorted(lexicon, stems), len(lexicon) - 1)
        weight = np.maximum(weight, np.where(lexicon[place] == stems, weights[place], 0))
    hit = weight > 0
    you = np.flatnonzero(np.isin(words.whole, _YOU))
    near = np.zeros(len(hit), dtype=bool)
    if len(you):
        hits = np.flatnonzero(hit)
        for place in (np.searchsorted(you, hits) - 1, np.searchsorted(you, hits)):
            other = you[np.clip(place, 0, len(you) - 1)]
            near[hits] |= (abs(other - hits) <= NEAR) & (words.text[other] == words.text[hits])
    so_far = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    inside = lambda flags: (total := so_far(flags[words.data]))[words.ends] - total[words.starts]
    in_text = lambda flags: np.diff(so_far(flags[words.data])[words.offsets])
    size = words.ends - words.starts
    n, n_bytes, hits = np.maximum(np.diff(words.first), 1), np.maximum(np.diff(words.offsets), 1), words.count(hit)
    strongest = np.zeros(len(texts))
    np.maximum.at(strongest, words.text, weight)
    disguised = inside(_DISGUISE) > 0
    columns = [
        hits / n, np.log1p(hits), words.count(weight) / n, strongest, words.count(near) / np.maximum(hits, 1), words.count(near),
        np.diff(np.searchsorted(you, words.first)) / n, in_text(_UPPER) / n_bytes, words.count((inside(_UPPER) == size) & (size > 2)) / n,
        in_text(_LOUD) / n, in_text(_MARK) / n_bytes, words.count(disguised) / n,
    ]
    return np.column_stack(columns).astype(np.float64)


@dataclass
class ToxicityModel:
    lexicon: np.ndarray
    weights: np.ndarray
    trees: GBTClassificationModel | None = None
    curve: IsotonicRegressionModel | None = None

    def measured(self, documents: DataFrame) -> DataFrame:
        """``documents`` (``id``, ``text`` and others) with ``features`` in place of the text."""
        lexicon, weights = self.lexicon, self.weights

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    flat = pa.array(features(part.column("text"), lexicon, weights).ravel())
                    found = pa.FixedSizeListArray.from_arrays(flat, FEATURES).cast(pa.list_(pa.float64()))
                    yield part.drop_columns(["text"]).append_column("features", found)

        kept = documents.drop("text").schema
        rows = documents.mapInArrow(measure, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in kept)}, features array<double>")
        return rows.withColumn("features", array_to_vector("features"))

    def score(self, measured: DataFrame) -> DataFrame:
        """``measured`` with ``score``, the chance to be toxic; 0.5 for all if the model has seen one label only."""
        if not self.trees:
            return measured.withColumn("score", F.lit(0.5))
        voted = self.trees.transform(measured)
        if not self.curve:
            return voted.withColumn("score", vector_to_array("probability")[1])
        return self.curve.transform(voted.withColumn("vote", vector_to_array("rawPrediction")[1])).withColumnRenamed("curve", "score")


def learn_lexicon(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Stems of ``text`` that go with ``toxic``, sorted, with their weights; ``MAX_ENTRIES`` at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4_000_000):
                stems, bad, good = stem_counts(part.column("text"), part.column("toxic").to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([pa.array(stems.view(np.int64)), pa.array(bad), pa.array(good)], ["stem", "bad", "good"])

    all_bad, all_good = texts.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    counted = texts.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(count, "stem bigint, bad bigint, good bigint")
    counted = counted.groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    share = (F.col("bad") + F.col("good")) / (all_bad + all_good)
    part = lambda seen, size: F.when(F.col(seen) > 0, F.col(seen) * F.log(F.col(seen) / (size * share))).otherwise(0.0)
    ratio = (F.col("bad") + 0.5) / (all_bad + 1) * (all_good + 1) / (F.col("good") + 0.5)
    linked = counted.select("stem", (2 * (part("bad", all_bad) + part("good", all_good))).alias("g"), ratio.alias("ratio"))
    best = linked.where((F.col("g") >= MIN_G) & (F.col("ratio") >= MIN_RATIO)).orderBy(F.desc("g"), "stem").limit(MAX_ENTRIES).toArrow()
    stems = best["stem"].to_numpy().view(np.uint64)
    order = np.argsort(stems)
    return stems[order], np.round(10 * np.log(best["ratio"].to_numpy()[order])).astype(np.int64)


def train_toxicity(
    documents: DataFrame, labels: DataFrame, max_per_label: int = 3000, id_column: str = "doc_id", text_column: str = "text"
) -> ToxicityModel:
    """Train on at most ``max_per_label`` documents of each label, chosen by a hash of their id.

    ``labels`` has the id and ``toxic``, 1 or 0. Null labels, and ids without a
    document, don't count. A quarter of the documents is kept for calibration, in
    which each label weighs as much as it has documents among all labelled ones.
    """
    spark = documents.sparkSession
    known = labels.where(F.col("toxic").isin(0, 1)).select(F.col(id_column).alias("picked"), F.col("toxic").cast("double").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = F.xxhash64(F.lit("toxic"), F.col("picked"))
    chosen = [known.where(F.col("toxic") == k).orderBy(order, "picked").limit(max_per_label) for k in (0, 1)]
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    weight = F.when(F.col("toxic") == 1, max(1.0, sizes.get(1.0, 0) / max_per_label)).otherwise(max(1.0, sizes.get(0.0, 0) / max_per_label))
    rows = texts.join(chosen[0].union(chosen[1]), F.col("id") == F.col("picked"))
    rows = rows.select("text", "toxic", weight.alias("weight"), (F.abs(order) % 4 == 0).alias("calibrates"))
    folder = new_run_dir(spark, "toxicity")
    rows.write.parquet(f"{folder}/texts")
    rows = spark.read.parquet(f"{folder}/texts")
    seen = {tuple(r) for r in rows.select("calibrates", "toxic").distinct().collect()}
    calibrates = len(seen) == 4
    learning = rows.where("not calibrates") if calibrates else rows
    if len({toxic for _, toxic in seen}) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0, np.int64))
    model = ToxicityModel(*learn_lexicon(learning))
    model.measured(rows).write.parquet(f"{folder}/features")
    measured = spark.read.parquet(f"{folder}/features")
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=1)
    model.trees = trees.fit(measured.where("not calibrates") if calibrates else measured)
    if calibrates:
        votes = model.trees.transform(measured.where("calibrates")).withColumn("vote", vector_to_array("rawPrediction")[1])
        model.curve = IsotonicRegression(featuresCol="vote", labelCol="toxic", weightCol="weight", predictionCol="curve").fit(votes)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id and ``score``, the chance that its text is toxic.

    A null text counts as empty. Repeated rows are scored each, and other columns
    are ignored.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return model.score(model.measured(rows)).select(F.col("id").alias(id_column), "score")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from two thirds of the labels."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out)
    scored = score_toxicity(documents, train_toxicity(documents, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
