"""Raw documents to token ids for training a language model, in five stages.

Each stage gets all rows that the one before it kept. ``run`` writes every stage's
result as Parquet and reads it again for the next one, so a lost executor or a
restart costs one stage at most, and each result can be looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import byte_bpe, decontamination, near_duplicates, pii, quality_rules
from paddock.session import new_run_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out what the quality rules reject: repetitive, very short or unusual texts."""
    whole = docs.select(F.struct("*").alias("document"), "text", "lang")
    return quality_rules.judge_quality(whole, id_column="document").where("kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    classes = near_duplicates.near_duplicate_classes(docs)
    return docs.join(classes.where("doc_id != class_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat a passage of the benchmark."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by marks such as ``<EMAIL>``."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids under the multilingual byte-level vocabulary."""
    encoded = byte_bpe.encode_documents(docs, byte_bpe.multilingual_ranks())
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality_rules", keep_good_text),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; the result has ``doc_id``, ``n_tokens`` and ``ids``."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
