"""Token counts of whole documents under a sentencepiece vocabulary.

No piece of such a vocabulary continues across the start of a word: a space
can only begin a piece. A text therefore splits into pre-tokens (a word with
the spaces before it) that are encoded independently, and its token count is
the sum of theirs. Each task splits its documents, has the library count the
pieces of every distinct pre-token once, and sums the counts by the documents'
pre-token frequencies. The known counts are kept per task: sharing them between
tasks would shuffle every (document, pre-token) pair, several times the size of
the corpus, to save encoding short strings again.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.textbytes import slices

#: A word with the spaces before it; the last one also takes those that end the text.
PRE_TOKEN = re.compile(r" *[^ ]+(?: +\Z)?")
#: What a task remembers at most: so many pre-tokens, none of them longer. Writing without spaces makes whole texts one pre-token.
MAX_KNOWN = 400_000
MAX_KNOWN_CHARS = 60


class PieceCounter:
    """Counts the pieces of texts, remembering those of recent pre-tokens."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        inner = [p for p in map(self.processor.id_to_piece, range(len(self.processor))) if "▁" in p.lstrip("▁")]
        if inner:
            raise ValueError(f"pieces such as {inner[0]!r} cross the start of a word")
        self.known: dict[str, int] = {}

    def learn(self, pre_tokens: set[str]) -> list[str]:
        """Have the library count each pre-token that is not known yet; returns the new ones too long to be remembered."""
        new = [p for p in pre_tokens if p not in self.known]
        if len(self.known) + len(new) > MAX_KNOWN:
            self.known = {}
            new = list(pre_tokens)
        # The library puts a space of its own before a text, so the first one is left out.
        for first in range(0, len(new), 20_000):
            part = new[first : first + 20_000]
            self.known.update(zip(part, map(len, self.processor.encode([p[1:] for p in part], num_threads=1))))
        return [p for p in new if len(p) > MAX_KNOWN_CHARS]

    def counts(self, texts: list[str]) -> list[int]:
        # The library writes a space as this sign, so a text's own signs are spaces to it.
        split = [PRE_TOKEN.findall(" " + t.replace("▁", " ")) if t else [] for t in texts]
        long = self.learn(set().union(*split))
        known = self.known
        out = []
        for text, pre_tokens in zip(texts, split):
            if text and not pre_tokens:  # spaces only
                out.append(len(self.processor.encode(text)))
            elif len(pre_tokens) < 2_000:
                out.append(sum(map(known.__getitem__, pre_tokens)))
            else:
                out.append(sum(known[p] * n for p, n in Counter(pre_tokens).items()))
        for pre_token in long:
            del known[pre_token]
        return out


def count_tokens(
    documents: DataFrame, model: bytes, max_tokens: int = 4096, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per input row: its id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``model`` is the content of a sentencepiece model file; special strings in
    a text are ordinary text. A null or empty text has no bytes and no tokens.
    Repeated rows are counted each, and other columns are ignored.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(counter.counts(texts), pa.int64())], ["id", "n_tokens"]
                ).append_column("n_bytes", pa.array([len((t or "").encode()) for t in texts], pa.int64()))

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"id {kind}, n_tokens bigint, n_bytes bigint").select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds a 4,096-token context."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), file.read())
