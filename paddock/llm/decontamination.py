"""Benchmark passages in training documents, found by a prefix-filtered set join.

A benchmark item leaks where a document repeats one of its windows (ten
consecutive words) word for word. Each window is a set of shingles, shorter
word runs. The join works in these steps:

1. Every document is read once. Stretches of words whose shingles may occur in
   the benchmark (a bitmap of fixed size tells, with some false alarms) are kept
   as text; equal stretches of many documents are then handled once.
2. Shingles are ordered by how often they occur in the corpus. A window can
   only be contained in a stretch that has all of its shingles, so its rarest
   one is the prefix to join on.
3. The place of that shingle fixes where the window would begin; windows that
   would not fit into the stretch are dropped (positional and length bounds).
4. What remains is verified word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.textbytes import runs, slices, span_hashes, utf8, window_hashes
from paddock.session import shared_dir

SHINGLE_WORDS = 5
#: Size of the shingle bitmap, 2 MB whatever the benchmark's size.
BITMAP_BITS = 24

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


class Words:
    """The words of a slice of texts: letters, digits and all non-ASCII characters."""

    def __init__(self, texts: pa.Array):
        raw, self.offsets = utf8(texts)
        self.data = _LOWER[raw]
        self.starts, self.ends = runs(_IN_WORD[self.data], self.offsets)
        self.hashes = span_hashes(self.data, self.starts, self.ends)
        #: Index of each text's first word, and the number of all words at the end.
        self.first = np.searchsorted(self.starts, self.offsets)

    def text(self, first: int, last: int) -> str:
        data = self.data[self.starts[first] : self.ends[last - 1]].tobytes()
        shift = self.starts[first]
        places = zip(self.starts[first:last] - shift, self.ends[first:last] - shift)
        return b" ".join([data[a:b] for a, b in places]).decode()


def _bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _windows(items: DataFrame, window: int) -> DataFrame:
    """Each item's distinct windows: ``item``, ``window`` text, ``size``, shingle size and bits."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, rows = Words(part.column("text")), []
                for item, a, b in zip(part.column("item").to_pylist(), words.first, words.first[1:]):
                    size = min(window, b - a)
                    short = min(SHINGLE_WORDS, size)
                    if size:
                        bits = _bits(window_hashes(words.hashes[a:b], short))
                        for k in range(b - a - size + 1):
                            found = bits[k : k + size - short + 1].tolist()
                            rows.append((item, words.text(a + k, a + k + size), size, short, found))
                names = ["item", "window", "size", "short", "bits"]
                kinds = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names
                )

    return items.mapInArrow(cut, "item string, window string, size int, short int, bits array<bigint>").distinct()


def _bitmap(windows: DataFrame) -> bytes:
    """The benchmark's shingle bits, put together by Spark in pieces of 4 KB."""
    pieces = (
        windows.select(F.explode("bits").alias("bit"))
        .select((F.col("bit") + 1).alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("piece"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    )
    bitmap = bytearray((1 << BITMAP_BITS) // 8)
    for row in pieces.toLocalIterator():
        at = (row.piece - 1) * len(row.bits)
        bitmap[at : at + len(row.bits)] = row.bits
    return bytes(bitmap)


def _stretches(documents: DataFrame, bitmap, sizes: list[int]) -> DataFrame:
    """Per document: ``n_words`` and the stretches of words that may be the benchmark's."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(np.frombuffer(bitmap.value, dtype=np.uint8), bitorder="little").view(bool)
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"))
                n = len(words.starts)
                change = np.zeros(n + 1, dtype=np.int64)
                for size in sizes:
                    at = np.flatnonzero(known[_bits(window_hashes(words.hashes, size))])
                    at = at[np.searchsorted(words.first, at, "right") == np.searchsorted(words.first, at + size - 1, "right")]
                    np.add.at(change, at, 1)
                    np.add.at(change, at + size, -1)
                starts, ends = runs(np.cumsum(change[:n]) > 0, words.first)
                found: list[list[str]] = [[] for _ in range(part.num_rows)]
                for row, a, b in zip(np.searchsorted(words.first, starts, "right") - 1, starts, ends):
                    found[row].append(words.text(a, b))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(words.first), pa.int64()), pa.array(found, pa.list_(pa.string()))],
                    ["id", "n_words", "stretches"],
                )

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(scan, f"id {kind}, n_words bigint, stretches array<string>")


def _shingles(words, size):
    """Column: every run of ``size`` words of an array of words, as text."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda k: F.array_join(F.slice(words, k, size), " "))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """One row per document with the benchmark items it repeats.

    Columns: the id, ``n_words``, ``n_hit`` (words inside a repeated window) and
    ``items`` (their ids as sorted strings). An item shorter than ``window``
    words is one window; an item or document without words (null, empty, only
    punctuation) matches nothing. Repeated rows give a row each, repeated items
    count once, an item without an id marks words but is not listed, and other
    columns of both tables are ignored. An empty benchmark leaves all clean.
    """
    shared_dir(documents.sparkSession)
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).alias("text"))
    windows = _windows(items, window).checkpoint()
    sizes = sorted(r.short for r in windows.select("short").distinct().collect())
    bitmap = documents.sparkSession.sparkContext.broadcast(_bitmap(windows))
    docs = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    scanned = _stretches(docs, bitmap, sizes).withColumn("row", F.monotonically_increasing_id()).checkpoint()

    placed = scanned.select("row", F.explode("stretches").alias("stretch"))
    stretches = placed.groupBy("stretch").count().withColumn("words", F.split("stretch", " "))
    parts = [
        stretches.where(F.size("words") >= size).select(
            "stretch", "words", "count", F.posexplode(_shingles(F.col("words"), size)).alias("at", "shingle")
        )
        for size in sizes
    ]
    found = windows.select("item", F.lit(None).cast("string").alias("stretch"), F.lit(0).alias("hit")).limit(0)
    if parts:
        shingles = parts[0]
        for part in parts[1:]:
            shingles = shingles.unionByName(part)
        rarity = shingles.groupBy("shingle").agg(F.sum("count").alias("seen"))
        distinct = windows.select("window", "size", "short").distinct()
        prefixes = (
            distinct.select("window", "size", F.posexplode(_shingles(F.split("window", " "), F.col("short"))).alias("from", "shingle"))
            .join(rarity, "shingle", "left")
            .groupBy("window", "size")
            .agg(F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "shingle", "from")).alias("rarest"))
            .where("rarest.seen > 0")
            .select("window", "size", "rarest.shingle", "rarest.from")
        )
        begin = F.col("at") - F.col("from")
        contained = (
            shingles.join(prefixes, "shingle")
            .where((begin >= 0) & (begin + F.col("size") <= F.size("words")))
            .where(F.array_join(F.slice("words", begin + 1, F.col("size")), " ") == F.col("window"))
            .select("stretch", "window", begin.alias("begin"), "size")
        )
        found = contained.join(windows.select("window", "item"), "window")
    place = F.explode(F.sequence("begin", F.col("begin") + F.col("size") - 1)) if parts else F.col("hit")
    hits = found.select("stretch", "item", place.alias("word")).groupBy("stretch").agg(
        F.count_distinct("word").alias("hit"), F.collect_set("item").alias("items")
    )
    leaks = placed.join(hits, "stretch").groupBy("row").agg(
        F.sum("hit").alias("hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")
    )
    return scanned.join(leaks, "row", "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat benchmark passages, how many words, and of which items."""
    found = find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
