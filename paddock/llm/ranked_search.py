"""The documents that match each search item best, found exactly by dual-tree search.

A score sums, over an item's terms, the term's rarity times how much of the document
it makes up. So it is a product of two vectors without negative parts, and a group of
vectors is bounded by its largest value in every coordinate. Items are grouped once;
each task groups its documents, alike ones together. If the bound of two groups is
below the weakest score that any of these items still has among its best, none of the
pairs is looked at; otherwise the groups are opened. A first search among few documents
gives every task a score to beat from the start.

Items are a stated set of queries. They are searched in blocks of bounded size, each
against all documents; the documents are never sent anywhere whole.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.textbytes import runs, slices, span_hashes, utf8
from paddock.session import new_run_dir

#: Terms are runs of digits, letters and all characters beyond ASCII.
_IN_TERM = np.zeros(256, dtype=bool)
_IN_TERM[np.r_[48:58, 65:91, 97:123, 128:256]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Items times different terms of one block, so that a task's table of items stays below 64 MB.
BLOCK_CELLS = 8_000_000
#: Documents of a leaf, leaves of an inner node, and term counts that a task holds at once.
LEAF, BRANCH, HELD_COUNTS = 128, 8, 2_000_000
#: Items of one group.
ITEM_GROUP = 16
#: Documents of the first search.
SEED_DOCUMENTS = 4000


@dataclass
class Block:
    """Some items: ids, and how often each has each of the block's terms (sorted by their hashes)."""

    ids: list
    terms: np.ndarray
    items: np.ndarray
    places: np.ndarray
    times: np.ndarray


def _hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and where each text's terms begin."""
    raw, offsets = utf8(texts)
    data = _LOWER[raw]
    starts, ends = runs(_IN_TERM[data], offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def item_blocks(items: Iterator[tuple[object, str]]) -> Iterator[Block]:
    """Cut items into blocks with at most ``BLOCK_CELLS`` cells, or one item."""
    held: list[tuple[object, Counter]] = []
    known: set[int] = set()
    for name, text in items:
        counts = Counter(_hashes(pa.array([text], pa.string()))[0].tolist())
        if held and (len(held) + 1) * len(known | counts.keys()) > BLOCK_CELLS:
            yield _block(held)
            held, known = [], set()
        if counts:
            held.append((name, counts))
            known |= counts.keys()
    if held:
        yield _block(held)


def _block(held: list[tuple[object, Counter]]) -> Block:
    # Items of one language have the same word most often; side by side, they make tight groups.
    held = sorted(held, key=lambda item: max((n, term) for term, n in item[1].items())[::-1])
    terms = np.unique(np.array([t for _, counts in held for t in counts], dtype=np.uint64))
    items = np.repeat(np.arange(len(held)), [len(counts) for _, counts in held])
    places = np.searchsorted(terms, np.array([t for _, counts in held for t in counts], dtype=np.uint64))
    return Block([name for name, _ in held], terms, items, places, np.array([n for _, counts in held for n in counts.values()]))


def term_counts(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """Per document: its ``id``, its number of terms ``n``, and which of ``terms`` it has how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, where = _hashes(part.column("text"))
                place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = terms[place] == hashes
                text = np.repeat(np.arange(part.num_rows), np.diff(where))
                pairs, times = np.unique(text[known] * len(terms) + place[known], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(part.num_rows + 1) * len(terms)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (pairs % len(terms), times)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(where), pa.int64()), *lists], ["id", "n", "terms", "times"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(count, f"id {kind}, n bigint, terms array<int>, times array<int>")


class Search:
    """One task's search: the item tree, the best documents so far, and the scores to beat."""

    def __init__(self, block: Block, rarity: np.ndarray, documents: int, length: int, k: int, floor: np.ndarray):
        weights = rarity[block.places] * block.times
        most = np.bincount(block.items, weights).max() * 1e6  # a term makes up less than a million of its document
        self.weights = np.zeros((len(block.terms), len(block.ids)), dtype=np.float64 if most < 2**53 else np.int64)
        self.weights[block.places, block.items] = weights
        self.groups = np.maximum.reduceat(self.weights, np.arange(0, len(block.ids), ITEM_GROUP), axis=1)
        self.documents, self.length, self.k = documents, length, k
        self.floor = np.maximum(floor, 1)
        self.best: list[list[tuple]] = [[] for _ in block.ids]

    def parts(self, n: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How much each term makes up of its document, which has ``n`` terms."""
        return 1_000_000_000 * times // (1000 * times + 12 * (75 + 25 * n * self.documents // self.length))

    def add(self, ids: np.ndarray, n: np.ndarray, where: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        """Search documents, whose terms lie one after another and begin at ``where``."""
        size = np.diff(where)
        parts = self.parts(np.repeat(n, size), times)
        # Alike documents side by side: by the word that they have most often, then by length.
        heaviest = terms[np.lexsort((parts, np.repeat(np.arange(len(ids)), size)))[where[1:] - 1]]
        order = np.lexsort((-n, heaviest))
        step = LEAF * BRANCH
        for first in range(0, len(order), step):
            leaves = [order[a : a + LEAF] for a in range(first, min(first + step, len(order)), LEAF)]
            entries = [np.concatenate([np.arange(where[d], where[d + 1]) for d in leaf]) for leaf in leaves]
            inner = np.concatenate(entries)
            seen, bound = self._largest(terms[inner], parts[inner])
            weakest = np.minimum.reduceat(self.floor, np.arange(0, len(self.floor), ITEM_GROUP))
            open_groups = bound @ self.groups[seen] >= weakest
            items = np.flatnonzero(np.repeat(open_groups, ITEM_GROUP)[: len(self.floor)])
            for leaf, entry in zip(leaves, entries) if len(items) else ():
                seen, bound = self._largest(terms[entry], parts[entry])
                weights = self.weights[np.ix_(seen, items)]
                near = bound @ weights >= self.floor[items]
                if near.any():
                    table = np.zeros((len(leaf), len(seen)), dtype=weights.dtype)
                    table[np.repeat(np.arange(len(leaf)), size[leaf]), np.searchsorted(seen, terms[entry])] = parts[entry]
                    self._keep(ids[leaf], items[near], table @ weights[:, near])

    def _largest(self, terms: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The different terms, and each one's largest part."""
        largest = np.zeros(len(self.weights), dtype=self.weights.dtype)
        np.maximum.at(largest, terms, parts.astype(largest.dtype))
        seen = np.flatnonzero(largest)
        return seen, largest[seen]

    def _keep(self, ids: np.ndarray, items: np.ndarray, scores: np.ndarray) -> None:
        for item, column in zip(items, scores.T):
            good = np.flatnonzero(column >= self.floor[item])
            if len(good):
                best = self.best[item]
                best += zip((-column[good]).astype(np.int64).tolist(), ids[good].tolist())
                if len(best) >= self.k:
                    best.sort(key=lambda pair: (pair[0], pair[1] is None, pair[1]))
                    del best[self.k :]
                    self.floor[item] = max(self.floor[item], -best[-1][0])


def _searched(counted: DataFrame, block: Block, rarity: np.ndarray, documents: int, length: int, k: int, floor: np.ndarray) -> DataFrame:
    """Each task's best documents per item: ``item`` (its place in the block), ``id`` and ``score``."""
    kind = counted.schema["id"].dataType

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = Search(block, rarity, documents, length, k, floor.copy())
        held, size, id_type = [], 0, None

        def work() -> None:
            table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            terms, times = table.column("terms"), table.column("times")
            ids = np.empty(table.num_rows, dtype=object)
            ids[:] = table.column("id").to_pylist()
            state.add(
                ids, table.column("n").to_numpy(), terms.offsets.to_numpy().astype(np.int64) - terms.offsets[0].as_py(),
                terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64),
            )
            held.clear()

        for batch in batches:
            id_type = batch.schema.field("id").type
            if batch.num_rows:
                held.append(batch)
                size += len(batch.column("terms").flatten())
            if size > HELD_COUNTS:
                work()
                size = 0
        if held:
            work()
        found = [(item, name, -score) for item, best in enumerate(state.best) for score, name in best]
        if found:
            items, names, scores = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.int32()), pa.array(names, id_type), pa.array(scores, pa.int64())], ["item", "id", "score"])

    return counted.mapInArrow(search, f"item int, id {kind.simpleString()}, score bigint")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(documents: DataFrame, block: Block, k: int) -> DataFrame:
    spark = documents.sparkSession
    folder = new_run_dir(spark, "terms")
    term_counts(documents, block.terms).where("n > 0").write.parquet(folder)
    counted = spark.read.parquet(folder)
    n_documents, length = counted.agg(F.count("*"), F.sum("n")).first()
    held_by = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # one row per term of the block at most
    holders = np.zeros(len(block.terms), dtype=np.int64)
    holders[held_by["term"].to_numpy()] = held_by["count"].to_numpy()
    rarity = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holders], dtype=np.int64)
    matched = counted.where("size(terms) > 0")
    args = (block, rarity, n_documents, max(1, length or 0), k)
    floor = np.zeros(len(block.ids), dtype=np.int64)
    # Only hashes are sorted to choose the first documents.
    order = F.xxhash64("id", "n")
    last = matched.select(order.alias("order")).orderBy("order").limit(SEED_DOCUMENTS).agg(F.max("order")).first()[0]
    weakest = _best(_searched(matched.where(order <= F.lit(last)), *args, floor), k).where(F.col("rank") == k).toArrow()
    floor[weakest["item"].to_numpy()] = weakest["score"].to_numpy()
    return _best(_searched(matched, *args, floor), k)


def rank_documents(
    documents: DataFrame, items: DataFrame, k: int = 20,
    id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """Each item's ``k`` best documents: the item's id, ``rank`` from 1, the document's id and ``score``.

    Terms are lower-cased (A to Z only) and repeats in an item count again. Equal
    scores rank by document id, and documents that share no term with an item are not
    listed. A null or empty text has no terms. Repeated rows, of items as of documents,
    are ranked each; other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    wanted = items.where(F.col(item_text_column).isNotNull()).select(item_column, item_text_column)
    name = items.schema[item_column].dataType.simpleString()
    ranked = spark.createDataFrame([], f"name {name}, rank int, id {rows.schema['id'].dataType.simpleString()}, score bigint")
    for block in item_blocks(map(tuple, wanted.toLocalIterator())):
        names = spark.createDataFrame(list(enumerate(block.ids)), f"item int, name {name}")
        ranked = ranked.union(_search_block(rows, block, k).join(F.broadcast(names), "item").select("name", "rank", "id", "score"))
    return ranked.select(F.col("name").alias(item_column), "rank", F.col("id").alias(id_column), "score")


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
