"""Byte-level BPE: whole documents to token ids and back.

A text is split into pre-tokens, which are encoded independently. Most are
vocabulary entries themselves: a minimal perfect hash over the vocabulary finds
those, many at once. The rest start as single bytes, linked to their neighbours,
and a heap yields the pair of the lowest rank to merge next. Encodings of
recent pre-tokens are remembered per Python worker.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.textbytes import mix, slices, span_hashes

#: How the vocabulary's training split texts: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_KNOWN = 600_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _hashes(keys: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(k) for k in keys])
    return span_hashes(np.frombuffer(b"".join(keys), dtype=np.uint8), np.concatenate([[0], ends[:-1]]).astype(np.int64), ends)


class PerfectHash:
    """Numbers a fixed set of byte strings from 0 to n - 1 without gaps.

    Each level has twice as many slots as keys are left. A key that is alone in
    its slot stays there; the others go on to the next level. A key's number is
    the count of taken slots before its own.
    """

    def __init__(self, keys: list[bytes]):
        hashes = _hashes(keys)
        left, before = np.arange(len(keys)), 0
        self.keys = [b""] * len(keys)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(left):
            slot = self._slots(hashes[left], len(self.levels), 2 * len(left) + 1)
            taken = np.bincount(slot, minlength=2 * len(left) + 1) == 1
            number = before + np.cumsum(taken) - taken
            self.levels.append((taken, number))
            for key, at in zip(left[taken[slot]], number[slot[taken[slot]]]):
                self.keys[at] = keys[key]
            before += int(taken.sum())
            left = left[~taken[slot]]

    @staticmethod
    def _slots(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(hashes + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def find(self, strings: list[bytes]) -> list[int]:
        """The number of each string, or -1 for those outside the set."""
        hashes = _hashes(strings)
        out, left = np.full(len(strings), -1), np.arange(len(strings))
        for level, (taken, number) in enumerate(self.levels):
            slot = self._slots(hashes[left], level, len(taken))
            out[left[taken[slot]]] = number[slot[taken[slot]]]
            left = left[~taken[slot]]
        keys = self.keys
        return [n if n >= 0 and keys[n] == s else -1 for n, s in zip(out.tolist(), strings)]


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a byte string, by merging neighbours in the order of their rank."""
    n, get = len(piece), ranks.get
    end = list(range(1, n + 1))  # end[i]: where the part that begins at i ends; 0 once it is merged away
    before = list(range(-1, n))
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := get(piece[i : i + 2])) is not None]
    heapify(heap)
    while heap:
        _, i, stop = heappop(heap)
        middle = end[i]
        if not middle or middle >= stop or end[middle] != stop:
            continue  # one of the two parts has changed since
        end[i], end[middle], before[stop] = stop, 0, i
        if stop < n and (rank := get(piece[i : end[stop]])) is not None:
            heappush(heap, (rank, i, end[stop]))
        if i and (rank := get(piece[before[i] : stop])) is not None:
            heappush(heap, (rank, before[i], stop))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i : end[i]]])
        i = end[i]
    return out


class ByteBpe:
    """Encodes texts to comma-joined ids and decodes those."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self.split = regex.compile(SPLIT_PATTERN).findall
        self.ranks = ranks
        self.whole = PerfectHash(list(ranks))
        self.names = [str(ranks[k]) for k in self.whole.keys]
        self.bytes_of = {str(rank): token for token, rank in ranks.items()}
        self.known: dict[str, str] = {}

    def learn(self, pieces: set[str]) -> None:
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > MAX_KNOWN:
            self.known.clear()
            new = list(pieces)
        strings = [p.encode() for p in new]
        for piece, string, number in zip(new, strings, self.whole.find(strings) if new else []):
            self.known[piece] = self.names[number] if number >= 0 else ",".join(map(str, merge(string, self.ranks)))

    def encode(self, texts: list[str]) -> list[str]:
        """The ids of each text, joined by commas."""
        pieces = [self.split(t) for t in texts]
        self.learn(set().union(*pieces))
        return [",".join(map(self.known.__getitem__, p)) for p in pieces]

    def decode(self, ids: str) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.split(","))) if ids else b""


_coders: dict[str, ByteBpe] = {}


def _coder(shared) -> ByteBpe:
    """This Python worker's coder, kept from task to task with what it remembers."""
    ranks, key = shared.value
    if key not in _coders:
        _coders.clear()
        _coders[key] = ByteBpe(ranks)
    return _coders[key]


def _share(df: DataFrame, ranks: dict[bytes, int]):
    key = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    return df.sparkSession.sparkContext.broadcast((ranks, key))


def encode_documents(
    documents: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per input row: its id and ``ids``, the text's token ids as an array.

    ``ranks`` is a vocabulary of fixed size, as ``read_ranks`` gives it. Special
    strings in a text are ordinary text. A null or empty text has no ids,
    repeated rows are encoded each, and other columns are ignored.
    """
    shared = _share(documents, ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = coder.encode([t or "" for t in part.column("text").to_pylist()])
                lists = [np.fromstring(x, dtype=np.int32, sep=",") for x in ids]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(lists, pa.list_(pa.int32()))], ["id", "ids"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id") -> DataFrame:
    """One row per row of ``encode_documents``: its id and the ``text`` that its ids spell."""
    shared = _share(encoded, ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared)
        for batch in batches:
            texts = [coder.decode(",".join(map(str, ids or []))).decode("utf-8", "replace") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    rows = encoded.select(F.col(id_column).alias("id"), "ids")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, text string").withColumnRenamed("id", id_column)


def encoding_digests(
    documents: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """A round trip per document: ``n_tokens`` and digests of its ids and of the bytes they decode to.

    The same encoding as ``encode_documents``, for checking a corpus without
    storing it: ``ids_sha256`` is over the decimal ids joined by commas.
    """
    shared = _share(documents, ranks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared)
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            for part in slices(batch, "text"):
                ids = coder.encode([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array([x.count(",") + 1 if x else 0 for x in ids], pa.int64()),
                        pa.array([sha(x.encode()) for x in ids]),
                        pa.array([sha(coder.decode(x)) for x in ids]),
                    ],
                    ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(digest, f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("id", id_column)


def multilingual_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """The multilingual vocabulary in ``tokenizer_dir`` (default: the TOKENIZER_DIR variable)."""
    return read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def document_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with the multilingual vocabulary and decode it again."""
    return encoding_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), multilingual_ranks())
