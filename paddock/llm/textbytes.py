"""Arrow text columns as flat UTF-8 bytes, and hashes of many words at once.

The operators that run in Python get their rows as Arrow batches. A batch's
texts lie one after another in one buffer, so word boundaries, word hashes and
hashes of word runs are worked out for all of them with a few numpy calls.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd, so that it has an inverse modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows that hold ``max_bytes`` of text, or one row, at most."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        before = size[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(size, before + max_bytes, side="right")))
        yield batch.slice(first, last - first)
        first = last


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each text; a null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or not texts.buffers()[2]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true bytes; a run never crosses into the next text."""
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    edges = np.unique(offsets[1:-1][offsets[1:-1] < len(inside)])
    crossing = edges[before[edges] & inside[edges]]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.flatnonzero(~inside[1:] & inside[:-1]) + 1
    ends = np.concatenate([after, crossing, [len(inside)] if len(inside) and inside[-1] else []]).astype(np.int64)
    ends.sort()
    return starts, ends


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(n, base, dtype=np.uint64)
        steps[:1] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, from one running sum over ``data``."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", _BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power("down", _INVERSE, len(data) + 1)[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words, in their order."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * _BASE + words[k : k + n]
    return mix(out)
