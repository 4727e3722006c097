"""Runs and hashes over many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from paddock.llm import textbytes


def test_runs_end_at_text_borders_also_around_empty_texts():
    texts = ["ab c", "", None, "d", "", "ef", " ", "g"]
    data, offsets = textbytes.utf8(pa.array(texts))
    starts, ends = textbytes.runs(data != 32, offsets)
    assert [bytes(data[a:b]).decode() for a, b in zip(starts, ends)] == ["ab", "c", "d", "ef", "g"]


def test_equal_spans_have_equal_hashes():
    data = np.frombuffer(b"word other word wor dword", dtype=np.uint8)
    starts, ends = textbytes.runs(data != 32, np.array([0, len(data)]))
    hashes = textbytes.span_hashes(data, starts, ends)
    assert hashes[0] == hashes[2] and len(set(hashes.tolist())) == 4


def test_slices_keep_every_row_and_a_long_text_alone():
    texts = ["a" * 10, None, "b" * 500, "", "c", "d" * 90]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    parts = [p.column("text").to_pylist() for p in textbytes.slices(batch, "text", 100)]
    assert sum(parts, []) == texts and ["b" * 500, ""] not in parts and len(parts) >= 3
