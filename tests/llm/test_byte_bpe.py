"""Byte-level BPE against the tiktoken library, and back to text."""

from __future__ import annotations

import hashlib
import random

import pytest

from paddock.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.multilingual_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    import tiktoken

    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _odd_texts():
    random.seed(7)
    signs = [chr(i) for i in range(0x3000) if not 0xD800 <= i < 0xE000] + list(" \n\t'") * 300
    made = ["".join(random.choices(signs, k=30)) for _ in range(400)]
    return [None, "", " ", "<|endoftext|>", "a" * 4000, " \n " * 500, "it's 12,000!", "it's 12,000!", *made]


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, library):
    texts = _odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, ids STRING")
    encoded = byte_bpe.encode_documents(docs, ranks)
    got = {r.doc_id: r.ids for r in encoded.collect()}
    back = {r.doc_id: r.text for r in byte_bpe.decode_documents(encoded, ranks).collect()}
    digests = {r.doc_id: r for r in byte_bpe.encoding_digests(docs, ranks).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert got[i] == ids and back[i] == (text or "")
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_the_hash_numbers_every_key_once(ranks):
    keys = list(ranks)
    table = byte_bpe.PerfectHash(keys)
    assert sorted(table.find(keys)) == list(range(len(keys)))
    assert table.find([b"no such token", b"\x00\x01\x02"]) == [-1, -1]


def test_an_empty_table_gives_no_rows(spark, ranks):
    assert byte_bpe.encode_documents(spark.createDataFrame([], "doc_id BIGINT, text STRING"), ranks).collect() == []
