"""Benchmark leaks against a search for every window in every document."""

from __future__ import annotations

import random
import re

from paddock.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _brute(docs, items, window=10):
    for doc, text in docs:
        words, hit, found = _words(text), set(), set()
        for item, passage in items:
            own = _words(passage)
            size = min(window, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= {str(item)} if item is not None else set()
        yield doc, len(words), len(hit), sorted(found)


def _compare(spark, docs, items):
    documents = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id BIGINT, text STRING, stretch STRING")
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id BIGINT, text STRING, window STRING")
    got = sorted(map(tuple, decontamination.find_leaks(documents, benchmark).collect()), key=repr)
    assert got == sorted(_brute(docs, items), key=repr)


def test_random_texts_over_few_words(spark):
    random.seed(11)
    make = lambda n: " ".join(random.choices(["the", "Of", "x1", "é", "und,", "so"], k=n))
    items = [(i, make(random.randint(1, 14))) for i in range(40)] + [(40, None), (41, "?!"), (3, make(12))]
    docs = [(i, make(random.randint(0, 400))) for i in range(30)]
    # Whole items inside documents, at their edges, twice, and across two documents.
    docs += [(30, items[5][1]), (31, f"{items[7][1]} {items[7][1]}"), (32, None), (33, ""), (34, "..."), (30, items[5][1])]
    _compare(spark, docs, items)


def test_only_long_items(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    items = [(1, passage), (2, passage), (None, "a b c d e f g h i j k")]
    docs = [(1, f"ZERO {passage.upper()}! more"), (2, passage.replace("six", "6")), (3, "a b c d e f g h i j"), (4, passage[:45])]
    _compare(spark, docs, items)


def test_empty_tables(spark):
    _compare(spark, [(1, "some words")], [])
    _compare(spark, [], [(1, "some words")])
