"""Ranked search against scoring every pair in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from sparkcheck import data_dir

from paddock.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def plain_ranking(documents, items, k=20):
    terms = lambda text: Counter(TERM.findall((text or "").translate(UPPER)))
    docs = {i: terms(text) for i, text in documents}
    docs = {i: counts for i, counts in docs.items() if counts}
    size, length = len(docs), sum(sum(c.values()) for c in docs.values())
    holders = Counter(t for counts in docs.values() for t in counts)
    rarity = {t: math.floor(1000 * math.log((2 * size + 2) / (2 * n + 1))) for t, n in holders.items()}
    out = []
    for item, text in items:
        found = []
        for i, counts in docs.items():
            m = 75 + 25 * sum(counts.values()) * size // length
            score = sum(q * rarity[t] * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t, q in terms(text).items() if t in counts)
            found += [(-score, i)] if score else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1)]
    return out


def _ranked(spark, documents, items, k=20):
    docs = spark.createDataFrame([(*d, 0.5) for d in documents], "doc_id BIGINT, text STRING, score DOUBLE").repartition(5)
    queries = spark.createDataFrame([(*i, 1) for i in items], "item_id BIGINT, text STRING, rank INT")
    return sorted(map(tuple, ranked_search.rank_documents(docs, queries, k).collect()))


@pytest.mark.parametrize("cells", [8_000_000, 400])
def test_ranking_equals_scoring_every_pair(spark, monkeypatch, cells):
    for name, value in {"BLOCK_CELLS": cells, "LEAF": 4, "BRANCH": 2, "ITEM_GROUP": 3, "HELD_COUNTS": 300, "SEED_DOCUMENTS": 30}.items():
        monkeypatch.setattr(ranked_search, name, value)
    random.seed(7)
    words = ["The", "the", "and", "être", "日本", "7", "x", *(f"w{i}" for i in range(60))]
    text = lambda most: random.choice([" ", "-", "\n", "'"]).join(random.choice(words[random.randint(0, 50) :]) for _ in range(random.randint(1, most)))
    documents = [(i, text(60)) for i in range(300)] + [(900, None), (901, ""), (902, "?!"), (903, "the " * 5000)]
    documents += [(1000 + i, documents[0][1]) for i in range(30)]  # ties
    items = [(i, text(25)) for i in range(20)] + [(50, documents[0][1]), (51, None), (52, "unknown"), (53, "")]
    assert _ranked(spark, documents, items, 7) == sorted(plain_ranking(documents, items, 7))


def test_ranking_of_the_test_corpus(spark):
    root = data_dir("sf0.01")
    rows = lambda name, *columns: list(map(tuple, spark.read.parquet(f"{root}/{name}.parquet").select(*columns).collect()))
    want = plain_ranking(rows("documents", "doc_id", "text"), rows("benchmark", "item_id", "text"))
    assert sorted(map(tuple, ranked_search.best_documents(spark, root).collect())) == sorted(want)


def test_empty_tables(spark):
    assert _ranked(spark, [], [(1, "a")]) == [] and _ranked(spark, [(1, "a")], []) == [] and _ranked(spark, [(1, None)], [(1, "a")]) == []
