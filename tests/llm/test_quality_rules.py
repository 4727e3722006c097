"""Quality counts against plain Python, and the divergence verdict."""

from __future__ import annotations

import random
import re
from collections import Counter

from paddock.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        repeated |= set(range(i, i + 5)) if count[window] > 1 else set()
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n = len(words)
    failed = n < 10 or 100 * len(repeated) > 20 * n
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_equal_plain_python(spark):
    random.seed(2)
    make = lambda n, kinds: "".join(random.choice(["aé", "b", "c#", "日本", "e|f"][:kinds]) + random.choice([" ", "  ", "\n", "\t", " "]) for _ in range(n))
    texts = [None, "", " ", "\n\n", "one", "a b c d e a b c d e", "x " * 4000, "x " * 4000]
    texts += [make(random.randint(1, 60), random.randint(1, 5)) for _ in range(150)]
    rows = [(i, t, random.choice(["en", None, "xx"]), 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, n_words INT")
    got = {r.doc_id: tuple(r)[1:7] for r in quality_rules.judge_quality(docs).collect()}
    assert got == {i: _counts(t) for i, t in enumerate(texts)}


def test_unusual_texts_are_rejected_and_usual_ones_kept(spark):
    random.seed(4)
    rare = lambda: "".join(random.choices("abcdefghijklmnop", k=7))
    usual = lambda: " ".join(random.choice(["the", "of", "and", "to", rare(), rare()]) for _ in range(120)) + "."
    shout = lambda: " ".join(rare().upper() + "!!" for _ in range(120))
    texts = [usual() for _ in range(60)] + [shout() for _ in range(3)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, lang STRING")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs).collect()}
    assert kept == {i: i < 60 for i in range(63)}


def test_texts_without_their_languages_common_words_are_rejected(spark):
    random.seed(9)
    invented = lambda: "".join(random.choices("abcdefghijklmnop", k=random.randint(2, 8)))
    text = lambda common: " ".join(random.choice([*common, invented(), invented()]) for _ in range(120)) + "."
    english, german = ["the", "of", "and", "to"], ["der", "die", "und", "zu"]
    rows = [(text(english), "en", True) for _ in range(60)] + [(text(german), "de", True) for _ in range(60)]
    rows += [(text([]), "en", False), (text([]), "de", False), (text(german), "en", False), (text(english), "de", False)]
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang, _) in enumerate(rows)], "doc_id BIGINT, text STRING, lang STRING")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs).collect()}
    assert kept == {i: good for i, (_, _, good) in enumerate(rows)}


def test_verdicts_do_not_depend_on_other_languages(spark):
    random.seed(10)
    text = lambda size, letters: " ".join("".join(random.choices(letters, k=3)) for _ in range(size))
    small = [(i, text(60, "abc"), "small") for i in range(5)]
    others = [(100 + i, text(400, "XYZ12"), f"l{i}") for i in range(510)]
    judged = lambda rows: {
        r.doc_id: (r.kept, round(r.class_distance, 9), round(r.word_distance, 9))
        for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")).where("doc_id < 100").collect()
    }
    assert judged(small + others) == judged(small)


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id BIGINT, text STRING, lang STRING")
    assert quality_rules.judge_quality(docs).collect() == []


def test_copies_do_not_make_their_words_common(spark):
    random.seed(11)
    rare = lambda: "".join(random.choices("abcdefghijklmnop", k=7))
    text = lambda: " ".join(random.choice(["the", "of", "and", "to", rare(), rare()]) for _ in range(120)) + "."
    copied = text()
    texts = [text() for _ in range(20)] + [copied] * 20 + [copied + " End."]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, lang STRING")
    judged = quality_rules.judge_quality(docs).collect()
    assert all(r.kept for r in judged) and len({r.word_distance for r in judged if 20 <= r.doc_id < 40}) == 1
