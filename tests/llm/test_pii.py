"""Personal data against the plain patterns, and disguises with their places.

All addresses and numbers here are made up for the test.
"""

from __future__ import annotations

import random
import re

import pytest

from paddock.llm import pii

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _plain(text):
    size = lambda m: len(re.sub("[^0-9]", "", m[0]))
    found = [(0, m) for m in EMAIL.finditer(text)]
    found += [(1, m) for m in IP.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
    found += [(2, m) for m in CARD.finditer(text) if 16 <= size(m) <= 19 and _luhn(re.sub("[^0-9]", "", m[0]))]
    found += [(3, m) for m in PHONE.finditer(text) if 8 <= size(m) <= 15]
    return [(k, m.start(), m.end()) for k, m in found]


def test_plain_spans_equal_the_patterns():
    random.seed(5)
    parts = ["a", "@", ".", "-", " ", "+", "1", "23", "456", "x@y.z", "(", ")", "4111111111111111", "0", "é"]
    for _ in range(20_000):
        text = "".join(random.choices(parts, k=random.randint(1, 14)))
        assert pii.plain_spans(text) == _plain(text), text


@pytest.mark.parametrize(
    "text, kind, source",
    [
        ("mail john dot smith at example dot com now", "email", "john dot smith at example dot com"),
        ("jane [at] mail.example.org!", "email", "jane [at] mail.example.org"),
        ("\uff4aohn\uff20example\uff0ecom", "email", "\uff4aohn\uff20example\uff0ecom"),
        ("è j\u043ehn@example.com", "email", "j\u043ehn@example.com"),
        ("call plus one two oh two five five five oh one two three ok", "phone", "plus one two oh two five five five oh one two three"),
        ("card four" + " one" * 15 + ".", "card", "four" + " one" * 15),
        ("at 192 dot 168 dot 1 dot 20 ", "ip", "192 dot 168 dot 1 dot 20"),
        ("mail john@example[.]com", "email", "john@example[.]com"),
        ("host 192[.]168[.]1[.]20", "ip", "192[.]168[.]1[.]20"),
        ("plus four four seven nine three three eight six four nine", "phone", "plus four four seven nine three three eight six four nine"),
        ("ring plus 44 20 7946 0958", "phone", "plus 44 20 7946 0958"),
        ("plus \u017fix \u017fix four four seven nine three three", "phone", "plus \u017fix \u017fix four four seven nine three three"),
    ],
)
def test_disguises_are_found_at_their_source(text, kind, source):
    spans = pii.disguised_spans(text, pii.plain_spans(text))
    assert [(pii.KINDS[k], text[a:b]) for k, a, b in spans] == [(kind, source)]
    assert pii.redacted(text) == text.replace(source, f"<{kind.upper()}>")


CLEAN = [
    "look at google.com and dot the i", "one two three", "meet me at home", "Это просто текст. И всё.", "1.2.3", "thanks @news.bbc for it",
    "costs 5 plus 25000000 dollars", "5 plus 25 000 000 dollars", "plus 3 more, 2 less",
]


@pytest.mark.parametrize("text", CLEAN)
def test_clean_texts_stay(text):
    assert pii.redacted(text) == text


def test_disguises_beside_plain_ones():
    # Each address is found once, however many there are.
    text = "\u00a0" + " ".join(f"u{i}@mail.example" for i in range(30_000)) + " jo at example dot com"
    spans = pii.plain_spans(text)
    assert len(spans) == 30_000
    assert [text[a:b] for _, a, b in pii.disguised_spans(text, spans)] == ["jo at example dot com"]


def test_documents_with_odd_rows(spark):
    texts = ["a@b.co", "a@b.co", None, "", "1" * 200_000, "a" * 200_000 + "@", "+" * 50_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, spans STRING")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in pii.find_personal_data(docs).collect()}
    assert got == {0: [("email", 0, 6, False)], 1: [("email", 0, 6, False)], 2: [], 3: [], 4: [], 5: [], 6: []}
    clean = pii.redact(docs)
    assert clean.schema == docs.schema
    assert {r.doc_id: r.text for r in clean.collect()} == dict(enumerate(["<EMAIL>", "<EMAIL>", *texts[2:]]))
    assert pii.redact(docs.limit(0)).collect() == []
