"""The main text of web pages, from a conditional random field over their blocks.

A page is cut into leaf blocks, such as paragraphs, headings and menu entries.
Each is described by the elements around it and by its text, and a linear chain,
decoded by Viterbi, tells main text from the rest. It is trained on pages that
mark their article themselves. Every such page is shown twice, once with those
marks hidden, so that the chain also handles pages without them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import crf
from paddock.llm.textbytes import slices

#: The attributes of a tag. A quote opens a value only right after ``=``; elsewhere it is a character like others.
_VALUE = r"\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+"
_REST = rf"(?:[\s/]++|[^\s/>][^\s/>=]*+(?:{_VALUE})?+)*+"
#: Elements whose content is never text of the page, comments, and tags.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|title|noscript|template|textarea|select|iframe|svg|object)(?=[\s/>]){_REST}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_REST})>"
    r"|</?[a-z!?][^>]*(?:>|\Z)",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ENDS_ITSELF = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())

_ARTICLE = ("article", "main")
_AROUND = ("nav", "aside", "header", "footer", "form", "button", "dialog", "ul", "ol", "table", "figure", "section", "div", "blockquote", "p", "h1")
#: What the words in class, id and role say about an element.
_MEANING = {
    "content": "article articlebody content entry main post story text body",
    "advert": "ad ads adv advert advertisement banner promo sponsor sponsored",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pagination tabs toolbar",
    "comment": "comment comments disqus discussion replies reply respond",
    "notice": "alert consent cookie cookies gdpr modal newsletter notice overlay popup subscribe",
    "side": "footer header related recommended share sharing sidebar social widget",
}
_MEANS = {word: name for name, words in _MEANING.items() for word in words.split()}
_FLAGS = {name: i for i, name in enumerate([*_ARTICLE, *_AROUND, *_MEANING])}
_ASIDE = [_FLAGS[x] for x in ("nav", "aside", "footer", "form", "button", "dialog", "advert", "menu", "comment", "notice", "side")]
#: The flags, whether any of those in _ASIDE is set, and six measures of the text.
_FEATURES = len(_FLAGS) + 7


def blocks(html: str) -> tuple[list[str], np.ndarray]:
    """The page's text blocks in order, and their features (one row each)."""
    texts, rows = [], []
    stack: list[tuple[str, frozenset[int]]] = [("", frozenset())]
    parts: list[str] = []
    linked, link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            texts.append(text)
            rows.append((stack[-1][1], linked))
        parts.clear()
        linked = 0

    for m in _TOKEN.finditer(html):
        if m.start() > at:
            parts.append(piece := unescape(html[at : m.start()]))
            linked += len(piece) if link else 0
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            link = not m[2]
        elif not tag or tag in _INLINE:
            continue
        else:
            close()
            if m[2]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if depth:
                    del stack[depth:]
            elif tag not in _VOID:
                if tag in _ENDS_ITSELF and stack[-1][0] == tag or stack[-1][0] == "p":
                    stack.pop()
                names = " ".join(filter(None, (x for found in _NAMES.findall(m[4]) for x in found))).lower() if m[4] else ""
                marks = {_FLAGS[tag]} if tag in _FLAGS else set()
                marks |= {_FLAGS[_MEANS[word]] for word in re.split(r"[^a-z]+", names) if word in _MEANS}
                stack.append((tag, stack[-1][1] | marks if marks else stack[-1][1]))
    if at < len(html):
        parts.append(unescape(html[at:]))
    close()
    own = np.zeros((len(texts), _FEATURES))
    for row, (text, (marks, in_links)) in zip(own, zip(texts, rows)):
        row[list(marks)] = 1
        row[-7] = row[_ASIDE].any()
        n = len(text)
        row[-6:] = np.log1p(n), min(1, in_links / n), np.log1p(text.count(" ")), text[-1] in ".!?:", "©" in text[:20], text.count(",") / n
    return texts, _with_neighbours(own)


def _with_neighbours(own: np.ndarray) -> np.ndarray:
    before, after = np.zeros((len(own), 6)), np.zeros((len(own), 6))
    before[1:], after[:-1] = own[:-1, -6:], own[1:, -6:]
    return np.hstack([own, before, after])


def train_extractor(pages: DataFrame, max_pages: int = 1000, id_column: str = "page_id", html_column: str = "html") -> crf.Chain:
    """Train on at most ``max_pages`` pages that have an article element, chosen by a hash of their id.

    A block is main text if it lies in the article but not in a menu, form,
    advert, notice or comment there. Without such pages, all labels are as likely.
    """
    rows = pages.select(F.xxhash64(F.col(id_column), F.col(html_column)).alias("order"), F.col(html_column).alias("html"))
    # The pages are chosen by their hashes first, so that only chosen pages leave their task whole.
    marked = rows.where(F.col("html").rlike(r"(?i)<(article|main)[\s>]")).select("order").distinct()
    chosen = F.broadcast(marked.orderBy("order").limit(max_pages))
    sample = rows.join(chosen, "order").dropDuplicates(["order"]).toArrow().sort_by("order")
    features, labels, lengths = [], [], []
    for html in sample["html"].to_pylist():
        _, x = blocks(html)
        main = x[:, [_FLAGS[a] for a in _ARTICLE]].any(axis=1) & ~x[:, _ASIDE].any(axis=1)
        hidden = x.copy()
        hidden[:, [_FLAGS[a] for a in _ARTICLE]] = 0
        features += [x, hidden]
        labels += [main, main]
        lengths += [len(x), len(x)]
    if not lengths:
        features, labels = [_with_neighbours(np.zeros((0, _FEATURES)))], [np.zeros(0)]
    y = np.concatenate(labels).astype(np.int64)
    return crf.train(np.vstack(features), y, np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64), np.ones(len(y)))


def extract_text(pages: DataFrame, model: crf.Chain, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """One row per input row: its id and ``text``, the main blocks with an empty line between them.

    A null or empty page, and one without main text, gives an empty string.
    White space within a block is one space. Repeated rows are extracted each,
    and other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                found = [blocks(html or "") for html in part.column("html").to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(texts) for texts, _ in found])]).astype(np.int64)
                main = model.decode(np.vstack([x for _, x in found]), offsets)
                texts = ["\n\n".join(t for t, y in zip(texts, main[a:]) if y) for (texts, _), a in zip(found, offsets)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    rows = pages.select(F.col(id_column).alias("id"), F.col(html_column).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(extract, f"id {kind}, text string").withColumnRenamed("id", id_column)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    named = pages.select(F.struct("page_id", "url").alias("page"), "html")
    texts = extract_text(named, train_extractor(pages), id_column="page")
    return texts.select("page.page_id", "page.url", "text", F.length("text").cast("bigint").alias("n_chars"))
