"""Main text of pages with and without an article element."""

from __future__ import annotations

import random
from html.parser import HTMLParser

import numpy as np

from paddock.llm import html_extraction

TEXT = "A sentence with a few words, and a comma or two, that ends here."
PAGE = (
    "<html><head><title>T</title><style>p{}</style><script>var x='</p>';</script></head><body><nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav>"
    '<div class="ad">Buy this now</div>%s<h1>Head &amp; line %d</h1><p>' + TEXT + "<br>More <b>bold</b>ly\n  said.<p>" + TEXT + "</p>%s<footer>&copy; someone</footer></body></html>"
)


def _pages(spark, htmls):
    return spark.createDataFrame([(i, h, "x") for i, h in enumerate(htmls)], "page_id BIGINT, html STRING, text STRING")


def test_articles_come_out_whole(spark):
    marked = [PAGE % ("<article>", i, "</article>") for i in range(30)]
    pages = _pages(spark, marked + [PAGE % ("<div>", 30, "</div>"), None, "", "<nav>Menu</nav>", "<!-- never closed", PAGE % ("<article>", 30, "</article>")])
    model = html_extraction.train_extractor(pages)
    got = {r.page_id: r.text for r in html_extraction.extract_text(pages, model).collect()}
    want = lambda i: f"Head & line {i}\n\n{TEXT} More boldly said.\n\n{TEXT}"
    assert {i: t for i, t in got.items() if i < 31} == {i: want(i) for i in range(31)}
    assert [got[i] for i in range(31, 36)] == ["", "", "", "", want(30)]


def test_blocks_of_broken_markup():
    texts, features = html_extraction.blocks("a<p>b<p>c</div></b>d<td>e &lt;i&gt; <a title='x>y'>f</a><script>g")
    assert texts == ["a", "b", "c", "d", "e <i> f"] and len(features) == 5
    texts, _ = html_extraction.blocks("<li>x" * 20_000)
    assert len(texts) == 20_000


class _Texts(HTMLParser):
    """The page's text as the standard library reads it."""

    def __init__(self, html):
        super().__init__()
        self.found = ""
        self.feed(html)
        self.close()

    def handle_data(self, data):
        self.found += data


def test_no_text_is_lost_in_broken_markup():
    random.seed(3)
    parts = ["<p", "<b", "<a", "</p>", "</b>", ">", " title=it's", ' x="a>b"', " y='c>d'", " z= e", ' "', " '", " =", " w=", " word", " don't", ' say "so"', " 1 > 0"]
    for _ in range(20_000):
        html = "<p>" + "".join(random.choices(parts, k=random.randint(1, 12))) + "> end"
        texts, _ = html_extraction.blocks(html)
        assert "".join(" ".join(texts).split()) == "".join(_Texts(html).found.split()), html


def test_no_marked_pages_and_no_pages(spark):
    model = html_extraction.train_extractor(_pages(spark, ["<p>x</p>"]))
    assert np.allclose(model.weights, 0)
    assert html_extraction.extract_text(_pages(spark, []), model).collect() == []
