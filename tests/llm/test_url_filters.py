"""Editorial rules and mined rules on made-up urls."""

from __future__ import annotations

from paddock.llm import url_filters


def _judge(spark, urls, mined=()):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id BIGINT, url STRING, host STRING")
    rules = spark.createDataFrame([(list(r),) for r in mined], "antecedent ARRAY<STRING>")
    rows = url_filters.judge_urls(pages, url_filters.EDITORIAL_RULES, rules).collect()
    return {r.page_id: tuple(r)[1:] for r in rows}


def test_the_longest_editorial_rule_decides(spark):
    cases = [
        ("http://a.NET/x", ("a.net", "/x", "net/", "block")),
        ("http://www.example.net/en/1?q#f", ("www.example.net", "/en/1", "example.net/en/", "allow")),
        ("http://notexample.net/en/1", ("notexample.net", "/en/1", "net/", "block")),
        ("https://example.com/de/", ("example.com", "/de/", "example.com/de/", "block")),
        ("https://example.com/den", ("example.com", "/den", None, "allow")),
        ("x://a.org/fr/://b.net/", ("a.org", "/fr/://b.net/", "org/fr/", "allow")),
        ("http://a.net", ("a.net", "", None, "allow")),
        ("http://a.com?x=/fr/", ("a.com", "", None, "allow")),
        ("http:/a.net/", ("", "", None, "allow")),
        (None, ("", "", None, "allow")),
        ("", ("", "", None, "allow")),
        ("http://a.com/" + "p" * 100_000, ("a.com", "/" + "p" * 100_000, None, "allow")),
    ]
    assert _judge(spark, [u for u, _ in cases]) == {i: want for i, (_, want) in enumerate(cases)}


def test_mined_rules_need_all_their_tokens(spark):
    got = _judge(spark, ["http://win.a.com/bonus", "http://win.a.com/news", "http://b.com/win/bonus", "http://win.a.net/bonus"], [("host:win", "path:bonus")])
    assert [got[i][3] for i in range(4)] == ["block", "allow", "allow", "block"]


def test_combinations_are_mined_from_labels(spark):
    urls = [(f"http://casino.h{i}.com/bonus/{i}", True) for i in range(40)]
    urls += [(f"http://casino.h{i}.com/news/{i}", False) for i in range(40)] + [(f"http://blog.h{i}.com/bonus/{i}", False) for i in range(40)]
    urls += [("http://casino.x.com/bonus/", None), (None, False)]
    rules = url_filters.mine_block_rules(spark.createDataFrame(urls, "url STRING, bad BOOLEAN")).collect()
    assert {"host:casino", "path:bonus"} in [set(r.antecedent) for r in rules]
    assert all(len(r.antecedent) > 1 for r in rules)


def test_no_labels_and_no_pages(spark):
    assert url_filters.mine_block_rules(spark.createDataFrame([], "url STRING, bad BOOLEAN")).collect() == []
    assert _judge(spark, []) == {}
