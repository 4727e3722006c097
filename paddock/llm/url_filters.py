"""Url filtering: an editorial list first, mined association rules for the rest.

The editorial list names hosts (with all their subdomains) and paths to block
or allow; the longest entry that fits decides. For other urls, FP-growth mines
which combinations of url tokens go with bad pages among those whose content was
labelled. Rules with enough support and confidence are kept, and found for a url
through an inverted index from their tokens.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import shared_dir

EDITORIAL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)$"
_BAD = "label:bad"


def host(url: Column) -> Column:
    """Column: what follows the first ``://``, with A-Z in lower case; empty if there is none."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """Column: what follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def tokens(url: Column) -> Column:
    """Column: the distinct words of a url, marked as host, path or query; numbers alone are left out."""
    words = lambda text, sign: F.transform(
        F.filter(F.split(text, r"[^\p{L}\p{N}=]+"), lambda w: (w != "") & ~w.rlike(r"^\p{N}+$")), lambda w: F.concat(F.lit(sign), w)
    )
    query = F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 3)
    return F.array_distinct(F.concat(words(host(url), "host:"), words(path(url), "path:"), words(query, "query:")))


def mine_block_rules(
    labelled: DataFrame, min_support: float = 0.002, min_urls: int = 20, min_confidence: float = 0.8,
    url_column: str = "url", bad_column: str = "bad",
) -> DataFrame:
    """Token combinations (``antecedent``) that go with bad pages, with their ``confidence``.

    A combination must occur in ``min_support`` of the labelled urls, and in
    ``min_urls`` of them at least. It is left out if one of its own tokens is a
    rule already. Rows with a null label or no tokens
    don't count; without labelled urls there are no rules.
    """
    label = F.when(F.col(bad_column), F.array(F.lit(_BAD))).otherwise(F.array().cast("array<string>"))
    baskets = labelled.where(F.col(bad_column).isNotNull()).select(F.concat(tokens(F.col(url_column)), label).alias("items")).where("size(items) > 0")
    support = min(1.0, max(min_support, min_urls / max(1, baskets.count())))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(_BAD))).where("lift > 1")
    rules = rules.select(F.array_sort("antecedent").alias("antecedent"), "confidence", "support").checkpoint()
    single = rules.where("size(antecedent) = 1").select(F.col("antecedent")[0].alias("token"))
    implied = (
        rules.where("size(antecedent) > 1").select("antecedent", F.explode("antecedent").alias("token")).join(single, "token").select("antecedent")
    )
    return rules.join(implied, "antecedent", "left_anti")


def matches(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The ``row`` of each page whose ``tokens`` contain every token of some rule."""
    index = rules.select("antecedent", F.explode("antecedent").alias("token"))
    found = pages.select("row", F.explode("tokens").alias("token")).join(index, "token").groupBy("row", "antecedent").count()
    return found.where(F.col("count") == F.size("antecedent")).select("row").distinct()


def judge_urls(
    pages: DataFrame, rules: dict[str, str], mined: DataFrame, id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the editorial ``rule`` that fits and a ``verdict``.

    ``rules`` maps entries such as ``example.com/de/`` to ``block`` or ``allow``;
    it is a short list, applied as one expression. ``mined`` decides the pages
    without one: ``block`` if a mined rule matches, else ``allow``. A null url, or
    one without ``://``, has an empty host and path and is allowed. Repeated rows
    are judged each, and other columns are ignored.
    """
    shared_dir(pages.sparkSession)
    rule, action = F.lit(None).cast("string"), F.lit(None).cast("string")
    for entry in sorted(rules, key=len):
        name, slash, rest = entry.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(slash + rest)
        rule, action = F.when(fits, F.lit(entry)).otherwise(rule), F.when(fits, F.lit(rules[entry])).otherwise(action)
    url = F.col(url_column)
    rows = pages.select(F.col(id_column).alias("id"), host(url).alias("host"), path(url).alias("path"), tokens(url).alias("tokens"))
    rows = rows.select("*", rule.alias("rule"), action.alias("action"), F.monotonically_increasing_id().alias("row")).checkpoint()
    bad = matches(rows.where("rule is null"), mined).withColumn("mined", F.lit("block"))
    return rows.join(bad, "row", "left").select(
        F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("action", "mined", F.lit("allow")).alias("verdict")
    )


def labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Urls with a flag ``bad``: their document was labelled toxic or of low quality.

    A page's url ends its path with the id of the document that was taken from it.
    """
    document = F.regexp_extract(path(F.col("url")), r"/(\d{1,18})(?:\.\w+)?/?$", 1).try_cast("bigint")
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    return pages.select("url", document.alias("doc_id")).join(labels.select("doc_id", bad.alias("bad")), "doc_id").select("url", "bad")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which crawled pages to block and which to allow, judged by their url."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    mined = mine_block_rules(labelled_pages(pages, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return judge_urls(pages, EDITORIAL_RULES, mined)
