"""Quality rules for documents: repetition, and divergence from the language's own habits.

Beside two plain rules (too few words, too much repeated text), a document is
compared with its language. Two histograms describe it: its characters by
class, and its words by how common they are in the language. The references
are the same histograms over all different texts of that language, and the measure is
the Jensen-Shannon distance, from 0 (same shares) to 1 (nothing in common). Short
texts stray from any average by chance, so each comparison has a minimum length.

Everything is a DataFrame expression; a document's words never leave its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.session import new_run_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Characters counted by class; spaces, symbols and all others have classes of their own.
CLASSES = {"upper": r"\p{Lu}", "digit": r"[0-9]", "mark": r"[.,;:!?'\"()-]"}
#: The most common words of a language, in groups by rank: 1, 2, 3-4, 5-8 and so on. Group 0 is all other words.
COMMON_WORDS = 256
GROUPS = COMMON_WORDS.bit_length() + 1
#: Words are told apart by a hash with so many values, which makes finding a word's group one look-up.
SLOTS = 8192
#: A word counts as common only if at least about so many different texts have it.
MIN_HOLDERS = 5
WINDOW = 5


def _by_hash(windows: Column) -> Column:
    """Column: the windows as (hash, place) in the order of their hashes; null if none repeats."""
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )


def _counted(documents: DataFrame, id_column: str, text_column: str, lang_column: str) -> DataFrame:
    """Each row's id, language, words, and counts of characters, lines and repeated words."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(lang_column), F.lit("")).alias("lang"), text.alias("text"),
        F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"),
    )
    n = F.size("words")
    place = F.when(n >= WINDOW, F.sequence(F.lit(1), n - WINDOW + 1)).otherwise(F.array().cast("array<int>"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select(
        "id", "lang", "words", n.cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.length("text").cast("bigint").alias("n_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        *[F.regexp_count("text", F.lit(pattern)).cast("bigint").alias(name) for name, pattern in CLASSES.items()],
        lines.alias("lines"),
        F.transform(place, lambda i: F.xxhash64(F.slice("words", i, WINDOW))).alias("windows"),
    )
    rows = rows.select(
        "*", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _by_hash(F.col("windows")).alias("sorted"),
    )
    same = lambda x, i: F.coalesce(x.h == F.get("sorted", i).h, F.lit(False))
    repeated = F.array_sort(F.transform(F.filter("sorted", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x.i))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("bigint").alias("n"))
    add = lambda a, i: F.struct(i.alias("last"), (a.n + F.least(F.lit(WINDOW), i - a.last)).alias("n"))
    return rows.withColumn("n_repeat_words", F.coalesce(F.aggregate(repeated, start, add, lambda a: a.n), F.lit(0).cast("bigint"))).drop(
        "lines", "windows", "sorted"
    )


def _class_counts() -> list[Column]:
    spaces = F.col("n_chars") - F.col("word_chars")
    known = [spaces, F.col("n_symbols"), *map(F.col, CLASSES)]
    return [*known, F.col("n_chars") - sum(known[1:], known[0])]


def _slot(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SLOTS)).cast("int")


def language_references(documents: DataFrame, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Per language: ``groups`` (each word slot's group), and the shares ``word_bins`` and ``class_bins`` over all its different texts.

    Copies of a text count once. A word is common only if several texts have it,
    so a small language's rare words stay rare however often one text repeats them.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.coalesce(F.col(lang_column), F.lit("")).alias("lang"), text.alias("text"))
    rows = rows.select(
        "lang", F.xxhash64("text").alias("digest"),
        F.transform(F.array_remove(F.split("text", WHITE_SPACE), ""), lambda word: _slot(word).cast("smallint")).alias("slots"),
        F.length("text").alias("n_chars"), F.length(F.regexp_replace("text", WHITE_SPACE, "")).alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"),
        *[F.regexp_count("text", F.lit(pattern)).alias(name) for name, pattern in CLASSES.items()],
    )
    names = [f"c{i}" for i in range(len(CLASSES) + 3)]
    described = F.struct("slots", *[c.cast("double").alias(name) for c, name in zip(_class_counts(), names)])
    # One column holds all, so that both counts below read the same shuffled rows.
    different = rows.select("lang", "digest", described.alias("of")).groupBy("lang", "digest").agg(F.any_value("of").alias("of"))
    holder = F.expr("shiftleft(1L, cast(pmod(digest, 64) as int))")
    words = different.select("lang", holder.alias("holder"), F.explode("of.slots").alias("slot"))
    counts = words.groupBy("lang", "slot").agg(F.count("*").alias("count"), F.bit_count(F.bit_or("holder")).alias("holders"))
    classes = different.groupBy("lang").agg(*[F.sum(f"of.{name}").alias(name) for name in names])
    shared = F.col("holders") >= MIN_HOLDERS
    before = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc(shared), F.desc("count"), "slot")) - 1
    group = F.when(~shared | (F.col("before") >= COMMON_WORDS), 0).when(F.col("before") == 0, 1).otherwise(F.length(F.bin("before")) + 1)
    ranked = counts.withColumn("before", before).withColumn("group", group.cast("tinyint"))
    share = lambda k: F.sum(F.when(F.col("group") == k, F.col("count")).otherwise(0)) / F.sum("count")
    common = ranked.groupBy("lang").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("group") > 0, F.struct("slot", "group")))).alias("known"),
        F.array(*[share(k) for k in range(GROUPS)]).alias("word_bins"),
    )
    slots = F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: i.cast("smallint"))
    groups = F.transform(slots, lambda i: F.coalesce(F.try_element_at("known", i), F.lit(0).cast("tinyint")))
    size = sum((F.col(c) for c in names[1:]), F.col(names[0]))
    bins = F.when(size > 0, F.array(*[F.col(c) / F.greatest(size, F.lit(1.0)) for c in names]))
    return classes.join(common, "lang", "left").select("lang", groups.alias("groups"), "word_bins", bins.alias("class_bins"))


def divergence(p: list[Column], q: list[Column]) -> Column:
    """Column: the Jensen-Shannon distance of two histograms of shares."""
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    total = sum((part(x, y) + part(y, x) for x, y in zip(p[1:], q[1:])), part(p[0], q[0]) + part(q[0], p[0]))
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def judge_quality(
    documents: DataFrame,
    max_class_distance: float = 0.25,
    max_word_distance: float = 0.4,
    min_chars: int = 200,
    min_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """One row per input row: its counts, ``base_failed``, both distances and ``kept``.

    ``base_failed``: fewer than ten words, or more than a fifth of them in
    five-word windows that the text has twice or more. A null text has no words
    and fails. A null language counts as a language of its own. Texts under
    ``min_chars`` or ``min_words`` are not judged by the distance in question.
    Repeated rows are judged each, and other columns are ignored.
    """
    spark = documents.sparkSession
    # Written, so that Spark knows the table's size and broadcasts it only if it is small.
    folder = new_run_dir(spark, "references")
    language_references(documents, text_column, lang_column).write.parquet(folder)
    own = spark.read.parquet(folder).select(F.col("lang").alias("own"), "groups", "word_bins", "class_bins")
    rows = _counted(documents, id_column, text_column, lang_column).join(own, F.col("lang") == F.col("own"), "left")
    n = F.col("n_words")
    rows = rows.withColumn("found", F.transform("words", lambda word: F.get("groups", _slot(word)))).drop("groups", "words")
    times = [n - F.size(F.array_remove("found", F.lit(k).cast("tinyint"))) for k in range(GROUPS)]
    rows = rows.select("*", F.array(*times).alias("times"))
    its = lambda name, size: [F.coalesce(F.get(name, F.lit(k)), F.lit(0.0)) for k in range(size)]
    word_shares = [F.get("times", F.lit(k)) / n for k in range(GROUPS)]
    class_shares = [c / F.col("n_chars") for c in _class_counts()]
    word_distance = F.when(n >= min_words, divergence(word_shares, its("word_bins", GROUPS)))
    class_distance = F.when(F.col("n_chars") >= min_chars, divergence(class_shares, its("class_bins", len(class_shares))))
    failed = (n < 10) | (100 * F.col("n_repeat_words") > 20 * n)
    strays = (F.coalesce("class_distance", F.lit(0.0)) > max_class_distance) | (F.coalesce("word_distance", F.lit(0.0)) > max_word_distance)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = F.struct(*counts, failed.alias("base_failed"), class_distance.alias("class_distance"), word_distance.alias("word_distance"))
    # A generator, so that a later filter on the verdict is not moved below and everything computed twice.
    rows = rows.select("id", F.inline(F.array(judged)))
    kept = ~F.col("base_failed") & ~strays
    return rows.select(F.col("id").alias(id_column), *counts, "base_failed", kept.alias("kept"), "class_distance", "word_distance")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
