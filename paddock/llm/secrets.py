"""Secrets in documents, and who else holds them.

Three patterns find candidates by their form: assignments to names such as
``password``, access key ids, and long hexadecimal strings. A fourth takes any
long string that mixes letters and digits, most of which are harmless. What
tells them apart is ownership over the whole corpus: an example that many
owners copied is no secret, while a string that only one owner has looks live.
Only such strings are reported from the fourth pattern, and every candidate
comes with its number of owners.

Everything is a DataFrame expression; places are counted in code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.session import shared_dir

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
#: Kind, pattern, the part before the value, and the least length of the value.
KINDS = [
    ("assign", _ASSIGN + r"[A-Za-z0-9+/_.=-]+", _ASSIGN, 6),
    # A shorter run holds no match of this length further on, so the length can be part of the pattern.
    ("access", r"AKIA[A-Z0-9]{16,}", "", 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", "", 24),
]
OWNED = ("token", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9a-z_-]*[A-Z])(?=[0-9A-Z_-]*[a-z])[A-Za-z0-9_-]{20,}", "", 20)


def _found(text: Column, pattern: str) -> Column:
    """Column: every match as (characters since the last one, text), or none."""
    # \G: each match begins where the last one ended, so what lies between is measured and never searched twice.
    steps = F.lit(rf"(?s)\G(.*?)({pattern})")
    both = F.arrays_zip(
        F.transform(F.regexp_extract_all(text, steps, F.lit(1)), lambda gap: F.length(gap)).alias("gap"),
        F.regexp_extract_all(text, steps, F.lit(2)).alias("match"),
    )
    return F.when(text.rlike(pattern), both).otherwise(F.array().cast("array<struct<gap:int,match:string>>"))


def find_secrets(
    documents: DataFrame,
    max_owners: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    repository_column: str = "source",
) -> DataFrame:
    """One row per input row: its id and ``secrets``, an array in the order of the text.

    Each secret has a ``kind``, ``start`` and ``end`` in code points, its
    ``value``, the numbers of ``repositories`` and ``owners`` (the part of a
    repository's name before a slash) that have that value anywhere, and
    ``live``, whether at most ``max_owners`` do. Values of the kind ``token`` are
    reported only if live. A null or empty text has none, a null repository
    counts as no owner, repeated rows are reported each, and other columns are
    ignored.
    """
    shared_dir(documents.sparkSession)
    kinds = [*KINDS, OWNED]
    rows = documents.select(
        F.col(id_column).alias("id"), F.col(repository_column).cast("string").alias("repository"),
        *[_found(F.coalesce(F.col(text_column), F.lit("")), pattern).alias(kind) for kind, pattern, _, _ in kinds],
    )
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    parts = []
    for order, (kind, _, before, least) in enumerate(kinds):
        found = rows.where(F.size(kind) > 0).select("row", "repository", F.posexplode(kind).alias("at", "m"))
        value = F.regexp_replace("m.match", "^" + before, "") if before else F.col("m.match")
        size = F.length("m.match")
        parts.append(
            found.select(
                "row", "repository", F.lit(order).alias("order"), F.lit(kind).alias("kind"), "at", size.alias("size"),
                (F.col("m.gap") + size).alias("step"), value.alias("value"), F.lit(least).alias("least"),
            )
        )
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    # Running sums over one document's matches give their places.
    so_far = Window.partitionBy("row", "order").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    found = found.withColumn("end", F.sum("step").over(so_far)).where(F.length("value") >= F.col("least"))
    found = found.select("row", "repository", "order", "kind", (F.col("end") - F.col("size")).alias("start"), "end", "value", F.sha2("value", 256).alias("hash"))
    holders = found.where("repository is not null").select("hash", "repository").distinct().groupBy("hash").agg(
        F.count("*").alias("repositories"), F.count_distinct(F.substring_index("repository", "/", 1)).alias("owners")
    )
    found = found.join(holders, "hash", "left").na.fill(0, ["repositories", "owners"]).withColumn("live", F.col("owners") <= max_owners)
    base = F.col("kind") != OWNED[0]
    secret = F.struct("start", "order", "kind", "end", "value", "repositories", "owners", "live")
    secrets = found.where(base | F.col("live")).groupBy("row").agg(F.array_sort(F.collect_list(secret)).alias("secrets"))
    return rows.select("row", "id").join(secrets, "row", "left").select(
        F.col("id").alias(id_column), F.coalesce("secrets", F.array().cast(secrets.schema["secrets"].dataType)).alias("secrets")
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, places, and how many look live."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    base = F.filter("secrets", lambda s: s.kind != OWNED[0])
    listed = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("bigint")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind, *_ in KINDS], F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), F.size(F.filter("secrets", lambda s: s.live)).cast("bigint").alias("n_live"),
    )
