"""Every state that a table went through, as rows with the span of runs in which they hold.

Runs are the loads of successive drops, numbered from 0. A row of an upserted
table holds from the run that brought it until a later drop brings another row
with its key; a row of a table that every drop replaces holds while successive
drops repeat it. Tables joined on their keys *and* on overlapping spans give the
joined table after every run at once, without a copy of each row per run.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.replay import VERSION, require, unambiguous

#: Columns of a span: its first and its last run, both included.
SPAN = ("first_run", "last_run")


def _number(value: Column, numbers: dict[str, int]) -> Column:
    """Column: the number that a short, known list of dates gives to ``value``."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair]), value)


def upsert_spans(log: DataFrame, keys: Sequence[str], runs: Sequence[str], cluster: Sequence[str] = ()) -> DataFrame:
    """Rows of an upserted table with their spans, and ``copies``, how often the table held each.

    ``log`` holds what every drop upserted, tagged by its date, and ``runs`` the
    dates of all runs. What ``replay_upserts`` returns for a run are the rows whose
    span includes it, each as often as ``copies`` says; rows of later drops are left out.
    """
    keys, cols = list(keys), log.columns
    log = log.where(F.col(VERSION) <= F.lit(runs[-1]))
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    count = F.count(F.lit(1)).alias("copies")
    first = _number(F.col(VERSION), {run: i for i, run in enumerate(runs)}).alias("first_run")
    end = F.lit(len(runs) - 1)
    keyed = log.where(has_key)
    keyed = (keyed.repartition(*cluster) if cluster else keyed).groupBy(*cols).agg(count).select("*", first)
    by_key = Window.partitionBy(*keys)
    later = by_key.orderBy("first_run").rangeBetween(1, Window.unboundedFollowing)
    keyed = keyed.select(
        "*", F.coalesce(F.min("first_run").over(later) - 1, end).alias("last_run"), F.min("first_run").over(by_key).alias("_began")
    )
    # A later row replaces each of the rows that the first drop inserted under its key.
    began = F.sum(F.when(F.col("first_run") == F.col("_began"), F.col("copies"))).over(by_key)
    keyed = keyed.withColumn("copies", F.when(F.col("first_run") == F.col("_began"), F.col("copies")).otherwise(began)).drop("_began")
    unkeyed = log.where(~has_key).groupBy(*cols).agg(count).select("*", first, end.alias("last_run"))
    return require(keyed.unionByName(unkeyed), unambiguous(log.where(has_key), keys))


def snapshot_spans(log: DataFrame, columns: Sequence[str], dates: Sequence[str], runs: Sequence[str]) -> DataFrame:
    """The different values of ``columns`` in a table that every drop replaces, with their spans.

    ``dates`` are the drops that bring the table; between them it stays as it is.
    """
    dates = [d for d in dates if d <= runs[-1]]
    if not dates:
        return log.limit(0).select(*columns, *[F.lit(0).alias(s) for s in SPAN])
    begins = [bisect_left(runs, d) for d in dates] + [len(runs)]
    known = log.where(F.col(VERSION) <= F.lit(runs[-1])).select(*columns, _number(F.col(VERSION), {d: i for i, d in enumerate(dates)}).alias("_drop"))
    known = known.distinct()
    # Successive drops with the same values form one island.
    island = F.col("_drop") - F.row_number().over(Window.partitionBy(*columns).orderBy("_drop"))
    islands = known.withColumn("_island", island).groupBy(*columns, "_island").agg(F.min("_drop").alias("_from"), F.max("_drop").alias("_to"))
    edge = F.array(*[F.lit(b) for b in begins])
    spans = islands.select(*columns, F.get(edge, F.col("_from")).alias("first_run"), (F.get(edge, F.col("_to") + 1) - 1).alias("last_run"))
    return spans.where("first_run <= last_run")


def overlap_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join on ``key`` where spans overlap; the result has the common part of both spans."""
    renamed = right.withColumnsRenamed({s: f"_{s}" for s in SPAN})
    met = left.join(renamed, key).where("_first_run <= last_run AND first_run <= _last_run")
    begin, end = F.greatest("first_run", "_first_run"), F.least("last_run", "_last_run")
    return met.withColumns({"first_run": begin, "last_run": end}).drop("_first_run", "_last_run")
