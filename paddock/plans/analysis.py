"""Era analyses over the scored results: who dominated a span of seasons.

Scores are the era-neutral 10-to-1 points of the scored-results mart, so a win
counts the same in every decade. ``total_races`` counts top-ten finishes (the
only rows the mart holds), and a team counts once per car.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dominance(calculated: DataFrame, group: str, first: int, last: int, min_races: int = 50) -> DataFrame:
    """Per ``group`` over seasons ``first``..``last`` (inclusive): finishes,
    total and average scaled points; groups with fewer than ``min_races``
    finishes are left out; best average first."""
    if not isinstance(first, int) or not isinstance(last, int):
        raise TypeError("first and last season must be integers")
    span = calculated.where(F.col("race_year").between(F.lit(first), F.lit(last)))
    summary = span.groupBy(group).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum(F.col("calculated_points").cast("bigint")).alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    )
    return summary.where(F.col("total_races") >= F.lit(min_races)).orderBy(F.desc("avg_points"))


def dominant_drivers(calculated: DataFrame, first: int, last: int, min_races: int = 50) -> DataFrame:
    return dominance(calculated, "driver_name", first, last, min_races)


def dominant_teams(calculated: DataFrame, first: int, last: int, min_races: int = 50) -> DataFrame:
    return dominance(calculated, "team_name", first, last, min_races)


def top_k(dominant: DataFrame, name: str, k: int = 20) -> DataFrame:
    """The first ``k`` rows by average points, then name (null last), with a
    1-based ``place``. Spark keeps only ``k`` rows per task before merging."""
    order = [F.desc("avg_points"), F.asc_nulls_last(name)]
    head = dominant.orderBy(*order).limit(k)
    place = F.row_number().over(Window.orderBy(*order)).alias("place")
    return head.select(place, name, "total_races", "total_points", "avg_points")


def era_leaders(calculated: DataFrame, first: int, last: int, min_races: int = 50) -> DataFrame:
    """Who has the best average in each possible span of seasons ``first`` to ``last``; ties give several rows.

    Running totals per name and season answer every span with one subtraction, and
    tasks keep one best average per span, so no row per name and span is shuffled.
    """
    parts = [
        calculated.select(F.lit(kind).alias("kind"), F.col(column).alias("name"), "race_year", F.col("calculated_points").cast("bigint").alias("p"))
        for kind, column in (("driver", "driver_name"), ("team", "team_name"))
    ]
    rows = parts[0].union(parts[1]).where(F.col("race_year").between(first, last))
    seasons = range(first, last + 1)
    until = lambda value, year: F.sum(F.when(F.col("race_year") <= year, value).otherwise(0))
    totals = rows.groupBy("kind", "name").agg(
        F.array(F.lit(0).cast("bigint"), *[until(F.lit(1), y).cast("bigint") for y in seasons]).alias("races"),
        F.array(F.lit(0).cast("bigint"), *[until(F.col("p"), y).cast("bigint") for y in seasons]).alias("points"),
    )
    years = F.sequence(F.lit(first), F.lit(last))
    spans = F.flatten(F.transform(years, lambda a: F.transform(F.sequence(a, F.lit(last)), lambda b: F.struct(a.alias("first_year"), b.alias("last_year")))))
    each = totals.select("*", F.explode(spans).alias("span")).select("kind", "name", "span.*", "races", "points")
    inside = lambda c: F.get(c, F.col("last_year") - first + 1) - F.get(c, F.col("first_year") - first)
    each = each.select("kind", "first_year", "last_year", "name", inside("races").alias("total_races"), inside("points").alias("total_points"))
    each = each.where(F.col("total_races") >= F.greatest(F.lit(min_races), F.lit(1))).withColumn("avg_points", F.col("total_points") / F.col("total_races"))
    span = ["kind", "first_year", "last_year"]
    best = each.groupBy(*span).agg(F.max("avg_points").alias("avg_points"))
    return each.join(best, [*span, "avg_points"]).select(*span, "name", "total_races", "total_points", "avg_points")
