"""The running season: expected final points and each driver's chance of the title."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import columns as fn

#: Seasons played out; a chance is then off by 0.0035 (one standard deviation) at most.
SCENARIOS = 20_000


def title_chances(results: DataFrame, races: DataFrame, after: dt.date, scenarios: int = SCENARIOS) -> DataFrame:
    """One row per driver of the latest season, with points now, expected points and title chance.

    Each race still to run (dated after ``after``, without results) repeats one of
    the season's run races, drawn by a hash of its place in the scenario, so that
    every run gives the same answer. Drivers level at the top share a title.
    Only drivers who may lead without scoring again enter each scenario; others
    do through the points that they gain there.
    """
    latest = races.agg(F.max("race_year")).first()[0]
    calendar = races.where(F.col("race_year") == latest)
    per_race = (
        results.where(F.col("driver_id").isNotNull()).join(calendar.select("race_id"), "race_id")
        .groupBy("race_id", "driver_id").agg(F.sum(fn.points_or_zero()).alias("race_points")).checkpoint()
    )
    order = Window.orderBy("race_id")  # over one season's races, ids only
    run = per_race.select("race_id").distinct().withColumn("place", F.row_number().over(order)).checkpoint()
    standings = per_race.groupBy("driver_id").agg(F.sum("race_points").alias("points")).checkpoint()
    n_run = run.count()
    left = calendar.where(F.col("date") > F.lit(after)).join(run, "race_id", "left_anti").count()
    scenarios = scenarios if left else 1

    top, lowest = standings.agg(F.max("points")).first()[0], per_race.agg(F.min("race_points")).first()[0]
    # Today's leader ends with no fewer points than this.
    bar = (top or 0.0) + left * min(0.0, lowest or 0.0)
    leaders = standings.where(F.col("points") >= bar).select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(scenarios - 1).cast("bigint"))).alias("scenario"), "driver_id", F.lit(0.0).alias("gain")
    )
    draws = results.sparkSession.range(scenarios * left).select(
        (F.col("id") % scenarios).alias("scenario"), (F.pmod(F.xxhash64("id"), F.lit(max(1, n_run))) + 1).alias("place")
    )
    scored = run.join(per_race.where("race_points != 0"), "race_id").select("place", "driver_id", "race_points")
    drawn = draws.groupBy("scenario", "place").agg(F.count("*").alias("times"))
    gains = drawn.join(scored, "place").select("scenario", "driver_id", (F.col("times") * F.col("race_points")).alias("gain"))
    ends = leaders.union(gains).groupBy("scenario", "driver_id").agg(F.sum("gain").alias("gain")).join(standings, "driver_id")
    scenario = Window.partitionBy("scenario")
    # Rounded, so that sums made in another order stay level.
    ends = ends.select("scenario", "driver_id", F.round(F.col("points") + F.col("gain"), 6).alias("total"))
    champions = ends.withColumn("best", F.max("total").over(scenario)).where("total = best")
    shares = champions.select("driver_id", (1 / F.count("*").over(scenario)).alias("share"))
    chances = shares.groupBy("driver_id").agg((F.sum("share") / scenarios).alias("title_chance"))
    return standings.join(chances, "driver_id", "left").select(
        F.lit(latest).cast("int").alias("race_year"), "driver_id", "points",
        (F.col("points") + left * F.col("points") / max(1, n_run)).alias("expected_points"),
        F.coalesce("title_chance", F.lit(0.0)).alias("title_chance"),
    )
