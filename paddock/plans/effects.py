"""Driver and car apart: a ridge regression of scores on drivers and team seasons.

Its normal equations are solved by conjugate gradients over one row per driver and
team season, not per result. Team effects follow from driver effects, so only these
are searched; each round is two joins and two sums, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEAM = ["race_year", "constructor_id"]


def _team_effects(pairs: DataFrame, teams: DataFrame, effects: DataFrame, ridge: float) -> DataFrame:
    """The best ``team`` effect for the given driver effects (``driver_id``, ``value``)."""
    carried = pairs.join(effects, "driver_id").groupBy(TEAM).agg(F.sum(F.col("n") * F.col("value")).alias("explained"))
    return teams.join(carried, TEAM).select(*TEAM, ((F.col("total") - F.col("explained")) / (F.col("n") + ridge)).alias("team"))


def driver_team_effects(results: DataFrame, races: DataFrame, ridge: float = 10.0, tolerance: float = 1e-7) -> DataFrame:
    """One row per season, team and driver, with mean score and the driver's and the team's part in it.

    A result scores 11 less its position, and 0 beyond the tenth place. The mean
    score, one effect per driver and one per team and season explain all scores
    with the least squared error, plus ``ridge`` times the squared effects.
    Effects are exact to ``tolerance``.
    """
    score = F.when(F.col("position") <= 10, 11 - F.col("position")).otherwise(0).cast("double")
    rows = results.where("driver_id IS NOT NULL AND constructor_id IS NOT NULL").join(races.select("race_id", "race_year"), "race_id")
    pairs = rows.groupBy(*TEAM, "driver_id").agg(F.count("*").alias("n"), F.sum(score).alias("score")).checkpoint()
    scored, n = pairs.agg(F.sum("score"), F.sum("n")).first()
    mean = scored / n if n else 0.0

    above = F.sum(F.col("score") - mean * F.col("n")).alias("total")
    teams = pairs.groupBy(TEAM).agg(F.sum("n").alias("n"), above).checkpoint()
    drivers = pairs.groupBy("driver_id").agg(F.sum("n").alias("weight"), above).checkpoint()

    def left_to_teams(team_effects: DataFrame) -> DataFrame:
        return pairs.join(team_effects, TEAM).groupBy("driver_id").agg(F.sum(F.col("n") * F.col("team")).alias("by_team"))

    # Start from no driver effects: what teams alone leave unexplained is the first residual.
    alone = left_to_teams(teams.select(*TEAM, (F.col("total") / (F.col("n") + ridge)).alias("team")))
    weight = F.col("weight") + ridge
    state = drivers.join(alone, "driver_id").select(
        "driver_id", weight.alias("weight"), F.lit(0.0).alias("effect"), (F.col("total") - F.col("by_team")).alias("rest")
    ).withColumn("step", F.col("rest") / F.col("weight")).checkpoint()
    untold = teams.withColumn("total", F.lit(0.0))
    size, scaled = state.agg(F.sum(F.col("rest") ** 2), F.sum(F.col("rest") ** 2 / F.col("weight"))).first()
    # The equations' smallest eigenvalue is ``ridge`` or more, which bounds the error by the residual.
    while size and size**0.5 > tolerance * ridge:
        # Teams answer a step of the drivers by its negative share.
        answer = left_to_teams(_team_effects(pairs, untold, state.select("driver_id", F.col("step").alias("value")), ridge))
        moved = state.join(answer, "driver_id").withColumn("pull", F.col("weight") * F.col("step") + F.col("by_team")).drop("by_team")
        moved = moved.checkpoint(eager=False)
        length = scaled / moved.agg(F.sum(F.col("step") * F.col("pull"))).first()[0]
        rest = F.col("rest") - length * F.col("pull")
        size, after = moved.agg(F.sum(rest**2), F.sum(rest**2 / F.col("weight"))).first()
        state = moved.select(
            "driver_id", "weight", (F.col("effect") + length * F.col("step")).alias("effect"), rest.alias("rest"),
            (rest / F.col("weight") + after / scaled * F.col("step")).alias("step"),
        )
        scaled = after
    effects = state.select("driver_id", F.col("effect").alias("value")).checkpoint()
    parts = pairs.join(effects, "driver_id").join(_team_effects(pairs, teams, effects, ridge), TEAM)
    return parts.select(
        *TEAM, "driver_id", F.col("n").alias("results"), (F.col("score") / F.col("n")).alias("avg_score"),
        (mean + F.col("value")).alias("driver_score"), (mean + F.col("team")).alias("team_score"),
    )
