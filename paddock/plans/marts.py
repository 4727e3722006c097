"""Presentation marts built from the processed tables.

* ``race_results``: one row per result with its race, circuit, driver and team.
* ``driver_standings`` / ``constructor_standings``: season totals, wins and a
  competition rank (ties share a rank and leave a gap).
* ``calculated_source``: every top-ten finish scored 10 down to 1, so eras
  with different points systems compare; ``calculated_history`` folds the
  scored finishes of successive runs into the history-keeping table.

Joins are plain inner equi-joins: a null or unknown id drops the row. No join
is forced to broadcast; Spark broadcasts a dimension only after measuring it
below the broadcast threshold and otherwise shuffles both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import columns as fn
from paddock.operators import history

RACE_RESULTS_COLUMNS = (
    "race_id",
    "race_year",
    "race_name",
    "race_date",
    "circuit_location",
    "driver_name",
    "driver_number",
    "driver_nationality",
    "team",
    "grid",
    "fastest_lap",
    "race_time",
    "points",
    "position",
    "file_date",
    "created_date",
)

CALCULATED_COLUMNS = (
    "race_year",
    "team_name",
    "driver_id",
    "driver_name",
    "race_id",
    "position",
    "points",
    "calculated_points",
    "created_date",
    "updated_date",
)


def race_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    created: Column,
) -> DataFrame:
    """The race report: results joined to race, circuit, driver and team."""
    race = races.select(
        "race_id",
        "race_year",
        F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"),
        "circuit_id",
    )
    circuit = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    driver = drivers.select(
        "driver_id",
        F.col("name").alias("driver_name"),
        F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    team = constructors.select("constructor_id", F.col("name").alias("team"))
    fact = results.select(
        "race_id",
        "driver_id",
        "constructor_id",
        "grid",
        "fastest_lap",
        F.col("time").alias("race_time"),
        "points",
        "position",
        "file_date",
    )
    joined = (
        fact.join(race, "race_id")
        .join(circuit, "circuit_id")
        .join(driver, "driver_id")
        .join(team, "constructor_id")
    )
    return joined.withColumn("created_date", created).select(*RACE_RESULTS_COLUMNS)


def _standings(race_results_df: DataFrame, group: list[str]) -> DataFrame:
    totals = race_results_df.groupBy(*group).agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count(F.when(F.col("position") == 1, True)).alias("wins"),
    )
    order = Window.partitionBy("race_year").orderBy(F.desc_nulls_last("total_points"), F.desc("wins"))
    return totals.withColumn("rank", F.rank().over(order))


def driver_standings(race_results_df: DataFrame) -> DataFrame:
    """Per season and driver (name and nationality): points, wins, rank."""
    return _standings(race_results_df, ["race_year", "driver_name", "driver_nationality"])


def constructor_standings(race_results_df: DataFrame) -> DataFrame:
    """Per season and team name: points, wins, rank; every car counts."""
    return _standings(race_results_df, ["race_year", "team"])


def _scored() -> Column:
    """Column: a top-ten finish with era-neutral points; ``points`` are truncated toward zero (4.5 becomes 4)."""
    return F.struct(
        "race_year",
        "team_name",
        "driver_name",
        "position",
        F.col("points").cast("int").alias("points"),
        fn.normalized_points("position").cast("int").alias("calculated_points"),
    )


def calculated_source(results: DataFrame, drivers: DataFrame, constructors: DataFrame, races: DataFrame) -> DataFrame:
    """Top-ten finishes with era-neutral points (11 - position).

    A driver with several such results in one race keeps that of the latest
    drop. The circuit is not needed, so races at unknown circuits still count.
    """
    top = results.where(F.col("position") <= 10).select("race_id", "driver_id", "constructor_id", "position", "points", "file_date")
    joined = (
        top.join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
        .join(constructors.select("constructor_id", F.col("name").alias("team_name")), "constructor_id")
        .join(races.select("race_id", "race_year"), "race_id")
    )
    latest = joined.groupBy("driver_id", "race_id").agg(F.max_by(_scored(), "file_date").alias("_latest"))
    return latest.select(
        "_latest.race_year", "_latest.team_name", "driver_id", "_latest.driver_name", "race_id",
        "_latest.position", "_latest.points", "_latest.calculated_points",
    )


CALCULATED_KEYS = ("driver_id", "race_id")
CALCULATED_UPDATED = ("position", "points", "calculated_points")


def calculated_history(results: DataFrame, drivers: DataFrame, constructors: DataFrame, races: DataFrame, run_time: Column) -> DataFrame:
    """The scored-results table after merging every run's source in run order.

    All tables come with the span of runs in which their rows hold (see
    ``history``). A key keeps the values of its first run, except that the
    updated columns take the last run's. ``created_date`` is ``run_time``, and so
    is ``updated_date`` unless only one run had the key.
    """
    top = results.where(F.col("position") <= 10).select(
        "race_id", "driver_id", "constructor_id", "position", "points", *history.SPAN, F.col("first_run").alias("_drop")
    )
    joined = history.overlap_join(top, drivers.withColumnRenamed("name", "driver_name"), "driver_id")
    joined = history.overlap_join(joined, constructors.withColumnRenamed("name", "team_name"), "constructor_id")
    joined = history.overlap_join(joined, races, "race_id")
    # In any run, the result of the latest drop counts.
    spans = joined.groupBy(*CALCULATED_KEYS).agg(
        F.min_by(_scored(), F.struct("first_run", -F.col("_drop"))).alias("_was"), F.max_by(_scored(), F.struct("last_run", "_drop")).alias("_now"),
        (F.max("last_run") > F.min("first_run")).alias("_again"),
    )
    return spans.select(
        "_was.race_year", "_was.team_name", "driver_id", "_was.driver_name", "race_id", *[f"_now.{c}" for c in CALCULATED_UPDATED],
        run_time.alias("created_date"), F.when(F.col("_again"), run_time).cast("timestamp").alias("updated_date"),
    )


def standings_changes(
    results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame, constructors: DataFrame, runs: Sequence[str]
) -> DataFrame:
    """Rows of the driver standings that a run changed, with the values before and after it.

    All tables come with the span of runs in which their rows hold. A result adds
    to a driver's season in the first run of its span and leaves it after the last
    one, so running sums over the few runs that touch a season give the standings
    before and after each of them.
    """
    joined = history.overlap_join(results, races, "race_id")
    for table, key in ((circuits, "circuit_id"), (drivers, "driver_id"), (constructors, "constructor_id")):
        joined = history.overlap_join(joined, table, key)
    driver, copies = ["race_year", "driver_name", "driver_nationality"], F.col("copies")
    sums = {
        "points": F.coalesce(F.col("points").cast("double"), F.lit(0.0)) * copies, "scored": F.col("points").isNotNull().cast("int") * copies,
        "wins": (F.coalesce("position", F.lit(0)) == 1).cast("int") * copies, "rows": copies,
    }
    rows = joined.select("race_year", F.col("name").alias("driver_name"), F.col("nationality").alias("driver_nationality"), *history.SPAN, *[v.alias(k) for k, v in sums.items()])
    steps = F.explode(F.array(F.struct(F.col("first_run").alias("run"), F.lit(1).alias("sign")), F.struct((F.col("last_run") + 1).alias("run"), F.lit(-1).alias("sign"))))
    steps = rows.select("*", steps.alias("step")).where(F.col("step.run") < len(runs))
    moved = steps.groupBy(*driver, F.col("step.run").alias("run")).agg(*[F.sum(F.col(k) * F.col("step.sign")).alias(k) for k in sums])
    moved = moved.where(" OR ".join(f"{k} != 0" for k in sums))
    touched = moved.where("run > 0").select("race_year", "run").distinct()
    everyone = moved.select(*driver).distinct()
    # Every driver of a season takes part in each ranking of it, whether that run moved the driver or not.
    table = everyone.join(touched, everyone["race_year"].eqNullSafe(touched["race_year"])).select(everyone["*"], "run")
    both = table.select(*driver, "run", *[F.lit(0).alias(k) for k in sums], F.lit(True).alias("ranked")).unionByName(moved.withColumn("ranked", F.lit(False)))
    order = Window.partitionBy(*driver).orderBy("run")
    until = {"old": order.rangeBetween(Window.unboundedPreceding, -1), "new": order.rangeBetween(Window.unboundedPreceding, 0)}
    both = both.select(*driver, "run", "ranked", *[F.sum(k).over(w).alias(f"{side}_{k}") for side, w in until.items() for k in sums]).where("ranked")
    for side in until:
        there = F.col(f"{side}_rows") > 0
        points = F.when(there & (F.col(f"{side}_scored") > 0), F.col(f"{side}_points"))
        both = both.withColumns({f"{side}_points": points, f"{side}_wins": F.when(there, F.col(f"{side}_wins")), f"{side}_there": there.cast("int")})
        best_first = Window.partitionBy("race_year", "run").orderBy(F.desc_nulls_last(f"{side}_there"), F.desc_nulls_last(f"{side}_points"), F.desc(f"{side}_wins"))
        both = both.withColumn(f"{side}_rank", F.when(F.col(f"{side}_there") == 1, F.rank().over(best_first)))
    differs = [~F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in ("points", "wins", "rank")]
    date = F.get(F.array(*[F.lit(r) for r in runs]), F.col("run")).alias("file_date")
    return both.where(differs[0] | differs[1] | differs[2]).select(
        date, *driver, *[f"{side}_{k}" for k in ("points", "wins", "rank") for side in ("old", "new")]
    )


def under_fixed_scale(standings: DataFrame, calculated: DataFrame) -> DataFrame:
    """Per season and driver name: official points and rank beside those under the 10-to-1 scale."""
    key = ["race_year", "driver_name"]
    official = standings.groupBy(*key).agg(F.sum("total_points").alias("official_points"), F.min("rank").alias("official_rank"))
    scaled = calculated.groupBy(*key).agg(F.sum(F.col("calculated_points").cast("bigint")).alias("scaled_points"))
    same = (official["race_year"] == scaled["race_year"]) & official["driver_name"].eqNullSafe(scaled["driver_name"])
    both = official.join(scaled, same, "left").select(official["*"], F.coalesce("scaled_points", F.lit(0)).cast("bigint").alias("scaled_points"))
    rank = F.rank().over(Window.partitionBy("race_year").orderBy(F.desc("scaled_points")))
    return both.withColumn("scaled_rank", rank).withColumn("rank_change", F.col("official_rank") - F.col("scaled_rank"))
