"""Season, team and career reports over the current results.

Results carry no season; it comes from the latest calendar by race id, and
results of races missing from the calendar are left out. Reports aggregate
with built-in functions only, so Spark combines partial aggregates map-side
and a driver holding a large share of the rows (the guest entry) is reduced in
every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import columns as fn
from paddock.session import new_run_dir


def with_season(results: DataFrame, races: DataFrame) -> DataFrame:
    """Results of known races with their season and race date."""
    return results.join(races.select("race_id", "race_year", F.col("date").alias("race_date")), "race_id")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, True))


def season_calendar(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Every race in season order with its circuit (kept when unknown)."""
    circuit = circuits.select(
        "circuit_id", F.col("name").alias("circuit_name"), "location", "country"
    )
    return (
        races.join(circuit, "circuit_id", "left")
        .select(
            "race_id",
            "race_year",
            "round",
            F.col("name").alias("race_name"),
            "date",
            "race_timestamp",
            "circuit_id",
            "circuit_name",
            "location",
            "country",
        )
        .orderBy("race_year", "date", "race_id")
    )


def driver_form_rolling(results: DataFrame, races: DataFrame, window: int = 5) -> DataFrame:
    """Points over each result and the driver's previous ``window - 1``.

    A driver's career is cut into chunks (the months of the race dates, which
    follow the result order) so that one prolific entry, such as the shared guest
    id, is spread over many tasks. Each chunk is windowed on its own, after
    receiving the ``window - 1`` results before it. Every chunk has a result, so
    these are among the last ones of the ``window - 1`` chunks before.
    """
    order_columns = ["race_date", "race_id", "result_id"]
    rows = with_season(results.where(F.col("driver_id").isNotNull()), races).select(
        "result_id",
        "driver_id",
        "race_id",
        "race_date",
        F.coalesce(F.year("race_date") * 12 + F.month("race_date"), F.lit(-1)).alias("_chunk"),
        fn.points_or_zero().alias("_p"),
    )
    order = [F.asc_nulls_first(c) for c in order_columns]
    back = max(1, window - 1)
    latest = Window.partitionBy("driver_id", "_chunk").orderBy(*[F.desc_nulls_last(c) for c in order_columns])
    # A chunk's last results, oldest first: the only rows a later chunk can need.
    tails = (
        rows.withColumn("_k", F.row_number().over(latest))
        .where(F.col("_k") <= back)
        .groupBy("driver_id", "_chunk")
        .agg(F.sort_array(F.collect_list(F.struct(*order_columns, "_p"))).alias("_tail"))
    )
    before = F.flatten(F.collect_list("_tail").over(Window.partitionBy("driver_id").orderBy("_chunk").rowsBetween(-back, -1)))
    carried = (
        tails.select("driver_id", F.col("_chunk").alias("_for"), before.alias("_before"))
        .select("driver_id", "_for", F.explode(F.slice("_before", F.greatest(F.size("_before") - back + 1, F.lit(1)), back)).alias("_row"))
        .select("driver_id", "_for", "_row.*", F.lit(False).alias("_own"))
    )
    own = rows.withColumnRenamed("_chunk", "_for").withColumn("_own", F.lit(True))
    rolling = Window.partitionBy("driver_id", "_for").orderBy(*order).rowsBetween(1 - window, 0)
    return (
        own.unionByName(carried)
        .select(
            "result_id",
            "driver_id",
            "race_id",
            "race_date",
            "_own",
            F.sum("_p").over(rolling).alias("form_points"),
            F.count(F.lit(1)).over(rolling).cast("int").alias("form_results"),
        )
        .where(F.col("_own"))
        .drop("_own")
        .withColumn("form_avg", F.col("form_points") / F.col("form_results"))
    )


def grid_to_finish_gain(results: DataFrame, races: DataFrame) -> DataFrame:
    """Places gained from grid to finish per driver and season."""
    rows = with_season(results, races).where(
        F.col("driver_id").isNotNull() & (F.col("grid") > 0) & F.col("position").isNotNull()
    )
    gain = F.col("grid") - F.col("position")
    return rows.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("races"),
        F.sum(gain.cast("bigint")).alias("total_gain"),
        F.avg(gain).alias("avg_gain"),
        F.max(gain).alias("best_gain"),
        F.min(gain).alias("worst_gain"),
    )


def first_win_ages(results: DataFrame, races: DataFrame, drivers_raw: DataFrame) -> DataFrame:
    """Each winner's first win and age in days on that day, youngest first.

    ``drivers_raw`` is the latest drivers drop as landed (it carries ``dob``).
    """
    wins = with_season(results.where(F.col("position") == 1), races).where(F.col("driver_id").isNotNull())
    first = wins.groupBy("driver_id").agg(
        F.min(F.struct(F.col("race_date").isNull().alias("_nodate"), "race_date", "race_id")).alias("_w")
    )
    people = drivers_raw.where(F.col("dob").isNotNull()).select(
        F.col("driverId").alias("driver_id"), fn.full_name("name").alias("driver_name"), "dob"
    )
    return (
        first.join(people, "driver_id")
        .select(
            "driver_id",
            "driver_name",
            F.col("_w.race_id").alias("first_win_race_id"),
            F.col("_w.race_date").alias("first_win_date"),
            F.datediff(F.col("_w.race_date"), F.col("dob")).alias("age_days"),
        )
        .orderBy(F.asc_nulls_last("age_days"), "driver_id")
    )


def constructor_reliability(results: DataFrame, races: DataFrame) -> DataFrame:
    """Share of each team's cars per season that were not classified."""
    rows = with_season(results.where(F.col("constructor_id").isNotNull()), races)
    return (
        rows.groupBy("race_year", "constructor_id")
        .agg(F.count(F.lit(1)).alias("entries"), _count_if(F.col("position").isNull()).alias("retirements"))
        .withColumn("retirement_rate", F.col("retirements") / F.col("entries"))
    )


def constructor_season_summary(results: DataFrame, races: DataFrame, constructors: DataFrame) -> DataFrame:
    """Cars entered, points, wins, podiums and one-two finishes per team season."""
    rows = with_season(results.where(F.col("constructor_id").isNotNull()), races)
    per_race = rows.groupBy("race_year", "constructor_id", "race_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.col("points").cast("double")).alias("points"),
        _count_if(F.col("position") == 1).alias("wins"),
        _count_if(F.col("position") <= 3).alias("podiums"),
        (F.max(F.col("position") == 1) & F.max(F.col("position") == 2)).alias("one_two"),
    )
    season = per_race.groupBy("race_year", "constructor_id").agg(
        F.sum("entries").alias("entries"),
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"),
        F.sum("wins").alias("wins"),
        F.sum("podiums").alias("podiums"),
        _count_if(F.col("one_two")).alias("one_twos"),
    )
    team = constructors.select("constructor_id", F.col("name").alias("team"))
    return season.join(team, "constructor_id", "left").select(
        "race_year", "constructor_id", "team", "entries", "points", "wins", "podiums", "one_twos"
    )


def driver_career_summary(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Starts, wins, podiums, points, retirements, best finish and seasons."""
    rows = results.where(F.col("driver_id").isNotNull()).join(
        races.select("race_id", "race_year"), "race_id", "left"
    )
    career = rows.groupBy("driver_id").agg(
        F.count_distinct("race_id").alias("starts"),
        _count_if(F.col("position") == 1).alias("wins"),
        _count_if(F.col("position") <= 3).alias("podiums"),
        F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)).alias("points"),
        _count_if(F.col("position").isNull()).alias("retirements"),
        F.min("position").alias("best_finish"),
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"),
    )
    names = drivers.select("driver_id", F.col("name").alias("driver_name"))
    return career.join(names, "driver_id", "left").select(
        "driver_id",
        "driver_name",
        "starts",
        "wins",
        "podiums",
        "points",
        "retirements",
        "best_finish",
        "first_year",
        "last_year",
    )


def nationality_points_by_season(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Points per driver nationality and season; case and outer spaces ignored."""
    nat = drivers.select("driver_id", F.upper(F.trim(F.col("nationality"))).alias("nationality"))
    rows = with_season(results, races).join(nat, "driver_id")
    return rows.groupBy("race_year", "nationality").agg(
        F.count_distinct("driver_id").alias("drivers"),
        F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)).alias("points"),
    )


def finish_position_matrix(results: DataFrame, races: DataFrame, places: int = 10) -> DataFrame:
    """Finishes in each of the first ``places`` places per driver and season."""
    rows = with_season(results.where(F.col("driver_id").isNotNull()), races)
    pos = F.col("position")
    counts = [_count_if(pos == p).alias(f"p{p}") for p in range(1, places + 1)]
    return rows.groupBy("race_year", "driver_id").agg(
        *counts, _count_if(pos > places).alias("others"), _count_if(pos.isNull()).alias("unclassified")
    )


def points_rollup(results: DataFrame, races: DataFrame) -> DataFrame:
    """Points and entries per season, team and driver, with every subtotal."""
    rows = with_season(results, races)
    rolled = rows.rollup("race_year", "constructor_id", "driver_id").agg(
        F.grouping_id().alias("_gid"),
        F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)).alias("points"),
        F.count(F.lit(1)).alias("entries"),
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return rolled.select(
        level.cast("int").alias("level"), "race_year", "constructor_id", "driver_id", "points", "entries"
    )


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """How often each of two team-mates finished ahead when both classified.

    A driver with several rows in a race counts with its best position; the
    pairs are team-mates of one car-team in one race.
    """
    cars = (
        with_season(results, races)
        .where(F.col("constructor_id").isNotNull() & F.col("driver_id").isNotNull() & F.col("position").isNotNull())
        .groupBy("race_year", "race_id", "constructor_id", "driver_id")
        .agg(F.min("position").alias("position"))
    )
    a = cars.select("race_year", "race_id", "constructor_id", F.col("driver_id").alias("driver_a"), F.col("position").alias("pos_a"))
    b = cars.select("race_id", "constructor_id", F.col("driver_id").alias("driver_b"), F.col("position").alias("pos_b"))
    pairs = a.join(b, ["race_id", "constructor_id"]).where(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("race_year", "constructor_id", "driver_a", "driver_b").agg(
        F.count_distinct("race_id").alias("races"),
        _count_if(F.col("pos_a") < F.col("pos_b")).alias("a_ahead"),
        _count_if(F.col("pos_b") < F.col("pos_a")).alias("b_ahead"),
    )


def pole_conversion(qualifying: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Poles per driver and season and how many were turned into wins."""
    poles = (
        qualifying.where((F.col("position") == 1) & F.col("driver_id").isNotNull())
        .select("race_id", "driver_id")
        .distinct()
        .join(races.select("race_id", "race_year"), "race_id")
    )
    wins = results.where(F.col("position") == 1).select("race_id", "driver_id").distinct().withColumn("_won", F.lit(True))
    joined = poles.join(wins, ["race_id", "driver_id"], "left")
    return (
        joined.groupBy("race_year", "driver_id")
        .agg(F.count(F.lit(1)).alias("poles"), _count_if(F.col("_won")).alias("converted"))
        .withColumn("conversion_rate", F.col("converted") / F.col("poles"))
    )


def qualifying_race_correlation(qualifying: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Pearson correlation of grid-setting position with finishing position.

    ``qualifying`` holds the distinct current rows (repeats count once)."""
    q = qualifying.where(F.col("position").isNotNull()).select("race_id", "driver_id", F.col("position").alias("qpos"))
    r = results.where(F.col("position").isNotNull()).select("race_id", "driver_id", F.col("position").alias("fpos"))
    pairs = q.join(r, ["race_id", "driver_id"]).join(races.select("race_id", "race_year"), "race_id")
    x, y = F.col("qpos").cast("double"), F.col("fpos").cast("double")
    stats = pairs.groupBy("race_year").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.corr(x, y).alias("_corr"),
    )
    defined = (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stats.select("race_year", "pairs", F.when(defined, F.col("_corr")).alias("correlation"))


def approx_drivers_per_season(results: DataFrame, races: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct drivers and teams per season, estimated with HyperLogLog++."""
    rows = with_season(results, races)
    return rows.groupBy("race_year").agg(
        F.approx_count_distinct("driver_id", rsd).alias("drivers"),
        F.approx_count_distinct("constructor_id", rsd).alias("teams"),
    )


PROGRESSION_SCHEMA = (
    "race_year INT, race_id BIGINT, race_date DATE, driver_id BIGINT, "
    "race_points DOUBLE, cumulative_points DOUBLE, place INT"
)


def _season_blocks(per_race: DataFrame, block_rows: int) -> DataFrame:
    """Each race's place in its season, and the block of races that it is ranked in.

    A block has about ``block_rows`` rows, and no fewer than the season has
    drivers, so that the totals carried into all blocks are no more than the rows.
    """
    drivers = per_race.groupBy("race_year").agg(F.approx_count_distinct("driver_id").alias("_drivers"))
    races = per_race.groupBy("race_year", "race_id", "race_date").agg(F.count(F.lit(1)).alias("_rows"))
    races = races.join(drivers, races["race_year"].eqNullSafe(drivers["race_year"])).select(races["*"], "_drivers")
    order = Window.partitionBy("race_year").orderBy(F.asc_nulls_last("race_date"), "race_id")
    before = F.sum("_rows").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_rows")
    size = F.greatest(F.col("_drivers"), F.lit(block_rows))
    return races.select("race_id", F.row_number().over(order).alias("_order"), F.floor(before / size).cast("int").alias("_block"))


def championship_progression(results: DataFrame, races: DataFrame, block_rows: int = 20_000) -> DataFrame:
    """Each driver's running points and championship place after every race.

    Points are summed per race and driver first (combined map-side). A season is
    then cut into blocks of races, and each block is ranked by itself, starting
    from the totals that all drivers had before it.
    """

    def _places(block):
        """Championship places in one block (pandas); rows of order 0 are totals from before."""
        from bisect import bisect_left, bisect_right, insort

        before = block["_order"] == 0
        latest = dict(zip(block.loc[before, "driver_id"], block.loc[before, "cumulative_points"]))
        totals = sorted(latest.values())
        block = block[~before].sort_values(["_order", "driver_id"], kind="stable")
        places = []
        for _, race in block.groupby("_order", sort=False):
            now = dict(zip(race["driver_id"], race["cumulative_points"]))
            for driver, total in now.items():
                if driver in latest:
                    del totals[bisect_left(totals, latest[driver])]
                insort(totals, total)
            latest.update(now)
            places += [1 + len(totals) - bisect_right(totals, total) for total in now.values()]
        return block.assign(place=places)[["race_year", "race_id", "race_date", "driver_id", "race_points", "cumulative_points", "place"]]

    per_race = (
        with_season(results.where(F.col("driver_id").isNotNull()), races)
        .groupBy("race_year", "race_id", "race_date", "driver_id")
        .agg(F.sum(fn.points_or_zero()).alias("race_points"))
    )
    # Written, since it is read several times below.
    folder = new_run_dir(results.sparkSession, "points_per_race")
    per_race.write.parquet(folder)
    per_race = results.sparkSession.read.parquet(folder)
    career = Window.partitionBy("race_year", "driver_id")
    so_far = F.sum("race_points").over(career.orderBy("_order").rowsBetween(Window.unboundedPreceding, 0))
    rows = per_race.join(_season_blocks(per_race, block_rows), "race_id").withColumn("cumulative_points", so_far)
    ends = rows.groupBy("race_year", "driver_id", "_block").agg(F.max_by("cumulative_points", "_order").alias("cumulative_points"))
    # A driver's total is carried into each later block, up to the next one with a race of the driver.
    last = F.max("_block").over(Window.partitionBy("race_year"))
    until = F.coalesce(F.lead("_block").over(career.orderBy("_block")), last)
    carried = ends.select("*", until.alias("_until")).where("_until > _block").select(
        "race_year", F.lit(None).cast("bigint").alias("race_id"), F.lit(None).cast("date").alias("race_date"), "driver_id",
        F.lit(0.0).alias("race_points"), F.lit(0).alias("_order"), F.explode(F.sequence(F.col("_block") + 1, "_until")).alias("_block"), "cumulative_points",
    )
    return rows.unionByName(carried).groupBy("race_year", "_block").applyInPandas(_places, PROGRESSION_SCHEMA)
