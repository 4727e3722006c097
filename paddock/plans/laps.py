"""Reports over lap timing, pit stops and qualifying.

Inputs are processed tables as the loads leave them (see ``ingest``). Lap,
pit stop and qualifying reports count exact repeated rows once: they take the
distinct current rows (``ingest.current_table(..., distinct=True)``). Where a report needs the
extreme of a group (fastest lap, lap record), it aggregates first and joins the
small aggregate back: the aggregate combines map-side, and the join lets
adaptive execution split a race or circuit holding a large share of the laps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import columns as fn

CAR = ["race_id", "driver_id"]


def single_row_cars(laps: DataFrame) -> DataFrame:
    """Drop cars holding two distinct rows for one lap (shared guest entries).

    Counted with a window over the car, so a later per-car window or
    aggregation reuses the same shuffle. A car's rows are bounded by its laps.
    """
    car = Window.partitionBy(*CAR)
    laps_seen = F.size(F.collect_set("lap").over(car)) + F.max(F.when(F.col("lap").isNull(), 1).otherwise(0)).over(car)
    counted = laps.withColumn("_rows", F.count(F.lit(1)).over(car)).withColumn("_laps", laps_seen)
    return counted.where(F.col("_rows") == F.col("_laps")).drop("_rows", "_laps")


def race_fastest_laps(lap_times: DataFrame) -> DataFrame:
    """Every lap equal to its race's fastest timed lap."""
    laps = lap_times.where(F.col("milliseconds").isNotNull())
    best = laps.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds"))
    return laps.join(best, ["race_id", "milliseconds"]).select("race_id", "driver_id", "lap", "milliseconds")


def circuit_lap_records(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Every lap equal to its circuit's all-time fastest lap, with who set it."""
    laps = (
        lap_times
        .where(F.col("milliseconds").isNotNull())
        .join(races.select("race_id", "circuit_id", "race_year"), "race_id")
    )
    best = laps.groupBy(F.col("circuit_id").alias("_circuit")).agg(F.min("milliseconds").alias("_record"))
    # Races without a circuit form a group of their own.
    record = F.col("circuit_id").eqNullSafe(F.col("_circuit")) & (F.col("milliseconds") == F.col("_record"))
    return laps.join(best, record).select(
        "circuit_id", "race_id", "race_year", "driver_id", "lap", "milliseconds"
    )


def laps_led(lap_times: DataFrame) -> DataFrame:
    """Laps each driver ran in first place, per race."""
    lead = lap_times.where(F.col("position") == 1)
    return lead.groupBy(*CAR).agg(
        F.count_distinct("lap").alias("laps_led"),
        F.min("lap").alias("first_lap_led"),
        F.max("lap").alias("last_lap_led"),
    )


def position_changes(lap_times: DataFrame) -> DataFrame:
    """Places gained and lost from lap to lap, with start and end position."""
    laps = single_row_cars(lap_times)
    by_lap = Window.partitionBy(*CAR).orderBy("lap")
    prev = laps.withColumn("_prev_lap", F.lag("lap").over(by_lap)).withColumn(
        "_prev_pos", F.lag("position").over(by_lap)
    )
    consecutive = (F.col("_prev_lap") == F.col("lap") - 1) & F.col("position").isNotNull() & F.col("_prev_pos").isNotNull()
    delta = F.when(consecutive, F.col("_prev_pos") - F.col("position"))
    return prev.groupBy(*CAR).agg(
        F.coalesce(F.sum(F.when(delta > 0, delta)), F.lit(0)).cast("bigint").alias("places_gained"),
        F.coalesce(F.sum(F.when(delta < 0, -delta)), F.lit(0)).cast("bigint").alias("places_lost"),
        F.min_by("position", "lap").alias("start_position"),
        F.max_by("position", "lap").alias("end_position"),
    )


def gap_to_leader(lap_times: DataFrame) -> DataFrame:
    """Elapsed time after each lap and the gap to the car with least elapsed.

    Elapsed time at lap n is defined only when laps 1..n all exist with a time.
    """
    laps = single_row_cars(lap_times).where(F.col("lap") >= 1)
    running = Window.partitionBy(*CAR).orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    timed = (
        laps.withColumn("elapsed_ms", F.sum(F.col("milliseconds").cast("bigint")).over(running))
        .withColumn("_timed", F.count("milliseconds").over(running))
        .where(F.col("_timed") == F.col("lap"))
    )
    leader = timed.groupBy("race_id", "lap").agg(F.min("elapsed_ms").alias("leader_ms"))
    return timed.join(leader, ["race_id", "lap"]).select(
        "race_id",
        "lap",
        "driver_id",
        "elapsed_ms",
        "leader_ms",
        (F.col("elapsed_ms") - F.col("leader_ms")).alias("gap_ms"),
    )


def pit_laps(pit_stops_log: DataFrame) -> DataFrame:
    """Distinct (race, driver, lap) with a pit stop in any drop."""
    return pit_stops_log.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap"
    ).distinct()


def lap_time_consistency(lap_times: DataFrame, pit_stops_log: DataFrame) -> DataFrame:
    """Spread of each car's racing laps: no opening lap, no pit-stop laps."""
    racing = (
        lap_times
        .where((F.col("lap") > 1) & F.col("milliseconds").isNotNull())
        .join(pit_laps(pit_stops_log), ["race_id", "driver_id", "lap"], "left_anti")
    )
    summary = racing.groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("laps"),
        F.avg("milliseconds").alias("mean_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"),
        F.min("milliseconds").alias("best_ms"),
        F.percentile(F.col("milliseconds"), F.lit(0.5)).alias("median_ms"),
    )
    return summary.where(F.col("laps") >= 2)


def race_time_reconciliation(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Official race time against the sum of the car's timed laps."""
    laps = single_row_cars(lap_times)
    sums = laps.groupBy(*CAR).agg(
        F.sum(F.col("milliseconds").cast("bigint")).alias("lap_sum_ms"),
        F.count(F.lit(1)).alias("timed_laps"),
    )
    timed = results.where(F.col("milliseconds").isNotNull()).select(
        "result_id", *CAR, F.col("milliseconds").cast("bigint").alias("result_ms")
    )
    return timed.join(sums, CAR).select(
        "result_id",
        *CAR,
        "result_ms",
        "lap_sum_ms",
        "timed_laps",
        (F.col("result_ms") - F.col("lap_sum_ms")).alias("diff_ms"),
    )


def lap_count_reconciliation(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Results whose lap count disagrees with the distinct laps timed."""
    timed = lap_times.groupBy(*CAR).agg(F.count_distinct("lap").alias("timed_laps"))
    timed_races = lap_times.select("race_id").distinct()
    rows = results.where(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()).join(
        timed_races, "race_id", "left_semi"
    )
    joined = rows.join(timed, CAR, "left").select(
        "result_id",
        *CAR,
        F.coalesce(F.col("laps"), F.lit(0)).alias("result_laps"),
        F.coalesce(F.col("timed_laps"), F.lit(0)).cast("bigint").alias("timed_laps"),
    )
    return joined.where(F.col("result_laps") != F.col("timed_laps"))


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Stops per car and race with total, fastest and slowest stationary time."""
    return pit_stops.groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"),
        F.min("milliseconds").alias("fastest_ms"),
        F.max("milliseconds").alias("slowest_ms"),
        F.max("lap").alias("last_stop_lap"),
    )


def pit_duration_check(pit_stops_log: DataFrame) -> DataFrame:
    """Raw duration text parsed to milliseconds and checked against the record."""
    raw = pit_stops_log.distinct()
    parsed = fn.duration_ms("duration")
    status = (
        F.when(F.col("parsed_ms").isNull(), "unparsed")
        .when(F.col("parsed_ms") == F.col("milliseconds"), "match")
        .otherwise("mismatch")
    )
    return raw.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "stop",
        "file_date",
        "duration",
        "milliseconds",
        parsed.alias("parsed_ms"),
    ).withColumn("status", status)


def driver_stints(lap_times: DataFrame, pit_stops_log: DataFrame) -> DataFrame:
    """Stints between pit stops: laps 1..p1, p1+1..p2, ..., pk+1..last lap.

    A car's pit laps (a handful) are gathered into a sorted array; its stint
    ends are those within 1..last lap plus the last lap. A lap belongs to
    stint 1 + (number of ends before it). Everything after the per-car window
    stays on the car's partition.
    """
    car = Window.partitionBy(*CAR)
    laps = single_row_cars(lap_times).withColumn("_last", F.max("lap").over(car))
    stops = pit_laps(pit_stops_log).groupBy(*CAR).agg(F.collect_set("lap").alias("_pits"))
    last = F.col("_last")
    ends = F.array_sort(
        F.array_distinct(
            F.concat(
                F.filter(F.coalesce(F.col("_pits"), F.array().cast("array<int>")), lambda p: (p >= 1) & (p <= last)),
                F.array(last),
            )
        )
    )
    per_lap = laps.join(stops, CAR, "left").withColumn("_ends", ends)
    lap_stint = (
        per_lap.where(F.col("lap") >= 1)
        .withColumn("stint", F.size(F.filter("_ends", lambda e: e < F.col("lap"))) + 1)
        .groupBy(*CAR, "stint")
        .agg(F.count(F.lit(1)).alias("timed_laps"), F.avg("milliseconds").alias("avg_ms"))
    )
    bounds = (
        per_lap.groupBy(*CAR)
        .agg(F.first("_ends").alias("_ends"))
        .select(*CAR, "_ends", F.posexplode("_ends").alias("_i", "last_lap"))
        .select(
            *CAR,
            (F.col("_i") + 1).cast("int").alias("stint"),
            F.when(F.col("_i") == 0, F.lit(1)).otherwise(F.element_at("_ends", F.col("_i")) + 1).alias("first_lap"),
            "last_lap",
        )
        .where(F.col("first_lap") <= F.col("last_lap"))
    )
    return bounds.join(lap_stint, [*CAR, "stint"], "left").select(
        *CAR,
        "stint",
        "first_lap",
        "last_lap",
        F.coalesce(F.col("timed_laps"), F.lit(0)).cast("bigint").alias("timed_laps"),
        "avg_ms",
    )


def pit_stop_loss_by_circuit(lap_times: DataFrame, pit_stops_log: DataFrame, races: DataFrame) -> DataFrame:
    """Race time that a pit stop costs at each circuit.

    A stop's loss is the time of its lap and the next one beyond two normal laps
    of the same car. Normal is the median of its laps that are neither the first,
    nor a stop lap, nor the one after. Back-to-back stops don't count.
    """
    stops = pit_laps(pit_stops_log).groupBy(*CAR).agg(F.collect_set("lap").alias("_stops"))
    car = Window.partitionBy(*CAR)
    following = car.orderBy("lap")
    stop = lambda shift: F.coalesce(F.array_contains("_stops", F.col("lap") + shift), F.lit(False))
    normal = F.when((F.col("lap") > 1) & ~stop(0) & ~stop(-1), F.col("milliseconds"))
    laps = single_row_cars(lap_times).join(stops, CAR, "left").where(F.col("lap").isNotNull())
    laps = laps.select(
        *CAR, "lap", "milliseconds", stop(0).alias("_stop"), stop(1).alias("_again"), F.median(normal).over(car).alias("_normal"),
        F.when(F.lead("lap").over(following) == F.col("lap") + 1, F.lead("milliseconds").over(following)).alias("_next"),
    )
    loss = F.col("milliseconds") + F.col("_next") - 2 * F.col("_normal")
    counted = laps.where("_stop AND lap > 1 AND NOT _again").select("race_id", loss.alias("_loss")).where("_loss IS NOT NULL")
    placed = counted.join(races.where("circuit_id IS NOT NULL").select("race_id", "circuit_id"), "race_id")
    return placed.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("stops"), F.avg("_loss").alias("mean_loss_ms"), F.median("_loss").alias("median_loss_ms")
    )


def overtakes(lap_times: DataFrame, pit_stops_log: DataFrame) -> DataFrame:
    """Who passed whom on which lap: behind on the lap before, ahead on this one.

    ``kind`` is ``pit`` if the passed car stopped on one of both laps, else
    ``track``. Cars are matched by the places that they moved across: either the
    passed car stood on one that the other car gained, or the other car now stands on
    one that the passed car lost. So the work follows the places that change hands,
    not the pairs of cars in a race. Both cases look for the car on a place after a
    lap, the lap before or this one, so one join answers them.
    """
    laps = Window.partitionBy(*CAR).orderBy("lap")
    before = F.when(F.lag("lap").over(laps) == F.col("lap") - 1, F.lag("position").over(laps))
    after = F.when(F.lead("lap").over(laps) == F.col("lap") + 1, F.lead("position").over(laps))
    # Cars are dropped whole, so this may follow the window over laps, and uses its sort.
    timed = single_row_cars(lap_times.select(*CAR, "lap", "position", before.alias("before"), after.alias("after")))
    stops = pit_laps(pit_stops_log).groupBy(*CAR).agg(F.collect_set("lap").alias("_stops"))
    stopped = lambda shift: F.coalesce(F.array_contains("_stops", F.col("lap") + shift), F.lit(False))
    cars = timed.where("lap IS NOT NULL AND driver_id IS NOT NULL AND position IS NOT NULL").join(stops, CAR, "left")

    gained = F.col("position") < F.col("before")
    crossed = F.when(gained, F.sequence(F.col("position"), F.col("before") - 1)).otherwise(F.sequence(F.col("before") + 1, F.col("position") - 1))
    moved = cars.where("position < before OR position > before + 1").select(
        *CAR, gained.alias("gained"), F.least("position", "before").alias("front"), (stopped(0) | stopped(-1)).alias("pit"),
        (F.col("lap") - gained.cast("int")).alias("at"), F.explode(crossed).alias("place"),
    )
    standing = cars.select(
        "race_id", F.col("lap").alias("at"), F.col("position").alias("place"), F.col("driver_id").alias("other"),
        F.col("before").alias("other_before"), F.col("after").alias("other_after"), (stopped(0) | stopped(1)).alias("other_pit"),
    )
    either = lambda gaining, losing: F.when(F.col("gained"), F.col(gaining)).otherwise(F.col(losing))
    passed = moved.join(standing, ["race_id", "at", "place"]).where(either("other_after", "other_before") > F.col("front"))
    return passed.select(
        "race_id", (F.col("at") + F.col("gained").cast("int")).alias("lap"), either("driver_id", "other").alias("driver_id"),
        either("other", "driver_id").alias("passed_driver_id"), F.when(either("other_pit", "pit"), "pit").otherwise("track").alias("kind"),
    )


def undercut_success(lap_times: DataFrame, pit_stops_log: DataFrame, races: DataFrame, within: int = 5) -> DataFrame:
    """How often stopping before the car just ahead gained the place, per circuit.

    An attempt is a stop while another car is one place ahead that stops 1 to
    ``within`` laps later. It succeeds if the first car is ahead on the lap after
    that stop. Both cars must still be timed then.
    """
    timed = single_row_cars(lap_times).where("lap IS NOT NULL AND position IS NOT NULL AND driver_id IS NOT NULL")
    timed = timed.select("race_id", "driver_id", "lap", "position")
    stops = pit_laps(pit_stops_log).where("lap IS NOT NULL")
    at = lambda car, lap, place: timed.select("race_id", F.col("driver_id").alias(car), F.col("lap").alias(lap), F.col("position").alias(place))
    behind = stops.select("race_id", F.col("driver_id").alias("car"), F.col("lap").alias("stop"), (F.col("lap") - 1).alias("before"))
    behind = behind.join(at("car", "before", "place"), ["race_id", "car", "before"]).withColumn("next_place", F.col("place") - 1)
    pairs = behind.join(at("rival", "before", "next_place"), ["race_id", "before", "next_place"])
    # One row per lap in which the rival's stop may fall keeps this an equi-join.
    laps = F.explode(F.sequence(F.col("stop"), F.col("stop") + within)).alias("rival_stop")
    answered = pairs.select("race_id", "car", "rival", "stop", laps).join(
        stops.select("race_id", F.col("driver_id").alias("rival"), F.col("lap").alias("rival_stop")), ["race_id", "rival", "rival_stop"]
    )
    answered = answered.groupBy("race_id", "car", "rival", "stop").agg((F.min("rival_stop") + 1).alias("after")).where("after > stop + 1")
    ended = answered.join(at("car", "after", "car_place"), ["race_id", "car", "after"]).join(at("rival", "after", "rival_place"), ["race_id", "rival", "after"])
    placed = ended.join(races.where("circuit_id IS NOT NULL").select("race_id", "circuit_id"), "race_id")
    won = F.count(F.when(F.col("car_place") < F.col("rival_place"), True))
    return placed.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("attempts"), won.alias("successes")).withColumn(
        "success_share", F.col("successes") / F.col("attempts")
    )


def qualifying_best_times(qualifying: DataFrame) -> DataFrame:
    """Session times in milliseconds and each car's best of the three."""
    q = {s: fn.lap_time_ms(s) for s in ("q1", "q2", "q3")}
    return qualifying.select(
        "qualify_id",
        "race_id",
        "driver_id",
        q["q1"].alias("q1_ms"),
        q["q2"].alias("q2_ms"),
        q["q3"].alias("q3_ms"),
        F.least(q["q1"], q["q2"], q["q3"]).alias("best_ms"),
    )


def approx_lap_time_quantiles(lap_times: DataFrame, races: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile lap time per circuit, from mergeable sketches.

    ``accuracy`` bounds the rank error to 1/accuracy of the circuit's laps.
    """
    timed = (
        lap_times
        .where(F.col("milliseconds").isNotNull())
        .join(races.select("race_id", "circuit_id"), "race_id")
    )
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return (
        timed.groupBy("circuit_id")
        .agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
        .select("circuit_id", "laps", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"))
    )


def stratified_lap_sample(
    lap_times: DataFrame, fraction: float = 0.01, seed: int = 42, accuracy: int = 10000
) -> DataFrame:
    """About ``fraction`` of every race's laps, at least one row per race.

    Each row gets a uniform key from a seeded hash of its values; a race keeps
    the rows whose key is at most its ``fraction`` quantile. The quantile comes
    from a mergeable sketch, so no race is sorted in one task, and the same
    seed and input give the same rows.
    """
    laps = lap_times
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in laps.columns]).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double")
    keyed = laps.withColumn("_u", key / F.lit(float(2**63)))
    cut = keyed.groupBy("race_id").agg(F.percentile_approx("_u", fraction, accuracy).alias("_cut"))
    return keyed.join(cut, "race_id").where(F.col("_u") <= F.col("_cut")).select(*laps.columns)


def lap_time_anomalies(lap_times: DataFrame, pit_stops_log: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Laps that are abnormal for their car, race and lap.

    * ``timing_mismatch``: the lap's text time and its milliseconds disagree,
      or the milliseconds are not positive.
    * ``slow`` / ``fast``: on a racing lap (not the opening lap, not a pit
      in- or out-lap), the lap's ratio to the median of all cars on that lap
      number (which absorbs safety-car and weather laps) is more than
      ``threshold`` robust deviations (1.4826 x median absolute deviation of
      the car's own ratios) from the car's median ratio.

    Every statistic is an exact median over a car or a race lap, both bounded
    groups; cars holding two rows for one lap are left out.
    """
    laps = single_row_cars(lap_times).where(F.col("lap").isNotNull())
    text_ms = fn.lap_time_ms("time")
    mismatch = (F.col("milliseconds") <= 0) | (text_ms.isNotNull() & (text_ms != F.col("milliseconds")))
    pit = pit_laps(pit_stops_log)
    around_pit = pit.unionByName(pit.select("race_id", "driver_id", (F.col("lap") + 1).alias("lap"))).distinct()
    racing = (
        laps.where((F.col("lap") > 1) & F.col("milliseconds").isNotNull() & ~F.coalesce(mismatch, F.lit(False)))
        .join(around_pit, ["race_id", "driver_id", "lap"], "left_anti")
    )
    lap_median = racing.groupBy("race_id", "lap").agg(F.percentile("milliseconds", 0.5).alias("lap_median"))
    ratios = racing.join(lap_median, ["race_id", "lap"]).withColumn("ratio", F.col("milliseconds") / F.col("lap_median"))
    car_median = ratios.groupBy(*CAR).agg(F.percentile("ratio", 0.5).alias("car_ratio"))
    spread = (
        ratios.join(car_median, CAR)
        .groupBy(*CAR)
        .agg(F.percentile(F.abs(F.col("ratio") - F.col("car_ratio")), 0.5).alias("mad"), F.first("car_ratio").alias("car_ratio"))
    )
    scored = ratios.join(spread, CAR).withColumn(
        "z_score", (F.col("ratio") - F.col("car_ratio")) / (F.lit(1.4826) * F.col("mad"))
    )
    outliers = scored.where(F.col("mad") > 0).where(F.abs(F.col("z_score")) > threshold).select(
        *CAR,
        "lap",
        "milliseconds",
        (F.col("lap_median") * F.col("car_ratio")).alias("expected_ms"),
        "z_score",
        F.when(F.col("z_score") > 0, "slow").otherwise("fast").alias("reason"),
    )
    timing = laps.where(F.coalesce(mismatch, F.lit(False))).select(
        *CAR,
        "lap",
        "milliseconds",
        text_ms.cast("double").alias("expected_ms"),
        F.lit(None).cast("double").alias("z_score"),
        F.lit("timing_mismatch").alias("reason"),
    )
    return outliers.unionByName(timing)
