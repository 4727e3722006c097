"""Runnable reports: each takes a session and the landed-drops folder.

"Current" tables are the processed tables after the last drop, derived from the
landed drops in one pass (see ``ingest.current_table``); calendars, circuits,
drivers and teams are the last drop's snapshots.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import session
from paddock.jobs import core
from paddock.operators import tables as tb
from paddock.plans import circuits, effects, features, forecasts, graphs, ingest, laps, marts, models, quality, seasons
from paddock.sources.landing import LandingTables
from paddock.sources.schemas import DATASETS


class Current:
    """The processed tables after drop ``upto`` (default: the last drop).

    Derived from the landed drops by default. Given a ``warehouse`` that the
    loads maintain (and no ``upto``), the stored processed tables are read
    instead, which is what a deployment's reports do.
    """

    def __init__(self, spark: SparkSession, root: str, upto: str | None = None, warehouse=None):
        self.spark = spark
        self.source = LandingTables(spark, root)
        self.upto = upto
        self.warehouse = warehouse

    def _table(self, name: str, distinct: bool = False) -> DataFrame:
        if self.warehouse is not None and self.upto is None:
            spec = ingest.SPECS[name]
            stored = self.warehouse.read(self.spark, name).select(*spec.output_columns, "file_date")
            return stored.distinct() if distinct else stored
        return ingest.current_table(self.source, name, self.upto, distinct)

    @cached_property
    def results(self) -> DataFrame:
        return self._table("results")

    @cached_property
    def lap_times(self) -> DataFrame:
        return self._table("lap_times")

    @cached_property
    def pit_stops(self) -> DataFrame:
        return self._table("pit_stops")

    @cached_property
    def qualifying(self) -> DataFrame:
        return self._table("qualifying")

    @cached_property
    def distinct_lap_times(self) -> DataFrame:
        """Current lap times, exact repeated rows once."""
        return self._table("lap_times", distinct=True)

    @cached_property
    def distinct_pit_stops(self) -> DataFrame:
        return self._table("pit_stops", distinct=True)

    @cached_property
    def distinct_qualifying(self) -> DataFrame:
        return self._table("qualifying", distinct=True)

    @cached_property
    def races(self) -> DataFrame:
        return self._table("races")

    @cached_property
    def circuits(self) -> DataFrame:
        return self._table("circuits")

    @cached_property
    def drivers(self) -> DataFrame:
        return self._table("drivers")

    @cached_property
    def constructors(self) -> DataFrame:
        return self._table("constructors")

    def raw_last(self, dataset: str) -> DataFrame:
        dates = [d for d in self.source.drop_dates(dataset) if self.upto is None or d <= self.upto]
        return self.source.drop(dataset, dates[-1])


# --- calendar and results ----------------------------------------------------------


def season_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every season's races in order with circuit name, location and country."""
    c = Current(spark, root)
    return seasons.season_calendar(c.races, c.circuits)


def driver_form_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Each result with the driver's points over it and the four before it."""
    c = Current(spark, root)
    return seasons.driver_form_rolling(c.results, c.races)


def championship_progression(spark: SparkSession, root: str) -> DataFrame:
    """Running points and championship place of each driver after every race."""
    c = Current(spark, root)
    return seasons.championship_progression(c.results, c.races)


def grid_to_finish_gain(spark: SparkSession, root: str) -> DataFrame:
    """Places gained or lost from grid to finish per driver and season."""
    c = Current(spark, root)
    return seasons.grid_to_finish_gain(c.results, c.races)


def first_win_ages(spark: SparkSession, root: str) -> DataFrame:
    """Each winner's first win and age on that day, youngest first."""
    c = Current(spark, root)
    return seasons.first_win_ages(c.results, c.races, c.raw_last("drivers"))


def constructor_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Share of each team's cars per season that were not classified."""
    c = Current(spark, root)
    return seasons.constructor_reliability(c.results, c.races)


def constructor_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cars entered, points, wins, podiums and one-two finishes per team season."""
    c = Current(spark, root)
    return seasons.constructor_season_summary(c.results, c.races, c.constructors)


def driver_career_summary(spark: SparkSession, root: str) -> DataFrame:
    """Starts, wins, podiums, points, retirements, best finish, seasons."""
    c = Current(spark, root)
    return seasons.driver_career_summary(c.results, c.races, c.drivers)


def nationality_points_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Points per driver nationality and season, spelling variants merged."""
    c = Current(spark, root)
    return seasons.nationality_points_by_season(c.results, c.races, c.drivers)


def finish_position_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Finishes in each of the first ten places per driver and season."""
    c = Current(spark, root)
    return seasons.finish_position_matrix(c.results, c.races)


def points_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Points per season, season-team and season-team-driver, and in total."""
    c = Current(spark, root)
    return seasons.points_rollup(c.results, c.races)


def teammate_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Team-mate pairs and how often each finished ahead of the other."""
    c = Current(spark, root)
    return seasons.teammate_head_to_head(c.results, c.races)


def pole_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Poles per driver and season and how many became wins."""
    c = Current(spark, root)
    return seasons.pole_conversion(c.distinct_qualifying, c.results, c.races)


def qualifying_race_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per season, correlation of qualifying position with finishing position."""
    c = Current(spark, root)
    return seasons.qualifying_race_correlation(c.distinct_qualifying, c.results, c.races)


def approx_drivers_per_season(spark: SparkSession, root: str) -> DataFrame:
    """Distinct drivers and teams per season, estimated (about 1% error)."""
    c = Current(spark, root)
    return seasons.approx_drivers_per_season(c.results, c.races)


# --- laps, pit stops, qualifying ------------------------------------------------------


def race_fastest_laps(spark: SparkSession, root: str) -> DataFrame:
    """The fastest lap of every race, every car that set it."""
    return laps.race_fastest_laps(Current(spark, root).distinct_lap_times)


def circuit_lap_records(spark: SparkSession, root: str) -> DataFrame:
    """The all-time lap record of every circuit and who set it."""
    c = Current(spark, root)
    return laps.circuit_lap_records(c.distinct_lap_times, c.races)


def laps_led(spark: SparkSession, root: str) -> DataFrame:
    """Laps each driver led in each race."""
    return laps.laps_led(Current(spark, root).distinct_lap_times)


def position_changes(spark: SparkSession, root: str) -> DataFrame:
    """Places gained and lost lap by lap for every car in every race."""
    return laps.position_changes(Current(spark, root).distinct_lap_times)


def gap_to_leader(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed time and gap to the leader at the end of every lap."""
    return laps.gap_to_leader(Current(spark, root).distinct_lap_times)


def lap_time_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Spread of each car's racing laps (no opening lap, no pit-stop laps)."""
    c = Current(spark, root)
    return laps.lap_time_consistency(c.distinct_lap_times, c.source.log("pit_stops"))


def race_time_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Official race time against the sum of the car's timed laps."""
    c = Current(spark, root)
    return laps.race_time_reconciliation(c.results, c.distinct_lap_times)


def lap_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Results whose lap count disagrees with the laps timed."""
    c = Current(spark, root)
    return laps.lap_count_reconciliation(c.results, c.distinct_lap_times)


def pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stops per car and race with total, fastest and slowest time."""
    return laps.pit_stop_summary(Current(spark, root).distinct_pit_stops)


def pit_stop_loss_by_circuit(spark: SparkSession, root: str) -> DataFrame:
    """How much race time a pit stop costs at each circuit."""
    c = Current(spark, root)
    return laps.pit_stop_loss_by_circuit(c.distinct_lap_times, c.source.log("pit_stops"), c.races)


def overtakes(spark: SparkSession, root: str) -> DataFrame:
    """Every overtake of every race: who passed whom on which lap, on the track or through a pit stop."""
    c = Current(spark, root)
    return laps.overtakes(c.distinct_lap_times, c.source.log("pit_stops"))


def undercut_success(spark: SparkSession, root: str) -> DataFrame:
    """How often stopping before the car just ahead gained the place, per circuit."""
    c = Current(spark, root)
    return laps.undercut_success(c.distinct_lap_times, c.source.log("pit_stops"), c.races)


def pit_duration_check(spark: SparkSession, root: str) -> DataFrame:
    """Raw pit stop duration text parsed and checked against milliseconds."""
    return laps.pit_duration_check(LandingTables(spark, root).log("pit_stops"))


def driver_stints(spark: SparkSession, root: str) -> DataFrame:
    """Each car's race split into stints between pit stops."""
    c = Current(spark, root)
    return laps.driver_stints(c.distinct_lap_times, c.source.log("pit_stops"))


def qualifying_best_times(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying session times in milliseconds and each car's best."""
    return laps.qualifying_best_times(Current(spark, root).distinct_qualifying)


def lap_time_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Laps abnormal for their car, race and lap: timing errors and outliers."""
    c = Current(spark, root)
    return laps.lap_time_anomalies(c.distinct_lap_times, c.source.log("pit_stops"))


def approx_lap_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile lap time per circuit."""
    c = Current(spark, root)
    return laps.approx_lap_time_quantiles(c.distinct_lap_times, c.races)


def stratified_lap_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of about ``fraction`` of every race's laps."""
    return laps.stratified_lap_sample(Current(spark, root).distinct_lap_times, fraction, seed)


def circuit_nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Each circuit's nearest other circuit by great-circle distance."""
    return circuits.nearest_circuits(Current(spark, root).circuits)


def teammate_components(spark: SparkSession, root: str) -> DataFrame:
    """Communities of drivers linked by sharing a team in a season."""
    c = Current(spark, root)
    return graphs.teammate_components(c.results, c.races)


def driver_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of drivers over who finished ahead of whom."""
    return graphs.driver_pagerank(Current(spark, root).results)


# --- quality and audit -------------------------------------------------------------


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Rows and ids that point to no known circuit, race, driver or team."""
    return quality.orphan_references(LandingTables(spark, root))


def quarantine_invalid_results(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Validate one results drop (default: the first): rows that cannot load
    go to a quarantine table partitioned by drop, the rest to the results load.
    Returns the quarantined rows with their reason."""
    source = LandingTables(spark, root)
    file_date = file_date or source.drop_dates("results")[0]
    run = session.new_run_dir(spark, "quarantine")
    accepted, rejected = quality.split_results_drop(source, file_date)
    quarantine = f"{run}/processed/results_quarantine"
    tb.overwrite_table(rejected, quarantine, f"{run}/staging/quarantine", "file_date", gather=False)
    now = F.lit(dt.datetime.now()).cast("timestamp")
    rows = ingest.with_audit(ingest.processed_rows(accepted, "results"), now)
    spec = ingest.SPECS["results"]
    path = f"{run}/processed/results"
    partition_by = tb.partition_column(spark, path, spec.partition_by, accepted.select(F.col("raceId").alias("race_id")))
    tb.upsert(rows, path, spec.keys, partition_by, f"{run}/staging/results")
    stored = tb.read_table(spark, quarantine, rejected.schema)
    return stored.select(
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "file_date",
        "reason",
    )


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows and repeated natural keys per drop of the fact tables."""
    return quality.duplicate_rows_report(LandingTables(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Results that arrived a drop or more after their race had run."""
    return quality.late_arrivals(LandingTables(spark, root))


def results_drop_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each drop's results classified as insert, update or unchanged."""
    return quality.results_drop_changes(LandingTables(spark, root))


def races_without_results(spark: SparkSession, root: str) -> DataFrame:
    """Per drop, races due by its date that still have no results."""
    return quality.races_without_results(LandingTables(spark, root))


def driver_history(spark: SparkSession, root: str) -> DataFrame:
    """A dated version of each driver's attributes per change across drops,
    kept in a stored history table updated drop by drop."""
    source = LandingTables(spark, root)
    run = session.new_run_dir(spark, "driver_history")
    path = f"{run}/driver_history"
    for file_date in source.drop_dates("drivers"):
        quality.update_driver_history(spark, path, source.drop("drivers", file_date), file_date, f"{run}/staging/{file_date}")
    columns = ["driver_id", *quality.DRIVER_ATTRIBUTES, "valid_from", "valid_to", "is_current"]
    return tb.read_table(spark, path).select(*columns)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, snake_case name, null and distinct counts of every raw column."""
    return quality.column_profile(LandingTables(spark, root), DATASETS)


def results_as_of_drop(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Processed results as they stood after drop ``file_date`` (default: the
    first), whatever was loaded since; derived, so nothing stored changes."""
    source = LandingTables(spark, root)
    file_date = file_date or source.drop_dates("results")[0]
    return ingest.current_table(source, "results", file_date)


def drop_preview(spark: SparkSession, root: str, file_date: str | None = None, n: int = 3) -> DataFrame:
    """``n`` rows of the processed results after a drop (default: the first)."""
    source = LandingTables(spark, root)
    return core.ingest_results(spark, root, file_date or source.drop_dates("results")[0]).limit(n)


# --- standings views ------------------------------------------------------------------


def season_champions(spark: SparkSession, root: str) -> DataFrame:
    """Each season's drivers' and teams' champions (ties give several)."""
    report = core.race_results_at(spark, root, None)
    drivers = marts.driver_standings(report).where(F.col("rank") == 1)
    teams = marts.constructor_standings(report).where(F.col("rank") == 1)
    return drivers.select(
        "race_year", F.lit("driver").alias("kind"), F.col("driver_name").alias("name"), "total_points", "wins"
    ).unionByName(
        teams.select("race_year", F.lit("constructor").alias("kind"), F.col("team").alias("name"), "total_points", "wins")
    )


def season_driver_standings(spark: SparkSession, root: str, year: int | None = None, warehouse=None) -> DataFrame:
    """One season's driver standings in rank order (default: the last season).

    With a ``warehouse``, only that season of its stored standings is read.
    """
    if year is None:
        year = core.season_span(spark, root)[1]
    if warehouse:
        standings = warehouse.read(spark, "driver_standings")
    else:
        source = LandingTables(spark, root)
        season = ingest.current_table(source, "races").where(F.col("race_year") == F.lit(year))
        standings = marts.driver_standings(core.race_results_at(spark, root, None, races=season))
    return standings.where(F.col("race_year") == F.lit(year)).orderBy("rank", "driver_name")


def standings_rows_per_season(spark: SparkSession, root: str) -> DataFrame:
    """Rows per season in the driver and the team standings, latest first."""
    report = core.race_results_at(spark, root, None)
    d = marts.driver_standings(report).groupBy("race_year").count().withColumn("standings", F.lit("driver"))
    t = marts.constructor_standings(report).groupBy("race_year").count().withColumn("standings", F.lit("constructor"))
    return (
        d.unionByName(t)
        .select("standings", "race_year", F.col("count").alias("row_count"))
        .orderBy(F.desc("race_year"), "standings")
    )


def reconcile_calculated_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the last scoring run's source beside rows of the scored table."""
    c = Current(spark, root)
    source = marts.calculated_source(c.results, c.drivers, c.constructors, c.races)
    target = core.calculated_at(spark, root)
    tagged = source.select(F.lit(1).alias("s"), F.lit(0).alias("t")).unionByName(
        target.select(F.lit(0).alias("s"), F.lit(1).alias("t"))
    )
    return tagged.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("target_rows"),
    )


# --- learning -----------------------------------------------------------------------


def race_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per result with what was known before its race, for learning."""
    c = Current(spark, root)
    return features.race_features(c.results, c.qualifying, c.races)


def _stored_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table, written once, since training reads it many times."""
    folder = session.new_run_dir(spark, "race_features")
    race_feature_table(spark, root).write.parquet(folder)
    return spark.read.parquet(folder)


def finish_position_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted finishing positions of the latest season, learned from all earlier ones."""
    return models.finish_positions(_stored_features(spark, root))


def retirement_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """The chance of each entry of the latest season to retire, learned from all earlier ones."""
    return models.retirement_risks(_stored_features(spark, root), models.race_lengths(Current(spark, root).results))


def title_chances(spark: SparkSession, root: str) -> DataFrame:
    """The running season's expected final points and chances of the title, after the last drop."""
    c = Current(spark, root)
    return forecasts.title_chances(c.results, c.races, dt.date.fromisoformat(c.source.drop_dates("results")[-1]))


def driver_team_effects(spark: SparkSession, root: str) -> DataFrame:
    """How much of each driver's success is the driver's, and how much the car's."""
    c = Current(spark, root)
    return effects.driver_team_effects(c.results, c.races)


def circuit_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Groups of circuits that are alike in lap times, pit stops and retirements."""
    c, folder = Current(spark, root), session.new_run_dir(spark, "circuit_profiles")
    models.circuit_profiles(c.distinct_lap_times, c.distinct_pit_stops, c.results, c.races).write.parquet(folder)
    names = c.circuits.select("circuit_id", "name")
    return models.circuit_clusters(spark.read.parquet(folder)).join(names, "circuit_id", "left")


# --- reference SQL (DuckDB over the landed tables) ------------------------------
# Independent statements of what each report returns with default parameters.

_C = ingest.CURRENT_TABLES_SQL

SEASON_CALENDAR_SQL = f"""
WITH {_C}
SELECT r.race_id, r.race_year, r.round, r.name AS race_name, r.date, r.race_timestamp, r.circuit_id,
       c.name AS circuit_name, c.location, c.country
FROM races_last r LEFT JOIN circuits_last c ON r.circuit_id = c.circuit_id
ORDER BY r.race_year, r.date, r.race_id
"""

DRIVER_FORM_ROLLING_SQL = f"""
WITH {_C},
rows AS (
  SELECT r.result_id, r.driver_id, r.race_id, ra.date AS race_date, coalesce(CAST(r.points AS DOUBLE), 0) AS p
  FROM results_current r JOIN races_last ra ON r.race_id = ra.race_id WHERE r.driver_id IS NOT NULL
)
SELECT result_id, driver_id, race_id, race_date, sum(p) OVER w AS form_points,
       CAST(count(*) OVER w AS INTEGER) AS form_results, sum(p) OVER w / count(*) OVER w AS form_avg
FROM rows
WINDOW w AS (PARTITION BY driver_id ORDER BY race_date ASC NULLS FIRST, race_id ASC NULLS FIRST,
             result_id ASC NULLS FIRST ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

GRID_TO_FINISH_GAIN_SQL = f"""
WITH {_C}
SELECT ra.race_year, r.driver_id, count(*) AS races, CAST(sum(r.grid - r.position) AS BIGINT) AS total_gain,
       avg(r.grid - r.position) AS avg_gain, CAST(max(r.grid - r.position) AS INTEGER) AS best_gain,
       CAST(min(r.grid - r.position) AS INTEGER) AS worst_gain
FROM results_current r JOIN races_last ra ON r.race_id = ra.race_id
WHERE r.driver_id IS NOT NULL AND r.grid > 0 AND r.position IS NOT NULL
GROUP BY ra.race_year, r.driver_id
"""

FIRST_WIN_AGES_SQL = f"""
WITH {_C},
wins AS (
  SELECT r.driver_id, r.race_id, ra.date AS d,
         row_number() OVER (PARTITION BY r.driver_id ORDER BY ra.date NULLS LAST, r.race_id) AS rn
  FROM results_current r JOIN races_last ra ON r.race_id = ra.race_id
  WHERE r.position = 1 AND r.driver_id IS NOT NULL
),
people AS (SELECT * FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers) AND dob IS NOT NULL)
SELECT w.driver_id, p.name.forename || ' ' || p.name.surname AS driver_name, w.race_id AS first_win_race_id,
       w.d AS first_win_date, CAST(datediff('day', p.dob, w.d) AS INTEGER) AS age_days
FROM wins w JOIN people p ON p.driverId = w.driver_id WHERE w.rn = 1
ORDER BY age_days, w.driver_id
"""

CONSTRUCTOR_RELIABILITY_SQL = f"""
WITH {_C}
SELECT ra.race_year, r.constructor_id, count(*) AS entries,
       count(CASE WHEN r.position IS NULL THEN 1 END) AS retirements,
       count(CASE WHEN r.position IS NULL THEN 1 END) / count(*) AS retirement_rate
FROM results_current r JOIN races_last ra ON r.race_id = ra.race_id
WHERE r.constructor_id IS NOT NULL GROUP BY ra.race_year, r.constructor_id
"""

CONSTRUCTOR_SEASON_SUMMARY_SQL = f"""
WITH {_C},
rows AS (
  SELECT r.*, ra.race_year FROM results_current r JOIN races_last ra ON r.race_id = ra.race_id
  WHERE r.constructor_id IS NOT NULL
),
s AS (
  SELECT race_year, constructor_id, count(*) AS entries, coalesce(sum(CAST(points AS DOUBLE)), 0) AS points,
         count(CASE WHEN position = 1 THEN 1 END) AS wins, count(CASE WHEN position <= 3 THEN 1 END) AS podiums
  FROM rows GROUP BY race_year, constructor_id
),
o AS (
  SELECT race_year, constructor_id, count(*) AS one_twos FROM (
    SELECT race_year, constructor_id, race_id FROM rows GROUP BY race_year, constructor_id, race_id
    HAVING bool_or(position = 1) AND bool_or(position = 2)
  ) GROUP BY race_year, constructor_id
)
SELECT s.race_year, s.constructor_id, k.name AS team, s.entries, s.points, s.wins, s.podiums,
       coalesce(o.one_twos, 0) AS one_twos
FROM s LEFT JOIN o ON s.race_year = o.race_year AND s.constructor_id = o.constructor_id
LEFT JOIN constructors_last k ON s.constructor_id = k.constructor_id
"""

DRIVER_CAREER_SUMMARY_SQL = f"""
WITH {_C}
SELECT r.driver_id, d.name AS driver_name, count(DISTINCT r.race_id) AS starts,
       count(CASE WHEN r.position = 1 THEN 1 END) AS wins, count(CASE WHEN r.position <= 3 THEN 1 END) AS podiums,
       coalesce(sum(CAST(r.points AS DOUBLE)), 0) AS points, count(CASE WHEN r.position IS NULL THEN 1 END) AS retirements,
       min(r.position) AS best_finish, min(ra.race_year) AS first_year, max(ra.race_year) AS last_year
FROM results_current r LEFT JOIN races_last ra ON r.race_id = ra.race_id
LEFT JOIN drivers_last d ON r.driver_id = d.driver_id
WHERE r.driver_id IS NOT NULL GROUP BY r.driver_id, d.name
"""

NATIONALITY_POINTS_BY_SEASON_SQL = f"""
WITH {_C}
SELECT ra.race_year, upper(trim(d.nationality)) AS nationality, count(DISTINCT r.driver_id) AS drivers,
       coalesce(sum(CAST(r.points AS DOUBLE)), 0) AS points
FROM results_current r JOIN races_last ra ON r.race_id = ra.race_id JOIN drivers_last d ON r.driver_id = d.driver_id
GROUP BY ra.race_year, upper(trim(d.nationality))
"""

FINISH_POSITION_MATRIX_SQL = f"""
WITH {_C}
SELECT ra.race_year, r.driver_id,
       count(CASE WHEN position = 1 THEN 1 END) AS p1, count(CASE WHEN position = 2 THEN 1 END) AS p2,
       count(CASE WHEN position = 3 THEN 1 END) AS p3, count(CASE WHEN position = 4 THEN 1 END) AS p4,
       count(CASE WHEN position = 5 THEN 1 END) AS p5, count(CASE WHEN position = 6 THEN 1 END) AS p6,
       count(CASE WHEN position = 7 THEN 1 END) AS p7, count(CASE WHEN position = 8 THEN 1 END) AS p8,
       count(CASE WHEN position = 9 THEN 1 END) AS p9, count(CASE WHEN position = 10 THEN 1 END) AS p10,
       count(CASE WHEN position > 10 THEN 1 END) AS others, count(CASE WHEN position IS NULL THEN 1 END) AS unclassified
FROM results_current r JOIN races_last ra ON r.race_id = ra.race_id
WHERE r.driver_id IS NOT NULL GROUP BY ra.race_year, r.driver_id
"""

POINTS_ROLLUP_SQL = f"""
WITH {_C},
rows AS (SELECT r.*, ra.race_year FROM results_current r JOIN races_last ra ON r.race_id = ra.race_id)
SELECT CAST(CASE grouping(race_year, constructor_id, driver_id) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       race_year, constructor_id, driver_id, coalesce(sum(CAST(points AS DOUBLE)), 0) AS points, count(*) AS entries
FROM rows GROUP BY ROLLUP (race_year, constructor_id, driver_id)
"""

TEAMMATE_HEAD_TO_HEAD_SQL = f"""
WITH {_C},
cars AS (
  SELECT ra.race_year, r.race_id, r.constructor_id, r.driver_id, min(r.position) AS pos
  FROM results_current r JOIN races_last ra ON r.race_id = ra.race_id
  WHERE r.constructor_id IS NOT NULL AND r.driver_id IS NOT NULL AND r.position IS NOT NULL
  GROUP BY ra.race_year, r.race_id, r.constructor_id, r.driver_id
)
SELECT a.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       count(DISTINCT a.race_id) AS races, count(CASE WHEN a.pos < b.pos THEN 1 END) AS a_ahead,
       count(CASE WHEN b.pos < a.pos THEN 1 END) AS b_ahead
FROM cars a JOIN cars b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY a.race_year, a.constructor_id, a.driver_id, b.driver_id
"""

POLE_CONVERSION_SQL = f"""
WITH {_C},
poles AS (SELECT DISTINCT race_id, driver_id FROM qualifying_current WHERE position = 1 AND driver_id IS NOT NULL),
wins AS (SELECT DISTINCT race_id, driver_id FROM results_current WHERE position = 1)
SELECT ra.race_year, p.driver_id, count(*) AS poles, count(w.race_id) AS converted,
       count(w.race_id) / count(*) AS conversion_rate
FROM poles p JOIN races_last ra ON p.race_id = ra.race_id
LEFT JOIN wins w ON w.race_id = p.race_id AND w.driver_id = p.driver_id
GROUP BY ra.race_year, p.driver_id
"""

QUALIFYING_RACE_CORRELATION_SQL = f"""
WITH {_C},
q AS (SELECT DISTINCT * FROM qualifying_current),
pairs AS (
  SELECT ra.race_year, CAST(q.position AS DOUBLE) AS x, CAST(r.position AS DOUBLE) AS y
  FROM q JOIN results_current r ON q.race_id = r.race_id AND q.driver_id = r.driver_id
  JOIN races_last ra ON ra.race_id = q.race_id
  WHERE q.position IS NOT NULL AND r.position IS NOT NULL
)
SELECT race_year, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM pairs GROUP BY race_year
"""

CHAMPIONSHIP_PROGRESSION_SQL = f"""
WITH {_C},
rp AS (
  SELECT ra.race_year, r.race_id, ra.date AS race_date, r.driver_id, sum(coalesce(CAST(r.points AS DOUBLE), 0)) AS race_points
  FROM results_current r JOIN races_last ra ON r.race_id = ra.race_id
  WHERE r.driver_id IS NOT NULL GROUP BY ra.race_year, r.race_id, ra.date, r.driver_id
),
k AS (
  SELECT race_year, race_id, row_number() OVER (PARTITION BY race_year ORDER BY race_date, race_id) AS k
  FROM (SELECT DISTINCT race_year, race_id, race_date FROM rp)
),
cum AS (
  SELECT rp.*, k.k, sum(race_points) OVER (PARTITION BY rp.race_year, rp.driver_id ORDER BY k.k) AS cumulative_points
  FROM rp JOIN k ON rp.race_year IS NOT DISTINCT FROM k.race_year AND rp.race_id = k.race_id
)
SELECT q.race_year, q.race_id, q.race_date, q.driver_id, q.race_points, q.cumulative_points,
       CAST(1 + (
         SELECT count(*) FROM (
           SELECT e.driver_id, arg_max(e.cumulative_points, e.k) AS c FROM cum e
           WHERE e.race_year IS NOT DISTINCT FROM q.race_year AND e.k <= q.k GROUP BY e.driver_id
         ) WHERE c > q.cumulative_points) AS INTEGER) AS place
FROM cum q
"""

_LAPS = "(SELECT DISTINCT * FROM lap_times_current)"

_SINGLE_ROW_CARS = f"""
laps AS {_LAPS},
doubled AS (SELECT DISTINCT race_id, driver_id FROM laps GROUP BY race_id, driver_id, lap HAVING count(*) > 1),
cars AS (SELECT laps.* FROM laps ANTI JOIN doubled
         ON laps.race_id = doubled.race_id AND laps.driver_id IS NOT DISTINCT FROM doubled.driver_id)
"""

RACE_FASTEST_LAPS_SQL = f"""
WITH {_C},
l AS (SELECT *, min(milliseconds) OVER (PARTITION BY race_id) AS m FROM {_LAPS} WHERE milliseconds IS NOT NULL)
SELECT race_id, driver_id, lap, milliseconds FROM l WHERE milliseconds = m
"""

CIRCUIT_LAP_RECORDS_SQL = f"""
WITH {_C},
l AS (
  SELECT ra.circuit_id, l.race_id, ra.race_year, l.driver_id, l.lap, l.milliseconds,
         min(l.milliseconds) OVER (PARTITION BY ra.circuit_id) AS m
  FROM {_LAPS} l JOIN races_last ra ON l.race_id = ra.race_id WHERE l.milliseconds IS NOT NULL
)
SELECT circuit_id, race_id, race_year, driver_id, lap, milliseconds FROM l WHERE milliseconds = m
"""

LAPS_LED_SQL = f"""
WITH {_C}
SELECT race_id, driver_id, count(DISTINCT lap) AS laps_led, min(lap) AS first_lap_led, max(lap) AS last_lap_led
FROM {_LAPS} WHERE position = 1 GROUP BY race_id, driver_id
"""

POSITION_CHANGES_SQL = f"""
WITH {_C}, {_SINGLE_ROW_CARS},
p AS (
  SELECT *, lag(lap) OVER w AS pl, lag(position) OVER w AS pp FROM cars
  WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap)
),
d AS (
  SELECT *, CASE WHEN pl = lap - 1 AND position IS NOT NULL AND pp IS NOT NULL THEN pp - position END AS delta FROM p
)
SELECT race_id, driver_id,
       CAST(coalesce(sum(CASE WHEN delta > 0 THEN delta END), 0) AS BIGINT) AS places_gained,
       CAST(coalesce(sum(CASE WHEN delta < 0 THEN -delta END), 0) AS BIGINT) AS places_lost,
       arg_min_null(position, lap) AS start_position, arg_max_null(position, lap) AS end_position
FROM d GROUP BY race_id, driver_id
"""

GAP_TO_LEADER_SQL = f"""
WITH {_C}, {_SINGLE_ROW_CARS},
t AS (
  SELECT race_id, lap, driver_id, sum(milliseconds) OVER w AS elapsed_ms, count(milliseconds) OVER w AS timed
  FROM cars WHERE lap >= 1
  WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
d AS (SELECT race_id, lap, driver_id, CAST(elapsed_ms AS BIGINT) AS elapsed_ms FROM t WHERE timed = lap)
SELECT race_id, lap, driver_id, elapsed_ms, min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS leader_ms,
       elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS gap_ms
FROM d
"""

_PIT_LAPS = "(SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap FROM pit_stops)"

LAP_TIME_CONSISTENCY_SQL = f"""
WITH {_C},
pits AS {_PIT_LAPS},
r AS (
  SELECT l.* FROM {_LAPS} l ANTI JOIN pits ON l.race_id = pits.race_id AND l.driver_id = pits.driver_id AND l.lap = pits.lap
  WHERE l.lap > 1 AND l.milliseconds IS NOT NULL
)
SELECT race_id, driver_id, count(*) AS laps, avg(milliseconds) AS mean_ms, stddev_samp(milliseconds) AS stddev_ms,
       min(milliseconds) AS best_ms, CAST(median(milliseconds) AS DOUBLE) AS median_ms
FROM r GROUP BY race_id, driver_id HAVING count(*) >= 2
"""

RACE_TIME_RECONCILIATION_SQL = f"""
WITH {_C}, {_SINGLE_ROW_CARS},
sums AS (
  SELECT race_id, driver_id, CAST(sum(milliseconds) AS BIGINT) AS lap_sum_ms, count(*) AS timed_laps
  FROM cars GROUP BY race_id, driver_id
)
SELECT r.result_id, r.race_id, r.driver_id, CAST(r.milliseconds AS BIGINT) AS result_ms, s.lap_sum_ms, s.timed_laps,
       CAST(r.milliseconds AS BIGINT) - s.lap_sum_ms AS diff_ms
FROM results_current r JOIN sums s ON r.race_id = s.race_id AND r.driver_id = s.driver_id
WHERE r.milliseconds IS NOT NULL
"""

LAP_COUNT_RECONCILIATION_SQL = f"""
WITH {_C},
t AS (SELECT race_id, driver_id, count(DISTINCT lap) AS timed FROM lap_times_current GROUP BY race_id, driver_id),
x AS (
  SELECT r.result_id, r.race_id, r.driver_id, coalesce(r.laps, 0) AS result_laps,
         CAST(coalesce(t.timed, 0) AS BIGINT) AS timed_laps
  FROM results_current r LEFT JOIN t ON r.race_id = t.race_id AND r.driver_id = t.driver_id
  WHERE r.race_id IS NOT NULL AND r.driver_id IS NOT NULL
    AND r.race_id IN (SELECT race_id FROM lap_times_current WHERE race_id IS NOT NULL)
)
SELECT * FROM x WHERE result_laps <> timed_laps
"""

PIT_STOP_LOSS_BY_CIRCUIT_SQL = f"""
WITH {_C}, {_SINGLE_ROW_CARS},
stop_laps AS (SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap FROM pit_stops WHERE lap IS NOT NULL),
flagged AS (
  SELECT c.*, EXISTS (FROM stop_laps s WHERE s.race_id = c.race_id AND s.driver_id = c.driver_id AND s.lap = c.lap) AS stopped,
         EXISTS (FROM stop_laps s WHERE s.race_id = c.race_id AND s.driver_id = c.driver_id AND s.lap = c.lap - 1) AS after_stop,
         EXISTS (FROM stop_laps s WHERE s.race_id = c.race_id AND s.driver_id = c.driver_id AND s.lap = c.lap + 1) AS stops_again
  FROM cars c
),
normal AS (
  SELECT race_id, driver_id, median(milliseconds) AS ms FROM flagged
  WHERE lap > 1 AND NOT stopped AND NOT after_stop GROUP BY race_id, driver_id
),
losses AS (
  SELECT ra.circuit_id, a.milliseconds + b.milliseconds - 2 * n.ms AS loss
  FROM flagged a JOIN cars b ON a.race_id = b.race_id AND a.driver_id = b.driver_id AND b.lap = a.lap + 1
  JOIN normal n ON a.race_id = n.race_id AND a.driver_id = n.driver_id
  JOIN races_last ra ON ra.race_id = a.race_id
  WHERE a.stopped AND a.lap > 1 AND NOT a.stops_again
)
SELECT circuit_id, count(*) AS stops, avg(loss) AS mean_loss_ms, median(loss) AS median_loss_ms
FROM losses WHERE loss IS NOT NULL AND circuit_id IS NOT NULL GROUP BY circuit_id
"""

PIT_STOP_SUMMARY_SQL = f"""
WITH {_C}
SELECT race_id, driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       min(milliseconds) AS fastest_ms, max(milliseconds) AS slowest_ms, max(lap) AS last_stop_lap
FROM (SELECT DISTINCT * FROM pit_stops_current) GROUP BY race_id, driver_id
"""

PIT_DURATION_CHECK_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM pit_stops),
p AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(duration, '[0-9]+\.[0-9]{3}')
        THEN TRY_CAST(regexp_extract(duration, '^([0-9]+)\.', 1) AS BIGINT) * 1000
             + TRY_CAST(regexp_extract(duration, '\.([0-9]{3})$', 1) AS BIGINT)
      WHEN regexp_full_match(duration, '[0-9]+:[0-9]{2}\.[0-9]{3}')
        THEN (TRY_CAST(regexp_extract(duration, '^([0-9]+):', 1) AS BIGINT) * 60
              + TRY_CAST(regexp_extract(duration, ':([0-9]{2})\.', 1) AS BIGINT)) * 1000
             + TRY_CAST(regexp_extract(duration, '\.([0-9]{3})$', 1) AS BIGINT)
    END AS parsed_ms
  FROM d
)
SELECT raceId AS race_id, driverId AS driver_id, stop, file_date, duration, milliseconds, parsed_ms,
       CASE WHEN parsed_ms IS NULL THEN 'unparsed' WHEN parsed_ms = milliseconds THEN 'match' ELSE 'mismatch' END AS status
FROM p
"""

DRIVER_STINTS_SQL = f"""
WITH {_C}, {_SINGLE_ROW_CARS},
last AS (SELECT race_id, driver_id, max(lap) AS last_lap FROM cars GROUP BY race_id, driver_id),
pits AS (
  SELECT DISTINCT p.race_id, p.driver_id, p.lap FROM {_PIT_LAPS} p
  JOIN last ON p.race_id = last.race_id AND p.driver_id = last.driver_id
  WHERE p.lap >= 1 AND p.lap <= last.last_lap
),
ends AS (SELECT race_id, driver_id, lap AS end_lap FROM pits UNION SELECT race_id, driver_id, last_lap FROM last),
b AS (
  SELECT *, coalesce(lag(end_lap) OVER (PARTITION BY race_id, driver_id ORDER BY end_lap) + 1, 1) AS first_lap FROM ends
),
s AS (
  SELECT race_id, driver_id, CAST(row_number() OVER (PARTITION BY race_id, driver_id ORDER BY end_lap) AS INTEGER) AS stint,
         first_lap, end_lap AS last_lap
  FROM b WHERE first_lap <= end_lap
)
SELECT s.race_id, s.driver_id, s.stint, s.first_lap, s.last_lap, count(c.lap) AS timed_laps, avg(c.milliseconds) AS avg_ms
FROM s LEFT JOIN cars c ON c.race_id = s.race_id AND c.driver_id = s.driver_id AND c.lap BETWEEN s.first_lap AND s.last_lap
GROUP BY s.race_id, s.driver_id, s.stint, s.first_lap, s.last_lap
"""

_MS = r"""CASE WHEN regexp_full_match({c}, '[0-9]+:[0-9]{{2}}\.[0-9]{{3}}')
  THEN (TRY_CAST(regexp_extract({c}, '^([0-9]+):', 1) AS BIGINT) * 60
        + TRY_CAST(regexp_extract({c}, ':([0-9]{{2}})\.', 1) AS BIGINT)) * 1000
       + TRY_CAST(regexp_extract({c}, '\.([0-9]{{3}})$', 1) AS BIGINT) END"""

QUALIFYING_BEST_TIMES_SQL = f"""
WITH {_C},
p AS (
  SELECT qualify_id, race_id, driver_id, {_MS.format(c="q1")} AS q1_ms, {_MS.format(c="q2")} AS q2_ms,
         {_MS.format(c="q3")} AS q3_ms
  FROM (SELECT DISTINCT * FROM qualifying_current)
)
SELECT *, least(q1_ms, q2_ms, q3_ms) AS best_ms FROM p
"""

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}.{ccol}' AS child, '{parent}.{pcol}' AS parent, count(*) AS orphan_rows,
       count(DISTINCT {ccol}) AS orphan_ids
FROM {child} WHERE {ccol} IS NOT NULL AND {ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)"""
    for child, ccol, parent, pcol in quality.REFERENCES
)

QUARANTINE_INVALID_RESULTS_SQL = """
WITH r AS (SELECT * FROM results WHERE file_date = (SELECT min(file_date) FROM results)),
x AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, file_date,
    CASE
      WHEN resultId IS NULL OR raceId IS NULL OR driverId IS NULL THEN 'null_key'
      WHEN raceId NOT IN (SELECT raceId FROM races WHERE file_date = r.file_date) THEN 'unknown_race'
      WHEN driverId NOT IN (SELECT driverId FROM drivers WHERE file_date = r.file_date) THEN 'unknown_driver'
      WHEN constructorId IS NULL
           OR constructorId NOT IN (SELECT constructorId FROM constructors WHERE file_date = r.file_date)
        THEN 'unknown_constructor'
    END AS reason
  FROM r
)
SELECT * FROM x WHERE reason IS NOT NULL
"""

_DUPLICATE_TABLE_SQL = """
SELECT '{table}' AS "table", a.file_date, a.rows, b.distinct_rows, a.rows - b.distinct_rows AS repeated_rows,
       coalesce(c.dup_keys, 0) AS dup_keys
FROM (SELECT file_date, count(*) AS rows FROM {table} GROUP BY file_date) a
JOIN (SELECT file_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {table}) GROUP BY file_date) b
  ON a.file_date = b.file_date
LEFT JOIN (
  SELECT file_date, count(*) AS dup_keys FROM (
    SELECT file_date, {keys} FROM (SELECT DISTINCT * FROM {table}) GROUP BY file_date, {keys} HAVING count(*) >= 2
  ) GROUP BY file_date
) c ON a.file_date = c.file_date"""

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    _DUPLICATE_TABLE_SQL.format(table=t, keys=", ".join(k)) for t, k in quality.NATURAL_KEYS.items()
)

LATE_ARRIVALS_SQL = """
WITH dates AS (SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS prev FROM (SELECT DISTINCT file_date FROM results)),
r AS (SELECT DISTINCT * FROM results)
SELECT r.resultId AS result_id, r.raceId AS race_id, r.driverId AS driver_id, r.file_date, ra.date AS race_date,
       CAST(datediff('day', ra.date, CAST(r.file_date AS DATE)) AS INTEGER) AS days_late
FROM r JOIN dates d ON r.file_date = d.file_date
JOIN races ra ON ra.file_date = r.file_date AND ra.raceId = r.raceId
WHERE d.prev IS NOT NULL AND ra.date <= CAST(d.prev AS DATE)
"""

RESULTS_DROP_CHANGES_SQL = f"""
WITH p AS ({ingest.RESULTS_PROCESSED_SQL}),
v AS (
  SELECT result_id, race_id, file_date,
         lag(file_date) OVER (PARTITION BY result_id, race_id ORDER BY file_date) AS prev
  FROM (SELECT DISTINCT result_id, race_id, file_date FROM p WHERE result_id IS NOT NULL AND race_id IS NOT NULL)
),
i AS (
  SELECT p.*, v.prev FROM p LEFT JOIN v
  ON p.result_id = v.result_id AND p.race_id = v.race_id AND p.file_date = v.file_date
),
c AS (
  SELECT i.file_date, i.result_id, i.race_id, i.driver_id, bool_or(s.file_date IS NOT NULL) AS matched,
         bool_and(
           s.result_id IS NOT DISTINCT FROM i.result_id AND s.race_id IS NOT DISTINCT FROM i.race_id
           AND s.driver_id IS NOT DISTINCT FROM i.driver_id AND s.constructor_id IS NOT DISTINCT FROM i.constructor_id
           AND s.number IS NOT DISTINCT FROM i.number AND s.grid IS NOT DISTINCT FROM i.grid
           AND s.position IS NOT DISTINCT FROM i.position AND s.position_text IS NOT DISTINCT FROM i.position_text
           AND s.position_order IS NOT DISTINCT FROM i.position_order AND s.points IS NOT DISTINCT FROM i.points
           AND s.laps IS NOT DISTINCT FROM i.laps AND s.time IS NOT DISTINCT FROM i.time
           AND s.milliseconds IS NOT DISTINCT FROM i.milliseconds AND s.fastest_lap IS NOT DISTINCT FROM i.fastest_lap
           AND s.fastest_lap_time IS NOT DISTINCT FROM i.fastest_lap_time
           AND s.fastest_lap_speed IS NOT DISTINCT FROM i.fastest_lap_speed) AS same
  FROM i LEFT JOIN p s ON s.file_date = i.prev AND s.result_id = i.result_id AND s.race_id = i.race_id
  GROUP BY i.file_date, i.result_id, i.race_id, i.driver_id
)
SELECT file_date, result_id, race_id, driver_id,
       CASE WHEN NOT matched THEN 'insert' WHEN same THEN 'unchanged' ELSE 'update' END AS change_type
FROM c
"""

RACES_WITHOUT_RESULTS_SQL = """
SELECT r.file_date, r.raceId AS race_id, r.year AS race_year, r.date,
       CAST(datediff('day', r.date, CAST(r.file_date AS DATE)) AS INTEGER) AS days_overdue
FROM races r
WHERE r.date <= CAST(r.file_date AS DATE)
  AND NOT EXISTS (SELECT 1 FROM results x WHERE x.raceId = r.raceId AND x.file_date <= r.file_date)
"""

DRIVER_HISTORY_SQL = """
WITH v AS (
  SELECT DISTINCT driverId AS driver_id, driverRef AS driver_ref, number, code,
         name.forename || ' ' || name.surname AS name, dob, nationality, file_date
  FROM drivers WHERE driverId IS NOT NULL
),
c AS (
  SELECT *, lag(struct_pack(driver_ref, number, code, name, dob, nationality)) OVER w AS prev,
         row_number() OVER w AS rn
  FROM v WINDOW w AS (PARTITION BY driver_id ORDER BY file_date)
),
s AS (
  SELECT * FROM c WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack(driver_ref, number, code, name, dob, nationality)
)
SELECT driver_id, driver_ref, number, code, name, dob, nationality, file_date AS valid_from,
       lead(file_date) OVER (PARTITION BY driver_id ORDER BY file_date) AS valid_to,
       lead(file_date) OVER (PARTITION BY driver_id ORDER BY file_date) IS NULL AS is_current
FROM s
"""

RESULTS_AS_OF_FIRST_DROP_SQL = f"""
WITH p AS (SELECT * FROM ({ingest.RESULTS_PROCESSED_SQL}) WHERE file_date <= (SELECT min(file_date) FROM results)),
k AS (
  SELECT *, min(file_date) OVER w AS _first, max(file_date) OVER w AS _last
  FROM p WHERE result_id IS NOT NULL AND race_id IS NOT NULL
  WINDOW w AS (PARTITION BY result_id, race_id)
),
n AS (SELECT *, sum(CASE WHEN file_date = _first THEN 1 ELSE 0 END) OVER (PARTITION BY result_id, race_id) AS _n_first FROM k)
SELECT * EXCLUDE (_r) FROM (
  SELECT * EXCLUDE (_first, _last, _n_first),
         unnest(range(CAST(CASE WHEN _last = _first THEN 1 ELSE _n_first END AS BIGINT))) AS _r
  FROM n WHERE file_date = _last
)
UNION ALL
SELECT * FROM p WHERE result_id IS NULL OR race_id IS NULL
"""

SEASON_CHAMPIONS_SQL = f"""
SELECT race_year, 'driver' AS kind, driver_name AS name, total_points, wins FROM ({core.DRIVER_STANDINGS_SQL}) WHERE rank = 1
UNION ALL
SELECT race_year, 'constructor' AS kind, team AS name, total_points, wins FROM ({core.CONSTRUCTOR_STANDINGS_SQL}) WHERE rank = 1
"""

SEASON_DRIVER_STANDINGS_SQL = f"""
SELECT * FROM ({core.DRIVER_STANDINGS_SQL}) WHERE race_year = (SELECT max(year) FROM races)
ORDER BY rank, driver_name
"""

STANDINGS_ROWS_PER_SEASON_SQL = f"""
SELECT 'driver' AS standings, race_year, count(*) AS row_count FROM ({core.DRIVER_STANDINGS_SQL}) GROUP BY race_year
UNION ALL
SELECT 'constructor' AS standings, race_year, count(*) AS row_count FROM ({core.CONSTRUCTOR_STANDINGS_SQL}) GROUP BY race_year
ORDER BY race_year DESC, standings
"""

RECONCILE_CALCULATED_COUNTS_SQL = f"""
WITH {_C}
SELECT
  (SELECT count(DISTINCT (r.driver_id, r.race_id)) FROM results_current r
     JOIN drivers_last d ON r.driver_id = d.driver_id
     JOIN constructors_last k ON r.constructor_id = k.constructor_id
     JOIN races_last ra ON r.race_id = ra.race_id
   WHERE r.position <= 10) AS source_rows,
  (SELECT count(*) FROM ({core.CALCULATED_RACE_RESULTS_SQL})) AS target_rows
"""

RACE_FEATURE_TABLE_SQL = f"""
WITH {_C},
r AS (
  SELECT r.result_id, r.race_id, r.driver_id, r.constructor_id, ra.circuit_id, ra.date AS race_date, r.grid, r.position, r.points
  FROM results_current r JOIN races_last ra ON r.race_id = ra.race_id
  WHERE r.driver_id IS NOT NULL AND ra.date IS NOT NULL
),
q AS (SELECT race_id, driver_id, min(position) AS qualifying_position FROM qualifying_current GROUP BY ALL),
days AS (SELECT DISTINCT race_date FROM r),
d AS (
  SELECT days.race_date, r.driver_id, count(*) AS n, sum(coalesce(CAST(r.points AS DOUBLE), 0)) AS p, count(*) - count(r.position) AS out
  FROM days JOIN r ON r.race_date BETWEEN days.race_date - 365 AND days.race_date - 1 GROUP BY ALL
),
t AS (
  SELECT days.race_date, r.constructor_id, count(*) AS n, count(*) - count(r.position) AS out
  FROM days JOIN r ON r.race_date BETWEEN days.race_date - 365 AND days.race_date - 1 GROUP BY ALL
),
c AS (
  SELECT days.race_date, r.circuit_id, count(*) AS n, count(*) - count(r.position) AS out
  FROM days JOIN r ON r.race_date BETWEEN days.race_date - 365 AND days.race_date - 1 GROUP BY ALL
)
SELECT r.result_id, r.race_id, r.driver_id, r.constructor_id, r.circuit_id, r.race_date, r.grid, q.qualifying_position,
       coalesce(d.n, 0) AS driver_results, coalesce(d.p, 0) AS driver_points, coalesce(d.out, 0) AS driver_retirements,
       coalesce(t.n, 0) AS team_results, coalesce(t.out, 0) AS team_retirements,
       coalesce(c.n, 0) AS circuit_results, coalesce(c.out, 0) AS circuit_retirements, r.position
FROM r LEFT JOIN q ON r.race_id = q.race_id AND r.driver_id = q.driver_id
LEFT JOIN d ON r.race_date = d.race_date AND r.driver_id = d.driver_id
LEFT JOIN t ON r.race_date = t.race_date AND r.constructor_id = t.constructor_id
LEFT JOIN c ON r.race_date = c.race_date AND r.circuit_id = c.circuit_id
"""

UNDERCUT_SUCCESS_SQL = f"""
WITH {_C}, {_SINGLE_ROW_CARS},
s AS (SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap FROM pit_stops WHERE lap IS NOT NULL),
pairs AS (
  SELECT s.race_id, a.driver_id AS car, b.driver_id AS rival,
         s.lap, (SELECT min(r.lap) FROM s r WHERE r.race_id = s.race_id AND r.driver_id = b.driver_id AND r.lap >= s.lap) AS answer
  FROM s JOIN cars a ON a.race_id = s.race_id AND a.driver_id = s.driver_id AND a.lap = s.lap - 1
  JOIN cars b ON b.race_id = s.race_id AND b.lap = s.lap - 1 AND b.position = a.position - 1
)
SELECT ra.circuit_id, count(*) AS attempts, count(CASE WHEN a.position < b.position THEN 1 END) AS successes,
       count(CASE WHEN a.position < b.position THEN 1 END) / count(*) AS success_share
FROM pairs p JOIN cars a ON a.race_id = p.race_id AND a.driver_id = p.car AND a.lap = p.answer + 1
JOIN cars b ON b.race_id = p.race_id AND b.driver_id = p.rival AND b.lap = p.answer + 1
JOIN races_last ra ON ra.race_id = p.race_id
WHERE answer BETWEEN p.lap + 1 AND p.lap + 5 AND a.position IS NOT NULL AND b.position IS NOT NULL AND ra.circuit_id IS NOT NULL
GROUP BY ra.circuit_id
"""

OVERTAKES_SQL = f"""
WITH {_C}, {_SINGLE_ROW_CARS},
m AS (
  SELECT a.race_id, a.driver_id, b.lap, a.position AS old, b.position AS new
  FROM cars a JOIN cars b ON a.race_id = b.race_id AND a.driver_id = b.driver_id AND b.lap = a.lap + 1
  WHERE a.position IS NOT NULL AND b.position IS NOT NULL
)
SELECT a.race_id, a.lap, a.driver_id, b.driver_id AS passed_driver_id,
       CASE WHEN EXISTS (FROM pit_stops s WHERE s.raceId = b.race_id AND s.driverId = b.driver_id AND s.lap BETWEEN b.lap - 1 AND b.lap)
            THEN 'pit' ELSE 'track' END AS kind
FROM m a JOIN m b ON a.race_id = b.race_id AND a.lap = b.lap AND a.old > b.old AND a.new < b.new
"""
