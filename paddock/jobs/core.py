"""Runnable jobs of the load-and-report pipeline.

Every job takes a ``SparkSession`` and the folder of landed drops (one Parquet
table per dataset, every row tagged by ``file_date``), plus optional
parameters, and returns a DataFrame. Jobs that store tables write them under a
fresh folder in the session's shared checkpoint folder and return what they
stored, read back.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import session
from paddock.operators import history
from paddock.operators import tables as tb
from paddock.plans import analysis, ingest, marts, pipeline
from paddock.sources.landing import DropTables, LandingTables, Redelivered, all_drop_dates
from paddock.sources.schemas import DATASETS


def landing(spark: SparkSession, root: str) -> LandingTables:
    return LandingTables(spark, root)


def _warehouse(spark: SparkSession, name: str) -> pipeline.Warehouse:
    run_dir = session.new_run_dir(spark, name)
    wh = pipeline.Warehouse.at(run_dir, session.run_suffix(run_dir))
    pipeline.ensure_layers(spark, wh)
    return wh


def _now() -> F.Column:
    return F.lit(dt.datetime.now()).cast("timestamp")


def _dates_upto(source, dataset: str, upto: str | None) -> list[str]:
    return [d for d in source.drop_dates(dataset) if upto is None or d <= upto]



# --- processed layer -------------------------------------------------------


def _ingest_dimension(spark: SparkSession, root: str, dataset: str, file_date: str | None) -> DataFrame:
    source = landing(spark, root)
    file_date = file_date or source.drop_dates(dataset)[0]
    wh = _warehouse(spark, f"ingest_{dataset}")
    ingest.load_dataset(source, dataset, file_date, wh.processed, _now())
    tb.register(spark, wh.processed, dataset)
    spec = ingest.SPECS[dataset]
    return wh.read(spark, dataset).select(*spec.output_columns, "file_date", "ingestion_date")


def ingest_circuits(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Replace the processed circuits table with one drop's snapshot."""
    return _ingest_dimension(spark, root, "circuits", file_date)


def ingest_races(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Replace the processed races table with one drop's calendar."""
    return _ingest_dimension(spark, root, "races", file_date)


def ingest_constructors(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Replace the processed constructors table with one drop's teams."""
    return _ingest_dimension(spark, root, "constructors", file_date)


def ingest_drivers(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Replace the processed drivers table with one drop's drivers."""
    return _ingest_dimension(spark, root, "drivers", file_date)


def _ingest_fact(spark: SparkSession, root: str, dataset: str, upto: str | None) -> DataFrame:
    source = landing(spark, root)
    wh = _warehouse(spark, f"ingest_{dataset}")
    for file_date in _dates_upto(source, dataset, upto):
        ingest.load_dataset(source, dataset, file_date, wh.processed, _now())
    spec = ingest.SPECS[dataset]
    if not wh.has(spark, dataset):
        empty = ingest.with_audit(ingest.processed_rows(source.log(dataset).limit(0), dataset), _now())
        return empty
    return wh.read(spark, dataset).select(*spec.output_columns, "file_date", "ingestion_date")


def ingest_results(spark: SparkSession, root: str, upto: str | None = None) -> DataFrame:
    """Upsert every results drop up to ``upto`` (default: all) in date order."""
    return _ingest_fact(spark, root, "results", upto)


def ingest_pit_stops(spark: SparkSession, root: str, upto: str | None = None) -> DataFrame:
    """Upsert every pit stop drop up to ``upto`` in date order."""
    return _ingest_fact(spark, root, "pit_stops", upto)


def ingest_lap_times(spark: SparkSession, root: str, upto: str | None = None) -> DataFrame:
    """Upsert every lap time drop up to ``upto`` in date order."""
    return _ingest_fact(spark, root, "lap_times", upto)


def ingest_qualifying(spark: SparkSession, root: str, upto: str | None = None) -> DataFrame:
    """Upsert every qualifying drop up to ``upto`` in date order."""
    return _ingest_fact(spark, root, "qualifying", upto)


def load_drop(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Row counts of the twelve stored tables after loading drop ``file_date``.

    A fresh warehouse has no earlier drops, so they are loaded first, in order.
    """
    source = landing(spark, root)
    dates = all_drop_dates(source, DATASETS)
    file_date = file_date or dates[-1]
    wh = _warehouse(spark, "load_drop")
    for d in [d for d in dates if d <= file_date]:
        pipeline.load_drop(spark, source, wh, d, report=False)
    return pipeline.table_counts(spark, wh)


def backfill_all_drops(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the twelve stored tables after loading every drop."""
    source = landing(spark, root)
    wh = _warehouse(spark, "backfill")
    return pipeline.backfill(spark, source, wh)


def reload_results(spark: SparkSession, root: str, corrected: DataFrame, file_date: str) -> DataFrame:
    """The results table after every drop, and then ``corrected``, a new delivery of drop ``file_date``.

    Corrected rows replace the stored ones they name; what only later drops
    brought stays.
    """
    source = landing(spark, root)
    wh = _warehouse(spark, "reload_results")
    for d in source.drop_dates("results"):
        pipeline.load_drop(spark, source, wh, d, report=False, datasets=("results",))
    again = Redelivered(source, "results", file_date, corrected)
    pipeline.load_drop(spark, again, wh, file_date, report=False, datasets=("results",), delivery="corrected")
    return wh.read(spark, "results").select(
        "result_id", "race_id", "driver_id", "constructor_id", "position", "position_text", "points", "file_date"
    )


def load_changing_results(spark: SparkSession, source: DropTables, upto: str | None = None) -> DataFrame:
    """The results table after every drop up to ``upto``, each loaded with the columns it came with.

    The table has every column that any drop brought.
    """
    wh = _warehouse(spark, "load_changing_results")
    for d in _dates_upto(source, "results", upto):
        ingest.load_delivered_columns(source.drop("results", d), "results", d, wh.processed, _now())
    # The catalog knows all columns; single files may lack some.
    stored = spark.table(f"{wh.processed.database}.results").schema
    return tb.read_table(spark, wh.path("results"), stored).withColumn("race_id", F.col("race_id").cast("bigint"))


def reload_older_drop(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """The stored race report after every drop, and then drop ``file_date`` (default: the first) once more.

    The dimensions then hold the older snapshots, and the report and both
    standings follow them, also for races that only later drops knew.
    """
    source = landing(spark, root)
    dates = all_drop_dates(source, pipeline.REPORT_DATASETS)
    wh = _warehouse(spark, "reload_older_drop")
    for d in dates:
        pipeline.load_drop(spark, source, wh, d, report=False, scored=False, datasets=pipeline.REPORT_DATASETS)
    pipeline.load_drop(
        spark, source, wh, file_date or dates[0], report=False, scored=False, datasets=pipeline.REPORT_DATASETS, delivery="again"
    )
    return wh.read(spark, "race_results").select(*[c for c in marts.RACE_RESULTS_COLUMNS if c != "created_date"])


def load_and_profile(spark: SparkSession, source, file_date: str) -> DataFrame:
    """Load one drop into empty processed tables; rows, nulls and distinct values of every column."""
    wh = _warehouse(spark, "load_and_profile")
    profiles, names = [], []
    for dataset in DATASETS:
        ingest.load_dataset(source, dataset, file_date, wh.processed, _now())
        table = wh.read(spark, dataset).drop("ingestion_date")
        names += [(dataset, c) for c in table.columns]
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in table.columns]))
        profiles.append(table.select(F.lit(dataset).alias("table"), cells.alias("cell")).select("table", "cell.*"))
    counted = functools.reduce(DataFrame.unionByName, profiles).groupBy("table", "column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_count"),
        F.count_distinct("value").alias("distinct_count"),
    )
    listed = spark.createDataFrame(names, "table STRING, column_name STRING")
    return listed.join(counted, ["table", "column_name"], "left").na.fill(0)


def refresh_touched_seasons(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Load drop ``file_date`` (default: the last) over the earlier drops and
    rebuild the marts only for the seasons it touched; rows per touched season
    in both standings afterwards."""
    source = landing(spark, root)
    inputs = pipeline.REPORT_DATASETS
    dates = all_drop_dates(source, inputs)
    file_date = file_date or dates[-1]
    wh = _warehouse(spark, "refresh_touched_seasons")
    for d in [d for d in dates if d <= file_date]:
        pipeline.load_drop(spark, source, wh, d, report=False, scored=False, datasets=inputs)
    races = source.drop("races", file_date).select("raceId", F.col("year").alias("race_year")).where("race_year IS NOT NULL")
    years = races.join(source.drop("results", file_date).select("raceId"), "raceId", "left_semi").select("race_year").distinct()
    counts = []
    for table, column in (("driver_standings", "driver_rows"), ("constructor_standings", "constructor_rows")):
        counts.append(wh.read(spark, table).groupBy("race_year").agg(F.count(F.lit(1)).alias(column)))
    out = years.join(counts[0], "race_year", "left").join(counts[1], "race_year", "left")
    return out.select(
        "race_year",
        F.coalesce(F.col("driver_rows"), F.lit(0)).cast("bigint").alias("driver_rows"),
        F.coalesce(F.col("constructor_rows"), F.lit(0)).cast("bigint").alias("constructor_rows"),
    )


# --- current state, derived from the landed drops ----------------------------


def current(spark: SparkSession, root: str, dataset: str, upto: str | None = None) -> DataFrame:
    """A processed table as the loads leave it after drop ``upto``."""
    return ingest.current_table(landing(spark, root), dataset, upto)


def race_results_at(spark: SparkSession, root: str, upto: str | None, created=None, races: DataFrame | None = None) -> DataFrame:
    """The race report after drop ``upto``, derived from the landed drops; of ``races`` only, if given."""
    source = landing(spark, root)
    t = {name: ingest.current_table(source, name, upto) for name in ingest.DIMENSIONS + ("results",)}
    t["races"] = t["races"] if races is None else races
    return marts.race_results(
        t["results"], t["races"], t["circuits"], t["drivers"], t["constructors"], created if created is not None else _now()
    )


#: What the scored results and the standings read from each dimension.
SCORED_INPUTS = {"drivers": ("driver_id", "name"), "constructors": ("constructor_id", "name"), "races": ("race_id", "race_year")}
STANDINGS_INPUTS = {
    "races": ("race_id", "race_year", "circuit_id"), "circuits": ("circuit_id",), "drivers": ("driver_id", "name", "nationality"),
    "constructors": ("constructor_id",),
}


def _with_spans(source, runs: list[str], inputs: dict) -> dict[str, DataFrame]:
    """The results and the named columns of dimensions, with the runs in which each row holds."""
    log = ingest.processed_rows(source.log("results"), "results")
    spans = {"results": history.upsert_spans(log, ingest.SPECS["results"].keys, runs, cluster=("race_id",))}
    for name, columns in inputs.items():
        rows = ingest.processed_rows(source.log(name), name)
        spans[name] = history.snapshot_spans(rows, columns, source.drop_dates(name), runs)
    return spans


def calculated_at(spark: SparkSession, root: str, upto: str | None = None) -> DataFrame:
    """The scored-results table after one merge run per drop up to ``upto``, derived in one plan."""
    source = landing(spark, root)
    t = _with_spans(source, _dates_upto(source, "results", upto), SCORED_INPUTS)
    return marts.calculated_history(t["results"], t["drivers"], t["constructors"], t["races"], _now())


def standings_drop_changes(spark: SparkSession, root: str) -> DataFrame:
    """After each drop but the first: whose season points, wins or rank it changed in the driver standings."""
    source = landing(spark, root)
    runs = all_drop_dates(source, pipeline.REPORT_DATASETS)
    t = _with_spans(source, runs, STANDINGS_INPUTS)
    return marts.standings_changes(t["results"], t["races"], t["circuits"], t["drivers"], t["constructors"], runs)


# --- presentation layer --------------------------------------------------------


def race_results(spark: SparkSession, root: str, upto: str | None = None) -> DataFrame:
    """Build the race report for drop ``upto`` and store it: a race's new rows replace all its stored ones."""
    wh = _warehouse(spark, "race_results")
    mart = race_results_at(spark, root, upto)
    path = wh.presentation.path("race_results")
    partition_by = tb.partition_column(spark, path, "race_id", landing(spark, root).log("results").select(F.col("raceId").alias("race_id")))
    tb.refresh_partitions(mart, path, partition_by, wh.presentation.staging("race_results", "run"), touched=None)
    return wh.read(spark, "race_results").select(*marts.RACE_RESULTS_COLUMNS)


def _standings_job(spark: SparkSession, root: str, table: str, upto: str | None) -> DataFrame:
    build = marts.driver_standings if table == "driver_standings" else marts.constructor_standings
    key = "driver_name" if table == "driver_standings" else "team"
    standings = build(race_results_at(spark, root, upto))
    wh = _warehouse(spark, table)
    path = wh.presentation.path(table)
    tb.upsert(standings, path, (key, "race_year"), "race_year", wh.presentation.staging(table, "run"))
    return wh.read(spark, table).select(*standings.columns)


def driver_standings(spark: SparkSession, root: str, upto: str | None = None) -> DataFrame:
    """Rank drivers within each season and store the standings."""
    return _standings_job(spark, root, "driver_standings", upto)


def constructor_standings(spark: SparkSession, root: str, upto: str | None = None) -> DataFrame:
    """Rank teams within each season and store the standings."""
    return _standings_job(spark, root, "constructor_standings", upto)


def calculated_race_results(spark: SparkSession, root: str, upto: str | None = None) -> DataFrame:
    """Merge each drop's scored top-ten finishes into a history-keeping table."""
    source = landing(spark, root)
    wh = _warehouse(spark, "calculated_race_results")
    path = wh.presentation.path("calculated_race_results")
    for d in _dates_upto(source, "results", upto):
        t = {name: ingest.current_table(source, name, d) for name in ("results", "drivers", "constructors", "races")}
        run = marts.calculated_source(t["results"], t["drivers"], t["constructors"], t["races"])
        tb.merge_columns(
            run,
            path,
            marts.CALCULATED_KEYS,
            marts.CALCULATED_UPDATED,
            wh.presentation.staging("calculated_race_results", d),
            _now(),
            pipeline.CALCULATED_SCHEMA,
            pipeline.MART_PARTITIONS["calculated_race_results"],
        )
    return wh.read(spark, "calculated_race_results").select(*marts.CALCULATED_COLUMNS)


# --- era analyses ----------------------------------------------------------------


def season_span(spark: SparkSession, root: str) -> tuple[int, int]:
    """First and last season of the calendar (one aggregate row)."""
    row = landing(spark, root).log("races").agg(F.min("year"), F.max("year")).first()
    return int(row[0]), int(row[1])


def _scored(spark: SparkSession, root: str | None, upto: str | None, warehouse: pipeline.Warehouse | None) -> DataFrame:
    """The scored results as stored in ``warehouse``, or else derived from the landed drops."""
    return warehouse.read(spark, "calculated_race_results") if warehouse else calculated_at(spark, root, upto)


def _seasons(spark: SparkSession, root: str | None, first: int | None, last: int | None) -> tuple[int, int]:
    if first is not None and last is not None:
        return first, last
    if root is None:
        raise ValueError("name the first and the last season")
    calendar = season_span(spark, root)
    return calendar[0] if first is None else first, calendar[1] if last is None else last


def dominant_drivers(
    spark: SparkSession, root: str | None, first: int | None = None, last: int | None = None, min_races: int = 50,
    upto: str | None = None, warehouse: pipeline.Warehouse | None = None,
) -> DataFrame:
    """Drivers with the best average scaled points over seasons first..last
    (default: the whole calendar) with at least ``min_races`` top-ten finishes.

    With a ``warehouse``, only the chosen seasons of its stored table are read."""
    return analysis.dominant_drivers(_scored(spark, root, upto, warehouse), *_seasons(spark, root, first, last), min_races)


def dominant_teams(
    spark: SparkSession, root: str | None, first: int | None = None, last: int | None = None, min_races: int = 50,
    upto: str | None = None, warehouse: pipeline.Warehouse | None = None,
) -> DataFrame:
    """Teams with the best average scaled points over seasons first..last."""
    return analysis.dominant_teams(_scored(spark, root, upto, warehouse), *_seasons(spark, root, first, last), min_races)


def top_dominant_drivers(
    spark: SparkSession, root: str | None, first: int | None = None, last: int | None = None, min_races: int = 50,
    k: int = 20, upto: str | None = None, warehouse: pipeline.Warehouse | None = None,
) -> DataFrame:
    """The ``k`` best drivers of a season span, placed 1..k."""
    return analysis.top_k(dominant_drivers(spark, root, first, last, min_races, upto, warehouse), "driver_name", k)


def under_fixed_scale(spark: SparkSession, warehouse: pipeline.Warehouse, first: int | None = None, last: int | None = None) -> DataFrame:
    """How the 10-to-1 scale would change the stored driver standings of seasons first..last.

    Both tables are partitioned by season, so only the chosen seasons are read.
    """
    year = F.col("race_year")
    chosen = year.isNotNull()
    chosen = chosen if first is None else chosen & (year >= first)
    chosen = chosen if last is None else chosen & (year <= last)
    return marts.under_fixed_scale(*[warehouse.read(spark, t).where(chosen) for t in ("driver_standings", "calculated_race_results")])


def standings_under_fixed_scale(
    spark: SparkSession, root: str, first: int | None = None, last: int | None = None, upto: str | None = None
) -> DataFrame:
    """Store the driver standings and the scored results, and compare them for the chosen seasons."""
    wh = _warehouse(spark, "standings_under_fixed_scale")
    for table, rows in (("driver_standings", marts.driver_standings(race_results_at(spark, root, upto))), ("calculated_race_results", calculated_at(spark, root, upto))):
        tb.overwrite_table(rows, wh.path(table), wh.presentation.staging(table, "run"), pipeline.MART_PARTITIONS[table])
    return under_fixed_scale(spark, wh, first, last)


def era_leaders(
    spark: SparkSession, root: str | None, min_races: int = 50, upto: str | None = None, warehouse: pipeline.Warehouse | None = None
) -> DataFrame:
    """The driver and the team that dominated each possible span of seasons, from the stored scored results.

    Without a ``warehouse``, the scored results are stored first.
    """
    if warehouse is None:
        warehouse = _warehouse(spark, "era_leaders")
        path, staging = warehouse.path("calculated_race_results"), warehouse.presentation.staging("calculated_race_results", "run")
        tb.overwrite_table(calculated_at(spark, root, upto), path, staging, "race_year")
    scored = warehouse.read(spark, "calculated_race_results")
    first, last = scored.agg(F.min("race_year"), F.max("race_year")).first()
    return analysis.era_leaders(scored, first or 0, last or 0, min_races)


# --- reference SQL (DuckDB over the landed tables) ----------------------------
# Independent statements of what the jobs above return with default
# parameters; audit timestamps (load and run times) are left out.

RACE_RESULTS_SQL = f"""
WITH {ingest.CURRENT_TABLES_SQL}
SELECT r.race_id, ra.race_year, ra.name AS race_name, ra.race_timestamp AS race_date,
       c.location AS circuit_location, d.name AS driver_name, d.number AS driver_number,
       d.nationality AS driver_nationality, k.name AS team, r.grid, r.fastest_lap, r.time AS race_time,
       r.points, r.position, r.file_date
FROM results_current r
JOIN races_last ra ON r.race_id = ra.race_id
JOIN circuits_last c ON ra.circuit_id = c.circuit_id
JOIN drivers_last d ON r.driver_id = d.driver_id
JOIN constructors_last k ON r.constructor_id = k.constructor_id
"""

DRIVER_STANDINGS_SQL = f"""
WITH t AS (
  SELECT race_year, driver_name, driver_nationality, sum(CAST(points AS DOUBLE)) AS total_points,
         count(CASE WHEN position = 1 THEN 1 END) AS wins
  FROM ({RACE_RESULTS_SQL}) GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM t
"""

CONSTRUCTOR_STANDINGS_SQL = f"""
WITH t AS (
  SELECT race_year, team, sum(CAST(points AS DOUBLE)) AS total_points,
         count(CASE WHEN position = 1 THEN 1 END) AS wins
  FROM ({RACE_RESULTS_SQL}) GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM t
"""

CALCULATED_RACE_RESULTS_SQL = f"""
WITH runs AS (SELECT DISTINCT file_date AS run FROM results),
p AS ({ingest.RESULTS_PROCESSED_SQL}),
pr AS (SELECT runs.run, p.* FROM p JOIN runs ON p.file_date <= runs.run),
k AS (
  SELECT *, min(file_date) OVER w AS _first, max(file_date) OVER w AS _last
  FROM pr WHERE result_id IS NOT NULL AND race_id IS NOT NULL
  WINDOW w AS (PARTITION BY run, result_id, race_id)
),
n AS (SELECT *, sum(CASE WHEN file_date = _first THEN 1 ELSE 0 END) OVER (PARTITION BY run, result_id, race_id) AS _n_first FROM k),
cur AS (
  SELECT * EXCLUDE (_r) FROM (
    SELECT * EXCLUDE (_first, _last, _n_first),
           unnest(range(CAST(CASE WHEN _last = _first THEN 1 ELSE _n_first END AS BIGINT))) AS _r
    FROM n WHERE file_date = _last)
  UNION ALL SELECT * FROM pr WHERE result_id IS NULL OR race_id IS NULL
),
snap AS (
  SELECT run,
         (SELECT max(file_date) FROM drivers WHERE file_date <= run) AS drv,
         (SELECT max(file_date) FROM constructors WHERE file_date <= run) AS con,
         (SELECT max(file_date) FROM races WHERE file_date <= run) AS rac
  FROM runs
),
src AS (
  SELECT c.run, ra.year AS race_year, k.name AS team_name, c.driver_id,
         dr.name.forename || ' ' || dr.name.surname AS driver_name, c.race_id, c.position,
         CAST(trunc(c.points) AS INTEGER) AS points, 11 - c.position AS calculated_points
  FROM cur c JOIN snap s ON c.run = s.run
  JOIN drivers dr ON dr.file_date = s.drv AND dr.driverId = c.driver_id
  JOIN constructors k ON k.file_date = s.con AND k.constructorId = c.constructor_id
  JOIN races ra ON ra.file_date = s.rac AND ra.raceId = c.race_id
  WHERE c.position <= 10
  QUALIFY row_number() OVER (PARTITION BY c.run, c.driver_id, c.race_id ORDER BY c.file_date DESC) = 1
),
h AS (
  SELECT *, min(run) OVER w AS _first, max(run) OVER w AS _last,
         max_by(struct_pack(position := position, points := points, calculated_points := calculated_points), run) OVER w AS _latest
  FROM src WINDOW w AS (PARTITION BY driver_id, race_id)
)
SELECT race_year, team_name, driver_id, driver_name, race_id,
       CASE WHEN _last > _first THEN _latest.position ELSE position END AS position,
       CASE WHEN _last > _first THEN _latest.points ELSE points END AS points,
       CASE WHEN _last > _first THEN _latest.calculated_points ELSE calculated_points END AS calculated_points
FROM h WHERE run = _first
"""

_SPAN_SQL = "(SELECT min(year) FROM races) AND (SELECT max(year) FROM races)"

DOMINANT_DRIVERS_SQL = f"""
SELECT driver_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM ({CALCULATED_RACE_RESULTS_SQL}) WHERE race_year BETWEEN {_SPAN_SQL}
GROUP BY driver_name HAVING count(*) >= 50 ORDER BY avg_points DESC
"""

DOMINANT_TEAMS_SQL = f"""
SELECT team_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM ({CALCULATED_RACE_RESULTS_SQL}) WHERE race_year BETWEEN {_SPAN_SQL}
GROUP BY team_name HAVING count(*) >= 50 ORDER BY avg_points DESC
"""

TOP_DOMINANT_DRIVERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_points DESC, driver_name ASC NULLS LAST) AS INTEGER) AS place, *
FROM ({DOMINANT_DRIVERS_SQL}) ORDER BY avg_points DESC, driver_name ASC NULLS LAST LIMIT 20
"""

STANDINGS_UNDER_FIXED_SCALE_SQL = f"""
WITH o AS (
  SELECT race_year, driver_name, sum(total_points) AS official_points, min(rank) AS official_rank
  FROM ({DRIVER_STANDINGS_SQL}) WHERE race_year IS NOT NULL GROUP BY ALL
),
s AS (SELECT race_year, driver_name, sum(calculated_points) AS scaled FROM ({CALCULATED_RACE_RESULTS_SQL}) GROUP BY ALL),
j AS (
  SELECT o.*, CAST(coalesce(s.scaled, 0) AS BIGINT) AS scaled_points
  FROM o LEFT JOIN s ON o.race_year = s.race_year AND o.driver_name IS NOT DISTINCT FROM s.driver_name
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY scaled_points DESC) AS INTEGER) AS scaled_rank,
       CAST(official_rank - rank() OVER (PARTITION BY race_year ORDER BY scaled_points DESC) AS INTEGER) AS rank_change
FROM j
"""

_SPANS_SQL = f"""
WITH c AS ({CALCULATED_RACE_RESULTS_SQL}),
y AS (SELECT unnest(range(min(race_year), max(race_year) + 1)) AS year FROM c),
n AS (SELECT 'driver' AS kind, driver_name AS name, race_year, calculated_points AS p FROM c
      UNION ALL SELECT 'team', team_name, race_year, calculated_points FROM c),
s AS (
  SELECT kind, a.year AS first_year, b.year AS last_year, name, count(*) AS total_races, CAST(sum(p) AS BIGINT) AS total_points,
         avg(p) AS avg_points
  FROM y a JOIN y b ON a.year <= b.year JOIN n ON n.race_year BETWEEN a.year AND b.year GROUP BY ALL
)
"""

ERA_LEADERS_SQL = f"""{_SPANS_SQL}
SELECT * FROM s WHERE total_races >= 50
QUALIFY rank() OVER (PARTITION BY kind, first_year, last_year ORDER BY avg_points DESC) = 1
"""
