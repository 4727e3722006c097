"""Raw drop to processed table, for each of the eight datasets.

Each dataset is described once (renames, dropped and derived columns, how it
is stored). Dimensions are full snapshots, so a drop replaces the stored table
whole. Facts are upserted on their natural key into a table partitioned by
race; results are first de-duplicated within the drop.

``processed_rows`` gives the processed form of raw rows without audit columns;
``load_dataset`` stores one drop; ``current_table`` derives a fact table's
state after a given drop straight from the landed drops (see ``replay``), which
is what the reports read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions import columns as fn
from paddock.operators import dedup, replay
from paddock.operators import tables as tb
from paddock.sources.schemas import RAW_SCHEMAS

DIMENSIONS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")


@dataclass(frozen=True)
class DatasetSpec:
    """How one raw dataset becomes a processed table."""

    name: str
    columns: tuple[tuple[str, Callable[[], Column]], ...]
    keys: tuple[str, ...] = ()
    partition_by: str | None = None
    dedup_keys: tuple[str, ...] = ()
    dedup_order: tuple[str, ...] = ()

    @property
    def is_fact(self) -> bool:
        return bool(self.keys)

    @property
    def output_columns(self) -> list[str]:
        return [name for name, _ in self.columns]


def _c(name: str, dtype: str | None = None) -> Callable[[], Column]:
    return lambda: F.col(name) if dtype is None else F.col(name).cast(dtype)


# Processed columns of each dataset, in stored order, as (name, expression).
SPECS: dict[str, DatasetSpec] = {
    "circuits": DatasetSpec(
        "circuits",
        (
            ("circuit_id", _c("circuitId")),
            ("circuit_ref", _c("circuitRef")),
            ("name", _c("name")),
            ("location", _c("location")),
            ("country", _c("country")),
            ("latitude", _c("lat")),
            ("longitude", _c("lng")),
            ("altitude", _c("alt")),
        ),
    ),
    "races": DatasetSpec(
        "races",
        (
            ("race_id", _c("raceId")),
            ("race_year", _c("year")),
            ("round", _c("round")),
            ("circuit_id", _c("circuitId")),
            ("name", _c("name")),
            ("date", _c("date")),
            ("time", _c("time")),
            ("race_timestamp", lambda: fn.race_timestamp("date", "time")),
        ),
    ),
    "constructors": DatasetSpec(
        "constructors",
        (
            ("constructor_id", _c("constructorId")),
            ("constructor_ref", _c("constructorRef")),
            ("name", _c("name")),
            ("nationality", _c("nationality")),
        ),
    ),
    "drivers": DatasetSpec(
        "drivers",
        (
            ("driver_id", _c("driverId")),
            ("driver_ref", _c("driverRef")),
            ("number", _c("number")),
            ("name", lambda: fn.full_name("name")),
            ("nationality", _c("nationality")),
        ),
    ),
    "results": DatasetSpec(
        "results",
        (
            ("result_id", _c("resultId")),
            ("race_id", _c("raceId")),
            ("driver_id", _c("driverId")),
            ("constructor_id", _c("constructorId")),
            ("number", _c("number")),
            ("grid", _c("grid")),
            ("position", _c("position")),
            ("position_text", _c("positionText")),
            ("position_order", _c("positionOrder")),
            ("points", _c("points")),
            ("laps", _c("laps")),
            ("time", _c("time")),
            ("milliseconds", _c("milliseconds")),
            ("fastest_lap", _c("fastestLap")),
            ("fastest_lap_time", _c("fastestLapTime")),
            ("fastest_lap_speed", _c("fastestLapSpeed")),
        ),
        keys=("result_id", "race_id"),
        partition_by="race_id",
        dedup_keys=("raceId", "driverId"),
        dedup_order=("resultId",),
    ),
    "pit_stops": DatasetSpec(
        "pit_stops",
        (
            ("race_id", _c("raceId")),
            ("driver_id", _c("driverId")),
            ("stop", _c("stop")),
            ("lap", _c("lap")),
            ("time", _c("time")),
            ("milliseconds", _c("milliseconds")),
        ),
        keys=("race_id", "driver_id", "stop"),
        partition_by="race_id",
    ),
    "lap_times": DatasetSpec(
        "lap_times",
        (
            ("race_id", _c("raceId")),
            ("driver_id", _c("driverId")),
            ("lap", _c("lap")),
            ("position", _c("position")),
            ("time", _c("time")),
            ("milliseconds", _c("milliseconds")),
        ),
        keys=("race_id", "driver_id", "lap"),
        partition_by="race_id",
    ),
    "qualifying": DatasetSpec(
        "qualifying",
        (
            ("qualify_id", _c("qualifyId")),
            ("race_id", _c("raceId")),
            ("driver_id", _c("driverId")),
            ("constructor_id", _c("constructorId")),
            ("number", _c("number")),
            ("position", _c("position")),
            ("q1", _c("q1")),
            ("q2", _c("q2")),
            ("q3", _c("q3")),
        ),
        keys=("qualify_id", "race_id"),
        partition_by="race_id",
    ),
}


def processed_rows(raw: DataFrame, dataset: str) -> DataFrame:
    """Raw rows (one or many drops, tagged by ``file_date``) in processed form.

    Results are de-duplicated within each drop: per (raceId, driverId), null
    counting as a value, the row with the highest resultId is kept, ties broken
    by the greatest remaining columns in schema order, null lowest.
    """
    spec = SPECS[dataset]
    if spec.dedup_keys:
        raw = dedup.keep_greatest(raw, ("file_date",) + spec.dedup_keys, spec.dedup_order)
    return raw.select(*[expr().alias(name) for name, expr in spec.columns], F.col("file_date"))


def delivered_rows(raw: DataFrame, dataset: str) -> DataFrame:
    """One drop of a fact dataset in processed form, with the columns that it came with.

    Declared columns that the drop lacks are left out, and further ones follow
    in snake_case. The order of columns in the drop makes no difference. A drop
    without a key column is refused.
    """
    spec, declared = SPECS[dataset], RAW_SCHEMAS[dataset].fieldNames()
    # Processed columns of the facts are named after the raw ones.
    lost = {fn.snake_case(c) for c in declared if c not in raw.columns}
    if lost & {*spec.keys, *map(fn.snake_case, spec.dedup_keys)}:
        raise ValueError(f"a drop of {dataset} lacks key columns: {sorted(lost)}")
    new = sorted(set(raw.columns) - {*declared, "file_date"})
    raw = raw.select(*[c for c in declared if c in raw.columns], *new, "file_date")
    if spec.dedup_keys:
        raw = dedup.keep_greatest(raw, spec.dedup_keys, spec.dedup_order)
    kept = [expr().alias(name) for name, expr in spec.columns if name not in lost]
    names = fn.snake_case_names([*declared, *new])[len(declared):]
    return raw.select(*kept, *[F.col(c).alias(name) for c, name in zip(new, names)], "file_date")


def with_audit(df: DataFrame, load_time: Column) -> DataFrame:
    """Stamp rows with the time of their load (one value for the whole load)."""
    return df.withColumn("ingestion_date", load_time)


def current_table(source, dataset: str, upto: str | None = None, distinct: bool = False) -> DataFrame:
    """A processed table as it stands after drop ``upto`` (default: the last).

    Dimensions: the rows of that drop. Facts: every drop up to it upserted in
    date order, derived in one distributed pass (no ingestion_date column);
    with ``distinct``, exact repeated rows once.
    """
    spec = SPECS[dataset]
    if not spec.is_fact:
        # A drop without this dataset leaves the previous snapshot in place.
        dates = [d for d in source.drop_dates(dataset) if upto is None or d <= upto]
        if not dates:
            return processed_rows(source.log(dataset).limit(0), dataset)
        return processed_rows(source.drop(dataset, dates[-1]), dataset)
    log = processed_rows(source.log(dataset), dataset)
    cluster = [k for k in spec.keys if k in ("race_id", "driver_id")]
    return replay.replay_upserts(log, spec.keys, upto=upto, distinct=distinct, cluster=cluster)


def load_dataset(
    source, dataset: str, file_date: str, layer: tb.Layer, load_time: Column, delivery: str | None = None
) -> str:
    """Store one drop of ``dataset`` into the processed layer.

    Dimensions overwrite the table; facts upsert into it (creating it,
    partitioned by race, on the first load). ``delivery`` names this load of the
    drop: a load that stopped is finished by running it again with the same
    name. Without one, it is a new load. Returns what was done.
    """
    spec = SPECS[dataset]
    raw = source.drop(dataset, file_date)
    rows = with_audit(processed_rows(raw, dataset), load_time)
    path = layer.path(dataset)
    staging = layer.staging(dataset, f"{file_date}-{delivery or uuid.uuid4().hex}")
    if not spec.is_fact:
        tb.overwrite_table(rows, path, staging)
        return "overwritten"
    partition_by = tb.partition_column(raw.sparkSession, path, spec.partition_by, raw.select(F.col("raceId").alias("race_id")))
    return tb.upsert(rows, path, spec.keys, partition_by, staging)


def load_delivered_columns(
    raw: DataFrame, dataset: str, file_date: str, layer: tb.Layer, load_time: Column, delivery: str | None = None
) -> str:
    """Store one drop of a fact dataset whose columns may differ from those stored.

    The table gains the drop's new columns, and a stored row keeps its values in
    columns that the drop lacks. Otherwise as ``load_dataset``; the layer's
    database must exist, since the catalog keeps the table's columns.
    """
    spark, spec = raw.sparkSession, SPECS[dataset]
    rows = with_audit(delivered_rows(raw, dataset), load_time)
    known = spark.catalog.tableExists(f"{layer.database}.{dataset}")
    stored = tb.widen(spark, layer, dataset, rows.schema) if known else None
    staging = layer.staging(dataset, f"{file_date}-{delivery or uuid.uuid4().hex}")
    partition_by = tb.partition_column(spark, layer.path(dataset), spec.partition_by, raw.select(F.col("raceId").alias("race_id")))
    done = tb.upsert(rows, layer.path(dataset), spec.keys, partition_by, staging, stored=stored)
    if not known:
        tb.register(spark, layer, dataset)
    return done


# Reference SQL (DuckDB, over the landed tables as views named by dataset) for
# the processed tables after the last drop. Tests compare the Spark plans above
# with these independent statements.

RESULTS_PROCESSED_SQL = """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       number, grid, position, positionText AS position_text, positionOrder AS position_order, points, laps,
       time, milliseconds, fastestLap AS fastest_lap, fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed, file_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY file_date, raceId, driverId
    ORDER BY resultId DESC NULLS LAST, constructorId DESC NULLS LAST, number DESC NULLS LAST,
             grid DESC NULLS LAST, position DESC NULLS LAST, positionText DESC NULLS LAST,
             positionOrder DESC NULLS LAST, points DESC NULLS LAST, laps DESC NULLS LAST, time DESC NULLS LAST,
             milliseconds DESC NULLS LAST, fastestLap DESC NULLS LAST, rank DESC NULLS LAST,
             fastestLapTime DESC NULLS LAST, fastestLapSpeed DESC NULLS LAST, statusId DESC NULLS LAST) AS rn
  FROM results
) WHERE rn = 1
"""

RESULTS_CURRENT_SQL = f"""
WITH p AS ({RESULTS_PROCESSED_SQL}),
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

LAP_TIMES_CURRENT_SQL = """
WITH p AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date FROM lap_times
),
k AS (
  SELECT *, min(file_date) OVER w AS _first, max(file_date) OVER w AS _last
  FROM p WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL
  WINDOW w AS (PARTITION BY race_id, driver_id, lap)
),
n AS (SELECT *, sum(CASE WHEN file_date = _first THEN 1 ELSE 0 END) OVER (PARTITION BY race_id, driver_id, lap) AS _n_first FROM k)
SELECT * EXCLUDE (_first, _last, _n_first) FROM n WHERE _last = _first
UNION ALL
SELECT * EXCLUDE (_r) FROM (
  SELECT * EXCLUDE (_first, _last, _n_first), unnest(range(CAST(_n_first AS BIGINT))) AS _r
  FROM (SELECT DISTINCT * FROM n WHERE file_date = _last AND _last > _first)
)
UNION ALL
SELECT * FROM p WHERE race_id IS NULL OR driver_id IS NULL OR lap IS NULL
"""

PIT_STOPS_CURRENT_SQL = """
WITH p AS (
  SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, milliseconds, file_date FROM pit_stops
),
k AS (
  SELECT *, min(file_date) OVER w AS _first, max(file_date) OVER w AS _last
  FROM p WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND stop IS NOT NULL
  WINDOW w AS (PARTITION BY race_id, driver_id, stop)
),
n AS (SELECT *, sum(CASE WHEN file_date = _first THEN 1 ELSE 0 END) OVER (PARTITION BY race_id, driver_id, stop) AS _n_first FROM k)
SELECT * EXCLUDE (_r) FROM (
  SELECT * EXCLUDE (_first, _last, _n_first),
         unnest(range(CAST(CASE WHEN _last = _first THEN 1 ELSE _n_first END AS BIGINT))) AS _r
  FROM n WHERE file_date = _last
)
UNION ALL
SELECT * FROM p WHERE race_id IS NULL OR driver_id IS NULL OR stop IS NULL
"""

QUALIFYING_CURRENT_SQL = """
WITH p AS (
  SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
         number, position, q1, q2, q3, file_date FROM qualifying
),
k AS (
  SELECT *, min(file_date) OVER w AS _first, max(file_date) OVER w AS _last
  FROM p WHERE qualify_id IS NOT NULL AND race_id IS NOT NULL
  WINDOW w AS (PARTITION BY qualify_id, race_id)
),
n AS (SELECT *, sum(CASE WHEN file_date = _first THEN 1 ELSE 0 END) OVER (PARTITION BY qualify_id, race_id) AS _n_first FROM k)
SELECT * EXCLUDE (_r) FROM (
  SELECT * EXCLUDE (_first, _last, _n_first),
         unnest(range(CAST(CASE WHEN _last = _first THEN 1 ELSE _n_first END AS BIGINT))) AS _r
  FROM n WHERE file_date = _last
)
UNION ALL
SELECT * FROM p WHERE qualify_id IS NULL OR race_id IS NULL
"""

RACES_LAST_SQL = """
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name, date, time,
       CASE WHEN regexp_matches(time, '^[0-9]{2}:[0-9]{2}:[0-9]{2}$')
            THEN try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS race_timestamp,
       file_date
FROM races WHERE file_date = (SELECT max(file_date) FROM races)
"""

CIRCUITS_LAST_SQL = """
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country, lat AS latitude,
       lng AS longitude, alt AS altitude, file_date
FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)
"""

CONSTRUCTORS_LAST_SQL = """
SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality, file_date
FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)
"""

DRIVERS_LAST_SQL = """
SELECT driverId AS driver_id, driverRef AS driver_ref, number, name.forename || ' ' || name.surname AS name,
       nationality, file_date
FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)
"""

CURRENT_TABLES_SQL = f"""
results_current AS ({RESULTS_CURRENT_SQL}),
lap_times_current AS ({LAP_TIMES_CURRENT_SQL}),
pit_stops_current AS ({PIT_STOPS_CURRENT_SQL}),
qualifying_current AS ({QUALIFYING_CURRENT_SQL}),
races_last AS ({RACES_LAST_SQL}),
circuits_last AS ({CIRCUITS_LAST_SQL}),
constructors_last AS ({CONSTRUCTORS_LAST_SQL}),
drivers_last AS ({DRIVERS_LAST_SQL})
"""
