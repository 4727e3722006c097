"""Carry drops from raw files to the presentation layer.

``load_drop`` runs, for one drop: the four dimension loads, the four fact
loads, then the race report, both standings and the scored results. Every
step records a completion marker named by the drop and its delivery; a run that
stopped part way is started again with the same arguments, skips completed steps
and finishes the one it stopped in (see ``tables``). Drops must be loaded in date
order; ``backfill`` does that for every drop found in the source. A drop that is
delivered again with corrections is loaded as another delivery, on top of what
later drops brought.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import tables as tb
from paddock.plans import ingest, marts
from paddock.sources import fs
from paddock.sources.landing import all_drop_dates
from paddock.sources.schemas import DATASETS

PRESENTATION_TABLES = ("race_results", "driver_standings", "constructor_standings", "calculated_race_results")
STORED_TABLES = DATASETS + PRESENTATION_TABLES
REPORT_DATASETS = ingest.DIMENSIONS + ("results",)
CALCULATED_SCHEMA = (
    "race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, "
    "position INT, points INT, calculated_points INT, created_date TIMESTAMP, updated_date TIMESTAMP"
)
MART_PARTITIONS = {
    "race_results": "race_id", "driver_standings": "race_year", "constructor_standings": "race_year", "calculated_race_results": "race_year",
}


@dataclass(frozen=True)
class Warehouse:
    """The processed and presentation layers of one deployment."""

    processed: tb.Layer
    presentation: tb.Layer

    @classmethod
    def at(cls, root: str, suffix: str = "") -> Warehouse:
        root = root.rstrip("/")
        return cls(
            tb.Layer(f"processed{suffix}", f"{root}/processed"),
            tb.Layer(f"presentation{suffix}", f"{root}/presentation"),
        )

    def layer_of(self, table: str) -> tb.Layer:
        return self.presentation if table in PRESENTATION_TABLES else self.processed

    def path(self, table: str) -> str:
        return self.layer_of(table).path(table)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return tb.read_table(spark, self.path(table))

    def has(self, spark: SparkSession, table: str) -> bool:
        return fs.is_table(spark, self.path(table))


@dataclass(frozen=True)
class Delivery:
    """One delivery of a drop: its date, and a name that tells it from repeats."""

    file_date: str
    name: str = "first"

    def __str__(self) -> str:
        return f"{self.file_date}-{self.name}"


def _step(spark: SparkSession, layer: tb.Layer, step: str, drop: Delivery, run: Callable[[], object]) -> bool:
    """Run ``run`` unless this step already completed for this delivery."""
    marker = f"{layer.root.rstrip('/')}/_progress/{step}/{drop}"
    if fs.exists(spark, marker):
        return False
    run()
    fs.touch(spark, marker)
    return True


def ensure_layers(spark: SparkSession, warehouse: Warehouse) -> None:
    tb.ensure_database(spark, warehouse.processed)
    tb.ensure_database(spark, warehouse.presentation)


def _processed(spark: SparkSession, warehouse: Warehouse, tables: dict | None) -> dict:
    """The processed tables, each read (and its folders listed) once."""
    if tables is None:
        tables = {t: warehouse.read(spark, t) for t in REPORT_DATASETS}
    return tables


def _report_partitions(spark: SparkSession, warehouse: Warehouse, results: DataFrame) -> str:
    return tb.partition_column(spark, warehouse.path("race_results"), MART_PARTITIONS["race_results"], results)


def refresh_marts(spark: SparkSession, warehouse: Warehouse, drop: Delivery, now: Column, tables: dict | None = None) -> None:
    """Recompute the race report and both standings and publish them.

    A recomputed partition is whole, so it replaces the stored partition.
    """
    pres = warehouse.presentation
    tables = _processed(spark, warehouse, tables)

    def read(table: str) -> DataFrame:
        return tables[table] if table in tables else warehouse.read(spark, table)

    _step(
        spark,
        pres,
        "race_results",
        drop,
        lambda: tb.refresh_partitions(
            marts.race_results(
                read("results"), read("races"), read("circuits"), read("drivers"), read("constructors"), now
            ),
            pres.path("race_results"),
            _report_partitions(spark, warehouse, read("results")),
            pres.staging("race_results", str(drop)),
            touched=None,
        ),
    )
    for table, build in (
        ("driver_standings", marts.driver_standings),
        ("constructor_standings", marts.constructor_standings),
    ):
        _step(
            spark,
            pres,
            table,
            drop,
            lambda table=table, build=build: tb.refresh_partitions(
                build(read("race_results")), pres.path(table), "race_year", pres.staging(table, str(drop)), touched=None
            ),
        )


# Dimension columns the race report reads; edits elsewhere cannot change it.
REPORT_INPUTS = {
    "races": ("race_id", "race_year", "name", "race_timestamp", "circuit_id"),
    "circuits": ("circuit_id", "location"),
    "drivers": ("driver_id", "name", "number", "nationality"),
    "constructors": ("constructor_id", "name"),
}

# Dimension columns that decide which report rows exist and what standings
# read from them (a circuit or driver appearing or vanishing changes the
# rows; a changed car number does not change any standing).
STANDINGS_INPUTS = {
    "races": ("race_id", "race_year", "circuit_id"),
    "circuits": ("circuit_id",),
    "drivers": ("driver_id", "name", "nationality"),
    "constructors": ("constructor_id", "name"),
}


def _built_from(warehouse: Warehouse, dimension: str) -> str:
    """Where the columns of a dimension are kept from which the marts were last built."""
    return f"{warehouse.presentation.root.rstrip('/')}/_built_from/{dimension}"


def keep_inputs(spark: SparkSession, warehouse: Warehouse, drop: Delivery, tables: dict) -> None:
    """Note what the marts are built from now, for comparison after the next load."""
    pres = warehouse.presentation

    def keep() -> None:
        for name, columns in REPORT_INPUTS.items():
            tb.overwrite_table(tables[name].select(*columns), _built_from(warehouse, name), pres.staging(f"built_from_{name}", str(drop)))

    _step(spark, pres, "built_from", drop, keep)


def changed_ids(now: DataFrame, before: DataFrame, columns) -> DataFrame:
    """Ids (first of ``columns``) of rows whose ``columns`` differ between two
    states of a dimension, ids present in only one of them included."""
    now, before = now.select(*columns), before.select(*columns)
    return now.exceptAll(before).unionByName(before.exceptAll(now)).select(columns[0]).distinct()


@dataclass(frozen=True)
class Touched:
    """What the load of a drop can change in the marts."""

    named_years: list  # seasons of races named by the drop's results
    report_races: list  # partitions of the race report to rebuild: races, or ranges of them
    standings_years: list  # standings seasons to rebuild and re-rank


def touched(spark: SparkSession, warehouse: Warehouse, file_date: str, tables: dict | None = None) -> Touched:
    """Races and seasons whose marts can change after drop ``file_date`` was
    loaded, so that rebuilding just them equals a full rebuild.

    The dimensions are compared with those that the marts were last built from,
    not with another drop, so drops may be loaded again in any order.
    """
    tables = _processed(spark, warehouse, tables)
    before = {name: tb.read_table(spark, _built_from(warehouse, name)) for name in REPORT_INPUTS}
    results, races = tables["results"], tables["races"].select("race_id", "race_year", "circuit_id")

    def races_hit(inputs: dict) -> DataFrame:
        """Race ids whose report rows can change through a dimension edit."""
        changed = {name: changed_ids(tables[name], before[name], columns) for name, columns in inputs.items()}
        hit = changed["races"].unionByName(races.join(changed["circuits"], "circuit_id").select("race_id"))
        for name in ("drivers", "constructors"):
            hit = hit.unionByName(results.join(changed[name], inputs[name][0], "left_semi").select("race_id"))
        return hit.distinct()

    named = results.where(F.col("file_date") == file_date).select("race_id").distinct()
    years = lambda ids: races.join(ids, "race_id").select("race_year").unionByName(before["races"].join(ids, "race_id").select("race_year"))
    listed = lambda rows: sorted(r[0] for r in rows.distinct().collect() if r[0] is not None)
    named_years = listed(races.join(named, "race_id").select("race_year"))
    standings = years(named.unionByName(races_hit(STANDINGS_INPUTS)).distinct())
    part = tb.partition_value(_report_partitions(spark, warehouse, results))
    return Touched(named_years, listed(named.unionByName(races_hit(REPORT_INPUTS)).select(part)), listed(standings))


def refresh_touched(
    spark: SparkSession, warehouse: Warehouse, change: Touched, drop: Delivery, now: Column, tables: dict | None = None
) -> None:
    """Rebuild the race report for the touched races and both standings for
    the touched seasons (whole seasons re-ranked); other partitions keep their
    files."""
    pres = warehouse.presentation
    tables = _processed(spark, warehouse, tables)

    def read(table: str) -> DataFrame:
        return tables[table] if table in tables else warehouse.read(spark, table)

    if change.report_races:
        partition_by = _report_partitions(spark, warehouse, read("results"))
        races = read("races").where(tb.partition_value(partition_by).isin(change.report_races))
        report = marts.race_results(read("results"), races, read("circuits"), read("drivers"), read("constructors"), now)
        _step(
            spark,
            pres,
            "race_results",
            drop,
            lambda: tb.refresh_partitions(
                report, pres.path("race_results"), partition_by, pres.staging("race_results", str(drop)), change.report_races
            ),
        )
    if change.standings_years:
        in_years = F.col("race_year").isin(change.standings_years)
        for table, build in (
            ("driver_standings", marts.driver_standings),
            ("constructor_standings", marts.constructor_standings),
        ):
            _step(
                spark,
                pres,
                table,
                drop,
                lambda table=table, build=build: tb.refresh_partitions(
                    build(warehouse.read(spark, "race_results").where(in_years)),
                    pres.path(table),
                    "race_year",
                    pres.staging(table, str(drop)),
                    change.standings_years,
                ),
            )


def merge_calculated(spark: SparkSession, warehouse: Warehouse, drop: Delivery, now: Column, tables: dict | None = None) -> None:
    pres = warehouse.presentation
    path = pres.path("calculated_race_results")

    def run():
        tables_ = _processed(spark, warehouse, tables)
        source = marts.calculated_source(tables_["results"], tables_["drivers"], tables_["constructors"], tables_["races"])
        tb.merge_columns(
            source,
            path,
            marts.CALCULATED_KEYS,
            marts.CALCULATED_UPDATED,
            pres.staging("calculated_race_results", str(drop)),
            now,
            CALCULATED_SCHEMA,
            MART_PARTITIONS["calculated_race_results"],
        )

    _step(spark, pres, "calculated_race_results", drop, run)


def table_counts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """One row per stored table: its name and current row count.

    Lazy: one job counts every table when the result is read.
    """
    parts = []
    for table in STORED_TABLES:
        if warehouse.has(spark, table):
            count = warehouse.read(spark, table).agg(F.count(F.lit(1)).alias("row_count"))
        else:
            count = spark.range(1).select(F.lit(0).cast("bigint").alias("row_count"))
        parts.append(count.select(F.lit(table).alias("table"), "row_count"))
    return functools.reduce(DataFrame.unionByName, parts)


def load_drop(
    spark: SparkSession,
    source,
    warehouse: Warehouse,
    file_date: str,
    load_time: dt.datetime | None = None,
    report: bool = True,
    scored: bool = True,
    datasets: Sequence[str] = ingest.DIMENSIONS + ingest.FACTS,
    delivery: str = "first",
) -> DataFrame | None:
    """Carry drop ``file_date`` from ``source`` into the warehouse.

    New drops are loaded in date order; a drop may be loaded again at any time.
    Returns table row counts after it
    (a lazy DataFrame), or None without ``report``. Without ``scored`` the
    scored-results merge is left out, and only ``datasets`` are loaded (for jobs
    that need only the report and standings). A drop is loaded again, corrected or
    not, under another ``delivery`` name; the dimensions then hold its snapshots.
    """
    ensure_layers(spark, warehouse)
    now = F.lit(load_time or dt.datetime.now()).cast("timestamp")
    proc, drop = warehouse.processed, Delivery(file_date, delivery)
    for dataset in datasets:
        if file_date not in source.drop_dates(dataset):
            continue
        _step(
            spark,
            proc,
            dataset,
            drop,
            lambda dataset=dataset: ingest.load_dataset(source, dataset, file_date, proc, now, delivery),
        )
    for table in datasets:
        if warehouse.has(spark, table):
            tb.register(spark, proc, table, partitioned=table in ingest.FACTS)
    if all(warehouse.has(spark, t) for t in REPORT_DATASETS):
        tables = _processed(spark, warehouse, None)
        if all(fs.is_table(spark, _built_from(warehouse, name)) for name in REPORT_INPUTS):
            refresh_touched(spark, warehouse, touched(spark, warehouse, file_date, tables), drop, now, tables)
        else:
            refresh_marts(spark, warehouse, drop, now, tables)
        keep_inputs(spark, warehouse, drop, tables)
        if scored:
            merge_calculated(spark, warehouse, drop, now, tables)
        for table in [t for t in PRESENTATION_TABLES if warehouse.has(spark, t)]:
            tb.register(spark, warehouse.presentation, table, partitioned=table in MART_PARTITIONS)
    return table_counts(spark, warehouse) if report else None


def backfill(spark: SparkSession, source, warehouse: Warehouse, load_time: dt.datetime | None = None) -> DataFrame:
    """Load every drop found in ``source``, strictly in date order."""
    for file_date in all_drop_dates(source, DATASETS):
        load_drop(spark, source, warehouse, file_date, load_time, report=False)
    return table_counts(spark, warehouse)
