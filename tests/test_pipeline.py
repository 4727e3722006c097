"""Drop-by-drop loads to presentation: incremental marts, restarts, counts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from sparkcheck import assert_same_rows, data_dir, duck

from paddock.jobs import core
from paddock.operators import tables as tb
from paddock.plans import ingest, marts, pipeline
from paddock.sources.landing import LandingTables, all_drop_dates
from paddock.sources.schemas import DATASETS

SCALE = "sf0.01"
CLOCK = dt.datetime(2021, 5, 1, 12, 0, 0)


def _warehouse(name):
    root = tempfile.mkdtemp(prefix=f"{name}-")
    return pipeline.Warehouse.at(root, "_" + os.path.basename(root).replace("-", "_"))


def test_backfill_marts_equal_full_rebuild(spark):
    source = LandingTables(spark, data_dir(SCALE))
    wh = _warehouse("backfill")
    counts = {r.table: r.row_count for r in pipeline.backfill(spark, source, wh, CLOCK).collect()}
    con = duck(SCALE)
    report = wh.read(spark, "race_results")
    assert_same_rows(report, con, core.RACE_RESULTS_SQL, [c for c in report.columns if c != "created_date"])
    assert_same_rows(wh.read(spark, "driver_standings"), con, core.DRIVER_STANDINGS_SQL,
                     ["race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"])
    assert_same_rows(wh.read(spark, "constructor_standings"), con, core.CONSTRUCTOR_STANDINGS_SQL,
                     ["race_year", "team", "total_points", "wins", "rank"])
    calc = wh.read(spark, "calculated_race_results")
    assert_same_rows(calc, con, core.CALCULATED_RACE_RESULTS_SQL,
                     [c for c in calc.columns if c not in ("created_date", "updated_date")])
    results_rows = con.sql(f"SELECT count(*) FROM ({ingest.RESULTS_CURRENT_SQL})").fetchall()[0][0]
    assert counts["results"] == results_rows
    assert counts["circuits"] == con.sql("SELECT count(*) FROM circuits WHERE file_date = '2021-04-18'").fetchall()[0][0]
    assert set(counts) == set(pipeline.STORED_TABLES)


def test_interrupted_load_finishes_like_one_run(spark, monkeypatch):
    source = LandingTables(spark, data_dir("sf0.001"))
    dates = all_drop_dates(source, DATASETS)
    whole = _warehouse("whole")
    for d in dates:
        pipeline.load_drop(spark, source, whole, d, CLOCK)

    stopped = _warehouse("stopped")
    pipeline.load_drop(spark, source, stopped, dates[0], CLOCK)
    real = marts.calculated_source

    def fail(*args, **kwargs):
        raise RuntimeError("stopped")  # stands in for a lost driver mid-load

    monkeypatch.setattr(marts, "calculated_source", fail)
    with pytest.raises(RuntimeError):
        pipeline.load_drop(spark, source, stopped, dates[1], CLOCK)
    monkeypatch.setattr(marts, "calculated_source", real)
    pipeline.load_drop(spark, source, stopped, dates[1], CLOCK)
    for d in dates[2:]:
        pipeline.load_drop(spark, source, stopped, d, CLOCK)
    for table in pipeline.STORED_TABLES:
        a, b = whole.read(spark, table), stopped.read(spark, table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_refresh_touched_seasons_counts(spark):
    got = {r.race_year: (r.driver_rows, r.constructor_rows) for r in core.refresh_touched_seasons(spark, data_dir(SCALE)).collect()}
    con = duck(SCALE)
    named = {
        y for (y,) in con.sql(
            """SELECT DISTINCT ra.year FROM results r JOIN races ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
               WHERE r.file_date = '2021-04-18'"""
        ).fetchall()
    }
    assert set(got) == named
    d = dict(con.sql(f"SELECT race_year, count(*) FROM ({core.DRIVER_STANDINGS_SQL}) GROUP BY race_year").fetchall())
    c = dict(con.sql(f"SELECT race_year, count(*) FROM ({core.CONSTRUCTOR_STANDINGS_SQL}) GROUP BY race_year").fetchall())
    for year, (dr, cr) in got.items():
        assert (dr, cr) == (d.get(year, 0), c.get(year, 0))


def test_reports_over_stored_tables_equal_derived(spark):
    from paddock.jobs import reports
    from paddock.plans import laps

    source = LandingTables(spark, data_dir("sf0.001"))
    wh = _warehouse("stored")
    pipeline.backfill(spark, source, wh, CLOCK)
    stored = reports.Current(spark, data_dir("sf0.001"), warehouse=wh)
    derived = reports.Current(spark, data_dir("sf0.001"))
    for build in (laps.race_fastest_laps, laps.laps_led, laps.position_changes):
        a, b = build(stored.distinct_lap_times), build(derived.distinct_lap_times)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    now = F.lit(CLOCK).cast("timestamp")
    a = marts.driver_standings(marts.race_results(stored.results, stored.races, stored.circuits, stored.drivers, stored.constructors, now))
    b = marts.driver_standings(marts.race_results(derived.results, derived.races, derived.circuits, derived.drivers, derived.constructors, now))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("ranges", [False, True])
def test_marts_follow_a_drop_loaded_again(spark, monkeypatch, ranges):
    if ranges:  # partitions of several races, as in large tables
        monkeypatch.setattr(tb, "MAX_IDS", 3)
        monkeypatch.setattr(tb, "MAX_RANGES", 4)
    source = LandingTables(spark, data_dir("sf0.001"))
    dates = all_drop_dates(source, DATASETS)
    wh = _warehouse("again")
    load = lambda d, name: pipeline.load_drop(
        spark, source, wh, d, CLOCK, report=False, scored=False, datasets=pipeline.REPORT_DATASETS, delivery=name
    )
    for d in dates:
        load(d, "first")
    for d in [dates[1], dates[0], dates[2]]:
        load(d, "again")
        t = {name: wh.read(spark, name) for name in pipeline.REPORT_DATASETS}
        report = marts.race_results(t["results"], t["races"], t["circuits"], t["drivers"], t["constructors"], F.lit(CLOCK).cast("timestamp"))
        rebuilt = {"race_results": report, "driver_standings": marts.driver_standings(report), "constructor_standings": marts.constructor_standings(report)}
        for table, rows in rebuilt.items():
            columns = [c for c in rows.columns if c != "created_date"]
            stored, whole = wh.read(spark, table).select(*columns), rows.select(*columns)
            assert stored.exceptAll(whole).count() == 0 and whole.exceptAll(stored).count() == 0, (d, table)
    folders = os.listdir(wh.path("results"))
    assert any(name.startswith("race_id_per_") for name in folders) == ranges
