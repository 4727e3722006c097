"""Reports over stored tables: equal to derived ones, and reading only the chosen seasons."""

from __future__ import annotations

import re

import pytest
from sparkcheck import assert_same_rows, data_dir, duck, rows_of_spark

from paddock import session
from paddock.jobs import core, reports
from paddock.plans import pipeline
from paddock.sources.landing import LandingTables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_standings_under_fixed_scale(spark, scale):
    assert_same_rows(core.standings_under_fixed_scale(spark, data_dir(scale)), duck(scale), core.STANDINGS_UNDER_FIXED_SCALE_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_era_leaders(spark, scale):
    assert_same_rows(core.era_leaders(spark, data_dir(scale)), duck(scale), core.ERA_LEADERS_SQL)


def test_only_chosen_seasons_are_read(spark):
    root = data_dir("sf0.001")
    run = session.new_run_dir(spark, "stored_reports")
    wh = pipeline.Warehouse.at(run, session.run_suffix(run))
    pipeline.backfill(spark, LandingTables(spark, root), wh)
    whole = core.under_fixed_scale(spark, wh)
    first, year, last = sorted(r[0] for r in whole.select("race_year").distinct().collect())[2:5]
    some = core.under_fixed_scale(spark, wh, first, last)
    assert rows_of_spark(some) == rows_of_spark(whole.where(f"race_year BETWEEN {first} AND {last}")) != []
    derived = [core.dominant_drivers(spark, root, first, last, 1), reports.season_driver_standings(spark, root, year)]
    stored = [core.dominant_drivers(spark, None, first, last, 1, warehouse=wh), reports.season_driver_standings(spark, root, year, wh)]
    for a, b in zip(derived, stored):
        assert rows_of_spark(a) == rows_of_spark(b, a.columns) != []
    for report, scans, chosen in ((some, 2, first), (stored[0], 1, first), (stored[1], 1, year)):
        filters = re.findall(r"PartitionFilters: \[(.*?)\], PushedFilters", report._jdf.queryExecution().executedPlan().toString())
        assert len(filters) == scans and all(re.search(rf"race_year#\d+ >?= {chosen}", f) for f in filters), filters
