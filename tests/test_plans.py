"""Physical plans: pruned scans, no Cartesian products, no per-row Python."""

from __future__ import annotations

import random
import re

import pytest
from sparkcheck import data_dir

from paddock.jobs import core, reports
from paddock.plans import laps as laps_plans

FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython")

REPORTS = [
    "race_fastest_laps", "circuit_lap_records", "position_changes", "gap_to_leader", "lap_time_consistency",
    "driver_stints", "driver_form_rolling", "teammate_head_to_head", "points_rollup", "orphan_references",
    "circuit_nearest_neighbours", "stratified_lap_sample", "results_drop_changes", "reconcile_calculated_counts",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_or_python_rows(spark, name):
    plan = _plan(getattr(reports, name)(spark, data_dir("sf0.001")))
    assert not FORBIDDEN.search(plan), FORBIDDEN.findall(plan)


def test_overtakes_compare_laps_and_shuffle_them_by_place_once_for_each_side(spark):
    plan = _plan(reports.overtakes(spark, data_dir("sf0.001")))
    assert len(re.findall(r"Window \[.*lag\(lap", plan)) == 2 and not FORBIDDEN.search(plan)


def test_overtakes_of_odd_rows(spark):
    """Made-up laps: missing laps, drivers and places, shared places, one car with two rows for a lap, repeated stops."""
    draw = random.Random(3)
    laps = [(race, car, lap, draw.choice([None, *range(1, 9)])) for race in (1, 2) for car in range(7) for lap in range(1, 9) if draw.random() < 0.9]
    places = {row[:3]: row[3] for row in laps}
    odd = [(1, 8, 1, 1), (1, 8, 2, 9), (1, 8, 2, 8), (1, None, 1, 9), (1, None, 2, 1), (2, 3, None, 5), (None, 1, 1, 2), (None, 2, 1, 1), (None, 1, 2, 1), (None, 2, 2, 2)]
    stops = [(draw.choice([1, 2]), draw.choice([None, *range(7)]), draw.choice([None, *range(1, 9)])) for _ in range(30)] * 2
    got = laps_plans.overtakes(
        spark.createDataFrame(laps + odd, "race_id BIGINT, driver_id BIGINT, lap INT, position INT"),
        spark.createDataFrame(stops, "raceId BIGINT, driverId BIGINT, lap INT"),
    )
    want = []
    for race, a, lap in places:
        for b in range(7):
            old_a, new_a, old_b, new_b = (places.get((race, car, n)) for car in (a, b) for n in (lap - 1, lap))
            if None not in (old_a, new_a, old_b, new_b) and old_a > old_b and new_a < new_b:
                want.append((race, lap, a, b, "pit" if {(race, b, lap - 1), (race, b, lap)} & {*stops} else "track"))
    assert {r[4] for r in want} == {"pit", "track"}
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_era_reports_have_no_cartesian(spark):
    assert not FORBIDDEN.search(_plan(core.dominant_drivers(spark, data_dir("sf0.001"), min_races=1)))


def test_drop_read_prunes_columns_and_pushes_the_date(spark):
    plan = _plan(reports.season_calendar(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "races" in line]
    assert scans
    assert all("url" not in s.split("ReadSchema:")[1] for s in scans)
    assert all("EqualTo(file_date" in s for s in scans)


def test_one_season_reads_one_partition(spark):
    standings = core.driver_standings(spark, data_dir("sf0.001"))
    year = standings.select("race_year").first()[0]
    plan = _plan(standings.where(standings.race_year == year))
    assert f"PartitionFilters: [isnotnull(race_year" in plan and f"(race_year#" in plan
