"""The load-and-report pipeline against independent SQL over the same tables."""

from __future__ import annotations

import pytest
from sparkcheck import assert_same_rows, data_dir, duck

from paddock.jobs import core
from paddock.plans import ingest

SCALES = ["sf0.001", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES + ["odd"])
def test_ingest_results_matches_replayed_state(spark, scale):
    df = core.ingest_results(spark, data_dir(scale))
    cols = [c for c in df.columns if c != "ingestion_date"]
    assert_same_rows(df, duck(scale), ingest.RESULTS_CURRENT_SQL, cols)


@pytest.mark.parametrize("scale", SCALES)
def test_declarative_state_equals_sequential_loads(spark, scale):
    root = data_dir(scale)
    for dataset in ("results", "lap_times", "pit_stops", "qualifying"):
        stored = getattr(core, f"ingest_{dataset}")(spark, root).drop("ingestion_date")
        derived = core.current(spark, root, dataset)
        assert stored.exceptAll(derived).count() == 0, dataset
        assert derived.exceptAll(stored).count() == 0, dataset


@pytest.mark.parametrize(
    "dataset,sql",
    [
        ("lap_times", ingest.LAP_TIMES_CURRENT_SQL),
        ("pit_stops", ingest.PIT_STOPS_CURRENT_SQL),
        ("qualifying", ingest.QUALIFYING_CURRENT_SQL),
    ],
)
def test_current_fact_tables_match_sql(spark, dataset, sql):
    df = core.current(spark, data_dir("sf0.01"), dataset)
    assert_same_rows(df, duck("sf0.01"), sql)


def test_ingest_dimensions_take_one_drop(spark):
    root = data_dir("sf0.01")
    circuits = core.ingest_circuits(spark, root)
    assert circuits.select("file_date").distinct().collect()[0][0] == "2021-03-21"
    assert circuits.select("ingestion_date").distinct().count() == 1
    races = core.ingest_races(spark, root, "2021-04-18")
    con = duck("sf0.01")
    sql = ingest.RACES_LAST_SQL
    assert_same_rows(races, con, sql, [c for c in races.columns if c != "ingestion_date"])
    drivers = core.ingest_drivers(spark, root, "2021-04-18")
    assert_same_rows(drivers, con, ingest.DRIVERS_LAST_SQL, [c for c in drivers.columns if c != "ingestion_date"])


@pytest.mark.parametrize("scale", SCALES + ["odd"])
def test_race_results(spark, scale):
    df = core.race_results(spark, data_dir(scale))
    assert_same_rows(df, duck(scale), core.RACE_RESULTS_SQL, [c for c in df.columns if c != "created_date"])


@pytest.mark.parametrize("scale", SCALES + ["odd"])
def test_standings(spark, scale):
    con = duck(scale)
    assert_same_rows(core.driver_standings(spark, data_dir(scale)), con, core.DRIVER_STANDINGS_SQL)
    assert_same_rows(core.constructor_standings(spark, data_dir(scale)), con, core.CONSTRUCTOR_STANDINGS_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_calculated_race_results_sequential_and_derived(spark, scale):
    root = data_dir(scale)
    stored = core.calculated_race_results(spark, root)
    cols = [c for c in stored.columns if c not in ("created_date", "updated_date")]
    assert_same_rows(stored, duck(scale), core.CALCULATED_RACE_RESULTS_SQL, cols)
    derived = core.calculated_at(spark, root)
    assert stored.select(*cols).exceptAll(derived.select(*cols)).count() == 0
    assert derived.select(*cols).exceptAll(stored.select(*cols)).count() == 0
    # a finish seen in one run only was never updated
    assert stored.exceptAll(stored.dropDuplicates(["driver_id", "race_id"])).count() == 0
    assert derived.where("updated_date IS NOT NULL").count() == stored.where("updated_date IS NOT NULL").count()


@pytest.mark.parametrize("scale", SCALES)
def test_dominance(spark, scale):
    root = data_dir(scale)
    con = duck(scale)
    assert_same_rows(core.dominant_drivers(spark, root), con, core.DOMINANT_DRIVERS_SQL)
    assert_same_rows(core.dominant_teams(spark, root), con, core.DOMINANT_TEAMS_SQL)
    assert_same_rows(core.top_dominant_drivers(spark, root), con, core.TOP_DOMINANT_DRIVERS_SQL)


def test_copies_of_a_resent_lap_match_as_one_row(spark):
    # the odd tables resend stored lap keys as repeated rows in a later drop
    df = core.ingest_lap_times(spark, data_dir("odd")).drop("ingestion_date")
    assert_same_rows(df, duck("odd"), ingest.LAP_TIMES_CURRENT_SQL, df.columns)


def test_dominance_with_low_threshold_keeps_groups(spark):
    root = data_dir("sf0.01")
    df = core.dominant_drivers(spark, root, min_races=2)
    rows = df.collect()
    assert rows, "a low threshold keeps drivers"
    avgs = [r.avg_points for r in rows]
    assert avgs == sorted(avgs, reverse=True)
