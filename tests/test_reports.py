"""Every report against an independent SQL statement over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest
from sparkcheck import assert_same_rows, data_dir, duck, rows_of_sql

from paddock.jobs import core, reports
from paddock.plans import ingest, seasons

CASES = [
    ("season_calendar", reports.SEASON_CALENDAR_SQL),
    ("driver_form_rolling", reports.DRIVER_FORM_ROLLING_SQL),
    ("grid_to_finish_gain", reports.GRID_TO_FINISH_GAIN_SQL),
    ("championship_progression", reports.CHAMPIONSHIP_PROGRESSION_SQL),
    ("first_win_ages", reports.FIRST_WIN_AGES_SQL),
    ("constructor_reliability", reports.CONSTRUCTOR_RELIABILITY_SQL),
    ("constructor_season_summary", reports.CONSTRUCTOR_SEASON_SUMMARY_SQL),
    ("driver_career_summary", reports.DRIVER_CAREER_SUMMARY_SQL),
    ("nationality_points_by_season", reports.NATIONALITY_POINTS_BY_SEASON_SQL),
    ("finish_position_matrix", reports.FINISH_POSITION_MATRIX_SQL),
    ("points_rollup", reports.POINTS_ROLLUP_SQL),
    ("pit_stop_loss_by_circuit", reports.PIT_STOP_LOSS_BY_CIRCUIT_SQL),
    ("teammate_head_to_head", reports.TEAMMATE_HEAD_TO_HEAD_SQL),
    ("pole_conversion", reports.POLE_CONVERSION_SQL),
    ("qualifying_race_correlation", reports.QUALIFYING_RACE_CORRELATION_SQL),
    ("race_fastest_laps", reports.RACE_FASTEST_LAPS_SQL),
    ("circuit_lap_records", reports.CIRCUIT_LAP_RECORDS_SQL),
    ("laps_led", reports.LAPS_LED_SQL),
    ("position_changes", reports.POSITION_CHANGES_SQL),
    ("gap_to_leader", reports.GAP_TO_LEADER_SQL),
    ("lap_time_consistency", reports.LAP_TIME_CONSISTENCY_SQL),
    ("race_time_reconciliation", reports.RACE_TIME_RECONCILIATION_SQL),
    ("lap_count_reconciliation", reports.LAP_COUNT_RECONCILIATION_SQL),
    ("pit_stop_summary", reports.PIT_STOP_SUMMARY_SQL),
    ("pit_duration_check", reports.PIT_DURATION_CHECK_SQL),
    ("driver_stints", reports.DRIVER_STINTS_SQL),
    ("qualifying_best_times", reports.QUALIFYING_BEST_TIMES_SQL),
    ("orphan_references", reports.ORPHAN_REFERENCES_SQL),
    ("quarantine_invalid_results", reports.QUARANTINE_INVALID_RESULTS_SQL),
    ("duplicate_rows_report", reports.DUPLICATE_ROWS_REPORT_SQL),
    ("late_arrivals", reports.LATE_ARRIVALS_SQL),
    ("results_drop_changes", reports.RESULTS_DROP_CHANGES_SQL),
    ("races_without_results", reports.RACES_WITHOUT_RESULTS_SQL),
    ("driver_history", reports.DRIVER_HISTORY_SQL),
    ("results_as_of_drop", reports.RESULTS_AS_OF_FIRST_DROP_SQL),
    ("season_champions", reports.SEASON_CHAMPIONS_SQL),
    ("season_driver_standings", reports.SEASON_DRIVER_STANDINGS_SQL),
    ("standings_rows_per_season", reports.STANDINGS_ROWS_PER_SEASON_SQL),
    ("reconcile_calculated_counts", reports.RECONCILE_CALCULATED_COUNTS_SQL),
    ("race_feature_table", reports.RACE_FEATURE_TABLE_SQL),
    ("undercut_success", reports.UNDERCUT_SUCCESS_SQL),
    ("overtakes", reports.OVERTAKES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, sql):
    df = getattr(reports, name)(spark, data_dir(scale))
    assert_same_rows(df, duck(scale), sql)


def test_approx_distinct_within_five_percent(spark):
    scale = "sf0.01"
    got = {r.race_year: r for r in reports.approx_drivers_per_season(spark, data_dir(scale)).collect()}
    exact = rows_of_sql(
        duck(scale),
        f"""WITH {ingest.CURRENT_TABLES_SQL}
        SELECT ra.race_year, count(DISTINCT r.driver_id), count(DISTINCT r.constructor_id)
        FROM results_current r JOIN races_last ra ON r.race_id = ra.race_id GROUP BY ra.race_year""",
    )
    assert len(got) == len(exact)
    for year, drivers, teams in exact:
        assert abs(got[year].drivers - drivers) <= 0.05 * drivers
        assert abs(got[year].teams - teams) <= 0.05 * teams


def test_drop_preview_returns_stored_rows(spark):
    root = data_dir("sf0.01")
    preview = reports.drop_preview(spark, root)
    assert preview.count() == 3
    stored = core.ingest_results(spark, root, "2021-03-21")
    cols = [c for c in preview.columns if c != "ingestion_date"]
    assert preview.select(*cols).exceptAll(stored.select(*cols)).count() == 0


def test_column_profile_counts(spark):
    root = data_dir("sf0.001")
    prof = {(r.table, r.column_name): r for r in reports.column_profile(spark, root).collect()}
    con = duck("sf0.001")
    row = prof[("results", "resultId")]
    assert row.snake_name == "result_id" and row.data_type == "bigint" and row.position == 1
    n, nulls, distinct = con.sql(
        "SELECT count(*), count(*) - count(resultId), count(DISTINCT resultId) FROM results"
    ).fetchall()[0]
    assert (row.row_count, row.null_count, row.distinct_count) == (n, nulls, distinct)
    name = prof[("drivers", "name")]
    assert name.data_type == "struct<forename:string,surname:string>"
    assert prof[("qualifying", "q1")].snake_name == "q1"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_progression_in_many_blocks(spark, scale):
    c = reports.Current(spark, data_dir(scale))
    whole = seasons.championship_progression(c.results, c.races, 10**9)
    cut = seasons.championship_progression(c.results, c.races, 1)
    assert seasons._season_blocks(seasons.with_season(c.results, c.races), 1).agg({"_block": "max"}).first()[0] > 1
    assert whole.exceptAll(cut).count() == 0 and cut.exceptAll(whole).count() == 0


@pytest.mark.parametrize("window", [1, 3])
def test_form_over_other_windows(spark, window):
    """Made-up results: a repeated entry with several a day, a month and a year, and a race without a date."""
    days = [None, *[dt.date(2020 + i // 9, 1 + i % 9, 1 + i % 2) for i in range(18)]]
    races = spark.createDataFrame([(i, 2020, d) for i, d in enumerate(days)], "race_id BIGINT, race_year INT, date DATE")
    rows = [(10 * race + i, race, driver, float(race + i)) for race in range(19) for driver in (1, 2) for i in range(1 + driver * (race % 3))]
    got = seasons.driver_form_rolling(spark.createDataFrame(rows, "result_id BIGINT, race_id BIGINT, driver_id BIGINT, points FLOAT"), races, window)
    want = []
    for driver in (1, 2):
        career = sorted((r for r in rows if r[2] == driver), key=lambda r: (days[r[1]] or dt.date.min, r[1], r[0]))
        want += [(driver, r[0], sum(x[3] for x in career[max(0, i + 1 - window): i + 1]), min(i + 1, window)) for i, r in enumerate(career)]
    assert sorted(map(tuple, got.select("driver_id", "result_id", "form_points", "form_results").collect())) == sorted(want)
