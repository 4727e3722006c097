"""Models against simple rules on the season that they have not seen."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from sparkcheck import data_dir

from paddock.jobs import reports


def test_positions_are_predicted_better_than_by_the_grid(spark):
    predicted = reports.finish_position_model(spark, data_dir("sf0.1"))
    miss = lambda c: F.avg(F.abs(F.col(c) - F.col("position")))
    model, grid, n = predicted.agg(miss("predicted_position"), miss("start"), F.count("*")).first()
    assert n > 100 and model < grid, (model, grid, n)


def _features(spark, risk, seasons=range(2010, 2016), per_season=3000):
    """Made-up entries of two teams that retire with the given chances."""
    random.seed(4)
    rows = []
    for season in seasons:
        for i in range(per_season):
            team = i % 2
            position = None if random.random() < risk[team] else 1 + i % 20
            rows.append((len(rows), season * 100 + i % 10, i % 50, team, 1, dt.date(season, 5, 1 + i % 10), 5, 5, 100, 50.0, 20, 1000, int(1000 * risk[team]), 1000, 200, position))
    names = (
        "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, circuit_id BIGINT, race_date DATE, grid INT, qualifying_position INT, "
        "driver_results BIGINT, driver_points DOUBLE, driver_retirements BIGINT, team_results BIGINT, team_retirements BIGINT, circuit_results BIGINT, "
        "circuit_retirements BIGINT, position INT"
    )
    return spark.createDataFrame(rows, names)


def test_risks_of_the_last_season(spark):
    risks = reports.retirement_risk_model(spark, data_dir("sf0.1"))
    risk, retired, n = risks.agg(F.avg("risk"), F.avg("retired"), F.count("*")).first()
    assert n > 100 and abs(risk - retired) < 0.05, (risk, retired, n)


def test_profiles_of_circuits(spark):
    clusters = reports.circuit_clusters(spark, data_dir("sf0.01"))
    rows = clusters.collect()
    laps = reports.approx_lap_time_quantiles(spark, data_dir("sf0.01")).where("circuit_id IS NOT NULL")
    assert len(rows) == len({r.circuit_id for r in rows}) == laps.count()
    assert {r.cluster for r in rows} == {0, 1, 2, 3} and all(0 <= r.retirement_share <= 1 for r in rows)
