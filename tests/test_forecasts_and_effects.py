"""Title chances against every possible end of a season, and effects against a dense solution."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from sparkcheck import data_dir

from paddock.jobs import reports
from paddock.plans import effects, forecasts

RESULTS = "race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, position INT, points FLOAT"
TODAY = dt.date(2021, 4, 18)


def _season(spark, scores, left, year=2021):
    """Made-up races with the given points per driver, and ``left`` races to come."""
    rows = [(race, driver, 1, None, p) for race, result in enumerate(scores) for driver, p in result]
    races = [(race, year, dt.date(year, 3, 1)) for race in range(len(scores))] + [(100 + i, year, dt.date(2021, 6, 1)) for i in range(left)]
    races += [(200, year, dt.date(year, 3, 2)), (300, 1990, dt.date(1990, 3, 2))]
    return spark.createDataFrame([*rows, (300, 9, 1, 1, 50.0), (0, None, 1, 1, 90.0)], RESULTS), spark.createDataFrame(races, "race_id BIGINT, race_year INT, date DATE")


@pytest.mark.parametrize("scores, left", [
    ([[(1, 10.0), (2, 6.0)], [(2, 10.0), (3, 6.0), (3, 1.0)], [(1, 4.0), (3, 10.0), (4, None)]], 4),
    ([[(1, 10.0), (2, 10.0), (3, 1.0)]], 0),
    ([[(1, 0.0), (2, None)]], 3),
    ([[(1, 5.0), (2, 4.0)], [(1, -3.0), (2, 0.0)]], 2),
])
def test_chances_against_every_end(spark, scores, left):
    now, chances = Counter(), Counter()
    for driver, p in itertools.chain(*scores):
        now[driver] += p or 0
    for ends in itertools.product(scores, repeat=left):
        total = Counter({d: now[d] for d in now})
        for driver, p in itertools.chain(*ends):
            total[driver] += p or 0
        best = [d for d in now if total[d] == max(total[x] for x in now)]
        for d in best:
            chances[d] += 1 / len(best) / len(scores) ** left
    got = {r.driver_id: r for r in forecasts.title_chances(*_season(spark, scores, left), TODAY).collect()}
    assert set(got) == set(now) and abs(sum(r.title_chance for r in got.values()) - 1) < 1e-9
    for d, r in got.items():
        assert r.points == now[d] and abs(r.expected_points - now[d] * (1 + left / len(scores))) < 1e-9
        assert abs(r.title_chance - chances[d]) < (0.02 if left else 1e-12)


def test_no_races_run(spark):
    assert forecasts.title_chances(*_season(spark, [], 3), TODAY).collect() == []


def _dense(rows, ridge):
    """The same regression as one matrix: (driver effects, team effects, mean)."""
    drivers, teams = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    x = np.zeros((len(rows), len(drivers) + len(teams)))
    for i, (driver, team, _) in enumerate(rows):
        x[i, drivers.index(driver)] = x[i, len(drivers) + teams.index(team)] = 1
    y = np.array([r[2] for r in rows], float)
    solved = np.linalg.solve(x.T @ x + ridge * np.eye(x.shape[1]), x.T @ (y - y.mean()))
    return dict(zip(drivers, solved)), dict(zip(teams, solved[len(drivers):])), y.mean()


def _compare(got, rows):
    by_driver, by_team, mean = _dense(rows, 10.0)
    assert {((r.race_year, r.constructor_id), r.driver_id) for r in got} == {(t, d) for d, t, _ in rows}
    for r in got:
        team = (r.race_year, r.constructor_id)
        own = [s for d, t, s in rows if (d, t) == (r.driver_id, team)]
        assert r.results == len(own) and abs(r.avg_score - np.mean(own)) < 1e-9
        assert abs(r.driver_score - mean - by_driver[r.driver_id]) < 1e-6 and abs(r.team_score - mean - by_team[team]) < 1e-6


def _score(position):
    return 11 - position if position and position <= 10 else 0


def test_effects_against_a_dense_solution(spark):
    random.seed(3)
    rows = [(random.randrange(20), random.choice([1, 1, random.randrange(30)]), random.randrange(8), random.choice([None, *range(1, 20)]), 0.0) for _ in range(1500)]
    races = spark.createDataFrame([(i, 2000 + i // 5, TODAY) for i in range(20)], "race_id BIGINT, race_year INT, date DATE")
    odd = [(0, None, 1, 1, 0.0), (0, 1, None, 1, 0.0), (99, 1, 1, 1, 0.0)]
    got = effects.driver_team_effects(spark.createDataFrame(rows + odd, RESULTS), races).collect()
    _compare(got, [(d, (2000 + race // 5, team), _score(p)) for race, d, team, p, _ in rows])


def test_no_results_have_no_effects(spark):
    assert effects.driver_team_effects(*_season(spark, [], 0)).where("race_year = 2021").collect() == []


def test_effects_of_all_seasons(spark):
    c = reports.Current(spark, data_dir("sf0.001"))
    known = c.results.where("driver_id IS NOT NULL AND constructor_id IS NOT NULL").join(c.races.select("race_id", "race_year"), "race_id")
    rows = [(r.driver_id, (r.race_year, r.constructor_id), _score(r.position)) for r in known.collect()]
    _compare(reports.driver_team_effects(spark, data_dir("sf0.001")).collect(), rows)
