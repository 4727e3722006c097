"""Rows with spans against the states that they stand for."""

from __future__ import annotations

import random

from sparkcheck import data_dir, rows_of_spark

from paddock.jobs import core
from paddock.operators import history, replay
from paddock.plans import marts
from paddock.sources.landing import LandingTables, all_drop_dates

RUNS = ["2021-01-01", "2021-01-02", "2021-01-03", "2021-01-04"]


def test_upsert_spans_hold_every_state(spark):
    random.seed(1)
    rows = []
    for key in range(60):
        dates = sorted(random.sample(RUNS, random.randint(1, 4)))
        rows += [(key, random.randint(0, 3), dates[0]) for _ in range(random.randint(1, 3))]
        for date in dates[1:]:
            rows += [(key, random.randint(0, 3), date)] * random.randint(1, 2)
    rows += [(None, 1, date) for date in RUNS for _ in range(2)]
    log = spark.createDataFrame(rows, "k INT, v INT, file_date STRING")
    spans = history.upsert_spans(log, ["k"], RUNS).cache()
    for i, run in enumerate(RUNS):
        held = spans.where(f"{i} BETWEEN first_run AND last_run").selectExpr("k", "v", "file_date", "explode(sequence(1, int(copies)))")
        assert rows_of_spark(held.drop("col")) == rows_of_spark(replay.replay_upserts(log, ["k"], upto=run)), run


def test_snapshot_spans_hold_every_state(spark):
    random.seed(2)
    dates = [RUNS[0], RUNS[1], RUNS[3]]
    rows = [(key, random.choice(["a", "b", None]), date) for key in range(40) for date in dates if random.random() < 0.8]
    log = spark.createDataFrame(rows, "k INT, v STRING, file_date STRING")
    spans = history.snapshot_spans(log, ["k", "v"], dates, RUNS).cache()
    for i, run in enumerate(RUNS):
        last = max(d for d in dates if d <= run)
        assert rows_of_spark(spans.where(f"{i} BETWEEN first_run AND last_run").select("k", "v")) == rows_of_spark(log.where(f"file_date = '{last}'").select("k", "v"))


def test_standings_changes_equal_rebuilt_standings(spark):
    for scale in ("sf0.01", "odd"):
        root = data_dir(scale)
        key = lambda r: (r.race_year, r.driver_name, r.driver_nationality)
        dates = all_drop_dates(LandingTables(spark, root), ["results"])
        states = [{key(r): (r.total_points, r.wins, r["rank"]) for r in marts.driver_standings(core.race_results_at(spark, root, d)).collect()} for d in dates]
        want = set()
        for date, old, new in zip(dates[1:], states, states[1:]):
            for k in old.keys() | new.keys():
                a, b = old.get(k, (None,) * 3), new.get(k, (None,) * 3)
                if a != b:
                    want.add((date, *k, *(v for pair in zip(a, b) for v in pair)))
        got = [tuple(r) for r in core.standings_drop_changes(spark, root).collect()]
        assert len(got) == len(want) > 0 and set(got) == want, scale
