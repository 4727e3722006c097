"""Lap anomaly flags on a made-up race with known incidents."""

from __future__ import annotations

import random

from paddock.plans import laps


def _fmt(ms):
    return f"{ms // 60000}:{(ms // 1000) % 60:02d}.{ms % 1000:03d}"


def test_flags_only_the_planted_anomalies(spark):
    rng = random.Random(5)
    rows = []
    for driver in (1, 2, 3):
        for lap in range(1, 31):
            ms = 90000 + driver * 150 + rng.randint(-300, 300)
            if lap == 1:
                ms += 8000  # standing start
            if lap == 12:
                ms = 120000 + rng.randint(-300, 300)  # safety car for everyone
            if driver == 3 and lap in (8, 9):
                ms += 20000  # pit in- and out-lap
            if driver == 1 and lap == 20:
                ms = 150000  # an incident
            text = _fmt(ms)
            if driver == 2 and lap == 5:
                text = _fmt(ms - 5000)  # made-up timing error: text and milliseconds disagree
            rows.append((100, driver, lap, 1, text, ms, "2021-03-21"))
    lap_times = spark.createDataFrame(
        rows, "race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, milliseconds INT, file_date STRING"
    )
    pits = spark.createDataFrame(
        [(100, 3, "1", 8, "14:00:00", "21.000", 21000, "2021-03-21")],
        "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, milliseconds INT, file_date STRING",
    )
    got = {(r.driver_id, r.lap, r.reason) for r in laps.lap_time_anomalies(lap_times, pits).collect()}
    assert got == {(1, 20, "slow"), (2, 5, "timing_mismatch")}
