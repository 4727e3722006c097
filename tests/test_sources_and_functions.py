"""Declared-schema readers and column functions on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from paddock.functions import columns as fn


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_snake_case_names():
    assert fn.snake_case_names(["raceId", "q1", "positionOrder", "fastestLapTime", "file_date"]) == [
        "race_id", "q1", "position_order", "fastest_lap_time", "file_date",
    ]
    with pytest.raises(ValueError):
        fn.snake_case_names(["raceId", "race_id"])


def test_time_parsing_and_timestamps(spark):
    rows = [("1:23.456", "21.5", "14:00:00"), ("0:59.999", "1:02.250", "25:61:00"), ("\\N", "", "2pm"), (None, "12.345", "14:00")]
    df = spark.createDataFrame(rows, "lap STRING, dur STRING, t STRING")
    got = df.select(
        fn.lap_time_ms("lap").alias("lap"),
        fn.duration_ms("dur").alias("dur"),
        fn.race_timestamp(_fixed_date(), "t").alias("ts"),
    ).collect()
    assert [r.lap for r in got] == [83456, 59999, None, None]
    assert [r.dur for r in got] == [None, 62250, None, 12345]
    assert [r.ts for r in got] == [dt.datetime(2020, 3, 1, 14, 0), None, None, None]


def _fixed_date():
    from pyspark.sql import functions as F

    return F.lit(dt.date(2020, 3, 1))
