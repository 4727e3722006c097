"""The command line: a report to Parquet, and a backfill."""

from __future__ import annotations

import os
import tempfile

import pytest
from sparkcheck import data_dir

from paddock.__main__ import main
from paddock.jobs import core


def test_report_and_backfill(spark, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "laps_led")
    assert main(["report", "laps_led", "--landing", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    warehouse = os.path.join(tempfile.mkdtemp(prefix="cli-"), "wh")
    assert main(["backfill", "--landing", data_dir("sf0.001"), "--warehouse", warehouse]) == 0
    printed = capsys.readouterr().out
    assert "calculated_race_results" in printed and "lap_times" in printed
    eras = os.path.join(tempfile.mkdtemp(prefix="cli-"), "eras")
    years = ["--first", "2005", "--last", "2015", "--output", eras]
    assert main(["report", "dominant_teams", "--warehouse", warehouse, *years]) == 0
    stored = spark.read.parquet(eras)
    derived = core.dominant_teams(spark, data_dir("sf0.001"), 2005, 2015)
    assert stored.exceptAll(derived).count() == 0 and derived.exceptAll(stored).count() == 0
    with pytest.raises(SystemExit):
        main(["report", "laps_led", "--landing", data_dir("sf0.001"), *years])
