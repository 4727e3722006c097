"""Loads that stop at any point and are started again, and drops delivered twice."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from sparkcheck import data_dir

from paddock.operators import tables as tb
from paddock.plans import ingest, pipeline
from paddock.sources import fs
from paddock.sources.landing import LandingTables

CLOCK = dt.datetime(2021, 5, 1, 12, 0, 0)
DATASETS = ("circuits", "lap_times")


class Stopped(RuntimeError):
    """Stands in for a lost driver process."""


def _warehouse():
    root = tempfile.mkdtemp(prefix="restarts-")
    return pipeline.Warehouse.at(root, "_" + os.path.basename(root).replace("-", "_"))


def _load(spark, source, warehouse, date):
    pipeline.load_drop(spark, source, warehouse, date, CLOCK, report=False, datasets=DATASETS)


def _stop_while_writing(patch):
    def write(df, path, *args):
        os.makedirs(path, exist_ok=True)
        with open(os.path.join(path, "part-00000.parquet"), "w") as file:
            file.write("half a file")
        raise Stopped

    patch.setattr(tb, "_write", write)


def _stop_before_the_marker(patch):
    touch = fs.touch

    def note(spark, path):
        if path.endswith("published"):
            raise Stopped
        touch(spark, path)

    patch.setattr(fs, "touch", note)


def _stop_before_the_step_is_done(patch):
    touch = fs.touch

    def note(spark, path):
        if "_progress" in path:
            raise Stopped
        touch(spark, path)

    patch.setattr(fs, "touch", note)


def _stop_while_publishing(patch):
    def publish(spark, staged, path, partition_by, schema):
        names = [n for n in os.listdir(staged) if n.startswith(f"{partition_by}=")]
        half = tb.read_partitions(spark, staged, partition_by, [int(n.split("=")[1]) for n in names[: len(names) // 2]], schema)
        half.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)
        raise Stopped

    patch.setattr(tb, "_publish", publish)


FAULTS = [_stop_while_writing, _stop_before_the_marker, _stop_before_the_step_is_done, _stop_while_publishing]


@pytest.fixture(scope="module")
def source(spark):
    return LandingTables(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def whole(spark, source):
    warehouse = _warehouse()
    for date in source.drop_dates("lap_times"):
        _load(spark, source, warehouse, date)
    return {t: warehouse.read(spark, t) for t in DATASETS}


@pytest.mark.parametrize("fault", FAULTS)
def test_a_stopped_load_ends_like_an_uninterrupted_one(spark, source, whole, fault):
    stopped, stops = _warehouse(), 0
    for date in source.drop_dates("lap_times"):
        for _ in DATASETS:  # each restart gets past one dataset at most
            with pytest.MonkeyPatch.context() as patch:
                fault(patch)
                try:
                    _load(spark, source, stopped, date)
                except Stopped:
                    stops += 1
            if fault is not _stop_while_writing:
                continue
            break
        _load(spark, source, stopped, date)
    assert stops
    for table in DATASETS:
        got = stopped.read(spark, table)
        assert got.exceptAll(whole[table]).count() == 0 and whole[table].exceptAll(got).count() == 0, table


class _Corrected:
    """A source whose results of one drop were corrected by their supplier."""

    def __init__(self, source, date):
        self.source, self.date = source, date

    def drop(self, dataset, file_date):
        rows = self.source.drop(dataset, file_date)
        return rows.withColumn("points", F.col("points") + 1) if file_date == self.date else rows

    def drop_dates(self, dataset):
        return self.source.drop_dates(dataset)


def test_an_old_drop_delivered_again_keeps_later_rows(spark, source):
    warehouse = _warehouse()
    dates = source.drop_dates("results")
    for date in dates:
        pipeline.load_drop(spark, source, warehouse, date, CLOCK, report=False, datasets=("results",))
    keys = ["result_id", "race_id"]
    before = warehouse.read(spark, "results").checkpoint()
    corrected = _Corrected(source, dates[0])
    for _ in range(2):  # a repeat of the same delivery changes nothing
        pipeline.load_drop(spark, corrected, warehouse, dates[0], CLOCK, report=False, datasets=("results",), delivery="corrected")
    after = warehouse.read(spark, "results")
    fresh = ingest.processed_rows(corrected.drop("results", dates[0]), "results")
    columns = [c for c in fresh.columns if c in after.columns]
    untouched = before.join(fresh, keys, "left_anti").select(columns)
    keyed = before.join(fresh.select(keys), keys, "left_semi").select(keys)
    want = untouched.unionByName(keyed.join(fresh, keys).select(columns)).unionByName(fresh.where("result_id IS NULL").select(columns))
    new = fresh.where("result_id IS NOT NULL").join(before, keys, "left_anti").select(columns)
    want = want.unionByName(new)
    got = after.select(columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_partitions_that_lose_their_rows_are_emptied(spark):
    root = tempfile.mkdtemp(prefix="emptied-")
    path, rows = f"{root}/t", spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "part INT, v STRING")
    tb.refresh_partitions(rows, path, "part", f"{root}/s1")
    tb.refresh_partitions(rows.where("part = 2").withColumn("v", F.lit("B")), path, "part", f"{root}/s2", touched=[1, 2])
    assert sorted(map(tuple, tb.read_table(spark, path).select("part", "v").collect())) == [(2, "B"), (3, "c")]
