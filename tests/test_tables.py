"""The upsert and history-merge rules on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.operators import replay
from paddock.operators import tables as tb
from paddock.plans import ingest

SCHEMA = "k INT, part INT, v STRING, file_date STRING"


def _sorted(rows):
    return sorted(rows, key=repr)


def _rows(df):
    return _sorted(tuple(r) for r in df.select("k", "part", "v", "file_date").collect())


def _fresh():
    return tempfile.mkdtemp(prefix="tables-")


def _upsert(spark, path, rows, tag):
    src = spark.createDataFrame(rows, SCHEMA)
    return tb.upsert(src, path, ["k", "part"], "part", os.path.join(os.path.dirname(path), f"staging-{tag}"))


def test_upsert_rules(spark):
    path = os.path.join(_fresh(), "t")
    # missing table: created from the source, repeated keys included
    assert _upsert(spark, path, [(1, 1, "a", "d1"), (1, 1, "a2", "d1"), (2, 1, "b", "d1"), (None, 2, "n", "d1"), (3, 2, "c", "d1")], 1) == "created"
    part2_files = sorted(os.listdir(os.path.join(path, "part=2")))
    # matched key replaced in every stored row; new key inserted twice; null key added again; others kept
    _upsert(spark, path, [(1, 1, "A", "d2"), (4, 1, "x", "d2"), (4, 1, "y", "d2"), (None, 1, "n", "d2")], 2)
    got = _rows(tb.read_table(spark, path))
    assert got == _sorted([
        (1, 1, "A", "d2"), (1, 1, "A", "d2"), (2, 1, "b", "d1"), (4, 1, "x", "d2"), (4, 1, "y", "d2"),
        (None, 1, "n", "d2"), (None, 2, "n", "d1"), (3, 2, "c", "d1"),
    ])
    # the untouched partition kept its files
    assert sorted(os.listdir(os.path.join(path, "part=2"))) == part2_files
    # two source rows for one stored key: the load fails and nothing changes
    with pytest.raises(tb.AmbiguousMatchError):
        _upsert(spark, path, [(2, 1, "p", "d3"), (2, 1, "q", "d3"), (3, 2, "C", "d3")], 3)
    assert _rows(tb.read_table(spark, path)) == got


def test_null_safe_keys_match_nulls(spark):
    path = os.path.join(_fresh(), "t")
    src = spark.createDataFrame([(None, 1, "a", "d1")], SCHEMA)
    tb.upsert(src, path, ["k", "part"], "part", path + "-s1", null_safe=True)
    src = spark.createDataFrame([(None, 1, "b", "d2")], SCHEMA)
    tb.upsert(src, path, ["k", "part"], "part", path + "-s2", null_safe=True)
    assert _rows(tb.read_table(spark, path)) == [(None, 1, "b", "d2")]


def test_history_merge(spark):
    root = _fresh()
    path = os.path.join(root, "calc")
    spark.createDataFrame([], "k INT, name STRING, pos INT, created_date TIMESTAMP, updated_date TIMESTAMP").write.parquet(path)
    t1, t2 = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)
    src1 = spark.createDataFrame([(1, "first", 3), (2, "two", 5)], "k INT, name STRING, pos INT")
    tb.merge_columns(src1, path, ["k"], ["pos"], os.path.join(root, "s1"), F.lit(t1))
    src2 = spark.createDataFrame([(1, "renamed", 2), (3, "three", 1)], "k INT, name STRING, pos INT")
    tb.merge_columns(src2, path, ["k"], ["pos"], os.path.join(root, "s2"), F.lit(t2))
    got = {r.k: (r.name, r.pos, r.created_date, r.updated_date) for r in tb.read_table(spark, path).collect()}
    assert got == {1: ("first", 2, t1, t2), 2: ("two", 5, t1, None), 3: ("three", 1, t2, None)}
    bad = spark.createDataFrame([(3, "x", 1), (3, "y", 2)], "k INT, name STRING, pos INT")
    with pytest.raises(tb.AmbiguousMatchError):
        tb.merge_columns(bad, path, ["k"], ["pos"], os.path.join(root, "s3"), F.lit(t2))
    assert len(tb.read_table(spark, path).collect()) == 3


# Logs of up to three drops over a few keys, values and partitions.
_row = st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.integers(1, 2), st.sampled_from(["a", "b"]))
_logs = st.lists(st.lists(_row, max_size=4), min_size=1, max_size=3)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(_logs)
def test_replay_equals_drop_by_drop_upserts(spark, drops):
    rows = [(k, p, v, f"d{i}") for i, drop in enumerate(drops) for (k, p, v) in drop]
    log = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(_fresh(), "t")
    sequential = None
    try:
        for i, drop in enumerate(drops):
            if drop:
                _upsert(spark, path, [(k, p, v, f"d{i}") for (k, p, v) in drop], i)
        sequential = _rows(tb.read_table(spark, path)) if os.path.exists(path) else []
    except tb.AmbiguousMatchError:
        sequential = None
    derived = replay.replay_upserts(log, ["k", "part"])
    if sequential is None:
        with pytest.raises(Exception, match="ambiguous upsert"):
            derived.collect()
    else:
        assert _rows(derived) == sequential


def test_drops_with_other_columns(spark, tmp_path):
    """Made-up lap times: a column comes, another goes, and stored values stay."""
    layer = tb.Layer("changing_columns", f"{tmp_path}/layer")
    tb.ensure_database(spark, layer)
    load = lambda rows, schema, day: ingest.load_delivered_columns(
        spark.createDataFrame([(*r, day) for r in rows], f"{schema}, file_date STRING"), "lap_times", day, layer, F.current_timestamp()
    )
    keys = "raceId BIGINT, driverId BIGINT, lap INT"
    assert load([(1, 1, 1, 5, "a"), (1, 2, 1, 6, "b"), (2, 1, 1, 7, "c")], f"{keys}, position INT, time STRING", "d1") == "created"
    untouched = {p.name for p in (tmp_path / "layer/lap_times/race_id=2").iterdir()}
    load([("x", 1, 1, 1, 50), ("y", 3, 1, 1, 80)], f"tyreType STRING, {keys}, position INT", "d2")
    load([(1, 1, 1, "A"), (1, 3, 1, "n")], f"{keys}, time STRING", "d3")
    assert {p.name for p in (tmp_path / "layer/lap_times/race_id=2").iterdir()} == untouched
    stored = tb.read_table(spark, layer.path("lap_times"), spark.table("changing_columns.lap_times").schema)
    assert {tuple(r) for r in stored.select("race_id", "driver_id", "position", "time", "tyre_type", "file_date").collect()} == {
        (1, 1, 50, "A", "x", "d3"), (1, 2, 6, "b", None, "d1"), (1, 3, None, "n", None, "d3"), (2, 1, 7, "c", None, "d1"), (3, 1, 80, None, "y", "d2"),
    }
    with pytest.raises(ValueError, match="key columns"):
        load([(1, 1)], "raceId BIGINT, driverId BIGINT", "d4")


def test_many_ids_share_partitions(spark, tmp_path):
    """More ids than partitions: loads write ranges of ids, and rewrite only those they touch."""
    path, schema = f"{tmp_path}/t", "race_id BIGINT, k INT, v STRING"
    rows = [(10_000_000_000 + i + 10**6 * (i % 2), 1, "a") for i in range(4000)] + [(None, 1, "n")]
    source = spark.createDataFrame(rows, schema)
    partition_by = tb.partition_column(spark, path, "race_id", source)
    tb.upsert(source, path, ["race_id", "k"], partition_by, f"{tmp_path}/s1")
    files = lambda: {p.parent.name: p.name for p in (tmp_path / "t").glob("*/*.parquet")}
    before = files()
    assert 1 < len(before) <= tb.MAX_RANGES + 1
    later = spark.createDataFrame([(rows[0][0], 1, "b"), (rows[0][0], 2, "new"), (None, 1, "n")], schema)
    assert tb.partition_column(spark, path, "race_id", later) == partition_by
    tb.upsert(later, path, ["race_id", "k"], partition_by, f"{tmp_path}/s2")
    assert sum(before[part] != name for part, name in files().items()) == 2
    want = [(rows[0][0], 1, "b"), (rows[0][0], 2, "new"), (None, 1, "n"), *rows[1:]]
    stored = tb.read_table(spark, path)
    assert sorted(stored.columns) == ["k", "race_id", "v"]
    assert _sorted(tuple(r) for r in stored.select("race_id", "k", "v").collect()) == _sorted(want)


def test_ids_with_few_rows_share_few_partitions(spark, tmp_path):
    rows = spark.range(20_000).select((F.col("id") + 10_000_000_000).alias("race_id"))
    tb.upsert(rows, f"{tmp_path}/t", ["race_id"], tb.partition_column(spark, f"{tmp_path}/t", "race_id", rows), f"{tmp_path}/s")
    assert len(list((tmp_path / "t").glob("race_id_per_*"))) <= 2


def test_upserts_into_ranges_keep_files_few_and_other_ids_whole(spark, tmp_path):
    path, schema = f"{tmp_path}/t", "race_id BIGINT, k INT, v STRING"
    rows = {(race, k): "old" for race in range(20) for k in (1, 2)}
    for load in range(5):
        new = {(load % 20, 1): f"v{load}", (load % 20, 100 + load): "new"} if load else rows
        rows = rows | new
        source = spark.createDataFrame([(*key, v) for key, v in new.items()] + [(None, 1, f"null {load}")], schema)
        tb.upsert(source, path, ["race_id", "k"], "race_id_per_16", f"{tmp_path}/s{load}")
    got = [tuple(r) for r in tb.read_table(spark, path).select("race_id", "k", "v").collect()]
    assert sorted(r for r in got if r[0] is not None) == sorted((*key, v) for key, v in rows.items())
    # a null id matches nothing, so every load adds its row
    assert sorted(r[2] for r in got if r[0] is None) == sorted(f"null {i}" for i in range(5))
    assert len(os.listdir(f"{path}/race_id_per_16=0")) == 2  # one file and its checksum


def test_rows_of_ids_that_a_load_does_not_name_are_not_matched(spark, tmp_path, monkeypatch):
    path, schema = f"{tmp_path}/t", "race_id BIGINT, k INT, v STRING"
    tb.upsert(spark.createDataFrame([(i, 1, "old") for i in range(16)], schema), path, ["race_id", "k"], "race_id_per_16", f"{tmp_path}/s1")
    matched, merge = [], tb.merge_replace
    monkeypatch.setattr(tb, "merge_replace", lambda target, *rest: matched.append(target.count()) or merge(target, *rest))
    tb.upsert(spark.createDataFrame([(3, 1, "new")], schema), path, ["race_id", "k"], "race_id_per_16", f"{tmp_path}/s2")
    assert matched == [1]
    assert tb.read_table(spark, path).where("v = 'new'").count() == 1 and tb.read_table(spark, path).count() == 16


def test_current_rows_of_races_that_later_drops_do_not_name(spark, tmp_path):
    """They are kept as they are, so a report's filter is applied while they are read."""
    rows = [(race, k, f"v{(k or 0) % 2}", "d1") for race in range(30) for k in (1, 2, 2, 3, None)]
    rows += [(3, 1, "new", "d2"), (3, 1, "new", "d2"), (3, 9, "v1", "d2"), (40, 1, "v1", "d2"), (None, 1, "v1", "d2"), (40, 1, "v2", "d3")]
    spark.createDataFrame(rows, "race_id INT, k INT, v STRING, file_date STRING").write.parquet(f"{tmp_path}/log")
    log = spark.read.parquet(f"{tmp_path}/log")
    for distinct in (False, True):
        for upto in ("d1", "d2", None):
            plain, clustered = (
                replay.replay_upserts(log, ["race_id", "k"], upto=upto, distinct=distinct, cluster=c) for c in ((), ("race_id",))
            )
            assert _sorted(map(tuple, clustered.collect())) == _sorted(map(tuple, plain.collect())), (distinct, upto)
        filtered = replay.replay_upserts(log, ["race_id", "k"], distinct=distinct, cluster=("race_id",)).where("v = 'v1'")
        plan = filtered._jdf.queryExecution().optimizedPlan().toString()
        assert any("isnotnull(k#" in line and "= v1)" in line for line in plan.splitlines())
    again = spark.createDataFrame([(3, 1, "a", "d4"), (3, 1, "b", "d4")], log.schema)
    with pytest.raises(Exception, match="ambiguous upsert"):
        replay.replay_upserts(log.union(again), ["race_id", "k"], cluster=("race_id",)).collect()
