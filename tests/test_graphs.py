"""Graph reports against brute-force computations on the same rows."""

from __future__ import annotations

import numpy as np
from sparkcheck import data_dir, duck

from paddock.jobs import reports
from paddock.plans import ingest

SCALE = "sf0.01"


def _current(sql_body):
    return duck(SCALE).sql(f"WITH {ingest.CURRENT_TABLES_SQL} {sql_body}").fetchall()


def test_teammate_components_match_union_find(spark):
    got = {r.driver_id: (r.component_id, r.component_size) for r in reports.teammate_components(spark, data_dir(SCALE)).collect()}
    members = _current(
        """SELECT DISTINCT r.driver_id, r.constructor_id, ra.race_year FROM results_current r
           JOIN races_last ra ON r.race_id = ra.race_id
           WHERE r.driver_id IS NOT NULL AND r.constructor_id IS NOT NULL"""
    )
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for d, c, y in members:
        parent.setdefault(d, d)
        groups.setdefault((c, y), []).append(d)
    for ds in groups.values():
        for d in ds[1:]:
            a, b = find(ds[0]), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for d in parent:
        comps.setdefault(find(d), []).append(d)
    want = {d: (min(ds), len(ds)) for ds in comps.values() for d in ds}
    assert got == want


def test_pagerank_matches_dense_power_iteration(spark):
    got = {r.driver_id: r.score for r in reports.driver_pagerank(spark, data_dir(SCALE)).collect()}
    rows = _current("SELECT race_id, driver_id, position FROM results_current WHERE driver_id IS NOT NULL AND position IS NOT NULL")
    nodes = sorted({d for _, d, _ in rows})
    index = {d: i for i, d in enumerate(nodes)}
    by_race = {}
    for race, d, pos in rows:
        by_race.setdefault(race, []).append((d, pos))
    n = len(nodes)
    w = np.zeros((n, n))
    for entries in by_race.values():
        edges = {(index[u], index[v]) for u, pu in entries for v, pv in entries if u != v and pu > pv}
        for u, v in edges:
            w[u, v] += 1
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        share = np.divide(rank, out, out=np.zeros(n), where=out > 0)
        new = (1 - 0.85) / n + 0.85 * (share @ w + rank[out == 0].sum() / n)
        done = np.abs(new - rank).sum() < 1e-12
        rank = new
        if done:
            break
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for d, i in index.items():
        assert abs(got[d] - rank[i]) < 1e-9, d


def test_long_chains_are_one_component(spark):
    from paddock.plans import graphs

    # Driver i and i + 1 share team i, so the chain has 130 links.
    results = spark.createDataFrame([(1, d, t) for t in range(130) for d in (t, t + 1)], "race_id INT, driver_id INT, constructor_id INT")
    races = spark.createDataFrame([(1, 2020)], "race_id INT, race_year INT")
    rows = graphs.teammate_components(results, races).collect()
    assert {(r.component_id, r.component_size) for r in rows} == {(0, 131)} and len(rows) == 131


def test_pagerank_scores_sum_to_one_with_null_races(spark):
    scores = [r.score for r in reports.driver_pagerank(spark, data_dir("odd")).collect()]
    assert abs(sum(scores) - 1) < 1e-9
