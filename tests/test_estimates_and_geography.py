"""Estimates within their stated error, and exact nearest circuits."""

from __future__ import annotations

import math

import numpy as np
from sparkcheck import data_dir, duck

from paddock.jobs import reports
from paddock.plans import ingest

SCALE = "sf0.01"


def test_lap_time_quantiles_rank_error(spark):
    got = reports.approx_lap_time_quantiles(spark, data_dir(SCALE)).collect()
    con = duck(SCALE)
    times = con.sql(
        f"""WITH {ingest.CURRENT_TABLES_SQL}
        SELECT ra.circuit_id, list(l.milliseconds ORDER BY l.milliseconds)
        FROM (SELECT DISTINCT * FROM lap_times_current) l JOIN races_last ra ON l.race_id = ra.race_id
        WHERE l.milliseconds IS NOT NULL GROUP BY ra.circuit_id"""
    ).fetchall()
    exact = {cid: np.array(v) for cid, v in times}
    assert {r.circuit_id for r in got} == set(exact)
    for r in got:
        values = exact[r.circuit_id]
        n = len(values)
        assert r.laps == n
        for q, est in ((0.5, r.p50_ms), (0.9, r.p90_ms)):
            lo = np.searchsorted(values, est, side="left")
            hi = np.searchsorted(values, est, side="right")
            # some rank of an equal value lies within 1% of n of the target rank
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_stratified_sample_sizes_and_repeatability(spark):
    root = data_dir(SCALE)
    first = reports.stratified_lap_sample(spark, root, 0.01, 7)
    second = reports.stratified_lap_sample(spark, root, 0.01, 7)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    laps = reports.Current(spark, root).lap_times.distinct()
    assert first.exceptAll(laps).count() == 0
    sizes = {r.race_id: r["count"] for r in first.groupBy("race_id").count().collect()}
    totals = {r.race_id: r["count"] for r in laps.groupBy("race_id").count().collect()}
    assert set(sizes) == set(totals)
    for race, n in totals.items():
        target = max(1, math.ceil(n * 0.01))
        assert abs(sizes[race] - target) <= max(3, 4 * math.sqrt(n * 0.01)), race


def _haversine(lat1, lng1, lat2, lng2):
    la1, lo1, la2, lo2 = map(np.radians, (lat1, lng1, lat2, lng2))
    a = np.sin((la2 - la1) / 2) ** 2 + np.cos(la1) * np.cos(la2) * np.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * np.arcsin(np.sqrt(a))


def test_nearest_circuits_match_brute_force(spark):
    got = {r.circuit_id: r for r in reports.circuit_nearest_neighbours(spark, data_dir(SCALE)).collect()}
    pts = duck(SCALE).sql(
        "SELECT circuitId, lat, lng FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits) "
        "AND lat IS NOT NULL AND lng IS NOT NULL"
    ).fetchall()
    ids = np.array([p[0] for p in pts])
    lat = np.array([p[1] for p in pts])
    lng = np.array([p[2] for p in pts])
    assert set(got) == set(ids.tolist())
    for i, cid in enumerate(ids):
        d = _haversine(lat[i], lng[i], lat, lng)
        d[i] = np.inf
        best = d.min()
        nearest = ids[d == best].min()
        assert got[cid].nearest_id == nearest, cid
        assert math.isclose(got[cid].distance_km, best, rel_tol=1e-9, abs_tol=1e-9)


def test_nearest_circuits_handles_shared_and_isolated_points(spark):
    # made-up circuits: two at the same spot, one far away, one without coordinates
    rows = [(1, 10.0, 20.0), (2, 10.0, 20.0), (3, -60.0, 170.0), (4, None, None)]
    df = spark.createDataFrame(rows, "circuit_id BIGINT, latitude DOUBLE, longitude DOUBLE")
    from paddock.plans.circuits import nearest_circuits

    got = {r.circuit_id: (r.nearest_id, r.distance_km) for r in nearest_circuits(df).collect()}
    assert got[1] == (2, 0.0) and got[2] == (1, 0.0)
    assert got[3][0] == 1 and 4 not in got
