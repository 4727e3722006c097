"""Circuit geography: each circuit's nearest other circuit.

Exact nearest neighbours without comparing every pair: circuits are placed on
the unit sphere and bucketed into cubic cells of edge ``s``. A circuit's
candidates are the circuits in the 27 cells around its own; if the nearest
candidate is within chord distance ``s`` no circuit outside those cells can be
nearer, so the answer is exact. Circuits left unresolved move on to a coarser
grid; the last grid (edge 2, the sphere's diameter) holds every circuit.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import columns as fn

# Cell edges in chord units of the unit sphere, finest first.
CELL_EDGES = (1 / 256, 1 / 32, 1 / 4, 2.0)


def _unit_vector(df: DataFrame) -> DataFrame:
    lat, lng = F.radians("latitude"), F.radians("longitude")
    return (
        df.withColumn("_x", F.cos(lat) * F.cos(lng))
        .withColumn("_y", F.cos(lat) * F.sin(lng))
        .withColumn("_z", F.sin(lat))
    )


def _cells(df: DataFrame, edge: float) -> DataFrame:
    return (
        df.withColumn("_cx", F.floor(F.col("_x") / edge))
        .withColumn("_cy", F.floor(F.col("_y") / edge))
        .withColumn("_cz", F.floor(F.col("_z") / edge))
    )


def _around():
    offsets = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"))
               for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]
    return F.explode(F.array(*offsets))


def nearest_circuits(circuits: DataFrame) -> DataFrame:
    """Per circuit with coordinates: the nearest other circuit (smaller id on
    ties) and the haversine distance in km on a sphere of radius 6371 km."""
    points = _unit_vector(
        circuits.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
            "circuit_id", "latitude", "longitude"
        )
    )
    pending = points
    found = []
    for edge in CELL_EDGES:
        grid = _cells(points, edge).select(
            F.col("circuit_id").alias("nearest_id"),
            F.col("latitude").alias("_lat2"),
            F.col("longitude").alias("_lng2"),
            "_cx",
            "_cy",
            "_cz",
        )
        probes = (
            _cells(pending, edge)
            .withColumn("_o", _around())
            .select(
                "circuit_id",
                "latitude",
                "longitude",
                (F.col("_cx") + F.col("_o.a")).alias("_cx"),
                (F.col("_cy") + F.col("_o.b")).alias("_cy"),
                (F.col("_cz") + F.col("_o.c")).alias("_cz"),
            )
        )
        pairs = probes.join(grid, ["_cx", "_cy", "_cz"]).where(F.col("circuit_id") != F.col("nearest_id"))
        dist = fn.haversine_km("latitude", "longitude", "_lat2", "_lng2")
        best = pairs.groupBy("circuit_id").agg(F.min(F.struct(dist.alias("d"), F.col("nearest_id").alias("n"))).alias("_b"))
        reach_km = 2 * fn.EARTH_RADIUS_KM * math.asin(min(edge, 2.0) / 2)
        exact = best.where(F.col("_b.d") <= F.lit(reach_km)) if edge < 2.0 else best
        found.append(
            exact.select("circuit_id", F.col("_b.n").alias("nearest_id"), F.col("_b.d").alias("distance_km"))
        )
        pending = pending.join(exact.select("circuit_id"), "circuit_id", "left_anti")
    return functools.reduce(DataFrame.unionByName, found)
