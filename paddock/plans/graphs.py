"""Driver graphs: team-mate communities and a head-to-head PageRank.

Both are iterative DataFrame computations. Every round's state is
checkpointed to the session's shared checkpoint folder, which cuts the
lineage, so a lost executor recomputes one round, not all of them.
Neither materializes pairs of drivers: communities propagate labels through
team-season groups, and PageRank's in-flow is a prefix sum over each race's
finishing order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def _keep(df: DataFrame) -> DataFrame:
    """Materialize one round with a reliable checkpoint.

    A round's state is one row per driver, so the write is small, and cutting
    the lineage every round keeps each round's plan the same size.
    """
    return df.checkpoint(eager=True)


def teammate_components(results: DataFrame, races: DataFrame) -> DataFrame:
    """Drivers linked by sharing a team in a season, grouped into components.

    ``component_id`` is the smallest driver id of the component.
    """
    members = (
        results.where(F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull())
        .join(races.select("race_id", "race_year"), "race_id")
        .select("driver_id", "constructor_id", "race_year")
        .distinct()
    )
    members = members.checkpoint(eager=True)
    labels = members.select("driver_id").distinct().withColumn("label", F.col("driver_id"))
    while True:
        group_label = (
            members.join(labels, "driver_id")
            .groupBy("constructor_id", "race_year")
            .agg(F.min("label").alias("group_label"))
        )
        offered = (
            members.join(group_label, ["constructor_id", "race_year"])
            .groupBy("driver_id")
            .agg(F.min("group_label").alias("offered"))
        )
        updated = labels.join(offered, "driver_id", "left").select(
            "driver_id", F.least(F.col("label"), F.coalesce(F.col("offered"), F.col("label"))).alias("label"),
            (F.col("offered") < F.col("label")).alias("_changed"),
        )
        # A label is a driver of the same component, so its own label may be smaller still: long chains halve.
        ahead = labels.select(F.col("driver_id").alias("label"), F.col("label").alias("_ahead"))
        updated = _keep(
            updated.join(ahead, "label").select(
                "driver_id", F.least("label", "_ahead").alias("label"), (F.col("_changed") | (F.col("_ahead") < F.col("label"))).alias("_changed")
            )
        )
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.select("driver_id", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "driver_id", F.col("label").alias("component_id"), "component_size"
    )


def _race_extents(results: DataFrame) -> DataFrame:
    """Per race and driver: best and worst classified position."""
    return (
        results.where("race_id IS NOT NULL AND driver_id IS NOT NULL AND position IS NOT NULL")
        .groupBy("race_id", "driver_id")
        .agg(F.min("position").alias("lo"), F.max("position").alias("hi"))
    )


def _out_weights(extents: DataFrame) -> DataFrame:
    """Per driver: the number of (race, driver ahead) edges leaving it.

    In a race, driver u points to v when some row of u is behind some row of
    v, i.e. hi(u) > lo(v). Counted with a running count per race over the
    ``lo`` values, queries placed before equal values so the test is strict.
    """
    events = extents.select("race_id", "driver_id", F.col("lo").alias("value"), F.lit(1).alias("kind"), F.lit(1).alias("w"))
    queries = extents.select("race_id", "driver_id", F.col("hi").alias("value"), F.lit(0).alias("kind"), F.lit(0).alias("w"))
    running = Window.partitionBy("race_id").orderBy("value", "kind").rowsBetween(Window.unboundedPreceding, 0)
    counted = events.unionByName(queries).withColumn("below", F.sum("w").over(running)).where(F.col("kind") == 0)
    self_edge = F.when(F.col("lo") < F.col("hi"), 1).otherwise(0)
    per_race = counted.join(extents, ["race_id", "driver_id"]).select(
        "driver_id", (F.col("below") - self_edge).alias("edges")
    )
    return per_race.groupBy("driver_id").agg(F.sum("edges").alias("out_weight"))


def driver_pagerank(
    results: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """PageRank over the head-to-head graph of classified finishes.

    Edge u -> v for every race where u finished behind v, weighted by the
    number of such races; uniform teleport; mass of drivers without out-edges
    spread uniformly. Iterates until the L1 change is below ``tolerance``.
    """
    extents = _race_extents(results).checkpoint(eager=True)
    # A finish without a known race beats nobody, but its driver is still ranked.
    nodes = results.where("driver_id IS NOT NULL AND position IS NOT NULL").select("driver_id").distinct().checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(None).cast("double"))
    weights = nodes.join(_out_weights(extents), "driver_id", "left").select(
        "driver_id", F.coalesce(F.col("out_weight"), F.lit(0)).alias("out_weight")
    ).checkpoint(eager=True)
    ranks = weights.withColumn("rank", F.lit(1.0 / n))
    dangling = weights.where(F.col("out_weight") == 0).count() / n
    running = Window.partitionBy("race_id").orderBy(F.desc("value"), "kind").rowsBetween(Window.unboundedPreceding, 0)
    teleport = F.lit((1.0 - damping) / n)
    while True:
        share = F.when(F.col("out_weight") > 0, F.col("rank") / F.col("out_weight")).otherwise(0.0)
        rows = extents.join(ranks.select("driver_id", share.alias("s")), "driver_id")
        # Each (race, driver) row is a source of weight s at its worst place and
        # a target at its best place; a target receives the weight of every
        # source strictly behind it, less its own when it appears on both sides.
        events = rows.select(
            "race_id",
            F.explode(
                F.array(
                    F.struct(
                        F.col("hi").alias("value"), F.lit(1).alias("kind"), F.col("driver_id").alias("driver_id"),
                        F.col("s").alias("w"), F.lit(0.0).alias("own"),
                    ),
                    F.struct(
                        F.col("lo").alias("value"), F.lit(0).alias("kind"), F.col("driver_id").alias("driver_id"),
                        F.lit(0.0).alias("w"), F.when(F.col("hi") > F.col("lo"), F.col("s")).otherwise(0.0).alias("own"),
                    ),
                )
            ).alias("e"),
        ).select("race_id", "e.*")
        flow = (
            events.withColumn("behind", F.sum("w").over(running))
            .where(F.col("kind") == 0)
            .groupBy("driver_id")
            .agg(F.sum(F.col("behind") - F.col("own")).alias("inflow"))
        )
        spread = F.lit(dangling / n)
        new_ranks = ranks.join(flow, "driver_id", "left").select(
            "driver_id",
            "out_weight",
            F.col("rank").alias("_old"),
            (teleport + F.lit(damping) * (F.coalesce(F.col("inflow"), F.lit(0.0)) + spread)).alias("rank"),
        )
        new_ranks = _keep(new_ranks)
        # One job per round: the L1 change and the mass of drivers without out-edges.
        change, dangling = new_ranks.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))), F.sum(F.when(F.col("out_weight") == 0, F.col("rank")).otherwise(0.0))
        ).first()
        ranks = new_ranks.drop("_old")
        if change is not None and change < tolerance:
            break
    return ranks.select("driver_id", F.col("rank").alias("score"))
