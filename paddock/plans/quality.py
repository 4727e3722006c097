"""Data-quality and audit reports over the landed drops.

These read the drops as landed (camelCase columns, every drop tagged by
``file_date``) and answer questions a loader must be able to answer: which
ids point nowhere, which rows cannot be loaded, how many rows repeat, what
arrived late, what each drop changed, and how each driver's attributes
evolved across drops.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import columns as fn
from paddock.plans import ingest

# Natural keys of the fact datasets, as landed.
NATURAL_KEYS = {
    "results": ("raceId", "driverId"),
    "pit_stops": ("raceId", "driverId", "stop"),
    "lap_times": ("raceId", "driverId", "lap"),
    "qualifying": ("qualifyId", "raceId"),
}

# Id references checked for orphans: (child dataset, column, parent dataset, column).
REFERENCES = (
    ("races", "circuitId", "circuits", "circuitId"),
    ("results", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, frames)


def orphan_references(source) -> DataFrame:
    """Rows and distinct ids per reference that match no parent id of any drop."""
    out = []
    for child, ccol, parent, pcol in REFERENCES:
        ids = source.log(parent).select(F.col(pcol).alias("_id")).where(F.col("_id").isNotNull()).distinct()
        values = source.log(child).select(F.col(ccol).alias("_id")).where(F.col("_id").isNotNull())
        orphans = values.join(ids, "_id", "left_anti")
        out.append(
            orphans.agg(
                F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct("_id").alias("orphan_ids")
            ).select(
                F.lit(f"{child}.{ccol}").alias("child"),
                F.lit(f"{parent}.{pcol}").alias("parent"),
                "orphan_rows",
                "orphan_ids",
            )
        )
    return _union_all(out)


def quarantine_reasons(source, file_date: str) -> DataFrame:
    """Every results row of one drop with the first reason it cannot load.

    The reason is null for rows that pass; repeated rows are checked each.
    """
    rows = source.drop("results", file_date)
    races = source.drop("races", file_date).select(F.col("raceId").alias("_race")).distinct()
    drivers = source.drop("drivers", file_date).select(F.col("driverId").alias("_driver")).distinct()
    teams = source.drop("constructors", file_date).select(F.col("constructorId").alias("_team")).distinct()
    checked = (
        rows.join(races, F.col("raceId") == F.col("_race"), "left")
        .join(drivers, F.col("driverId") == F.col("_driver"), "left")
        .join(teams, F.col("constructorId") == F.col("_team"), "left")
    )
    reason = (
        F.when(
            F.col("resultId").isNull() | F.col("raceId").isNull() | F.col("driverId").isNull(), F.lit("null_key")
        )
        .when(F.col("_race").isNull(), "unknown_race")
        .when(F.col("_driver").isNull(), "unknown_driver")
        .when(F.col("_team").isNull(), "unknown_constructor")
    )
    return checked.withColumn("reason", reason).drop("_race", "_driver", "_team")


def split_results_drop(source, file_date: str) -> tuple[DataFrame, DataFrame]:
    """One results drop split into rows that can load (raw columns) and rows
    set aside with the reason (raw columns plus ``reason``)."""
    checked = quarantine_reasons(source, file_date)
    raw_columns = [c for c in checked.columns if c != "reason"]
    return checked.where(F.col("reason").isNull()).select(*raw_columns), checked.where(F.col("reason").isNotNull())


def quarantine_invalid_results(source, file_date: str) -> DataFrame:
    """The results rows of one drop that cannot be loaded, with the reason."""
    checked = quarantine_reasons(source, file_date)
    return checked.where(F.col("reason").isNotNull()).select(
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "file_date",
        "reason",
    )


def duplicate_rows_report(source) -> DataFrame:
    """Rows, distinct rows and repeated natural keys per fact drop."""
    out = []
    for table, keys in NATURAL_KEYS.items():
        log = source.log(table)
        distinct = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = distinct.groupBy("file_date", *keys).agg(
            F.count(F.lit(1)).alias("_variants"), F.sum("_n").alias("_rows")
        )
        out.append(
            per_key.groupBy("file_date").agg(
                F.sum("_rows").alias("rows"),
                F.sum("_variants").alias("distinct_rows"),
                F.count(F.when(F.col("_variants") >= 2, True)).alias("dup_keys"),
            ).select(
                F.lit(table).alias("table"),
                "file_date",
                F.col("rows").cast("bigint").alias("rows"),
                F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
                (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
                "dup_keys",
            )
        )
    return _union_all(out)


def _previous_drop(dates: list[str]) -> list[tuple[str, str | None]]:
    return [(d, dates[i - 1] if i else None) for i, d in enumerate(dates)]


def late_arrivals(source) -> DataFrame:
    """Results that came after the drop following their race."""
    spark = source.log("results").sparkSession
    dates = source.drop_dates("results")
    prev = spark.createDataFrame(_previous_drop(dates), "file_date STRING, prev_drop STRING").where(
        F.col("prev_drop").isNotNull()
    )
    rows = source.log("results").distinct().join(F.broadcast(prev), "file_date")
    races = source.log("races").select(
        F.col("raceId"), F.col("file_date"), F.col("date").alias("race_date")
    )
    joined = rows.join(races, ["raceId", "file_date"])
    late = joined.where(F.col("race_date") <= F.to_date("prev_drop"))
    return late.select(
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "file_date",
        "race_date",
        F.datediff(F.to_date("file_date"), F.col("race_date")).alias("days_late"),
    )


def results_drop_changes(source) -> DataFrame:
    """Each drop's de-duplicated results classified against the prior state.

    The stored rows of a key just before drop F are that key's rows in the
    latest earlier drop holding it, so one shuffle on the key finds them for
    every drop at once.
    """
    processed = ingest.processed_rows(source.log("results"), "results")
    keys = list(ingest.SPECS["results"].keys)
    compared = [c for c in processed.columns if c != "file_date"]
    has_key = F.col("result_id").isNotNull() & F.col("race_id").isNotNull()
    versions = processed.where(has_key).select(*keys, "file_date").distinct()
    versions = versions.withColumn(
        "_prev", F.lag("file_date").over(Window.partitionBy(*keys).orderBy("file_date"))
    )
    incoming = processed.join(versions, [*keys, "file_date"], "left")
    stored = processed.select(
        *[F.col(c).alias(f"_s_{c}") for c in compared], F.col("file_date").alias("_s_file_date")
    ).withColumn("_stored", F.lit(True))
    match = F.col("_prev") == F.col("_s_file_date")
    for k in keys:
        match = match & (F.col(k) == F.col(f"_s_{k}"))
    same = F.lit(True)
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    # De-duplication leaves one row per drop, race and driver, so those name a row.
    joined = incoming.join(stored, match, "left").withColumn("_same", F.when(F.col("_stored"), same))
    per_row = joined.groupBy("file_date", "result_id", "race_id", "driver_id").agg(
        F.max("_stored").alias("_matched"), F.min("_same").alias("_all_same")
    )
    change = F.when(F.col("_matched").isNull(), "insert").when(F.col("_all_same"), "unchanged").otherwise("update")
    return per_row.select("file_date", "result_id", "race_id", "driver_id", change.alias("change_type"))


def races_without_results(source) -> DataFrame:
    """Per drop, races already due by the drop date that still have no results."""
    races = source.log("races")
    seen = source.log("results").where(F.col("raceId").isNotNull()).groupBy("raceId").agg(
        F.min("file_date").alias("_first_result")
    )
    due = races.where(F.col("date") <= F.to_date("file_date"))
    missing = due.join(seen, "raceId", "left").where(
        F.col("_first_result").isNull() | (F.col("_first_result") > F.col("file_date"))
    )
    return missing.select(
        "file_date",
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "date",
        F.datediff(F.to_date("file_date"), F.col("date")).alias("days_overdue"),
    )


DRIVER_ATTRIBUTES = ("driver_ref", "number", "code", "name", "dob", "nationality")


def driver_versions(drivers_log: DataFrame) -> DataFrame:
    """Drivers drops with the flattened name, one row per driver and drop."""
    return drivers_log.select(
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        "number",
        "code",
        fn.full_name("name").alias("name"),
        "dob",
        "nationality",
        "file_date",
    )


def driver_history(drivers_log: DataFrame) -> DataFrame:
    """A dated version per change of a driver's attributes across drops."""
    rows = driver_versions(drivers_log).where(F.col("driver_id").isNotNull()).distinct()
    by_drop = Window.partitionBy("driver_id").orderBy("file_date")
    attrs = F.struct(*[F.col(c) for c in DRIVER_ATTRIBUTES])
    prev = F.lag(attrs).over(by_drop)
    changed = prev.isNull() | ~attrs.eqNullSafe(prev)
    starts = rows.withColumn("_changed", changed).where(F.col("_changed"))
    versions = starts.withColumn("valid_to", F.lead("file_date").over(by_drop))
    return versions.select(
        "driver_id",
        *DRIVER_ATTRIBUTES,
        F.col("file_date").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


HISTORY_OPEN = "open"


def update_driver_history(spark, path: str, drivers_drop: DataFrame, file_date: str, staging: str) -> None:
    """Apply one drivers drop to the stored history of driver attributes.

    The table is partitioned by ``closed_by``: the drop that closed a version,
    or ``open`` for current versions. A drop rewrites only the ``open``
    partition and adds the partition of the versions it closed, so closed
    versions are never rewritten. Drops must be applied in date order.
    """
    from paddock.operators import tables as tb
    from paddock.sources import fs

    incoming = driver_versions(drivers_drop).where(F.col("driver_id").isNotNull()).drop("file_date").distinct()
    attrs = F.struct(*[F.col(c) for c in DRIVER_ATTRIBUTES])
    if not fs.is_table(spark, path):
        first = incoming.select(
            "driver_id", *DRIVER_ATTRIBUTES, F.lit(file_date).alias("valid_from"), F.lit(None).cast("string").alias("valid_to"),
            F.lit(True).alias("is_current"), F.lit(HISTORY_OPEN).alias("closed_by"),
        )
        tb.refresh_partitions(first, path, "closed_by", staging, gather=False)
        return
    schema = tb.read_table(spark, path).schema
    current = tb.read_partitions(spark, path, "closed_by", [HISTORY_OPEN], schema)
    cur = current.select("driver_id", attrs.alias("_was"), "valid_from")
    now = incoming.select("driver_id", attrs.alias("_now"), *DRIVER_ATTRIBUTES)
    joined = cur.join(now, "driver_id", "full_outer")
    changed = F.col("_was").isNotNull() & F.col("_now").isNotNull() & ~F.col("_was").eqNullSafe(F.col("_now"))
    closed = (
        joined.where(changed)
        .select("driver_id", "_was.*", "valid_from")
        .select(
            "driver_id", *DRIVER_ATTRIBUTES, "valid_from", F.lit(file_date).alias("valid_to"),
            F.lit(False).alias("is_current"), F.lit(file_date).alias("closed_by"),
        )
    )
    # Absent drivers keep their open version; changed and new drivers open one.
    kept = joined.where(F.col("_now").isNull() | ~changed).where(F.col("_was").isNotNull()).select(
        "driver_id", "_was.*", "valid_from"
    )
    opened = joined.where(changed | F.col("_was").isNull()).select("driver_id", *DRIVER_ATTRIBUTES).withColumn(
        "valid_from", F.lit(file_date)
    )
    still_open = kept.unionByName(opened).select(
        "driver_id", *DRIVER_ATTRIBUTES, "valid_from", F.lit(None).cast("string").alias("valid_to"),
        F.lit(True).alias("is_current"), F.lit(HISTORY_OPEN).alias("closed_by"),
    )
    tb.refresh_partitions(closed.unionByName(still_open), path, "closed_by", staging, gather=False)


def column_profile(source, datasets) -> DataFrame:
    """Type, snake_case name, null and distinct counts of every raw column."""
    out = []
    for table in datasets:
        log = source.log(table)
        names = log.columns
        snake = fn.snake_case_names(names)
        types = {f.name: f.dataType.simpleString() for f in log.schema.fields}
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(names):
            aggs.append(F.count(F.when(F.col(c).isNull(), True)).alias(f"_n{i}"))
            aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
        stats = log.agg(*aggs)
        stack = ", ".join(
            f"{i + 1}, '{c}', '{snake[i]}', '{types[c]}', _n{i}, _d{i}" for i, c in enumerate(names)
        )
        out.append(
            stats.selectExpr(
                f"stack({len(names)}, {stack}) AS (position, column_name, snake_name, data_type, null_count, distinct_count)",
                "_rows AS row_count",
            ).select(
                F.lit(table).alias("table"),
                F.col("position").cast("int"),
                "column_name",
                "snake_name",
                "data_type",
                "row_count",
                "null_count",
                "distinct_count",
            )
        )
    return _union_all(out)
