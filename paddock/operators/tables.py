"""Stored tables on Parquet: create, overwrite, keyed upsert and history merge.

Tables live at ``<layer root>/<table>``; a layer is also a catalog database
whose tables are registered over those folders, so they can be reached by path
and by name. Parquet has no row-level MERGE, so every change is expressed as a
DataFrame plan over the affected partitions and published in two phases:

1. the new content of every touched partition is written to a staging folder
   (Spark commits it whole, with ``_SUCCESS``);
2. the staged partitions replace the table's partitions through a dynamic
   partition overwrite, which leaves untouched partitions' files alone.

Phase 1 never changes the table, so any failure there (including an ambiguous
match) leaves it unchanged. Phase 2 can be repeated. A first load, and a load
that replaces a whole table, write it directly.

Every load has a staging folder of its own, where it notes how far it came. A
load that stopped is started again with the same folder: it finishes publishing
what it staged, writes a half-written first load anew, and does nothing if only
the caller did not learn that it was done. A new load, even of an old drop, takes
a new folder. Publishing is not atomic across partitions, and one writer per
table is assumed.

A table partitioned by an id has a partition per id while they are few. With many,
every partition holds a range of consecutive ids, so that loads do not spend their
time on tiny files (see ``partition_column``).
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.sources import fs


class AmbiguousMatchError(RuntimeError):
    """Several source rows match one stored row; the table was not changed."""


@dataclass(frozen=True)
class Layer:
    """A storage layer: a catalog database whose tables live under ``root``."""

    database: str
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def staging(self, table: str, tag: str) -> str:
        return f"{self.root.rstrip('/')}/_staging/{table}/{tag}"


def ensure_database(spark: SparkSession, layer: Layer) -> None:
    """Create the layer's database if it is missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer.database} LOCATION '{layer.root}'")


def register(spark: SparkSession, layer: Layer, table: str, partitioned: bool = False) -> None:
    """Make ``<database>.<table>`` name the table stored at its folder.

    A new partitioned table has its partitions discovered once; afterwards
    only the partitions that loads have added are made known.
    """
    name = f"{layer.database}.{table}"
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{layer.path(table)}'")
        if partitioned:
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    elif partitioned:
        known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
        new = [f.split("=", 1) for f in fs.list_dirs(spark, layer.path(table)) if "=" in f and f not in known]
        specs = " ".join(f"PARTITION ({column} = {value})" for column, value in new if value.lstrip("-").isdigit())
        if specs:
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")
    spark.catalog.refreshTable(name)


def widen(spark: SparkSession, layer: Layer, table: str, columns: StructType) -> StructType:
    """Give a registered table the columns that it lacks; returns its whole schema.

    Only the catalog changes: rows stored before have null there. Types of
    ``columns`` win over those that the catalog guessed from partition folders.
    """
    name = f"{layer.database}.{table}"
    known = {f.name: f for f in columns}
    new = [f"`{c}` {f.dataType.simpleString()}" for c, f in known.items() if c not in spark.table(name).columns]
    if new:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new)})")
    return StructType([known.get(f.name, f) for f in spark.table(name).schema])


#: A table partitioned by an id has a partition per id up to so many ids, and else at most so many ranges of ids.
MAX_IDS = 1500
MAX_RANGES = 128
#: Ranges hold so many rows on average, where that makes fewer of them: small files would take most of a load's time.
RANGE_ROWS = 50_000
_RANGE = re.compile(r"(.+)_per_(\d+)")


def partition_column(spark: SparkSession, path: str, column: str, rows: DataFrame) -> str:
    """The column that partitions the table at ``path``: the integer ``column``, or a range of its values.

    The first load chooses by the values in ``rows``, and later ones keep to it.
    ``race_id_per_64`` names ranges of 64 consecutive values.
    """
    if fs.is_table(spark, path):
        stored = {name.partition("=")[0] for name in fs.list_dirs(spark, path) if "=" in name}
        if stored:
            return stored.pop()
    sizes = rows.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).persist()
    ids, total = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    if ids <= MAX_IDS:
        sizes.unpersist()
        return column
    ranges = max(2, min(MAX_RANGES, total // RANGE_ROWS))
    width = 2 ** (ids // ranges).bit_length()
    while sizes.select(partition_value(f"{column}_per_{width}")).distinct().count() > ranges:  # ids with gaps
        width *= 4
    sizes.unpersist()
    return f"{column}_per_{width}"


def partition_value(partition_by: str) -> Column:
    """The partition of a row, from the columns that it has."""
    ranges = _RANGE.fullmatch(partition_by)
    value = F.expr(f"`{ranges[1]}` div {ranges[2]}") if ranges else F.col(partition_by)
    return value.alias(partition_by)


def _ranged_by(partition_by: str) -> str:
    ranges = _RANGE.fullmatch(partition_by)
    return ranges[1] if ranges else partition_by


def _without_ranges(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if _RANGE.fullmatch(c)])


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A stored table by location, optionally with its known schema."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return _without_ranges(reader.parquet(path))


# Upper bound on rows per written file, so a large partition is split.
MAX_RECORDS_PER_FILE = 5_000_000


def _by_partition(df: DataFrame, partition_by: str) -> DataFrame:
    """Rows of one partition value gathered in one task.

    The task count is given explicitly (the session's shuffle parallelism):
    left to adaptive execution, a small write would be coalesced into a single
    task that writes every partition folder one after the other.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, partition_by)


def _guard_target(spark: SparkSession, path: str) -> None:
    if fs.exists(spark, path) and not fs.is_table(spark, path):
        raise FileExistsError(f"{path} holds files that are not a table written here; refusing to replace it")


class Load:
    """How far one load of a table came, noted in its staging folder."""

    def __init__(self, spark: SparkSession, staging: str):
        self.spark, self.folder = spark, staging.rstrip("/")
        self.merged, self.source, self.ids = f"{self.folder}/merged", f"{self.folder}/source", f"{self.folder}/ids"
        self.made: list[str] = []

    def _reached(self, mark: str) -> bool:
        return fs.exists(self.spark, f"{self.folder}/{mark}")

    @property
    def published(self) -> bool:
        return self._reached("published")

    @property
    def staged(self) -> bool:
        return fs.is_table(self.spark, self.merged)

    def replaces(self, path: str) -> None:
        """Note that this load writes the table whole, so that it may do so again."""
        if not self._reached("replacing"):
            _guard_target(self.spark, path)
            fs.touch(self.spark, f"{self.folder}/replacing")

    def creates(self, path: str) -> bool:
        """Whether this load is the table's first one, also if it has been started before."""
        if not self._reached("replacing") and (self.staged or fs.is_table(self.spark, path)):
            return False
        self.replaces(path)
        return True

    def finish(self) -> None:
        """Note that the table is complete, and remove what this run staged."""
        fs.touch(self.spark, f"{self.folder}/published")
        for folder in self.made:
            fs.remove(self.spark, folder)


def _write(df: DataFrame, path: str, partition_by: str | None, gather: bool = True) -> None:
    """Write a table; without ``gather``, every task writes its rows of each partition value.

    Gathering keeps files few where there are many values, and would send all
    rows through a few tasks where there are few.
    """
    df = df.withColumn(partition_by, partition_value(partition_by)) if partition_by else df
    writer = (_by_partition(df, partition_by) if partition_by and gather else df).write.mode("overwrite")
    writer = writer.partitionBy(partition_by) if partition_by else writer
    writer.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)


def overwrite_table(df: DataFrame, path: str, staging: str, partition_by: str | None = None, gather: bool = True) -> None:
    """Replace a stored table whole; rows absent from ``df`` disappear."""
    load = Load(df.sparkSession, staging)
    if not load.published:
        load.replaces(path)
        _write(df, path, partition_by, gather)
        load.finish()


def _key_match(keys: Sequence[str], left: str, right: str, null_safe: bool) -> Column:
    cond = F.lit(True)
    for k in keys:
        lc, rc = F.col(f"{left}.{k}"), F.col(f"{right}.{k}")
        cond = cond & (lc.eqNullSafe(rc) if null_safe else lc == rc)
    return cond


def merge_replace(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Rows of ``target`` after a keyed upsert of ``source`` (columns by name).

    A stored row matched by one source row, or by copies of one, is replaced
    whole; a stored row matched by different ones makes evaluation fail;
    unmatched source rows are all inserted, even several with one key; unmatched
    stored rows stay. Without ``null_safe`` a null key never matches. In columns
    that ``source`` lacks, stored rows keep their values and new ones have null.
    """
    cols = target.columns
    src = source.groupBy(*source.columns).agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    src = src.withColumn("_src_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    t, s = target.withColumn("_stored", F.lit(True)).alias("t"), src.alias("s")
    matched = F.col("s._src_rows").isNotNull()
    message = F.concat(
        F.lit("ambiguous upsert: several source rows match stored key "),
        F.to_json(F.struct(*[F.col(f"t.{k}") for k in keys])),
    )
    guard = F.when(F.col("t._stored") & (F.col("s._src_rows") > 1), F.raise_error(message))
    joined = t.join(s, _key_match(keys, "t", "s", null_safe), "full_outer")
    value = lambda c: F.when(matched, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")) if c in source.columns else F.col(f"t.{c}")
    first = F.coalesce(guard.cast(target.schema[cols[0]].dataType), value(cols[0])).alias(cols[0])
    times = F.when(F.col("t._stored").isNull(), F.sequence(F.lit(1), F.col("s._copies"))).otherwise(F.array(F.lit(1)))
    return joined.select(first, *[value(c).alias(c) for c in cols[1:]], F.explode(times).alias("_copy")).drop("_copy")


def _publish(spark: SparkSession, staged: str, path: str, partition_by: str | None, schema) -> None:
    df = read_table(spark, staged, schema)
    if partition_by:
        (
            df.withColumn(partition_by, partition_value(partition_by)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_by)
            .parquet(path)
        )
    else:
        df.write.mode("overwrite").parquet(path)


def _stage(df: DataFrame, load: Load, partition_by: str | None, gather: bool = True) -> None:
    load.made.append(load.merged)
    try:
        _write(df, load.merged, partition_by, gather)
    except Exception as exc:
        if "ambiguous upsert" in str(exc):
            detail = str(exc).split("ambiguous upsert", 1)[1].split("SQLSTATE", 1)[0].strip()
            raise AmbiguousMatchError(f"ambiguous upsert{detail}; the table was not changed") from None
        raise


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_partitions(spark: SparkSession, path: str, column: str, values: list, schema) -> DataFrame:
    """The rows of the given partitions (integer or plain-text values) only.

    Only those partition folders are listed, so the cost follows what a load
    touches, not the size of the table.
    """
    folders = []
    for v in values:
        folder = f"{path.rstrip('/')}/{column}={NULL_PARTITION if v is None else v}"
        if fs.exists(spark, folder):
            folders.append(folder)
    if not folders:
        return spark.createDataFrame([], schema)
    return _without_ranges(spark.read.schema(schema).option("basePath", path).parquet(*folders))


def _stage_ranges(
    src: DataFrame, path: str, keys: Sequence[str], partition_by: str, load: Load, null_safe: bool, schema: StructType
) -> None:
    """Stage an upsert into partitions that hold ranges of ids.

    A drop names few ids of each range. Only their rows are matched with it; the
    others are copied as they are stored.
    """
    spark, by = src.sparkSession, _ranged_by(partition_by)
    load.made.append(load.ids)
    src.select(by).distinct().write.mode("overwrite").parquet(load.ids)
    ids = spark.read.parquet(load.ids)
    touched = [r[0] for r in ids.select(partition_value(partition_by)).distinct().collect()]
    target = read_partitions(spark, path, partition_by, touched, schema)
    named = _key_match([by], "t", "s", True)
    rest = target.alias("t").join(ids.alias("s"), named, "left_anti")
    merged = merge_replace(target.alias("t").join(ids.alias("s"), named, "left_semi"), src, keys, null_safe)
    _stage(rest.unionByName(merged), load, partition_by)


def upsert(
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: str,
    staging: str,
    null_safe: bool = False,
    stored: StructType | None = None,
) -> str:
    """Keyed upsert of ``source`` into the partitioned table at ``path``.

    A missing table is created from ``source`` (the key is not used). Later
    loads rewrite only the partitions the source touches. ``staging`` is this
    load's own folder. ``stored`` is the table's schema, where it has columns
    that the source lacks. Returns "created" or "merged".
    """
    spark = source.sparkSession
    load = Load(spark, staging)
    if load.published:
        return "merged"
    if load.creates(path):
        _write(source, path, partition_by)
        load.finish()
        return "created"
    schema = stored or source.schema
    if not load.staged:
        # The source is read several times: materialize it once.
        load.made.append(load.source)
        source.write.mode("overwrite").parquet(load.source)
        src = read_table(spark, load.source, source.schema)
        if _RANGE.fullmatch(partition_by) and _ranged_by(partition_by) in keys:
            _stage_ranges(src, path, keys, partition_by, load, null_safe, schema)
            _publish(spark, load.merged, path, partition_by, schema)
            load.finish()
            return "merged"
        touched = [r[0] for r in src.select(partition_value(partition_by)).distinct().collect()]
        if _ranged_by(partition_by) not in keys:
            whole = read_table(spark, path, schema)
            hit = whole.join(src.select(*keys), list(keys), "left_semi").select(partition_value(partition_by)).distinct()
            touched = sorted(set(touched) | {r[0] for r in hit.collect()}, key=lambda v: (v is None, v))
        target = read_partitions(spark, path, partition_by, touched, schema)
        _stage(merge_replace(target, src, keys, null_safe), load, partition_by)
    _publish(spark, load.merged, path, partition_by, schema)
    load.finish()
    return "merged"


def refresh_partitions(
    df: DataFrame, path: str, partition_by: str, staging: str, touched: Sequence | None = (), gather: bool = True
) -> str:
    """Replace the partitions ``df`` holds rows for, and empty the other ``touched`` ones; keep the rest.

    With ``touched`` None, ``df`` is the whole table, and all others are emptied.

    For marts recomputed from their inputs: a recomputed partition is whole,
    so it replaces the stored one instead of being merged row by row, and one
    that was recomputed without any rows has none any more.
    """
    spark = df.sparkSession
    load = Load(spark, staging)
    if load.published:
        return "refreshed"
    if load.creates(path):
        _write(df, path, partition_by, gather)
        load.finish()
        return "created"
    if not load.staged:
        _stage(df, load, partition_by, gather)
    _publish(spark, load.merged, path, partition_by, df.schema)
    stored = {name for name in fs.list_dirs(spark, path) if name.startswith(f"{partition_by}=")}
    emptied = stored if touched is None else stored & {f"{partition_by}={v}" for v in touched}
    emptied -= set(fs.list_dirs(spark, load.merged))
    for folder in sorted(emptied):
        # A file without rows takes the place of the old ones.
        df.drop(partition_by).limit(0).coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")
    load.finish()
    return "refreshed"


def merge_columns(
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    update: Sequence[str],
    staging: str,
    now: Column,
    schema: str | None = None,
    partition_by: str | None = None,
    created: str = "created_date",
    updated: str = "updated_date",
) -> str:
    """History-keeping merge into a table, created with ``schema`` and partitioned by ``partition_by`` if it is missing.

    A stored row matched by one source row gets the ``update`` columns from it
    and ``updated`` set to ``now``; other columns keep their first values. An
    unmatched source row is inserted with ``created`` = ``now`` and ``updated``
    null. Stored rows are never deleted. Several source rows matching one stored
    row make the merge fail with the table unchanged.
    """
    spark = source.sparkSession
    load = Load(spark, staging)
    if load.published:
        return "merged"
    first = load.creates(path)
    if first or not load.staged:
        target = spark.createDataFrame([], schema or source.schema) if first else read_table(spark, path)
        cols = target.columns
        src = source.withColumn("_src_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
        t, s = target.withColumn("_stored", F.lit(True)).alias("t"), src.alias("s")
        stored, matched = F.col("t._stored").isNotNull(), F.col("s._src_rows").isNotNull()
        message = F.concat(
            F.lit("ambiguous upsert: several source rows match stored key "),
            F.to_json(F.struct(*[F.col(f"t.{k}") for k in keys])),
        )
        guard = F.when(stored & (F.col("s._src_rows") > 1), F.raise_error(message))

        def value(c: str) -> Column:
            if c == created:
                new = F.when(stored, F.col(f"t.{c}")).otherwise(now)
            elif c == updated:
                new = F.when(stored & matched, now).otherwise(F.col(f"t.{c}"))
            elif c in update:
                new = F.when(matched, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
            else:
                new = F.when(stored, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}"))
            kind = target.schema[c].dataType
            return (F.coalesce(guard.cast(kind), new.cast(kind)) if c == cols[0] else new.cast(kind)).alias(c)

        merged = t.join(s, _key_match(keys, "t", "s", False), "full_outer").select(*[value(c) for c in cols])
        if first:
            _write(merged, path, partition_by)
            load.finish()
            return "created"
        _stage(merged, load, partition_by)
    # No stored row is ever dropped, so what was staged holds every stored partition.
    _publish(spark, load.merged, path, partition_by, None)
    load.finish()
    return "merged"
