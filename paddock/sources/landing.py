"""Where raw drops come from.

A drop is one dated delivery of the eight datasets. Two layouts are supported:

* ``LandingTables``: one columnar table per dataset holding every drop, each
  row tagged with the ``file_date`` of the drop it came in. This is the layout
  of a landing zone that has already been converted to Parquet.
* ``RawDropFolders``: the delivery layout, ``<root>/<file_date>/<file>``, with
  CSV and JSON files as the source system writes them (see ``raw_files``).

Both expose the same three calls, so every load and report can run on either:
``drop(dataset, file_date)`` (one drop), ``log(dataset)`` (all drops, tagged)
and ``drop_dates(dataset)``.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paddock.sources import fs, raw_files
from paddock.sources.schemas import RAW_SCHEMAS


def with_file_date(schema: StructType) -> StructType:
    """The declared schema plus the drop date column every landed row carries."""
    return StructType(list(schema.fields) + [StructField("file_date", StringType(), True)])


class LandingTables:
    """Every drop of a dataset in one Parquet table, tagged by ``file_date``."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix
        self._dates: dict[str, list[str]] = {}

    def path(self, dataset: str) -> str:
        return f"{self.root}/{dataset}{self.suffix}"

    def log(self, dataset: str) -> DataFrame:
        """All drops of ``dataset`` read with the declared schema."""
        schema = with_file_date(RAW_SCHEMAS[dataset])
        return self.spark.read.schema(schema).parquet(self.path(dataset))

    def drop(self, dataset: str, file_date: str) -> DataFrame:
        """One drop; the equality filter is pushed into the Parquet scan."""
        return self.log(dataset).where(F.col("file_date") == F.lit(file_date))

    def drop_dates(self, dataset: str) -> list[str]:
        """Drop dates present for ``dataset``, ascending (one row per drop).

        Landed drops do not change under a running job, so the answer is kept
        for the life of this object.
        """
        if dataset not in self._dates:
            rows = self.log(dataset).select("file_date").distinct().collect()
            self._dates[dataset] = sorted(r.file_date for r in rows if r.file_date is not None)
        return list(self._dates[dataset])


class RawDropFolders:
    """Drops as delivered: ``<root>/<file_date>/`` holding CSV and JSON files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def drop(self, dataset: str, file_date: str) -> DataFrame:
        df = raw_files.read_drop(self.spark, dataset, self.root, file_date)
        return df.withColumn("file_date", F.lit(file_date))

    def drop_dates(self, dataset: str) -> list[str]:
        return [
            d
            for d in fs.list_dirs(self.spark, self.root)
            if fs.exists(self.spark, raw_files.dataset_path(dataset, self.root, d))
        ]

    def log(self, dataset: str) -> DataFrame:
        drops = [self.drop(dataset, d) for d in self.drop_dates(dataset)]
        if not drops:
            schema = with_file_date(RAW_SCHEMAS[dataset])
            return self.spark.createDataFrame([], schema)
        return functools.reduce(DataFrame.unionByName, drops)


class DropTables:
    """Parquet tables by drop, ``<root>/<file_date>/<dataset>.parquet``, each with columns of its own."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, dataset: str, file_date: str) -> str:
        return f"{self.root}/{file_date}/{dataset}.parquet"

    def drop(self, dataset: str, file_date: str) -> DataFrame:
        return self.spark.read.parquet(self.path(dataset, file_date)).withColumn("file_date", F.lit(file_date))

    def drop_dates(self, dataset: str) -> list[str]:
        return [d for d in fs.list_dirs(self.spark, self.root) if fs.exists(self.spark, self.path(dataset, d))]


class Redelivered:
    """``source`` with one dataset of one drop replaced by the rows of a new delivery."""

    def __init__(self, source, dataset: str, file_date: str, rows: DataFrame):
        self.source, self.replaced, self.rows = source, (dataset, file_date), rows

    def drop(self, dataset: str, file_date: str) -> DataFrame:
        return self.rows if (dataset, file_date) == self.replaced else self.source.drop(dataset, file_date)

    def drop_dates(self, dataset: str) -> list[str]:
        return self.source.drop_dates(dataset)


def all_drop_dates(source, datasets) -> list[str]:
    """Every drop date found in any of ``datasets``, ascending."""
    dates: set[str] = set()
    for name in datasets:
        dates.update(source.drop_dates(name))
    return sorted(dates)
