"""Small file-system helpers that work on any Hadoop-compatible URI.

Paths are resolved through the cluster's Hadoop configuration, so the same
code lists a local folder in tests and an object-store prefix on a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def is_table(spark: SparkSession, path: str) -> bool:
    """True once a Spark write has committed at ``path``."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")



def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, and the folders above it, unless it exists."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        fs.create(hpath).close()


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder with its content; for folders the caller has just made."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)
