"""Session-level helpers: where jobs keep the tables they write.

Writing jobs store their tables under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), one fresh sub-folder per run, so that every
executor sees them and lineage is cut by real files. A folder is created only
when the session names none (local runs and tests).
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    With none set, a local session gets a temporary folder. A cluster has no
    folder that its machines share by default, so there it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not re.match(r"local(\[|$)", sc.master):
        raise ValueError(f"set spark.checkpoint.dir to storage that all machines of {sc.master} share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="paddock-checkpoints-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def run_suffix(run_dir: str) -> str:
    """A catalog-safe suffix naming one run's databases."""
    return "_" + run_dir.rstrip("/").rsplit("-", 1)[-1]
