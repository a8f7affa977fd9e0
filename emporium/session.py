"""Session helpers: building a session and locating shared folders.

Jobs never choose a machine-local folder.  Everything a job writes lives
under one of two shared locations read from the session:

- ``spark.checkpoint.dir``: the cluster's shared checkpoint folder.  Used for
  reliable checkpoints and for streaming checkpoints.
- ``spark.emporium.lake.dir``: root of the lake tables.  When unset, the lake
  lives in ``<spark.checkpoint.dir>/lake``.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

LAKE_DIR_CONF = "spark.emporium.lake.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
READ_SIZE_CONF = "spark.sql.files.maxPartitionBytes"

# Settings every job relies on: UTC timestamps and adaptive execution.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A table has a file for each of its days, however small: one task would write thousands of them in a row.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    # What a task holds while it sorts or looks for equal rows grows with what it reads, which is many times larger in memory.
    READ_SIZE_CONF: "16m",
    # A task reads many of the small files of days, not four.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Folders of days are listed in a few tasks instead of one task each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    # Category trees may be of any depth and size; their walk starts at the roots and so meets no cycle.
    "spark.sql.cteRecursionLevelLimit": "-1",
    "spark.sql.cteRecursionRowLimit": "-1",
}


def build_session(master: str | None = None, app_name: str = "emporium",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _size_in_bytes(text: str) -> int:
    """A size as Spark's settings write it, such as ``16m`` or ``128MB``."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", text.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the session settings the jobs depend on (UTC, AQE); a session that reads files in smaller parts keeps its size."""
    for key, value in DEFAULT_CONF.items():
        if key == READ_SIZE_CONF and _size_in_bytes(spark.conf.get(key)) < _size_in_bytes(value):
            continue
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``."""
    value = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF, None)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that write or checkpoint")
    return value.rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake tables."""
    value = spark.conf.get(LAKE_DIR_CONF, None)
    if value:
        return value.rstrip("/")
    return checkpoint_root(spark) + "/lake"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's streaming checkpoints and staging data."""
    return f"{checkpoint_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the shared checkpoint folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")
