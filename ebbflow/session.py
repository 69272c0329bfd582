"""Spark session settings the operators are designed for."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so epoch conversions and calendar days
# agree everywhere, adaptive execution so joins against small tables become
# broadcasts only after their size is measured at run time, and skew handling
# so a hot join key is split over several tasks.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "ebbflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any.

    Read from ``spark.checkpoint.dir`` (or a folder already set on the
    context).
    """
    sc = spark.sparkContext
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = sc.getCheckpointDir()
    return value or None


def shared_folder(spark: SparkSession) -> str:
    """A folder that the driver and all executors see, for intermediate tables.

    It is the one the cluster names in ``spark.checkpoint.dir``. A local session
    without that setting gets a temporary folder; a cluster gets an error, since
    its executors would each write to a disk of their own.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = checkpoint_dir(spark)
        if folder is None and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="ebbflow-"))
    return context.getCheckpointDir()
