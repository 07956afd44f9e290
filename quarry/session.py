"""Spark session construction and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every session of this library benefits from: adaptive execution
# (runtime coalescing of small shuffles, skew-join splitting, broadcast
# conversion from measured sizes), UTC session time and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "quarry",
    shuffle_partitions: int = 8,
    conf: dict[str, str] | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster, pass the cluster's master and leave ``spark.checkpoint.dir``
    to the cluster configuration; :func:`work_dir` reads it from there.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        # In local mode the driver JVM also runs every task.
        settings["spark.driver.memory"] = driver_memory
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by the session, made the checkpoint folder.

    It is read from ``spark.checkpoint.dir``; failing that, the folder
    already set on the SparkContext is used (its parent, since Spark adds a
    per-application subfolder).  Only a local-mode session with neither gets
    a fresh folder of its own; a cluster session without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    The returned folder is stable across sessions that name the same one, so
    jobs can resume from what an earlier session wrote.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all "
            "executors share before running jobs that checkpoint or write state"
        )
    local = tempfile.mkdtemp(prefix="quarry-checkpoint-")
    sc.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for tables and stream state."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "quarry-work", *parts)
