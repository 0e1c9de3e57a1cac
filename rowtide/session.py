"""Spark session defaults and shared-folder lookup.

`build_session` only fills in settings that are not already set, so a cluster's own
configuration always wins. `work_root` returns the shared folder named by
`spark.checkpoint.dir`; sinks and streaming checkpoints of a job run go below it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: UTC day boundaries, AQE for skewed joins and
# partition coalescing, and no web UI.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "rowtide", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with the library defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_defaults(spark)
    return spark


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Set the SQL defaults that can change at runtime, unless already set."""
    for key, value in DEFAULTS.items():
        if key.startswith("spark.sql.") and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    # Day boundaries and epoch-day conversions are defined in UTC.
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in spark.checkpoint.dir, if any."""
    directory = spark.sparkContext.getCheckpointDir()
    if directory:
        return directory
    return spark.conf.get("spark.checkpoint.dir", None) or None


def work_root(spark: SparkSession) -> str:
    """Shared folder for the sinks and checkpoints of job runs.

    On a cluster this is spark.checkpoint.dir, which must be set. A local session
    without one gets a fresh folder of its own, since all its tasks share one machine.
    """
    directory = checkpoint_dir(spark)
    if not directory:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-checkpoints-"))
        directory = checkpoint_dir(spark)
    return directory.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` below the shared work root."""
    return f"{work_root(spark)}/rowtide-runs/{job}-{uuid.uuid4().hex[:12]}"
