"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (skew splitting, partition
# coalescing, runtime broadcast), UTC timestamps and Arrow transfer to Python.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cohortlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir``. Only when the session names
    none is a fresh folder made and registered, and only for a local run:
    executors elsewhere could not read it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.split("[")[0] == "local":
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            current = tempfile.mkdtemp(prefix="cohortlens-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work folder for one run of ``job``."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder of ``job`` and read back.

    Computed once and readable by every executor, without a cache to release.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stable_output_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder under the work folder that is the same on every run of
    ``job`` over the same inputs, so a rerun overwrites instead of adding."""
    base = work_dir(spark).rstrip("/")
    tag = uuid.uuid5(uuid.NAMESPACE_URL, "|".join(parts)).hex if parts else "default"
    return f"{base}/{job}/{tag}"


def state_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """Where a restarted ``job`` finds the progress of its earlier runs.

    Each session makes a folder of its own below ``spark.checkpoint.dir``, so
    the setting itself is the base. A local run without it starts anew.
    """
    base = (spark.conf.get("spark.checkpoint.dir", None) or work_dir(spark)).rstrip("/")
    return f"{base}/{job}/{uuid.uuid5(uuid.NAMESPACE_URL, '|'.join(parts)).hex}"
