"""Session helpers shared by the command line and the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "stayflow") -> SparkSession:
    """Create or reuse a session configured the way the jobs expect.

    All jobs compute instants in UTC, rely on adaptive execution for skew
    and join-strategy decisions, and keep the web UI off.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Jobs read offset-free ISO times as UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stream checkpoints and lineage cuts go there. When the setting is absent
    and the session runs on a local master (tests, a laptop), a scratch
    folder is configured; on a cluster an absent setting is an error, since
    a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        return ensure_checkpoint_dir(spark)
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder before running streaming jobs")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set a scratch checkpoint folder only when none is configured (local runs and tests)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="stayflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_subdir(root: str, name: str) -> str:
    """A new, unique folder below ``root`` for one run's outputs."""
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write df once to a new folder on the shared storage of ``spark.checkpoint.dir`` and read it back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = fresh_subdir(checkpoint_root(df.sparkSession), name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
