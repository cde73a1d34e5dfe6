"""Intermediate tables that outlive the executors that wrote them, and small batches for Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

from stayflow.session import staged

__all__ = ["staged", "use_small_batches"]


def use_small_batches(spark: SparkSession) -> None:
    """Hand rows to Python a few megabytes at a time, so that memory doesn't depend on how long texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
